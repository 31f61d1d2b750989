"""Connected classes of linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefit.llm.tables import scratch_tables, totals


def connected(links: DataFrame) -> DataFrame:
    """Classes of documents joined by links ``a``, ``b``, directly or through others.

    Every pass gives a document the smallest class among its neighbours, then the class of
    that class, so that long chains shorten by half or more. Returns ``doc_id`` and
    ``class_id`` (the class's smallest id) of all documents that have a link.
    """
    with scratch_tables(links.sparkSession) as save:
        both = save(links.select("a", "b").union(links.select("b", "a")).distinct())
        classes = save(totals(both, "a", F.min("b").alias("class_id"))
                       .select(F.col("a").alias("doc_id"), F.least("a", "class_id").alias("class_id")))
        while True:
            nearest = totals(both.join(classes.withColumnRenamed("doc_id", "b"), "b"), "a", F.min("class_id").alias("near"))
            lower = (classes.join(nearest.withColumnRenamed("a", "doc_id"), "doc_id")
                     .select("doc_id", F.col("class_id").alias("was"), F.least("class_id", "near").alias("class_id")))
            of_class = classes.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("next"))
            passed = save(lower.join(of_class, "class_id", "left")
                          .select("doc_id", "was", F.least("class_id", "next").alias("class_id")))
            classes = passed.drop("was")
            if passed.where("class_id < was").isEmpty():
                return classes.checkpoint()
