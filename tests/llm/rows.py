"""Small document tables for the tests. All texts, names and numbers are made up."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source=lambda i: f"src{i % 3}"):
    return spark.createDataFrame(
        [(i, text, "en", source(i), len(text or "")) for i, text in enumerate(texts)], SCHEMA).repartition(3)
