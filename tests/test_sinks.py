from sparsefit import session
from sparsefit.streaming import jobs, sinks


def test_a_replayed_batch_starts_from_the_version_before_it(spark, scratch):
    def add(batch_id, value):
        old = sinks.read_snapshot(spark, scratch, "x long", before=batch_id)
        sinks.write_snapshot(spark, old.union(spark.createDataFrame([(value,)], "x long")), scratch, batch_id)

    for batch_id, value in ((0, 1), (1, 2), (1, 2), (2, 3), (2, 3)):
        add(batch_id, value)
    assert sorted(r["x"] for r in sinks.read_snapshot(spark, scratch, "x long").collect()) == [1, 2, 3]
    assert sinks.latest_version(spark, scratch, before=1) is None


def test_observations_are_remembered_and_small_files_share_a_batch(spark, scratch):
    source, out, checkpoint = f"{scratch}/source", f"{scratch}/out", f"{scratch}/checkpoint"
    for rows in ([(1, 1, 5, 2.0), (1, 1, 5, 2.0), (2, 1, 5, 3.0), (3, None, 5, 1.0)], [(1, 1, 5, 2.0), (3, None, 5, 1.0), (4, 2, 5, 1.0)]):
        spark.createDataFrame(rows, jobs.CELLS_SCHEMA).repartition(3).write.mode("append").parquet(source)
        jobs.dedupe_cells(spark, source, out, checkpoint)
    assert sorted(map(tuple, jobs.clean_sums(spark, out).collect())) == [(1, 5, 5.0), (2, 5, 1.0)]
    assert [r["obs_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == [3]
    assert len([name for name in session.list_dir(spark, f"{out}/sums") if name.startswith("batch_id=")]) == 2
