from pricelens.llm import frames
from pricelens.workspace import get_total_cores
from tests.builders import collect_multiset


def test_store_counts_rows_and_sizes_partitions_by_bytes(spark, monkeypatch):
    n_partitions = 4 * get_total_cores(spark)
    columns = (
        "id",
        "if(id % 2 = 0, repeat('x', 2000), NULL) AS text",
        "if(id > 0, array(id), NULL) AS ids",
    )
    df = spark.range(2 * n_partitions, numPartitions=n_partitions).selectExpr(*columns)
    stored = frames.store(df)
    assert (stored.size, stored.rows.rdd.getNumPartitions()) == (
        2 * n_partitions,
        get_total_cores(spark),
    )
    assert collect_multiset(stored.rows, "id", "text") == collect_multiset(
        df, "id", "text"
    )
    monkeypatch.setattr(frames, "STORED_BYTES_PER_TASK", 2000)
    assert frames.store(df).rows.rdd.getNumPartitions() == n_partitions


def test_store_handles_result_that_is_empty_at_runtime(spark):
    ids = spark.range(10)
    stored = frames.store(ids.groupBy("id").count().filter("count > 1").join(ids, "id"))
    assert (stored.size, stored.rows.collect()) == (0, [])
