"""Outputs are written to fixed paths, so reading them directly returns only the current rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pricelens.sources.outputs import OutputFolder, DoubleBufferedState, export_csv
from pricelens.sources.partitioned import PartitionedTable
from tests.builders import (
    Stop,
    collect_multiset,
    body,
    collect_by_key,
    get_file_mtimes,
    stop,
)

PAIRS_SCHEMA = "k string, n int"


def make_df_with_failing_last_task(spark):
    return spark.range(0, 4, 1, 4).selectExpr(
        "'a' AS k", "int(if(id < 3, 0, raise_error('lost task'))) AS n"
    )


def test_export_overwrites_previous_export_and_preserves_sibling_files(
    spark, table, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    paths = {
        export_csv(
            table(PAIRS_SCHEMA, [("a", n)] * n).repartition(n), str(tmp_path), "pairs"
        )
        for n in (3, 1)
    }
    assert (
        paths == {f"{tmp_path}/pairs"}
        and (tmp_path / "notes.txt").read_text() == "mine"
    )
    assert collect_multiset(spark.read.csv(f"{tmp_path}/pairs", header=True)) == {
        ("a", "1"): 1
    }


def test_unmanaged_folder_is_not_overwritten(spark, table, tmp_path):
    (tmp_path / "pairs" / "part=a").mkdir(parents=True)
    (tmp_path / "pairs" / "part=a" / "thesis.txt").write_text("mine")
    df = table(PAIRS_SCHEMA, [("a", 1)])
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        export_csv(df, str(tmp_path), "pairs")
    with pytest.raises(FileExistsError):
        PartitionedTable(
            spark, str(tmp_path), "pairs", PAIRS_SCHEMA, "part", F.col("k")
        ).replace(df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_run_has_no_committed_outputs(spark, tmp_path):
    with OutputFolder(spark, f"{tmp_path}//odd, 100% name/").run() as folder:
        for name in ("first.json", "second.json"):
            folder.write_document(name, {"run": 1})
    with pytest.raises(Stop), folder.run(2):
        folder.write_document("second.json", {"run": 2})
        raise Stop
    assert not (
        folder.finished_run()
        or folder.holds("first.json")
        or folder.holds("second.json")
    )
    with folder.run(2):
        folder.write_document("first.json", {"run": 3})
    assert (folder.read_document("first.json"), folder.holds("second.json")) == (
        {"run": 3},
        False,
    )


def test_double_buffered_state_is_atomic_and_keeps_at_most_two_copies(spark, tmp_path):
    state = DoubleBufferedState(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        state.current()
    for run_number in range(1, 5):
        with state.publish() as buffer:
            buffer.write_document("state.json", {"number": run_number})
        with pytest.raises(Stop), state.publish() as aborted_buffer:
            aborted_buffer.write_document("state.json", {"number": None})
            # Simulate a truncated run marker.
            Path(aborted_buffer.path, "_pricelens/_run").write_text(
                '{"number": 99, "fini'
            )
            Path(aborted_buffer.path, "_pricelens/._run.crc").write_text("")
            raise Stop
        assert (state.finished_run(), state.current().read_document("state.json")) == (
            run_number,
            {"number": run_number},
        )
    assert len(list(tmp_path.glob("*/state.json"))) == 2


def test_partition_writes_are_atomic_and_idempotent(spark, table, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "static"})
    target = PartitionedTable(spark, str(tmp_path), "pairs", PAIRS_SCHEMA, "batch")
    assert (target.read().collect(), target.next_number()) == ([], 1)
    for batch_id in (1, 10, 10):
        assert collect_multiset(
            target.put(batch_id, table(PAIRS_SCHEMA, [("a", batch_id)]))
        ) == {("a", batch_id): 1}
    for batch_id in (10, 11):
        with pytest.raises(Exception, match="lost task"):
            target.put(batch_id, make_df_with_failing_last_task(spark))
    assert (
        target.put(11, table(PAIRS_SCHEMA)).collect() == []
        and target.next_number() == 11
    )
    assert collect_multiset(spark.read.parquet(target.path)) == {
        ("a", 1, 1): 1,
        ("a", 10, 10): 1,
    }


@pytest.mark.parametrize("parts_by_name", [100, 0], ids=["filtered", "joined"])
def test_upsert_replaces_rows_by_key_and_rewrites_only_affected_partitions(
    spark, table, tmp_path, monkeypatch, parts_by_name
):
    monkeypatch.setattr(
        "pricelens.sources.partitioned.MAX_PARTS_BY_NAME", parts_by_name
    )
    target = PartitionedTable(
        spark, str(tmp_path), "pairs", PAIRS_SCHEMA, "size", F.length("k")
    )
    target.upsert(
        table(PAIRS_SCHEMA, [("a", 1), ("a", 1), ("b", 2), (None, 3), ("long", 4)]),
        ["k"],
    )
    mtimes_before = get_file_mtimes(tmp_path / "pairs" / "size=4")
    target.upsert(table(PAIRS_SCHEMA, [("a", 5), (None, 6), ("c", 7)]), ["k"])
    assert collect_by_key(spark.read.parquet(target.path), "k", "n") == {
        "a": 5,
        "b": 2,
        "c": 7,
        None: 6,
        "long": 4,
    }
    assert get_file_mtimes(tmp_path / "pairs" / "size=4") == mtimes_before != {}


def test_interrupted_rewrite_is_atomic(spark, table, tmp_path):
    def open_table(n_buckets):
        return PartitionedTable.bucketed(
            spark, str(tmp_path), "pairs", PAIRS_SCHEMA, "k", n_buckets
        )

    target, keys = open_table(4), "abcdefgh"
    target.upsert(table(PAIRS_SCHEMA, [(k, 1) for k in keys]), ["k"])
    with pytest.raises(Exception, match="lost task"):
        target.rewrite(make_df_with_failing_last_task(spark))
    assert collect_by_key(open_table(4).read(), "k", "n") == dict.fromkeys(keys, 1)

    target.replace = lambda df, replace=target.replace: stop(
        replace(df.filter("k = 'a'"))
    )
    with pytest.raises(Stop):
        target.upsert(table(PAIRS_SCHEMA, [(k, 2) for k in keys[:6]]), ["k"])
    assert collect_by_key(open_table(4).read(), "k", "n") == {
        **dict.fromkeys(keys, 2),
        "g": 1,
        "h": 1,
    }
    open_table(7).upsert(table(PAIRS_SCHEMA, [(k, 3) for k in keys]), ["k"])
    assert collect_by_key(spark.read.parquet(target.path), "k", "n") == dict.fromkeys(
        keys, 3
    )
