"""Test that directories of many small files are processed efficiently. All listings are synthetic."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pricelens.plans.reconcile import reconcile
from pricelens.streaming.listings import PriceFileStream

N_FILES = 300


@contextmanager
def fewer_tasks_than_files(spark):
    """Assert that each stage in the block has fewer than N_FILES tasks and the session config is unchanged on exit."""
    sc = spark.sparkContext
    original_conf = spark.conf.getAll

    def probe_stage_id():
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    start_stage_id = probe_stage_id()
    yield
    stages = filter(
        None,
        map(sc.statusTracker().getStageInfo, range(start_stage_id, probe_stage_id())),
    )
    assert (
        max(stage.numTasks for stage in stages) < N_FILES
        and spark.conf.getAll == original_conf
    )


def test_streaming_file_listing_uses_fewer_tasks_than_files(spark, table, tmp_path):
    (input_dir := tmp_path / "dumps").mkdir()
    for i in range(N_FILES):
        (input_dir / f"{i}_data.csv").write_text(f"set,name,price\ns,card {i},1\n")
    with fewer_tasks_than_files(spark):
        assert (
            PriceFileStream(table("slug_rules"), str(tmp_path / "job"))
            .watch(str(input_dir))
            .count()
            == N_FILES
        )
