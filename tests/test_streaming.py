"""Streaming output is independent of micro-batch boundaries, arrival order and restarts."""

import os
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricelens.plans.training import SavedModels
from pricelens.queries import inputs, models, streams_sql
from pricelens.sources.tables import stream_table
from pricelens.streaming.listings import (
    PricedCatalogStream,
    PriceFileStream,
)
from pricelens.streaming.scoring import ScoreStream
from tests.builders import Stop, collect_multiset, stop
from tests.compare import assert_tables_equal, run_sql


class StreamInputFolder:
    """A streaming source directory that tests populate one Parquet file at a time."""

    def __init__(self, spark, folder, name):
        self.folder = folder / f"{name}.parquet"
        self.folder.mkdir()
        self.stream = stream_table(spark, str(folder), name)
        self.numbers = count()

    def deliver(self, batch: pa.Table):
        pq.write_table(batch, self.folder / f"{next(self.numbers)}.parquet")
        return self.stream


@pytest.fixture
def rough_ride(spark, tiny_data_dir, tmp_path):
    """Stream shuffled rows to a job in three batches, failing once before a batch's final write and once after."""

    def run(name, make_job):
        arrow_table = pq.read_table(f"{tiny_data_dir}/{name}.parquet")
        source = StreamInputFolder(spark, tmp_path, name)
        batches = np.array_split(
            np.random.default_rng(0).permutation(arrow_table.num_rows), 3
        )
        for batch_index, row_indices in enumerate(batches):
            stream_df, job = source.deliver(arrow_table.take(row_indices)), make_job(
                str(tmp_path / "job")
            )
            if batch_index == 1:
                job.table._write = stop
            if batch_index == 2:
                job.store = lambda *args, store=job.store: stop(store(*args))
            if batch_index:
                with pytest.raises(StreamingQueryException, match="Stop"):
                    job.catch_up(stream_df)
            result_df = make_job(str(tmp_path / "job")).catch_up(stream_df)
        return result_df

    return run


def test_streamed_catalog_matches_batch_result(spark, tiny_data_dir, rough_ride):
    rules_df = inputs.rules(spark, tiny_data_dir)
    catalog = inputs.catalog(spark, tiny_data_dir)
    result_df = rough_ride(
        "price_listings",
        lambda folder: PricedCatalogStream(rules_df, catalog, folder, inputs.SETTINGS),
    )
    expected = run_sql(streams_sql.STREAM_PRICED_CATALOG, tiny_data_dir)
    assert_tables_equal(result_df.select(expected.column_names).toArrow(), expected)


def test_streamed_scores_match_saved_model_scores(spark, tiny_data_dir, rough_ride):
    model_dir = models.save_models(spark, tiny_data_dir, models.LOGISTIC)
    result_df = rough_ride(
        "training_rows", lambda folder: ScoreStream(spark, model_dir, folder)
    )
    classifier = SavedModels.latest(spark, model_dir).classifier("logistic")
    expected_df = classifier.transform(inputs.training_rows(spark, tiny_data_dir))
    assert collect_multiset(result_df) == collect_multiset(
        expected_df, "row_id", "score", "prediction"
    )


def test_watch_ingests_each_file_exactly_once_regardless_of_age_or_size(
    spark, table, tmp_path
):
    folder = tmp_path / "dumps"
    (folder / "old").mkdir(parents=True)
    job = PriceFileStream(table("slug_rules"), str(tmp_path / "job"))
    (folder / "a_data.csv").write_text("set,name,price\ns,a,1\n")
    (folder / "_hidden_data.csv").write_text("set,name,price\ns,c,1\n")
    (folder / "empty_data.csv").touch()
    (folder / "bad_data.csv").write_text("set,name\ns,a\n")
    (folder / "old" / "nested_data.csv").write_text("set,name,price\ns,a,1\n")
    job.watch(str(folder), large_file_bytes=100)

    (folder / "large_data.csv").write_text("price,name,set\n" + '2,"b\nb",s\n' * 50)
    os.utime(folder / "large_data.csv", (1e9, 1e9))
    (folder / ".late_data.csv").write_text("set,name,price\ns,d,1\n")
    failing_job = PriceFileStream(table("slug_rules"), job.folder)
    failing_job._swept.put = stop
    with pytest.raises(Stop):
        failing_job.watch(str(folder))
    clean_df = job.watch(str(folder), large_file_bytes=100)
    expected = {
        ("a_data.csv", "a"): 1,
        ("_hidden_data.csv", "c"): 1,
        ("large_data.csv", "b\nb"): 50,
    }
    assert collect_multiset(clean_df, "file_name", "name") == {
        **expected,
        (".late_data.csv", "d"): 1,
    }
    assert collect_multiset(job.skipped.read()) == {
        ("bad_data.csv", "price"): 1,
        ("empty_data.csv", "set,name,price"): 1,
    }
