import numpy as np
import pyarrow as pa

from pricelens.llm import frames
from pricelens.llm.exchange import BLOCKS, encoded, stack_columns
from pricelens.llm.hash_arrays import HashArrays
from pricelens.workspace import materialize
from tests.builders import collect_by_key


def test_each_pass_materializes_only_its_own_texts(spark, table, monkeypatch):
    row_counts, original_settle = [], frames.settle

    def settle_spy(df):
        materialized_df = original_settle(df)
        row_counts.append(
            sum(
                len(pa.ipc.open_stream(row.rows).read_all())
                for row in materialized_df.collect()
            )
        )
        return materialized_df

    def with_count(batch, matches):
        return [batch["id"], np.full(len(batch), matches[1, 0], np.int64)]

    monkeypatch.setattr(frames, "settle", settle_spy)
    arrays = HashArrays.of(
        table(BLOCKS, [(0, encoded(stack_columns([1], [7])))]), 1, 1, materialize
    )
    texts = spark.range(300).selectExpr("id", "string(id) AS text")
    result = arrays.consult(
        texts, lambda _: np.ones(1, np.uint64), with_count, "id long, n long", passes=3
    )
    assert collect_by_key(result, "id", "n") == dict.fromkeys(range(300), 7)
    assert sum(row_counts) == 300 and max(row_counts) < 150
