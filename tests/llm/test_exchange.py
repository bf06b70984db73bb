import numpy as np
import pytest

from pricelens.llm import hash_arrays
from pricelens.llm.exchange import decoded, encoded, joined
from pricelens.workspace import materialize


def random_table(n_rows, bit_widths):
    rng = np.random.default_rng(n_rows)
    return np.stack(
        [rng.integers(2**width, size=n_rows, dtype=np.uint64) for width in bit_widths]
    )


@pytest.mark.parametrize("rows", [0, 1, 7, 5000])
def test_block_encoding_round_trips_without_mutating_input(rows):
    table = random_table(rows, (64, 0, 9, 40))
    for array in (table, np.asfortranarray(table), table[:, ::2]):
        original = array.copy()
        assert np.array_equal(decoded(encoded(array)), original)
        assert np.array_equal(array, original)


def test_blocks_with_different_bit_widths_are_concatenated_in_order():
    tables = [
        random_table(5, (8, 64)),
        random_table(0, (8, 8)),
        random_table(4500, (64, 1)),
        random_table(1, (20, 20)),
    ]
    assert np.array_equal(joined(list(map(encoded, tables))), np.hstack(tables))


@pytest.mark.parametrize("partitions", [1, 8])
def test_slices_are_split_into_disjoint_equal_sized_passes(spark, partitions):
    slices = spark.range(8, numPartitions=partitions).selectExpr(
        "monotonically_increasing_id() AS asker"
    )
    passes = [
        pass_df.collect()
        for pass_df in hash_arrays._split_into_passes(materialize(slices), 4)
    ]
    assert list(map(len, passes)) == [2] * 4
    assert sorted(row for pass_rows in passes for row in pass_rows) == slices.collect()
