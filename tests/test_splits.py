import math
import random
from collections import Counter

import pytest

from pricelens.operators import splits
from tests.builders import collect_by_key

SCHEMA = "row_id bigint, name string, price_tier int"


def test_group_split_holds_out_exact_fraction_of_groups(table, as_if_large):
    names = [None, "", "a", "A", *(f"card {i}" for i in range(97))]
    df = table(SCHEMA, [(i, names[i % len(names)], 0) for i in range(350)])

    def get_holdout_names(df, **options):
        split_by_name = collect_by_key(
            splits.group_split(df, **options).select("name", "split").distinct(),
            "name",
            "split",
        )
        return {name for name, split in split_by_name.items() if split == "test"}

    holdout_names = get_holdout_names(df)
    assert len(holdout_names) == math.ceil(len(names) / 5)
    assert (
        holdout_names
        == get_holdout_names(df.repartition(7))
        != get_holdout_names(df, seed=1)
    )


@pytest.mark.parametrize(
    "tiers", ["", "1", "01", "1000", "0110100", "10" * 50 + "0" * 31]
)
def test_stratified_folds_match_round_robin_allocation(table, tiers, as_if_large):
    sorted_labels = sorted(tiers, key=tiers.index)
    folds_by_tier = {
        tier: iter(
            sorted(i % 3 for i, label in enumerate(sorted_labels) if label == tier)
        )
        for tier in "01"
    }
    expected = {7 * i - 20: next(folds_by_tier[tier]) for i, tier in enumerate(tiers)}
    df = table(
        SCHEMA,
        [(row_id, None, int(tier)) for row_id, tier in zip(expected, tiers)][::-1],
    )
    assert collect_by_key(splits.stratified_folds(df), "row_id", "fold") == expected


@pytest.mark.parametrize("n_groups", [0, 1, 2, 4, 1001])
def test_grouped_folds_distribute_whole_groups_evenly(table, n_groups):
    df = table(
        SCHEMA,
        [
            (i, str(i // 2) if i > 1 else None, int(i % 3 == 0))
            for i in range(2 * n_groups)
        ],
    )
    groups_per_fold = Counter(
        collect_by_key(
            splits.grouped_folds(df).select("name", "fold").distinct(), "name", "fold"
        ).values()
    )
    assert sorted(groups_per_fold[fold] for fold in range(3)) == [
        (n_groups + i) // 3 for i in range(3)
    ]


def test_grouped_folds_preserve_class_ratio_with_skewed_group(table, as_if_large):
    rng = random.Random(2)
    other_rows = [(f"card {i // 3}", int(rng.random() < 0.3)) for i in range(14_000)]
    df = table(
        SCHEMA, [(i, *row) for i, row in enumerate([("hot", 0)] * 7000 + other_rows)]
    )
    folds_df = splits.grouped_folds(df)
    positive_rates = [
        rate for _, rate in folds_df.groupBy("fold").avg("price_tier").collect()
    ]
    assert positive_rates == pytest.approx([0.2] * 3, abs=0.01)
    assert collect_by_key(folds_df, "row_id", "fold") == collect_by_key(
        splits.grouped_folds(df.repartition(5)), "row_id", "fold"
    )


@pytest.mark.parametrize(
    "tiers, weights", [([1, 0, 0, 0], [2, 2 / 3, 2 / 3, 2 / 3]), ([1, 1], [1, 1])]
)
def test_balanced_weights(table, tiers, weights):
    df = table(SCHEMA, [(i, None, tier) for i, tier in enumerate(tiers)])
    assert collect_by_key(
        splits.with_balanced_weights(df), "row_id", "weight"
    ) == pytest.approx(dict(enumerate(weights)))
