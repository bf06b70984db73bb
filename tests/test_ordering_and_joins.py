import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pricelens.operators import ordering
from pricelens.operators.joins import lookup, lookup_evenly, assign_join_tiles
from pricelens.operators.ordering import (
    add_row_numbers,
    running_totals,
    top_per_group,
    top_rows,
)
from tests.builders import collect_multiset, collect_by_key


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    return [
        (i, rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.randrange(5))
        for i in range(600)
    ]


def test_running_totals_across_range_partitions(table, skewed_rows, as_if_large):
    df = table("id int, team string, n int", skewed_rows).repartition(5)
    actual = collect_by_key(
        running_totals(df, [F.desc("id")], {"reach": "n"}, ["team"]),
        "id",
        "reach",
        "total_reach",
    )
    for team in ("hot", "a", "b", None):
        ids, _, amounts = zip(*(row for row in reversed(skewed_rows) if row[1] == team))
        assert [actual[i] for i in ids] == [
            (running_total, sum(amounts)) for running_total in accumulate(amounts)
        ]


def test_global_row_numbering_avoids_single_partition_shuffle(spark, as_if_large):
    ranked_df = add_row_numbers(spark.range(1000), [F.desc("id")], "place")
    assert collect_by_key(ranked_df, "id", "place") == {
        i: 1000 - i for i in range(1000)
    }
    assert "SinglePartition" not in get_final_plan(ranked_df)


def test_add_row_numbers_handles_empty_input(table):
    assert add_row_numbers(table("id int"), ["id"], "place").collect() == []


def test_top_per_group_limits_before_shuffle_or_falls_back_to_range_partitioning(
    table, skewed_rows, configure
):
    df = table("id int, team string, n int", skewed_rows).repartition(3)
    top_df = top_per_group(df, ["team"], [F.desc("n"), "id"], 7, "place")
    assert "Partial" in get_final_plan(top_df)
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "5"})
    assert collect_multiset(
        top_per_group(df, ["team"], [F.desc("n"), "id"], 7, "place")
    ) == collect_multiset(top_df)
    assert top_df.count() == 4 * 7


@pytest.mark.parametrize("merged_rows", [0, 10**6], ids=["ranges", "one task"])
def test_top_rows(spark, as_if_large, monkeypatch, merged_rows):
    monkeypatch.setattr(ordering, "MAX_ROWS_MERGED_IN_ONE_TASK", merged_rows)
    assert collect_multiset(top_rows(spark.range(1000), [F.desc("id")], 300)) == {
        (i,): 1 for i in range(700, 1000)
    }


def test_lookup_is_null_safe_only_when_requested(table):
    df = table("k int", [(1,), (None,)])
    names_df = table("k int, name string", [(1, "one"), (None, "none")])
    assert collect_by_key(lookup(df, names_df, ["k"]), "k", "name") == {
        1: "one",
        None: None,
    }
    assert collect_by_key(
        lookup(df, names_df, ["k"], match_nulls=True), "k", "name"
    ) == {1: "one", None: "none"}


def test_lookup_enables_aqe_skew_join_where_plain_join_does_not(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 10 < 9, 0, id) AS k", "md5(string(id)) AS payload"
    )
    counts_df = spark.range(40_000).groupBy(F.expr("id DIV 2 AS k")).count()

    def get_aggregation_plan(joined_df):
        return get_final_plan(
            joined_df.groupBy("k").agg(F.max("payload"), F.max("count"))
        )

    assert "skew=true" in get_aggregation_plan(lookup(skewed_df, counts_df, ["k"]))
    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(counts_df, "k", "left")
    )


def test_salted_lookup_preserves_columns_that_collide_with_internal_names(
    spark, as_if_large
):
    colliding_cols = ["_lookup_0", "_LOOKUP_1", "_lookup_k", "_salt"]
    df = spark.range(300).selectExpr(
        "id % 2 AS k", "id", *(f"'mine' AS {name}" for name in colliding_cols)
    )
    joined_df = lookup_evenly(
        df, spark.range(2).selectExpr("id AS k", "-id AS _salt_"), ["k"], df
    )
    assert joined_df.columns == [*df.columns, "_salt_"]
    assert collect_multiset(joined_df, "k", "_salt_", *colliding_cols) == {
        (k, -k, *["mine"] * 4): 150 for k in (0, 1)
    }


def test_tiled_join_matches_each_pair_once_with_bounded_tile_size(spark):
    left_df = spark.range(400).selectExpr("if(id < 300, 0, id % 50) AS k", "id AS a")
    right_df = spark.range(250).selectExpr("if(id < 200, 0, id % 60) AS k", "id AS b")
    tiled_dfs = assign_join_tiles(left_df, right_df, ["k"], tile_rows=50)
    assert collect_multiset(
        tiled_dfs[0].join(tiled_dfs[1], ["k", "tile"]), "a", "b"
    ) == collect_multiset(left_df.join(right_df, "k"), "a", "b")
    for df in tiled_dfs:
        assert max(collect_multiset(df, "k", "tile").values()) < 75 and set(
            collect_multiset(df.filter("k > 0"), "tile")
        ) == {(0,)}
