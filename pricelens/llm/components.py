"""Distributed connected components. No component has to fit on a single machine.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import lookup_evenly
from pricelens.workspace import materialize_as_parquet


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the minimum id in its component as ``root``.

    Roots themselves have no row. Large-star and small-star steps alternate until the graph is a star forest, which
    takes a logarithmic number of iterations. A node's neighbours are aggregated to their minimum, never collected.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        # A checkpoint would preserve Spark's size estimate, which every self-join squares until planning stalls.
        edges_df = materialize_as_parquet(edges_df.filter("node > root").distinct())
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, has_lesser)"
    )
    node_status_df = endpoints_df.groupBy("id").agg(
        (F.max("has_lesser") & (F.count("*") > 1)).alias("unfinished")
    )
    return node_status_df.filter("unfinished").count() == 0


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_evenly(
        edges_df, _min_neighbours(edges_df, "root"), ["root"], edges_df
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined_df = lookup_evenly(
        edges_df, _min_neighbours(edges_df, "node"), ["node"], edges_df
    )
    return joined_df.selectExpr("if(root = least, node, root) AS node", "least AS root")
