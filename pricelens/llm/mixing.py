"""Mix sources to target weights by pivotal rounding of each document's expected number of copies.

Uses only built-in Spark functions. See Deville and Tillé, "Unequal probability sampling without
replacement through a splitting method" (1998).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.frames import deterministic_uniform, unique_column_name
from pricelens.llm.words import WORD
from pricelens.operators.joins import broadcast_if_small, lookup, with_group_values
from pricelens.workspace import materialize

# Average number of residuals merged at each node of the reduction tree.
FAN_IN = 64


@dataclass(frozen=True)
class MixSettings:
    """Configuration for mixing sources.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources get weight 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last. A total of ``budget`` times the corpus word
    count is allocated by weight. Each source is capped at ``max_copies`` times its own word count, and any excess is
    redistributed to the other sources.
    """

    weights: DataFrame | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` for each row.

    ``copies`` is the source's sampling rate rounded up or down, so that each source's word count is within half a
    document of its target. The result depends on the rows and the seed, but not on row order or partitioning.

    Null sources and null ``doc_id`` values are treated as ordinary keys. Texts without words get zero copies.
    Rows with the same id, source and text are rounded together as one larger document. Empty input returns no rows.
    Texts are never truncated.
    """
    plan = _compute_document_copies(docs, settings).withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    )
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from ``plan_mix``, preserving all columns."""
    hash_col = unique_column_name(docs, "identity")
    copies_col = unique_column_name(docs, "copies")
    selected = (
        _compute_document_copies(docs, settings)
        .filter("copies > 0")
        .select("doc_id", "identity", "copies")
    )
    selected = broadcast_if_small(
        materialize(selected.toDF("doc_id", hash_col, copies_col))
    )
    hashed_docs = docs.withColumn(hash_col, _document_hash(settings))
    joined = lookup(
        hashed_docs, selected, ["doc_id", hash_col], "inner", match_nulls=True
    )
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(hash_col, copies_col)


def _document_hash(settings: MixSettings) -> Column:
    return F.xxhash64(
        F.lit(settings.seed), "doc_id", F.isnull("source"), "source", "text"
    ).alias("identity")


def _compute_document_copies(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = docs.select("doc_id", "source", _document_hash(settings), size)
    unique_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    word_count = F.col("size") * F.col("rows")
    sources = unique_docs.groupBy("source").agg(
        F.sum(word_count).alias("source_size"), F.count("*").alias("units")
    )
    targets = materialize(compute_source_targets(sources, settings))
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    entries = with_group_values(unique_docs, targets, ["source"]).select(
        "source",
        F.pmod("identity", F.ceil(F.col("units") / FAN_IN)).alias("node"),
        F.struct(
            F.struct(
                "identity", "doc_id", "size", "rows", "source_size", "target"
            ).alias("document"),
            word_count.alias("words"),
            F.floor(rate).alias("copies"),
            ((rate - F.floor(rate)) * word_count).alias("mass"),
        ).alias("entry"),
    )
    max_entries = targets.agg(F.max("units")).first()[0] or 0
    return _apply_tree_rounding(entries, max_entries).select(
        "source", "entry.document.*", "entry.copies"
    )


def compute_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``weight`` and ``target`` columns to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: raise the words per unit of weight until no additional source reaches its cap. Each iteration
    collects one row to the driver.
    """
    weighted = materialize(_with_weights(sources, settings.weights))
    cap = F.col("source_size") * float(settings.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * settings.budget - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = weighted.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= words_per_weight:
            return weighted.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_level


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        return lookup(sources, source_weights, ["source"], match_nulls=True).withColumn(
            "weight", F.greatest("weight", F.lit(0))
        )
    # Source cardinality can be high (one per host), so number rows within range partitions and add partition offsets.
    order = F.asc_nulls_last("source")
    partitioned = materialize(
        sources.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    preceding_rows = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_rows.alias("before"))
    )
    row_index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (row_index % len(weights)).cast("int"),
    )
    return (
        partitioned.join(F.broadcast(offsets), "range")
        .withColumn("weight", weight)
        .drop("range", "before")
    )


def _apply_tree_rounding(pending: DataFrame, max_entries: int) -> DataFrame:
    """Round copy counts with a tree reduction.

    Each node finalizes all but one entry and passes that residual to its parent. The root residual is rounded to the
    nearest whole copy. An entry's ``mass`` is its word count times its probability of an extra copy.
    ``max_entries`` is the largest number of entries in any source.
    """
    finalized, level = [], 0
    while FAN_IN**level < max_entries:
        entries = F.sort_array(F.collect_list("entry")).alias("entries")
        nodes = pending.groupBy("source", "node").agg(entries)
        initial_state = F.struct(
            F.col("entries")[0].alias("residual"),
            F.slice("entries", 1, 0).alias("settled"),
        )
        remaining = F.slice("entries", 2, F.size("entries"))
        outcome = F.aggregate(
            remaining,
            initial_state,
            lambda state, entry: _pivotal_sampling_step(state, entry, level),
        )
        reduced = materialize(nodes.select("source", "node", outcome.alias("outcome")))
        finalized.append(
            reduced.select("source", F.explode("outcome.settled").alias("entry"))
        )
        pending = reduced.selectExpr(
            "source", f"node div {FAN_IN} AS node", "outcome.residual AS entry"
        )
        level += 1
    root = F.col("entry")
    finalized.append(
        pending.select(
            "source",
            _finalize_copies(root, 2 * root["mass"] > root["words"]).alias("entry"),
        )
    )
    return reduce(DataFrame.unionByName, finalized)


def _pivotal_sampling_step(state: Column, second: Column, level: int) -> Column:
    """Reallocate two entries' combined mass, prioritizing one at random so that both expected values are preserved."""
    first = state["residual"]
    total_mass = first["mass"] + second["mass"]
    min_mass = F.greatest(total_mass - second["words"], F.lit(0.0))
    max_mass = F.least(total_mass, first["words"])
    draw = deterministic_uniform(second["document"]["identity"], F.lit(level))

    def allocate_mass(selected: Column, other: Column) -> Column:
        is_full = (total_mass >= selected["words"]) & (selected["words"] > 0)
        overflow = other.withField("mass", total_mass - selected["words"])
        residual = F.when(is_full, overflow).otherwise(
            selected.withField("mass", total_mass)
        )
        finalized = F.when(is_full, _finalize_copies(selected, F.lit(True))).otherwise(
            other
        )
        return F.struct(
            residual.alias("residual"),
            F.concat(state["settled"], F.array(finalized)).alias("settled"),
        )

    select_first = (draw * (max_mass - min_mass) < first["mass"] - min_mass) | (
        second["words"] == 0
    )
    return F.when(select_first, allocate_mass(first, second)).otherwise(
        allocate_mass(second, first)
    )


def _finalize_copies(entry: Column, rounded_up: Column) -> Column:
    return entry.withField("copies", entry["copies"] + rounded_up.cast("long"))
