"""Detect near-duplicate documents by comparing their multisets of word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.arrays import expand_segments, salt_hashes
from pricelens.llm.bagminhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from pricelens.llm.components import connected_components
from pricelens.llm.frames import (
    CheckpointedRows,
    select_id_and_text,
    map_texts,
    store,
    unique_column_name,
)
from pricelens.llm.words import Words
from pricelens.operators.joins import lookup, lookup_evenly
from pricelens.workspace import spread

# Floating-point tolerance, so that rounding does not exclude pairs that meet a bound exactly.
_SLACK = 1e-9
# Maximum number of ids to broadcast when filtering texts. Above this, the join shuffles the texts.
MAX_BROADCAST_IDS = 2_000_000

_FINGERPRINT = ["print_low", "print_high"]
_SKETCHES = "doc_id long, print_low long, print_high long, buckets array<long>"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Configuration for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``. With the defaults,
    a pair at the threshold has a 1 in 20 million chance of being missed by all LSH ``bands``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 4


class _DuplicateGraph(NamedTuple):
    """Connected components and edges of the near-duplicate graph.

    ``roots`` maps each ``doc_id`` to its ``root``, omitting the smallest id in each class. ``links`` holds ``doc_id``,
    ``other_id`` and ``similarity`` for each verified pair in both directions, plus one edge per exact duplicate.
    """

    roots: DataFrame
    links: DataFrame


def near_duplicate_classes(
    docs: DataFrame, likeness: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Words are compared without normalization, and a text shorter than one shingle matches only the same words. A text
    without words forms a singleton class. Rows with the same id are treated as one document with one class. Null ids
    get a null class and never match. Empty input returns no rows, and other columns are ignored. Texts are never
    truncated, and a task needs about 20 times a text's size in memory.
    """
    return _with_class_ids(
        select_id_and_text(docs).select("doc_id"),
        _find_duplicates(docs, likeness).roots,
    )


def near_duplicate_partners(
    docs: DataFrame, likeness: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``near_duplicate_classes`` plus a matching document as ``partner_id`` and its exact ``similarity``.

    Transitive matches can put dissimilar texts in one class, so the partner explains why a document was dropped.
    Exact duplicates point to the smallest id in their group, which points to the largest. Other documents point to
    the most similar document they were compared with, breaking ties by smallest id. Both columns are null for null
    ids and unmatched documents.
    """
    roots, edges = _find_duplicates(docs, likeness)
    closest = F.min(
        F.struct(
            -F.col("similarity"), F.col("other_id").alias("partner_id"), "similarity"
        )
    )
    partners = (
        edges.groupBy("doc_id")
        .agg(closest.alias("link"))
        .select("doc_id", "link.partner_id", "link.similarity")
    )
    return lookup(
        _with_class_ids(select_id_and_text(docs).select("doc_id"), roots),
        partners,
        ["doc_id"],
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the first row of each class by id, then text, preserving all columns. Rows with a null id are all kept."""
    duplicates = _find_duplicates(docs, likeness).roots
    deduplicated = lookup(
        docs,
        _select_ids_for_join(CheckpointedRows(duplicates, duplicates.count())),
        ["doc_id"],
        "left_anti",
    )
    if (
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .count()
        == 0
    ):
        return deduplicated
    rank_col = unique_column_name(docs, "place")
    has_id = F.col("doc_id").isNotNull()
    ranked = deduplicated.filter(has_id).withColumn(
        rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .drop(rank_col)
        .unionByName(docs.filter(~has_id))
    )


def _select_ids_for_join(documents: CheckpointedRows) -> DataFrame:
    """Select ``doc_id`` from a table with one row per id, adding a broadcast hint if it is small enough."""
    ids = documents.rows.select("doc_id")
    return F.broadcast(ids) if documents.size <= MAX_BROADCAST_IDS else ids


def _find_duplicates(
    docs: DataFrame, likeness: NearDuplicateSettings
) -> _DuplicateGraph:
    """Build a graph with enough edges to connect each near-duplicate class.

    Only the smallest id for each shingle multiset is searched. Members of each LSH bucket are compared with the
    bucket's leader, which resolves a group of near duplicates in linear time. Only buckets that still span multiple
    classes are searched further. Exact duplicates are linked directly to their representative's root.
    """
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    sketches = store(
        map_texts(texts, partial(_compute_sketches, likeness=likeness), _SKETCHES)
    ).rows
    id_bounds = F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    representatives = store(
        sketches.groupBy(*_FINGERPRINT, "buckets").agg(*id_bounds)
    ).rows
    members = store(_find_bucket_collisions(representatives)).rows
    collision_counts = store(
        members.groupBy("doc_id").agg(F.sum("bucket_size").alias("company"))
    )
    candidates = store(
        lookup(
            texts, _select_ids_for_join(collision_counts), ["doc_id"], "left_semi"
        ).distinct()
    ).rows

    non_leaders = store(
        _with_bucket_leaders(members.drop("bucket_size"), collision_counts.rows).filter(
            "doc_id != leader"
        )
    ).rows
    verified = _verify_pairs(
        non_leaders.select("doc_id", "leader"), candidates, likeness
    )
    components = connected_components(verified.drop("similarity"))
    exact_groups = _with_class_ids(
        representatives.filter("doc_id < last").drop("buckets"), components
    ).withColumnRenamed("doc_id", "first")
    exact_duplicates = lookup_evenly(
        sketches.drop("buckets"), exact_groups, _FINGERPRINT, sketches, "inner"
    )
    edges = components.union(exact_duplicates.select("doc_id", "class_id"))
    if (unresolved := store(_filter_multi_class_buckets(non_leaders, components))).size:
        unresolved_texts = store(
            lookup(candidates, unresolved.rows, ["doc_id"], "inner")
        ).rows
        extra_pairs = _verify_pairs(
            _find_candidate_pairs(unresolved_texts, likeness),
            unresolved_texts.drop("class_id"),
            likeness,
        )
        edges = edges.union(extra_pairs.drop("similarity"))
        verified = verified.union(extra_pairs)
    exact_edges = exact_duplicates.selectExpr(
        "doc_id", "if(doc_id = first, last, first)", "1D"
    )
    symmetric_edges = verified.union(
        verified.select("other_id", "doc_id", "similarity")
    )
    return _DuplicateGraph(
        connected_components(edges).toDF("doc_id", "root"),
        symmetric_edges.union(exact_edges),
    )


def _compute_sketches(
    part: pa.RecordBatch, likeness: NearDuplicateSettings
) -> Iterator[list]:
    bags = build_shingle_bags(Words(part["text"]), likeness.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(bags, likeness.bands * likeness.band_size), likeness.bands
    )
    non_empty = np.flatnonzero(bags.sizes())
    buckets = pa.ListArray.from_arrays(
        np.arange(len(non_empty) + 1) * likeness.bands, band_keys[non_empty].ravel()
    )
    yield [
        part["doc_id"].take(non_empty),
        bags.fingerprints(0)[non_empty],
        bags.fingerprints(1)[non_empty],
        buckets,
    ]


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``bucket_size`` for members of buckets with more than one distinct id."""
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("shared")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(is_shared, F.count("*").alias("bucket_size"))
        .filter("shared")
    )
    return lookup(entries, shared_buckets.drop("shared"), ["bucket"], "inner")


def _with_bucket_leaders(members: DataFrame, collision_counts: DataFrame) -> DataFrame:
    """Add each bucket's ``leader``: the member with the most collisions across bands, hence the most representative."""
    leader = F.min(F.struct(-F.col("company"), "doc_id"))["doc_id"].alias("leader")
    return lookup(
        members,
        lookup(members, collision_counts, ["doc_id"]).groupBy("bucket").agg(leader),
        ["bucket"],
    )


def _with_class_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's component root as ``class_id``, defaulting to its own ``doc_id``."""
    joined = lookup(rows, components.toDF("doc_id", "class_id"), ["doc_id"])
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _filter_multi_class_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for members of buckets that span more than one class."""
    member_classes = store(
        _with_class_ids(members.select("bucket", "doc_id"), components)
    ).rows
    mixed_buckets = (
        member_classes.groupBy("bucket")
        .agg((F.min("class_id") < F.max("class_id")).alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup(member_classes, mixed_buckets, ["bucket"], "left_semi")
        .select("doc_id", "class_id")
        .distinct()
    )


def _find_candidate_pairs(
    texts: DataFrame, likeness: NearDuplicateSettings
) -> DataFrame:
    """Generate cross-class candidate pairs by prefix filtering, including every such pair that meets the threshold.

    With shingles sorted by ascending frequency, two similar texts must share a shingle in their prefixes. Common
    boilerplate sorts last, so it generates no pairs. The most frequent class for each shingle is never joined to
    itself, so a large, already connected group only produces pairs with other classes.
    """
    threshold = likeness.threshold - _SLACK
    schema = "doc_id long, class_id long, bag long, size long, shingle long"
    entries = map_texts(
        spread(texts),
        partial(_enumerate_shingle_occurrences, width=likeness.shingle_words),
        schema,
    )
    shared_shingles = entries.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id", "bag").orderBy(
        F.desc("count"), "shingle"
    )
    # If this is the rarest shingle that two texts share, their overlap is at most ``rest``.
    ranked = lookup(entries, shared_shingles, ["shingle"], "inner").withColumn(
        "rest", F.row_number().over(frequency_window)
    )
    prefixes = store(
        ranked.filter(F.col("rest") >= threshold * F.col("size")).drop("bag", "count")
    ).rows

    class_counts = prefixes.groupBy("shingle", "class_id").count()
    dominant_class = F.max(F.struct("count", "class_id"))["class_id"].alias("owner")
    shingle_stats = class_counts.groupBy("shingle").agg(
        dominant_class, F.count("*").alias("classes")
    )
    # Shingles found in only one class cannot produce cross-class pairs.
    multi_class = lookup(
        prefixes,
        shingle_stats.filter("classes > 1").drop("classes"),
        ["shingle"],
        "inner",
    )
    flagged = store(
        multi_class.withColumn("inside", F.col("class_id") == F.col("owner")).drop(
            "owner"
        )
    ).rows
    doc_struct = F.struct("doc_id", "class_id", "size", "rest")
    short_prefixes = flagged.filter(
        F.col("rest") >= 2 * threshold / (1 + threshold) * F.col("size")
    )
    join_flag = F.explode(
        F.when(F.col("inside"), F.lit([False])).otherwise(F.lit([False, True]))
    ).alias("inside")
    joined = lookup(
        flagged.select("shingle", join_flag, doc_struct.alias("larger")),
        short_prefixes.select("shingle", "inside", doc_struct.alias("smaller")),
        ["shingle", "inside"],
        "inner",
    )
    min_overlap = (
        threshold / (1 + threshold) * (F.col("larger.size") + F.col("smaller.size"))
    )
    pairs = joined.filter(
        "larger.class_id != smaller.class_id AND larger.size >= smaller.size"
    )
    return pairs.filter(F.least("larger.rest", "smaller.rest") >= min_overlap).select(
        "larger.doc_id", "smaller.doc_id"
    )


def _enumerate_shingle_occurrences(part: pa.RecordBatch, width: int) -> Iterator[list]:
    """Salt each shingle with its occurrence index, reducing multiset intersection to set intersection."""
    bags = build_shingle_bags(Words(part["text"]), width)
    element_idx, occurrence_idx = expand_segments(bags.weights)
    doc_idx, _ = expand_segments(sizes := bags.sizes())
    ids = [part[name].take(doc_idx) for name in ("doc_id", "class_id")]
    yield [
        *ids,
        bags.fingerprints(0)[doc_idx],
        sizes[doc_idx],
        salt_hashes(bags.elements[element_idx], occurrence_idx).view(np.int64),
    ]


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: NearDuplicateSettings
) -> DataFrame:
    """Compute ``similarity`` on the full texts and materialize the id pairs that meet the threshold.

    The second id can be a skewed join key, since it may be the leader of a very large group.
    """
    pairs, num_pairs = store(pairs.toDF("doc_id", "other_id").distinct())
    if not num_pairs:
        return pairs.withColumn("similarity", F.lit(None).cast("double"))
    with_left_text = lookup(pairs, texts, ["doc_id"], "inner")
    text_pairs = lookup_evenly(
        with_left_text,
        texts.toDF("other_id", "other_text"),
        ["other_id"],
        pairs,
        "inner",
    )

    def verify_batch(part: pa.RecordBatch) -> Iterator[list]:
        encoded_texts = pa.concat_arrays(
            [part["text"], part["other_text"]]
        ).dictionary_encode()
        bags = build_shingle_bags(
            Words(encoded_texts.dictionary), likeness.shingle_words
        )
        has_words = bags.sizes() > 0
        index_pairs = encoded_texts.indices.to_numpy().reshape(2, -1).T
        scores = np.array(
            [
                bags.similarity(*pair) if has_words[pair].all() else np.nan
                for pair in index_pairs
            ]
        )
        is_match = scores >= likeness.threshold
        yield [
            *part.select(["doc_id", "other_id"]).filter(is_match).columns,
            scores[is_match],
        ]

    return store(
        map_texts(
            text_pairs, verify_batch, "doc_id long, other_id long, similarity double"
        )
    ).rows
