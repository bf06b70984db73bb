"""Exact Jaccard similarity self-join of documents on their word shingle sets.

Identical sets are deduplicated first. Each set's shingles are sorted by ascending frequency, and its prefix goes into
an inverted index whose posting lists are pruned by position. Highly similar sets are grouped under a leader and probe
the index together. Only the leader is compared with the candidates; its followers derive their results from the
leader's. The number of full sets shuffled and compared is thus linear, not quadratic, in a near-duplicate group's size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.arrays import lengths_to_offsets, from_binary, segment_sums
from pricelens.llm.bagminhash import ShingleBags, build_shingle_bags
from pricelens.llm.components import connected_components
from pricelens.llm.frames import (
    make_batch_builder,
    select_id_and_text,
    map_groups,
    map_texts,
    store,
)
from pricelens.llm.set_relations import (
    BlockIndex,
    Threshold,
    derive_difference_sizes,
    find_spanning_forest,
)
from pricelens.llm.words import Words
from pricelens.operators.joins import (
    broadcast_if_small,
    lookup,
    lookup_evenly,
    assign_join_tiles,
)

# Maximum number of shingle counts to broadcast. Any other shingle accounts for at most 1 / HOT_SHINGLES of all entries.
HOT_SHINGLES = 100_000
# Oversampling factor: shingles checked for uniqueness, relative to the number needed to prove a set has no match.
_WITNESS_MARGIN = 5 / 3

_FINGERPRINT = ["set_id", "check"]
_LINKS = "doc_id long, other_id long, size long, other_size long, differing long"


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Two texts are linked if their shingle sets have a Jaccard similarity of at least ``threshold``.

    ``follow_from`` is the minimum similarity between a follower and its leader. ``tile_rows`` is the approximate number
    of rows per task from each side of a skewed posting list or leader group. Neither affects which texts are linked.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    follow_from: float = 0.6
    tile_rows: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Shingles need a word, and the threshold must be above 0 and at most 1, not {self}."
            )


class JaccardJoinResult(NamedTuple):
    """Join output: one ``members`` row per input row, and the ``links`` between distinct shingle sets.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same set. ``links`` has
    pairs of representatives, with ``doc_id`` less than ``other_id``, and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    every_link: bool = True,
) -> JaccardJoinResult:
    """Link similar texts in ``docs``. If ``every_link`` is false, links not needed for connectivity may be omitted.

    ASCII letters are lowercased. A text shorter than the shingle width forms a single shingle. A null or wordless text
    has no shingles or links and is its own representative. A row with a null id gets a shingle count but no links or
    representative. Duplicate rows yield duplicate members, empty input yields no rows, and other columns are
    ignored. Texts are never truncated, so a task needs about 25 times a text's size in memory.
    Shingles and sets are identified by hashes of at least 64 bits.
    """
    texts = select_id_and_text(docs)
    schema = "doc_id long, size long, set_id long, check long"
    fingerprints = store(
        map_texts(
            texts, partial(_fingerprint_sets, width=settings.shingle_words), schema
        )
    ).rows
    valid_sets = fingerprints.where("doc_id IS NOT NULL AND size > 0")
    min_max_ids = F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    distinct_sets = store(
        valid_sets.groupBy(*_FINGERPRINT, "size").agg(*min_max_ids)
    ).rows

    duplicate_sets = distinct_sets.where("doc_id < last").select(
        *_FINGERPRINT, F.col("doc_id").alias("first")
    )
    members = lookup_evenly(
        fingerprints, duplicate_sets, _FINGERPRINT, fingerprints
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(doc_id IS NULL, NULL, coalesce(first, doc_id)) AS representative",
    )
    sets = _load_candidate_shingles(
        texts, _find_candidate_sets(texts, distinct_sets, settings), settings
    )
    similarity = F.expr(
        "(size + other_size - differing) / (size + other_size + differing)"
    )
    ordered_ids = F.least("doc_id", "other_id").alias("doc_id"), F.greatest(
        "doc_id", "other_id"
    ).alias("other_id")
    links = _find_links(sets, settings, every_link).where("doc_id != other_id")
    return JaccardJoinResult(
        members, links.groupBy(*ordered_ids).agg(F.max(similarity).alias("similarity"))
    )


def jaccard_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative`` for each row.

    ``component_id`` is the smallest id in the connected component, or null for a null id. Rows that share an id count
    as one document and belong to the same component. Other edge cases are handled as in ``jaccard_join``.
    """
    members, links = jaccard_join(docs, settings, every_link=False)
    edges = links.select("doc_id", "other_id").union(
        members.select("doc_id", "representative")
    )
    with_roots = lookup(
        members, connected_components(edges).toDF("doc_id", "root"), ["doc_id"]
    )
    return with_roots.select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        "representative",
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> ShingleBags:
    bags = build_shingle_bags(Words(pc.ascii_lower(texts)), width)
    return bags._replace(weights=np.ones_like(bags.weights))


def _fingerprint_sets(part: pa.RecordBatch, width: int) -> Iterator[list]:
    sets = _build_shingle_sets(part["text"], width)
    yield [
        part["doc_id"],
        np.diff(sets.bounds),
        sets.fingerprints(0),
        sets.fingerprints(1),
    ]


def _find_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the sets that may have a match. Most are pruned for having too many shingles found in no other set.

    Only shingles in a fixed fraction of the hash space (witnesses) are checked. They can only rule a match out.
    """
    threshold = Threshold.of(settings.threshold)
    sample_fraction = _WITNESS_MARGIN * (1 - settings.threshold)

    def sample_shingles(part: pa.RecordBatch) -> Iterator[list]:
        sets = _build_shingle_sets(part["text"], settings.shingle_words)
        is_sampled = sets.elements >> np.uint64(32) < int(sample_fraction * 2**32)
        yield [
            np.repeat(sets.fingerprints(0), segment_sums(is_sampled, sets.bounds)),
            sets.elements[is_sampled].view(np.int64),
        ]

    sampled_shingles = map_texts(texts, sample_shingles, "set_id long, shingle long")
    set_id_ranges = sampled_shingles.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
    )
    unique_counts = set_id_ranges.where("set_id = last").groupBy("set_id").count()
    candidates = lookup(distinct_sets, unique_counts, ["set_id"]).where(
        threshold.can_spare(F.col("size"), F.zeroifnull("count"))
    )
    return store(candidates.select("doc_id", "set_id")).rows


def _load_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the ``set_id``, ``doc_id`` and sorted ``shingles`` of each candidate set."""

    def extract_shingles(part: pa.RecordBatch) -> Iterator[list]:
        sets = _build_shingle_sets(part["text"], settings.shingle_words)
        matching_rows = np.flatnonzero(
            sets.fingerprints(0) == part["set_id"].to_numpy()
        )
        shingles = pa.ListArray.from_arrays(sets.bounds, sets.elements.view(np.int64))
        yield [
            column.take(matching_rows)
            for column in (part["set_id"], part["doc_id"], shingles)
        ]

    candidate_texts = lookup(texts, broadcast_if_small(candidates), ["doc_id"], "inner")
    sets = map_texts(
        candidate_texts,
        extract_shingles,
        "set_id long, doc_id long, shingles array<long>",
    )
    return store(sets.dropDuplicates(["set_id"])).rows


def _build_prefix_index(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Build an index with an entry for each ``shingle`` that could be the rarest one its set shares with a match.

    ``position`` is the shingle's rank within the set, rarest first, and ``reach`` is the maximum size of such a
    match. ``typical`` scores how widely the set's shingles are shared with other sets.
    """
    size = F.size("shingles").cast("long")
    entries = sets.select(
        "set_id", size.alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_counts = store(entries.groupBy("shingle").count().where("count > 1")).rows
    is_hot = F.col("count") * HOT_SHINGLES > (sets.agg(F.sum(size)).first()[0] or 0)
    hot_counts = F.broadcast(shared_counts.where(is_hot))
    cold_entries = lookup(
        lookup(entries, hot_counts, ["shingle"], "left_anti"),
        shared_counts.where(~is_hot),
        ["shingle"],
        "inner",
    )
    with_counts = lookup(entries, hot_counts, ["shingle"], "inner").unionByName(
        cold_entries
    )

    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "shingle")
    full_set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_counts.withColumns(
        {
            "position": F.col("size") - F.row_number().over(frequency_window),
            "typical": F.sum("count").over(full_set_window) / F.sqrt("size"),
        }
    )
    max_match_size = F.expr(
        f"(size - position) * {threshold.below + threshold.above} DIV {threshold.above} - size"
    )
    prefixes = ranked.where(threshold.can_spare(F.col("size"), F.col("position")))
    return store(prefixes.withColumn("reach", max_match_size).drop("count")).rows


def _find_links(
    sets: DataFrame, settings: JaccardSettings, every_link: bool
) -> DataFrame:
    """Probe the index with each posting list's most typical set to form leader groups, then with those groups.

    A group's ``core`` is the members connected to its leader by first-pass links. The core skips entries in the
    same connected component, so near-duplicates that are already connected are not compared with each other again.
    """
    threshold = Threshold.of(settings.threshold)
    index = _build_prefix_index(sets, threshold)
    rank = F.struct("typical", F.col("set_id").alias("leader"), "size", "reach")
    top_sets = (
        index.groupBy("shingle")
        .agg(F.max(rank).alias("head"))
        .select("shingle", "head.*")
    )
    leader_candidates = _probe_index(
        index.withColumn("class_id", F.col("set_id")),
        top_sets.withColumn("skips", F.col("leader")),
        settings,
    )
    best_leaders = leader_candidates.groupBy("set_id").agg(
        F.max(F.struct("typical", "leader"))["leader"].alias("leader")
    )
    leader_diffs = _compare(store(best_leaders).rows, sets)
    first_pass_links = _filter_linked_pairs(leader_diffs, threshold)

    near_leader = leader_diffs.where(
        _is_linked(Threshold.of(settings.follow_from))
    ).select("set_id", "leader", "leader_id", "changes")
    followers = lookup(
        near_leader,
        leader_diffs.selectExpr("leader AS set_id").distinct(),
        ["set_id"],
        "left_anti",
    )
    components = connected_components(
        first_pass_links.where(F.lit(not every_link)).select("doc_id", "other_id")
    )
    assignments = _assign_set_leaders(sets, followers, components)
    index = store(
        lookup(
            index,
            assignments.select("set_id", "class_id", "leader", "core"),
            ["set_id"],
        )
    ).rows
    probes = index.groupBy("shingle", "leader", "core").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.expr("min(if(core = 1, class_id, NULL)) AS skips"),
    )
    candidates, has_candidates = store(_probe_index(index, probes, settings).distinct())
    if not has_candidates:
        return first_pass_links
    candidate_diffs = _compare(candidates, sets)
    follower_links = _derive_follower_links(
        assignments.where("set_id != leader"), candidate_diffs, settings, every_link
    )
    return first_pass_links.union(
        _filter_linked_pairs(candidate_diffs, threshold)
    ).union(follower_links)


def _assign_set_leaders(
    sets: DataFrame, followers: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each set with its ``leader``, ``changes`` from the leader, component (``class_id``) and ``core`` flag."""
    with_leaders = lookup(
        sets.select("set_id", "doc_id", F.size("shingles").cast("long").alias("size")),
        followers,
        ["set_id"],
    )
    with_leaders = with_leaders.withColumns(
        {
            "leader": F.coalesce("leader", "set_id"),
            "leader_id": F.coalesce("leader_id", "doc_id"),
        }
    )
    with_roots = store(
        lookup(with_leaders, components.toDF("doc_id", "root"), ["doc_id"])
    ).rows
    with_leader_roots = lookup_evenly(
        with_roots,
        components.toDF("leader_id", "leader_root"),
        ["leader_id"],
        with_roots,
    )
    class_id = F.coalesce("root", "doc_id")
    is_core = (class_id == F.coalesce("leader_root", "leader_id")).cast("int")
    return with_leader_roots.select(
        "set_id",
        "doc_id",
        "size",
        "leader",
        "changes",
        class_id.alias("class_id"),
        is_core.alias("core"),
    )


def _probe_index(
    index: DataFrame, probes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return each probe's identifying columns with the ``set_id`` of every index entry it matches.

    A probe has a ``shingle``, the minimum ``size`` and maximum ``reach`` of the sets it represents, and ``skips``,
    an optional ``class_id`` to exclude.
    """
    threshold = Threshold.of(settings.threshold)
    probes = store(probes).rows
    probe_ids = probes.drop("shingle", "size", "reach", "skips")
    id_columns = probe_ids.columns

    def match_probes(batch: pa.RecordBatch, group_ids: np.ndarray) -> Iterator[list]:
        is_entry = batch["position"].is_valid().to_numpy(zero_copy_only=False)
        entries = batch.filter(is_entry)
        probe_rows = batch.filter(~is_entry)
        block_index = BlockIndex(
            group_ids[is_entry],
            entries["size"].to_numpy(),
            entries["position"].to_numpy(),
            threshold,
        )
        for probe_idx, entry_idx in block_index.probe(
            group_ids[~is_entry],
            probe_rows["size"].to_numpy(),
            probe_rows["reach"].to_numpy(),
        ):
            is_eligible = pc.not_equal(
                probe_rows["skips"].take(probe_idx), entries["class_id"].take(entry_idx)
            ).fill_null(True)
            pairs = (
                probe_rows.select(id_columns)
                .take(probe_idx)
                .append_column("set_id", entries["set_id"].take(entry_idx))
            )
            yield map(
                pd.Series.to_numpy,
                dict(pairs.filter(is_eligible).to_pandas().drop_duplicates()).values(),
            )

    entries = index.select("shingle", "size", "position", "set_id", "class_id")
    entries, probes = assign_join_tiles(
        entries, probes, ["shingle"], settings.tile_rows
    )
    entries_and_probes = entries.unionByName(probes, allowMissingColumns=True)
    schema = f"{probe_ids.schema.toNullable().toDDL()}, set_id long"
    return map_groups(
        entries_and_probes,
        ["shingle", "tile"],
        ["size", "position"],
        match_probes,
        schema,
    )


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add doc ids, sizes and the symmetric difference (``changes``) to materialized ``set_id``, ``leader`` pairs."""
    passthrough_columns = [*pairs.columns, "doc_id", "leader_id"]
    added_fields = (
        "doc_id long, leader_id long, size long, leader_size long, changes binary"
    )
    schema = f"{pairs.schema.toNullable().toDDL()}, {added_fields}"
    to_batch = make_batch_builder(schema)

    def compute_diffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch["shingles"], batch["leader_shingles"]
            changes = [
                np.setxor1d(left.values, right.values, True).tobytes()
                for left, right in zip(*sides)
            ]
            yield to_batch(
                [
                    *batch.select(passthrough_columns).columns,
                    *(side.value_lengths() for side in sides),
                    changes,
                ]
            )

    with_shingles = lookup(pairs, sets, ["set_id"], "inner")
    with_leader_shingles = lookup_evenly(
        with_shingles,
        sets.toDF("leader", "leader_id", "leader_shingles"),
        ["leader"],
        pairs,
        "inner",
    )
    return store(with_leader_shingles.mapInArrow(compute_diffs, schema)).rows


def _symmetric_difference_size() -> Column:
    return F.expr("octet_length(changes) DIV 8")


def _is_linked(threshold: Threshold) -> Column:
    return threshold.links(
        F.col("size"), F.col("leader_size"), _symmetric_difference_size()
    )


def _filter_linked_pairs(diffs: DataFrame, threshold: Threshold) -> DataFrame:
    linked = diffs.where(_is_linked(threshold)).select(
        "doc_id", "leader_id", "size", "leader_size", _symmetric_difference_size()
    )
    return linked.toDF("doc_id", "other_id", "size", "other_size", "differing")


def _derive_follower_links(
    followers: DataFrame,
    candidate_diffs: DataFrame,
    settings: JaccardSettings,
    every_link: bool,
) -> DataFrame:
    """Find links between followers and their leader's candidates, using only each side's diff from the leader."""
    threshold = Threshold.of(settings.threshold)

    def derive_links(tiles: pa.RecordBatch, group_ids: np.ndarray) -> Iterator[list]:
        offsets = lengths_to_offsets(
            np.bincount(
                2 * group_ids + tiles["is_answer"].to_numpy(),
                minlength=2 * group_ids[-1] + 2,
            )
        )
        ids = tiles["doc_id"].to_numpy()
        sizes = tiles["size"].to_numpy()
        for start, middle, end in zip(offsets[::2], offsets[1::2], offsets[2::2]):
            if start < middle < end:
                follower_rows, candidate_rows = slice(start, middle), slice(middle, end)
                changes = (
                    from_binary(tiles["changes"][side], np.int64)
                    for side in (follower_rows, candidate_rows)
                )
                diff_sizes = derive_difference_sizes(*changes)
                is_linked = threshold.links(
                    sizes[follower_rows, None], sizes[candidate_rows], diff_sizes
                )
                rows, columns = np.nonzero(
                    is_linked if every_link else find_spanning_forest(is_linked)
                )
                left, right = start + rows, middle + columns
                yield [
                    ids[left],
                    ids[right],
                    sizes[left],
                    sizes[right],
                    diff_sizes[rows, columns],
                ]

    join_keys = ["leader", "core"]
    sides = (
        side.select(
            *join_keys,
            "doc_id",
            "size",
            "changes",
            F.lit(is_candidate).alias("is_answer"),
        )
        for is_candidate, side in enumerate([followers, candidate_diffs])
    )
    tiles = DataFrame.union(*assign_join_tiles(*sides, join_keys, settings.tile_rows))
    return map_groups(tiles, [*join_keys, "tile"], ["is_answer"], derive_links, _LINKS)
