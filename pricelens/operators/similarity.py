"""Fuzzy joins that match each string to its most similar candidate without scoring all pairs.

Similarity is Ratcliff/Obershelp: twice the number of matched characters divided by the sum of both lengths.
Spark has no such function, so pairs that remain after pruning are scored with ``difflib`` in Arrow batches.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.character_join import EPSILON, CharacterIndex, Pairs, Tile
from pricelens.operators.joins import lookup
from pricelens.operators.ordering import top_per_group
from pricelens.settings import SIMILARITY_CUTOFF
from pricelens.workspace import get_total_cores, materialize

# Number of character histogram bins. Collisions only loosen the upper bound on a score.
HISTOGRAM_BINS = 128
# Candidates are broadcast only if their strings and histograms fit within this size.
MAX_BROADCAST_BYTES = 32 << 20
# Grouped search is exact at or above this similarity. Below it, blocking uses n-grams of these sizes.
CLOSE, GRAM_SIZES = 0.9, (4, 9)
# Generating all single-character deletions is quadratic in length, so longer probes go straight to the tiled join.
MAX_TYPO_MATCH_LENGTH = 200
# Common subsequences are computed on a prefix of this length. All remaining characters count as matched.
_WORD_BITS = 64


def _similarity_ratio(candidate: str, probe: str) -> float:
    return SequenceMatcher(None, candidate, probe, autojunk=False).ratio()


def _char_histogram(text: str) -> np.ndarray:
    return np.bincount(
        [ord(char) % HISTOGRAM_BINS for char in text] or [0], minlength=HISTOGRAM_BINS
    )


def find_closest_match(
    probes: DataFrame,
    candidates: DataFrame,
    cutoff: float = SIMILARITY_CUTOFF,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the ``candidate`` most similar to each row's ``probe``, and its ``score``.

    Both are null if no candidate reaches ``cutoff``; ties go to the lexicographically greatest candidate. The
    result is exact. Candidates are broadcast if they fit in ``max_broadcast_bytes``, and joined otherwise.
    """
    candidates = candidates.select("candidate").dropna()
    size_bytes = (
        candidates.agg(F.sum(F.octet_length("candidate") + 8 * HISTOGRAM_BINS)).first()[
            0
        ]
        or 0
    )
    if size_bytes > max_broadcast_bytes:
        matches = find_closest_by_join(
            probes.select("probe").dropna().distinct(), candidates, cutoff
        )
        return lookup(probes, matches, ["probe"])
    match_udf = _make_closest_match_udf(
        sorted({name for (name,) in candidates.collect()}), cutoff
    )
    return (
        _repartition_for_scoring(probes)
        .withColumn("_match", match_udf("probe"))
        .select(*probes.columns, "_match.*")
    )


def find_closest_by_join(
    probes: DataFrame, candidates: DataFrame, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Return the exact best ``candidate`` and ``score`` for each probe with a match. Probes must be distinct.

    A join on deletion variants resolves probes that are one typo away from their match. The rest go through a
    tiled join, where a higher existing score prunes more candidates.
    """
    index = GramIndex(probes, candidates.select("candidate").distinct(), [], GRAM_SIZES)
    return index.named(index.best_from(cutoff))


def _select_best_pairs(
    probes: pa.Array,
    candidates: pa.Array,
    min_scores: np.ndarray,
    batches: Iterable[Pairs],
) -> Pairs:
    """Return each probe's best pair that reaches its minimum score, raising ``min_scores`` in place to that pair's score.

    Each batch is processed in descending order of upper bound, skipping pairs that can't beat the current best.
    """
    upper_bound_fn = _make_upper_bound_fn(probes, candidates)
    best = {}
    probes = probes.to_pylist()
    candidates = candidates.to_pylist()
    for pairs in batches:
        upper_bounds = upper_bound_fn(*pairs)
        viable_idx = np.flatnonzero(upper_bounds >= min_scores[pairs[0]])
        viable_idx = viable_idx[np.argsort(-upper_bounds[viable_idx])]
        for probe_idx, candidate_idx, upper_bound in zip(
            *(column[viable_idx].tolist() for column in (*pairs, upper_bounds))
        ):
            name = candidates[candidate_idx]
            current_best = (
                min_scores[probe_idx],
                candidates[best[probe_idx]] if probe_idx in best else "",
            )
            if (upper_bound, name) >= current_best and (
                (score := _similarity_ratio(name, probes[probe_idx])),
                name,
            ) >= current_best:
                min_scores[probe_idx], best[probe_idx] = score, candidate_idx
    return np.fromiter(best, np.intp), np.fromiter(best.values(), np.intp)


def _best_pairs_in_tile(tile: Tile) -> list[Pairs]:
    return [_select_best_pairs(tile.probes, tile.candidates, tile.floors, tile.pairs())]


def _best_pairs_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the best pair for each probe in each batch."""
    for batch in batches:
        probe_ids, first_idx, inverse_idx = np.unique(
            batch["probe_id"].to_numpy(), return_index=True, return_inverse=True
        )
        candidates = batch["candidate"]
        min_scores = batch["floor"].to_numpy()[first_idx]
        probe_idx, candidate_idx = _select_best_pairs(
            batch["probe"].take(first_idx),
            candidates,
            min_scores,
            [(inverse_idx, np.arange(len(batch)))],
        )
        columns = [
            probe_ids[probe_idx],
            candidates.take(candidate_idx),
            min_scores[probe_idx],
        ]
        yield pa.record_batch(columns, ["probe_id", "candidate", "score"])


def score_upper_bounds(probes: pa.Array, candidates: pa.Array) -> np.ndarray:
    """Return an upper bound on each pair's score, using the fact that matched characters form a common subsequence."""
    probes = probes.dictionary_encode()
    candidates = candidates.dictionary_encode()
    upper_bound_fn = _make_upper_bound_fn(probes.dictionary, candidates.dictionary)
    return upper_bound_fn(probes.indices.to_numpy(), candidates.indices.to_numpy())


def _make_upper_bound_fn(
    probes: pa.Array, candidates: pa.Array
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that maps pairs of probe and candidate indices to their ``score_upper_bounds``.

    The longest common subsequence (LCS) computation is vectorized, with one machine word per pair (Hyyrö, "Bit-parallel
    LCS-length computation revisited", 2004).
    """
    (probe_bins, probe_lengths), (candidate_bins, candidate_lengths) = (
        _encode_prefix_bins(probes),
        _encode_prefix_bins(candidates),
    )
    match_masks = np.zeros((len(probe_lengths), HISTOGRAM_BINS + 1), np.uint64)
    for position, bins in enumerate(probe_bins):
        match_masks[np.arange(len(bins)), bins] |= np.uint64(1 << position)
    match_masks[:, HISTOGRAM_BINS] = 0

    def compute_upper_bounds(
        probe_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        lengths = np.array([probe_lengths[probe_idx], candidate_lengths[candidate_idx]])
        unmatched_bits = np.full(len(probe_idx), ~np.uint64(0))
        row_offsets = probe_idx.astype(np.intp) * match_masks.shape[1]
        for bins in candidate_bins[: lengths[1].max(initial=0)]:
            match_bits = unmatched_bits & match_masks.take(
                row_offsets + bins.take(candidate_idx, mode="clip"), mode="clip"
            )
            unmatched_bits = (unmatched_bits + match_bits) | (
                unmatched_bits - match_bits
            )
        match_counts = np.bitwise_count(~unmatched_bits) + np.maximum(
            lengths - _WORD_BITS, 0
        ).sum(axis=0)
        return np.divide(
            2 * match_counts,
            lengths.sum(axis=0),
            out=np.ones(len(probe_idx)),
            where=lengths.any(axis=0),
        )

    return compute_upper_bounds


def _encode_prefix_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (position, string) matrix of prefix character bins, padded with a sentinel bin, and the string lengths."""
    lengths = pc.utf8_length(texts).to_numpy()
    width = min(lengths.max(initial=1), _WORD_BITS)
    code_points = (
        np.array(texts.to_numpy(zero_copy_only=False), f"U{width}")
        .view(np.uint32)
        .reshape(-1, width)
        .T
    )
    bins = np.where(
        np.arange(width)[:, None] < lengths,
        code_points % HISTOGRAM_BINS,
        HISTOGRAM_BINS,
    )
    return bins.astype(np.uint8, order="C"), lengths


def find_best_match_in_group(
    probes: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    cutoff: float = SIMILARITY_CUTOFF,
) -> DataFrame:
    """Return each probe's best ``candidate`` within its group, with the exact ``score``. Both inputs must be distinct.

    The search is exact for similarities of ``CLOSE`` or more. Only probes without a close match fall back to blocking
    on their rarest n-grams, so between ``cutoff`` and ``CLOSE`` a probe may get a suboptimal candidate or no row.
    """
    index = GramIndex(probes, candidates, group_cols, GRAM_SIZES)
    close_matches = materialize(index.best_from(max(cutoff, CLOSE)))
    return index.named(
        close_matches.union(
            index.best_of(index.likely_pairs(cutoff, settled=close_matches))
        )
    )


class GramIndex:
    """An index that assigns IDs to probes and candidates and pairs them by deletion variants, n-grams or characters.

    Each string has dozens of variants and n-grams, so only hashes and IDs are shuffled and the strings are joined back
    at the end. These pairs have a ``probe_id``, a ``candidate_id``, and a ``floor`` (the minimum accepted score).
    """

    def __init__(
        self,
        probes: DataFrame,
        candidates: DataFrame,
        group_cols: Sequence[str],
        ngram_sizes: Sequence[int],
    ):
        self.within = list(group_cols)
        self._sizes = ngram_sizes
        self.probes, self.candidates = self._with_ids(probes, "probe"), self._with_ids(
            candidates, "candidate"
        )

    def _with_ids(self, df: DataFrame, text_col: str) -> DataFrame:
        partitioned_df = df.repartition(
            get_total_cores(df.sparkSession), *self.within, text_col
        )
        return materialize(
            partitioned_df.select(
                *self.within,
                text_col,
                F.monotonically_increasing_id().alias(f"{text_col}_id"),
            )
        )

    def named(self, best_matches: DataFrame) -> DataFrame:
        """Join ``best_matches`` back to the probes, returning the group columns, ``probe``, ``candidate`` and ``score``."""
        return self.probes.join(best_matches, "probe_id").select(
            *self.within, "probe", "best.candidate", "best.score"
        )

    def best_from(self, min_score: float) -> DataFrame:
        """Return each probe's exact ``best`` score and candidate, if the score reaches ``min_score``.

        Any pair missed by ``near_pairs`` has at least two unmatched characters in one string. At best the candidate is
        the probe with two insertions, so a probe that already has a better match needs no further search.
        """
        near_matches = materialize(self.best_of(self.near_pairs(min_score)))
        length = F.length("probe")
        min_scores = self.probes.join(near_matches, "probe_id", "left").withColumn(
            "floor", F.greatest("best.score", F.lit(min_score))
        )
        min_scores = min_scores.withColumn(
            "min_unmatched", F.when(length <= MAX_TYPO_MATCH_LENGTH, 2).otherwise(0)
        )
        unresolved_probes = min_scores.where(
            2 * length
            >= (2 * length + F.col("min_unmatched")) * F.col("floor") - EPSILON
        )
        tile_matches = self.possible_pairs(
            unresolved_probes.select("probe_id", "floor", "min_unmatched")
        )
        return _best_per_probe(
            near_matches.select("probe_id", "best.*").union(
                tile_matches.select("probe_id", "floor", "candidate")
            )
        )

    def near_pairs(self, min_score: float) -> DataFrame:
        """Return pairs that are equal after deleting up to one character each, or the probe's leading or trailing words."""
        probes = self.probes.where(F.length("probe") <= MAX_TYPO_MATCH_LENGTH)
        candidates = self.candidates.where(
            F.length("candidate") <= MAX_TYPO_MATCH_LENGTH + 1
        )
        deletion_variant = F.concat("head", "tail")
        variants = F.when(
            F.col("dropped") == " ", F.array(deletion_variant, "head", "tail")
        ).otherwise(F.array(deletion_variant))
        probe_variants = _deletion_splits(probes, "probe").withColumn(
            "spelling", F.explode(variants)
        )
        candidate_variants = _deletion_splits(candidates, "candidate").withColumn(
            "spelling", deletion_variant
        )
        token = F.xxhash64(*self.within, "spelling").alias("token")
        pairs = (
            probe_variants.select("probe_id", token)
            .hint("merge")
            .join(candidate_variants.select("candidate_id", token), "token")
        )
        return pairs.select(
            "probe_id", "candidate_id", F.lit(min_score).alias("floor")
        ).distinct()

    def _grams(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode strings into hashed n-grams, padding them so every character appears in equally many of each ``size``."""

        def extract_ngrams(size: int) -> Column:
            padding = F.lit("|" * (size - 1))
            return F.regexp_extract_all(
                F.concat(padding, text_col, padding), F.lit(f"(?s)(?=(.{{{size}}})).")
            )

        id_col = f"{text_col}_id"
        ngram_arrays = F.array(*map(extract_ngrams, self._sizes))
        ngrams_by_size = df.select(
            *self.within, id_col, F.explode(ngram_arrays).alias("grams")
        )
        ngrams = ngrams_by_size.select(
            *self.within, id_col, F.explode("grams").alias("gram")
        )
        return ngrams.select(
            id_col,
            F.length("gram").alias("size"),
            F.xxhash64(*self.within, "gram").alias("token"),
        )

    def likely_pairs(
        self, min_score: float, settled: DataFrame | None = None
    ) -> DataFrame:
        """Pair each probe not in ``settled`` with the candidates that contain its rarest n-gram of each size."""
        probes = (
            self.probes
            if settled is None
            else _repartition_for_scoring(
                self.probes.join(settled, "probe_id", "left_anti")
            )
        )
        # Spark's size estimates ignore the row growth from explode, so the join hints prevent a broadcast.
        candidate_ngrams = (
            self._grams(self.candidates, "candidate").drop("size").repartition("token")
        )
        probe_ngrams = self._grams(probes, "probe")
        shared_ngrams = candidate_ngrams.join(
            probe_ngrams.select("token").distinct().hint("shuffle_hash"), "token"
        )
        # The count reads the same columns as the final join, so Spark can reuse the n-gram shuffle for both.
        ngram_counts = shared_ngrams.groupBy("token").agg(
            F.expr("count_if(candidate_id >= 0) AS holders")
        )
        probe_ngram_counts = probe_ngrams.hint("merge").join(ngram_counts, "token")
        rarest_ngrams = top_per_group(
            probe_ngram_counts, ["probe_id", "size"], ["holders", "token"], 1, "place"
        ).hint("shuffle_hash")
        return (
            candidate_ngrams.join(rarest_ngrams, "token")
            .select("probe_id", "candidate_id", F.lit(min_score).alias("floor"))
            .distinct()
        )

    def possible_pairs(self, min_scores: DataFrame) -> DataFrame:
        """Return the best ``candidate`` per tile for each probe in ``min_scores``, with ``floor`` raised to its score."""
        index = CharacterIndex(
            self.probes.join(min_scores, "probe_id"), self.candidates, self.within
        )
        return index.possible_pairs(_best_pairs_in_tile)

    def best_of(self, pairs: DataFrame) -> DataFrame:
        """Return each probe's ``best`` score and candidate among the pairs that score at least their ``floor``."""
        joined_df = lookup(pairs, self.probes, ["probe_id"], "inner")
        joined_df = lookup(
            joined_df, self.candidates, ["candidate_id", *self.within], "inner"
        )
        text_pairs = joined_df.selectExpr(
            "probe_id", "probe", "candidate", "double(floor) AS floor"
        )
        sorted_pairs = text_pairs.repartition(
            get_total_cores(pairs.sparkSession), "probe_id"
        ).sortWithinPartitions("probe_id")
        return _best_per_probe(
            sorted_pairs.mapInArrow(
                _best_pairs_per_batch, "probe_id long, candidate string, score double"
            )
        )


def _deletion_splits(df: DataFrame, text_col: str) -> DataFrame:
    """Split strings into ``head`` and ``tail`` around each ``dropped`` character, plus a row with the full string as head."""
    positions = df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    )
    split_exprs = (
        f"left({text_col}, place) AS head",
        f"substr({text_col}, place + 2) AS tail",
    )
    return positions.selectExpr(
        *df.columns, *split_exprs, f"substr({text_col}, place + 1, 1) AS dropped"
    )


def _best_per_probe(scored_pairs: DataFrame) -> DataFrame:
    return scored_pairs.groupBy("probe_id").agg(
        F.max(F.struct("score", "candidate")).alias("best")
    )


def _repartition_for_scoring(df: DataFrame) -> DataFrame:
    """Use one partition per core. Rows are small but CPU-intensive to score, so partitions must not be coalesced by size."""
    return df.repartition(get_total_cores(df.sparkSession))


def _make_closest_match_udf(candidates: list[str], cutoff: float):
    """Build a UDF that scores candidates by descending upper bound and stops once none can beat the best match."""

    @F.pandas_udf("candidate string, score double")
    def match_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        histograms = np.array([_char_histogram(name) for name in candidates]).reshape(
            -1, HISTOGRAM_BINS
        )
        lengths = np.array([len(name) for name in candidates])

        def find_best_match(probe: str) -> tuple:
            upper_bounds = (
                2
                * np.minimum(histograms, _char_histogram(probe)).sum(axis=1)
                / np.maximum(lengths + len(probe), 1)
            )
            best = None
            for idx in np.argsort(-upper_bounds):
                if upper_bounds[idx] < (best[0] if best else cutoff):
                    break
                scored_candidate = (
                    _similarity_ratio(candidates[idx], probe),
                    candidates[idx],
                )
                if scored_candidate[0] >= cutoff and (
                    best is None or scored_candidate > best
                ):
                    best = scored_candidate
            return best or (None, None)

        for batch in batches:
            matches = [
                (None, None) if probe is None else find_best_match(probe)
                for probe in batch
            ]
            yield pd.DataFrame(matches, columns=["score", "candidate"])[
                ["candidate", "score"]
            ]

    # Prevent the optimizer from evaluating the UDF a second time in a pushed-down filter.
    return match_batches.asNondeterministic()
