"""Candidate pair generation for similarity joins by character overlap, with full recall even at low thresholds.

The number of matching characters in two texts is bounded by their character multiset intersection. Each occurrence
of a character is therefore a separate token: the second "e" differs from the first. An alphabet has too few tokens
for a join on them to be selective. Instead, each group's texts are joined in tiles of bounded size, where checking a
pair of compatible lengths takes a few operations on one machine word, and only the pairs that pass become rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pricelens.operators.joins import assign_join_tiles
from pricelens.workspace import materialize, get_shuffle_partitions

# Prevents floating-point rounding from rejecting a pair that meets a bound exactly.
EPSILON = 1e-9
# Number of 64-bit words in a text's token bitmask. Bit collisions only loosen the bound.
MASK_WORDS = 4
TILE_ROWS = 1 << 16
# Small enough to fit in the CPU cache.
PAIRS_PER_BATCH = 1 << 15

# Parallel arrays of probe indices and candidate indices.
Pairs = tuple[np.ndarray, np.ndarray]


class Tile:
    """A block of one group's ``probes`` and ``candidates``. Minimum scores (``floors``) may be raised mid-iteration."""

    def __init__(self, probes: pa.Table, candidates: pa.Table):
        self.probes = probes["probe"].combine_chunks()
        self.candidates = candidates["candidate"].combine_chunks()
        self.floors = probes["floor"].to_numpy().copy()
        self._min_unmatched = probes["min_unmatched"].to_numpy()

    def pairs(self) -> Iterator[Pairs]:
        """Yield bounded batches of pairs where neither text has more unmatched tokens than the minimum score allows."""
        probe_lengths, candidate_lengths = (
            pc.utf8_length(texts).to_numpy() for texts in (self.probes, self.candidates)
        )
        probe_masks, candidate_masks = _build_bitmasks(self.probes, self.candidates)
        lengths, counts = np.unique(candidate_lengths, return_counts=True)
        for length in lengths[np.argsort(-counts)]:
            min_overlap = np.ceil(
                (probe_lengths + length) * self.floors / 2 - EPSILON
            ).astype(np.int64)
            slack = probe_slack, candidate_slack = (
                probe_lengths - min_overlap,
                length - min_overlap,
            )
            eligible_probes = np.flatnonzero(
                (np.minimum(*slack) >= 0) & (np.maximum(*slack) >= self._min_unmatched)
            )
            eligible_candidates = np.flatnonzero(candidate_lengths == length)
            for rows, columns in _filter_pairs_by_bitmask(
                ~probe_masks[0, eligible_probes],
                candidate_masks[0, eligible_candidates],
                candidate_slack[eligible_probes],
            ):
                probe_idx = eligible_probes[rows]
                candidate_idx = eligible_candidates[columns]
                probe_bits = probe_masks.take(probe_idx, axis=1)
                candidate_bits = candidate_masks.take(candidate_idx, axis=1)
                within_slack = (
                    _popcount(probe_bits & ~candidate_bits) <= probe_slack[probe_idx]
                ) & (
                    _popcount(candidate_bits & ~probe_bits)
                    <= candidate_slack[probe_idx]
                )
                yield probe_idx[within_slack], candidate_idx[within_slack]


class CharacterIndex:
    """Distinct probes, each with a minimum score (``floor``), and candidates, tiled per ``within`` group.

    If a probe has ``min_unmatched``, pairs in which both texts have fewer unmatched characters may be skipped.
    """

    def __init__(
        self, probes: DataFrame, candidates: DataFrame, within: Sequence[str] = ()
    ):
        if "min_unmatched" not in probes.columns:
            probes = probes.withColumn("min_unmatched", F.lit(0))
        probes = probes.withColumn("floor", F.col("floor").cast("double")).dropna(
            subset=[*within, "probe"]
        )
        sides = probes, candidates.select(*within, "candidate").dropna()
        keyed = (materialize(side.withColumn("_all", F.lit(True))) for side in sides)
        self._sought, self._offered = (
            side.drop("_all")
            for side in assign_join_tiles(*keyed, within or ["_all"], TILE_ROWS)
        )
        self._key = [*within, "tile"]

    def meetings(self) -> DataFrame:
        """Return one row per probe and ``tile`` in which it is compared with candidates."""
        return self._sought

    def possible_pairs(
        self, select_pairs: Callable[[Tile], Iterable[Pairs]] = Tile.pairs
    ) -> DataFrame:
        """Join each probe to every ``candidate`` that could reach its ``floor``, or to those from ``select_pairs``."""
        tiled_probes = self.meetings()
        num_partitions = get_shuffle_partitions(self._sought.sparkSession)
        passthrough_cols = tiled_probes.drop("tile", "min_unmatched", "floor").columns
        schema = tiled_probes.select(
            *passthrough_cols, F.col("probe").alias("candidate"), "floor"
        ).schema
        arrow_schema = to_arrow_schema(schema)

        def join_tile(probes: pa.Table, candidates: pa.Table) -> pa.Table:
            if not (len(probes) and len(candidates)):
                return arrow_schema.empty_table()
            tile = Tile(probes, candidates)
            probe_idx, candidate_idx = np.hstack(
                [np.empty((2, 0), np.intp), *select_pairs(tile)]
            )
            probe_arrays = probes.select(passthrough_cols).take(probe_idx).columns
            return pa.table(
                [
                    *probe_arrays,
                    tile.candidates.take(candidate_idx),
                    tile.floors[probe_idx],
                ],
                schema=arrow_schema,
            )

        # The texts are small but CPU-intensive to compare, so their partitions must not be coalesced by size.
        left, right = (
            side.repartition(num_partitions, *self._key).groupBy(self._key)
            for side in (tiled_probes, self._offered)
        )
        return left.cogroup(right).applyInArrow(join_tile, schema)


def _build_bitmasks(probes: pa.Array, candidates: pa.Array) -> list[np.ndarray]:
    """Build each side's bitmasks, one row per 64-bit word. Word 0 holds the tokens most often only in the candidate."""
    texts = [*probes.to_pylist(), *candidates.to_pylist()]
    text_idx = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    characters = np.sort(
        text_idx << 21 | np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    )
    positions = np.arange(len(text_idx))
    occurrence_idx = positions - np.maximum.accumulate(
        positions * (np.diff(characters, prepend=-1) != 0)
    )
    encoded = pa.array(
        occurrence_idx << 21 | characters & (1 << 21) - 1
    ).dictionary_encode()
    tokens = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    probe_counts, candidate_counts = (
        np.bincount(side, minlength=vocab_size)
        for side in np.split(tokens, [text_idx.searchsorted(len(probes))])
    )
    ranks = np.argsort(
        np.argsort(candidate_counts * (probe_counts - len(probes)), kind="stable")
    )
    bits = np.zeros((len(texts), 64 * MASK_WORDS), bool)
    bits[
        text_idx,
        np.where(ranks < 64, ranks, 64 + ranks % (64 * MASK_WORDS - 64))[tokens],
    ] = True
    return [
        side.T.copy()
        for side in np.split(np.packbits(bits, axis=1).view(np.uint64), [len(probes)])
    ]


def _popcount(masks: np.ndarray) -> np.ndarray:
    return np.bitwise_count(masks).sum(axis=0, dtype=np.uint16)


def _filter_pairs_by_bitmask(
    inverted_probe_masks: np.ndarray, candidate_masks: np.ndarray, slack: np.ndarray
) -> Iterator[Pairs]:
    """Yield batches of pairs in which the probe lacks at most ``slack`` of the candidate's set bits."""
    batch_size = max(1, PAIRS_PER_BATCH // len(candidate_masks))
    slack = np.minimum(slack, 64).astype(np.uint8)
    pair_indices, count = [], 0
    for start in range(0, len(inverted_probe_masks), batch_size):
        batch = slice(start, start + batch_size)
        within_slack = (
            np.bitwise_count(inverted_probe_masks[batch, None] & candidate_masks)
            <= slack[batch, None]
        )
        pair_indices.append(
            within_slack.ravel().nonzero()[0] + start * len(candidate_masks)
        )
        if (count := count + len(pair_indices[-1])) >= PAIRS_PER_BATCH // 2 or (
            count and batch.stop >= len(inverted_probe_masks)
        ):
            yield np.divmod(np.concatenate(pair_indices), len(candidate_masks))
            pair_indices, count = [], 0
