"""Importance resampling of documents to match the word n-gram distribution of a target corpus.

See Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling" (2023).
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.arrays import (
    lengths_to_offsets,
    expand_segments,
    from_binary,
    segment_sums,
)
from pricelens.llm.frames import select_id_and_text, map_texts, store
from pricelens.llm.selection import composite_key, kth_key
from pricelens.operators.ordering import add_row_numbers
from pricelens.workspace import run_concurrently

# Store logarithms as fixed-point integers (thousandths) so that sums are exact in any order.
FIXED_POINT_SCALE = 1000

_SPACE = ord(" ")
# Byte lookup table: lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps the rest to a space.
_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else _SPACE
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)
# CRC-32 lookup table: the value to XOR into the register for each low byte shifted out.
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32
)
_LONG_SPAN_BYTES = 64


@dataclass(frozen=True)
class ResamplingSettings:
    """Resampling parameters. Features are n-grams of 1 to ``longest_run`` words, hashed into ``buckets``.

    ``share`` is the fraction of documents with at least ``min_words`` words to sample, with the sample size rounded
    down. ``seed`` makes the sample reproducible.
    """

    longest_run: int = 2
    buckets: int = 10_000
    min_words: int = 20
    share: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if self.longest_run < 1 or self.buckets < 1 or not 0 <= self.share <= 1:
            raise ValueError(
                f"Runs and buckets must be positive, and the share from 0 to 1, not {self}."
            )


def resample(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    The weight is the text's log-likelihood ratio under the bucket frequencies of ``target`` versus ``docs``. The
    score adds Gumbel noise, so taking the top scores gives a weighted sample without replacement. A selection
    algorithm finds the cutoff score, so only rows within the cutoff are sorted. Ties go to the smaller id.

    Words are sequences of digits, letters and non-ASCII characters, with A to Z lowercased. Texts that are null or
    have no words get weight 0. Rows with a null id get a weight but no score, and are not counted as eligible or
    sampled. Duplicate rows count separately and get consecutive ranks. An empty target gives a uniform bucket
    distribution, empty input returns no rows, and other columns are ignored. Texts are never split or truncated, and
    each needs about 15 times its size in memory.
    """
    texts = select_id_and_text(docs)
    count_jobs = (lambda df=df: bucket_counts(df, settings) for df in (target, texts))
    log_ratios = bucket_log_ratios(*run_concurrently(docs.sparkSession, *count_jobs))

    def compute_weights(batch: pa.RecordBatch) -> Iterator[list]:
        ngram_stats = [
            (np.diff(offsets), segment_sums(log_ratios[buckets], offsets))
            for buckets, offsets in _hash_ngrams(batch, settings)
        ]
        ngram_counts, weights = zip(*ngram_stats)
        yield [batch["doc_id"], ngram_counts[0], sum(ngram_counts), sum(weights)]

    weighted_df = map_texts(
        texts,
        compute_weights,
        "doc_id long, n_words long, n_features long, weight long",
    )
    scored_df = store(
        weighted_df.withColumn("score", F.col("weight") + _gumbel_noise(settings.seed))
    ).rows
    return _with_ranks(scored_df, settings)


def filter_resampled_documents(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Filter ``docs`` to the ids sampled by ``resample``, preserving all columns."""
    return docs.join(
        resample(docs, target, settings).filter("rank IS NOT NULL"),
        "doc_id",
        "left_semi",
    )


def bucket_counts(df: DataFrame, settings: ResamplingSettings) -> np.ndarray:
    """Count the features in each hash bucket across all texts. Each batch is pre-aggregated before the shuffle."""

    def count_features(batch: pa.RecordBatch) -> Iterator[list]:
        counts = sum(
            np.bincount(buckets, minlength=settings.buckets)
            for buckets, _ in _hash_ngrams(batch, settings)
        )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_texts(
        df.select(F.col("text").cast("string")),
        count_features,
        "bucket long, features long",
    )
    buckets, feature_counts = (
        partial_counts.groupBy("bucket").sum("features").toArrow().columns
    )
    counts = np.zeros(settings.buckets, np.int64)
    counts[buckets.to_numpy()] = feature_counts.to_numpy()
    return counts


def bucket_log_ratios(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to source frequency, with add-one smoothing."""
    target, source = target + 1, source + 1
    ratios = target * float(source.sum()) / (source * float(target.sum()))
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def _with_ranks(scored_df: DataFrame, settings: ResamplingSettings) -> DataFrame:
    sort_cols = ["minus_score", "doc_id"]
    keyed_df = scored_df.withColumn("minus_score", -F.col("score"))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= settings.min_words)
    unranked_cols = [*scored_df.columns, F.lit(None).cast("long").alias("rank")]
    sample_size = math.floor(
        keyed_df.filter(is_eligible).count()
        * Fraction(settings.share).limit_denominator(10**9)
    )
    if not sample_size:
        return scored_df.select(*unranked_cols)
    within_cutoff = is_eligible & (
        composite_key(sort_cols)
        <= composite_key(
            sort_cols,
            kth_key(keyed_df.filter(is_eligible).select(*sort_cols), sample_size),
        )
    )
    # Duplicate rows can tie on the cutoff key, so only rank rows up to the sample size.
    rank = F.when(F.col("place") <= sample_size, F.col("place")).alias("rank")
    ranked_df = add_row_numbers(
        keyed_df.filter(within_cutoff), sort_cols, "place"
    ).select(*scored_df.columns, rank)
    return ranked_df.union(keyed_df.filter(~within_cutoff).select(*unranked_cols))


def _hash_ngrams(
    batch: pa.RecordBatch, settings: ResamplingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash buckets and per-text offsets for each n from 1 to ``longest_run``."""
    terminated = pc.binary_join_element_wise(
        batch["text"].cast(pa.string()).fill_null(""), "", " "
    )
    content, byte_offsets = from_binary(terminated, np.uint8)
    content = _NORMALIZATION_TABLE[content]
    in_word = content != _SPACE
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_offsets = np.searchsorted(starts, byte_offsets)
    yield _crc32(content, starts, ends - starts) % settings.buckets, word_offsets
    if settings.longest_run > 1:
        # Keep exactly one space after each word so that every n-gram is a contiguous byte span.
        in_word[ends] = True
        content = content[in_word]
        starts = lengths_to_offsets(ends - starts + 1)
    for n in range(2, settings.longest_run + 1):
        text_idx, positions = expand_segments(
            ngram_counts := np.maximum(np.diff(word_offsets) - n + 1, 0)
        )
        first_word_idx = word_offsets[text_idx] + positions
        lengths = starts[first_word_idx + n] - 1 - starts[first_word_idx]
        yield _crc32(
            content, starts[first_word_idx], lengths
        ) % settings.buckets, lengths_to_offsets(ngram_counts)


def _crc32(content: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute each span's CRC-32. Short spans are sorted by length and processed together, one byte per step."""
    capped_lengths = np.minimum(lengths, _LONG_SPAN_BYTES).astype(np.uint8)
    order = np.argsort(capped_lengths, kind="stable")
    cum_counts = np.bincount(capped_lengths, minlength=_LONG_SPAN_BYTES + 1).cumsum()
    short_idx, long_idx = np.split(order, [cum_counts[_LONG_SPAN_BYTES - 1]])
    short_starts = starts[short_idx]
    registers = np.full(len(short_idx), 0xFFFFFFFF, np.uint32)
    for offset, num_done in enumerate(cum_counts[cum_counts < len(short_idx)]):
        active = registers[num_done:]
        active[:] = _CRC_TABLE.take(
            active.astype(np.uint8) ^ content[offset:].take(short_starts[num_done:])
        ) ^ active >> np.uint32(8)
    checksums = np.empty(len(order), np.int64)
    checksums[short_idx] = ~registers
    checksums[long_idx] = [
        zlib.crc32(content[start : start + size])
        for start, size in zip(starts[long_idx], lengths[long_idx])
    ]
    return checksums
