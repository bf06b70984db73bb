"""Per-language trigram models of a corpus, with interpolated modified Kneser-Ney smoothing.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).

Texts are deduplicated before counting and scored leave-one-out. A singleton n-gram is therefore looked up only by the
text that contains it, which can infer its count, so singletons can be omitted from the model without loss.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    is_run_start,
    segment_sums,
    sort_hashes,
)
from pricelens.llm.exchange import (
    BLOCKS,
    ShardExchange,
    decoded,
    encoded,
    stack_columns,
)
from pricelens.llm.frames import (
    TEXT_BYTES_PER_SHARD,
    make_batch_builder,
    map_texts,
    scratch_tables,
    split_by_digest_membership,
)
from pricelens.llm.hash_arrays import HashArrays
from pricelens.llm.words import Words
from pricelens.workspace import get_total_cores

# Words are encoded as 40 bits of their hash, with 0 reserved for the text boundary token.
_WORD_SHIFT, _EDGE = np.uint64(24), np.uint64(0)
# Bits that distinguish keys within a shard. About one lookup in a million hits a wrong entry, at any corpus size.
_KEY_BITS_IN_SHARD = 40
# An entry holds an n-gram's Kneser-Ney count and its context statistics: the sum of its extensions' counts, the sum of
# those above 1, and how many equal 2 and exceed 2. During counting, unigram entries also carry their language.
_ENTRY_WIDTH = 5
# For each order, the key of the entry holding the number of n-grams with a count of 1, 2, 3 and 4.
_COUNT_OF_COUNTS_KEYS = mix64(np.arange(1, 4, dtype=np.uint64) * GOLDEN_GAMMA)


def language_key() -> Column:
    """Return the model's hashed language key column. A null ``lang`` is treated as a separate language."""
    return F.xxhash64(F.col("lang").cast("string"), F.lit(0)).alias("language")


def _key(language: np.ndarray, *words: np.ndarray) -> np.ndarray:
    """Compute n-gram keys. Multiplication mixes well enough, as words are already hashed and only high bits are used."""
    return reduce(
        lambda acc, word: (acc + word) * GOLDEN_GAMMA, reversed(words), language
    )


def _truncate_keys(keys: np.ndarray, shards: int) -> np.ndarray:
    return keys & ~np.uint64(
        (1 << max(64 - _KEY_BITS_IN_SHARD - shards.bit_length(), 0)) - 1
    )


class Trigrams(NamedTuple):
    """Each word and end-of-text token in a batch, with its language and the two preceding words."""

    language: np.ndarray
    first: np.ndarray
    second: np.ndarray
    third: np.ndarray

    @classmethod
    def of(cls, words: Words, languages: pa.Array) -> "Trigrams":
        third = np.insert(
            np.maximum(words.hashes >> _WORD_SHIFT, 1), words.bounds[1:], _EDGE
        )
        second = np.roll(third, 1)
        first = np.roll(third, 2)
        first[words.bounds[:-1] + np.arange(len(words.counts))] = _EDGE
        return cls(
            np.repeat(languages.to_numpy().view(np.uint64), words.counts + 1),
            first,
            second,
            third,
        )

    def keys(self, shards: int) -> np.ndarray:
        """Return lookup keys for all unigrams, bigrams and trigrams, each text's language, and the count-of-counts."""
        unigram_keys = _key(self.language, self.third)
        bigram_keys = _key(unigram_keys, self.second)
        language_keys = _key(self.language[self.third == _EDGE])
        return _truncate_keys(
            np.concatenate(
                [
                    unigram_keys,
                    bigram_keys,
                    _key(bigram_keys, self.first),
                    language_keys,
                    _COUNT_OF_COUNTS_KEYS,
                ]
            ),
            shards,
        )


def plan_passes(texts: DataFrame, max_passes: int) -> tuple[int, int]:
    """Return the number of passes and shards per pass, using up to ``max_passes`` if each keeps all cores busy."""
    estimated_shards = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / TEXT_BYTES_PER_SHARD
    passes = max(
        min(max_passes, int(estimated_shards / get_total_cores(texts.sparkSession))), 1
    )
    return passes, max(
        math.ceil(estimated_shards / passes), get_total_cores(texts.sparkSession)
    )


def build_ngram_counts(
    texts: DataFrame,
    passes: int,
    shards: int,
    persist: Callable[[DataFrame], DataFrame],
) -> HashArrays:
    """Count the n-grams of each distinct ``text`` by ``language`` and store the resulting arrays with ``persist``.

    Trigrams are pre-aggregated per batch, then sharded by their last two words, as bigram continuation counts
    require. Multiple passes only reduce disk usage: each reads the whole corpus and shuffles a subset of the trigrams.
    """
    trigram_exchange = ShardExchange(
        shards, lambda grams: _key(_EDGE, grams[1], grams[0]), _merge_trigrams
    )
    entry_exchange = ShardExchange(shards, itemgetter(0), _merge_entries)
    to_blocks = make_batch_builder(BLOCKS)

    def run_pass(turn: int) -> DataFrame:
        trigram_blocks = map_texts(
            distinct_texts,
            partial(
                _emit_trigrams_for_pass,
                turn=turn,
                passes=passes,
                exchange=trigram_exchange,
            ),
            BLOCKS,
        )
        partial_stats = trigram_exchange.in_shards(
            trigram_exchange.delivered(trigram_blocks),
            lambda grams: [entry_exchange.sent(_aggregate_ngram_stats(grams, shards))],
        )
        return entry_exchange.in_shards(
            entry_exchange.delivered(partial_stats),
            lambda entries: [entry_exchange.kept(entries)],
        )

    def finalize_shard(entries: np.ndarray) -> Iterator[list]:
        """Yield the shard's arrays, then its unigrams' contributions to other entries under shard number -1."""
        yield entry_exchange.kept(entries[:-1])
        yield [[-1], [encoded(_aggregate_unigram_stats(entries, shards))]]

    def reshard_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_blocks(entry_exchange.sent(decoded(block)))
            for batch in batches
            for block in batch["block"].to_pylist()
        )

    with scratch_tables(texts.sparkSession) as persist_merged:
        with scratch_tables(texts.sparkSession) as persist_partial:
            distinct_texts = _deduplicate_texts(texts, persist_partial)
            pass_counts = reduce(
                DataFrame.union,
                (persist_partial(run_pass(turn)) for turn in range(passes)),
            )
            halves = (
                pass_counts.filter(F.col("shard") % min(passes, 2) == half)
                for half in range(min(passes, 2))
            )
            merged = reduce(
                DataFrame.union,
                (
                    persist_merged(entry_exchange.in_shards(half, finalize_shard))
                    for half in halves
                ),
            )
        unigram_stats = entry_exchange.delivered(
            merged.filter("shard < 0").mapInArrow(reshard_blocks, BLOCKS)
        )
        language_stats = entry_exchange.in_shards(
            unigram_stats, lambda entries: [entry_exchange.kept(entries[:-1])]
        )
        return HashArrays.of(
            merged.filter("shard >= 0").union(language_stats),
            shards,
            _ENTRY_WIDTH,
            persist,
        )


def _deduplicate_texts(
    texts: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop duplicate rows, shuffling only the texts whose digest occurs more than once."""
    digest = F.xxhash64(*texts.columns)
    duplicate_digests = persist(
        texts.groupBy(digest.alias("digest")).count().filter("count > 1").drop("count")
    )
    possible_duplicates, unique_texts = split_by_digest_membership(
        texts, digest, duplicate_digests
    )
    return unique_texts.union(persist(possible_duplicates.distinct()))


def _emit_trigrams_for_pass(
    part: pa.RecordBatch, turn: int, passes: int, exchange: ShardExchange
) -> Iterator[list]:
    grams = Trigrams.of(Words(part["text"]), part["language"])
    # A sum of 0 means two consecutive boundary tokens, i.e. a text with no words.
    sums = grams.second + grams.third
    selected = np.flatnonzero((sums.astype(np.uint16) % passes == turn) & (sums > 0))
    yield exchange.sent(
        _merge_trigrams(
            stack_columns(*(column.take(selected) for column in reversed(grams)), 1)
        )
    )


class _HashGroups:
    """Array indices grouped by hash. ``examples`` holds one representative index per distinct hash, in hash order."""

    def __init__(self, keys: np.ndarray):
        sort_order, keys = sort_hashes(keys)
        is_group_start = is_run_start(keys)
        duplicate_idx = np.flatnonzero(~is_group_start)
        self.examples = sort_order.compress(is_group_start)
        self._others = sort_order.take(duplicate_idx)
        self._groups = duplicate_idx - np.arange(1, len(duplicate_idx) + 1)

    def add_others(self, totals: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Add each group's remaining values in place to ``totals``, which must hold the representatives' values."""
        np.add.at(
            totals,
            self._groups,
            values.take(self._others).astype(np.uint64, copy=False),
        )
        return totals


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, a representative index for each, and the per-key sums of each column."""
    groups = _HashGroups(keys)
    totals = (
        column.take(groups.examples).astype(np.uint64, copy=False) for column in columns
    )
    return (
        keys.take(groups.examples),
        groups.examples,
        *map(groups.add_others, totals, columns),
    )


def _merge_by_key(
    table: np.ndarray, keys: np.ndarray, sum_columns: slice
) -> np.ndarray:
    """Return one entry per key, in key order, summing ``sum_columns``. Other columns come from an arbitrary entry."""
    groups = _HashGroups(keys)
    merged = table.take(groups.examples, axis=1)
    for totals, values in zip(merged[sum_columns], table[sum_columns]):
        groups.add_others(totals, values)
    return merged


def _merge_trigrams(grams: np.ndarray) -> np.ndarray:
    """Sum counts by trigram in a (third, second, first, language, count) table. The sort order keeps blocks small."""
    third, second, first, language, _ = grams
    trigram_keys = _key(language, first, second, third)
    sort_keys = (
        language << np.uint64(61)
        | third >> np.uint64(26) << np.uint64(47)
        | trigram_keys >> np.uint64(17)
    )
    return _merge_by_key(grams, sort_keys, slice(-1, None))


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    return _merge_by_key(entries, entries[0], slice(1, -1))


def _aggregate_entries(parts: list[Sequence], shards: int) -> np.ndarray:
    """Sum partial entries by key. Most input columns are a scalar 0 and are never expanded into arrays."""
    sort_order, keys = sort_hashes(
        _truncate_keys(np.concatenate([part[0] for part in parts]), shards)
    )
    is_group_start = is_run_start(keys)
    group_ids = np.empty(len(keys), np.intp)
    group_ids[sort_order] = is_group_start.cumsum() - 1
    entries = np.zeros((_ENTRY_WIDTH + 2, np.count_nonzero(is_group_start)), np.uint64)
    entries[0], offsets = keys.compress(is_group_start), lengths_to_offsets(
        [len(part[0]) for part in parts]
    )
    for part_group_ids, (_, *columns, language) in zip(
        np.split(group_ids, offsets[1:-1]), parts
    ):
        for totals, values in zip(entries[1:], columns):
            if np.ndim(values):
                np.add.at(totals, part_group_ids, values.astype(np.uint64, copy=False))
        if np.ndim(language):
            entries[-1, part_group_ids] = language
    return entries


def _context_contributions(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the contributions of n-grams with these counts to their context's statistics."""
    return counts, counts * (counts > 1), counts == 2, counts > 2


def _count_of_counts(order: int, counts: np.ndarray) -> np.ndarray:
    return stack_columns(
        _COUNT_OF_COUNTS_KEYS[order - 1 : order],
        *(np.count_nonzero(counts == n) for n in range(1, 5)),
        0,
        0,
    )


def _aggregate_ngram_stats(grams: np.ndarray, shards: int) -> np.ndarray:
    """Compute partial trigram, bigram and unigram entries. ``grams`` must hold all trigrams for each two-word suffix."""
    third, second, _, language, counts = grams
    inner_counts = counts[second != _EDGE]
    repeated_counts, *repeated_trigrams = grams.compress(
        (counts > 1) & (second != _EDGE), axis=1
    )[::-1]
    bigram_keys, bigram_idx, raw_counts, continuation_counts = _sum_by_key(
        _key(language, second, third), counts, np.ones_like(counts)
    )
    language = language[bigram_idx]
    second = second[bigram_idx]
    third = third[bigram_idx]
    repeated_idx = np.flatnonzero(raw_counts > 1)
    # Nothing precedes the start of a text, so use the raw count there instead of the continuation count.
    bigram_counts = np.where(second == _EDGE, raw_counts, continuation_counts)
    context_keys, context_idx, *context_stats = _sum_by_key(
        _key(language, second), *_context_contributions(bigram_counts)
    )
    unigram_keys, unigram_idx, unigram_counts = _sum_by_key(
        _key(language, third), np.ones_like(bigram_counts)
    )
    parts = [
        (_key(*repeated_trigrams), repeated_counts, 0, 0, 0, 0, 0),
        # The counts of a bigram's extensions sum to its own raw count.
        (
            _key(*repeated_trigrams[:3]),
            0,
            0,
            *_context_contributions(repeated_counts)[1:],
            0,
        ),
        (
            bigram_keys.take(repeated_idx),
            bigram_counts.take(repeated_idx),
            raw_counts.take(repeated_idx),
            0,
            0,
            0,
            0,
        ),
        (context_keys, 0, *context_stats, language[context_idx]),
        (unigram_keys, unigram_counts, 0, 0, 0, 0, language[unigram_idx]),
        _count_of_counts(3, inner_counts),
        _count_of_counts(2, bigram_counts),
    ]
    return _aggregate_entries(parts, shards)


def _aggregate_unigram_stats(entries: np.ndarray, shards: int) -> np.ndarray:
    """Compute the unigram contributions to language entries and the count-of-counts from fully merged entries."""
    unigrams = entries.compress(entries[-1] != 0, axis=1)
    language_keys, _, *context_stats = _sum_by_key(
        _key(unigrams[-1]), *_context_contributions(unigrams[1])
    )
    return _aggregate_entries(
        [(language_keys, 0, *context_stats, 0), _count_of_counts(1, unigrams[1])],
        shards,
    )


def _discounts(census: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the count-of-counts. Use half the count if out of range."""
    counts, n = np.arange(1, 4), census[:4]
    estimates = counts - (counts + 1) * n[0] / max(n[0] + 2 * n[1], 1) * n[
        1:
    ] / np.maximum(n[:3], 1)
    return np.append(
        0, np.where((estimates > 0) & (estimates < counts), estimates, counts / 2)
    )


class _Ngrams(NamedTuple):
    """Each text's distinct n-grams of one order, with a position and entry for each. ``at`` maps positions to them."""

    at: np.ndarray
    places: np.ndarray
    entries: np.ndarray


def _resolve_ngrams(
    keys: np.ndarray, text_ids: np.ndarray, matches: np.ndarray
) -> tuple[list[_Ngrams], np.ndarray]:
    """Return n-grams of orders 0 to 3 and the count-of-counts, given lookup ``matches`` for the sorted distinct keys."""
    (sort_order, keys), n_tokens = sort_hashes(keys), len(text_ids)
    is_group_start = is_run_start(keys)
    sort_order = sort_order.astype(np.min_scalar_type(-len(keys)))
    # Column 0 is the default for an n-gram with no entry: a singleton, which has exactly one extension.
    entries = np.hstack(
        [[[1], [1], [0], [0], [0]], matches[1:].view(np.int64)], dtype=np.float32
    )
    columns = np.zeros(np.count_nonzero(is_group_start) + 1, np.int32)
    columns[matches[0].view(np.int64) + 1] = np.arange(1, matches.shape[1] + 1)
    columns = columns.take(is_group_start.cumsum())
    key_types = (sort_order // n_tokens).astype(np.int8)
    summary_idx = np.flatnonzero(key_types >= 3)
    language_stats, count_of_counts = np.split(
        entries[:, columns[summary_idx[np.argsort(sort_order[summary_idx])]]].astype(
            float
        ),
        [-3],
        axis=1,
    )
    ngrams_by_order = [_Ngrams(text_ids, np.empty(0), language_stats)]
    # Trigrams are never contexts, so only their counts are needed.
    for key_type, order_entries in enumerate([entries, entries, entries[:1]]):
        key_idx = np.flatnonzero(key_types == key_type)
        positions = sort_order.take(key_idx) - np.int64(key_type * n_tokens)
        ngram_ids = np.empty(n_tokens, np.int64)
        is_first = is_group_start.take(key_idx) | is_run_start(text_ids.take(positions))
        ngram_ids[positions], first_idx = is_first.cumsum() - 1, np.flatnonzero(
            is_first
        )
        ngrams_by_order.append(
            _Ngrams(
                ngram_ids,
                positions.take(first_idx),
                order_entries.take(columns.take(key_idx.take(first_idx)), axis=1),
            )
        )
    return ngrams_by_order, count_of_counts.T


class _NgramOrder:
    """One order of the model for a batch of texts: their n-grams, contexts and lower-order probabilities."""

    def __init__(
        self,
        grams: _Ngrams,
        context_ids: np.ndarray,
        contexts: _Ngrams,
        census: np.ndarray,
        lower_order_probs: np.ndarray,
    ):
        self._counts = grams.entries[0]
        self._context_of = context_ids
        self._lower = lower_order_probs
        _, self._totals, repeated_totals, n2, n3_plus = contexts.entries
        _, d1, d2, d3_plus = self._discounts = _discounts(census).astype(np.float32)
        self._spare = (
            d1 * (self._totals - repeated_totals) + d2 * n2 + d3_plus * n3_plus
        )
        self._taken = self._discount(self._counts)

    def _discount(self, counts: np.ndarray) -> np.ndarray:
        return self._discounts.take(counts.astype(np.intp), mode="clip")

    def chances(self, held_out: np.ndarray) -> np.ndarray:
        """Return each n-gram's probability after subtracting its text's ``held_out`` counts from it and its context."""
        held_out = np.minimum(held_out, self._counts, dtype=np.float32)
        remaining = self._counts - held_out
        discounts = self._discount(remaining)
        backoff_mass, totals = (
            (full - np.bincount(self._context_of, removed, len(full)))
            .astype(np.float32)
            .take(self._context_of)
            for full, removed in (
                (self._spare, self._taken - discounts),
                (self._totals, held_out),
            )
        )
        smoothed = (remaining - discounts + backoff_mass * self._lower) / np.maximum(
            totals, 1
        )
        return np.where((totals > 0) & (backoff_mass > 0), smoothed, self._lower)


def log_perplexities(
    words: Words, languages: pa.Array, matches: np.ndarray, shards: int
) -> tuple[np.ndarray, ...]:
    """Return two log perplexities per text, each a mean negative log probability over its words and end token.

    The first uses the leave-one-out trigram model. The second uses only the bigram model and excludes the text's own
    trigrams even when they occur elsewhere, so other texts that repeat its wording cannot lower that score.
    """
    offsets = words.bounds + np.arange(len(words.bounds))
    grams = Trigrams.of(words, languages)
    text_ids = np.repeat(np.arange(len(languages), dtype=np.int32), np.diff(offsets))
    (texts, unigrams, bigrams, trigrams), count_of_counts = _resolve_ngrams(
        grams.keys(shards), text_ids, matches
    )
    # The context of a text's first word is the boundary token, so point it at the one that ends the text.
    previous = np.arange(len(text_ids)) - 1
    previous[offsets[:-1]] = offsets[1:] - 1

    is_inner = (grams.second != _EDGE)[trigrams.places]
    trigram_to_bigram = bigrams.at[trigrams.places]
    bigram_to_unigram = unigrams.at[bigrams.places]
    unigram_to_text = text_ids[unigrams.places]
    held_out_trigrams = np.bincount(trigrams.at)
    held_out_bigrams = np.bincount(
        trigram_to_bigram, ~is_inner | (trigrams.entries[0] <= held_out_trigrams)
    )
    held_out_unigrams = np.bincount(
        bigram_to_unigram, bigrams.entries[0] <= held_out_bigrams
    )
    _, totals, repeated_totals, n2, n3_plus = texts.entries
    vocab_sizes = (
        totals
        - repeated_totals
        + n2
        + n3_plus
        - np.bincount(unigram_to_text, unigrams.entries[0] <= held_out_unigrams)
    )

    uniform_probs = (1 / (np.maximum(vocab_sizes, 0) + 1)).astype(np.float32)
    unigram_probs = _NgramOrder(
        unigrams,
        unigram_to_text,
        texts,
        count_of_counts[0],
        uniform_probs[unigram_to_text],
    ).chances(held_out_unigrams)
    bigram_model = _NgramOrder(
        bigrams,
        unigrams.at[previous][bigrams.places],
        unigrams,
        count_of_counts[1],
        unigram_probs[bigram_to_unigram],
    )
    bigram_probs = bigram_model.chances(held_out_bigrams)[trigram_to_bigram]
    bigram_only_probs = bigram_model.chances(np.bincount(trigram_to_bigram))
    trigram_model = _NgramOrder(
        trigrams,
        bigrams.at[previous][trigrams.places],
        bigrams,
        count_of_counts[2],
        bigram_probs,
    )
    trigram_probs = np.where(
        is_inner, trigram_model.chances(held_out_trigrams), bigram_probs
    )
    neg_log_probs = (
        -np.log(trigram_probs)[trigrams.at],
        -np.log(bigram_only_probs)[bigrams.at],
    )
    return tuple(
        segment_sums(values.astype(float), offsets) / (words.counts + 1)
        for values in neg_log_probs
    )
