"""Word-level and document-level language identification with a linear-chain conditional random field (CRF)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    expand_segments,
    find,
    is_run_start,
    segment_sums,
    salt_hashes,
)
from pricelens.llm.crf import forward_backward
from pricelens.llm.frames import (
    map_texts,
    sample_prefilter,
    sample_documents,
    deterministic_uniform,
    with_text_columns,
)
from pricelens.llm.words import Words
from pricelens.operators.joins import broadcast_if_small, lookup
from pricelens.operators.ordering import top_per_group
from pricelens.workspace import materialize

UNDETERMINED = "und"
_SLOT_BITS = 18
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_MIN_COUNT, _LEXICON_MIN_SHARE = 3, 0.9
_RUN_WORDS = 16
_RUNS_PER_CHAIN = 4
_RUNS_PER_STEP = 128
_MIN_STEPS, _LEARNING_RATE = 300, 0.1


class _Letters(NamedTuple):
    """The lowercase letters of a batch of words as code points, with each word zero-padded on both sides."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "_Letters":
        lowercased = pc.utf8_lower(strings)
        code_points = np.frombuffer(
            "".join(lowercased.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            "<u4",
        )
        is_letter = np.char.isalpha(code_points.view("<U1"))
        lengths = segment_sums(
            is_letter, lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
        )
        padded = np.insert(
            code_points[is_letter], np.repeat(lengths_to_offsets(lengths), 2)[1:-1], 0
        )
        return cls(padded.astype(np.uint64), lengths_to_offsets(lengths + 2))

    def hashes(self) -> np.ndarray:
        return segment_sums(
            salt_hashes(self.points, expand_segments(np.diff(self.bounds))[1]),
            self.bounds,
        )


class _Chains(NamedTuple):
    """Sequences of the words that contain a letter, with each word's vocabulary index, text index and position."""

    letters: _Letters
    codes: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Chains":
        codes, strings, _ = words.spellings()
        letters = _Letters.of(strings)
        word_idx = np.flatnonzero((np.diff(letters.bounds) > 2)[codes])
        text_ids = words.owners[word_idx]
        return cls(
            letters, codes[word_idx], text_ids, word_idx - words.bounds[text_ids]
        )


@dataclass(frozen=True)
class LanguageTagger:
    """A CRF tagger with hashed feature weights, language transition weights and a lexicon of language-specific words."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    lexicon_languages: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, each text's dominant language, and ``score``, the expected fraction of words in it.

        ``lang_spans`` lists single-language spans as ``start`` and ``end`` word offsets and ``lang``. A text that is
        null or has no letters gets ``und``, score 0 and no spans, as do all texts if there was no training data.
        Ties go to the first language in code point order. Rows are scored independently, including duplicates, and
        empty input yields no rows. Texts are never truncated and need about 60 times their size in memory.
        """
        schema = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"
        return with_text_columns(docs, self._identify, schema)

    def _identify(self, part: pa.RecordBatch) -> list:
        chains = _Chains.of(Words(part["text"]))
        n_texts = part.num_rows
        if not self.languages or not len(chains.codes):
            return [[UNDETERMINED] * n_texts, np.zeros(n_texts), [[]] * n_texts]
        scores = self._scores(self._features(chains.letters)).take(chains.codes, axis=0)
        marginals = forward_backward(
            scores, self.transitions, is_run_start(chains.owners)
        ).marginals()
        totals = np.column_stack(
            [np.bincount(chains.owners, column, n_texts) for column in marginals.T]
        )
        label_names = pa.array([*self.languages, UNDETERMINED])
        text_labels = np.where(
            totals.any(axis=1), totals.argmax(axis=1), len(self.languages)
        )

        word_labels = marginals.argmax(axis=1)
        span_starts = np.flatnonzero(is_run_start(chains.owners, word_labels))
        fields = [
            chains.places[span_starts],
            chains.places[np.roll(span_starts, -1) - 1] + 1,
            label_names.take(word_labels[span_starts]),
        ]
        span_offsets = np.searchsorted(
            chains.owners[span_starts], np.arange(n_texts + 1)
        )
        spans = pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        )
        return [
            label_names.take(text_labels),
            totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-30),
            spans,
        ]

    def _features(self, letters: _Letters) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the hash slots of all words and the number of slots per word, for each feature type."""
        word_ids, positions = expand_segments(lengths := np.diff(letters.bounds))
        remaining = lengths[word_ids] - positions
        features, ngrams = [], np.zeros(len(positions), np.uint64)
        for size in range(1, _LONGEST_AFFIX + 2):
            ngrams = (ngrams + np.roll(letters.points, 1 - size)) * GOLDEN_GAMMA
            if size <= _LONGEST_GRAM:
                features.append(
                    (ngrams[remaining >= size], np.maximum(lengths - size + 1, 0))
                )
            else:
                # N-grams at word boundaries already cover short affixes; add the longer ones here.
                is_long_enough = lengths >= size
                features += [
                    (ngrams[starts[is_long_enough]], is_long_enough)
                    for starts in (letters.bounds[:-1], letters.bounds[1:] - size)
                ]
        hashes = letters.hashes()
        ones = np.ones(len(lengths), int)
        lexicon_labels = np.append(self.lexicon_languages, len(self.languages))[
            find(self.lexicon, hashes)
        ]
        features += [(hashes, ones), (lexicon_labels.astype(np.uint64), ones)]
        shift = np.uint64(64 - _SLOT_BITS)
        return [
            ((salt_hashes(keys, feature_type) >> shift).view(np.int64), counts)
            for feature_type, (keys, counts) in enumerate(features)
        ]

    def _scores(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return sum(
            segment_sums(self.weights.take(slots, axis=0), lengths_to_offsets(counts))
            for slots, counts in features
        )

    def _gradients(
        self, segments: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active slots and the weight and transition log-likelihood gradients on concatenated segments."""
        chains = _Chains.of(Words(segments))
        features = self._features(chains.letters)
        is_chain_start = is_run_start(chains.owners // _RUNS_PER_CHAIN)
        posterior = forward_backward(
            self._scores(features)[chains.codes], self.transitions, is_chain_start
        )
        targets = np.eye(len(self.languages))[labels[chains.owners]]
        word_errors = _sum_by_group(
            chains.codes,
            targets - posterior.marginals(),
            len(chains.letters.bounds) - 1,
        )
        slots, slot_idx = np.unique(
            np.concatenate([slots for slots, _ in features]), return_inverse=True
        )
        errors = np.concatenate(
            [np.repeat(word_errors, counts, axis=0) for _, counts in features]
        )
        observed = (
            targets[:-1][~is_chain_start[1:]].T @ targets[1:][~is_chain_start[1:]]
        )
        expected = posterior.expected_transitions(self.transitions, is_chain_start)
        return slots, _sum_by_group(slot_idx, errors, len(slots)), observed - expected


def fit_language_tagger(
    docs: DataFrame, texts_per_language: int = 300, max_texts: int = 30_000
) -> LanguageTagger:
    """Train a tagger on ``text`` and ``lang``, ignoring rows where either column or ``doc_id`` is null.

    Texts are sampled by hash, up to ``texts_per_language`` per language and ``max_texts`` in total.
    Every sampled word is labeled with its text's language. The texts are split into segments, which are randomly
    concatenated into code-switched chains so that transitions are learned jointly with the feature weights.
    """
    eligible = docs.select("doc_id", "lang").dropna()
    language_counts = materialize(
        eligible.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("texts"))
    )
    with_counts = lookup(eligible, broadcast_if_small(language_counts), ["lang"])
    candidates = (
        with_counts.filter(
            sample_prefilter("doc_id", texts_per_language, F.col("texts"))
        )
        .drop("texts")
        .distinct()
    )
    sampled_ids = top_per_group(
        candidates,
        ["lang"],
        [deterministic_uniform("doc_id")],
        texts_per_language,
        "place",
    ).drop("place")
    sample = sample_documents(docs, materialize(sampled_ids), max_texts)
    segments = map_texts(sample, _extract_training_segments, "lang string, text string")
    segments = (
        segments.filter(F.col("text").rlike(r"\p{L}"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("text", "ascending")])
    )
    languages, labels = np.unique(segments["lang"].to_numpy(), return_inverse=True)
    return _train_crf(tuple(languages), segments["text"].combine_chunks(), labels)


def _extract_training_segments(part: pa.RecordBatch) -> Iterator[list]:
    words = Words(part["text"])
    text_ids, segment_idx = expand_segments(-(-words.counts // _RUN_WORDS))
    first_words = words.bounds[text_ids] + segment_idx * _RUN_WORDS
    last_words = np.minimum(first_words + _RUN_WORDS, words.bounds[text_ids + 1]) - 1
    texts = [
        words.content[start:end].tobytes()
        for start, end in zip(words.starts[first_words], words.ends[last_words])
    ]
    yield [part["lang"].take(text_ids), texts]


def _train_crf(
    languages: tuple[str, ...], segments: pa.Array, labels: np.ndarray
) -> LanguageTagger:
    """Maximize the conditional likelihood with AdaGrad for one epoch, or several if there are few segments."""
    weights = np.zeros((1 << _SLOT_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)))
    tagger = LanguageTagger(
        languages,
        *_build_lexicon(segments, labels, len(languages)),
        weights,
        transitions,
    )
    weight_grad_squares = np.ones_like(weights)
    transition_grad_squares = np.ones_like(transitions)
    steps = (
        max(_MIN_STEPS, -(-len(segments) // _RUNS_PER_STEP))
        if len(languages) > 1
        else 0
    )
    shuffled_idx = np.random.default_rng(0).permutation(steps * _RUNS_PER_STEP) % max(
        len(segments), 1
    )
    for batch_idx in shuffled_idx.reshape(steps, _RUNS_PER_STEP):
        slots, weight_grads, transition_grads = tagger._gradients(
            segments.take(batch_idx), labels[batch_idx]
        )
        weight_grad_squares[slots] += weight_grads**2
        weights[slots] += (
            _LEARNING_RATE * weight_grads / np.sqrt(weight_grad_squares[slots])
        )
        transition_grad_squares += transition_grads**2
        # A word has dozens of features but only one transition, so transitions use a higher learning rate.
        transitions += transition_grads / np.sqrt(transition_grad_squares)
    return tagger


def _build_lexicon(
    segments: pa.Array, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and language labels of frequent words that occur almost exclusively in one language."""
    chains = _Chains.of(Words(segments))
    hashes, hash_idx = np.unique(
        chains.letters.hashes()[chains.codes], return_inverse=True
    )
    pairs, counts = np.unique(
        hash_idx * n_languages + labels[chains.owners], return_counts=True
    )
    word_ids, word_labels = np.divmod(pairs, max(n_languages, 1))
    is_distinctive = counts >= np.maximum(
        _LEXICON_MIN_COUNT, _LEXICON_MIN_SHARE * np.bincount(hash_idx)[word_ids]
    )
    return hashes[word_ids[is_distinctive]], word_labels[is_distinctive]


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, size) for column in values.T]
    )
