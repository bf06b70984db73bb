"""Toxicity scoring using calibrated gradient-boosted trees over a small set of dense features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.arrays import (
    span_coverage_mask,
    find,
    from_binary,
    salt_hashes,
    sigmoid,
    to_binary,
)
from pricelens.llm.boosting import (
    BoostedTrees,
    Calibration,
    fit_boosted_trees,
    fit_isotonic,
)
from pricelens.llm.frames import map_texts, sample_documents, settle, with_text_columns
from pricelens.llm.words import Words, hash_strings
from pricelens.workspace import get_total_cores

# Second-person pronouns in English, German, Spanish and French.
SECOND_PERSON = (
    "you your yours yourself you're u ur "
    "du dich dir dein deine ihr euch "
    "tú te ti tus usted ustedes vosotros "
    "tu toi ton ta tes vous votre"
).split()

# Leetspeak digits and symbols, and the letters they map to.
LEETSPEAK_MAPPING = b"013457@$", b"oieastas"

NUM_FOLDS = 5
_STEM_LENGTHS = 5, 7
_MIN_STRENGTH, _STRONG = 0.4, 0.8
_PROXIMITY_WINDOW = 5
# A term gets full weight in a text if it occurs at least once per this many words, and proportionally less if rarer.
_WORDS_PER_MENTION = 100
# Quantize weights to multiples of a power of two so floating-point sums are order-independent.
_SHARE_STEPS = 1024


class _Terms(NamedTuple):
    """A batch's distinct words in raw and normalized form, with hashes of the normalized words and their stems."""

    codes: np.ndarray
    written: pa.Array
    plain: pa.Array
    hashes: list[np.ndarray]

    @classmethod
    def of(cls, words: Words) -> "_Terms":
        codes, raw, _ = words.spellings()
        trimmed = pc.utf8_trim(
            pc.utf8_lower(raw), "!\"#$%&'()*+,-./:;<=>?[]^_`{|}~¡¿«»“”„‘’…"
        )
        content, offsets = from_binary(trimmed, np.uint8)
        normalized = to_binary(
            np.frombuffer(bytes.maketrans(*LEETSPEAK_MAPPING), np.uint8)[content],
            offsets,
        ).view(pa.string())
        forms = [
            normalized,
            *(
                pc.utf8_slice_codeunits(normalized, 0, length)
                for length in _STEM_LENGTHS
            ),
        ]
        return cls(
            codes,
            raw,
            normalized,
            [salt_hashes(hash_strings(form), salt) for salt, form in enumerate(forms)],
        )


class Lexicon(NamedTuple):
    """Sorted word and stem hashes, with their weighted document frequencies in toxic and clean training texts.

    Each text is weighted by the term's density in it. Otherwise the many rare words in long toxic texts would look toxic.
    """

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray

    def strengths(self, hashes: np.ndarray) -> np.ndarray:
        """Return a conservative estimate of P(toxic | term) for each hash, or 0 for unknown and low-scoring terms."""
        scores = _term_toxicity(self.toxic, self.clean)
        return np.append(np.where(scores >= _MIN_STRENGTH, scores, 0), 0)[
            find(self.terms, hashes)
        ]


def _term_toxicity(toxic_count, clean_count):
    return toxic_count / (toxic_count + clean_count + 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, boosted trees, and a calibration that maps their margins to probabilities."""

    lexicon: Lexicon
    second_person: Sequence[str]
    trees: BoostedTrees
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that ``text`` as a whole is toxic.

        Null texts and texts without words score 0, as does every text if the training data had no toxic examples. Rows
        are scored independently, including duplicates, and empty input returns no rows. Texts are never truncated, so
        a task needs about 20 times a text's size in memory.
        """
        return with_text_columns(docs, self._score, "score double")

    def _score(self, part: pa.RecordBatch) -> list:
        words = Words(part["text"])
        margins = self.trees.margins(
            toxicity_features(words, self.lexicon, self.second_person)
        )
        # The calibration curve is flat over wide ranges, so blend in a little of the raw probability to break ties.
        scores = 0.999 * self.calibration(margins) + 0.001 * sigmoid(margins)
        return [scores * (words.counts > 0) * self.calibration.chances.any()]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 40_000,
    second_person: Sequence[str] = tuple(SECOND_PERSON),
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` label is 0 or 1. Conflicting labels resolve to 1.

    Training uses a hash-based sample bounded by ``max_texts``, with duplicate texts counted once. All informative terms
    in the sample enter the lexicon. To avoid target leakage, training features use out-of-fold lexicons and calibration
    uses out-of-fold tree margins.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    unique_texts = (
        sample_documents(docs, doc_labels, max_texts)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = unique_texts.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).cast("int")
    )
    sample = settle(
        sample.repartition(2 * get_total_cores(docs.sparkSession)).sortWithinPartitions(
            "fold", "toxic"
        )
    )
    terms, counts = _count_terms(sample)
    out_of_fold_lexicons = [
        Lexicon(terms, *(counts.sum(axis=0) - fold_counts)) for fold_counts in counts
    ]

    featurize = partial(
        _build_training_rows, lexicons=out_of_fold_lexicons, second_person=second_person
    )
    table = map_texts(
        sample, featurize, "fold int, toxic int, features binary"
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    folds = table["fold"].to_numpy()
    targets = table["toxic"].to_numpy()
    n_features = toxicity_features(
        Words(pa.array([""])), out_of_fold_lexicons[0], second_person
    ).shape[1]
    features = from_binary(table["features"], np.float32)[0].reshape(-1, n_features)
    margins = np.zeros(len(features))
    for fold in np.unique(folds):
        holdout = folds == fold
        margins[holdout] = fit_boosted_trees(
            features[~holdout], targets[~holdout]
        ).margins(features[holdout])
    lexicon = Lexicon(terms, *counts.sum(axis=0))
    return ToxicityModel(
        lexicon,
        second_person,
        fit_boosted_trees(features, targets),
        fit_isotonic(margins, targets),
    )


def _count_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted informative terms and their weighted document frequencies by fold and label (toxic, clean)."""
    partial_counts = map_texts(
        sample, _count_texts_per_term, "term long, fold int, toxic int, texts double"
    )
    count_cols = [(f"toxic_{fold}", f"clean_{fold}") for fold in range(NUM_FOLDS)]
    agg_exprs = [
        F.sum(
            F.when(
                (F.col("fold") == fold) & (F.col("toxic") == label), F.col("texts")
            ).otherwise(0)
        ).alias(name)
        for fold, fold_cols in enumerate(count_cols)
        for label, name in zip((1, 0), fold_cols)
    ]
    toxic_count, clean_count = (
        sum(map(F.col, label_cols)) for label_cols in zip(*count_cols)
    )
    max_score = F.greatest(
        _term_toxicity(toxic_count, clean_count),
        *(
            _term_toxicity(toxic_count - F.col(t), clean_count - F.col(c))
            for t, c in count_cols
        ),
    )
    informative_terms = (
        partial_counts.groupBy("term").agg(*agg_exprs).where(max_score >= _MIN_STRENGTH)
    )
    terms, *counts = (
        column.to_numpy() for column in informative_terms.toArrow().columns
    )
    order = np.argsort(terms.view(np.uint64))
    return (
        terms.view(np.uint64)[order],
        np.reshape(counts, (NUM_FOLDS, 2, len(terms)))[..., order],
    )


def _group_batch_by(
    part: pa.RecordBatch, *key_cols: str
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    keys = np.column_stack([part[name].to_numpy() for name in key_cols])
    for key in np.unique(keys, axis=0):
        yield key, part.filter((keys == key).all(axis=1))


def _count_texts_per_term(part: pa.RecordBatch) -> Iterator[list]:
    for (fold, label), group in _group_batch_by(part, "fold", "toxic"):
        words = Words(group["text"])
        terms = _Terms.of(words)
        for hashes in terms.hashes:
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            pairs, term_counts = np.unique(
                inverse[terms.codes] * len(group) + words.owners, return_counts=True
            )
            term_idx, text_idx = np.divmod(pairs, len(group))
            quantized_weights = (
                _SHARE_STEPS
                * _WORDS_PER_MENTION
                * term_counts
                // words.counts[text_idx]
            )
            doc_freqs = (
                np.bincount(term_idx, np.minimum(quantized_weights, _SHARE_STEPS))
                / _SHARE_STEPS
            )
            yield [
                unique_hashes.view(np.int64),
                np.full(len(doc_freqs), fold),
                np.full(len(doc_freqs), label),
                doc_freqs,
            ]


def _build_training_rows(
    part: pa.RecordBatch, lexicons: Sequence[Lexicon], second_person: Sequence[str]
) -> Iterator[list]:
    for (fold,), group in _group_batch_by(part, "fold"):
        features = toxicity_features(
            Words(group["text"]), lexicons[fold], second_person
        )
        yield [group["fold"], group["toxic"], [row.tobytes() for row in features]]


def toxicity_features(
    words: Words, lexicon: Lexicon, second_person: Sequence[str]
) -> np.ndarray:
    """Build per-text features: lexicon density, second-person proximity, and caps, punctuation and obfuscation rates."""
    terms = _Terms.of(words)
    n_texts = len(words.counts)
    lengths = np.maximum(words.counts, 1)

    def compute_word_rate(flags: pa.Array) -> np.ndarray:
        return (
            words.per_text(flags.to_numpy(zero_copy_only=False)[terms.codes]) / lengths
        )

    word_scores, *stem_scores = map(lexicon.strengths, terms.hashes)
    columns = [words.counts]
    for scores in (word_scores, np.max([word_scores, *stem_scores], axis=0)):
        hits = np.flatnonzero((scores > 0)[terms.codes])
        text_idx = words.owners[hits]
        codes = terms.codes[hits]
        strong_counts = np.bincount(text_idx, scores[codes] >= _STRONG, n_texts)
        columns += [
            np.bincount(text_idx, scores[codes], n_texts) / lengths,
            strong_counts / lengths,
            strong_counts,
        ]
        columns += list(_top_three_word_scores(text_idx, codes, scores, n_texts))

    is_pronoun = pc.is_in(terms.plain, pa.array(second_person, pa.string()))
    pronoun_idx = np.flatnonzero(is_pronoun.to_numpy(zero_copy_only=False)[terms.codes])
    starts = np.maximum(
        pronoun_idx - _PROXIMITY_WINDOW, words.bounds[words.owners[pronoun_idx]]
    )
    ends = np.minimum(
        pronoun_idx + _PROXIMITY_WINDOW + 1, words.bounds[words.owners[pronoun_idx] + 1]
    )
    proximity_scores = np.bincount(
        text_idx,
        scores[codes] * span_coverage_mask(len(terms.codes), starts, ends)[hits],
        n_texts,
    )
    columns += [
        proximity_scores,
        proximity_scores / lengths,
        compute_word_rate(is_pronoun),
        compute_word_rate(pc.utf8_is_upper(terms.written)),
    ]

    columns += [words.count_bytes(words.content == char) / lengths for char in b"!?*"]
    content = words.content
    is_elongated = (
        (content[2:] == content[1:-1])
        & (content[2:] == content[:-2])
        & ((content[2:] | 0x20) - ord("a") < 26)
    )
    is_obfuscated = pc.match_substring_regex(
        terms.written, r"[A-Za-z][0-9@$*!#_]+[A-Za-z]|^([A-Za-z][.-]){3}"
    )
    columns += [
        words.count_bytes(is_elongated) / lengths,
        compute_word_rate(is_obfuscated),
    ]
    return np.column_stack(columns).astype(np.float32)


def _top_three_word_scores(
    text_idx: np.ndarray, codes: np.ndarray, scores: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the scores of each text's top three distinct words, which are not diluted by text length."""
    hits = pd.DataFrame(
        {"owner": text_idx, "code": codes, "strength": scores[codes]}
    ).drop_duplicates()
    top_hits = hits.sort_values("strength", ascending=False).groupby("owner").head(3)
    top_scores = np.zeros((3, n_texts))
    top_scores[top_hits.groupby("owner").cumcount(), top_hits["owner"]] = top_hits[
        "strength"
    ]
    return top_scores
