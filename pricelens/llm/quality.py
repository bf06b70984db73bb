"""Score text quality using only trusted positive examples and the unlabelled corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.arrays import GOLDEN_GAMMA, from_binary, salt_hashes, sigmoid
from pricelens.llm.frames import (
    map_texts,
    sample_documents,
    scratch_tables,
    unique_column_name,
    with_text_columns,
)
from pricelens.llm.positive_unlabelled import estimate_prior, fit_non_negative_risk
from pricelens.llm.words import Words
from pricelens.workspace import run_concurrently

# ASCII character classes whose relative frequencies in a text are used as features.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~",
)
_NUM_FEATURES = len(CHARACTER_CLASSES) + 10
_MIN_SPREAD = 0.02
_SLOT_BITS = 19
# Familiarity thresholds in the trusted texts: a count for byte trigrams and a relative frequency for words.
_FAMILIAR_TRIPLE_COUNT = 3
_FAMILIAR_WORD_SHARE = 5e-4
# Deviating from the trusted texts must never raise a score. The last deviation, an excess of unfamiliar trigrams, is
# always penalized, even if the corpus has no gibberish to learn from. The bias is unconstrained.
_WEIGHT_CEILINGS = np.array([0.0] * (2 * _NUM_FEATURES - 1) + [-2.0, np.inf])


class Familiar(NamedTuple):
    """Hashed lookup tables of the byte trigrams (``triples``) and frequent ``words`` found in the trusted texts.

    To keep a trusted text from leaking into its own features, all texts are split into two folds, identified by the
    lowest bit of a slot. Each fold is scored against the trusted texts of the other fold.
    """

    triples: np.ndarray
    words: np.ndarray

    @staticmethod
    def slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return hash slots for each byte's trigram and each word. Whitespace and text boundaries count as spaces."""
        content = np.pad(
            np.maximum(words.content, ord(" ")), 1, constant_values=ord(" ")
        ).astype(np.uint32)
        trigrams = (content[:-2] << 16 | content[1:-1] << 8 | content[2:]) * np.uint32(
            GOLDEN_GAMMA >> np.uint64(32)
        )
        folds = (words.per_text(words.hashes) % 2).astype(np.uint8)
        hash_groups = (trigrams, np.diff(words.byte_bounds)), (
            words.hashes.astype(np.uint32),
            words.counts,
        )
        return tuple(
            hashes >> 33 - _SLOT_BITS << 1 | np.repeat(folds, counts)
            for hashes, counts in hash_groups
        )

    @classmethod
    def from_texts(cls, trusted: DataFrame) -> "Familiar":
        """Build the lookup tables from trigram and word counts in the trusted texts."""

        def count_slots(part: pa.RecordBatch) -> Iterator[list]:
            counts = np.hstack(
                [
                    np.bincount(ids, minlength=1 << _SLOT_BITS)
                    for ids in cls.slots(Words(part["text"]))
                ]
            )
            yield [np.flatnonzero(counts), counts[counts > 0]]

        slots, totals = (
            map_texts(trusted, count_slots, "slot long, uses long")
            .groupBy("slot")
            .sum("uses")
            .toArrow()
            .columns
        )
        trigram_counts, word_counts = np.bincount(
            slots.to_numpy() ^ 1, totals.to_numpy(), 2 << _SLOT_BITS
        ).reshape(2, -1)
        return cls(
            trigram_counts >= _FAMILIAR_TRIPLE_COUNT,
            word_counts > max(_FAMILIAR_WORD_SHARE * word_counts.sum() / 2, 1),
        )


def quality_features(texts: pa.Array, familiar: Familiar) -> np.ndarray:
    """Compute one row of largely topic-independent ratio features per text. Texts without words get NaN."""
    words = Words(texts)
    lengths = words.ends - words.starts
    char_classes = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        char_classes[list(characters)] = class_id
    char_classes = char_classes[words.content]
    codes, strings, _ = words.spellings()
    symbols_only = ~pc.match_substring_regex(strings, r"[\p{L}\p{N}]").to_numpy(
        zero_copy_only=False
    )
    trigram_starts, trigrams = words.windows(3)
    repeat_starts = trigram_starts[
        pd.Series(salt_hashes(trigrams, words.owners[trigram_starts]))
        .duplicated()
        .to_numpy()
    ]
    repeats_previous = (np.diff(codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    trigram_slots, word_slots = Familiar.slots(words)
    word_features = [
        words.per_text(familiar.words[word_slots]),
        *map(
            words.per_text,
            (
                lengths / 20,
                (lengths >= 2) & (lengths <= 3),
                lengths > 20,
                symbols_only[codes],
                repeats_previous,
            ),
        ),
        words.per_text(char_classes[words.ends - 1] > 2),
        np.bincount(words.owners[repeat_starts], minlength=len(texts)),
        words.repeated_lines(),
    ]
    byte_features = [
        words.count_bytes(char_classes == class_id)
        for class_id in range(1, len(CHARACTER_CLASSES) + 1)
    ]
    byte_features.append(
        words.count_bytes(~familiar.triples[trigram_slots] & (words.content > ord(" ")))
    )
    with np.errstate(invalid="ignore"):
        return np.vstack(
            [word_features / words.counts, byte_features / words.per_text(lengths)]
        ).T


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality classifier: the trusted vocabulary and feature ranges, the class prior and the weights."""

    familiar: Familiar
    low: np.ndarray
    high: np.ndarray
    prior: float
    weights: np.ndarray

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that ``text`` is high quality.

        Null texts and texts without words score 0. If there was no training data, all other texts score 0.5.
        Rows are scored independently, including duplicates, and empty input returns no rows. Texts are never truncated
        and need about 30 times their size in memory. Languages absent from the trusted texts are scored as gibberish.
        """
        return with_text_columns(docs, self._score, f"{output_col} double")

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving the input schema."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .where(F.col(score_col) >= min_score)
            .drop(score_col)
        )

    def _score(self, part: pa.RecordBatch) -> list:
        features = quality_features(part["text"], self.familiar)
        return [
            np.nan_to_num(
                sigmoid(_range_deviations(features, self.low, self.high) @ self.weights)
            )
        ]


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    max_texts: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model using documents whose ``doc_id`` is in ``trusted`` as positives and all documents as unlabelled.

    Each set is sampled by hash, up to ``max_texts`` texts. The fraction of good texts in the corpus is estimated
    unless ``prior`` is provided. Rows with a null id or without words are ignored, and duplicate ids count once.
    """
    spark = docs.sparkSession

    def draw_sample(eligible: DataFrame) -> DataFrame:
        return persist(sample_documents(docs, eligible.select("doc_id"), max_texts))

    with scratch_tables(spark) as persist:
        samples = run_concurrently(
            spark, partial(draw_sample, trusted), partial(draw_sample, docs)
        )
        familiar = Familiar.from_texts(samples[0])
        positive, unlabelled = run_concurrently(
            spark,
            *(
                partial(_collect_sample_features, sample, familiar)
                for sample in samples
            ),
        )
    if not (len(positive) and len(unlabelled)):
        return QualityModel(
            familiar,
            np.zeros(_NUM_FEATURES),
            np.ones(_NUM_FEATURES),
            1.0,
            np.zeros(2 * _NUM_FEATURES + 1),
        )
    low, high = np.quantile(positive, [0.02, 0.98], axis=0)
    positive = _range_deviations(positive, low, high)
    unlabelled = _range_deviations(unlabelled, low, high)
    prior = estimate_prior(positive, unlabelled) if prior is None else prior
    weights = fit_non_negative_risk(positive, unlabelled, prior, _WEIGHT_CEILINGS)
    return QualityModel(familiar, low, high, prior, weights)


def _collect_sample_features(sample: DataFrame, familiar: Familiar) -> np.ndarray:
    def extract_features(part: pa.RecordBatch) -> Iterator[list]:
        yield [
            part["draw"],
            [row.tobytes() for row in quality_features(part["text"], familiar)],
        ]

    hashed_sample = sample.select(F.xxhash64("doc_id").alias("draw"), "text")
    table = (
        map_texts(hashed_sample, extract_features, "draw long, features binary")
        .toArrow()
        .sort_by("draw")
    )
    features = from_binary(table["features"], np.float64)[0].reshape(-1, _NUM_FEATURES)
    return features[~np.isnan(features).any(axis=1)]


def _range_deviations(
    features: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each feature's log-scaled deviation below and above its trusted range, plus a bias column.

    The two directions are separate features because either can indicate low quality.
    """
    spread = np.maximum(high - low, _MIN_SPREAD)
    deviations = np.maximum(
        np.hstack([(low - features) / spread, (features - high) / spread]), 0
    )
    return np.hstack([np.log1p(deviations), np.ones((len(features), 1))])
