import random

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import queries
from pricelens.llm.arrays import salt_hashes
from pricelens.llm.boosting import fit_boosted_trees, fit_isotonic
from pricelens.llm.toxicity import fit_toxicity, toxicity_features
from pricelens.llm.words import Words, hash_strings
from tests.builders import area_under_roc, collect_by_key
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(table):
    """Fit a model on synthetic texts where "blorsat" is always toxic and "snarp" is toxic only after "you"."""
    rng = random.Random(0)
    endings = [
        ("blorsat", 1),
        ("you snarp", 1),
        ("you snarp", 1),
        ("snarp", 0),
        *[("you", 0)] * 6,
        *[("", 0)] * 6,
    ]
    rows = [
        (100 + i, " ".join([*generate_words(rng, 30), ending]), toxic)
        for i, (ending, toxic) in enumerate(endings * 25)
    ]
    labels = [
        *((doc_id, toxic) for doc_id, _, toxic in rows),
        (1, 0),
        (2, None),
        (7, 0),
        (8, 0),
        (8, 0),
        (None, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(
            table(DOCS_SCHEMA, [row[:2] for row in rows] + EDGE_CASE_DOCS)
        ),
        table(LABELS_SCHEMA, labels),
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((2000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    assert (
        (fit_boosted_trees(features[:1500], labels[:1500]).margins(features[1500:]) > 0)
        == labels[1500:]
    ).mean() > 0.97


def test_isotonic_calibration_matches_minimax_formula():
    rng = np.random.default_rng(1)
    margins = rng.integers(0, 12, 200).astype(float)
    levels = range(12)
    labels = (rng.random(200) < margins / 12).astype(int)

    def mean_label(low, high):
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(
            min(mean_label(low, high) for high in levels[level:])
            for low in levels[: level + 1]
        )
        for level in levels
    ]
    assert fit_isotonic(margins, labels)(np.array(levels)) == pytest.approx(expected)


def test_detects_insults_when_obfuscated_targeted_or_at_end_of_long_text(table, model):
    rng = random.Random(1)
    endings = {
        "BL0R$4T!": True,
        "you snarp": True,
        "snarp": False,
        "you": False,
        "ka " * 9000 + "blorsat": True,
    }
    docs = table(
        DOCS_SCHEMA,
        [
            (i, " ".join([*generate_words(rng, 30), ending]))
            for i, ending in enumerate(endings)
        ],
    )
    scores = collect_by_key(model.score(docs), "doc_id", "score")
    assert [scores[i] >= 0.3 for i in range(len(endings))] == list(endings.values())


def test_lexicon_excludes_incidental_words_in_long_toxic_texts(table):
    # Synthetic texts: each toxic one repeats "blorsat" and mentions the same harmless topics once.
    rng = random.Random(2)
    topics = [f"{first}{second}topic" for first in "bcfg" for second in "hjpq"]
    toxic = [
        " ".join([*generate_words(rng, 2000), *topics, *["blorsat"] * 30])
        for _ in range(10)
    ]
    clean = [" ".join(generate_words(rng, 2000)) for _ in range(40)]
    labels = table(
        LABELS_SCHEMA, [(i, int(i < len(toxic))) for i in range(len(toxic + clean))]
    )
    lexicon = fit_toxicity(
        table(DOCS_SCHEMA, list(enumerate(toxic + clean))), labels
    ).lexicon
    word_and_stem_count = 3
    assert np.count_nonzero(lexicon.strengths(lexicon.terms)) == word_and_stem_count


def test_scores_all_edge_case_rows(table, model):
    rows = model.score(
        with_conflicting_columns(table(DOCS_SCHEMA, EDGE_CASE_DOCS))
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) and all(
        0 <= row.score < 0.3 for row in rows
    )
    assert {row.doc_id for row in rows if row.score == 0} == {1, 2, 3}


def test_score_is_zero_without_labels(table):
    docs = table(DOCS_SCHEMA, [(1, "some text")])
    assert collect_by_key(
        fit_toxicity(docs, table(LABELS_SCHEMA)).score(docs), "doc_id", "score"
    ) == {1: 0}


def test_accuracy_on_held_out_documents(spark, large_data_dir):
    labels = queries.read_corpus_table(spark, large_data_dir, "labels")
    holdout = (
        queries.toxicity_scores(spark, large_data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert area_under_roc(holdout.toxic.to_numpy(), holdout.score.to_numpy()) >= 0.97
    assert (
        holdout.predicted[holdout.toxic == 1].mean() >= 0.9
        and holdout.predicted[holdout.toxic == 0].mean() <= 0.01
    )
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.02)


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(3)
    features = rng.integers(6, size=(300, 3)).astype(float)
    labels = (features[:, 0] * features[:, 1] + rng.normal(0, 4, 300) > 8).astype(int)
    margins = np.full(300, np.log((labels.sum() + 0.5) / (300.5 - labels.sum())))

    def grow_tree(node_mask, depth):
        def leaf_weight(mask):
            return residuals[mask].sum() / (hessians[mask].sum() + 1)

        if not depth:
            return 0.2 * leaf_weight(node_mask) * node_mask
        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in features.T
            for threshold in range(6)
        ]
        best_split = max(
            splits,
            key=lambda masks: sum(
                leaf_weight(mask) * residuals[mask].sum() for mask in masks
            ),
        )
        return sum(grow_tree(mask, depth - 1) for mask in best_split)

    for _ in range(5):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        margins += grow_tree(np.ones(300, bool), 3)
    assert fit_boosted_trees(features, labels, trees=5).margins(
        features
    ) == pytest.approx(margins)


def test_toxicity_features_match_hand_computed_values(model):
    def lexicon_weight(word):
        return model.lexicon.strengths(salt_hashes(hash_strings(pa.array([word])), 0))[
            0
        ]

    # A synthetic insult appears twice: once obfuscated and aimed at the reader, and once far from any pronoun.
    text = "YOU bl0rsat!! ka ka ka ka ka kaaa? blorsat"
    weight = lexicon_weight("blorsat")
    lexicon_features = [2 * weight / 9, 2 / 9, 2, weight, weight, 0]
    tone_features = [weight, weight / 9, 1 / 9, 1 / 9, 2 / 9, 1 / 9, 0, 1 / 9, 1 / 9]
    (actual,) = toxicity_features(
        Words(pa.array([text])), model.lexicon, model.second_person
    )
    assert weight >= 0.8 and actual == pytest.approx(
        [9, *lexicon_features * 2, *tone_features]
    )
