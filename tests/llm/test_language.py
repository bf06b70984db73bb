import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelens.llm import crf, language, queries
from pricelens.llm.language import fit_language_tagger
from tests.builders import collect_by_key
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_words,
    with_conflicting_columns,
)

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ter", "un"),
    "bb": ("sch", "ü", "ber", "zei", "un"),
}


@pytest.fixture(scope="module")
def tagger(table):
    rng = random.Random(0)
    rows = [
        (100 + i, " ".join(generate_words(rng, 70, SYLLABLES[lang])), lang)
        for i, lang in enumerate(["aa", "bb"] * 40)
    ]
    return fit_language_tagger(
        with_conflicting_columns(table(DOCS_SCHEMA, rows + EDGE_CASE_DOCS))
    )


@pytest.mark.parametrize("lane", [2, 128])
def test_forward_backward_matches_brute_force(monkeypatch, lane):
    monkeypatch.setattr(crf, "_LANE", lane)
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(8, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    is_start = np.isin(np.arange(8), [0, 6, 7])
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for labels in map(np.array, product(range(3), repeat=8)):
        pairs = labels[:-1][~is_start[1:]], labels[1:][~is_start[1:]]
        weight = np.exp(scores[np.arange(8), labels].sum() + transitions[pairs].sum())
        marginals[np.arange(8), labels] += weight
        np.add.at(transition_counts, pairs, weight)
    beliefs = crf.forward_backward(scores, transitions, is_start)
    assert beliefs.marginals() == pytest.approx(
        marginals / marginals[0].sum(), rel=1e-4
    )
    assert beliefs.expected_transitions(transitions, is_start) == pytest.approx(
        transition_counts / marginals[0].sum(), rel=1e-4
    )


def test_detects_language_switch_and_tags_ambiguous_words_from_context(table, tagger):
    text = "kalo miter un loka terka 42 schü berzei un zeiü"
    (row,) = tagger.identify(table(DOCS_SCHEMA, [(1, text)])).collect()
    assert list(map(tuple, row.lang_spans)) == [(0, 5, "aa"), (6, 10, "bb")]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(5 / 9, abs=0.05))


def test_only_texts_without_letters_are_undetermined(table, tagger):
    rows = tagger.identify(
        with_conflicting_columns(table(DOCS_SCHEMA, EDGE_CASE_DOCS))
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) and {row.found for row in rows} == {"mine"}
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        row.doc_id for row in rows if not row.score
    }
    assert {row.doc_id for row in rows if not row.lang_spans} == {1, 2, 3, 4}
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0)), ([(1, "one word", "xx")], ("xx", 1))]
)
def test_handles_empty_or_single_language_training_data(table, training, expected):
    predictions = fit_language_tagger(table(DOCS_SCHEMA, training)).identify(
        table(DOCS_SCHEMA, [(1, "some text")])
    )
    assert collect_by_key(predictions, "doc_id", "lang_pred", "score") == {1: expected}


def test_accuracy_on_held_out_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).filter("held_out")
    joined = predictions.join(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    n_rows, n_correct = joined.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert n_rows > 150 and n_correct >= 0.98 * n_rows


def test_document_score_matches_brute_force(table, tagger):
    words = ["un", "kaber", "un", "zeilo", "un", "unun"]
    scores = np.vstack(
        [
            tagger._scores(tagger._features(language._Letters.of(pa.array([word]))))
            for word in words
        ]
    )
    weighted_counts = np.zeros(2)
    for labels in map(np.array, product(range(2), repeat=len(words))):
        log_potential = (
            scores[np.arange(len(words)), labels].sum()
            + tagger.transitions[labels[:-1], labels[1:]].sum()
        )
        weighted_counts += np.exp(log_potential) * np.bincount(labels, minlength=2)
    (row,) = tagger.identify(table(DOCS_SCHEMA, [(1, " 7 ".join(words))])).collect()
    assert row.lang_pred == tagger.languages[weighted_counts.argmax()]
    assert row.score == pytest.approx(
        weighted_counts.max() / weighted_counts.sum(), rel=1e-4
    )


def test_training_uses_every_word_of_sampled_text(table, monkeypatch):
    seen_words = set()
    original_gradients = language.LanguageTagger._gradients

    def gradients_spy(self, segments, labels):
        seen_words.update(" ".join(segments.to_pylist()).split())
        return original_gradients(self, segments, labels)

    monkeypatch.setattr(language.LanguageTagger, "_gradients", gradients_spy)
    monkeypatch.setattr(language, "_MIN_STEPS", 1)
    words = [f"w{i}" for i in range(5001)]
    fit_language_tagger(
        table(DOCS_SCHEMA, [(1, " ".join(words), "aa"), (2, "other", "bb")])
    )
    assert seen_words == {*words, "other"}
