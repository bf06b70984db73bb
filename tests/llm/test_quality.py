import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import queries
from pricelens.llm.positive_unlabelled import estimate_prior, fit_non_negative_risk
from pricelens.llm.quality import (
    CHARACTER_CLASSES,
    Familiar,
    fit_quality,
    quality_features,
)
from tests.builders import collect_multiset, collect_by_key
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_words,
    split,
    windows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_pu_learning_recovers_prior_and_classes(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    positive, unlabelled = (
        np.column_stack(
            [
                rng.normal(5.0 * labels),
                rng.normal(size=len(labels)),
                np.ones(len(labels)),
            ]
        )
        for labels in (np.ones(3000), is_positive)
    )
    estimate = estimate_prior(positive, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.03)
    assert (
        (unlabelled @ fit_non_negative_risk(positive, unlabelled, estimate) > 0)
        == is_positive
    ).mean() > 0.97


def test_filter_drops_junk_and_keeps_unlabelled_good_text(table):
    rng = random.Random(2)
    good_rows = [(100 + i, " ".join(generate_words(rng, 80))) for i in range(300)]
    # Synthetic junk: all caps, excessive symbols and repeated words.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda text: f"{text.split()[0]} " * 80,
    ]
    junk_rows = [
        (1000 + i, corruptions[i % 3](" ".join(generate_words(rng, 80))))
        for i in range(90)
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, good_rows + junk_rows + EDGE_CASE_DOCS)
    )
    model = fit_quality(
        docs, table("doc_id bigint", [(None,), (1,), *zip(range(100, 400, 2))])
    )
    filtered = model.keep_good(docs)
    assert filtered.columns == docs.columns
    assert set(
        collect_multiset(
            filtered.where("doc_id BETWEEN 100 AND 2000 OR doc_id IN (1, 2, 3)"),
            "doc_id",
            "text",
        )
    ) == set(good_rows)
    assert model.score(docs).where("score BETWEEN 0 AND 1").count() == docs.count()


def test_rejects_only_empty_texts_when_trusted_set_is_empty(table):
    docs = table(DOCS_SCHEMA, [(1, "some text"), (2, None)])
    assert collect_by_key(
        fit_quality(docs, table("doc_id bigint")).score(docs), "doc_id", "score"
    ) == {1: 0.5, 2: 0}


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    holdout = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (
        holdout.predicted[holdout.quality == 1].mean() >= 0.97
        and holdout.predicted[holdout.quality == 0].mean() <= 0.1
    )


def test_same_language_recall_with_thirty_trusted_texts(spark, tiny_data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, tiny_data_dir, name)
        for name in ("documents", "labels")
    )
    good_docs = docs.where("lang = 'en'").join(labels.where("quality = 1"), "doc_id")
    holdout = (
        queries.quality_scores(spark, tiny_data_dir)
        .where("held_out")
        .join(good_docs, "doc_id")
        .toPandas()
    )
    assert holdout.predicted.mean() >= 0.8


def test_rejects_well_formatted_gibberish(spark, table, data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    good_rows = (
        docs.join(labels, "doc_id").where("quality = 1").orderBy("doc_id").take(200)
    )
    rng = random.Random(0)
    # Garble high-quality texts by replacing lowercase letters with random consonants.
    garbled = [
        (
            row.doc_id,
            re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), row.text),
        )
        for row in good_rows
    ]
    assert (
        queries.train_quality_model(spark, docs, data_dir)
        .keep_good(table(DOCS_SCHEMA, garbled))
        .count()
        <= 10
    )


def test_quality_features_match_reference(table):
    def byte_trigrams(word):
        return windows(b" " + word + b" ", 3)

    def reference_features(text):
        words = [word.encode() for word in split(text)]
        lines = [line for line in text.split("\n") if split(line)]
        word_bytes = b"".join(words)
        word_trigrams = windows(words, 3)
        word_counts = [
            sum(word in (b"the", b"cat") for word in words),
            len(word_bytes) / 20,
            sum(2 <= len(word) <= 3 for word in words),
            sum(len(word) > 20 for word in words),
            sum(not any(map(str.isalnum, word.decode())) for word in words),
            sum(word == next_word for word, next_word in windows(words, 2)),
            sum(word[-1] in b"".join(CHARACTER_CLASSES[2:]) for word in words),
            len(word_trigrams) - len(set(word_trigrams)),
            len(lines) - len(set(lines)),
        ]
        byte_counts = [
            sum(byte in char_class for byte in word_bytes)
            for char_class in CHARACTER_CLASSES
        ]
        byte_counts.append(
            sum(
                trigram not in byte_trigrams(b"the") + byte_trigrams(b"cat")
                for word in words
                for trigram in byte_trigrams(word)
            )
        )
        return [count / len(words) for count in word_counts] + [
            count / len(word_bytes) for count in byte_counts
        ]

    texts = [
        "the cat",
        "The cats, é 12!\n$$ $$ $$ $$\n\n$$ $$ $$ $$",
        "x" * 30 + "\tthem",
    ]
    vocabulary = Familiar.from_texts(
        table("text string", [("the cat\n" * 5 + letter,) for letter in "abcdefghij"])
    )
    assert quality_features(pa.array(texts), vocabulary) == pytest.approx(
        np.array(list(map(reference_features, texts)))
    )


def test_fitted_non_negative_risk_is_no_worse_than_grid_search():
    rng = np.random.default_rng(1)
    positive = rng.normal(1, 1, 400)
    unlabelled = rng.normal(np.where(rng.random(800) < 0.5, 1, -1))

    def risk(slope, bias):
        def loss(values, sign):
            return sum(
                math.log1p(math.exp(-sign * (slope * value + bias))) for value in values
            ) / len(values)

        return loss(positive, 1) / 2 + max(
            loss(unlabelled, -1) - loss(positive, -1) / 2, 0
        )

    weights = fit_non_negative_risk(
        *(
            np.column_stack([sample, np.ones(len(sample))])
            for sample in (positive, unlabelled)
        ),
        0.5,
    )
    assert (
        risk(*weights)
        <= min(
            risk(slope / 4, bias / 4) for slope in range(20) for bias in range(-8, 8)
        )
        + 1e-3
    )
