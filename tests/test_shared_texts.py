"""Text shared by several printings is tokenized only once. All test data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from pricelens.functions.text import words
from pricelens.learning import encoder
from pricelens.learning.encoder import (
    CategoryEncoder,
    Coders,
    NumericEncoder,
    TfidfEncoder,
)
from pricelens.learning.spec import FeatureSpec
from pricelens.learning.terms import SPACED_WORDS_COLUMN, tokenize_distinct_texts

TEXTS = ["draw card, draw card", "", "pay the toll", "draw a toll card", "unseen"]
N_ROWS = 60


@pytest.fixture
def coders():
    text_encoder = TfidfEncoder(
        pa.array(["card", "draw", "draw card", "toll"]), np.array([1.0, 1.5, 2.0, 2.5])
    )
    rarity_encoder = CategoryEncoder(4, pa.array(["gold", "plain"]), "plain")
    return Coders(
        {
            "description": text_encoder,
            "rarity": rarity_encoder,
            "atk": NumericEncoder(6, 3.0, 20.0),
        },
        7,
    )


@pytest.fixture
def inputs():
    texts = [{SPACED_WORDS_COLUMN: text} for text in TEXTS]
    rarities = ["gold", None, "other"]
    return pa.array(
        [
            {"description": texts[i % 5], "rarity": rarities[i % 3], "atk": float(i)}
            for i in range(N_ROWS)
        ]
    )


@pytest.fixture
def dense(coders, inputs):
    sparse_entries = coders(inputs)
    matrix = np.zeros((N_ROWS, coders.size + 1))
    matrix[sparse_entries.rows, sparse_entries.features] = sparse_entries.values
    return matrix


def test_batch_tokenizer_matches_regex_tokenizer(table):
    characters = [
        chr(code_point)
        for code_point in range(0x32000)
        if not 0xD800 <= code_point < 0xE000
    ]
    chunks = (
        characters[start : start + 500] for start in range(0, len(characters), 500)
    )
    texts = ["".join(f"a{char}B {char} " for char in chunk) for chunk in chunks]
    texts += [None, "", " ", "É² x_ “ΟΔΟΣ” İİ—co-op\tß", "é"] * 2
    df = table("description string", [(text,) for text in texts])
    df = df.union(df.limit(1).selectExpr("string(X'6162FF6364C3')"))
    arrow_table = df.select(
        FeatureSpec().words(df).alias("sent"), words("description").alias("expected")
    ).toArrow()
    token_lists, indices = tokenize_distinct_texts(arrow_table["sent"].combine_chunks())
    assert token_lists.take(indices).to_pylist() == [
        tokens or [] for tokens in arrow_table["expected"].to_pylist()
    ]


@pytest.mark.parametrize("texts", [[], [None], [{SPACED_WORDS_COLUMN: ""}]])
def test_tokenizer_handles_batch_without_tokens(texts):
    token_lists, indices = tokenize_distinct_texts(
        pa.array(texts, pa.struct({SPACED_WORDS_COLUMN: pa.string()}))
    )
    assert token_lists.take(indices).to_pylist() == [[]] * len(texts)


def test_scoring_extracts_terms_once_per_distinct_text(
    coders, inputs, dense, monkeypatch
):
    batch_sizes = []
    original_batch_terms = encoder.batch_terms
    monkeypatch.setattr(
        encoder,
        "batch_terms",
        lambda token_lists: batch_sizes.append(len(token_lists))
        or original_batch_terms(token_lists),
    )
    coefficients = np.random.default_rng(0).normal(size=(2, coders.size + 1))
    assert coders.margins(inputs, coefficients) == pytest.approx(
        coefficients @ dense.T, abs=1e-12
    )
    assert batch_sizes == [len(TEXTS)]
