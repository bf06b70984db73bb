"""Tests for the per-row cost of fitting. All test data is synthetic."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pricelens.functions.text import words
from pricelens.learning.spec import FeatureSpec
from pricelens.learning.terms import SPACED_WORDS_COLUMN, tokenize_distinct_texts


def test_ascii_with_unicode_punctuation_skips_preprocessing_and_yields_same_tokens(
    table,
):
    characters = map(chr, [*range(128), *range(0x2000, 0x2040)])
    passthrough_texts = [
        *(f"{char}Aa{char}BB {char}{char}c{char}" for char in characters),
        "“Toll”—" * 50_000,
    ]
    other_texts = [
        f"“Aa{chr(code)}BB”"
        for code in (0x80, 0xC9, 0x130, 0x3A3, 0x1FFC, 0x2040, 0x2071, 0x212A, 0x3000)
    ]
    df = table(
        "description string", [(text,) for text in passthrough_texts + other_texts]
    )
    result = df.select(
        FeatureSpec().words(df).alias("sent"), words("description").alias("expected")
    ).toArrow()
    token_lists, indices = tokenize_distinct_texts(result["sent"].combine_chunks())
    assert token_lists.take(indices).to_pylist() == result["expected"].to_pylist()
    assert [
        payload[SPACED_WORDS_COLUMN]
        for payload in result["sent"].to_pylist()[: len(passthrough_texts)]
    ] == passthrough_texts


def test_ascii_with_unicode_symbols_skips_preprocessing_and_yields_same_tokens(table):
    passthrough_texts = [
        *(
            f"{char}Aa{char}BB {char}{char}c{char}"
            for char in map(chr, range(0x2500, 0x2700))
        ),
        "● Toll\n" * 50_000,
    ]
    other_texts = [
        f"● Aa{chr(code)}BB"
        for code in (0xC9, 0x2460, 0x24B6, 0x24FF, 0x2700, 0x2776, 0x2C00, 0x3500)
    ]
    df = table(
        "description string", [(text,) for text in passthrough_texts + other_texts]
    )
    result = df.select(
        FeatureSpec().words(df).alias("sent"), words("description").alias("expected")
    ).toArrow()
    token_lists, indices = tokenize_distinct_texts(result["sent"].combine_chunks())
    assert token_lists.take(indices).to_pylist() == result["expected"].to_pylist()
    assert [
        payload[SPACED_WORDS_COLUMN]
        for payload in result["sent"].to_pylist()[: len(passthrough_texts)]
    ] == passthrough_texts
