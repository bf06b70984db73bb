"""Tests for the ASCII fast path in name normalization. All names are synthetic."""

import itertools

from pyspark.sql import functions as F

from pricelens.functions import text


def test_name_key_skips_unicode_rules_for_ascii_names(table, monkeypatch):
    monkeypatch.setattr(text, "strip", lambda _: F.lit("by unicode rules"))
    keys_df = table("name string", [(" Heron's Toll-Gate\t",), ("Écluse",)]).select(
        text.name_key("name")
    )
    assert [key for (key,) in keys_df.collect()] == [
        "herons tollgate",
        "by unicode rules",
    ]


def test_ascii_and_unicode_paths_produce_same_name_key(table):
    char_pairs = itertools.product(map(chr, range(128)), repeat=2)
    names_df = table(
        "name string",
        [(f"{outer}{inner}A{inner}b{outer}",) for outer, inner in char_pairs],
    )
    keys = names_df.select(
        text.name_key("name"), text.name_key(F.concat("name", F.lit("—")))
    ).toArrow()
    assert keys[0].to_pylist() == keys[1].to_pylist()
