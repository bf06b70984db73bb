"""Synthetic test documents and pure Python reference implementations of the operators."""

import random
import re
from collections import Counter

from pricelens.llm.words import WORD

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "found",
    "key",
    "spans",
    "place",
    "root",
    "copies",
    "size",
    "score",
    "start",
    "n_words",
    "host",
    "rank",
    "cluster",
    "_lookup_0",
    "_lookup_doc_id",
    "_lookup_key",
    "_salt",
)

# Synthetic rows covering nulls, blank text, special characters, very long text, and duplicate rows and IDs.
EDGE_CASE_DOCS = [
    (1, None, "aa", "s"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "aa", "s"),
    (4, "12 + 34 = ?!", "bb", None),
    (5, "é\u00a0𝒜\u2028x\x00y \x1f z", None, ""),
    (6, "x" * 70_000, "aa", "s"),
    (7, " ".join(f"long{i % 9973}" for i in range(30_000)), "bb", "t"),
    *[
        (
            8,
            "the same row comes twice and is long enough to hold a full window of words",
            "aa",
            "s",
        )
    ]
    * 2,
    (
        9,
        "one id has this text of its own, which runs on for more than thirteen words",
        "aa",
        "t",
    ),
    (
        9,
        "and the same id has another text that is also longer than one whole window",
        "bb",
        "t",
    ),
    (
        None,
        "the same row comes twice and is long enough to hold a full window of words",
        "aa",
        "s",
    ),
    (-(2**63), "a word", "aa", "s"),
    (2**63 - 1, "a word", "aa", "s"),
]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def split(text):
    return re.findall(WORD, text or "")


def generate_words(
    rng: random.Random,
    n_words: int,
    syllables=("ka", "lo", "mi", "ter", "un", "es", "do", "ran"),
) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(text):
    words = split(text)
    return Counter(windows(words, min(5, len(words))) if words else ())


def weighted_jaccard(left: Counter, right: Counter) -> float:
    overlap = (left & right).total()
    return overlap and overlap / (left.total() + right.total() - overlap)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def remove_duplicate_passages(rows, width=13):
    """Yield each row's ID and remaining words after removing n-grams that also occur under a smaller ID."""
    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        for window in windows(split(text), width) if doc_id is not None else ():
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text, *_ in rows:
        words = split(text)
        starts = [
            i
            for i, window in enumerate(windows(words, width))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, tuple(
            word for position, word in enumerate(words) if position not in removed
        )
