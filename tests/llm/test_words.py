import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm import words as words_module
from pricelens.llm.words import Words, iter_text_slices
from tests.llm.corpus import split, windows

TEXTS = st.lists(st.none() | st.text("aaab é𝒜\x00\n\t\u00a0", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_reference_tokeniser(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    codes, vocabulary, _ = words.spellings()
    assert vocabulary.take(codes).to_pylist() == expected
    assert len(vocabulary) == len(set(expected))
    assert words.counts.tolist() == [len(split(text)) for text in texts]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_window_hashes_match_iff_words_match(texts, width):
    _, hashes = Words(pa.array(texts, pa.string())).windows(width)
    expected = [window for text in texts for window in windows(split(text), width)]
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_text_slices_do_not_split_rows(monkeypatch):
    monkeypatch.setattr(words_module, "SLICE_BYTES", 10)
    texts = ["abcdef", None, "x" * 50, "", "abc", "abcdefgh", "z"]
    slices = [
        batch["text"].to_pylist()
        for batch in iter_text_slices(pa.record_batch([pa.array(texts)], ["text"]))
    ]
    assert sum(slices, []) == texts and len(slices) > 2
