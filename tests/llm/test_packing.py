import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricelens.llm import queries
from pricelens.llm.bin_slack import find_min_slack_packing
from pricelens.llm.packing import Piece, PiecePool, fill_sequences, pack_documents
from pricelens.llm.tokens import TextEncoder, Vocabulary
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=1, word_by_word=True)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_lengths(chunks):
    sorted_chunks = chunks.sort_values(["sequence_id", "offset"])
    lengths = sorted_chunks.groupby("sequence_id").length
    assert (lengths.cumsum() - sorted_chunks.length == sorted_chunks.offset).all()
    return lengths.sum()


@given(st.lists(st.integers(1, 39), min_size=1, max_size=10))
@settings(deadline=None)
def test_min_slack_packing_is_optimal_among_subsets_with_longest_item(lengths):
    selected = find_min_slack_packing(np.bincount(lengths, minlength=40), 40)
    *others, longest = sorted(lengths)
    subset_sums = (
        longest + sum(subset)
        for size in range(len(lengths))
        for subset in combinations(others, size)
    )
    assert selected <= Counter(lengths) and longest in selected
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= 40
    )


@pytest.mark.parametrize(
    "lengths, pieces", [([70, 30, 55, 45, 20, 80], 6), ([55] * 20, 30)]
)
def test_documents_are_split_only_to_avoid_excess_padding(lengths, pieces):
    documents = [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    sequences = list(
        fill_sequences(
            documents, PiecePool(capacity=100, max_padding=2), pool_tokens=10_000
        )
    )
    assert {sum(len(chunk.ids) for chunk in sequence) for sequence in sequences} == {
        100
    }
    assert sum(map(len, sequences)) <= pieces


@pytest.mark.parametrize("word_by_word", [True, False])
def test_both_encoding_modes_match_reference_tokenizer(
    vocabulary, encode, word_by_word
):
    rng = random.Random(0)
    # Fuzz with characters and tokens that normalisers and pre-tokenizers handle specially.
    fragments = [
        *"ab Σς İ~' \n\t\x0b\x1c\x85\u00a0\u0301\u3000𝒜1!",
        "'s",
        "<|endoftext|>",
        "e\u0301",
        " ~ ",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)),
    ]
    encoder = TextEncoder(replace(vocabulary, word_by_word=word_by_word))
    for batch in (texts[:700], texts, [""], ["the \x01 marker\x01 itself"]):
        token_ids, offsets = encoder(pa.array(batch))
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == list(
            map(encode, batch)
        )


def test_every_token_of_edge_case_rows_is_packed_exactly_once(
    table, vocabulary, encode
):
    docs = with_conflicting_columns(table(DOCS_SCHEMA, EDGE_CASE_DOCS)).repartition(2)
    chunks = pack_documents(
        docs, vocabulary, capacity=64, max_padding=1, pool_sequences=2
    ).toArrow()
    packed_tokens = Counter(
        (chunk["doc_id"], chunk["doc_tokens"], chunk["start"] + offset, token)
        for chunk in chunks.to_pylist()
        for offset, token in enumerate(np.frombuffer(chunk["ids"], "<u4").tolist())
    )
    encoded = [(doc_id, encode(text)) for doc_id, text, *_ in EDGE_CASE_DOCS]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    lengths = sequence_lengths(chunks.to_pandas())
    assert lengths.max() == 64 and (lengths < 63).sum() <= 2


def test_default_corpus_layout_preserves_tokens_with_little_padding_or_splitting(
    spark, data_dir, encode
):
    chunks = queries.sequence_layout(spark, data_dir).toPandas()
    tokens_by_doc = {
        row.doc_id: encode(row.text)
        for row in queries.read_corpus_table(spark, data_dir, "documents").collect()
    }
    for chunk in chunks.itertuples():
        chunk_tokens = tokens_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(chunk_tokens, "<u4").tobytes())
    assert chunks.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    lengths = sequence_lengths(chunks)
    assert lengths.max() == 2048 and lengths.mean() > 0.995 * 2048
    assert len(chunks) <= 1.02 * sum(
        -(-len(tokens) // 2048) for tokens in tokens_by_doc.values()
    )
