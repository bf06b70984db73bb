"""Tokenize a batch of texts within a task and extract its terms (unigrams and bigrams)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Name of the only field in the struct that wraps a text's ``spaced_words``.
SPACED_WORDS_COLUMN = "spaced_words"
_NON_WORD_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "_" else ord(" ")
    for byte in range(256)
)
# Punctuation and symbols in U+2000-U+203F and U+2500-U+26FF take three UTF-8 bytes; the first two identify them.
_PUNCTUATION_LEAD_BYTE = 0xE2
_IS_PUNCTUATION_CONTINUATION = np.isin(np.arange(256), [0x80, *range(0x94, 0x9C)])


def _normalize_word_bytes(data: pa.Buffer) -> pa.Buffer:
    """Lowercase the bytes of ``spaced_words`` and replace non-word bytes with spaces."""
    byte_values = np.frombuffer(
        bytearray(data).translate(_NON_WORD_TO_SPACE.lower()), np.uint8
    )
    lead_indices = np.flatnonzero(byte_values[:-2] == _PUNCTUATION_LEAD_BYTE)
    byte_values[
        lead_indices[_IS_PUNCTUATION_CONTINUATION[byte_values[lead_indices + 1]], None]
        + np.arange(3)
    ] = ord(" ")
    return pa.py_buffer(byte_values)


def tokenize_distinct_texts(
    words: pa.StructArray | pa.ListArray,
) -> tuple[pa.ListArray, np.ndarray]:
    """Return a word list for each distinct text in a batch, and each row's index into those lists.

    All printings of a card share its text, so duplicates are tokenized once. List input is returned unchanged.
    """
    if not pa.types.is_struct(words.type):
        return words, np.arange(len(words))
    encoded = (
        pc.struct_field(words, SPACED_WORDS_COLUMN).fill_null("").dictionary_encode()
    )
    texts = encoded.dictionary
    *layout_buffers, data = texts.buffers()
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            texts.type, len(texts), [*layout_buffers, _normalize_word_bytes(data)]
        )
    )
    is_word = pc.utf8_length(tokens.values).to_numpy() > 1
    offsets = np.append(0, is_word.cumsum())[tokens.offsets.to_numpy()]
    return (
        pa.ListArray.from_arrays(offsets, tokens.values.filter(is_word)),
        encoded.indices.to_numpy(),
    )


def batch_terms(word_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's distinct terms, plus the row index and term index of each occurrence.

    Bigrams are built from word IDs, so each bigram string is created once per batch rather than per occurrence.
    """
    encoded = word_lists.flatten().dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    bigram_starts = np.flatnonzero(row_indices[1:] == row_indices[:-1])
    encoded_bigrams = pa.array(
        word_ids[bigram_starts] * len(words) + word_ids[bigram_starts + 1]
    ).dictionary_encode()
    bigram_words = map(
        words.take, np.divmod(encoded_bigrams.dictionary.to_numpy(), len(words))
    )
    bigrams = pc.binary_join_element_wise(*bigram_words, pa.scalar(" ", words.type))
    term_ids = np.concatenate(
        [word_ids, len(words) + encoded_bigrams.indices.to_numpy()]
    )
    return (
        pa.concat_arrays([words, bigrams]),
        np.concatenate([row_indices, row_indices[bigram_starts]]),
        term_ids,
    )
