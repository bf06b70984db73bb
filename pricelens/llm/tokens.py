"""Encoding of texts as token ids with a given tokenizer."""

import os
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricelens.llm.arrays import (
    lengths_to_offsets,
    expand_segments,
    find,
    from_binary,
    to_binary,
)
from pricelens.llm.words import Words

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 48
_MARKER = "\x01"

TokenIds = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is serialized with each task, and its end-of-document token id.

    Enable ``word_by_word`` only if the tokenizer discards whitespace and tokenizes each word independently. Token ids
    are then cached per word, which produces the same output several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    word_by_word: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        word_by_word: bool = False,
        folder: str | None = None,
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            end_id,
            word_by_word,
        )


class TextEncoder:
    """Encodes batches of texts, caching token ids by word hash. The cache resets once over ``MAX_CACHE_BYTES``."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def __call__(self, texts: pa.Array) -> TokenIds:
        """Return the concatenated token ids and the offsets of each text. Null texts are treated as empty."""
        if self._vocabulary.word_by_word:
            ids, offsets = self._recall(Words(texts))
        else:
            ids, offsets = self._encode(texts.fill_null("").to_pylist())
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), bytearray()
        self._starts = self._lengths = np.empty(0, np.int32)

    def _recall(self, words: Words) -> TokenIds:
        codes, unique_words, hashes = words.spellings()
        if len(self._ids) > MAX_CACHE_BYTES:
            self._forget()
        cache_misses = np.flatnonzero(find(self._hashes, hashes) < 0)
        cache_misses = cache_misses[np.argsort(hashes[cache_misses])]
        self._remember(
            hashes[cache_misses], *self._encode_words(unique_words.take(cache_misses))
        )
        cache_idx = find(self._hashes, hashes)
        word_idx, token_idx = expand_segments(lengths := self._lengths[cache_idx])
        cached_ids = np.frombuffer(self._ids, ID_TYPE)[
            self._starts[cache_idx][word_idx] + token_idx
        ]
        ids, word_offsets = from_binary(
            to_binary(cached_ids, lengths_to_offsets(lengths)).take(codes), ID_TYPE
        )
        return ids, word_offsets[words.bounds]

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) // ID_TYPE.itemsize + offsets[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_idx, np.diff(offsets))
        self._ids += ids.tobytes()

    def _encode(self, texts: list[str]) -> TokenIds:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def _encode_words(self, words: pa.Array) -> TokenIds:
        """Encode words in delimited groups to amortize call overhead, or individually if the delimiter is ambiguous."""
        delimiter_ids, _ = self._encode([_MARKER])
        groups = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], words
        )
        ids, offsets = self._encode(pc.binary_join(groups, f" {_MARKER} ").to_pylist())
        delimiter_positions = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(delimiter_positions) != len(words) - len(
            groups
        ):
            return self._encode(words.to_pylist())
        boundaries = np.sort(np.concatenate([delimiter_positions, offsets]))
        return np.delete(ids, delimiter_positions), boundaries - np.searchsorted(
            delimiter_positions, boundaries
        )
