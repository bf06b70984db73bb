"""Vectorized tokenization and word hashing on UTF-8 bytes, without creating a Python object per word."""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pricelens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    expand_segments,
    from_binary,
    mix64,
    segment_sums,
    salt_hashes,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20
# Hashing this many spans at a time keeps the intermediate arrays in the CPU cache.
_SPANS_AT_ONCE = 1 << 14
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of about ``SLICE_BYTES`` of ``text`` to bound memory usage."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    slice_starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // SLICE_BYTES, return_index=True
    )[1]
    for start, end in zip(slice_starts, [*slice_starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    batches = (
        slice(offset, offset + _SPANS_AT_ONCE)
        for offset in range(0, len(starts) + 1, _SPANS_AT_ONCE)
    )
    return np.concatenate(
        [
            _hash_octets(blocks, starts[batch], ends[batch] - starts[batch])
            for batch in batches
        ]
    )


def _hash_octets(
    blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte blocks. Few words exceed 16 bytes, so only the remainder uses ragged arrays."""

    def hash_block(spans: np.ndarray | slice, offset: np.ndarray | int) -> np.ndarray:
        return mix64(
            blocks[starts[spans] + offset]
            & _LOW_BYTES.take(np.minimum(lengths[spans] - offset, 8))
        )

    hashes = hash_block(slice(None), 0)
    long_spans = np.flatnonzero(lengths > 8)
    hashes[long_spans] += salt_hashes(hash_block(long_spans, 8), 0)
    if len(ragged_spans := long_spans[lengths[long_spans] > 16]):
        extra_blocks = (lengths[ragged_spans] - 9) // 8
        span_idx, block_idx = expand_segments(extra_blocks)
        hashes[ragged_spans] += segment_sums(
            salt_hashes(
                hash_block(ragged_spans[span_idx], 8 * block_idx + 16), block_idx + 1
            ),
            lengths_to_offsets(extra_blocks),
        )
    return salt_hashes(hashes, lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each whole string with ``hash_spans``."""
    content, offsets = from_binary(strings, np.uint8)
    return hash_spans(content, offsets[:-1], offsets[1:])


class DistinctWords(NamedTuple):
    """The distinct words of a batch; ``codes`` maps each word occurrence to its index among them."""

    codes: np.ndarray
    strings: pa.Array
    hashes: np.ndarray


class Words:
    """The words of a batch of texts, in order. A null text has no words.

    ``content`` holds the texts' bytes, each text followed by a line feed, and ``byte_bounds`` their offsets. Word
    ``i`` is ``content[starts[i]:ends[i]]``, hashes to ``hashes[i]`` and belongs to text ``owners[i]``. Text ``t``
    has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.content, self.byte_bounds = from_binary(terminated, np.uint8)
        is_whitespace = (self.content == 0x20) | (
            self.content - np.uint8(0x09) <= 0x0D - 0x09
        )
        self._edges = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_spans(self.content, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return segment_sums(values, self.bounds)

    def count_bytes(self, chosen: np.ndarray) -> np.ndarray:
        """Count the bytes of each text selected by ``chosen``, a boolean mask over ``content``."""
        return np.diff(np.searchsorted(np.flatnonzero(chosen), self.byte_bounds))

    def spellings(self) -> DistinctWords:
        """Dictionary-encode the words, so that expensive operations run once per distinct word."""
        codes, unique_hashes = pd.factorize(self.hashes)
        representative_idx = np.empty(len(unique_hashes), np.int64)
        representative_idx[codes] = np.arange(len(codes))
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.content))),
            pa.py_buffer(self.content),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return DistinctWords(
            codes,
            words_and_separators.take(2 * representative_idx).cast(pa.string()),
            unique_hashes,
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every n-gram of ``width`` words within a single text."""
        count = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:count].copy()
        for offset in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + count]
        ngram_starts = np.flatnonzero(self.owners[:count] == self.owners[width - 1 :])
        return ngram_starts, mix64(hashes[ngram_starts])

    def repeated_lines(self) -> np.ndarray:
        """Count the non-blank lines in each text that duplicate an earlier line of that text."""
        ends = np.flatnonzero(self.content == 0x0A)
        starts = np.concatenate([[0], ends + 1])[:-1]
        has_words = np.searchsorted(self.starts, ends) > np.searchsorted(
            self.starts, starts
        )
        starts, ends = starts[has_words], ends[has_words]
        text_idx = np.searchsorted(self.byte_bounds, starts, side="right") - 1
        is_duplicate = (
            pd.Series(salt_hashes(hash_spans(self.content, starts, ends), text_idx))
            .duplicated()
            .to_numpy()
        )
        return np.bincount(text_idx[is_duplicate], minlength=len(self.counts))
