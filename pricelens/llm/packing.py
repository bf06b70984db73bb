"""Pack tokenized documents into training sequences with little padding and few document splits."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import asdict
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pricelens.llm.arrays import lengths_to_offsets, to_binary
from pricelens.llm.bin_slack import find_min_slack_packing
from pricelens.llm.frames import (
    make_batch_builder,
    select_id_and_text,
    limit_arrow_batch_size,
    configure_worker_memory,
)
from pricelens.llm.tokens import TextEncoder, Vocabulary
from pricelens.llm.words import iter_text_slices

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class PiecePool:
    """Buffer of pending pieces shorter than a full sequence, indexed by length."""

    def __init__(self, capacity: int, max_padding: int):
        self.capacity = capacity
        self.max_padding = max_padding
        self.stock = np.zeros(capacity, np.int64)
        self.pieces = defaultdict(list)
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        """Buffer a copy of the piece so that its source batch can be freed."""
        if length := len(piece.ids):
            self.pieces[length].append(piece._replace(ids=piece.ids.copy()))
            self.stock[length] += 1
            self.tokens += length

    def _take(self, length: int) -> Piece:
        self.stock[length] -= 1
        self.tokens -= length
        return self.pieces[length].pop()

    def next_sequence(self) -> list[Piece]:
        """Pop the whole pieces that minimize slack, splitting another to fill the gap if it exceeds ``max_padding``."""
        sequence = [
            self._take(length)
            for length in find_min_slack_packing(self.stock, self.capacity).elements()
        ]
        slack = self.capacity - sum(len(piece.ids) for piece in sequence)
        if slack > self.max_padding and self.tokens:
            head, tail = self._take(int(np.flatnonzero(self.stock)[0])).cut(slack)
            sequence.append(head)
            self.add(tail)
        return sequence


def fill_sequences(
    documents: Iterable[Piece], pool: PiecePool, pool_tokens: int
) -> Iterator[list[Piece]]:
    """Split full sequences off long documents and pack the rest from a pool of about ``pool_tokens`` tokens."""
    for piece in documents:
        while len(piece.ids) >= pool.capacity:
            full_piece, piece = piece.cut(pool.capacity)
            yield [full_piece]
        pool.add(piece)
        while pool.tokens > pool_tokens:
            yield pool.next_sequence()
    while pool.tokens:
        yield pool.next_sequence()


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    max_padding: int = 16,
    pool_sequences: int = 2048,
) -> DataFrame:
    """Tokenize every row and assign each token to exactly one sequence of at most ``capacity`` tokens.

    Returns one row per piece: the document's ``doc_id`` and ``doc_tokens``, the piece's ``start`` and ``length`` within
    the document, its ``sequence_id`` and ``offset``, and its token ``ids`` as little-endian 32-bit integers.

    Each task packs its own partition by minimum bin slack, using a continuously refilled pool of about
    ``pool_sequences * capacity`` tokens. This avoids a shuffle, bounds memory and lets failed tasks retry
    independently. Only a task's last sequence can need more than ``max_padding`` padding tokens. Sequence ids are
    unique but not consecutive, and which documents share a sequence depends on the partitioning.

    A null or empty text produces only the end token. Rows with a duplicate or null ``doc_id`` are each packed in full.
    Empty input returns no rows, and other columns are ignored. Each text is tokenized in one task, without truncation.
    """
    if capacity < 1 or pool_sequences < 1 or max_padding < 0:
        raise ValueError(
            "capacity and pool_sequences must be positive, and max_padding must not be negative."
        )
    to_batch = make_batch_builder(PIECE_SCHEMA)
    # Workers reuse their copy of a broadcast across tasks, so storing the encoder in it preserves its word cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": asdict(vocabulary)}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        configure_worker_memory()
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = TextEncoder(
                Vocabulary(**worker_cache.value["vocabulary"])
            )
        for part in (part for batch in batches for part in iter_text_slices(batch)):
            token_ids, offsets = worker_cache.value["encoder"](part["text"])
            for doc_id, doc_token_ids in zip(
                part["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            ):
                yield Piece(doc_id, len(doc_token_ids), 0, doc_token_ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = fill_sequences(
            tokenize_batches(batches),
            PiecePool(capacity, max_padding),
            pool_sequences * capacity,
        )
        indexed_sequences = enumerate(sequences, TaskContext.get().partitionId() << 32)
        while chunk := list(
            islice(indexed_sequences, TOKENS_PER_BATCH // capacity + 1)
        ):
            yield to_batch(_build_piece_columns(chunk))

    return limit_arrow_batch_size(select_id_and_text(docs)).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def _build_piece_columns(sequences: list[tuple[int, list[Piece]]]) -> list:
    rows, token_ids = [], []
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    len(piece.ids),
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            token_ids.append(piece.ids)
            offset += len(piece.ids)
    return [
        *zip(*rows),
        to_binary(
            np.concatenate(token_ids), lengths_to_offsets(list(map(len, token_ids)))
        ),
    ]
