"""Shuffle integer tables to shards by hash, as compressed blocks with a bounded fan-out.

A table is a 2D unsigned array of shape (columns, entries). A shard is a range of hashes.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pricelens.llm.arrays import lengths_to_offsets, is_run_start
from pricelens.llm.frames import map_shards

# Maximum blocks a table is split into. With more shards than this, blocks are merged and forwarded in multiple steps.
FAN_OUT = 256
BLOCKS = "shard int, block binary"
# Minimum row count at which a separate Huffman code per byte plane pays off.
_ROWS_WORTH_OWN_CODES = 4096


def stack_columns(*columns) -> np.ndarray:
    """Stack integer columns into a table, broadcasting scalars."""
    return np.stack(np.broadcast_arrays(*columns), dtype=np.uint64, casting="unsafe")


def encoded(table: np.ndarray) -> bytes:
    """Encode a table as a block. Columns are split into their significant byte planes, which compress well.

    The first column should be roughly sorted, since it is XOR-delta encoded.
    """
    columns = [table[0].copy(), *map(np.ascontiguousarray, table[1:])]
    columns[0][1:] ^= table[0, :-1]
    widths = [
        max(int(column.max(initial=0)).bit_length() + 7, 8) // 8 for column in columns
    ]
    planes = np.empty((sum(widths), table.shape[1]), np.uint8)
    np.concatenate(
        [_byte_planes(column)[:width] for column, width in zip(columns, widths)],
        out=planes,
    )
    compressor = zstandard.ZstdCompressor(1).compressobj(planes.size)
    parts = [bytes([len(widths), *widths])]
    for chunk in np.split(
        planes.ravel(), sum(widths) if table.shape[1] >= _ROWS_WORTH_OWN_CODES else 1
    ):
        parts += [
            compressor.compress(chunk),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, compressor.flush()])


def decoded(block: bytes) -> np.ndarray:
    """Decode a single block into a table."""
    return joined([block])


def joined(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode and concatenate one or more blocks, writing directly into the output to avoid a second copy."""
    layouts = [
        (block[1 : 1 + block[0]], memoryview(block)[1 + block[0] :]) for block in blocks
    ]
    offsets = lengths_to_offsets(
        [
            zstandard.frame_content_size(frame) // sum(widths)
            for widths, frame in layouts
        ]
    )
    table = np.zeros((blocks[0][0], offsets[-1]), np.uint64)
    for (widths, frame), start, end in zip(layouts, offsets, offsets[1:]):
        planes = iter(
            np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(
                sum(widths), -1
            )
        )
        for column, width in zip(table[:, start:end], widths):
            for plane in _byte_planes(column)[:width]:
                plane[:] = next(planes)
        table[0, start:end] = np.bitwise_xor.accumulate(table[0, start:end])
    return table


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Return a view with one row per byte position, least significant first."""
    return column.view(np.uint8).reshape(-1, 8).T


def decode_blocks(rows: pa.Table) -> np.ndarray:
    """Decode and concatenate the ``block`` column, in an order that is deterministic across task retries."""
    return joined(sorted(rows["block"].to_pylist()))


class ShardExchange(NamedTuple):
    """A multi-step shuffle into ``shards``. ``route`` returns each entry's hash, and ``merge`` combines duplicates."""

    shards: int
    route: Callable[[np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray], np.ndarray]

    def last_step(self) -> int:
        """Return the zero-based step at which entries reach their final shard."""
        return next(step for step in range(64) if FAN_OUT ** (step + 1) >= self.shards)

    def cut(
        self, table: np.ndarray, step: int = 0
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Partition a table for one step. Return the target shards and their sub-tables, preserving entry order.

        Intermediate steps target any shard in the same group as the final one, to balance the forwarding load.
        """
        hashes = self.route(table)
        group_size = FAN_OUT ** (self.last_step() - step)
        group_ids = (
            (hashes >> np.uint64(33)) * np.uint64(self.shards) >> np.uint64(31)
        ) // np.uint64(group_size)
        if (group_ids[1:] < group_ids[:-1]).any():
            order = np.argsort(
                (group_ids - group_ids.min()).astype(np.uint16), kind="stable"
            )
            table = table.take(order, axis=1)
            group_ids = group_ids[order]
        starts = np.flatnonzero(is_run_start(group_ids))
        base_shards = group_ids[starts].astype(np.int64) * group_size
        salt = int(hashes.sum()) >> 24
        return (
            base_shards + salt % np.minimum(group_size, self.shards - base_shards),
            np.split(table, starts, axis=1)[1:],
        )

    def sent(self, table: np.ndarray, step: int = 0) -> list:
        """Partition and encode a table into columns matching the ``BLOCKS`` schema."""
        shard_ids, parts = self.cut(table, step)
        return [shard_ids, list(map(encoded, parts))]

    def kept(self, table: np.ndarray) -> list:
        """Encode a table that is already in its final shard into ``BLOCKS`` columns."""
        return self.sent(table, self.last_step())

    def delivered(self, blocks_df: DataFrame) -> DataFrame:
        """Forward blocks produced by ``sent`` to their final shards. Hot keys are merged at every step."""

        def forward(table: np.ndarray, step: int) -> list:
            return [self.sent(table, step)]

        for step in range(1, self.last_step() + 1):
            blocks_df = self.in_shards(blocks_df, partial(forward, step=step))
        return blocks_df

    def in_shards(
        self, blocks_df: DataFrame, func: Callable[[np.ndarray], Iterable[Sequence]]
    ) -> DataFrame:
        """Apply ``func`` to each shard's merged table. It must yield columns matching the ``BLOCKS`` schema."""
        return map_shards(
            blocks_df,
            self.shards,
            lambda shard_rows: func(self.merge(decode_blocks(shard_rows))),
            BLOCKS,
        )
