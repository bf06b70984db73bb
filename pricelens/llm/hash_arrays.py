"""A distributed lookup table from hashes to counts, stored as sharded sorted arrays and queried by batches of text."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pricelens.llm.arrays import lengths_to_offsets, is_run_start
from pricelens.llm.exchange import (
    ShardExchange,
    decoded,
    encoded,
    joined,
    decode_blocks,
)
from pricelens.llm.frames import (
    make_batch_builder,
    map_texts,
    map_shards,
    scratch_tables,
    settle,
)
from pricelens.workspace import get_total_cores

# A request holds a range of the requester's sorted keys, from offset ``start``. A response has the matches' indices.
_REQUEST_SCHEMA = "asker long, start long, shard int, block binary"
_RESPONSE_SCHEMA = "asker long, block binary"
# A requester id (``asker``) holds the partition id, with the row's position in the partition in this many low bits.
_POSITION_BITS = 33
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class HashArrays:
    """Rows of ``shard`` and ``block``. Each block holds sorted, globally unique keys and ``width`` count columns."""

    stored: DataFrame
    shards: int
    width: int

    @classmethod
    def of(
        cls,
        blocks_df: DataFrame,
        shards: int,
        width: int,
        checkpoint: Callable[[DataFrame], DataFrame],
    ) -> "HashArrays":
        """Partition blocks by shard and store them with ``checkpoint``, so that lookups never reshuffle them.

        A checkpoint preserves its partitioning only if it was planned with adaptive query execution disabled.
        """
        partitioned_df = blocks_df.repartition(shards, "shard")
        conf = blocks_df.sparkSession.conf
        original_aqe = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, False)
        try:
            partitioned_df._jdf.queryExecution().executedPlan()
        finally:
            conf.set(_AQE_ENABLED_KEY, original_aqe)
        return cls(checkpoint(partitioned_df), shards, width)

    def consult(
        self,
        texts_df: DataFrame,
        extract_keys: Callable[[pa.RecordBatch], np.ndarray],
        func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
        schema: str,
        passes: int,
    ) -> DataFrame:
        """For each slice of ``texts_df``, look up the keys returned by ``extract_keys`` and apply ``func``.

        ``func`` receives the slice and a table of matches: their indices in the slice's sorted distinct keys, and their
        counts. Lookup traffic is larger than the texts, so the input is split into ``passes``. Each pass checkpoints
        only its own rows, compressed, uses its share of the tasks, and frees that data and its shuffles before the next.
        """
        to_request_batch = make_batch_builder(_REQUEST_SCHEMA)
        to_result_batch = make_batch_builder(schema)
        exchange = ShardExchange(self.shards, itemgetter(0), _deduplicate_keys)
        empty_matches = np.empty((1 + self.width, 0), np.uint64)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                yield to_request_batch(
                    _build_lookup_requests(
                        row["asker"],
                        _deduplicate_keys(
                            extract_keys(_deserialize_batch(row["rows"]))
                        ),
                        exchange,
                        0,
                    )
                )

        def process_slice(slice_rows: pa.Table, responses: pa.Table) -> pa.Table:
            matches = decode_blocks(responses) if len(responses) else empty_matches
            return pa.Table.from_batches(
                [
                    to_result_batch(
                        func(_deserialize_batch(slice_rows["rows"][0].as_py()), matches)
                    )
                ]
            )

        def run_pass(pass_df: DataFrame) -> DataFrame:
            serialized_df = map_texts(
                pass_df,
                lambda text_slice: [[[_serialize_batch(text_slice)]]],
                "rows binary",
            )
            with scratch_tables(texts_df.sparkSession) as checkpoint:
                slices_df = checkpoint(
                    serialized_df.withColumn("asker", F.monotonically_increasing_id())
                )
                responses_df = self._replies(
                    slices_df.mapInArrow(build_requests, _REQUEST_SCHEMA), exchange, 0
                )
                cogrouped = self._by(slices_df, "asker").cogroup(
                    self._by(responses_df, "asker")
                )
                return settle(cogrouped.applyInArrow(process_slice, schema))

        return reduce(
            DataFrame.union,
            map(run_pass, _split_into_passes(texts_df, passes, F.xxhash64("*"))),
        )

    def _by(self, df: DataFrame, key: str) -> GroupedData:
        return df.repartition(self.shards, key).groupBy(key)

    def _replies(
        self, requests_df: DataFrame, exchange: ShardExchange, step: int
    ) -> DataFrame:
        """Resolve requests. Intermediate shards forward deduplicated keys and respond with the next step's results."""
        grouped_entries = self.stored.groupBy("shard")
        is_intermediate = step < exchange.last_step()
        to_response_batch = make_batch_builder(_RESPONSE_SCHEMA)

        def forward_requests(requests: pa.Table) -> Iterator[list]:
            yield _build_lookup_requests(
                requests["shard"][0].as_py(),
                _deduplicate_keys(decode_blocks(requests)),
                exchange,
                step + 1,
            )

        def serve_requests(requests: pa.Table, entry_blocks: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [
                    to_response_batch(
                        _serve_lookup_requests(requests, entry_blocks, is_intermediate)
                    )
                ]
            )

        if is_intermediate:
            next_responses_df = self._replies(
                map_shards(requests_df, self.shards, forward_requests, _REQUEST_SCHEMA),
                exchange,
                step + 1,
            )
            grouped_entries = self._by(
                next_responses_df.selectExpr("int(asker) AS shard", "block"), "shard"
            )
        return (
            self._by(requests_df, "shard")
            .cogroup(grouped_entries)
            .applyInArrow(serve_requests, _RESPONSE_SCHEMA)
        )


def _split_into_passes(
    df: DataFrame, passes: int, split_key: Column | None = None
) -> list[DataFrame]:
    """Split rows into passes by ``split_key`` (derived from ``asker`` by default), coalescing each proportionally."""
    if split_key is None:
        split_key = F.shiftright("asker", _POSITION_BITS) + F.col("asker") % (
            1 << _POSITION_BITS
        )
    num_partitions = max(
        df.rdd.getNumPartitions() // passes, get_total_cores(df.sparkSession)
    )
    return [
        df.filter(F.pmod(split_key, F.lit(passes)) == pass_index).coalesce(
            num_partitions
        )
        for pass_index in range(passes)
    ]


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys, axis=None)
    return keys[None, is_run_start(keys)]


def _build_lookup_requests(
    requester_id: int, keys: np.ndarray, exchange: ShardExchange, step: int
) -> list:
    shard_ids, parts = exchange.cut(keys, step)
    return [
        [requester_id] * len(parts),
        lengths_to_offsets([part.size for part in parts])[:-1],
        shard_ids,
        list(map(encoded, parts)),
    ]


def _serve_lookup_requests(
    requests: pa.Table, entry_blocks: pa.Table, is_intermediate: bool
) -> list:
    if not (len(requests) and len(entry_blocks)):
        return [[], []]
    key_tables = list(map(decoded, requests["block"].to_pylist()))
    entries = joined(entry_blocks["block"].to_pylist())
    index = _KeyRangeIndex(
        _deduplicate_keys(np.hstack(key_tables))[0, entries[0]]
        if is_intermediate
        else entries[0]
    )
    responses = []
    for start, (query_keys,) in zip(requests["start"].to_pylist(), key_tables):
        hits, positions = index.find(query_keys)
        matches = entries.take(positions, axis=1)
        matches[0] = start + hits
        responses.append(encoded(matches))
    return [requests["asker"].to_numpy(), responses]


class _KeyRangeIndex:
    """An index of range bucket offsets over uniformly distributed keys, so a lookup takes about one or two probes."""

    def __init__(self, keys: np.ndarray):
        # The keys arrive in sorted runs, so a stable sort only has to merge them.
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys.take(self._order)
        if len(keys):
            self._shift = np.uint64(
                max(int(np.ptp(keys)).bit_length() - len(keys).bit_length(), 0)
            )
            self._starts = lengths_to_offsets(
                np.bincount(self._ranges(self._keys))
            ).astype(np.int32)

    def _ranges(self, keys: np.ndarray) -> np.ndarray:
        return (keys - self._keys[0] >> self._shift).view(np.int64)

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``query_keys`` and in the original, unsorted key array."""
        if not len(self._keys):
            return self._order, self._order
        clipped_keys = query_keys.clip(self._keys[0], self._keys[-1])
        positions = self._starts.take(self._ranges(clipped_keys)).astype(np.intp)
        pending = np.flatnonzero(self._keys.take(positions) < clipped_keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[
                self._keys.take(positions[pending]) < clipped_keys[pending]
            ]
        hits = np.flatnonzero(self._keys.take(positions) == query_keys)
        return hits, self._order.take(positions.take(hits))


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to compressed Arrow IPC, single-threaded because other cores are running their own tasks."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
