"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Each document is split into overlapping blocks, which are parsed against reference blocks from documents with smaller
ids. Blocks with no window in common cannot produce a long factor, so an index of window fingerprints selects the
candidate reference blocks. The index only generates candidates: every span comes from parsing the actual words.
"""

from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.arrays import (
    lengths_to_offsets,
    span_coverage_mask,
    expand_segments,
    is_run_start,
    salt_hashes,
    sort_hashes,
    to_binary,
)
from pricelens.llm.exchange import BLOCKS, ShardExchange, decode_blocks, stack_columns
from pricelens.llm.frames import (
    make_batch_builder,
    select_id_and_text,
    map_texts,
    map_shards,
    settle,
    split_by_digest_membership,
    estimate_shard_count,
    unique_column_name,
    with_text_columns,
)
from pricelens.llm.relative_lz import ReferenceBlock
from pricelens.llm.words import Words
from pricelens.operators.joins import lookup, lookup_evenly

# Number of sliding windows that start in each block.
WINDOWS_PER_BLOCK = 256

_BLOCK_PAIR_SCHEMA = "doc_id long, block int, reference_id long, reference_block int"


def remove_duplicate_spans(
    docs: DataFrame, width: int = 13, with_counts: bool = True
) -> DataFrame:
    """Remove from ``text`` every sequence of ``width`` words that also occurs in a document with a smaller id.

    Duplicates are detected on the original input, and whitespace between the remaining words is preserved.
    ``with_counts`` adds ``n_words`` and ``n_removed``. Rows are never dropped: a fully duplicated text becomes empty
    or blank, and a null text stays null. Rows with the same id are not deduplicated against each other. Rows with a
    null id are left unchanged and never used as references. Empty input returns no rows. Texts are never truncated,
    so a task needs about 20 times a text's size in memory.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    by_document = duplicate_spans(docs, width).groupBy("doc_id", "text_hash")
    doc_spans = by_document.agg(
        F.collect_set(F.struct("start", "end")).alias(spans_col)
    )
    doc_spans = settle(
        doc_spans.select(F.struct("doc_id", "text_hash").alias(key_col), spans_col)
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    candidate_docs, unaffected_docs = split_by_digest_membership(
        docs,
        F.xxhash64(join_key),
        doc_spans.select(F.xxhash64(key_col).alias("digest")),
    )
    docs_with_spans = lookup(
        candidate_docs.withColumn(key_col, join_key), doc_spans, [key_col]
    ).unionByName(unaffected_docs, allowMissingColumns=True)
    output_fields = ["text string", "n_words long", "n_removed long"][
        : 3 if with_counts else 1
    ]
    deduped_docs = with_text_columns(
        docs_with_spans,
        lambda part: _remove_spans(part)[: len(output_fields)],
        ", ".join(output_fields),
        spans=F.col(spans_col),
    )
    return deduped_docs.drop(key_col, spans_col)


def duplicate_spans(docs: DataFrame, width: int = 13) -> DataFrame:
    """Return the duplicate word spans ``[start, end)`` for each ``doc_id`` and ``text_hash``. Spans may overlap."""
    if width < 1:
        raise ValueError("width must be positive.")
    texts = select_id_and_text(docs, F.xxhash64("text").alias("text_hash")).where(
        F.col("doc_id").isNotNull()
    )
    block_pairs = settle(_find_block_pairs(texts.drop("text_hash"), width))
    references = block_pairs.selectExpr(
        "reference_id AS doc_id", "reference_block AS block"
    )
    blocks = _extract_paired_blocks(
        texts, block_pairs.select("doc_id", "block").union(references), width
    )
    targets = lookup(block_pairs, blocks, ["doc_id", "block"], "inner").selectExpr(
        "reference_id AS doc_id",
        "reference_block AS block",
        "xxhash64(doc_id, block) AS draw",
        "struct(doc_id, block, text_hash, words) AS target",
    )
    pairs_with_words = lookup_evenly(
        targets, blocks, ["doc_id", "block"], references, "inner"
    ).drop("draw")
    schema = "doc_id long, text_hash long, start long, end long"
    to_batch = make_batch_builder(schema)

    def parse_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexed_row = reference = None
        for batch in batches:
            spans = []
            for row in batch.to_pylist():
                target = row.pop("target")
                # The join output is clustered by reference block, so each block is indexed roughly once.
                if row != indexed_row:
                    indexed_row = row
                    reference = ReferenceBlock(row["words"].split())
                word_offset = target["block"] * WINDOWS_PER_BLOCK
                for start, end in reference.duplicate_spans(
                    target["words"].split(), width
                ):
                    spans.append(
                        (
                            target["doc_id"],
                            target["text_hash"],
                            word_offset + start,
                            word_offset + end,
                        )
                    )
            if spans:
                yield to_batch(zip(*spans))

    return pairs_with_words.mapInArrow(parse_block_pairs, schema)


def _extract_paired_blocks(
    texts: DataFrame, block_keys: DataFrame, width: int
) -> DataFrame:
    """Extract the ``words`` of each block in a candidate pair. The result may include a few false positives."""

    def prefilter(df: DataFrame, *key_cols: str) -> DataFrame:
        return split_by_digest_membership(
            df,
            F.xxhash64(*key_cols),
            block_keys.select(F.xxhash64(*key_cols).alias("digest")),
        )[0]

    schema = "doc_id long, block int, text_hash long, words binary"
    return prefilter(
        map_texts(prefilter(texts, "doc_id"), partial(_blocks, width=width), schema),
        "doc_id",
        "block",
    )


def _blocks(part: pa.RecordBatch, width: int) -> Iterator[list]:
    words = Words(part["text"])
    text_idx, blocks = expand_segments(
        -(-np.maximum(words.counts - width + 1, 0) // WINDOWS_PER_BLOCK)
    )
    first_words = words.bounds[text_idx] + blocks * WINDOWS_PER_BLOCK
    last_words = (
        np.minimum(
            first_words + WINDOWS_PER_BLOCK + width - 1, words.bounds[text_idx + 1]
        )
        - 1
    )
    content = [
        words.content[start:end].tobytes()
        for start, end in zip(words.starts[first_words], words.ends[last_words])
    ]
    yield [
        part["doc_id"].take(text_idx),
        blocks,
        part["text_hash"].take(text_idx),
        content,
    ]


def _find_block_pairs(texts: DataFrame, width: int) -> DataFrame:
    """Pair each block with blocks of earlier documents, so every duplicate window has a reference containing it.

    Duplicates within an input batch are paired map-side. Only the batch's lowest-id document containing a window is
    indexed, once per block with that window, because another batch may hold an earlier occurrence. The same partial
    aggregation runs at every shuffle stage, so even a window shared by a third of the corpus causes no shard skew.
    A 64-bit fingerprint collision can cause a missed pair, but never an incorrect removal.
    """
    n_shards = estimate_shard_count(texts)
    window_exchange = ShardExchange(n_shards, itemgetter(0), _resolve_first_occurrences)
    block_exchange = ShardExchange(
        n_shards, lambda pairs: salt_hashes(pairs[0], pairs[1]), _deduplicate_entries
    )
    index = map_texts(
        texts,
        lambda part: [
            window_exchange.sent(
                _resolve_first_occurrences(_build_index_entries(part, width))
            )
        ],
        BLOCKS,
    )

    def emit_block_pairs(entries: np.ndarray) -> list:
        return [block_exchange.sent(entries[1:-1].compress(entries[-1], axis=1))]

    # Every shard holding one of a block's windows can emit the same pair, so keep pairs packed until deduplicated.
    packed_pairs = block_exchange.delivered(
        window_exchange.in_shards(window_exchange.delivered(index), emit_block_pairs)
    )
    return map_shards(
        packed_pairs,
        n_shards,
        lambda shard: [_deduplicate_entries(decode_blocks(shard)).view(np.int64)],
        _BLOCK_PAIR_SCHEMA,
    )


def _build_index_entries(part: pa.RecordBatch, width: int) -> np.ndarray:
    """Build one entry per window: fingerprint, doc id and block, plus a zeroed reference id, block and pair flag."""
    words = Words(part["text"])
    window_starts, fingerprints = words.windows(width)
    text_idx = words.owners[window_starts]
    blocks = (window_starts - words.bounds[text_idx]) // WINDOWS_PER_BLOCK
    return stack_columns(
        fingerprints, part["doc_id"].to_numpy()[text_idx], blocks, 0, 0, 0
    )


def _deduplicate_entries(table: np.ndarray, from_column: int = 0) -> np.ndarray:
    return table.compress(
        ~pd.DataFrame(table[from_column:].T).duplicated().to_numpy(), axis=1
    )


def _resolve_first_occurrences(table: np.ndarray) -> np.ndarray:
    """Keep each fingerprint's lowest-id document once per block, and flag later occurrences as pairs referencing it."""
    windows, pairs = (table.compress(table[-1] == flag, axis=1) for flag in (0, 1))
    fingerprints = windows[0]
    doc_ids = windows[1].view(np.int64)
    blocks = windows[2]
    order, sorted_fingerprints = sort_hashes(fingerprints)
    is_start = is_run_start(sorted_fingerprints)
    is_repeated = ~(is_start & np.roll(is_start, -1))
    entries = order[is_repeated]
    is_start = is_start[is_repeated]
    groups = is_start.cumsum() - 1
    starts = np.flatnonzero(is_start)
    is_later = doc_ids[entries] > np.minimum.reduceat(doc_ids[entries], starts)[groups]
    references = np.minimum.reduceat(
        np.where(is_later, len(fingerprints), entries), starts
    )
    is_first = np.ones(len(fingerprints), bool)
    is_first[entries] = entries == references[groups]
    other_block_entries = entries[
        ~is_later & (blocks[entries] != blocks[references][groups])
    ]
    is_first[other_block_entries] = ~pd.DataFrame(
        {
            "print": fingerprints[other_block_entries],
            "block": blocks[other_block_entries],
        }
    ).duplicated()
    new_pairs = stack_columns(
        *windows[:3, entries[is_later]], *windows[1:3, references[groups[is_later]]], 1
    )
    return np.hstack(
        [
            windows.compress(is_first, axis=1),
            _deduplicate_entries(np.hstack([pairs, new_pairs]), from_column=1),
        ]
    )


def _remove_spans(part: pa.RecordBatch) -> list:
    """Remove each span of duplicate words along with its trailing whitespace."""
    words = Words(part["text"])
    spans = part["spans"].flatten()
    word_offsets = np.repeat(
        words.bounds[:-1], part["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        word_offsets + spans.field(name).to_numpy() for name in ("start", "end")
    )
    terminators = words.byte_bounds[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.content))[ends],
        terminators[words.owners[starts]],
    )
    keep_mask = np.ones(len(words.content), bool)
    keep_mask[terminators] = False
    for start, end in zip(words.starts[starts], byte_ends):
        keep_mask[start:end] = False
    lengths = np.diff(words.byte_bounds) - words.count_bytes(~keep_mask)
    texts = to_binary(words.content[keep_mask], lengths_to_offsets(lengths)).view(
        pa.string()
    )
    texts = texts.take(
        pa.array(
            np.arange(len(texts)),
            mask=part["text"].is_null().to_numpy(zero_copy_only=False),
        )
    )
    return [
        texts,
        words.counts,
        words.per_text(span_coverage_mask(len(words.starts), starts, ends)),
    ]
