"""Preprocessing statistics fitted on training data: vocabulary, categories, medians and scales.

Each is an exact aggregation over counts of distinct values. MLlib's stages would give different results:
``IDF`` zeroes a term found in every row, ``Imputer`` rejects strings and uses an approximate median,
and ``StandardScaler`` uses the sample standard deviation and zeroes constant columns.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.learning.spec import FeatureSpec
from pricelens.learning.terms import batch_terms, tokenize_distinct_texts
from pricelens.operators.joins import lookup
from pricelens.operators.ordering import add_row_numbers, running_totals, top_rows
from pricelens.sources.tables import create_small_table
from pricelens.workspace import materialize, spread

# One row per feature. "source" is the input column, and "token" is the term or category.
FEATURE_SCHEMA = "block string, source string, token string, idf double, n_rows bigint, fill string, median double, scale double"
FEATURE_ORDER = ["source_place", "token"]


def cells(
    df: DataFrame, columns: Sequence[str], value_col: str, *id_cols: str
) -> DataFrame:
    """Unpivot ``columns`` to one row per input row and column, with the column name in ``source``."""
    return df.unpivot(list(id_cols), list(columns), "source", value_col)


def count_terms(
    df: DataFrame, spec: FeatureSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each term's ``doc_freq`` and ``total_count`` by low-cardinality ``group_cols``. Each row is a document."""
    words_df = spread(df).select(*group_cols, spec.words(df).alias("words"))
    schema = (
        words_df.select(*group_cols)
        .selectExpr("*", "'' AS term", "0L AS doc_freq", "0L AS total_count")
        .schema
    )

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_lists, row_text_ids = tokenize_distinct_texts(batch["words"])
            terms, text_ids, term_ids = batch_terms(word_lists)
            packed_keys, term_freqs = np.unique(
                text_ids << 32 | term_ids, return_counts=True
            )
            text_ids, term_ids = packed_keys >> 32, packed_keys & 0xFFFFFFFF
            for group_keys, row_indices in _groups(batch, group_cols):
                doc_counts = np.bincount(
                    row_text_ids[row_indices], minlength=len(word_lists)
                )[text_ids]
                totals = [
                    np.bincount(term_ids, weights).astype(np.int64)
                    for weights in (doc_counts, doc_counts * term_freqs)
                ]
                present_ids = np.flatnonzero(totals[0])
                key_arrays = (pa.repeat(key, len(present_ids)) for key in group_keys)
                yield pa.record_batch(
                    [
                        *key_arrays,
                        terms.take(present_ids),
                        *(total[present_ids] for total in totals),
                    ],
                    schema.names,
                )

    return _sum_term_counts(words_df.mapInArrow(count_batch_terms, schema), group_cols)


def _groups(
    batch: pa.RecordBatch, group_cols: Sequence[str]
) -> Iterator[tuple[list[pa.Scalar], np.ndarray]]:
    """Yield the keys and row indices of each group in a batch."""
    if not group_cols:
        yield [], np.arange(len(batch))
        return
    key_table = pa.table(
        {name: batch[name] for name in group_cols} | {"_row": np.arange(len(batch))}
    )
    groups = key_table.group_by(list(group_cols), use_threads=False).aggregate(
        [("_row", "list")]
    )
    for row_indices, *keys in zip(
        groups["_row_list"], *(groups[name] for name in group_cols)
    ):
        yield keys, row_indices.values.to_numpy()


def _sum_term_counts(
    term_counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return term_counts_df.groupBy(*group_cols, "term").agg(
        *(F.sum(name).alias(name) for name in ("doc_freq", "total_count"))
    )


def fit_vocabulary(
    df: DataFrame, spec: FeatureSpec, term_counts_df: DataFrame | None = None
) -> DataFrame:
    """Return the vocabulary terms with their ``doc_freq``, ``total_count`` and smoothed ``idf``.

    ``term_counts_df`` is an optional precomputed ``count_terms`` result for ``df``, with any grouping.
    """
    num_docs = df.select(F.count("*")).scalar()
    counts_df = (
        count_terms(df, spec)
        if term_counts_df is None
        else _sum_term_counts(term_counts_df)
    )
    frequent_df = counts_df.filter(F.col("doc_freq") >= spec.min_documents)
    vocabulary_df = top_rows(
        frequent_df, [F.desc("total_count"), "term"], spec.max_terms
    )
    return vocabulary_df.withColumn(
        "idf", F.log((num_docs + 1) / F.expr("doc_freq + 1")) + 1
    )


def fit_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's values (``token``), counts (``n_rows``) and mode (``fill``, the smallest value on ties)."""
    counts_df = (
        cells(df, columns, "token")
        .filter("token IS NOT NULL")
        .groupBy("source", "token")
        .count()
    )
    modes_df = counts_df.groupBy("source").agg(
        F.expr("min(struct(-count, token)).token AS fill")
    )
    # There is one mode per column, so the broadcast can't grow with the data.
    return lookup(counts_df, F.broadcast(modes_df), ["source"]).withColumnRenamed(
        "count", "n_rows"
    )


def fit_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact ``median`` and its population standard deviation (``scale``) after median imputation.

    Constant columns get a scale of 1, and all-null columns are omitted.
    """
    counts_df = cells(df, columns, "value").groupBy("source", "value").count()
    cumulative_df = running_totals(
        counts_df, ["value"], {"reach": "if(value IS NULL, 0, count)"}, ["source"]
    )
    lower_sql, upper_sql = (
        f"min(if(2 * reach {op} total_reach, value, NULL))" for op in (">=", ">")
    )
    # Scale deviations by a power of two near the largest absolute value so that squaring them can't overflow.
    unit_sql = "pow(2, coalesce(floor(log2(max(abs(value)))) - 1, 0)) AS unit"
    medians_df = cumulative_df.groupBy("source").agg(
        F.expr(f"{lower_sql} / 2 + {upper_sql} / 2 AS median"), F.expr(unit_sql)
    )
    column_stats_df = F.broadcast(medians_df.filter("median IS NOT NULL"))
    variance_sql = (
        "sum(count * gap * gap) / sum(count) - pow(sum(count * gap) / sum(count), 2)"
    )
    return (
        lookup(cumulative_df, column_stats_df, ["source"], "inner")
        .withColumn("gap", F.expr("coalesce(value / unit - median / unit, 0D)"))
        .groupBy("source", "median", "unit")
        .agg(F.expr(f"{variance_sql} AS variance"))
        .selectExpr(
            "source", "median", "if(variance > 0, sqrt(variance) * unit, 1D) AS scale"
        )
    )


def fit_feature_table(
    df: DataFrame, spec: FeatureSpec, term_counts_df: DataFrame | None = None
) -> DataFrame:
    """Return all fitted features with their ``block`` and ``feature_name``. Sort by ``FEATURE_ORDER`` to order them."""
    df = spec.select(df)
    block_dfs = [create_small_table(df.sparkSession, FEATURE_SCHEMA)]
    if spec.text:
        vocabulary_df = fit_vocabulary(df, spec, term_counts_df).selectExpr(
            "'text' AS block", "term AS token", "idf"
        )
        block_dfs.append(vocabulary_df.withColumn("source", F.lit(spec.text)))
    if spec.categories:
        block_dfs.append(
            fit_categories(df, spec.categories).withColumn("block", F.lit("cat"))
        )
    if spec.numbers:
        block_dfs.append(
            fit_numbers(df, spec.numbers).withColumn("block", F.lit("num"))
        )
    features_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), block_dfs
    )
    return features_df.withColumns(
        {
            "feature_name": F.expr(
                "block || ':' || concat_ws('=', if(block = 'text', NULL, source), token)"
            ),
            "source_place": F.array_position(F.lit(spec.columns), F.col("source")),
        }
    )


def with_feature_index(features_df: DataFrame) -> DataFrame:
    """Add a zero-based ``feature_index`` to a feature table of any size and materialize the result."""
    numbered_df = add_row_numbers(materialize(features_df), FEATURE_ORDER, "place")
    return materialize(
        numbered_df.withColumn("feature_index", F.expr("int(place - 1)")).drop(
            "place", "total_place"
        )
    )
