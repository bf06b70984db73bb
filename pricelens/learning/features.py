"""Fitted feature preprocessing that transforms rows into long-format tables or sparse vectors."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pricelens.learning.encoder import (
    Encoder,
    Entries,
    TfidfEncoder,
    collect_sorted_features,
    multi_hot_entries,
)
from pricelens.learning.spec import FeatureSpec
from pricelens.learning.statistics import cells, fit_feature_table, with_feature_index
from pricelens.operators.joins import broadcast_if_small, lookup
from pricelens.sources.outputs import OutputFolder
from pricelens.workspace import spread


@dataclass(frozen=True)
class FittedFeatures:
    """A spec and its feature table. The zero-based ``feature_index`` orders text, categorical, then numeric blocks."""

    spec: FeatureSpec
    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec = FeatureSpec()) -> "FittedFeatures":
        """Fit preprocessing on the ``spec`` columns present in ``df``."""
        spec = spec.available_in(df)
        return cls(spec, with_feature_index(fit_feature_table(df, spec)))

    def save(self, folder: OutputFolder) -> None:
        """Write the ``features`` table and ``spec.json`` to ``folder``, overwriting existing versions."""
        folder.write("features", self.table)
        folder.write_document("spec.json", asdict(self.spec))

    @classmethod
    def load(cls, folder: OutputFolder) -> "FittedFeatures":
        """Load fitted preprocessing from ``folder``."""
        return cls(
            FeatureSpec.from_document(folder.read_document("spec.json")),
            folder.read("features"),
        )

    def _block(self, name: str) -> DataFrame:
        return self.table.filter(F.col("block") == name)

    def text_values(self, df: DataFrame, key_col: str = "row_id") -> DataFrame:
        """Compute the TF-IDF ``value`` of each vocabulary term (``token``) in each row. Requires no shuffle."""
        vocabulary = collect_sorted_features(self._block("text"))
        encoder = TfidfEncoder(
            vocabulary["token"].combine_chunks(), vocabulary["idf"].to_numpy()
        )

        def compute_tfidf(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_indices, term_indices, values = encoder(batch["words"])
                columns = [
                    batch[key_col].take(row_indices),
                    encoder.terms.take(term_indices),
                    term_indices,
                    values,
                ]
                yield pa.record_batch(
                    columns, [key_col, "token", "feature_index", "value"]
                )

        words_df = spread(df).select(key_col, self.spec.words(df).alias("words"))
        key_type = df.schema[key_col].dataType.simpleString()
        tfidf_df = words_df.mapInArrow(
            compute_tfidf,
            f"{key_col} {key_type}, token string, feature_index int, value double",
        )
        return tfidf_df.withColumn("feature_name", F.expr("'text:' || token"))

    def filled_categories(self, df: DataFrame, key_col: str = "row_id") -> DataFrame:
        """Impute null categories with the training mode. A column with no training values is all null."""
        fill_values = dict(
            self._block("cat").select("source", "fill").distinct().collect()
        )
        imputed_cols = (
            (
                F.coalesce(name, F.lit(fill_values[name]))
                if name in fill_values
                else F.lit(None).cast("string")
            ).alias(name)
            for name in self.spec.categories
        )
        return self.spec.select(df, key_col).select(key_col, *imputed_cols)

    def category_values(self, df: DataFrame, key_col: str = "row_id") -> DataFrame:
        """One-hot encode the categorical columns in long format, dropping categories unseen in training."""
        tokens_df = cells(
            self.filled_categories(df, key_col), self.spec.categories, "token", key_col
        )
        index_df = broadcast_if_small(
            self._block("cat").select(
                "source", "token", "feature_index", "feature_name"
            )
        )
        return lookup(tokens_df, index_df, ["source", "token"], "inner").withColumn(
            "value", F.lit(1.0)
        )

    def number_values(self, df: DataFrame, key_col: str = "row_id") -> DataFrame:
        """Return the numeric columns in long format, median-imputed as ``filled`` and scaled as ``value``."""
        numeric_df = cells(
            self.spec.select(df, key_col), self.spec.numbers, "number", key_col
        )
        column_stats_df = F.broadcast(self._block("num"))
        return lookup(numeric_df, column_stats_df, ["source"], "inner").selectExpr(
            "*",
            "coalesce(number, median) AS filled",
            "coalesce(number, median) / scale AS value",
        )

    def matrix(self, df: DataFrame, key_col: str = "row_id") -> DataFrame:
        """Return the sparse feature matrix in long format, with one row per input row and nonzero feature."""
        blocks = [
            (self.spec.text, self.text_values),
            (self.spec.categories, self.category_values),
            (self.spec.numbers, self.number_values),
        ]
        block_dfs = [
            encode(df, key_col).select(
                key_col, "feature_index", "feature_name", "value"
            )
            for cols, encode in blocks
            if cols
        ]
        return reduce(DataFrame.unionByName, block_dfs).filter("value != 0")

    def with_vectors(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add each row's features as a sparse MLlib vector. Overflows are clamped to the nearest finite value.

        Rows are shuffled only to join rare categories, if there are any.
        """
        encoder = Encoder(self.spec, self.table)
        encode_batch = encoder.coders
        num_features = encoder.size
        feature_indices = np.append(encoder.shipped["feature_index"], -1)

        @F.arrow_udf(StructType([StructField("vector", VectorUDT())]))
        def assemble_vectors(inputs: pa.Array, rare_indices: pa.Array) -> pa.Array:
            encoded = encode_batch(inputs)
            entries = Entries.of(
                encoded._replace(features=feature_indices[encoded.features]),
                multi_hot_entries(rare_indices),
            )
            valid_indices = np.flatnonzero(
                (entries.features >= 0) & (entries.values != 0)
            )
            valid_indices = valid_indices[
                np.lexsort(
                    [entries.features[valid_indices], entries.rows[valid_indices]]
                )
            ]
            offsets = np.searchsorted(
                entries.rows[valid_indices], np.arange(len(inputs) + 1)
            )
            sparse_arrays = entries.features[valid_indices].astype(
                np.int32
            ), np.nan_to_num(entries.values[valid_indices])
            is_dense = np.zeros(len(inputs), np.int8)
            sizes = np.full(len(inputs), num_features, np.int32)
            fields = [
                is_dense,
                sizes,
                *(
                    pa.ListArray.from_arrays(offsets, values)
                    for values in sparse_arrays
                ),
            ]
            vectors = pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)
            return pa.StructArray.from_arrays([vectors], ["vector"])

        inputs_df = encoder.with_inputs(df, spread)
        return inputs_df.withColumn(
            output_col, assemble_vectors("_inputs", "_rare")["vector"]
        ).drop("_inputs", "_rare")
