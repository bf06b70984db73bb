"""Encode Arrow batches as sparse feature values on executors."""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.learning.spec import FeatureSpec
from pricelens.learning.statistics import FEATURE_ORDER, with_feature_index
from pricelens.learning.terms import batch_terms, tokenize_distinct_texts
from pricelens.operators.joins import lookup, lookup_evenly
from pricelens.operators.ordering import top_rows
from pricelens.workspace import materialize


class Entries(NamedTuple):
    """Sparse matrix entries in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, *parts: "Entries") -> "Entries":
        """Concatenate the entries of all parts."""
        return cls(*map(np.concatenate, zip(*parts)))


def _non_null_indices(indices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of the non-null indices."""
    indices = indices.fill_null(-1).to_numpy()
    positions = np.flatnonzero(indices >= 0)
    return positions, indices[positions]


class TfidfEncoder(NamedTuple):
    """Encode each row's words as L2-normalised TF-IDF term weights."""

    terms: pa.Array
    idf: np.ndarray

    def __call__(self, words: pa.Array) -> Entries:
        word_lists, text_indices = tokenize_distinct_texts(words)
        return self.weights(word_lists.take(text_indices))

    def weights(self, word_lists: pa.ListArray) -> Entries:
        """Compute the TF-IDF weights for each word list."""
        (rows, features, counts), norms = self._counted(word_lists)
        return Entries(rows, features, counts * self.idf[features] / norms)

    def without_idf(self, word_lists: pa.ListArray) -> Entries:
        """Return the weights divided by IDF, ordered by term count. Equal counts within a row give equal values."""
        (rows, features, counts), norms = self._counted(word_lists)
        order = np.argsort(counts.astype(np.uint8), kind="stable")
        return Entries(rows[order], features[order], (counts / norms)[order])

    def _counted(self, word_lists: pa.ListArray) -> tuple[Entries, np.ndarray]:
        """Return term counts per row and feature, and for each entry the L2 norm of its row's raw weights."""
        terms, rows, term_indices = batch_terms(word_lists)
        features = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()[term_indices]
        packed_keys, counts = np.unique(
            (rows << 32 | features)[features >= 0], return_counts=True
        )
        rows = packed_keys >> 32
        features = packed_keys.astype(np.int32)
        raw_weights = counts * self.idf[features]
        return (
            Entries(rows, features, counts),
            np.sqrt(np.bincount(rows, raw_weights * raw_weights))[rows],
        )


class CategoryEncoder(NamedTuple):
    """One-hot encode a categorical column. Nulls are imputed first, and unseen categories produce no entry."""

    first_feature: int
    categories: pa.Array
    fill: str

    def __call__(self, values: pa.Array) -> Entries:
        return one_hot_entries(
            pc.add(
                pc.index_in(values.fill_null(self.fill), self.categories),
                self.first_feature,
            )
        )


def one_hot_entries(indices: pa.Array) -> Entries:
    """Return an entry of 1 at each row's feature index, skipping nulls."""
    rows, features = _non_null_indices(indices)
    return Entries(rows, features, np.ones(len(rows)))


def multi_hot_entries(indices: pa.ListArray, offset: int = 0) -> Entries:
    """Return an entry of 1 at each non-null index in a row's list, shifted by ``offset``."""
    flat_entries = one_hot_entries(indices.flatten().cast(pa.int32()))
    return Entries(
        pc.list_parent_indices(indices).to_numpy()[flat_entries.rows],
        offset + flat_entries.features,
        flat_entries.values,
    )


class NumericEncoder(NamedTuple):
    """Impute nulls with the median, then divide by the column's scale."""

    feature: int
    median: float
    scale: float

    def __call__(self, values: pa.Array) -> Entries:
        scaled = pc.divide(values.fill_null(self.median), self.scale).to_numpy()
        return Entries(
            np.arange(len(values)), np.full(len(values), self.feature), scaled
        )


class Coders(NamedTuple):
    """Executor-side preprocessing: one encoder per input column, covering the ``size`` features shipped to tasks."""

    by_column: Mapping[str, Callable[[pa.Array], Entries]]
    size: int

    def __call__(self, inputs: pa.StructArray) -> Entries:
        """Encode a batch of model inputs, appending a constant feature of 1 for the intercept."""
        num_rows = len(inputs)
        parts = [
            encoder(inputs.field(column)) for column, encoder in self.by_column.items()
        ]
        return Entries.of(
            *parts,
            Entries(
                np.arange(num_rows), np.full(num_rows, self.size), np.ones(num_rows)
            ),
        )

    def margins(
        self, inputs: pa.StructArray, weight_vectors: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute the dot product of each weight vector with every row's features."""
        return self.partial_margins(inputs, weight_vectors) + [
            [weights[self.size]] for weights in weight_vectors
        ]

    def partial_margins(
        self, inputs: pa.StructArray, weight_vectors: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute margins without the intercept. Duplicate texts and all-null columns are encoded only once."""
        margins = np.zeros((len(weight_vectors), len(inputs)))
        for column, encoder in self.by_column.items():
            values = inputs.field(column)
            value_indices = slice(None)
            if values.null_count == len(values):
                values = values[:1]
            if isinstance(encoder, TfidfEncoder):
                (values, value_indices), encoder = (
                    tokenize_distinct_texts(values),
                    encoder.weights,
                )
            entries = encoder(values)
            for weights, margin in zip(weight_vectors, margins):
                margin += np.bincount(
                    entries.rows,
                    weights[entries.features] * entries.values,
                    len(values),
                )[value_indices]
        return margins

    def only(self, columns: Collection[str]) -> "Coders":
        """Select the encoders for the given columns, preserving their feature indices."""
        return self._replace(
            by_column={
                name: encoder
                for name, encoder in self.by_column.items()
                if name in columns
            }
        )

    def factored(
        self, inputs: pa.StructArray
    ) -> tuple[Entries, np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        """Encode a batch as sparse entries, per-row text indices, per-feature scale factors and numeric features.

        Each distinct text is stored once, as an extra row after the input rows, starting at row ``len(inputs)``.
        """
        parts = []
        text_indices = np.zeros(len(inputs), np.intp)
        factors = np.ones(self.size + 1)
        numeric_features = {}
        for column, encoder in self.by_column.items():
            if isinstance(encoder, NumericEncoder):
                numeric_features[encoder.feature] = encoder(inputs.field(column)).values
            elif isinstance(encoder, TfidfEncoder):
                word_lists, text_indices = tokenize_distinct_texts(inputs.field(column))
                entries = encoder.without_idf(word_lists)
                parts.append(entries._replace(rows=len(inputs) + entries.rows))
                factors[: len(encoder.idf)] = encoder.idf
            else:
                parts.append(encoder(inputs.field(column)))
        return (
            Entries.of(*parts, one_hot_entries(pa.repeat(self.size, len(inputs)))),
            text_indices,
            factors,
            numeric_features,
        )

    def magnitudes(self) -> np.ndarray:
        """Estimate each feature's training magnitude, at least 1. Only near-constant numeric features can be huge."""
        magnitudes = np.ones(self.size + 1)
        for encoder in self.by_column.values():
            if isinstance(encoder, NumericEncoder):
                magnitudes[encoder.feature] = max(
                    1, abs(encoder.median / encoder.scale)
                )
        return magnitudes


def collect_sorted_features(features: DataFrame) -> pa.Table:
    """Collect features to the driver as a sorted Arrow table. The input must be small."""
    return features.toArrow().sort_by([(name, "ascending") for name in FEATURE_ORDER])


def _build_encoder(features: pa.Table):
    first_row = features.slice(0, 1).to_pylist()[0]
    tokens = pa.concat_arrays(features["token"].chunks)
    if first_row["block"] == "text":
        return TfidfEncoder(tokens, features["idf"].to_numpy())
    if first_row["block"] == "cat":
        return CategoryEncoder(first_row["slot"], tokens, first_row["fill"])
    return NumericEncoder(first_row["slot"], first_row["median"], first_row["scale"])


class Encoder:
    """Feature encoder for training and scoring, built from a spec and any number (``size``) of fitted features.

    ``shipped`` is the bounded subset sent to tasks, where the column encoders index it sequentially. Any remaining
    categories stay in the ``rare`` DataFrame and are looked up with joins.
    """

    def __init__(self, spec: FeatureSpec, features: DataFrame):
        self.spec = spec
        self._spark = features.sparkSession
        self.rare, self._rare_fills = None, {}
        features = features.drop("feature_index")
        shipped = collect_sorted_features(
            features.limit(
                spec.max_terms + len(spec.numbers) + spec.common_categories + 1
            )
        )
        if (
            shipped.filter(pc.field("block") == "cat").num_rows
            <= spec.common_categories
        ):
            self.size = shipped.num_rows
            self.shipped = _append_index_column(shipped, "feature_index")
        else:
            self._split(with_feature_index(features))
        slots = _append_index_column(self.shipped, "slot")
        sources = slots["source"].unique().to_pylist()
        self.coders = Coders(
            {
                name: _build_encoder(slots.filter(pc.field("source") == name))
                for name in sources
            },
            len(slots),
        )

    def _split(self, features: DataFrame) -> None:
        """Split off rare categories. The rest is bounded: a capped vocabulary, one fill and one number per column."""
        categories = features.filter("block = 'cat'")
        common = materialize(
            top_rows(
                categories,
                [F.desc("n_rows"), "feature_index"],
                self.spec.common_categories,
            )
        )
        self.size, self.shipped = features.count(), collect_sorted_features(
            features.filter("block != 'cat'").union(common)
        )
        if self.size > self.shipped.num_rows:
            self.rare = materialize(
                lookup(
                    categories,
                    common.select("feature_index"),
                    ["feature_index"],
                    "left_anti",
                )
            )
            self._rare_fills = dict(
                sorted(self.rare.select("source", "fill").distinct().collect())
            )

    def table(self) -> DataFrame:
        """Return every feature with its ``feature_index``."""
        shipped = self._spark.createDataFrame(self.shipped)
        return shipped if self.rare is None else shipped.unionByName(self.rare)

    def matches(self, other: "Encoder") -> bool:
        """Check whether both encoders produce the same features for every row."""
        if other is self:
            return True
        if (self.spec, self.size, self.shipped) != (
            other.spec,
            other.size,
            other.shipped,
        ):
            return False
        return self.rare is None or self.rare.exceptAll(other.rare).isEmpty()

    def with_inputs(
        self,
        rows: DataFrame,
        partition_fn: Callable[[DataFrame], DataFrame],
        rare_values: DataFrame | None = None,
    ) -> DataFrame:
        """Add the ``_inputs`` struct for the column encoders. ``partition_fn`` partitions rows before tokenisation.

        Also adds the ``_rare`` array, which holds the ``feature_index`` of each of the row's rare categories or, if
        ``rare_values`` is given, the ``value`` for that index. The array may contain nulls.
        """
        cleaned = self._cleaned(rows)
        return partition_fn(self._with_rare(rows, cleaned, rare_values)).withColumn(
            "_inputs", F.struct(*cleaned.values())
        )

    def shipped_inputs(self, rows: DataFrame) -> dict[str, Column]:
        """Return cleaned encoder inputs for the spec columns that exist in ``rows`` and have no rare categories."""
        names = (
            set(self.spec.columns).intersection(rows.columns) - self._rare_fills.keys()
        )
        return {
            name: column
            for name, column in self._cleaned(rows).items()
            if name in names
        }

    def _cleaned(self, rows: DataFrame) -> dict[str, Column]:
        cleaned = dict(zip(self.spec.columns, self.spec.cleaned(rows)))
        if self.spec.text:
            cleaned[self.spec.text] = self.spec.words(rows).alias(self.spec.text)
        return cleaned

    def _with_rare(
        self, rows: DataFrame, cleaned: Mapping[str, Column], values: DataFrame | None
    ) -> DataFrame:
        """Add ``_rare`` with one join per column with rare categories. Batch joins spread skewed keys across tasks."""
        if self.rare is None:
            return rows.withColumn("_rare", F.array().cast("array<int>"))
        default_values = self.rare.withColumn("value", F.col("feature_index"))
        rare_values = (
            default_values
            if values is None
            else materialize(self.rare.join(values, "feature_index"))
        )
        join_keys = {
            f"_token_{name}": F.coalesce(cleaned[name], F.lit(fill))
            for name, fill in self._rare_fills.items()
        }
        rows = rows.withColumns(join_keys)
        value_cols = [f"_value_{name}" for name in self._rare_fills]
        keys_df = None if rows.isStreaming else materialize(rows.select(*join_keys))
        for name, key_col, value_col in zip(self._rare_fills, join_keys, value_cols):
            lookup_df = (
                rare_values.filter(F.col("source") == name)
                .select("token", "value")
                .toDF(key_col, value_col)
            )
            rows = (
                lookup(rows, lookup_df, [key_col])
                if keys_df is None
                else lookup_evenly(rows, lookup_df, [key_col], keys_df)
            )
        return rows.withColumn("_rare", F.array(*value_cols)).drop(
            *join_keys, *value_cols
        )


def _append_index_column(features: pa.Table, name: str) -> pa.Table:
    return features.append_column(
        name, pa.array(np.arange(features.num_rows, dtype=np.int32))
    )
