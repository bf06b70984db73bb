"""Specification of the columns a model may use as features."""

import logging
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pricelens.functions.numbers import finite_or_null
from pricelens.functions.text import spaced_words, text_or_default
from pricelens.learning.terms import SPACED_WORDS_COLUMN

log = logging.getLogger(__name__)

# Allowlist of candidate feature columns, which keeps prices, labels, names and IDs out of the model.
CATEGORY_COLUMNS = (
    "frame_type",
    "attribute",
    "race",
    "archetype",
    "type",
    "rarity",
    "variant",
    "condition",
    "set_name",
    "match_level",
)
NUMBER_COLUMNS = (
    "atk",
    "def",
    "level",
    "linkval",
    "views",
    "upvotes",
    "favorites",
    "comments",
)


@dataclass(frozen=True)
class FeatureSpec:
    """Feature configuration: an optional text column, plus categorical and numeric columns.

    The vocabulary holds the ``max_terms`` most frequent terms that appear in at least ``min_documents`` rows.
    The text column may be pre-tokenized, either as an array or as the output of ``with_words``.
    At most ``common_categories`` categories are sent to tasks. The rest stay distributed, with no effect on features.
    """

    text: str | None = "description"
    categories: tuple[str, ...] = CATEGORY_COLUMNS
    numbers: tuple[str, ...] = NUMBER_COLUMNS
    min_documents: int = 3
    max_terms: int = 30_000
    missing_text: str = ""
    common_categories: int = 50_000

    @property
    def columns(self) -> list[str]:
        """The feature columns in block order."""
        return [*([self.text] if self.text else []), *self.categories, *self.numbers]

    def available_in(self, rows: DataFrame) -> "FeatureSpec":
        """Return a copy of this spec restricted to the columns present in ``rows``, and log those columns."""
        available_cols = set(rows.columns)
        spec = replace(
            self,
            text=self.text if self.text in available_cols else None,
            categories=tuple(
                name for name in self.categories if name in available_cols
            ),
            numbers=tuple(name for name in self.numbers if name in available_cols),
        )
        if not spec.columns:
            raise ValueError(
                f"The input has none of the feature columns: {', '.join(self.columns)}"
            )
        log.info(
            "Features: text %s, categories %s, numbers %s",
            spec.text,
            spec.categories,
            spec.numbers,
        )
        return spec

    def select(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select ``passthrough_cols`` unchanged, followed by the cleaned feature columns."""
        return rows.select(*passthrough_cols, *self.cleaned(rows))

    def cleaned(self, rows: DataFrame) -> tuple[Column, ...]:
        """Return cleaned feature columns: null text is filled; non-finite numbers and missing columns become null."""
        return _cleaned(
            self, frozenset(self.columns) - frozenset(rows.columns), self.is_cut(rows)
        )

    def is_cut(self, rows: DataFrame) -> bool:
        """Return whether the text column is already tokenized."""
        dtype = rows.schema[self.text].dataType if self.text in rows.columns else None
        return isinstance(dtype, ArrayType) or (
            isinstance(dtype, StructType) and dtype.names == [SPACED_WORDS_COLUMN]
        )

    def words(self, rows: DataFrame) -> Column:
        """Return the words column that tasks build terms from. ``terms.tokenize_distinct_texts`` turns it into lists."""
        return (
            F.col(self.text)
            if self.is_cut(rows)
            else F.struct(
                spaced_words(self.cleaned(rows)[0]).alias(SPACED_WORDS_COLUMN)
            )
        )

    def with_words(self, rows: DataFrame) -> DataFrame:
        """Pre-tokenize the text column, for data that is materialized and reused across fits."""
        return rows.withColumn(self.text, self.words(rows)) if self.text else rows

    @classmethod
    def from_document(cls, document: dict) -> "FeatureSpec":
        """Rebuild a spec from ``dataclasses.asdict`` output after a JSON round trip."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in document.items()
            }
        )


@cache
def _cleaned(
    spec: FeatureSpec, absent: frozenset[str], is_cut: bool
) -> tuple[Column, ...]:
    def clean_column(name: str) -> Column:
        raw_col = F.lit(None) if name in absent else F.col(name)
        if name == spec.text:
            return raw_col if is_cut else text_or_default(raw_col, spec.missing_text)
        return (
            finite_or_null(raw_col) if name in spec.numbers else raw_col.cast("string")
        )

    return tuple(clean_column(name).alias(name) for name in spec.columns)
