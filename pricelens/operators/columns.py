"""Column helpers that adapt to a DataFrame's schema."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the requested columns that exist, in the given order, and log a warning for any that are missing."""
    available = set(df.columns)
    if missing := [name for name in columns if name not in available]:
        log.warning("Leaving out columns that the input lacks: %s", ", ".join(missing))
    return df.select(*(name for name in columns if name in available))


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with a column in any of the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines a projected expression into every downstream filter that uses it. It never
    pushes such a filter below a generator, so a one-element ``explode`` avoids repeating expensive parsing.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
