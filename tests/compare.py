"""Helpers to run DuckDB SQL over a folder of tables and compare results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that floating-point error can't reorder rows."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    table = pa.table(columns, table.column_names)
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in fields
            if not pa.types.is_list(field.type)
        ]
    )


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Table:
    values = pc.list_flatten(lists)
    return pa.table(
        {
            "place": np.arange(len(values)),
            "row": pc.list_parent_indices(lists),
            "value": values,
        }
    )


def _get_column_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert _get_column_types(actual) == _get_column_types(expected), (
        actual.schema.types,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_list(actual_col.type):
            assert_tables_equal(
                _flatten_lists(actual_col), _flatten_lists(expected_col)
            )
            matches = (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=0,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = int(np.argmin(matches))
        assert (
            matches.all()
        ), f"{actual.slice(first_mismatch, 1).to_pylist()} != {expected.slice(first_mismatch, 1).to_pylist()}"
