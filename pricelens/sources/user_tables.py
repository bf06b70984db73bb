"""Readers for Parquet or CSV tables at user-supplied paths."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricelens.functions import csv_text
from pricelens.operators.catalog import Catalog
from pricelens.operators.joins import with_group_values
from pricelens.sources.csv_records import (
    first_line,
    line_place,
    placed_lines,
    whole_records,
)
from pricelens.sources.csv_tables import PARSE_OPTIONS, nan_to_null
from pricelens.sources.tables import SCHEMAS
from pricelens.workspace import materialize_as_parquet, run_concurrently, materialize

# Maps alternative column names used in card database exports to the standard names.
COLUMN_ALIASES = {"desc": "description", "frameType": "frame_type"}
_BOM = "\ufeff"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under a path as string columns, splitting large files across tasks regardless of content.

    A first pass checks that no value spans lines, in which case Spark's built-in reader can split the files. Otherwise,
    lines are reassembled into complete records and passed to the same parser. Blank lines are skipped. The read
    fails if the file headers differ in column names or order.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = placed_lines(text_df, F.col("_metadata.file_path"))
    # Spark's parser strips a byte order mark (BOM) from each task's first record, so only the header may start with one.
    no_inner_bom = F.count_if(F.col("line").startswith(_BOM)) == first_line()[
        "line"
    ].startswith(_BOM).cast("int")
    is_splittable = (F.bool_and(_is_single_line_record()) & no_inner_bom).alias("plain")
    files = materialize(lines.groupBy("file_name").agg(first_line(), is_splittable))
    if files.filter("NOT plain").isEmpty():
        return spark.read.options(**PARSE_OPTIONS, recursiveFileLookup=True).csv(
            path, _parse_header_schema(files, path), header=True
        )

    records = whole_records(lines)
    files = materialize(records.groupBy("file_name").agg(first_line()))
    with_header_position = with_group_values(
        records, files.select("file_name", "first.place"), ["file_name"]
    )
    # A line can contain several records separated by bare carriage returns. A BOM only counts at the start of a file.
    is_first_line = (line_place() == F.col("place")).alias("starts_file")
    split_records = csv_text.extract_records(
        F.when(is_first_line, F.col("line")).otherwise(F.concat(F.lit("\n"), "line"))
    )
    data_rows = with_header_position.select(
        is_first_line, F.posexplode(split_records)
    ).filter("col != '' AND NOT (starts_file AND pos = 0)")
    column_names = _parse_header_schema(files, path).names
    # Prepend an empty cell to each record so the parser doesn't mistake a value's first character for a BOM.
    cell_schema = ", ".join(
        f"cell_{index} string" for index in range(len(column_names) + 1)
    )
    parsed = data_rows.select(
        F.inline(
            F.array(F.from_csv(F.concat(F.lit(","), "col"), cell_schema, PARSE_OPTIONS))
        )
    )
    return parsed.drop("cell_0").toDF(*column_names)


def _is_single_line_record() -> Column:
    """Check that a line starting outside quotes also ends outside them, and that Spark won't split or skip it.

    A file starts outside quotes, so if this holds for all of its lines, each is a complete record or blank.
    """
    line = F.col("line")
    has_unclosed_quote = line.contains('"') & csv_text.ends_inside_quotes(line)
    has_embedded_cr = F.instr(line, "\r").between(1, F.length(line) - 1)
    has_only_control_chars = line.rlike(r"\A[ \t\r]*+[\x00-\x20]++\z")
    return ~(has_unclosed_quote | has_embedded_cr | has_only_control_chars)


def _parse_header_schema(files: DataFrame, path: str) -> StructType:
    """Build an all-string schema from the files' headers (``first``), which must match case-insensitively."""
    cells = F.transform(
        csv_text.cells(csv_text.extract_first_record("first.line")), csv_text.unquote
    )
    header = F.struct(
        F.transform(cells, lambda cell: F.lower(cell)).alias("key"),
        cells.alias("cells"),
        "file_name",
    )
    min_header, max_header = (
        files.filter("first IS NOT NULL").agg(F.min(header), F.max(header)).first()
    )
    if min_header is None:
        raise ValueError(f"There is no CSV file with a header in {path}.")
    if min_header.key != max_header.key:
        raise ValueError(
            f"CSV header does not conform: {max_header.file_name} has {max_header.cells}, others have {min_header.cells}."
        )
    return StructType(
        [
            StructField(name, StringType())
            for name in _deduplicate_column_names(min_header.cells)
        ]
    )


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append the column index to empty and duplicate header names, as Spark's CSV reader does."""
    counts = Counter(name.lower() for name in names)
    return [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(names)
    ]


def read_csv_by_name(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files that share a header. Columns in the DDL ``schema`` are cast, and the rest remain strings."""
    raw_df = read_csv_text(spark, path)
    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}

    def cast_column(name: str) -> Column:
        # Tools that store nullable IDs as floats write 7 as 7.0.
        return F.regexp_replace(name, r"(?<=\d)\.0*$", "").try_cast(types[name])

    casts = {
        name: cast_column(name)
        for name in raw_df.columns
        if types.get(name, StringType()) != StringType()
    }
    return nan_to_null(raw_df.withColumns(casts))


def read_user_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a ``.parquet`` file or folder as Parquet, and any other path as CSV with the types of ``table_name``.

    CSV is parsed once and materialized as Parquet for subsequent passes.
    """
    is_parquet = path.rstrip("/").endswith(".parquet")
    df = (
        spark.read.parquet(path)
        if is_parquet
        else materialize_as_parquet(read_csv_by_name(spark, path, SCHEMAS[table_name]))
    )
    return df.withColumnsRenamed(
        {old: new for old, new in COLUMN_ALIASES.items() if new not in df.columns}
    )


def read_catalog(
    spark: SparkSession, cards_path: str, sets_path: str, links_path: str
) -> Catalog:
    """Read the card, set and link tables concurrently into a ``Catalog``."""
    sources = zip(
        (cards_path, sets_path, links_path), ("cards", "card_sets", "card_set_links")
    )
    return Catalog(
        *run_concurrently(
            spark,
            *(
                lambda source=source: read_user_table(spark, *source)
                for source in sources
            ),
        )
    )
