"""Read and write CSV tables, preserving quotes, line breaks and leading and trailing whitespace."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

# Spark's defaults escape quotes with a backslash and trim values on write; other tools expect neither.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# If unset, charToEscapeQuoteEscaping defaults to NUL, which the parser then drops from quoted values.
PARSE_OPTIONS = {**DIALECT, "charToEscapeQuoteEscaping": '"'}
# A Unicode noncharacter. Using it as nullValue lets the reader distinguish empty strings from nulls.
UNUSED_NULL_TOKEN = "\uffff"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    double_columns = [
        field.name for field in df.schema if field.dataType == DoubleType()
    ]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_columns}
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for standard CSV with a header row. NaN is written as null."""
    return nan_to_null(df).write.format("csv").options(**DIALECT, header=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read ``csv_writer`` output, inferring types if ``schema`` is omitted. Files are not split across tasks.

    An explicit schema must match the header's column names and order. NaN is read as null, as are empty
    strings unless ``keep_empty_text`` is set.
    """
    reader = spark.read.options(
        **PARSE_OPTIONS,
        header=True,
        multiLine=True,
        recursiveFileLookup=True,
        enforceSchema=False,
    )
    if keep_empty_text:
        reader = reader.option("nullValue", UNUSED_NULL_TOKEN)
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    return nan_to_null(reader.csv(path))
