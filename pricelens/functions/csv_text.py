"""Column expressions that parse CSV text into records and cells.

``from_csv`` parses a single record with a fixed schema. Price dumps contain many records and each
file has its own schema, so they are split here and mapped to columns by header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is special only at the start of a cell. Possessive quantifiers keep matching linear and avoid stack overflows.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
CELL_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
RECORD_PATTERN = (
    rf"(?:\A\ufeff)?+(?:[ \t]*+(?:[\r\n]|\z))*+({CELL_PATTERN}(?:,{CELL_PATTERN})*+)"
)


def extract_first_record(content: Column | str) -> Column:
    """Return the first record after any byte order mark and blank lines, or null if there is none."""
    return F.nullif(F.regexp_extract(content, RECORD_PATTERN, 1), F.lit(""))


def extract_records(content: Column | str) -> Column:
    """Return all records, including the header, followed by an empty string at the end of the file."""
    return F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 1)


def cells(record: Column | str) -> Column:
    """Split a record into cells without unquoting them. Most records have no quotes and only need a plain split."""
    regex_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({CELL_PATTERN})"), 1
    )
    return F.when(F.contains(record, F.lit('"')), regex_cells).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside an unclosed quoted cell."""
    return text.rlike(
        rf'\A\ufeff?+(?:{CELL_PATTERN}[,\r])*+"{QUOTED_CONTENT_PATTERN}\z'
    )


def unquote(cell: Column) -> Column:
    """Remove a cell's enclosing quotes and unescape doubled quotes.

    An unclosed quote extends to the end of the file, excluding trailing newlines.
    """
    inner = F.regexp_replace(
        cell, rf'(?s)\A"(?:({QUOTED_CONTENT_PATTERN})"|(.*?)\n*+\z)', "$1$2"
    )
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
