"""A data source for files that Spark's built-in readers skip.

The built-in readers ignore names starting with ``_`` or ``.`` and return no rows for empty files. This source lists the
directory and reads those files in place on the executors, using Arrow file systems.
"""

import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pricelens.sources.documents import resolve_hadoop_path
from pricelens.sources.tables import create_small_table
from pricelens.workspace import get_total_cores, get_shuffle_partitions

# Each row contains a file's content or, if the file is too large for one row, a URI that tasks can read it from.
SCHEMA = "file_name string, content binary, uri string, length bigint"
# Every reader task lists the directory once, so more tasks would only add load on the storage system.
MAX_READERS = 32
# Maximum total bytes read through the driver's Hadoop client when Arrow can't open the file system.
MAX_FETCHED_BYTES = 64 << 20
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _is_skipped_by_spark(name: str, length: int, suffix: str) -> bool:
    return name.endswith(suffix) and (name.startswith(("_", ".")) or length == 0)


class SkippedFilesDataSource(DataSource):
    """Reads skipped files ending in ``suffix`` directly under ``folder``, hash-partitioned by name across ``readers`` tasks."""

    @classmethod
    def name(cls) -> str:
        return "pricelens_overlooked"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        options = self.options
        return _SkippedFilesReader(
            options["folder"],
            options["suffix"],
            int(options["readers"]),
            int(options["max_bytes"]),
        )


@dataclass
class _SkippedFilesReader(DataSourceReader):
    folder: str
    suffix: str
    readers: int
    max_bytes: int

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(partition_id) for partition_id in range(self.readers)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        fs, folder = FileSystem.from_uri(self.folder)
        for entry in fs.get_file_info(FileSelector(folder)):
            name = entry.base_name
            if not (
                entry.is_file and _is_skipped_by_spark(name, entry.size, self.suffix)
            ):
                continue
            if zlib.crc32(name.encode()) % self.readers != partition.value:
                continue
            if entry.size > self.max_bytes:
                yield name, None, f"{self.folder}/{quote(name)}", entry.size
            else:
                with fs.open_input_file(entry.path) as stream:
                    yield name, stream.read(), None, entry.size


def arrow_uri(spark: SparkSession, folder: str) -> str | None:
    """Return the Arrow URI of an existing directory with mount points resolved, or None if Arrow can't access it."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    hadoop_uri = fs.resolvePath(hadoop_path).toUri()
    scheme = ARROW_SCHEMES.get(hadoop_uri.getScheme(), hadoop_uri.getScheme())
    uri = f"{scheme}://{hadoop_uri.getAuthority() or ''}{quote(hadoop_uri.getPath())}"
    try:
        arrow_fs, path = FileSystem.from_uri(uri)
        return uri if arrow_fs.get_file_info(path).type == FileType.Directory else None
    except (OSError, pa.ArrowException):
        return None


def read_skipped_files(
    spark: SparkSession, folder: str, suffix: str, max_bytes: int
) -> DataFrame:
    """Read skipped files directly under ``folder``. Files over ``max_bytes`` are deferred to ``read_file_lines``."""
    if not (uri := arrow_uri(spark, folder)):
        return create_small_table(
            spark, SCHEMA, _read_skipped_files_on_driver(spark, folder, suffix)
        )
    spark.dataSource.register(SkippedFilesDataSource)
    num_readers = min(get_total_cores(spark), MAX_READERS) if max_bytes else 1
    options = {
        "folder": uri,
        "suffix": suffix,
        "readers": num_readers,
        "max_bytes": max_bytes,
    }
    return spark.read.load(format=SkippedFilesDataSource.name(), **options)


def _read_skipped_files_on_driver(
    spark: SparkSession, folder: str, suffix: str
) -> Iterator[tuple]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    remaining_bytes = MAX_FETCHED_BYTES
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        length = entry.getLen()
        if _is_skipped_by_spark(name, length, suffix) and entry.isFile():
            if (remaining_bytes := remaining_bytes - len(name) - length) < 0:
                raise OSError(
                    f"Tasks can't reach the dumps in {folder} that start with _ or a dot. Rename them."
                )
            stream = fs.open(entry.getPath())
            try:
                yield name, bytes(stream.readAllBytes()), None, length
            finally:
                stream.close()


def read_file_lines(files_df: DataFrame) -> DataFrame:
    """Read the lines of the file at each ``uri``, with their positions. Files are split across tasks by byte range."""
    spark = files_df.sparkSession
    split_size = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(), 32 << 20
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, uri, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            if lines := _read_lines_in_range(uri, start, start + split_size):
                columns = [
                    pa.repeat(name, len(lines)),
                    pa.repeat(start, len(lines)),
                    range(len(lines)),
                    lines,
                ]
                yield pa.record_batch(
                    columns, ["file_name", "split", "line_id", "line"]
                )

    splits = files_df.select(
        "file_name", "uri", F.explode(F.expr(f"sequence(0, length - 1, {split_size})"))
    )
    schema = "file_name string, split bigint, line_id bigint, line binary"
    lines = splits.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_splits, schema
    )
    return lines.withColumn("line", F.col("line").cast("string"))


def _read_lines_in_range(uri: str, start: int, end: int) -> list[bytes]:
    fs, path = FileSystem.from_uri(uri)
    with io.BufferedReader(fs.open_input_file(path)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(end - start + 1)
        chunk = stream.read(end - stream.tell())
        if chunk and not chunk.endswith(b"\n"):
            chunk += stream.readline()
    return chunk.removesuffix(b"\n").split(b"\n") if chunk else []
