"""Tables partitioned by set, month, batch or bucket, written with dynamic partition overwrite.

Spark stages the files and then moves each partition into place atomically, so repeating an interrupted write leaves
no duplicate or partial data. ``spark.read.parquet(path)`` returns the current rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.operators.joins import lookup
from pricelens.sources.documents import exists, list_names
from pricelens.sources.outputs import OutputFolder
from pricelens.sources.tables import create_small_table
from pricelens.workspace import limit_listing_parallelism, materialize

# Up to this many partitions are selected with a filter, which allows partition pruning. Beyond that, a join is used.
MAX_PARTS_BY_NAME = 10_000
NUM_BUCKETS = 32


def safe_folder_name(text: Column) -> Column:
    """Return the text if it is a safe folder name on every file system, otherwise a hash of it."""
    return F.when(text.rlike(r"\A[a-z0-9-]{1,200}\z"), text).otherwise(
        F.concat(F.lit("sha_"), F.sha2(text, 256))
    )


def with_dynamic_partition_overwrite(
    writer: DataFrameWriter, column: str
) -> DataFrameWriter:
    """Configure a writer to overwrite only the partitions that receive rows, regardless of the session config."""
    return (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
    )


class PartitionedTable:
    """A Parquet table stored at ``<folder>/<name>/<column>=<partition>/``.

    ``partition_expr`` derives each row's partition value, unless the caller specifies one when writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        column: str,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.column = column
        self.columns = StructType.fromDDL(schema).names
        partition_value = (
            F.col(column) if partition_expr is None else partition_expr
        ).cast("string")
        self.part_of = F.coalesce(partition_value, F.lit("none")).alias(column)
        self._folder = OutputFolder(spark, folder)
        self._name = name
        self._staged = f"{name}_staged"
        self.path = f"{self._folder.path}/{name}"

    @classmethod
    def bucketed(
        cls,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        key: str,
        buckets: int = NUM_BUCKETS,
    ) -> "PartitionedTable":
        """Return a table hash-partitioned on ``key``. An existing table keeps its original bucket count."""
        buckets = OutputFolder(spark, folder).claim(name, buckets=buckets)["buckets"]
        return cls(
            spark, folder, name, schema, "bucket", F.pmod(F.hash(key), F.lit(buckets))
        )

    def parts(self) -> list[str]:
        """List the values of the existing partitions."""
        self._finish_rewrite()
        split_names = (
            name.partition("=") for name in list_names(self.spark, self.path)
        )
        return sorted(
            value for column, _, value in split_names if column == self.column
        )

    def next_number(self) -> int:
        """Return the next partition number, for a table with numbered partitions."""
        return max([0, *map(int, self.parts())]) + 1

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read all partitions, or only those matching ``partition_filter``."""
        return (
            self._scan()
            if partition_filter is None
            else self._scan().filter(partition_filter)
        ).drop(self.column)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that the rows of ``df`` map to."""
        partitions = df.select(self.part_of).distinct()
        if (
            len(partition_rows := partitions.take(MAX_PARTS_BY_NAME + 1))
            <= MAX_PARTS_BY_NAME
        ):
            return self.read(
                F.col(self.column).isin([value for (value,) in partition_rows])
            )
        return lookup(self._scan(), partitions, [self.column], "left_semi").drop(
            self.column
        )

    def put(self, partition: int | str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a single table partition without a shuffle, and return the stored rows."""
        self._write(df.select(*self.columns, F.lit(str(partition)).alias(self.column)))
        return self._load(f"{self.path}/{self.column}={partition}", self.schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions that the rows of ``df`` map to. If interrupted, the same call must be repeated."""
        # Rebalancing writes a small partition as one file and splits a very large one across tasks.
        self._write(
            df.select(*self.columns, self.part_of).hint("rebalance", self.column)
        )

    def rewrite(self, df: DataFrame) -> None:
        """Like ``replace``, for rows derived from this table, which can't be recomputed once it has changed.

        The rows are staged first. A failure during staging leaves the table unchanged; after a later failure, the next
        read completes the overwrite.
        """
        self._folder.write(self._staged, df.select(*self.columns))
        self._finish_rewrite()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing all rows that match on ``keys`` (null-safe). Keys must determine the partition."""
        if self.parts():
            df = materialize(df.select(*self.columns))
            df = df.union(
                lookup(
                    self.read_beside(df),
                    df.select(*keys),
                    keys,
                    "left_anti",
                    match_nulls=True,
                )
            )
        self.rewrite(df)

    def _write(self, df: DataFrame) -> None:
        self._folder.claim(self._name)
        with_dynamic_partition_overwrite(df.write, self.column).parquet(self.path)

    def _finish_rewrite(self) -> None:
        if self._folder.holds(self._staged):
            self.replace(self._folder.read(self._staged))
            self._folder.withdraw(self._staged)

    def _scan(self) -> DataFrame:
        self._finish_rewrite()
        return self._load(self.path, f"{self.schema}, {self.column} string")

    def _load(self, path: str, schema: str) -> DataFrame:
        if not exists(self.spark, path):
            return create_small_table(self.spark, schema)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(schema).parquet(path)
