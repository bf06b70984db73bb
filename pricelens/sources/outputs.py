"""Outputs stored at fixed paths, directly readable by other tools and overwritten on rerun.

Each output is a subdirectory, named by the library, of a caller-supplied directory. Spark's built-in writers overwrite
it, but only if a metadata file in ``_pricelens`` shows that the library created it. Nothing else in the caller's
directory is modified. Concurrent jobs must not share an output directory.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelens.sources.csv_tables import csv_writer, read_csv
from pricelens.sources.documents import (
    exists,
    read_optional_document,
    read_document,
    write_document,
)


class OutputFolder:
    """A directory of tables and JSON documents, each stored at ``<path>/<name>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._running = None

    def _note(self, name: str) -> str:
        return f"{self.path}/_pricelens/{name}"

    def claim(self, name: str, **metadata) -> dict:
        """Reserve an unused or library-owned name. Return ``metadata`` merged with any stored values, which override it."""
        if (
            stored_metadata := read_optional_document(self.spark, self._note(name))
        ) is not None:
            return metadata | stored_metadata
        if exists(self.spark, f"{self.path}/{name}"):
            raise FileExistsError(
                f"{self.path}/{name} isn't an output of this library, so it won't be replaced."
            )
        write_document(self.spark, self._note(name), metadata)
        return metadata

    @contextmanager
    def replacing(self, name: str, **metadata) -> Iterator[str]:
        """Yield the path to overwrite. The output is marked incomplete until the block exits without an error."""
        self.withdraw(name)
        yield f"{self.path}/{name}"
        write_document(self.spark, self._note(name), {"run": self._running, **metadata})

    def withdraw(self, name: str) -> None:
        """Mark an output as incomplete without deleting its files."""
        if self.claim(name):
            write_document(self.spark, self._note(name), {})

    @contextmanager
    def run(self, run_number: int | None = None) -> Iterator["OutputFolder"]:
        """Commit the outputs written in the block together: none is considered complete unless all are."""
        run_number, self._running = (
            run_number or self._last_run().get("number", 0) + 1,
            uuid.uuid4().hex,
        )
        try:
            write_document(self.spark, self._note("_run"), {"number": run_number})
            yield self
            write_document(
                self.spark,
                self._note("_run"),
                {"number": run_number, "finished": self._running},
            )
        finally:
            self._running = None

    def finished_run(self) -> int:
        """Return the latest run's number, or 0 if there is no run or it did not complete."""
        return marker["number"] if "finished" in (marker := self._last_run()) else 0

    def _last_run(self) -> dict:
        return read_optional_document(self.spark, self._note("_run")) or {}

    def holds(self, name: str) -> bool:
        """Return whether an output is complete and, if written as part of a run, belongs to the latest run."""
        run_id = (read_optional_document(self.spark, self._note(name)) or {}).get(
            "run", -1
        )
        return run_id is None or run_id == (
            self._running or self._last_run().get("finished")
        )

    def path_of(self, name: str) -> str:
        """Return the path of a completed output."""
        if not self.holds(name):
            raise FileNotFoundError(f"{self.path} holds no finished {name}.")
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, file_format: str = "parquet") -> str:
        """Write a table, overwriting any previous version, and return its path."""
        with self.replacing(
            name, format=file_format, schema=df.schema.jsonValue()
        ) as path:
            writer = (
                csv_writer(df) if file_format == "csv" else df.write.format(file_format)
            )
            writer.mode("overwrite").save(path)
        return path

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        path = self.path_of(name)
        metadata = read_document(self.spark, self._note(name))
        schema = StructType.fromJson(metadata["schema"])
        if metadata["format"] == "csv":
            return read_csv(self.spark, path, schema, keep_empty_text=True)
        return self.spark.read.load(path, metadata["format"], schema)

    def write_document(self, name: str, document: dict) -> None:
        """Write a JSON file, overwriting any previous version."""
        with self.replacing(name) as path:
            write_document(self.spark, path, document)

    def read_document(self, name: str) -> dict:
        """Read a JSON file."""
        return read_document(self.spark, self.path_of(name))


class DoubleBufferedState:
    """State that must always be consistent. Runs alternate between ``a`` and ``b``; the latest completed one is active."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._sides = [
            OutputFolder(spark, f"{self.path}/{buffer_name}") for buffer_name in "ab"
        ]

    def finished_run(self) -> int:
        """Return the active buffer's run number, or 0 if no run has completed."""
        return max(buffer.finished_run() for buffer in self._sides)

    def current(self) -> OutputFolder:
        """Return the active buffer."""
        if not self.finished_run():
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return max(self._sides, key=OutputFolder.finished_run)

    @contextmanager
    def publish(self, run_number: int | None = None) -> Iterator[OutputFolder]:
        """Yield the standby buffer for writing, and make it active if the block exits without an error."""
        with min(self._sides, key=OutputFolder.finished_run).run(
            max(run_number or 0, self.finished_run() + 1)
        ) as standby:
            yield standby


def export_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as CSV to ``<folder>/<name>``, overwriting any previous export, and return that path."""
    return OutputFolder(df.sparkSession, folder).write(name, df, "csv")


def export_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``<folder>/<name>``, overwriting any previous export, and read it back."""
    path = OutputFolder(df.sparkSession, folder).write(name, df)
    return df.sparkSession.read.schema(df.schema).parquet(path)
