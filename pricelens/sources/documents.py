"""List directories and read and write small JSON documents on any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path) or not (statuses := fs.listStatus(hadoop_path)):
        return []
    # Fetch all paths from the JVM as one string, "{parent/a,parent/b}", to avoid several Py4J calls per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return [
        name[:-1] for name in listing.split(f"{paths[0].getParent().toString()}/")[1:]
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def write_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_optional_document(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON file. Return None if it is missing, or ``{}`` if it is malformed, e.g. after an interrupted write."""
    try:
        return read_document(spark, path) if exists(spark, path) else None
    except json.JSONDecodeError:
        return {}
