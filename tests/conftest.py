import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from pricelens.session import build_session
from pricelens.sources.tables import SCHEMAS, create_small_table

# Pickle test helpers by value so that Python workers can run them from any working directory.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # These JVM options only speed up the many tiny jobs in a test run.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def standard_tables(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def tiny_data_dir():
    return standard_tables("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return standard_tables("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return standard_tables("sf0.1")


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from rows and a DDL schema or standard table name. Short rows are padded with nulls."""
    return lambda schema, rows=(): create_small_table(
        spark, SCHEMAS.get(schema, schema), rows
    )


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcast joins and partition coalescing so that small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
