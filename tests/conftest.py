import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from wardflow.operators.frames import create_local_df
from wardflow.operators.taxonomy import Category, Taxonomy
from wardflow.sources.storage import Location
from wardflow.sources.tables import SCHEMAS

# Disable Hypothesis timing checks, since load from Spark makes per-example timings unreliable.
settings.register_profile(
    "beside-spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The suite runs thousands of tiny jobs, so planning and compilation dominate the runtime.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a fractional UTC offset (+05:30) to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def taxonomy() -> Taxonomy:
    return Taxonomy(
        [
            Category(1, "growths", "urgent", 2),
            Category(2, "gut", "attention", 1),
            Category(3, "nerves", "attention", 1),
            Category(4, "heart", "urgent", 2),
            Category(5, "unspecific", "normal", 0),
        ]
    )


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from dicts, given an input table name or schema."""
    return lambda schema, rows: create_local_df(
        spark, rows, SCHEMAS.get(schema, schema)
    )
