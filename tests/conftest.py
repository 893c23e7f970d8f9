from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.jobs.sandbox import Sandbox
from loadbay.jobs.stand_ins import STAND_IN_CONF, EmbeddedDatabaseBackend


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a time zone with DST. No result may depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def frame(spark):
    """Build a DataFrame from tuples and a schema."""

    def create_df(rows, schema: str) -> DataFrame:
        struct = StructType.fromDDL(schema)
        records = [dict(zip(struct.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def box(spark, tmp_path) -> Sandbox:
    """Create a sandbox with an empty data directory. Use ``given`` to populate it."""
    return Sandbox(spark, str(tmp_path))


@pytest.fixture
def databases(spark, tmp_path_factory) -> EmbeddedDatabaseBackend:
    return EmbeddedDatabaseBackend(spark, str(tmp_path_factory.mktemp("databases")))


@pytest.fixture
def on_derby(spark) -> Iterator[None]:
    """Configure the built-in jobs to use embedded Derby for one test."""
    spark.conf.set(STAND_IN_CONF, "derby")
    yield
    spark.conf.unset(STAND_IN_CONF)


@pytest.fixture
def given(box, frame):
    """Write rows to a sandbox table and return its source config."""

    def write_source(rows, schema: str, name: str = "rows") -> dict:
        source_config = box.given(name)
        frame(rows, schema).coalesce(2).write.parquet(source_config["filePath"])
        return source_config

    return write_source


@pytest.fixture
def session_settings(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(session_settings):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
