"""Read and write MongoDB collections using the MongoDB Spark connector (version 10 or later)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from loadbay.errors import LoadError
from loadbay.frames import Schema, ObservedMetrics, to_struct_type
from loadbay.functions.widening import widen_to_schema
from loadbay.settings import Settings
from loadbay.storage import FolderTable

DEFAULT_PORT = 27017
CONNECTOR_PACKAGE = "org.mongodb.spark:mongo-spark-connector_2.13"

_REDACTION_REGEX_CONF = "spark.sql.redaction.options.regex"
_URI_OPTION = "connection.uri"


@dataclass(frozen=True)
class Collection:
    """A MongoDB collection. If ``stand_in_folder`` is set, Parquet files there replace the server."""

    uri: str = field(repr=False)
    database: str
    name: str
    stand_in_folder: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, settings: Settings) -> Collection:
        user = quote(settings.text("userName"), safe="")
        password = quote(settings.password(), safe="")
        credentials = f"{user}:{password}@" if user else ""
        port = settings.whole("port", DEFAULT_PORT, minimum=1)
        return cls(
            uri=f"mongodb://{credentials}{settings.text('serverDetails')}:{port}",
            database=settings.text("dataBaseName"),
            name=settings.text("collection"),
            stand_in_folder=settings.text("standInFolder", None),
            options=settings.mapping("options"),
        )

    def data_source(self) -> tuple[str, dict[str, str]]:
        """Return the Spark data source format and options for the collection."""
        if self.stand_in_folder:
            return "parquet", {
                "path": f"{self.stand_in_folder}/{self.database}/{self.name}"
            }
        base_options = {
            _URI_OPTION: self.uri,
            "database": self.database,
            "collection": self.name,
        }
        return "mongodb", {**base_options, **self.options}

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read all documents. If no schema is given, the connector infers one from a sample."""
        format_name, options = self.data_source()
        if self.stand_in_folder:
            df = FolderTable(spark, options["path"]).read(schema)
            return df if schema is None else widen_to_schema(df, to_struct_type(schema))
        reader = spark.read.format(format_name).options(**options)
        with _handle_missing_connector(spark):
            return (reader if schema is None else reader.schema(schema)).load()

    def has_load(self, spark: SparkSession, load_id: str) -> bool:
        """Return whether the Parquet stand-in already contains this load.

        Always False for a real server, which does not track loads; a rerun there overwrites the
        documents it wrote before.
        """
        if not self.stand_in_folder:
            return False
        return FolderTable.open(spark, self.data_source()[1]["path"]).has_load(load_id)

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append documents and return the number written. The stand-in skips duplicate loads."""
        format_name, options = self.data_source()
        if self.stand_in_folder:
            # Use zstd because Snappy, the default, would not compress the random document IDs.
            table = FolderTable.open(
                df.sparkSession, options["path"], compression="zstd"
            )
            already_loaded = load_id is not None and table.has_load(load_id)
            return 0 if already_loaded else table.append(df, load_id, evolve=True)
        metrics = ObservedMetrics()
        with _handle_missing_connector(df.sparkSession):
            writer = metrics.watch(df, written=count("*")).write
            writer.format(format_name).options(**options).mode("append").save()
        return metrics["written"]


@contextmanager
def _handle_missing_connector(spark: SparkSession) -> Iterator[None]:
    # Redact the URI: it contains the password, and Spark would print it in query plans.
    redaction_regex = spark.conf.get(_REDACTION_REGEX_CONF)
    if _URI_OPTION not in redaction_regex:
        spark.conf.set(_REDACTION_REGEX_CONF, f"{redaction_regex}|{_URI_OPTION}")
    try:
        yield
    except Exception as error:
        if "DATA_SOURCE_NOT_FOUND" in str(error):
            raise LoadError(
                f"start Spark with the package {CONNECTOR_PACKAGE}"
            ) from None
        raise
