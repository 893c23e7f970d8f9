"""Base class for data sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import ConfigError
from loadbay.frames import ObservedMetrics


class Source(ABC):
    """A source with separate scan and decode steps, so streams can decode per micro-batch."""

    @property
    def is_cheap_to_reread(self) -> bool:
        """Whether rescanning a few columns is cheap and returns the same rows."""
        return False

    def needed_for(self, columns: Sequence[str]) -> Source:
        """Return a source for a job that needs only ``columns``. It may skip decoding the rest."""
        return self

    @abstractmethod
    def scan(self, spark: SparkSession) -> DataFrame:
        """Return all data currently in the source, in its raw form."""

    def scan_arrivals(self, spark: SparkSession) -> DataFrame:
        """Return the raw data as a streaming DataFrame."""
        raise ConfigError("only a folder of files can be read as a stream")

    def decode(self, raw_df: DataFrame, metrics: ObservedMetrics) -> DataFrame:
        """Parse raw data into typed rows, counting data quality issues in ``metrics``."""
        return raw_df

    def read(self, spark: SparkSession) -> DataFrame:
        return self.decode(self.scan(spark), ObservedMetrics())
