"""The common interface for all targets."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from loadbay.frames import Schema


class Target(ABC):
    """Base class for write targets.

    A ``load_id`` identifies one load. Loads that ``has_load`` reports as committed are skipped, so
    restarted batches and replayed micro-batches do not write duplicate rows.
    """

    @property
    def takes_streams(self) -> bool:
        """Whether the target supports exactly-once writes of successive micro-batches."""
        return False

    @property
    def narrows_source(self) -> bool:
        """Whether the target limits the source read to a subset, which it reports as ``read``."""
        return False

    def check_writable(self, spark: SparkSession, load_id: str | None = None) -> None:
        """Fail fast, before any data is read, if a write is certain to be rejected."""

    def check_fits(self, df: DataFrame) -> None:
        """Raise if the DataFrame's schema would be rejected, without modifying the target."""

    def has_load(self, spark: SparkSession, load_id: str) -> bool:
        return False

    @abstractmethod
    def write(self, df: DataFrame, load_id: str | None = None) -> dict[str, int]:
        """Write the DataFrame and return row counts by metric name, including ``written``."""

    @abstractmethod
    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read the target's data. ``schema`` supplies the types if the target stores none."""
