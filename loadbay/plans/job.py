"""Job definition and config parsing."""

from __future__ import annotations

import json
import traceback
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from os import PathLike
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from loadbay.errors import ConfigError, LoadError
from loadbay.plans.steps import Step
from loadbay.plans.validation import Validation
from loadbay.settings import ConfigDiagnostics, Settings
from loadbay.sources import Source
from loadbay.sources.config import screened_source_from_settings, source_from_settings
from loadbay.storage import Location
from loadbay.targets import Target, target_from_settings


@dataclass(frozen=True)
class Job:
    """A source-to-target load defined by a config.

    If ``malformed_to`` is set, the source flags malformed records and the errors are written there.
    """

    name: str
    source: Source
    target: Target
    steps: Sequence[Step] = ()
    malformed_to: Target | None = None
    validation: Validation | None = None
    run_log: str | None = None
    checkpoint: str | None = None
    secrets: Collection[str] = field(default=(), repr=False)
    ignored_keys: Sequence[str] = ()

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | PathLike) -> Job:
        """Load a job from a JSON config file. The job is named after the file."""
        config_file = Location(spark, path)
        if not config_file.exists() or config_file.is_folder():
            raise ConfigError(f"there is no config file {config_file}")
        try:
            entries = json.loads(config_file.read_text())
        except ValueError as error:
            raise ConfigError(f"{config_file} is not valid JSON: {error}") from None
        return cls.from_entries(entries, job_name(config_file))

    @classmethod
    def from_entries(cls, entries: Any, name: str = "job") -> Job:
        """Build a job from one source entry and one target entry, ignoring other entry types."""
        if not isinstance(entries, list) or not all(
            isinstance(e, dict) for e in entries
        ):
            raise ConfigError("a config must be a JSON array of objects")
        entries = [
            entry for entry in entries if entry.get("type") in ("source", "target")
        ]
        if sorted(entry["type"] for entry in entries) != ["source", "target"]:
            raise ConfigError(
                "a config must hold one object of type source and one of type target"
            )
        diagnostics = ConfigDiagnostics()
        sections = (Settings(entry, entry["type"], diagnostics) for entry in entries)
        source, target = sorted(sections, key=lambda section: section.text("type"))

        build_source = source_from_settings
        malformed_to = None
        validation = None
        for key in ("quarantine", "errorReport"):
            if key in source:
                build_source = screened_source_from_settings
                malformed_to = target_from_settings(source.section(key))
        if "validation" in target:
            validation = Validation.from_settings(target.section("validation"))
        steps = source.sections("steps") + target.sections("steps")
        return cls(
            name=name,
            source=build_source(source),
            target=target_from_settings(target),
            steps=[Step.from_settings(step) for step in steps],
            malformed_to=malformed_to,
            validation=validation,
            run_log=target.text("runLog", None),
            checkpoint=target.text("checkpoint", None),
            secrets=diagnostics.secrets,
            ignored_keys=diagnostics.ignored_keys(),
        )

    def outputs(self) -> list[Target]:
        """Return the main target and any quarantine targets."""
        quarantine = self.validation and self.validation.quarantine
        return [
            output for output in (self.target, self.malformed_to, quarantine) if output
        ]

    @contextmanager
    def hiding_passwords(self) -> Iterator[None]:
        """Replace any exception that exposes a job password with a redacted ``LoadError``."""
        try:
            yield
        except Exception as error:
            message = "".join(traceback.format_exception(error, limit=0))
            redacted = message
            for secret in sorted(self.secrets, key=len, reverse=True):
                redacted = redacted.replace(secret, "***").replace(
                    quote(secret, safe=""), "***"
                )
            if redacted == message:
                raise
            raise LoadError(redacted.strip()) from None


def job_name(config_file: Location) -> str:
    return config_file.name.removesuffix(".json")
