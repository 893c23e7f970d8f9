"""Typed accessors for a section of a JSON config."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from loadbay.errors import ConfigError

_REQUIRED: Any = object()


@dataclass
class ConfigDiagnostics:
    """Secrets and key usage collected across all sections of a config."""

    secrets: set[str] = field(default_factory=set)
    given_keys: set[str] = field(default_factory=set)
    used_keys: set[str] = field(default_factory=set)

    def ignored_keys(self) -> list[str]:
        return sorted(self.given_keys - self.used_keys)


class Settings:
    """A JSON config object with typed, validated access to its keys.

    Numbers and booleans may be given as strings, and lists of names as a comma-separated
    string. Errors include the config path and key but never the value, which could be a password.
    """

    def __init__(
        self, values: Any, path: str, diagnostics: ConfigDiagnostics | None = None
    ) -> None:
        if not isinstance(values, Mapping):
            raise ConfigError(f"{path} must be a JSON object")
        self._values = values
        self.place = path
        self.findings = diagnostics or ConfigDiagnostics()
        self.findings.given_keys.update(f"{path}.{key}" for key in values)

    def __contains__(self, key: str) -> bool:
        self.findings.used_keys.add(f"{self.place}.{key}")
        return self._values.get(key) is not None

    def error(self, message: str) -> ConfigError:
        return ConfigError(f"{self.place}: {message}")

    def text(self, key: str, default: Any = _REQUIRED) -> str:
        return self._read(key, default, _as_text, "text")

    def whole(self, key: str, default: Any = _REQUIRED, minimum: int = 0) -> int:
        def convert(value: Any) -> int:
            number = int(_as_text(value))
            if number < minimum:
                raise ValueError
            return number

        return self._read(
            key, default, convert, f"a whole number of at least {minimum}"
        )

    def number(self, key: str, default: Any = _REQUIRED) -> float:
        return self._read(
            key, default, lambda value: float(_as_text(value)), "a number"
        )

    def flag(self, key: str, default: bool) -> bool:
        return self.choice(key, ("true", "false"), _as_text(default)) == "true"

    def choice(self, key: str, allowed: Iterable[str], default: Any = _REQUIRED) -> str:
        """Return the entry of ``allowed`` that matches the value case-insensitively."""
        choices = {name.lower(): name for name in allowed}
        expected = "one of " + ", ".join(choices.values())
        return self._read(
            key, default, lambda value: choices[_as_text(value).lower()], expected
        )

    def texts(self, key: str, default: Any = _REQUIRED) -> tuple[str, ...]:
        def convert(value: Any) -> tuple[str, ...]:
            if isinstance(value, str):
                value = [part.strip() for part in value.split(",") if part.strip()]
            if not isinstance(value, (list, tuple)) or not value:
                raise ValueError
            return tuple(_as_text(item) for item in value)

        return self._read(key, default, convert, "a list that is not empty")

    def mapping(self, key: str) -> dict[str, str]:
        """Return an optional object of scalars, such as Spark options, as a dict of strings."""
        if key not in self:
            return {}
        section = self.section(key)
        return {name: section.text(name) for name in section.keys()}

    def keys(self) -> list[str]:
        return list(self._values)

    def section(self, key: str) -> Settings:
        if key not in self:
            raise self.error(f"{key} is missing")
        return Settings(self._values[key], f"{self.place}.{key}", self.findings)

    def sections(self, key: str) -> list[Settings]:
        """Return a list of nested sections, or an empty list if the key is missing."""
        items = self._values[key] if key in self else []
        if not isinstance(items, list):
            raise self.error(f"{key} must be a list")
        return [
            Settings(item, f"{self.place}.{key}[{index}]", self.findings)
            for index, item in enumerate(items)
        ]

    def password(self) -> str:
        """Return the password from the config or from the environment variable it names.

        The password is registered as a secret so it can be redacted from later errors.
        """
        if "passwordEnv" in self:
            env_var = self.text("passwordEnv")
            if env_var not in os.environ:
                raise self.error(f"the environment variable {env_var} is not set")
            password = os.environ[env_var]
        else:
            password = self.text("password")
        if password:
            self.findings.secrets.add(password)
        return password

    def _read(
        self, key: str, default: Any, convert: Callable[[Any], Any], expected: str
    ) -> Any:
        if key not in self:
            if default is _REQUIRED:
                raise self.error(f"{key} is missing")
            return default
        try:
            return convert(self._values[key])
        except (KeyError, ValueError):
            raise self.error(f"{key} must be {expected}") from None


def _as_text(value: Any) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return f"{Decimal(repr(value)):f}"
    if isinstance(value, (str, int)):
        return str(value)
    raise ValueError
