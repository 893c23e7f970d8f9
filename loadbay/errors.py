"""Exceptions raised by the library."""


class LoadError(Exception):
    """Raised when a load cannot be completed."""


class ConfigError(LoadError):
    """Raised before any write when a config is missing, malformed or incompatible with its data."""
