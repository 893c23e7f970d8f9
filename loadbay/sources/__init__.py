"""Data sources."""

from loadbay.sources.base import Source
from loadbay.sources.config import source_from_settings

__all__ = ["Source", "source_from_settings"]
