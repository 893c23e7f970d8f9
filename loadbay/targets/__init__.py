"""Targets (sinks) that jobs write to."""

from loadbay.targets.base import Target
from loadbay.targets.config import target_from_settings

__all__ = ["Target", "target_from_settings"]
