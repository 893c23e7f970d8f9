"""Shared storage: paths, scratch space and Parquet tables with crash-safe updates."""

from loadbay.storage.folder_table import FolderTable
from loadbay.storage.location import Location
from loadbay.storage.scratch import (
    materialize,
    materialize_counted,
    scratch_folder,
    scratch_scope,
)

__all__ = [
    "FolderTable",
    "Location",
    "materialize",
    "materialize_counted",
    "scratch_folder",
    "scratch_scope",
]
