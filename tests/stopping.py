"""Fault injection helpers that simulate a job or stream crashing at a commit point."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tailback.sources.files import Folder

# Destination patterns for the renames that commit a batch, publish a file and supersede a file.
BATCH = "/_batches/"
FILE = r"\.parquet$"
REPLACED = "/_superseded/"


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_after_move(destination: str) -> Iterator[None]:
    """Raise :class:`Stopped` right after a rename to a path that matches ``destination``."""
    original_rename = Folder.rename

    def rename_and_maybe_fail(folder: Folder, name: str, new_name: str) -> None:
        original_rename(folder, name, new_name)
        if re.search(destination, f"{folder.path}/{new_name}"):
            raise Stopped

    with patch.object(Folder, "rename", rename_and_maybe_fail):
        yield
