"""Versioned storage for a single model or scaler."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from tailback.errors import ConcurrentWrite
from tailback.sources.files import Folder


class VersionedDirectory:
    """A directory of numbered versions, each staged and then committed by an atomic rename."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.newest = int(self._folder.last_match("[0-9]" * 8) or 0)

    def path(self, version: int | None = None) -> str:
        """Return the data path for ``version`` (default: latest)."""
        return f"{self._folder.path}/{version or self.newest:08d}/data"

    @property
    def about(self) -> dict[str, Any]:
        """The latest version's metadata, or an empty dict if there are no versions."""
        return (
            json.loads(self._folder.read(f"{self.newest:08d}/about.json"))
            if self.newest
            else {}
        )

    def add(self, write_fn: Callable[[str], None], **metadata: Any) -> int:
        """Call ``write_fn`` on a staging path, commit it and return the new version number."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        write_fn(f"{self._folder.path}/{staging_dir}/data")
        self._folder.write(f"{staging_dir}/about.json", json.dumps(metadata).encode())
        try:
            self._folder.rename(staging_dir, f"{self.newest + 1:08d}")
        except FileExistsError as error:
            raise ConcurrentWrite(
                f"another writer has saved to {self._folder.path}"
            ) from error
        self.newest += 1
        return self.newest
