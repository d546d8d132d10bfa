"""Versioned storage for replacing a stored object atomically."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from shutterwatch.sources import filesystem


@dataclass(frozen=True)
class VersionStore:
    """Store each version of an object in its own immutable directory under ``root``.

    A version is committed once a pointer file references it, and the highest-numbered pointer is current. Pointers
    are encoded entirely in their file names, so commits are atomic even on storage without atomic renames.
    """

    spark: SparkSession
    root: str

    def _pointers(self) -> list[tuple[int, str]]:
        folder = f"{self.root}/pointers"
        names = (
            filesystem.get_file_sizes(self.spark, folder)
            if filesystem.exists(self.spark, folder)
            else ()
        )
        return sorted(
            (int(seq_num), version)
            for seq_num, _, version in (name.partition(".") for name in names)
        )

    def _point_to(self, version: str) -> None:
        next_seq_num = max((seq_num for seq_num, _ in self._pointers()), default=0) + 1
        filesystem.write_note(
            self.spark, f"{self.root}/pointers/{next_seq_num}.{version}", {}
        )

    def names(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        return list(dict.fromkeys(version for _, version in self._pointers()))

    def path(self, version: str | None = None) -> str | None:
        """Return the directory of a committed version (the current one by default), or None if not found."""
        matches = [name for _, name in self._pointers() if version in (None, name)]
        return f"{self.root}/{matches[-1]}" if matches else None

    def publish(self, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with a new version's path, commit that version as current and return its name."""
        version = f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:12]}"
        write_fn(f"{self.root}/{version}")
        self._point_to(version)
        return version

    def restore(self, version: str) -> None:
        """Roll back to a previously committed version."""
        if version not in self.names():
            raise LookupError(f"No finished version {version!r} in {self.root}")
        self._point_to(version)
