"""Filesystem storage for fitted models, organised by name and version."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shutterwatch.learning.base import Classifier
from shutterwatch.runtime.concurrency import map_concurrently
from shutterwatch.sources import filesystem
from shutterwatch.sources.versions import VersionStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelStore:
    """Versioned model store under ``root``. Nothing is overwritten, so an interrupted save has no effect."""

    spark: SparkSession
    root: str

    def _versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, filesystem.child_path(self.root, name))

    def save(self, name: str, model: Classifier) -> str:
        """Save the model as a new timestamped version, mark it as current and return the version."""
        return self._versions(name).publish(model.write().session(self.spark).save)

    def save_all(self, models: Mapping[str, Classifier]) -> None:
        """Save the models concurrently, each under its name."""
        map_concurrently(self.spark, lambda entry: self.save(*entry), models.items())

    def versions(self, name: str) -> list[str]:
        """List a model's completed versions, oldest first."""
        return self._versions(name).names()

    def restore(self, name: str, version: str) -> None:
        """Roll a model back to an earlier version."""
        self._versions(name).restore(version)

    def load(self, name: str, version: str | None = None) -> Classifier | None:
        """Load a model version, defaulting to the current one.

        Logs a warning and returns None if the model is missing or unreadable. An unversioned model saved directly
        to ``root/name`` is treated as current until a version is published.
        """
        version_store = self._versions(name)
        path = version_store.path(version) or (None if version else version_store.root)
        if path is None or not filesystem.exists(self.spark, f"{path}/metadata"):
            log.warning("No stored model named %s", name)
            return None
        try:
            return Classifier.read().session(self.spark).load(path)
        except filesystem.READ_ERRORS as error:
            log.warning("Skipping the unreadable model %s: %s", name, error)
            return None

    def load_present(self, names: Iterable[str]) -> dict[str, Classifier]:
        """Load the named models concurrently, skipping any that are missing or unreadable."""
        names = list(names)
        loaded = zip(names, map_concurrently(self.spark, self.load, names), strict=True)
        return {name: model for name, model in loaded if model is not None}
