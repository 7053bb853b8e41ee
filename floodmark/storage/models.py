"""Versioned storage for fitted classifiers, so a running stream can load a retrained model."""

from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from floodmark.storage.versions import VersionLog


class VersionedModel(VersionLog):
    """The versions of one classifier, numbered from 1. The latest is the current model."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._loaded: dict[int, PipelineModel] = {}

    def save(self, model: PipelineModel, **metadata: Any) -> None:
        """Save `model` as a new version. Readers see the previous one until the write completes."""
        name = self.folder.new_name("model")
        model.save(self.folder / name)
        self.publish(name, **metadata)

    def load(self, version_number: int | None = None) -> PipelineModel:
        """Load the given version, or the latest by default. The last loaded version is cached."""
        version = self.version(version_number)
        if not version.number:
            raise FileNotFoundError(f"no saved model in {self.folder.path}")
        if version.number not in self._loaded:
            self._loaded = {
                version.number: PipelineModel.load(self.folder / version.folder)
            }
        return self._loaded[version.number]
