"""Storage for models, their predictions and their evaluation metrics."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillroll.storage.journal import Journal
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

Metrics = Mapping[str, float | int | None]


@dataclass(frozen=True)
class ModelStore:
    warehouse: Warehouse
    name: str

    def save(self, model: PipelineModel) -> None:
        """Write the model to a new folder, then register it as the current version."""
        folder = f"model-{uuid.uuid4().hex[:12]}"
        model.write().session(self.warehouse.spark).save(self._path(folder))
        self._journal("_versions").append({"folder": folder})

    def load(self) -> PipelineModel:
        current_version = self._journal("_versions").latest()
        if current_version is None:
            raise FileNotFoundError(
                f"No model {self.name} has been stored in {self.warehouse.folder}"
            )
        return (
            PipelineModel.read()
            .session(self.warehouse.spark)
            .load(self._path(current_version["folder"]))
        )

    def save_results(self, df: DataFrame) -> DataFrame:
        """Overwrite the table ``predictions.<name>`` and return the stored rows."""
        return self.warehouse.table(f"predictions.{self.name}").replace(df)

    def report_quality(self, metrics: Metrics) -> None:
        """Log the metrics and append them to the model's quality history."""
        logger.info("Quality of %s: %s", self.name, dict(metrics))
        self._journal("quality").append({"measures": dict(metrics)})

    def latest_quality(self) -> Metrics:
        return (self._journal("quality").latest() or {}).get("measures", {})

    def _path(self, folder: str) -> str:
        return self.warehouse.path("models", self.name, folder)

    def _journal(self, folder: str) -> Journal:
        return Journal(self.warehouse.spark, self._path(folder))
