"""Versioned storage for fitted models and their evaluation reports."""

import json
import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.ml import Model

from keyloom.sources import files
from keyloom.sources.outputs import Outputs

log = logging.getLogger(__name__)


class ModelStore:
    """Stores the versions of one model. Each version's report is written last and acts as its commit marker."""

    def __init__(self, outputs: Outputs, name: str):
        self._spark = outputs.spark
        self._path = outputs.path(f"models/{name}")

    def save(self, model: Model, report: Mapping[str, object]) -> None:
        version = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        model.save(f"{self._path}/{version}")
        files.create_text(
            self._spark, self._path, f"{version}.json", json.dumps(report)
        )
        log.info("saved %s/%s: %s", self._path, version, report)

    def load(self, model_class: type[Model]) -> Model:
        return model_class.load(self._latest())

    def report(self) -> dict:
        return json.loads(files.read_text(self._spark, f"{self._latest()}.json"))

    def _latest(self) -> str:
        name = files.last_matching_name(self._spark, f"{self._path}/*.json")
        if not name:
            raise FileNotFoundError(f"no model has been saved at {self._path}")
        return f"{self._path}/{name.removesuffix('.json')}"
