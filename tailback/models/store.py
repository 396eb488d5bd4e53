"""Save and load named models and their scalers."""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tailback import schemas
from tailback.errors import InvalidSetting, ModelMismatch, ModelUnavailable
from tailback.models.base import ExternalModel, Model
from tailback.models.forest import Forest, RoadForests
from tailback.models.network import Network, read_networks
from tailback.models.regressors import BoostedTrees
from tailback.models.versions import VersionedDirectory
from tailback.operators.examples import LOOKBACK
from tailback.operators.features import FEATURES
from tailback.operators.scaling import RoadScaler, Scaler, SharedScaler
from tailback.sources.files import Folder
from tailback.sources.frames import create_empty_df

log = logging.getLogger(__name__)

DEFAULT_MODEL = "LSTM"
RANDOM_FOREST = "Random_Forest"
ROAD_FORESTS = "Road_Forests"

_SCALER, _OWN_MODELS = "scaler", "own_models"
_MODEL_CLASSES = {cls.kind: cls for cls in (Network, Forest, RoadForests, BoostedTrees)}
StorableModel = Network | Forest | RoadForests | BoostedTrees


class Forecaster(NamedTuple):
    """A named model and the scaler to apply to its inputs."""

    name: str
    model: Model
    scaler: Scaler


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name) or name in (_SCALER, _OWN_MODELS):
        raise InvalidSetting(f"{name!r} cannot be the name of a model")
    return name


class ModelSource(ABC):
    """Base class for loading forecasters from a directory.

    The directory may also contain custom models, stored as ``own_models/<name>.py``. These files
    run on the executors, so the directory must be as trusted as the job's own code.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def available(self) -> list[str]:
        """Return the names of all saved and custom models."""
        return [*self._saved(), *self._own()]

    def add_own(self, name: str, source: bytes) -> None:
        """Register a custom model from Python ``source``. Its inputs use this directory's scaler."""
        if name in self.available():
            raise InvalidSetting(f"{self.path} already has a model {name!r}")
        self._folder.write(f"{_OWN_MODELS}/{_validate_name(name)}.py", source)

    def _own(self) -> list[str]:
        files = self._folder.names(_OWN_MODELS)
        return [name.removesuffix(".py") for name in files if name.endswith(".py")]

    def _own_forecaster(self, name: str) -> Forecaster:
        source = self._folder.read(f"{_OWN_MODELS}/{name}.py")
        return Forecaster(
            name, ExternalModel.from_source(source, len(FEATURES), name), self.scaler
        )

    @abstractmethod
    def _saved(self) -> list[str]: ...

    @property
    @abstractmethod
    def scaler(self) -> Scaler:
        """The latest scaler."""

    @abstractmethod
    def has_scaler(self) -> bool:
        """Return whether a scaler exists. Models cannot be served without one."""

    @abstractmethod
    def overall_ranges(self) -> SharedScaler:
        """Return each feature's training range across all roads."""

    @abstractmethod
    def _forecaster(self, name: str) -> Forecaster: ...

    def forecasters(self, names: Sequence[str] | None = None) -> list[Forecaster]:
        """Load the named models (default: all). Raise if a model or the scaler is missing."""
        available = self.available()
        log.info(
            "models in %s: %s; scaler: %s", self.path, available, self.has_scaler()
        )
        if not self.has_scaler():
            raise ModelUnavailable(f"there is no scaler in {self.path}")
        for name in names or ():
            if name not in available:
                raise ModelUnavailable(
                    f"no model {name!r} in {self.path}; there are {available}"
                )
        selected = dict.fromkeys(available if names is None else names)
        custom = self._own()
        return [
            self._own_forecaster(name) if name in custom else self._forecaster(name)
            for name in selected
        ]


class ModelStore(ModelSource):
    """Versioned store for training output, with a subdirectory per model and one for the scaler.

    Saving replaces a model atomically. Each model records the scaler version it was trained with,
    so retraining one model never affects another.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._scalers: dict[int, RoadScaler] = {}

    def _versions(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.path}/{name}")

    def save_scaler(self, ranges_df: DataFrame) -> int:
        """Save per-road feature ranges and return the new scaler version."""
        return self._versions(_SCALER).add(ranges_df.write.parquet)

    def load_scaler(self, version: int | None = None) -> RoadScaler:
        """Load the given scaler version (default: latest)."""
        versions = self._versions(_SCALER)
        if not versions.newest:
            raise ModelUnavailable(f"there is no scaler in {self.path}")
        ranges_df = self.spark.read.schema(schemas.ROAD_FEATURE_RANGES).parquet(
            versions.path(version)
        )
        return self._scalers.setdefault(
            version or versions.newest, RoadScaler(ranges_df)
        )

    @property
    def scaler(self) -> RoadScaler:
        return self.load_scaler()

    def save(
        self,
        name: str,
        model: StorableModel,
        scaler_version: int | None = None,
        **notes: Any,
    ) -> None:
        """Save ``model`` under ``name``. It is only listed as a forecaster if it has a scaler."""
        self._versions(_validate_name(name)).add(
            lambda path: model.save(self.spark, path, name),
            kind=model.kind,
            scaler_version=scaler_version,
            notes=notes,
        )

    def notes(self, name: str) -> dict[str, Any]:
        """Return the extra keyword arguments saved with the model's latest version."""
        return self._versions(_validate_name(name)).about.get("notes", {})

    def load(self, name: str) -> StorableModel:
        """Load the latest version of the named model."""
        return self._load(name, self._versions(_validate_name(name)))

    def _load(self, name: str, versions: VersionedDirectory) -> StorableModel:
        if not versions.newest:
            raise ModelUnavailable(f"no model {name!r} in {self.path}")
        return _MODEL_CLASSES[versions.about["kind"]].load(self.spark, versions.path())

    def road_forecaster(self, road_id: str) -> Forecaster:
        """Return a forecaster with only the given road's forest and scaler."""
        ((name, forests, scaler),) = self.forecasters([ROAD_FORESTS])
        return Forecaster(name, forests.of_road(road_id), scaler.of_road(road_id))

    def in_progress(self) -> ModelStore:
        """Return the checkpoint store for a network's best weights so far, hidden from serving."""
        return ModelStore(self.spark, f"{self.path}/_in_progress")

    def _saved(self) -> list[str]:
        names = self._folder.names()
        return [
            name for name in names if self._versions(name).about.get("scaler_version")
        ]

    def has_scaler(self) -> bool:
        return self._versions(_SCALER).newest > 0

    def overall_ranges(self) -> SharedScaler:
        return self.scaler.overall

    def _forecaster(self, name: str) -> Forecaster:
        versions = self._versions(name)
        scaler = self.load_scaler(versions.about["scaler_version"])
        return Forecaster(name, self._load(name, versions), scaler)


class ExportedModels(ModelSource):
    """Externally trained models and their shared scaler, exported as three Parquet tables."""

    SCALER = "saved_scaler.parquet"
    NETWORKS = "saved_networks.parquet"
    FOREST = "saved_forest.parquet"

    def _table(self, name: str, schema: str) -> DataFrame:
        if not self._folder.exists(name):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    @cached_property
    def scaler(self) -> SharedScaler:
        if not self._folder.exists(self.SCALER):
            raise ModelUnavailable(f"there is no scaler in {self.path}")
        return SharedScaler.from_table(self._table(self.SCALER, schemas.FEATURE_RANGES))

    @cached_property
    def networks(self) -> dict[str, Network]:
        return read_networks(self._table(self.NETWORKS, schemas.NETWORK_LAYERS))

    @cached_property
    def _models(self) -> dict[str, Network | Forest]:
        nodes_df = self._table(self.FOREST, schemas.FOREST_NODES)
        return self.networks | (
            {} if nodes_df.isEmpty() else {RANDOM_FOREST: Forest(nodes_df)}
        )

    def _saved(self) -> list[str]:
        return list(self._models)

    def has_scaler(self) -> bool:
        return self._folder.exists(self.SCALER)

    def overall_ranges(self) -> SharedScaler:
        return self.scaler

    def _forecaster(self, name: str) -> Forecaster:
        model = self._models[name]
        try:
            model.check_input(LOOKBACK, len(FEATURES))
        except ModelMismatch as error:
            raise ModelMismatch(
                f"{name} does not fit the model input: {error}"
            ) from None
        return Forecaster(name, model, self.scaler)


def open_models(spark: SparkSession, path: str) -> ModelSource:
    """Detect the directory layout at ``path`` and return the matching model source."""
    folder = Folder(spark, path)
    tables = (ExportedModels.SCALER, ExportedModels.NETWORKS, ExportedModels.FOREST)
    is_exported = any(folder.exists(name) for name in tables)
    return ExportedModels(spark, path) if is_exported else ModelStore(spark, path)
