"""The common model interface, and conversion between an ``inputs`` column and NumPy."""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from types import ModuleType
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tailback.errors import ModelFailed

Predict = Callable[[np.ndarray], np.ndarray]


class Model(Protocol):
    """Interface for models that score the ``inputs`` array column of a DataFrame.

    A model with a NumPy predict function may also expose a ``loader`` for :func:`score_models`.
    """

    # Fixed confidence reported with forecasts; None derives it from the road's recent stability.
    confidence: float | None

    def score(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the model's prediction for each row as ``output_col``."""


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, with nulls as NaN."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays into one binary value, so Spark does not process individual elements."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def unpack_arrays(packed: pa.Scalar) -> Iterator[np.ndarray]:
    """Deserialize the arrays written by :func:`pack_arrays`."""
    stream = io.BytesIO(content := packed.as_py())
    while stream.tell() < len(content):
        yield np.load(stream, allow_pickle=False)


def predict_in_batches(load: Callable[[], Predict]) -> Column:
    """Apply a predict function to ``inputs`` in Arrow batches. ``load`` runs once per task."""

    @arrow_udf("double")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load()
        for inputs in batches:
            yield pa.array(np.ravel(predict(as_matrix(inputs))), pa.float64())

    return predict_batches("inputs")


def score_models(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add one prediction column per model, named after its key in ``models``.

    Models with a ``loader`` share one UDF call. Otherwise Spark would start a Python worker per
    model in every task, and send each its own copy of the inputs.
    """
    loaders = {name: getattr(model, "loader", None) for name, model in models.items()}
    loaders = {name: load for name, load in loaders.items() if load}

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict_fns = [load() for load in loaders.values()]
        for inputs in map(as_matrix, batches):
            outputs = [
                pa.array(np.ravel(predict(inputs)), pa.float64())
                for predict in predict_fns
            ]
            yield pa.StructArray.from_arrays(outputs, list(loaders))

    if len(loaders) > 1:
        predict_udf = arrow_udf(
            predict_batches, ", ".join(f"{name} double" for name in loaders)
        )
        # Spark would inline a deterministic UDF into every reference to one of its fields.
        df = df.withColumn("outputs", predict_udf.asNondeterministic()("inputs"))
        df = df.select("*", "outputs.*").drop("outputs")
        models = {name: model for name, model in models.items() if name not in loaders}
    for name, model in models.items():
        df = model.score(df, name)
    return df


class ExternalModel:
    """Wrapper for a black-box model, such as a Keras or ONNX model.

    ``load`` runs on the executors and returns a function that maps an array of shape
    (examples, steps, features) to one or more values per example; only the first is used.
    An exception or invalid output fails the job with an error that includes the model's ``name``.
    """

    confidence = None

    def __init__(
        self,
        load: Callable[[], Predict],
        features_per_step: int,
        name: str = "external",
    ):
        self._load = load
        self._width = features_per_step
        self._name = name

    @classmethod
    def from_source(
        cls, source: bytes, features_per_step: int, name: str
    ) -> ExternalModel:
        """Create a model from Python source defining ``predict``. The source runs once per task."""

        def load() -> Predict:
            module = sys.modules[f"own_model_{name}"] = ModuleType(f"own_model_{name}")
            exec(compile(source, f"{name}.py", "exec"), vars(module))
            return module.predict

        return cls(load, features_per_step, name)

    @property
    def loader(self) -> Callable[[], Predict]:
        return self._load_checked

    def score(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        return df.withColumn(output_col, predict_in_batches(self.loader))

    def _load_checked(self) -> Predict:
        predict = self._blaming(self._load)

        def predict_and_validate(inputs: np.ndarray) -> np.ndarray:
            sequences = inputs.reshape(len(inputs), -1, self._width).copy()
            outputs = np.asarray(predict(sequences), float)
            predictions = outputs.reshape(len(outputs), -1)[:, 0]
            if len(predictions) != len(inputs) or not np.isfinite(predictions).all():
                raise ValueError("it must give a finite number for each road")
            return predictions

        return lambda inputs: self._blaming(lambda: predict_and_validate(inputs))

    def _blaming(self, func: Callable):
        try:
            return func()
        except Exception as error:
            raise ModelFailed(f"the model {self._name!r} failed: {error!r}") from error
