"""Neural network architectures, serialization and scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, size, when

from tailback import schemas
from tailback.errors import ModelMismatch
from tailback.models.base import Predict, predict_in_batches
from tailback.models.layers import (
    LAYER_KINDS,
    RECURRENT_KINDS,
    Layer,
    predict,
    unpack_weights,
)
from tailback.sources.files import Folder
from tailback.sources.frames import to_arrow_table

# Each architecture's two recurrent layer types, their sizes, and the size of the dense ReLU layer.
ARCHITECTURES = {
    "LSTM": ("lstm", "lstm"),
    "GRU": ("gru", "gru"),
    "LSTM_GRU": ("lstm", "gru"),
    "GRU_LSTM": ("gru", "lstm"),
}
RECURRENT_UNITS = (64, 32)
DENSE_UNITS = 16

# Size limits enforced on load, because stored networks are sent to every task.
MAX_LAYERS = 128
MAX_WEIGHTS_PER_LAYER = 250_000

_WEIGHT_COLUMNS = ("kernel", "recurrent_kernel", "bias", "recurrent_bias")


@dataclass(frozen=True, eq=False)
class Network:
    """A sequence of layers and their weights. A linear model is a single-layer network."""

    kind: ClassVar[str] = "network"
    confidence: ClassVar[float | None] = None

    layers: tuple[Layer, ...]
    weights: np.ndarray

    @property
    def loader(self) -> Callable[[], Predict]:
        predict_float64 = partial(predict, self.layers, self.weights.astype(np.float64))
        return lambda: predict_float64

    def score(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        return df.withColumn(output_col, predict_in_batches(self.loader))

    def check_input(self, num_steps: int, num_features: int) -> None:
        """Raise ``ModelMismatch`` if the input shape does not match the first layer."""
        first_layer = self.layers[0]
        expected = (
            num_features
            if first_layer.kind in RECURRENT_KINDS
            else num_steps * num_features
        )
        if first_layer.inputs != expected:
            raise ModelMismatch(
                f"the first layer takes {first_layer.inputs} inputs, not {expected}"
            )

    def save(self, spark: SparkSession, path: str, name: str) -> None:
        """Write one small Parquet file without a Spark job, so training can checkpoint often."""
        weights = unpack_weights(self.layers, self.weights.astype(np.float64))
        rows = [
            (name, layer_no, *layer, *(array.ravel() for array in layer_weights))
            for layer_no, (layer, layer_weights) in enumerate(
                zip(self.layers, weights), start=1
            )
        ]
        buffer = pa.BufferOutputStream()
        pq.write_table(
            to_arrow_table(rows, schemas.NETWORK_LAYERS), buffer, use_dictionary=False
        )
        Folder(spark, path).write("layers.parquet", buffer.getvalue().to_pybytes())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Network:
        (network,) = read_networks(
            spark.read.schema(schemas.NETWORK_LAYERS).parquet(path)
        ).values()
        return network


def read_networks(layers_df: DataFrame) -> dict[str, Network]:
    """Load the networks in a layer table, keyed by name, and validate their shapes."""
    is_within_limit = (
        sum(size(name) for name in _WEIGHT_COLUMNS) <= MAX_WEIGHTS_PER_LAYER
    )
    bounded_cols = {name: when(is_within_limit, col(name)) for name in _WEIGHT_COLUMNS}
    rows = layers_df.withColumns(bounded_cols).limit(MAX_LAYERS + 1).collect()
    if len(rows) > MAX_LAYERS:
        raise ModelMismatch(f"the networks have more than {MAX_LAYERS} layers in all")
    if any(None in row for row in rows):
        raise ModelMismatch(
            f"a layer is incomplete or has over {MAX_WEIGHTS_PER_LAYER} weights"
        )
    rows.sort(key=lambda row: row.layer_no)
    model_names = sorted({row.model_name for row in rows})
    return {
        name: _assemble_network([row for row in rows if row.model_name == name])
        for name in model_names
    }


def _assemble_network(rows: Sequence[Row]) -> Network:
    layers = tuple(Layer(row.layer_kind, row.n_inputs, row.n_units) for row in rows)
    expected_sizes = [layer.inputs for layer in layers[1:]] + [1]
    for row, layer, expected_size in zip(rows, layers, expected_sizes):
        layer_label = f"layer {row.layer_no} of {row.model_name}"
        if layer.kind not in LAYER_KINDS:
            raise ModelMismatch(f"{layer_label} is of the unknown kind {layer.kind!r}")
        if [len(row[name]) for name in _WEIGHT_COLUMNS] != [
            math.prod(shape) for shape in layer.shapes
        ]:
            raise ModelMismatch(
                f"the weights of {layer_label} do not fit its inputs and units"
            )
        if layer.units != expected_size:
            raise ModelMismatch(
                f"{layer_label} gives {layer.units} values where {expected_size} are taken"
            )
    return Network(
        layers, np.concatenate([row[name] for row in rows for name in _WEIGHT_COLUMNS])
    )


def recurrent_layers(architecture: str, num_features: int) -> tuple[Layer, ...]:
    """Build the layers for one of the :data:`ARCHITECTURES`."""
    kinds = (*ARCHITECTURES[architecture], "relu", "linear")
    sizes = (num_features, *RECURRENT_UNITS, DENSE_UNITS, 1)
    return tuple(Layer(*spec) for spec in zip(kinds, sizes, sizes[1:]))
