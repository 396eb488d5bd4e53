"""Row-by-row reference implementation of the features and model outputs in plain Python.

It shares no code with the library, so it serves as an independent test oracle.
"""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

import numpy as np

from tests.rows import read_table_rows

SPEED, INDEX = "avg_speed", "avg_congestion_index"


def nan_to_none(value: float | None) -> float | None:
    return None if value is None or math.isnan(value) else value


def group_series_by_road(gold: Sequence[dict]) -> dict[str, list[dict]]:
    latest = defaultdict(dict)
    for row in sorted(gold, key=lambda row: row["row_id"]):
        if row["road_id"] is not None:
            measures = {name: nan_to_none(row[name]) for name in (SPEED, INDEX)}
            latest[row["road_id"]][row["window_start"]] = row | measures
    return {
        road: [rows[start] for start in sorted(rows)] for road, rows in latest.items()
    }


def get_series_status(series: Sequence[dict]) -> str:
    if len(series) < 6:
        return "not_enough_data" if series else "no_data"
    has_all_null_measure = any(
        all(row[name] is None for row in series) for name in (SPEED, INDEX)
    )
    return "no_values" if has_all_null_measure else "ok"


def filled(values: Sequence) -> list:
    def get_fill_value(i: int):
        return next((v for v in [*values[i:], *values[i::-1]] if v is not None), None)

    return [get_fill_value(i) for i in range(len(values))]


def _calendar_features(timestamp: datetime) -> list[float]:
    hour, day = timestamp.hour, timestamp.weekday()
    flags = [int(day >= 5), int(hour in (7, 8, 9, 10, 17, 18, 19, 20))]
    phases = (hour / 24, day / 7)
    cyclical = [
        fn(2 * math.pi * phase) for phase in phases for fn in (math.sin, math.cos)
    ]
    return [hour, timestamp.minute, day, *flags, *cyclical]


def _rolling_statistic(
    values: Sequence, window_size: int, statistic: Callable, min_periods: int
) -> list:
    frames = (
        values[max(0, end - window_size) : end] for end in range(1, len(values) + 1)
    )
    non_null_frames = (
        [value for value in frame if value is not None] for frame in frames
    )
    return [
        statistic(frame) if len(frame) >= min_periods else None
        for frame in non_null_frames
    ]


def compute_features(series: Sequence[dict], fill: str = "serving") -> list[list]:
    """Compute the 21 features for each row of one road's time series."""

    def fill_variation(values: list) -> list:
        return (
            filled(values) if fill == "training" else [value or 0.0 for value in values]
        )

    measures = [[row[name] for row in series] for name in (SPEED, INDEX)]
    columns = [
        *map(filled, measures),
        *zip(*(_calendar_features(row["window_start"]) for row in series)),
    ]
    for values in measures:
        lag_pairs = zip([None, *values], values)
        columns.append(
            fill_variation([None if None in p else p[1] - p[0] for p in lag_pairs])
        )
    for window_size in (3, 6):
        for values in measures:
            columns.append(
                filled(_rolling_statistic(values, window_size, statistics.fmean, 1))
            )
            columns.append(
                fill_variation(
                    _rolling_statistic(values, window_size, statistics.stdev, 2)
                )
            )
    return [list(row) for row in zip(*columns)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _forward_layer(layer: dict, steps: list[np.ndarray]) -> list[np.ndarray]:
    kind = layer["layer_kind"]
    units = layer["n_units"]
    kernel = np.reshape(layer["kernel"], (layer["n_inputs"], -1))
    bias = layer["bias"]
    if kind in ("relu", "linear"):
        output = steps[-1] @ kernel + bias
        return [np.maximum(output, 0) if kind == "relu" else output]
    recurrent = np.reshape(layer["recurrent_kernel"], (units, -1))
    hidden = np.zeros(units)
    cell = np.zeros(units)
    outputs = []
    for step in steps:
        if kind == "lstm":
            input_gate, forget_gate, candidate, output_gate = np.split(
                step @ kernel + hidden @ recurrent + bias, 4
            )
            cell = _sigmoid(forget_gate) * cell + _sigmoid(input_gate) * np.tanh(
                candidate
            )
            hidden = _sigmoid(output_gate) * np.tanh(cell)
        else:
            x_proj = np.split(step @ kernel + bias, 3)
            h_proj = np.split(hidden @ recurrent + layer["recurrent_bias"], 3)
            forget_gate = _sigmoid(x_proj[0] + h_proj[0])
            reset_gate = _sigmoid(x_proj[1] + h_proj[1])
            hidden = forget_gate * hidden + (1 - forget_gate) * np.tanh(
                x_proj[2] + reset_gate * h_proj[2]
            )
        outputs.append(hidden)
    return outputs


def predict_network(layers: Sequence[dict], steps: np.ndarray) -> float:
    values = list(steps)
    for layer in sorted(layers, key=lambda layer: layer["layer_no"]):
        values = _forward_layer(layer, values)
    return float(values[-1][0])


def build_trees(nodes: Sequence[dict]) -> list[dict[int, dict]]:
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_no"]][node["node_no"]] = node
    return list(trees.values())


def find_leaf(tree: dict[int, dict], inputs: Sequence[float]) -> dict:
    node = tree[0]
    while node["left_no"] >= 0:
        goes_left = inputs[node["input_no"]] <= node["threshold"]
        node = tree[node["left_no" if goes_left else "right_no"]]
    return node


def predict_forest(trees: Sequence[dict], inputs: Sequence[float]) -> float:
    return statistics.fmean(find_leaf(tree, inputs)["node_value"] for tree in trees)


class SavedModels:
    """The exported scaler, neural networks and random forest, loaded from a dataset directory."""

    def __init__(self, data_dir: str):
        ranges = sorted(
            read_table_rows(data_dir, "saved_scaler"), key=lambda row: row["feature_no"]
        )
        self._lows = np.array([row["data_min"] for row in ranges])
        self._spans = np.array(
            [row["data_max"] - row["data_min"] or 1 for row in ranges]
        )
        self._trees = build_trees(read_table_rows(data_dir, "saved_forest"))
        self.networks = defaultdict(list)
        for layer in read_table_rows(data_dir, "saved_networks"):
            arrays = {
                name: np.array(v) for name, v in layer.items() if isinstance(v, list)
            }
            self.networks[layer["model_name"]].append(layer | arrays)
        self.names = [*self.networks, "Random_Forest"]

    def output(self, model: str, feature_window: Sequence[Sequence[float]]) -> float:
        steps = (np.array(feature_window) - self._lows) / self._spans
        if model == "Random_Forest":
            return predict_forest(self._trees, steps.ravel().tolist())
        return predict_network(self.networks[model], steps)

    def unscaled(self, output: float) -> float:
        return float(output * self._spans[1] + self._lows[1])

    def forecast(self, road: str, series: Sequence[dict], model: str) -> dict:
        feature_window = compute_features(series)[-6:]
        last_update = series[-1]["window_start"]
        confidence = min(
            0.95, max(0.5, 1 - statistics.stdev(row[1] for row in feature_window))
        )
        return {
            "road_id": road,
            "model": model,
            "predicted_timestamp": last_update + timedelta(minutes=5),
            "predicted_congestion_index": max(0.0, self.output(model, feature_window)),
            "current_congestion_index": feature_window[-1][1],
            "current_speed": feature_window[-1][0],
            "last_update": last_update,
            "confidence_score": 0.85 if model == "Random_Forest" else confidence,
        }

    def dashboard(self, gold: list[dict]) -> list[dict]:
        entries = []
        for road, series in group_series_by_road(gold).items():
            latest, indexes = series[-1], [
                row["avg_congestion_index"] or 0 for row in series[-3:]
            ]
            level = "Unknown"
            if (index := latest["avg_congestion_index"]) is not None:
                bucket = sum(index >= threshold for threshold in (0.3, 0.6, 0.8))
                level = ("Low", "Medium", "High", "Severe")[bucket]
            trend = "stable"
            if (
                len(indexes) == 3
                and not 0.9 * indexes[0] <= indexes[2] <= 1.1 * indexes[0]
            ):
                trend = "increasing" if indexes[2] > indexes[0] else "decreasing"
            prediction = (
                self.forecast(road, series, "LSTM")
                if get_series_status(series) == "ok"
                else {}
            )
            observed_columns = ("window_start", "avg_speed", "avg_congestion_index")
            forecast_columns = (
                "predicted_timestamp",
                "predicted_congestion_index",
                "confidence_score",
            )
            entries.append(
                {"road_id": road, "window_count": len(series)}
                | {name: latest[name] for name in observed_columns}
                | {"congestion_level": level, "trend": trend}
                | {name: prediction.get(name) for name in forecast_columns}
            )
        return entries

    def forecasts(self, gold: Sequence[dict], models: Sequence[str]) -> list[dict]:
        return [
            self.forecast(road, series, model)
            for road, series in group_series_by_road(gold).items()
            for model in models
            if get_series_status(series) == "ok"
        ]
