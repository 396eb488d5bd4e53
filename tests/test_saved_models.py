"""Check saved-model forecasts against a brute-force, per-road reference implementation."""

from __future__ import annotations

import shutil
import statistics
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tailback.errors import ModelMismatch, ModelUnavailable
from tailback.models import forecasting, recursive
from tailback.models.base import ExternalModel
from tailback.models.forest import Forest
from tailback.models.store import ExportedModels, Forecaster
from tailback.operators.series import get_road_series
from tailback.plans import live
from tailback.plans.ingest import FLOW_POLLS_TO_MESSAGES_SQL, SILVER_INGEST_STREAM_SQL
from tailback.sources.tables import Dataset
from tests import brute_force, rows
from tests.comparing import assert_same_rows, run_sql
from tests.planning import get_physical_plan
from tests.rows import read_table_rows
from tests.running import run_queries

QUERIES = """
    saved_network_forecast saved_forest_forecast live_forecast_stream serve_forecast_requests
    saved_model_backtest saved_model_metrics recursive_forecast messages_to_forecast
""".split()


@pytest.fixture(scope="module")
def results(spark, odd_data):
    return run_queries(spark, QUERIES, odd_data)


@pytest.fixture(scope="module")
def models(odd_data):
    return brute_force.SavedModels(odd_data)


@pytest.fixture(scope="module")
def gold(odd_data):
    return read_table_rows(odd_data, "road_windows")


@pytest.fixture(scope="module")
def scorable(gold):
    series_by_road = brute_force.group_series_by_road(gold)
    return {
        road: series
        for road, series in series_by_road.items()
        if brute_force.get_series_status(series) == "ok"
    }


@pytest.fixture
def series(spark, odd_data):
    return get_road_series(Dataset(spark, odd_data).gold())


@pytest.mark.parametrize(
    "query, names",
    [
        ("saved_network_forecast", ["LSTM", "GRU", "LSTM_GRU", "GRU_LSTM"]),
        ("saved_forest_forecast", ["Random_Forest"]),
        ("live_forecast_stream", ["LSTM"]),
    ],
)
def test_forecasts_match_reference(results, models, gold, query, names):
    assert_same_rows(results[query].result(), models.forecasts(gold, names))


def test_every_predict_request_gets_forecast_or_error_status(
    results, models, gold, odd_data
):
    series_by_road = brute_force.group_series_by_road(gold)
    expected = []
    null_forecast = dict.fromkeys(models.forecasts(gold, ["LSTM"])[0])
    for request in read_table_rows(odd_data, "api_requests"):
        if request["endpoint"] == "predict":
            road = request["road_id"]
            model = request["model_name"]
            model = "LSTM" if model is None else model
            status = brute_force.get_series_status(series_by_road.get(road, []))
            status = status if model in models.names else "unknown_model"
            response = (
                models.forecast(road, series_by_road[road], model)
                if status == "ok"
                else null_forecast
            )
            request_fields = {
                "request_id": request["request_id"],
                "road_id": road,
                "model": model,
            }
            expected.append(
                request_fields | {"status": status} | response | request_fields
            )
    assert len({row["status"] for row in expected}) == 5
    assert_same_rows(results["serve_forecast_requests"].result(), expected)


@pytest.fixture(scope="module")
def replayed(models, scorable):
    expected = []
    for road, series in scorable.items():
        features = brute_force.compute_features(series)
        for position in range(6 + (len(series) - 6) * 4 // 5, len(series)):
            example = {"road_id": road, "target_ts": series[position]["window_start"]}
            for model in models.names:
                output = models.output(model, features[position - 6 : position])
                predictions = {
                    "predicted_scaled": output,
                    "predicted": models.unscaled(output),
                }
                expected.append(
                    {"model": model, **example, "actual": features[position][1]}
                    | predictions
                )
    return expected


def test_backtest_scores_test_period_per_road(results, replayed):
    assert_same_rows(results["saved_model_backtest"].result(), replayed)


def test_backtest_metrics_per_model_and_road(results, replayed):
    groups, expected = defaultdict(list), []
    for row in replayed:
        groups[row["model"], row["road_id"]].append(row)
    for (model, road), group in groups.items():
        errors = [row["predicted"] - row["actual"] for row in group]
        mse = statistics.mean(error**2 for error in errors)
        variance = statistics.pvariance([row["actual"] for row in group])
        expected.append(
            {"model": model, "road_id": road, "example_count": len(group)}
            | {"mae": statistics.mean(map(abs, errors)), "rmse": mse**0.5}
            | {"r2": 1 - mse / variance if variance * len(group) >= 1e-12 else None}
        )
    assert_same_rows(results["saved_model_metrics"].result(), expected)


@pytest.fixture(scope="module")
def rolled_forward(models, scorable):
    expected = []
    for road, series in scorable.items():
        for step in range(1, 11):
            lookback = brute_force.compute_features(series)[-6:]
            start = series[-1]["window_start"] + rows.STEP
            index = min(
                1.0, max(0.0, models.unscaled(models.output("Random_Forest", lookback)))
            )
            series = [*series, rows.window(road, start, index, speed=lookback[-1][0])]
            forecast = {
                "predicted_timestamp": start,
                "predicted_congestion_index": index,
            }
            expected.append({"road_id": road, "step": step, **forecast})
    return expected


def test_recursive_forecast_uses_previous_predictions(results, rolled_forward):
    assert_same_rows(results["recursive_forecast"].result(), rolled_forward)


def test_messages_to_forecast_end_to_end(results, models, odd_data):
    silver = run_sql(SILVER_INGEST_STREAM_SQL, odd_data).to_pandas()
    windows = silver.groupby(["segment_id", silver["timestamp_ist_ts"].dt.floor("30s")])
    means = windows[["congestion_index", "speed_current_kmph"]].mean()
    gold = [rows.window(*key, index, speed) for key, index, speed in means.itertuples()]
    assert_same_rows(
        results["messages_to_forecast"].result(), models.forecasts(gold, ["LSTM"])
    )


def test_polls_to_dashboard_end_to_end(spark, small_data):
    sql = f"""
        WITH timed AS (
            SELECT *, timestamp_utc::TIMESTAMP + INTERVAL 330 MINUTES AS time
            FROM ({FLOW_POLLS_TO_MESSAGES_SQL}))
        SELECT segment_id, time_bucket(INTERVAL 30 SECONDS, time) AS start, avg(congestion_index),
               avg(speed_current_kmph)
        FROM timed WHERE start <= (SELECT max(time) FROM timed) - INTERVAL 90 SECONDS
        GROUP BY ALL"""
    gold = [rows.window(*row.values()) for row in run_sql(sql, small_data).to_pylist()]
    expected = brute_force.SavedModels(small_data).dashboard(gold)
    assert any(row["confidence_score"] for row in expected)
    assert_same_rows(live.polls_to_dashboard_stream(spark, small_data), expected)


def test_forest_over_broadcast_limit_is_scored_in_parts(
    spark, odd_data, series, models, gold, rolled_forward
):
    ((name, full_forest, scaler),) = ExportedModels(spark, odd_data).forecasters(
        ["Random_Forest"]
    )
    forest = Forest(
        full_forest.nodes, max_broadcast_nodes=full_forest.nodes.count() // 2
    )
    assert len(forest.parts()) > 1
    forecaster = Forecaster(name, forest, scaler)
    assert_same_rows(
        forecasting.forecast(series, [forecaster]), models.forecasts(gold, [name])
    )
    first_three_steps = [row for row in rolled_forward if row["step"] <= 3]
    assert_same_rows(
        recursive.recursive_forecast(series, forecaster, steps=3), first_three_steps
    )


def test_forest_over_broadcast_limit_is_not_collected_to_driver(
    spark, odd_data, monkeypatch
):
    ((_, full_forest, _),) = ExportedModels(spark, odd_data).forecasters(
        ["Random_Forest"]
    )
    inputs_expr = (
        "transform(sequence(0, 125), at -> pmod(hash(id, at), 100) / 100D) AS inputs"
    )
    df = spark.range(30).selectExpr("id", inputs_expr)
    expected = dict(full_forest.score(df).select("id", "predicted").collect())

    monkeypatch.setattr("tailback.models.forest.SCORING_BLOCK", 10)
    monkeypatch.setattr(
        type(df), "toArrow", lambda _: pytest.fail("nodes were collected")
    )
    forest = Forest(
        full_forest.nodes, max_broadcast_nodes=full_forest.nodes.count() // 2
    )
    assert dict(forest.score(df).select("id", "predicted").collect()) == pytest.approx(
        expected
    )
    assert forest.score(df.limit(0)).collect() == []


def test_all_models_share_one_python_worker_per_task(spark, odd_data, series):
    backtest_df = forecasting.backtest(
        series, ExportedModels(spark, odd_data).forecasters()
    )
    assert get_physical_plan(backtest_df).count(") ArrowEvalPython") == 1


def test_external_model_receives_feature_sequences(spark, odd_data, series, scorable):
    def load_model():
        return lambda sequences: sequences[:, -1, 1]

    forecaster = Forecaster(
        "mine", ExternalModel(load_model, 21), ExportedModels(spark, odd_data).scaler
    )
    predictions = forecasting.forecast(
        series, [forecaster], inverse_scale=True
    ).collect()
    assert {row.road_id for row in predictions} == set(scorable)
    for row in predictions:
        assert row.predicted_congestion_index == pytest.approx(
            row.current_congestion_index
        )


def _copy_and_modify_tables(
    target_dir, source_dir: str, *tables: str, change=None
) -> str:
    """Copy saved model tables, optionally applying ``change`` to the rows of the last one."""
    for table in tables:
        path = shutil.copyfile(
            f"{source_dir}/saved_{table}.parquet", target_dir / f"saved_{table}.parquet"
        )
    if change:
        saved_table = pq.read_table(path)
        pq.write_table(
            pa.Table.from_pylist(change(saved_table.to_pylist()), saved_table.schema),
            path,
        )
    return str(target_dir)


def test_missing_scaler_raises_model_unavailable(spark, odd_data, tmp_path):
    with pytest.raises(ModelUnavailable, match="no scaler"):
        ExportedModels(
            spark, _copy_and_modify_tables(tmp_path, odd_data, "networks")
        ).forecasters()


@pytest.mark.parametrize(
    "table, change, complaint",
    [
        ("scaler", lambda records: records[1:], "one range for each"),
        (
            "scaler",
            lambda records: [records[0] | {"feature_name": "rain"}, *records[1:]],
            "rain",
        ),
        (
            "networks",
            lambda records: [row for row in records if row["layer_no"] > 1],
            "takes 64",
        ),
        (
            "networks",
            lambda records: [row for row in records if row["layer_no"] != 2],
            "gives 64",
        ),
        (
            "networks",
            lambda records: [row | {"bias": [0.0] * 3} for row in records],
            "do not fit",
        ),
        (
            "forest",
            lambda records: [records[0] | {"input_no": 126}, *records[1:]],
            "reads input 126",
        ),
    ],
)
def test_incompatible_saved_tables_raise_model_mismatch(
    spark, odd_data, tmp_path, table, change, complaint
):
    model_dir = _copy_and_modify_tables(
        tmp_path, odd_data, "scaler", "networks", table, change=change
    )
    with pytest.raises(ModelMismatch, match=complaint):
        ExportedModels(spark, model_dir).forecasters()
