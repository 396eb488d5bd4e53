"""Check that retraining combines passes over gold without changing the results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression

from tailback.models.regressors import RIDGE_PENALTY, fit_linear
from tailback.operators.examples import (
    build_comparison_examples,
    build_lookback_examples,
)
from tailback.operators.scaling import RoadScaler, fit_ranges
from tailback.operators.series import get_road_series
from tailback.session import materialize
from tailback.sources.frames import create_small_df
from tests import rows
from tests.planning import capture_plans


def test_single_pass_builds_examples_for_both_scalers(gold_of):
    indexes = [step * 7 % 11 / 11 for step in range(30)]
    earlier_windows = rows.windows("known", indexes[:3]) + rows.windows(
        "was silent", [None] * 3
    )
    scaler = RoadScaler(
        materialize(fit_ranges(get_road_series(gold_of(earlier_windows))))
    )
    cross_midnight_windows = rows.windows("known", indexes, rows.time_at_step(1893))
    later_windows = (
        cross_midnight_windows
        + rows.windows("was silent", indexes)
        + rows.windows("new", indexes[:7])
    )
    series = get_road_series(gold_of(later_windows))

    combined_df = materialize(build_comparison_examples(series, scaler))
    key_cols = ("road_id", "target_ts")
    assert sorted(combined_df.drop("rival").collect()) == sorted(
        build_lookback_examples(series).collect()
    )
    separate_df = build_lookback_examples(series, scaler).filter("split = 'test'")
    expected = sorted(
        separate_df.select(*key_cols, "inputs", "index_low", "index_span").collect()
    )
    assert {row.road_id for row in expected} == {"known", "new"}
    assert (
        sorted(
            combined_df.filter("rival IS NOT NULL")
            .select(*key_cols, "rival.*")
            .collect()
        )
        == expected
    )


def test_fit_linear_uses_single_pass_and_matches_spark_ml(spark):
    values = np.random.default_rng(3).random((200, 3)).tolist()
    records = [
        ([x, y, x + y, 0.0], 0.3 * x - 0.2 * y + noise / 10) for x, y, noise in values
    ]
    examples = create_small_df(spark, records, "inputs array<double>, target double")
    fitted_models = []
    assert (
        len(
            capture_plans(
                spark, lambda: fitted_models.append(fit_linear(examples.repartition(3)))
            )
        )
        == 1
    )

    training_df = examples.withColumn("features", array_to_vector("inputs"))
    reference_model = GeneralizedLinearRegression(
        regParam=RIDGE_PENALTY, labelCol="target"
    ).fit(training_df)
    expected = np.append(
        reference_model.coefficients.toArray(), reference_model.intercept
    )
    assert fitted_models[0].weights == pytest.approx(expected, abs=1e-9)
