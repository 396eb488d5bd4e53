"""Check that queries handle empty input tables without errors."""

from __future__ import annotations

import pytest

from tailback.operators.features import FEATURES
from tailback.plans.catalogue import QUERIES
from tests.running import run_queries


@pytest.fixture(scope="module")
def results(spark, empty_data):
    return run_queries(spark, QUERIES, empty_data)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"train_serve_skew"}))
def test_query_returns_no_rows(results, name):
    assert results[name].result().num_rows == 0


def test_skew_report_still_lists_every_feature(results):
    report = results["train_serve_skew"].result().to_pylist()
    assert {row["feature_name"]: row["row_count"] for row in report} == dict.fromkeys(
        FEATURES, 0
    )
