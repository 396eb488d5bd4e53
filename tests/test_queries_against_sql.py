"""Check that each query with a reference SQL statement returns the same rows as that SQL."""

from __future__ import annotations

import inspect
import json

import pyarrow as pa
import pytest

from tailback.plans.catalogue import QUERIES
from tests.comparing import assert_same_rows, run_sql
from tests.running import run_queries

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["odd_data", "small_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries(spark, SQL_STATEMENTS, data_dir)


def _normalize_json(table: pa.Table) -> pa.Table:
    """Re-serialize published messages, since their key order and whitespace are unspecified."""
    if "poll_id" not in table.column_names:
        return table
    messages = map(json.loads, table["msg_value"].to_pylist())
    normalized = pa.array(json.dumps(message, sort_keys=True) for message in messages)
    return table.set_column(
        table.column_names.index("msg_value"), "msg_value", normalized
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert expected.num_rows, "the dataset does not exercise this query"
    assert_same_rows(
        _normalize_json(actual), _normalize_json(expected), check_types=True
    )
