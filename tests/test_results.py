"""Validate each query's result against its reference SQL or expected invariants."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlake import statements
from orderlake.operators.log_health import LATENCY_QUANTILES
from tests.compare import assert_rows_equal, collect_dicts, run_sql
from tests.sample import assert_declared_schema, run_with_reference_params

SORTED_RESULTS = {
    "daily_trend",
    "hour_of_day_trend",
    "hourly_revenue_trend",
    "list_products",
    "list_users",
    "minute_rates",
    "monthly_comparison",
    "status_per_hour",
}


@pytest.fixture(scope="module")
def running(request, spark, tables):
    """Run the selected tests' queries concurrently, since small queries mostly sit idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name: str) -> list[dict]:
        df = run_with_reference_params(name, spark, tables)
        assert_declared_schema(name, df)
        return collect_dicts(df)

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name) -> list[dict]:
    return running[name].result()


def query(*names: str):
    return pytest.mark.parametrize("name", names)


def run_reference_sql(tables: str, name: str) -> list[dict]:
    return run_sql(tables, statements.load_statement(name))


def drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


@query("validate_requests")
def test_requests_are_valid_or_have_rejection_reason(tables, result):
    assert_rows_equal(
        drop_columns(result, "reason"), run_reference_sql(tables, "request_validity")
    )
    assert all(
        row["reason"] is None if row["is_valid"] else row["reason"] for row in result
    )


@query("order_intake")
def test_accepted_requests_get_distinct_order_ids(tables, result):
    assert_rows_equal(
        drop_columns(result, "order_id"), run_reference_sql(tables, "intake_outcomes")
    )
    assert all(
        (row["order_id"] is not None) == (row["outcome"] == "accepted")
        for row in result
    )
    order_ids = [row["order_id"] for row in result if row["order_id"]]
    assert len(order_ids) == len(set(order_ids))


@query("intake_events")
def test_created_event_payloads_match_columns(tables, result):
    assert_rows_equal(
        drop_columns(result, "aggregate_id", "payload"),
        run_reference_sql(tables, "intake_event_values"),
    )
    for row in result:
        assert json.loads(row["payload"]) == {
            "orderId": row["aggregate_id"],
            "userId": row["user_id"],
            "totalAmount": float(row["total_amount"]),
            "itemsCount": row["items_count"],
            "status": row["status"],
            "createdAt": row["created_text"],
        }


@query("parse_events")
def test_events_are_parsed_or_have_rejection_reason(tables, result):
    assert_rows_equal(
        drop_columns(result, "reason"), run_reference_sql(tables, "parsed_events")
    )
    assert all(bool(row["reason"]) == (row["kind"] == "rejected") for row in result)


@query("dead_letters")
def test_dead_letters_match_rejected_inputs(tables, result):
    assert_rows_equal(
        drop_columns(result, "reason"), run_reference_sql(tables, "refused_inputs")
    )
    assert all(row["reason"] for row in result)


@query("stream_outbox_relay")
def test_relayed_messages_contain_payload_and_event_type(tables, result):
    def parse_payload(payload: str) -> dict:
        try:
            value = json.loads(payload)
        except ValueError:
            return {}
        return value if isinstance(value, dict) else {}

    expected = {}
    for row in run_sql(tables, "SELECT * FROM outbox WHERE NOT processed"):
        value = {"eventType": row["event_type"]} | parse_payload(row["payload"])
        event_type = value["eventType"] if isinstance(value["eventType"], str) else None
        topic = f"{row['aggregate_type'].lower()}.events"
        expected[row["id"]] = (topic, row["aggregate_id"], value, event_type)
    sent = [tuple(row.values()) for row in result]
    assert len(sent) == len(expected)
    assert {
        outbox_id: (topic, key, json.loads(v), event_type)
        for outbox_id, topic, key, v, event_type in sent
    } == expected


@query("delivery_latency")
def test_latency_percentiles_are_within_rank_tolerance(tables, result):
    lags_by_day = {
        row["load_date"]: row["lags"] for row in run_reference_sql(tables, "event_lags")
    }
    assert sorted(row["load_date"] for row in result) == sorted(lags_by_day)
    for row in result:
        lags = lags_by_day[row["load_date"]]
        expected = (len(lags), sum(lag <= 10_000 for lag in lags), lags[-1])
        assert (row["event_count"], row["within_target"], row["max_ms"]) == expected
        for column, quantile in LATENCY_QUANTILES.items():
            ranks = [rank for rank, lag in enumerate(lags, 1) if lag == row[column]]
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= 0.005 * len(lags) + 1
            )
