"""Public interfaces: the CLI, SQL views, and the session's scratch directory."""

import json
from datetime import date

import pytest

from orderlake import cli
from orderlake.jobs import JOBS
from orderlake.plans.lookups import user_by_email
from orderlake.plans.maintenance import compact_log
from orderlake.session import get_shared_scratch_dir
from orderlake.views import register_views
from tests.build import (
    add_file,
    list_data_files,
    make_store,
    outbox_row,
    tombstone,
    user,
    version,
)
from tests.compare import collect_sorted_tuples

ALLOW_CORE_SETTINGS = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}


@pytest.fixture
def source(tmp_path) -> str:
    log = [version("a"), version("b", order_date="2025-06-01 09:00"), tombstone("c")]
    return make_store(tmp_path, order_log=log, shop_users=[user("ann")])


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(args)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "source" in capsys.readouterr().out


def test_cli_prints_result(run, source, capsys):
    run("sales_today", source, "--as-of", "2025-06-01T23:00")
    assert "2025-06-01" in capsys.readouterr().out


def test_cli_runs_streaming_job_and_exports_json(run, source, target):
    run("stream_minute_rates", source, "--batch-size", "1", "--json", target)
    lines = [
        line
        for path in list_data_files(target)
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line)["order_count"] for line in lines] == [1, 1]


def test_missing_source_raises_before_any_write(run, tmp_path, target):
    with pytest.raises(FileNotFoundError, match="no store"):
        run("stream_events_to_rollups", str(tmp_path / "nowhere"), "--target", target)
    assert not list(tmp_path.iterdir())


def test_lookup_accepts_explicit_list_of_keys(spark, source):
    matched_df = user_by_email(
        spark, source, asked=["ÄNN@example.com", "nobody@example.com"]
    )
    assert collect_sorted_tuples(matched_df, "request_id", "id") == [
        ("ÄNN@example.com", "ann")
    ]
    with pytest.raises(TypeError):
        user_by_email(spark, source, asked="ann@example.com")


def test_limits_and_lookbacks_can_be_disabled(spark, source):
    recent_df = JOBS["recent_orders"](spark, source, hours=None)
    assert collect_sorted_tuples(recent_df, "position", "order_id") == [
        (1, "a"),
        (2, "b"),
    ]
    add_file(source, "outbox", [outbox_row(id, "{}") for id in range(1, 151)])
    backlog_df = JOBS["pending_events"](spark, source, limit=None)
    assert collect_sorted_tuples(backlog_df, "id", "position") == [
        (id, id) for id in range(1, 151)
    ]


def test_store_can_be_queried_with_sql(spark, source):
    register_views(spark, source)
    subqueries = "(SELECT count(*) FROM latest_orders), (SELECT sum(order_count) FROM daily_sales)"
    assert tuple(spark.sql(f"SELECT {subqueries}").first()) == (3, 2)


def test_scratch_output_uses_configured_checkpoint_dir(
    spark, configure, source, target
):
    configure(ALLOW_CORE_SETTINGS | {"spark.checkpoint.dir": target})
    assert all(target in path for path in compact_log(spark, source).inputFiles())


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, configure, monkeypatch):
    configure(ALLOW_CORE_SETTINGS | {"spark.checkpoint.dir": ""})
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(spark)
