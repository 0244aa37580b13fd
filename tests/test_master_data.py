"""Compare the set-based upserts with a row-by-row reference implementation."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from orderlake.operators.claims import resolve_claims
from orderlake.operators.joins import unseen
from orderlake.operators.master_data import merge_users
from orderlake.plans.master_data import master_data_load, upsert_users
from orderlake.schemas import IMPORT_ROWS, INVENTORY, PRODUCTS, USERS
from tests import awkward
from tests.build import AS_OF, make_df, make_store, user
from tests.compare import (
    assert_rows_equal,
    collect_dicts,
    run_sql,
    stored,
    collect_sorted_tuples,
)
from tests.sample import assert_declared_schema

COMPARED_COLUMNS = ("id", "email", "name", "phone", "deleted_at", "action")


def mailbox(email: str) -> str:
    decomposed = unicodedata.normalize("NFD", email.casefold())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def reference_merge_users(users: list[dict], import_rows: list[dict]) -> list[dict]:
    users_by_id = {row["id"]: row | {"action": "kept"} for row in users}
    id_by_email = {
        mailbox(users_by_id[id]["email"]): id
        for id in sorted(users_by_id, reverse=True)
    }
    for record in sorted(import_rows, key=lambda record: record["line_no"]):
        if record["entity"] != "user" or None in (
            record["name"],
            record["email"],
            record["password_hash"],
        ):
            continue
        match = users_by_id.get(record["id"]) or users_by_id.get(
            id_by_email.get(mailbox(record["email"]))
        )
        if match is None:
            users_by_id[record["id"]] = record | {"action": "inserted"}
            id_by_email[mailbox(record["email"])] = record["id"]
        else:
            match.update(
                name=record["name"], action=match["action"].replace("kept", "updated")
            )
    return [
        {column: row.get(column) for column in COMPARED_COLUMNS}
        for row in users_by_id.values()
    ]


def test_upsert_users_matches_row_by_row_reference(spark, tables):
    users, import_rows = (
        run_sql(tables, f"FROM {name}") for name in ("shop_users", "import_rows")
    )
    merged_df = upsert_users(spark, tables)
    assert_declared_schema("upsert_users", merged_df)
    assert_rows_equal(
        collect_dicts(merged_df), reference_merge_users(users, import_rows)
    )


def test_merge_users_matches_reference_with_many_id_and_email_conflicts(spark):
    rng = random.Random(7)

    def make_random_user(user_id: int, name: str) -> dict:
        email = f"{rng.choice(['jose', 'JOSÉ'])}{rng.randrange(120)}@example.com"
        return user(f"u{user_id}", name=name, email=email)

    users = [make_random_user(user_id, "Old") for user_id in range(15)]
    import_rows = [
        {"line_no": line_no, "entity": "user"}
        | make_random_user(rng.randrange(120), f"Line {line_no}")
        for line_no in rng.sample(range(-500, 500), 300)
    ]
    input_dfs = make_df(spark, USERS, users), make_df(spark, IMPORT_ROWS, import_rows)
    merged_df = merge_users(*input_dfs, AS_OF, block_lines=20)
    assert_rows_equal(
        collect_dicts(merged_df.select(*COMPARED_COLUMNS)),
        reference_merge_users(users, import_rows),
    )


@pytest.mark.parametrize("block_lines", [25, 1000])
def test_long_conflict_chain_accepts_every_other_line(spark, block_lines):
    claims_df = spark.range(60).selectExpr(
        "id AS line_no", "id DIV 2 AS id", "(id + 1) DIV 2 AS email"
    )
    assert collect_sorted_tuples(resolve_claims(claims_df, block_lines)) == [
        (line,) for line in range(0, 60, 2)
    ]


def test_block_reads_only_earlier_blocks_with_recurring_keys(spark, monkeypatch):
    input_table_counts = []

    def spy_anti_join(block_df, accepted_df, join_key):
        input_table_counts.append(
            len({path.rpartition("/")[0] for path in accepted_df.inputFiles()})
        )
        return unseen(block_df, accepted_df, join_key)

    monkeypatch.setattr("orderlake.operators.claims.unseen", spy_anti_join)
    # Line 40 conflicts on id with line 2, four blocks earlier, so its email stays free for line 41.
    rows = [(n, n // 2, (n + 1) // 2) for n in range(40)] + [(40, 1, 99), (41, 99, 99)]
    claims_df = spark.createDataFrame(rows, "line_no long, id long, email long")
    assert collect_sorted_tuples(resolve_claims(claims_df, 9)) == [
        (line,) for line in (*range(0, 40, 2), 41)
    ]
    assert max(input_table_counts) == 2


def test_reloading_the_same_import_adds_no_rows(spark, tmp_path, target):
    source = make_store(tmp_path, **awkward.TABLES)
    rerun_target = str(tmp_path / "again")
    master_data_load(spark, source, target, as_of=AS_OF)
    master_data_load(spark, [target, source], rerun_target, as_of=AS_OF)

    for spec in (PRODUCTS, INVENTORY):
        assert stored(spark, rerun_target, spec) == stored(spark, target, spec)
    assert stored(spark, rerun_target, USERS, "id", "email") == stored(
        spark, target, USERS, "id", "email"
    )
    inventory_ids = dict(stored(spark, target, INVENTORY, "product_id", "id"))
    assert inventory_ids.pop("pen") == inventory_ids.pop("?") == "s1"
    assert len({"s1", *inventory_ids.values()}) == len(inventory_ids) + 1
    quarantined_rows = collect_sorted_tuples(
        spark.read.parquet(f"{target}/incomplete_*.parquet"), "line_no", "reason"
    )
    assert quarantined_rows == [(7, "name is missing"), (9, "price is missing")]


def test_independent_conflict_chains_are_resolved_in_parallel(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key_exprs = (
        f"id % 50 * 100 + (id DIV 50 + {n}) DIV 2 AS {k}"
        for n, k in enumerate(("id", "email"))
    )
    accepted_df = resolve_claims(
        spark.range(1000).selectExpr("id AS line_no", *key_exprs), block_lines=25
    )
    assert collect_sorted_tuples(accepted_df) == [
        (line,) for line in range(1000) if line // 50 % 2 == 0
    ]
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                accepted_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 200
    )
