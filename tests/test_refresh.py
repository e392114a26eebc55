"""Tests for the refresh pipeline: PII masking, failed checks, retries and restarts. All personal data is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from functools import wraps
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import page
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables
from tillwatch import cli
from tillwatch.errors import ConstraintsViolated, QualityGateFailed
from tillwatch.monitoring.efficiency import score_task_runs
from tillwatch.plans.jobs import REFRESHED_TABLES
from tillwatch.plans.refresh import refresh
from tillwatch.plans.stages import Stages
from tillwatch.reports.stored import REPORTS, build_report_from_store
from tillwatch.settings import MaskingConfig, RiskCutoffs, Settings
from tillwatch.sources.store import TableStore

STAGES = [
    "ingest",
    "load",
    "quality_gate",
    "staging",
    "staging_tests",
    "scoring",
    "marts",
    "mart_tests",
]
PII_FIELDS = {
    "first_name": "Marisol",
    "last_name": "Lindqvist",
    "email": "marisol@shop.example",
    "phone": "9995550142",
}
CARD_NUMBER = "0000111122223333"
USERS = [
    {"id": user_id, **PII_FIELDS, "age": 30, "bank": {"card_number": CARD_NUMBER}}
    for user_id in (1, 2, None)
]
CARTS = [{"id": i, "user_id": i, "products": [{"price": 2500.5}]} for i in (1, 9)]


def documents(data_dir: Path, users=USERS, carts=CARTS) -> str:
    users, carts = (
        [{"doc_seq": n, **row} for n, row in enumerate(rows)] for rows in (users, carts)
    )
    return write_tables(data_dir, api_users=users, api_carts=carts)


def stage_statuses(result) -> str:
    return " ".join(stage.status for stage in result.stages)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landed")
    pages = {
        "users/1": page("users", USERS),
        "users/2": page("users", USERS)[:-5],
        "carts/1": page("carts", CARTS),
    }
    for name, body in pages.items():
        (landing_dir / name).parent.mkdir(exist_ok=True)
        (landing_dir / f"{name}.json").write_text(body)
    assert (
        cli.main(
            [
                "import-pages",
                str(landing_dir),
                str(landing_dir / "input"),
                "--no-checkouts",
            ]
        )
        == 0
    )
    return str(landing_dir / "input")


@pytest.fixture(scope="module")
def uninterrupted(spark, landed, tmp_path_factory):
    return refresh(spark, landed, str(tmp_path_factory.mktemp("refreshed")))


@pytest.fixture
def script(monkeypatch):
    """Replace each stage with a stub that counts its calls and raises any errors queued for that stage."""
    calls, errors = Counter(), {}

    def make_stage_stub(name: str):
        @wraps(getattr(Stages, name))
        def stub(self) -> int:
            calls[name] += 1
            if errors.get(name):
                raise errors[name].pop()
            return 0

        return stub

    for name in STAGES:
        monkeypatch.setattr(Stages, name, make_stage_stub(name))
    return calls, errors


def test_output_files_contain_no_unmasked_pii(uninterrupted):
    assert uninterrupted.succeeded
    files = Path(uninterrupted.store.folder.path).rglob("*.parquet")
    output_text = str([pq.read_table(file).to_pylist() for file in files]).lower()
    assert "m***l@shop.example" in output_text
    assert [
        value
        for value in (*PII_FIELDS.values(), CARD_NUMBER)
        if value.lower() in output_text
    ] == []


def test_refresh_records_quarantined_rows_and_check_results(uninterrupted):
    expected = {
        "quarantined_responses": 1,
        "quarantined_users": 1,
        "quarantined_lines": 1,
        "quality_gate": 1,
        "staging_test_results": 35,
        "mart_test_results": 36,
    }
    assert {
        table: uninterrupted.store.row_count(table) for table in expected
    } == expected
    task_scores = (
        score_task_runs(uninterrupted.journal.task_runs()).orderBy("log_id").collect()
    )
    assert [
        score.task_id for score in task_scores if score.processing_rate_per_minute > 0
    ] == STAGES


def test_resume_after_crash_between_marts_matches_uninterrupted_run(
    spark, landed, uninterrupted, tmp_path, monkeypatch
):
    original_replace = TableStore.replace

    def replace_or_crash(self, table, df):
        if table == "fraud_analytics":
            raise SystemExit
        return original_replace(self, table, df)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(TableStore, "replace", replace_or_crash)
        refresh(spark, landed, str(tmp_path))
    resumed = refresh(spark, landed, str(tmp_path))

    assert resumed.succeeded
    assert [resumed.store.marker(table)["attempt"] for table in REFRESHED_TABLES] == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    for table in REFRESHED_TABLES:
        ignored_cols = ("created_at", "updated_at", "analyzed_at", "order_id")
        assert_same_rows(
            *(
                collect_rows(run.store.read(table).drop(*ignored_cols))
                for run in (resumed, uninterrupted)
            )
        )


@pytest.mark.parametrize(
    ("changes", "expected", "problems", "loaded"),
    [
        ({"carts": []}, "failed" + " skipped" * 6, 0, False),
        (
            {"carts": [{"user_id": 1, "products": [{"quantity": 0}]}]},
            "success failed" + " skipped" * 5,
            2,
            True,
        ),
        (
            {"users": [{**USERS[0], "age": 17}]},
            "success " * 3 + "failed" + " skipped" * 3,
            1,
            True,
        ),
        (
            {"users": [{**USERS[0], "email": "none"}]},
            "success " * 4 + "failed" + " skipped" * 2,
            0,
            True,
        ),
    ],
    ids=["no carts", "closed gate", "failed test", "nobody to score"],
)
def test_failed_check_preserves_existing_marts(
    spark, store, tmp_path, changes, expected, problems, loaded
):
    store.replace("customer_segmentation", spark.range(41))
    result = refresh(
        spark, documents(tmp_path, **changes), store.folder.path, from_documents=True
    )
    assert stage_statuses(result) == expected
    assert [stage.problems for stage in result.stages if stage.status == "failed"] == [
        problems
    ]
    assert (store.exists("raw_orders"), store.exists("fraud_scores")) == (loaded, False)
    assert store.row_count("customer_segmentation") == 41


def test_incremental_refresh_merges_into_existing_tables(spark, tmp_path):
    def make_cart(cart_id: int, user_id: int, price: float) -> dict:
        return {"id": cart_id, "user_id": user_id, "products": [{"price": price}]}

    initial_dir = documents(
        tmp_path / "first",
        carts=[
            make_cart(10, 1, 300.0),
            make_cart(11, 1, 100.0),
            make_cart(20, 2, 50.0),
        ],
    )
    updates_dir = documents(
        tmp_path / "news",
        [{**USERS[0], "id": 3}],
        [make_cart(11, 1, 250.0), make_cart(30, 3, 7.5)],
    )
    options = {"from_documents": True, "incremental": True}
    refresh(spark, initial_dir, str(tmp_path / "output"), stop_after="load", **options)
    result = refresh(spark, updates_dir, str(tmp_path / "output"), **options)

    assert result.succeeded
    mart_df = result.store.read("customer_segmentation").orderBy("customer_id")
    assert mart_df.select(
        "customer_id", "full_name", "total_spent", "customer_segment"
    ).collect() == [
        (1, "M*** L***", 550, "regular"),
        (2, "M*** L***", 50, "new"),
        (3, "M*** L***", 7.5, "new"),
    ]


def test_stages_are_retried_once_except_test_stages(spark, landed, tmp_path, script):
    calls, errors = script
    errors.update(
        load=[OSError()], staging_tests=[OSError()], marts=[OSError(), OSError()]
    )
    for _ in range(2):
        with pytest.raises(OSError):
            refresh(spark, landed, str(tmp_path), retry_seconds=0)
    result = refresh(spark, landed, str(tmp_path))
    assert (result.succeeded, result.attempt) == (True, 3)
    assert calls == {
        **dict.fromkeys(STAGES, 1),
        "load": 2,
        "staging_tests": 2,
        "marts": 3,
    }


def test_restart_reruns_failed_check(spark, landed, tmp_path, script):
    calls, errors = script
    errors["quality_gate"] = [QualityGateFailed("closed")] * 2
    assert [cli.main(["refresh", landed, str(tmp_path)]) for _ in range(2)] == [1, 1]
    assert calls == {"ingest": 1, "load": 1, "quality_gate": 2}


def test_views_are_published_only_after_all_tests_pass(spark, landed, store, script):
    _, errors = script
    errors["mart_tests"] = [ConstraintsViolated("failed")]
    store.replace("customer_segmentation", spark.range(41))
    command = ["refresh", landed, store.folder.path, "--database", "refresh_test"]
    assert (cli.main(command), spark.catalog.databaseExists("refresh_test")) == (
        1,
        False,
    )
    assert (
        cli.main(command),
        spark.table("refresh_test.customer_segmentation").count(),
    ) == (0, 41)


def test_resumes_only_incomplete_runs_with_same_inputs_and_settings(
    spark, tmp_path, script
):
    data_dir = documents(tmp_path / "input")

    def run_attempt(**options) -> int:
        return refresh(
            spark, data_dir, str(tmp_path / "output"), from_documents=True, **options
        ).attempt

    salted_settings = Settings(masking=MaskingConfig(salt="pepper"))
    assert [
        run_attempt(stop_after="load"),
        run_attempt(),
        run_attempt(stop_after="load"),
    ] == [1, 2, 1]
    assert [
        run_attempt(stop_after="load", settings=salted_settings) for _ in range(2)
    ] == [1, 2]
    documents(tmp_path / "input", users=USERS[:1])
    assert run_attempt(settings=salted_settings) == 1


def test_reports_and_sql_read_from_stored_marts(uninterrupted, tmp_path, capsys):
    output_dir = uninterrupted.store.folder.path
    zero_cutoffs = RiskCutoffs(medium=0, high=0)
    assert all(
        build_report_from_store(uninterrupted.store, name, zero_cutoffs).collect()
        for name in REPORTS
    )

    query = (
        "SELECT full_name FROM high_value_customers JOIN stg_orders USING (customer_id)"
    )
    assert cli.main(["sql", output_dir, query]) == 0
    assert "M*** L***" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "report",
                "dash_lifecycle",
                output_dir,
                "--save",
                str(tmp_path / "csv"),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert "1 - New,1,2500.50,1" in "".join(
        file.read_text() for file in (tmp_path / "csv").glob("*.csv")
    )


def test_cli_runs_individual_jobs(spark, awkward_dir, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text("[cutoffs]\nmedium = 0\nhigh = 0")
    options = [
        "--settings",
        str(tmp_path / "settings.toml"),
        "--run-time",
        "1970-01-02",
        "--rows",
        "100",
    ]
    assert cli.main(["run", "fraud_alerts", awkward_dir, *options]) == 0
    customers = run_sql(
        awkward_dir,
        "SELECT customer_id::text AS id FROM raw_customers WHERE email LIKE '%@%'",
    )
    assert set(re.findall(r"FRAUD_(\S+)_86400", capsys.readouterr().out)) == {
        row["id"] for row in customers
    }
    assert cli.main(["run", "quality_gate", awkward_dir]) == 1
    with pytest.raises(SystemExit, match="no use for --settings"):
        cli.main(["run", "run_costs", awkward_dir, *options])
    assert cli.main(["jobs"]) == 0
    assert "stream_cart_load" in capsys.readouterr().out
