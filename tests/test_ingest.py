"""Tests for parsing, loading and merging. All users, card numbers and malformed JSON are synthetic."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import page
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables
from tillwatch.errors import EmptyInput
from tillwatch.ingest import flatten, jobs, responses
from tillwatch.ingest.files import read_page_files
from tillwatch.monitoring.journal import TaskRunLog
from tillwatch.settings import MaskingConfig, Settings


def make_response(
    response_id: int,
    body: str | None,
    status: int | None = 200,
    request: int | None = None,
) -> dict:
    request = response_id if request is None else request
    return {
        "response_id": response_id,
        "request_id": request,
        "endpoint": "carts",
        "http_status": status,
        "body": body,
    }


def test_parse_pages_classifies_invalid_responses(table):
    cases = [
        (None, ' {\n "extra": {"carts": 1}, "carts": [] }\n', 200),
        (None, '{"carts": [{"ID": "text", "products": [{"price": 3}]}]}', 200),
        ("http_error", '{"carts": []}', 500),
        ("http_error", '{"carts": []}', None),
        ("empty_body", None, 200),
        ("empty_body", " \n", 200),
        ("malformed_json", "<html>busy</html>", 200),
        ("malformed_json", '{"carts": [{"id": 1}]', 200),
        ("malformed_json", '{"carts": []}{"carts": []}', 200),
        ("malformed_json", '{"carts": []},{"carts": []}', 200),
        ("malformed_json", '{"carts": []} trailing', 200),
        ("malformed_json", "{'carts': []}", 200),
        ("malformed_json", '{"carts":[{"id":1}]}],"x":[', 200),
        ("malformed_json", '{"carts":[{"id":2}]}],"complete":true} <html>', 200),
        ("malformed_json", '{"carts":[]},{"seal":""}]} <html>', 200),
        ("malformed_json", '{}],"values":[{},{"carts":[]}', 200),
        (None, '{"seal": [1], "values": 2, "unparsed": 3, "carts": []}', 200),
        ("wrong_type", '{"carts": [{"id": "1"}]}', 200),
        ("wrong_type", '{"carts": [{"products": [{"price": "NaN"}]}, {"id": 2}]}', 200),
        ("wrong_type", '{"carts": [null]}', 200),
        ("wrong_type", '{"carts": "none"}', 200),
        ("missing_list", '{"Carts": []}', 200),
        ("missing_list", '{"carts": null}', 200),
    ]
    responses_df = table(
        "api_responses", [make_response(i, *case[1:]) for i, case in enumerate(cases)]
    )
    pages_df = responses.parse_pages(responses_df, responses.CARTS).orderBy(
        "response_id"
    )
    assert [page.problem for page in pages_df.collect()] == [case[0] for case in cases]


def test_documents_use_latest_valid_response_per_request(table):
    bodies = [
        '{"carts": [{"id": 1}]}',
        '{"carts": [{"id": 2, "userId": 5, "products": []}, {}]}',
        '{"carts": [{"id',
    ]
    responses_df = table(
        "api_responses",
        [make_response(i, body, request=1) for i, body in enumerate(bodies)],
    )
    documents_df = responses.documents(
        responses.parse_pages(responses_df, responses.CARTS)
    )
    assert documents_df.orderBy("doc_index").collect() == [
        (1, 0, 2, 5, []),
        (1, 1, None, None, None),
    ]


def test_only_cart_ingestion_fails_without_valid_responses(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path, api_responses=[make_response(1, "<html>maria@shop.example</html>")]
    )
    assert jobs.ingest_users(spark, data_dir, store.folder.path).isEmpty()
    assert jobs.ingest_carts(spark, data_dir, store.folder.path).isEmpty()
    assert [entry.status for entry in TaskRunLog.of(store).entries()] == [
        "success",
        "failed",
    ]
    (quarantined,) = store.read("quarantined_carts_responses").collect()
    assert quarantined.problem == "malformed_json" and "maria" not in str(quarantined)
    with pytest.raises(EmptyInput):
        jobs.ingest_carts(spark, data_dir, strict=True)


def test_full_account_numbers_are_returned_but_never_stored(spark, store, tmp_path):
    card = "0000111122223333"
    iban = "XX00111122223333"
    body = page("users", [{"id": 1, "bank": {"card_number": card, "iban": iban}}])
    data_dir = write_tables(
        tmp_path / "input",
        api_responses=[{**make_response(1, body), "endpoint": "users"}],
    )
    assert jobs.ingest_users(spark, data_dir, store.folder.path).first().bank == (
        None,
        card,
        iban,
    )
    stored_text = str(
        [
            pq.read_table(file).to_pylist()
            for file in Path(store.folder.path).rglob("*.parquet")
        ]
    )
    assert "3333" in stored_text and "2222" not in stored_text


def test_page_files_are_numbered_by_modification_time(spark, tmp_path):
    for name, mtime in {
        "users/a.json": 30,
        "users/b.json": 10,
        "carts/c.json": 20,
    }.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(f'{{\n"é": "{path.stem}"}}', encoding="utf-8")
        os.utime(path, (mtime, mtime))
    pages = read_page_files(spark, str(tmp_path)).orderBy("response_id").collect()
    assert [(page.response_id, page.endpoint, page.body[-3]) for page in pages] == [
        (1, "users", "b"),
        (2, "carts", "c"),
        (3, "users", "a"),
    ]
    assert pages[0].fetched_at == datetime(1970, 1, 1, 0, 0, 10)


def test_line_prices_use_shortest_decimal_representation(table):
    products = [
        {"price": 0.285, "quantity": 3, "discount_percentage": 50.0},
        {"price": -1.005},
        {},
        {"price": 99999999.99, "quantity": 2},
        {"price": float("nan")},
    ]
    carts_df = table("api_carts", [{"doc_seq": 1, "user_id": 1, "products": products}])
    customers_df = table("raw_customers", [{"customer_id": 1, "country": "Peru"}])
    lines_df = flatten.explode_cart_lines(
        flatten.with_regions(carts_df, customers_df)
    ).orderBy("line_no")
    assert lines_df.select("price", "line_total", "reason").collect() == [
        (Decimal("0.29"), Decimal("0.44"), None),
        (Decimal("-1.01"), Decimal("-1.01"), None),
        (0, 0, None),
        (Decimal("99999999.99"), None, flatten.REJECTION_REASON),
        (None, None, flatten.REJECTION_REASON),
    ]


def test_masking_can_be_disabled_and_salt_is_configurable(spark, awkward_dir):
    masked_df = jobs.mask_users(spark, awkward_dir)
    unmasked_df = jobs.mask_users(
        spark,
        awkward_dir,
        Settings(masking=MaskingConfig(enabled=False, salt="pepper")),
    )
    original = run_sql(
        awkward_dir,
        "SELECT doc_seq, id, email, phone, first_name, last_name FROM api_users",
    )
    assert_same_rows(collect_rows(unmasked_df.drop("email_hash")), original)
    assert masked_df.join(unmasked_df, "email_hash").isEmpty()


def test_load_quarantines_all_rejected_records(spark, store, awkward_dir, empty_dir):
    jobs.load_raw_customers(spark, awkward_dir, store.folder.path)
    orders_df = jobs.load_raw_orders(spark, awkward_dir, store.folder.path)
    summary = jobs.transform_summary(spark, awkward_dir).first()
    assert orders_df.select("order_id").distinct().count() == summary.orders_saved
    assert (
        store.row_count("quarantined_lines")
        == summary.orphan_lines + summary.rejected_lines
        > 0
    )
    assert (
        store.row_count("quarantined_users")
        == len(run_sql(awkward_dir, "FROM api_users WHERE id IS NULL"))
        > 0
    )
    assert (
        store.read("quarantined_users").filter("length(bank.card_number) > 4").isEmpty()
    )
    assert (
        store.read("raw_customers")
        .select("created_at", "updated_at")
        .distinct()
        .count()
        == 1
    )

    assert jobs.load_raw_customers(spark, empty_dir, store.folder.path).isEmpty()
    assert jobs.load_raw_orders(spark, empty_dir, store.folder.path).isEmpty()
    assert store.read("raw_customers").count() == summary.customers_saved
    assert store.read("raw_orders").count() == summary.orders_saved


def test_upsert_customers_is_idempotent(spark, store, awkward_dir):
    first_run_df = jobs.upsert_customers(spark, awkward_dir, store.folder.path)
    stored_df = store.read("raw_customers")
    rerun_df = jobs.upsert_customers(
        spark, awkward_dir, store.folder.path, run_time=datetime(2030, 1, 1)
    )
    assert {row.change_type for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(collect_rows(rerun_df), collect_rows(first_run_df))
    assert_same_rows(collect_rows(store.read("raw_customers")), collect_rows(stored_df))
    assert "change_type" not in stored_df.columns


def test_upsert_customers_preserves_masking(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path, api_users=[{"doc_seq": 1, "id": 1, "email": "maria@shop.example"}]
    )
    jobs.load_raw_customers(spark, data_dir, store.folder.path, Settings())
    merged_df = jobs.upsert_customers(
        spark, data_dir, store.folder.path, settings=Settings()
    )
    assert merged_df.select("email", "change_type").collect() == [
        ("m***a@shop.example", "unchanged")
    ]


def test_merge_orders_preserves_unchanged_lines_and_is_idempotent(
    spark, store, awkward_dir
):
    first_run_df = jobs.merge_orders(spark, awkward_dir, store.folder.path)
    merged = collect_rows(store.read("raw_orders"))
    unchanged_carts = {
        row.cart_id for row in first_run_df.collect() if row.change_type == "unchanged"
    }
    original = run_sql(awkward_dir, "FROM raw_orders")
    assert_same_rows(
        *(
            [line for line in lines if line["cart_id"] in unchanged_carts]
            for lines in (merged, original)
        )
    )
    new_ids = [
        line["order_id"] for line in merged if line["cart_id"] not in unchanged_carts
    ]
    assert (
        len(set(new_ids) - {line["order_id"] for line in original}) == len(new_ids) > 0
    )
    reasons = {row.reason for row in store.read("skipped_carts").collect()}
    assert reasons == {"missing_id", "missing_customer", "unknown_customer"}

    rerun_df = jobs.merge_orders(spark, awkward_dir, store.folder.path)
    assert_same_rows(
        collect_rows(rerun_df.drop("change_type")),
        collect_rows(first_run_df.drop("change_type")),
    )


def test_new_order_ids_fill_gaps_to_avoid_overflow(spark, store, tmp_path):
    stored_ids = [-(2**63), 1, 3, 2**63 - 1]
    data_dir = write_tables(
        tmp_path,
        raw_customers=[{"customer_id": 1}],
        raw_orders=[{"order_id": order_id, "cart_id": 5} for order_id in stored_ids],
        api_carts=[{"doc_seq": 1, "id": 6, "user_id": 1, "products": [{}, {}, {}]}],
    )
    jobs.merge_orders(spark, data_dir, store.folder.path)
    assert sorted(
        line.order_id for line in store.read("raw_orders").collect()
    ) == sorted([*stored_ids, 2, 4, 5])
