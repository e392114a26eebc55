"""Parse landed feed responses into typed documents.

A page may have been fetched several times, and any attempt may have failed or been truncated. Each
response is validated independently, and the latest valid response per request is used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    from_json,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    sha2,
    struct,
    when,
)

from tillwatch.functions.labels import first_match
from tillwatch.functions.money import sum_or_zero
from tillwatch.operators.skew import salted_join
from tillwatch.sources.folders import materialize
from tillwatch.sources.schemas import CART_FIELDS, USER_FIELDS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_RESPONSE_COLUMNS = (
    "response_id",
    "request_id",
    "endpoint",
    "fetched_at",
    "http_status",
)


@dataclass(frozen=True)
class Endpoint:
    """A feed endpoint: its name, which is also the JSON key of its document list, and its document schema."""

    name: str
    fields: str

    @property
    def feed_fields(self) -> str:
        """The schema fields with the camelCase names used by the feed."""
        return re.sub(r"_([a-z])", lambda match: match[1].upper(), self.fields)


USERS = Endpoint("users", USER_FIELDS)
CARTS = Endpoint("carts", CART_FIELDS)
ENDPOINTS = (USERS, CARTS)


def parse_pages(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per response from the endpoint, with its parsed `documents` or its validation `problem`."""
    hashed = responses.filter(col("endpoint") == endpoint.name).withColumn(
        "seal", sha2("body", 256)
    )
    # The single-element explode blocks predicate pushdown, which would duplicate the parse in each later filter.
    parsed = hashed.select(
        *_RESPONSE_COLUMNS,
        coalesce(col("body").rlike(r"\S"), lit(False)).alias("has_body"),
        "seal",
        explode(array(_parse_strict_json(col("body"), col("seal"), endpoint))).alias(
            "parsed"
        ),
    )
    start_sentinel, page, end_sentinel = (
        get("parsed.values", index) for index in range(3)
    )
    sentinels_match = (start_sentinel["seal"] == col("seal")) & (
        end_sentinel["seal"] == col("seal")
    )
    is_well_formed = sentinels_match & (array_size("parsed.values") == 3)
    documents = page[endpoint.name]
    problem = first_match(
        [
            (~col("http_status").eqNullSafe(200), "http_error"),
            (~col("has_body"), "empty_body"),
            (~is_well_formed.eqNullSafe(True), "malformed_json"),
            (
                col("parsed.unparsed").isNotNull() | exists(documents, isnull),
                "wrong_type",
            ),
            (documents.isNull(), "missing_list"),
        ]
    )
    return parsed.withColumn("problem", problem).select(
        *_RESPONSE_COLUMNS,
        "problem",
        when(
            col("problem").isNull(), documents.cast(f"array<struct<{endpoint.fields}>>")
        ).alias("documents"),
    )


def _parse_strict_json(body: Column, body_hash: Column, endpoint: Endpoint) -> Column:
    """Parse the body in an array between two sentinels, because `from_json` ignores content after the first value.

    The sentinels hold the body's hash. A body cannot contain its own hash, so it cannot close the array and forge them.
    """
    sentinel = concat(lit('{"seal":"'), body_hash, lit('"}'))
    envelope = concat(
        lit('{"values":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    page_schema = (
        f"struct<seal: string, {endpoint.name}: array<struct<{endpoint.feed_fields}>>>"
    )
    return from_json(
        envelope, f"values array<{page_schema}>, unparsed string", _STRICT_JSON_OPTIONS
    )


def unusable(pages: DataFrame) -> DataFrame:
    """Return the invalid responses to quarantine. Bodies are excluded because they contain unmasked PII."""
    return pages.filter(col("problem").isNotNull()).select(
        *_RESPONSE_COLUMNS, "problem"
    )


def get_failed_attempts(pages: DataFrame) -> DataFrame:
    """Return the invalid responses, with `needs_refetch` set if every attempt for that page failed."""
    keyed = pages.withColumn("page", concat_ws("/", "endpoint", "request_id"))
    attempt_counts = keyed.groupBy("page").agg(
        count("problem").alias("failures"), count("*").alias("attempts")
    )
    refetch_flags = attempt_counts.filter("failures > 0").selectExpr(
        "page", "failures = attempts AS needs_refetch"
    )
    failed = salted_join(
        keyed.filter(col("problem").isNotNull()),
        refetch_flags,
        "page",
        spread_by="response_id",
    )
    return failed.select(*_RESPONSE_COLUMNS, "problem", "needs_refetch")


def documents(pages: DataFrame) -> DataFrame:
    """Explode each request's latest valid response into one row per document, with its `doc_index` on the page.

    Superseded responses are identified first, using only ids. There are usually few enough for Spark to
    broadcast, which avoids shuffling the pages. Both steps read `pages`, so cache it.
    """
    valid_pages = pages.filter(col("problem").isNull())
    latest_ids = valid_pages.groupBy("request_id").agg(
        F.max("response_id").alias("response_id")
    )
    superseded_ids = materialize(
        valid_pages.select("response_id").join(latest_ids, "response_id", "left_anti")
    )
    return (
        valid_pages.join(superseded_ids, "response_id", "left_anti")
        .select("response_id", posexplode("documents").alias("doc_index", "document"))
        .select("response_id", "doc_index", "document.*")
    )


def with_doc_seq(page_documents: DataFrame) -> DataFrame:
    """Combine `response_id` and `doc_index` into `doc_seq`, the arrival-order key used during loading."""
    return page_documents.withColumn(
        "doc_seq", struct("response_id", "doc_index")
    ).drop("response_id", "doc_index")


def summarize_extract(user_pages: DataFrame, cart_pages: DataFrame) -> DataFrame:
    """Count responses, requests and documents per endpoint, including endpoints with no responses."""
    users, carts = (
        pages.select(
            "endpoint",
            "request_id",
            "response_id",
            "problem",
            array_size("documents").alias("size"),
        )
        for pages in (user_pages, cart_pages)
    )
    request_stats = (
        users.unionByName(carts)
        .groupBy("endpoint", "request_id")
        .agg(
            count("*").alias("responses"),
            count("problem").alias("unusable"),
            max_by("size", when(col("problem").isNull(), col("response_id"))).alias(
                "size"
            ),
        )
    )
    endpoint_names = lit([endpoint.name for endpoint in ENDPOINTS])
    all_endpoints = user_pages.sparkSession.tvf.explode(endpoint_names).toDF("endpoint")
    return (
        request_stats.unionByName(all_endpoints, allowMissingColumns=True)
        .groupBy("endpoint")
        .agg(
            sum_or_zero("responses").alias("responses"),
            sum_or_zero("unusable").alias("unusable_responses"),
            count("request_id").alias("requests"),
            (count("request_id") - count("size")).alias("unanswered_requests"),
            sum_or_zero("size").alias("documents"),
        )
        .withColumn("status", when(col("documents") > 0, "success").otherwise("empty"))
    )
