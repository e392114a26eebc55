"""Unit tests for column expressions. All names, emails and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, timestamp_micros, unix_micros

from tests.support import collect_rows
from tillwatch.functions import clock, geo, masking, money, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts a string column function maps each input to its expected output."""

    def assert_outputs(column_fn, expected: dict):
        input_df = spark.tvf.explode(lit(list(expected)))
        assert (
            dict(input_df.select("col", column_fn(F.col("col"))).collect()) == expected
        )

    return assert_outputs


def test_title_case_capitalizes_after_any_separator(check):
    check(
        text.title_case,
        {
            "o'ra-LEE": "O'Ra-Lee",
            "émile zola": "Émile Zola",
            "x_2ND": "X_2nd",
            "ЖАНА": "Жана",
            "J***": "J***",
            "a\tb\n": "A\tB\n",
            "𠮷岚 ab": "𠮷岚 Ab",
            "-ab": "-Ab",
            "": "",
            None: None,
        },
    )


def test_title_case_and_mask_name_match_python_on_random_text(check):
    choices = random.Random(1).choices
    texts = [
        "".join(choices("aZéЖ𠮷7²-'_ \t\n\u00a0\u3000", k=length % 9))
        for length in range(300)
    ]

    def reference_title_case(value: str) -> str:
        return "".join(
            "".join(chars).capitalize() for _, chars in groupby(value, str.isalnum)
        )

    def reference_mask_name(value: str) -> str:
        return " ".join(
            word[0] + "***" if len(word) > 1 else word for word in value.split()
        )

    check(text.title_case, {value: reference_title_case(value) for value in texts})
    check(masking.mask_name, {value: reference_mask_name(value) for value in texts})


def test_parse_strict_date_accepts_only_valid_zero_padded_dates(check):
    invalid = [
        "1990-5-3",
        "1990-02-30",
        " 1990-05-03",
        "1990-05-03\n",
        "0000-01-01",
        "1990-05-03T00",
        "",
        None,
    ]
    valid = ["1990-05-03", "2000-02-29", "0001-01-01"]
    check(
        lambda col: text.parse_strict_date(col).cast("string"),
        {**dict.fromkeys(invalid), **dict(zip(valid, valid))},
    )


def test_mask_email(check):
    unchanged = ["@shop.example", "none", "a@b@c", "", None]
    masked = {
        "maria.lind@x.example": "m***d@x.example",
        "ab@x": "a***@x",
        "a@": "a***@",
        "𠮷b𠮷@x": "𠮷***𠮷@x",
    }
    check(masking.mask_email, {**masked, **dict(zip(unchanged, unchanged))})


def test_hash_email_is_salted(check):
    digest = hashlib.sha256("é@x.examplepepper".encode()).hexdigest()[:16]
    check(
        lambda email: masking.hash_email(email, "pepper"),
        {"é@x.example": digest, "": None, None: None},
    )


def test_mask_phone(check):
    check(
        masking.mask_phone,
        {
            "+999 (1) 555-01 42": "***-***-0142",
            "1٢34": "***-***-****",
            "": "",
            None: None,
        },
    )


def test_mask_name(check):
    check(
        masking.mask_name,
        {
            "Maria J Lind": "M*** J L***",
            " A \tBc ": "A B***",
            "𠮷": "𠮷",
            " ": "",
            None: None,
        },
    )


def test_mask_address_is_idempotent(check):
    expected = {
        " 12\tMill\nLane ": "*** Mill Lane",
        "Mill": "***",
        "  ": "",
        None: None,
    }
    check(masking.mask_address, expected)
    check(lambda address: masking.mask_address(masking.mask_address(address)), expected)


def test_sales_region_requires_exact_country_match(check):
    check(
        geo.sales_region,
        {
            "Mexico": "NORTH_AMERICA",
            "Turkey": "MIDDLE_EAST",
            "mexico": "OTHER",
            None: "OTHER",
        },
    )
    assert (
        len(
            {
                country
                for countries in geo.REGION_COUNTRIES.values()
                for country in countries
            }
        )
        == 50
    )


def test_great_circle_distance(spark):
    def make_point(latitude, longitude):
        return struct(
            lit(latitude).alias("latitude"), lit(longitude).alias("longitude")
        )

    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    pairs = [
        ((0, 0), (0, 90)),
        ((0, 179), (0, -179)),
        ((12, 34), (12, 34)),
        ((-12, -94), (12, 86)),
    ]
    distances = (
        spark.range(1)
        .select(
            *(geo.great_circle_km(make_point(*a), make_point(*b)) for a, b in pairs)
        )
        .first()
    )
    assert list(distances) == pytest.approx(
        [half_circumference / 2, half_circumference / 90, 0, half_circumference]
    )


def test_rounded_ratio_rounds_exact_quotient_once(spark):
    randint = random.Random(1).randint
    cases = [
        (Decimal(randint(-(10**9), 10**9)).scaleb(-4), randint(-300, 300))
        for _ in range(500)
    ]
    cases += [
        (Decimal("0.0001"), 200),
        (Decimal("-0.0001"), 200),
        (Decimal("1000"), 2_000_000_001),
    ]

    def reference_ratio(numerator, denominator):
        if denominator == 0:
            return None
        quotient = Fraction(numerator) / denominator * 10**6
        millionths = math.floor(abs(quotient) + Fraction(1, 2))
        return (
            Decimal(millionths if quotient > 0 else -millionths).scaleb(-6)
            if millionths < 10**10
            else None
        )

    ratios_df = spark.createDataFrame(cases, "n decimal(10,4), d int").withColumn(
        "ratio", money.rounded_ratio(F.col("n"), F.col("d"), 10, 6)
    )
    assert [row["ratio"] for row in collect_rows(ratios_df)] == [
        reference_ratio(*case) for case in cases
    ]


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    timestamp = timestamp_micros(
        clock.epoch_micros(clock.timestamp_ntz_literal(dst_gap_time))
    )
    from_tz_aware = clock.timestamp_ntz_literal(
        datetime(2025, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    )
    assert tuple(
        spark.range(1)
        .select(unix_micros(timestamp), clock.to_utc_ntz(timestamp), from_tz_aware)
        .first()
    ) == (
        (dst_gap_time - clock.EPOCH) // timedelta(microseconds=1),
        dst_gap_time,
        datetime(2024, 12, 31, 22),
    )
    hour = clock.start_of_hour(clock.timestamp_ntz_literal(dst_gap_time))
    assert spark.range(1).select(hour).first()[0] == datetime(2025, 3, 9, 2)
