"""Display ordering for the marts. Marts are stored unsorted, so they are sorted at display time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from tillwatch.operators.slices import SlicedTable, running_sum
from tillwatch.operators.totals import union_by_name
from tillwatch.sources.folders import materialize_counted

_LISTING_COLUMNS = ("customer_id", "full_name", "total_spent", "risk_level")
_FRAUD_ONLY_COLUMNS = ("investigation_priority", "composite_risk_score")


def _display_sort_keys(mart_name: str) -> list[Column]:
    """Return two ascending sort keys that put urgent cases or top spenders first. Callers break ties by `customer_id`."""
    if mart_name == "fraud_analytics":
        return [col("investigation_priority"), -col("composite_risk_score")]
    return [isnull("total_spent").cast("int"), -col("total_spent")]


def sort_for_display(mart_name: str, df: DataFrame) -> DataFrame:
    """Sort a mart in display order, keeping all rows and columns. Showing only the top rows avoids a full sort."""
    return df.orderBy(*_display_sort_keys(mart_name), "customer_id")


def build_listings(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts and rank each one's rows from 1 in `place`. Ranking runs in slices, so no task sorts a whole mart."""

    def select_with_sort_keys(mart_name: str, df: DataFrame) -> DataFrame:
        first_key, second_key = _display_sort_keys(mart_name)
        fraud_columns = [name for name in _FRAUD_ONLY_COLUMNS if name in df.columns]
        return df.select(
            lit(mart_name).alias("mart"),
            first_key.alias("first"),
            second_key.alias("second"),
            *_LISTING_COLUMNS,
            *fraud_columns,
        )

    combined, row_count = materialize_counted(
        union_by_name(select_with_sort_keys(*item) for item in marts.items())
    )
    sliced = SlicedTable.cut(
        combined, "mart", ["first", "second", "customer_id"], row_count=row_count
    )
    ranked = sliced.measure(place=running_sum(lit(1)))
    return ranked.select(
        "mart", "place", *_LISTING_COLUMNS, *_FRAUD_ONLY_COLUMNS
    ).orderBy("mart", "place")
