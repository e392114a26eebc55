"""Link analysis of accounts that share an email, phone number or device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    when,
)

from tillwatch.functions.money import sum_or_zero
from tillwatch.functions.text import digits, is_non_empty, lower_and_trim
from tillwatch.operators.graph import connected_components, find_nearest_seeds
from tillwatch.operators.skew import HotKeys, salted_join
from tillwatch.risk.backtest import get_fraud_labels
from tillwatch.risk.levels import requires_manual_review
from tillwatch.sources.folders import materialize_counted

MIN_PHONE_DIGITS = 7


def get_customer_devices(checkouts: DataFrame) -> DataFrame:
    """Return `customer_id` and `device_token` for every checkout that has both."""
    has_customer_and_device = col("customer_id").isNotNull() & is_non_empty(
        col("device_token")
    )
    return checkouts.filter(has_customer_and_device).select(
        "customer_id", "device_token"
    )


def _namespace_identifier(identifier_type: str, value: Column) -> Column:
    """Prefix an identifier with its type so that a phone number never matches a device token."""
    return concat(lit(f"{identifier_type}:"), value)


def _extract_identifiers(customers: DataFrame, checkouts: DataFrame) -> DataFrame:
    email = lower_and_trim("email")
    phone = digits(col("phone"))
    is_valid_phone = (length(phone) >= MIN_PHONE_DIGITS) & phone.rlike("[1-9]")
    contacts = array(
        when(email.contains("@"), _namespace_identifier("email", email)),
        when(is_valid_phone, _namespace_identifier("phone", phone)),
    )
    contact_identifiers = customers.select(
        "customer_id", explode(contacts).alias("shared")
    ).dropna()

    customer_devices = get_customer_devices(checkouts)
    matched_devices = salted_join(
        customer_devices.distinct(),
        customers.select("customer_id"),
        "customer_id",
        spread_by="device_token",
        how="inner",
        hot=HotKeys.find(customer_devices, "customer_id"),
    )
    device_identifiers = matched_devices.select(
        "customer_id",
        _namespace_identifier("device", col("device_token")).alias("shared"),
    )
    return contact_identifiers.unionByName(device_identifiers).toDF("member", "shared")


def _find_account_components(customers: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Return `customer_id` and an arbitrary `component` label for each customer linked to another."""
    return connected_components(
        _extract_identifiers(customers, checkouts)
    ).withColumnRenamed("member", "customer_id")


def group_linked_accounts(customers: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Return each raw customer with the minimum ID and size of their group of transitively linked accounts."""
    components, row_count = materialize_counted(
        _find_account_components(customers, checkouts)
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    hot_keys = HotKeys.find(components, "component", row_count)
    members = salted_join(
        components, groups, "component", spread_by="customer_id", hot=hot_keys
    )
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_suspicious_groups(
    customers: DataFrame,
    checkouts: DataFrame,
    scored_customers: DataFrame,
    fraud_cases: DataFrame,
) -> DataFrame:
    """Return groups of two or more accounts in which any member has confirmed fraud or high or critical risk.

    `unproven_spent` is the total spend of the group's accounts not confirmed as fraudulent.
    """
    members = (
        _find_account_components(customers, checkouts)
        .join(scored_customers, "customer_id", "left")
        .join(get_fraud_labels(fraud_cases), "customer_id", "left")
        .withColumn(
            "unproven_spent",
            when(~col("is_fraud").eqNullSafe(True), col("total_spent")),
        )
    )
    return (
        members.groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            count("*").alias("group_size"),
            count_if("is_fraud").alias("fraudulent_accounts"),
            count_if(requires_manual_review()).alias("alarming_accounts"),
            F.max("composite_risk_score").alias("highest_score"),
            sum_or_zero("unproven_spent").alias("unproven_spent"),
        )
        .filter((col("fraudulent_accounts") > 0) | (col("alarming_accounts") > 0))
        .drop("component")
    )


def distance_to_fraud(checkouts: DataFrame, fraud_cases: DataFrame) -> DataFrame:
    """Return the shared-device hop count from each reachable account to the nearest confirmed fraud account."""
    fraud_seeds = (
        fraud_cases.filter("is_fraud")
        .select(col("customer_id").alias("member"))
        .distinct()
    )
    nearest_seeds = find_nearest_seeds(
        get_customer_devices(checkouts).toDF("member", "shared"), fraud_seeds
    )
    return nearest_seeds.toDF("customer_id", "hops", "nearest_fraud_id")
