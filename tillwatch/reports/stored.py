"""Dashboards and reports served from the marts persisted by a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.models.marts import MARTS
from tillwatch.reports import fraud, retention, value
from tillwatch.risk.levels import risk_level
from tillwatch.settings import ALERTING_SETTINGS, RiskCutoffs
from tillwatch.sources.store import TableStore

# Maps each report name to its function and input marts.
REPORTS = {
    "dash_customers_by_segment": (value.customers_by_segment, "customer_segmentation"),
    "dash_revenue_by_tier": (value.revenue_by_tier, "customer_segmentation"),
    "dash_top_customers": (value.top_spenders, "customer_segmentation"),
    "dash_activity": (value.activity_bands, "customer_segmentation"),
    "dash_segment_matrix": (value.segment_matrix, "customer_segmentation"),
    "dash_lifecycle": (value.lifecycle, "customer_segmentation"),
    "report_revenue_breakdown": (value.revenue_breakdown, "customer_segmentation"),
    "report_segment_ltv": (value.segment_lifetime_value, "customer_segmentation"),
    "dash_risk_distribution": (fraud.risk_distribution, "fraud_analytics"),
    "dash_top_risk_customers": (
        fraud.riskiest_customers,
        "fraud_analytics",
        "customer_segmentation",
    ),
    "dash_risk_factors": (fraud.risk_factors, "fraud_analytics"),
    "dash_fraud_summary": (fraud.headline, "fraud_analytics"),
    "report_top_risk": (fraud.most_urgent, "fraud_analytics"),
    "report_high_risk": (fraud.alarming_customers, "fraud_analytics"),
    "dash_vip_analysis": (retention.tiers_by_status, "high_value_customers"),
    "dash_revenue_at_risk": (retention.revenue_at_risk, "high_value_customers"),
    "report_retention": (retention.statuses_by_tier, "high_value_customers"),
    "report_vip_at_risk": (retention.suspected_of_fraud, "high_value_customers"),
}
# Like their jobs, these reports use the alerting cutoffs because no score reaches the default 'high' cutoff.
_ALERT_REPORTS = ("report_top_risk", "report_high_risk", "report_vip_at_risk")


def build_report_from_store(
    store: TableStore,
    report_name: str,
    alert_cutoffs: RiskCutoffs = ALERTING_SETTINGS.cutoffs,
) -> DataFrame:
    """Build the named report from the persisted marts.

    Alert reports recompute risk levels from the stored scores using `alert_cutoffs`. All other reports
    use the levels assigned during the refresh.
    """
    report_fn, *tables = REPORTS[report_name]
    if report_name in _ALERT_REPORTS:
        return report_fn(
            *(_reclassify_risk_levels(store, table, alert_cutoffs) for table in tables)
        )
    return report_fn(*map(store.read, tables))


def _reclassify_risk_levels(
    store: TableStore, mart_name: str, cutoffs: RiskCutoffs
) -> DataFrame:
    is_fraud_mart = mart_name == "fraud_analytics"
    source_table, score_column = (
        (mart_name, "composite_risk_score")
        if is_fraud_mart
        else ("customer_segmentation", "fraud_risk_score")
    )
    return MARTS[mart_name](
        store.read(source_table).withColumn(
            "risk_level", risk_level(col(score_column), cutoffs)
        )
    )
