"""Refresh stages. Each reads the persisted output of earlier stages, so a run can resume from any of them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.errors import EmptyInput
from tillwatch.ingest import merge, privacy, responses
from tillwatch.ingest.load import overwrite_customers, overwrite_orders
from tillwatch.models import marts, staging
from tillwatch.operators.caching import cached
from tillwatch.operators.totals import union_by_name
from tillwatch.quality import constraints, gate
from tillwatch.quality.constraints import Constraint
from tillwatch.risk import scoring
from tillwatch.risk.signals import checkout_signals, with_signals
from tillwatch.settings import Settings
from tillwatch.sources.descriptions import Descriptions
from tillwatch.sources.folders import Scratch
from tillwatch.sources.store import TableStore
from tillwatch.sources.tables import read_table


@dataclass(frozen=True)
class Stages:
    """The stages of a single run. Each returns the number of records processed, or raises CheckFailed."""

    store: TableStore
    input_dir: str
    settings: Settings
    run_time: datetime
    from_documents: bool = False
    incremental: bool = False
    extra_tests: Sequence[Constraint] = ()

    def in_order(self) -> dict[str, Callable[[], int]]:
        """Return the stages by name in execution order, omitting ingest if the input is already parsed."""
        ingest_stages = () if self.from_documents else (self.ingest,)
        downstream = (
            self.load,
            self.quality_gate,
            self.staging,
            self.staging_tests,
            self.scoring,
            self.marts,
            self.mart_tests,
        )
        return {stage.__name__: stage for stage in (*ingest_stages, *downstream)}

    def ingest(self) -> int:
        """Parse API responses once, write the documents with user PII masked, and quarantine invalid responses."""
        raw_responses = self._input("api_responses")
        with (
            cached(responses.parse_pages(raw_responses, responses.USERS)) as user_pages,
            cached(responses.parse_pages(raw_responses, responses.CARTS)) as cart_pages,
        ):
            users = responses.documents(user_pages)
            carts = responses.documents(cart_pages)
            self.store.replace_all(
                {"api_users": self._protected(users), "api_carts": carts}
            )
            self.store.replace(
                "quarantined_responses",
                union_by_name(map(responses.unusable, (user_pages, cart_pages))),
            )
        return self._rows("api_users", "api_carts")

    def load(self) -> int:
        """Overwrite both raw tables, or upsert into them if the run is incremental and both exist."""
        if self.from_documents:
            users = self._protected(self._input("api_users"))
            carts = self._input("api_carts")
        else:
            users, carts = (
                responses.with_doc_seq(self.store.read(name))
                for name in ("api_users", "api_carts")
            )
        store, run_time = self.store, self.run_time
        if (
            self.incremental
            and store.exists("raw_customers")
            and store.exists("raw_orders")
        ):
            customers = merge.upsert_users(
                store, store.read("raw_customers"), users, run_time
            )
            merge.upsert_carts(
                store,
                store.read("raw_orders"),
                *merge.split_valid_carts(carts, customers),
                run_time,
            )
        elif users.isEmpty() or carts.isEmpty():
            raise EmptyInput("a full load needs both user and cart documents")
        else:
            overwrite_orders(
                store, carts, overwrite_customers(store, users, run_time), run_time
            )
        return self._rows("raw_customers", "raw_orders")

    def quality_gate(self) -> int:
        """Run the quality gate on the raw tables, record the result, and raise if it fails."""
        customers = self.store.read("raw_customers")
        orders = self.store.read("raw_orders")
        load_source = "documents" if self.from_documents else "responses"
        gate_result = gate.record_verdict(
            self.store, customers, orders, self.settings.gate, load_source
        )
        gate.require_gate_passed(gate_result)
        return gate_result.rows_validated

    def staging(self) -> int:
        """Materialize the customer metrics for reuse by tests, scoring and marts. The other two models remain views."""
        metrics = staging.full_customer_metrics(
            self._model("stg_customer_profiles"), self._model("stg_orders")
        )
        self.store.replace("stg_customer_metrics", metrics)
        return self._rows("stg_customer_metrics")

    def staging_tests(self) -> int:
        """Test the raw tables and staging models, ignoring fraud scores from previous runs."""
        self._test(
            "staging_test_results", ("source", "staging"), pending=("fraud_scores",)
        )
        return self._rows("raw_customers", "raw_orders", "stg_customer_metrics")

    def scoring(self) -> int:
        """Score customers and overwrite the fraud score table."""
        metrics = self.store.read("stg_customer_metrics")
        features = with_signals(
            metrics, checkout_signals(self._input("checkouts"), self.settings.patterns)
        )
        scores = scoring.build_score_table(
            scoring.assess_risk(features, self.settings, self.run_time)
        )
        scoring.replace_scores(self.store, metrics, scores)
        return self._rows("fraud_scores")

    def marts(self) -> int:
        """Rebuild the three marts."""
        rebuild_marts(self.store)
        return self._rows(*marts.MARTS)

    def mart_tests(self) -> int:
        """Test the marts."""
        self._test("mart_test_results", ("mart",))
        return self._rows(*marts.MARTS)

    def _input(self, name: str) -> DataFrame:
        return read_table(self.store.folder.spark, self.input_dir, name)

    def _model(self, name: str) -> DataFrame:
        return read_stored_model(self.store, name)

    def _protected(self, users: DataFrame) -> DataFrame:
        return privacy.sanitize_users(users, self.settings.masking)

    def _rows(self, *tables: str) -> int:
        return sum(map(self.store.row_count, tables))

    def _test(
        self, results_table: str, layers: Sequence[str], pending: Sequence[str] = ()
    ) -> None:
        tests = constraints.load_constraints(*layers, extra=self.extra_tests)
        tables = {
            name: None if name in pending else self._model(name)
            for name in constraints.get_required_tables(tests)
        }
        constraints.require_passed(
            self.store.replace(results_table, constraints.evaluate(tests, tables))
        )


def rebuild_marts(store: TableStore) -> None:
    """Rebuild the marts from a single join of the stored metrics and scores."""
    joined = marts.with_scores(
        store.read("stg_customer_metrics"), store.read("fraud_scores")
    )
    with Scratch(store.folder.spark) as scratch:
        customers, row_count = scratch.counted(joined)
        builders = marts.MARTS | {
            "customer_segmentation": partial(
                marts.customer_segmentation, stored_count=row_count
            )
        }
        store.replace_all(
            {name: build_mart(customers) for name, build_mart in builders.items()}
        )


def customer_overview(store: TableStore) -> DataFrame:
    """Join `action_required` and `retention_status` from the other two marts onto the segmentation mart."""
    return (
        store.read("customer_segmentation")
        .join(
            store.read("fraud_analytics").select("customer_id", "action_required"),
            "customer_id",
            "left",
        )
        .join(
            store.read("high_value_customers").select(
                "customer_id", "retention_status"
            ),
            "customer_id",
            "left",
        )
    )


# Staging models that are never materialized, mapped to their transformation and source table.
STAGING_VIEWS = {
    "stg_customer_profiles": (staging.customer_profiles, "raw_customers"),
    "stg_orders": (staging.orders, "raw_orders"),
}


def read_stored_model(store: TableStore, name: str) -> DataFrame:
    """Read a table written by a refresh, or a staging view over one."""
    if name in STAGING_VIEWS:
        transform, source = STAGING_VIEWS[name]
        return transform(store.read(source))
    return store.read(name)


def register_views(store: TableStore) -> list[str]:
    """Register the stored tables and staging views as Spark SQL views and return their names."""
    tables = store.tables()
    view_names = [
        *tables,
        *(view for view, (_, source) in STAGING_VIEWS.items() if source in tables),
    ]
    for name in view_names:
        Descriptions().expose(name, read_stored_model(store, name))
    return view_names
