"""Tests for the graph jobs against pure Python reference implementations."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from unittest.mock import Mock

import pytest

from tests.support import run_sql
from tillwatch.operators import graph
from tillwatch.plain_sql import load_statement
from tillwatch.risk import jobs


def search(memberships, seeds) -> dict[int, tuple[int, int]]:
    """Return the minimum (hops, seed) for each reachable member, using one breadth-first search per seed."""
    values = defaultdict(set)
    members = defaultdict(set)
    for member, value in memberships:
        values[member].add(value)
        members[value].add(member)
    nearest = {}
    for seed in seeds:
        frontier, visited, hops = {seed}, {seed}, 0
        while frontier:
            nearest.update(
                {
                    member: min(nearest.get(member, (hops, seed)), (hops, seed))
                    for member in frontier
                }
            )
            frontier = {
                other
                for member in frontier
                for value in values[member]
                for other in members[value]
            } - visited
            visited, hops = visited | frontier, hops + 1
    return nearest


def groups(memberships) -> set[frozenset[int]]:
    """Return the connected components, built by merging the groups of members that share a value."""
    group_by_member, first_member = {}, {}
    for member, value in memberships:
        other = first_member.setdefault(value, member)
        merged = group_by_member.get(member, frozenset([member])) | group_by_member.get(
            other, frozenset([other])
        )
        group_by_member.update(dict.fromkeys(merged, merged))
    return set(group_by_member.values())


def make_link_chain(members) -> list[tuple[int, str]]:
    return [
        (member, f"link-{left}")
        for left, right in zip(members, members[1:])
        for member in (left, right)
    ]


@pytest.fixture
def memberships(spark):
    return lambda rows: spark.createDataFrame(rows, "member bigint, shared string")


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def account_groups(data_dir: str) -> set[frozenset[int]]:
    identifiers = [
        (row["customer_id"], ("device", row["device_token"]))
        for row in run_sql(
            data_dir, "FROM checkouts SEMI JOIN raw_customers USING (customer_id)"
        )
        if row["device_token"]
    ]
    for row in run_sql(data_dir, "FROM raw_customers"):
        email = (row["email"] or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", row["phone"] or "")
        identifiers.append((row["customer_id"], ("self", row["customer_id"])))
        if "@" in email:
            identifiers.append((row["customer_id"], ("email", email)))
        if len(phone) >= 7 and int(phone):
            identifiers.append((row["customer_id"], ("phone", phone)))
    return groups(identifiers)


def test_linked_accounts(spark, data_dir):
    expected = [
        (member, min(group), len(group))
        for group in account_groups(data_dir)
        for member in group
    ]
    assert sorted(jobs.linked_accounts(spark, data_dir).collect()) == sorted(expected)


def test_fraud_rings(spark, data_dir):
    profiles = {
        row["customer_id"]: row
        for row in run_sql(data_dir, load_statement("customer_dossiers"))
    }
    fraud_ids = {
        row["customer_id"]
        for row in run_sql(data_dir, "FROM fraud_cases WHERE is_fraud")
    }
    expected = []
    for group in account_groups(data_dir):
        scored = [profiles[member] for member in group & profiles.keys()]
        high_risk_count = sum(
            profile["risk_level"] in ("high", "critical") for profile in scored
        )
        if len(group) > 1 and (high_risk_count or group & fraud_ids):
            max_score = max(
                (profile["composite_risk_score"] for profile in scored), default=None
            )
            exposure = sum(
                profile["total_spent"]
                for profile in scored
                if profile["customer_id"] not in fraud_ids
            )
            expected.append(
                (
                    min(group),
                    len(group),
                    len(group & fraud_ids),
                    high_risk_count,
                    max_score,
                    exposure,
                )
            )
    assert sorted(jobs.fraud_rings(spark, data_dir).collect()) == sorted(expected)


def test_fraud_proximity(spark, data_dir):
    checkouts = run_sql(
        data_dir, "FROM checkouts WHERE customer_id IS NOT NULL AND device_token <> ''"
    )
    fraud_ids = {
        row["customer_id"]
        for row in run_sql(data_dir, "FROM fraud_cases WHERE is_fraud")
    }
    expected = search(
        [(row["customer_id"], row["device_token"]) for row in checkouts], fraud_ids
    )
    assert sorted(jobs.fraud_proximity(spark, data_dir).collect()) == sorted(
        (m, *best) for m, best in expected.items()
    )


def test_connected_components_handles_long_chain_and_hub(memberships):
    rows = (
        make_link_chain(range(600))
        + [(member, "kiosk") for member in range(1000, 1400)]
        + [(2000, "own")]
    )
    components = defaultdict(set)
    for member, component in graph.connected_components(memberships(rows)).collect():
        components[component].add(member)
    assert sorted(components.values(), key=min) == [
        set(range(600)),
        set(range(1000, 1400)),
    ]


def test_find_nearest_seeds_fully_traverses_long_chain(spark, memberships):
    members = random.Random(1).sample(range(2**62, 2**62 + 5000), 401)
    seeds = [members[0], members[200]]
    rows = make_link_chain(members) + [
        (members[300], "shortcut"),
        (members[390], "shortcut"),
    ]
    nearest_df = graph.find_nearest_seeds(
        memberships(rows), spark.createDataFrame(zip(seeds), "member bigint")
    )
    assert sorted(nearest_df.collect()) == sorted(
        (member, *best) for member, best in search(rows, seeds).items()
    )


def test_find_nearest_seeds_converges_in_few_iterations_on_hub_with_long_chain(
    spark, memberships, monkeypatch
):
    rows = (
        make_link_chain(range(3))
        + [(member, "kiosk") for member in (1, *range(100, 300))]
        + make_link_chain(range(299, 700))
    )
    relax_spy = Mock(wraps=graph._relaxed)
    monkeypatch.setattr(graph, "_relaxed", relax_spy)
    nearest_df = graph.find_nearest_seeds(
        memberships(rows), spark.range(1).toDF("member")
    )
    assert sorted(nearest_df.collect()) == sorted(
        (member, *best) for member, best in search(rows, [0]).items()
    )
    assert relax_spy.call_count <= 20


def test_find_nearest_seeds_handles_cycles_parallel_edges_and_ties(spark, memberships):
    rng = random.Random(2)
    random_rows = [
        (rng.randrange(200, 320), f"random-{rng.randrange(110)}") for _ in range(260)
    ]
    rows = (
        random_rows
        + make_link_chain([*range(40), 0])
        + make_link_chain([*range(50, 58), 50])
        + [(7, "twice"), (8, "twice")]
    )
    seeds = [0, 20, 200, 201, 999]
    nearest_df = graph.find_nearest_seeds(
        memberships(rows), spark.createDataFrame(zip(seeds), "member bigint")
    )
    assert sorted(nearest_df.collect()) == sorted(
        (member, *best) for member, best in search(rows, seeds).items()
    )
