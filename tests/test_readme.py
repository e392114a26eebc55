"""Tests that the README is in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from tillwatch.catalog import discover_jobs
from tillwatch.quality.constraints import parse_constraints
from tillwatch.settings import ALERTING_SETTINGS, Settings

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert re.findall(
        r"^\| `(\w+)` \|", README.partition("## All jobs")[2], re.MULTILINE
    ) == list(discover_jobs())


def test_linked_files_exist():
    assert [
        path
        for path in re.findall(r"\]\((tillwatch/.*?)\)", README)
        if not (ROOT / path).exists()
    ] == []


def test_example_settings_and_constraints_are_valid():
    settings_toml, constraints_toml = re.findall(
        r"```toml\n(.*?)```", README, re.DOTALL
    )
    assert Settings().with_toml(settings_toml).cutoffs == ALERTING_SETTINGS.cutoffs
    assert [check.test_name for check in parse_constraints(constraints_toml)] == [
        "accepted_range",
        "adds_up",
    ]
