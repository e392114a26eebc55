"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "models",
    "risk",
    "quality",
    "reports",
    "monitoring",
    "streaming",
    "learning",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every `jobs` module by name. Each takes a SparkSession and an input directory."""
    modules = [import_module(f"tillwatch.{package}.jobs") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
