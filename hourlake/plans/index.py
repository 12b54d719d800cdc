"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

GROUPS = (
    "ingestion",
    "loading",
    "curation",
    "elapsed",
    "revisions",
    "monitoring",
    "quality",
    "weather",
    "spatial",
    "streams",
    "models",
    "ingestion_steps",
    "curation_steps",
    "table_steps",
)


def discover_plans(group: str) -> dict[str, Plan]:
    """Return the public functions defined in a plan module, keyed by name."""
    module = import_module(f"{__package__}.{group}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: plan for group in GROUPS for name, plan in discover_plans(group).items()
    }
