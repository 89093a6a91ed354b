"""Registry of the queries exposed by the CLI."""

from __future__ import annotations

from collections.abc import Callable
from typing import ParamSpec

from pyspark.sql import DataFrame

from giftgraph.support.scratch import frees_scratch

P = ParamSpec("P")

QUERIES: dict[str, Callable[..., DataFrame]] = {}


def query(function: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Register a query under its function name and wrap it to release its intermediate tables on return."""
    QUERIES[function.__name__] = frees_scratch(function)
    return QUERIES[function.__name__]
