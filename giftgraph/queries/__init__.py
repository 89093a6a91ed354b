"""Predefined queries over one election. Each takes a SparkSession and the folder containing the tables.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, which serves as a
readable reference implementation that the tests compare the Spark results against.
"""

from giftgraph.queries import building, groups, models, money, reach, reports, structure
from giftgraph.queries.catalog import QUERIES

__all__ = [
    "QUERIES",
    "building",
    "groups",
    "models",
    "money",
    "reach",
    "reports",
    "structure",
]
