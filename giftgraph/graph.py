"""The input type of every graph operator: a vertex DataFrame and an edge DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import wraps
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode

from giftgraph.support.frames import filter_edges_by_vertices
from giftgraph.support.salting import Hubs, is_small_graph
from giftgraph.support.scratch import materialize_counted

T = TypeVar("T")

# Each endpoint column paired with the opposite endpoint.
EDGE_ORIENTATIONS = (("src", "dst"), ("dst", "src"))


@dataclass(frozen=True, eq=False)
class Graph:
    """A directed graph backed by two DataFrames, which may contain nulls and duplicates.

    Operators work on the underlying simple graph: null ids and self-loops are ignored, and duplicate
    ids and parallel edges count once. Ids may be strings or integers.

    Attributes:
        vertices: Rows with an ``id`` and any attributes.
        edges: Rows with ``src`` (donor), ``dst`` (recipient) and any attributes.
        by: Non-null grouping columns, such as a city code, that split both tables into separate
            graphs. Operators process all graphs in one job and put these columns first in the output.
        ends_are_vertices: If true, both endpoints of every edge count as vertices, even if they are
            missing from ``vertices``. If false, edges with a missing endpoint are ignored.
        is_clean: If true, the caller guarantees that ids and edges are unique and that every endpoint
            is in ``vertices``, so operators can skip deduplication and endpoint filtering.
    """

    vertices: DataFrame
    edges: DataFrame
    by: tuple[str, ...] = ()
    ends_are_vertices: bool = False
    is_clean: bool = False
    _derived: dict = field(default_factory=dict, init=False, repr=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self) -> None:
        _require_columns("vertices", self.vertices, [*self.by, "id"])
        _require_columns("edges", self.edges, [*self.by, "src", "dst"])

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Graph:
        """Build a graph whose vertices are inferred from the edge endpoints."""
        return cls(
            edges.select(col("src").alias("id")).limit(0), edges, ends_are_vertices=True
        )

    @property
    def key(self) -> list[str]:
        """The columns that identify a vertex."""
        return [*self.by, "id"]

    @property
    def listed_ids(self) -> DataFrame:
        """The non-null keys in ``vertices``, including duplicates."""
        return self.vertices.select(*self.key).filter(col("id").isNotNull())

    @property
    def ids(self) -> DataFrame:
        """The distinct keys of all vertices."""
        if self.is_clean:
            return self.listed_ids
        if not self.ends_are_vertices:
            return _materialize_listed_ids(self)
        endpoints = self.edge_rows.select(
            *self.by, explode(array("src", "dst")).alias("id")
        )
        return self.listed_ids.unionByName(endpoints).distinct()

    @property
    def edge_rows(self) -> DataFrame:
        """The edge rows that connect two different vertices, including parallel edges."""
        return self.between_vertices(self.edges)

    @property
    def links(self) -> DataFrame:
        """The distinct ``(src, dst)`` pairs of the simple graph."""
        pairs = self.edges.select(*self.by, "src", "dst")
        return self.between_vertices(pairs if self.is_clean else pairs.distinct())

    def between_vertices(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to rows whose ``src`` and ``dst`` are two different vertices of the graph."""
        non_loop_pairs = pairs.filter(col("src") != col("dst"))
        if self.is_clean or self.ends_are_vertices:
            return non_loop_pairs
        ids, hubs = _prepare_listed_ids_for_join(self)
        return filter_edges_by_vertices(non_loop_pairs, ids, self.by, hubs)

    def require_single(self) -> None:
        """Raise ValueError if ``by`` is set. Used by operators that support only a single graph."""
        if self.by:
            raise ValueError(
                f"This operator takes one graph, not one per {', '.join(self.by)}"
            )


def once_per_graph(build: Callable[[Graph], T]) -> Callable[[Graph], T]:
    """Memoize a materialized result on its graph so that operators and threads can share it."""

    @wraps(build)
    def wrapper(graph: Graph) -> T:
        with graph._locks.setdefault(build, Lock()):
            if build not in graph._derived:
                graph._derived[build] = build(graph)
            return graph._derived[build]

    return wrapper


def set_cached_result(
    graph: Graph, cached_func: Callable[[Graph], T], result: T
) -> None:
    """Prepopulate the graph's cache for a function decorated with ``once_per_graph``."""
    graph._derived[cached_func.__wrapped__] = result


@once_per_graph
def _materialize_listed_ids(graph: Graph) -> DataFrame:
    return materialize_counted(graph.listed_ids.distinct())[0]


@once_per_graph
def _prepare_listed_ids_for_join(graph: Graph) -> tuple[DataFrame, Hubs]:
    """Return the ids with a broadcast hint if the graph is small, or otherwise with the hub vertices to salt."""
    ids, n_ids = materialize_counted(_materialize_listed_ids(graph))
    if is_small_graph(ids.sparkSession, n_ids):
        return broadcast(ids), Hubs()
    return ids, Hubs.of_ends(graph.edges, graph.by)


def _require_columns(
    table_name: str, df: DataFrame, required_columns: list[str]
) -> None:
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"The {table_name} lack the columns {missing}")
