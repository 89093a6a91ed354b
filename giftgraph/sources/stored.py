"""Output tables that support overwrite, append and upsert without modifying existing files.

Each write creates a new numbered Parquet folder (a part), which is committed once Spark adds ``_SUCCESS``.
Readers therefore never see a partial write, and a replayed batch is detected by its batch ID. A ``full``
part holds all batches up to its own. An ``added`` part starts at the second number in its name, if any,
and otherwise holds only its own batch. Cleanup of superseded parts is left to the owner's retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from giftgraph.graph import Graph
from giftgraph.support import files
from giftgraph.support.scratch import materialize

PART_NAME = re.compile(
    r"(?P<number>\d{10})-(?P<kind>full|added)-((?P<first>\d{10})-)?\w+"
)
MAX_UNMERGED_PARTS = 32


class _Part(NamedTuple):
    number: int
    first: int
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table stored in ``folder``.

    Attributes:
        schema: The table schema as a DDL string. If set, a table that was never written reads as empty.
        combine: For a table with one row per key, the aggregation that merges rows with the same key.
    """

    spark: SparkSession
    folder: str
    schema: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return next(
            (part.number for part in self._parts() if self._is_complete(part)), -1
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a write with this batch ID was committed."""
        return any(
            part.number == batch_id and self._is_complete(part)
            for part in self._parts()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.last_batch() >= 0

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding ``before_batch``."""
        parts = self._current_parts(before_batch)
        df = self._scan(parts)
        return self.combine(df) if self.combine and len(parts) > 1 else df

    def read_unmerged(self, before_batch: int | None = None) -> DataFrame:
        """Read the rows as written, skipping the shuffle that merges them by key."""
        return self._scan(self._current_parts(before_batch))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, as the next batch or a later one, and return the stored rows."""
        path = self._write(
            rows, self.last_batch() + 1 if batch_id is None else batch_id, "full"
        )
        return self.spark.read.schema(rows.schema).parquet(path)

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building and writing it first if it has no committed write."""
        return self.read() if self.exists() else self.replace(build())

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it is already committed.

        Once the table has too many parts, the newest half are compacted with the batch, along with
        each preceding part that is no larger than those already selected combined. This bounds the
        number of folders a read opens, while old rows are rarely rewritten.
        """
        parts = self._current_parts()
        if parts and batch_id <= parts[-1].number:
            return
        if len(parts) < MAX_UNMERGED_PARTS:
            self._write(rows, batch_id, "added")
            return
        sizes = [files.size_in_bytes(self.spark, part.path) for part in parts]
        n_retained = len(parts) // 2
        while n_retained and sizes[n_retained - 1] <= sum(sizes[n_retained:]):
            n_retained -= 1
        self._write(
            self._scan(parts[n_retained:]).unionByName(rows),
            batch_id,
            f"added-{parts[n_retained].first:010d}",
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch by key, skipping it if it is already committed.

        The table is compacted only once it has doubled in size or has too many parts. Until then rows
        are merged on read, so the cost of most batches depends only on their own size.
        """
        parts = self._current_parts()
        if parts and batch_id <= parts[-1].number:
            return
        sizes = [files.size_in_bytes(self.spark, part.path) for part in parts]
        if not parts or sum(sizes[1:]) >= sizes[0] or len(parts) >= MAX_UNMERGED_PARTS:
            self._write(
                self.combine(self._scan(parts).unionByName(rows)), batch_id, "full"
            )
        else:
            self._write(self.combine(rows), batch_id, "added")

    def _current_parts(self, before_batch: int | None = None) -> list[_Part]:
        """Return the latest committed parts that together cover each batch exactly once, oldest first."""
        parts = []
        for part in self._parts():
            if (
                before_batch is None or part.number < before_batch
            ) and self._is_complete(part):
                parts.append(part)
                before_batch = part.first
        return parts[::-1]

    def _parts(self) -> Iterator[_Part]:
        """Yield all parts, including uncommitted ones, newest first."""
        for match in filter(
            None,
            map(
                PART_NAME.fullmatch, reversed(files.list_names(self.spark, self.folder))
            ),
        ):
            first_batch_id = (
                0 if match["kind"] == "full" else int(match["first"] or match["number"])
            )
            yield _Part(
                int(match["number"]), first_batch_id, f"{self.folder}/{match[0]}"
            )

    def _is_complete(self, part: _Part) -> bool:
        return files.exists(self.spark, f"{part.path}/_SUCCESS")

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if parts:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*(part.path for part in parts))
        if not self.schema:
            raise FileNotFoundError(f"No complete table in {self.folder}")
        null_struct = lit(None).cast(f"struct<{self.schema}>").alias("row")
        return self.spark.range(0).select(null_struct).select("row.*").limit(0)

    def _write(self, rows: DataFrame, batch_id: int, kind: str) -> str:
        path = f"{self.folder}/{batch_id:010d}-{kind}-{uuid4().hex}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        return path


def write_graph(graph: Graph, folder: str) -> Graph:
    """Write a clean graph as the tables ``vertices`` and ``edges``, and return the stored graph."""
    if not graph.is_clean:
        raise ValueError("Only a clean graph can be stored")
    vertices = write_vertices(graph.vertices, folder)
    return Graph(vertices, write_edges(graph.edges, folder), graph.by, is_clean=True)


def write_vertices(rows: DataFrame, folder: str | None) -> DataFrame:
    """Write and return the vertices of a new graph, using scratch storage if no ``folder`` is given."""
    return (
        _graph_tables(rows.sparkSession, folder)[0].replace(rows)
        if folder
        else materialize(rows)
    )


def write_edges(rows: DataFrame, folder: str | None) -> DataFrame:
    """Write and return the edges, completing the graph started by ``write_vertices``."""
    if not folder:
        return materialize(rows)
    vertex_table, edge_table = _graph_tables(rows.sparkSession, folder)
    return edge_table.replace(rows, vertex_table.last_batch())


def graph_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a fully written graph."""
    return all(table.exists() for table in _graph_tables(spark, folder))


def read_graph(spark: SparkSession, folder: str, by: tuple[str, ...] = ()) -> Graph:
    """Read the latest fully written graph, ignoring vertex writes with no matching edge write."""
    vertex_table, edge_table = _graph_tables(spark, folder)
    vertices = vertex_table.read(before_batch=edge_table.last_batch() + 1)
    return Graph(vertices, edge_table.read(), by, is_clean=True)


def _graph_tables(spark: SparkSession, folder: str) -> tuple[StoredTable, StoredTable]:
    return StoredTable(spark, f"{folder}/vertices"), StoredTable(
        spark, f"{folder}/edges"
    )
