"""Export a graph in DOT format for visualization tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, replace

from giftgraph.graph import Graph
from giftgraph.operators.cleaning import drop_isolated_vertices
from giftgraph.support.frames import union_by_name
from giftgraph.support.scratch import materialize

ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}


def dot_lines(
    graph: Graph, name: str, label_col: str = "nome", weight_col: str = "valor"
) -> DataFrame:
    """Return each DOT ``line`` with its ``section``: header, nodes, edges or footer (0-3).

    Isolated vertices and null labels are omitted.
    """
    graph.require_single()
    single_row_df = graph.edges.sparkSession.range(1, numPartitions=1)
    edge_tokens = _quote(col("src")), lit(" -> "), _quote(col("dst"))
    sections = [
        (single_row_df, concat(lit("digraph "), _quote(lit(name)), lit(" {"))),
        (
            drop_isolated_vertices(graph),
            concat(_quote(col("id")), _format_label(label_col)),
        ),
        (graph.edge_rows, concat(*edge_tokens, _format_label(weight_col))),
        (single_row_df, lit("}")),
    ]
    return union_by_name(
        df.select(lit(section).cast("bigint").alias("section"), line.alias("line"))
        for section, (df, line) in enumerate(sections)
    )


def export_dot(
    graph: Graph,
    name: str,
    path: str,
    label_col: str = "nome",
    weight_col: str = "valor",
) -> DataFrame:
    """Write ``dot_lines`` to a new folder. Concatenating its files in name order gives the DOT document."""
    lines = materialize(dot_lines(graph, name, label_col, weight_col))
    lines.orderBy("section", "line").select("line").write.text(path)
    return lines


def _quote(value: Column) -> Column:
    text = value.cast("string")
    for character, escaped in ESCAPES.items():
        text = replace(text, lit(character), lit(escaped))
    return concat(lit('"'), text, lit('"'))


def _format_label(column: str) -> Column:
    return coalesce(concat(lit(" [label="), _quote(col(column)), lit("]")), lit(""))
