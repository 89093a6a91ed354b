"""Test that an edge batch updates only the stored components that it relabels."""

from giftgraph.streaming.network import WeakComponents
from tests.brute_force import Model
from tests.helpers import (
    collect_by_id,
    parse_edges,
    make_graph,
    measuring_stored_tables,
)


def test_new_vertices_are_excluded_from_component_rename_lookup(spark, tmp_path):
    job = WeakComponents(spark, str(tmp_path))
    batches = [
        parse_edges("BC DE XY"),
        [("C", "E"), *((f"donor{index}", "E") for index in range(100))],
        [("A", "E")],
    ]
    with measuring_stored_tables(
        lambda table: len(table) * ("new_name" in table.column_names)
    ) as rename_counts:
        for batch_id, edges in enumerate(batches):
            job.apply(make_graph(spark, edges).edges, batch_id)
    assert (
        collect_by_id(job.result(), "component")
        == Model([edge for edges in batches for edge in edges]).weak_components()
    )
    assert max(rename_counts) == 1
