"""Network motifs: triad census and short directed cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from giftgraph.functions.arithmetic import sum_counts, sum_money
from giftgraph.graph import Graph
from giftgraph.operators.clustering import list_triangles
from giftgraph.operators.degrees import (
    MUTUAL,
    degrees_from_ties,
    has_edge_to,
    stored_degrees,
    stored_ties,
    ties,
)
from giftgraph.support.frames import union_by_name
from giftgraph.support.scratch import materialize

# An open triad (wedge) is two ties sharing a centre vertex. Directions are relative to the centre.
OPEN_TRIADS = {
    "021D": ("out", "out"),
    "021U": ("in", "in"),
    "021C": ("in", "out"),
    "111D": ("in", "mutual"),
    "111U": ("mutual", "out"),
    "201": ("mutual", "mutual"),
}
# A closed triad is identified by the types of the wedges centred on its three vertices.
CLOSED_TRIADS = {
    "030T": ("021C", "021D", "021U"),
    "030C": ("021C", "021C", "021C"),
    "120D": ("021D", "111D", "111D"),
    "120U": ("021U", "111U", "111U"),
    "120C": ("021C", "111D", "111U"),
    "210": ("111D", "111U", "201"),
    "300": ("201", "201", "201"),
}


def triad_census(graph: Graph) -> DataFrame:
    """Count the thirteen connected triad types.

    Only triangles are enumerated. Open triads grow quadratically with a hub's degree, so they are
    counted from the degrees, subtracting the wedges that belong to a triangle.
    """
    degrees = stored_degrees(graph)
    sorted_wedge_types = sort_array(
        array(*(_classify_open_triad(*wedge) for wedge in ("abc", "bac", "cab")))
    )
    closed_triad_counts = (
        list_triangles(stored_ties(graph), degrees, graph.by)
        .groupBy(*graph.by, array_join(sorted_wedge_types, " ").alias("corners"))
        .count()
        .select(
            *graph.by,
            *(
                when(col("corners") == " ".join(wedge_types), col("count")).alias(
                    triad_type
                )
                for triad_type, wedge_types in CLOSED_TRIADS.items()
            ),
        )
    )
    wedge_counts = degrees.select(
        *graph.by,
        *(
            _count_tie_pairs(*directions).alias(triad_type)
            for triad_type, directions in OPEN_TRIADS.items()
        ),
    )

    def build_census_row(triad_type: str) -> Column:
        n_triads = sum_counts(triad_type)
        for closed_type, wedge_types in CLOSED_TRIADS.items():
            if triad_type in wedge_types:
                n_triads -= wedge_types.count(triad_type) * sum_counts(closed_type)
        return struct(lit(triad_type).alias("triad_type"), n_triads.alias("n_triads"))

    census_rows = array(*map(build_census_row, [*OPEN_TRIADS, *CLOSED_TRIADS])).alias(
        "rows"
    )
    return (
        union_by_name([wedge_counts, closed_triad_counts])
        .groupBy(*graph.by)
        .agg(census_rows)
        .select(*graph.by, inline("rows"))
    )


def short_cycles(graph: Graph, weight: str = "valor") -> DataFrame:
    """Return the directed cycles of length two and three, with their bottleneck amount.

    ``members`` lists the vertices in edge order, starting from the smallest id. The bottleneck amount
    is the minimum edge total in the cycle, or null if any edge total is null.
    """
    is_ascending = col("src") < col("dst")
    weighted_ties = materialize(
        ties(
            graph,
            ascending_total=sum_money(when(is_ascending, col(weight))),
            descending_total=sum_money(when(~is_ascending, col(weight))),
        )
    )
    two_cycles = weighted_ties.filter(col("way") == MUTUAL).select(
        *graph.by,
        array("src", "dst").alias("ring"),
        array("ascending_total", "descending_total").alias("totals"),
    )
    three_cycles = (
        list_triangles(
            weighted_ties,
            materialize(degrees_from_ties(graph, weighted_ties)),
            graph.by,
        )
        .select(
            *graph.by,
            inline(array(_build_cycle_struct("abc"), _build_cycle_struct("acb"))),
        )
        .filter("present")
    )
    cycle, totals = col("ring"), col("totals")
    min_id_position = array_position(cycle, array_min(cycle)).cast("int")
    return union_by_name([two_cycles, three_cycles]).select(
        *graph.by,
        F.slice(concat(cycle, cycle), min_id_position, size(cycle)).alias("members"),
        when(forall(totals, isnotnull), array_min(totals)).alias(weight),
    )


def _get_side_name(x: str, y: str) -> str:
    return min(x, y) + max(x, y)


def _classify_tie(centre_col: str, neighbor_col: str) -> Column:
    direction_col = f"{_get_side_name(centre_col, neighbor_col)}.way"
    return (
        when(col(direction_col) == MUTUAL, "mutual")
        .when(has_edge_to(centre_col, neighbor_col, direction_col), "out")
        .otherwise("in")
    )


def _classify_open_triad(centre_col: str, first_col: str, second_col: str) -> Column:
    directions = _classify_tie(centre_col, first_col), _classify_tie(
        centre_col, second_col
    )
    triad_type_map = map_from_arrays(
        lit([" ".join(pair) for pair in OPEN_TRIADS.values()]), lit(list(OPEN_TRIADS))
    )
    return triad_type_map[concat_ws(" ", least(*directions), greatest(*directions))]


def _count_tie_pairs(first_direction: str, second_direction: str) -> Column:
    n_in = col("in_degree")
    n_out = col("out_degree")
    n_any = col("n_of_neighbors")
    n_ties = {"in": n_any - n_out, "out": n_any - n_in, "mutual": n_in + n_out - n_any}
    if first_direction == second_direction:
        return shiftright(n_ties[first_direction] * (n_ties[first_direction] - 1), 1)
    return n_ties[first_direction] * n_ties[second_direction]


def _build_cycle_struct(vertex_order: str) -> Column:
    cycle_exists, totals = lit(True), []
    for src_col, dst_col in zip(vertex_order, vertex_order[1:] + vertex_order[0]):
        side = _get_side_name(src_col, dst_col)
        cycle_exists &= has_edge_to(src_col, dst_col, f"{side}.way")
        totals.append(
            when(col(src_col) < col(dst_col), col(f"{side}.ascending_total")).otherwise(
                col(f"{side}.descending_total")
            )
        )
    return struct(
        array(*vertex_order).alias("ring"),
        array(*totals).alias("totals"),
        cycle_exists.alias("present"),
    )
