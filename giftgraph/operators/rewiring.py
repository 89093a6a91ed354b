"""Degree-preserving random rewiring, used as a null model for network metrics."""

from __future__ import annotations

from pyspark.sql.functions import concat_ws, explode, lit, md5, sequence

from giftgraph.graph import Graph
from giftgraph.support.frames import with_global_rank
from giftgraph.support.scratch import materialize


def rewired_graphs(graph: Graph, n_trials: int) -> Graph:
    """Return the original graph as ``trial`` 0, plus ``n_trials`` copies with randomly permuted recipients.

    Each trial pairs the donors in edge order with the recipients ordered by the MD5 of
    ``<trial>:<src>:<dst>``, so it is deterministic. Any resulting self-loops and duplicate edges are
    dropped. All vertices are kept. Both orderings use distributed sorts.
    """
    graph.require_single()
    links, n_links = with_global_rank(graph.links, ["src", "dst"])
    trials = explode(sequence(lit(0).cast("bigint"), lit(n_trials))).alias("trial")
    trial_links = links.select(trials, "src", "dst")
    sort_key = md5(concat_ws(":", "trial", "src", "dst")).alias("draw")
    permuted, _ = with_global_rank(
        trial_links.filter("trial > 0").select("*", sort_key),
        ["trial", "draw", "src", "dst"],
    )
    recipients = permuted.selectExpr(
        "trial", "dst", f"rank - (trial - 1) * {n_links} AS rank"
    )
    rewired = (
        links.drop("dst")
        .join(recipients, "rank")
        .filter("src != dst")
        .select("trial", "src", "dst")
        .distinct()
    )
    edges = materialize(trial_links.filter("trial = 0").unionByName(rewired))
    return Graph(
        materialize(graph.ids.select(trials, "id")), edges, ("trial",), is_clean=True
    )
