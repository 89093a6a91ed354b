"""Predict election results from funding and network features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, log, log1p, xxhash64

from giftgraph.functions.hashing import is_held_out
from giftgraph.graph import Graph
from giftgraph.learning.logistic import fit_chance
from giftgraph.operators.degrees import vertex_degrees
from giftgraph.operators.funding import funding_sources
from giftgraph.support.scratch import materialize

ELECTED = "ELEITO"
EXECUTIVE_OFFICES = ("PREFEITO", "VICE-PREFEITO")
FEATURE_EXPRESSIONS = {
    "raised": "from_self + from_candidates + from_outsiders + from_unknown",
    "own_funds": "from_self",
    "from_peers": "from_candidates",
    "given": "given_away",
    "n_donors": "in_degree",
    "n_recipients": "out_degree",
}
RELATIVE_FEATURES = ("raised", "n_donors")


def predict_elected(people: DataFrame, donations: DataFrame) -> DataFrame:
    """Score each candidate with a non-null ``status`` by their predicted probability of being elected.

    ``people`` must have unique ids. Features are log-scaled amounts and degrees, some also taken relative
    to the average for the race (same office and city). ``held_out`` rows are excluded from training.
    """
    race = xxhash64("cod_cidade", "cargo").alias("race")
    people = materialize(people.select("id", "status", "cargo", race))
    candidate_features = materialize(
        people.join(funding_sources(people, donations), "id")
        .join(vertex_degrees(Graph(people, donations, ends_are_vertices=True)), "id")
        .select(
            *people.columns,
            *(
                _log_scale(expr).alias(name)
                for name, expr in FEATURE_EXPRESSIONS.items()
            ),
        )
    )
    race_stats = candidate_features.groupBy("race").agg(
        count("*").alias("n_rivals"),
        *(avg(name).alias(f"usual_{name}") for name in RELATIVE_FEATURES),
    )
    examples = (
        candidate_features.join(materialize(race_stats), "race")
        .filter("status IS NOT NULL")
        .withColumns(
            {"elected": col("status") == ELECTED, "held_out": is_held_out(col("id"))}
        )
    )
    features = [
        *map(col, FEATURE_EXPRESSIONS),
        *(col(name) - col(f"usual_{name}") for name in RELATIVE_FEATURES),
        *(col("cargo") == office for office in EXECUTIVE_OFFICES),
        col("raised") ** 2,
        log("n_rivals"),
        1 / col("n_rivals"),
    ]
    probability = fit_chance(examples.filter("NOT held_out"), features, col("elected"))
    return examples.select("id", "elected", "held_out", probability.alias("score"))


def _log_scale(expr: str) -> Column:
    return log1p(greatest(F.expr(expr).cast("double"), lit(0.0)))
