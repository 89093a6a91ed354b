"""Test ML jobs for holdout accuracy, data leakage and edge-case input."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from giftgraph.functions.hashing import is_held_out
from giftgraph.learning.embeddings import vertex_embeddings
from giftgraph.learning.links import predict_new_links
from giftgraph.learning.party import predict_party
from giftgraph.learning.results import predict_elected
from giftgraph.learning.roles import cluster_vertex_roles
from giftgraph.queries import models
from giftgraph.queries.election import DAY_AFTER_ELECTION, ElectionDataset
from tests.brute_force import Model
from tests.helpers import (
    assert_scalable,
    collect_by_id,
    make_graph,
    generate_messy_edges,
    collect_tuples,
)

PEOPLE_SCHEMA = (
    "id string, partido string, status string, cargo string, cod_cidade bigint"
)


@pytest.fixture(scope="module")
def election(spark, samples):
    return ElectionDataset(spark, str(samples / "sf0.01"))


@pytest.fixture(scope="module")
def model(election):
    return Model(election.donations.select("src", "dst").collect())


def compute_auc(positive_scores, negative_scores):
    return np.searchsorted(np.sort(negative_scores), positive_scores).mean() / len(
        negative_scores
    )


def replace_holdout_labels(people, column, replacement):
    has_holdout_label = is_held_out(col("id")) & col(column).isNotNull()
    return people.withColumn(
        column, when(has_holdout_label, replacement).otherwise(col(column))
    )


def test_predicts_election_results_without_holdout_leakage(spark, election):
    rows = models.predict_elected(spark, election.folder).collect()
    winner_scores, loser_scores = (
        [r.score for r in rows if r.held_out and r.elected == won]
        for won in (True, False)
    )
    assert compute_auc(winner_scores, loser_scores) >= 0.7
    assert all(0 <= row.score <= 1 for row in rows)

    people = election.people("status", "cargo", "cod_cidade")
    assert len(rows) == people.dropna(subset=["status"]).count()
    rerun_df = predict_elected(
        replace_holdout_labels(people, "status", "ELEITO"), election.donations
    )
    assert collect_by_id(rerun_df, "score") == {row.id: row.score for row in rows}


def test_predicts_parties_without_holdout_leakage(spark, election):
    rows = models.predict_party(spark, election.folder).collect()
    assert (
        np.mean(
            [
                row.predicted == row.partido
                for row in rows
                if row.held_out and row.partido
            ]
        )
        >= 0.35
    )
    assert {row.predicted for row in rows} <= {
        row.partido for row in rows if not row.held_out
    } - {None}

    rerun_df = predict_party(
        replace_holdout_labels(election.people("partido"), "partido", "P0"),
        election.donations,
    )
    assert collect_by_id(rerun_df, "predicted") == {
        row.id: row.predicted for row in rows
    }


def test_predicts_new_links_without_temporal_leakage(spark, election):
    people = election.people("cod_cidade", "partido", "cargo")
    ids = set(collect_by_id(people, "id"))
    pre_cutoff_df = election.donations.filter(col("filed_at") < DAY_AFTER_ELECTION)

    def collect_links(donations):
        pairs = {
            (a, b)
            for a, b in donations.select("src", "dst").collect()
            if a != b and {a, b} <= ids
        }
        return pairs | {(b, a) for a, b in pairs}

    rows = collect_tuples(models.predict_new_links(spark, election.folder))
    suggested = {(person, other) for person, _, other in rows}
    ranks = {row[:2] for row in rows}
    existing_links = collect_links(pre_cutoff_df)
    new_links = collect_links(election.donations) - collect_links(pre_cutoff_df)
    assert len(suggested & new_links) >= 0.25 * len(new_links)
    assert len(suggested) == len(ranks) == len(rows)
    assert (
        all(person != other and other in ids for person, other in suggested)
        and not suggested & existing_links
    )
    assert all(
        rank == 1 or (rank <= 10 and (person, rank - 1) in ranks)
        for person, rank in ranks
    )
    assert (
        collect_tuples(predict_new_links(people, pre_cutoff_df, DAY_AFTER_ELECTION))
        == rows
    )


def test_link_suggestions_match_brute_force_ranking_within_group(spark, monkeypatch):
    monkeypatch.setattr(
        "giftgraph.learning.links.fit_chance", lambda *_, **__: col("degree")
    )
    edges = generate_messy_edges(seed=17)
    model = Model(edges)
    people = spark.createDataFrame(
        [(person, 1, None, None) for person in model.vertices],
        "id string, cod_cidade bigint, partido string, cargo string",
    )
    donations = make_graph(spark, edges).edges.withColumn(
        "filed_at", timestamp_seconds(lit(0))
    )
    by_degree = sorted(
        model.vertices, key=lambda person: (-len(model.neighbors[person]), person)
    )
    expected = []
    for person in model.vertices:
        non_neighbors = [
            other
            for other in by_degree
            if other != person and other not in model.neighbors[person]
        ]
        expected += [
            (person, rank, other)
            for rank, other in enumerate(non_neighbors[:10], start=1)
        ]
    assert collect_tuples(
        predict_new_links(people, donations, DAY_AFTER_ELECTION)
    ) == sorted(expected, key=repr)


def test_roles_form_compact_clusters(spark, election, model):
    roles = collect_by_id(models.cluster_vertex_roles(spark, election.folder), "role")
    assert set(roles) == model.vertices and set(roles.values()) == set(range(6))
    clustering = model.clustering()
    features = np.array(
        [
            [
                np.log1p(len(model.predecessors[vertex])),
                np.log1p(len(model.successors[vertex])),
                np.log(
                    np.mean(
                        [
                            len(model.neighbors[other])
                            for other in model.neighbors[vertex]
                        ]
                    )
                ),
                clustering.get(vertex, 0),
            ]
            for vertex in roles
        ]
    )
    features, assignments = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), np.array(list(roles.values()))
    centroids = np.array(
        [features[assignments == role].mean(axis=0) for role in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_neighbors_have_more_similar_embeddings_than_non_neighbors(
    spark, election, model
):
    vectors = collect_by_id(
        models.vertex_embeddings(spark, election.folder), "embedding"
    )
    sampled_pairs = (
        np.random.default_rng(0).choice(sorted(vectors), (20_000, 2)).tolist()
    )
    non_edges = [
        (a, b) for a, b in sampled_pairs if a != b and b not in model.neighbors[a]
    ]
    edge_scores, non_edge_scores = (
        [np.dot(vectors[a], vectors[b]) for a, b in pairs]
        for pairs in (model.edges, non_edges)
    )
    assert compute_auc(edge_scores, non_edge_scores) >= 0.95


def test_non_isolated_vertices_get_unit_embeddings_close_to_neighbors(spark):
    edges = generate_messy_edges(seed=14)
    vectors = collect_by_id(
        vertex_embeddings(make_graph(spark, edges, ["alone"])), "embedding"
    )
    model = Model(edges)
    assert set(vectors) == model.vertices
    non_edges = set(combinations(sorted(vectors), 2)) - model.ties()
    edge_scores, non_edge_scores = (
        [np.dot(vectors[a], vectors[b]) for a, b in pairs]
        for pairs in (model.edges, non_edges)
    )
    assert compute_auc(edge_scores, non_edge_scores) >= 0.9
    assert np.shape(list(vectors.values()))[1] == 32
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-6)


@pytest.mark.parametrize(("edges", "n_roles"), [("AB BC CA AA", 1), ("AH BH CH CH", 2)])
def test_equivalent_vertices_share_role_with_few_distinct_feature_vectors(
    spark, edges, n_roles
):
    roles = collect_by_id(cluster_vertex_roles(make_graph(spark, edges)), "role")
    assert roles["A"] == roles["B"] == roles["C"]
    assert len(set(roles.values())) == n_roles


def test_recovers_synthetic_results_and_parties_for_holdout_set(spark):
    people_rows = []
    donation_rows = [(None, "c0", 5), ("c0", "c0", -5), ("c1", None, None)]
    for index in range(120):
        person = f"c{index}"
        party = f"P{index % 3}"
        is_elected = index % 4 == 0
        people_rows.append(
            (
                person,
                party,
                "ELEITO" if is_elected else "SUPLENTE",
                None,
                index % 5 or None,
            )
        )
        donation_rows += [
            (f"fund of {party}", person, 900 if is_elected else 10),
            ("gives to all", person, None),
        ] * 2
    people = spark.createDataFrame(people_rows, PEOPLE_SCHEMA)
    donations = spark.createDataFrame(
        donation_rows, "src string, dst string, valor int"
    )

    results = predict_elected(people, donations).filter("held_out").collect()
    assert len(results) > 20 and all(
        (row.score > 0.5) == row.elected for row in results
    )
    assert all(
        row.predicted == row.partido
        for row in predict_party(people, donations).collect()
    )


def test_single_class_training_data_yields_constant_predictions(spark):
    people = spark.createDataFrame(
        [
            ("A", "P1", "ELEITO", None, None),
            ("B", None, "ELEITO", "PREFEITO", 1),
            ("E", None, None, None, 1),
        ],
        PEOPLE_SCHEMA,
    )
    donations = make_graph(
        spark, [("A", "B"), ("A", "A"), (None, "B")]
    ).edges.withColumn("valor", lit(-5))
    assert collect_by_id(predict_party(people, donations), "predicted") == dict(
        A="P1", B="P1", E="P1"
    )
    assert collect_by_id(predict_elected(people, donations), "score") == dict(
        A=1.0, B=1.0
    )


def test_final_embeddings_are_joined_to_ids_once(spark):
    vectors = vertex_embeddings(
        make_graph(spark, "AB BC CA XA YA"), dimensions=4, iterations=1
    )
    assert (
        sum(
            "FileScan" in line and "x0#" in line
            for line in assert_scalable(vectors).splitlines()
        )
        == 1
    )
    assert np.linalg.norm(
        list(collect_by_id(vectors, "embedding").values()), axis=1
    ) == pytest.approx([1] * 5)
