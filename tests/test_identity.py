"""Test entity resolution of donor records."""

import pytest
from pyspark.sql.functions import col, when, xxhash64

from giftgraph.operators.identity import resolve_donor_identities, with_resolved_ids
from giftgraph.queries.election import ElectionDataset

ANA, BENTO, TWIN, OTHER_TWIN, CANDIDATE = (f"0012345670{digit}" for digit in "12345")

# Synthetic records: raw ID, name and city, followed by the expected person ID and match rule.
RECORDS = [
    (ANA, "ANA CONCEIÇÃO EXEMPLO", 1, ANA, "id"),
    ("123456701", "ANA EXEMPLO", 1, ANA, "repaired_id"),
    ("001.234.567-01 ", None, None, ANA, "repaired_id"),
    (None, "exemplo,  ana conceic\u0327a\u0303o ", 1, ANA, "name_in_city"),
    ("#NULO", "ANA CONCEICAO EXEMPLO", 2, ANA, "name"),
    (None, "ANA CONCEICAO EXEMLPO", 1, ANA, "similar_name"),
    (BENTO, "BENTO FICTICIO MODELO", 1, BENTO, "id"),
    ("00000000000", "BENTO FITICIO MODELO", 1, BENTO, "similar_name"),
    (TWIN, "CARLA HOMONIMA TESTE", 1, TWIN, "id"),
    (OTHER_TWIN, "CARLA HOMONIMA TESTE", 2, OTHER_TWIN, "id"),
    (None, "CARLA HOMONIMA TESTE", 2, OTHER_TWIN, "name_in_city"),
    (None, "DARIO CANDIDATO", 1, CANDIDATE, "name_in_city"),
    (None, " ", 1, None, "none"),
    (None, None, None, None, "none"),
]
UNREGISTERED_RECORDS = [
    (None, "CARLA HOMONIMA TESTE", 3),
    (None, "ÉRICA NINGUÉM", 3),
    (None, "Ninguem, Erica", 3),
]


@pytest.fixture(scope="module")
def identities(spark):
    donor_rows = [record[:3] for record in RECORDS] + UNREGISTERED_RECORDS
    donations = spark.createDataFrame(
        donor_rows * 2, "src string, nome_doador string, cod_cidade bigint"
    )
    candidate_rows = [(CANDIDATE, "DÁRIO CANDIDATO", 1), (None, "ÉRICA NINGUÉM", 3)]
    candidates = spark.createDataFrame(
        candidate_rows, "id string, nome string, cod_cidade bigint"
    )
    rows = resolve_donor_identities(candidates, donations).collect()
    assert [row.n_donations for row in rows] == [2] * len(donor_rows)
    return {row[:3]: (row.person_id, row.matched_by) for row in rows}


@pytest.mark.parametrize("record", RECORDS)
def test_record_is_resolved_by_first_matching_rule(identities, record):
    assert identities[record[:3]] == record[3:]


def test_unknown_and_ambiguous_names_get_surrogate_ids(identities):
    ambiguous, unknown, spelling_variant = (
        identities[record] for record in UNREGISTERED_RECORDS
    )
    assert ambiguous[1] == unknown[1] == "unlisted_name"
    assert ambiguous != unknown == spelling_variant


def test_masked_ids_are_recovered_from_names(spark, samples):
    election = ElectionDataset(spark, str(samples / "sf0.01"))
    is_masked = (xxhash64("filed_at") % 20 == 0) & col("src").rlike("^[0-9]{11}$")
    masked_df = election.donations.withColumns(
        {"truth": when(is_masked, col("src")), "src": when(~is_masked, col("src"))}
    )
    resolved_df = with_resolved_ids(
        masked_df, resolve_donor_identities(election.candidates, masked_df)
    )
    assert resolved_df.count() == masked_df.count()
    predictions = resolved_df.select("src", "truth").dropna(subset=["truth"]).collect()
    matched = [row for row in predictions if row.src and row.src.isdigit()]
    assert len(matched) > 0.7 * len(predictions)
    assert sum(row.src == row.truth for row in matched) > 0.99 * len(matched)
