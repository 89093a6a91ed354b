"""Entity resolution for donors with malformed ids, missing ids or inconsistent name spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
)

from giftgraph.functions.text import (
    normalize_id,
    normalize_name,
    hash_deletion_variants,
)
from giftgraph.support.frames import union_by_name
from giftgraph.support.scratch import materialize

DONOR_RECORD_COLUMNS = ["src", "nome_doador", "cod_cidade"]
MIN_LENGTH_FOR_TYPOS = 12


def resolve_donor_identities(candidates: DataFrame, donations: DataFrame) -> DataFrame:
    """Assign a ``person_id`` to each distinct donor record (raw id, name and city).

    ``matched_by`` is the first rule that applies:

    - 'id': the id is valid. Distinct valid ids are never merged, however similar the names.
    - 'repaired_id': the id is valid after stripping punctuation and zero-padding.
    - 'name_in_city', 'name': the id is missing, and exactly one known person has this name, in the
      record's city or in any city. Matching ignores case, accents and word order.
    - 'similar_name': exactly one known person in the city has a name that differs by one typo.
    - 'unlisted_name': there is no unique match. Records with the same name and city share a surrogate id.
    - 'none': there is neither an id nor a name, so ``person_id`` is null.

    Every rule uses an aggregated lookup, so very common names never cause a pairwise join explosion.
    """
    raw_records = donations.groupBy(*DONOR_RECORD_COLUMNS).agg(
        count("*").alias("n_donations")
    )
    records = materialize(
        raw_records.withColumns(
            {
                "person_id": normalize_id(col("src")),
                "key": normalize_name(col("nome_doador")),
            }
        )
    )
    candidate_records = candidates.select(
        normalize_id(col("id")).alias("person_id"),
        normalize_name(col("nome")).alias("key"),
        "cod_cidade",
    )
    known_people = union_by_name(
        [records.select(*candidate_records.columns), materialize(candidate_records)]
    )
    known_people = known_people.dropna(subset=["person_id", "key"])

    matched_by_id = records.filter("person_id IS NOT NULL").withColumn(
        "matched_by",
        when(col("src") == col("person_id"), "id").otherwise("repaired_id"),
    )
    matched_by_name = _match_names(
        records.filter("person_id IS NULL").drop("person_id"), known_people
    )
    return union_by_name([matched_by_id, matched_by_name]).select(
        *DONOR_RECORD_COLUMNS, "n_donations", "person_id", "matched_by"
    )


def with_resolved_ids(donations: DataFrame, identities: DataFrame) -> DataFrame:
    """Replace ``src`` with the resolved person id and normalize ``dst``, ready for building a graph."""
    lookup = materialize(
        identities.select(struct(*DONOR_RECORD_COLUMNS).alias("record"), "person_id")
    )
    return (
        donations.join(lookup, struct(*DONOR_RECORD_COLUMNS) == col("record"), "left")
        .withColumns({"src": col("person_id"), "dst": normalize_id(col("dst"))})
        .select(*donations.columns)
    )


def _match_names(records: DataFrame, known_people: DataFrame) -> DataFrame:
    name_city_keys = ["key", "cod_cidade"]
    unresolved_names = materialize(
        records.select(*name_city_keys).dropna(subset=["key"]).distinct()
    )
    exact_matches = materialize(known_people.join(unresolved_names, "key", "left_semi"))
    fuzzy_matches = _find_fuzzy_name_matches(
        unresolved_names.join(exact_matches, "key", "left_anti"), known_people
    )
    matched = (
        records.join(
            _find_unique_person_per_key(exact_matches, name_city_keys, "name_in_city"),
            name_city_keys,
            "left",
        )
        .join(
            _find_unique_person_per_key(exact_matches, ["key"], "name"), "key", "left"
        )
        .join(
            _find_unique_person_per_key(fuzzy_matches, name_city_keys, "similar_name"),
            name_city_keys,
            "left",
        )
        .withColumn(
            "unlisted_name",
            expr("'name:' || md5(key || '|' || nvl(string(cod_cidade), ''))"),
        )
    )
    rules = ["name_in_city", "name", "similar_name", "unlisted_name"]
    first_matching_rule = coalesce(
        *(when(col(rule).isNotNull(), rule) for rule in rules), lit("none")
    )
    return matched.withColumns(
        {"person_id": coalesce(*rules), "matched_by": first_matching_rule}
    )


def _find_fuzzy_name_matches(
    unresolved_names: DataFrame, known_people: DataFrame
) -> DataFrame:
    """Return known people one typo away from each unresolved name and city, just enough to detect ambiguity.

    A single typo leaves one half of a name intact, so the halves serve as blocking keys that prune most
    people before deletion variants are generated. Short names are skipped to avoid false positives.
    """
    unresolved_names = materialize(
        unresolved_names.filter(length("key") >= MIN_LENGTH_FOR_TYPOS)
    )
    blocking_key_expr = "explode(array(left(key, half), right(key, half))) AS anchor"
    unresolved_blocking_keys = unresolved_names.selectExpr(
        "*", "explode(sequence((length(key) - 2) DIV 2, length(key) DIV 2)) AS half"
    ).selectExpr("cod_cidade", blocking_key_expr)
    variant = explode(hash_deletion_variants(col("key")))
    unresolved_variants = materialize(unresolved_names.withColumn("variant", variant))
    people_by_variant = materialize(
        known_people.selectExpr("*", "(length(key) - 1) DIV 2 AS half")
        .selectExpr("*", blocking_key_expr)
        .join(unresolved_blocking_keys, ["anchor", "cod_cidade"], "left_semi")
        .withColumn("variant", variant)
        .join(unresolved_variants, ["variant", "cod_cidade"], "left_semi")
        .groupBy("variant", "cod_cidade")
        .agg(array(F.min("person_id"), F.max("person_id")).alias("people"))
    )
    matches = unresolved_variants.join(people_by_variant, ["variant", "cod_cidade"])
    return matches.select("key", "cod_cidade", explode("people").alias("person_id"))


def _find_unique_person_per_key(
    people: DataFrame, key_cols: list[str], output_col: str
) -> DataFrame:
    unique_person_id = when(
        F.min("person_id") == F.max("person_id"), F.min("person_id")
    )
    return materialize(
        people.groupBy(*key_cols).agg(unique_person_id.alias(output_col))
    )
