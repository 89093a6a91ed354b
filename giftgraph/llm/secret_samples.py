"""Synthetic training data for ``RandomnessModel``, for corpora without labelled secrets.

Ordinary identifiers vary with the languages in the corpus, so they are built from the corpus's own words.
Random strings are language-independent and are generated from hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    date_add,
    elt,
    explode,
    get,
    initcap,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from giftgraph.llm.columns import array_literal, hash_to_unit_interval, text_or_empty

THREE_WORDS_PATTERN = (
    r"(?<![\w+/-])[A-Za-z][a-z]++(?:[ ,.]++[A-Za-z][a-z]++){2}(?![\w+/-])"
)

# Words that are common in source code identifiers, regardless of the language of the surrounding text.
PROGRAMMING_WORDS = """
    abstract account add address application array authentication buffer build by cache callback check class
    client column config connection context controller count create current data default delete document element
    error event exception execute factory field file filter find format function get handler header helper
    id impl index init input instance interface item java json key length list load lock manager map max message
    method model module name node null number object option output package parse path property provider public
    query queue read request resource response result server service session set size source specific status
    stream string system table test timeout type update user util validate value version view window write
""".split()


def generate_labelled_strings(
    documents: DataFrame, sample_documents: int = 500
) -> DataFrame:
    """Return a balanced set of ordinary and random strings, with columns ``value`` and ``is_random``.

    The strings are derived from about ``sample_documents`` documents, sampled by hash. Null or empty
    text produces no rows.
    """
    sample_fraction = sample_documents / max(documents.count(), 1)
    phrases = (
        documents.filter(
            hash_to_unit_interval("doc_id", text_or_empty()) < sample_fraction
        )
        .select(
            explode(
                regexp_extract_all(text_or_empty(), lit(THREE_WORDS_PATTERN), 0)
            ).alias("phrase")
        )
        .distinct()
    )
    vocabulary = array_literal(PROGRAMMING_WORDS, "array<string>")
    words = transform(
        split(F.lower("phrase"), "[ ,.]+"),
        lambda word, i: coalesce(
            get(vocabulary, _choose_index(i, 3 * len(PROGRAMMING_WORDS))), word
        ),
    )
    parts = phrases.withColumns({"words": words, "hex": sha2("phrase", 224)})
    samples = create_map(
        lit(False),
        _choose_variant(_build_identifier_variants()),
        lit(True),
        _choose_variant(_build_random_variants()),
    )
    return parts.select(explode(samples).alias("is_random", "value"))


def _build_identifier_variants() -> list[Column]:
    lower = col("words")
    title = transform("words", lambda word: initcap(word))
    camel_case = concat(lower[0], title[1], title[2])
    date_str = date_add(
        lit("1990-01-01").cast("date"), _choose_index(lit("day"), 15_000)
    ).cast("string")
    return [
        *(array_join(lower, separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join(lower, separator)) for separator in ("", "_")),
        camel_case,
        array_join(title, ""),
        concat(camel_case, _choose_index(lit("version"), 100).cast("string")),
        concat_ws("-", lower[0], date_str, lower[1]),
        concat_ws(
            "/", lower[0], shiftrightunsigned(xxhash64("phrase"), 16).cast("string")
        ),
    ]


def _build_random_variants() -> list[Column]:
    base64 = F.base64(unhex("hex"))
    alphanumeric = translate(base64, "+/=", "")
    return [
        col("hex"),
        upper("hex"),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        F.lower(alphanumeric),
    ]


def _choose_index(salt: Column, n_options: int) -> Column:
    return pmod(F.hash("phrase", salt), lit(n_options))


def _choose_variant(variants: list[Column]) -> Column:
    return elt(_choose_index(lit("style"), len(variants)) + 1, *variants)
