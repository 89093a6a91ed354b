"""PII detection using format-based recognizers and context patterns bootstrapped from their matches.

The bootstrapping follows Agichtein and Gravano, "Snowball" (2000).
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    expr,
    forall,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from giftgraph.llm.columns import array_sum, bind_once, text_or_empty
from giftgraph.llm.spans import Recognizer, sort_spans, find_matches, span
from giftgraph.support.salting import lookup_join
from giftgraph.support.scratch import materialize, materialize_counted

LEARNED_KIND = "identifier"
CONTEXT_CHARACTERS = 60
MIN_DIGITS = 5

# Matches a token containing a digit or an @. Its parts may be separated by dots, slashes or dashes, and
# also by spaces or parentheses between digits.
IDENTIFIER_PATTERN = (
    r"(?<![\w%+@])(?=(?:[A-Za-z_%+]++[./-]?+)*+[0-9@])(?<![\w%+@][./-])"
    r"[\w%+@]++(?:(?:[./-]|(?<=[0-9])[ ()-]{1,3}(?=[0-9]))[\w%+@]++)*+"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""),
        lambda d, i: d.cast("int") * (1 + i % 2),
    )
    luhn_sum = array_sum(
        weighted_digits,
        lambda product: when(product > 9, product - 9).otherwise(product),
    )
    return length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers don't affect the matches. They keep matching linear-time and
# prevent stack overflows.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Recognizer(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, hint="+"),
)
RECOGNIZED_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS)


def find_personal_data(
    documents: DataFrame,
    seeds: Sequence[str] = (),
    iterations: int = 3,
    min_confidence: float = 0.7,
    min_support: float = 5,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of each document, sorted by start offset.

    Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone
    numbers are detected by format; spans of different kinds may overlap. These matches, plus any known
    identifiers in ``seeds``, are the seed entities from which ``learn_patterns`` learns context patterns.
    Any other token with an @ or at least five digits is tagged ``identifier`` where its context matches
    a learned pattern. Those listed in ``seeds`` are tagged regardless of context.

    The input is scanned once, and intermediate data stores identifier hashes instead of raw values. Null
    or empty text has no spans. Duplicate rows each get an output row but don't affect pattern scores.
    Null IDs are preserved and other columns are ignored.
    """
    text = text_or_empty()
    scanned = materialize(
        documents.select(
            "doc_id",
            concat(*(recognizer.spans(text) for recognizer in RECOGNIZERS)).alias(
                "recognized"
            ),
            _extract_mentions(text, seeds).alias("mentions"),
        ).withColumn("row", monotonically_increasing_id())
    )
    mentions = scanned.select("row", inline("mentions")).withColumn(
        "pattern", explode_outer("patterns")
    )
    graph = mentions.select(
        "pattern", "instance", expr("is_recognized OR is_listed").alias("is_seed")
    )
    patterns = learn_patterns(graph, iterations, min_confidence, min_support)

    unrecognized = mentions.filter("NOT is_recognized").select(
        "row", "start", "end", "is_listed", "pattern"
    )
    discovered = (
        lookup_join(unrecognized, patterns, ["pattern"], "left")
        .filter("is_listed OR confidence IS NOT NULL")
        .groupBy("row")
        .agg(
            collect_set(span(LEARNED_KIND, col("start"), col("end"))).alias(
                "discovered"
            )
        )
    )
    spans = coalesce(concat("recognized", "discovered"), "recognized")
    return scanned.join(discovered, "row", "left").select(
        "doc_id", sort_spans(spans, (*RECOGNIZED_KINDS, LEARNED_KIND)).alias("spans")
    )


def learn_patterns(
    graph: DataFrame, iterations: int, min_confidence: float, min_support: float
) -> DataFrame:
    """Score a graph of (``pattern``, ``instance``, ``is_seed``) edges and return the accepted patterns.

    Seed instances have a belief of 1. A pattern's support is the sum of the beliefs of its distinct
    instances, and its ``confidence`` is ``support / (instance count + 1)``. Patterns that meet both
    thresholds are accepted. Each non-seed instance's belief is then set to the noisy-OR of its accepted
    patterns' confidences, which can qualify more patterns in the next iteration.
    """
    edges = materialize(graph.filter("pattern IS NOT NULL").distinct())

    def select_patterns(weighted_edges: DataFrame) -> tuple[DataFrame, int]:
        support = F.sum(when(col("is_seed"), 1.0).otherwise(col("belief")))
        # Round so that floating-point summation order can't change the result for a pattern at a threshold.
        scores = weighted_edges.groupBy("pattern").agg(
            F.round(support, 9).alias("support"),
            F.round(support / (count("*") + 1), 9).alias("confidence"),
        )
        meets_thresholds = (col("support") >= min_support) & (
            col("confidence") >= min_confidence
        )
        return materialize_counted(scores.filter(meets_thresholds))

    patterns, n_patterns = select_patterns(edges.withColumn("belief", lit(0.0)))
    for _ in range(iterations - 1 if n_patterns else 0):
        error_probability = F.product(1 - col("confidence"))
        matched_edges = lookup_join(edges.filter("NOT is_seed"), patterns, ["pattern"])
        beliefs = matched_edges.groupBy("instance").agg(
            (1 - error_probability).alias("belief")
        )
        patterns, _ = select_patterns(lookup_join(edges, beliefs, ["instance"], "left"))
    return patterns


def _extract_mentions(text: Column, seeds: Sequence[str]) -> Column:
    """Return the offsets, hash, seed flags and context patterns of each candidate identifier."""

    def is_candidate(match: Column) -> Column:
        return match["value"].rlike(r"@\w") | (
            length(_extract_digits(match["value"])) >= MIN_DIGITS
        )

    def build_mention(match: Column) -> Column:
        value = match["value"]
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            xxhash64(value).alias("instance"),
            reduce(
                operator.or_,
                (recognizer.occurs_in(value) for recognizer in RECOGNIZERS),
            ).alias("is_recognized"),
            value.isin(list(seeds)).alias("is_listed"),
            _extract_context_patterns(match["before"], match["after"]).alias(
                "patterns"
            ),
        )

    return transform(
        F.filter(find_matches(text, IDENTIFIER_PATTERN), is_candidate), build_mention
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's same-line context patterns, such as ``at _``, ``me at _`` and ``at _ today``."""

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    context_length = lit(CONTEXT_CHARACTERS)
    next_word = get(tokenize(substring_index(left(after, context_length), "\n", 1)), 0)

    def build_patterns(reversed_words: Column) -> Column:
        base = concat(get(reversed_words, 0), lit(" _"))
        space = lit(" ")
        patterns = array(
            base,
            concat(get(reversed_words, 1), space, base),
            concat(base, space, next_word),
        )
        return F.filter(patterns, lambda pattern: pattern.isNotNull())

    return bind_once(
        reverse(tokenize(substring_index(right(before, context_length), "\n", -1))),
        build_patterns,
    )
