"""License detection using an exact containment join between text blocks and license templates.

Candidate pairs are pruned with the prefix, length and positional filters of Xiao, Wang, Lin and Yu (2008).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from fractions import Fraction
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from giftgraph.llm.columns import (
    ascii_lower,
    bind_once,
    array_literal,
    create_literal_table,
    text_or_empty,
)
from giftgraph.llm.license_templates import PHRASES, TEMPLATES
from giftgraph.support.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Matches a line break after the end of a sentence or before a blank line, so wrapped sentences are not split.
BLOCK_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*+\n))"
MAX_TEMPLATE_WORDS = 500_000


class Template(NamedTuple):
    """A parsed template with its distinct ``words`` and the minimum overlap ``needed`` for a block to match."""

    label: str
    words: frozenset[str]
    needed: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Detect licenses in each document. ``templates`` and ``phrases`` are (label, text) pairs.

    Words are runs of ASCII letters, digits and non-ASCII characters, and are ASCII-lowercased. Blocks are
    paragraphs, delimited by a blank line or by a line break after the end of a sentence.

    Returns ``doc_id``, ``n_words`` and:

    - ``phrases``: the ``word`` index and ``label`` of each exact phrase match;
    - ``notices``: the ``block`` index, ``label`` and ``containment`` of each (block, template) pair where
      the block contains at least ``threshold`` of the template's distinct words;
    - ``labels``: the sorted distinct labels from both;
    - ``score``: the maximum containment among the notices, or 0 if there are none.

    Texts are read once and never shuffled. Templates are broadcast and limited to 500,000 words in total.
    A null or empty text has no words and no matches. Duplicate rows and rows with null IDs each produce
    an output row. Other columns are ignored.
    """
    parsed_templates = _parse_templates(templates, threshold)
    vocabulary = sorted(set().union(*(template.words for template in parsed_templates)))
    scanned = materialize(
        documents.select("doc_id", _scan(vocabulary, phrases).alias("scan"))
        .select("doc_id", "scan.*")
        .withColumn("row", monotonically_increasing_id())
    )
    blocks = scanned.select("row", posexplode("blocks").alias("block", "words"))
    matches = _containment_join(
        blocks, parsed_templates, _sort_by_block_frequency(blocks, vocabulary)
    )
    notices = matches.groupBy("row").agg(
        sort_array(collect_list(struct("block", "label", "containment"))).alias(
            "notices"
        )
    )
    return (
        scanned.join(notices, "row", "left")
        .select(
            "doc_id",
            "n_words",
            "phrases",
            coalesce("notices", array()).alias("notices"),
        )
        .withColumn("labels", sort_array(array_union("phrases.label", "notices.label")))
        .withColumn("score", coalesce(array_max("notices.containment"), lit(0.0)))
    )


def _tokenize(text: str) -> list[str]:
    words = re.findall(WORD_PATTERN, text.encode().lower().decode())
    if not words:
        raise ValueError(f"A template or phrase needs a word: {text!r}")
    return words


def _parse_templates(
    templates: Sequence[tuple[str, str]], threshold: float
) -> list[Template]:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    word_sets = [(label, frozenset(_tokenize(text))) for label, text in templates]
    if not 0 < sum(len(words) for _, words in word_sets) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_WORDS} words"
        )
    return [
        Template(label, words, ceil(Fraction(str(threshold)) * len(words)))
        for label, words in word_sets
    ]


def _scan(vocabulary: list[str], phrases: Sequence[tuple[str, str]]) -> Column:
    """Return a struct of the text's word count, phrase matches, and distinct vocabulary words per block."""

    def filter_to_vocabulary(words: Column) -> Column:
        return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    def summarize(blocks: Column, words: Column) -> Column:
        matches = flatten(
            array(
                array(),
                *(
                    _find_phrase_positions(words, label, _tokenize(text))
                    for label, text in phrases
                ),
            )
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            sort_array(
                matches.cast("array<struct<word: bigint, label: string>>")
            ).alias("phrases"),
            transform(blocks, filter_to_vocabulary).alias("blocks"),
        )

    paragraphs = split(ascii_lower(text_or_empty()), BLOCK_BREAK_PATTERN)
    return bind_once(
        transform(
            paragraphs, lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0)
        ),
        lambda blocks: bind_once(
            flatten(blocks), lambda words: summarize(blocks, words)
        ),
    )


def _find_phrase_positions(words: Column, label: str, phrase: list[str]) -> Column:
    starts = when(
        array_contains(words, phrase[0]), sequence(lit(0), size(words) - 1)
    ).otherwise(array())
    match_starts = F.filter(
        starts, lambda start: F.slice(words, start + 1, len(phrase)) == lit(phrase)
    )
    return transform(
        match_starts,
        lambda start: struct(start.alias("word"), lit(label).alias("label")),
    )


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by the number of blocks in the corpus that contain each word, descending."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: -counts.get(word, 0))


def _containment_join(
    blocks: DataFrame, templates: list[Template], ranked_words: list[str]
) -> DataFrame:
    """Return every (block, template) pair that meets the template's minimum overlap.

    Tokens are ranks in ``ranked_words``, and token arrays are sorted rarest first.
    """
    min_overlap = min(template.needed for template in templates)
    ranking = array_literal(ranked_words, "array<string>")
    tokens = sort_array(
        transform("words", lambda word: array_position(ranking, word)), asc=False
    )
    n_tokens = size("tokens")
    probes = (
        blocks.filter(size("words") >= min_overlap)
        .select("row", "block", tokens.alias("tokens"))
        .select(
            "*",
            posexplode_outer(F.slice("tokens", 1, n_tokens - min_overlap + 1)).alias(
                "place", "token"
            ),
        )
    )
    prefixes, full_templates = _build_template_tables(
        blocks.sparkSession, templates, ranked_words
    )
    length_filter = n_tokens >= col("needed")
    positional_filter = n_tokens - col("place") >= col("needed")
    return (
        probes.join(broadcast(prefixes), "token")
        .filter(length_filter & positional_filter)
        .join(broadcast(full_templates), "template")
        .withColumn("shared", array_intersect("tokens", "template_tokens"))
        # A pair can join on several tokens. Deduplicate by keeping only the row for the rarest shared token.
        .filter("size(shared) >= needed AND token = array_max(shared)")
        .select(
            "row",
            "block",
            "label",
            (size("shared") / size("template_tokens")).alias("containment"),
        )
    )


def _build_template_tables(
    spark: SparkSession, templates: list[Template], ranked_words: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the prefix token table and the full template table.

    A template's prefix consists of its rarest tokens. Any matching block must contain at least one of them.
    """
    ranks = {word: rank for rank, word in enumerate(ranked_words, start=1)}
    prefix_rows, template_rows = [], []
    for template_id, (label, words, min_overlap) in enumerate(templates):
        tokens = sorted((ranks[word] for word in words), reverse=True)
        prefix_rows += [
            (token, template_id, min_overlap)
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
        template_rows.append((template_id, label, tokens))
    return (
        create_literal_table(
            spark, prefix_rows, "token bigint, template int, needed int"
        ),
        create_literal_table(
            spark,
            template_rows,
            "template int, label string, template_tokens array<bigint>",
        ),
    )
