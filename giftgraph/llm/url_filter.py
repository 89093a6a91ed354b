"""Allow and block lists for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    get,
    left,
    length,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract,
    sequence,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from giftgraph.llm.columns import ascii_lower, bind_once, array_literal
from giftgraph.support.salting import lookup_join
from giftgraph.support.scratch import materialize_measured

VERDICTS = ("allow", "block")
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
HASH_PREFIX_BYTES = 4
MAX_RULE_HOST, MAX_RULE_PATH = 253, 2048


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
) -> DataFrame:
    """Return the id, ``host``, ``path``, matched ``rule`` and ``verdict`` for each row's ``url``.

    ``rules`` has any number of rows of ``host``, ``path`` and ``verdict`` (allow or block). A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest matching rule wins;
    ties go to the longer host, then to block. If no rule matches, the verdict is ``default``.

    Each URL is expanded into one expression per rule shape, i.e. per (host label count, path length) pair.
    Expressions are joined to rules on a four-byte SHA-256 prefix, then verified against the full digest.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows and null ids are classified
    normally, and other columns are ignored. A rule without a host is ignored, and one without a path
    matches every path. An unknown verdict, a host over 253 or a path over 2,048 characters fails the job.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    shape = array(size(split("host", r"\.")), length("path"))
    deduped_rules, shapes = materialize_measured(
        _dedupe_rules(rules), collect_set(shape)
    )

    url = coalesce(col("url"), lit(""))
    parsed = pages.select(
        col(id_column).alias("id"),
        # Group duplicate rows only within their input partition, so no group is too large for one task.
        spark_partition_id().alias("partition"),
        ascii_lower(regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
    )
    expressions = parsed.select(
        "*", posexplode_outer(_hash_url_expressions(shapes)).alias("place", "digest")
    )
    candidates = lookup_join(
        expressions.withColumn("prefix", _extract_hash_prefix("digest")),
        _group_rules_by_prefix(deduped_rules),
        ["prefix"],
        "left",
    )
    matched_rule = get(
        F.filter("rules", lambda rule: rule["digest"] == col("digest")), 0
    )
    classified = candidates.groupBy("partition", "id", "host", "path").agg(
        F.max(matched_rule).alias("winner"),
        count_if(coalesce("place", lit(0)) == 0).alias("n_rows"),
    )
    return classified.withColumn("repeat", explode(sequence(lit(1), "n_rows"))).select(
        col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _dedupe_rules(rules: DataFrame) -> DataFrame:
    """Return one verdict per host and path; block takes precedence over allow."""
    host = ascii_lower(col("host"))
    path = coalesce(col("path"), lit(""))
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & (length(host) <= MAX_RULE_HOST)
        & (length(path) <= MAX_RULE_PATH)
    )
    verdict = when(is_valid, col("verdict")).otherwise(
        raise_error(concat(lit("Bad URL rule: "), host, path))
    )
    return (
        rules.filter(host != "")
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max(verdict).alias("verdict"))
    )


def _group_rules_by_prefix(rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each hash ``prefix``, as structs that sort by precedence."""
    rule = concat("host", "path")
    rule_struct = struct(
        length(rule), length("host"), rule.alias("rule"), "verdict", "digest"
    )
    hashed_rules = rules.withColumn(
        "digest", _hash_host_and_path(col("host"), col("path"))
    )
    return hashed_rules.groupBy(_extract_hash_prefix("digest").alias("prefix")).agg(
        collect_list(rule_struct).alias("rules")
    )


def _hash_url_expressions(shapes: list[list[int]]) -> Column:
    """Hash the URL's host suffix and path prefix for each rule shape it is long enough to match."""
    shapes_array = array_literal(sorted(shapes), "array<array<int>>")
    path = col("path")

    def hash_expressions(host_labels: Column) -> Column:
        applicable_shapes = F.filter(
            shapes_array,
            lambda shape: (shape[0] <= size(host_labels)) & (shape[1] <= length(path)),
        )
        return transform(
            applicable_shapes,
            lambda shape: _hash_host_and_path(
                array_join(F.slice(host_labels, -shape[0], shape[0]), "."),
                left(path, shape[1]),
            ),
        )

    return bind_once(split("host", r"\."), hash_expressions)


def _hash_host_and_path(host: Column, path: Column) -> Column:
    # Neither the host nor the path of a URL can contain "#", so it is an unambiguous delimiter.
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _extract_hash_prefix(digest: str) -> Column:
    return conv(F.hex(substring(digest, 1, HASH_PREFIX_BYTES)), 16, 10).cast("long")
