"""Regex matching with character offsets, using only built-in Spark functions.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are in code points, and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat_ws,
    exists,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from giftgraph.llm.columns import bind_once, prefix_sums


@dataclass(frozen=True)
class Recognizer:
    """Finds the leftmost, non-overlapping matches of ``pattern`` that pass the ``accepts`` predicate.

    ``hint`` is a substring that every match must contain. Text without it is skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)
    hint: str = ""

    def spans(self, text: Column) -> Column:
        """Return the spans of the accepted matches."""
        accepted = F.filter(
            find_matches(self._hinted(text), self.pattern),
            lambda match: self.accepts(match["value"]),
        )
        return transform(
            accepted, lambda match: span(self.kind, match["start"], match["end"])
        )

    def occurs_in(self, text: Column) -> Column:
        """Return whether ``text`` contains an accepted match."""
        return exists(
            regexp_extract_all(self._hinted(text), lit(self.pattern), 0), self.accepts
        )

    def _hinted(self, text: Column) -> Column:
        return when(text.contains(self.hint), text).otherwise("")


def span(kind: str, start: Column, end: Column) -> Column:
    """Build a span struct."""
    return struct(lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``, and the unmatched text ``before`` and ``after`` it.

    Spark doesn't expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    ``pattern`` must not match the empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_sums(segment_lengths),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    return bind_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: bind_once(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        ),
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""
    keyed_spans = transform(
        spans,
        lambda s: struct(
            s["start"].alias("start"),
            array_position(lit(list(kinds)), s["kind"]).alias("rank"),
            s.alias("span"),
        ),
    )
    return sort_array(keyed_spans)["span"]


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return only the spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
