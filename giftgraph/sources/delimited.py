"""Read and parse the published semicolon-delimited candidate and donation files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from giftgraph.functions.encodings import get_code_page, decode_bytes
from giftgraph.functions.parsing import parse_amount, parse_integer
from giftgraph.sources.stored import StoredTable
from giftgraph.support.scratch import discard, materialize


class Field(NamedTuple):
    """A column and its zero-based position in a line. Integer and amount fields are required."""

    name: str
    position: int
    kind: Literal["text", "id", "integer", "amount"] = "text"


# The record layouts of the electoral court's candidate and receipt files.
CANDIDATE_LAYOUT = (
    Field("id", 13, "id"),
    Field("nome", 10),
    Field("partido", 18),
    Field("cod_cidade", 6, "integer"),
    Field("cidade", 7),
    Field("cargo", 9),
    Field("num_cand", 12, "integer"),
    Field("nasc", 26),
    Field("genero", 30),
    Field("cod_status", 43, "integer"),
    Field("status", 44),
)
DONATION_LAYOUT = (
    Field("num_recibo", 14),
    Field("src", 16, "id"),
    Field("dst", 12, "id"),
    Field("nome_doador", 17),
    Field("cod_cidade", 6, "integer"),
    Field("valor", 25, "amount"),
    Field("data", 2),
    Field("descricao", 29),
)

NUMBER_PARSERS = {"integer": parse_integer, "amount": parse_amount}

# Spark's CSV parser misreads a line truncated just after an opening quote, and fails the whole job on
# a line with too many fields, so lines are split with a regex. Embedded quotes are escaped by doubling.
QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)"?'
FIELD_PATTERN = rf";((?:{QUOTED_TEXT_PATTERN})?[^;]*+)"


@dataclass(frozen=True)
class FileOptions:
    """Options for reading delimited files.

    Attributes:
        encoding: UTF-8, or a single-byte ASCII superset such as Latin-1 or Windows-1252. Any Python
            codec alias is accepted.
        header: Whether to skip the first line of each file.
        null_ids: Placeholder id values to treat as null.
        strict: Whether an invalid line fails the job instead of being quarantined.
    """

    encoding: str = "UTF-8"
    header: bool = False
    null_ids: tuple[str, ...] = ("#NULO",)
    strict: bool = False

    def __post_init__(self) -> None:
        get_code_page(self.encoding)


DEFAULT_OPTIONS = FileOptions()


def read_candidates(
    spark: SparkSession, path: str, options: FileOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Read the valid rows of the candidate files at ``path`` (a file, directory or glob)."""
    parsed_df = parse_lines(
        read_lines(spark.read, path, options), CANDIDATE_LAYOUT, options
    )
    return get_valid_rows(parsed_df, CANDIDATE_LAYOUT)


def read_donations(
    spark: SparkSession, path: str, options: FileOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Read the valid rows of the donation files at ``path`` (a file, directory or glob)."""
    parsed_df = parse_lines(
        read_lines(spark.read, path, options), DONATION_LAYOUT, options
    )
    return get_valid_rows(parsed_df, DONATION_LAYOUT)


def load_files(
    spark: SparkSession,
    path: str,
    layout: Sequence[Field],
    output_path: str,
    options: FileOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Parse files once, write invalid lines to ``quarantine`` and valid rows to ``table``; return the latter."""
    parsed_df = materialize(
        parse_lines(read_lines(spark.read, path, options), layout, options)
    )
    StoredTable(spark, f"{output_path}/quarantine").replace(
        get_invalid_lines(parsed_df, layout)
    )
    valid_df = StoredTable(spark, f"{output_path}/table").replace(
        get_valid_rows(parsed_df, layout)
    )
    discard(parsed_df)
    return valid_df


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    options: FileOptions = DEFAULT_OPTIONS,
    metadata_cols: Sequence[str] = (),
) -> DataFrame:
    """Read text files, in batch or streaming mode, into ``file_name``, ``line`` and any ``metadata_cols``."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    raw_df = reader.text(path).select(
        file_name.alias("file_name"),
        col("value").cast("binary").alias("line"),
        *(f"_metadata.{name}" for name in metadata_cols),
        expr(
            "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opening"
        ),
    )
    lines_df = _drop_header_rows(raw_df) if options.header else raw_df
    return lines_df.drop("opening").withColumn(
        "line", decode_bytes(col("line"), options.encoding)
    )


def parse_lines(
    lines_df: DataFrame, layout: Sequence[Field], options: FileOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse each ``line`` into typed columns, adding the ``field_position`` and ``reason`` of any error.

    The raw ``line`` text is retained only for invalid lines.
    """
    fields = regexp_extract_all(concat(lit(";"), "line"), lit(FIELD_PATTERN), 1)
    values = struct(
        *(_parse_field(field, options).alias(field.name) for field in layout)
    )
    # A generator is evaluated once per row, whereas a projection would be inlined into every later filter.
    typed_df = lines_df.withColumn("fields", explode(array(fields))).select(
        "*", inline(array(values))
    )

    numeric_fields = sorted(
        (f for f in layout if f.kind in NUMBER_PARSERS), key=lambda f: f.position
    )
    error = coalesce(*map(_field_error, numeric_fields))
    if options.strict:
        message = format_string(
            "Field %d is %s in: %s", error.field_position, error.reason, "line"
        )
        typed_df = typed_df.filter(assert_true(error.isNull(), message).isNull())
    error_cols = {
        "line": when(error.isNotNull(), col("line")),
        "field_position": error.field_position,
        "reason": error.reason,
    }
    return typed_df.withColumns(error_cols).drop("fields")


def get_valid_rows(parsed_df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Return the typed rows of the lines that parsed without errors."""
    return parsed_df.filter("reason IS NULL").select(*(field.name for field in layout))


def get_invalid_lines(parsed_df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Return the lines that failed to parse, with the position and reason of the first error."""
    return parsed_df.filter("reason IS NOT NULL").drop(
        *(field.name for field in layout)
    )


def _drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop each file's first row, using ``opening``: a path hash in a file's first split and 0 in others.

    Spark's CSV reader could skip the header, but it would also silently drop all blank lines.
    """

    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_marker = 0
        for batch in filter(len, batches):
            split_markers = batch["opening"].to_numpy()
            yield batch.filter(
                (split_markers == 0)
                | (np.diff(split_markers, prepend=previous_marker) == 0)
            )
            previous_marker = split_markers[-1]

    return df.mapInArrow(skip_headers, df.schema)


def _extract_field_text(field: Field) -> Column:
    raw = get("fields", field.position)
    unquoted = replace(
        regexp_replace(raw, rf"\A{QUOTED_TEXT_PATTERN}", "$1"), lit('""'), lit('"')
    )
    is_empty = raw.isin("", '"', '""')
    return when(~is_empty, when(raw.startswith('"'), unquoted).otherwise(raw))


def _parse_field(field: Field, options: FileOptions) -> Column:
    text = _extract_field_text(field)
    if field.kind == "id":
        return when(~text.isin(*options.null_ids), text)
    return NUMBER_PARSERS[field.kind](text) if field.kind in NUMBER_PARSERS else text


def _field_error(field: Field) -> Column:
    position = lit(field.position).cast("bigint").alias("field_position")
    reason = (
        when(_extract_field_text(field).isNull(), "missing")
        .otherwise("malformed")
        .alias("reason")
    )
    return when(col(field.name).isNull(), struct(position, reason))
