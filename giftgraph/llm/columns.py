"""Column expressions shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("variant")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def hash_to_unit_interval(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is reused or used in a lambda."""
    return transform(array(value), func)[0]


def array_sum(
    values: Column, func: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Return the sum of ``func`` over the elements of an array, as a double."""
    return aggregate(values, lit(0.0), lambda total, value: total + func(value))


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an integer array in O(n log n), doubling the stride at each step."""

    def add_stride(sums: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, add_stride
        )

    return bind_once(values, scan)


def array_literal(values: Sequence, data_type: DataType | str) -> Column:
    """Return an array literal, sent to Spark as one JSON string to avoid a call per element."""
    return from_json(lit(json.dumps(values)), data_type)


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, which executors can read without starting a Python worker."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(records, ArrayType(struct_type)))
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any column of that name."""
    temp_col = _get_unused_column_name(df)
    with_struct = df.withColumn(temp_col, struct_col)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def join_by_document(documents: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join ``documents`` to ``keyed_df``, whose ``key`` column holds a ``document_key``.

    The other columns of ``keyed_df`` replace any of the same name. The key is computed before the
    shuffle, so the texts are shuffled only if they are used downstream.
    """
    join_key = _get_unused_column_name(documents)
    replaced_cols = [name for name in keyed_df.columns if name != "key"]
    keyed_documents = documents.withColumn(join_key, document_key()).drop(
        *replaced_cols
    )
    return keyed_documents.join(
        keyed_df.withColumnRenamed("key", join_key), join_key, how
    ).drop(join_key)


def _get_unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
