"""Salted joins that spread the rows of a hot key (a hub) across multiple tasks.

On the skewed side, each row of a hot key is hashed to a shard. The matching rows on the other side
are replicated to every shard. All other keys use the single shard 0. This does not rely on adaptive
query execution, which by default cannot detect skew beyond 2,000 shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from giftgraph.support import files
from giftgraph.support.scratch import discard, materialize_counted, materialize_measured
from giftgraph.support.session import shuffle_partitions

SMALL_GRAPH_SETTING = "giftgraph.smallGraphEdges"
DEFAULT_SMALL_GRAPH_EDGES = 400_000
MAX_EDGES_PER_PARTITION = 4_000_000
SHARDS_PER_PARTITION = 2
SHARD, N_SHARDS = "hub_shard", "hub_shard_count"


def is_small_graph(spark: SparkSession, n_edges: float) -> bool:
    """Return whether ``n_edges`` edges fit in a single task, so they need no salting and can be broadcast."""
    return n_edges <= int(
        spark.conf.get(SMALL_GRAPH_SETTING, str(DEFAULT_SMALL_GRAPH_EDGES))
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is small enough to skip skew detection. Does not run a Spark job."""
    return is_small_graph(df.sparkSession, files.estimated_input_rows(df))


def get_partition_count(spark: SparkSession, n_edges: float) -> int:
    """Return the session's shuffle partition count, or more if ``n_edges`` requires it."""
    return max(shuffle_partitions(spark), ceil(n_edges / MAX_EDGES_PER_PARTITION))


@dataclass(frozen=True)
class Hubs:
    """Hot keys with too many rows for one task, and their shard counts. Falsy if there are none."""

    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    @classmethod
    def find(cls, key_counts: DataFrame, n_rows: float | None) -> Hubs:
        """Select the hot keys from ``key_counts``, whose ``count`` column sums to ``n_rows``.

        A hot key has more rows than a fixed fraction of a partition, so there are at most a few per
        partition regardless of table size. This bounds the size of their broadcast.
        """
        if not n_rows:
            return cls()
        n_shards = (
            get_partition_count(key_counts.sparkSession, n_rows) * SHARDS_PER_PARTITION
        )
        shard_counts = key_counts.withColumn(
            N_SHARDS, F.ceil(col("count") / n_rows * n_shards)
        ).drop("count")
        table, n_hubs = materialize_counted(shard_counts.filter(col(N_SHARDS) > 1))
        return cls(table if n_hubs else None)

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> Hubs:
        """Detect the hot keys of ``df`` in a single pass over its ``key`` columns."""
        if is_small_input(df):
            return cls()
        key_counts, n_rows = materialize_measured(
            df.groupBy(*key).count().filter("count > 1"), F.sum("count")
        )
        hubs = cls.find(key_counts, n_rows)
        discard(key_counts)
        return hubs

    @classmethod
    def of_ends(cls, edges: DataFrame, group_cols: Sequence[str] = ()) -> Hubs:
        """Detect each vertex ``id`` that is the ``src`` or ``dst`` of too many edges."""
        return cls.of(
            edges.select(*group_cols, explode(array("src", "dst")).alias("id")),
            [*group_cols, "id"],
        )

    def renamed(self, column: str, new_name: str) -> Hubs:
        """Return the same hot keys with one key column renamed."""
        return Hubs(self.table.withColumnRenamed(column, new_name)) if self else self

    def without(self, *columns: str) -> Hubs:
        """Return the same hot keys with the given redundant key columns dropped."""
        return Hubs(self.table.drop(*columns)) if self else self

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        key: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``skewed_df`` to a lookup with few rows per ``key``. ``key`` must include the hot key columns."""
        if not self:
            return skewed_df.join(lookup_df, list(key), how)
        return (
            self.deal(skewed_df)
            .join(self.copy(lookup_df), [*key, SHARD], how)
            .drop(SHARD)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Salt each row by hashing it to one shard of its key."""
        hashable_cols = [
            name for name, data_type in df.dtypes if "map<" not in data_type
        ]
        return self._with_shard(df, pmod(xxhash64(*hashable_cols), col(N_SHARDS)))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key."""
        return self._with_shard(df, explode(sequence(lit(0), col(N_SHARDS) - 1)))

    def with_n_shards(self, df: DataFrame, output_col: str = N_SHARDS) -> DataFrame:
        """Add the shard count of each row's key. The lookup is null-safe, since null can be a hot key."""
        if not self:
            return df.withColumn(output_col, lit(1).cast("bigint"))
        aliases = {
            column: f"hub_key_{column}"
            for column in self.table.columns
            if column != N_SHARDS
        }
        join_condition = [
            col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
        ]
        joined = df.join(
            broadcast(self.table.withColumnsRenamed(aliases)), join_condition, "left"
        )
        return joined.select(*df.columns, coalesce(N_SHARDS, lit(1)).alias(output_col))

    def _with_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        return self.with_n_shards(df).select(*df.columns, shard.alias(SHARD))


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with few rows per key, salting any hot keys. ``skewed_df`` is read twice."""
    return Hubs.of(skewed_df, key).join(skewed_df, lookup_df, key, how)


def lookup_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table, using a broadcast join if it is small and a salted join otherwise."""
    lookup_df, n_lookup_rows = materialize_counted(lookup_df)
    if is_small_graph(lookup_df.sparkSession, n_lookup_rows):
        return skewed_df.join(broadcast(lookup_df), list(key), how)
    return salted_join(skewed_df, lookup_df, key, how)


def blocked_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a many-to-many join of two materialized tables, balancing the output rows across tasks.

    Such a join can have a tiny input and a huge output, so its tasks are sized by the output row count.
    """
    left_counts, right_counts = (
        df.groupBy(*key).count().toDF(*key, name)
        for df, name in ((left, "a"), (right, "b"))
    )
    pair_counts, n_pairs = materialize_measured(
        left_counts.join(right_counts, list(key)).selectExpr(
            *key, "double(a) * b AS count"
        ),
        F.sum("count"),
    )
    if is_small_graph(left.sparkSession, n_pairs or 0):
        return left.join(right, list(key))
    hubs = Hubs.find(pair_counts, n_pairs)
    salted_key = [*key, SHARD]
    salted_left = hubs.deal(left).repartition(
        get_partition_count(left.sparkSession, n_pairs), *salted_key
    )
    return salted_left.join(hubs.copy(right).hint("merge"), salted_key).drop(SHARD)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if its row count is small enough."""
    materialized, n_rows = materialize_counted(df)
    return (
        broadcast(materialized)
        if is_small_graph(df.sparkSession, n_rows)
        else materialized
    )
