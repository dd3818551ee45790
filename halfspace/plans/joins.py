"""Joins and group splitting that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from halfspace import settings
from halfspace.plans.workspace import materialize
from halfspace.sources.tables import create_local_table

_HASH_BUCKETS = 16_384
_GROUPS_PER_BATCH = 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold.

    Assumes the columns are scalars, strings or numeric collections.
    """
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType)):
            size_exprs.append(f"16L * greatest(size(`{field.name}`), 0)")
    [(total_bytes,)] = df.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return total_bytes <= settings.broadcast_bytes(df.sparkSession)


class Salting:
    """Salts hot join keys to distribute their rows evenly.

    Rows are counted over a fixed number of hash buckets, which keeps the shuffle small and bounds
    the collected result. All keys in an oversized bucket are salted. Joining ``split(df)`` with
    ``copy(lookup_df)`` on ``join_keys`` is equivalent to the unsalted join.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        spark = df.sparkSession
        # Cast to string so that equal keys of different integer types hash to the same bucket.
        keys_sql = ", ".join(f"CAST({key} AS STRING)" for key in keys)
        self._bucket = F.expr(f"pmod(xxhash64({keys_sql}), {_HASH_BUCKETS})")
        counts = dict(df.groupBy(self._bucket).count().collect())
        rows_per_salt = max(
            settings.task_entries(spark) // 16,
            4 * sum(counts.values()) // _HASH_BUCKETS,
            1,
        )
        hot_buckets = [
            (bucket, -(-n // rows_per_salt))
            for bucket, n in counts.items()
            if n > rows_per_salt
        ]
        self._hot = (
            create_local_table(spark, hot_buckets, "_bucket BIGINT, _parts BIGINT")
            if hot_buckets
            else None
        )
        self.join_keys = [*keys, "_salt"] if hot_buckets else list(keys)

    def split(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        return self._salted(
            df, f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_parts, 1))"
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        return self._salted(lookup_df, "explode(sequence(0L, coalesce(_parts, 1) - 1))")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self._hot is None:
            return df
        bucketed_df = df.withColumn("_bucket", self._bucket).join(
            F.broadcast(self._hot), "_bucket", "left"
        )
        return bucketed_df.withColumn("_salt", F.expr(salt_expr)).drop(
            "_bucket", "_parts"
        )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting each hot key with a hash of ``spread_by``.

    If ``df`` is an aggregate, pass its input as ``source`` to detect hot keys faster.
    """
    salting = Salting(df if source is None else source, keys)
    replicated_df = salting.copy(lookup_df).hint("merge")
    return (
        salting.split(df, spread_by)
        .join(replicated_df, salting.join_keys, how)
        .drop("_salt")
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame with a lookup table that has few rows per key.

    Estimating the size of ``lookup_df`` triggers a job, so materialize it first if it is expensive
    to compute. Small lookups are broadcast; large ones fall back to ``join_salted``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_salted(df, lookup_df, keys, how, spread_by=spread_by, source=source)


def split_by_size(
    df: DataFrame, key: str, size_expr: str, *, spread_by: Sequence[str]
) -> tuple[DataFrame, Iterator[tuple[list, DataFrame]]]:
    """Separate groups that fit in a single task from those that need distributed processing.

    ``size_expr`` is an aggregate that counts a group's entries. Returns the rows of the small groups
    and an iterator over bounded batches of large groups. Each batch is a list of keys and their
    rows, with each key's list index in the ``group`` column.
    """
    spark = df.sparkSession
    sizes_df = df.groupBy(key).agg(F.expr(f"{size_expr} AS _size"))
    large_keys_df = materialize(
        sizes_df.where(f"_size > {settings.task_entries(spark)}").select(key)
    )
    if large_keys_df.isEmpty():
        return df, iter(())

    def iter_batches() -> Iterator[tuple[list, DataFrame]]:
        pending_keys = (row[0] for row in large_keys_df.toLocalIterator())
        while keys := list(islice(pending_keys, _GROUPS_PER_BATCH)):
            keys_df = create_local_table(
                spark, enumerate(keys), f"group INT, {large_keys_df.schema.toDDL()}"
            )
            yield keys, df.join(F.broadcast(keys_df), key)

    return (
        join_lookup(df, large_keys_df, [key], "left_anti", spread_by=spread_by),
        iter_batches(),
    )
