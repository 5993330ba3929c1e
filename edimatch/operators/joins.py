"""Join building blocks that keep the shuffle balanced.

Document keys are compared with plain SQL equality, so a row with a NULL key can
never match. In a hash join every such row would still be shuffled to the single
partition that the hash of its NULLs selects; if a third of a table lacks a key,
one task gets a third of the data. :func:`plain_left_join` adds a salt to the
join key that is 0 for every matchable row and deals key-less rows by the input
partition they come from, so the spread grows with the data. This changes no result because those rows match nothing anyway.
Adaptive execution (skew-join splitting) covers keys with very many rows on the left. It can't split the right
side of a left join, because every share would report its unmatched rows; :func:`spread_left_join` can.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.session import checkpoint_root

SALT = "_join_salt"
# A key's rows on the right are divided into shares of about this many.
ROWS_PER_SHARE = 1_000_000
# Right sides below this size aren't measured: Spark counts no smaller partition as skewed either.
MEASURED_FROM_BYTES = 256 * 1024 * 1024
# Keys are counted in this many groups before any is counted by itself.
KEY_GROUPS = 1 << 14
# Up to this many crowded keys are sent to all tasks; more are joined by shuffle.
MOST_BROADCAST_KEYS = 100_000


def _null_key_salt(keys: list[str]):
    """0 for rows that can match; 1 and up for key-less rows, by input partition.

    The input partition of a row is fixed for a given scan, also when a task is
    retried, and key-less rows of different input partitions land in different
    join partitions. No column is read, so pruning is unaffected.
    """
    any_null = reduce(or_, [F.col(k).isNull() for k in keys])
    spread = F.spark_partition_id() + F.lit(1)
    return F.when(any_null, spread).otherwise(F.lit(0))


def matchable(right: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a join's right side that can match, with their salt.

    Rows that are summed up before a join can be grouped by ``[*keys, SALT]``; the join then
    finds them where it needs them and doesn't shuffle them again.
    """
    # Always 0, but computed from the row: a literal 0 would be folded into a
    # join condition and drop the salt from the shuffle keys.
    zero = F.pmod(F.hash(F.col(keys[0])), F.lit(1))
    return right.filter(~reduce(or_, [F.col(k).isNull() for k in keys])).withColumn(SALT, zero)


def plain_left_join(left: DataFrame, right: DataFrame | Sequence[DataFrame], keys: list[str], may_broadcast: bool = False,
                    keep_salt: bool = False) -> DataFrame:
    """``left LEFT JOIN right`` on equal ``keys``; NULL keys match nothing.

    Every left row appears at least once; a left row matching several right rows
    appears once per match (fan-out is kept). Key columns come from the left
    side. ``right`` must not share non-key column names with ``left``. Several right
    sides are joined one after the other, and the left rows are shuffled once for all.

    Document lines are joined by shuffle at every size. Their compressed size is a small part of what they
    take in memory, so Spark would otherwise build tables of millions of lines on its driver and copy them to
    every executor. ``may_broadcast`` leaves the choice to Spark, for right sides that don't grow with the documents.
    Rows that ``keep_salt`` can go on to :func:`next_left_join`.
    """
    joined = left.withColumn(SALT, _null_key_salt(keys))
    for side in [right] if isinstance(right, DataFrame) else right:
        keyed = side if SALT in side.columns else matchable(side, keys)
        joined = joined.join(keyed if may_broadcast else keyed.hint("merge"), [*keys, SALT], "left")
    return joined if keep_salt else joined.drop(SALT)


def next_left_join(joined: DataFrame, right: DataFrame, keys: dict[str, str], where: Column) -> DataFrame:
    """A further left join of rows that :func:`plain_left_join` has shuffled, which are not shuffled again.

    ``keys`` names the column of ``joined`` for each key of ``right``, in the order of the first join. Only rows for
    which ``where`` holds can match; the others are kept once. The salt is dropped.
    """
    own = {**keys, SALT: SALT}
    side = matchable(right, list(keys)).withColumnsRenamed({k: f"_right_{k}" for k in own})
    equal = reduce(and_, [F.col(column) == F.col(f"_right_{k}") for k, column in own.items()])
    return joined.join(side.hint("merge"), equal & where, "left").drop(SALT, *[f"_right_{k}" for k in own])


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _crowded_keys(df: DataFrame, keys: list[str], rows_per_share: int) -> DataFrame | None:
    """Keys with more than ``rows_per_share`` rows and the shares to cut each into; None if there are none.

    Rows are first counted per group of keys, which shuffles a bounded number of counts per task. Only keys
    of a group with that many rows can be crowded, and only their rows are counted key by key.
    """
    checkpoint_root(df.sparkSession)
    grouped = df.select(*keys).dropna().withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).cast("int"))
    large = [r[0] for r in grouped.groupBy("_group").count().filter(F.col("count") > rows_per_share).select("_group").collect()]
    if not large:
        return None
    counts = grouped.filter(F.col("_group").isin(large)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    crowded = counts.filter(F.col("_rows") > rows_per_share) \
        .select(*keys, F.ceil(F.col("_rows") / rows_per_share).cast("int").alias("_shares")).checkpoint()
    found = crowded.count()
    if found == 0:
        return None
    return F.broadcast(crowded) if found <= MOST_BROADCAST_KEYS else crowded


def any_crowded(sides: Sequence[DataFrame], keys: list[str], rows_per_share: int = ROWS_PER_SHARE,
                measured_from_bytes: int = MEASURED_FROM_BYTES) -> bool:
    """Whether a key has so many rows in one of the tables that a single task shouldn't join them all."""
    return any(_estimated_bytes(side) >= measured_from_bytes and _crowded_keys(side, keys, rows_per_share) is not None for side in sides)


def spread_left_join(left: DataFrame, right: DataFrame, keys: list[str], rows_per_share: int = ROWS_PER_SHARE,
                     measured_from_bytes: int = MEASURED_FROM_BYTES) -> DataFrame:
    """:func:`plain_left_join` for a right side that may have very many rows of one key.

    The rows per key are counted first. Keys within ``rows_per_share`` are joined as usual. A
    crowded key surely has a match, so an inner join serves it: its right rows are dealt into
    shares by content and input partition, and each left row goes to every share of its key.
    """
    crowded = _crowded_keys(right, keys, rows_per_share) if _estimated_bytes(right) >= measured_from_bytes else None
    if crowded is None:
        return plain_left_join(left, right, keys)
    marked_left = plain_left_join(left, crowded, keys, may_broadcast=True)
    marked_right = plain_left_join(right.withColumn("_part", F.spark_partition_id()), crowded, keys, may_broadcast=True)
    usual = plain_left_join(marked_left.filter("_shares IS NULL").drop("_shares"),
                            marked_right.filter("_shares IS NULL").drop("_shares", "_part"), keys)
    copies = marked_left.filter("_shares IS NOT NULL") \
        .withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))).drop("_shares")
    dealt = marked_right.filter("_shares IS NOT NULL") \
        .withColumn("_share", F.pmod(F.xxhash64("_part", *right.columns), F.col("_shares")).cast("int")).drop("_shares", "_part")
    return usual.unionByName(copies.join(dealt, [*keys, "_share"]).drop("_share"))
