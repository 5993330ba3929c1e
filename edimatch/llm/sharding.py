"""Deal documents to shards of nearly equal bytes, keeping equal texts together.

Shards are balanced by differencing (Karmarkar and Karp). Every group of equal
texts starts as a partition of its own with all its bytes in one part. The two
partitions whose parts differ most are combined again and again, the largest part
of one with the smallest of the other, until one partition is left.

Combining works on partitions of any origin, so it is done in two levels: groups
are dealt by hash to buckets of bounded size that are balanced on their own, and
the buckets' partitions, a few numbers each, are then combined in the same way.

A missing text has no bytes and forms one group. A group can't be divided, so a
text that makes up more than a shard's share keeps its shard larger than others.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edimatch.llm.tables import DOCUMENTS, read_table, stored

SHARDS = 24
ROW_BYTES = 8
BUCKET_GROUPS = 20_000
PART_ROWS = 10_000


def difference(partitions: list[list[int]]) -> list[list[int]]:
    """For each partition, the shard that each of its parts goes to.

    Partitions are lists of part sizes, all of one length.
    """
    if not partitions:
        return []
    parts = len(partitions[0])
    made: list[tuple[int, int, list[tuple[int, int]]]] = []  # two partitions, and the parts joined
    heap = []
    for i, sizes in enumerate(partitions):
        order = sorted(range(parts), key=lambda p: (-sizes[p], p))
        ranked = [sizes[p] for p in order]
        heap.append((ranked[-1] - ranked[0], i, ranked, order))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, high, high_parts = heapq.heappop(heap)
        _, b, low, low_parts = heapq.heappop(heap)
        joined = list(zip(high_parts, reversed(low_parts)))
        sums = [x + y for x, y in zip(high, reversed(low))]
        order = sorted(range(parts), key=lambda p: -sums[p])
        least = sums[order[-1]]
        made.append((a, b, joined))
        heapq.heappush(heap, (least - sums[order[0]], len(partitions) + len(made) - 1, [sums[p] - least for p in order], order))
    shards: list[list[int]] = [[]] * (len(partitions) + len(made))
    shards[-1] = list(range(parts))
    for node in range(len(made) - 1, -1, -1):
        a, b, joined = made[node]
        own, of_a, of_b = shards[len(partitions) + node], [0] * parts, [0] * parts
        for shard, (x, y) in zip(own, joined):
            of_a[x] = of_b[y] = shard
        shards[a], shards[b] = of_a, of_b
        shards[len(partitions) + node] = []
    return shards[:len(partitions)]


def balanced_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(key, shard) for each group in (key, size)."""
    buckets = -(-groups.count() // BUCKET_GROUPS) or 1

    def within(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values(["size", "key"], ascending=False)
        dealt = difference([[size] + [0] * (shards - 1) for size in bucket["size"].tolist()])
        return bucket.assign(part=[parts[0] for parts in dealt])

    def between(sums: pd.DataFrame) -> pd.DataFrame:
        table = sums.pivot(index="bucket", columns="part", values="size").reindex(columns=range(shards)).fillna(0).astype("int64")
        dealt = difference(table.values.tolist())
        return pd.DataFrame([(b, p, s) for b, parts in zip(table.index, dealt) for p, s in enumerate(parts)],
                            columns=["bucket", "part", "shard"])

    local = stored(groups.select("key", "size", F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket")).groupBy("bucket")
                   .applyInPandas(within, "key binary, size long, bucket long, part int"), "balanced-buckets")
    sums = local.groupBy("bucket", "part").agg(F.sum("size").alias("size"))
    whole = sums.groupBy().applyInPandas(between, "bucket long, part int, shard int")
    return local.join(whole, ["bucket", "part"]).select("key", "shard")


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of each document; slots count from 0 in each shard."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.coalesce(F.unhex(F.md5("text")), F.lit(b"")).alias("key")), "document-sizes")
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"))
    parts = -(-rows.count() // PART_ROWS) or 1
    dealt = rows.join(balanced_groups(groups, shards), "key").drop("key") \
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    dealt = stored(dealt, "dealt-documents")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("shard", "part").count().withColumn("first_slot", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return dealt.withColumn("row", F.row_number().over(within) - 1).join(first, ["shard", "part"]) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("row")).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes."""
    return sharded(read_table(spark, tables_dir, DOCUMENTS)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
