"""Near-duplicate search by SimHash fingerprints and pivot distance tables.

A document's fingerprint has 64 bits; bit k is set if it is set in over half of
its shingle hashes. Documents are linked when their fingerprints differ in at most
``max_bits`` bits, and a component holds all documents reachable over links.

Linked fingerprints are found in three steps:

1. The 64 bits are cut into ``max_bits + 3`` blocks. Two fingerprints within the
   limit agree in at least three whole blocks, so they meet under one of the keys
   made from every choice of three blocks.
2. Each fingerprint carries a table of its Hamming distances to fixed reference
   fingerprints (pivots). By the triangle inequality two distances to one pivot
   differ by no more than the fingerprints do, so pairs whose tables differ
   anywhere by more than the limit are discarded.
3. The bits of the surviving pairs are compared.

In a large group, such as the copies of one template, links are followed instead: each
fingerprint is compared only with those that no link has reached yet. These soon
run out where fingerprints are close, so most pairs are never looked at. A key that very
many fingerprints share is divided further by some of the other bits, so that its
fingerprints are shared among tasks.

Only distinct fingerprints are compared, so a text with millions of copies counts
once, and each task reports a spanning forest of its links, not all pairs.

Missing and wordless texts have the fingerprint zero and are linked like others.
Repeated document ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.llm.tables import DOCUMENTS, read_table, stored
from edimatch.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PIVOTS = 16
LARGE_GROUP = 1000
#: A key that more fingerprints share is divided further; one fingerprint in so many tells which keys these are.
CROWD, CROWD_SAMPLE = 20_000, 100
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_hashes(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``words`` words; of the whole sequence if it is shorter."""
    found = (text or b"").translate(_LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(words, len(found)) - 1:].tolist())],
                    dtype=np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    if not len(hashes):
        return 0
    rows = -len(hashes) % 255  # byte-wide counters can't overflow within 255 rows
    bits = np.unpackbits(np.pad(hashes, (0, rows)).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = bits.reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number."""
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = (majority_bits(shingle_hashes(t.as_buffer().to_pybytes() if t.is_valid else None, words))
                 for t in texts.cast(pa.large_binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))
    return of_texts(text)


def _block_masks(max_bits: int) -> list[int]:
    edges = [64 * i // (max_bits + 3) for i in range(max_bits + 4)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, 3)]


def pivot_table(prints: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Hamming distances of each fingerprint to the fixed pivots, one row per fingerprint."""
    references = np.random.default_rng(SEED).integers(0, 1 << 64, pivots, dtype=np.uint64)
    return np.bitwise_count(prints[:, None] ^ references[None, :]).astype(np.int8)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """The links among (a, b) that join two groups not joined before."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[rx] = ry
            kept.append((x, y))
    return kept


def _followed_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints, found from one to the next."""
    kept, left = [], prints
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ np.uint64(at)) <= max_bits
            if near.any():
                found = left[near].tolist()
                kept += [(at, other) for other in found]
                reached += found
                left = left[~near]
    return kept


def _links_within(group: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the linked fingerprints of each ``group`` (sorted)."""
    edges = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]])
    sizes = np.diff(edges)
    large = np.flatnonzero(sizes > LARGE_GROUP)
    followed = [link for i in large for link in _followed_links(prints[edges[i]:edges[i + 1]], max_bits)]
    small = np.repeat(sizes <= LARGE_GROUP, sizes)
    return followed + _compared_links(group[small], prints[small], max_bits)


def _compared_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between fingerprints of equal ``group`` (sorted), pair distance by pair distance."""
    table = pivot_table(prints)
    at, step, left, right = np.arange(len(prints)), 1, [], []
    while len(at):
        at = at[at + step < len(prints)]
        at = at[group[at] == group[at + step]]
        near = at[(np.abs(table[at] - table[at + step]) <= max_bits).all(axis=1)]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        left.append(prints[near])
        right.append(prints[near + step])
        if sum(map(len, left)) > 1 << 20:
            kept = np.array(_forest(np.concatenate(left), np.concatenate(right)), np.uint64).reshape(-1, 2)
            left, right = [kept[:, 0]], [kept[:, 1]]
        step += 1
    return _forest(np.concatenate(left), np.concatenate(right)) if left else []


def _divided(mask: int, parts: int) -> list[int]:
    """The bits of ``mask`` in ``parts`` masks of nearly equal size."""
    bits = [1 << i for i in range(64) if mask >> i & 1]
    edges = [len(bits) * i // parts for i in range(parts + 1)]
    return [sum(bits[a:b]) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> Column:
    return F.lit(mask - (mask >> 63 << 64))


def _crowded_keys(keyed: DataFrame) -> DataFrame:
    """(band, key) of keys that very many fingerprints share, judged by one in CROWD_SAMPLE of them.

    A key that is missed, or taken for crowded when it isn't, costs time but no link.
    """
    sample = keyed.filter(F.pmod(F.xxhash64("fp"), F.lit(CROWD_SAMPLE)) == 0)
    crowded = sample.groupBy("band", "key").count().filter(F.col("count") >= CROWD // CROWD_SAMPLE)
    # Stored first, so that Spark knows its size and needn't shuffle the fingerprints to join a few keys.
    return stored(crowded.select("band", "key", F.lit(True).alias("crowded")), "crowded-keys")


def near_fingerprints(prints: DataFrame, column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within ``max_bits`` of each other."""
    masks = _block_masks(max_bits)
    keyed = prints.select(F.col(column).alias("fp")).distinct().select(
        F.explode(F.array([F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(_signed(m)).alias("key")) for i, m in enumerate(masks)])).alias("k"),
        "fp").select("k.band", "k.key", "fp")
    # The bits outside a crowded key are cut into max_bits + 1 blocks. Linked fingerprints agree in one of them at least.
    finer = [F.array(*[_signed(part) for part in _divided(~m & (1 << 64) - 1, max_bits + 1)]) for m in masks]
    blocks = F.when(F.col("crowded"), F.get(F.array(*finer), "band")).otherwise(F.array(F.lit(0).cast("long")))
    grouped = keyed.join(_crowded_keys(keyed), ["band", "key"], "left").select("band", "key", "fp", F.posexplode(blocks).alias("part", "bits")) \
        .select(F.xxhash64("band", "key", "part", F.col("fp").bitwiseAND(F.col("bits"))).alias("group"), "fp")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            pairs = np.array(_links_within(rows[0], rows[1].view(np.uint64), max_bits), np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            last = np.flatnonzero(rows[0] != rows[0, -1])
            cut = last[-1] + 1 if len(last) else 0
            held = rows[:, cut:].copy()
            if cut:
                yield found(np.ascontiguousarray(rows[:, :cut]))
        if held.shape[1]:
            yield found(held)

    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for each document; a component is named by its smallest doc_id."""
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "fingerprints")
    links = near_fingerprints(prints, "fp", max_bits)
    members = connected_components(links, "a", "b").select(F.col("node").alias("fp"), "component")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).join(members, "fp", "left") \
        .withColumn("component", F.coalesce("component", "fp"))
    named = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(firsts.join(named, "component").select("fp", "component_id"), "fp")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, DOCUMENTS))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component left, the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays. All columns are kept.
    """
    groups = near_duplicate_groups(docs, words, max_bits)
    dropped = groups.filter("doc_id <> component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
