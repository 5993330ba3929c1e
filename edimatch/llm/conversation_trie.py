"""The prefix trie of conversations, some of which branch off another one.

A branch begins with the first turns of its base conversation (its head) and goes on
with its own turns behind as many. Each distinct beginning of a conversation is a node;
the trie shows how many conversations share it and how many words needn't be read again
if shared beginnings are processed once.

Branches are never written out. A sequence of turns has a fingerprint, the sum of a hash
per turn times a power of a base that counts the turns before it. Such sums combine:
the fingerprint of a branch at any depth follows from those of its head and of its own
turns by one multiplication and two additions. For the same reason a conversation may be
cut anywhere while turns are numbered, so one that holds a third of all turns is shared
among tasks.

Equal fingerprints are verified. All conversations of a node must have the same digest
of role and text for their last turn and come from the same parent node, which makes all
their turns the same. If any differ, the fingerprints are made anew with other bases.

Sums over subtrees need no walk through the tree. A conversation owns a node if it is the
smallest one there; it then owns all nodes below on its way. What a conversation adds to
each node on its way therefore depends on nothing but where its own part begins.

Turns count in the order of turn, role and text, missing ones first; a missing role or
text is empty. Repeated turns stay. Turns without a conv_id are left out, and so is all
but one of the branch rows that repeat a conv_id. A branch whose base has no turns, or
that names none, has no head. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.llm.tables import stored

#: Fingerprints are two remainders modulo this prime, packed into one number.
PRIME = (1 << 31) - 1
ID_RANGE_BITS = 16
NODE = ["depth", "print"]


def _lanes(prints: np.ndarray) -> np.ndarray:
    return np.stack([prints >> 31, prints & PRIME])


def _packed(lanes: np.ndarray) -> np.ndarray:
    return lanes[0] << 31 | lanes[1]


def _term(digest: np.ndarray) -> np.ndarray:
    """What a turn counts in each lane."""
    return _lanes(digest & (PRIME << 31 | PRIME)) % PRIME


def _powers(bases: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """Each base to the power of each exponent, which may be negative."""
    left, square = exponents % (PRIME - 1), bases[:, None]
    result = np.ones((len(bases), len(exponents)), np.int64)
    while left.any():
        result = np.where(left & 1, result * square % PRIME, result)
        square, left = square * square % PRIME, left >> 1
    return result


def _numbers(column: pa.Array) -> np.ndarray:
    return pa.compute.fill_null(column, 0).to_numpy(zero_copy_only=False).astype(np.int64)


def numbered_turns(turns: DataFrame, bases: np.ndarray) -> DataFrame:
    """(conv_id, place, print, words, done, digest_a, digest_b) of each turn.

    ``print`` is the fingerprint of the conversation up to and including the turn,
    ``done`` the number of words up to there, ``place`` counts from 1.
    """
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role"]
    dealt = rows.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, place, sums, done = TaskContext.get().partitionId(), None, 0, np.zeros((2, 1), np.int64), 0
        for batch in batches:
            if not len(batch):
                continue
            roles, texts = (batch.column(c).cast(pa.large_binary()).to_pylist() for c in ("role", "text"))
            digests = np.frombuffer(b"".join(hashlib.blake2b(b"%d:%b%b" % (len(r), r, t), digest_size=16).digest() for r, t in zip(roles, texts)), "<i8")
            words = np.fromiter((len(t.split()) for t in texts), np.int64, len(texts))
            ids = _numbers(batch.column("conv_id"))
            starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            piece = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
            goes_on = (piece == 0) & (ids == last)
            places = np.arange(len(ids)) - starts[piece] + 1 + goes_on * place
            running = np.cumsum(_term(digests[::2]) * _powers(bases, places) % PRIME, axis=1)
            before = np.concatenate([np.zeros((2, 1), np.int64), running], axis=1)[:, starts]
            running = (running - before[:, piece] + goes_on * sums) % PRIME
            total = np.cumsum(words)
            total += goes_on * done - (total - words)[starts][piece]
            last, place, sums, done = ids[-1], places[-1], running[:, -1:], total[-1]
            yield pa.record_batch({"part": pa.array(np.full(len(ids), part, np.int64)), "conv_id": ids, "place": places, "print": _packed(running),
                                   "words": words, "done": total, "digest_a": digests[::2], "digest_b": digests[1::2]})

    pieces = stored(dealt.mapInArrow(number, "part long, conv_id long, place long, print long, words long, done long, digest_a long, digest_b long"), "turns")
    return _joined_pieces(pieces, bases)


def _joined_pieces(pieces: DataFrame, bases: np.ndarray) -> DataFrame:
    """Continue conversations that were cut between tasks; each task cuts at most one, so one row per task suffices."""
    ends = pieces.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "place", "print", "done")).alias("last")).collect()
    begun, last, state = {}, None, (0, 0, 0)
    for row in sorted(ends, key=lambda r: r.part):
        before = state if row.first == last else (0, 0, 0)
        if row.first == last:
            begun[row.part] = (row.first, *before)
        if row.last.conv_id != row.first:
            before = (0, 0, 0)
        last, state = row.last.conv_id, _appended(bases, np.array([before]).T, np.array([[row.last.place, row.last.print, row.last.done]]).T)[:, 0].tolist()
    if not begun:
        return pieces.drop("part")
    parts = np.array(sorted(begun))
    heads = np.array([begun[p] for p in parts.tolist()]).T

    @F.arrow_udf("place long, print long, done long")
    def continued(part: pa.Array, conv_id: pa.Array, *own: pa.Array) -> pa.Array:
        at = np.minimum(np.searchsorted(parts, _numbers(part)), len(parts) - 1)
        goes_on = (parts[at] == _numbers(part)) & (heads[0, at] == _numbers(conv_id))
        return pa.StructArray.from_arrays(list(map(pa.array, _appended(bases, heads[1:, at] * goes_on, np.stack(list(map(_numbers, own)))))), ["place", "print", "done"])

    joined = pieces.withColumn("whole", continued("part", "conv_id", "place", "print", "done"))
    return joined.select("conv_id", "whole.place", "whole.print", "words", "whole.done", "digest_a", "digest_b")


def _appended(bases: np.ndarray, head: np.ndarray, own: np.ndarray) -> np.ndarray:
    """(place, print, done) of sequences ``own`` that follow ``head``."""
    moved = _lanes(own[1]) * _powers(bases, head[0]) + _lanes(head[1])
    return np.stack([head[0] + own[0], _packed(moved % PRIME), head[2] + own[2]])


def _behind_head(bases: np.ndarray) -> Column:
    """Fingerprint of a branch: its own turns up to ``print`` without the ``skipped`` ones, after the ``kept`` head."""
    @F.arrow_udf("long")
    def combine(own: pa.Array, skip_place: pa.Array, skip_print: pa.Array, head_place: pa.Array, head_print: pa.Array) -> pa.Array:
        rest = (_lanes(_numbers(own)) - _lanes(_numbers(skip_print))) % PRIME
        moved = rest * _powers(bases, _numbers(head_place) - _numbers(skip_place)) + _lanes(_numbers(head_print))
        return pa.array(_packed(moved % PRIME))
    return combine("print", "skipped.place", "skipped.print", "kept.place", "kept.print")


def _ways(turns: DataFrame, branches: DataFrame, bases: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """(steps, ends): each conversation's way through the trie, root included, and where it ends."""
    zero, state = F.lit(0).cast("long"), F.struct("place", "print", "done")
    spec = branches.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("base_id").cast("long").alias("base_id"),
        F.greatest(zero, F.col("head_turns").cast("long")).alias("head"))
    spec = spec.groupBy("conv_id").agg(F.min(F.struct("base_id", "head")).alias("b")).select("conv_id", "b.*")
    own = turns.join(spec, "conv_id", "full").withColumn("head", F.coalesce("head", zero)).groupBy("conv_id").agg(
        F.max("base_id").alias("base_id"), F.max("head").alias("head"),
        F.max(F.when(F.col("place") <= F.col("head"), state)).alias("skipped"), F.max(state).alias("last"))
    base = turns.withColumnRenamed("conv_id", "base_id")
    heads = own.filter("head > 0").select("conv_id", "base_id", "head").join(base, "base_id").filter("place <= head")
    kept = heads.groupBy("conv_id").agg(F.max(state).alias("kept"))
    convs = stored(own.join(kept, "conv_id", "left"), "branches")

    depth = F.greatest(zero, F.col("place") - F.col("head")) + F.coalesce("kept.place", zero)
    done = F.col("done") - F.coalesce("skipped.done", zero) + F.coalesce("kept.done", zero)
    tails = turns.join(convs.select("conv_id", "head", "skipped", "kept"), "conv_id").filter("place > head").select(
        "conv_id", depth.alias("depth"), _behind_head(bases).alias("print"), done.alias("done"), "words", "digest_a", "digest_b")
    roots = convs.select("conv_id", *[zero.alias(c) for c in tails.columns[1:]])
    steps = tails.union(heads.select("conv_id", "place", "print", "done", "words", "digest_a", "digest_b")).union(roots)
    ends = convs.select("conv_id", "head", "skipped", "kept", *[F.coalesce(f"last.{c}", zero).alias(c) for c in ("place", "print", "done")]) \
        .select("conv_id", depth.alias("depth"), _behind_head(bases).alias("print"), done.alias("done"))
    return stored(steps, "steps"), stored(ends, "ends")


def _end_hashes(ends: DataFrame) -> DataFrame:
    """Per node where conversations end: how many, and the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in ranges by all tasks; only these lines are then hashed in order.
    """
    lines = ends.groupBy(*NODE, F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids")) \
        .select(*NODE, "range", F.size("ids").cast("long").alias("n_ends"), F.array_join("ids", ",").alias("line"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, count, state = None, 0, hashlib.sha256()
        for batch in batches:
            found = []
            for depth, prints, _, n, line in zip(*(c.to_pylist() for c in batch.columns)):
                if (depth, prints) != node:
                    if node:
                        found.append((*node, count, state.hexdigest()))
                    node, count, state = (depth, prints), n, hashlib.sha256(line.encode())
                else:
                    count += n
                    state.update(b"," + line.encode())
            if found:
                yield pa.record_batch(list(map(pa.array, zip(*found))), names=[*NODE, "n_ends", "ends_sha256"])
        if node:
            yield pa.record_batch([pa.array([x]) for x in (*node, count, state.hexdigest())], names=[*NODE, "n_ends", "ends_sha256"])

    return lines.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(digest, "depth long, print long, n_ends long, ends_sha256 string")


def _parent(bases: np.ndarray) -> Column:
    """Fingerprint of the parent of a node: its own without the last turn."""
    @F.arrow_udf("long")
    def shortened(prints: pa.Array, digest: pa.Array, depth: pa.Array) -> pa.Array:
        return pa.array(_packed((_lanes(_numbers(prints)) - _term(_numbers(digest)) * _powers(bases, _numbers(depth))) % PRIME))
    return shortened("print", "digest_a", "depth")


def prefix_trie(turns: DataFrame, branches: DataFrame, seed: int = 1) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text) and ``branches`` (conv_id, base_id, head_turns).

    A node is named by ``conv_id``, its smallest conversation, and ``depth``, its number
    of turns; the root has depth 0. ``n_convs`` counts the conversations that begin with
    it, ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes below (or itself)
    that no conversation goes beyond. ``saved_tokens`` sums, for it and all nodes below,
    the words of the last turn times the conversations that share it but one.
    ``ends_sha256`` is the hash of the ids of all conversations that end there.
    """
    draw = np.random.default_rng(seed)
    while True:
        bases = draw.integers(2, PRIME - 1, 2)
        steps, ends = _ways(numbered_turns(turns, bases), branches, bases)
        digests = [f(c).alias(f"{name}_{c}") for c in ("digest_a", "digest_b") for name, f in (("low", F.min), ("high", F.max))]
        nodes = steps.groupBy(NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min(F.col("done") - F.col("words")).alias("before"), *digests)
        nodes = stored(nodes.join(_end_hashes(ends), NODE, "left"), "nodes")
        if nodes.filter("low_digest_a <> high_digest_a or low_digest_b <> high_digest_b").isEmpty():
            break
    nodes = nodes.withColumnRenamed("low_digest_a", "digest_a")
    # Where the part of the way begins that a conversation owns, and whether that part ends in a leaf.
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("begins"), F.max(F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0)).alias("leaf"))
    shares = ends.select("conv_id", "done").join(owned, "conv_id", "left").select("conv_id", F.coalesce("begins", "done").alias("begins"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = steps.select("conv_id", *NODE, (F.col("done") - F.col("words")).alias("before")).join(shares, "conv_id").groupBy(NODE).agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.lit(0), F.col("begins") - F.col("before"))).alias("saved_tokens"))

    linked = nodes.withColumn("up_print", F.when(F.col("depth") > 0, _parent(bases))).withColumn("up_depth", F.col("depth") - 1)
    children = linked.filter("depth > 0").groupBy(F.col("up_depth").alias("depth"), F.col("up_print").alias("print")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("depth").alias("up_depth"), F.col("print").alias("up_print"), F.col("conv_id").alias("parent_conv_id"))
    return linked.join(parents, ["up_depth", "up_print"], "left").join(children, NODE, "left").join(sums, NODE).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_leaves").cast("long").alias("n_leaves"), "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
