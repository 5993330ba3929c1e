"""Fingerprints whose likeness follows the edit distance of two texts (order min-hash).

A text is a sequence of word pairs, each numbered by how often it has occurred so
far. Every sketch ranks the numbered pairs by a hash of its own, takes the two
lowest and keeps them in text order. Two texts have a sketch in common when they
share these pairs and have them in the same order, so moving a passage lowers the
likeness as well as changing it, which plain min-hashes don't see.

A missing text counts as empty. Texts without words have one fingerprint in
common, a single word counts as a pair, and equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from edimatch.llm.bytes_hash import NOT_SPACE, Words, mixed, small_slices

PAIR_WORDS = 2
SKETCHES = 64
#: Low bits of a ranked hash that hold the word pair's place in its text; longer texts need more.
PLACE_BITS, LONG_PLACE_BITS = 24, 40
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def numbered_pairs(words: np.ndarray, first: np.ndarray, size: int = PAIR_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the occurrence-numbered runs of ``size`` words of each text."""
    count = np.diff(first)
    count = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(begin[-1]) - begin[text] + first[text]
    runs, end = np.zeros(len(at), np.uint64), first[text + 1]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for i in range(size):
        runs = mixed(runs + np.where(at + i < end, padded[at + i], np.uint64(i)))
    own = runs ^ mixed(text.astype(np.uint64))  # equal for repeats within one text only
    order = np.argsort(own, kind="stable")
    changes = np.flatnonzero(np.diff(own[order], prepend=~own[order[:1]]))
    place = np.arange(len(order))
    number = np.empty(len(order), np.uint64)
    number[order] = place - np.repeat(changes, np.diff(np.append(changes, len(order))))
    return mixed(runs + number * np.uint64(0x9E3779B97F4A7C15)), begin


def sketches(texts: pa.Array, count: int = SKETCHES) -> np.ndarray:
    """One row of ``count`` 16-bit values per text."""
    words = Words(texts, NOT_SPACE)
    pairs, begin = numbered_pairs(words.hashes, words.first)
    filled = np.flatnonzero(np.diff(begin))
    result = np.zeros((len(texts), count), np.uint16)
    if not len(filled):
        return result
    is_long = np.diff(begin).max() >> PLACE_BITS > 0
    if is_long and len(texts) > 1:  # one by one, so that no text changes the fingerprints of others
        return np.concatenate([sketches(texts.slice(i, 1), count) for i in range(len(texts))])
    places = np.uint64((1 << (LONG_PLACE_BITS if is_long else PLACE_BITS)) - 1)
    starts = begin[filled]
    position = (np.arange(len(pairs)) - np.repeat(starts, np.diff(begin)[filled])).astype(np.uint64)
    ranked = np.empty_like(pairs)
    for i, factor in enumerate(np.random.default_rng(SKETCHES).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)):
        np.multiply(pairs, factor, out=ranked)
        np.bitwise_and(ranked, ~places, out=ranked)
        np.bitwise_or(ranked, position, out=ranked)
        low = np.minimum.reduceat(ranked, starts)
        lowest = (low & places).astype(np.int64)
        ranked[starts + lowest] = _NONE
        low = np.minimum.reduceat(ranked, starts)
        second = np.where(low == _NONE, lowest, (low & places).astype(np.int64))
        earlier, later = pairs[starts + np.minimum(lowest, second)], pairs[starts + np.maximum(lowest, second)]
        result[filled, i] = mixed(mixed(earlier) + later + np.uint64(i)) >> np.uint64(48)
    return result


def fingerprint(text: Column, count: int = SKETCHES) -> Column:
    """The sketches of a text column as bytes, two per sketch."""
    @F.arrow_udf("binary")
    def of_texts(texts: pa.Array) -> pa.Array:
        parts = [sketches(b.column("text"), count) for b in small_slices([pa.record_batch({"text": texts})], "text")]
        return pa.array([row.tobytes() for part in parts for row in part.astype(">u2")], pa.binary())
    return of_texts(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of sketches that two fingerprints have in common, from 0 to 1."""
    @F.arrow_udf("double")
    def of_prints(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else float(np.mean(np.frombuffer(x, ">u2") == np.frombuffer(y, ">u2")))
                         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
    return of_prints(one, other)
