"""Find benchmark passages in training documents, word edits included.

A passage counts as found where a document holds a run of words whose edit
distance to the whole benchmark item is at most a fifth of the item's words. In
scripts without spaces between words, such as Chinese or Thai, each character counts
as a word.

An item that may have k edits is cut into k + 1 pieces. Each edit harms one piece at
most, so every such run holds at least one piece unharmed. The pieces are two to five
words long (shorter only in items of up to four words, which allow no edit) and are
looked up at every word of the documents. Each place they lead to is then verified
by the exact edit distance, so no passage within the limit is missed.

The benchmark is the stated query set: it is taken in blocks of bounded size, and
each block is compared with all documents where they lie, without a shuffle.
Missing and wordless texts contain nothing, and wordless items are nowhere found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.llm.bytes_hash import Words, mixed, small_slices
from edimatch.llm.tables import DOCUMENTS, read_table, stored

MAX_EDIT_SHARE = 0.2
BLOCK_BYTES = 4 << 20
BLOCK_ITEMS = 5000
_TABLE_BITS = 20


def most_edits(words: int) -> int:
    return int(words * MAX_EDIT_SHARE)


def run_keys(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each length from 1 to ``longest``: a key for every run of that many words."""
    keys = np.zeros(len(words), np.uint64)
    for length in range(1, min(longest, len(words)) + 1):
        keys = (keys[:len(words) - length + 1] ^ words[length - 1:]) * np.uint64(0x9FB21C651E98DF25)
        yield mixed(keys)


class Passages:
    """Benchmark items of one block with the keys of their pieces."""

    def __init__(self, ids: list[int], texts: list[str]):
        found = Words(pa.array(texts, pa.string()))
        self.ids = ids
        self.words = [found.hashes[a:b] for a, b in zip(found.first, found.first[1:])]
        self.distinct = [set(words.tolist()) for words in self.words]
        per_length: dict[int, list[tuple[int, int]]] = {}
        for i, words in enumerate(self.words):
            if n := len(words):
                pieces = most_edits(n) + 1
                cuts = [n * piece // pieces for piece in range(pieces + 1)]
                for start, end in zip(cuts, cuts[1:]):
                    per_length.setdefault(end - start, []).append((i, start))
        self.longest = max(per_length, default=0)
        all_keys = list(run_keys(found.hashes, self.longest))
        self.pieces = {length: self._table(all_keys[length - 1], found.first, np.array(places))
                       for length, places in sorted(per_length.items())}

    @staticmethod
    def _table(keys: np.ndarray, first: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        keys = keys[first[places[:, 0]] + places[:, 1]]
        order = np.argsort(keys, kind="stable")
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[keys >> np.uint64(64 - _TABLE_BITS)] = True
        return table, keys[order], places[order]


def nearest_run(item: list[int], text: list[int], most: int) -> tuple[int, int, int] | None:
    """(distance, start, end) of the run of ``text`` closest to ``item``, if within ``most`` edits."""
    row = [(0, j) for j in range(len(text) + 1)]  # distance so far and where the run began
    for i, word in enumerate(item, 1):
        diagonal, row[0] = row[0], (i, 0)
        for j, other in enumerate(text, 1):
            above = row[j]
            best = diagonal if word == other else (diagonal[0] + 1, diagonal[1])
            if above[0] + 1 < best[0]:
                best = (above[0] + 1, above[1])
            if row[j - 1][0] + 1 < best[0]:
                best = (row[j - 1][0] + 1, row[j - 1][1])
            diagonal, row[j] = above, best
    end = min(range(len(row)), key=lambda j: (row[j][0], abs(j - row[j][1] - len(item)), j))
    distance, start = row[end]
    return (distance, start, end) if distance <= most else None


def _meetings(words: Words, passages: Passages) -> dict[tuple[int, int], set[int]]:
    """{(text, item): first words} of every place where the item would lie by one of its pieces."""
    text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    places: dict[tuple[int, int], set[int]] = {}
    for length, found in enumerate(run_keys(words.hashes, passages.longest), 1):
        if length not in passages.pieces:
            continue
        table, keys, pieces = passages.pieces[length]
        hit = np.flatnonzero(table[found >> np.uint64(64 - _TABLE_BITS)])
        hit = hit[text_of[hit] == text_of[hit + length - 1]]
        low, high = np.searchsorted(keys, found[hit], "left"), np.searchsorted(keys, found[hit], "right")
        met = high > low
        for at, a, b in zip(hit[met].tolist(), low[met].tolist(), high[met].tolist()):
            for item, offset in pieces[a:b].tolist():
                places.setdefault((int(text_of[at]), item), set()).add(at - offset)
    return places


def _stretches(starts: list[int], most: int) -> Iterator[tuple[int, int]]:
    """(lowest, highest) of each group of sorted ``starts`` that lie up to ``most`` words apart."""
    low = last = starts[0]
    for start in starts[1:]:
        if start - last > most:
            yield low, last
            low = start
        last = start
    yield low, last


def find_passages(texts: pa.Array, passages: Passages) -> dict[tuple[int, int], tuple[int, int, int]]:
    """{(text, item): (distance, start, end)} with the closest run of each found item, in words."""
    words = Words(texts)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for (text, item), places in sorted(_meetings(words, passages).items()):
        wanted, first, last = passages.words[item], int(words.first[text]), int(words.first[text + 1])
        most, starts = most_edits(len(wanted)), sorted(places)
        exact = next((s for s in starts if first <= s <= last - len(wanted)
                      and np.array_equal(words.hashes[s:s + len(wanted)], wanted)), None)
        if exact is not None:
            best[text, item] = (0, exact - first, exact - first + len(wanted))
            continue
        for lowest, highest in _stretches(starts, most) if most else ():
            low, high = max(first, lowest - most), min(last, highest + len(wanted) + most)
            near = words.hashes[low:high].tolist()
            # Each edit takes at most one distinct word away.
            if len(passages.distinct[item].intersection(near)) < len(passages.distinct[item]) - most:
                continue
            if run := nearest_run(wanted.tolist(), near, most):
                found = (run[0], run[1] + low - first, run[2] + low - first)
                best[text, item] = min(best.get((text, item), found), found)
    return best


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it, with the closest run of words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Repeated rows
    give repeated results.
    """
    items = benchmark.select("item_id", "text").filter("text is not null")
    rows, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-rows // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    context = docs.sparkSession.sparkContext
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        shared = context.broadcast(Passages([r.item_id for r in part], [r.text for r in part]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = shared.value
            for batch in small_slices(batches, "text"):
                best = find_passages(batch.column("text"), passages)
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[t], passages.ids[i], d, a, b, 1 - d / len(passages.words[i])) for (t, i), (d, a, b) in best.items()]
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)],
                                          names=["doc_id", "item_id", "edits", "first_word", "end_word", "similarity"])

        one = docs.select("doc_id", "text").mapInArrow(
            search, "doc_id long, item_id long, edits long, first_word long, end_word long, similarity double")
        found = one if found is None else found.unionByName(one)
    return found


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place and the edit distance."""
    return contaminated_documents(read_table(spark, tables_dir, DOCUMENTS), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns are kept."""
    found = stored(contaminated_documents(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti")
