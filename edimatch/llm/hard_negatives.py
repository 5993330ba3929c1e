"""Hard negatives: for each anchor, rows of other labels that score almost as high as its positives.

A row's score is its inner product with the anchor. Vectors are scaled and cut to whole
numbers first, so scores are exact and the same on every machine. The positives of an
anchor are the best other rows of its label. For each of them, the negatives are the best rows
of other labels within a window below the positive's score.

Both searches use a cover tree. With one coordinate more, all vectors get the same length,
and a high inner product then means a short distance. The tree covers the rows with balls,
level by level with smaller ones, and a ball's centre and radius bound the scores
of all rows inside. The top level is laid over the whole table by Spark, and each of its
cells gets a tree of its own in the task that holds it. An anchor goes only to cells
that can hold a result, looks into the most promising ball first, skips balls whose bounds lie outside its
windows or below what it has found, and scores the rows of all others exactly.

Before that, each anchor is scored against a bounded sample of rows. What it finds there is a
floor for its results, and saves most visits if the vectors form clusters. If they
don't, most balls must be opened, and the work grows with anchors times rows.

Rows without label or vector, or with a component that is missing or no finite number, take no
part. Missing components at the end of shorter vectors count as zero. Scaled components beyond
two million are cut to that. Higher scores come first, and of equal ones the smaller vec_id.
A row never serves an anchor with its own vec_id, and repeated rows count once. If rows with one vec_id
differ, the anchor is the one with the smallest label and vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edimatch.llm.tables import stored

POSITIVES = 5
NEGATIVES = 3
#: The window of negatives, in per cent of the positive's score.
LOW, HIGH = 50, 95
SCALE = 256
LARGEST = 1 << 21
SAMPLE_ROWS = 2048
MOST_CELLS = 1024
#: A task's tree holds a 64th of the rows, but no fewer and no more than these.
BLOCK_ROWS = 4096, 1 << 20
LEAF_ROWS = 4096
FAN = 8
ANCHORS_AT_ONCE = 1024
_FAR = 1 << 62


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stored vectors as rows of whole numbers, filled up with zeros."""
    values = vectors.to_pylist()
    return np.frombuffer(b"".join(v if len(v) == 4 * width else v.ljust(4 * width, b"\0") for v in values), "<i4").reshape(len(values), width)


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64)


def _products(a: np.ndarray, b: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``; ``longest`` bounds the length of any row."""
    kind = np.float32 if longest ** 2 < 1 << 24 else np.float64 if longest ** 2 < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one coordinate more, which makes each as long as the longest."""
    exact = vectors.astype(np.float64)
    return np.column_stack([exact, np.sqrt(np.maximum(0, longest ** 2 - np.square(exact).sum(axis=1)))]).astype(np.float32)


def _distances(raised: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(raised - centre).sum(axis=1, dtype=np.float64))


def _spread_rows(raised: np.ndarray, count: int, radius: float = 0) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Up to ``count`` rows, each the farthest from those before, until all lie within ``radius`` of one.

    Also returns for each row the nearest of them and its distance.
    """
    chosen, nearest, distance = [0], np.zeros(len(raised), np.int64), _distances(raised, raised[0])
    while len(chosen) < count and distance.max() > radius:
        chosen.append(int(distance.argmax()))
        other = _distances(raised, raised[chosen[-1]])
        closer = other < distance
        nearest[closer], distance[closer] = len(chosen) - 1, other[closer]
    return chosen, nearest, distance


@dataclass
class Level:
    """Balls of one level: centres, radii and the ball around each; leaves have rows instead of balls inside."""
    centres: list[np.ndarray] = field(default_factory=list)
    radii: list[float] = field(default_factory=list)
    around: list[int] = field(default_factory=list)
    rows: list[np.ndarray | None] = field(default_factory=list)

    def add(self, centre: np.ndarray, radius: float, around: int, rows: np.ndarray | None) -> None:
        self.centres.append(centre)
        self.radii.append(radius)
        self.around.append(around)
        self.rows.append(rows)


def cover_tree(vectors: np.ndarray, longest: float) -> list[Level]:
    """Levels of ever smaller balls over ``vectors``; leaves list their rows in order.

    A ball is divided into up to FAN smaller ones, of half its radius if that suffices. Where that
    hardly makes them smaller, rows have no structure to use, and the ball stays a leaf.
    """
    raised, levels = _raised(vectors, longest), []
    waiting = [(np.arange(len(vectors)), 0, float(_distances(raised, raised[0]).max()), 0)] if len(vectors) else []
    while waiting:
        level, following = Level(), []
        for rows, centre, radius, around in waiting:
            parts = []
            if len(rows) > LEAF_ROWS // 8 and radius > 0:
                chosen, nearest, distance = _spread_rows(raised[rows], FAN, radius / 2)
                parts = [(rows[nearest == i], int(rows[c]), float(distance[nearest == i].max())) for i, c in enumerate(chosen)]
                if np.average([r for _, _, r in parts], weights=[len(p) for p, _, _ in parts]) > 0.8 * radius:
                    parts = []
            if parts:
                following += [(*part, len(level.radii)) for part in parts]
                level.add(vectors[centre], radius, around, None)
            else:
                for i in range(0, len(rows), LEAF_ROWS):
                    level.add(vectors[centre], radius, around, rows[i:i + LEAF_ROWS])
        levels.append(level)
        waiting = following
    return levels


def score_bounds(anchors: np.ndarray, centres: np.ndarray, radii: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """(low, high): bounds of the scores of each anchor with all rows of each ball.

    On the sphere of the raised vectors, a row's angle to the anchor differs from the centre's by no more than the ball's.
    """
    exact = anchors.astype(np.float64)
    size = np.sqrt(np.square(exact).sum(axis=1))[:, None] * longest
    angle = np.arccos(np.clip(exact @ centres.T.astype(np.float64) / np.maximum(size, 1e-300), -1, 1))
    ball = 2 * np.arcsin(np.clip(radii / max(2 * longest, 1e-300), 0, 1))[None, :]
    slack = 1 + 1e-4 * size
    return size * np.cos(np.minimum(np.pi, angle + ball)) - slack, size * np.cos(np.maximum(0, angle - ball)) + slack


class Search:
    """The best ``count`` rows within each window of each anchor, among rows of its own label or of all others."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: np.ndarray, same_label: bool, count: int, longest: float):
        self.ids, self.labels, self.vectors, self.same_label, self.count, self.longest = ids, labels, vectors, same_label, count, longest
        self.low, self.high = windows[:, :, 0].copy(), windows[:, :, 1]  # anchors x windows; low rises with what is found
        self.found = [np.zeros((3, 0), np.int64) for _ in range(windows.shape[1])]  # anchor, score, row id

    def promising(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which balls may hold a result, for each anchor."""
        return np.logical_or.reduce([(high >= a[:, None]) & (low <= b[:, None]) & (a <= b)[:, None] for a, b in zip(self.low.T, self.high.T)])

    def score(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare some anchors with rows, keep the best and raise the floors."""
        scores = _products(self.vectors[anchors], vectors, self.longest)
        allowed = (self.labels[anchors][:, None] == labels[None, :]) == self.same_label
        for w, found in enumerate(self.found):
            low, high = (x[anchors, w].astype(scores.dtype)[:, None] for x in (self.low, self.high))
            a, r = np.nonzero((scores >= low) & (scores <= high) & allowed)
            a, r, s = anchors[a], r, scores[a, r].astype(np.int64)
            other = self.ids[a] != ids[r]
            found = np.concatenate([found, np.stack([a, s, ids[r]])[:, other]], axis=1)
            found = found[:, np.lexsort((found[2], -found[1], found[0]))]
            starts = np.searchsorted(found[0], found[0])
            rank = np.arange(found.shape[1]) - starts
            self.found[w] = found = found[:, rank < self.count]
            full = found[:, rank[rank < self.count] == self.count - 1]
            self.low[full[0], w] = np.maximum(self.low[full[0], w], full[1])

    def descend(self, levels: list[Level], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search a cover tree over rows, the most promising leaf of each anchor first."""
        reached, leaves, highs, lows = np.ones((len(self.ids), 1), bool), [], [], []
        for level in levels:
            low, high = score_bounds(self.vectors, np.stack(level.centres), np.array(level.radii), self.longest)
            reached = reached[:, level.around] & self.promising(low, high)
            at = [i for i, rows in enumerate(level.rows) if rows is not None]
            leaves += [level.rows[i] for i in at]
            highs.append(np.where(reached[:, at], high[:, at], -np.inf))
            lows.append(low[:, at])
        if not leaves:
            return
        high, low = np.concatenate(highs, axis=1), np.concatenate(lows, axis=1)
        first = high.argmax(axis=1)
        done = np.zeros(high.shape, bool)
        order = np.argsort(-high.max(axis=0), kind="stable").tolist()
        for only_first in (True, False):
            for leaf in order:
                wanted = (first == leaf if only_first else ~done[:, leaf]) & (high[:, leaf] > -np.inf)
                anchors = np.flatnonzero(wanted & self.promising(low[:, leaf:leaf + 1], high[:, leaf:leaf + 1])[:, 0])
                done[anchors, leaf] = True
                if len(anchors):
                    rows = leaves[leaf]
                    self.score(anchors, ids[rows], labels[rows], vectors[rows])


def _search(batch: pa.RecordBatch, width: int, same_label: bool, count: int, longest: float) -> Search:
    windows = np.array([[(w["low"], w["high"]) for w in row] for row in batch.column("windows").to_pylist()], np.int64)
    return Search(_numbers(batch.column("vec_id")), _numbers(batch.column("label")), _matrix(batch.column("vector"), width),
                  windows, same_label, count, longest)


@dataclass(frozen=True)
class TopLevel:
    """The top level of the cover tree, and the sample that it and the first floors come from."""
    width: int
    longest: float
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray  # the first block of each cell, and the number of all


def _whole_vectors(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """(vec_id, label, vector, squares, is_anchor) of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    @F.arrow_udf("vector binary, squares double")
    def whole(vectors: pa.Array) -> pa.Array:
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
        flat = np.clip(flat, -LARGEST, LARGEST).astype("<i4")
        ends = np.cumsum(np.concatenate([[0], pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)])).astype(np.int64)
        squares = np.concatenate([[0], np.cumsum(np.square(flat.astype(np.float64)))])
        data = flat.tobytes()
        return pa.StructArray.from_arrays([pa.array([data[4 * a:4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary()),
                                           pa.array(squares[ends[1:]] - squares[ends[:-1]])], ["vector", "squares"])

    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(finite)
    return stored(usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
                                whole("embedding").alias("v")).select("vec_id", "label", "is_anchor", "v.*"), "vectors")


def _placed(vectors: DataFrame, centres: np.ndarray, width: int, longest: float) -> DataFrame:
    """``vectors`` with the cell of each, that of the nearest centre, and the distance to it."""
    raised_centres = _raised(centres, longest)

    @F.arrow_udf("cell int, distance double")
    def nearest(column: pa.Array) -> pa.Array:
        raised = _raised(_matrix(column, width), longest)
        cells = np.zeros(len(raised), np.int32)
        if len(raised):
            cells = (raised @ raised_centres.T).argmax(axis=1).astype(np.int32)
        distance = np.sqrt(np.square(raised - raised_centres[cells]).sum(axis=1, dtype=np.float64))
        return pa.StructArray.from_arrays([pa.array(cells), pa.array(distance)], ["cell", "distance"])

    return vectors.select("vec_id", "label", "vector", nearest("vector").alias("p")).select("vec_id", "label", "vector", "p.*")


def _top_level(vectors: DataFrame) -> tuple[TopLevel, DataFrame] | None:
    """The top level, and ``vectors`` with the block of each row: a cell, or part of one that holds too many rows."""
    size = vectors.agg(F.count("*").alias("n"), F.max("squares").alias("squares"), F.max(F.length("vector")).alias("bytes")).first()
    if not size.n:
        return None
    width, longest = size.bytes // 4, float(np.sqrt(size.squares)) + 1e-9
    sample = vectors.select("vec_id", "label", "vector").orderBy(F.xxhash64(F.lit("sample"), "vec_id"), "vec_id", "label", "vector").limit(SAMPLE_ROWS).distinct().toArrow()
    ids, labels, known = _numbers(sample["vec_id"]), _numbers(sample["label"]), _matrix(sample["vector"], width)
    block_rows = min(max(size.n // 64, BLOCK_ROWS[0]), BLOCK_ROWS[1])
    chosen, _, _ = _spread_rows(_raised(known, longest), min(MOST_CELLS, -(-size.n // block_rows)))
    placed = _placed(vectors, known[chosen], width, longest)
    cells = {r.cell: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    parts = [-(-cells[c].n // block_rows) if c in cells else 0 for c in range(len(chosen))]
    first = np.concatenate([[0], np.cumsum(parts)])
    top = TopLevel(width, longest, ids, labels, known, known[chosen], np.array([cells[c].radius if c in cells else -1.0 for c in range(len(chosen))]), first)
    starts, counts = (F.array(*[F.lit(int(x)) for x in values]) for values in (first[:-1], parts))
    block = F.get(starts, "cell") + F.pmod(F.xxhash64("vec_id"), F.get(counts, "cell")).cast("int")
    return top, placed.select(block.alias("block"), "vec_id", "label", "vector")


def _distinct_rows(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Places of the rows in order of id, without repeats."""
    if len(np.unique(ids)) == len(ids):
        return np.argsort(ids)
    seen = {(i, l, v.tobytes()): at for at, (i, l, v) in enumerate(zip(ids.tolist(), labels.tolist(), vectors))}
    kept = np.array(list(seen.values()))
    return kept[np.argsort(ids[kept], kind="stable")]


def best_in_windows(anchors: DataFrame, rows: DataFrame, top: TopLevel, same_label: bool, count: int) -> DataFrame:
    """(anchor_id, window, score, vec_id): the best ``count`` rows in each window of each anchor.

    ``anchors`` has vec_id, label, vector and windows, an array of (low, high) of equal length in all rows.
    """
    kinds = "vec_id long, label long, vector binary, windows array<struct<low:long,high:long>>"

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ANCHORS_AT_ONCE):
                batch = whole.slice(at, ANCHORS_AT_ONCE)
                search = _search(batch, top.width, same_label, count, top.longest)
                search.score(np.arange(len(batch)), top.ids, top.labels, top.vectors)
                reached = search.promising(*score_bounds(search.vectors, top.centres, np.maximum(top.radii, 0), top.longest))
                blocks = [[b for c in np.flatnonzero(row).tolist() for b in range(top.blocks[c], top.blocks[c + 1])] for row in reached]
                windows = [[{"low": a, "high": b} for a, b in zip(*pair)] for pair in zip(search.low.tolist(), search.high.tolist())]
                columns = [batch.column(c) for c in ("vec_id", "label", "vector")]
                yield pa.record_batch([*columns, pa.array(windows, batch.schema.field("windows").type), pa.array(blocks, pa.list_(pa.int32()))],
                                      names=["vec_id", "label", "vector", "windows", "blocks"])

    sent = anchors.select("vec_id", "label", "vector", "windows").mapInArrow(route, kinds + ", blocks array<int>") \
        .select(F.explode("blocks").alias("block"), F.lit(1).alias("kind"), "vec_id", "label", "vector", "windows")
    held = rows.select("block", F.lit(0).alias("kind"), "vec_id", "label", "vector", F.lit(None).cast("array<struct<low:long,high:long>>").alias("windows"))

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, pieces, tree = None, [], None
        for whole in batches:
            keys = _numbers(whole.column("block")) * 2 + _numbers(whole.column("kind"))
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else []
            for start, end in zip(edges[:-1], edges[1:]):
                part = whole.slice(start, end - start)
                if keys[start] // 2 != block:
                    block, pieces, tree = keys[start] // 2, [], None
                if keys[start] % 2 == 0:
                    pieces.append((_numbers(part.column("vec_id")), _numbers(part.column("label")), _matrix(part.column("vector"), top.width)))
                    continue
                if tree is None and pieces:
                    ids, labels, vectors = map(np.concatenate, zip(*pieces))
                    order, pieces = _distinct_rows(ids, labels, vectors), []
                    ids, labels, vectors = ids[order], labels[order], vectors[order]
                    tree = cover_tree(vectors, top.longest)
                if tree is None:
                    continue
                for at in range(0, len(part), ANCHORS_AT_ONCE):
                    search = _search(part.slice(at, ANCHORS_AT_ONCE), top.width, same_label, count, top.longest)
                    search.descend(tree, ids, labels, vectors)
                    for w, (a, score, found) in enumerate(search.found):
                        yield pa.record_batch({"anchor_id": search.ids[a], "window": np.full(len(a), w, np.int32), "score": score, "vec_id": found})

    blocks = max(1, int(top.blocks[-1]))
    found = held.unionByName(sent).repartition(2 * blocks, "block").sortWithinPartitions("block", "kind").mapInArrow(
        search_blocks, "anchor_id long, window int, score long, vec_id long")
    return best_of(found, ["anchor_id", "window"], count)


def best_of(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best ``count`` of the results of all blocks, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors of ``rows``.

    ``rows`` has vec_id, embedding and label, a whole number. ``low`` and ``high``
    are whole per cents, 0 < low <= high.
    """
    vectors = _whole_vectors(rows, is_anchor)
    laid = _top_level(vectors)
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if laid is None:
        return rows.sparkSession.createDataFrame([], empty)
    top, placed = laid
    anchors = vectors.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")
    everything = F.array(F.struct(F.lit(-_FAR).alias("low"), F.lit(_FAR).alias("high")))
    best = stored(best_in_windows(anchors.withColumn("windows", everything), placed, top, True, positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window")), "positives")

    # A window is empty if its positive scores below zero; missing positives get an empty one, so that all rows have as many.
    edge = F.col("positive_score").cast("decimal(20,0)")
    window = F.struct(F.ceil(edge * low / 100).cast("long").alias("low"), F.floor(edge * high / 100).cast("long").alias("high"))
    nothing = F.struct(F.lit(1).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
    windows = best.filter("positive_score >= 0").groupBy("anchor_id").agg(*[F.max(F.when(F.col("window") == w, window)).alias(f"w{w}") for w in range(positives)]) \
        .select(F.col("anchor_id").alias("vec_id"), F.array(*[F.coalesce(f"w{w}", nothing) for w in range(positives)]).alias("windows"))
    found = best_in_windows(anchors.join(windows, "vec_id"), placed, top, False, negatives)
    return found.select("anchor_id", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")) \
        .join(best, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
