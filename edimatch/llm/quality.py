"""Quality scores by supervised subword embeddings.

A text is the average of learnt vectors for its words, pairs of neighbouring words and
runs of 3 and of 5 bytes, all hashed to one table. Each of these kinds has the same weight, so
that a text of long words counts like one of short words. Upper and lower case and all
symbols matter. A word that repeats the one before it has a row of its own, whatever
the word. A linear softmax turns the average into the probability of good quality.

The model is trained on a bounded sample of labelled texts. The sample holds as many
texts of each class as it can up to the bound, and the scores are then set right for
how common the classes are among all labelled texts.

Missing and empty texts are scored like any other, by how common good quality is.
Without labels of both classes nothing can be learnt: all scores are then the share of
good texts among the labelled ones, 0.5 if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.llm.bytes_hash import NOT_SPACE, RunningHash, mixed, small_slices, text_buffer, word_ranges
from edimatch.llm.softmax_training import softmax, train
from edimatch.llm.tables import DOCUMENTS, read_table

RUNS = (3, 5)
TABLE_BITS = 17
SAMPLE_PER_CLASS = 1500
MIN_SCORE = 0.3


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and byte runs in turn: the table row of each, and the text it is from."""
    data, offsets = text_buffer(texts)
    running, text = RunningHash(data), np.repeat(np.arange(len(texts)), np.diff(offsets))
    shift = np.uint64(64 - TABLE_BITS)
    starts, ends, first = word_ranges(NOT_SPACE[data], offsets, np.zeros(0, np.int64))
    words, owner = running.ranges(starts, ends), np.repeat(np.arange(len(texts)), np.diff(first))
    yield (mixed(words + np.uint64(1)) >> shift).astype(np.int64), owner
    within = owner[1:] == owner[:-1]
    yield (mixed(words[1:] - words[:-1] + np.uint64(2))[within] >> shift).astype(np.int64), owner[1:][within]
    for size in RUNS:
        rows = (running.windows(size) >> shift).astype(np.int64)
        within = text[:len(rows)] == text[len(text) - len(rows):]
        yield rows[within], text[:len(rows)][within]


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # what each table row adds to the log odds of good quality
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        for rows, text in ngrams(texts):
            found = np.bincount(text, minlength=len(texts))
            total += np.bincount(text, self.weights[rows], len(texts)) / np.maximum(found, 1)
        return 1 / (1 + np.exp(-np.clip(total, -700, 700)))


def _features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    kinds = [rows for rows, _ in ngrams(pa.array([text], pa.string()))]
    rows = np.concatenate(kinds)
    shares = np.concatenate([np.full(len(k), 1 / len(kinds) / max(1, len(k))) for k in kinds])
    rows, place = np.unique(rows, return_inverse=True)
    return rows, np.bincount(place, shares, len(rows))


def fit(texts: list[str | None], good: list[int], totals: tuple[int, int]) -> QualityModel:
    """Learn from texts marked 1 (good) or 0; ``totals`` counts both classes (0 first) among all labelled texts."""
    sampled = np.bincount(np.array(good, np.int64), minlength=2)
    if not sampled.all():
        share = (totals[1] + 1) / (sum(totals) + 2) if not sum(totals) else min(max(totals[1] / sum(totals), 1e-9), 1 - 1e-9)
        return QualityModel(np.zeros(1 << TABLE_BITS), float(np.log(share / (1 - share))))
    model = train([_features(t) for t in texts], np.array(good), 2, 1 << TABLE_BITS)
    kinds = 2 + len(RUNS)
    prior = np.log(totals[1] / sampled[1]) - np.log(totals[0] / sampled[0])
    return QualityModel(model.sharpness * (model.table[:, 1] - model.table[:, 0]).astype(np.float64) / kinds,
                        float(model.sharpness * (model.bias[1] - model.bias[0]) + prior))


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit a model on about ``per_class`` whole texts of each class.

    ``labels`` (doc_id, quality) marks texts of ``docs`` (doc_id, text); rows whose
    quality is neither 0 nor 1 are left out. The sample is chosen by a hash of doc_id
    and stays the same on a rerun. Only its texts are moved.
    """
    usable = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    totals = counts.get(0, 0), counts.get(1, 0)
    draw = F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    limit = F.when(F.col("quality") == 1, F.lit(per_class / max(totals[1], 1))).otherwise(F.lit(per_class / max(totals[0], 1)))
    sample = docs.select("doc_id", "text").join(F.broadcast(usable.filter(draw < limit)), "doc_id").collect()
    sample.sort(key=lambda r: (r.doc_id, r.text or "", r.quality))
    return fit([r.text for r in sample], [r.quality for r in sample], totals)


def quality(model: QualityModel, text: Column) -> Column:
    """The probability that a text is of good quality."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(b.column("text")) for b in small_slices([pa.record_batch({"text": texts})], "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))
    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
