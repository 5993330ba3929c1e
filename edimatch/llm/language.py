"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords, runs of 3 and of 5 bytes
hashed to a table of fixed size. A linear layer turns the average into one score per
language. Both are trained together by stochastic gradient descent on a bounded
sample of labelled texts, until a part of the sample kept aside shows no more progress.
The scores are calibrated on that part, so that a score of 0.9 is right about nine times
in ten, and texts below a chosen score can be rejected.

For use, embeddings and linear layer are multiplied into one table with a number per
subword and language, so a text costs one look-up per byte and subword length.

Missing texts and texts without a letter are `und`, with score 0. Only languages
that occur in the sample are predicted; without any, all texts are `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.llm import softmax_training
from edimatch.llm.bytes_hash import RunningHash, ascii_lower, small_slices, text_buffer
from edimatch.llm.tables import DOCUMENTS, read_table

UNKNOWN = "und"
SUBWORDS = (3, 5)
TABLE_BITS = 16
SAMPLE_PER_LANGUAGE = 600
MIN_SCORE = 0.35


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length: the table row of every subword, and the text it is from."""
    data, offsets = text_buffer(texts)
    running = RunningHash(ascii_lower(data))
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for size in SUBWORDS:
        rows = (running.windows(size) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        within = text[:len(rows)] == text[len(text) - len(rows):]
        yield rows[within], text[:len(rows)][within]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # (subword rows, languages)
    bias: np.ndarray
    sharpness: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros((len(texts), len(self.languages)), np.float64), np.zeros(len(texts))
        for rows, text in subwords(texts):
            found = np.bincount(text, minlength=len(texts))
            count += found
            filled = np.flatnonzero(found)
            if len(filled):
                total[filled] += np.add.reduceat(self.table[rows], (np.cumsum(found) - found)[filled], axis=0)
        return total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return softmax_training.softmax(self.sharpness * self.logits(texts))


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Train on labelled texts; each fifth one only measures progress and calibrates the scores."""
    languages = sorted(set(labels))
    features = []
    for text in texts:
        rows, counts = np.unique(np.concatenate([r for r, _ in subwords(pa.array([text]))] or [[]]), return_counts=True)
        features.append((rows.astype(np.int64), (counts / max(1, counts.sum())).astype(np.float64)))
    learnt = softmax_training.train(features, np.searchsorted(languages, labels), len(languages), 1 << TABLE_BITS)
    return LanguageModel(languages, learnt.table, learnt.bias, learnt.sharpness)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on about ``per_language`` whole texts of each language.

    ``labelled`` has doc_id, text and lang; rows without text or language are left
    out. The sample is chosen by a hash of doc_id and stays the same on a rerun.
    """
    usable = labelled.filter("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 0), np.float32), np.zeros(0))
    limits = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = usable.filter(draw < limits[F.col("lang")]).select("doc_id", "lang", "text").toPandas().sort_values(["doc_id", "lang", "text"])
    return fit(sample.text.tolist(), sample.lang.tolist())


def language(model: LanguageModel, text: Column) -> Column:
    """(lang_pred, score) of a text column."""
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [model.probabilities(b.column("text")) for b in small_slices([pa.record_batch({"text": texts})], "text")]
        found = np.concatenate(parts) if parts else np.zeros((0, len(model.languages)))
        names = pa.array(model.languages, pa.string()).take(pa.array(found.argmax(axis=1)))
        return pa.StructArray.from_arrays([names, pa.array(found.max(axis=1))], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those with a known one."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), language(model, F.col("text")).alias("found")) \
        .select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without texts whose language can't be told with ``min_score``; all columns are kept.

    If no text has a known language, nothing can be learnt and no text be rejected: all stay.
    """
    model = train(docs.select("doc_id", "text", "lang"))
    return docs.filter(language(model, F.col("text"))["score"] >= min_score) if model.languages else docs
