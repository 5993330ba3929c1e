"""The conversation trie and hard negatives against brute-force versions; quality and language models on built texts."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edimatch.llm import conversation_trie, hard_negatives, language, quality

TURNS = "conv_id long, turn int, role string, text string, print string"


def plain_trie(rows, branches):
    conversations = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in conversations.items() if c is not None}
    base = {c: (b, h) for c, b, h in branches}
    whole = {c: own.get(base.get(c, (None, 0))[0], [])[:base.get(c, (None, 0))[1]] + own.get(c, [])[base.get(c, (None, 0))[1]:]
             for c in own.keys() | base.keys()}
    members = defaultdict(list)
    for c in sorted(whole):
        for depth in range(len(whole[c]) + 1):
            members[tuple(whole[c][:depth])].append(c)
    nodes = set()
    for top, convs in members.items():
        below = [n for n in members if n[:len(top)] == top]
        children = {n for n in members if n and n[:-1] == top}
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(whole[c]) == len(top))
        nodes.add((convs[0], len(top), members[top[:-1]][0] if top else None, len(convs), len(children), len(leaves), saved,
                   hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def made_up_turns(seed):
    """Chat turns made up for the test: few texts, so that many conversations begin alike."""
    rng = random.Random(seed)
    rows = [(c, t if rng.random() < 0.9 else None, rng.choice(["user", "assistant", None]), rng.choice(["hello there", "yes", "", None]), "x")
            for c in range(0, 40) for t in range(rng.choice([0, 1, 3, 6]))]
    rows += [(41, t, "user", f"word {t % 3}", None) for t in range(120)] + [(None, 1, "user", "lost", None)]
    return rows + rows[:5], [(c, c - c % 7, c % 4) for c in range(0, 42, 2)] + [(50, 41, 30), (51, 99, 2)]


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_a_plain_version(spark, seed):
    rows, branches = made_up_turns(seed)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that tasks cut the long conversation
    try:
        nodes = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame(branches, "conv_id long, base_id long, head_turns int")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = plain_trie(rows, branches)
    assert len(nodes) == len(expected) and {tuple(n) for n in nodes} == expected


def test_colliding_fingerprints_are_made_anew(spark, monkeypatch):
    class Draw:
        bases = [np.array([0, 0]), np.array([12345, 678910])]

        def integers(self, *_):
            return self.bases.pop(0)

    monkeypatch.setattr(conversation_trie.np.random, "default_rng", lambda seed: Draw())
    turns = [(c, t, "user", f"{c * t}", "") for c in range(5) for t in range(3)]
    nodes = conversation_trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([], "conv_id long, base_id long, head_turns int")).collect()
    assert {tuple(n) for n in nodes} == plain_trie(turns, []) and not Draw.bases


def test_no_conversations_no_nodes(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.prefix_trie(none, none.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(1).alias("head_turns"))).count() == 0


def plain_negatives(rows, positives=5, negatives=3):
    whole = sorted({(i, l, tuple(max(-1 << 21, min(1 << 21, math.floor(256 * x))) for x in v)) for i, v, l, *_ in rows
                    if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)})
    result = set()
    for anchor in {i for i, _, _ in whole if i % 5 == 0}:
        label, vector = min((l, v) for i, l, v in whole if i == anchor)
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in whole if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            result |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(window)}
    return result


@pytest.mark.parametrize("scale", [1, 3000])
def test_hard_negatives_equal_a_plain_version(spark, monkeypatch, scale):
    """Small blocks spread the rows over many tasks; large values leave the range of short floats."""
    for name, value in (("BLOCK_ROWS", (100, 100)), ("SAMPLE_ROWS", 20)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (scale * (centres[i % 6] + 0.1 * rng.normal(size=8))).tolist(), i % 6 if i % 4 else i % 3, "extra") for i in range(500)]
    rows += [(600 + i, rows[7][1], 1, "") for i in range(150)]  # a vector with many copies
    rows += [(800, None, 1, ""), (805, [1.0, None], 1, ""), (810, [float("nan")], 1, ""), (815, [float("inf")], 2, ""), (820, rows[3][1], None, ""),
             (825, [], 1, ""), (830, [0.5, 0.25], 2, ""), (835, [1e30] * 8, 2, ""), rows[0], rows[5]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, cell string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    expected = plain_negatives(rows)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_tree_skips_most_balls_if_vectors_form_clusters(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 64)
    rng = np.random.default_rng(6)
    rows = np.round(300 * np.repeat(rng.normal(size=(40, 16)), 100, axis=0) + 5 * rng.normal(size=(4000, 16))).astype(np.int64)
    longest, ids, labels = float(np.sqrt((rows ** 2).sum(axis=1).max())), np.arange(4000), np.zeros(4000, np.int64)
    search = hard_negatives.Search(ids[:50], labels[:50], rows[:50], np.tile([[[-(1 << 62), 1 << 62]]], (50, 1, 1)), True, 5, longest)
    scored, score = [], search.score
    monkeypatch.setattr(search, "score", lambda anchors, i, l, v: (scored.append(len(anchors) * len(v)), score(anchors, i, l, v)))
    search.descend(hard_negatives.cover_tree(rows, longest), ids, labels, rows)
    scores = rows[:50] @ rows.T
    scores[ids[:50], ids[:50]] = -(1 << 62)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert (search.found[0][2].reshape(50, 5) == best).all() and sum(scored) < 0.2 * 50 * 4000


def quality_texts(count):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abdeilnorstu") for _ in range(rng.randrange(2, 8)))
    for i in range(count):
        text = " ".join(word() for _ in range(rng.randrange(20, 80)))
        yield i, (text.upper() + "!!" if i % 6 == 1 else " ".join([word()] * 40) if i % 6 == 2 else text), int(i % 6 not in (1, 2))


def test_quality_of_unseen_texts(spark):
    rows = list(quality_texts(360))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(1000, None, ""), (1001, "", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, 9) for i, _, q in rows[:240]] + [(None, 1, 9), (3, None, 9), (4, 7, 9)], "doc_id long, quality int, text int")
    model = quality.learn(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality(model, F.col("text")).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.5) == q for i, _, q in rows[240:]]) > 0.95
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1
    alone = quality.learn(docs, labels.filter("quality = 1"))
    assert alone.scores(pa.array(["a", None])).min() > 0.99
    assert quality.learn(docs, labels.limit(0)).scores(pa.array(["a"])).tolist() == [0.5]


def test_language_is_learnt_from_few_texts(spark, sf001):
    found = language.document_languages(spark, sf001)
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").filter("lang is not null")
    right = found.filter("held_out and lang_pred <> 'und'").join(known, "doc_id").agg(F.avg(F.expr("int(lang_pred = lang)"))).first()[0]
    assert right >= 0.95


def test_corpus_without_languages_goes_through_the_pipeline(spark, tmp_path, monkeypatch):
    for name in ("documents", "benchmark"):
        rows = spark.createDataFrame([(i, t, None, "web", len(t)) for i, t, _ in quality_texts(30)], "doc_id long, text string, lang string, source string, n_chars long") \
            if name == "documents" else spark.createDataFrame([], "item_id long, text string")
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for label, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 30, label
