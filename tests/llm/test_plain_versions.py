"""Text operators against plain versions that follow their definition step by step."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from edimatch.llm import order_minhash, packing, personal_data, sharding, simhash
from edimatch.llm.bytes_hash import NOT_SPACE, Words, mixed

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the test: addresses and numbers of the kinds that the operator looks for, some of them invalid.
PERSONAL = "Write to ann.b@mail.example.org, cc ann@x or éric@post.example; host 10.0.255.7 not 300.1.2.3, " \
           "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +44 (20) 7946-0958 or +12."

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def _passes(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    return sorted((m.start(), k, m.end()) for k, (kind, form) in enumerate(FORMATS.items())
                  for m in re.finditer(form, text) if _passes(kind, m.group()))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*"0129+-. ()@a%é", "4111111111111111", "+4420", "10.0.", "a@b.c"]), max_size=30).map("".join))
def test_spans_by_format_equal_the_plain_patterns(text):
    assert sorted(map(tuple, personal_data.spans_by_format(text))) == plain_spans(text)


def test_every_document_is_searched_for_personal_data(spark, tmp_path):
    texts = [PERSONAL, None, "", "nothing here", "x" * 70_000 + " " + PERSONAL, PERSONAL]
    spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        written = ",".join(f"{list(FORMATS)[kind]}:{start}:{end}" for start, kind, end in spans)
        assert found[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest() and found[i].spans == written
        assert [found[i][f"n_{kind}"] for kind in FORMATS] == [sum(k == n for _, k, _ in spans) for n in range(4)]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents_equal_comparing_all(spark, tmp_path):
    base = "the quick brown fox jumps over the lazy dog and runs away from Every hunter in the Wide green forest " * 12
    texts = [base, base.upper(), base + "again", None, "", " \t", "one", "One", "two words", base.replace("lazy", "idle", 1), base[::-1], "Été chaud"]
    spark.createDataFrame([(i * 3, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    component = {i: i for i in prints}
    for _ in prints:
        component = {a: min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_documents(spark, str(tmp_path)).collect()}
    assert found == {i: (f"{prints[i]:016x}", component[i]) for i in prints}


def plain_best_fit(lengths: list[int], capacities: list[int]):
    """Look through all open sequences for the fullest one that has room."""
    bins, placed, left = [], [], sum(lengths)
    for length in lengths:
        fitting = [(b["room"], i) for i, b in enumerate(bins) if b["room"] >= length]
        if not fitting:
            size = min((c for c in capacities if c >= length), key=lambda c: (packing.cost(c) / min(c, left), c))
            bins.append({"room": size, "used": 0})
            fitting = [(size, len(bins) - 1)]
        chosen = min(fitting)[1]
        placed.append((chosen, bins[chosen]["used"]))
        bins[chosen]["room"] -= length
        bins[chosen]["used"] += length
        left -= length
    return placed, [min(c for c in capacities if c >= b["used"]) for b in bins]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80), st.sets(st.integers(1, 64), max_size=3))
def test_best_fit_equals_looking_through_all_sequences(lengths, capacities):
    lengths, capacities = sorted(lengths, reverse=True), sorted({*capacities, 64})
    where, position, sizes = packing.best_fit(lengths, capacities)
    assert (list(zip(where, position)), sizes) == plain_best_fit(lengths, capacities)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=40))
def test_differencing_two_shards_leaves_the_difference_of_the_plain_rule(sizes):
    """With two shards the method is: replace the two largest numbers by their difference, until one is left."""
    rest = sorted(sizes)
    while len(rest) > 1:
        rest = sorted([*rest[:-2], rest[-1] - rest[-2]])
    shards = [0, 0]
    for size, dealt in zip(sizes, sharding.difference([[size, 0] for size in sizes])):
        shards[dealt[0]] += size
    assert abs(shards[0] - shards[1]) == rest[0]


def test_every_document_has_its_place_in_a_shard(spark, tmp_path):
    texts = ["t" * (i * 37 % 400) for i in range(600)] + [None, "", "é"] + ["copy"] * 200
    spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.sharded_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == \
        {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    in_shard, shard_bytes, shard_of = Counter(r.shard for r in rows), Counter(), {}
    for r in rows:
        shard_bytes[r.shard] += r["size"]
        assert shard_of.setdefault(texts[r.doc_id], r.shard) == r.shard
    assert {(r.shard, r.slot) for r in rows} == {(s, n) for s in range(24) for n in range(in_shard[s])}
    assert max(shard_bytes.values()) - min(shard_bytes.values()) < 0.02 * max(shard_bytes.values())


def plain_sketches(text: str, count: int) -> list[int]:
    """Number the word pairs by occurrence, take the two lowest by each ranking and hash them in text order."""
    one = lambda value: int(mixed(np.array([value & (2 ** 64 - 1)], np.uint64))[0])
    words = [int(h) for h in Words(pa.array([text]), NOT_SPACE).hashes]
    pairs = [one(one(a) + b) for a, b in zip(words, words[1:])] or [one(one(w) + 1) for w in words]
    seen, numbered = Counter(), []
    for pair in pairs:
        numbered.append(one(pair + seen[pair] * 0x9E3779B97F4A7C15))
        seen[pair] += 1
    factors = np.random.default_rng(order_minhash.SKETCHES).integers(0, 1 << 63, count, dtype=np.uint64)
    result = []
    for i, factor in enumerate(factors):
        rank = lambda at: (numbered[at] * (2 * int(factor) + 1) % 2 ** 64 >> order_minhash.PLACE_BITS, at)
        lowest = sorted(sorted(range(len(numbered)), key=rank)[:2])
        result.append(one(one(numbered[lowest[0]]) + numbered[lowest[-1]] + i) >> 48 if numbered else 0)
    return result


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "été", "long-word"]), max_size=25).map(" ".join), min_size=1, max_size=4))
def test_order_fingerprints_equal_a_plain_version(texts):
    assert order_minhash.sketches(pa.array(texts), 8).tolist() == [plain_sketches(t, 8) for t in texts]
