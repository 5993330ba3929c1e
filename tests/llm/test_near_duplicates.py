"""SimHash fingerprints, their links, and language and benchmark filters on documents built here."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from edimatch.llm import decontamination, language, simhash
from edimatch.llm.bytes_hash import Words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _more string"


def documents(spark, texts):
    """A documents table with a column more than the operators know."""
    return spark.createDataFrame([(i, t, None, "s", None, "x") for i, t in texts], SCHEMA)


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split() if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a B c", "one two three four five", "é É ü " * 400, "x " * 300])
def test_fingerprint_equals_bitwise_majority(text):
    found = simhash.majority_bits(simhash.shingle_hashes(text.encode() if text is not None else None))
    assert found == plain_fingerprint(text)


@pytest.mark.parametrize("bits", [9, 24, 40])
def test_followed_links_connect_what_compared_links_connect(bits):
    rng = np.random.default_rng(bits)
    prints = np.unique(rng.integers(0, 1 << bits, 1500, dtype=np.uint64))

    def parts(links):
        return len(prints) - len(simhash._forest(*np.array(links, np.uint64).reshape(-1, 2).T))

    assert parts(simhash._followed_links(prints, 4)) == parts(simhash._compared_links(np.zeros(len(prints), np.int64), prints, 4))


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(3)
    prints = [0, (1 << 64) - 1]
    for _ in range(60):  # chains of fingerprints a few bits apart, and lone ones
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            prints.append(at)
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                at ^= 1 << bit
    parent = {p: p for p in prints}

    def root(p):
        return p if parent[p] == p else root(parent[p])

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4:
                parent[root(a)] = root(b)
    signed = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fp long")
    links = {(int(np.int64(r.a).view(np.uint64)), int(np.int64(r.b).view(np.uint64))) for r in simhash.near_fingerprints(signed, "fp").collect()}
    assert links and all(0 < (a ^ b).bit_count() <= 4 for a, b in links)
    linked = {p: p for p in prints}

    def group(p):
        return p if linked[p] == p else group(linked[p])

    for a, b in links:
        linked[group(a)] = group(b)
    assert len({group(p) for p in prints}) == len({root(p) for p in prints})


def test_large_groups_are_connected_without_comparing_all_pairs(monkeypatch):
    rng = np.random.default_rng(4)
    weak = np.sort(rng.choice(64, 14, replace=False)).astype(np.uint64)  # the bits in which copies of a template differ
    prints = ((np.arange(1 << 14, dtype=np.uint64)[:, None] >> np.arange(14, dtype=np.uint64) & np.uint64(1)) << weak).sum(axis=1, dtype=np.uint64)
    far = np.uint64(((1 << 64) - 1) ^ int(prints[-1]))
    prints = np.concatenate([prints, prints[:1] ^ far])
    compared, count = [], np.bitwise_count
    monkeypatch.setattr(simhash.np, "bitwise_count", lambda x: compared.append(x.size) or count(x))
    links = np.array(simhash._links_within(np.zeros(len(prints), np.int64), prints, 4), np.uint64)
    assert len(links) == len(prints) - 2 and (count(links[:, 0] ^ links[:, 1]) <= 4).all()
    assert sum(compared) < len(prints) ** 2 / 100


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents(spark, [(5, text), (2, text), (9, text.upper()), (3, None), (4, ""), (7, "something else"), (7, "something else")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 7]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


ITEM = "which harbour lies north of the old lighthouse and who kept its lamp burning through the long winter of that year"


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        rng.choice([lambda: words.insert(at, "new"), lambda: words.__setitem__(at, "other"), lambda: words.pop(at)])()
    return words


def test_benchmark_passages_are_found_with_edits_and_clean_texts_are_not():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in range(2, 122)]
    passages = decontamination.Passages(list(range(len(items))), items)
    exact, changed = [], []
    for item in items:
        around = rng.choices(vocabulary, k=rng.randrange(90))
        exact.append(" ".join([*around, item.upper(), *around]))
        words = item.split()
        changed.append(" ".join([*around, *edited(words, len(words) // 10, rng), *around]))
    found = decontamination.find_passages(pa.array(exact), passages)
    assert all(found[i, i][0] == 0 for i in range(len(items)))
    found = decontamination.find_passages(pa.array(changed), passages)
    assert sum((i, i) in found for i in range(len(items))) >= 0.9 * len(items)
    clean = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(50)] + [None, "", "?!"]
    found = decontamination.find_passages(pa.array(clean), passages)
    assert all(len(items[i].split()) < 4 for _, i in found)


@pytest.mark.parametrize("part", ["start", "middle", "end", "all"])
@pytest.mark.parametrize("kind", ["replaced", "left out", "added"])
def test_every_passage_within_the_limit_is_found_wherever_its_edits_are(part, kind):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(5000)]
    items = [rng.choices(vocabulary, k=n) for n in range(1, 140)]
    passages = decontamination.Passages(list(range(len(items))), [" ".join(i) for i in items])
    texts = []
    for item in items:
        n, edits = len(item), len(item) // 5
        first = {"start": 0, "middle": (n - edits) // 2, "end": n - edits}.get(part)
        harmed = set(rng.sample(range(n), edits) if part == "all" else range(first, first + edits))
        changed = [{"replaced": "new", "left out": "", "added": f"new {w}"}[kind] if i in harmed else w for i, w in enumerate(item)]
        texts.append(" ".join([*rng.choices(vocabulary, k=rng.randrange(40)), *changed, *rng.choices(vocabulary, k=40)]))
    found = decontamination.find_passages(pa.array(texts), passages)
    assert [i for i in range(len(items)) if (i, i) not in found] == []


@pytest.mark.parametrize("item, text", [
    ("北方的灯塔在哪个港口旁边", "他问道北方的灯塔在哪个港口旁边然后离开了"),
    ("北方的灯塔,在哪个港口旁边?", "他问道：「北方的灯塔，在哪个港口旁边？」"),
    ("ふるい灯台はどの港のきたにありますか", "それではふるい灯台はどの港のきたにありますかと聞いた"),
    ("ประภาคารเก่าอยู่ที่ไหน", "เขาถามว่าประภาคารเก่าอยู่ที่ไหนแล้วก็ไป"),
    ("où est le vieux phare", "Il dit «\u00a0où est le vieux\u202fphare\u00a0» – puis part"),
    ("पुराना प्रकाशस्तंभ कहाँ है", "उसने पूछा पुराना प्रकाशस्तंभ कहाँ है।")])
def test_passages_are_found_in_running_text_of_any_script(item, text):
    found = decontamination.find_passages(pa.array(["no such thing", text]), decontamination.Passages([1], [item]))
    assert {pair: run[0] for pair, run in found.items()} == {(1, 0): 0}


def test_words_of_mixed_scripts():
    texts = ["Añb-c 北方abc灯。", None, "ที่x", "か\u3099き", "é", "—", "\U00020000\U0001F600"]
    words = Words(pa.array(texts))
    data = "".join(t or "" for t in texts).encode()
    cut = [data[a:b].decode() for a, b in zip(words.starts, words.ends)]
    assert [cut[a:b] for a, b in zip(words.first, words.first[1:])] == [
        ["Añb", "c", "北", "方", "abc", "灯"], [], ["ที่", "x"], ["か\u3099", "き"], ["é"], [], ["\U00020000", "\U0001F600"]]


def test_nearest_run_equals_full_search():
    rng = random.Random(2)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    for _ in range(200):
        item, text = rng.choices(range(4), k=rng.randrange(1, 7)), rng.choices(range(4), k=rng.randrange(9))
        best = min(distance(item, text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1))
        found = decontamination.nearest_run(item, text, len(item))
        assert found[0] == best == distance(item, text[found[1]:found[2]])


def test_contaminated_documents_go_and_columns_stay(spark):
    docs = documents(spark, [(1, f"Before. {ITEM}? After."), (2, "nothing of it"), (3, None), (4, "")])
    benchmark = spark.createDataFrame([(8, ITEM), (8, ITEM), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, benchmark).distinct().collect()
    assert [(r.doc_id, r.item_id, r.edits, r.first_word) for r in found] == [(1, 8, 0, 1)]
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == ["doc_id", *[c for c in docs.columns if c != "doc_id"]] and kept.count() == 3
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0


#: Made-up words in three styles stand for languages.
SYLLABLES = {"aa": "ka lo mi tu re", "bb": "schu erk ein gst ach", "cc": "øy fjå lsk vær nge"}


def sentence(lang, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(words))


def test_languages_are_told_apart_on_texts_held_out(spark):
    rng = random.Random(4)
    rows = [(i, sentence(lang, rng, rng.randrange(3, 80)), lang) for i, lang in enumerate(rng.choices(sorted(SYLLABLES), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id % 4 <> 0"))
    held = docs.filter("doc_id % 4 = 0").select("lang", language.language(model, F.col("text")).alias("p")).select("lang", "p.*")
    assert held.filter("lang = lang_pred").count() >= 0.97 * held.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 + 5",), ("ka",)], "text string").select(language.language(model, F.col("text")).alias("p"))
    assert [r.p.lang_pred for r in odd.collect()][:3] == ["und"] * 3
    nothing = language.train(docs.limit(0))
    assert docs.select(language.language(nothing, F.col("text")).alias("p")).filter("p.lang_pred = 'und'").count() == 600


def test_crowded_keys_are_divided_without_losing_a_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 50)
    monkeypatch.setattr(simhash, "CROWD_SAMPLE", 1)
    rng, shared = np.random.default_rng(8), simhash._block_masks(4)[0]
    free = [i for i in range(64) if not shared >> i & 1]
    prints = rng.integers(0, 1 << 64, 2000, dtype=np.uint64) & np.uint64(~shared & (1 << 64) - 1)
    changed = prints[:200] ^ np.array([sum(1 << int(b) for b in rng.choice(free, 4, replace=False)) for _ in range(200)], np.uint64)
    rows = spark.createDataFrame([(int(p),) for p in np.concatenate([prints, changed]).view(np.int64)], "fp long")
    groups = {frozenset(map(int, (r.a, r.b))) for r in simhash.near_fingerprints(rows, "fp").collect()}
    expected = {frozenset(map(int, pair)) for pair in zip(prints[:200].view(np.int64), changed.view(np.int64))}
    assert expected <= groups and len(groups - expected) < 5
