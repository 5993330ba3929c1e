"""Personal data by fixed formats, and further identifiers by the words they follow.

E-mail addresses, IP addresses, card numbers and phone numbers are found by format.
Other identifiers (customer numbers, keys, unusual phone numbers) have no common
format but often stand in the same places. They are found by bootstrapping:

1. The identifiers found so far are the seeds. The two words before a seed are a
   lexical pattern.
2. Spark counts over all documents how often each pattern is followed by a seed, by
   another candidate (a run of six characters or more with a digit) and by
   anything at all. A pattern's confidence is the share of seeds among seeds and
   ordinary words, so a pattern like "in the" gets next to none.
3. Candidates after a confident pattern join the seeds, and the graph of patterns
   and identifiers is scored again. Patterns need several different seeds.

This repeats until no further pattern becomes confident. Candidates after a confident
pattern are reported as `other`. Spans found by format always stay. Positions are code
points, the end is exclusive. Missing and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.llm.bytes_hash import NOT_SPACE, Words, mixed, small_slices
from edimatch.llm.tables import DOCUMENTS, read_table, stored

KINDS = ("email", "ip", "card", "phone", "other")
MIN_CONFIDENCE = 0.8
MIN_SEEDS = 5
_BITMAP_BITS = 22

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_CANDIDATE = re.compile(r"(?<!\S)(?=[^\s0-9]*+[0-9])\S{6,}")
_ANY = re.compile("[0-9@]")

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def spans_by_format(text: str) -> list[Span]:
    """E-mail, IP, card and phone spans, ordered by start and kind."""
    if not _ANY.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _pairs(words: Words) -> np.ndarray:
    """For each word but the last two of a batch: the hash of it and its follower."""
    return mixed(words.hashes[:-2] * np.uint64(3) + words.hashes[1:-1])


def occurrences(text: str, spans: list[Span]) -> list[dict]:
    """Seeds and candidates of a text that follow two words, with pattern and value as hashes."""
    if not _ANY.search(text):
        return []
    places = [(a, b, True) for a, _, b in spans]
    for m in _CANDIDATE.finditer(text):
        value = m[0].rstrip(".,;:!?)\"'")
        start = m.end() - len(m[0].lstrip("(\"'"))
        if len(value) >= 6 and not any(a < m.start() + len(value) and start < b for a, _, b in spans):
            places.append((start, m.start() + len(value), False))
    if not places:
        return []
    words = Words(pa.array([text]), NOT_SPACE)
    pairs, starts = _pairs(words), words.starts
    found = []
    for start, end, seed in places:
        at = int(np.searchsorted(starts, len(text[:start].encode()), side="right")) - 1
        if at >= 2:
            value = int(Words(pa.array(["".join(text[start:end].split())]), NOT_SPACE).hashes[0])
            found.append({"start": start, "end": end, "seed": seed, "pattern": int(pairs[at - 2:at - 1].view(np.int64)[0]),
                          "value": int(np.uint64(value).view(np.int64))})
    return found


_FOUND = "doc_id long, spans array<struct<start:int,kind:int,end:int>>, " \
         "places array<struct<start:int,end:int,seed:boolean,pattern:long,value:long>>"


def _found_by_format(docs: DataFrame) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
                        ("places", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()),
                                                       ("pattern", pa.int64()), ("value", pa.int64())])))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", 1 << 23):
            texts = [t.as_py() or "" for t in batch.column("text")]
            spans = [spans_by_format(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([[dict(zip(("start", "kind", "end"), s)) for s in own] for own in spans], schema.field(1).type),
                pa.array([occurrences(t, own) for t, own in zip(texts, spans)], schema.field(2).type)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(find, _FOUND)


def _pattern_totals(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, total): how often each pattern is followed by any word, over all documents.

    Tasks get a bitmap of fixed size that holds the patterns' hashes; what passes it
    by chance falls out in the final join.
    """
    slot = F.shiftrightunsigned("pattern", 64 - _BITMAP_BITS)
    bits = np.zeros(1 << _BITMAP_BITS, bool)
    bits[[r.slot for r in patterns.select(slot.alias("slot")).distinct().toLocalIterator()]] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in small_slices(batches, "text"):
            words = Words(batch.column("text"), NOT_SPACE)
            if len(words.hashes) < 3:
                continue
            pairs, text = _pairs(words), np.repeat(np.arange(len(batch)), np.diff(words.first))
            pairs = pairs[(text[:-2] == text[2:]) & wanted[pairs >> np.uint64(64 - _BITMAP_BITS)]]
            found, totals = np.unique(pairs, return_counts=True)
            yield pa.record_batch({"pattern": found.view(np.int64), "total": totals})

    return docs.select("text").mapInArrow(count, "pattern long, total long").groupBy("pattern").agg(F.sum("total").alias("total")) \
        .join(patterns, "pattern")


def confident_patterns(docs: DataFrame, places: DataFrame) -> DataFrame | None:
    """Patterns that identifiers follow; ``places`` has pattern, value and seed per occurrence."""
    graph = stored(places.groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("times")), "pattern-graph")
    # A pattern that can't gather enough different identifiers in any round needs no count.
    usable = stored(graph.groupBy("pattern").agg(F.count("*").alias("values"), F.max("seed").alias("seeded"), F.sum("times").alias("candidates"))
                    .filter(F.col("values") >= MIN_SEEDS).select("pattern", "candidates"), "patterns")
    if usable.isEmpty():
        return None
    totals = stored(_pattern_totals(docs, usable), "pattern-totals").withColumn("ordinary", F.greatest(F.lit(0), F.col("total") - F.col("candidates")))
    edges = graph.join(totals.select("pattern", "ordinary"), "pattern")
    known = graph.filter("seed").select("value").distinct()
    patterns = 0
    while True:
        scored = edges.join(known, "value").groupBy("pattern").agg(
            F.count("*").alias("seeds"), (F.sum("times") / (F.sum("times") + F.first("ordinary"))).alias("confidence"))
        confident = stored(scored.filter((F.col("seeds") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE)).select("pattern"), "confident-patterns")
        # More known identifiers never make a pattern less confident, so an equal number means the same patterns.
        before, patterns = patterns, confident.count()
        if patterns == before:
            return confident
        known = stored(known.union(edges.join(confident, "pattern").select("value")).distinct(), "known-identifiers")


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, spans (by format) and more (by context) of every document; structs of start, kind and end."""
    found = stored(_found_by_format(docs), "personal-data")
    places = found.select("doc_id", F.explode("places").alias("p")).select("doc_id", "p.*")
    patterns = confident_patterns(docs, places)
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    if patterns is None:
        return found.select("doc_id", "spans", none.alias("more"))
    kind = F.lit(KINDS.index("other"))
    more = places.filter("not seed").join(patterns, "pattern").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", kind.alias("kind"), "end"))).alias("more"))
    return found.join(more, "doc_id", "left").select("doc_id", "spans", F.coalesce("more", none).alias("more"))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by format, and all spans as kind:start:end."""
    found = personal_data(read_table(spark, tables_dir, DOCUMENTS))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
                        _written(F.sort_array(F.concat("spans", "more"))).alias("spans"))


def masked(text: str, more: list[dict]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; the first of overlapping spans counts."""
    parts, done = [], 0
    for start, kind, end in sorted({*spans_by_format(text), *((s["start"], s["kind"], s["end"]) for s in more)}):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in text replaced by its kind, and n_chars to match; all rows and columns are kept."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array, more: pa.Array) -> pa.Array:
        return pa.array([None if t is None else masked(t, m or []) for t, m in zip(texts.to_pylist(), more.to_pylist())], pa.string())

    extra = personal_data(docs).filter("size(more) > 0").select("doc_id", "more").dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(extra, "doc_id", "left").select("row", mask("row.text", "more").alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.char_length("masked").cast("long")}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
