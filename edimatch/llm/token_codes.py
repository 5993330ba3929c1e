"""Token ids in files that give any single token without decoding a block.

Ids are stored as directly addressable codes. Each id is cut into chunks of 8 bits.
Level 0 holds the lowest chunk of every id, and one bit per id tells whether it
goes on. Level 1 holds the next chunk of those that do, and so on. The place of an
id in the next level is the number of set bits before it, which a directory of
counts per 512 bits gives in one step. Frequent tokens have small ids in most
vocabularies and take one byte.

A file holds whole documents in ascending doc_id order:

    magic "DACIDS01"; documents n, tokens t, levels (uint64 each)
    doc ids (int64 x n); first token of each document, and t (uint64 x (n + 1))
    per level: chunks m (uint64), chunks (uint8 x m), continuation bits
    (uint8 x ceil(m / 8), lowest bit first), counts of set bits before each
    512 bits (uint64 x ceil(m / 512))

All numbers are little-endian. Each task writes its files under names of its own
and reports them; only reported files belong to the data, so a task that was lost
or ran twice leaves no trace in it.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edimatch.llm.tables import DOCUMENTS, read_table, stored
from edimatch.session import fresh_dir

MAGIC = b"DACIDS01"
END_ID = 1
FILE_TOKENS = 4_000_000
RANK_BITS = 512
CACHED_WORDS = 500_000


# -- encoding texts

class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    The vocabulary drops white space and splits the rest into words before it merges
    characters, so a word has the same ids wherever it stands. Texts with characters
    whose normal form or lower case needs care, or with a special token's spelling,
    go to the library whole.
    """

    _UNUSUAL = re.compile(r"[^\x20-\x7e\n\r\t¡-įı-ž]|<\|")
    #: The words the vocabulary file names in its split pattern.
    _WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers

        self._library = Tokenizer.from_file(path)
        self._of_words = Tokenizer.from_file(path)  # for words that are in normal form already
        self._of_words.normalizer = normalizers.Sequence([])
        ends = [i for token, i in self._library.get_vocab().items() if token.endswith("</w>")]
        self._ends_word = np.zeros(self._library.get_vocab_size(), bool)
        self._ends_word[ends] = True
        self._words: dict[str, bytes] = {}
        self._runs: dict[str, bytes] = {}  # of characters without white space

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._UNUSUAL.search(text):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        runs, known = text.lower().split(), self._runs
        try:
            return b"".join([known[r] for r in runs])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
                self._words.clear()
            self._learn({r for r in runs if r not in known})
        return b"".join([known[r] for r in runs])

    def _learn(self, runs: set[str]) -> None:
        parts = {run: self._WORDS.findall(run) for run in runs}
        if new := list({w for words in parts.values() for w in words if w not in self._words}):
            ids = np.array(self._of_words.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            cuts = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
            raw = ids.tobytes()
            self._words.update((w, raw[a:b]) for w, a, b in zip(new, [0, *cuts.tolist()], cuts.tolist(), strict=False))
        self._runs.update((run, b"".join([self._words[w] for w in words])) for run, words in parts.items())


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


# -- the file format

def pack(doc_ids: list[int], documents: list[bytes]) -> bytes:
    """The file that holds these documents' ids."""
    sizes = np.array([len(d) // 4 for d in documents], np.uint64)
    rest, levels = np.frombuffer(b"".join(documents), "<u4"), []
    while len(rest) or not levels:
        more = rest > 255
        ranks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint64) if len(more) else np.zeros(0, np.uint64)
        levels += [np.array([len(rest)], "<u8"), (rest & 255).astype(np.uint8), np.packbits(more, bitorder="little"),
                   (np.cumsum(ranks) - ranks).astype("<u8")]
        rest = rest[more] >> 8
    head = np.array([len(doc_ids), sizes.sum(), len(levels) // 4], "<u8")
    index = np.concatenate([[0], np.cumsum(sizes)]).astype("<u8")
    return b"".join([MAGIC, *(x.tobytes() for x in (head, np.array(doc_ids, "<i8"), index, *levels))])


class TokenFile:
    """Random access to the tokens of an open file; only the bytes asked for are read."""

    def __init__(self, file):
        self._file = file
        if self._read(0, 1, "S8")[0] != MAGIC:
            raise ValueError("not a token file")
        docs, self.tokens, levels = self._read(8, 3, "<u8").tolist()
        self.doc_ids = self._read(32, docs, "<i8")
        self.first = self._read(32 + 8 * docs, docs + 1, "<u8").astype(np.int64)
        at, self._levels = 40 + 16 * docs, []
        for _ in range(levels):
            size = int(self._read(at, 1, "<u8")[0])
            bits = at + 8 + size
            ranks = bits + -(-size // 8)
            self._levels.append((size, at + 8, bits, ranks))
            at = ranks + 8 * -(-size // RANK_BITS)

    def _read(self, at: int, count: int, kind: str) -> np.ndarray:
        self._file.seek(at)
        return np.frombuffer(self._file.read(count * np.dtype(kind).itemsize), kind)

    def token(self, at: int) -> int:
        """The id of token ``at``: a chunk, a bit and a count per level."""
        value = 0
        for depth, (_, chunks, bits, ranks) in enumerate(self._levels):
            value |= int(self._read(chunks + at, 1, "u1")[0]) << 8 * depth
            block = at // RANK_BITS
            before = self._read(bits + block * RANK_BITS // 8, at // 8 - block * RANK_BITS // 8 + 1, "u1")
            flags = np.unpackbits(before, bitorder="little")[:at % RANK_BITS + 1]
            if not flags[-1]:
                break
            at = int(self._read(ranks + 8 * block, 1, "<u8")[0]) + int(flags[:-1].sum())
        return value

    def all_tokens(self) -> np.ndarray:
        values, where = np.zeros(self.tokens, "<u4"), np.arange(self.tokens)
        for depth, (size, chunks, bits, _) in enumerate(self._levels):
            values[where] |= self._read(chunks, size, "u1").astype(np.uint32) << np.uint32(8 * depth)
            where = where[np.unpackbits(self._read(bits, -(-size // 8), "u1"), count=size, bitorder="little").astype(bool)]
        return values


# -- jobs

def write_token_files(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Encode ``text`` of all documents into files below ``folder``.

    Returns the stored list of files: path, first_doc_id, n_tokens, and the number
    of tokens in all files before it. A missing text has only the end id.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer(vocabulary).encode, np.array([END_ID], "<u4").tobytes()
        ids, held, size = [], [], 0

        def flush() -> pa.RecordBatch:
            store, where = fs.FileSystem.from_uri(folder)
            name = f"{uuid.uuid4().hex}.dac"
            store.create_dir(where)
            with store.open_output_stream(f"{where}/{name}") as out:
                out.write(pack(ids, held))
            return pa.record_batch({"path": [f"{folder}/{name}"], "first_doc_id": [ids[0]], "n_tokens": [size // 4]})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = encode(text.as_py() or "") + end
                ids.append(doc_id)
                held.append(found)
                size += len(found)
                if size >= 4 * FILE_TOKENS:
                    yield flush()
                    ids, held, size = [], [], 0
        if ids:
            yield flush()

    files = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(write, "path string, first_doc_id long, n_tokens long")
    # One row per file of millions of tokens, so this one ordered sum stays small.
    before = Window.orderBy("first_doc_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    return stored(stored(files, "token-files").withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))),
                  "token-index")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document: doc_id, start, n_tokens and the CRC-32 of its ids, read from the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, where = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(where) as source:
                    file = TokenFile(io.BytesIO(source.read()))
                tokens = file.all_tokens()
                yield pa.record_batch({
                    "doc_id": pa.array(file.doc_ids), "start": pa.array(file.first[:-1] + row["before"]),
                    "n_tokens": pa.array(np.diff(file.first)),
                    "ids_crc32": pa.array([zlib.crc32(tokens[a:b]) for a, b in zip(file.first, file.first[1:])], pa.int64())})

    many = files.sparkSession.sparkContext.defaultParallelism * 4
    return files.repartition(many).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents' token ids to files, then report from the files where each document lies."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_table(spark, tables_dir, DOCUMENTS), vocabulary, fresh_dir(spark, "tokens"))
    return read_token_files(files)
