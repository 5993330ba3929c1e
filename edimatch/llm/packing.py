"""Pack documents into training sequences of several permitted lengths.

Within a share of the documents, the longest come first. Each goes into the open
sequence that it fills best. If none has room, a new one is opened in the length
that costs least per token it can hold, given what is still to be packed. At the
end every sequence shrinks to the shortest permitted length that holds its contents.

A sequence costs a fixed part, a part per token and a part that grows with the
square of its length, as attention does. Documents longer than the longest
sequence are cut into full sequences and a rest; nothing is dropped.

Documents are dealt to shares by a hash of their id. The number of shares follows
the total length, so a share stays small at any scale and its packing depends on
its documents alone. Missing and empty texts have one token, the end id. Repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.llm.tables import DOCUMENTS, read_table, stored
from edimatch.llm.token_codes import tokenizer

CAPACITIES = (512, 1024, 2048, 4096)
SEQUENCE_COST = 64
SQUARE_COST = 1 / 16384
SHARE_TOKENS = 4_000_000
PACKED = "doc_id long, piece int, first_token long, n_tokens int, sequence_id long, capacity int, position int"


def cost(capacity: int) -> float:
    return SEQUENCE_COST + capacity + SQUARE_COST * capacity ** 2


def best_fit(lengths: Sequence[int], capacities: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """(sequence of each item, its position there, capacity of each sequence); items in descending length."""
    capacities, left = sorted(capacities), sum(lengths)
    room: list[tuple[int, int]] = []  # (room, sequence) of those not full, in ascending order
    filled: list[int] = []
    where, position = [], []
    for length in lengths:
        at = bisect_left(room, (length, -1))
        if at < len(room):
            space, sequence = room.pop(at)
        else:
            fitting = [c for c in capacities if c >= length]
            space, sequence = min(fitting, key=lambda c: (cost(c) / min(c, left), c)), len(filled)
            filled.append(0)
        where.append(sequence)
        position.append(filled[sequence])
        filled[sequence] += length
        left -= length
        if space > length:
            insort(room, (space - length, sequence))
    return where, position, [capacities[bisect_left(capacities, n)] for n in filled]


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of each text with the end id."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = tokenizer(vocabulary).encode
        return pa.array([len(encode(t.as_py() or "")) // 4 + 1 for t in texts], pa.int64())
    return count(text)


def pack_documents(lengths: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Where each piece of each document goes, from (doc_id, n_tokens)."""
    longest = max(capacities)
    # Filtered after storing: a filter on a computed length would compute it twice.
    lengths = stored(lengths.select("doc_id", "n_tokens"), "lengths").filter("n_tokens > 0")
    total = lengths.agg(F.sum("n_tokens")).first()[0] or 0
    shares = -(-total // SHARE_TOKENS) or 1
    pieces = lengths.withColumn("piece", F.explode(F.sequence(F.lit(0), ((F.col("n_tokens") - 1) / longest).cast("int")))) \
        .withColumn("first_token", F.col("piece").cast("long") * longest) \
        .select("doc_id", "piece", "first_token", F.least(F.lit(longest), F.col("n_tokens") - F.col("first_token")).cast("int").alias("n_tokens"),
                F.pmod(F.xxhash64("doc_id"), F.lit(shares)).alias("share"))

    def pack(share: pd.DataFrame) -> pd.DataFrame:
        share = share.sort_values(["n_tokens", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        where, position, sizes = best_fit(share.n_tokens.tolist(), capacities)
        return share.assign(sequence_id=(share.share.iloc[0] << 24) + pd.Series(where, share.index), position=position,
                            capacity=[sizes[s] for s in where]).drop(columns="share")

    return pieces.groupBy("share").applyInPandas(pack, PACKED)


def packed_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The packing of documents by the tokens of their texts."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs.select("doc_id", token_count(F.col("text"), vocabulary).alias("n_tokens")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every document to training sequences."""
    return packed_texts(read_table(spark, tables_dir, DOCUMENTS))
