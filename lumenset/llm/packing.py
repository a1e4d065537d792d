"""Packing of documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest. Each goes into the open sequence that it fills
best. When none has room, a new one is opened, of the length that is expected to stay emptiest the
least once shorter pieces have filled it. In the end each sequence is cut down to the least permitted
length that holds its contents. Documents longer than the longest sequence are split, never cut off.

Documents are dealt into groups of bounded size by a hash, and each group is packed by itself, so
tasks need the same memory at any scale. Rows that repeat are packed each on its own. Documents
without words, null texts included, take no place and are in no sequence.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenset.llm.words import count_words, text_words
from lumenset.session import ship_package, stored

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Pieces packed together, on average.
GROUP_PIECES = 20_000
#: Shorter pieces tried when the filling of a new sequence is estimated.
LOOKAHEAD = 6

PACKED = "sequence_id long, capacity int, place int, doc_id long, start long, words int"


def _expected_gap(room: int, shorter: list[int], low: int) -> int:
    """Room left when the largest pieces that fit are put in; ``shorter`` holds negative sizes, ascending."""
    for _ in range(LOOKAHEAD):
        low = bisect_left(shorter, -room, low)
        if low == len(shorter) or not room:
            break
        room += shorter[low]
        low += 1
    return room


def pack_sizes(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray]:
    """The number of the sequence of each size, and the length of each sequence."""
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    shorter = (-sizes[order]).tolist()
    sequence = np.zeros(len(sizes), np.int64)
    gaps: list[tuple[int, int]] = []
    used: list[int] = []
    for k, (item, size) in enumerate(zip(order, shorter, strict=True)):
        size = -size
        at = bisect_left(gaps, (size, -1))
        if at < len(gaps):
            gap, number = gaps.pop(at)
        else:
            fits = [n for n in lengths if n >= size]
            gap = min(fits, key=lambda n: (_expected_gap(n - size, shorter, k + 1) / n, -n))
            number = len(used)
            used.append(0)
        sequence[item] = number
        used[number] += size
        if gap > size:
            insort(gaps, (gap - size, number))
    return sequence, np.asarray(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Sequences for ``docs`` (doc_id, size): one row per piece.

    ``capacity`` is the length of the sequence, ``place`` the number of words in it before the piece,
    and ``start`` the number of the document's words before the piece. Other columns of ``docs`` go
    along; they must not be null.
    """
    ship_package(docs.sparkSession)
    longest = max(lengths)
    others = [field for field in docs.schema if field.name not in ("doc_id", "size")]
    names = [field.name for field in others]
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long")))
    pieces = docs.where("size > 0").select("doc_id", "size", *names, starts.alias("start"))
    pieces = pieces.select("doc_id", "start", *names, F.least(F.col("size") - F.col("start"), F.lit(longest)).cast("int").alias("words"))
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pack-pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    group = F.pmod(F.xxhash64("doc_id", "start", "row"), F.lit(groups))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["words", "doc_id", "start", "row"], ignore_index=True)
        sequence, capacity = pack_sizes(rows["words"].to_numpy(), lengths)
        rows["capacity"] = capacity[sequence]
        rows["sequence_id"] = rows["group"] * 2**32 + sequence
        rows["place"] = rows.groupby("sequence_id")["words"].cumsum() - rows["words"]
        return rows[["sequence_id", "capacity", "place", "doc_id", "start", "words", *names]].astype({"doc_id": "Int64"})

    schema = ", ".join([PACKED, *(f"{field.name} {field.dataType.simpleString()}" for field in others)])
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack_group, schema)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Training sequences for all words of ``docs`` (doc_id, text)."""
    return pack(docs.select("doc_id", count_words(F.col("text")).alias("size")))


def packed_texts(docs: DataFrame) -> DataFrame:
    """`pack_documents` with each piece's ``text``: whole documents as they are, parts with single spaces.

    ``docs`` has columns ``doc_id`` and ``text``. Rows that repeat an id are told apart. Sequences are
    made from sizes alone; then each text is moved once, to all places of its pieces, however often the
    document is repeated.
    """
    longest = max(LENGTHS)
    # Two hashes of id and text name the text. Rows with equal names have the same pieces.
    names = {"name": F.xxhash64("doc_id", "text"), "other_name": F.xxhash64(F.lit(1), "doc_id", "text")}
    rows = docs.select("doc_id", "text", count_words(F.col("text")).alias("size")).where("size > 0").withColumns(names)
    placed = pack(rows.select(F.monotonically_increasing_id().alias("doc_id"), "size", *names)).drop("doc_id")

    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long"))
    # The words are an argument of the inner function, so a long text is split once, not for each piece.
    cut = F.transform(F.array(text_words(F.col("text"))), lambda words: F.transform(starts, lambda s: F.array_join(F.slice(words, s.cast("int") + 1, longest), " ")))
    parts = F.when(F.col("size") <= longest, F.array("text")).otherwise(cut[0])
    pieces = rows.select("doc_id", *names, F.posexplode(parts).alias("number", "text"))
    pieces = pieces.withColumn("start", F.col("number").cast("long") * longest).drop("number")
    key = [*names, "start"]
    return placed.join(pieces.dropDuplicates(key), key).select("sequence_id", "capacity", "place", "doc_id", "start", "words", "text")
