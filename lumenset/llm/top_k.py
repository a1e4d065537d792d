"""Exact nearest vectors by inner product, from a bit-sliced index.

Components count as whole numbers, floor(1024 * x). The rows are dealt into blocks. A block's index
holds, for each component and each of its higher bits, a bitmap over the rows. For a query, the bitmaps
are added up with bitmap arithmetic, weighted by the bits of the query's components. The sums' bitmaps,
read from the most significant down, give the k-th best sum and then all rows that the bits left out
could still lift above it; only those rows are scored exactly.

Queries are dealt into batches likewise, and each task takes one block and one batch, so its memory
doesn't grow with the table. Vectors that are null or hold null or non-finite components take no part.
Vectors of different lengths aren't compared. Equal scores go to the smaller id; rows that repeat an
id are candidates each. Queries that repeat an id and a vector are one query; an id with several
vectors gets a ranking for each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenset.session import ship_package

BEST = 10
UNIT = 1024
BLOCK_ROWS, BATCH_QUERIES = 8192, 2048
#: Low bits of each component that the index leaves out.
LEFT_OUT = 3


def _sum_slices(stacks: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Add bitmaps, given as a stack for each power of two; the sum's bitmaps from the least bit up."""
    total, power = [], 0
    while stacks:
        stack = stacks.pop(power, None)
        carried = [stacks.pop(power + 1)] if power + 1 in stacks else []
        while stack is not None and len(stack) > 1:
            third = max(len(stack) // 3, 1)
            if len(stack) == 2:
                carried.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
                break
            a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
            half = a ^ b
            carried.append((a & b) | (half & c))
            stack = np.concatenate((half ^ c, stack[3 * third :]))
        total.append(None if stack is None else stack[0])
        if carried:
            stacks[power + 1] = np.concatenate(carried)
        power += 1
    return total


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


class SlicedBlock:
    """The index of a block of vectors with whole-number components."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        rows, width = vectors.shape
        raised = (vectors - vectors.min(axis=0, initial=0)) >> LEFT_OUT
        self.bits = max(int(raised.max(initial=0)).bit_length(), 1)
        padded = np.zeros((-(-rows // 64) * 64, width), np.int64)
        padded[:rows] = raised
        planes = [np.packbits((padded >> b & 1).astype(np.uint8).T, axis=1, bitorder="little") for b in range(self.bits)]
        self.slices = np.ascontiguousarray(np.stack(planes)).view(np.uint64)  # bit, component, rows
        self.rows = np.packbits(np.arange(len(padded)) < rows, bitorder="little").view(np.uint64)

    def candidates(self, query: np.ndarray, best: int) -> np.ndarray:
        """Rows among which the ``best`` highest scores for ``query`` are, ties included."""
        size = np.abs(query)
        # A negative weight counts what the component lacks to its highest value instead.
        slices = np.where((query < 0)[None, :, None], ~self.slices, self.slices)
        stacks: dict[int, list] = {}
        for b in range(int(size.max(initial=0)).bit_length()):
            chosen = slices[:, (size >> b & 1).astype(bool)]
            for s in range(self.bits) if chosen.shape[1] else ():
                stacks.setdefault(b + s, []).append(chosen[s])
        total = _sum_slices({k: np.concatenate(v) for k, v in stacks.items()})
        sure, tied, threshold = np.zeros_like(self.rows), self.rows, 0
        for power in reversed(range(len(total))):
            if total[power] is None:
                continue
            higher = tied & total[power]
            if _count(sure) + _count(higher) >= best:
                tied, threshold = higher, threshold + (1 << power)
            else:
                sure, tied = sure | higher, tied & ~total[power]
        threshold -= int(size.sum())  # more than the bits left out can add up to
        above, tied = np.zeros_like(self.rows), self.rows
        if threshold <= 0:
            above = self.rows
        for power in reversed(range(len(total))) if threshold > 0 else ():
            here = total[power] if total[power] is not None else np.zeros_like(self.rows)
            if threshold >> power & 1:
                tied = tied & here
            else:
                above, tied = above | (tied & here), tied & ~here
        found = above | tied if threshold > 0 else above
        return np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little"))


def _best_in_block(rows: pa.Table, best: int) -> pa.Table:
    """For each query, its best rows among the others of one block and batch."""
    ids, asks = rows.column("vec_id").to_numpy(), rows.column("is_query").to_numpy()
    values = np.array(rows.column("vector").combine_chunks().flatten()).reshape(len(ids), -1)
    queries, query_ids = values[asks], ids[asks]
    vectors, row_ids = values[~asks], ids[~asks]
    numbers = rows.column("query").to_numpy()[asks]
    found: list[tuple[np.ndarray, ...]] = []
    if len(vectors) and len(queries):
        block = SlicedBlock(vectors)
        for query, own, number in zip(queries, query_ids, numbers, strict=True):
            near = block.candidates(query, best + int((row_ids == own).sum()))
            near = near[row_ids[near] != own]
            scores = vectors[near] @ query
            order = np.lexsort((row_ids[near], -scores))[:best]
            found.append((np.full(len(order), own), np.full(len(order), number), row_ids[near][order], scores[order]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "query", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, best: int = BEST, unit: int = UNIT) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the rows nearest to each query.

    ``vectors`` has columns ``vec_id`` and ``embedding``; ``is_query`` tells the queries among them. Scores
    must fit a 64-bit number.
    """
    ship_package(vectors.sparkSession)
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~odd).where(F.size("embedding") > 0)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * unit))
    rows = usable.select("vec_id", whole.alias("vector"), F.size("embedding").alias("width"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    count, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, batches = count // BLOCK_ROWS + 1, asked // BATCH_QUERIES + 1

    def part(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(int(of) - 1)))

    no_query = F.lit(0).cast("long").alias("query")
    stored_rows = rows.select("vec_id", "vector", "width", no_query, F.lit(False).alias("is_query"), part(blocks).alias("block"), every(batches).alias("batch"))
    different = rows.where("asks").select("vec_id", "vector", "width", F.xxhash64("vector").alias("query")).distinct()
    queries = different.select("vec_id", "vector", "width", "query", F.lit(True).alias("is_query"), every(blocks).alias("block"), part(batches).alias("batch"))
    found = stored_rows.unionByName(queries).groupBy("width", "block", "batch").applyInArrow(
        lambda rows: _best_in_block(rows, best), "query_id long, query long, vec_id long, score long"
    )
    by_score = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def nearest_to_every_hundredth(vectors: DataFrame) -> DataFrame:
    """The rows nearest to each row whose id is divisible by 100."""
    return nearest(vectors, F.col("vec_id") % 100 == 0)
