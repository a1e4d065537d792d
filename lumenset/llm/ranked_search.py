"""Ranked search of all documents for a set of items, with bounds for pairs of terms.

A term is a run of digits, ASCII letters and characters beyond ASCII, with A-Z lower-cased. A document
scores by how often it holds an item's terms, how rare these are, and how long it is.

1. The documents are read once. Each task turns them into shards: inverted lists of the items' terms.
2. Each shard knows the highest score that any of its documents gets from a term. It intersects the
   lists of terms that stand together in an item and keeps the highest joint score of each pair, as
   two terms seldom reach their maxima in one document.
3. An item's terms are put together in pairs where that lowers the bound of the whole most. Documents
   that hold only terms whose bounds together stay below the worst result so far are never looked at;
   the others are dropped as soon as what is left can't lift them into the results.

A task hands on its best documents for each item, so little is shuffled. Scores are whole numbers and
results are exact.

Null texts have no terms; items without terms and documents without any of them give no row. Rows
without a doc_id are left out. Documents in repeated rows are ranked each on their own; items in
repeated rows are searched once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenset.llm.tokens import byte_table, coded_tokens
from lumenset.llm.words import by_slices
from lumenset.session import ship_package, stored

TOP = 20
#: Bytes of text in a shard, and of items searched for at once.
SHARD_BYTES, ITEM_BYTES = 16 << 20, 4 << 20

_TERMS = byte_table(spaces=bytes(b for b in range(128) if not chr(b).isalnum()))
_SHARD = "n_docs long, n_terms long, doc_ids binary, lengths binary, terms binary, docs binary, counts binary"


def _shards(vocabulary: pa.Array):
    """Turns batches of documents into shards that hold the terms of the vocabulary."""

    def part(batch: pa.RecordBatch, first: int) -> tuple[np.ndarray, ...]:
        words, numbers = coded_tokens(batch.column("text"), _TERMS)
        doc = np.cumsum(numbers < 0)
        known = pc.fill_null(pc.index_in(words, vocabulary), -1).to_numpy()
        term = np.where(numbers < 0, -1, known[numbers]) if len(known) else numbers
        found, counts = np.unique(doc[term >= 0] * len(vocabulary) + term[term >= 0], return_counts=True)
        lengths = np.bincount(doc[numbers >= 0], minlength=batch.num_rows)
        return batch.column("doc_id").to_numpy(), lengths, found % len(vocabulary), found // len(vocabulary) + first, counts

    def shard(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, lengths, terms, docs, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((docs, terms))
        packed = [ids.astype(np.int64), lengths.astype(np.int64), *(x[order].astype(np.int32) for x in (terms, docs, counts))]
        row = [int((lengths > 0).sum()), int(lengths.sum()), *(x.tobytes() for x in packed)]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=[f.split()[0] for f in _SHARD.split(", ")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows, size = [], 0, 0
        for batch in by_slices(batches):
            parts.append(part(batch, rows))
            rows, size = rows + batch.num_rows, size + batch.column("text").nbytes
            if size >= SHARD_BYTES:
                yield shard(parts)
                parts, rows, size = [], 0, 0
        if parts:
            yield shard(parts)

    return build


class Shard:
    """Scores of one shard's documents: a list for each term, its maximum, and the joint maxima of pairs."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_terms: int, pairs: set[tuple[int, int]], top: int):
        self.ids, lengths = (np.frombuffer(row[k], np.int64) for k in ("doc_ids", "lengths"))
        terms, docs, counts = (np.frombuffer(row[k], np.int32).astype(np.int64) for k in ("terms", "docs", "counts"))
        lack = 100 - 25 + 25 * lengths * n_docs // max(n_terms, 1)
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * lack[docs]))
        cuts = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.docs = [docs[low:high] for low, high in zip(cuts, cuts[1:], strict=False)]
        self.scores = [scores[low:high] for low, high in zip(cuts, cuts[1:], strict=False)]
        self.most = np.array([s.max(initial=0) for s in self.scores])
        self.joint, self.floor = self._intersect(pairs, top)

    def _intersect(self, pairs: set[tuple[int, int]], top: int) -> tuple[dict, dict]:
        """The highest score from each pair of terms, and the ``top``-th highest of documents with both."""
        joint, floor = {}, {}
        dense, held = np.zeros(len(self.ids), np.int64), -1
        for one, two in sorted(pairs):
            if held != one:
                dense[:] = 0
                dense[self.docs[one]], held = self.scores[one], one
            other = dense[self.docs[two]]
            both = (other + self.scores[two])[other > 0]
            joint[one, two] = max(self.most[one], self.most[two], both.max(initial=0))
            floor[one, two] = np.partition(both, -top)[-top] if len(both) >= top else 0
        return joint, floor

    def _bounds(self, terms: dict[int, int], pairs: list[tuple[int, int]]) -> list[tuple[int, tuple[int, ...]]]:
        """The item's terms in groups of one or two, with the highest score from each, lowest first.

        Pairs are taken by how much they lower the bound. The joint maximum covers one occurrence of
        each term in the item, further ones count in full.
        """
        saved = sorted(((self.joint[p] - self.most[p[0]] - self.most[p[1]], p) for p in pairs))
        left, groups = dict(terms), []
        for gain, pair in saved:
            if gain < 0 and all(t in left for t in pair):
                groups.append((int(self.joint[pair] + sum((left.pop(t) - 1) * self.most[t] for t in pair)), pair))
        groups += [(int(n * self.most[t]), (t,)) for t, n in left.items()]
        return sorted(g for g in groups if g[0])

    def search(self, terms: dict[int, int], pairs: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that may be among the best, all with a score of ``least`` or more."""
        least = max([least, 1, *(self.floor[p] for p in pairs)])
        groups = self._bounds(terms, pairs)
        below = np.cumsum([0, *(bound for bound, _ in groups)])
        skipped = int(np.searchsorted(below[1:], least))
        scores = np.zeros(len(self.ids), np.int64)
        for _, group in groups[skipped:]:
            for term in group:
                scores[self.docs[term]] += terms[term] * self.scores[term]
        docs = np.flatnonzero(scores)
        for k in reversed(range(skipped)):
            docs = docs[scores[docs] + below[k + 1] >= least]
            for term in groups[k][1]:
                own = self.docs[term]
                if not len(own):
                    continue
                at = np.minimum(np.searchsorted(own, docs), len(own) - 1)
                hit = own[at] == docs
                scores[docs[hit]] += terms[term] * self.scores[term][at[hit]]
        docs = docs[scores[docs] >= least]
        return scores[docs], self.ids[docs]


def _neighbours(terms: dict[int, int], holders: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of terms that follow one another by the number of their documents; the more common one first."""
    order = sorted(terms, key=lambda t: (holders[t], t))
    return [(b, a) for a, b in zip(order, order[1:], strict=False)]


def _search(docs: DataFrame, items: pa.Table, top: int) -> DataFrame | None:
    """The best documents for each of the items."""
    words, numbers = coded_tokens(items.column("text").combine_chunks(), _TERMS)
    if not (numbers >= 0).any():
        return None
    item = np.cumsum(numbers < 0)
    wanted = [dict(Counter(numbers[(item == k) & (numbers >= 0)].tolist())) for k in range(items.num_rows)]
    item_ids = items.column("item_id").to_pylist()

    index = stored(docs.mapInArrow(_shards(words), _SHARD), "search-index")
    n_docs, n_terms = (x or 0 for x in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for terms in batch.column("terms").to_pylist():
                total += np.bincount(np.frombuffer(terms, np.int32), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], names=["term", "n"])

    holders = np.zeros(len(words), np.int64)
    for term, n in index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        holders[term] = n
    weights = np.array([int(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders])
    pairs = [_neighbours(terms, holders) for terms in wanted]
    every = {p for own in pairs for p in own}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch.slice(row, 1).to_pylist()[0], weights, n_docs, n_terms, every, top)
                for k, terms in enumerate(wanted):
                    scores, ids = best[k]
                    new = shard.search(terms, pairs[k], int(scores[-1]) if len(scores) == top else 0)
                    scores, ids = np.concatenate((scores, new[0])), np.concatenate((ids, new[1]))
                    order = np.lexsort((ids, -scores))[:top]
                    best[k] = scores[order], ids[order]
        sizes = [len(ids) for _, ids in best]
        number = np.repeat(np.arange(len(best)), sizes)
        columns = [pa.array(number), pa.array(item_ids, pa.int64()).take(pa.array(number))]
        columns += [pa.array(np.concatenate([b[x] for b in best])) for x in (1, 0)]
        yield pa.RecordBatch.from_arrays(columns, names=["number", "item_id", "doc_id", "score"])

    found = index.mapInArrow(search, "number long, item_id long, doc_id long, score long")
    best_first = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text), best first.

    Columns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores are ranked by doc_id.
    Items are searched for in blocks of bounded size, each with one pass over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = _search(docs, part, top) if part.num_rows else None
        if found is not None:
            result = found if blocks == 1 else result.unionByName(found)
    return result
