"""Removal of passages that a document with a smaller id holds already.

A passage is a run of 13 words or more, word for word. Each document is cut into blocks of seven words
that don't overlap: whatever passage it shares with another document covers one of its blocks whole.

1. Anchors: the blocks of all documents are indexed by their hash, and the seven words from every
   position of every document on are looked up. A hit says where two documents may share more.
2. Extension: around each hit, every run of 13 words that covers it is looked up in turn. Of the
   documents that hold a run, the one with the smallest id keeps it; in the others its words go.
   Runs that overlap add up to the longest passage that repeats.

Positions travel packed, many to a row, to the parts of the index and back to groups of documents. The
number of parts and groups follows the amount of text, so a task needs the same memory at any scale,
and a passage in a third of all documents costs each of them one entry, never a pair.

Null texts have no words. Rows without a doc_id keep all words. Rows that repeat a doc_id count as one
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenset.llm.words import by_slices, hash_words, split_words, window_hashes, window_starts
from lumenset.session import ship_package

RUN_WORDS = 13
#: Bytes of text per group of documents, and for each part of an index.
GROUP_BYTES = 8 << 20

_PACKED = "part int, docs binary, counts binary, places binary, keys binary"
_NAMES = [field.split()[0] for field in _PACKED.split(", ")]


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers, their high bytes first: the many zeros among these compress well."""
    return np.ascontiguousarray(values.astype(">u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(">u4").ravel().astype(np.int64)


def _pack(part: np.ndarray, docs: np.ndarray, places: np.ndarray, keys: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each part, with the entries that go there. Entries of a document come together."""
    order = np.argsort(part.astype(np.uint16 if part.max(initial=0) < 2**16 else np.int64), kind="stable")
    part, docs, places = part[order], docs[order], places[order]
    keys = None if keys is None else keys[order]
    cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
    rows = []
    for low, high in zip([0, *cuts], [*cuts, len(part)], strict=True) if len(part) else ():
        own = docs[low:high]
        starts = np.concatenate(([0], np.flatnonzero(own[1:] != own[:-1]) + 1))
        counts = np.diff(np.concatenate((starts, [high - low])))
        rows.append((int(part[low]), own[starts].tobytes(), _planes(counts), _planes(places[low:high]), b"" if keys is None else keys[low:high].tobytes()))
    columns = list(zip(*rows, strict=True)) or [()] * 5
    types = [pa.int32()] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_NAMES)


def _unpack(rows: pa.Table, key_type: type | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, place and key of all entries of the rows."""

    def joined(column: str, read) -> np.ndarray:
        parts = [read(x) for x in rows.column(column).to_pylist()]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    docs = np.repeat(joined("docs", lambda x: np.frombuffer(x, np.int64)), joined("counts", _from_planes))
    keys = joined("keys", lambda x: np.frombuffer(x, key_type)) if key_type else np.zeros(0)
    return docs, joined("places", _from_planes), keys


def _place_in_text(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word, and the word's place in it."""
    sizes = np.diff(offsets)
    return np.repeat(np.arange(len(sizes)), sizes), np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def _by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each run of them starts."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1))


def _covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places the runs of ``length`` from ``starts`` on cover."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, total), 1)
    np.add.at(change, np.clip(starts + length, 0, total), -1)
    return np.cumsum(change[:-1]) > 0


def _flat_places(ids: np.ndarray, offsets: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where the places of documents are among the words of all texts with these ids."""
    found = []
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order]
    low, high = np.searchsorted(docs, ids), np.searchsorted(docs, ids, side="right")
    for k in np.flatnonzero(high > low):
        own = places[low[k] : high[k]]
        found.append(own[own < offsets[k + 1] - offsets[k]] + offsets[k])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


class _Search:
    """The steps that run on executors, for one length of run and one division into parts and groups."""

    def __init__(self, run: int, parts: int):
        self.run, self.block, self.parts = run, (run + 1) // 2, parts

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every position's block, sent to the part of the index that its hash belongs to."""
        for batch in by_slices(batches):
            words, offsets = split_words(batch.column("text"))
            fits = window_starts(offsets, self.block)
            text, place = (x[: len(fits)][fits] for x in _place_in_text(offsets))
            keys = window_hashes(hash_words(words), self.block)[fits]
            yield _pack((keys >> np.uint64(32)) % np.uint64(self.parts), batch.column("doc_id").to_numpy()[text], place, keys.astype(np.uint32))

    def anchors(self, rows: pa.Table) -> pa.Table:
        """Positions whose block other documents have too, in one of them as an indexed block."""
        docs, places, keys = _unpack(rows, np.uint32)
        if not len(docs):
            return pa.Table.from_batches([_pack(docs, docs, places)])
        order, starts = _by_key(keys)
        own = docs[order]
        shared = np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)
        shared &= np.logical_or.reduceat(places[order] % self.block == 0, starts)
        return self._home(docs, places, order[np.repeat(shared, np.diff(np.append(starts, len(own))))])

    def _home(self, docs: np.ndarray, places: np.ndarray, chosen: np.ndarray) -> pa.Table:
        """Chosen entries, sent back to the groups of their documents."""
        chosen = chosen[np.argsort(docs[chosen], kind="stable")]
        return pa.Table.from_batches([_pack(docs[chosen] % self.parts, docs[chosen], places[chosen])])

    def extend(self, texts: pa.Table, hits: pa.Table) -> pa.Table:
        """The runs of full length that cover an anchor, sent to the parts of their hashes."""
        ids = texts.column("doc_id").to_numpy()
        words, offsets = split_words(texts.column("text").combine_chunks())
        fits = window_starts(offsets, self.run)
        at = _flat_places(ids, offsets, *_unpack(hits)[:2])
        reach = self.run - self.block
        chosen = np.flatnonzero(fits & _covered(at - reach, reach + 1, len(fits)))
        text, place = (x[chosen] for x in _place_in_text(offsets))
        keys = window_hashes(hash_words(words), self.run)[chosen]
        return pa.Table.from_batches([_pack((keys >> np.uint64(32)) % np.uint64(self.parts), ids[text], place, keys)])

    def repeats(self, rows: pa.Table) -> pa.Table:
        """Runs that a document with a smaller id has."""
        docs, places, keys = _unpack(rows, np.uint64)
        if not len(docs):
            return pa.Table.from_batches([_pack(docs, docs, places)])
        order, starts = _by_key(keys)
        first = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.append(starts, len(docs))))
        return self._home(docs, places, order[docs[order] > first])

    def clean(self, texts: pa.Table, gone: pa.Table) -> pa.Table:
        """The texts without the words of the repeated runs."""
        ids = texts.column("doc_id").to_numpy(zero_copy_only=False)
        words, offsets = split_words(texts.column("text").combine_chunks())
        at = _flat_places(ids, offsets, *_unpack(gone)[:2]) if gone.num_rows else np.zeros(0, np.int64)
        kept = ~_covered(at, self.run, int(offsets[-1]))
        left = []
        for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            left.append(" ".join(compress(words.slice(low, high - low).to_pylist(), kept[low:high].tolist())))
        removed = np.concatenate(([0], np.cumsum(~kept)))
        return pa.table(
            [texts.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed[offsets[1:]] - removed[offsets[:-1]]), pa.array(left, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def without_repeated_passages(docs: DataFrame, run: int = RUN_WORDS, digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (words joined by a space) of ``docs`` (doc_id, text).

    ``digest``: give the SHA-256 of the kept text, ``kept_sha256``, in its place.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = (size // GROUP_BYTES + 1) | 1
    search = _Search(run, parts)
    last = "kept_sha256" if digest else "kept_text"
    cleaned = f"doc_id long, n_words long, n_removed long, {last} string"

    def clean(texts: pa.Table, gone: pa.Table) -> pa.Table:
        out = search.clean(texts, gone)
        if digest:
            sums = pa.array([sha256(t.encode()).hexdigest() for t in out.column("kept_text").to_pylist()], pa.string())
            out = out.set_column(3, last, sums)
        return out

    texts = docs.select("doc_id", "text").where("doc_id is not null")
    groups = texts.withColumn("part", F.pmod("doc_id", F.lit(parts)).cast("int")).groupBy("part")
    anchors = texts.mapInArrow(search.probes, _PACKED).groupBy("part").applyInArrow(lambda rows: search.anchors(rows), _PACKED)
    runs = groups.cogroup(anchors.groupBy("part")).applyInArrow(lambda texts, hits: search.extend(texts, hits), _PACKED)
    repeats = runs.groupBy("part").applyInArrow(lambda rows: search.repeats(rows), _PACKED)
    whole = groups.cogroup(repeats.groupBy("part")).applyInArrow(clean, cleaned)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from clean(pa.Table.from_batches([batch]), pa.table({n: [] for n in _NAMES})).to_batches()

    nameless = docs.select("doc_id", "text").where("doc_id is null").mapInArrow(keep, cleaned)
    return whole.unionByName(nameless)
