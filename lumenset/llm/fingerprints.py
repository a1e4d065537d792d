"""Fingerprints of documents: Merkle trees over sections, paragraphs and sentences.

A sentence is hashed by itself; the hash of a paragraph is made from those of its sentences, that of a
section from its paragraphs, and that of the whole text from its sections. Texts are equal just when
their roots are. Where roots differ, only the branches that differ need a look to find an edit
(`changed_paragraphs`).

A paragraph is a line. A section ends at an empty line, or after a paragraph whose hash says so, so an
added paragraph changes one section and leaves the others as they were.

A fingerprint is the root and, after a dot, a short hash of each sentence, so that two fingerprints tell
how much of their texts is alike without the texts. Null texts count as empty. Repeated rows have equal
fingerprints.
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenset.llm.words import by_slices
from lumenset.session import ship_package

#: Bytes of text in one part of the documents' order, on average.
PART_BYTES = 48 << 20
#: A section ends after one of so many paragraphs, on average.
SECTION_PARAGRAPHS = 8

#: Sentences longer than 48 characters are hashed in blocks, so a long one is not all lost to an edit.
_SENTENCE = re.compile(r"[^.!?。！？]{0,48}(?:[.!?。！？]+\s*|)")
_LEAF = 4

_NODE = "struct<hash:string,start:bigint,length:bigint"
TREES = f"doc_id long, n_chars long, fingerprint string, sections array<{_NODE},paragraphs:array<{_NODE}>>>>"


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def grow_tree(text: str) -> tuple[bytes, bytes, list[list[tuple[bytes, int]]]]:
    """Root, the sentences' short hashes, and hash and length of each paragraph by section."""
    leaves, sections = [], [[]]
    for paragraph in text.split("\n"):
        sentences = [_digest(s.encode()) for s in _SENTENCE.findall(paragraph) if s]
        leaves += sentences
        node = _digest(b"".join(sentences))
        sections[-1].append((node, len(paragraph)))
        if not sentences or node[0] % SECTION_PARAGRAPHS == 0:
            sections.append([])
    branches = [_section(s) for s in sections if s]
    return _digest(b"".join(branches)), b"".join(leaf[:_LEAF] for leaf in leaves), sections


def _section(paragraphs: list[tuple[bytes, int]]) -> bytes:
    return _digest(b"section" + b"".join(node for node, _ in paragraphs))


def _spell(root: bytes, leaves: bytes) -> str:
    return f"{root.hex()}.{b64encode(leaves).decode()}"


def likeness(one: str, two: str) -> float:
    """The share of sentences that two fingerprints have in common, from 0 to 1; 1 for equal texts."""
    if one == two:
        return 1.0
    parts = [np.frombuffer(b64decode(f.partition(".")[2]), np.uint32).tolist() for f in (one, two)]
    common = (Counter(parts[0]) & Counter(parts[1])).total()
    return 2 * common / max(len(parts[0]) + len(parts[1]), 1)


def _nested(sections: list[list[tuple[bytes, int]]]) -> list[dict]:
    out, at = [], 0
    for paragraphs in filter(None, sections):
        start, nodes = at, []
        for node, length in paragraphs:
            nodes.append({"hash": node.hex(), "start": at, "length": length})
            at += length + 1
        out.append({"hash": _section(paragraphs).hex(), "start": start, "length": at - 1 - start, "paragraphs": nodes})
    return out


def merkle_trees(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars``, ``fingerprint`` and the tree of each row of ``docs`` (doc_id, text).

    ``sections`` holds each section's hash, place and length in the text, and the same of its paragraphs.
    """
    ship_package(docs.sparkSession)
    node = [("hash", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
    section = pa.struct([*node, ("paragraphs", pa.list_(pa.struct(node)))])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            trees = [grow_tree(t) for t in texts]
            columns = [
                batch.column("doc_id"),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array([_spell(root, leaves) for root, leaves, _ in trees], pa.string()),
                pa.array([_nested(sections) for _, _, sections in trees], pa.list_(section)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_chars", "fingerprint", "sections"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(grow, TREES)


def changed_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Where the texts of two versions of a table differ, from their `merkle_trees` alone.

    One row for each ``doc_id`` that both hold with different texts: ``removed`` are the places and
    lengths of paragraphs that only the old text has, ``added`` those that only the new one has. Only
    sections that differ are looked into. A paragraph that moved within such sections is in neither.
    Each doc_id should be in a version once; repeated ones are compared in all combinations.
    """

    def own(side: str, other: str):
        return F.filter(f"{side}.sections", lambda s: ~F.array_contains(F.col(f"{other}.sections.hash"), s["hash"]))

    pairs = old.alias("old").join(new.alias("new"), "doc_id").where("old.fingerprint != new.fingerprint")
    pairs = pairs.select(
        "doc_id", *(F.flatten(F.transform(own(a, b), lambda s: s["paragraphs"])).alias(f"{a}_only") for a, b in (("old", "new"), ("new", "old")))
    )

    def only(side: str, other: str):
        left = F.filter(side, lambda p: ~F.array_contains(F.col(f"{other}.hash"), p["hash"]))
        return F.transform(left, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length")))

    return pairs.select("doc_id", only("old_only", "new_only").alias("removed"), only("new_only", "old_only").alias("added"))


def _followed(cuts: np.ndarray, least: int):
    """Sends documents to their part of the order, and the first of each part also to the part before.

    Texts travel compressed. A part's guest from the next one comes after the part's own documents.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in by_slices(batches):
            ids = batch.column("doc_id").to_numpy()
            part = np.searchsorted(cuts, ids, side="right")
            raw = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            packed = pa.array([codec.compress(t, asbytes=True) for t in raw], pa.binary())
            own = [pa.array(part), pa.array(np.zeros(len(ids), bool)), pa.array(ids), pa.array([len(t) for t in raw], pa.int64()), packed]
            first = np.flatnonzero((ids == least) | np.isin(ids, cuts))
            before = np.where(ids[first] == least, len(cuts), part[first] - 1)
            guests = [pa.array(before), pa.array(np.ones(len(first), bool)), *(c.take(pa.array(first)) for c in own[2:])]
            for columns in (own, guests):
                yield pa.RecordBatch.from_arrays(columns, names=["part", "guest", "doc_id", "size", "packed"])

    return send


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's fingerprint, and that of its text with the last half taken from the next one."""
    codec, held = pa.Codec("zstd"), None
    for batch in batches:
        rows = []
        for part, guest, doc_id, size, packed in zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True):
            text = codec.decompress(packed, size, asbytes=True).decode() if size else ""
            print_ = _spell(*grow_tree(text)[:2])
            if held and held[0] == part and not held[1]:
                old_id, old, old_print = held[2:]
                half = len(old) // 2
                edited = old[: len(old) - half] + text[:half]
                new_print = _spell(*grow_tree(edited)[:2])
                rows.append((old_id, len(old), sha256(edited.encode()).hexdigest(), old_print, new_print, likeness(old_print, new_print), likeness(old_print, print_)))
            held = part, guest, doc_id, text, print_
        if rows:
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents before and after an edit that replaces the last half of each.

    The half is filled with as much of the start of the next document by doc_id as it has room for; the
    last document takes from the first. ``near_edited`` and ``near_next`` say how much the fingerprint
    is like that of the edited text and of the next document. Rows without a doc_id have no next one
    and are left out; rows that repeat a doc_id follow one another.

    Documents are dealt into parts of the order, which tasks read one document at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    size, least = docs.agg(F.sum(F.octet_length("text")), F.min("doc_id")).first()
    parts = (size or 0) // PART_BYTES + 1
    shares = [k / parts for k in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 4 * parts))).first()[0] if shares else []
    cuts = np.array(sorted(set(found or []) - {least}), np.int64)
    placed = docs.mapInArrow(_followed(cuts, least), "part long, guest boolean, doc_id long, size long, packed binary")
    ordered = placed.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", "guest", "doc_id", "size", "packed")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(_compare, schema)
