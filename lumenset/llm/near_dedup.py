"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's set holds its distinct runs of words (three unless told otherwise), lower-cased in A-Z.
Two documents are linked when their sets share at least 85 % of their union (or another percentage), and links of any number of steps make a group.

1. Documents with equal sets fall together by a hash of the set; one of each goes on.
2. The least hashes of a set are its sketch. Linked sets share nearly all of it, so they meet in the
   inverted list of one of its rarest values: each set enters the lists of so many of its rarest
   retained values only as two linked sets can't both lack. Texts that merely share a common passage
   are told apart before any of them is compared.
3. Within a list, sketches of the union of two sets estimate how alike they are. Sets that fit into
   the sketch whole are compared exactly at once. Of all pairs that may be linked, a list gives only a
   tree for each connected group, made of its surest pairs. Long lists are split into blocks, so no
   task holds one whole and no pairs are written out.
4. Pairs with a longer set are confirmed on the full sets, made anew from the texts. Where a pair of a
   tree turns out not to be linked, the tree may hide others: there, the remaining pairs between
   different groups are confirmed too, each in one list. Copies so don't add up to all pairs.

Texts are never shuffled: tasks read them in place, and a filter tells which ones are needed.

The chance to miss a link is below 1e-7 for each pair (`kept_share`). Texts too short for a run are
one run. Null and empty texts, and those without words, have an empty set and are linked with
nothing. Rows without a doc_id are left alone; rows that repeat a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenset.llm.bits import filter_of, has, power_for
from lumenset.llm.words import by_slices, hash_words, mix, owners, split_words, window_hashes, window_starts
from lumenset.operators.components import connected_components
from lumenset.session import ship_package, stored

RUN_WORDS = 3
SIMILAR_PERCENT = 85
#: Retained values that make inverted lists, and those that sets are compared by within a list.
LISTED, SKETCH = 32, 512
#: Sets compared at once.
BLOCK = 1024
#: Values compared at once.
SLAB = 4096
#: Standard deviations by which an estimate may fall short of the least similarity.
SLACK = 5.5


def kept_share(size: int, percent: int, miss: float = 1e-7) -> int:
    """The number of ``size`` least values that two linked sets share, but for a chance of ``miss``."""
    p, chance, least = percent / 100, 0.0, 0
    while (chance := chance + comb(size, least) * p**least * (1 - p) ** (size - least)) < miss:
        least += 1
    return least


def text_sets(texts: pa.Array, run: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of each text, ascending, and the offsets of each text's hashes."""
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes, lengths = hash_words(words), np.diff(offsets)
    fits = window_starts(offsets, run)
    values, text = window_hashes(hashes, run)[fits], owners(offsets)[: len(fits)][fits]
    short = np.flatnonzero((lengths > 0) & (lengths < run))
    whole = hashes[offsets[short]]
    for k in range(1, run - 1):
        longer = lengths[short] > k
        with np.errstate(over="ignore"):
            whole[longer] = mix(whole[longer] * np.uint64(3) + hashes[offsets[short[longer]] + k])
    values, text = np.concatenate([values, mix(whole)]), np.concatenate([text, short])
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[new], text[new]
    return values, np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(texts)))))


def _binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of the bytes of consecutive 64-bit values."""
    data = np.ascontiguousarray(values).view(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(data)])


def _least(values: np.ndarray, offsets: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` hashes of each text, with offsets."""
    sizes = np.diff(offsets)
    rank = np.arange(len(values)) - np.repeat(offsets[:-1], sizes)
    return values[rank < count], np.concatenate(([0], np.cumsum(np.minimum(sizes, count))))


def _sketches(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    for batch in by_slices(batches):
        values, offsets = text_sets(batch.column("text"), run)
        sizes = np.diff(offsets)
        with np.errstate(over="ignore"):
            spread = np.concatenate(([0], np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)))
            marks = spread[offsets[1:]] - spread[offsets[:-1]]
            plain = np.concatenate(([0], np.cumsum(values, dtype=np.uint64)))
            other = plain[offsets[1:]] - plain[offsets[:-1]]

        listed, at = _least(values, offsets, LISTED)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(marks.view(np.int64)),
                pa.array(other.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(listed.view(np.int64))),
            ],
            names=["doc_id", "n_shingles", "mark", "other_mark", "listed"],
        )


def sketch_documents(docs: DataFrame, run: int = RUN_WORDS) -> DataFrame:
    """Set size, set hash and least hashes of each row of ``docs`` (doc_id, text)."""
    return docs.mapInArrow(
        lambda batches: _sketches(batches, run), "doc_id long, n_shingles long, mark long, other_mark long, listed array<long>"
    )


def _shared(rows: list[np.ndarray]) -> np.ndarray:
    """How many values each two rows have in common. No row repeats a value."""
    n = len(rows)
    values, row = np.concatenate(rows), np.repeat(np.arange(n), [len(r) for r in rows])
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    start = np.ones(len(values), bool)
    start[1:] = values[1:] != values[:-1]
    column = np.cumsum(start) - 1
    common = np.bincount(column)[column] > 1
    column, row = np.unique(column[common], return_inverse=True)[1], row[common]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, SLAB):
        part = slice(*np.searchsorted(column, (low, low + SLAB)))
        holds = np.zeros((n, SLAB), np.float32)
        holds[row[part], column[part] - low] = 1
        shared += holds @ holds.T
    return shared


def likeness(sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """For each two sets 2 if they are linked, the estimated share of their union if they may be, else 0."""
    shared = _shared(sketches)
    whole = np.array([len(s) for s in sketches]) == sizes
    both_whole = whole[:, None] & whole[None, :]
    linked = both_whole & (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))
    # Sketches cover the union of two sets up to where the first of them ends.
    top = np.array([s[-1] if not w else np.uint64(2**64 - 1) for s, w in zip(sketches, whole, strict=True)])
    below = np.array([np.searchsorted(s, top, side="right") for s in sketches], np.float32)
    own = np.diag(below)
    union = np.where(top[:, None] <= top[None, :], own[:, None] + below.T, below + own[None, :]) - shared
    expected, slack = union * (percent / 100), SLACK * np.sqrt(union * (percent / 100) * (1 - percent / 100))
    fits = ~both_whole & (shared > 0) & (100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes))
    like = np.where(linked, 2, np.where(fits & (shared >= expected - slack), shared / union, 0)).astype(np.float32)
    np.fill_diagonal(like, 0)
    return like


def surest_trees(like: np.ndarray) -> np.ndarray:
    """The pairs of greatest likeness that connect all rows which pairs above 0 connect, each with the root of its tree."""
    unseen, best, source = like.any(axis=1), np.zeros(len(like), np.float32), np.zeros(len(like), np.int64)
    root, pairs = 0, []
    while unseen.any():
        row = int(np.argmax(np.where(unseen, best, -1)))
        if best[row] > 0:
            pairs.append((source[row], row, root))
        else:
            root = row
        unseen[row] = False
        nearer = unseen & (like[row] > best)
        best[nearer], source[nearer] = like[row, nearer], row
    return np.array(pairs, np.int64).reshape(-1, 3)


def _block_likeness(rows: pa.Table, percent: int) -> np.ndarray:
    """`likeness` of the sets of a list block; of two blocks, only between one and the other."""
    like = likeness(rows.column("n_shingles").to_numpy(), [np.frombuffer(s, np.uint64) for s in rows.column("sketch").to_pylist()], percent)
    if rows.column("one")[0].as_py() != rows.column("two")[0].as_py():
        block = rows.column("block").to_numpy()
        like[block[:, None] == block[None, :]] = 0
    return like


def _pairs(ids: np.ndarray, found: np.ndarray) -> dict[str, np.ndarray]:
    pairs = ids[found]
    return {"a": pairs.min(axis=1), "b": pairs.max(axis=1)}


def _tree_pairs(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Pairs that connect all sets of the block that may be linked."""
    ids, like = rows.column("doc_id").to_numpy(), _block_likeness(rows, percent)
    found = surest_trees(like)
    sure = like[found[:, 0], found[:, 1]] == 2
    value = np.full(len(found), rows.column("value")[0].as_py(), np.int64)
    return pa.RecordBatch.from_pydict(_pairs(ids, found[:, :2]) | {"sure": sure, "value": value, "root": ids[found[:, 2]]})


def _pairs_between_groups(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Pairs of different groups that may be linked, in the first list that has both."""
    like, group = _block_likeness(rows, percent), rows.column("group_id").to_numpy()
    value = rows.column("value")[0].as_py()
    earlier = [np.array([v for v in values if v < value], np.int64) for values in rows.column("own_lists").to_pylist()]
    open_pairs = (like > 0) & (group[:, None] != group[None, :])
    if open_pairs.any():
        open_pairs &= _shared(earlier) == 0
    return pa.RecordBatch.from_pydict(_pairs(rows.column("doc_id").to_numpy(), np.argwhere(np.triu(open_pairs))))


def _by_list(compare, percent: int):
    """``compare`` for the sets of each list block; its rows come one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(c).to_numpy() for c in ("value", "one", "two")]
            change = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            if held and any(held[-1].column(c)[-1].as_py() != k[0] for c, k in zip(("value", "one", "two"), keys, strict=True)):
                change = np.concatenate(([0], change))
            at = 0
            for cut in change.tolist():
                held.append(batch.slice(at, cut - at))
                table = pa.Table.from_batches([x for x in held if x.num_rows])
                if table.num_rows > 1:
                    yield compare(table, percent)
                held, at = [], cut
            held.append(batch.slice(at))
        if held and (table := pa.Table.from_batches(held)).num_rows > 1:
            yield compare(table, percent)

    return run


def _lists_of_sets(sets: DataFrame, percent: int) -> DataFrame:
    """The inverted lists that each set is in, `LISTED` at most: ``doc_id`` and ``lists`` of value, number of blocks and own block."""
    share = kept_share(LISTED, percent)
    size, held = F.col("n_shingles"), F.least("n_shingles", F.lit(LISTED))
    common = F.when(size <= LISTED * percent // 100, F.ceil(size * percent / 100)).otherwise(F.lit(share))
    entries = stored(
        sets.select("doc_id", (common - 1).cast("int").alias("spared"), F.explode("listed").alias("value")),
        "sketch-values",
    )
    counts = entries.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # An id counts once in a list, also when several rows have it; or lists with other members could look the same below.
    rare_first = F.sort_array(F.collect_set(F.struct("n", "value")))
    # All values but the most common ones, of which two linked sets could lack so many. Those that no other set has need no list.
    chosen = entries.join(counts, "value").groupBy("doc_id").agg(F.min("spared").alias("spared"), rare_first.alias("found"))
    places = F.greatest(F.size("found") - F.col("spared"), F.lit(0))
    chosen = chosen.select("doc_id", F.explode(F.slice("found", F.lit(1), places)).alias("x")).select("doc_id", "x.value", "x.n")
    # Lists with the same members are one; what is left of lists with one member goes.
    chosen = stored(chosen, "sketch-lists")
    members = chosen.groupBy("value").agg(F.count(F.lit(1)).alias("m"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("y"))
    lists = members.where("m > 1").groupBy("m", "x", "y").agg(F.min("value").alias("value")).select("value", "m")
    blocks = F.ceil(F.col("m") / BLOCK).cast("int")
    block = F.struct("value", blocks.alias("blocks"), F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("block"))
    return chosen.join(lists, "value").groupBy("doc_id").agg(F.collect_list(block).alias("lists"))


def _once(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with one of each of its equal rows; ``ids`` holds every doc_id that several rows have."""
    if ids.isEmpty():
        return docs
    once = stored(docs.join(ids, "doc_id", "left_semi").distinct(), "repeated-rows")
    return docs.join(ids, "doc_id", "left_anti").unionByName(once)


def _only_some(docs: DataFrame, ids: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on the texts of the documents with these ids, and few others; texts are read in place and never shuffled."""
    keys = ids.select(F.xxhash64("doc_id").alias("key"))
    bits = filter_of(keys, power_for(16 * keys.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(has(bits, batch.column("key").to_numpy().view(np.uint64))))
            yield from work(by_slices([chosen]))

    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(run, schema)


def _list_entries(docs: DataFrame, lists: DataFrame, run: int) -> DataFrame:
    """The inverted lists with their sets: ``value``, blocks ``one`` and ``two``, own ``block``, and the set's id, size and sketch.

    Other columns of ``lists`` go along. The rows of two blocks are in one partition, one after the other.
    """

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = text_sets(batch.column("text"), run)
            kept = _binaries(*_least(values, offsets, SKETCH))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), kept], names=["doc_id", "n_shingles", "sketch"])

    made = _only_some(docs, lists, sketches, "doc_id long, n_shingles long, sketch binary")
    rows = made.join(lists, "doc_id").select(*made.columns, *(c for c in lists.columns if c not in ("doc_id", "lists")), F.inline("lists"))
    paired = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    paired = paired.withColumns({"one": F.least("block", "with"), "two": F.greatest("block", "with")}).drop("with")
    return paired.repartition("value", "one", "two").sortWithinPartitions("value", "one", "two")


def _full_sets(docs: DataFrame, ids: DataFrame, run: int) -> DataFrame:
    """All hashes of the documents with these ids: ``doc_id`` and ``hashes``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _binaries(*text_sets(batch.column("text"), run))], names=["doc_id", "hashes"])

    few = stored(ids.select("doc_id").distinct(), "candidate-ids")
    return stored(_only_some(docs, few, sets, "doc_id long, hashes binary").join(few, "doc_id", "left_semi"), "candidate-sets")


def _confirm(docs: DataFrame, pairs: DataFrame, percent: int, run: int) -> DataFrame:
    """The pairs (a, b) that are linked by their full sets."""
    sets = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), run)

    def linked(one: pa.Array, two: pa.Array) -> pa.Array:
        def alike(a: bytes, b: bytes) -> bool:
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= percent * (len(a) + len(b) - both)

        return pa.array([alike(a, b) for a, b in zip(one.to_pylist(), two.to_pylist(), strict=True)], pa.bool_())

    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("full_a")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("full_b")), "b")
    return both.where(F.arrow_udf(linked, "boolean")("full_a", "full_b")).select("a", "b")


def _linked_groups(docs: DataFrame, lists: DataFrame, percent: int, run: int) -> DataFrame:
    """The ``component`` of each ``node``, a document whose set is linked with another's."""
    schema = "a long, b long, sure boolean, value long, root long"
    trees = stored(_list_entries(docs, lists, run).mapInArrow(_by_list(_tree_pairs, percent), schema), "similar-pairs")
    unsure = trees.where("not sure").select("a", "b").distinct()
    checked = stored(_confirm(docs, unsure, percent, run), "confirmed-pairs")
    links = trees.where("sure").select("a", "b").unionByName(checked).distinct()
    broken = trees.join(unsure.join(checked, ["a", "b"], "left_anti"), ["a", "b"]).select("value", "root").distinct()
    hiding = trees.join(broken, ["value", "root"]).select(F.explode(F.array("a", "b")).alias("doc_id"), "value").distinct()
    hiding = stored(hiding, "lists-with-broken-trees")
    groups = stored(connected_components(links), "linked-groups")
    if hiding.isEmpty():
        return groups
    again = lists.select("doc_id", F.inline("lists")).join(hiding, ["doc_id", "value"])
    again = again.groupBy("doc_id").agg(F.collect_list(F.struct("value", "blocks", "block")).alias("lists"), F.collect_set("value").alias("own_lists"))
    again = again.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    again = stored(again.withColumn("group_id", F.coalesce("component", "doc_id")).drop("component"), "lists-compared-again")
    rest = _list_entries(docs, again, run).mapInArrow(_by_list(_pairs_between_groups, percent), "a long, b long")
    rest = stored(rest.distinct(), "pairs-between-groups")
    more = stored(_confirm(docs, rest, percent, run), "links-between-groups")
    if more.isEmpty():
        return groups
    joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
    return stored(connected_components(joined), "near-groups")


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT, run: int = RUN_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least doc_id of the document's group; only that document is kept.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    documents = stored(sketch_documents(docs, run), "sketches")
    key = ["n_shingles", "mark", "other_mark"]
    sets = documents.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("first_id"))
    sets = stored(sets, "equal-sets")
    firsts = sets.select(F.col("first_id").alias("doc_id"))
    lists = stored(_lists_of_sets(documents.join(firsts, "doc_id", "left_semi"), percent), "lists-of-sets")
    repeated = stored(documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    docs = _once(docs, repeated)
    groups = _linked_groups(docs, lists, percent, run).withColumnsRenamed({"node": "first_id", "component": "group_id"})
    named = sets.join(groups, "first_id", "left").select(*(F.col(k).alias(f"s_{k}") for k in key), F.coalesce("group_id", "first_id").alias("group_id"))
    same = [F.col(k) == F.col(f"s_{k}") for k in key]
    component: Column = F.coalesce("group_id", "doc_id")
    return documents.join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, percent: int = SIMILAR_PERCENT, run: int = RUN_WORDS) -> DataFrame:
    """The rows of ``docs`` without those that are near duplicates of a document with a lesser id."""
    gone = near_duplicate_groups(docs, percent, run).where("not kept").select(F.col("doc_id").alias("gone_id")).distinct()
    gone = stored(gone, "near-duplicates")
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    return rows.join(gone, F.col("row.doc_id") == F.col("gone_id"), "left_anti").select("row.*")
