"""Phrases whose words stand together more often than chance would have it, for each language.

Phrases of two to four words are counted by dynamic itemset counting. The corpus is dealt into shards,
which are scanned in turn, round after round. Words are counted from the start; a longer phrase is
counted from the first shard on at which both phrases that it holds, without its last and without its
first word, have been met often enough. Each phrase is done after one full cycle, whichever shard it
began at, so phrases of several lengths are counted in the same scan, and phrases that can't be
frequent are never counted at all.

* Texts are turned into numbered words once; scans read only the numbers.
* The phrases that are frequent so far reach the tasks as one bit per hash in a filter of bounded size.
  A phrase that shares its bit with another may be counted needlessly, but never wrongly.
* A phrase is frequent only if some shard holds its share of the least count. Totals are made up for
  such phrases alone, again by a filter, so the many rare ones are shuffled once.

Phrases are told apart by 64-bit hashes; counts and scores are exact. Words are what stands between
spaces and tabs, with A-Z lower-cased, and phrases never reach over ``.,;:!?`` or a line break. A null
language is ``und``. Null and empty texts have no words. Each row counts, also when it repeats another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenset.llm.bits import filter_of, has, power_for
from lumenset.llm.tokens import byte_table, coded_tokens
from lumenset.llm.words import by_slices, hash_words, mix
from lumenset.session import new_output_dir, ship_package, stored

LEAST_COUNT, LONGEST, SHARDS = 30, 4, 3
#: Phrases reported for each language.
TOP = 2000
#: A phrase goes if a longer one that holds it has this share of its occurrences.
COVERED_PERCENT = 80
#: A filter of phrases has a bit for so many words of the corpus.
WORDS_PER_BIT = 8
SLICE_BYTES = 4 << 20

_WORDS = byte_table(spaces=b"\t ", breaks=b".,;:!?\n\x0b\x0c\r")
_SLICES = "lang string, n_words long, words array<string>, hashes binary, numbers binary, shard int"
_COUNTS = "key long, size byte, n long"
_PARTS = "key long, lang string, phrase string, a long, cuts array<struct<k:int,first:long,rest:long>>, inner array<long>"


def _word_hashes(words: pa.Array, lang: str) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(hash_words(words) + mix(hash_words(pa.array([lang.encode()]))))


def _number_words(shards: int):
    """Turns documents into slices of numbered words, each of one language."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for k, batch in enumerate(by_slices(batches, SLICE_BYTES)):
            for lang in pc.unique(batch.column("lang")):
                words, numbers = coded_tokens(batch.column("text").filter(pc.equal(batch.column("lang"), lang)), _WORDS)
                hashes = _word_hashes(words, lang.as_py())
                names = pc.if_else(pc.equal(words, b"\xff"), b"", words).cast(pa.string()).to_pylist()
                row = [lang.as_py(), int((numbers >= 0).sum()), names, hashes.tobytes(), numbers.astype(np.int32).tobytes(), (part + k) % shards]
                fields = pa.schema([("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.list_(pa.string())), ("hashes", pa.binary()), ("numbers", pa.binary()), ("shard", pa.int32())])
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, fields, strict=True)], schema=fields)

    return number


def _keys(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The hash of the phrase of ``size`` words at each of these places."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) << np.uint64(32)) | np.uint64(1)
    total = np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total += words[at + k] * factors[k]
    return mix(total)


def _word_keys(hashes: np.ndarray) -> np.ndarray:
    return _keys(hashes, np.arange(len(hashes)), 1)


def active_phrases(hashes: np.ndarray, numbers: np.ndarray, bits: np.ndarray, before: np.ndarray | None, longest: int):
    """Length, places and hashes of the phrases in a slice whose parts are frequent, for each length.

    Phrases that already were so by the filter ``before`` are left out.
    """
    words, single = hashes[numbers], _word_keys(hashes)
    now = has(bits, single)[numbers] & (numbers >= 0)
    old = has(before, single)[numbers] & (numbers >= 0) if before is not None else np.zeros(len(now), bool)
    for size in range(2, longest + 1):
        both, done = now[:-1] & now[1:], old[:-1] & old[1:]
        at = np.flatnonzero(both)
        keys = _keys(words, at, size)
        new = ~done[at]
        yield size, at[new], keys[new]
        frequent = has(bits, keys)
        now, old = np.zeros(len(both), bool), np.zeros(len(both), bool)
        now[at] = frequent
        if before is not None:
            old[at] = done[at] & has(before, keys)


def _slice_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            numbers = np.frombuffer(batch.column("numbers")[row].as_buffer(), np.int32)
            if len(numbers):
                yield batch, row, np.frombuffer(batch.column("hashes")[row].as_buffer(), np.uint64), numbers


def _scan(bits: np.ndarray, before: np.ndarray | None, longest: int):
    """Counts the phrases of slices that are active now and were not a cycle ago; words in the first cycle."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, hashes, numbers in _slice_arrays(batches):
            found = [(size, *np.unique(keys, return_counts=True)) for size, _, keys in active_phrases(hashes, numbers, bits, before, longest)]
            if before is None:
                counts = np.bincount(numbers[numbers >= 0], minlength=len(hashes))
                found.append((1, _word_keys(hashes)[counts > 0], counts[counts > 0]))
            for size, keys, counts in found:
                columns = [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), size, np.int8)), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "size", "n"])

    return scan


def _only(bits: np.ndarray):
    """Keeps the rows whose ``key`` has a bit in the filter."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(has(bits, batch.column("key").to_numpy().view(np.uint64))))

    return keep


def _frequent_phrases(slices: DataFrame, least: int, longest: int, shards: int) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``size`` and ``n`` of all phrases found ``least`` times, single words included, and their filter."""
    n_words = slices.agg(F.sum("n_words")).first()[0] or 0
    power = power_for(n_words // WORDS_PER_BIT)
    filters = [np.zeros(1 << (power - 6), np.uint64)]
    counts: list[DataFrame] = []
    heavy: list[np.ndarray] = []

    def totals(first: int) -> DataFrame:
        """Phrases found often enough in the scans from ``first`` on."""
        may_be, every = reduce(np.bitwise_or, heavy[first:]), reduce(DataFrame.unionByName, counts[first:])
        sums = every.mapInArrow(_only(may_be), _COUNTS).groupBy("key", "size").agg(F.sum("n").alias("n"))
        return sums.where(F.col("n") >= least)

    while (step := len(counts)) < shards or not np.array_equal(filters[step], filters[step - shards]):
        scan = _scan(filters[step], filters[step - shards] if step >= shards else None, longest)
        shard = slices.where(F.col("shard") == step % shards).select("hashes", "numbers")
        found = shard.mapInArrow(scan, _COUNTS).groupBy("key", "size").agg(F.sum("n").alias("n"))
        counts.append(stored(found, "phrase-counts"))
        heavy.append(filter_of(counts[step].where(F.col("n") * shards >= least), power))
        # Phrases that aren't done yet were counted in the last cycle only.
        filters.append(filters[step] | filter_of(totals(max(0, step + 1 - shards)).where(F.col("size") < longest), power))
    frequent = stored(totals(0), "frequent-phrases")
    return frequent, filter_of(frequent, power)


def _name(bits: np.ndarray, wanted: np.ndarray, longest: int):
    """Spells out the phrases in the filter ``wanted``, once in each task."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch, row, hashes, numbers in _slice_arrays(batches):
            spelled, lang = batch.column("words")[row].values, batch.column("lang")[row]
            for size, at, keys in active_phrases(hashes, numbers, bits, None, longest):
                keys, first = np.unique(keys, return_index=True)
                fresh = has(wanted, keys) & ~np.isin(keys, seen, assume_unique=True)
                keys, at = keys[fresh], at[first[fresh]]
                seen = np.concatenate((seen, keys))
                phrase = pc.binary_join_element_wise(*(spelled.take(pa.array(numbers[at + k])) for k in range(size)), " ")
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.repeat(lang, len(keys)), phrase], names=["key", "lang", "phrase"])

    return name


def _named(slices: DataFrame, frequent: DataFrame, bits: np.ndarray, longest: int, shards: int) -> DataFrame:
    """``key``, ``lang``, ``phrase`` and ``a`` of the frequent phrases.

    Nearly all of them are in the first shard; the others are only searched for what is still missing.
    """
    left, named = frequent.where("size > 1").select("key", F.col("n").alias("a")), []
    for shard in range(shards):
        wanted = filter_of(left, len(bits).bit_length() + 5)
        found = slices.where(F.col("shard") == shard).select("lang", "words", "hashes", "numbers")
        found = found.mapInArrow(_name(bits, wanted, longest), "key long, lang string, phrase string").dropDuplicates(["key"])
        named.append(stored(found.join(left, "key"), "named-phrases"))
        left = left.join(named[shard], "key", "left_anti")
    return reduce(DataFrame.unionByName, named)


def _with_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each phrase the hashes of its two parts for each cut, and of all shorter phrases within it."""
    pair = pa.struct([("k", pa.int32()), ("first", pa.int64()), ("rest", pa.int64())])
    for whole in batches:
        for lang in pc.unique(whole.column("lang")):
            batch = whole.filter(pc.equal(whole.column("lang"), lang))
            split = pc.split_pattern(batch.column("phrase"), " ")
            words, starts = _word_hashes(split.flatten().cast(pa.binary()), lang.as_py()), split.offsets.to_numpy()[:-1]
            sizes = pc.list_value_length(split).to_numpy()
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                part = {(k, n): _keys(words, starts[own] + k, n).view(np.int64).tolist() for n in range(1, size) for k in range(size - n + 1)}
                cuts = [[{"k": k, "first": part[0, k][i], "rest": part[k, size - k][i]} for k in range(1, size)] for i in range(len(own))]
                inner = [[keys[i] for (_, n), keys in part.items() if n > 1] for i in range(len(own))]
                columns = [*batch.take(pa.array(own)).columns, pa.array(cuts, pa.list_(pair)), pa.array(inner, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "cuts", "inner"])


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (text, lang), the closest-knit first.

    ``a`` is a phrase's number of occurrences. The phrase is cut in two where its score is lowest:
    two million times ``a`` by the sum of the occurrences of the first part, ``l``, and the rest,
    ``r``. ``n`` counts the words of the language. Equal scores are ranked by ``a``, then by the words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = new_output_dir(spark, "numbered-words")
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    docs.mapInArrow(_number_words(shards), _SLICES).write.partitionBy("shard").parquet(path)
    slices = spark.read.schema(_SLICES).parquet(path)

    frequent, bits = _frequent_phrases(slices, least, longest, shards)
    named = _named(slices, frequent, bits, longest, shards).select("key", "lang", "phrase", "a")
    phrases = stored(named.mapInArrow(_with_parts, _PARTS), "phrase-parts")
    halves = phrases.select("key", "a", F.inline("cuts"))
    for part, n in (("first", "l"), ("rest", "r")):
        halves = halves.join(frequent.select(F.col("key").alias(part), F.col("n").alias(n)), part)
    score = F.expr("(CAST(a AS DECIMAL(20)) * 2000000) DIV (CAST(l AS DECIMAL(20)) + r)")
    halves = halves.groupBy("key").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.select(F.explode("inner").alias("key"), "a").groupBy("key").agg(F.max("a").alias("covering"))
    covered = F.col("covering") * 100 >= F.col("a") * COVERED_PERCENT
    left = phrases.join(halves, "key").join(longer, "key", "left").where(~F.coalesce(covered, F.lit(False)))
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    sizes = slices.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score")
    )
