"""Mixing sources to target weights with a low-discrepancy schedule.

Every source gets a target number of words. Its documents are put in a shuffled order, repeated as
often as the target asks, and cut into blocks of equal length. The order of the mix is a row of slots:
the points of a golden-ratio sequence are mapped through the cumulative targets, which gives each slot
a source, and the n-th slot of a source takes its n-th block. Every stretch of the mix so holds the
sources in nearly their target shares. Everything runs as DataFrame operations, and the order depends
on the documents and the seed alone, so reruns agree.

A document's size is its number of words, 0 for a null text, which the mix then doesn't take. A null
source is a source of its own, the last in order. Each row counts as a document, also when it repeats
another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenset.llm.words import count_words
from lumenset.session import stored

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 2048
SEED = 17

#: The golden-ratio sequence in whole numbers: slot i lies at i * STEP mod POINTS.
POINTS, STEP = 2**31, 1327217885
#: Parts of the unit interval by which slots and sources are joined.
CELLS = 4096
#: Rows that one task puts in order at most, on average.
ORDERED_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = TOTAL_SHARE, most: float = MAX_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (source, size): its number ``src``, ``source_size``, ``n_docs`` and ``target``.

    The weights go round the sources in order of their names. Together the targets are ``share`` of
    all words. A target stops at ``most`` times its source's size; what is left over goes to the other
    sources by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("src") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("src", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    everything = Window.partitionBy(F.lit(0))
    fullness = F.col("source_size") / F.col("weight")
    earlier = Window.partitionBy(F.lit(0)).orderBy(fullness, "src").rowsBetween(Window.unboundedPreceding, -1)
    # Sources reach their limit in order of size by weight. The level is what each unit of weight
    # gets when all earlier ones are at their limit; the first source below it sets it for the rest.
    level = (share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    sources = sources.withColumn("level", level).withColumn("full", most * fullness <= F.col("level"))
    final = F.min(F.when(~F.col("full"), F.struct(fullness, "src", "level"))).over(everything)["level"]
    target = F.when(F.col("full"), most * F.col("source_size")).otherwise(F.col("weight") * final)
    return sources.select("src", "source", "source_size", "n_docs", target.cast("double").alias("target"))


def _running(rows: DataFrame, order: list, value: Column | str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the earlier rows of the same ``src``.

    Earlier means a lesser ``part``, or the same part and earlier in ``order``. Parts are summed
    first, so a large source is never put in order by one task.
    """
    totals = rows.groupBy("src", "part").agg(F.sum(value).alias("part_total"))
    by_part = Window.partitionBy("src").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("src", "part", F.coalesce(F.sum("part_total").over(by_part), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("src", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("before", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return inner.join(starts, ["src", "part"]).withColumn("before", F.col("before") + F.col("part_start")).drop("part_start")


def _slots(sources: DataFrame, count: int) -> DataFrame:
    """``src`` and ``rank`` (from 0) of each ``slot``."""
    total = Window.partitionBy(F.lit(0))
    so_far = total.orderBy("src").rowsBetween(Window.unboundedPreceding, 0)
    shares = sources.where("target > 0").select(
        "src", "target", (F.sum("target").over(so_far) / F.sum("target").over(total)).alias("high")
    )
    last = F.col("src") == F.max("src").over(total)
    shares = shares.select(
        "src",
        F.coalesce(F.lag("high").over(total.orderBy("src")), F.lit(0.0)).alias("low"),
        F.when(last, 2.0).otherwise(F.col("high")).alias("high"),
    )

    def cell(at: Column) -> Column:
        return F.least(F.floor(at * CELLS), F.lit(CELLS - 1))

    parts = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    point = (F.col("slot") % POINTS * STEP % POINTS) / float(POINTS)
    slots = sources.sparkSession.range(count).select(F.col("id").alias("slot")).withColumn("point", point)
    hit = slots.withColumn("cell", F.floor(F.col("point") * CELLS)).join(parts, "cell").where("low <= point and point < high")
    hit = hit.select("src", "slot")
    # A source too small for any point gets one slot at the end.
    missed = shares.join(hit, "src", "left_anti").select("src", (F.lit(count) + F.col("src")).alias("slot"))
    ranked = hit.unionByName(missed).withColumn("part", F.floor(F.col("slot") / ORDERED_ROWS))
    return _running(ranked, ["slot"], F.lit(1)).select("src", "slot", F.col("before").alias("rank"))


def schedule(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The documents and their mix.

    ``docs`` has columns ``doc_id``, ``size`` and ``source``. The first result has them and ``row``,
    ``source_size`` and ``target``. The second has a row for each piece of the mix: ``slot`` (its
    place), ``row``, ``start`` (the document's words before it) and ``words``.
    """
    sizes = stored(docs.select("doc_id", "size", "source").withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    sources = stored(source_targets(sizes), "mix-sources")
    documents = sizes.join(
        sources.withColumnRenamed("source", "s_name"), F.col("source").eqNullSafe(F.col("s_name")), "left"
    ).drop("s_name")
    words, n_docs = sources.agg(F.sum("target"), F.sum("n_docs")).first()
    slots = stored(_slots(sources, int((words or 0) // block_words) + 1), "mix-slots")
    blocks = slots.groupBy("src").agg(F.count(F.lit(1)).alias("n_slots"))

    parts = max(1, (n_docs or 0) // ORDERED_ROWS)
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    shuffled = documents.where("size > 0").withColumn("place", place)
    shuffled = shuffled.withColumn("part", F.floor((F.shiftright("place", 32) + 2**31) * parts / float(2**32)))
    placed = _running(shuffled, ["place", "doc_id", "row"], "size").join(blocks, "src")
    placed = placed.withColumn("goal", F.round("target").cast("long")).where("goal > 0")
    length = F.ceil(F.col("goal") / F.col("n_slots"))
    placed = placed.withColumn("length", length).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.floor((F.col("goal") - 1) / F.col("source_size"))))
    )
    placed = placed.withColumn("from", F.col("turn") * F.col("source_size") + F.col("before"))
    placed = placed.withColumn("to", F.least(F.col("from") + F.col("size"), "goal")).where("from < to")
    block = F.explode(F.sequence(F.floor(F.col("from") / F.col("length")), F.floor((F.col("to") - 1) / F.col("length"))))
    pieces = placed.withColumn("rank", block)
    low = F.greatest("from", F.col("rank") * F.col("length"))
    high = F.least("to", (F.col("rank") + 1) * F.col("length"))
    pieces = pieces.select("src", "rank", "row", (low - F.col("from")).alias("start"), (high - low).alias("words"))
    return documents, pieces.join(slots, ["src", "rank"]).select("slot", "row", "start", "words")


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words the mix takes of it.

    ``slots`` are the places in the schedule that take them, in order; null for none.
    """
    documents, pieces = schedule(docs.select("doc_id", count_words(F.col("text")).alias("size"), "source"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_set("slot")).alias("slots"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "slots"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; the last time, the words it takes of them.

    ``docs`` has columns ``doc_id``, ``text`` and ``source``, and any others.
    """
    taken = stored(mix_report(docs).where("taken > 0").groupBy("doc_id", "size").agg(F.sum("taken").alias("taken"), F.count(F.lit(1)).alias("n_rows")), "mix-taken")
    taken = taken.select(F.col("doc_id").alias("t_id"), F.col("size").alias("t_size"), (F.col("taken") / F.col("n_rows")).cast("long").alias("taken"))
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), count_words(F.col("text")).alias("size"))
    rows = rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("t_id")) & (F.col("size") == F.col("t_size")))
    rows = rows.withColumn("left", F.explode(F.sequence(F.col("taken"), F.lit(1), -F.col("size"))))
    part = F.array_join(F.slice(F.split(F.btrim("row.text", F.lit(" \t\n\x0b\x0c\r")), "[\\x20\\x09-\\x0D]+"), 1, F.col("left").cast("int")), " ")
    text = F.when(F.col("left") < F.col("size"), part).otherwise(F.col("row.text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
