"""Removal of lines that many documents share, kept in one of them only.

A line's key is the line without white space (space, tab, line breaks) at its ends, with A-Z
lower-cased. Keys of at least 20 characters that three or more documents hold are repeats: only the
document with the largest id keeps its lines with that key.

Documents are taken in batches, from the largest ids down. `LineRuns` keeps the keys met so far in
levelled sorted runs: a batch anti-joins its keys with the runs, which leaves the keys that no later
document holds, and adds those as a run of its own. When a level is full, its runs are merged into
one run of the next level, so a key is rewritten only a logarithmic number of times. Everything runs
as DataFrame operations.

Null and empty texts are one empty line. Rows without a doc_id are neither counted nor changed.
Rows that repeat a doc_id count as one document. Other columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenset.session import stored

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
RUNS_PER_LEVEL = 3

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["k1", "k2"]


class LineRuns:
    """Line keys met so far, in levels of sorted runs on the shared folder."""

    def __init__(self, per_level: int = RUNS_PER_LEVEL):
        self.per_level = per_level
        self.levels: list[list[DataFrame]] = []

    def without_known(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose key is in none of the runs."""
        for run in (run for level in self.levels for run in level):
            keys = keys.join(run, _KEY, "left_anti")
        return keys

    def add(self, keys: DataFrame, level: int = 0) -> None:
        """Keep keys that the runs do not hold yet as a new run, and merge full levels."""
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored(keys.select(_KEY).sortWithinPartitions(_KEY), f"line-run-{level}"))
        if len(self.levels[level]) == self.per_level:
            merged, *rest = self.levels[level]
            for run in rest:
                merged = merged.unionByName(run)
            self.levels[level] = []
            self.add(merged.repartition(*_KEY), level + 1)


def _line_key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(_BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _long_lines(docs: DataFrame) -> DataFrame:
    """Position and 128-bit key hash of each line that is long enough to count."""
    lines = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("pos", "line")
    )
    keyed = lines.select("doc_id", "text_hash", "pos", _line_key(F.col("line")).alias("key"))
    return keyed.where(F.char_length("key") >= MIN_CHARS).select(
        "doc_id", "text_hash", "pos", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2")
    )


def repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``pos`` of every line that is to go."""
    lines = stored(_long_lines(docs), "lines")
    repeats = lines.groupBy(_KEY).agg(F.count_distinct("doc_id").alias("n")).where(F.col("n") >= MIN_DOCS)
    lines = stored(lines.join(repeats.select(_KEY), _KEY, "left_semi"), "repeated-lines")
    cuts = [k / batches for k in range(1, batches)]
    bounds = lines.agg(F.percentile_approx("doc_id", cuts, 1000)).first()[0] or []
    highs = [*sorted(set(bounds)), None]
    runs, gone = LineRuns(), None
    for low, high in reversed(list(zip([None, *highs[:-1]], highs, strict=True))):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        holders = stored(runs.without_known(batch.groupBy(_KEY).agg(F.max("doc_id").alias("doc_id"))), "line-holders")
        runs.add(holders)
        rest = batch.join(holders, [*_KEY, "doc_id"], "left_anti").select("doc_id", "text_hash", "pos")
        gone = rest if gone is None else gone.unionByName(rest)
    return gone


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    ``docs`` has columns ``doc_id`` and ``text``, and any others.
    """
    gone = repeated_lines(docs).groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("gone"))
    gone = stored(gone, "dropped-lines").withColumnsRenamed({"doc_id": "g_id", "text_hash": "g_hash"})
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), F.split(F.coalesce("text", F.lit("")), "\n").alias("lines")
    )
    joined = rows.join(gone, (F.col("row.doc_id") == F.col("g_id")) & (F.xxhash64("row.text") == F.col("g_hash")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(left, lambda pos: F.get("lines", pos)), "\n")
    return joined.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept).alias("kept_text"),
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of column ``text``."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.select(*(F.col("kept_text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def line_report(docs: DataFrame) -> DataFrame:
    """One row per document: lines, dropped lines and the SHA-256 of the text that stays."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    )


#: The same report over a view ``documents`` (DuckDB dialect), to check small tables with.
LINE_REPORT_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
),
repeats AS (
  SELECT key, max(doc_id) AS holder FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
marked AS (SELECT k.*, r.key IS NOT NULL AND k.doc_id <> r.holder AS gone FROM keyed k LEFT JOIN repeats r USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
