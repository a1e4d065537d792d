"""Quality rules whose cutoffs follow each language and source.

Every text is measured: words, characters in words, symbols, repeated lines, repeated five-word runs
and words said twice in a row. A text fails outright when it is too short or repeats itself too much. For
the others, mergeable quantile sketches (KLL) of four ratios are built per language and source, merged
into one sketch per language, and turned into a range of usual values for each group. A text whose
ratios fall outside the range of its own group and outside that of its language is rejected.

A range reaches several times the distance between the quartiles beyond them, so a source without
outliers loses nothing, however unusual it is as a whole. The fewer texts a group has, the more it leans
on its language.

Null and empty texts have no words and fail; null languages and sources form groups of their own.
Repeated rows are judged each on its own. Columns of the input may have any name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenset.llm.words import hash_words, owners, sliced, split_words, window_hashes, window_starts
from lumenset.session import ship_package, stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
RUN_WORDS = 5
SYMBOLS = "[#*$%&|<>]"

#: Ratios that get a usual range, and the least width a range has on either side of the median.
RATIOS = {"word_length": 2.0, "symbol_share": 0.02, "dup_line_share": 0.5, "echo_share": 0.1}
#: How many quartile distances beyond the quartiles a value may lie.
REACH = 6.0
#: A group with so many texts widens its language's range half as far as its own texts ask for.
HALF_TRUST = 100

MEASURES = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words")]
)
_MEASURES_DDL = ", ".join(f"{f.name}: bigint" for f in MEASURES)


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    before = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return before[offsets[1:]] - before[offsets[:-1]]


def _repeated_words(hashes: np.ndarray, offsets: np.ndarray, run: int) -> np.ndarray:
    """Per text, the words inside runs of ``run`` words that occur twice or more in it."""
    fits = window_starts(offsets, run)
    starts = np.flatnonzero(fits)
    covered = np.zeros(len(hashes) + 1, np.int32)
    if len(starts):
        with np.errstate(over="ignore"):
            text = owners(offsets)[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            keys = window_hashes(hashes, run)[starts] ^ text
        again = starts[pd.Series(keys).duplicated(keep=False).to_numpy()]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + run, -1)
    return _per_text(np.cumsum(covered[:-1]) > 0, offsets)


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines that hold a word, and those of them that equal an earlier line."""
    pieces = pc.split_pattern(texts, "\n")
    coded = pieces.flatten().dictionary_encode()
    filled = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    codes = coded.indices.to_numpy().astype(np.int64)
    text = owners(offsets - offsets[0])
    kept = filled[codes]
    codes, text = codes[kept], text[kept]
    again = pd.Series(text * max(len(filled), 1) + codes).duplicated().to_numpy()
    return np.bincount(text, minlength=len(texts)), np.bincount(text[again], minlength=len(texts))


def measure_texts(texts: pa.Array) -> pa.Array:
    """The measures of each text, as a struct column."""
    texts = pc.fill_null(texts, "")
    words, offsets = split_words(texts)
    n_lines, n_dup = _lines(texts)
    hashes, text = hash_words(words), owners(offsets)
    echo = np.zeros(len(hashes), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    columns = [
        np.diff(offsets),
        _per_text(pc.utf8_length(words).to_numpy(), offsets),
        pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
        n_lines,
        n_dup,
        _repeated_words(hashes, offsets, RUN_WORDS),
        _per_text(echo, offsets),
    ]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(MEASURES))


def measures(text: Column) -> Column:
    """Struct of measures of a text column."""

    def of(texts: pa.Array) -> pa.Array:
        return sliced(measure_texts)(texts)

    return F.arrow_udf(of, f"struct<{_MEASURES_DDL}>")(text)


def base_failed(m: Column) -> Column:
    """Whether the fixed rules reject a text with measures ``m``."""
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)


def _ratios(m: Column) -> dict[str, Column]:
    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    return {
        "word_length": share(m.word_chars, m.n_words),
        "symbol_share": share(m.n_symbols, m.word_chars),
        "dup_line_share": share(m.n_dup_lines, m.n_lines),
        "echo_share": share(m.n_echo_words, m.n_words),
    }


def usual_ranges(measured: DataFrame) -> DataFrame:
    """Per language and source, the range of usual values of each ratio.

    ``measured`` has columns ``lang``, ``source`` and ``m``. The result has one row for each pair of
    them, with ``<ratio>_low`` and ``<ratio>_high``: the language's range, widened towards the group's.
    """
    passed = measured.where(~base_failed(F.col("m"))).select("lang", "source", *(c.alias(n) for n, c in _ratios(F.col("m")).items()))
    groups = passed.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(n).alias(n) for n in RATIOS)
    )
    groups = stored(groups, "quality-sketches")
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(n).alias(n) for n in RATIOS))

    def fences(prefix: str) -> list[Column]:
        found = []
        for name, least in RATIOS.items():
            q1, q2, q3 = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.5, 0.75))
            reach = REACH * (q3 - q1)
            found += [
                F.least(q1 - reach, q2 - least).alias(f"{prefix}{name}_low"),
                F.greatest(q3 + reach, q2 + least).alias(f"{prefix}{name}_high"),
            ]
        return found

    own = groups.select("lang", "source", "n", *fences("own_"))
    shared = languages.select(F.col("lang").alias("of_lang"), *fences("all_"))
    trust = F.col("n") / (F.col("n") + HALF_TRUST)
    both = []
    for name in RATIOS:
        own_low, own_high, low, high = (F.col(f"{of}{name}_{end}") for of in ("own_", "all_") for end in ("low", "high"))
        both += [
            (low - trust * F.greatest(low - own_low, F.lit(0.0))).alias(f"{name}_low"),
            (high + trust * F.greatest(own_high - high, F.lit(0.0))).alias(f"{name}_high"),
        ]
    return own.join(shared, F.col("lang").eqNullSafe(F.col("of_lang"))).select("lang", "source", *both)


def judge(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with its measures ``m`` and booleans ``failed`` and ``kept``.

    ``docs`` has columns ``text``, ``lang`` and ``source``, and any others.
    """
    ship_package(docs.sparkSession)
    measured = docs.select("lang", "source", measures(F.col("text")).alias("m"))
    ranges = stored(usual_ranges(stored(measured, "quality-measures")), "quality-ranges").select(
        F.col("lang").alias("r_lang"), F.col("source").alias("r_source"), F.struct(*_range_columns()).alias("usual")
    )
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), measures(F.col("text")).alias("m"))
    joined = rows.join(
        ranges, F.col("row.lang").eqNullSafe(F.col("r_lang")) & F.col("row.source").eqNullSafe(F.col("r_source")), "left"
    )
    failed = base_failed(F.col("m"))
    unusual = F.lit(False)
    for name, value in _ratios(F.col("m")).items():
        unusual |= ~value.between(F.col(f"usual.{name}_low"), F.col(f"usual.{name}_high"))
    return joined.select("row", "m", failed.alias("failed"), (~failed & ~F.coalesce(unusual, F.lit(False))).alias("kept"))


def _range_columns() -> list[str]:
    return [f"{name}_{end}" for name in RATIOS for end in ("low", "high")]


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns."""
    return judge(docs).where("kept").select("row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, whether the fixed rules failed it and whether it is kept."""
    return judge(docs.select("doc_id", "text", "lang", "source")).select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        F.col("failed").alias("base_failed"), "kept",
    )
