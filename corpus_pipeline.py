"""From raw documents to packed training sequences.

Documents that fail the quality rules go, lines that many documents share stay in one of them, one
document of each group of near duplicates stays, the sources are mixed at their target weights, and
the words of the mix are packed into sequences. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenset.llm import line_dedup, mixing, near_dedup, packing, quality_rules
from lumenset.session import stored
from lumenset.sources.tables import table_path


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with ``text``."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source. Null and empty texts go."""
    return quality_rules.keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; a line that three or more of them share stays in the one with the largest id."""
    return _with_length(line_dedup.without_repeated_lines(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Near duplicates here share 80 % of their runs of five words."""
    return near_dedup.keep_one_of_each(docs, percent=80, run=5)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in no set order. A null source is a source of its own."""
    return _with_length(mixing.mixed_documents(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece of a training sequence, with its text. Every word of ``docs`` is in one piece."""
    return packing.packed_texts(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near dedup", one_of_each),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
