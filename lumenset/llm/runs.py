"""The text operators over tables stored as ``<root>/<table>.parquet``, each with its usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenset.llm import (
    fingerprints,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    passages,
    phrases,
    pseudonyms,
    quality_rules,
    ranked_search,
    top_k,
    warc,
)
from lumenset.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return quality_rules.quality_report(_read(spark, root, "documents"))


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    return line_dedup.line_report(_read(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of each document, and the one document of it that is kept."""
    return near_dedup.near_duplicate_groups(_read(spark, root, "documents"))


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes of each document."""
    return mixing.mix_report(_read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences that hold all words of all documents."""
    return packing.pack_documents(_read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors nearest to each hundredth one."""
    return top_k.nearest_to_every_hundredth(_read(spark, root, "embeddings"))


def pseudonymized_documents(spark: SparkSession, root: str, key: bytes = pseudonyms.TRIAL_KEY) -> DataFrame:
    """All documents with pseudonyms for personal data."""
    return pseudonyms.pseudonymized_documents(_read(spark, root, "documents"), key)


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    return passages.without_repeated_passages(_read(spark, root, "documents"), digest=True)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    return warc.archived_pages(_read(spark, root, "pages"))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language_id.language_report(_read(spark, root, "documents"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and of the same texts with their last half replaced."""
    return fingerprints.edit_report(_read(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.ranked_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_read(spark, root, "documents"))
