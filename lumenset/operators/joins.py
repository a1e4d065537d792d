"""Row selection shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def in_dataset(df: DataFrame, dataset_id: str | None) -> DataFrame:
    """Rows of one dataset, selected by a column predicate that reaches the scan."""
    if dataset_id is None:
        return df
    return df.where(F.col("dataset_id") == F.lit(dataset_id))
