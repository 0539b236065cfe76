"""Blocking keys for matching strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
)


def explode_edit_positions(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per edit position, with the prefix and suffix around it as ``opening``.

    The positions are every character and every gap, including both ends. Two distinct strings
    differ by one insertion, deletion or substitution exactly when they share an ``opening``. Each
    ``opening`` is shared by at most one distinct string per character of the alphabet, plus one.
    """
    skip_len = col("_skipped")
    prefix_len = col("_kept")
    prefix = left(text_col, prefix_len)
    suffix = substr(text_col, prefix_len + skip_len + 1)
    return (
        df.withColumn("_skipped", explode(lit([0, 1])))
        .filter(length(text_col) >= skip_len)
        .withColumn("_kept", explode(sequence(lit(0), length(text_col) - skip_len)))
        .select(*df.columns, array(prefix, suffix).alias("opening"))
    )
