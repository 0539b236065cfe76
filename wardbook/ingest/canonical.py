"""Canonicalize labels so that incoming rows add no new spelling variants to the stored table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, first, lit

from wardbook.functions.labels import label_key
from wardbook.operators.joins import join_group_facts
from wardbook.schema import LABEL_COLUMNS


def build_canonical_mapping(stays: DataFrame, pending: DataFrame) -> DataFrame:
    """Map every spelling in each label column to its ``canonical`` spelling.

    The stored spelling that sorts first is canonical. New labels fall back to the pending spelling
    that sorts first.
    """
    is_stored = col("is_stored")
    labels = stays.select(*LABEL_COLUMNS, lit(True).alias("is_stored")).unionByName(
        pending.select(*LABEL_COLUMNS, lit(False).alias("is_stored"))
    )
    spellings = (
        labels.unpivot("is_stored", LABEL_COLUMNS, "column_name", "spelling")
        .filter(col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(
            count_if(is_stored).alias("stored_rows"),
            count_if(~is_stored).alias("pending_rows"),
        )
    )
    priority_window = Window.partitionBy("column_name", label_key("spelling")).orderBy(
        col("stored_rows") == 0, "spelling"
    )
    canonical = first("spelling").over(priority_window).alias("canonical")
    return spellings.select(
        "column_name", "spelling", canonical, "stored_rows", "pending_rows"
    )


def canonicalize_labels(pending: DataFrame, mapping: DataFrame) -> DataFrame:
    """Canonicalize pending labels using the stored output of :func:`build_canonical_mapping`."""
    columns = pending.columns
    variants = mapping.filter(
        (col("spelling") != col("canonical")) & (col("pending_rows") > 0)
    )
    for label_col in LABEL_COLUMNS:
        corrections = variants.filter(col("column_name") == label_col).select(
            col("spelling").alias(label_col), "canonical"
        )
        pending = (
            join_group_facts(pending, corrections, [label_col], how="left")
            .withColumn(label_col, coalesce("canonical", label_col))
            .select(columns)
        )
    return pending
