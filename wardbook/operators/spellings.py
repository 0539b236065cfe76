"""Grouping by labels that have several spelling variants.

A label's display spelling is its smallest variant by code point across the whole column, so it is
consistent across reports regardless of which rows they filter out.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from wardbook.functions.labels import label_key
from wardbook.operators.joins import join_null_safe
from wardbook.workspace import checkpointed


def merge_spellings(
    cells: DataFrame, label: str, *keys: str, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Re-aggregate totals grouped by raw spelling into totals per normalised label.

    Labels are normalised only on the small pre-aggregated ``cells``, so one table scan is enough.
    ``cells`` must contain every spelling in the column, and the other ``keys`` should have low
    cardinality, such as calendar periods, so that each label has few cells. All remaining columns
    are summed unless ``agg_funcs`` specifies another aggregate function for them.
    """
    return merge_keyed_spellings(cells, label, *keys, **agg_funcs).drop("label_key")


def merge_keyed_spellings(
    cells: DataFrame, label: str, *keys: str, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Like :func:`merge_spellings`, but keep ``label_key`` for later grouping without a shuffle."""
    measures = [name for name in cells.columns if name not in (label, *keys)]
    return (
        cells.withColumn("label_key", label_key(label))
        .withColumn(label, F.min(label).over(Window.partitionBy("label_key")))
        .groupBy("label_key", label, *keys)
        .agg(*(agg_funcs.get(name, F.sum)(name).alias(name) for name in measures))
    )


def merge_crossed_spellings(
    cells: DataFrame, labels: Sequence[str], *keys: str
) -> DataFrame:
    """Like :func:`merge_spellings`, for sums grouped by several label columns.

    The cells may be skewed toward one label, so display spellings come from a join rather than a
    window. The cells are checkpointed so that the table is scanned only once.
    """
    cells = checkpointed(cells)
    measures = [name for name in cells.columns if name not in (*labels, *keys)]
    merged = (
        with_label_keys(cells, *labels)
        .groupBy(*labels, *keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return with_display_labels(merged, cells, *labels)


def with_label_keys(df: DataFrame, *labels: str) -> DataFrame:
    """Replace labels with normalised keys; :func:`with_display_labels` maps the keys back."""
    return df.withColumns({label: label_key(label) for label in labels})


def get_display_spellings(source: DataFrame, label: str) -> DataFrame:
    """Return one row per label: its key in column ``label``, its display spelling in ``shown``."""
    # Use a window: Catalyst would merge a second aggregate with the first and sort all rows by key.
    window = Window.partitionBy(label).orderBy("shown")
    return (
        source.select(col(label).alias("shown"))
        .distinct()
        .withColumn(label, label_key("shown"))
        .withColumn("place", row_number().over(window))
        .filter(col("place") == 1)
        .drop("place")
    )


def with_display_labels(
    report: DataFrame, source: DataFrame, *labels: str
) -> DataFrame:
    """Replace the label keys of an aggregated report with display spellings from ``source``."""
    columns = report.columns
    for label in labels:
        # A regular equi-join would push a not-null filter on the key down to every source row.
        report = (
            join_null_safe(
                report, get_display_spellings(source, label), [label], "left"
            )
            .withColumn(label, col("shown"))
            .select(columns)
        )
    return report
