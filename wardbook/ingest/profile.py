"""Data profiling for raw sheets and stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from wardbook.functions.cells import INTEGER_PATTERN, DECIMAL_PATTERN, cell_text
from wardbook.schema import PRIMARY_KEY, STAY_COLUMNS

# Ordered from narrowest to widest: each type can represent the values of those before it.
INFERRED_TYPES = ["empty", "integer", "decimal", "text"]


def profile_sheets(raw_df: DataFrame, sheet_col: str = "sheet_id") -> DataFrame:
    """Return the row count, non-null count and narrowest inferred type per sheet and column."""
    sheet_profiles = raw_df.groupBy(sheet_col).agg(
        count("*").alias("total_rows"),
        *(_profile_column(name).alias(name) for name in STAY_COLUMNS)
    )
    return sheet_profiles.unpivot(
        [sheet_col, "total_rows"], None, "column_name", "profile"
    ).select(sheet_col, "column_name", "total_rows", "profile.*")


def describe_columns(df: DataFrame, key_col: str = PRIMARY_KEY) -> DataFrame:
    """Return one row per column with its position, data type and non-null count."""
    column_stats = (
        struct(
            lit(position).cast("long").alias("column_position"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit(name == key_col).alias("is_key"),
            count(df[position - 1]).alias("non_null"),
            count("*").alias("total_rows"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def preview_rows(stays: DataFrame, num_rows: int = 6) -> DataFrame:
    """Return the stays with the smallest ids, regardless of the table's physical layout.

    The ids are looked up first, so the other columns are read only from the matching pages.
    """
    max_id = (
        stays.select(PRIMARY_KEY)
        .orderBy(PRIMARY_KEY)
        .limit(num_rows)
        .agg(F.max(PRIMARY_KEY))
        .scalar()
    )
    return stays.filter(col(PRIMARY_KEY) <= max_id).orderBy(PRIMARY_KEY).limit(num_rows)


def _profile_column(name: str) -> Column:
    text = cell_text(col(name))
    type_index = (
        when(text.isNull(), INFERRED_TYPES.index("empty"))
        .when(text.rlike(INTEGER_PATTERN), INFERRED_TYPES.index("integer"))
        .when(text.rlike(DECIMAL_PATTERN), INFERRED_TYPES.index("decimal"))
        .otherwise(INFERRED_TYPES.index("text"))
    )
    return struct(
        count(text).alias("non_null"),
        lit(INFERRED_TYPES)[F.max(type_index)].alias("inferred_type"),
    )
