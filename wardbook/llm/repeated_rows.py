"""Salting for rows with identical id and text, which hash partitioning alone cannot distribute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from wardbook.llm.tables import materialize
from wardbook.operators.joins import join_group_facts


def salt_skewed_groups(
    docs: DataFrame,
    group_key: Column,
    sizes_df: DataFrame,
    min_bytes: int,
    salt_col: str,
) -> DataFrame:
    """Add ``salt_col``: a unique salt for each row of a skewed group, and null for all other rows.

    Rows are grouped by ``group_key``. A group is skewed if it has multiple rows totalling at least
    ``min_bytes``. ``sizes_df`` has two columns: the group key and the byte size of each row.
    Only the skewed groups are materialized, which keeps their salts stable across task retries.
    """
    skewed_keys_df = materialize(
        sizes_df.toDF("identity", "size")
        .groupBy("identity")
        .agg(count("*").alias("rows"), F.sum("size").alias("size"))
        .filter((col("rows") > 1) & (col("size") >= min_bytes))
        .select("identity")
    )
    if skewed_keys_df.isEmpty():
        return docs.withColumn(salt_col, lit(None).cast("long"))

    keyed_df = docs.select(struct("*").alias("row"), group_key.alias("identity"))
    skewed_df = join_group_facts(keyed_df, skewed_keys_df, ["identity"])
    salted_df = materialize(
        skewed_df.select("row.*", monotonically_increasing_id().alias(salt_col))
    )
    unsalted_df = join_group_facts(
        keyed_df, skewed_keys_df, ["identity"], "left_anti"
    ).select("row.*")
    return salted_df.unionByName(unsalted_df, allowMissingColumns=True)
