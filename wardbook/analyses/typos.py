"""Detect label typos, which split the aggregates for a diagnosis, bed type, test or doctor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, left, length, min_by, struct

from wardbook.functions.labels import label_key
from wardbook.operators.components import find_component_roots
from wardbook.operators.edits import explode_edit_positions
from wardbook.operators.joins import join_group_facts
from wardbook.schema import LABEL_COLUMNS
from wardbook.workspace import checkpointed


def doctor_name_clusters(stays: DataFrame) -> DataFrame:
    """Cluster doctor name spellings into connected components linked by single-character edits.

    Each cluster is named after the spelling with the most stays.
    """
    spellings = checkpointed(
        stays.filter(col("doctor").isNotNull())
        .groupBy("doctor")
        .agg(count("*").alias("patients"))
        .withColumn("node", label_key("doctor"))
    )
    # Names sharing a blocking key ("opening") only need an edge to the smallest to be connected.
    edges = explode_edit_positions(spellings.select("node").distinct(), "node").select(
        "node", F.min("node").over(Window.partitionBy("opening")).alias("smallest")
    )
    members = spellings.join(find_component_roots(edges), "node", "left").select(
        "doctor", "patients", coalesce("root", "node").alias("cluster")
    )
    clusters = members.groupBy("cluster").agg(
        min_by("doctor", struct(-col("patients"), "doctor")).alias("cluster_name"),
        count("*").alias("cluster_spellings"),
        F.sum("patients").alias("cluster_patients"),
    )
    return join_group_facts(members, clusters, ["cluster"]).drop("cluster")


def count_spellings(stays: DataFrame) -> DataFrame:
    """Return the ``count`` per ``column_name`` and ``spelling`` across the label columns."""
    spellings = stays.unpivot([], LABEL_COLUMNS, "column_name", "spelling").dropna()
    return spellings.groupBy("column_name", "spelling").count()


def label_corrections(stays: DataFrame, min_frequency_ratio: int = 10) -> DataFrame:
    """Suggest a correction for each label that looks like a typo.

    The suggestion is the most frequent label in the same column that is one edit away or has two
    extra trailing characters. It must have at least ``min_frequency_ratio`` times as many stays.
    """
    return suggest_corrections(count_spellings(stays), min_frequency_ratio)


def suggest_corrections(
    spelling_counts: DataFrame, min_frequency_ratio: int = 10
) -> DataFrame:
    """Compute :func:`label_corrections` from the output of :func:`count_spellings`."""
    if min_frequency_ratio <= 1:
        raise ValueError("dominance must be above 1")
    labels = checkpointed(
        spelling_counts.groupBy("column_name", label_key("spelling").alias("key")).agg(
            F.min("spelling").alias("label"), F.sum("count").alias("stays")
        )
    )
    candidate = struct((-col("stays")).alias("minus_stays"), "label", "stays")
    single_edit_matches = explode_edit_positions(labels, "key").select(
        "column_name",
        "key",
        F.min(candidate).over(Window.partitionBy("column_name", "opening")),
    )
    prefix_matches = labels.filter(length("key") > 2).select(
        "column_name", left("key", length("key") - 2), candidate
    )
    best_matches = (
        single_edit_matches.union(prefix_matches)
        .toDF("column_name", "key", "meant")
        .groupBy("column_name", "key")
        .agg(F.min("meant").alias("meant"))
    )
    return (
        labels.join(best_matches, ["column_name", "key"])
        .filter(col("meant.stays") >= col("stays") * min_frequency_ratio)
        .select(
            "column_name",
            "label",
            "stays",
            col("meant.label").alias("suggestion"),
            col("meant.stays").alias("suggestion_stays"),
        )
    )
