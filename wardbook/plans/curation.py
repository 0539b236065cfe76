"""Derived tables for downstream consumers: cleaned stays and an anonymized research extract."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardbook.analyses.quality import DUPLICATE_KEY_COLUMNS, findings
from wardbook.analyses.typos import suggest_corrections, count_spellings
from wardbook.functions.dates import format_month
from wardbook.functions.labels import label_key
from wardbook.functions.stays import stay_days
from wardbook.operators.joins import KeySet, broadcast_if_small, join_group_facts
from wardbook.schema import PRIMARY_KEY, LABEL_COLUMNS, STAY_COLUMNS
from wardbook.sources.database import Database
from wardbook.workspace import checkpointed, materialized

CURATED_STAYS = "curated_stays"
SET_ASIDE_STAYS = "set_aside_stays"
LABEL_CHANGES = "label_changes"
RESEARCH_EXTRACT = "research_extract"
EXTRACT_REPORT = "research_extract_report"

PLAUSIBILITY_CHECKS = (
    "negative_stay",
    "followup_before_discharge",
    "negative_amount",
    "over_insured",
    "bad_feedback",
)


def curate_stays(stays: DataFrame, database: Database) -> DataFrame:
    """Correct labels, drop implausible and duplicate rows, and publish and return ``curated_stays``.

    Rejected rows go to ``set_aside_stays`` with their original values and their ``reasons``.
    Deduplication keeps the smallest patient id. ``label_changes`` logs every corrected label.
    """
    with database.next_release() as draft:
        spellings = checkpointed(count_spellings(stays))
        label_mapping = _build_label_mapping(spellings).join(
            suggest_corrections(spellings), ["column_name", "label"], "left"
        )
        label_mapping = label_mapping.withColumn(
            "label", coalesce("suggestion", "label")
        )
        with_raw_labels = stays.select(
            *STAY_COLUMNS, struct(*LABEL_COLUMNS).alias("typed")
        )
        corrected = materialized(_apply_label_mapping(with_raw_labels, label_mapping))

        failed_checks = concat_ws(
            ",", *(when(findings()[name], name) for name in PLAUSIBILITY_CHECKS)
        )
        dedup_candidates = corrected.filter(failed_checks == "").dropna(
            subset=DUPLICATE_KEY_COLUMNS
        )
        key_groups = dedup_candidates.groupBy(*DUPLICATE_KEY_COLUMNS).agg(
            F.min(PRIMARY_KEY).alias("first"), count("*")
        )
        duplicates = (
            join_group_facts(
                dedup_candidates,
                key_groups.filter(key_groups[-1] > 1),
                DUPLICATE_KEY_COLUMNS,
            )
            .filter(col(PRIMARY_KEY) > col("first"))
            .select(PRIMARY_KEY, format_string("repeats patient %d", "first"))
        )
        implausible = corrected.filter(failed_checks != "").select(
            PRIMARY_KEY, failed_checks.alias("reasons")
        )
        rejections = checkpointed(implausible.union(duplicates))

        raw_labels = col("typed")
        label_pairs = (
            struct(
                raw_labels[name].alias("old_text"), col(name).alias("new_text")
            ).alias(name)
            for name in LABEL_COLUMNS
        )
        changes = corrected.select(PRIMARY_KEY, *label_pairs).unpivot(
            PRIMARY_KEY, None, "column_name", "pair"
        )
        changes = changes.select(PRIMARY_KEY, "column_name", "pair.*").filter(
            "old_text != new_text"
        )
        draft.replace_all(
            {
                CURATED_STAYS: KeySet(rejections, PRIMARY_KEY)
                .others(corrected)
                .select(*STAY_COLUMNS),
                SET_ASIDE_STAYS: stays.join(
                    broadcast_if_small(rejections), PRIMARY_KEY
                ),
                LABEL_CHANGES: changes,
            }
        )
        return draft.read(CURATED_STAYS)


def publish_research_extract(
    stays: DataFrame, database: Database, min_group_size: int = 5
) -> DataFrame:
    """Publish and return ``research_extract``: the stays without ids, doctors or exact dates.

    Enforces k-anonymity on period, diagnosis and bed type, with k = ``min_group_size``. Round 1
    generalizes dates to months, round 2 to years, and round 3 also drops the diagnosis; remaining
    stays are suppressed. The rounds operate on pre-aggregated counts at the finest grain.
    ``research_extract_report`` counts the stays released per round, with a null round for the
    suppressed stays.
    """
    keys = ["month", "diagnosis", "bed_occupancy"]
    year = expr("left(month, length(month) - 3)")
    generalizations = [
        ("month", "diagnosis"),
        (year, "diagnosis"),
        (year, lit(None).cast("string")),
    ]
    with database.next_release() as draft:
        normalized = _apply_label_mapping(
            stays.drop("doctor"), _build_label_mapping(count_spellings(stays))
        )
        normalized = normalized.withColumn("month", format_month("admit_date"))

        remaining, released = checkpointed(normalized.groupBy(*keys).count()), []
        for round_number, generalized_cols in enumerate(generalizations, 1):
            group_cols = ["period", "released_as", "bed_occupancy"]
            cells = remaining.select(*keys, "count", *generalized_cols).toDF(
                *keys, "count", *group_cols[:2]
            )
            group_sizes = cells.groupBy(*group_cols).agg(F.sum("count").alias("size"))
            cells = checkpointed(join_group_facts(cells, group_sizes, group_cols))
            releasable = cells.filter(col("size") >= min_group_size)
            released.append(
                releasable.withColumn("release_round", lit(round_number).cast("long"))
            )
            remaining = cells.filter(col("size") < min_group_size)

        extract = join_group_facts(
            normalized, reduce(DataFrame.union, released), keys
        ).select(
            "release_round",
            "period",
            col("released_as").alias("diagnosis"),
            "bed_occupancy",
            "test",
            stay_days().alias("stay_days"),
            isnotnull("followup_date").alias("followed_up"),
            "billing_amount",
            "health_insurance_amount",
        )
        round_counts = (
            cells.agg(lit(round_number).cast("long"), zeroifnull(F.sum("count")))
            for round_number, cells in [*enumerate(released, 1), (None, remaining)]
        )
        report = reduce(DataFrame.union, round_counts).toDF("release_round", "stays")
        # Sort by all columns so that row order does not leak the order of the patient ids.
        extract = extract.orderBy(extract.columns)
        draft.replace_all({RESEARCH_EXTRACT: extract, EXTRACT_REPORT: report})
        return draft.read(RESEARCH_EXTRACT)


def _build_label_mapping(spellings: DataFrame) -> DataFrame:
    """Map each spelling to its ``label``: the smallest variant differing only in case or accents."""
    label_window = Window.partitionBy("column_name", label_key("spelling"))
    return spellings.select(
        "column_name", "spelling", F.min("spelling").over(label_window).alias("label")
    )


def _apply_label_mapping(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Replace each ``spelling`` with its ``label`` in the label columns present in ``df``."""
    replacements = checkpointed(label_mapping.filter("spelling != label"))
    columns = df.columns
    for name in (name for name in LABEL_COLUMNS if name in columns):
        column_mapping = replacements.filter(col("column_name") == name).select(
            "spelling", "label"
        )
        df = join_group_facts(df, column_mapping.toDF(name, "label"), [name], "left")
        df = df.withColumn(name, coalesce("label", name)).select(columns)
    return df
