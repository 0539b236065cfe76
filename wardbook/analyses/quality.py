"""Audit sampling and data quality checks for stay and change feed issues that constraints miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from wardbook.functions.dates import format_month, month_start
from wardbook.functions.labels import label_key
from wardbook.functions.stays import (
    followup_gap_days,
    net_amount,
    rating_in_range,
    stay_days,
)
from wardbook.operators.changes import ADMIT, BILL, DISCHARGE, FOLLOWUP
from wardbook.operators.joins import KeySet, join_group_facts
from wardbook.operators.spellings import merge_spellings, with_label_keys
from wardbook.schema import PRIMARY_KEY
from wardbook.workspace import checkpointed

DUPLICATE_KEY_COLUMNS = (
    "admit_date",
    "discharge_date",
    "diagnosis",
    "doctor",
    "billing_amount",
)

# Maps each change type to the column it first populates.
COLUMN_BY_CHANGE_TYPE = {
    ADMIT: PRIMARY_KEY,
    DISCHARGE: "discharge_date",
    BILL: "billing_amount",
    FOLLOWUP: "followup_date",
}


def findings() -> dict[str, Column]:
    """Return the failure condition of each data quality check, by name. A null result passes."""
    return {
        "missing_label": isnull("diagnosis")
        | isnull("bed_occupancy")
        | isnull("doctor"),
        "negative_stay": stay_days() < 0,
        "followup_before_discharge": followup_gap_days() < 0,
        "unbilled": isnotnull("discharge_date") & isnull("billing_amount"),
        "negative_amount": least("billing_amount", "health_insurance_amount") < 0,
        "over_insured": net_amount() < 0,
        "bad_feedback": ~rating_in_range(),
    }


def stay_quality_audit(stays: DataFrame) -> DataFrame:
    """Count the stays that fail each check, and those that fail any, per admission month."""
    conditions = findings()
    return (
        stays.groupBy(month_start("admit_date").alias("month"))
        .agg(
            count("*").alias("patients"),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            count_if(greatest(*conditions.values())).alias("flagged"),
        )
        .withColumn("month", format_month("month"))
    )


def duplicate_stay_entries(stays: DataFrame) -> DataFrame:
    """Find stays recorded under multiple ids, with each duplicate group's lowest id and size.

    Rows are duplicates when their dates, diagnosis, doctor and bill are all non-null and equal.
    Nearly all groups are pairs, whose ids are the aggregate's min and max. Only larger groups are
    joined back to the stays, which usually avoids a second shuffle of the table.
    """
    complete_stays = with_label_keys(
        stays.dropna(subset=DUPLICATE_KEY_COLUMNS), "diagnosis", "doctor"
    )
    duplicate_groups = checkpointed(
        complete_stays.groupBy(*DUPLICATE_KEY_COLUMNS)
        .agg(
            F.min(PRIMARY_KEY).alias("first_patient_id"),
            F.max(PRIMARY_KEY).alias("last_patient_id"),
            count("*").alias("entries"),
        )
        .filter(col("entries") > 1)
    )
    is_pair = col("entries") == 2
    output_cols = [PRIMARY_KEY, "first_patient_id", "entries"]
    pair_ids = explode(array("first_patient_id", "last_patient_id"))
    pair_rows = duplicate_groups.filter(is_pair).withColumn(PRIMARY_KEY, pair_ids)
    larger_group_rows = join_group_facts(
        complete_stays, duplicate_groups.filter(~is_pair), DUPLICATE_KEY_COLUMNS
    )
    return pair_rows.select(output_cols).union(larger_group_rows.select(output_cols))


def lost_changes(stays: DataFrame, changes: DataFrame) -> DataFrame:
    """Detect events missing from the change feed so that they can be requested again.

    Every change carries a full row image. An event is missing when a change has a value that is
    absent from the stored stay, and the patient has no change of the type that populates it.
    ``noticed_at`` is the timestamp of the earliest change containing that value.
    """
    populated_flags = array(
        *(
            struct(
                lit(change_type).alias("lost_type"), isnotnull(column).alias("shown")
            )
            for change_type, column in COLUMN_BY_CHANGE_TYPE.items()
        )
    )
    candidates = checkpointed(
        changes.select(
            PRIMARY_KEY, "change_type", "changed_at", inline(populated_flags)
        )
        .groupBy(PRIMARY_KEY, "lost_type")
        .agg(
            F.min(when(col("shown"), col("changed_at"))).alias("noticed_at"),
            bool_or(col("change_type") == col("lost_type")).alias("arrived"),
        )
        .filter(isnotnull("noticed_at") & ~col("arrived"))
        .drop("arrived")
    )
    stored = (
        KeySet(candidates, PRIMARY_KEY)
        .matching(stays)
        .select(PRIMARY_KEY, inline(populated_flags))
        .filter("shown")
    )
    return candidates.join(stored, [PRIMARY_KEY, "lost_type"], "left_anti")


def audit_sample(
    stays: DataFrame, samples_per_diagnosis: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a random sample stratified by diagnosis, with weights that scale it to all stays.

    The stays with the smallest hashes of ``seed`` and id are selected, so the sample does not
    depend on row order or partitioning. To avoid sorting the whole table, each diagnosis's hashes
    are split into ``samples_per_diagnosis`` buckets. If no bucket is empty, the largest bucket
    minimum is an upper bound on the sampled hashes and is used as a pre-filter.
    """
    row_hash = col("lot")
    stratum_size = col("group_stays")
    hashed_stays = stays.select(
        PRIMARY_KEY, "diagnosis", xxhash64(lit(seed), PRIMARY_KEY).alias("lot")
    )
    buckets = hashed_stays.groupBy(
        "diagnosis", pmod(row_hash, lit(samples_per_diagnosis)).alias("pile")
    ).agg(F.min(row_hash).alias("least_lot"), count("*").alias("stays"))
    strata = (
        merge_spellings(buckets, "diagnosis", "pile", least_lot=F.min)
        .groupBy(col("diagnosis").alias("shown"))
        .agg(
            when(count("*") == samples_per_diagnosis, F.max("least_lot")).alias(
                "highest_drawn"
            ),
            F.sum("stays").alias("group_stays"),
        )
        .withColumn("diagnosis", label_key("shown"))
    )
    return (
        join_group_facts(
            with_label_keys(hashed_stays, "diagnosis"), strata, ["diagnosis"]
        )
        .filter(row_hash <= coalesce("highest_drawn", row_hash))
        .withColumn(
            "draw_no",
            row_number().over(
                Window.partitionBy("shown").orderBy(row_hash, PRIMARY_KEY)
            ),
        )
        .filter(col("draw_no") <= samples_per_diagnosis)
        .select(
            col("shown").alias("diagnosis"),
            col("draw_no").cast("long"),
            PRIMARY_KEY,
            stratum_size,
            (stratum_size / least(stratum_size, lit(samples_per_diagnosis))).alias(
                "weight"
            ),
        )
    )
