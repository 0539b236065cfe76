"""Streaming jobs that raise alerts from the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    make_dt_interval,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.stays import FOLLOWUP_DUE_DAYS
from wardbook.operators.changes import BILL, DISCHARGE, FOLLOWUP, VOID
from wardbook.operators.joins import KeySet, join_group_facts
from wardbook.operators.spellings import with_label_keys
from wardbook.plans.incremental import append_new_changes
from wardbook.schema import PRIMARY_KEY
from wardbook.sources.database import Database, Draft
from wardbook.streaming.deliveries import start_streaming_job
from wardbook.workspace import checkpointed

BILLING_ALERTS = "billing_alerts"
USUAL_BILLS = "usual_bills"

FOLLOWUP_ALERTS = "followup_alerts"
FOLLOWUP_REMINDERS = "followup_reminders"
FOLLOWUP_EVENTS = "followup_events"
FOLLOWUP_WATERMARK = "followup_clock"


def start_billing_alerts(
    stays: DataFrame,
    changes: DataFrame,
    database: Database,
    every: str | None = None,
    threshold_factor: float = 2,
    min_bills: int = 5,
) -> StreamingQuery:
    """Append each bill above ``threshold_factor`` times its baseline to ``billing_alerts``.

    The baseline is the mean positive bill in ``stays`` for the diagnosis and bed type. It is
    stored when the job first starts, so the same change always produces the same result.
    """
    group_keys = ["diagnosis", "bed_occupancy"]
    amount = col("billing_amount")

    def initialize(draft: Draft) -> None:
        baselines = (
            with_label_keys(
                stays.filter(amount > 0).dropna(subset=group_keys), *group_keys
            )
            .groupBy(*group_keys)
            .agg(
                (F.sum(amount) / count("*")).alias("usual_bill"),
                count("*").alias("bills"),
            )
        )
        draft.replace(USUAL_BILLS, baselines.filter(col("bills") >= min_bills))
        schema = (
            "change_id bigint, patient_id bigint, billing_amount int, usual_bill double"
        )
        draft.create(BILLING_ALERTS, schema, "change_id")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        alerts = (
            join_group_facts(
                with_label_keys(batch_df, *group_keys),
                draft.read(USUAL_BILLS),
                group_keys,
            )
            .filter(amount > col("usual_bill") * threshold_factor)
            .select("change_id", PRIMARY_KEY, amount, "usual_bill")
        )
        append_new_changes(draft, BILLING_ALERTS, alerts)

    bills = changes.filter(col("change_type") == BILL).select(
        "change_id", PRIMARY_KEY, amount, *group_keys
    )
    return start_streaming_job(
        bills, database, BILLING_ALERTS, initialize, process_batch, every
    )


def start_followup_alerts(
    changes: DataFrame,
    database: Database,
    every: str | None = None,
    due_days: int = FOLLOWUP_DUE_DAYS,
) -> StreamingQuery:
    """Maintain ``followup_alerts``: patients with no follow-up within ``due_days`` of discharge.

    The job uses event time: the watermark is the latest ``changed_at`` seen. Patients are
    re-evaluated when their events arrive, so an on-time follow-up retracts the alert however late
    it is reported. Patients not yet due are stored in ``followup_reminders``, which is partitioned
    by due day, and are re-evaluated when the watermark reaches that day.
    """
    events = changes.select(PRIMARY_KEY, "change_type", "changed_at")

    def initialize(draft: Draft) -> None:
        schema = "patient_id bigint, discharged_at timestamp_ntz, due_at timestamp_ntz"
        draft.create(FOLLOWUP_ALERTS, schema, PRIMARY_KEY)
        draft.create(FOLLOWUP_REMINDERS, "due_day bigint, patient_id bigint", "due_day")
        draft.create(FOLLOWUP_EVENTS, events.schema, PRIMARY_KEY)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        watermark, watermark_day = _advance_watermark(draft, batch_df)
        if watermark_day is None:
            return
        is_relevant = col("change_type").isin(DISCHARGE, FOLLOWUP, VOID)
        new_events = checkpointed(batch_df.filter(is_relevant))
        draft.append(FOLLOWUP_EVENTS, new_events)

        reminders = draft.read_up_to(FOLLOWUP_REMINDERS, watermark_day)
        patients = checkpointed(
            reminders.select(PRIMARY_KEY)
            .union(new_events.select(PRIMARY_KEY))
            .distinct()
        )
        candidate_events = draft.read_around(FOLLOWUP_EVENTS, patients)
        outstanding = checkpointed(
            _find_missed_followups(
                candidate_events, KeySet(patients, PRIMARY_KEY), due_days
            )
        )
        is_overdue = col("due_at") < watermark
        draft.upsert(
            FOLLOWUP_ALERTS, outstanding.filter(is_overdue), withdrawn=patients
        )
        pending = outstanding.filter(~is_overdue).select(
            _to_epoch_day(col("due_at")).alias("due_day"), PRIMARY_KEY
        )
        draft.upsert(
            FOLLOWUP_REMINDERS,
            pending,
            withdrawn=reminders.select("due_day").distinct(),
        )

    return start_streaming_job(
        events, database, FOLLOWUP_ALERTS, initialize, process_batch, every
    )


def _to_epoch_day(timestamp: Column) -> Column:
    return unix_date(to_date(timestamp))


def _advance_watermark(draft: Draft, batch_df: DataFrame) -> tuple[Column, int | None]:
    """Advance the watermark to the latest ``changed_at`` seen; return it and its epoch day."""

    def get_watermark() -> Column:
        return lit(draft.notes.get(FOLLOWUP_WATERMARK)).cast("timestamp_ntz")

    latest = greatest(F.max("changed_at"), get_watermark())
    draft.notes[FOLLOWUP_WATERMARK], epoch_day = batch_df.agg(
        latest.cast("string"), _to_epoch_day(latest)
    ).first()
    return get_watermark(), epoch_day


def _find_missed_followups(
    events: DataFrame, patients: KeySet, due_days: int
) -> DataFrame:
    """Return the ``patients`` with no follow-up or void between first discharge and its due time."""
    events = events.filter(patients.in_range)
    is_discharge = col("change_type") == DISCHARGE
    first_discharges = (
        events.filter(is_discharge)
        .groupBy(PRIMARY_KEY)
        .agg(F.min("changed_at").alias("discharged_at"))
    )
    due_at = col("discharged_at") + make_dt_interval(lit(due_days))
    discharges = checkpointed(
        patients.matching(first_discharges).withColumn("due_at", due_at)
    )
    resolved = join_group_facts(
        events.filter(~is_discharge), discharges, [PRIMARY_KEY]
    ).filter(col("changed_at").between(col("discharged_at"), col("due_at")))
    return discharges.join(
        resolved.select(PRIMARY_KEY).distinct(), PRIMARY_KEY, "left_anti"
    )
