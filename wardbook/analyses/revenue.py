"""Revenue reports: accrual, billing outliers, concentration, yearly change and restatement."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardbook.functions.dates import (
    format_month,
    month_start,
    calendar_months_between,
    year_of,
    timestamp_ntz_literal,
)
from wardbook.functions.exact import divide_ceil, divide_half_up, divide_truncate
from wardbook.functions.stays import billed_days, net_amount
from wardbook.operators.changes import CHANGE_ORDER, is_void
from wardbook.operators.joins import broadcast_if_small, join_group_facts
from wardbook.operators.ordering import with_running_totals
from wardbook.operators.quantiles import exact_percentiles
from wardbook.operators.spellings import merge_spellings, with_label_keys
from wardbook.schema import PRIMARY_KEY
from wardbook.workspace import checkpointed


def revenue_accrual(stays: DataFrame) -> DataFrame:
    """Return accrued revenue per month and bed type, prorating each bill over its billed days.

    A month's share is the stay's cumulative accrual at the end of the month minus that at the
    start, both truncated to whole units, so the shares always sum to the bill.
    """
    total_days = when(col("billing_amount").isNotNull(), billed_days())
    last_day = date_add("admit_date", (total_days - 1).cast("int"))
    first_month = month_start("admit_date")

    def billed_days_before(month_offset: Column) -> Column:
        elapsed_days = datediff(add_months(first_month, month_offset), "admit_date")
        return least(greatest(elapsed_days, lit(0)), total_days)

    def accrued_amount(elapsed_days: Column) -> Column:
        return divide_truncate(col("billing_amount") * elapsed_days, total_days)

    start_days = billed_days_before(col("months_on"))
    end_days = billed_days_before(col("months_on") + 1)
    # explode_outer keeps stays that accrue nothing, since they still affect the display spelling.
    month_offsets = explode_outer(
        sequence(lit(0), calendar_months_between(last_day, "admit_date"))
    )
    monthly_totals = (
        stays.withColumn("months_on", month_offsets)
        .groupBy("bed_occupancy", add_months(first_month, "months_on").alias("month"))
        .agg(
            F.count("*").alias("patients"),
            F.sum(end_days - start_days).alias("billed_days"),
            F.sum(accrued_amount(end_days) - accrued_amount(start_days)).alias(
                "earned"
            ),
        )
    )
    accruals = merge_spellings(monthly_totals, "bed_occupancy", "month").dropna(
        subset="month"
    )
    return accruals.select(
        format_month("month").alias("month"),
        "bed_occupancy",
        "patients",
        "billed_days",
        "earned",
    )


def billing_outliers(
    stays: DataFrame, iqr_multiplier: int = 3, min_group_size: int = 20
) -> DataFrame:
    """Find bills whose daily charge is more than ``iqr_multiplier`` IQRs below Q1 or above Q3.

    Exact quartiles are computed per diagnosis and bed type. Groups with fewer than
    ``min_group_size`` billed stays are skipped.
    """
    group_cols = ["diagnosis", "bed_occupancy"]
    billed_stays = stays.filter(
        col("billing_amount").isNotNull() & billed_days().isNotNull()
    )
    charges = with_label_keys(billed_stays, *group_cols).select(
        PRIMARY_KEY,
        *group_cols,
        divide_truncate(col("billing_amount"), billed_days()).alias("daily_charge"),
    )
    quartiles = exact_percentiles(
        charges, group_cols, "daily_charge", {"q1": 25, "q3": 75}
    )
    quartiles = quartiles.filter(col("group_rows") >= min_group_size)

    charge = col("daily_charge")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    return (
        join_group_facts(charges, quartiles, group_cols)
        .filter(~charge.between(q1 - margin, q3 + margin))
        .withColumn("direction", when(charge > q3, "high").otherwise("low"))
        .select(PRIMARY_KEY, charge, q1, q3, "direction")
    )


def revenue_concentration(stays: DataFrame, num_buckets: int = 100) -> DataFrame:
    """Return net revenue per equal-sized bucket of stays, ranked by descending net amount.

    This avoids sorting individual stays: each distinct amount occupies a known range of positions,
    which is split across the buckets that it overlaps.
    """
    amount_counts = checkpointed(
        stays.select(net_amount().alias("net")).dropna().groupBy("net").count()
    )
    net, count = col("net"), col("count")
    total_stays, grand_total_net = amount_counts.agg(
        F.sum(count), F.sum(net * count)
    ).first()
    total_stays = lit(total_stays).cast("long")

    amounts_with_sort_key = amount_counts.withColumn("minus_net", -net)
    position_ranges = with_running_totals(
        amounts_with_sort_key, [], ["minus_net"], {"end": "count"}
    )
    start = col("end") - count
    end = col("end")
    bucket = col("bucket")

    def bucket_of(position: Column) -> Column:
        return divide_truncate(position * num_buckets, total_stays) + 1

    def bucket_end(bucket_number: Column) -> Column:
        return divide_ceil(bucket_number * total_stays, num_buckets)

    overlap = least(end, bucket_end(bucket)) - greatest(start, bucket_end(bucket - 1))
    bucket_totals = (
        position_ranges.withColumn(
            "bucket", explode(sequence(bucket_of(start), bucket_of(end - 1)))
        )
        .filter(overlap > 0)
        .groupBy(bucket)
        .agg(
            F.sum(overlap).alias("patients"),
            F.min(net).alias("lowest_net"),
            F.max(net).alias("highest_net"),
            F.sum(net * overlap).alias("total_net"),
        )
    )
    cumulative_percent = try_divide(
        col("net_so_far") * 100.0, lit(grand_total_net).cast("long")
    )
    return (
        with_running_totals(bucket_totals, [], ["bucket"], {"net_so_far": "total_net"})
        .withColumn("cumulative_percent", cumulative_percent)
        .drop("net_so_far")
    )


def billing_change_breakdown(stays: DataFrame) -> DataFrame:
    """Split each diagnosis's billing change between consecutive admission years into three effects.

    ``volume_effect`` comes from the hospital-wide number of billed stays, ``price_effect`` from the
    diagnosis's mean bill, and ``mix_effect`` is the residual. Both years must have billed stays.
    """
    totals = stays.groupBy("diagnosis", year_of("admit_date").alias("Years")).agg(
        F.count("billing_amount").alias("bills"),
        F.sum("billing_amount").alias("billed"),
    )
    yearly_totals = merge_spellings(totals, "diagnosis", "Years").dropna(
        subset=["Years", "billed"]
    )
    agg_exprs = (
        F.sum(when(col("age") == year_lag, col(name)).otherwise(0)).alias(name + suffix)
        for year_lag, suffix in enumerate(["", "_before"])
        for name in ("bills", "billed")
    )
    year_pairs = checkpointed(
        yearly_totals.withColumn("age", explode(lit([0, 1])))
        .groupBy((col("Years") + col("age")).alias("Years"), "diagnosis")
        .agg(*agg_exprs)
    )
    yearly_volumes = year_pairs.groupBy("Years").agg(
        F.sum("bills").alias("now"), F.sum("bills_before").alias("ago")
    )
    comparisons = join_group_facts(
        year_pairs, yearly_volumes.filter("now > 0 AND ago > 0"), ["Years"]
    )

    billed, prior_billed = (
        col(name).cast("decimal(19,0)") for name in ("billed", "billed_before")
    )
    bill_count = col("bills")
    prior_bill_count = col("bills_before")
    volume_effect = divide_half_up(prior_billed * (col("now") - col("ago")), col("ago"))
    price_effect = zeroifnull(
        divide_half_up(
            billed * prior_bill_count - prior_billed * bill_count, prior_bill_count
        )
    )
    return comparisons.select(
        *("Years", "diagnosis", "billed_before", "billed"),
        volume_effect.alias("volume_effect"),
        price_effect.alias("price_effect"),
        (col("billed") - col("billed_before") - volume_effect - price_effect).alias(
            "mix_effect"
        ),
    )


def revenue_restatement(
    stays: DataFrame, changes: DataFrame, closed_at: datetime
) -> DataFrame:
    """Compare net revenue per admission month as of ``closed_at`` and after all later changes.

    Both snapshots are computed in a single pass over each table.
    """
    snapshots = ["at_close", "final"]
    entry = struct(month_start("admit_date").alias("month"), net_amount().alias("net"))
    change = struct(*CHANGE_ORDER, when(~is_void(), entry).alias("entry"))
    latest_changes = checkpointed(
        changes.groupBy(PRIMARY_KEY).agg(
            F.max(
                when(col("received_at") < timestamp_ntz_literal(closed_at), change)
            ).alias("at_close"),
            F.max(change).alias("final"),
        )
    )
    changed_entries = latest_changes.select(
        *(col(f"{snapshot}.entry").alias(snapshot) for snapshot in snapshots)
    )
    unchanged_entries = stays.join(
        broadcast_if_small(latest_changes), PRIMARY_KEY, "left"
    ).select(
        *(when(col(snapshot).isNull(), entry).alias(snapshot) for snapshot in snapshots)
    )
    entries = unchanged_entries.unionByName(changed_entries).unpivot(
        [], snapshots, "state", "entry"
    )

    def sum_net(snapshot: str) -> Column:
        return coalesce(F.sum(when(col("state") == snapshot, col("entry.net"))), lit(0))

    return (
        entries.filter(col("entry").isNotNull())
        .groupBy(col("entry.month").alias("month"))
        .agg(
            *(
                count_if(col("state") == snapshot).alias(f"patients_{snapshot}")
                for snapshot in snapshots
            ),
            *(sum_net(snapshot).alias(f"net_{snapshot}") for snapshot in snapshots),
        )
        .withColumn("month", format_month("month"))
        .withColumn("restatement", col("net_final") - col("net_at_close"))
    )
