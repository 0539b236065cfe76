"""Cluster doctors by diagnosis mix, using k-means on their sparse profiles.

MLlib's k-means can leave clusters empty, and its result depends on partitioning. Peer groups must
be non-empty and deterministic, so each iteration uses plain fixed-point integer sums. Each row
holds one doctor's share for one diagnosis, along with the centroid values for that diagnosis.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_xor,
    coalesce,
    collect_set,
    count_if,
    desc,
    get,
    greatest,
    lit,
    pmod,
    rint,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from wardbook.models.two_way import within
from wardbook.operators.spellings import merge_crossed_spellings
from wardbook.workspace import checkpointed, measured

SEED_CANDIDATES_PER_GROUP = 20
SEED_DIMENSIONS = 4096
MAX_ITERATIONS = 1_000

# A doctor is reassigned only if another centroid is closer by more than this.
MIN_DISTANCE_IMPROVEMENT = 5e-4

# Fractions are summed as integer multiples of this, so results do not depend on summation order.
FIXED_POINT_UNIT = 2.0**-36


def doctor_peer_groups(
    stays: DataFrame, groups: int = 12, least_stays: int = 20
) -> DataFrame:
    """Return each doctor's peer group and the distance from their profile to its centroid.

    A profile is the share of the doctor's diagnosed stays in each diagnosis. Doctors with fewer
    than ``least_stays`` such stays are excluded. If there are fewer distinct profiles than
    ``groups``, each profile forms its own group.
    """
    label_cols = ["doctor", "diagnosis"]
    profiles = checkpointed(
        merge_crossed_spellings(stays.groupBy(*label_cols).count(), label_cols)
        .dropna()
        .withColumn("patients", within("doctor", "count"))
        .filter(F.col("patients") >= least_stays)
        .select(
            *label_cols, "patients", (F.col("count") / F.col("patients")).alias("share")
        )
    )
    seeds = _select_seed_doctors(profiles, groups)
    group_ids = range(max(len(seeds), 1))
    group = F.col("peer_group")
    profiles = profiles.withColumn(
        "peer_group", _reassign_group(dict(zip(seeds, group_ids)), lit(None))
    )

    min_distance = array_min("distances")
    is_stable = coalesce(
        F.col("distance") <= min_distance + MIN_DISTANCE_IMPROVEMENT, lit(False)
    )
    next_group = when(is_stable, group).otherwise(
        array_position("distances", min_distance) - 1
    )
    for _ in range(MAX_ITERATIONS):
        profiles, metrics = measured(
            _with_distances(profiles, group_ids).withColumn("peer_group", next_group),
            moving=count_if(~is_stable),
            filled=collect_set(group),
        )
        if empty_groups := sorted(set(range(len(seeds))) - set(metrics["filled"])):
            doctors = profiles.select(
                "doctor", min_distance.alias("nearest")
            ).distinct()
            outliers = doctors.orderBy(desc("nearest"), "doctor").take(
                len(empty_groups)
            )
            new_seeds = {
                row.doctor: group_id for row, group_id in zip(outliers, empty_groups)
            }
            profiles = profiles.withColumn(
                "peer_group", _reassign_group(new_seeds, group)
            )
        elif not metrics["moving"]:
            return profiles.select("doctor", "patients", group, "distance").distinct()
    raise ArithmeticError("the peer groups did not settle")


def _to_fixed_point(fraction: Column) -> Column:
    return rint(fraction / FIXED_POINT_UNIT).cast("long")


def _reassign_group(groups: dict[str, int], default: Column) -> Column:
    cases = (
        when(F.col("doctor") == doctor, group_id) for doctor, group_id in groups.items()
    )
    return coalesce(*cases, default).cast("long")


def _with_distances(profiles: DataFrame, group_ids: range) -> DataFrame:
    """Add each doctor's ``distances`` to all centroids and the ``distance`` to their own."""
    share = F.col("share")
    centroid_sums = F.col("centres")
    group_shares = [
        _to_fixed_point(when(F.col("peer_group") == i, share).otherwise(0))
        for i in group_ids
    ]
    sums = array(*(within("diagnosis", col) * FIXED_POINT_UNIT for col in group_shares))
    # Each profile sums to 1, so a group's total share equals its size.
    profiles, metrics = measured(
        profiles.withColumn("centres", sums),
        sizes=array(
            *(rint(zeroifnull(F.sum(col)) * FIXED_POINT_UNIT) for col in group_shares)
        ),
        squares=array(
            *(
                F.sum((col * centroid_sums[i]).cast("decimal(38,0)"))
                for i, col in enumerate(group_shares)
            )
        ),
    )

    def distance_to_centroid(group_id: int) -> Column:
        size = max(metrics["sizes"][group_id], 1)
        centroid_sq_norm = (
            float(metrics["squares"][group_id] or 0) * FIXED_POINT_UNIT / size**2
        )
        doctor_term = (
            within(
                "doctor",
                _to_fixed_point(share * (share - 2 * centroid_sums[group_id] / size)),
            )
            * FIXED_POINT_UNIT
        )
        return sqrt(greatest(doctor_term + centroid_sq_norm, lit(0.0)))

    profiles = profiles.withColumn(
        "distances", array(*map(distance_to_centroid, group_ids))
    )
    return profiles.withColumn(
        "distance", get("distances", F.col("peer_group").cast("int"))
    )


def _select_seed_doctors(profiles: DataFrame, groups: int) -> list[str]:
    """Select seed doctors from a small sample of distinct profiles, using feature hashing."""
    fingerprints = profiles.groupBy("doctor").agg(
        bit_xor(xxhash64("diagnosis", "share")).alias("lot")
    )
    candidates = (
        fingerprints.groupBy("lot").agg(F.min("doctor").alias("doctor")).orderBy("lot")
    )
    doctors = [
        row.doctor for row in candidates.take(groups * SEED_CANDIDATES_PER_GROUP)
    ]
    doctor_idx = array_position(lit(doctors).cast("array<string>"), F.col("doctor")) - 1
    dimension = pmod(xxhash64("diagnosis"), lit(SEED_DIMENSIONS))
    entries = (
        profiles.filter(doctor_idx >= 0)
        .groupBy(doctor_idx, dimension)
        .agg(F.sum(_to_fixed_point(F.col("share"))))
    )
    doctor_indices, dimensions, fixed_point_shares = (
        column.to_numpy() for column in entries.toArrow()
    )
    vectors = np.zeros((len(doctors), SEED_DIMENSIONS))
    vectors[doctor_indices, dimensions] = fixed_point_shares * FIXED_POINT_UNIT
    return [doctors[i] for i in _spread_out(vectors, groups)]


def _spread_out(candidates: np.ndarray, groups: int) -> list[int]:
    """Greedily select initial centroids, each minimizing the candidates' total squared distance."""
    sq_norms = (candidates**2).sum(axis=1)
    sq_distances = sq_norms[:, None] + sq_norms[None, :] - 2 * candidates @ candidates.T
    selected = []
    min_sq_distances = np.full(len(candidates), np.inf)
    for _ in range(min(groups, len(candidates))):
        costs = np.minimum(sq_distances, min_sq_distances).sum(axis=1)
        costs[selected] = np.inf
        selected.append(costs.argmin())
        min_sq_distances = np.minimum(min_sq_distances, sq_distances[selected[-1]])
    return selected
