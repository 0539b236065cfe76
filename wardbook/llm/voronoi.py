"""Per-task steps of the metric-space similarity join: pivot partitioning and exact joins.

Jaccard distance satisfies the triangle inequality. A region consists of *probes*, the sets to find
matches for, and *targets*, which include all of those matches. A split assigns each probe to the
Voronoi cell of its nearest pivot and replicates each target to every cell where the inequality
cannot rule out a match.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from wardbook.llm.batches import run_lengths, run_starts

PIVOT_CANDIDATES = 32
MAX_LEAF_SETS = 16

# Most sets are at distance 1 from most pivots. Sets beyond this radius of every pivot are assigned
# to an outer cell.
PIVOT_RADIUS = 0.6

# A cell that retains this fraction of its region is too dense, or too sparse, to split further.
STALL_RATIO = 0.9

EPSILON = 1e-9
_SHINGLES_PER_PRODUCT = 1024


class CellAssignments(NamedTuple):
    """Each set's home cell, a mask of the cells it is a target in, and its distance to each."""

    own: np.ndarray
    windows: np.ndarray
    distances: np.ndarray


def choose_pivots(candidates: list[np.ndarray]) -> list[np.ndarray]:
    """Cluster the candidates and build each pivot from the shingles in at least half a cluster."""
    is_near = _jaccard_distances(candidates, candidates) <= PIVOT_RADIUS
    pivots = []
    unassigned = np.ones(len(candidates), bool)
    while unassigned.any():
        cluster = np.flatnonzero(is_near[unassigned.argmax()] & unassigned)
        unassigned[cluster] = False
        cluster_shingles = np.concatenate([candidates[member] for member in cluster])
        shingles, counts = np.unique(cluster_shingles, return_counts=True)
        pivots.append(shingles[counts >= min(len(cluster) / 2, counts.max())])
    redundant = np.tril(_jaccard_distances(pivots, pivots) <= PIVOT_RADIUS, -1).any(
        axis=1
    )
    return [pivot for pivot, is_redundant in zip(pivots, redundant) if not is_redundant]


def split(
    sets: list[np.ndarray], pivots: list[np.ndarray], threshold: Fraction
) -> CellAssignments:
    """Assign sets to the pivots' Voronoi cells and to the outer cell, which has the last index."""
    radius = float(1 - threshold) + EPSILON
    distances = _jaccard_distances(sets, pivots)
    min_distance = distances.min(axis=1, keepdims=True)
    home_cells = np.where(
        min_distance[:, 0] <= PIVOT_RADIUS, distances.argmin(axis=1), len(pivots)
    )
    inner_mask = distances <= np.minimum(
        min_distance + 2 * radius, PIVOT_RADIUS + radius
    )
    target_mask = np.hstack([inner_mask, min_distance >= PIVOT_RADIUS - radius])
    return CellAssignments(
        home_cells, target_mask, np.hstack([distances, np.ones_like(min_distance)])
    )


def join(
    sets: list[np.ndarray], probes: np.ndarray, targets: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Partition recursively and yield each leaf's probes, targets and boolean match matrix."""
    rng = np.random.default_rng(0)
    regions = [(probes, targets, True)]
    while regions:
        probes, targets, can_split = regions.pop()
        if not len(probes) or not len(targets):
            continue
        members = np.union1d(probes, targets)
        if len(members) <= MAX_LEAF_SETS or not can_split:
            intersection, union = _intersection_union_sizes(
                [sets[i] for i in probes], [sets[i] for i in targets]
            )
            yield probes, targets, threshold.denominator * intersection >= threshold.numerator * union
            continue
        candidates = rng.permutation(probes)[:PIVOT_CANDIDATES]
        pivots = choose_pivots([sets[i] for i in candidates])
        assignments = split([sets[i] for i in members], pivots, threshold)
        home_cells = assignments.own[np.searchsorted(members, probes)]
        for cell, target_mask in enumerate(
            assignments.windows[np.searchsorted(members, targets)].T
        ):
            subregion = probes[home_cells == cell], targets[target_mask]
            regions.append(
                (*subregion, len(np.union1d(*subregion)) < STALL_RATIO * len(members))
            )


def iter_connected_components(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column masks for each connected component of a bipartite adjacency matrix."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        rows = np.zeros_like(unvisited)
        columns = np.zeros(adjacency.shape[1], bool)
        frontier = np.arange(len(rows)) == unvisited.argmax()
        while frontier.any():
            rows |= frontier
            new_columns = adjacency[frontier].any(axis=0) & ~columns
            columns |= new_columns
            frontier = adjacency[:, new_columns].any(axis=1) & ~rows
        unvisited &= ~rows
        yield rows, columns


def _jaccard_distances(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    intersection, union = _intersection_union_sizes(left, right)
    return 1 - intersection / union


def _intersection_union_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact pairwise intersection and union sizes.

    Intersections come from products of binary incidence matrices over the shared shingles.
    """
    sizes = np.array([len(shingle_set) for shingle_set in left + right])
    shingles = np.concatenate(left + right)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    first_idx = run_starts(shingles[order])
    counts = run_lengths(first_idx, len(order))
    last_idx = first_idx + counts - 1
    shared = np.flatnonzero(
        (set_ids[first_idx] < len(left)) & (set_ids[last_idx] >= len(left))
    )

    # Order shingle ids by the first set containing them, so each matrix product involves few sets.
    shingle_ids = np.full(len(first_idx), -1)
    shingle_ids[shared[np.argsort(set_ids[first_idx[shared]], kind="stable")]] = (
        np.arange(len(shared))
    )
    entries = np.sort(np.repeat(shingle_ids, counts) << 32 | set_ids)
    block_starts = np.searchsorted(
        entries, np.arange(0, len(shared), _SHINGLES_PER_PRODUCT) << 32
    )
    intersection = np.zeros((len(left), len(right)), np.int64)
    for block in np.split(entries, block_starts)[1:]:
        block_sets, row = np.unique(block & 0xFFFFFFFF, return_inverse=True)
        column = (block >> 32) % _SHINGLES_PER_PRODUCT
        incidence = np.zeros((len(block_sets), column[-1] + 1), np.float32)
        incidence[row, column] = 1
        is_left = block_sets < len(left)
        pair_idx = np.ix_(block_sets[is_left], block_sets[~is_left] - len(left))
        intersection[pair_idx] += (incidence[is_left] @ incidence[~is_left].T).astype(
            np.int64
        )
    return intersection, sizes[: len(left), None] + sizes[len(left) :] - intersection
