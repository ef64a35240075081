"""Hamming distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m parts and give part i a threshold t_i of at least -1. If the values t_i + 1
sum to the distance plus one, then two fingerprints within the distance differ in at most t_i
bits of some part i (Qin et al., "GPH: similarity search in Hamming space", ICDE 2018). Any such
allocation finds every neighbour, so each fingerprint uses the one with the lowest estimated cost.
Grouping correlated bits confines skew to a few parts, which fingerprints in hot buckets can skip.

Cost estimates only affect performance. Every candidate is verified, and no bucket is truncated.
"""

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    desc,
    expr,
    lit,
    posexplode,
)

from cupel.llm.tasks import annotate, map_blocks, broadcast_value
from cupel.llm.texts import to_list_array
from cupel.operators.frames import create_small_dataframe

FINGERPRINT_BITS = 64

# Shuffling and sorting one probe costs about as much as verifying this many candidates.
PROBE_COST = 32

# Track exact sizes for at most this many hot buckets. All others are assumed to be average.
MAX_HOT_BUCKETS = 1 << 18
HOT_BUCKET_FACTOR = 4


class BucketHistogram(NamedTuple):
    """Bucket sizes keyed by the bits in `mask`: exact for hot buckets, an average for the rest."""

    mask: int
    values: np.ndarray
    sizes: np.ndarray
    usual_size: float

    def costs(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate each fingerprint's cost for this part. Row t + 1 corresponds to threshold t."""
        bucket_keys = fingerprints & self.mask
        costs = np.zeros((max_distance + 2, len(fingerprints)))
        for flip in _enumerate_flip_masks(self.mask, max_distance):
            costs[flip.bit_count() + 1] += PROBE_COST + self._sizes_of(
                bucket_keys ^ flip
            )
        return costs.cumsum(axis=0)

    def _sizes_of(self, bucket_keys: np.ndarray) -> np.ndarray | float:
        if not len(self.values):
            return self.usual_size
        indices = np.searchsorted(self.values[:-1], bucket_keys)
        return np.where(
            self.values[indices] == bucket_keys, self.sizes[indices], self.usual_size
        )


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, num_parts: int | None = None
) -> DataFrame:
    """Return all pairs (`one`, `other`) that differ in 1 to `max_distance` bits. Pairs may repeat.

    `fingerprints` must be materialized and have distinct `fingerprint` values. `num_parts` defaults
    to the cheapest choice for the row count. A fingerprint that hits hot buckets in every part
    falls back to an exact lookup of each possible neighbour, which bounds its cost.
    """
    fingerprints = fingerprints.select("fingerprint")
    count, correlations = _compute_bit_correlations(fingerprints)
    masks = group_correlated_bits(
        correlations, num_parts or _choose_part_count(count, max_distance)
    )
    histograms_bc = broadcast_value(
        fingerprints, _build_bucket_histograms(fingerprints, masks, count)
    )

    def choose_thresholds(column):
        values = column.to_numpy().view(np.uint64)
        part_thresholds, costs = allocate_thresholds(
            [hist.costs(values, max_distance) for hist in histograms_bc.value]
        )
        use_lookup = costs > PROBE_COST * _hamming_ball_size(
            FINGERPRINT_BITS, max_distance
        )
        thresholds = np.vstack(
            [
                np.where(use_lookup, -1, part_thresholds),
                np.where(use_lookup, max_distance, -1),
            ]
        )
        return [
            to_list_array(
                thresholds.T.ravel(), np.arange(len(values) + 1) * len(thresholds)
            )
        ]

    index_masks = [*masks, (1 << FINGERPRINT_BITS) - 1]
    flips = [
        (part, threshold, _to_signed_int64(mask), _to_signed_int64(flip))
        for part, mask in enumerate(index_masks)
        for threshold in range(max_distance + 1)
        for flip in _enumerate_flip_masks(mask, threshold)
    ]
    flips = create_small_dataframe(
        fingerprints.sparkSession,
        flips,
        "part int, threshold int, mask long, flip long",
    )
    probes = (
        annotate(
            fingerprints, ["fingerprint"], choose_thresholds, "thresholds array<int>"
        )
        .selectExpr("fingerprint AS one", "posexplode(thresholds) AS (part, threshold)")
        .join(broadcast(flips), ["part", "threshold"])
        .selectExpr("one", "part", "(one & mask) ^ flip AS value")
    )
    index = fingerprints.select(col("fingerprint").alias("other"), _values(index_masks))
    is_near = bit_count(expr("one ^ other")) <= max_distance
    pairs = probes.join(index, ["part", "value"]).filter(
        (col("one") < col("other")) & is_near
    )
    return pairs.select("one", "other")


def allocate_thresholds(costs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return optimal thresholds of shape (part, fingerprint) and each fingerprint's total cost.

    `costs[i][u]` is the cost of allocating u units (threshold u - 1) to part i. Dynamic programming
    over the parts finds the cheapest allocation of a budget equal to one part's maximum units.
    """
    budget = len(costs[0]) - 1
    count = costs[0].shape[1]
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        candidate_costs = np.full((budget + 1, budget + 1, count), np.inf)
        for units in range(budget + 1):
            candidate_costs[units, units:] = (
                part_costs[units] + min_costs[: budget + 1 - units]
            )
        min_costs = candidate_costs.min(axis=0)
        choices.append(candidate_costs.argmin(axis=0))
    remaining = np.full(count, budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(count)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1, min_costs[budget]


def group_correlated_bits(correlations: np.ndarray, num_parts: int) -> list[int]:
    """Build evenly sized bit masks by greedily adding the most correlated unassigned bit."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    masks = []
    for part in range(num_parts):
        width, part_bits = len(unassigned) // (num_parts - part), []
        while len(part_bits) < width:
            scores = abs_correlations[np.ix_(part_bits or unassigned, unassigned)].sum(
                axis=0
            )
            part_bits.append(unassigned.pop(int(scores.argmax())))
        masks.append(sum(1 << bit for bit in part_bits))
    return masks


def _compute_bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the bit correlation matrix over all fingerprints."""

    def count_cooccurrences(blocks):
        totals = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
        for (column,) in blocks:
            octets = column.to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.ones((len(column), FINGERPRINT_BITS + 1))
            bits[:, :FINGERPRINT_BITS] = np.unpackbits(
                octets, axis=1, bitorder="little"
            )
            totals += bits.T @ bits
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_blocks(
        fingerprints, count_cooccurrences, "cell int, count double"
    )
    totals = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        totals.flat[cell] = count
    joint_probs = totals[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(
        totals[FINGERPRINT_BITS, FINGERPRINT_BITS], 1
    )
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddevs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return int(totals[FINGERPRINT_BITS, FINGERPRINT_BITS]), covariances / np.outer(
        stddevs, stddevs
    )


def _choose_part_count(count: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Narrow parts need fewer probes. Wide parts have smaller buckets, so larger inputs favour them.
    """

    def estimate_cost(num_parts):
        width = FINGERPRINT_BITS // num_parts
        thresholds = (
            (max_distance + 1 + part) // num_parts - 1 for part in range(num_parts)
        )
        return sum(_hamming_ball_size(width, t) for t in thresholds) * (
            PROBE_COST + count / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def _build_bucket_histograms(
    fingerprints: DataFrame, masks: list[int], count: int
) -> list[BucketHistogram]:
    avg_sizes = [count / 2 ** mask.bit_count() for mask in masks]
    bucket_sizes = fingerprints.select(_values(masks)).groupBy("part", "value").count()
    hot_buckets = bucket_sizes.filter(
        col("count") > HOT_BUCKET_FACTOR * max(1, *avg_sizes)
    )
    table: pa.Table = (
        hot_buckets.orderBy(desc("count")).limit(MAX_HOT_BUCKETS).toArrow()
    )
    parts, values, counts = (column.to_numpy() for column in table.columns)
    order = np.argsort(values.view(np.uint64))
    parts, values, counts = parts[order], values.view(np.uint64)[order], counts[order]
    return [
        BucketHistogram(
            mask, values[parts == part], counts[parts == part], avg_sizes[part]
        )
        for part, mask in enumerate(masks)
    ]


def _values(masks: list[int]) -> Column:
    masked = (
        col("fingerprint").bitwiseAND(lit(_to_signed_int64(mask)).cast("long"))
        for mask in masks
    )
    return posexplode(array(*masked)).alias("part", "value")


def _enumerate_flip_masks(mask: int, radius: int) -> list[int]:
    """Return all XOR masks that flip up to `radius` of the bits set in `mask`."""
    bits = [1 << bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]
    return [
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, size) for size in range(radius + 1))


def _to_signed_int64(value: int) -> int:
    return value - (value >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
