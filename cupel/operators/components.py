"""Connected components by randomised contraction.

Implements the algorithm from Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). In each iteration, every node merges into the member of its neighbourhood that ranks
first in a new pseudo-random order. This removes a constant fraction of the nodes on average, even
in a path graph, so the number of iterations is logarithmic and each one processes a smaller graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cupel.operators.skew import skew_aware_lookup
from cupel.scratch import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the components of an undirected graph, given a two-column edge list of non-null IDs.

    Returns `node` and `component` for every node that has a neighbour. The label is the ID of
    one member of the component.
    """
    remaining_edges = _deduplicate_edges(edges.toDF("one", "other"))
    merge_mappings = []
    while not merge_mappings or not remaining_edges.isEmpty():
        merge_mappings.append(
            _choose_merge_targets(remaining_edges, seed=len(merge_mappings))
        )
        remaining_edges = _deduplicate_edges(
            _contract_edges(remaining_edges, merge_mappings[-1])
        )

    labels = merge_mappings.pop()
    while merge_mappings:
        labels = _compose_mappings(merge_mappings.pop(), labels)
    return labels.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(col("one") != col("other")).select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return checkpoint_to_parquet(canonical_edges.distinct(), "edges")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its merge `target`: itself or a neighbour, whichever has the lowest hash."""

    def hash_node(node):
        return xxhash64(lit(seed), node)

    min_hash_node = when(hash_node("one") <= hash_node("other"), col("one")).otherwise(
        col("other")
    )
    candidates = edges.select(
        explode(array("one", "other")).alias("node"), min_hash_node.alias("offer")
    )
    targets = candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("target")
    )
    return checkpoint_to_parquet(targets, "merges")


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets."""
    joined = edges
    for endpoint in ("one", "other"):
        endpoint_targets = targets.toDF(endpoint, f"{endpoint}_target")
        joined = skew_aware_lookup(joined, endpoint, endpoint_targets, how="inner")
    return joined.select("one_target", "other_target").toDF("one", "other")


def _compose_mappings(
    earlier_mapping: DataFrame, later_mapping: DataFrame
) -> DataFrame:
    """Map the nodes of an earlier iteration to their final targets after all later iterations."""
    joined = skew_aware_lookup(
        earlier_mapping, "target", later_mapping.toDF("target", "final")
    )
    final_target = coalesce("final", "target").alias("target")
    return checkpoint_to_parquet(joined.select("node", final_target), "labels")
