"""Recency, frequency and monetary (RFM) analysis of buyers in the customer dimension.

Each analysis scans its input several times, one or three columns at a time, so pass either the
materialized dimension or the result of `materialize_buyers`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from cupel.functions.numbers import MONEY_TYPE
from cupel.functions.rules import classify_first_match
from cupel.operators import kmeans
from cupel.operators.quantiles import SKETCH_ACCURACY, Distribution, Number
from cupel.scratch import checkpoint_to_parquet
from cupel.session import map_concurrently

# Maps each RFM metric to its column in the customer dimension.
RFM_METRIC_COLUMNS = {
    "recency": "days_since_last_order",
    "frequency": "total_orders",
    "monetary": "lifetime_spend",
}
QUARTILES = (1, 2, 3)

# Maps each segment to its minimum total RFM score.
SEGMENT_MIN_SCORES = {"CHAMPION": 11, "LOYAL": 8, "AT_RISK": 5}
LOWEST_SEGMENT = "HIBERNATING"

# Buyers without order dates get the default recency. If no buyer has one, all get the default score.
DEFAULT_RECENCY_DAYS = 9999
DEFAULT_RECENCY_SCORE = 2


def materialize_buyers(customers: DataFrame) -> DataFrame:
    """Checkpoint the RFM inputs to avoid recomputing an unmaterialized customer dimension."""
    return checkpoint_to_parquet(_select_buyers(customers), "buyers")


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Assign each buyer three RFM scores (1 to 4, by exact quartile) and a segment.

    Values are compared against quartile thresholds, so ties always get the same score.
    """
    return _score_buyers(customers).drop(*RFM_METRIC_COLUMNS.values())


def compute_approx_quartiles(customers: DataFrame) -> DataFrame:
    """Estimate the nine quartile thresholds in one pass, then count the buyers at or below each exactly."""
    buyers = _select_buyers(customers)
    probabilities = [quartile / 4 for quartile in QUARTILES]
    estimates = buyers.agg(
        *(
            percentile_approx(
                col(column).cast("double"), probabilities, SKETCH_ACCURACY
            ).alias(metric)
            for metric, column in RFM_METRIC_COLUMNS.items()
        )
    ).first()

    def summarize_quartile(metric, quartile):
        value = col(RFM_METRIC_COLUMNS[metric])
        estimate = estimates[metric][quartile - 1] if estimates[metric] else None
        value_at_or_below = when(value.cast("double") <= estimate, value)
        return struct(
            lit(metric).alias("measure"),
            lit(quartile).alias("quartile"),
            count(value).alias("customer_count"),
            F.max(value_at_or_below).cast(MONEY_TYPE).alias("cut"),
            count(value_at_or_below).alias("at_or_below"),
        )

    summaries = array(
        *(
            summarize_quartile(metric, quartile)
            for metric in RFM_METRIC_COLUMNS
            for quartile in QUARTILES
        )
    )
    return (
        buyers.agg(summaries.alias("cuts"))
        .select(inline("cuts"))
        .filter("customer_count > 0")
    )


def rfm_clusters(customers: DataFrame) -> DataFrame:
    """Assign customers with order dates to four k-means clusters, numbered by ascending spend.

    The features are recency, log frequency and log spend, each standardized. Clusters are
    initialized from the rule-based segments, so fitting can only reduce their within-cluster variance.
    """
    features = {
        "recency": col(RFM_METRIC_COLUMNS["recency"]).cast("double"),
        "frequency": log1p(RFM_METRIC_COLUMNS["frequency"]),
        "monetary": log1p(RFM_METRIC_COLUMNS["monetary"]),
    }
    features_df = (
        _score_buyers(customers).withColumns(features).dropna(subset="recency")
    )
    unscaled_df = checkpoint_to_parquet(
        features_df.select("customer_id", "rfm_segment", *features).distinct(), "rfm"
    )
    scaled_df = kmeans.standardise_features(unscaled_df, list(features))

    clusters = kmeans.fit_kmeans(
        scaled_df, list(features), col("rfm_segment"), k=len(SEGMENT_MIN_SCORES) + 1
    )
    indices_by_spend = sorted(
        range(len(clusters)), key=lambda index: clusters[index].mean[-1]
    )
    cluster_numbers = lit(
        [indices_by_spend.index(index) + 1 for index in range(len(clusters))]
    ).cast("array<int>")
    nearest_index = kmeans.nearest_centroid(
        list(features), [cluster.centre for cluster in clusters]
    )
    return scaled_df.select(
        "customer_id", "rfm_segment", cluster_numbers[nearest_index].alias("cluster_no")
    )


def _select_buyers(customers: DataFrame) -> DataFrame:
    return customers.filter(col("total_orders") > 0).select(
        "customer_id", *RFM_METRIC_COLUMNS.values()
    )


def _score_buyers(customers: DataFrame) -> DataFrame:
    buyers = _select_buyers(customers)
    thresholds = map_concurrently(
        buyers.sparkSession,
        RFM_METRIC_COLUMNS,
        lambda metric: _compute_exact_quartiles(buyers, RFM_METRIC_COLUMNS[metric]),
    )

    recency = coalesce(RFM_METRIC_COLUMNS["recency"], lit(DEFAULT_RECENCY_DAYS))
    scores = {
        "recency_score": (
            4 - _count_thresholds_below(recency, thresholds["recency"])
            if thresholds["recency"]
            else lit(DEFAULT_RECENCY_SCORE).cast("bigint")
        ),
        "frequency_score": 1
        + _count_thresholds_below(
            col(RFM_METRIC_COLUMNS["frequency"]), thresholds["frequency"]
        ),
        "monetary_score": 1
        + _count_thresholds_below(
            col(RFM_METRIC_COLUMNS["monetary"]), thresholds["monetary"]
        ),
    }
    total_score = sum(col(name) for name in scores)
    segment_conditions = {
        segment: total_score >= min_score
        for segment, min_score in SEGMENT_MIN_SCORES.items()
    }
    segment = classify_first_match(segment_conditions, LOWEST_SEGMENT)
    return buyers.withColumns(scores).withColumn("rfm_segment", segment)


def _compute_exact_quartiles(buyers: DataFrame, column: str) -> list[Number]:
    distribution = Distribution(buyers, column)
    if not distribution.count:
        return []
    return distribution.values_at(
        [distribution.count * quartile // 4 for quartile in QUARTILES]
    )


def _count_thresholds_below(value: Column, thresholds: Sequence[Number]) -> Column:
    return sum(
        ((value > threshold).cast("bigint") for threshold in thresholds),
        lit(0).cast("bigint"),
    )
