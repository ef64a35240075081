"""Predict the probability of a shipment delay from features known at dispatch."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, month, weekday, when

from cupel.operators.skew import skew_aware_lookup
from cupel.scratch import checkpoint_to_parquet

# All features are known at dispatch time and are treated as categorical.
FEATURES = (
    "carrier",
    "customer_state",
    "order_channel",
    "dispatch_month",
    "dispatch_weekday",
)

# Feature hashing needs no vocabulary and bounds model size regardless of carrier spelling variants.
NUM_HASH_FEATURES = 2**15

# L2 penalty on the summed loss. It shrinks rare-category weights and has less effect as data grows.
REGULARIZATION_STRENGTH = 2.0

# Training stops when the relative loss improvement falls below this; there is no iteration limit.
TOLERANCE = 1e-6
_NO_LIMIT = 2**31 - 1


def late_delivery_risk(shipments: DataFrame, cutoff: date) -> DataFrame:
    """Train on shipment facts before `cutoff` and score shipments dispatched on or after it.

    Shipments with duplicate IDs are ambiguous and are excluded. `was_delayed` is the ground truth
    for evaluating `risk` and is null for shipments still in transit.
    """
    duplicate_ids_df = shipments.groupBy("shipment_id").count().filter(col("count") > 1)
    features_df = checkpoint_to_parquet(
        skew_aware_lookup(shipments, "shipment_id", duplicate_ids_df, how="left_anti")
        .withColumns(
            {
                "dispatch_month": month("ship_date"),
                "dispatch_weekday": weekday("ship_date"),
                "is_past": col("ship_date").cast("date") < cutoff,
                "was_delayed": when(
                    col("delivery_date").isNotNull(), col("is_delayed")
                ),
            }
        )
        .select("shipment_id", *FEATURES, "is_past", "was_delayed"),
        "shipments",
    )
    train_df = features_df.filter(col("is_past") & col("was_delayed").isNotNull())
    predictions_df = _predict_risk(train_df, features_df.filter(~col("is_past")))
    return predictions_df.select("shipment_id", "carrier", "was_delayed", "risk")


def _predict_risk(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add `risk` to `inference_df` using logistic regression. Null and unseen categories have no effect."""
    total_count, delayed_count = train_df.agg(
        count("*"), count_if("was_delayed")
    ).first()
    if delayed_count in (0, total_count):
        return inference_df.withColumn(
            "risk", lit((delayed_count + 1) / (total_count + 2))
        )

    # Aggregate identical examples into one weighted row so iterations don't rescan every shipment.
    weighted_df = train_df.groupBy(
        *FEATURES, col("was_delayed").cast("int").alias("label")
    ).count()
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        outputCol="features",
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION_STRENGTH / total_count,
        standardization=False,
        tol=TOLERANCE,
        maxIter=_NO_LIMIT,
    )
    model = estimator.fit(
        hasher.transform(weighted_df.sortWithinPartitions(*weighted_df.columns))
    )
    predictions_df = model.transform(hasher.transform(inference_df))
    return predictions_df.withColumn(
        "risk", F.round(vector_to_array(col("probability"))[1], 6)
    )
