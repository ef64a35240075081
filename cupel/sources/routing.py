"""Routing of landing files to feeds, and file and freshness metrics from the record log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode_outer, when

from cupel.functions.dates import timestamp_literal
from cupel.functions.numbers import coalesce_zero
from cupel.operators.frames import create_small_dataframe
from cupel.sources.feeds import FEEDS, Feed


def matches_feed_pattern(feed: Feed, file_path: Column) -> Column:
    """Check whether the feed's pattern matches the entire path, relative to the landing folder."""
    return file_path.rlike(rf"\A(?:{feed.pattern})\z")


def route_files_to_feeds(files_df: DataFrame) -> DataFrame:
    """Return one row per file and `feed` matching its path. Unmatched files have a null feed."""
    path = col("file_path")
    matching_feeds = array(
        *(when(matches_feed_pattern(feed, path), name) for name, feed in FEEDS.items())
    )
    return files_df.withColumn("feed", explode_outer(array_compact(matching_feeds)))


def summarize_landed_files(records_df: DataFrame) -> DataFrame:
    """Return each file's record count, excluding the header, and its last record's arrival time."""
    return records_df.groupBy("file_path").agg(
        (count("*") - 1).alias("data_records"), F.max("arrived_at").alias("arrived_at")
    )


def feed_freshness(records_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each feed's count of files with data and the seconds since the latest one arrived."""
    feed_stats_df = (
        route_files_to_feeds(
            summarize_landed_files(records_df).filter(col("data_records") > 0)
        )
        .groupBy("feed")
        .agg(count("*").alias("files"), F.max("arrived_at").alias("last_written"))
    )
    feeds_df = create_small_dataframe(
        records_df.sparkSession, zip(FEEDS), "feed string"
    )
    age_seconds = (timestamp_literal(as_of) - col("last_written")).cast("bigint")
    return feeds_df.join(feed_stats_df, "feed", "left").select(
        "feed",
        coalesce_zero("files").alias("files"),
        "last_written",
        age_seconds.alias("freshness_seconds"),
    )
