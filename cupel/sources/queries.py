"""Landing folder queries over the record log in an extract folder."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from cupel.sources import routing
from cupel.sources.extract import EXTRACT_DATE, read_table


def route_landing_files(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return one row per landing file and matching feed. Unmatched files have a null feed."""
    files_df = routing.summarize_landed_files(
        read_table(spark, extract_dir, "landing_records")
    )
    return routing.route_files_to_feeds(files_df).select(
        "file_path", "feed", "data_records"
    )


def feed_freshness(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the time since each feed last received data, as of the end of the extract date."""
    end_of_day = datetime.combine(EXTRACT_DATE + timedelta(days=1), time())
    return routing.feed_freshness(
        read_table(spark, extract_dir, "landing_records"), end_of_day
    )
