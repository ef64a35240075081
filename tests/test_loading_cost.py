"""Tests that ingestion keeps per-file and per-record overhead low."""

import re

import pytest

from cupel.folders import Folder
from cupel.sources.dialects import DIALECTS
from cupel.sources.feeds import FEEDS
from cupel.sources.landing import LandingFile, LandingFolder
from cupel.streaming import ingest
from tests import shop

# The JVM never JIT-compiles methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize("feed", FEEDS)
def test_parser_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys, feed
):
    shop.write_landing_files(tmp_path, **{feed: [{}]})
    for dialect in DIALECTS.values():
        for split_threshold in (10**9, 0):
            landing = LandingFolder(spark, str(tmp_path), dialect, split_threshold)
            landing.records(
                FEEDS[feed], [LandingFile(f"{feed}.csv", 99, feed)]
            ).explain("codegen")
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", capsys.readouterr().out
            )
            assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_local_file_listing_avoids_per_file_status_calls(spark, tmp_path):
    root = tmp_path / "landing [é] 50%"
    for name in ("_eu", "plain", "deep/10:30"):
        shop.write_landing_files(root / name, orders=[{}])
    shop.write_landing_files(tmp_path / "elsewhere", orders=[{}])
    (root / "_linked").symlink_to(tmp_path / "elsewhere")
    (root / "_dangling.csv").symlink_to(tmp_path / "nowhere")
    folder = Folder(spark, str(root))
    folder._files = None
    matched_paths = folder.files_matching("[_:]")
    assert matched_paths == [
        "_eu/orders.csv",
        "_linked/orders.csv",
        "deep/10:30/orders.csv",
    ]


def test_backfill_does_not_launch_one_task_per_pending_file(spark, tmp_path, warehouse):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_files = 40 + 2 * sc.defaultParallelism
    for i in range(num_files):
        shop.write_landing_files(tmp_path / "landing" / str(i), orders=[{}])

    def run_marker_job():
        sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
        try:
            spark.range(1).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup(str(tmp_path)))

    first_job_id = run_marker_job()
    ingest.backfill(LandingFolder(spark, str(tmp_path / "landing")), warehouse)
    jobs = filter(None, map(tracker.getJobInfo, range(first_job_id, run_marker_job())))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < num_files
    assert warehouse.read("orders").count() == num_files
