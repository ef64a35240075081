"""Command-line interface with one subcommand per job. Commands exit with status 1 on failure."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from cupel import commands
from cupel.plans.merge import StartStateMismatchError
from cupel.plans.rebuild import SELECTORS
from cupel.plans.steps import InputChangedError
from cupel.quality.gates import GATE_SETS
from cupel.queries import QUERIES
from cupel.session import build_session
from cupel.sources.dialects import DIALECTS
from cupel.sources.tables import TableNotFoundError
from cupel.sources.warehouse import Warehouse
from cupel.streaming.micro_batches import POLL_INTERVAL

logger = logging.getLogger("cupel")

OPTIONS = {
    "landing": {"help": "the folder in which the CSV files arrive"},
    "consumer": {"help": "the folder that receives the rows and keeps the position"},
    "subject": {"choices": list(commands.REPORT_PUBLISHERS)},
    "before": {"help": "a Parquet table with the earlier state of bronze orders"},
    "after": {"help": "a Parquet table with the later state of bronze orders"},
    "extract": {"help": "a folder with one Parquet table per feed and catalog view"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the business date; by default today, in UTC",
    },
    "--run-id": {"help": "give the id of an interrupted run to resume it"},
    "--extract": {
        "help": "take bronze from this extract folder and not from the warehouse"
    },
    "--dialect": {"choices": list(DIALECTS), "default": "lenient"},
    "--gates": {"choices": list(GATE_SETS), "default": "enforcing"},
    "--select": {
        "nargs": "+",
        "choices": list(SELECTORS),
        "default": ["all"],
        "metavar": "MODEL",
    },
    "--every": {"default": POLL_INTERVAL, "help": "how often to look for new data"},
    "--once": {"action": "store_true", "help": "work off what is there and end"},
    "--config": {
        "type": Path,
        "help": "a JSON list of entries to add to the built-in ones",
    },
    "--sql": {
        "help": "a statement to run, such as 'SELECT * FROM gold.fact_daily_revenue'"
    },
    "--derived-pii": {
        "action": "store_true",
        "help": "also tag columns made of personal data",
    },
}

_RUN_OPTIONS = ("--as-of", "--run-id")
_STREAM_OPTIONS = ("--every", "--once")

# Maps each command to its job function and the arguments it accepts after the warehouse path.
COMMANDS = {
    "run": (commands.run_all, "landing", "--as-of", "--dialect", "--gates"),
    "backfill": (commands.run_backfill, "landing", "--dialect"),
    "refresh": (commands.run_refresh, *_RUN_OPTIONS, "--extract", "--gates"),
    "build": (commands.run_build, *_RUN_OPTIONS, "--extract", "--select"),
    "describe": (commands.run_describe, *_RUN_OPTIONS, "--extract", "--config"),
    "expect": (commands.run_expect, "--extract"),
    "test": (commands.run_test, "--config"),
    "metrics": (commands.run_metrics, *_RUN_OPTIONS, "--extract", "--config"),
    "tag": (commands.run_tag, *_RUN_OPTIONS, "--derived-pii"),
    "publish": (commands.run_publish, "subject", *_RUN_OPTIONS),
    "query": (commands.run_query, "extract", "query"),
    "merge": (commands.run_merge, "before", "after"),
    "restate": (commands.run_restate, "before", "after", "--as-of", "--extract"),
    "views": (commands.run_views, "--sql"),
    "superseded": (commands.run_superseded,),
    "ingest": (commands.run_ingest, "landing", *_STREAM_OPTIONS, "--dialect"),
    "watch": (commands.run_watch, *_STREAM_OPTIONS, "--as-of", "--gates"),
    "live": (commands.run_live, *_STREAM_OPTIONS),
    "feed": (commands.run_feed, "consumer", *_STREAM_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, *option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("warehouse", help="the root folder of the stored tables")
        for option in option_names:
            subparser.add_argument(option, **OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        succeeded = options.job(Warehouse(build_session(), options.warehouse), options)
    except TableNotFoundError as error:
        logger.error("%s; run a refresh or a build first", error)
        return 1
    except (InputChangedError, StartStateMismatchError) as error:
        logger.error("%s", error)
        return 1
    return 1 if succeeded is False else 0
