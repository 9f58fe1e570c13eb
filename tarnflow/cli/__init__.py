"""Command-line interface with one subcommand per job, for use from a scheduler or shell."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tarnflow.catalog import get_public_functions
from tarnflow.cli import jobs, streams
from tarnflow.cli.options import OPTIONS
from tarnflow.cli.reports import query, report
from tarnflow.plans.layers import Layers
from tarnflow.session import build_session
from tarnflow.sources.lake import Lake

COMMANDS = {**get_public_functions(jobs, streams), "report": report, "query": query}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job. A failed job exits with a non-zero status and is safe to retry."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job, lake_root, prefix = (args.pop(name) for name in ("job", "lake", "prefix"))
    if lake_root is None and job is not query:
        parser.error("this job needs --lake")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tarnflow").setLevel(logging.INFO)
    # Use the cluster's Hive metastore so that tables persist across runs.
    spark = spark or build_session(
        settings={
            "spark.sql.catalogImplementation": "hive" if lake_root else "in-memory"
        }
    )
    job(
        Layers(Lake(spark, lake_root, prefix) if lake_root else Lake.scratch(spark)),
        **args,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        "tarnflow", description="Event analytics on Spark."
    )
    parser.add_argument(
        "--lake", help="absolute path or URI of the folder that holds the lake's files"
    )
    parser.add_argument(
        "--prefix",
        default="",
        help="start of the lake's namespace names, such as test_",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job_name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            job_name.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in list(inspect.signature(job).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
    return parser
