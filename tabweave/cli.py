"""Command-line interface to fit models, generate and compare tables, and run the built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from tabweave.commands import add_command, add_model_commands, session
from tabweave.plans import all_jobs
from tabweave.sources.tables import write_table
from tabweave.sources.versions import write_version


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Cluster configuration comes from ``spark-submit`` or Spark's defaults."""
    parser = argparse.ArgumentParser(prog="tabweave", description=__doc__)
    subparsers = add_model_commands(parser)
    add_command(subparsers, "jobs", _list_jobs)
    run_parser = add_command(subparsers, "run", _run)
    run_parser.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run_parser.add_argument("data", help="folder that holds the tables")
    run_parser.add_argument("out")

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabweave").setLevel(logging.INFO)
    args.command(args)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a built-in job and write its result as a new version of OUT/result, alongside any other outputs."""
    spark, job = session(args), all_jobs()[args.job]
    job_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    write_version(
        spark,
        f"{args.out}/result",
        partial(write_table, job(spark, args.data, **job_kwargs)),
    ).show()
