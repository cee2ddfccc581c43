"""The fit, generate and compare subcommands. They work on any table and share state only through files."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabweave.metrics.report import compare_columns
from tabweave.operators.cleaning import filter_complete_rows
from tabweave.session import build_session
from tabweave.sources.csv_files import read_csv_with_spec
from tabweave.sources.files import read_json
from tabweave.sources.tables import read_table, write_table
from tabweave.sources.versions import current_version, write_version
from tabweave.spec import TableSpec
from tabweave.synthesizers import (
    AdversarialConfig,
    AdversarialSynthesizer,
    CopulaSynthesizer,
    LatentConfig,
    LatentSynthesizer,
    Synthesizer,
)

_TRAINED = {
    "adversarial": (AdversarialSynthesizer, AdversarialConfig),
    "latent": (LatentSynthesizer, LatentConfig),
}


def run_command(spark: SparkSession, argv: Sequence[str]) -> None:
    """Parse ``argv`` and run ``fit``, ``generate`` or ``compare`` in the given SparkSession."""
    parser = argparse.ArgumentParser(prog="tabweave")
    add_model_commands(parser)
    args = parser.parse_args(argv, argparse.Namespace(spark=spark))
    args.command(args)


def session(args: argparse.Namespace) -> SparkSession:
    """Return the SparkSession from ``args``, falling back to the active session or a new one."""
    return (
        getattr(args, "spark", None)
        or SparkSession.getActiveSession()
        or build_session()
    )


def add_command(
    subparsers: argparse.Action,
    name: str,
    handler: Callable[[argparse.Namespace], None],
) -> argparse.ArgumentParser:
    """Register a subcommand, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(command=handler)
    return parser


def add_model_commands(parser: argparse.ArgumentParser) -> argparse.Action:
    """Register ``fit``, ``generate`` and ``compare``, and return the subparsers so callers can add more."""
    subparsers = parser.add_subparsers(required=True)
    fit = add_command(subparsers, "fit", _fit)
    fit.add_argument("table")
    fit.add_argument("model", help="folder to save the model in")
    fit.add_argument("--kind", choices=["copula", *_TRAINED], default="copula")
    training = fit.add_argument_group("the trained kinds")
    training.add_argument(
        "--key", nargs="+", default=[], help="columns that identify a row, if any"
    )
    training.add_argument("--seed", type=int)
    training.add_argument("--batch-size", type=int)
    training.add_argument("--rounds", type=int, help="rounds at the most")
    training.add_argument(
        "--patience", type=int, help="adversarial: rounds to go on after the best one"
    )
    training.add_argument(
        "--max-misses",
        type=int,
        help="latent: hold-out checks in a row that may bring no gain",
    )
    training.add_argument(
        "--shard-rows",
        type=int,
        help="rows that a task trains on before weights are averaged",
    )
    training.add_argument(
        "--passes", type=int, help="passes over a shard in each round"
    )
    training.add_argument(
        "--stop-after",
        type=int,
        help="pause after this round; the same command resumes",
    )

    generate = add_command(subparsers, "generate", _generate)
    generate.add_argument("model")
    generate.add_argument("out")
    generate.add_argument(
        "--rows",
        type=int,
        help="by default as many as the real table has complete rows",
    )
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument(
        "--round",
        choices=["last", "best"],
        default="last",
        help="adversarial: whose weights to use",
    )
    generate.add_argument("--temperature", type=float, help="scales the noise")
    generate.add_argument(
        "--column-temperatures",
        type=float,
        nargs="+",
        help="one factor per continuous field",
    )
    generate.add_argument(
        "--scores", action="store_true", help="add the normal scores behind each row"
    )

    compare = add_command(subparsers, "compare", _compare)
    compare.add_argument("real")
    compare.add_argument("synthetic")
    for subparser in (fit, compare):
        subparser.add_argument(
            "--spec", required=True, help="JSON file with one record per field"
        )
    for subparser in (fit, generate, compare):
        subparser.add_argument(
            "--format", default="parquet", help="parquet, csv, orc, json, ..."
        )
    return subparsers


def _fit(args: argparse.Namespace) -> None:
    """Fit a synthesizer to a table and save it. Training resumes where it stopped and writes MODEL/history."""
    spark = session(args)
    spec = TableSpec.from_records(read_json(spark, args.spec))
    df = _read(spark, args.table, args.format, spec)
    if args.kind not in _TRAINED:
        CopulaSynthesizer.fit(df, spec).save(args.model)
        return
    synthesizer_cls, config_cls = _TRAINED[args.kind]
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(config_cls)
    }
    config = config_cls(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    model = synthesizer_cls.fit(df, spec, config, args.key, args.model, args.stop_after)
    write_version(spark, f"{args.model}/history", partial(write_table, model.history()))


def _generate(args: argparse.Namespace) -> None:
    """Generate synthetic rows from a saved model and write them as a new version of OUT."""
    model = Synthesizer.load(session(args), args.model)
    if args.round == "best" and isinstance(model, AdversarialSynthesizer):
        model = model.at_best_round()
    n_rows = model.n_fitted if args.rows is None else args.rows
    df = model.generate(
        n_rows,
        args.column_temperatures or args.temperature,
        args.seed,
        with_scores=args.scores,
    )
    write_version(
        model.spark, args.out, partial(write_table, df, file_format=args.format)
    )


def _compare(args: argparse.Namespace) -> None:
    """Print per-column distance metrics between a real table and a synthetic one."""
    spark = session(args)
    spec = TableSpec.from_records(read_json(spark, args.spec)).modelled
    dfs = (
        filter_complete_rows(_read(spark, path, args.format, spec), spec)
        for path in (args.real, args.synthetic)
    )
    compare_columns(*dfs, spec).orderBy("field_name").show(len(spec), truncate=False)


def _read(
    spark: SparkSession, path: str, file_format: str, spec: TableSpec
) -> DataFrame:
    path = current_version(spark, path)
    return (
        read_csv_with_spec(spark, path, spec)
        if file_format == "csv"
        else read_table(spark, path, file_format)
    )
