"""Command-line interface for listing jobs, running a job, and training the price models from source files."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from spark_valuation.operators.metrics import score_predictions
from spark_valuation.plans import (
    accuracy,
    cleaning,
    diagnostics,
    estimates,
    experiments,
    exploration,
    features,
    geography,
    ingestion,
    market,
    new_month,
    price_models,
    splitting,
    training_data,
    valuation,
    wide_table,
)
from spark_valuation.session import get_session
from spark_valuation.sources.boundaries import read_boundary_files, store_boundaries
from spark_valuation.storage import OutputFolder
from spark_valuation.streaming import jobs as streams

_MODULES = (
    ingestion,
    exploration,
    estimates,
    market,
    cleaning,
    geography,
    splitting,
    features,
    wide_table,
    training_data,
    accuracy,
    price_models,
    experiments,
    diagnostics,
    valuation,
    new_month,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take `(spark, data_dir)` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spark-valuation", description="Home-sale analytics and price modelling."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and say what each does")

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="where the job keeps its tables; its result goes to results/JOB in there",
    )
    run.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="N",
        help="rows to print (default: %(default)s)",
    )

    train = subparsers.add_parser(
        "train", help="train and compare the four price models from delivered files"
    )
    input_group = train.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--exports", help="a folder of monthly CSV exports")
    input_group.add_argument(
        "--cleaned",
        help="a CSV file of sales that are cleaned already, or a folder of them",
    )

    holdout = subparsers.add_parser(
        "holdout",
        help="train boosted trees on some months' files and test on another's",
    )
    holdout.add_argument(
        "--exports", required=True, help="a folder of monthly CSV exports"
    )
    holdout.add_argument(
        "--history",
        required=True,
        nargs="+",
        metavar="YYYYMM",
        help="the months to train on",
    )
    holdout.add_argument(
        "--month", required=True, metavar="YYYYMM", help="the month to test on"
    )
    for command in (train, holdout):
        command.add_argument(
            "--boundaries",
            required=True,
            help="a GeoJSON file of school districts, or a folder",
        )
        command.add_argument(
            "--output",
            required=True,
            help="where stages and models are stored, and resumed from",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "train":
        _train(args).show(truncate=False)
    elif args.command == "holdout":
        paths = args.exports, args.boundaries, args.output
        predictions = new_month.score_holdout_file(
            get_session(), *paths, args.history, args.month
        )
        score_predictions(predictions, ["origin"]).show()
    else:
        _run_job(args.job, args.data_dir, args.output).show(args.show, truncate=60)


def _train(args: argparse.Namespace) -> DataFrame:
    spark = get_session()
    if args.exports:
        return valuation.train_price_models(
            spark, args.exports, args.boundaries, args.output
        )
    scratch = OutputFolder(spark)
    store_boundaries(read_boundary_files(spark, args.boundaries), scratch)
    return valuation.train_on_cleaned_sales(
        args.cleaned, scratch.read("districts"), args.output
    )


def _run_job(name: str, data_dir: str, output_dir: str | None) -> DataFrame:
    spark, job = get_session(), discover_jobs()[name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, data_dir, output_dir) if accepts_output_dir else job(spark, data_dir)
    )
    return (
        OutputFolder(spark, output_dir).write(f"results/{name}", result)
        if output_dir
        else result
    )
