"""Run one of the library's jobs on a folder of tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tonesieve.plans import (
    evaluation,
    ingest,
    labelling,
    scoring,
    splitting,
    text,
    training,
)
from tonesieve.sources.storage import raise_if_exists
from tonesieve.streaming import backfill

JOB_MODULES = (
    ingest,
    labelling,
    splitting,
    text,
    training,
    scoring,
    evaluation,
    backfill,
)

# Help text for each supported input, keyed by the name of the job parameter that follows ``spark``.
INPUTS = {
    "tables_dir": "folder that holds the input tables, local or remote",
    "sf_dir": "folder that holds the table of documents, local or remote",
    "csv_location": "CSV file, folder or glob, local or remote",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take a SparkSession and an input, keyed by job name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", input_param] for input_param in INPUTS)
    }


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tonesieve-run", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job, name=name)
        _, input_param, *optional_params = inspect.signature(job).parameters
        subparser.add_argument("input", metavar=input_param, help=INPUTS[input_param])
        subparser.add_argument(
            "--result",
            help="new folder for the returned rows; without it a few are shown",
        )
        if "output" in optional_params:
            subparser.add_argument("--output", help="folder for what the job writes")
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job from ``modules``."""
    parser = build_parser(modules)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tonesieve {args.name}").getOrCreate()
    job_kwargs = {"output": args.output} if "output" in args else {}
    try:
        if args.result:
            raise_if_exists(spark, args.result)
        result_df = args.job(spark, args.input, **job_kwargs)
    except FileExistsError as error:
        parser.error(str(error))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
