"""Run a job from the command line: ``python -m evenmark JOB --data DIR --out DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from evenmark.jobs import JOBS
from evenmark.session import build_session
from evenmark.sources.csv_files import write_csv
from evenmark.workspace import next_version_path


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="evenmark", description="Score and rank candidates on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--out",
            required=True,
            help="folder to write to; use the same one to resume",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="of the result",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
        if "cohorts" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--cohorts",
                type=int,
                nargs="+",
                metavar="ID",
                help="work on these only",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job, write its result as a new version under ``<out>/results/<job>``, and print the output path."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    available_kwargs = {"out_dir": args.out, "cohorts": getattr(args, "cohorts", None)}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }

    spark = build_session(args.master)
    result = job(spark, args.data, **job_kwargs)
    path = next_version_path(spark, f"{args.out}/results/{args.job}")
    if args.format == "csv":
        write_csv(result, path)
    else:
        result.write.parquet(path)
    print(path)


if __name__ == "__main__":
    main()
