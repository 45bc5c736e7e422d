"""Run the library's jobs on a folder of exports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from reviewlake.models import hosted
from reviewlake.plans.chat import queries as chat
from reviewlake.plans.features import queries as features
from reviewlake.plans.learning import queries as learning
from reviewlake.plans.medallion import queries as medallion
from reviewlake.plans.reports import queries as reports
from reviewlake.plans.retrieval import queries as retrieval
from reviewlake.plans.sales import queries as sales
from reviewlake.session import build_session
from reviewlake.sources.lake import Lake
from reviewlake.streaming import queries as streaming

Job = Callable[..., DataFrame]

# Parsers for `--set NAME=VALUE` values, keyed by the job parameter's type annotation.
_ARG_PARSERS = {
    str: str,
    int: int,
    int | None: int,
    date: date.fromisoformat,
    Sequence[str]: partial(str.split, sep=","),
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs (the public functions of the `queries` modules), keyed by name."""
    return {
        name: function
        for module in (
            streaming,
            medallion,
            features,
            retrieval,
            chat,
            sales,
            reports,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_job(job: Job, data_dir: str, lake: Lake) -> DataFrame:
    """Run a job, injecting the lake and the session's configured hosted models if its signature accepts them."""
    chat_model = hosted.get_configured_chat_model(lake.spark)
    dependencies = {
        "lake": lake,
        "embedder": hosted.get_configured_embedder(lake),
        "describer": chat_model,
        "adviser": chat_model,
        "assistant": chat_model,
    }
    job_params = inspect.signature(job).parameters
    return job(
        lake.spark,
        data_dir,
        **{
            name: value
            for name, value in dependencies.items()
            if value and name in job_params
        },
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:35}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
        return

    try:
        job = _bind_arguments(discover_jobs()[args.job], dict(args.set))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reviewlake").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    lake = Lake(spark, args.namespace, args.lake) if args.lake else Lake.scratch(spark)
    result = run_job(job, args.exports, lake)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _bind_arguments(job: Job, raw_args: dict[str, str]) -> Job:
    parsers = {
        name: _ARG_PARSERS[arg_type]
        for name, arg_type in job.__annotations__.items()
        if arg_type in _ARG_PARSERS
    }
    del parsers["data_dir"]
    if unknown := sorted(raw_args.keys() - parsers.keys()):
        raise ValueError(
            f"{job.__name__} has no option {unknown}; it has {sorted(parsers)}"
        )
    return partial(
        job, **{name: parsers[name](text) for name, text in raw_args.items()}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs and say what they do")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="one of the names that `list` prints",
    )
    run_parser.add_argument(
        "--exports", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--lake",
        help="the folder for tables and checkpoints; without it, nothing can be resumed",
    )
    run_parser.add_argument(
        "--namespace",
        default="reviewlake",
        help="the catalog database that lists the lake's tables",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a few rows are shown",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        help="a job's option, as NAME=VALUE",
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value
