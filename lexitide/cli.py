"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from lexitide import jobs
from lexitide.session import build_session

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, then save or preview its result."""
    options = vars(build_parser().parse_args(argv))
    job = getattr(jobs, options.pop("job"))
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lexitide").setLevel(logging.INFO)
    spark = build_session(settings=dict(options.pop("conf")))
    result_df = job(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=120)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lexitide", description="Word association and news trends on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("source", help="the input folder")
        subparser.add_argument(
            "--result", metavar="FOLDER", help="save the returned rows here as Parquet"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add an option for each optional job parameter that is a boolean, number, string or string sequence."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is parameter.empty:
            continue
        flag = f"--{name.replace('_', '-')}"
        common_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        param_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if name == "watchlist":
            subparser.add_argument(
                flag,
                type=_read_names,
                metavar="FILE",
                help="a text file with one name per line",
            )
        elif name == "output":
            subparser.add_argument(
                flag, metavar="FOLDER", required=True, help="the folder to write"
            )
        elif parameter.annotation == Sequence[str]:
            subparser.add_argument(flag, nargs="*", **common_kwargs)
        elif param_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif param_type in (int, float, str):
            subparser.add_argument(flag, type=param_type, **common_kwargs)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _read_names(path: str) -> list[str]:
    return [
        name
        for line in Path(path).read_text(encoding="utf-8").splitlines()
        if (name := line.strip())
    ]
