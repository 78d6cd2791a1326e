"""CLI entry point: python -m lotbook.llm JOB DATA. On a cluster, pass this file to spark-submit."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lotbook.llm.decontamination import run_decontamination
from lotbook.llm.licenses import run_license_scan
from lotbook.llm.near_duplicates import run_near_duplicates
from lotbook.llm.packing import run_sequence_packing
from lotbook.llm.quality import run_quality_rules
from lotbook.llm.repeats import run_repeat_removal
from lotbook.llm.secret_scan import run_secret_scan
from lotbook.llm.token_files import run_token_store
from lotbook.llm.toxicity import run_toxicity
from lotbook.llm.warc import run_web_archive
from lotbook.session import build_session

JOBS = (
    run_quality_rules,
    run_toxicity,
    run_secret_scan,
    run_license_scan,
    run_decontamination,
    run_repeat_removal,
    run_near_duplicates,
    run_sequence_packing,
    run_token_store,
    run_web_archive,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotbook.llm", description="Turn a text corpus into training data."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.removeprefix("run_"), help=inspect.getdoc(job)
        )
        subparser.add_argument("data", help="folder with the input tables")
        subparser.add_argument(
            "--result",
            help="new folder for the result; without it, the first rows are shown",
        )
        parameters = list(inspect.signature(job).parameters)[2:]
        for name in parameters:
            subparser.add_argument(f"--{name.replace('_', '-')}", metavar="FOLDER")
        subparser.set_defaults(job=job, parameters=parameters)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = args.job(
        spark, args.data, **{name: getattr(args, name) for name in args.parameters}
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
