"""Command-line interface: ``python -m tripflow list | run | watch``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from tripflow.jobs import JOBS, STREAM_JOBS
from tripflow.session import get_session
from tripflow.streaming import inbox


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripflow", description="Build and query the taxi-trip warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    run_parser = subparsers.add_parser("run", help="run one job and show its result")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="see the list command"
    )
    run_parser.add_argument("data_dir", help="a folder of inputs, or a built warehouse")
    run_parser.add_argument(
        "--output", help="the warehouse in which a job that stores tables keeps them"
    )
    run_parser.add_argument(
        "--model", help="the warehouse in which the demand model was saved"
    )
    run_parser.add_argument(
        "--range",
        nargs=2,
        action="append",
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="may be repeated",
    )
    run_parser.add_argument("--save", help="a new folder for the result, as Parquet")
    run_parser.add_argument(
        "--rows", type=int, default=25, help="how many rows of the result to show"
    )

    watch_parser = subparsers.add_parser(
        "watch", help="keep a table current from an inbox of trip files"
    )
    watch_parser.add_argument("job", choices=STREAM_JOBS)
    watch_parser.add_argument("inbox_dir")
    watch_parser.add_argument("output_dir")
    watch_parser.add_argument(
        "--every", help="such as '15 minutes'; without it the job catches up and ends"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "watch":
        trips_df = inbox.read_inbox(get_session(args.master), args.inbox_dir)
        trigger = (
            {"processingTime": args.every} if args.every else {"availableNow": True}
        )
        inbox.start(
            STREAM_JOBS[args.job], trips_df, args.output_dir, **trigger
        ).awaitTermination()
    else:
        job = JOBS[args.job]
        cli_options = {
            "output_dir": args.output,
            "model_dir": args.model,
            "ranges": args.range,
        }
        options = {name: value for name, value in cli_options.items() if value}
        if unsupported := options.keys() - inspect.signature(job).parameters.keys():
            parser.error(
                f"{args.job} takes no {', '.join(sorted(unsupported))}; --save keeps any job's result"
            )
        spark = get_session(args.master)
        result_df = job(spark, args.data_dir, **options)
        if args.save:
            result_df.write.parquet(args.save)
            result_df = spark.read.parquet(args.save)
        result_df.show(args.rows, truncate=40)


if __name__ == "__main__":
    main()
