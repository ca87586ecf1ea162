"""The command line: ``python -m tripflow.llm QUERY DATA_DIR RESULT_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tripflow.llm import queries
from tripflow.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="tripflow.llm", description="Run one operator over a corpus."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("query", choices=jobs)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("result_dir", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    jobs[args.query](get_session(args.master), args.data_dir).write.parquet(
        args.result_dir
    )


if __name__ == "__main__":
    main()
