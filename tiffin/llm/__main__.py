"""Run one corpus job on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tiffin.jobs import find_jobs
from tiffin.runtime.scratch import Scratch
from tiffin.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = find_jobs("tiffin.llm")
    parser = ArgumentParser(prog="python -m tiffin.llm", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument(
        "--tables", required=True, help="folder with documents.parquet and others"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    try:
        main()
    finally:
        if spark := SparkSession.getActiveSession():
            Scratch(spark).remove_with_siblings()
