"""Run a built-in corpus job: ``python -m tradeloom.llm NAME DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tradeloom.llm import jobs
from tradeloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. The master and cluster settings come from ``spark-submit``."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="tradeloom.llm", description=__doc__)
    parser.add_argument("name", choices=jobs_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    jobs_by_name[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
