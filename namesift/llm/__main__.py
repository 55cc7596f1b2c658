"""Run a ready-made corpus job, and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from namesift.llm.jobs import JOBS
from namesift.shared_path import fail_if_exists


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Exit with a usage message if arguments are invalid."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        "namesift.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", metavar="job", choices=jobs, help="one of those listed below"
    )
    parser.add_argument("data_dir", help="the folder with the Parquet tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("namesift").getOrCreate()
    fail_if_exists(spark, args.output)
    jobs[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
