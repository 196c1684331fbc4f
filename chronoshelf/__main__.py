"""Run a job from the command line: `python -m chronoshelf JOB DATA_DIR`."""

import argparse
import inspect
import logging

from chronoshelf import plans
from chronoshelf.session import build_session


def main(
    argv: list[str] | None = None, jobs: dict[str, plans.Job] | None = None
) -> None:
    jobs = jobs or plans.jobs()
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="chronoshelf",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chronoshelf").setLevel(logging.INFO)
    result = jobs[args.job](build_session(args.cores), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
