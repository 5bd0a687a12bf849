"""CLI for the corpus jobs: `python -m funnelworks.llm JOB --corpus FOLDER`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from funnelworks.llm.jobs import JOBS
from funnelworks.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a corpus, and show or export its result."""
    parser = ArgumentParser(
        prog="funnelworks.llm", description="Training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--corpus", required=True, help="folder of the corpus's tables"
        )
        job_parser.add_argument(
            "--export", metavar="FOLDER", help="write the result to a new folder"
        )
        job_parser.set_defaults(job=job)

    args = parser.parse_args(argv)
    result_df = args.job(
        get_or_create_session(f"funnelworks {args.job.__name__}"), args.corpus
    )
    if args.export:
        result_df.write.parquet(args.export)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
