"""Run a corpus job on a dataset folder: ``python -m marketflow.llm <job> --data <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from marketflow.llm import queries
from marketflow.session import build_session

JOBS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.rule_verdicts,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.archived_pages,
    queries.stored_token_ids,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its report as Parquet, or show its first rows."""
    parser = argparse.ArgumentParser(prog="marketflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data", required=True, help="folder of <table>.parquet"
        )
        job_parser.add_argument("--output", help="a folder that does not exist yet")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    report = args.job(build_session(f"marketflow {args.job.__name__}"), args.data)
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show()


if __name__ == "__main__":
    main()
