"""Command-line interface for the corpus jobs: ``python -m shelfmark.llm JOB --data-dir DIR``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmark.llm import queries
from shelfmark.session import build_session, build_local_session
from shelfmark.sources.sinks import write_parquet

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.licence_findings,
        queries.secret_findings,
        queries.url_verdicts,
        queries.exact_duplicates,
        queries.simhash_groups,
        queries.repeated_passages,
        queries.source_mix,
        queries.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result to Parquet and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="shelfmark.llm",
        description="Audit a text corpus.",
        epilog="\n".join(f"{name:20}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-dir", required=True)
    parser.add_argument(
        "--local", action="store_true", help="size the session for this machine"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        build_local_session() if args.local else build_session()
    )
    result = JOBS[args.job](spark, args.data_dir)
    write_parquet(result, f"{args.output_dir}/results/{args.job}").read().show()


if __name__ == "__main__":
    main()
