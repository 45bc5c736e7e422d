"""Run one corpus job on a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from reviewlake.llm import queries
from reviewlake.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.exact_dedup,
        queries.simhash_dedup,
        queries.line_dedup,
        queries.bpe_round_trip,
        queries.source_mix,
        queries.personal_data,
        queries.quality_scores,
        queries.quality_rules,
        queries.chat_transcripts,
        queries.warc_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested job."""
    jobs_help = "".join(
        f"\n  {name:18}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "reviewlake.llm",
        description=__doc__,
        epilog=f"jobs:{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--tables", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a few rows are shown",
    )
    args = parser.parse_args(argv)

    result = JOBS[args.job](build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
