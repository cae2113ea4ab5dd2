"""Run one ready-made corpus job from the command line and save its result as Parquet."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from cohortcast.errors import CohortcastError
from cohortcast.llm import queries
from cohortcast.session import build_session

JOBS = (
    queries.similar_document_groups,
    queries.repeated_substrings,
    queries.texts_without_boilerplate,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.benchmark_contamination,
    queries.packed_documents,
    queries.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="python -m cohortcast.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    job_parsers = {}
    for job in JOBS:
        job_parser = job_parsers[job] = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--tables",
            dest="folder",
            required=True,
            help="folder that holds documents.parquet",
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    job_parsers[queries.secret_findings].add_argument(
        "--ledger", dest="ledger_folder", help="ledger of earlier scans"
    )
    job_parsers[queries.stored_token_ids].add_argument(
        "--store", help="new folder for the token ids"
    )
    for job in (queries.packed_documents, queries.stored_token_ids):
        job_parsers[job].add_argument(
            "--tokenizers", dest="tokenizer_folder", help="by default TOKENIZER_DIR"
        )

    options = vars(parser.parse_args(argv))
    job, master, output_path = (
        options.pop(name) for name in ("job", "master", "output")
    )
    try:
        job(build_session(master), **options).write.parquet(output_path)
    except CohortcastError as error:
        print(f"cohortcast: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
