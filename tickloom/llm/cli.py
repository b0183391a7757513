"""Run a text job over a corpus, and write or show its result."""

import argparse
import inspect
from collections.abc import Sequence

from tickloom.llm import jobs
from tickloom.session import get_session

_JOBS = (
    jobs.url_verdicts,
    jobs.page_texts,
    jobs.compression_verdicts,
    jobs.document_grades,
    jobs.texts_without_templates,
    jobs.near_duplicates,
    jobs.benchmark_overlap,
    jobs.document_tokens,
    jobs.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line. Fails if the ``--output`` path already exists."""
    options = vars(_build_parser().parse_args(argv))
    job, output_path, num_rows = (
        options.pop(name) for name in ("job", "output", "rows")
    )
    result_df = job(get_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    job_parsers = {}
    for job in _JOBS:
        job_parser = job_parsers[job] = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "corpus", help="folder with the corpus's Parquet tables"
        )
        job_parser.add_argument(
            "--output", help="new folder for the whole result as Parquet"
        )
        job_parser.add_argument(
            "--rows",
            type=int,
            default=25,
            help="how many rows to show without --output",
        )
    job_parsers[jobs.document_tokens].add_argument(
        "--model-path", help="by default the model in TOKENIZER_DIR"
    )
    job_parsers[jobs.document_shards].add_argument(
        "--shards", type=int, default=argparse.SUPPRESS
    )
    return parser
