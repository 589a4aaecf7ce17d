"""Command-line interface for the corpus reports."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from linkready.llm import queries
from linkready.session import session_builder
from linkready.sources.folders import Folder
from linkready.sources.tables import store

REPORTS = (
    queries.similar_documents,
    queries.document_quality,
    queries.archived_pages,
    queries.token_round_trip,
    queries.token_counts,
    queries.document_licenses,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.secret_spans,
    queries.document_toxicity,
    queries.document_runs,
    queries.whitened_embeddings,
)
_OPTIONS = {
    "output": "new folder in which to keep the archives",
    "tokenizer_dir": "folder of the vocabulary files, by default TOKENIZER_DIR",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a report and write its result. Return 0 on success and 2 for an invalid path."""
    options = vars(_build_parser().parse_args(argv))
    report, input_dir, result_dir = map(options.pop, ("report", "tables", "result"))
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    # Fail fast: reports do most of their work eagerly, before the writer would check the path.
    if Folder(spark, result_dir).exists():
        print(f"error: {result_dir} already exists", file=sys.stderr)
        return 2
    try:
        written = store(report(spark, input_dir, **options), result_dir)
    except AnalysisException as error:
        print(f"error: {str(error).splitlines()[0]}", file=sys.stderr)
        return 2
    print(f"{written.count():,} rows written to {result_dir}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linkready.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        description = report.__doc__.replace("%", " percent")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            report.__name__, help=summary, description=description
        )
        subparser.set_defaults(report=report)
        subparser.add_argument("tables", help="folder of the input tables")
        subparser.add_argument("result", help="new folder for the result, as Parquet")
        for name in _OPTIONS.keys() & inspect.signature(report).parameters:
            subparser.add_argument(f"--{name.replace('_', '-')}", help=_OPTIONS[name])
    return parser
