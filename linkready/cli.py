"""Command-line interface."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import reduce
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkready.functions.folding import FoldTable
from linkready.jobs.csv_cleaning import clean_csv
from linkready.jobs.delivery_intake import DeliveryIntake
from linkready.jobs.hashed_release import ReleaseStore
from linkready.operators.nicknames import NicknameLookup
from linkready.operators.rewriting import RULE_COLUMNS
from linkready.plans.catalog import get_batch_plans, get_streaming_plans
from linkready.plans.dataset import Dataset
from linkready.schema import YEAR_RANGE, InputError
from linkready.session import session_builder
from linkready.sources.csv_reader import read_lookup_csv
from linkready.sources.unihan import read_han_readings
from linkready.streaming import read_arrivals


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, 1 for a failed lookup audit or 2 for invalid input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("linkready").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (InputError, AnalysisException) as error:
        print(f"error: {str(error).splitlines()[0]}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linkready", description="Prepare people for record linkage."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    clean = add_command("clean", _run_clean)
    clean.add_argument("input", help="CSV file, folder or glob of people")
    clean.add_argument(
        "lookup", nargs="?", help="CSV file with raw_name and name_group"
    )
    clean.add_argument(
        "output", help="folder for the clean CSV files; earlier output is replaced"
    )
    clean.add_argument("--folds", help="Parquet table of code_point and ascii_text")
    clean.add_argument(
        "--spellings", help="Parquet table of agreed rules for other scripts"
    )
    clean.add_argument(
        "--unihan", help="Unicode's Unihan_Readings.txt, for Han characters"
    )
    clean.add_argument(
        "--folds-only", action="store_true", help="drop letters the table lacks"
    )
    clean.add_argument(
        "--keep-order", action="store_true", help="write rows in input order"
    )
    clean.add_argument(
        "--years", nargs=2, type=int, default=YEAR_RANGE, metavar=("FIRST", "LAST")
    )

    add_command("audit", _run_audit).add_argument(
        "lookup", help="CSV file with raw_name and name_group"
    )
    add_command("list", _list_jobs)

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=get_batch_plans(), metavar="job", help="a name that `list` shows"
    )
    run.add_argument("tables", help="folder of the input tables")
    run.add_argument("result", help="new folder for the result, as Parquet")
    run.add_argument(
        "--output", help="where a job that writes files of its own puts them"
    )
    run.add_argument(
        "--salt-file", type=Path, help="file with the salt, for jobs that hash"
    )

    intake = add_command("intake", _run_intake)
    intake.add_argument("tables", help="folder of the input tables")
    intake.add_argument(
        "store", help="folder of the clean table and its ledger of files"
    )

    verify = add_command("verify", _verify)
    verify.add_argument("releases", help="the output folder of publish_hashed_release")
    verify.add_argument(
        "--records", help="new folder for the verified records, as Parquet"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=get_streaming_plans())
    stream.add_argument("tables", help="folder of the lookup tables and the registry")
    stream.add_argument("inbox", help="folder in which Parquet files arrive")
    stream.add_argument("store", help="folder for the job's output and progress")
    stream.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    return parser


def _run_clean(arguments: argparse.Namespace) -> int:
    """Standardize CSV files of person records for hashing."""
    spark = _spark()
    folds = (
        FoldTable.from_frame(spark.read.parquet(arguments.folds))
        if arguments.folds
        else None
    )
    rule_dfs = [spark.read.parquet(arguments.spellings)] if arguments.spellings else []
    rule_dfs += [read_han_readings(spark, arguments.unihan)] if arguments.unihan else []
    rule_dfs = [df.select("rule_no", *RULE_COLUMNS) for df in rule_dfs]
    report = clean_csv(
        spark,
        arguments.input,
        arguments.lookup,
        arguments.output,
        folds,
        tuple(arguments.years),
        romanize=not arguments.folds_only,
        spellings=reduce(DataFrame.union, rule_dfs) if rule_dfs else None,
        keep_order=arguments.keep_order,
    )
    print(f"{report.rows_read:,} rows read, {report.rows_completed:,} rows completed")
    return 0


def _run_audit(arguments: argparse.Namespace) -> int:
    """Report chained mappings and unnormalized names in a nickname lookup."""
    violations_df = NicknameLookup(read_lookup_csv(_spark(), arguments.lookup)).audit()
    exit_code = 0
    for name, rule in violations_df.orderBy("rule", "name").toLocalIterator():
        print(f"{rule}: {name!r}")
        exit_code = 1
    return exit_code


def _list_jobs(_: argparse.Namespace) -> int:
    """List the batch jobs available to `run`."""
    for name, plan in get_batch_plans().items():
        print(f"{name:26} {inspect.getdoc(plan).splitlines()[0]}")
    return 0


def _run(arguments: argparse.Namespace) -> int:
    """Run a batch job on a directory of Parquet tables."""
    plan = get_batch_plans()[arguments.job]
    plan_params = inspect.signature(plan).parameters
    options = {}
    if arguments.output:
        if "output" not in plan_params:
            raise InputError(f"{arguments.job} writes no files besides its result")
        options["output"] = arguments.output
    if "salt" in plan_params:
        if not arguments.salt_file:
            raise InputError(f"{arguments.job} hashes names and needs --salt-file")
        options["salt"] = arguments.salt_file.read_text(encoding="utf-8").rstrip("\r\n")

    result_df = plan(_spark(), arguments.tables, **options)
    metrics = Observation()
    result_df.observe(metrics, F.expr("count(*) AS n_rows")).write.parquet(
        arguments.result
    )
    print(f"{metrics.get['n_rows']:,} rows written to {arguments.result}")
    return 0


def _run_intake(arguments: argparse.Namespace) -> int:
    """Ingest newly delivered files into a persisted clean table."""
    spark = _spark()
    dataset = Dataset(spark, arguments.tables)
    intake = DeliveryIntake(spark, arguments.store, dataset.standardizer())
    intake.run(dataset["csv_deliveries"])
    for status, n_files in sorted(intake.ledger().groupBy("status").count().collect()):
        print(f"{status}: {n_files:,} files")
    return 0


def _verify(arguments: argparse.Namespace) -> int:
    """Verify the latest hashed release against its manifest."""
    release = ReleaseStore(_spark(), arguments.releases).latest()
    n_senders, n_records = (
        release.manifest().selectExpr("count(*)", "sum(n_records)").first()
    )
    print(
        f"{n_records or 0:,} records of {n_senders:,} senders verified in {release.path}"
    )
    if arguments.records:
        release.records().write.parquet(arguments.records)
    return 0


def _run_stream(arguments: argparse.Namespace) -> int:
    """Run a streaming job on files that have arrived since the last run."""
    spark = _spark()
    job = get_streaming_plans()[arguments.job](spark, arguments.tables, arguments.store)
    stream_df = read_arrivals(spark, arguments.inbox, job.input_schema)
    if arguments.every:
        job.run(stream_df, processingTime=arguments.every)
    else:
        job.catch_up(stream_df)
    return 0


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()
