"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the input table directory. All but the last return `DOCUMENT_COLUMNS`; any other input columns
are dropped, regardless of name. Empty input produces empty output, and texts are never truncated.
Nulls in `lang`, `source` and `n_chars` are preserved. Duplicate rows are processed identically,
except in the second stage, which deduplicates them.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkready.llm.byte_bpe import ByteBpe
from linkready.llm.decontamination import drop_contaminated
from linkready.llm.jaccard_join import JaccardJoin
from linkready.llm.language_id import LanguageProfiles
from linkready.llm.queries import BPE_RANKS_FILE, resolve_tokenizer_path
from linkready.llm.secret_scan import SecretScanner
from linkready.llm.stages import resume_stages
from linkready.llm.text import select_exact_columns
from linkready.scaling.evaluation import evaluate_once
from linkready.scaling.partitions import repartition_small_scan
from linkready.scaling.scratch import materialize
from linkready.schema import InputError
from linkready.session import session_builder
from linkready.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Detection uses the text, so it also applies to documents with a null or incorrect `lang`.
    """
    docs = select_exact_columns(docs, *DOCUMENT_COLUMNS)
    return LanguageProfiles.train(docs).keep_recognized(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Rows with
    no words or a null ID are not clustered and are always kept.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(
        select_exact_columns(docs, *DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a `benchmark` item, or an entire shorter item.

    Rows with no words are kept. Rows with a null ID are still checked.
    """
    return drop_contaminated(
        select_exact_columns(docs, *DOCUMENT_COLUMNS),
        read_table(spark, sf_dir, "benchmark"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars`. Other rows are unchanged."""
    docs = select_exact_columns(docs, *DOCUMENT_COLUMNS)
    redacted_df = docs.withColumn(
        "redacted", SecretScanner.for_corpus(docs).redact(F.col("text"))
    )
    return evaluate_once(redacted_df, ["redacted"]).selectExpr(
        "doc_id",
        "redacted AS text",
        "lang",
        "source",
        "IF(redacted <=> text, n_chars, length(redacted)) AS n_chars",
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for each row. Null text yields no tokens."""
    return ByteBpe(spark, resolve_tokenizer_path(BPE_RANKS_FILE)).encode(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, repartition_small_scan(docs), sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, str]:
    """Run all stages with checkpoints under `output_dir` and return their paths by stage name.

    A rerun on the same input tables resumes after the last completed stage.
    """
    stages = {name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES}
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    return resume_stages(
        read_table(spark, sf_dir, "documents"), stages, output_dir, input_paths
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's document count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the results of all stages")
    arguments = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("corpus-pipeline").getOrCreate()
    )
    try:
        paths = run_with_checkpoints(spark, arguments.tables, arguments.output)
    except (InputError, AnalysisException) as error:
        parser.error(str(error).splitlines()[0])
    for name, path in paths.items():
        print(f"{name}: {spark.read.parquet(path).count():,} documents in {path}")


if __name__ == "__main__":
    main()
