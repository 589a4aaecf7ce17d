"""Predefined reports, each applying one corpus operator to full tables in a folder.

They read `documents` (doc_id, text, lang), `pages` (page_id, url, html), `benchmark` (item_id,
text), `labels` (doc_id, quality, toxic) and `embeddings` (vec_id, embedding) from
`<folder>/<table>.parquet`. Large outputs such as token ids are reduced to digests, so that two runs
can be compared row by row.
"""

import json
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkready.llm.byte_bpe import ByteBpe
from linkready.llm.capture_index import build_capture_histories
from linkready.llm.decontamination import contamination_report
from linkready.llm.jaccard_join import JaccardJoin
from linkready.llm.language_id import LanguageProfiles
from linkready.llm.licenses import license_report, load_builtin_templates
from linkready.llm.periodic_runs import PeriodicRuns
from linkready.llm.quality import QualityRules
from linkready.llm.secret_scan import MODEL_KIND, PATTERN_KINDS, SecretScanner
from linkready.llm.text import select_exact_columns
from linkready.llm.token_counts import TokenCounter
from linkready.llm.toxicity import ToxicityModel
from linkready.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from linkready.llm.warc import read_warc, write_warc
from linkready.llm.whitening import Whitening, is_finite
from linkready.scaling.evaluation import evaluate_once
from linkready.scaling.partitions import repartition_small_scan
from linkready.scaling.scratch import new_intermediate_path
from linkready.sources.folders import Folder
from linkready.sources.tables import read_table

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3
N_COMPONENTS, GRID_STEPS = 4, 256

# Selects the quarter of the documents held out from training for evaluation.
_HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 4 <=> 2"

# The crawl policy as (action, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR env variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, using a 0.9 Jaccard threshold on three-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).groups(
        read_table(spark, folder, "documents")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs for its language."""
    results = QualityRules().apply(
        _read_documents(spark, folder), read_table(spark, folder, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "broken_rules", "certified"
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to `output` and return each page's record from the merged index."""
    output = output or new_intermediate_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), output)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    history_cols = ("url_key", "position", "capture_no", "n_captures")
    return build_capture_histories(read_warc(spark, output)).select(
        *record_cols, *history_cols
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = ByteBpe(spark, resolve_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir))
    encoded = codec.encode(_read_documents(spark, folder), packed=True)
    hashed = encoded.withColumn("ids_sha256", F.sha2("token_ids", 256))
    return codec.decode(hashed, "n_tokens", "ids_sha256").selectExpr(
        "* EXCEPT (decoded)", "sha2(decoded, 256) AS decoded_sha256"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    counter = TokenCounter(
        spark, resolve_tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    )
    counts = counter.count(_read_documents(spark, folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses that each document names or quotes."""
    return license_report(_read_documents(spark, folder), load_builtin_templates(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training for evaluation."""
    docs = _read_documents(spark, folder)
    held_out = F.expr(_HOLDOUT_PREDICATE)
    predictions = LanguageProfiles.train(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    report = contamination_report(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the crawl policy allows each page, based on its URL or its aliases.

    Aliases come from page declarations and from the optional `redirects` table (url, target).
    """
    has_redirects = Folder(spark, f"{folder}/redirects.parquet").exists()
    redirects = read_table(spark, folder, "redirects") if has_redirects else None
    return filter_urls(
        read_table(spark, folder, "pages"),
        create_rule_table(spark, URL_RULES),
        redirects,
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credential spans as `kind:start:end`, with counts by pattern."""

    def format_spans(spans_sql: str) -> Column:
        formatted = F.expr(
            f"transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return F.array_join(formatted, ",")

    scanner = SecretScanner.for_corpus(read_table(spark, folder, "documents"))
    scanned = evaluate_once(scanner.scan(_read_documents(spark, folder)), ["spans"])
    return scanned.select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(
            format_spans(f"filter(spans, s -> s.kind <> '{MODEL_KIND}')"), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter from training for evaluation."""
    labels = select_exact_columns(
        read_table(spark, folder, "labels"), "doc_id", "toxic"
    )
    training_data = read_table(spark, folder, "documents"), labels.filter(
        f"NOT {_HOLDOUT_PREDICATE}"
    )
    return (
        ToxicityModel.train(*training_data)
        .score(_read_documents(spark, folder))
        .selectExpr(
            "doc_id",
            f"{_HOLDOUT_PREDICATE} AS held_out",
            "score",
            f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
            "n_clauses",
        )
    )


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's periodic runs and a digest of its text with the repeats removed."""
    return periodic_run_report(_read_documents(spark, folder))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each row's run count, most repeated run, and digests of its runs and collapsed text.

    Ties for the most repeated run resolve to the first.
    """
    merge_expr = "IF(run.length * best.period > best.length * run.period, run, best)"
    run_lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    most_repeated_run = F.expr(
        f"aggregate(runs, get(runs, 0), (best, run) -> {merge_expr})"
    )
    return (
        PeriodicRuns()
        .detect(docs)
        .withColumn("strongest", most_repeated_run)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "strongest.*",
            "1000 * strongest.length div strongest.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Floor each finite embedding to a 1/256 grid and return its leading whitened components.

    `deviation` is the squared distance from the mean, in grid steps, multiplied by `n` squared,
    where `n` is the number of distinct vectors. It is exact, or null on 64-bit overflow.
    """
    embeddings = select_exact_columns(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    quantized = embeddings.filter(is_finite("embedding")).withColumn(
        "embedding",
        F.expr(f"transform(embedding, entry -> floor({GRID_STEPS} * double(entry)))"),
    )
    model = Whitening.fit(quantized, N_COMPONENTS)

    def to_array_literal(values: list, element_type: str) -> str:
        return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"

    offset = f"try_subtract(try_multiply({model.n}L, x), total)"
    sums = to_array_literal(list(map(int, model.sums)), "long")
    deviation = f"""aggregate(
        zip_with(embedding, {sums}, (x, total) -> {offset}),
        0L, (squares, offset) -> try_add(squares, try_multiply(offset, offset)))"""
    return (
        model.transform(quantized)
        .selectExpr("vec_id", "whitened", f"{deviation} AS deviation")
        .selectExpr(
            "*",
            f"posexplode({to_array_literal(model.explained, 'double')}) AS (place, explained)",
        )
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{model.n}L AS n",
            "deviation",
            "whitened[place] AS whitened",
            "explained",
            f"{model.identity_error!r}D AS identity_error",
        )
    )
