"""Test report-specific columns against hand-computed results on small tables."""

from hashlib import sha256

import pytest

from linkready.llm import queries
from linkready.sources.tables import create_small_table
from tests.support import collect_sorted_rows


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Fake credential for testing.
    texts = [
        "Under the MIT License, CC BY.",
        f"🙂 secret: {'3f9a1c07be52d846' * 2}",
        None,
    ]
    benchmark_rows = [(9, "mit license"), (10, "the MIT"), (3, "mit cc")]
    pages = [(1, "http://www.a.com/de/", None), (2, "http://b.net/", None)]
    tables = {
        "documents": (enumerate(texts), "doc_id long, text string"),
        "benchmark": (benchmark_rows, "item_id int, text string"),
        "pages": (pages, "page_id long, url string, html string"),
        "redirects": ([("http://b.net/", "//c.com/de/")], "url string, target string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        create_small_table(spark, *table).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_licenses(spark, folder):
    assert collect_sorted_rows(queries.document_licenses(spark, folder)) == [
        (0, 6, 2, 2, 4, "cc-by,mit", "cc-by,mit", 1.0),
        (1, 3, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_contamination_sorts_item_ids_lexicographically(spark, folder, native_only):
    assert collect_sorted_rows(
        native_only(queries.benchmark_contamination(spark, folder))
    ) == [
        (0, 6, 3, 2, digest("10,9"), True, 1),
        (1, 3, 0, 0, digest(""), False, 0),
        (2, 0, 0, 0, digest(""), False, 0),
    ]


def test_secret_spans_use_code_point_offsets(spark, folder, native_only):
    assert collect_sorted_rows(native_only(queries.secret_spans(spark, folder))) == [
        (0, 0, 0, 0, digest(""), ""),
        (
            1,
            1,
            0,
            1,
            digest("assign:2:42,hex:10:42"),
            "assign:2:42,hex:10:42,random:10:42",
        ),
        (2, 0, 0, 0, digest(""), ""),
    ]


def test_url_verdicts(spark, folder, native_only):
    assert collect_sorted_rows(native_only(queries.url_verdicts(spark, folder))) == [
        (1, "www.a.com", "/de/", "com/de/", "block", "rule", "www.a.com/de/"),
        (2, "b.net", "/", None, "block", "alias", "b.net/"),
    ]
