import pytest

from linkready.llm.cli import REPORTS, main
from linkready.llm.warc import read_warc
from tests.llm.support import make_docs_df
from tests.support import collect_sorted_rows


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)


def test_writes_report_and_archives_and_refuses_to_overwrite(spark, tmp_path, capsys):
    pages = [(1, "http://a.example/", "é"), (2, None, None)]
    pages = make_docs_df(spark, pages, "page_id long, url string, html string", ())
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    result_path = str(tmp_path / "result")
    archives_path = str(tmp_path / "archives")

    assert (
        main(["archived_pages", str(tmp_path), result_path, "--output", archives_path])
        == 0
    )
    assert main(["archived_pages", str(tmp_path), result_path]) == 2
    captured = capsys.readouterr()
    assert "2 rows written" in captured.out and "already exists" in captured.err
    assert collect_sorted_rows(
        spark.read.parquet(result_path), "page_id", "payload_bytes"
    ) == [(1, 2), (2, 0)]
    records_df = read_warc(spark, archives_path)
    assert collect_sorted_rows(records_df, "page_id", "payload") == [
        (1, "é".encode()),
        (2, b""),
    ]


def test_error_message_names_missing_table(spark, tmp_path, capsys):
    assert main(["document_quality", str(tmp_path), str(tmp_path / "result")]) == 2
    assert "documents.parquet" in capsys.readouterr().err
