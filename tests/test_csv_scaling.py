import pytest

from linkready.sources import csv_records
from linkready.sources.csv_reader import read_numbered_csv
from tests.support import get_physical_plan


def test_records_in_large_split_are_reassembled_in_parallel(spark, tmp_path):
    records = [f'{n},"two\nlines"' if n % 3 else f"{n},one" for n in range(60_000)]
    (tmp_path / "in.csv").write_text("\n".join(records))
    records_df = csv_records.stitch_records(
        csv_records.read_large_file_lines(spark, str(tmp_path), 0)
    )
    assert [
        row.text for row in records_df.orderBy("position").select("text").collect()
    ] == records
    lines_df = spark.read.parquet(
        *(file for file in records_df.inputFiles() if "csv-lines" in file)
    )
    assert (
        max(n for _, n in lines_df.groupBy("_metadata.file_path").count().collect())
        < 60_000
    )


@pytest.mark.parametrize("gap", ["", "\n"])
def test_row_numbering_uses_window_only_with_blank_lines(
    spark, tmp_path, monkeypatch, gap
):
    monkeypatch.setattr("linkready.sources.csv_reader._SMALL_FILE_BYTES", 0)
    (tmp_path / "a b.csv").write_text(f"name\nu\n{gap}v\n")
    (tmp_path / "a!.csv").write_text("name\nw\nx\n")
    numbered_df = read_numbered_csv(spark, str(tmp_path), ["name"])
    assert sorted(numbered_df.collect()) == list(enumerate("uvwx", 1))
    assert ("Window" in get_physical_plan(numbered_df)) == bool(gap)
