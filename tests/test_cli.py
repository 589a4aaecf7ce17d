import pyarrow.parquet as pq

from linkready.cli import main
from tests.support import parse_csv, read_part_files


def test_clean_with_custom_year_range(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text(
        "name_first_middle,name_last,mob,yob\nLiz,Ng,1,2015\n"
    )
    (tmp_path / "lookup.csv").write_text("raw_name,name_group\nliz,elizabeth\n")
    paths = [str(tmp_path / name) for name in ("in.csv", "lookup.csv", "out")]
    assert main(["clean", *paths, "--years", "1900", "2020"]) == 0
    assert "1 rows read, 1 rows completed" in capsys.readouterr().out
    row = dict(zip(*parse_csv(*read_part_files(tmp_path / "out"))))
    assert (row["given_nickname"], row["year"]) == ("elizabeth", "2015")


def test_missing_path_reports_short_error(spark, tmp_path, capsys):
    assert main(["audit", str(tmp_path / "nowhere.csv")]) == 2
    assert "nowhere.csv" in capsys.readouterr().err


def test_audit_lists_violations_and_exits_nonzero(spark, tmp_path, capsys):
    (tmp_path / "lookup.csv").write_text("raw_name,name_group\nbob,rob\nrob,Robert\n")
    assert main(["audit", str(tmp_path / "lookup.csv")]) == 1
    assert capsys.readouterr().out == "chained: 'rob'\nnot_normalized: 'Robert'\n"


def test_run_writes_result_and_reports_row_count(
    spark, awkward_folder, tmp_path, capsys
):
    assert (
        main(["run", "standardize_people", awkward_folder, str(tmp_path / "result")])
        == 0
    )
    assert (
        f"{pq.read_table(tmp_path / 'result').num_rows:,} rows"
        in capsys.readouterr().out
    )


def test_intake_reports_files_by_status(spark, awkward_folder, tmp_path, capsys):
    assert main(["intake", awkward_folder, str(tmp_path)]) == 0
    assert "bad_encoding: 2 files" in capsys.readouterr().out


def test_stream_processes_backlog_and_logs_each_batch(
    spark, awkward_folder, tmp_path, caplog
):
    (input_dir := tmp_path / "inbox").mkdir()
    table = pq.read_table(f"{awkward_folder}/person_records.parquet")
    pq.write_table(table, input_dir / "first.parquet")
    assert (
        main(
            [
                "stream",
                "standardize",
                awkward_folder,
                str(input_dir),
                str(tmp_path / "job"),
            ]
        )
        == 0
    )
    assert f"batch 0 processed {table.num_rows} rows" in caplog.text


def test_clean_romanizes_non_latin_names_without_lookup(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "name_first_middle,name_last,mob,yob\nИван,Παππάς\n", "utf-8"
    )
    assert (
        main(["clean", str(tmp_path / "in.csv"), str(tmp_path / "out"), "--keep-order"])
        == 0
    )
    row = dict(zip(*parse_csv(*read_part_files(tmp_path / "out"))))
    assert (row["given_nickname"], row["family"]) == ("ivan", "pappas")


def test_clean_loads_han_readings_from_unihan_file(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "name_first_middle,name_last,mob,yob\n𠀀女,佐藤\n", "utf-8"
    )
    lines = ["# kMandarin", "U+4F50\tkJapaneseOn\tSA", "U+4F50\tkMandarin\tzuǒ"]
    lines += [
        "U+85E4\tkMandarin\tténg",
        "U+5973\tkMandarin\tnǚ rǔ",
        "U+20000\tkMandarin\thē",
    ]
    (tmp_path / "readings.txt").write_text("\n".join(lines), "utf-8")
    paths = [str(tmp_path / name) for name in ("readings.txt", "in.csv", "out")]
    assert main(["clean", "--unihan", *paths]) == 0
    row = dict(zip(*parse_csv(*read_part_files(tmp_path / "out"))))
    assert (row["given_first_word"], row["given"], row["family"]) == (
        "he",
        "henu",
        "zuoteng",
    )
