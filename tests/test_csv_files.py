import random
import re
import shutil
from itertools import product

import pytest

from linkready import CLEAN_FIELDS, RAW_FIELDS, InputError, NicknameLookup, clean_csv
from linkready.plans import files, nicknames
from linkready.sources import csv_reader
from linkready.sources.csv_reader import (
    CsvFiles,
    read_csv,
    read_lookup_csv,
    read_numbered_csv,
)
from linkready.sources.folders import Folder
from linkready.sources.tables import store
from tests import awkward_tables
from tests.support import (
    get_executed_plan,
    parse_csv,
    read_part_files,
    get_physical_plan,
    collect_sorted_rows,
    collect_sql_rows,
)

HEADER = b"name_first_middle,name_last,mob,yob"


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a function that cleans the given CSV contents and writes to `tmp_path / "clean"`."""
    lookup_path = tmp_path / "lookup.csv"
    lookup_path.write_bytes(
        b"\xef\xbb\xbfname_group,source,raw_name\nbobby,x,bob\nrobert,y,bob\n"
    )

    def run(*bodies, **options):
        input_dir = tmp_path / f"input-{len(list(tmp_path.iterdir()))}"
        input_dir.mkdir()
        for i, body in enumerate(bodies):
            (input_dir / f"people {i}.csv").write_bytes(body)
        return clean_csv(spark, input_dir, lookup_path, tmp_path / "clean", **options)

    return run


def read_written_records(folder) -> list[dict]:
    tables = map(parse_csv, read_part_files(folder))
    return [
        dict(zip(header, record)) for header, *records in tables for record in records
    ]


def test_job_writes_exact_bytes_and_overwrites_existing_output(run_job, tmp_path):
    run_job(HEADER + b"\nOld,Row,1,1950\n")
    body = HEADER + b',ID,note\r\nBob J,Ng,03,1990, 007,"a\r\n""b"",\\"\r\n\r\nZo\r\n'
    assert run_job(b"\xef\xbb\xbf" + body) == (2, 2, 0, 0)
    assert read_part_files(tmp_path / "clean") == [
        ",".join(sorted([*CLEAN_FIELDS, "ID", "note"])).encode() + b"\r\n"
        b' 007,bobjng,ng,bobj,bob,j,j,j,bob,j,robert,3,"a\n""b"",\\",1990\r\n'
        b",zo,,zo,,,,,zo,,zo,,,\r\n"
    ]


def test_each_file_is_parsed_with_its_own_header(run_job, tmp_path):
    run_job(
        HEADER + b",note\nAnn,Lee,1,1970,null\n",
        b"yob,Note,mob,name_last,mob,name_first_middle\r1980,N,9,Ng,2,Bo\r",
    )
    assert sorted(
        (row["complete"], row["month"], row["note"], row["Note"])
        for row in read_written_records(tmp_path / "clean")
    ) == [("annlee", "1", "null", ""), ("bong", "2", "", "N")]


def test_header_only_input_writes_full_output_header(run_job, tmp_path):
    assert run_job(HEADER) == (0, 0, 0, 0)
    assert list(map(parse_csv, read_part_files(tmp_path / "clean"))) == [
        [sorted(CLEAN_FIELDS)]
    ]


def test_unmapped_letters_are_reported_unless_romanized(run_job, tmp_path):
    body = HEADER + "\nИван,Ng,,\n".encode()
    assert run_job(body, romanize=False).rows_with_unmapped == 1
    assert run_job(body).rows_with_unmapped == 0
    assert read_written_records(tmp_path / "clean")[0]["given"] == "ivan"


def test_letters_without_romanization_are_reported(run_job, caplog):
    assert run_job(HEADER + "\n佐藤,田中\n王,伟\n🙂,Ng\n".encode()) == (3, 3, 1, 1)
    assert "1 rows have a letter without a reading" in caplog.text


# Synthetic files, each with one intentional error.
@pytest.mark.parametrize(
    "body, message",
    [
        (b"name_first_middle,MOB,yob\nA,1,2\n", "lacks the columns: name_last, mob"),
        (b"", "lacks the columns: name_first_middle, name_last, mob, yob"),
        (HEADER + b"\nA,B,1,1970,\n", "longer than its header"),
        (HEADER + b",Year\n", "named like output fields: Year"),
        (HEADER + b"\nA,L\xe9e,1,1970\n", "not valid UTF-8"),
    ],
)
def test_invalid_input_preserves_existing_output(run_job, tmp_path, body, message):
    (tmp_path / "clean").mkdir()
    (tmp_path / "clean" / "part-0").write_bytes(b"earlier")
    with pytest.raises(InputError, match=message):
        run_job(body)
    assert read_part_files(tmp_path / "clean") == [b"earlier"]


def make_df_failing_in_last_task(spark):
    """Build 800 rows with more partitions than cores so some tasks finish before the last fails."""
    df = spark.range(800, numPartitions=4 * spark.sparkContext.defaultParallelism)
    return df.selectExpr("IF(id = 799, raise_error('stopped'), id) AS x")


def read_in_blocks(spark, configure, path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    csv_files = CsvFiles(spark, path, RAW_FIELDS, whole_file_bytes=0)
    return csv_files, csv_files.select(
        {name: name for name in csv_files.columns}, order_as="place"
    )


def assert_records_match_csv(csv_files, records_df, body):
    header, *expected = parse_csv(body)
    assert csv_files.n_records == len(expected)
    assert [
        row.asDict() for row in records_df.orderBy("place").drop("place").collect()
    ] == [dict.fromkeys(header, "") | dict(zip(header, record)) for record in expected]


def test_large_file_of_single_line_records_is_split_without_shuffle(
    spark, configure, tmp_path
):
    body = b"\xef\xbb\xbf" + HEADER + b"\r\n" + b'A "x,"B, Jr",1,1970\r\n\n \rC\n' * 200
    (tmp_path / "large.csv").write_bytes(body)
    csv_files, records_df = read_in_blocks(spark, configure, tmp_path)
    assert_records_match_csv(csv_files, records_df, body)
    assert records_df.rdd.getNumPartitions() > 10
    assert records_df.inputFiles() == [(tmp_path / "large.csv").as_uri()]
    assert "Exchange" not in get_executed_plan(records_df)


@pytest.mark.parametrize("seed", [1, 2])
def test_multiline_records_can_span_input_splits(spark, configure, tmp_path, seed):
    rng = random.Random(seed)
    wide_header = HEADER + b"".join(b",c%d" % n for n in range(25)) + b',"two\nlines"\n'
    random_csv = b"".join(
        rng.choices([b"ab", b",", b'"', b'"', b"\n", b"\r\n", b"\r"], k=3000)
    )
    multi_split_record = b'"' + b"long, note\n\n" * 100 + b'",x\n'
    body = wide_header + multi_split_record + random_csv
    (tmp_path / "large.csv").write_bytes(body)
    assert_records_match_csv(*read_in_blocks(spark, configure, tmp_path), body)


def test_repeated_header_is_treated_as_data(spark, configure, tmp_path):
    body = (HEADER + b"\nA,B,1,1970\n") * 20
    (tmp_path / "large.csv").write_bytes(body)
    assert_records_match_csv(*read_in_blocks(spark, configure, tmp_path), body)


def assert_one_file_per_delivery(output_dir, tables_dir):
    expected = {}
    for file_id, _, line in sorted(
        collect_sql_rows(tables_dir, "FROM $clean_delivered_files")
    ):
        expected[f"file_id={file_id}"] = (
            expected.get(f"file_id={file_id}", "") + line + "\r\n"
        )
    assert {
        folder.name: read_part_files(folder) for folder in output_dir.glob("file_id=*")
    } == {name: [text.encode()] for name, text in expected.items()}


def test_one_clean_file_per_delivery(spark, awkward_folder, tmp_path):
    stale_partition = tmp_path / "clean" / "file_id=999"
    stale_partition.mkdir(parents=True)
    files.clean_delivered_files(spark, awkward_folder, str(tmp_path))
    assert_one_file_per_delivery(tmp_path / "clean", awkward_folder)

    validation_rows = collect_sql_rows(awkward_folder, "FROM $validate_delivered_files")
    assert {
        (row["file_id"], row["status"])
        for row in read_written_records(tmp_path / "rejected")
    } == {
        (str(file_id), status)
        for file_id, status, _, _ in validation_rows
        if status != "ok"
    }
    assert {
        tuple(row.values()) for row in read_written_records(tmp_path / "completed")
    } == {
        (str(file_id), str(n))
        for file_id, status, _, n in validation_rows
        if status == "ok"
    }


def test_conformed_files_match_report(spark, awkward_folder, tmp_path):
    report = files.conform_output(spark, awkward_folder, str(tmp_path)).collect()
    columns = [row.column_name for row in report]
    assert {"", "Note", "note", "a,`b`.é"} < set(columns) and "only_here" not in columns
    assert all(
        parse_csv(body)[0] == sorted(columns) for body in read_part_files(tmp_path)
    )
    records = read_written_records(tmp_path)
    assert [row.n_filled for row in report] == [
        sum(r[c] != "" for r in records) for c in columns
    ]


def test_rebuilt_lookup_file_passes_audit(spark, sample_folder, tmp_path):
    merged_df = nicknames.rebuild_nickname_groups(spark, sample_folder, str(tmp_path))
    lookup = NicknameLookup(read_lookup_csv(spark, tmp_path))
    assert collect_sorted_rows(lookup.entries) == collect_sorted_rows(
        merged_df, "raw_name", "name_group"
    )
    assert lookup.audit().isEmpty()


@pytest.mark.parametrize(
    "name, body, named",
    [
        ("z.csv", b"", "z.csv"),
        ("_b.csv", HEADER, "_b.csv"),
        ("sub/c.csv", HEADER, "/sub "),
    ],
)
def test_file_skipped_by_spark_raises_error_with_path(
    spark, tmp_path, name, body, named
):
    for path, content in (("a+b %.csv", HEADER + b"\nAnn\n"), ("_SUCCESS", b"")):
        (tmp_path / path).write_bytes(content)
    assert CsvFiles(spark, tmp_path, RAW_FIELDS).n_records == 1
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_bytes(body)
    with pytest.raises(InputError, match=named):
        CsvFiles(spark, tmp_path, RAW_FIELDS)


@pytest.mark.parametrize(
    "pattern, n_rows", [("a", 3), ("*", 6), ("*/1*", 2), ("b/2 +%.csv", 1)]
)
def test_valid_files_are_counted_without_listing(
    spark, monkeypatch, tmp_path, pattern, n_rows
):
    for folder, i in product("ab", range(3)):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "_SUCCESS").touch()
        (tmp_path / folder / f"{i} +%.csv").write_text(f"x\n{i}\n")
    monkeypatch.delattr(Folder, "contents")
    assert CsvFiles(spark, tmp_path / pattern, ["x"]).n_records == n_rows


def test_partition_directory_with_single_file_is_rejected(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a.csv").write_text("x\n1\n")
    with pytest.raises(InputError, match="day=1 is empty, hidden or a subfolder"):
        read_csv(spark, tmp_path, ["x"])


def test_empty_file_is_detected_across_path_batches(spark, monkeypatch, tmp_path):
    for i in range(5):
        (tmp_path / f"{i} +%.csv").write_text("x\n1\n" * (i != 3))
    monkeypatch.setattr(csv_reader, "_PATHS_PER_SEARCH", 2)
    with pytest.raises(InputError, match=r"\A[^,]*/3 \+%\.csv is empty"):
        read_csv(spark, tmp_path, ["x"])


def test_keep_order_preserves_row_order_without_lookup(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    names = ["".join(rng.choices("abc", k=rng.randrange(4))) for _ in range(300)]
    (tmp_path / "in").mkdir()
    for file, batch in (("a b", names[:7]), ("a#", names[7:290]), ("b", names[290:])):
        lines = [HEADER.decode(), *(f"{name},,," for name in batch)]
        (tmp_path / "in" / file).write_text("\n".join(lines))
    clean_csv(spark, tmp_path / "in", None, tmp_path / "out", keep_order=True)
    assert len(read_part_files(tmp_path / "out")) > 1
    assert [
        row["given_nickname"] for row in read_written_records(tmp_path / "out")
    ] == names
    numbered_df = read_numbered_csv(spark, tmp_path / "out", ["given"])
    assert sorted(numbered_df.collect()) == list(enumerate(names, 1))


def test_conform_output_handles_very_wide_file(spark, tmp_path):
    wide_csv = HEADER + b"".join(b",c%d" % n for n in range(10_001)) + b"\nAnn,,,,x\n"
    deliveries = [
        (n, "s", "f", None, body)
        for n, body in enumerate([wide_csv, HEADER + b"\nBo\n"])
    ]
    folder = awkward_tables.write(tmp_path, {"csv_deliveries": deliveries})
    fill_counts = dict(
        files.conform_output(spark, folder).select("column_name", "n_filled").collect()
    )
    assert (
        len(fill_counts),
        fill_counts["given"],
        fill_counts["c0"],
        fill_counts["c10000"],
    ) == (10_013, 2, 1, 0)


@pytest.mark.parametrize(
    "job", [files.scan_people_csv, files.clean_delivered_files, files.conform_output]
)
def test_delivery_body_column_is_scanned_once(
    spark, awkward_folder, executed_plans, job
):
    executed_plans.append(get_physical_plan(job(spark, awkward_folder)))
    assert "".join(executed_plans).count("body:binary") == 1
