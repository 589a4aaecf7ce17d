import csv
import json
import shutil
from functools import reduce
from hashlib import sha256
from operator import xor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linkready import InputError
from linkready.cli import main
from linkready.jobs import hashed_release
from linkready.jobs.hashed_release import COLUMNS, Release, ReleaseStore
from linkready.plans.dataset import EXAMPLE_SALT, Dataset
from linkready.sources.tables import create_small_table
from tests.support import collect_sorted_rows, collect_sql_rows

HEADER = b"name_first_middle,name_last,mob,yob,note\n"
FILES_SCHEMA = "file_id BIGINT, sender STRING, body BINARY"
# The salt and the person records are synthetic test data.
SALT = "pepper"
DELIVERIES = [
    (1, "north", HEADER + b"Wilhelmina,Quist,4,1961,private\n" * 30),
    (2, "North", HEADER + b"Bob,Lee\n,,,\n"),
    (3, "", HEADER + b"Ann,Lee,1,1970\n"),
    (-4, None, HEADER + b"Ann,Lee,1,1970\n"),
    (5, "north", b"not;the;header\n"),
    (6, "only faults", b""),
    (7, "only a header", HEADER),
]


@pytest.fixture(scope="module")
def published(spark, standardizer, tmp_path_factory):
    store = ReleaseStore(spark, tmp_path_factory.mktemp("releases"))
    return store.publish(
        create_small_table(spark, DELIVERIES, FILES_SCHEMA), standardizer, SALT, 10
    )


@pytest.fixture
def received(published, tmp_path):
    """Copy the release as a recipient would get it, without the local filesystem's CRC files."""
    ignore = shutil.ignore_patterns(".*.crc")
    return shutil.copytree(published.path, tmp_path / "copy", ignore=ignore)


def list_sender_files(release_path, sender_no):
    return sorted(Path(release_path).glob(f"records/sender_no={sender_no}/*/part-*"))


def test_manifest_is_reproducible_with_standard_library(published):
    assert collect_sorted_rows(published.manifest().drop("checksum")) == [
        ("", 1, 0, 1),
        ("North", 1, 0, 2),
        ("north", 1, 1, 30),
        ("only a header", 1, 0, 0),
        ("only faults", 0, 1, 0),
        (None, 1, 0, 1),
    ]
    for manifest_file in Path(published.path).glob("manifest/*.json"):
        for entry in map(json.loads, manifest_file.read_text().splitlines()):
            lines = []
            for file in list_sender_files(published.path, entry["sender_no"]):
                header, *records, trailing = file.read_bytes().split(b"\r\n")
                assert (header.decode().split(","), trailing) == (list(COLUMNS), b"")
                lines += records
            hashes = [int(sha256(line).hexdigest()[:15], 16) for line in lines]
            assert (len(lines), reduce(xor, hashes, 0)) == (
                entry["n_records"],
                entry["checksum"],
            )


def test_large_sender_is_split_across_files_without_plaintext(published):
    assert len(list_sender_files(published.path, 1)) == 3
    contents = b"".join(
        file.read_bytes() for file in Path(published.path).rglob("part-*")
    )
    for plaintext in (b"wilhelmina", b"quist", b",1961", b"private", SALT.encode()):
        assert plaintext not in contents.lower()


def test_released_records_match_reference_sql(spark, awkward_folder, tmp_path):
    dataset = Dataset(spark, awkward_folder)
    store = ReleaseStore(spark, tmp_path)
    store.publish(dataset["csv_deliveries"], dataset.standardizer(), EXAMPLE_SALT)
    expected = [
        (sender, int(file_id), int(record_no), *digests)
        for sender, line in collect_sql_rows(awkward_folder, "FROM $released_lines")
        for file_id, record_no, *digests in csv.reader([line])
    ]
    assert collect_sorted_rows(store.latest().records()) == sorted(expected, key=repr)


# Each case intentionally corrupts the lines of one file. The first line is the header.
@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda lines: lines[:-1], "has 29 lines instead of 30"),
        (lambda lines: lines + lines[-1:] * 2, "has 32 lines instead of 30"),
        (lambda lines: [*lines[:-1], b"9" + lines[-1][1:]], "has altered lines"),
        (lambda lines: lines[1:], "has altered lines"),
        (lambda lines: lines + lines[:1], "has altered lines"),
        (lambda lines: [*lines[:-1], lines[-1].rstrip()], "has altered lines"),
        (lambda lines: [], r"has \d+ lines instead of 30"),
    ],
)
def test_corrupt_lines_raise_error_identifying_sender(spark, received, damage, message):
    file = list_sender_files(received, 1)[0]
    file.write_bytes(b"".join(damage(file.read_bytes().splitlines(keepends=True))))
    with pytest.raises(InputError, match=f'refused: sender "north" {message}$'):
        Release(spark, received)


def test_lines_under_wrong_or_unknown_sender_are_rejected(spark, received):
    (blank_sender_file,), (null_sender_file,) = list_sender_files(
        received, 3
    ), list_sender_files(received, -4)
    (received / "records" / "stray.csv").write_bytes(blank_sender_file.read_bytes())
    null_sender_file.write_bytes(blank_sender_file.read_bytes())
    with pytest.raises(
        InputError, match="1 lines belong to no sender.*sender null has altered"
    ):
        Release(spark, received)


def test_filesystem_checksum_failure_identifies_sender(spark, published, tmp_path):
    (file,) = list_sender_files(shutil.copytree(published.path, tmp_path / "copy"), 2)
    file.write_bytes(file.read_bytes().replace(b"2,1,", b"2,3,"))
    with pytest.raises(InputError, match='sender "North"'):
        Release(spark, tmp_path / "copy")


def stop_before_the_manifest(monkeypatch):
    def write_records(*args, original=hashed_release.write_records):
        return original(*args).withColumn(
            "checksum", F.expr("bigint(raise_error('stopped'))")
        )

    monkeypatch.setattr(hashed_release, "write_records", write_records)


@pytest.mark.parametrize("sabotage", [stop_before_the_manifest])
def test_failed_publish_is_unreadable_and_preserves_previous_release(
    spark, standardizer, tmp_path, sabotage
):
    store = ReleaseStore(spark, tmp_path)
    files_df = create_small_table(spark, DELIVERIES, FILES_SCHEMA)
    previous_release = store.publish(files_df.filter("file_id = 3"), standardizer, SALT)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        sabotage(patch)
        store.publish(files_df, standardizer, SALT)

    assert store.latest().path == previous_release.path
    (failed_path,) = tmp_path.glob("00000001.*")
    with pytest.raises(InputError, match="is no release"):
        Release(spark, failed_path)

    assert store.publish(files_df, standardizer, SALT).records().count() == 34
    assert store.superseded_paths() == [previous_release.path]


def test_cli_verifies_release_and_exports_records(spark, published, tmp_path, capsys):
    assert main(["verify", str(tmp_path)]) == 2
    records_path = str(tmp_path / "records")
    assert (
        main(["verify", str(Path(published.path).parent), "--records", records_path])
        == 0
    )
    captured = capsys.readouterr()
    assert (
        "no published release" in captured.err
        and "34 records of 6 senders" in captured.out
    )
    assert spark.read.parquet(records_path).count() == 34
