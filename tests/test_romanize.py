import unicodedata

import pytest
from pyspark.sql import functions as F

from linkready import RAW_FIELDS, FoldTable, Standardizer
from linkready.operators.romanize import Romanizer
from linkready.plans import cleaning
from linkready.plans.dataset import Dataset
from linkready.sources.tables import create_small_table
from tests.spelling_by_hand import make_name_cleaner
from tests.support import make_people_df, collect_sorted_rows

SPELLINGS_SCHEMA = "rule_no BIGINT, letters STRING, word_end BOOLEAN, ascii_text STRING"
NAMES = {
    "सुनील शर्मा": "sunil sharma",
    "अमित चौधरी": "amit chaudhari",
    "কমল": "kamal",
    "முருகன்": "murukan",
    "しょうこ はっとり": "shouko hattori",
    "さくら ちづる": "sakura chizuru",
    "ジェニファー マッチ": "jenifa matchi",
    "ｻｸﾗ": "sakura",
    "김 민준": "gim minjun",
    "王伟": "wang wei",
    "Γιώργος ΠΑΠΑΔΌΠΟΥΛΟΣ": "giorgos papadopoulos",
    "Иван Щукин": "ivan shchukin",
    "Юлія Ђорђевић": "yuliya djordjevic",
    "محمد": "mhmd",
    "Արամ": "aram",
    "ნინო": "nino",
    "José 🙂": "jose",
}


def romanize_names(spark, romanizer, names):
    people_df = romanizer.apply(
        make_people_df(spark, [(name, None, "", "") for name in names])
    )
    clean_df = Standardizer(romanizer.folds).normalize(people_df, ["given"])
    return [" ".join(given.split()) for _, given in sorted(clean_df.collect())]


@pytest.mark.parametrize("form", ["NFC", "NFD"])
def test_romanizes_names_to_conventional_spellings(spark, folds, form):
    names = [unicodedata.normalize(form, name) for name in NAMES]
    assert romanize_names(spark, Romanizer.of(folds), names) == list(NAMES.values())


def test_unmapped_letters_get_distinct_fallback_spellings(spark, folds):
    null_result, first_fallback, second_fallback = romanize_names(
        spark, Romanizer.of(folds), [None, chr(0x20010), chr(0x20019)]
    )
    assert null_result == "" != first_fallback != second_fallback != ""


def test_rule_precedence_is_custom_then_longest_then_latest(spark):
    rules = [(5, "क", False, "Qa"), (1, "क", False, "old")]
    rules += [(2, "क", True, "q"), (3, "कि", False, "qi")]
    romanizer = Romanizer.of(
        FoldTable.of({ord("ο"): "w"}),
        create_small_table(spark, rules, SPELLINGS_SCHEMA),
    )
    assert romanize_names(spark, romanizer, ["ककिक-कम", "ου", "Ŵeiß"]) == [
        "qaqiqqam",
        "wy",
        "weiss",
    ]


def test_proposes_only_rules_needed_by_input_names(spark):
    people_df = make_people_df(spark, [("Éщ🙂", "しょ", "", ""), ("न", None, "", "")])
    assert set(
        collect_sorted_rows(
            Romanizer.of(FoldTable.of({ord("É"): "E"})).rules_for(people_df)
        )
    ) == {
        (ord("É"), "É", False, "E", False),
        (ord("щ"), "щ", False, "shch", True),
        (ord("し"), "し", False, "shi", True),
        (ord("ょ"), "ょ", False, "yo", True),
        (None, "しょ", False, "sho", True),
        (ord("न"), "न", False, "na", True),
        (None, "न", True, "n", True),
    }


def test_romanization_populates_alphabetic_names_and_preserves_mapped_names(
    spark, sample_folder
):
    romanized_rows = cleaning.romanize_all_scripts(spark, sample_folder).collect()
    baseline_by_id = {
        row.record_id: row
        for row in cleaning.clean_name(spark, sample_folder).collect()
    }
    assert len(romanized_rows) == len(baseline_by_id) and any(
        row.romanized for row in romanized_rows
    )
    for row in romanized_rows:
        baseline = baseline_by_id[row.record_id]
        assert row.romanized == (
            (row.given, row.family) != (baseline.given, baseline.family)
        )
        for raw_field, clean_field in zip(RAW_FIELDS, ("given", "family")):
            assert row[clean_field] or not any(map(str.isalpha, row[raw_field] or ""))


def test_native_names_match_reference_with_built_in_and_proposed_rules(
    spark, sample_folder
):
    data = Dataset(spark, sample_folder)
    clean_name = make_name_cleaner(sample_folder)
    people_df = data["native_records"].select("record_id", *RAW_FIELDS[:2])
    expected = {
        record_id: list(map(clean_name, names))
        for record_id, *names in people_df.collect()
    }

    proposed_rules_df = (
        data.romanizer().rules_for(people_df).withColumn("rule_no", F.lit(1))
    )
    for romanizer in (
        data.romanizer(),
        Romanizer.of(data.folds, proposed_rules_df, use_built_in=False),
    ):
        clean_df = Standardizer(data.folds).normalize(
            romanizer.apply(people_df), ["given", "family"]
        )
        assert {
            record_id: list(map(str.split, names))
            for record_id, *names in clean_df.collect()
        } == expected


def test_unicode_variant_uses_custom_rule_for_normalized_form(spark, folds):
    rules_df = create_small_table(
        spark, [(1, "\u8c48", False, "Qi "), (2, "サ", False, "za")], SPELLINGS_SCHEMA
    )
    assert romanize_names(spark, Romanizer.of(folds, rules_df), ["\uf900ｻ"]) == [
        "qi za"
    ]


def test_counts_unmapped_letters_once_per_row(spark, folds):
    people_df = make_people_df(
        spark, [("佐佐", "佐藤", "", ""), ("田佐", None, "", ""), ("é🙂", "", "", "")]
    )
    assert collect_sorted_rows(Romanizer.of(folds).unread_letters(people_df)) == [
        (0x4F50, "佐", "uaepfa", 2),
        (0x85E4, "藤", "uaifoe", 1),
    ]
