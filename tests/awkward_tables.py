"""Small synthetic input tables that reproduce the edge cases found in real data.

Names come from a tiny vocabulary, so duplicate names, near matches and ties are common. The data is
skewed toward one placeholder identity, one sender's id, one record's changes and one delivered file.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_RAW_COLUMNS = dict.fromkeys(["name_first_middle", "name_last", "mob", "yob"], _TEXT)
_PERSON_REF_COLUMNS = {"sender": _TEXT, "person_ref": _TEXT}
_LOOKUP_COLUMNS = {"line_no": _ID, "raw_name": _TEXT, "name_group": _TEXT}

SCHEMAS = {
    "person_records": {
        "record_id": _ID,
        **_PERSON_REF_COLUMNS,
        **_RAW_COLUMNS,
        "note": _TEXT,
    }
    | {"extracted_at": _TIME, "received_at": _TIME},
    "person_changes": {
        "change_id": _ID,
        "record_id": _ID,
        "is_delete": pa.bool_(),
        **_PERSON_REF_COLUMNS,
        **_RAW_COLUMNS,
    }
    | {"changed_at": _TIME, "received_at": _TIME},
    "registry_records": {"registry_id": _ID, **_RAW_COLUMNS},
    "reviewed_pairs": {"review_id": _ID, "record_id": _ID, "registry_id": _ID}
    | {"is_match": pa.bool_()},
    "csv_deliveries": {"file_id": _ID, "sender": _TEXT, "file_name": _TEXT}
    | {"delivered_at": _TIME, "body": pa.binary()},
    "nicknames": _LOOKUP_COLUMNS,
    "nickname_drafts": _LOOKUP_COLUMNS,
    "ascii_folds": {"code_point": _ID, "ascii_text": _TEXT},
    "native_records": {"record_id": _ID, "sender": _TEXT, **_RAW_COLUMNS},
    "script_spellings": {"rule_no": _ID, "letters": _TEXT}
    | {"word_end": pa.bool_(), "ascii_text": _TEXT},
    "documents": {"doc_id": _ID, "text": _TEXT},
}

FOLDS = {
    "é": "e",
    "É": "E",
    "ß": "ss",
    "Щ": "Shch",
    "©": "(c)",
    "\N{NO-BREAK SPACE}": " ",
    "\N{COMBINING ACUTE ACCENT}": "",
    "\N{MATHEMATICAL BOLD CAPITAL A}": "A",
}
_SPELLINGS = [
    (9, "क", False, "Ka"),
    (1, "क", False, "old"),
    (2, "क", True, "k"),
    (3, "कि", False, "k'i "),
    (4, "ककि", False, ""),
    (5, "म", True, "m"),
    (6, "Щक", False, "x"),
    (7, "ß", False, "sz"),
]
_WORDS = [
    "Ann",
    "ann",
    "Anne",
    "Nan",
    "An",
    "Bob",
    "Rob",
    "Robert",
    "Lee",
    "A.",
    "L",
    "Void",
]
_EDGE_CASE_WORDS = [
    "Éé",
    "Щ",
    "李",
    "🙂",
    "-",
    "𝐀nn",
    "Ann\tLee",
    "Ann\N{NO-BREAK SPACE}Lee",
    "ab" * 40,
]
_FAMILY_NAMES = [
    "Lee",
    " LEE",
    "Lée",
    "Eel",
    "Le",
    "Nelee",
    "Ann Lee",
    "Weiß",
    "Weiss",
    "Bob",
]
_BLANK_NAMES = [None, "", "  ", "??", "李"]
_MONTHS = ["1", "01", " +1", "2", "١", "1_2", "12"]
_YEARS = ["1970", "1970", "1970 ", "1971", "1973", "1969"]
_INVALID_NUMBERS = [
    None,
    "",
    "\t",
    "0",
    "-3",
    "13",
    "1.0",
    "1901",
    "2015",
    "9" * 400,
    "x",
]

_NICKNAMES = [
    ("bob", "bobby"),
    ("bob", "robert"),
    ("rob", "rob ert"),
    ("nan", "ann"),
    ("ann", "anne"),
    ("void", None),
    ("Lee", "leo"),
    ("an\n", "anne"),
    ("self", "self"),
]
_DRAFT_NICKNAMES = [
    (None, "nobody"),
    ("bob", "robert"),
    ("nan", "Anné"),
    *[("c" * length, "c" * (length + 1)) for length in range(1, 70)],
    *zip(["x", "y", "z", "into"], ["y", "z", "x", "x"]),
]

_HEADER = b"name_first_middle,name_last,mob,yob"
_FILES = [
    b"",
    b"\xef\xbb\xbf",
    b"\n" + _HEADER,
    _HEADER + b",only_here",
    _HEADER + b"\nAnn,L\xe9e,1,1970\n",
    _HEADER + b",Year,GIVEN\nAnn,Lee,1,1970\n",
    _HEADER + b"\n\nAnn,Lee\n\nAnn,Lee,1,1970,\n",
    b"name_first_middle;name_last;mob;yob\n",
    b"name_first_middle,Name_last,mob, yob\n",
    b"\xef\xbb\xbf"
    + _HEADER
    + b',note\r\nAnn "Nan" B,Lee,1,1970,"a\r\nb, ""c"""\r\n \r\n',
    b'yob,mob,Note,note,name_last,name_first_middle,mob\r1970,1,N,n,"Lee"s,Bob,2\r\r1971\r',
    _HEADER
    + b',,"a,`b`.\xc3\xa9",raw_name,person_ref\n"",,,,x, ,\\, 007 \nRob,"Lee,1,1970\n\n',
    _HEADER + b",person_ref\n" + b"Bob,Wei\xc3\x9f,02,1980,null\n" * 40,
]


def generate_tables(seed: int = 7, n_records: int = 900) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_weighted(common_values, edge_cases):
        return pick(common_values if rng.random() < 0.9 else edge_cases)

    def generate_person():
        if rng.random() < 0.25:
            return "Unknown", "Unknown", "1", "1970"
        given_name = pick([" ", "  "]).join(
            pick_weighted(_WORDS, _EDGE_CASE_WORDS)
            for _ in range(pick([1, 1, 2, 2, 3]))
        )
        rare_family_name = "Weissman" + "".join(rng.choices("ans", k=rng.randrange(4)))
        return (
            pick_weighted([given_name], _BLANK_NAMES),
            pick_weighted([*_FAMILY_NAMES, rare_family_name], _BLANK_NAMES),
            pick_weighted(_MONTHS, _INVALID_NUMBERS),
            pick_weighted(_YEARS, _INVALID_NUMBERS),
        )

    def generate_person_ref():
        if rng.random() < 0.2:
            return "hot", "0"
        sender = pick_weighted([f"s{n}" for n in range(12)], [None, "", "S1", "s1 "])
        return sender, pick_weighted([str(n) for n in range(60)], [None, "", " 1"])

    def generate_timestamp():
        return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
            hours=12 * rng.randrange(12)
        )

    notes = [None, "", " padded ", "null", 'a "b", c\\', "one\r\ntwo\rthree\n\nfour"]
    records = [
        (
            n - 5,
            *generate_person_ref(),
            *generate_person(),
            pick(notes),
            pick_weighted([generate_timestamp()], [None]),
            generate_timestamp(),
        )
        for n in range(n_records)
    ]
    registry = [
        (7 * n - 20, *generate_person()) for n in rng.sample(range(999), n_records // 3)
    ]

    def generate_change(change_id):
        record_id = (
            3 if rng.random() < 0.33 else rng.randrange(n_records - 60, n_records + 20)
        )
        payloads = [
            ("s1", "1", "Ann", "Lee", "1", "1970"),
            (*generate_person_ref(), *generate_person()),
            (None,) * 6,
        ]
        payload_index = rng.randrange(3)
        return (
            change_id,
            record_id,
            payload_index == 2,
            *payloads[payload_index],
            generate_timestamp(),
            generate_timestamp(),
        )

    changes = [generate_change(n) for n in rng.sample(range(999), 300)]
    pairs = [
        (pick(records)[0] + 3, pick_weighted([pick(registry)[0]], [0]))
        for _ in range(300)
    ]
    texts = [None, "", "plain\r\ntext", "".join(FOLDS) + "李🙂", "Щé x" * 5000]
    letters = "ककककििमЩßé李佐 -x🙂\N{ZERO WIDTH JOINER}\U00020010"
    native_names = [None, *("".join(rng.choices(letters, k=n % 9)) for n in range(150))]
    return {
        "native_records": [
            (n, None, pick(native_names), pick(native_names), "1", "")
            for n in range(300)
        ],
        "script_spellings": _SPELLINGS,
        "person_records": records + records[:40] + records[50:51] * 200,
        "person_changes": changes + changes[:30],
        "registry_records": registry,
        "reviewed_pairs": [
            (n, *pick(pairs), pick([True, False, None])) for n in range(500)
        ],
        "csv_deliveries": [
            (n, generate_person_ref()[0], "people.csv", generate_timestamp(), body)
            for n, body in enumerate(_FILES * 2)
        ],
        "nicknames": [(n, *line) for n, line in enumerate(_NICKNAMES)][::-1],
        "nickname_drafts": [(n, *line) for n, line in enumerate(_DRAFT_NICKNAMES)],
        "ascii_folds": [(ord(character), text) for character, text in FOLDS.items()],
        "documents": list(enumerate(texts)),
    }


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in SCHEMAS as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)
