"""Small synthetic input tables covering edge cases: nulls, duplicates, ties, hot keys and malformed text."""

from __future__ import annotations

import csv
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortforge.sources.feeds import Feeds
from cohortforge.sources.tables import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}

MISSING_VALUES = [None, ""]
CODES = [
    *(
        "250.00",
        "250.00",
        "250.02",
        "250.4",
        "250.40",
        "250.01",
        "250",
        " 250.00",
        "648",
        "648.00",
        "V77.1",
        "v77.1",
    ),
    *("790.21", "401.9", "401.1", "A", "B", "é", "😀"),
]
DRUG_NAMES = [
    *(
        "Lantus",
        " lantus\t",
        "insulin,ultralente",
        "METFORMIN",
        "\xa0Metformin\u3000",
        "glucatrol ",
        "metformin 500",
    ),
    *(
        "Glucotrol  XL",
        "aspirin",
        "Aspirin forte",
        'the "pill"',
        "line\nbreak",
        "CRÈME",
        " ",
        "Iron",
    ),
    *("Ａ", "x" * 3000),
]
LAB_TEST_NAMES = [
    *(
        "Glucose",
        "GLUCOSE ",
        "glucose, serum",
        "Fasting Glucose",
        "HbA1c",
        "Hemoglobin A1c\xa0",
        "urine glucose",
    ),
    *("iron", "Sodium", "ÄTHANOL", "back\\slash", "\t", "250.00"),
]
NUMERIC_RESULTS = [
    "0",
    "5.5",
    "5.9",
    "6.0",
    "90",
    "109.9",
    "110",
    "110.1",
    "-3",
    "+4.",
    ".5",
    " 5\xa0",
    "1,200",
    "5,5",
    "1E2",
]
NON_NUMERIC_RESULTS = [
    "<5",
    "NEG",
    "3d",
    "NaN",
    "Infinity",
    "1e999",
    "9" * 400,
    "0x1p3",
    "1 2",
    "٣",
    ".",
    ",",
    "5\x1f",
    "1_0",
]

ORDER_FILES = {
    "plain.csv": "Member_ID,Drug_Name,Order_Date\n"
    + "007,Lantus,2012-01-01T23:30:00-05:00\n" * 2,
    "windows.csv": '\ufeff\r\n"DRUG_NAME",Dose,member_id\r\n"a, ""b""",0.5, 12\r\n\r\n,1e3,""\r\nshort\r\nx,1,2,3\r\n',
    "twice.csv": "member_id,Member_ID,Zip,Count,Seen,Blank\n1,2,01234,-5,2012-02-29T00:00:00+0530,\n3,4,00,+7,,",
    "header.csv": "member_id,drug_name,note\n",
    "empty.csv": "",
    "broken.csv": 'member_id,drug_name\n5,"never closed\n6,"closed" late\n',
    "times.csv": "member_id,order_date\n"
    + "".join(
        f"9,{time}\n"
        for time in (
            "2013-02-29T10:00:00Z",
            "2012-03-11T02:30:00.123456-08",
            "2012-01-01T00:00:00.1234567Z",
            "2012-01-01T24:00:00Z",
            "2012-01-01T10:00:60Z",
            "2012-01-01T10:00:00+18:00",
            "2012-01-01T10:00:00+18:01",
            "1969-12-31T23:59:59.5Z",
            "1582-10-10T00:00:00Z",
            "2012-01-01T10:00:00",
            "2012-01-01",
            " 2012-01-01T10:00:00Z",
            "01/02/2012",
        )
    ),
}
CANDIDATE_LINES = [
    *(
        ("diagnosis", line)
        for line in ("250.00\r250.4\r401.9", "V77.1", "250.00", "", "\r")
    ),
    *(
        ("medication", line)
        for line in (
            "LANTUS",
            "metformin\r",
            "glucatrol ",
            "insulin,ultralente",
            "iron",
        )
    ),
    *(
        ("lab", line)
        for line in ("Glucose", "glucose, serum", "Iron", "äthanol", "nothing")
    ),
    ("unknown", "glucose"),
]
CRITERIA_LINES = [
    *(
        ("pressure", "include_dx", line)
        for line in ("401.*,Any", '"401.9","so-called ""high"""\r', '"open')
    ),
    ("pressure", "exclude_dx", "B"),
    *(("pressure", "related_dx", line) for line in ("401*", "V77.1", "*", "")),
    ("pressure", "first_rx", "ASPIRIN* "),
    *(
        ("pressure", "second_rx", line)
        for line in ('"Insulin,Ultralente"', "iron", "iron", '"the ""pill"""')
    ),
    *(("pressure", "screen_lab", line) for line in ("DIU", "ron*")),
    ("screened", "screen_lab", "glucose"),
    ("screened", "include_dx", "😀"),
    ("unused", "comment", "anything"),
]
LAB_LIMITS = [
    ("pressure", "Sodium ", 110.0, False),
    ("pressure", "sodium", 110.0, True),
    ("pressure", "sodium", 500.0, True),
    ("pressure", "iron", math.nan, True),
    ("screened", "glucose", 90.0, False),
    ("screened", "glucose", 90.0, False),
    ("screened", " ", 1.0, False),
    ("limits only", "iron", 5.0, True),
    ("nothing left", "iron", math.inf, True),
]


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_edge_case_tables(seed: int = 1, num_patients: int = 150) -> Tables:
    """Generate edge-case rows for every input table, keyed by table name."""
    choice = random.Random(seed).choice
    hot_key = "000000000"
    member_ids = [
        *(f"{i:09}" for i in range(num_patients)),
        "000000001 ",
        "x",
        "～",
        "😀",
        *MISSING_VALUES,
        *[hot_key] * 20,
    ]
    encounter_ids = [
        *(f"E{i}" for i in range(2 * num_patients)),
        "e1",
        "E1 ",
        *MISSING_VALUES,
    ]
    event_times = [
        None,
        utc(1970, 1, 1),
        utc(2010, 12, 31, 23, 59, 59, 999_999),
        utc(2015, 1, 1),
    ]
    event_times += [
        utc(year, month, 1) for year in range(2011, 2015) for month in (1, 7)
    ]
    arrival_times = [
        utc(2014, 1, 1) + timedelta(days=days)
        for days in (-400, -30, -1e-6, 0, 0, 30, 30.001, 400)
    ]
    exported_ids = [
        *(f"{i * 17 + i % 2:09}-01" for i in range(40)),
        "17",
        "A00000017-01",
        "",
    ]
    exported_features = [
        "250.00",
        "250.01",
        "lantus",
        "metformin",
        "glucose",
        "Glucose",
        "iron",
        "new",
        '"quoted',
        "",
    ]

    def sample_rows(count: int, *value_pools: Sequence) -> list[tuple]:
        rows = [tuple(map(choice, value_pools)) for _ in range(count)]
        return rows + rows[::9]

    def sample_tsv_lines(count: int, *value_pools: Sequence) -> list[tuple]:
        malformed_lines = [
            "",
            "\t",
            "only one field",
            "patient\tlabel",
            "000000034-01\tglucose",
        ]
        return list(
            enumerate(
                ["\t".join(fields) for fields in sample_rows(count, *value_pools)]
                + malformed_lines
            )
        )

    notes = [None, None, 'said "again",\r\nthen \\ left', "#", "\r"]
    return {
        "encounters": [
            *sample_rows(
                2 * num_patients, encounter_ids, member_ids, event_times, arrival_times
            ),
            *sample_rows(
                3, ["no codes", None], ["only seen"], event_times, arrival_times
            ),
            *sample_rows(
                1, ["no codes"], ["only seen, undated"], [None], arrival_times
            ),
        ],
        "encounter_dx": sample_rows(
            3 * num_patients,
            encounter_ids + ["UNLINKED"] * 20,
            CODES + MISSING_VALUES,
            arrival_times,
        ),
        "lab_results": sample_rows(
            4 * num_patients,
            *(
                member_ids,
                event_times,
                LAB_TEST_NAMES + MISSING_VALUES,
                NUMERIC_RESULTS * 3 + NON_NUMERIC_RESULTS + MISSING_VALUES,
            ),
            *(["mg/dL", " mg/dL", "%", *MISSING_VALUES], notes, arrival_times),
        ),
        "medication_orders": sample_rows(
            4 * num_patients,
            member_ids[10:],
            event_times,
            DRUG_NAMES + MISSING_VALUES,
            arrival_times,
        ),
        "order_files": list(ORDER_FILES.items()),
        "feature_lines": sample_tsv_lines(
            300,
            exported_ids,
            exported_features,
            NUMERIC_RESULTS * 3 + NON_NUMERIC_RESULTS + ["7\r", "8\tmore", ""],
        ),
        "label_lines": sample_tsv_lines(
            60, exported_ids, [*"123123", " 02\r", "-1", "2.0", "1234567890", "3\tmore"]
        ),
        "patient_groupings": [
            *sample_rows(400, [1, 2, 3], member_ids, [None, -1, 0, 1, 2**40]),
            (4, "nobody", 1),
            (5, hot_key, 1),
        ],
        "site_tallies": [
            *sample_rows(
                200,
                [1, 2, 3],
                [1, 2],
                [None, 1, 2, 3],
                [None, 1, 2, 3],
                [None, -1, 0, 1, 5, 2**40],
            ),
            (4, 1, 1, 1, 0),
            (5, 1, None, 1, 3),
        ],
        "candidate_lines": CANDIDATE_LINES,
        "criteria_lines": CRITERIA_LINES,
        "lab_limits": LAB_LIMITS,
    }


def write_parquet(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the given input table."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=500)


def write_tables(folder: Path, tables: Tables) -> str:
    """Write all input tables to a folder; tables missing from `tables` are written empty."""
    for table in SCHEMAS:
        write_parquet(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_csv_feeds(folder: Path, tables: Tables) -> str:
    """Write the four feeds as CSV files with reversed column order and uppercase headers."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed in Feeds._fields:
        with open(folder / f"{feed}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file)
            writer.writerow(column.upper() for column in reversed(SCHEMAS[feed]))
            writer.writerows(reversed(row) for row in tables.get(feed, []))
    return str(folder)


def write_input_files(folder: Path, tables: Tables) -> str:
    """Write all inputs for the file-based jobs: the CSV feeds, the candidate lists and the two TSV exports."""
    lines_by_file = {
        f"{kind}s.tsv": [line for _, line in tables[f"{kind}_lines"]]
        for kind in ("feature", "label")
    }
    for list_name, line in tables["candidate_lines"]:
        lines_by_file.setdefault(f"candidates/{list_name}.txt", []).append(line)
    (folder / "candidates").mkdir(parents=True)
    for name, lines in lines_by_file.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
        )
    return write_csv_feeds(folder, tables)
