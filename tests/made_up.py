"""Small input tables covering edge cases. All values, including the corrupted text, are synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

TIMESTAMP_TYPE = pa.timestamp("us")
SURVEY_ANSWERS = {
    "peeduca": [39, 39, 43, None],
    "ptdtrace": [1, 1, 1, 2, None],
    "teage": [0, 14, 15, 22, 23, 23, 55, 56, 130, None],
    "telfs": [1, 1, 1, 2, 3, 3, 4, 5, 0, -1, 9, None],
    "teschenr": [-1, 1, 2],
    "tesex": [1, 1, 1, 2, 2, 2, 3, None],
    "trchildnum": [0, 0, 1, 2, 3, None],
    "trernwa": [-1, 0, 40000, 40000, 52000, 75000, 288461, None],
    "trholiday": [0, 0, 0, 1, None],
    "tudiaryday": [1, 2, 2, 6, 7, 9, None],
    "tufnwgtp": [1500.25, 80000.5, 2.5e6, 3e6, 4.75e6, 1e10, 0.0, -3.0, None],
    "tehruslt": [-4, -1, 40],
    "tuyear": [2012, 2012, 2013, 2015, 1066, None],
}
ACTIVITY_CODES = (
    "t010101 t010201 t020101 t030101 t050101 t050201 t070101 t110101 "
    "t120303 t130124 t160101 t180101 t180280 t180381 t180501 t500101"
).split()
UNUSED_ACTIVITY_CODE = "t160101"
DIARY_COLUMNS = ["tucaseid", *SURVEY_ANSWERS, *ACTIVITY_CODES]
# Skewed key: this respondent accounts for a third of the rows in every table.
SKEWED_ID = 7
EDGE_CASE_FIELDS = '| | 30 |22.5|+5|4.8e+02|-0|007|.5|5.|1d|NaN|1e999|N/A|٤٢|"9"'.split(
    "|"
)

_DIARY_SCHEMA = {
    "tucaseid": pa.int64(),
    **dict.fromkeys(DIARY_COLUMNS[1:], pa.int32()),
    "tufnwgtp": pa.float64(),
}
_LINES_SCHEMA = {
    "line_id": "int64",
    "file_name": "string",
    "line_no": "int64",
    "received_at": TIMESTAMP_TYPE,
    "raw_line": "string",
}
SCHEMAS = {
    "diaries": _DIARY_SCHEMA,
    "diary_lines": _LINES_SCHEMA,
    "partner_lines": _LINES_SCHEMA,
    "diary_revisions": dict(
        revision_id="int64",
        revised_at=TIMESTAMP_TYPE,
        received_at=TIMESTAMP_TYPE,
        withdrawn="bool",
        **_DIARY_SCHEMA,
    ),
    "episodes": {
        "episode_id": "int64",
        "tucaseid": "int64",
        "activity_code": "string",
        "started_at": TIMESTAMP_TYPE,
        "duration_min": "int32",
        "place": "string",
        "companions": pa.list_(pa.string()),
        "verbatim": "string",
        "received_at": TIMESTAMP_TYPE,
    },
    "replicate_factors": {"tucaseid": "int64", "factors": pa.list_(pa.float64())},
    "activity_codes": dict.fromkeys(
        ["activity_code", "activity_label", "replaced_by"], "string"
    ),
    "class_rules": dict(
        rule_id="int64",
        scheme="string",
        priority="int32",
        code_prefix="string",
        class_name="string",
    ),
    "answer_ranges": dict(
        range_id="int64", column_name="string", low_value="int32", high_value="int32"
    ),
    "population_totals": dict(
        total_id="int64",
        tuyear="int32",
        margin="string",
        category="string",
        person_days="int64",
    ),
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of `table_name`. Columns missing from a row are null."""
    table = to_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Append one Parquet file to each of the given tables under `data_dir`."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def make_diary(tucaseid: int, **values) -> dict:
    """Build a diary row for an employed 30-year-old man with zero activity minutes, with `values` as overrides."""
    answers = {**dict.fromkeys(SURVEY_ANSWERS, 1), "teage": 30, "tuyear": 2020}
    return {
        "tucaseid": tucaseid,
        **answers,
        **dict.fromkeys(ACTIVITY_CODES, 0),
        **values,
    }


def to_csv_line(row: dict, columns: list[str] = DIARY_COLUMNS) -> str:
    return ",".join(
        "" if row.get(column) is None else str(row[column]) for column in columns
    )


def make_delivery(
    file_name: str, raw_lines: list[str | None], first_line_id: int = 1, day: int = 1
) -> list[dict]:
    file_metadata = {"file_name": file_name, "received_at": datetime(2024, 1, day)}
    return [
        {
            "line_id": first_line_id + i,
            "line_no": i + 1,
            "raw_line": line,
            **file_metadata,
        }
        for i, line in enumerate(raw_lines)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    diaries = [_generate_edge_case_diary(rng, tucaseid) for tucaseid in range(1, 301)]
    diaries[SKEWED_ID - 1] = make_diary(
        SKEWED_ID, t010101=600, t050101=840, tuyear=2012
    )
    return {
        "diaries": _shuffle_with_duplicates(
            rng, diaries + [diaries[SKEWED_ID - 1]] * 150
        ),
        "diary_lines": _generate_diary_lines(rng),
        "partner_lines": _generate_partner_lines(rng),
        "diary_revisions": _shuffle_with_duplicates(
            rng, [_generate_revision(rng, revision_id) for revision_id in range(240)]
        ),
        "episodes": _shuffle_with_duplicates(
            rng, [_generate_episode(rng, episode_id) for episode_id in range(1500)]
        ),
        "replicate_factors": [
            {"tucaseid": tucaseid, "factors": _generate_factors(rng)}
            for tucaseid in range(5, 310)
        ],
        **_build_codebooks(),
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_respondent_id(rng: random.Random, ids: range) -> int:
    return SKEWED_ID if rng.random() < 1 / 3 else rng.choice(ids)


def _generate_edge_case_diary(rng: random.Random, tucaseid: int) -> dict:
    minutes = dict.fromkeys(ACTIVITY_CODES, 0)
    reported_codes = [
        "t010101",
        *rng.sample(
            [code for code in ACTIVITY_CODES if code != UNUSED_ACTIVITY_CODE], 5
        ),
    ]
    for code in rng.choices(reported_codes, k=32):
        minutes[code] += 45
    corruptions = [
        {rng.choice(ACTIVITY_CODES): None},
        dict.fromkeys(rng.sample(ACTIVITY_CODES, 3)),
        dict.fromkeys(ACTIVITY_CODES),
        dict.fromkeys(ACTIVITY_CODES, 0),
        {reported_codes[1]: rng.choice([-1, -30, 5000])},
    ]
    corruption = rng.choice(corruptions) if rng.random() < 0.25 else {}
    return {
        "tucaseid": tucaseid,
        **{column: rng.choice(values) for column, values in SURVEY_ANSWERS.items()},
        **minutes,
        **corruption,
    }


def _generate_edge_case_line(rng: random.Random, columns: list[str]) -> str | None:
    row = {
        "t1805": 20,
        "remark": "fine",
        **_generate_edge_case_diary(rng, _random_respondent_id(rng, range(1, 150))),
    }
    if rng.random() < 0.4:
        row[rng.choice(columns)] = rng.choice(EDGE_CASE_FIELDS)
    line = to_csv_line(row, columns)
    truncated_line = line[: rng.randrange(len(line))]
    malformed_lines = [
        None,
        "",
        "  ",
        ",",
        truncated_line,
        f"{line},9",
        line + line,
        f"0{line}",
        f" {line} ",
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.2 else line


def _generate_diary_lines(rng: random.Random) -> list[dict]:
    # The same record serialized with two different number formats.
    equivalent_lines = [
        to_csv_line(make_diary(900, t010101=480)),
        to_csv_line(make_diary(900, t010101="480.0", t020101="-0.0")),
    ]
    lines = []
    for file_index, day in enumerate([3, 1, 2, 2]):
        raw_lines = [
            ",".join(DIARY_COLUMNS),
            *[_generate_edge_case_line(rng, DIARY_COLUMNS) for _ in range(90)],
            ",".join(DIARY_COLUMNS),
            *equivalent_lines,
        ]
        lines += make_delivery(f"file_{file_index}.csv", raw_lines, len(lines) + 1, day)
    return lines


def _generate_partner_lines(rng: random.Random) -> list[dict]:
    minimal_columns = ["telfs", "tesex", "teage", "t010101", "t1805", "t120303"]
    headers = [
        DIARY_COLUMNS,
        DIARY_COLUMNS[::-1],
        [*minimal_columns, "remark", "t010101", "T020101", "xt010101", "t170101", ""],
        [f" {column} " for column in minimal_columns],
        minimal_columns[1:],
        [*minimal_columns, "teage"],
        [column for column in minimal_columns if column != "t1805"],
    ]
    lines = []
    for file_index, header in enumerate(headers):
        records = [
            _generate_edge_case_line(rng, [column.strip() for column in header])
            for _ in range(20 if file_index else 80)
        ]
        lines += make_delivery(
            f"office_{file_index}.csv", [",".join(header), *records], len(lines) + 1
        )
    int_boundary_lines = [
        "a,b,c,d",
        "2147483647,2147483648,9223372036854775808,",
        "-2147483648,1,1, ",
    ]
    lines += make_delivery("widths.csv", int_boundary_lines, 1000) + make_delivery(
        "only_header.csv", [",".join(minimal_columns)], 1010
    )
    return (
        lines
        + make_delivery("blank_header.csv", ["  ", "1,2"], 1020)
        + make_delivery("no_header.csv", ["", "1,2"], 1030)[1:]
    )


def _generate_revision(rng: random.Random, revision_id: int) -> dict:
    tucaseid = _random_respondent_id(rng, range(250, 330))
    withdrawn = rng.random() < 0.2
    revised_at = datetime(2020, 1, 1) + timedelta(days=20 * rng.randrange(60))
    record = rng.choice(
        [_generate_edge_case_diary(rng, tucaseid), make_diary(tucaseid, t010101=1440)]
    )
    return {
        **({"tucaseid": tucaseid} if withdrawn and rng.random() < 0.7 else record),
        "revision_id": revision_id,
        "revised_at": revised_at,
        "received_at": revised_at + timedelta(days=rng.choice([1, 1, 400, 1500])),
        "withdrawn": withdrawn,
    }


def _generate_episode(rng: random.Random, episode_id: int) -> dict:
    edge_case_codes = [
        None,
        "",
        " t010101",
        "T050101",
        "t0501",
        "t010101\n",
        "t999999",
        "t900001",
        "t900010",
        "t900020",
    ]
    # Daylight saving time began during this night.
    start = datetime(2021, 3, 13, 4) + timedelta(
        days=rng.choice([0] * 6 + [2, 40]), minutes=30 * rng.randrange(48)
    )
    return {
        "episode_id": episode_id,
        "tucaseid": _random_respondent_id(rng, range(240, 310)),
        "activity_code": rng.choice(
            rng.choice(
                [
                    ["t010101"],
                    ["t050101", "t180501"],
                    ACTIVITY_CODES,
                    ACTIVITY_CODES,
                    edge_case_codes,
                ]
            )
        ),
        "started_at": rng.choice([start] * 18 + [None, datetime(1969, 12, 31, 23, 50)]),
        "duration_min": rng.choice(
            [30, 60, 120, rng.randrange(1, 600)] * 9
            + [None, 0, -5, 1440, 1441 + episode_id]
        ),
        "place": rng.choice(["home", "home", "workplace", " Home", "car", "", None]),
        "companions": rng.choice(
            [
                None,
                [],
                [None],
                [" "],
                ["partner"],
                ["Child ", "child", "partner"],
                ["Alone"],
            ]
        ),
        "verbatim": rng.choice(
            [
                None,
                "  ",
                "slept",
                " SLEPT ",
                "at my desk",
                "Frühstück",
                "???",
                "and then " * 900,
            ]
        ),
        "received_at": datetime(2021, 3, 15) + timedelta(hours=rng.randrange(60)),
    }


def _generate_factors(rng: random.Random) -> list | None:
    factors = [rng.choice([0.3, 1.0, 1.7]) for _ in range(32)]
    return rng.choice(
        [factors] * 15
        + [None, factors[1:], [None, *factors[1:]], [0.0, *factors[1:]], factors * 2]
    )


def _build_codebooks() -> dict[str, list[dict]]:
    replacement_chain = [
        (f"t90000{n}", None, f"t90000{n + 1}") for n in range(1, 6)
    ] + [("t900006", None, "t010101")]
    replacement_cycle = [
        ("t900010", None, "t900011"),
        ("t900011", None, "t900012"),
        ("t900012", None, "t900011"),
    ]
    rules = [
        ("rest", 2, "t01", "care"),
        ("rest", 2, "t010101", "sleep"),
        ("rest", 1, "t0102", "Care"),
        ("rest", 3, "T05", "never"),
        ("all", 1, "", "anything"),
        ("trips", 1, "t18", "travel"),
        ("trips", 1, "t1_", "never"),
    ]
    ranges = [("teage", 15, 60), ("teage", 50, 85), ("telfs", 1, 5)]
    ranges += [("TESEX", 1, 2), ("t010101", 1, 1), ("tuyear", 9, 1)]
    categories = {
        "sex": ["male", "female"],
        "age": ["young", "Active", "elder"],
        "day": ["weekday", "weekend"],
    }
    totals = [
        (year, margin, category, 10**6 * len(category))
        for year, margins in {2012: categories, 2013: ["sex"], 2030: ["day"]}.items()
        for margin in margins
        for category in categories[margin]
    ]
    tables_without_ids = {
        "class_rules": rules,
        "answer_ranges": ranges,
        "population_totals": totals,
    }
    codebooks = {
        name: [(row_id, *row) for row_id, row in enumerate(rows)]
        for name, rows in tables_without_ids.items()
    }
    labelled_codes = [
        (code, f"label of {code}", None)
        for code in ["t01", "t0101", *ACTIVITY_CODES[:-2]]
    ]
    codebooks["activity_codes"] = [
        *labelled_codes,
        *replacement_chain,
        *replacement_cycle,
        ("t900020", None, "t900021"),
    ]
    return {
        name: [dict(zip(SCHEMAS[name], row)) for row in rows]
        for name, rows in codebooks.items()
    }
