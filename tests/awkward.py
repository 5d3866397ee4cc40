"""Generate a small snapshot of edge-case rows. All data, including the corrupted text, is synthetic."""

import gzip
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from heliovane.schemas import OBSERVATION
from heliovane.sources.tables import TABLES, table_path
from tests.support import DAY, HOUR, envelope, to_utc_datetime, make_reading

START = 1_737_158_400
LAST_SECOND_OF_9999 = 253_402_300_799

SITES = [
    ("weather_altobrisal", 41.0, 179.9, "Pacific/Auckland"),
    ("weather_altobrisal_2", 41.0, -179.8, "Asia/Kathmandu"),
    ("007", 41.0, -179.8, "europe/rome"),
    ("_hidden", 41.3, -179.5, None),
    (' a,"b" ', 89.9, 10.0, "America/Santiago"),
    ("50%25+x=y", 89.9, -170.0, "+03:00"),
    ("peña [alta]*", -33.0, 0.0, "Australia/Lord_Howe"),
    ("at 10:30", -33.1, 0.1, "Asia/Kolkata"),
    (".a,b {\\}?#", -33.2, 0.2, "Europe/London"),
    ("_x=1", -33.3, 0.3, ""),
    ("silent", 0.0, 0.0, "UTC"),
]
REPORTING_SITES = [name for name, *_ in SITES[:-1]] + ["unlisted"]

MALFORMED_JSON = [
    "",
    " \t ",
    "no signal",
    "null",
    "42",
    "[]",
    "{}",
    '[{"dt": 5}]',
    "{'dt': 5}",
    '{"dt": 5',
    '{"dt": 5} trailing',
    '{"dt": 5}{"dt": 6}',
    '{"dt": 5},{"dt": 6}',
    '{"dt": 5}]',
    '{"_airbyte_data": {"dt": 5, "main": {"temp": 1}}',
    '{"_airbyte_data": {"dt": 5}}}',
    '{"_airbyte_data": null, "dt": 7, "source_stream": "007"}',
    '{"_airbyte_data": [], "dt": 7, "source_stream": 7}',
    '{"_airbyte_data": {}, "dt": 7, "source_stream": "007"}',
    '{"_airbyte_data": {"dt": 43200, "main": 5, "wind": [1], "clouds": {"all": 3}}}',
    '{"_airbyte_data": {"DT": 5, "main": {"Temp": 1}}, "DT": 5}',
    '{"_airbyte_data": {"lat": 1.5, "dt": "n/a", "current": {"dt": 9, "temp": "2.5", "clouds": 7.9}}}',
]
EDGE_CASE_VALUES = [
    "12",
    "60.7",
    60.7,
    -0.5,
    60.0,
    "n/a",
    "",
    " 5",
    "1,5",
    "NaN",
    "5d",
    True,
    None,
    [1],
    {},
    3 * 10**9,
]


def _generate_series(
    rng: random.Random, site: str, start: int, days: int
) -> list[dict]:
    """Generate readings whose time gaps and values often fall exactly on the jobs' thresholds."""
    gaps = [
        1,
        1_800,
        3_600,
        3_600,
        3_601,
        10_800,
        10_801,
        14_400,
        21_600,
        21_601,
        7_200,
        5_000,
        100_000,
    ]
    rows, dt, row = [], start, make_reading(site)
    while dt < start + days * DAY:
        if rng.random() < 0.35:
            row = row | {
                "temp": rng.choice(
                    [
                        -90.0,
                        60.0,
                        2.5,
                        0.00625,
                        -0.00625,
                        rng.randrange(-900, 3_000) / 100,
                    ]
                )
            }
        if rng.random() < 0.35:
            row = row | {
                "wind_speed": rng.choice(
                    [0.0, 0.1005, 1.1, 3.1, 3.0, rng.randrange(9_000) / 1_000]
                )
            }
        row = row | {
            "dt": dt,
            "clouds": rng.choice([0, 10, 100, rng.randrange(101)]),
            "humidity": rng.randrange(101),
        }
        corrupt_values = {
            "lat": -0.5,
            "lon": 180.5,
            "temp": -999.0,
            "humidity": 255,
            "wind_speed": -1.0,
            "clouds": -1,
        }
        field = rng.choice(list(corrupt_values))
        variants = [[row]] * 12 + [
            [row, row],
            [row, row | {field: None}],
            [row | {field: None}],
            [row | {"dt": None}],
        ]
        rows += rng.choice([*variants, [row, row | {field: corrupt_values[field]}]])
        dt += rng.choice(gaps)
    return rows


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = [
        row
        for site in REPORTING_SITES
        for row in _generate_series(rng, site, START, 24)
    ]
    rows += _generate_series(rng, "007", START - 365 * DAY, 3)
    rows += [
        make_reading("007", 0),
        make_reading("007", 0),
        make_reading("unlisted", LAST_SECOND_OF_9999 - DAY),
    ]
    rows += [
        make_reading("steady", START + day * DAY + 12 * HOUR, temp=0.1)
        for day in range(6)
        for _ in range(day + 1)
    ]
    rows += [
        make_reading("night", START + day * DAY, temp=None, wind_speed=0.0)
        for day in range(3)
    ]
    rows += [
        make_reading(SITES[4][0], 1_725_768_000 + offset)
        for offset in (-1, 0, 1_800, -4 * HOUR + 1_800)
    ]
    return [
        *rows,
        make_reading("lone"),
        dict.fromkeys(OBSERVATION.names) | {"source_stream": "void"},
    ]


def _generate_stream_readings(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows = rng.sample(readings[:-30], 150)
    for site in [*REPORTING_SITES[:4], "", "007 ", "UNLISTED", None]:
        rows += _generate_series(rng, site, START + 20 * DAY, 6)
    rows += [
        make_reading("007", 0),
        make_reading("007", 1_700),
        dict.fromkeys(OBSERVATION.names),
    ]
    rows += [
        make_reading(f"trial {index}", START, lat=lat, lon=lon)
        for index, (_, lat, lon, _) in enumerate(SITES)
    ]
    rows += rng.sample(rows, 60)

    def sample_landing_time(dt: int) -> float:
        hour = dt - dt % HOUR
        return rng.choice(
            [
                dt,
                dt + 0.5,
                dt - 0.5,
                hour + HOUR,
                hour + 3 * HOUR,
                hour + 3 * HOUR - 1e-3,
                dt + 20 * DAY,
            ]
        )

    return [
        row
        | {
            "landed_at": to_utc_datetime(
                sample_landing_time(max(row["dt"] or 0, START))
            )
        }
        for row in rows
    ]


def _corrupt_random_field(rng: random.Random, row: dict) -> dict:
    if rng.random() < 0.5:
        return row
    return row | {rng.choice(OBSERVATION.names[:-1]): rng.choice(EDGE_CASE_VALUES)}


def _generate_history_files(rng: random.Random) -> dict[tuple[str, str], list[str]]:
    weather_values = [
        [{"main": "Rain"}, {"main": "Mist"}],
        [{"main": " rain"}],
        [{"main": 5}],
        [],
        None,
        {"main": "Fog"},
    ]
    files = {}
    for site in REPORTING_SITES:
        for day in range(3):
            rows = _generate_series(rng, site, START + day * DAY, 2)
            lines = [
                json.dumps(
                    envelope(
                        _corrupt_random_field(rng, row),
                        weather=rng.choice(weather_values),
                        name="año",
                    )
                )
                for row in rows
            ]
            files[site, f"2025010{day + 1}T000000Z_day {day}+.jsonl.gz"] = lines
        files[site, "20250108T000000Z_day 2+.jsonl.gz"] = lines
        files[site, "20250109T000000Z_start.jsonl.gz"] = lines[:-1] or [""]
        files[site, "20250107T000000Z_start.jsonl.gz"] = [lines[0][:20]]
        files[site, "20250106T000000Z_start.jsonl.gz"] = [lines[0][:20], *lines[1:2]]
        files[site, "20250105T000000Z_start.jsonl.gz"] = lines[:2]
        files[site, "20250109T000000Z_reversed.jsonl.gz"] = lines[::-1]
        files[site, "20250110T000000Z_broken.jsonl"] = MALFORMED_JSON
    return files


def _generate_landing_objects(rng: random.Random) -> list[dict]:
    valid_gzip = gzip.compress(
        b'{"a": 1}\n\n  \n{"a": NaN}\r\n[1]\n{"a":\r2}\n\xff{}\n{"a": 1} x\n{"a": 2}'
    )
    contents = [
        valid_gzip,
        valid_gzip + valid_gzip,
        valid_gzip[:-3],
        valid_gzip[:2],
        valid_gzip + b"junk",
        gzip.compress(b""),
        b"",
        b"plain",
        b"\x1f",
    ]
    names = [
        "day 0+.jsonl.gz",
        "new.jsonl.gz",
        "2025/01/new.jsonl.gz",
        "_flag.done",
        ".dot",
        "é.jsonl.gz",
        "old/",
    ]
    keys = [f"raw/landing/{site}/{name}" for site in REPORTING_SITES for name in names]
    keys += ["raw/landing/silent/", "raw/landing/007", "raw/history/007/x_new.jsonl.gz"]
    timestamps = [START, START, START + 1e-6, START + 0.5]
    return [
        {
            "object_key": key,
            "last_modified": to_utc_datetime(rng.choice(timestamps)),
            "content": rng.choice(contents),
        }
        for key in keys
    ]


def _generate_topic_messages(
    rng: random.Random, stream_readings: list[dict]
) -> list[dict]:
    values = [
        None,
        b"\xff\xfe",
        b'{"dt": 5, "source_stream": "a\xff"}',
        *(text.encode() for text in MALFORMED_JSON),
    ]
    for row in rng.sample(stream_readings, 200):
        row = _corrupt_random_field(
            rng, {name: row[name] for name in OBSERVATION.names}
        )
        message = rng.choice(
            [row, row, envelope(row, source_stream=row["source_stream"])]
        )
        values.append(
            json.dumps(
                message, indent=rng.choice([None, 1]), ensure_ascii=False
            ).encode()
        )
    rng.shuffle(values)
    return [
        {
            "msg_offset": 3 * n + 10,
            "sent_at": to_utc_datetime(START + n),
            "value": value,
        }
        for n, value in enumerate(values)
    ]


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def write_edge_case_snapshot(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    stream_readings = _generate_stream_readings(rng, readings)
    lines = [
        {
            "source_stream": site,
            "file_name": name,
            "line_no": line_no * (2 if "0108T" in name else 1),
            "line_text": text,
        }
        for (site, name), texts in _generate_history_files(rng).items()
        for line_no, text in enumerate(texts, 1)
    ]
    return write_snapshot(
        folder,
        sites=[dict(zip(TABLES["sites"].names, site)) for site in SITES],
        landing_objects=_generate_landing_objects(rng),
        history_lines=rng.sample(lines, len(lines)),
        readings=rng.sample(readings, len(readings)),
        topic_messages=_generate_topic_messages(rng, stream_readings),
        stream_readings=stream_readings,
    )
