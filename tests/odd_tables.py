"""Small edge-case datasets for every input table.

All people, appointments and malformed CSV lines here are synthetic. Values are sampled from short lists,
so duplicate rows, duplicate keys, nulls and deletes of nonexistent rows occur frequently.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.schemas import INPUT_SCHEMAS, RAW_APPOINTMENT_SCHEMA

MAX_BIGINT = 2**63 - 1
EDGE_CASE_STRINGS = [
    "Oak",
    "oak",
    " Oak",
    "",
    None,
    "Café",
    "Café",
    'a,"b"\\',
    "～",
    "\U0001f333",
    "x" * 3000,
]
HEADER = ",".join(RAW_APPOINTMENT_SCHEMA.names)
VALID_LINE = "P1,1,F,2024-05-01T10:00:00Z,2024-05-05,25,NORTH,1,0,0,0,0,1,No"


def make_csv_line(**overrides: str) -> str:
    """Return `VALID_LINE` with the given fields overridden."""
    return ",".join(
        (
            dict(zip(RAW_APPOINTMENT_SCHEMA.names, VALID_LINE.split(","))) | overrides
        ).values()
    )


VALID_LINES = [
    VALID_LINE,
    VALID_LINE,
    "," * 13,
    ",".join(['""'] * 14),
    make_csv_line(
        appointmentid='"+001"',
        scheduledday="2024-05-01 10:00:00.000",
        appointmentday="2024-05-05T00:00:00",
    ),
    make_csv_line(
        patientid="\U0001f333" * 50,
        appointmentid=str(MAX_BIGINT),
        age=str(-MAX_BIGINT - 1),
    ),
    make_csv_line(neighbourhood='"NORTH, ""OLD"" TOWN"', gender=" F "),
    make_csv_line(neighbourhood='5" SQUARE\\', no_show='""""'),
    make_csv_line(neighbourhood='"' + 'a"",' * 5000 + '"', no_show="Yes "),
    make_csv_line(
        scheduledday="2024-03-10 02:30:00.123456", appointmentday="2024-02-29"
    ),
]

BAD_LINES = {
    "shape": [
        " ",
        VALID_LINE + ",",
        VALID_LINE.rpartition(",")[0],
        VALID_LINE.replace(",", ";"),
        make_csv_line(neighbourhood='"NORTH'),
        make_csv_line(neighbourhood='"NORTH" END'),
        make_csv_line(no_show='"No"\u0085', patientid="P" * 51),
    ],
    "length": [
        make_csv_line(patientid="P" * 51),
        make_csv_line(patientid="P" * 50 + " ", age="old"),
    ],
    "number": [
        HEADER,
        make_csv_line(age="25.0", scheduledday="soon"),
        *[
            make_csv_line(age=age)
            for age in (" 25", "+", "1e2", "٢٥", "25 ", str(MAX_BIGINT + 1))
        ],
    ],
    "timestamp": [
        make_csv_line(appointmentday=timestamp)
        for timestamp in (
            "2023-02-29",
            "2024-5-05",
            "2024-05-05Z",
            "0000-01-01",
            "2024-05-05 24:00:00",
            "2024-05-05T10:00",
            "2024-05-05T10:00:60",
            "2024-05-05T10:00:00.1234567",
            "2024-05-05T10:00:00+01:00",
        )
    ],
}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return (
        _make_retail_tables(rng)
        | _make_sales_tables(rng)
        | _make_appointment_tables(rng)
        | _make_stage_tables(rng)
        | _make_retail_updates(rng)
    )


def _make_retail_tables(rng: random.Random) -> dict[str, list[tuple]]:
    days = [
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2000, 10, 15),
        date(2000, 12, 27),
        date(2001, 12, 5),
    ]
    days += [
        date(2000, 9, 30) + timedelta(days=offset)
        for offset in (0, 1, 92, 93, 273, 274)
    ]
    date_keys = rng.sample(range(-20, 20), len(days))
    customer_keys = [MAX_BIGINT, -MAX_BIGINT - 1, *range(20)]
    item_keys = [MAX_BIGINT, MAX_BIGINT - 1, -5, *range(40)]
    prices = [
        None,
        *map(Decimal, ("0", "-3.50", "1.99", "1.99", "7.25", "9999999999999.99")),
    ]

    def make_line_item() -> tuple:
        return (
            rng.randrange(60),
            rng.choice([*date_keys, None, 999]),
            rng.choice([1, None]),
            rng.choice([*item_keys, None, 999]),
            rng.choice([*customer_keys, *[7] * 12, None, 999]),
            rng.choice([1, 2, -1, 0, None, 2**40]),
            rng.choice(prices),
        )

    return {
        "store_sales": [make_line_item() for _ in range(500)]
        + [(1, date_keys[3], 1, 1, 7, 1, Decimal("1.99"))] * 200,
        "retail_customer": [
            (
                key,
                rng.choice(EDGE_CASE_STRINGS),
                rng.choice(EDGE_CASE_STRINGS),
                rng.choice(EDGE_CASE_STRINGS),
            )
            for key in customer_keys
        ],
        "retail_item": [
            (
                key,
                rng.choice(EDGE_CASE_STRINGS),
                rng.choice(EDGE_CASE_STRINGS[:5]),
                rng.choice(EDGE_CASE_STRINGS[2:10]),
            )
            for key in item_keys
        ],
        "date_dim": list(zip(date_keys, days)),
    }


def _make_retail_updates(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate dimension updates and ticket load times. Key 999 has sales but no initial row; key 5000 has no sales."""

    def make_updates(rounds: list[int]) -> list[tuple]:
        keys = [999, 999, 5000, MAX_BIGINT, 7, 7, 7, *rng.choices(range(12), k=15)]
        return [
            (seq, rng.choice(rounds), key, *rng.choices(EDGE_CASE_STRINGS, k=3))
            for seq, key in enumerate(keys)
        ]

    load_times = [
        None,
        datetime(1999, 1, 1),
        datetime(2000, 10, 16, 23, 59, 59, 999999),
        datetime(2000, 10, 17),
    ]
    return {
        "customer_updates": make_updates([1, 2, 4]),
        "item_updates": make_updates([2, 3]),
        "ticket_loads": [(ticket, rng.choice(load_times)) for ticket in range(5, 70)],
    }


def _make_change_log(
    rng: random.Random, rows: list[tuple], row_factory, change_sets: list[int]
) -> list[tuple]:
    """Generate inserts, deletes and updates in random order, with sequence numbers independent of change set order."""
    known_rows, changes = list(rows), []
    for _ in range(120):
        change_set, old_row, new_row = (
            rng.choice(change_sets),
            rng.choice(known_rows),
            row_factory(),
        )
        updated_row = (*old_row[:2], *new_row[2:])
        operations = rng.choice(
            [
                [("INSERT", new_row)],
                [("INSERT", old_row)],
                [("DELETE", old_row)],
                [("DELETE", old_row), ("INSERT", old_row)],
                [("DELETE", old_row), ("INSERT", updated_row)],
                [("INSERT", new_row), ("DELETE", new_row)],
            ]
        )
        known_rows += [row for action, row in operations if action == "INSERT"]
        changes += [(change_set, action, *row) for action, row in operations]
    # The last change set has no net effect.
    changes += [
        (max(change_sets) + 3, action, *rows[0]) for action in ("INSERT", "DELETE")
    ]
    sequenced_changes = [
        (MAX_BIGINT - len(changes) + index, *change)
        for index, change in enumerate(changes, 1)
    ]
    return rng.sample(sequenced_changes, len(sequenced_changes))


def _make_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_sale() -> tuple:
        return (
            rng.choice([None, None, 1, 3, MAX_BIGINT, *[9] * 20, *range(10, 60)]),
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice([1.99, 0.99, 0.00001, None, 1e30, float("nan")]),
            rng.choice([1.0, 2.5, -0.5, 0.0, None]),
            rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, None]),
        )

    staging_rows = [make_sale() for _ in range(40)] + [
        (1, "pear", 1.0, 1.0, 1),
        (3, None, 2.0, None, 2),
    ] * 3
    staging_rows += [(2, "fig", float("inf"), 1.0, 5), (None, "fig", 1.0, 1.0, 1)]
    return {
        "sales_raw_staging": staging_rows,
        "sales_changes": _make_change_log(rng, staging_rows, make_sale, [1, 2, 3, 7]),
        "store_table": [
            *[
                (1, "Oak", 10),
                (2, "Elm", 0),
                (2, "Elm", 0),
                (3, "Ash", 4),
                (3, "ash", -1),
            ],
            *[(4, None, None), (5, "Oak", 3), (None, "Nowhere", 1)],
        ],
        "store_updates": [
            *[
                (9, 1, 3, "Birch", 5),
                (2, 2, 3, None, None),
                (3, 2, 6, "Yew", 1),
                (4, 2, 6, "Fir", 2),
            ],
            *[(5, 5, 7, "Pine", 3), (6, 3, 2, "Elm", 8), (7, 99, 8, "Lime", 4)],
        ],
    }


def _make_appointment_tables(rng: random.Random) -> dict[str, list[tuple]]:
    # The second timestamp does not exist in time zones that start daylight saving time that night.
    timestamps = [
        datetime(2024, 1, 20, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 2, 1),
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 30))

    def make_appointment() -> tuple:
        scheduled_at = rng.choice(timestamps)
        appointment_day = datetime.combine(
            scheduled_at.date(), datetime.min.time()
        ) + timedelta(rng.choice([-1, 0, 1, 7, 8, 30, 31]))
        return (
            rng.choice(
                [
                    *["walk-in"] * 30,
                    *EDGE_CASE_STRINGS[:-1],
                    *[f"P{number}" for number in range(50)],
                ]
            ),
            rng.choice([*[None] * 20, *[MAX_BIGINT] * 20, *range(300)]),
            rng.choice(["F", "M", "f", None]),
            rng.choice([*[scheduled_at] * 9, None]),
            rng.choice([*[appointment_day] * 9, None]),
            rng.choice([None, -1, 0, 17, 18, 30, 31, 59, 60, 120, 999]),
            rng.choice(EDGE_CASE_STRINGS[:7]),
            *[rng.choice([*[0, 1] * 6, 2, -1, None]) for _ in range(6)],
            rng.choice(["Yes", "Yes", "Yes", "No", "No", "YES", "Yes ", "", None]),
        )

    raw_rows = [make_appointment() for _ in range(150)]
    raw_rows += raw_rows[:10] + [(None,) * 14] * 2
    raw_rows += [
        (f"chain{number + step}", 1000 + number, *raw_rows[0][2:])
        for number in range(30)
        for step in (0, 1)
    ]
    return {
        "appointment_raw": raw_rows,
        "appointment_changes": _make_change_log(
            rng, raw_rows, make_appointment, [1, 4]
        ),
    }


def _make_stage_tables(rng: random.Random) -> dict[str, list[tuple]]:
    other_line = make_csv_line(appointmentid="2")
    files = [
        (1, "plain.csv", 1, [HEADER, *VALID_LINES]),
        (-2, "_hidden/../name *.csv", 1, ["", VALID_LINE, "", other_line]),
        (3, "no header", 1, [VALID_LINE, other_line]),
        (4, "", 1, []),
        (
            5,
            "bad.csv",
            3,
            [
                "﻿other,names",
                other_line,
                *[line for lines in BAD_LINES.values() for line in lines],
            ],
        ),
        (6, "header only.csv", 3, ['"broken header']),
        (0, "copy with a lower id", 3, [VALID_LINE, other_line]),
        (8, "same lines reordered", 3, [other_line, VALID_LINE]),
        (9, "ä" * 400, 12, []),
        (10, "late.csv", 12, [HEADER, other_line, make_csv_line(appointmentid="3")]),
        (MAX_BIGINT, "last.csv", 12, [VALID_LINE, other_line]),
    ]
    timestamps = [
        datetime(2024, 8, 1, 9, 30, 15, 123456),
        datetime(1960, 1, 1),
        datetime(2090, 1, 1),
    ]
    lines = [
        (file_id, first_line_no + 10 * index, text)
        for first_line_no, (file_id, _, _, file_lines) in enumerate(files, -3)
        for index, text in enumerate(file_lines)
    ]
    lines += [(77, 1, HEADER), (77, 2, "a line of no listed file")]
    return {
        "stage_files": [
            (file_id, name, wave, rng.choice(timestamps))
            for file_id, name, wave, _ in files
        ],
        "stage_lines": rng.sample(lines, len(lines)),
    }
