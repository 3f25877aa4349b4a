"""Small edge-case test tables. All rows, IDs and malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq

from idcohort.functions.device_ids import PLACEHOLDER_ID

_KEY_TYPES = {
    "did": pa.string(),
    "src": pa.string(),
    "dt": pa.date32(),
    "dt_log": pa.date32(),
    "ts": pa.timestamp("us"),
}
SCHEMAS = {
    "device_events": {
        "event_id": pa.int64(),
        **_KEY_TYPES,
        "account_id": pa.int64(),
        "app_id": pa.int64(),
        "device_type": pa.string(),
        "market": pa.string(),
        "price": pa.decimal128(10, 4),
        "ext": pa.string(),
    },
    "location_pings": {
        "ping_id": pa.int64(),
        **_KEY_TYPES,
        "app_id": pa.int64(),
        "geo": pa.struct(
            {"lat": pa.float64(), "lon": pa.float64(), "accuracy_m": pa.int32()}
        ),
        "place_tags": pa.list_(pa.string()),
    },
    "id_cohorts": {"did": pa.string(), "src": pa.string(), "dt": pa.date32()},
    "source_settings": {
        "src": pa.string(),
        "frac": pa.float64(),
        "salt": pa.int32(),
        "num_files": pa.int32(),
    },
    "weekly_requests": {
        "request_id": pa.int64(),
        "src": pa.string(),
        "id_from": pa.string(),
        "id_to": pa.string(),
        "frac": pa.float64(),
        "salt": pa.int32(),
    },
    "daily_requests": {
        "request_id": pa.int64(),
        "src": pa.string(),
        "id_date": pa.string(),
        "record_day": pa.string(),
    },
    "orders": {
        "o_custkey": pa.int64(),
        "o_orderstatus": pa.string(),
        "o_orderdate": pa.timestamp("us"),
    },
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": pa.string(),
    },
}

_SOURCES = (
    ["bid_main"] * 6 + ["bid_remnant"] * 2 + ["", "0417", "o'feed", "é 50%=a/b}*"]
)
_PING_SOURCES = ["geo_sdk", "geo_sdk", "0417", ""]
_DAYS = [date(2018, 9, day) for day in (2, 8, 9, 15, 16, 17, 18, 19, 22, 29)] + [
    date(2018, 10, 1)
]
_COHORT_DATES = [date(2018, 9, day) for day in (8, 15, 15, 18, 22, 29)]

# The last two values sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
_INVALID_IDS = [None, "", " ", "null", "café", "café", "～", "\U0001f600"]
_DATE_STRINGS = ["2018-09-08", "2018-09-15", "2018-09-18", "2018-09-22"] * 5 + [
    None,
    "",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    "2018-02-29",
    "2018-9-15",
    "2018-09-15\n",
    "2018-09-15 ",
    "２018-09-15",
]
_EDGE_CASE_PRICES = [None, Decimal("-999999.9999"), Decimal(0)]
_FRACTIONS = [None, 0.0, -0.0, 0.3, 0.5, 1.0, 1.5, -0.1, float("nan"), float("inf")]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all standard tables as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for each table with nulls, duplicates, ties, unnormalized IDs and a hot key."""
    rng = random.Random(seed)
    pick = rng.choice
    device_ids = [str(UUID(int=rng.getrandbits(128))) for _ in range(200)]
    id_variants = [
        f(d) for d in device_ids[:15] for f in (str.upper, " {} ".format, "{}\n".format)
    ]
    ids = device_ids + id_variants + _INVALID_IDS * 4 + [f" {PLACEHOLDER_ID}"]

    def make_keys(sources: list[str]) -> tuple:
        day = pick(_DAYS)
        time_of_day = time(pick([0, 0, 9, 14, 22, 23]), pick([0, 30]), pick([0, 1]))
        ts = datetime.combine(day, time_of_day)
        return (
            PLACEHOLDER_ID if rng.random() < 1 / 3 else pick(ids),
            pick(sources),
            pick([day] * 30 + [None, date(1969, 12, 31)]),
            day + timedelta(pick([-1, 0, 0, 0, 7])),
            pick(
                [ts] * 20
                + [None, datetime(1969, 12, 31, 23, 59, 30), datetime(1970, 1, 1)]
            ),
        )

    def make_event() -> tuple:
        return (
            rng.randrange(2000),
            *make_keys(_SOURCES),
            pick([None] * 12 + [0, -rng.randrange(200), rng.randrange(200)]),
            pick([None, -1, 1, 2, 3]),
            pick([None, "", "phone", "Phone", "tablet", "tv"]),
            pick([None, "", "north", "～", "\U0001f600"]),
            pick([*_EDGE_CASE_PRICES, Decimal(rng.randrange(10**6)) / 10**4]),
            pick([None, "", '{"cut off":\n']),
        )

    def make_ping() -> tuple:
        geo = pick(
            [
                None,
                (None, None, None),
                (0.0, 0.0, 0),
                (999.0, 999.0, 5),
                (1.5, 2.5, None),
            ]
        )
        tags = pick([None, [], [None], ["park", "cafe", "park"]])
        return (
            rng.randrange(900),
            *make_keys(_PING_SOURCES),
            pick([None, 1]),
            geo,
            tags,
        )

    def make_request(request_id: int) -> tuple:
        src = pick([*_SOURCES, None, "bid_main ", "x' or 'a'='a"])
        return (request_id, src, pick(_DATE_STRINGS), pick(_DATE_STRINGS))

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def pick_boundary_ts(*bounds: datetime) -> datetime | None:
        return pick(
            [None, *bounds, *(bound - timedelta(microseconds=1) for bound in bounds)]
        )

    cohort_rows = [(pick(ids), pick(_SOURCES), pick(_COHORT_DATES)) for _ in range(900)]
    cohort_rows += [
        (PLACEHOLDER_ID, "bid_main", date(2018, 9, 15)),
        (None, "bid_remnant", date(2018, 9, 16)),
        (None, "bid_remnant", date(2018, 9, 17)),
        ("stray", "no events", date(2018, 9, 29)),
    ]
    year_bounds = (datetime(1996, 1, 1), datetime(1997, 1, 1))
    week_bounds = (datetime(2024, 1, 8), datetime(2024, 1, 15), datetime(2024, 1, 22))
    numbers = [None, *range(-40, 80)]
    return {
        "device_events": with_duplicates([make_event() for _ in range(4000)]),
        "location_pings": with_duplicates([make_ping() for _ in range(1500)]),
        "id_cohorts": with_duplicates(cohort_rows),
        "source_settings": [
            ("bid_main", None, None, None),
            ("bid_remnant", 1.0, -7, 1),
            ("", 0.5, 1, 1),
            ("0417", 0.5, 0, 2),
            ("o'feed", float("nan"), 1, 1),
            (_SOURCES[-1], 0.5, 1, 0),
        ],
        "weekly_requests": [
            (*make_request(n), pick(_FRACTIONS), pick(numbers)) for n in range(150)
        ],
        "daily_requests": [make_request(n) for n in range(150)],
        "orders": [
            (pick(numbers), pick(["O", "O", "o", None]), pick_boundary_ts(*year_bounds))
            for _ in range(400)
        ],
        "events": with_duplicates(
            [
                (
                    n % 300,
                    pick_boundary_ts(*week_bounds),
                    pick(numbers),
                    pick([None, "view"]),
                )
                for n in range(500)
            ]
        ),
    }
