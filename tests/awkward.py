"""A small synthetic dataset of edge cases. All rows, including corrupted text, are fabricated.

Timestamps cluster around month ends and the daylight saving gap, breaks hit the thresholds
exactly or miss them by a microsecond, and a third of each feed duplicates a single trip.
"""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from flagfall.schemas import CHARGES, INDICATORS, INT
from tests.support import write_dataset

# The last two sort differently by UTF-8 bytes and by UTF-16 code units.
_DRIVERS = [
    *"AAABBBCD",
    "a",
    "A ",
    " ",
    "",
    "00000000",
    "x" * 21,
    None,
    "Ａ",
    "\U0001f695",
]
_VEHICLES = ["V1", "V1", "V1", "V2", "V2", "A", "v1", "", "Y0000000X", None]
_ANCHOR_TIMESTAMPS = [
    "2023-12-31 12:00",
    "2024-01-14 18:00",
    "2024-01-31 12:00",
    "2024-02-29 12:00",
    "2024-03-09 18:00",
    "2024-04-30 12:00",
]
_DURATIONS_SECONDS = [
    -600,
    0,
    1,
    450,
    900,
    900,
    1800,
    1800,
    3600,
    14399,
    14400,
    21599,
    21600,
    21601,
]
_AMOUNTS = [None, math.nan, -4.5, 0.0, 0.125, 0.3, 7.25, 12.0, 12.0, 950.0]
_LICENSE_CLASSES_BY_BASE = {
    "B1": ["BK"],
    "B2": ["LV", "LV"],
    "B3": ["LX", "PR"],
    "B4": ["VN", None],
    "B5": ["BK", "ZZ"],
    "B6": ["bk"],
    "": [""],
    "idle": ["LV"],
    "app": ["APP"],
    None: ["BK"],
}
_REPORT_VALUES = "1,NA,3,4,5,6.1,7,-0.5,9.0,10.2,,12"
_REPORT_LINES = [
    f"2010-01,Livery,{_REPORT_VALUES}",
    f"2010-01,Livery,9{_REPORT_VALUES}",
    f'2010-02,"Van, ""Shared""",{_REPORT_VALUES}',
    f"2010-03, Livery ,{_REPORT_VALUES}",
    f'"2010-04","back\\slash","0{_REPORT_VALUES[0]}"{_REPORT_VALUES[1:]}',
    f"#2010,{'é' * 30},{_REPORT_VALUES}",
    "2010-05,Nothing,,,,,,,,,,,,",
    '2010-06,Quoted,"","NA",,,,,,,,,,',
    "",
    " ",
    f"2011-01,Too many,{_REPORT_VALUES},",
    "2011-02,Too few,1,2,3",
    f"2011/03/01,Long month,{_REPORT_VALUES}",
    f"2011-04,{'x' * 31},{_REPORT_VALUES}",
    f"NA,No month,{_REPORT_VALUES}",
    *(
        f"2011-05,Bad count,{bad}{_REPORT_VALUES[1:]}"
        for bad in (" 1", "+1", "1.0", "2147483648", "１")
    ),
    *(
        f"2011-06,Bad mean,,,,,,{bad},,,,,,"
        for bad in ("1.25", "1.", ".5", "1e1", "1000000000")
    ),
]


def write_edge_case_dataset(data_dir: Path, seed: int) -> str:
    rng = Random(seed)
    return write_dataset(
        data_dir,
        med_trips=_make_taxi_trips(rng, "med", 900),
        shl_trips=_make_taxi_trips(rng, "shl", 300),
        fhv_trips=_with_duplicates([_make_fhv_trip(rng) for _ in range(900)]),
        hv_trips=_with_duplicates([_make_hv_trip(rng) for _ in range(900)]),
        bases=[
            {"lic_no": base, "lic_class": c}
            for base, classes in _LICENSE_CLASSES_BY_BASE.items()
            for c in classes
        ],
        indicator_history=_make_indicator_history(rng),
        history_lines=[
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name in ("fhv a+b%20[1].csv", "Z_fhv.csv", "FHV.csv")
            for line_no, text in enumerate(
                ["header", *rng.sample(_REPORT_LINES, 22)], start=1
            )
        ],
        driver_surveys=[
            {
                "response_id": response_id,
                "hack": rng.choice(["A", "A", "C", "", None, "nobody"]),
                "minutes_to_first_trip": rng.choice([None, -1, 0, 7, 600]),
                "minutes_to_home": rng.choice([None, -1, -1, 11]),
            }
            for response_id in range(17)
        ],
    )


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_pickup(rng: Random) -> datetime:
    anchor = datetime.fromisoformat(rng.choice(_ANCHOR_TIMESTAMPS))
    microseconds = _maybe_edge_case(rng, 0, -1, 1, 59_999_999)
    return anchor + timedelta(
        minutes=15 * rng.randrange(120), microseconds=microseconds
    )


def _random_dropoff(rng: Random, pickup: datetime, seconds: int) -> datetime | None:
    dropoff = pickup + timedelta(seconds=seconds)
    errors = [
        timedelta(days=1),
        timedelta(days=-1),
        timedelta(seconds=60),
        timedelta(seconds=-0.5),
    ]
    return _maybe_edge_case(
        rng, dropoff, None, None, datetime(1969, 7, 1), *(dropoff + e for e in errors)
    )


def _with_duplicates(rows: list[dict]) -> list[dict]:
    complete_row = next(row for row in rows if None not in row.values())
    return [*rows, *rows[:40], *[complete_row] * (len(rows) // 2)]


def _make_taxi_trips(rng: Random, fleet: str, num_trips: int) -> list[dict]:
    def make_trip() -> dict:
        pickup = _random_pickup(rng)
        seconds = rng.choice(_DURATIONS_SECONDS)
        edge_case_file_names = [
            f"{fleet} resend+100%[2]_{pickup:%Y-%m-%d}.parquet",
            f"{fleet}_resend_{pickup:%Y-%m-%d}.parquet",
            f"{fleet}_trips_{pickup - timedelta(days=1):%Y-%m-%d}.parquet",
            rng.choice(
                ["x_2024-02-30.parquet", "x_2024-1-5.parquet", "2024-01-31.parquet"]
            ),
        ]
        return {
            "file_name": _maybe_edge_case(
                rng, f"{fleet}_trips_{pickup:%Y-%m-%d}.parquet", *edge_case_file_names
            ),
            "hack": rng.choice(_DRIVERS),
            fleet: rng.choice(_VEHICLES),
            "pudt": _maybe_edge_case(
                rng, pickup, None, datetime(1969, 12, 31, 23), datetime(2020, 1, 1)
            ),
            "dodt": _random_dropoff(rng, pickup, seconds),
            "trip_time_secs": _maybe_edge_case(rng, seconds, None),
            "payment_type": rng.choice(["card", " Card ", "card\t", "cash", None]),
            **{
                name: rng.choice(_AMOUNTS)
                for name in (*CHARGES, "distance", "total_amount")
            },
        }

    trips = _with_duplicates([make_trip() for _ in range(num_trips)])
    if fleet == "med":
        trips += [trips[-1] | {name: math.inf} for name in ("fare", "total_amount")]
    ids = rng.sample(range(-len(trips), len(trips)), len(trips))
    return [row | {"trip_id": trip_id} for row, trip_id in zip(trips, ids)]


def _make_for_hire_trip(rng: Random, pickup: datetime) -> dict:
    key = int(f"{pickup:%Y%m%d%H}")
    invalid_keys = [
        None,
        key // 100 * 100 + 24,
        key // 100 * 100 + 88,
        2024010000,
        2024050000,
    ]
    return {
        "datetimeid": _maybe_edge_case(
            rng, key, *invalid_keys, 2024023012, 2023130100, 5, -95, -key
        ),
        "license_plate": rng.choice(_VEHICLES),
        "pickup_datetime": _maybe_edge_case(
            rng, pickup, None, datetime(1969, 2, 1, 0, 0, 30)
        ),
        "received_date": pickup.date()
        + timedelta(days=rng.choice([-40, 1, 5, 14, 110, 150])),
    }


def _make_fhv_trip(rng: Random) -> dict:
    pickup = _random_pickup(rng)
    trip = _make_for_hire_trip(rng, pickup)
    bases = ["B1", "B1", "B2", "B3", "B4", "B5", "B6", "b1", "", None]
    if (trip["datetimeid"] or 0) // 10_000 == 202312:
        bases.append("app")
    return trip | {
        "dispatching_base_num": rng.choice(bases),
        "tlc_drivers_license_number": rng.choice(_DRIVERS),
        "dropoff_datetime": _random_dropoff(
            rng, pickup, rng.choice(_DURATIONS_SECONDS)
        ),
    }


def _make_hv_trip(rng: Random) -> dict:
    return _make_for_hire_trip(rng, _random_pickup(rng)) | {
        "tlc_driver_license_num": rng.choice(_DRIVERS),
        "trip_time": _maybe_edge_case(rng, rng.choice(_DURATIONS_SECONDS), None),
        "route_id": rng.choice([None, None, "", "r1", "r1", "r2", "r" * 400]),
    }


def _make_indicator_history(rng: Random) -> list[dict]:
    months = [
        f"{date(2023 + n // 12, n % 12 + 1, 1):%Y-%m}" for n in (0, 1, 3, 11, 12, 13)
    ]
    classes = [
        "FHV - Livery",
        "FHV - High Volume",
        ' a, "b" ',
        "two\r\nlines\n",
        "\\",
        "NA",
        "",
    ]
    counts = [None, 0, 7, -3, 2**31 - 1]
    means = [None, Decimal("0.0"), Decimal("-12.5")]
    return [
        {"month_year": month, "license_class": name}
        | {
            c.name: rng.choice(counts if c.dataType == INT else means)
            for c in INDICATORS[2:]
        }
        for month in [*months, "2023-13", "2023-1", "2023-02\n", "#", ""]
        for name in classes
    ]
