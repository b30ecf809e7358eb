"""Generate a small set of input tables that exercise edge cases.

All people, places and malformed strings are synthetic. The data covers counties on the
antimeridian, the equator and a pole, skew (a third of all targets share one position), extreme
numbers, pre-epoch timestamps, and strings that are hard to represent in CSV or directory names.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import encode, write_table

NAN, INF = float("nan"), float("inf")
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
START = datetime(2025, 10, 5, tzinfo=timezone.utc)
SHARED_POSITION = (40.7123, -73.9567)

# Population distribution per county: (centre latitude, centre longitude, spread), in degrees.
PLACES = {
    "Velm": (40.7, -73.95, 0.08),
    "VELM": (40.7, -73.95, 0.3),
    "Velm ": (40.7, -73.95, 3.0),
    "": (10.0, 10.0, 0.05),
    None: (40.7, -73.95, 0.1),
    "Dateline": (51.8, 180.0, 0.06),
    "Zero/Ünï=%20": (0.0, 0.0, 0.05),
    "Polar": (87.0, 20.0, 2.5),
    "__HIVE_DEFAULT_PARTITION__": (-33.9, 151.2, 0.04),
}
BAD_POSITIONS = [
    *[(None, None), (None, 5.0), (NAN, NAN), (999.0, 999.0), (INF, 1.0), (91.0, 0.0)],
    *[
        (0.0, 0.0),
        (90.0, 0.0),
        (-90.0, 180.0),
        (51.8, -180.0),
        (-73.95, 40.7),
        (-40.7, 106.05),
    ],
]
SCORES = [88.0, 30.0, 100.0, 29.9, 999.0, NAN, None]
HISTORIES = [[2020, 2022, 2024], [2020, None, 2024], [2022, 2022], [], None]
TEXTS = [
    *[
        None,
        "",
        " ",
        "  1  MAIN st ",
        "1 Main St",
        "1 main st",
        "1 MÄIN ST",
        "1\tMain St",
    ],
    *[
        '"',
        '""',
        'a "b", c',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "end\r",
        "back\\",
        '\\"',
        "\\N",
    ],
    *[
        "#hash",
        "null",
        "NaN",
        "007",
        "\ufeffbom",
        "nul\x00byte",
        "\x00",
        "東京 🚪",
        "x" * 5000,
    ],
]
FORM_LINES = [
    "form_ref,name,county,zip,address,latitude,longitude,quadkey",
    "form_ref,name,county,zip,address,latitude,longitude,quadkey ",
    *[
        "",
        ",,,,,,,",
        '"",a,b,c,d,,,',
        "A,,,,,,",
        "A,,,,,,,,",
        'A,"open,,,,,,',
        'A,"x"y,,,,,,',
    ],
    *[
        'B,5" nail,Velm,007,"a, ""b""",40.7,-73.95,0320',
        'C, "x,y",,,,,',
        'D,"""",,,,,,"',
    ],
    *[
        "E,,,,,nan,1,",
        "F,,,,,1.,1,",
        "G,,,,,.5,1,",
        "H,,,,,+1,1,",
        "I,,,,,1e3,1,",
        "J,,,,,١,1,",
    ],
    *[
        'K,,,,,"40,7",1,',
        "L,,,,, 1,1,",
        "M,,,,,1,1\n,",
        'N,,Velm,,,"-0",0,',
        "O,,Velm,,,999,1,",
    ],
    "P,,Velm,," + '"' + 'long, ""text"" ' * 2000 + '",40.7,-73.95,',
]


def _random_position(rng: random.Random, county: str | None) -> tuple:
    if rng.random() < 0.08:
        return rng.choice(BAD_POSITIONS)
    lat, lon, spread = PLACES[county]
    spread *= rng.choice([0.1, 0.1, 1, 4])
    return min(rng.gauss(lat, spread), 89.9), (rng.gauss(lon, spread) + 180) % 360 - 180


def _random_county(rng: random.Random) -> str | None:
    return rng.choices(list(PLACES), [8, 1, 0.4, 2, 1, 5, 5, 1.5, 2])[0]


def _random_person(rng: random.Random) -> dict:
    county = _random_county(rng)
    use_shared_position = rng.random() < 0.33
    county, (lat, lon) = (
        ("Velm", SHARED_POSITION)
        if use_shared_position
        else (county, _random_position(rng, county))
    )
    return {
        "first_name": rng.choice(["Ann", "Bo", *TEXTS]),
        "last_name": rng.choice(["Lee", "", None]),
        "state": rng.choice(["QA", "QA", "QB", None]),
        "city": rng.choice(["Orn", "Orn", "", None]),
        "county": county,
        "zip": rng.choice(["00501", "00501", "501", "00501-1234", "", None]),
        "address": (
            rng.choice(TEXTS) if rng.random() < 0.3 else f"{rng.randrange(400)} Elm St"
        ),
        "address_latitude": lat,
        "address_longitude": lon,
        "house_district": rng.choice(["D1", "D1", "D2", None]),
        "precinct": rng.choice(["P1", "P2", "", None]),
        "birth_year": rng.choice([1950, 1975, 2000, 1900, None, -INT_MAX - 1, INT_MAX]),
        "registration_status": rng.choices(
            ["active", "Active", "pending", None], [30, 1, 1, 1]
        )[0],
        "support_score": rng.choices(SCORES, [30, *[1] * 6])[0],
        "vote_history": rng.choice(HISTORIES),
    }


def _key(rng: random.Random, person: dict) -> str | None:
    """Return the person's quadkey, or sometimes one elsewhere in the county or an invalid one."""
    quadkey = encode(person["address_latitude"], person["address_longitude"], 23)
    if quadkey is None or rng.random() < 0.05:
        quadkey = encode(*_random_position(rng, person["county"]), 23) or "0" * 23
    invalid_keys = [quadkey[:13], quadkey + "\n", " " + quadkey, "4" * 14, "", None]
    candidates = [quadkey, quadkey[:18], quadkey[:14], quadkey + "0123", *invalid_keys]
    return rng.choices(candidates, [70, 8, 8, *[1] * 7])[0]


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.02:
        return datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
    return START + timedelta(
        days=rng.choice([0, 1, 8]), minutes=15 * rng.randrange(-6, 6)
    )


def _with_duplicates(rng: random.Random, records: list) -> list:
    return rng.sample(
        all_records := records + records[::9] + records[:1] * 60, len(all_records)
    )


def write_edge_case_tables(
    output_dir: Path, num_people: int = 1800, seed: int = 7
) -> None:
    """Write all input tables, each as a directory of three files."""
    rng = random.Random(seed)
    ids = [-LONG_MAX - 1, LONG_MAX, *range(-5, num_people - 7)]
    targets = [{"id": person_id, **_random_person(rng)} for person_id in ids]
    quadkeys = [
        (target["id"], _key(rng, target)) for target in targets[:-30] + targets[::25]
    ]
    base_row = {**targets[0], "city": None, "zip": "x", "vote_history": None}
    for offset, overrides in enumerate(
        [
            {"city": ""},
            {"vote_history": []},
            {"vote_history": [None]},
            {"city": "x", "zip": None},
        ]
    ):
        targets += [
            {**base_row, "id": num_people + offset},
            {**base_row, **overrides, "id": num_people + offset},
        ]
    candidate_ids = [*ids, *range(num_people, num_people + 60)]

    changes = []
    for change_id in range(400):
        person = _random_person(rng)
        new_row = (
            {**person, "quadkey": _key(rng, person)} if rng.random() < 0.9 else None
        )
        change_type = rng.choices(["add", "remove", "review", "ADD"], [12, 7, 1, 1])[0]
        target_id = rng.choice(candidate_ids[-260:])
        if person["county"] != "Polar":
            changes.append(
                (
                    change_id,
                    target_id,
                    change_type,
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                    new_row,
                )
            )

    outcomes = [
        "talked",
        "refused",
        "not_home",
        "not_home",
        "moved",
        "no_access",
        "TALKED",
        None,
    ]
    answers = [1, 3, 4, 5, 0, 99, None]
    knocks = [
        (knock_id, rng.choice([3, *rng.sample(candidate_ids, 3)]), rng.randrange(3))
        + (
            _random_timestamp(rng),
            _random_timestamp(rng),
            rng.choice(outcomes),
            rng.choice(answers),
        )
        for knock_id in range(1200)
    ]
    ballot_statuses = [
        "requested",
        "mailed",
        "mailed",
        "returned",
        "rejected",
        "cured",
        "spoiled",
        None,
    ]
    ballot_updates = [
        (update_id, rng.choice(candidate_ids), rng.choice(ballot_statuses))
        + (_random_timestamp(rng).replace(minute=0), START)
        for update_id in range(2500)
    ]

    def random_location() -> tuple:
        county = _random_county(rng)
        return (
            ("Velm", *SHARED_POSITION)
            if rng.random() < 0.15
            else (county, *_random_position(rng, county))
        )

    inspections = []
    for _ in range(900):
        county, lat, lon = random_location()
        inspection_date = rng.choice([None, _random_timestamp(rng).date()])
        business = (rng.randrange(600), "Diner", county, "1", "1 St")
        inspections.append((*business, inspection_date, "A", "", lat, lon))
    forms = [
        'R{},"Lee, Ann",{},00501,1 Elm St,{},{},'.format(
            rng.randrange(250), *random_location()
        )
        for _ in range(300)
    ]
    capacities = [None, -1, 0, 1, 1, 2, 2, 3]
    tables = {
        "targets": _with_duplicates(rng, targets),
        "person_quadkeys": _with_duplicates(
            rng, quadkeys + [(10**9, "0" * 14), (10**9, None)]
        ),
        "target_changes": _with_duplicates(rng, changes),
        "door_knocks": _with_duplicates(rng, knocks),
        "ballot_updates": _with_duplicates(rng, ballot_updates),
        "list_requests": [
            (n, n % 7, _random_timestamp(rng), START, *random_location())
            for n in range(120)
        ],
        "volunteers": [
            (n, "Val", *random_location(), rng.choice(capacities)) for n in range(40)
        ]
        + [(40, "Val", "Dateline", 51.7, 179.9, INT_MAX)],
        "inspections": _with_duplicates(rng, inspections),
        "form_lines": [
            (n, f"f{n % 3}.csv", line) for n, line in enumerate(FORM_LINES + forms)
        ],
        "counties": [
            ("Velm", "QA", 40.0, 41.0, -74.5, -73.5, 23, 7),
            ("Dateline", "QB", 51.0, 52.0, 179.9, -179.9, 9, 0),
            ("Zero/Ünï=%20", "QB", -0.1, 0.1, -0.1, 0.1, 99, 1),
            ("Polar", "QB", 80.0, 90.0, -180.0, 180.0, None, INT_MAX),
        ],
        "programs": [
            ("all_zooms", "county", 0, 1, 23, 9, 3, 3, 30),
            ("swaps", "state", 50, 6, 13, 12, 4, 1, 25),
            ("fixed/grid", "zip", -INT_MAX, 13, 13, 1, 0, -5, INT_MAX),
            ("", "city", 90, 9, 14, 20, INT_MAX, 5, 40),
            ("too_deep", "county", 0, 9, 24, 20, 5, 5, 40),
            ("zoom_zero", "county", 0, 0, 14, 20, 5, 5, 40),
            ("never_splits", "county", 0, 9, 14, 0, 5, 5, 40),
            ("no_band", "county", 0, 9, 14, 20, 5, 6, 5),
            ("wards", "precinct", 0, 9, 14, 20, 5, 5, 40),
            ("blank", None, 0, 9, 14, 20, 5, 5, 40),
        ],
    }
    for name, records in tables.items():
        write_table(output_dir, name, records, files=3)
