"""A small edge-case dataset with dirty but schema-valid values in every column.

All people, places and files are synthetic, and the data quality issues are intentional.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from rostrum.sources import schemas
from tests.support import make_entry

REGIONS = [
    ("NOR", "Northland", None),
    ("SOU", "Southland", "Formerly Lowland"),
    ("AME", "USA", None),
    ("BRI", "UK", ""),
    ("SRB", "Serbia", "NA"),
    ("TUV", "NA", "Islands"),
    ("REF", "NA", None),
    ("LOW", "na", None),
    ("NUL", None, None),
    ("", "", None),
    ("NA", "Nameland", None),
    ("OFF", "Never Entered", None),
]
HOSTS = [
    {"city": city, "country": country, "continent": continent, "year": year}
    for city, country, continent, year in [
        ("Northport", "Northland", "North", 2001),
        ("Northport", "Northland", "North", 2001),
        ("Northport", None, None, None),
        ("Southport", "Southland", "South", 2005),
        ("Border Town", "Northland", "North", 2009),
        ("Border Town", "Southland", "South", 2009),
        ("Old Town", "Yugoslavia", "East", None),
        ("Old Town", "Serbia", "East", 2013),
        ("Westport", "United States", "West", 1997),
        ("Nowhere", None, None, None),
        ("NA", "NA", "", None),
        ("", "", None, None),
        ("Pending", "Pending", None, 2041),
    ]
]

_MISSING_VALUE_VARIANTS = [None, "", "NA", " ", "na", "NA "]
_EDGE_CASE_NUMBERS = [
    *[
        "-1",
        "-0.5",
        "+30",
        " 31 ",
        "007",
        "24.5",
        "5.",
        ".5",
        "1e2",
        "72,5",
        "60-64",
        "NaN",
    ],
    *[
        "Infinity",
        "25\n",
        "\t25",
        "٢٥",
        "2147483648",
        "1" + "0" * 400,
        "1750",
        "1.82",
        "0",
    ],
]
_EDGE_CASE_TEXT = [
    'say "hi", then',
    "a\nb",
    "cr\rlf\r\n",
    " padded ",
    "back\\slash\\",
    "#1",
    "é",
    "😀",
]
_EDGE_CASE_VALUES = {
    "id": [None, None, -5, 0, 704, 2449, 2**63 - 1, -(2**63)],
    "name": [
        *_MISSING_VALUE_VARIANTS,
        *_EDGE_CASE_TEXT,
        "ATHLETE 1",
        "Athlete 1 ",
        "e\u0301",
    ],
    "sex": [*_MISSING_VALUE_VARIANTS, "m", "F "],
    "age": _MISSING_VALUE_VARIANTS + _EDGE_CASE_NUMBERS,
    "height": _MISSING_VALUE_VARIANTS + _EDGE_CASE_NUMBERS,
    "weight": _MISSING_VALUE_VARIANTS + _EDGE_CASE_NUMBERS,
    "team": [*_MISSING_VALUE_VARIANTS, "Tuvalu", "Tuvalu", "France-1", "\uffee", "😀"],
    "noc": [
        *_MISSING_VALUE_VARIANTS,
        "SGP",
        "SGP",
        "TUV",
        "REF",
        "LOW",
        "NUL",
        "XXX",
        "nor",
    ],
    "games": [*_MISSING_VALUE_VARIANTS, "2001 summer"],
    "year": [None, None, 1901, -3],
    "season": [*_MISSING_VALUE_VARIANTS, "summer"],
    "city": [*_MISSING_VALUE_VARIANTS, "Nowhere", "Unlisted", "Border Town"],
    "sport": _MISSING_VALUE_VARIANTS,
    "event": _MISSING_VALUE_VARIANTS + _EDGE_CASE_TEXT,
    "medal": [*_MISSING_VALUE_VARIANTS, "gold", "Bronze "],
}
_CITIES = {
    1997: "Westport",
    2001: "Northport",
    2005: "Southport",
    2009: "Border Town",
    2013: "Old Town",
}
_TEAMS = {
    "NOR": "Sweden",
    "SOU": "France",
    "AME": "United States",
    "BRI": "Wales",
    "SRB": "Serbia",
}


def tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    entries = _generate_entries(rng, 700)
    return {
        "athlete_events": entries,
        "noc_regions": REGIONS,
        "host_cities": HOSTS,
        "entry_feed": _generate_feed(rng, entries),
        "entry_files": _generate_entry_files(rng),
        "lookup_files": _generate_lookup_files(),
    }


def _generate_entries(rng: random.Random, count: int) -> list[dict]:
    rows = [_corrupt_row(rng, _generate_valid_entry(rng), 0.06) for _ in range(count)]
    rows += [_corrupt_row(rng, row, 0.1) for row in rng.choices(rows, k=count // 5)]
    rows += rng.choices(rows, k=count // 5) + [rows[0]] * (count // 2)
    rows += [dict.fromkeys(schemas.ENTRY_COLUMNS)] * 2
    # Distinct rows that would collide under naive hashing or concatenation.
    rows += [make_entry(height="70", weight=None), make_entry(height=None, weight="70")]
    rows += [make_entry(sport="ab", event="c"), make_entry(sport="a", event="bc")]
    rng.shuffle(rows)
    return rows


def _generate_valid_entry(rng: random.Random) -> dict:
    athlete_id = rng.randrange(250)
    noc = list(_TEAMS)[athlete_id % len(_TEAMS)]
    year = rng.choice(list(_CITIES))
    season = rng.choice(["Summer", "Winter"])
    sport = rng.choice(["Rowing", "Skating", "Fencing"])
    height = rng.randint(160, 190)
    return make_entry(
        id=athlete_id,
        name=f"Athlete {athlete_id % 40}",
        sex="FM"[athlete_id % 2],
        age=str(year - 1975 - athlete_id % 7),
        height=str(height),
        weight=str(height - 105 + rng.randrange(20) / 2),
        team=_TEAMS[noc],
        noc=noc,
        games=f"{year} {season}",
        year=year,
        season=season,
        city=_CITIES[year],
        sport=sport,
        event=f"{sport} {rng.randrange(6)}",
        medal=rng.choice(["Gold", "Silver", "Bronze", *["NA"] * 6]),
    )


def _corrupt_row(rng: random.Random, row: dict, rate: float) -> dict:
    return row | {
        col: rng.choice(values)
        for col, values in _EDGE_CASE_VALUES.items()
        if rng.random() < rate
    }


def _generate_feed(rng: random.Random, existing_entries: list[dict]) -> list[dict]:
    entries = rng.choices(existing_entries, k=60) + [
        _generate_valid_entry(rng) for _ in range(60)
    ]
    times = [datetime(2025, 7, 1) + timedelta(hours=12 * step) for step in range(8)]
    times += [None, datetime(2025, 7, 1, 23, 59, 59, 999_999)]
    kinds = ["add", "add", "add", "correct", "withdraw", "test", "ADD", None]
    messages = [
        {
            "message_id": message_id,
            "sent_at": rng.choice(times),
            "change_kind": rng.choice(kinds),
        }
        | _corrupt_row(rng, rng.choice(entries), 0.03)
        for message_id in range(400)
    ]
    messages += rng.choices(messages, k=60)
    rng.shuffle(messages)
    return messages


def _generate_entry_files(rng: random.Random) -> list[tuple]:
    header = ",".join(schemas.ENTRY_COLUMNS)
    bad_lines = [
        *[
            _csv_line(make_entry(id=bad).values())
            for bad in ("x", " 1", "1.0", 2**63, "+7", "")
        ],
        *[_csv_line(make_entry(year=bad).values()) for bad in ("NA", 2**31, "-0")],
        *[
            "1,too,few",
            _csv_line([*make_entry().values(), ""]),
            " ",
            '""',
            "," * 14,
            header,
            "",
        ],
    ]
    contents = []
    for newline in ("\n", "\r\n", "\r"):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            records = [
                _csv_line(row.values(), quoting) for row in _generate_entries(rng, 20)
            ]
            lines = [record for record in records if not {"\n", "\r"} & set(record)]
            contents.append(
                newline.join([header, *lines, *rng.sample(bad_lines, len(bad_lines))])
            )
    contents += [
        contents[0],
        contents[0],
        header,
        "",
        "",
        "\n\r\n",
        f"\n\n{contents[1]}\n\n",
    ]
    return [(f"entries_{index}.csv", content) for index, content in enumerate(contents)]


def _generate_lookup_files() -> list[tuple]:
    regions = [
        "NOC,region,notes",
        'AAA,"Left, Right",',
        'AAA,NA,""',
        "B,short",
        'C, c ,"a ""b"""',
    ]
    hosts = [
        "City,Country,Continent,Summer (Edition),Winter,Year,Opening,Closing",
        "Eastport,Eastland,East,XX,-,2041,9-Jul, 2 August",
        '"Port, Upper",NA,,-,IV,,(open),',
        "Eastport,Eastland,East,XX,-,soon,9-Jul,",
        "Eastport,Eastland",
    ]
    return [
        ("regions_1.csv", "regions", "\r".join(regions)),
        ("regions_2.csv", "regions", "\r\n".join(regions) + "\r\n"),
        ("hosts_1.csv", "hosts", "\n".join(hosts)),
        ("other.csv", "venues", "\n".join(regions)),
    ]


def _csv_line(values, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()
