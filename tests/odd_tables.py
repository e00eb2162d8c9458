"""Small input tables covering every edge case allowed in the real inputs.

All names, readings and deliberately malformed CSV lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from airlytics.plans.inputs import BASELINE_CITY, HOME_CITY
from tests.support import day, hour

NAN = float("nan")
LONG_NAME = "Joint Area of " + "Upper and Lower " * 20
EDGE_CASE_NAMES = [
    "",
    " ",
    " Padded ",
    "Comma, Town",
    'The "Quoted" One',
    '"',
    "Back\\slash\\",
    "Two\nLines",
    "Carriage\rReturn\r\n",
    "Tab\there",
    "#Hash",
    "NA",
    "null",
    "नगर",
    "Ａ wide",
    "\U0001d49c astral",
    "Café",
    "Cafe\u0301",
    "CAFÉ",
    LONG_NAME,
    LONG_NAME[:100] + LONG_NAME[101:],
]
MISSPELT_NAMES = [
    "elmivara",
    "Elmivarra",
    "Elmvara",
    "Elmivaro",
    "Old  Port",
    "Shared",
    "Ashbx",
]
TOWNS = [HOME_CITY, "Ashby", "Ashbe", "Brook", "Cliff", "Dunes"]
HEADER = "City,Date,AQI,PM2.5,PM10,NO2"


def make_edge_case_tables():
    rng = random.Random(7)
    return {
        "city_day": _make_readings(rng),
        "city_day_csv": _make_deliveries(),
        "city_day_changes": _make_changes(rng),
        "live_readings": _make_messages(rng),
        "cities": _cities(),
        "city_borders": _make_borders(),
        "provinces": [
            (1, "Plains", "North"),
            (2, "Hills", "North"),
            (3, "Coast", "South"),
        ],
        "pollutant_limits": [
            (1, "pm25", date(2020, 1, 1), 100.0),
            (1, "pm25", day(340), 50.0),
            (1, "no2", day(380), 200.0),
            (2, "pm10", date(2030, 1, 1), 0.0),
            (3, "pm10", day(0), 10.1),
            (3, "PM25", day(0), 1.0),
        ],
    }


def _make_measures(rng):
    edge_values = [
        None,
        NAN,
        0.0,
        -0.0,
        -1.0,
        10.1,
        10.2,
        50.0,
        50.1,
        100.0,
        200.0,
        200.1,
        300.0,
        300.1,
    ]
    return [
        rng.choice(edge_values) if rng.random() < 0.4 else round(rng.gauss(210, 60), 1)
        for _ in range(4)
    ]


def _make_readings(rng):
    data = [
        (town, day(offset), *_make_measures(rng))
        for town in [BASELINE_CITY, *TOWNS]
        for offset in [*range(320, 420), *range(0, 731, 17), *range(690, 731)]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    data += [
        (name, rng.choice([None, *map(day, range(300, 720, 23))]), *_make_measures(rng))
        for name in [None, *EDGE_CASE_NAMES, *MISSPELT_NAMES]
        for _ in range(8)
    ]
    data += [
        ("No Values", day(offset), rng.choice([None, NAN]), 5.0)
        for offset in (1, 2, 400)
    ]
    data += [("Undated", None, 250.0), ("Undated", None, None)]
    data += [
        ("Frozen", day(offset), 77.7, 7.7, float(offset)) for offset in range(320, 400)
    ]
    data += [("Frozen", day(350), 77.8), ("Frozen", day(360), None)]
    data += [
        ("Below Zero", day(n * 20), -round(0.1 * n * n, 1), -0.1) for n in range(30)
    ]
    data += [
        ("Extreme", day(n), value)
        for n, value in enumerate([999999.9] * 3 + [-999999.9])
    ]
    data += [("Tie", day(n // 4 * 31), 10.2 if n % 4 == 3 else 10.1) for n in range(8)]
    data += [
        ("Same Tie", day(n // 4 * 31), 10.2 if n % 4 == 3 else 10.1) for n in range(8)
    ]
    data += [("Long Tail", day(n % 28), float(n % 3)) for n in range(60)]
    data += [("Long Tail", day(n), float(3**n)) for n in range(3, 12)] * 2
    data += [(BASELINE_CITY, date(2021, 5, 5), 0.0), ("Ashby", date(2021, 5, 6), 0.0)]
    data += [("Ashby", date(2022, 5, 6), 4.0), ("Ancient", date(1500, 2, 28), 222.2)]
    # Add skew: a third of all rows are duplicates of a single row.
    data += [(BASELINE_CITY, day(700), 333.3, 150.0, None, NAN)] * (len(data) // 2)
    rng.shuffle(data)
    return data


def _make_deliveries():
    edge_case_lines = [
        "Ashby,2023-01-01,10.5,5,8,1",
        "Ashby,2023-01-01,10.5,5,8,1",
        "",
        "  ",
        HEADER,
        HEADER,
        ",,,,,",
        '"","","","","",""',
        '"NA",NaN,NA,"NaN",,',
        '"Comma, Town","2023-01-02","201",1,2,3',
        '"The ""Quoted"" One",2023-01-03,-0.5,1,2,3',
        '"""",2023-01-03,007,1,2,3',
        " Padded ,2023-01-04,1,1,2,3",
        "Back\\slash\\,2023-01-04,1,1,2,3",
        "Ashby,2023-01-05",
        "Ashby,2023-13-05",
        "Ashby,2023-01-05,1,2,3,4,",
        '"Ashby,2023-01-06,1,2,3,4',
        'Ash"by,2023-01-06,1,2,3,4',
        '"Ashby"x,2023-01-06,1,2,3,4',
        ' "Ashby",2023-01-06,1,2,3,4,5',
        *(
            f"Ashby,{text},1,2,--,4"
            for text in ["2023-02-30", "2023-1-05", "05/01/2023", "2023"]
        ),
        *(
            f"Ashby,{text},1,2,3,4"
            for text in ["2024-02-29", "2023-01-05 ", "0000-01-01"]
        ),
        *(
            f"Ashby,2023-02-01,{text},2,3,4"
            for text in [">500", '"87,5"', "1e3", "+5", ".5", "5."]
        ),
        *(
            f"Ashby,2023-02-02,{text},{text},3,4"
            for text in [" 5", "nan", "Infinity", "٣", "5d"]
        ),
    ]
    files = {
        1: [HEADER, *edge_case_lines],
        2: [
            'Date,"City",PM10,PM2.5,NO2,AQI',
            f"2023-03-01,{BASELINE_CITY},1,2,3,250.5",
        ],
        3: [
            f"{HEADER},Remarks",
            'Brook,2024-03-01,,2,3,4,"' + 'so, ""very"" ' * 700 + '"',
        ],
        4: [
            "City,Date,AQI,PM2.5,AQI,Other",
            f"{HOME_CITY},2023-03-01,1,2,oops,x",
            "Dunes,,9,9,,",
        ],
        5: ["City,Date,PM2.5,PM10,NO2", "Ashby,2023-01-01,1,2,3", "", '"broken'],
        6: [HEADER],
        7: ["", HEADER, "Ashby,2023-01-01,1,2,3,4"],
        8: ['"City,Date,AQI,PM2.5', "Ashby,2023-01-01,1,2"],
        9: ["city, Date,AQI,PM2.5", "Ashby,2023-01-01,1,2"],
        -10: [HEADER, "Ashby,2023-01-01,11,,,", ",2023-01-01,12,,,"],
    }
    missing_first_line = [(11, 2, HEADER), (11, 5, "Ashby,2023-01-01,1,2,3,4")]
    numbered_lines = [
        (file_id, n, line)
        for file_id, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return (numbered_lines + missing_first_line)[::-1]


def _make_changes(rng):
    def make_change(city, reading_date, op):
        return hour(rng.randrange(6)), op, city, reading_date, *_make_measures(rng)

    ops = ["upsert"] * 6 + ["delete"] * 3 + [None, "review", "UPSERT"]
    names = [None, "", "New Town", "Cafe\u0301", BASELINE_CITY, "Ashby"]
    dates = [None, date(2025, 1, 1), day(700), *map(day, range(330, 336))]
    data = [
        make_change(rng.choice(names), rng.choice(dates), rng.choice(ops))
        for _ in range(200)
    ]
    data += [make_change("Brook", day(333), rng.choice(ops)) for _ in range(100)]
    data += [
        make_change("Ancient", date(1500, 2, 28), "delete"),
        make_change("Tie", day(31), "delete"),
    ]
    data += [
        make_change("Cliff", date(2019, 1, 1), "delete"),
        make_change("No Values", day(3), "upsert"),
    ]
    changes = [
        (change_id, *row)
        for change_id, row in zip(rng.sample(range(1000), len(data)), data)
    ]
    return changes + rng.choices(changes, k=40)


def _make_messages(rng):
    microsecond = timedelta(microseconds=1)
    one_day = timedelta(days=1)
    delays = [
        timedelta(0),
        -microsecond,
        one_day,
        one_day + microsecond,
        timedelta(minutes=5),
    ]
    names = [None, "", "New Town", "No Values", "Frozen", "Ashby", *[BASELINE_CITY] * 3]
    event_times = [
        hour(n * 1.5) + rng.choice([0, 0, 1]) * microsecond for n in range(-20, 40)
    ]
    event_times.append(datetime(1969, 12, 31, 23, tzinfo=timezone.utc))
    data = []
    for message_id in rng.sample(range(5000), 500):
        event_time = rng.choice(event_times)
        timestamps = (
            None if rng.random() < 0.05 else event_time
        ), event_time + rng.choice(delays)
        data.append(
            (
                message_id,
                rng.randrange(12),
                rng.choice(names),
                *timestamps,
                *_make_measures(rng),
            )
        )
    return data + rng.choices(data, k=60) + data[:1] * 200


def _cities():
    names = [
        BASELINE_CITY,
        *TOWNS,
        "Frozen",
        "No Values",
        "",
        "Café",
        LONG_NAME,
        "Ancient",
    ]
    names += [f"Silent {number}" for number in range(5)]
    aliases = {
        "Brook": ["Old Port", "old port", "Shared"],
        "Cliff": ["shared", None, "Ashby"],
    }
    provinces = [1, 1, 1, 1, 2, 3, None, 99]
    populations = [1000, None, 0, 250, 70]
    return [
        (
            n,
            name,
            provinces[n % 8],
            populations[n % 5],
            aliases.get(name, [] if n % 2 else None),
        )
        for n, name in enumerate(names)
    ]


def _make_borders():
    """Return edges with a hub, a chain of cities without readings, duplicates, reversals and a self-loop."""
    chain = [(6, 13), (14, 13), (14, 15), (15, 16), (5, 13), (14, 16)]
    return [
        (0, 1),
        (1, 0),
        (0, 1),
        (2, 0),
        (0, 7),
        (0, 8),
        (3, 3),
        (3, 4),
        (4, 5),
        (9, 2),
        *chain,
    ]
