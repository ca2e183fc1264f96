"""Small synthetic test tables in which nearly every value is an edge case."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

MISSING_VALUES = [None, "", " ", "N/A", "n/a", "None"]
NUMBERS = ["087", "87.5", " 87", "87\n", "-5", "+5", ".5", "5.", "1e2", "1e999"]
NUMBERS += ["12d", "1,5", "inf"]
RAW_VALUES = {
    "id": [*map(str, range(60)), "007", "0", "9" * 19, "1" + "0" * 45, "0" * 30 + "1"]
    + [None, "", "x1", "-1", "1.0", " 1", "1\n", "١"],
    "country": ["Argentina"] * 8
    + ["US"] * 4
    + [" us ", "US\t", "Perú", "PERU", "peru", *MISSING_VALUES],
    "description": [
        "Plum and smoke.",
        'Says "oak";\nthen fig.',
        "é" * 40_000,
        *MISSING_VALUES,
    ],
    "designation": ["Reserva", "r" * 255, "r" * 256, *MISSING_VALUES],
    "points": [*map(str, range(80, 101)), "2147483648", *NUMBERS, *MISSING_VALUES],
    "price": [
        *map(str, range(16, 30)),
        "20.00",
        "20.125",
        "0",
        "-0",
        "72",
        "73",
        "73.25",
    ]
    + ["1200.50", "99999999.995", "123456789", "NaN", *NUMBERS, *MISSING_VALUES],
    "province": ["Mendoza", "MENDOZA ", "Salta", "Córdoba", "cordoba", *MISSING_VALUES],
    "region_1": ["Uco", "uco", "Napa Valley", " Cafayate", *MISSING_VALUES],
    "region_2": ["Napa", None, ""],
    "taster_name": ["Ana"] * 6
    + ["ANA", " Aná", "Bo", "Cy", "Di", "Ed", *MISSING_VALUES],
    "taster_twitter_handle": ["@a", "@A ", "@b", "", " ", None],
    "title": ["T1", "T2", " T2", "t" * 300, *MISSING_VALUES],
    "variety": ["Malbec"] * 6
    + ["MALBEC-Syrah", "Málbec", "Rosé", "Rose", "Merlot", *MISSING_VALUES],
    "winery": ["Alto"] * 6 + ["alto", "Peña", "Pena", "Pena\t", "Oak", *MISSING_VALUES],
}


def _to_dicts(columns, *records):
    return [dict(zip(columns.split(), record)) for record in records]


def generate_edge_case_tables(seed=0):
    """Generate records for every table except `review_files`."""
    rng = random.Random(seed)

    def sample_records(values, count):
        records = [{c: rng.choice(values[c]) for c in values} for _ in range(count)]
        return records + rng.choices(records, k=count // 5) + records[:1] * (count // 2)

    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    timestamps = [
        start + timedelta(days=day, microseconds=us)
        for day in range(3)
        for us in (-1, 0, 1)
    ]
    feed_values = {
        **RAW_VALUES,
        "received_at": timestamps,
        "published_at": [*timestamps, None],
    }
    review_values = {
        "title": RAW_VALUES["title"],
        "description": RAW_VALUES["description"],
        "designation": RAW_VALUES["designation"],
        "points": [85, 90, 90, 95, None],
        "price": [*map(Decimal, ["0", "10.12", "10.13", "20", "73", "1200.50"]), None],
        "region_id": [*range(1, 9), 1, 1, 99, None],
        "variety_id": [*range(1, 6), 99, None],
        "taster_id": [*range(1, 8), 99, None],
        "winery_id": [*range(1, 8), 1, 1, 99, None],
    }
    return {
        "raw_reviews": sample_records(RAW_VALUES, 400),
        "review_feed": [
            {**r, "delivery_id": i}
            for i, r in enumerate(sample_records(feed_values, 200), -5)
        ],
        "reviews": [
            {**r, "review_id": 3 * i}
            for i, r in enumerate(sample_records(review_values, 300), 1)
        ],
        "countries": _to_dicts(
            "country_id name", (1, "ARGENTINA"), (2, "US"), (3, "us"), (4, "US ")
        ),
        "provinces": _to_dicts(
            "province_id name country_id",
            *[(1, "Mendoza", 1), (2, "MENDOZA", 1), (3, None, 2), (4, "Salta", 3)],
            *[(5, "Salta", 99), (6, "Córdoba", None), (7, "Salta ", 4)],
        ),
        "regions": _to_dicts(
            "region_id name province_id",
            *[
                (1, "UCO", 2),
                (2, "Napa Valley", 3),
                (3, "NAPA VALLEY", None),
                (4, None, 4),
            ],
            *[
                (5, "Napa Valley ", 7),
                (6, "CAFAYATE", 1),
                (7, "n" * 256, 5),
                (8, "Uco", 99),
            ],
        ),
        "varieties": _to_dicts(
            "variety_id name",
            *[
                (1, "Malbec"),
                (2, "MÁLBEC"),
                (3, "Syrah-malbec"),
                (4, "Merlot "),
                (5, "ROSE"),
            ],
        ),
        "tasters": _to_dicts(
            "taster_id name twitter_handle",
            *[(1, "Ana", "@a"), (2, "ANA", None), (3, "Ana", "@A"), (4, None, "@x")],
            *[(5, None, None), (6, "Bo ", ""), (7, "Cy", "h" * 256)],
        ),
        "wineries": _to_dicts(
            "winery_id name",
            *[
                (1, "alto"),
                (2, "ALTO"),
                (3, None),
                (4, None),
                (5, "Peña"),
                (6, "Oak "),
                (7, "Sur"),
            ],
        ),
    }
