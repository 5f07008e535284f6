"""A small, complete set of test tables covering the edge cases the schemas allow.

All data is synthetic, including the accounts and the deliberately corrupted text.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from econpulse import schemas
from econpulse.schemas import TableSpec
from econpulse.settings import DEFAULT_NEWS_FILE, HEADLINE_CODES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\N{NO-BREAK SPACE}\x1f",
    "NA",
    "#1 story",
    "Rates Rise",
    " rates\t RISE\N{EM SPACE}",
    "Rates Rise\n",
    "CAFÉ prices",
    "café  prices",
    '"',
    '""',
    '"Quoted," she said',
    'ends in a quote"',
    'line",\n"break',
    "carriage\r\nreturn\r",
    "back\\slash\\",
    '\\"',
    "市場 \N{CHART WITH UPWARDS TREND}",
    "\N{FULLWIDTH TILDE}",
    "\N{CHART WITH UPWARDS TREND}" * 501,
    "long  title " * 50,
    "t" * 31 + "e" * 31,
    '\0"nul"\0',
]
TIMESTAMP_STRINGS = [
    None,
    "",
    " ",
    "yesterday",
    "31/02/2020",
    "1/13/2020",
    "1/2-2020",
    " 1/2/2020",
    "1/2/2020\n",
    "1/2/2020 24:00",
    "1/2/2020 7:5",
    "2020-2-01",
    "1/2/20",
    *["1/2/2020", "01-02-2020 7:05", "29.2.2020 23:59:59", "2020-02-01", "3/04/2021"]
    * 6,
]
RAW_FILES = [
    DEFAULT_NEWS_FILE,
    "/lake/data/a b+c.csv",
    "/lake/data/x/b.csv",
    "/lake/data2/c.csv",
]
FILE_POINTERS = [
    *RAW_FILES,
    None,
    "",
    "/",
    "/lake/data",
    "x/b.csv",
    "C:\\lake\\data\\x\\b.csv",
    "/../lake//data/./x/b.csv/",
    "/lake/data/x/../../data2/c.csv",
    "/lake/data/.hidden/../x/b.csv",
    "/lake/data/gone.csv",
    "/lake/data/" + "p" * 500,
]
LABELS = [None, "", "Positive", "x" * 51, *["positive", "negative", "neutral"] * 3]
TIED_SCORES = [None, 0.0, 0.0005, -0.0005, -0.0001, 0.0625, 0.1875, 0.1235, 1.5, -1.0]
HIGH_VOLUME_DATES = [
    date(2020, 2, 1),
    date(2021, 4, 3),
    date(2022, 9, 20),
    date(2022, 9, 21),
]
YEAR_BOUNDARY_DATES = [
    date(2020, 12, 31),
    date(2021, 1, 1),
    date(2022, 12, 31),
    date(2023, 1, 1),
]
QUARTER_ENDS = [
    date(2007, 3, 31),
    date(2021, 6, 30),
    date(2023, 12, 31),
    date(2024, 3, 31),
]


def write_table(
    folder: Path, spec: TableSpec, rows: list[tuple], part: str | None = None
) -> None:
    """Write rows to `<name>.parquet`, or to `<name>.parquet/<part>.parquet` if `part` is set."""
    schema = pa.schema([(field.name, ARROW_TYPES[field.type]) for field in spec.fields])
    path = folder / f"{spec.name}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(spec.columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _generate_series_tables(rng: random.Random) -> dict[TableSpec, list[tuple]]:
    months = [
        date(year, month, 1) for year in range(2019, 2025) for month in range(1, 13)
    ]
    months = [
        date(2006, 12, 1),
        date(2007, 1, 1),
        date(2015, 3, 1),
        date(2015, 4, 1),
        *months,
    ]
    codes = [*HEADLINE_CODES, "OTHER"]

    def random_value(agency: int, *missing_values: float | None) -> float | None:
        if rng.random() < 0.06:
            return rng.choice([0.0, -1.5, *missing_values])
        return 5.0 if agency == 3 else round(rng.uniform(90, 110), 1)

    nan = float("nan")
    fetch_times = [datetime(2024, 4, day, tzinfo=UTC) for day in (1, 2)]
    readings = [
        (
            f"A{agency}",
            code,
            month.replace(day=rng.choice([1, 28])),
            random_value(agency, None, nan),
            ts,
        )
        for agency in range(1, 8)
        for code in codes
        for month in months
        if rng.random() < 0.95
        for ts in rng.choices(fetch_times, k=rng.randint(1, 3))
    ]
    fetched_at = readings[0][-1]
    readings += [
        *readings[:40],
        ("A5", "unrate", date(2020, 1, 1), None, fetched_at),
        ("A5", "UNRATE ", date(2020, 1, 1), 1.0, fetched_at),
        ("A\n8", "UNRATE", date(2019, 1, 1), 1.0, fetched_at),
        ("A4", "OUT_OF_PERIOD", date(2024, 1, 1), 1.0, fetched_at),
        (' A,"1" ', "UNRATE", date(2019, 1, 1), None, fetched_at),
    ]
    macro_rows = [
        (month, agency, indicator, random_value(agency, None))
        for agency in (1, 2, 3, 4, 6, 99)
        for indicator in (1, 2, 3, 4, 5, 99)
        for month in months[1:-12]
        if rng.random() < 0.9
    ]
    rng.shuffle(macro_rows)
    return {
        schemas.AGENCIES: [
            (n, f"A{n}", f"Agency {n}", region)
            for n, region in enumerate([1, 1, 1, 3, 5, 99], 1)
        ],
        schemas.INDICATORS: [
            (n, code, code.title(), None) for n, code in enumerate(codes, 1)
        ],
        schemas.READINGS: readings,
        schemas.MACRO: [(2 * n, *row) for n, row in enumerate(macro_rows, 1)],
    }


def _generate_news_tables(rng: random.Random) -> dict[TableSpec, list[tuple]]:
    def random_date() -> date:
        if rng.random() < 0.3:
            return rng.choice(HIGH_VOLUME_DATES)
        return date(2019, 1, 1) + timedelta(rng.randrange(1800))

    def random_title(edge_cases: list) -> str | None:
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.6
            else f"Story {rng.randrange(600)}"
        )

    def random_score() -> float | None:
        return rng.choice(TIED_SCORES) if rng.random() < 0.5 else rng.uniform(-1, 1)

    raw_rows = [
        (
            path,
            3 * row,
            None if "x/" in path else rng.choice([None, rng.randrange(200)]),
            random_title(EDGE_CASE_STRINGS),
            (
                None
                if " " in path
                else rng.choice([None, "", " ", "Prices", " prices\t", "Jobs"])
            ),
            rng.choice(TIMESTAMP_STRINGS),
            rng.choice(EDGE_CASE_STRINGS),
        )
        for path in RAW_FILES
        for row in range(120)
    ]
    scores = [
        (
            rng.randrange(250),
            rng.choice([None, *[random_date()] * 9]),
            random_title(EDGE_CASE_STRINGS),
            random_score(),
            rng.choice(LABELS),
        )
        for _ in range(300)
    ]
    news_rows = [
        (
            3 * n - 5,
            random_date(),
            random_title(EDGE_CASE_STRINGS[::2]),
            rng.choice([None, "", "Wire", "wire", "s" * 101]),
            rng.choice([None, 1, 1, 1, 2, 3, 3, 4, 99]),
            random_score(),
            rng.choice(LABELS),
            rng.choice(FILE_POINTERS),
        )
        for n in range(900)
    ]
    return {
        schemas.RAW_NEWS: raw_rows,
        schemas.SCORES: scores + scores[:20],
        schemas.NEWS: news_rows,
    }


def _generate_access_tables(rng: random.Random) -> dict[TableSpec, list[tuple]]:
    def random_date() -> date:
        return rng.choice(YEAR_BOUNDARY_DATES)

    usernames = ["Reader", "reader ", "READER", " padded", "Émile", "émile"]
    usernames += ["u" * 101, "u9@example.test"]
    usernames += [f"user{n}" for n in range(len(usernames), 60)]
    users = [
        (n, name, "hash", "salt", f"u{n % 57}@example.test", None, "Test")
        + (rng.random() < 0.8, random_date(), random_date())
        for n, name in enumerate(usernames)
    ]
    region_ids = [None, None, 1, 2, 3, 4, 5, 99]
    company_ids = [None, *range(1, 13), 99]
    roles = ["admin", "Admin", "general", "general", *["company"] * 5]
    grants = [
        (
            2 * n,
            rng.randrange(64),
            *map(rng.choice, (roles, company_ids, region_ids)),
            random_date(),
        )
        for n in range(110)
    ]
    asset_values = [
        None,
        Decimal("0.00"),
        Decimal("-12.34"),
        Decimal("9999999999999999.99"),
    ]
    assets = [
        (
            2 * n,
            rng.choice(["Fund", "fund", "Étoile", "n" * 201, f"Asset {n % 40}"]),
            rng.choice(["Bonds", "Shares"]),
            rng.choice(region_ids),
            rng.choice(company_ids),
            rng.choice(asset_values),
            rng.choice([None, "USD", "usd", "EURO"]),
            rng.choice(QUARTER_ENDS),
            rng.choice(EDGE_CASE_STRINGS),
            datetime(2021, 1, 1, tzinfo=UTC)
            + timedelta(microseconds=rng.randint(-1, 2)),
        )
        for n in range(150)
    ]
    company_names = [
        "",
        "Zed, Inc.",
        "acme",
        "Émail",
        *[f"Firm {n}" for n in range(5, 16)],
    ]
    return {
        schemas.USERS: users,
        schemas.GRANTS: [
            *grants,
            *[(1001 + n, *row[1:]) for n, row in enumerate(grants[:10])],
        ],
        schemas.COMPANIES: [
            (n, name, random_date()) for n, name in enumerate(company_names, 1)
        ],
        schemas.ASSETS: assets,
    }


def generate_edge_case_tables(seed: int = 0) -> dict[TableSpec, list[tuple]]:
    rng = random.Random(seed)
    regions = [
        (1, "AA", "Twin", "country"),
        (2, "GLB", "Global", "continent"),
        (3, "US", "Twin", "country"),
        (4, "FAR_TOO_LONG", "Éire", "country"),
        (5, "ZZ", "a planet", "Country"),
    ]
    region_rows = [(*region, date(2016, 1, 1)) for region in regions]
    return {
        schemas.REGIONS: region_rows,
        **_generate_series_tables(rng),
        **_generate_news_tables(rng),
        **_generate_access_tables(rng),
    }
