"""Small test feeds. All stores, bills and corrupted text are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from storelens.sources.feeds import FEED_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

HEADER = "bill_id,store_id,bill_ts,items,bill_amount"
FIRST_DAY = datetime(2024, 2, 26)

STORES = [
    ("S1", "Ashby", "Mall"),
    ("S2", "Ashby", None),
    ("S3", ' Old "Quay", East ', "Mall"),
    ("S4", None, "Kiosk"),
    ("s1", "ashby", "mall"),
    ("Ｓ", "Line\nbreak\r\nand \\ slash", ""),
    ("\U0001d412", "#Élan 霧", None),
    ("S8", "Nocounter", "Kiosk"),
]
_UNKNOWN_STORE_IDS = [None, "S9", " s3 ", "S1 ", "ſ2"]
_EDGE_CASE_DATES = [
    "2024-02-30",
    "01/03/2024",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    None,
]
_EDGE_CASE_HOURS = ["9", "22", "-1", "2147483647", "x", None]
_EDGE_CASE_COUNTS = [
    "ERR",
    "err",
    "0",
    "-3",
    "7.5",
    "2147483647",
    "2147483648",
    "",
    None,
]
_EDGE_CASE_TIMESTAMPS = [
    "2001-01-01 12:00:00",
    "2024-03-01 24:00:00",
    "0000-00-00 00:00:00",
    "soon",
    None,
]
_EDGE_CASE_TIMESTAMPS += [
    "0001-01-01 12:00:00",
    "1969-12-31 12:59:59.5",
    "9999-12-31 12:00:00",
]
_EDGE_CASE_AMOUNTS = [
    "-0.00",
    "-1.005",
    "+.5",
    "7.",
    "NaN",
    "12,50",
    "99999999999.995",
    None,
]


def write_feeds(folder: Path, **feed_rows: list[tuple]) -> str:
    """Write all five feeds, empty unless rows are given, and return their directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed, columns in FEED_SCHEMAS.items():
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in feed_rows.get(feed, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{feed}.parquet"
        )
    return str(folder)


def parse_csv_rows(text: str, *constants: object) -> list[tuple]:
    """Parse indented CSV, treating empty fields as null and appending ``constants`` to each row."""
    reader = csv.reader(line.strip() for line in io.StringIO(text.strip()))
    return [(*(field or None for field in row), *constants) for row in reader]


class _DirtyDataGenerator:
    """Samples rows from small domains, so that ties, duplicates and boundary values are common."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(
        self, default: object, *edge_cases: object, share: float = 0.08
    ) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def arrival(self, event_time: datetime) -> datetime:
        delay_hours = self.mostly(1, 0, -2, 23, 24, 25, 100, 200, share=0.25)
        base_time = self.mostly(
            event_time.replace(minute=0, second=0, microsecond=0), event_time
        )
        return base_time + timedelta(hours=delay_hours)

    def reading(self, store_id: str, hour_start: datetime, count: object) -> tuple:
        trade_date = hour_start.date().isoformat()
        return (
            self.mostly(store_id, *_UNKNOWN_STORE_IDS, share=0.03),
            self.mostly(trade_date, f"\t{trade_date} ", *_EDGE_CASE_DATES, share=0.03),
            self.mostly(
                str(hour_start.hour), f" +0{hour_start.hour}", *_EDGE_CASE_HOURS
            ),
            self.mostly("OK", "OFFLINE", "offline", "OFFLINE ", None),
            self.mostly(str(count), *_EDGE_CASE_COUNTS),
            self.arrival(hour_start),
        )

    def readings(self) -> list[tuple]:
        rows = []
        for store_id, *_ in STORES[:-1]:
            for day in self.random.sample(range(35), 30):
                stuck_value = self.mostly(None, 4, "ERR", share=0.2)
                for hour in range(10, 22):
                    hour_start = FIRST_DAY + timedelta(days=day, hours=hour)
                    for _ in range(self.mostly(1, 0, 2, 3)):
                        count = stuck_value or self.mostly(
                            self.random.randint(1, 9), 50, 80
                        )
                        rows.append(self.reading(store_id, hour_start, count))
        return rows + rows[:50] + rows[:1] * 300

    def bill(self) -> tuple:
        choice = self.random.choice
        bill_ts = FIRST_DAY + timedelta(
            days=self.mostly(self.random.randrange(35), 13, 27, share=0.4),
            hours=self.mostly(
                choice([10, 11, 12, 12, 21]), 0, 2, 9, 22, 23, share=0.15
            ),
            minutes=choice([0, 0, 1, 14, 15, 30, 45, 59]),
            seconds=choice([0, 0, 0, 0.25, 59, 59.999999]),
        )
        bill_id = f"T000000{choice('112')}-{self.random.randrange(1500):06d}"
        amount = choice(
            ["9.9", "9.90", "5", f"{self.random.randrange(1, 90_000) / 1000}"]
        )
        return (
            self.mostly(
                bill_id,
                bill_id.lower(),
                f"{bill_id}\n",
                "T0000001-000001",
                "plain",
                None,
            ),
            self.mostly(choice([*STORES, *STORES[:1] * 4])[0], *_UNKNOWN_STORE_IDS),
            self.mostly(
                str(bill_ts), f" {bill_ts.isoformat()}\n", *_EDGE_CASE_TIMESTAMPS
            ),
            self.mostly(choice("1112"), "0", "-1", "9", "40", "two", "", None),
            self.mostly(amount, *_EDGE_CASE_AMOUNTS),
            self.arrival(bill_ts),
        )

    def bills(self) -> list[tuple]:
        rows = [self.bill() for _ in range(2500)]
        corrections = [
            (
                *row[:4],
                f"{revision}.25",
                row[5] + timedelta(hours=self.random.choice([0, 3, 12, 20])),
            )
            for row in rows[:300]
            for revision in range(2)
        ]
        return rows + corrections + rows[:100] + rows[:1] * 300

    def snapshots(self) -> list[tuple]:
        rows = [
            (
                store_id,
                self.mostly(city, "Moved", None, share=0.2),
                self.mostly(store_format, "Outlet", None),
                snapshot_date,
            )
            for store_id, city, store_format in [*STORES, ("S9", "Closed", "Mall")]
            for snapshot_date in (
                date(2024, 2, 28) + timedelta(weeks=week) for week in range(5)
            )
            if self.random.random() < 0.8
        ]
        return rows + rows[:5]


def _make_uploads() -> list[tuple]:
    line = "B1,S1,2024-03-01 10:00:00,1,5.00"
    contents = [
        f"{HEADER}\n{line}\n{line}\n",
        f"{HEADER}\n{line}\n{line}\n",
        f"{HEADER}\n{line}\n{line}\n",
        f'\ufeff{HEADER}\r\n\r\n   \r\n"B,2"," S1 ","",,"say ""hi"", twice",surplus\r\nB3,S1\r\n\t',
        f'"bill_id",store_id,bill_ts,items,"bill_amount"\n,,,,\n'
        f'"""",{"x," * 500}\n"{"ab,," * 300_000}"',
        "bill_amount,note,bill_id,bill_id\n1.50,x,B4,B5\n2.50",
        f"{HEADER},\n{line}",
        f"{HEADER.upper()}\n{line}",
        f"{HEADER}\n{line}".replace(",", ";"),
        f"\n{HEADER}\n{line}",
        HEADER,
        line,
        line,
        "",
        "\ufeff \r\n\n",
    ]
    return [
        (file_id, "till.csv", FIRST_DAY + timedelta(hours=file_id == 0), content)
        for file_id, content in enumerate(contents)
    ]


def write_dirty_feeds(folder: Path, seed: int = 0) -> str:
    """Write feeds with every kind of data quality issue, at far higher rates than real data."""
    generator = _DirtyDataGenerator(seed)
    return write_feeds(
        folder,
        raw_stores=STORES,
        raw_footfall=generator.readings(),
        raw_bills=generator.bills(),
        bill_files=_make_uploads(),
        store_snapshots=generator.snapshots(),
    )


def read_feed_rows(folder: str) -> dict[str, list[tuple]]:
    """Read the feeds in ``folder`` into the format that :func:`write_feeds` accepts."""
    tables = {feed: pq.read_table(f"{folder}/{feed}.parquet") for feed in FEED_SCHEMAS}
    return {feed: [*zip(*table.to_pydict().values())] for feed, table in tables.items()}
