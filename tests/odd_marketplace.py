"""Generate a small synthetic marketplace with the dirtiest data the source tables allow.

Any optional value may be null, rows are duplicated, one hot key of each kind holds a third of the
rows, and values have low cardinality so that ties are common. All text, including the malformed
CSV files, is synthetic test data.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from ordermart.sources.landed import export_name
from ordermart.sources.schemas import ARCHIVE_SOURCE_TABLES, RAW_SCHEMAS
from tests.rows import write_data_folder

STATUSES = ["delivered"] * 4 + [
    "canceled",
    "unavailable",
    "shipped",
    "Delivered",
    " canceled",
]
STATES = ["AA", "AA", "BB", "aa", " BB"]
CITIES = [
    "São Tomé",
    "sao  tome ",
    "São Tomé",
    'the "Bay"',
    "a,b\r\nc\\",
    "  ",
    "Ébano",
]
ZIPS = ["01037", "1037", "20000", "30000", "40000", "50000"]
CATEGORIES = ["casa", "moda", "jogo", " casa", "CASA", "  ", "livro", "som"]
AMOUNTS = [
    10.0,
    10.0,
    12.5,
    2.675,
    2.67495,
    -2.675,
    0.0,
    -0.004,
    0.005,
    99.99,
    1500.0,
    1e-4,
]
WORDS = [
    "ótimo",
    "ótimo",
    "ÓTIMO",
    "ruim,",
    '"lento"',
    "bom\n",
    "📦",
    "x2y",
    "\t",
    "çay\\",
]
CELLS = [
    "7",
    "+12",
    "-3.5",
    "1e3",
    "5.",
    "",
    "NA",
    "#N/A N/A",
    " NA",
    "na",
    "1,5",
    "x\ny",
    "4\n",
]

# On the first of these days, daylight saving time in São Paulo skipped the hour after midnight.
DAYS = [
    "2017-10-15",
    "2016-02-29",
    "2017-02-28",
    "2017-12-31",
    "2018-01-01",
    "2018-02-17",
]
DAYS += ["2018-04-30", "2018-05-01", "2018-07-31", "2018-08-28", "2018-09-03"]

# Fraction of source rows included in each archived export.
EXPORT_SHARES = {date(2018, 9, 3): 0.97, date(2018, 9, 4): 0.3, date(2018, 9, 17): 1.0}


class EdgeCaseMarketplace(Random):
    def optional(self, value):
        return None if self.random() < 0.08 else value

    def key(self, prefix: str, count: int) -> str:
        """Return a random ID; a third are the same hot key, and a few have no parent row."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count + 2)}"

    def moment(self) -> datetime:
        seconds = self.choice([0, 1799, 1800, 3600, 3601, 5402, 86399])
        return datetime.fromisoformat(self.choice(DAYS)) + timedelta(seconds=seconds)

    def row(self, table: str, values: Sequence, required: int = 0) -> dict:
        row_values = [*values[:required], *map(self.optional, values[required:])]
        return dict(zip(RAW_SCHEMAS[table].names, row_values, strict=True))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[1:2] * 3
        return self.sample(rows, len(rows))

    def address(self) -> list[str]:
        return [self.choice(ZIPS), self.choice(CITIES), self.choice(STATES)]

    def order(self, order_id: str) -> dict:
        purchased_at = self.moment()
        event_times = [
            purchased_at + timedelta(days=self.choice([-2, 0, 1, 9, 45]))
            for _ in range(4)
        ]
        leading_values = [order_id, self.key("c", 40), self.choice(STATUSES)]
        return self.row(
            "raw_orders",
            [*leading_values, *map(str, [purchased_at, *event_times])],
            required=1,
        )

    def item(self) -> dict:
        keys = [
            self.key("o", 90),
            self.randint(1, 3),
            self.key("p", 25),
            self.key("s", 8),
        ]
        return self.row(
            "raw_order_items", [*keys, str(self.moment()), *self.choices(AMOUNTS, k=2)]
        )

    def payment(self) -> dict:
        payment_type = self.choice(["boleto", "voucher", "Boleto", "pix"])
        values = [
            self.key("o", 90),
            self.randint(1, 2),
            payment_type,
            self.randint(-1, 3),
        ]
        return self.row("raw_order_payments", [*values, self.choice(AMOUNTS)])

    def review(self) -> dict:
        texts = [
            " ".join(self.choices(WORDS, k=self.randint(1, max_words)))
            for max_words in (1, 5)
        ]
        timestamps = [
            f"{self.choice(DAYS[5:])} 00:00:00",
            f"{self.choice(DAYS[:2])} 00:30:00",
        ]
        leading_values = [self.key("r", 120), self.key("o", 90), self.randint(0, 6)]
        return self.row("raw_order_reviews", [*leading_values, *texts, *timestamps])

    def product(self, product_id: str) -> dict:
        measurements = self.choices([-1.0, 0.0, 1.0, 20.0, 300.0, 4000.0], k=7)
        values = [product_id, self.choice(CATEGORIES), *measurements]
        return self.row("raw_products", values, required=1)

    def point(self) -> dict:
        index = self.choice([0, 0, 2, 3, 4])
        coordinates = [
            index * 3 + self.choice([-20.5, -20.25, -20.0, 0.0]) for _ in range(2)
        ]
        city_and_state = [
            self.choice(CITIES[index : index + 2]),
            self.choice(STATES[index : index + 1]),
        ]
        return self.row("raw_geolocation", [ZIPS[index], *coordinates, *city_and_state])

    def update(self, update_id: int) -> dict:
        changed_at = datetime(2018, 11, 3, 23) + timedelta(
            minutes=self.randrange(0, 180, 20)
        )
        received_at = changed_at + timedelta(
            seconds=self.choice([5, 3600, 3600.5, 900_000])
        )
        envelope = {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": received_at,
        }
        return (
            envelope
            | {"is_deleted": self.random() < 0.2}
            | self.order(self.key("o", 90))
        )

    def archive(self, raw_tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
        """Build dated exports by sampling the raw tables plus new versions of a few orders."""
        tables = {name: [] for name in ARCHIVE_SOURCE_TABLES}
        for export_date, fraction in EXPORT_SHARES.items():
            overrides = {
                "raw_orders": raw_tables["raw_orders"]
                + [self.order(f"o{n}") for n in (1, 2, 3)]
            }
            for name, sources in ARCHIVE_SOURCE_TABLES.items():
                for source in sources:
                    metadata = {"source_table": source} if len(sources) > 1 else {}
                    rows = (
                        row
                        for row in (raw_tables | overrides)[source]
                        if self.random() < fraction
                    )
                    tables[name] += [
                        row | metadata | {"export_date": export_date} for row in rows
                    ]
        return tables

    def landed_file(self, file_id: int) -> dict:
        table, make_row = self.choice(
            [
                ("raw_order_items", self.item),
                ("raw_order_payments", self.payment),
                ("raw_order_reviews", self.review),
            ]
        )
        columns = RAW_SCHEMAS[table].names
        header = self.choice(
            [columns] * 8 + [columns[::-1], columns[1:], [*columns, "x", "x"]]
        )
        records = [list(make_row().values()) for _ in range(self.randrange(4))]
        for record in records:
            if self.random() < 0.3:
                record[self.randrange(len(record))] = self.choice(
                    [*CELLS, "2018-02-30 10:00:00"]
                )
            if self.random() < 0.1:
                record[-1:] = self.choice([[], ["1", "2"]])
        buffer = io.StringIO()
        for record in self.choice([[header, *records]] * 12 + [[]]):
            line_ending = self.choice(["\n", "\r\n"])
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            buffer.write(self.choice(["", "", "", line_ending]))
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(
                record
            )
        content = self.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])
        nonstandard_paths = [
            f"old/{export_name(table)}",
            "A.CSV",
            "a.csv_data.csvset.csv",
        ]
        return {
            "file_id": file_id,
            "drop_name": self.key("drop", 3),
            "file_path": self.choice([export_name(table)] * 12 + nonstandard_paths),
            "landed_at": self.moment(),
            "content": self.choice(["", "﻿"]) + content,
        }


def write_edge_case_marketplace(folder: Path, seed: int) -> str:
    """Write all source tables into a data folder."""
    generator = EdgeCaseMarketplace(seed)
    customers = [
        [f"c{n}", generator.key("b", 25), *generator.address()] for n in range(40)
    ]
    sellers = [[f"s{n}", *generator.address()] for n in range(8)]
    base_tables = {
        "raw_orders": [generator.order(f"o{n}") for n in range(90)],
        "raw_order_items": [generator.item() for _ in range(400)],
        "raw_order_payments": [generator.payment() for _ in range(120)],
        "raw_order_reviews": [generator.review() for _ in range(150)],
        "raw_customers": [
            generator.row("raw_customers", values, required=1) for values in customers
        ],
        "raw_products": [generator.product(f"p{n}") for n in range(25)],
        "raw_sellers": [
            generator.row("raw_sellers", values, required=1) for values in sellers
        ],
        "raw_geolocation": [generator.point() for _ in range(60)],
        "order_updates": [generator.update(n) for n in range(80)],
    }
    translations = {
        "casa": "home",
        "moda": " fashion  ",
        "jogo": "   ",
        "livro": None,
        "som": "home\t",
    }
    return write_data_folder(
        folder,
        **{table: generator.with_copies(rows) for table, rows in base_tables.items()},
        raw_category_translation=[
            generator.row("raw_category_translation", pair, required=2)
            for pair in translations.items()
        ],
        landed_files=[generator.landed_file(n) for n in range(150)],
        **generator.archive(base_tables),
    )
