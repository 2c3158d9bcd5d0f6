"""Generate a small landing folder of synthetic test data dominated by edge cases.

Values are drawn from short lists, so duplicate keys and ties are common. The data is skewed: one company has a
third of the rows.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tickerfold.datasets import DATASETS, NEWS, NUMERIC_DATASETS, PRICE_TARGETS
from tickerfold.plans import requests
from tickerfold.sources.landing import RESPONSE_COLUMNS, get_landing_schema
from tickerfold.tables import columns

_TARGET_COLUMNS = {
    name: dtype
    for name, dtype in get_landing_schema(PRICE_TARGETS).items()
    if name not in PRICE_TARGETS.computed
}
SCHEMAS = {
    dataset.table_name: get_landing_schema(dataset) for dataset in NUMERIC_DATASETS
} | {
    "company_texts": get_landing_schema(NEWS),
    "price_targets": _TARGET_COLUMNS,
    "api_responses": RESPONSE_COLUMNS,
    "staged_files": columns(string="file_name content"),
    "stock_peers": columns(
        bigint="id", string="symbol peer_symbol company_name", timestamp="updated_at"
    ),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The last two symbols sort in opposite orders by code point and by UTF-16 code unit.
SYMBOLS = ["ZQVORA", "ZQTANU", "zqmeld", "ZQVORA ", "B", "", "O'K$", "Ａ", "\U0001d400"]
TEXTS = [
    "",
    " padded ",
    'say "B", twice: B',
    "two\r\nlines\n",
    "back\\slash\\",
    "é€\U0001f600 ZQTANU",
    "x" * 40,
    None,
]
PERIODS = (
    ["Q1", "Q2", "Q3", "Q4"] * 4 + ["FY"] * 4 + ["q1", "Q10", "Q", "annual", "", None]
)
EDGE_CASE_NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -0.0,
    -0.0004,
    -3.0,
    2.675,
    1e9,
]
EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    "n/a",
    "2024-02-30",
    "13/01/2024",
    "2024-3-1",
    " 2024-03-01",
]
EDGE_CASE_DATE_STRINGS += ["0000-01-01", "03/01/2024 9:00"]
EDGE_CASE_CELLS = [
    None,
    "",
    "N/A",
    "NaN",
    "1,200",
    "12",
    "1e2",
    "-.5",
    "1e999",
    2024.0,
    7.5,
    10**12,
]
EDGE_CASE_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    "{}",
    "null",
    "false",
    "true",
    "0",
    "-0.0",
    "7",
    '""',
    '"text"',
]
EDGE_CASE_BODIES += [
    "[[]]",
    "<html>",
    "[] junk",
    "{}{}",
    '[{"symbol": "B"',
    '{"Error Message": "Limit"}',
    "[null, {}]",
]
QUARTER_ENDS = [
    date(2020 + (n + 1) // 4, (n + 1) % 4 * 3 + 1, 1) - timedelta(1) for n in range(21)
]


def write_tables(folder, tables):
    """Write all landing tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )


def to_arrow_table(name, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
        ),
    )


def make_tables(seed):
    generator = _TestDataGenerator(seed)
    row_counts = {dataset.table_name: 450 for dataset in NUMERIC_DATASETS} | {
        "company_texts": 300,
        "price_targets": 1200,
    }
    tables = {
        name: generator.landed(name, n_rows) for name, n_rows in row_counts.items()
    }
    tables["price_targets"] += tables["price_targets"][:20]
    return tables | {
        "api_responses": generator.responses(),
        "staged_files": generator.files(),
        "stock_peers": generator.edges(),
    }


class _TestDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def symbol(self):
        return self.mostly(SYMBOLS[0], SYMBOLS, 0.75)

    def day(self):
        return self.choice(QUARTER_ENDS) + timedelta(
            self.mostly(0, [-31, -10, -2, 1, 2, 10])
        )

    def instant(self):
        day = self.day() + timedelta(self.choice([-30, -1, 0, 1, 2, 7, 8]))
        return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
            seconds=self.choice([0, 86399])
        )

    def day_text(self, day):
        date_format = self.choice(
            ["%Y-%m-%d", "%m/%d/%Y", "%Y-%m-%d 23:30:00", "%Y-%m-%dT23:30:00-05:00"]
        )
        return self.mostly(day.strftime(date_format), EDGE_CASE_DATE_STRINGS)

    def landed(self, table, n_rows):
        sources = [
            dataset.source for dataset in DATASETS if dataset.table_name == table
        ]
        sources = sources or [
            "earning_call_transcript",
            "news_press_releases",
            "news_press_releases",
            "blog",
        ]
        rows = []
        for ingest_seq in self.sample(range(-n_rows, 10 * n_rows), n_rows):
            day = self.day()
            row = {
                name: self.value(name, dtype, day)
                for name, dtype in SCHEMAS[table].items()
            }
            rows.append(row | {"ingest_seq": ingest_seq, "fetched_at": self.instant()})
            rows[-1]["data_source"] = self.choice(sources)
        return rows

    def value(self, name, dtype, day):
        if name == "symbol":
            return self.mostly(self.symbol(), [None], 0.05)
        if name == "period":
            return self.choice(PERIODS)
        if name in ("analyst_name", "analyst_company", "category"):
            return self.choice(["Lee", "LEE", "Lee ", "Kim", "Ode", "", None])
        if (name, dtype) == ("year", "string"):
            return self.mostly(
                str(self.randint(2023, 2029)), [None, "24", "2024.0", "0000", "2024\n"]
            )
        if name.endswith("date") and dtype == "string":
            return self.day_text(day + timedelta(self.choice([-40, -1, 0, 1, 30])))
        if dtype == "double":
            typical_value = self.randint(1, 8) * (
                1 / 8 if name.endswith("margin") else 2.5 if name == "revenue" else 1
            )
            return self.mostly(float(typical_value), EDGE_CASE_NUMBERS)
        values_by_type = {
            "string": self.choice(TEXTS),
            "int": day.year,
            "date": day,
            "timestamp": self.instant(),
        }
        return self.mostly(values_by_type.get(dtype), [None], 0.1)

    def record(self, dataset, omitted_fields):
        if dataset is None:
            return {
                "symbol": self.mostly(self.choice(SYMBOLS), [None, "NEW"]),
                "companyName": self.choice(TEXTS),
            }
        record = {}
        for name, dtype in dataset.fields.items():
            if (
                name in ("data_source", "bullish", *omitted_fields)
                or self.random() < 0.05
            ):
                continue
            value = (
                self.day_text(self.day())
                if dtype in ("date", "timestamp")
                else self.value(name, dtype, self.day())
            )
            if dtype in ("double", "int"):
                value = self.mostly(self.randint(1, 4), EDGE_CASE_CELLS, 0.3)
            source_field = dataset.spellings.get(name, name)
            if self.random() < 0.05:
                record[
                    self.choice(
                        [
                            source_field.upper(),
                            f"{name[:3]} {name[3:]}",
                            f"{name[:3]}-{name[3:]}",
                        ]
                    )
                ] = "3"
            record[source_field] = value
        return record

    def payload(self, source):
        dataset = next(
            (dataset for dataset in DATASETS if dataset.source == source), None
        )
        omitted_fields = self.sample(
            ["symbol", "year", "quarter", "period", "price_target", "cik", "link"], 2
        )
        return [self.record(dataset, omitted_fields) for _ in range(self.randint(1, 5))]

    def responses(self):
        request_pool = [
            *requests.build_full_run_requests(),
            *requests.PEER_DATA_REQUESTS,
        ]
        request_pool += [
            *requests.PEER_LIST_REQUESTS,
            *requests.PRICE_TARGET_REQUESTS,
        ] * 6
        rows = []
        for response_id in self.sample(range(5000), 500):
            request = self.choice(request_pool)
            records = self.payload(request.source)
            body = self.mostly(
                records,
                [
                    records[0],
                    [1, {}, *records, json.dumps(records[0]), None, [records[0]]],
                ],
            )
            rows.append(
                {
                    "response_id": response_id,
                    "fetched_at": self.instant(),
                    "data_source": request.source,
                    "symbol": self.symbol(),
                    "year": self.mostly(request.year, [None, 0], 0.05),
                    "quarter": request.quarter,
                    "period": self.mostly(request.period, [None, ""], 0.05),
                    "status": self.mostly(200, [None, 429, 500]),
                    "body": self.mostly(
                        json.dumps(body, ensure_ascii=self.random() < 0.5),
                        EDGE_CASE_BODIES,
                        0.2,
                    ),
                }
            )
        return rows

    def files(self):
        rows = []
        for file_index in range(150):
            dataset = self.choice(DATASETS)
            source_labels = [{"data_source": dataset.source}, {}]
            records = [
                self.choice(source_labels) | record
                for record in self.payload(dataset.source)
            ]
            buffer = io.StringIO()
            writer = csv.DictWriter(
                buffer,
                list(dict.fromkeys(name for record in records for name in record)),
            )
            writer.writeheader()
            writer.writerows(records)
            valid_csv = self.mostly(
                buffer.getvalue(), [buffer.getvalue().replace("\r\n", "\n")], 0.5
            )
            header = valid_csv.partition("\n")[0]
            corrupted_csvs = [
                "",
                "\n\n",
                header,
                valid_csv + '"open',
                valid_csv + "," * 60,
                f"\n{valid_csv}\n\nB\n",
                valid_csv + 'a"b,"c"d',
            ]
            prefix = self.mostly(
                f"{dataset.source}_", ["scratch_", "_", "..", "income", "é ${x}_"]
            )
            name = (
                f"{prefix}{file_index}{self.mostly('.csv', ['.CSV', '.csv.tmp'], 0.05)}"
            )
            rows.append(
                {
                    "file_name": name,
                    "content": self.mostly(valid_csv, corrupted_csvs, 0.3),
                }
            )
        return rows

    def edges(self):
        pairs = self.sample(
            [(symbol, peer) for symbol in SYMBOLS for peer in [*SYMBOLS, "UNKNOWN"]], 35
        )
        return [
            {
                "id": edge_id,
                "symbol": symbol,
                "peer_symbol": peer,
                "company_name": self.choice(TEXTS),
                "updated_at": self.mostly(self.instant(), [None]),
            }
            for edge_id, (symbol, peer) in enumerate(pairs)
        ]
