"""Synthetic edge-case test data, much of it deliberately malformed."""

from __future__ import annotations

import json
import math
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tablegate import CUSTOMERS
from tablegate.session import create_local_df
from tablegate.sources.tables import SCHEMAS
from tests.builders import (
    HEADER,
    NEW_YEAR,
    Delivery,
    make_customer,
    customers,
    drifted,
    make_records_with_override,
)

EDGE_CASE_IDS = [
    *(
        "a,b",
        'say "hi"',
        " padded ",
        "two\nlines",
        "cr\rlf\r\n",
        "lone\rcr",
        "#hash",
        "\\",
    ),
    *("\u00e9", "e\u0301", "\U0001f600"),
]

EDGE_CASE_CELLS = {
    "customer_id": [None, "", "NA", " ", "\t\u3000", "\u200b"],
    "age": [
        "41.0",
        " 41 ",
        "+41",
        "41\n",
        "٤١",
        "17",
        "9" * 18,
        "9" * 19,
        "-" + "9" * 18,
        "N/A",
    ],
    "tenure_months": ["121", "-1", "1e1", "NULL"],
    "monthly_spend": [
        "1,5",
        ".5",
        "5.",
        "1e2",
        "1E+99",
        "1e100",
        "-0.00",
        "NaN",
        "inf",
        "5d",
    ],
    "plan_type": ["Basic", "basic ", "family", "null"],
    "churned": ["2", "1.0", "yes", " 1", "-0", ""],
}


def body(number: int = 0, **changes: object) -> str:
    record = make_customer(number)
    return json.dumps({name: record[name] for name in CUSTOMERS.features} | changes)


def _body_with_age(text: str) -> str:
    return body().replace('"age": 30', f'"age": {text}')


EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        "{}",
        f"[{body()}]",
        body()[:-9],
        f" \n{body()}\t",
    ),
    *(body() + "x", body() + body(), f"{body()},{body()}", body() + ',{"end":0}]'),
    *(
        body()[:-1] + ",}",
        body().replace('"', "'"),
        body().replace("age", "\\u0061ge", 1),
    ),
    *map(
        _body_with_age,
        ["41.0", '"41"', '" 41.0 "', "4.1e1", "41.5", "1e400", "-1e400", "9" * 40],
    ),
    *map(
        _body_with_age,
        ["NaN", '"NaN"', '"Infinity"', "true", "null", "[41]", '{"age": 41}', "041"],
    ),
    *map(
        _body_with_age,
        ['17, "age": 41', '41, "age": null', '""', '"4\\"1"', "17", "100"],
    ),
    body(plan_type="Basic"),
    body(plan_type=["basic"], region=7),
    body(customer_id="C-0001", note=None, **{"": 1, "Age": 2, "s": 3}),
]


def csv_text(records: list[dict], header: str = HEADER, ending: str = "\n") -> str:
    lines = [
        ",".join(str(record.get(name, "x")) for name in header.split(","))
        for record in records
    ]
    return ending.join([header, *lines, ""])


def write_edge_case_tables(
    spark: SparkSession, output_dir: Path, source_dir: str
) -> None:
    """Generate the tables that grow with data volume, and copy the rest from ``source_dir``."""
    tables = {
        "baseline_customers": [record.values() for record in _baseline()],
        "holdout_customers": [record.values() for record in customers(1090, 60)],
        "deliveries": [delivery.announcement() for delivery in _make_deliveries()[:-1]],
        "delivery_rows": [
            row for delivery in _make_deliveries() for row in delivery.rows()
        ],
        "csv_files": [
            (file_id, *file) for file_id, file in enumerate(_make_files().items())
        ],
        "validation_scores": _make_scores(),
        "scoring_requests": _make_requests(),
    }
    for name, schema in SCHEMAS.items():
        target = output_dir / f"{name}.parquet"
        if name in tables:
            pq.write_table(
                create_local_df(spark, tables[name], schema).toArrow(), target
            )
        else:
            shutil.copyfile(f"{source_dir}/{name}.parquet", target)


def _baseline() -> list[dict]:
    """Build a baseline large enough for distance metrics, with a constant column and no west region."""
    records = customers(0, 1100, late_payments_12m=2)
    for record, edge_case_id in zip(records, EDGE_CASE_IDS, strict=False):
        record["customer_id"] = edge_case_id
    return [
        record | {"region": record["region"].replace("west", "east")}
        for record in records
    ]


def _make_deliveries() -> list[Delivery]:
    """Build edge-case deliveries. The last one is omitted from the ``deliveries`` table."""
    edge_case_records = [
        make_customer(3000 + 20 * column_index + value_index, **{name: value})
        for column_index, (name, values) in enumerate(EDGE_CASE_CELLS.items())
        for value_index, value in enumerate(values)
    ]
    missing_id_records = [
        make_customer(1, customer_id=token) for token in ("NA", None, "")
    ]
    reformatted_records = [
        record | {"monthly_spend": " 4e2 "} for record in drifted(2000)
    ]
    first = Delivery(1, "b.csv", drifted(2000), day=10)
    return [
        first,
        Delivery(2, "a.csv", customers(1980, 60, age=77), day=40),
        replace(first, delivery_id=3, day=41, records=reformatted_records),
        Delivery(
            4,
            "B.csv",
            customers(20, late_payments_12m=3, churned=0),
            70,
            force_retrain=True,
        ),
        Delivery(5, "b.csv", customers(2000, 49), day=200),
        Delivery(
            7, "dir/ü\\c.csv", make_records_with_override(30, region="centre"), day=210
        ),
        Delivery(6, "dir/ü\\c.csv", customers(30, age=88), day=210),
        Delivery(8, "faults.csv", edge_case_records + missing_id_records, day=220),
        Delivery(
            9,
            "hot.csv",
            [make_customer(n % 3, customer_id="TEST") for n in range(400)],
            day=230,
        ),
        Delivery(10, "empty.csv", [], day=240),
        Delivery(11, "back.csv", customers(), 250, ",".join(reversed(CUSTOMERS.names))),
        Delivery(
            12, "short.csv", customers(), 260, HEADER.replace("region", ",x,x,age")
        ),
        Delivery(13, "", [], day=300, header=""),
        Delivery(14, "😀.csv", drifted(1075), day=330),
        Delivery(
            15, "\uffee.csv", customers(1085, 70, age=99), day=364, force_retrain=True
        ),
        Delivery(16, "unlisted.csv", make_records_with_override(age="17")),
    ]


def _make_files() -> dict[str, str]:
    quoted_ids = ['"' + text.replace('"', '""') + '"' for text in EDGE_CASE_IDS]
    quoted_records = [
        make_customer(number, customer_id=text)
        for number, text in enumerate(quoted_ids)
    ]
    return {
        "incoming/b-10.csv": csv_text(customers()),
        "incoming/b-9.csv": "\ufeff\r\n"
        + csv_text(quoted_records + customers(10), ending="\r\n\n"),
        "incoming/_hidden [1]*.csv": csv_text(customers())[:-8],
        "incoming/.csv": csv_text(customers(), f"age,notes,{HEADER}"),
        "incoming/empty.csv": "",
        "incoming/blank.csv": "\n\r\n",
        "incoming/open.csv": csv_text(make_records_with_override(region='"north')),
        "incoming/after.csv": csv_text(make_records_with_override(region='"north"ern')),
        "incoming/inner.csv": csv_text(
            make_records_with_override(customer_id='5" disk')
        ),
        "incoming/long.csv": csv_text(make_records_with_override(churned="1,")),
        "incoming/header.CSV": HEADER,
        "incoming/deep/copy.csv": csv_text(customers()),
        "../outside//plain.csv.gz": csv_text(customers(0, 3)),
    }


def _make_scores() -> list[tuple]:
    rng = Random(1)
    edge_cases = [None, math.nan, math.inf, -0.1, 1.1, -0.0, 0.0, 1.0, 0.35, 0.5]
    rows = [(1, "c", n % 2, n % 3 % 2, round(rng.random(), 2)) for n in range(600)]
    rows += [
        (2, "c", label, pred, p)
        for label in (0, 1, 2)
        for pred in (1, None)
        for p in edge_cases
    ]
    rows += [(3, "c", 1, 0, 0.25)] * 5 + [(4, "c", n % 2, 0, 0.25) for n in range(9)]
    rows += [(5, "c", int(n > 20), 1, 0.9 + n * 1e-9) for n in range(40)]
    return [(7000 + run, *rest) for run, *rest in rows]


def _make_requests() -> list[tuple]:
    models = [
        "retention-main",
        "retention-business",
        "retention-legacy",
        None,
        "retention-main",
    ]
    accounts = ["C-1090", "C-1090", None, "C-2010", "c-2010", "C-1090", "C-0025"]
    rows = [
        (
            n,
            NEW_YEAR + timedelta(days=n * 10 % 370),
            models[n % 5],
            accounts[n % 7],
            text,
        )
        for n, text in enumerate([*EDGE_CASE_BODIES, *map(body, range(200))])
    ]
    return rows + rows[::4]
