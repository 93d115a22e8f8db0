"""A small synthetic test dataset with deliberately malformed text throughout.

The data is skewed, with a third of the events on one account. It includes duplicate rows, keys
that differ only in case or whitespace, and null, unparseable and extreme values in every column.
"""

import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast import schema

SHARED_ACCOUNT = "shared/account+1="
EDGE_CASE_KEYS = [
    SHARED_ACCOUNT,
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    'a,"b"\\',
    "two\nlines",
    "é",
    "e\u0301",
]
KEYS = [*EDGE_CASE_KEYS, *[f"subscriber-{i}" for i in range(230)]]
GENDERS = [
    None,
    None,
    "",
    "male",
    "male",
    "female",
    "female",
    "Male",
    " ",
    "～",
    "\U0001f3a7",
]
EDGE_CASE_STRINGS = {
    "int": [
        None,
        "",
        " ",
        "3.7",
        "-",
        "１２",
        "\t4",
        "4\n",
        " +07 ",
        "-2147483648",
        "2147483648",
    ],
    "double": [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1d",
        "0x1p3",
        " -.5e1 ",
        "7.",
        "-0",
    ],
    "date": [
        None,
        "",
        "20170230",
        "2017-02-14",
        " 20170214",
        "00000101",
        "15000301",
        "99991231",
    ],
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}


def _random_date(rng, start_date, days):
    return start_date + timedelta(days=rng.randrange(days))


def _random_text_value(rng, column_name, dtype, start_date):
    if dtype == "string":
        return rng.choice(GENDERS)
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_STRINGS[dtype])
    if dtype == "date":
        return f"{_random_date(rng, start_date, 45):%Y%m%d}"
    if dtype == "double":
        return rng.choice(["99", "149", "149.00", f"{rng.uniform(0, 200):.3f}"])
    return str(rng.randrange(2 if column_name.startswith("is_") else 6))


def _generate_text_rows(rng, table, keys, start_date=date(2017, 1, 20)):
    value_columns = list(table.columns.items())[1:]
    return [
        [
            key,
            *[_random_text_value(rng, *column, start_date) for column in value_columns],
        ]
        for key in keys
    ]


def _generate_events(rng, table, num_rows, start_date, previous_rows=()):
    keys = [SHARED_ACCOUNT] * (num_rows // 3) + rng.choices(
        [None, *KEYS[:-20]], k=2 * num_rows // 3
    )
    rows = _generate_text_rows(rng, table, keys, start_date)
    return rows + rng.choices([*rows, *previous_rows], k=num_rows // 5)


def _generate_corrections(rng, payments):
    prices = [None, float("nan"), float("inf"), -5.0, 120.0, 180.0, 180.0]
    return [
        [
            correction_id,
            payment[0],
            _random_date(rng, date(2017, 1, 20), 45),
            rng.choice(prices),
        ]
        for correction_id, payment in enumerate(rng.choices(payments, k=300))
    ]


def _generate_scores(rng):
    edge_case_probabilities = [
        None,
        float("nan"),
        -1.0,
        1.5,
        0.0,
        0.05,
        0.15,
        0.5,
        0.5,
        1.0,
    ]
    rows = [
        [
            rng.choice([1, 2, 3, 99]),
            rng.choice(KEYS),
            rng.choice(["cv", "cv", "train", "validation", "Validation"]),
            rng.choice([None, 0, 1, 2, 3, 4, 7]),
            rng.choice([None, -1, 0, 0, 0, 0, 1, 1, 1]),
            rng.choice(edge_case_probabilities) if rng.random() < 0.4 else rng.random(),
        ]
        for _ in range(1500)
    ]
    copy_of_run_1 = [[4, *row[1:]] for row in rows if row[0] == 1]
    single_class_run = [
        [5, "ann", "validation", None, 0, 0.2],
        [5, "ann", "cv", 0, 1, 0.9],
    ]
    null_label_run = [[6, "ann", "validation", None, None, 0.2]]
    return rows + copy_of_run_1 + single_class_run + null_label_run


def write_table(output_dir, table, rows, as_text=True):
    columns = {
        name: pa.array(
            [row[i] for row in rows], pa.string() if as_text else ARROW_TYPES[dtype]
        )
        for i, (name, dtype) in enumerate(table.columns.items())
    }
    pq.write_table(pa.table(columns), f"{output_dir}/{table.name}.parquet")


def write_edge_case_tables(output_dir, empty=False):
    rng = random.Random(7)
    members = _generate_text_rows(rng, schema.MEMBERS, KEYS[:200])
    for i, member in enumerate(members[20::12]):
        member[3] = f"rare gender {i}"
    payments = _generate_events(rng, schema.PAYMENTS, 900, date(2017, 1, 20))
    logs = _generate_events(rng, schema.USER_LOGS, 2400, date(2017, 1, 20))
    next_start_date = date(2017, 2, 18)
    exports = [
        (
            schema.LABELS,
            _generate_text_rows(rng, schema.LABELS, KEYS[:150] + KEYS[-40:]),
        ),
        (
            schema.NEXT_LABELS,
            _generate_text_rows(rng, schema.LABELS, KEYS[:5] + KEYS[30:]),
        ),
        (schema.MEMBERS, members + members[:15]),
        (schema.PAYMENTS, payments),
        (
            schema.NEXT_PAYMENTS,
            _generate_events(rng, schema.PAYMENTS, 450, next_start_date, payments),
        ),
        (schema.USER_LOGS, logs),
        (
            schema.NEXT_USER_LOGS,
            _generate_events(rng, schema.USER_LOGS, 1500, next_start_date, logs),
        ),
    ]
    runs = [
        [run_id, None, "forest" if run_id % 3 else "tree", "{}"]
        for run_id in range(1, 8)
    ]
    typed_tables = [
        (schema.PRICE_CORRECTIONS, _generate_corrections(rng, payments)),
        (schema.MODEL_RUNS, runs),
        (schema.PAST_SCORES, _generate_scores(rng)),
    ]
    for table, rows in exports:
        write_table(output_dir, table, [] if empty else rows)
    for table, rows in typed_tables:
        write_table(output_dir, table, [] if empty else rows, as_text=False)
    return str(output_dir)
