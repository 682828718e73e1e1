"""Small synthetic input tables covering edge cases.

The data is skewed: one account has a third of the purchases, and one purchase and one card payment are heavily
duplicated. Timestamps, amounts and IP addresses cover every boundary value used by the jobs.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from tests.helpers import write_rows
from txnrisk.sources.schemas import (
    CARD_CSV_SCHEMA,
    CARD_PREDICTORS,
    MEASUREMENTS,
    PURCHASE_CSV_SCHEMA,
)

NAN = float("nan")
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "D10",
    "D2",
    "é",
    "é",
    "～",
    "🎁",
    "x,y",
    'say "hi"',
    "back\\",
    "it's",
    "${x}",
    "missing",
]
IP_ADDRESSES = [
    "0.0.0.0",
    "1.2",
    " 10.0.0.7 ",
    "10. 0 .1.1",
    "10.0.0.300",
    "999.999.999.999",
    "1.2.3.4.5",
    "1234.1",
    "10..1",
    "-1.0.0.0",
    "١.٢",
    "abc",
    "",
    "10.0.0.1\n",
]
AMOUNTS = [
    0.0,
    -0.0,
    -5.25,
    0.01,
    0.1,
    10.0,
    10.01,
    50.0,
    100.0,
    500.0,
    1000.0,
    1000.01,
    NAN,
]
TIMESTAMPS = [
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 2, 29, 23, 59, 59, 999999),
    datetime(2020, 10, 31, 23, 59, 59),
    datetime(2020, 11, 1),
    datetime(2020, 11, 1, 1, 30),
    datetime(2021, 1, 3, 6, 59, 59),
]
SIGNUP_DELAYS_SECONDS = [
    -1,
    0,
    1,
    3600,
    3600.000001,
    86400,
    86401,
    604800,
    604801,
    5_000_000,
]
PURCHASE_GAPS_SECONDS = [
    0,
    0,
    59.5,
    60,
    60.000001,
    299,
    300,
    300.000001,
    301,
    3600,
    86400,
    900_000,
]


def _inject_nulls(rng, row, null_rate):
    return {
        name: None if name != "txn_id" and rng.random() < null_rate else value
        for name, value in row.items()
    }


def _assign_txn_ids(rng, rows, first):
    rng.shuffle(rows)
    rows_with_ids = [row | {"txn_id": first + 7 * i} for i, row in enumerate(rows)]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def generate_purchases(rng, count=600):
    last_ts, rows = {}, []
    for _ in range(count):
        user_id = 2**53 + 1 if rng.random() < 1 / 3 else rng.randrange(-3, 150)
        start_ts = (
            rng.choice(TIMESTAMPS)
            if rng.random() < 0.3
            else datetime(2020, 1, 1) + timedelta(hours=rng.randrange(9000))
        )
        ts = last_ts[user_id] = (
            last_ts[user_id] + timedelta(seconds=rng.choice(PURCHASE_GAPS_SECONDS))
            if user_id in last_ts
            else start_ts
        )
        signup_delay = rng.choice(SIGNUP_DELAYS_SECONDS)
        ip_address = (
            f"10.{rng.randrange(4)}.{rng.randrange(256)}.{rng.choice([0, 1, 255])}"
        )
        row = {
            "user_id": user_id,
            "signup_time": ts - timedelta(seconds=signup_delay),
            "purchase_time": ts,
            "purchase_value": (
                rng.choice(AMOUNTS)
                if rng.random() < 0.3
                else rng.randrange(1, 9000) / 100
            ),
            "device_id": (
                rng.choice(EDGE_CASE_STRINGS)
                if rng.random() < 0.1
                else f"D{rng.randrange(900)}"
            ),
            "source": rng.choice(
                EDGE_CASE_STRINGS[:7] + ["two\nlines", "cr\r\nlf", "x" * 5000]
            ),
            "browser": (
                rng.choice(EDGE_CASE_STRINGS) if ts.year == 2020 else "new in 2021"
            ),
            "sex": rng.choice(["F", "M", ""]),
            "age": rng.choice([-1, 18, 25, 40, 41, 999]),
            "ip_address": (
                rng.choice(IP_ADDRESSES) if rng.random() < 0.15 else ip_address
            ),
            "class": int(rng.random() < (0.6 if 0 <= signup_delay <= 1 else 0.05)),
        }
        rows.append(_inject_nulls(rng, row, 0.04))
    rows[0]["purchase_value"] = 9_999_999_999.99
    rows += [rows[1] | {"user_id": None}] * 45 + [rows[2]] * 45 + rng.sample(rows, 20)
    rows += [rows[3] | {"purchase_value": value} for value in (None, NAN, 0.0, -0.0)]
    rows.append(dict.fromkeys(PURCHASE_CSV_SCHEMA.names) | {"user_id": 777})
    return _assign_txn_ids(rng, rows, first=-700)


def ip_ranges(rng):
    def format_ipv4(ip_int):
        return ".".join(str(ip_int >> shift & 255) for shift in (24, 16, 8, 0))

    countries = [
        "Aland",
        "aland",
        "Aland ",
        "Bórea",
        "Cor, Republic of",
        "",
        "Unknown",
        None,
        *"DEFGHIJK",
    ]
    starts = [(10 << 24) + 256 * rng.randrange(1000) for _ in range(60)]
    bounds = [
        (
            format_ipv4(start),
            format_ipv4(start + rng.choice([0, 1, 255, 256, 3000, 70_000])),
        )
        for start in starts
    ]
    bounds += bounds[:3] + [
        ("0.0.0.0", "0.0.0.5"),
        ("1", "1.255"),
        ("10.3.0.0", "10.2.0.0"),
        (None, "10.9"),
        ("x", "y"),
    ]
    bounds += [(" 999 ", "999.999.999.999")]
    rng.shuffle(bounds)
    return [
        {
            "range_id": 3 * i - 9,
            "lower_bound_ip_address": lower,
            "upper_bound_ip_address": upper,
            "country": rng.choice(countries),
        }
        for i, (lower, upper) in enumerate(bounds)
    ]


def card_payments(rng, count=260):
    rows = []
    for _ in range(count):
        label = int(rng.random() < 0.2)
        mean = rng.choice([-1.0, 1.0]) + 0.5 * label
        row = {"time_seconds": float(rng.randrange(10**6))} | {
            name: round(rng.gauss(mean, 1), 6) for name in MEASUREMENTS
        }
        row |= {
            "v2": rng.choice([0.5, 1.5, NAN]) if rng.random() < 0.1 else row["v2"],
            "v28": 0.1,
        }
        amount = (
            rng.choice(AMOUNTS[:-3] + [NAN])
            if rng.random() < 0.4
            else rng.randrange(1, 30_000) / 100
        )
        rows.append(_inject_nulls(rng, row | {"amount": amount, "class": label}, 0.005))
    duplicate_row = next(
        row
        for row in rows
        if row["class"] == 1
        and all(value is not None and value == value for value in row.values())
    )
    return _assign_txn_ids(
        rng,
        rows + [duplicate_row] * 30 + [dict.fromkeys(CARD_CSV_SCHEMA.names)],
        first=2**62,
    )


def generate_csv_lines(rng, rows, schema, bad_values):
    """Serialize rows as CSV lines split across three files, mixed with deliberately malformed lines."""

    def format_line(values):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(values)
        return buffer.getvalue().removesuffix("\r\n")

    def format_values(row):
        return [
            (
                ""
                if row[name] is None
                else "NaN" if row[name] != row[name] else str(row[name])
            )
            for name in schema.names
        ]

    lines = [
        line
        for line in (format_line(format_values(row)) for row in rows)
        if "\n" not in line
    ]
    base_row = dict(zip(schema.names, next(csv.reader([lines[0]]))))
    lines += [
        format_line(list((base_row | {name: value}).values()))
        for name, values in bad_values.items()
        for value in values
    ]
    commas = "," * (len(schema) - 1)
    lines += [
        None,
        "",
        " ",
        commas,
        commas + ",",
        commas[1:],
        '"' + commas,
        '"1"x' + commas,
        ' "1"' + commas,
        '""' * 20_000,
    ]
    lines += [",".join(schema.names), "#" + commas, lines[0]]
    rng.shuffle(lines)
    headers = {
        "a.csv": ",".join(schema.names),
        "b.csv": format_line(schema.names),
        "renamed.csv": "id,when,what",
    }
    records = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for i, (name, header) in enumerate(headers.items())
        for line_no, line in enumerate([header, *lines[i::3]], start=1)
    ]
    records = [row | {"line_id": line_id} for line_id, row in enumerate(records)]
    return records + rng.sample(records, 12)


def forest_nodes(rng):
    nodes = []

    def build_subtree(tree_no, depth, max_depth):
        node = {"node_id": 1000 - len(nodes), "tree_no": tree_no, "node_depth": depth}
        nodes.append(node)
        if depth == max_depth or (depth > 1 and rng.random() < 0.3):
            node |= {
                "is_leaf": True,
                "feature": "",
                "threshold": 0.0,
                "cover": rng.uniform(1, 90),
                "fraud_share": rng.random(),
            }
            left = right = node
        else:
            feature = rng.choice(["v1", "v2", "v2", "v3", "v7", "v28", "amount"])
            threshold = (
                rng.choice([10.0, 50.0, 120.5])
                if feature == "amount"
                else rng.choice([-1.0, 0.1, 0.5, 1.5])
            )
            left, right = build_subtree(tree_no, depth + 1, max_depth), build_subtree(
                tree_no, depth + 1, max_depth
            )
            cover = left["cover"] + right["cover"]
            fraud_share = (
                sum(child["cover"] * child["fraud_share"] for child in (left, right))
                / cover
            )
            node |= {
                "is_leaf": False,
                "feature": feature,
                "threshold": threshold,
                "cover": cover,
                "fraud_share": fraud_share,
            }
        node |= {"left_id": left["node_id"], "right_id": right["node_id"]}
        return node

    for tree_no, max_depth in enumerate([3, 0, 1, 7, 5]):
        build_subtree(tree_no, 0, max_depth)
    return nodes


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    purchases = generate_purchases(rng)
    payments = card_payments(rng)
    numeric_strings = [
        "1e3",
        "+1.5E-2",
        ".5",
        "5.",
        "1e999",
        "Infinity",
        "nan",
        "1,5",
        " 1",
        "1 ",
        "0x10",
        "1d",
        "１",
    ]
    ts_strings = [
        "2020-02-30 00:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 23:59:60",
        "2020-01-01T00:00:00",
        "2020-01-01",
    ]
    ts_strings += [
        "2020-1-1 0:0:0",
        "2020-01-01 00:00:00.1234567",
        "2020-01-01 00:00:00.5",
        "2020-01-01 00:00:00Z",
    ]
    bad_purchase_values = {
        "user_id": ["+1", "1.0", "007", "9223372036854775807", "9223372036854775808"],
        "age": ["2147483648", "-0", "-"],
        "purchase_value": numeric_strings[4:] + ["1e3"],
        "purchase_time": ts_strings,
        "browser": ["NaN", "nan", "\\", '"', " padded "],
        "class": ["2", "01", "1.0", "NaN"],
    }
    tables = {
        "purchases": purchases,
        "ip_ranges": ip_ranges(rng),
        "card_payments": payments,
        "purchase_csv_lines": generate_csv_lines(
            rng,
            generate_purchases(rng, 300) + purchases[:60],
            PURCHASE_CSV_SCHEMA,
            bad_purchase_values,
        ),
        "card_csv_lines": generate_csv_lines(
            rng,
            payments[:90],
            CARD_CSV_SCHEMA,
            {"v5": numeric_strings, "class": ["-1", "true"]},
        ),
        "model_features": [
            {"feature": name, "feature_no": feature_no, "fill_value": 0.5}
            for feature_no, name in reversed(list(enumerate(CARD_PREDICTORS)))
        ],
        "logistic_weights": [
            {"term": name, "weight": rng.gauss(0, 0.5)}
            for name in ["intercept", *MEASUREMENTS[:9]]
        ],
        "forest_nodes": forest_nodes(rng),
    }
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
