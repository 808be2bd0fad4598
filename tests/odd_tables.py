"""Generate small input tables from limited value pools so that ties and edge cases are common.

All people, addresses, logs and malformed lines are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from rowgate.schemas import CUSTOMER_COLUMNS, SALE_COLUMNS

BOM = "\N{BYTE ORDER MARK}"
MAX_AMOUNT = "9999999999999999.99"
EXTREME_IDS = [-(2**63), -(2**42) - 1, -1, 63, 64, 2**21 - 1, 2**21, 2**42, 2**63 - 1]
TEXTS = [
    None,
    "",
    "  ",
    "décor",
    "de\N{COMBINING ACUTE ACCENT}cor",
    " DÉCOR",
    "decor",
    "a  b",
    "a b",
    "a\tb",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN SMALL LETTER A}",
]
DATES = [None, date(1970, 1, 1), date(2025, 2, 28), date(2025, 3, 1), date(2025, 5, 31)]
DATES += [date(2025, 6, 1), date(2025, 9, 28), date(2026, 1, 5)]
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 30, 23, 59, 59, 999999),
    datetime(2025, 7, 1),
    datetime(2025, 9, 30, 18),
    datetime(2025, 10, 1),
    datetime(2025, 11, 2, 1, 30),
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    return {
        "raw_sales": _generate_sales(rng),
        "customer_versions": _versions(rng),
        "sale_corrections": _generate_corrections(rng),
        "sales_csv": _csv(rng, SALE_COLUMNS),
        "customers_csv": _csv(rng, CUSTOMER_COLUMNS),
        "storage_events": _generate_storage_events(rng),
        "run_logs": _generate_run_logs(rng),
        "quality_rules": _rules(rng),
        **_generate_other_feeds(rng),
    }


def _generate_amount(rng):
    common_amounts = ["10.00"] * 8 + ["10.01", "9.99", "20.00"]
    text = rng.choice(
        [*common_amounts, None, "0.00", "-0.01", "0.01", "5000.00", MAX_AMOUNT]
    )
    return text and Decimal(text)


def _generate_sale(rng):
    return {
        "sale_id": rng.choice(
            [None, 7, rng.choice(EXTREME_IDS), *rng.sample(range(400), 9)]
        ),
        "customer_id": rng.choice([None, 1, 1, 1, *rng.sample(range(-1, 30), 5)]),
        "product": rng.choice(["Tray"] * 12 + TEXTS + ["long " * 1000]),
        "category": rng.choice(TEXTS),
        "quantity": rng.choice([None, 1, 1, 1, 2, 0, -3, 2**31 - 1, -(2**31)]),
        "unit_price": _generate_amount(rng),
        "total_amount": _generate_amount(rng),
        "payment_method": rng.choice([None, "", "card", "card", "CARD", "transfer"]),
        "status": rng.choice([None, "approved", "approved", "approved ", "cancelled"]),
        "sale_date": rng.choice(DATES),
    }


def _generate_sales(rng):
    folders = ["raw/sales/a/", "raw/sales/b/", "raw/sales/b//", "/", ""]
    rows = []
    for file_index in range(60):
        path = f"{rng.choice(folders)}{file_index}.csv"
        arrived_at = rng.choice(TIMESTAMPS)
        sales = [_generate_sale(rng) for _ in range(rng.choice([1, 2, 3, 5, 10, 20]))]
        sales += rng.choices(sales, k=rng.choice([0, 0, 0, 2]))
        sales_by_file = {path: sales}
        if file_index % 5 == 0:
            sales_by_file[f"{path}.again"] = rng.sample(sales, len(sales))
            sales_by_file[f"{path}.longer"] = sales + sales[:1]
        for source_file, file_sales in sales_by_file.items():
            arrival_times = [arrived_at] * 20 + TIMESTAMPS
            rows += [
                sale
                | {"source_file": source_file, "arrived_at": rng.choice(arrival_times)}
                for sale in file_sales
            ]
    return rng.sample(rows, len(rows))


def _versions(rng):
    rows = [
        {
            "customer_id": rng.choice([None, 1, *rng.sample(range(25), 4)]),
            "name": rng.choice(
                [None, "", "Ann", " ANN ", "Anna", "Ana", "An", *TEXTS[-2:]]
            ),
            "email": rng.choice(
                [None, "", "x", "all@x.example", *_generate_address_variants(rng)]
            ),
            "city": rng.choice([None, "Norvale", "Norvale", "norvale"]),
            "state": rng.choice([None, "NV", "NV", "NV "]),
            "updated_at": rng.choice(DATES),
            "arrived_at": rng.choice(TIMESTAMPS),
        }
        for _ in range(110)
    ]
    null_row = dict.fromkeys(CUSTOMER_COLUMNS)
    rows += [
        null_row | {"customer_id": 26, "arrived_at": TIMESTAMPS[0]},
        null_row | {"customer_id": 26, "arrived_at": TIMESTAMPS[-1], "name": "Late"},
        null_row | {"customer_id": 27, "arrived_at": TIMESTAMPS[-1]},
    ]
    return (
        rows
        + [row | {"updated_at": rng.choice(DATES)} for row in rows[:20]]
        + rows[:10]
    )


def _generate_address_variants(rng):
    address = f"p{rng.randrange(60)}@x.example"
    return address, f" {address.upper()} "


def _generate_corrections(rng):
    delays = [timedelta(hours=hours) for hours in (-1, 0, 0.5, 30, 168)]
    delays.append(timedelta(hours=168, microseconds=1))
    rows = [
        _generate_sale(rng)
        | {
            "correction_id": i,
            "corrected_at": rng.choice(TIMESTAMPS) + rng.choice(delays),
        }
        for i in range(250)
    ]
    return rows + rng.sample(rows, 40)


def _generate_csv_field(rng, column):
    if column.endswith("_id") or column == "quantity":
        valid = [str(rng.randrange(12)), "", '""', '"3"', "-0", "007"]
        invalid = [
            "2147483648",
            "-2147483648",
            "9223372036854775808",
            "+1",
            " 1",
            "1.0",
            "١",
        ]
    elif column in ("unit_price", "total_amount"):
        valid = ["10", "10.5", "41.90", "-0.01", "-0.00", "", MAX_AMOUNT]
        invalid = [
            "1.234",
            ".5",
            "5.",
            '"41,90"',
            "n/a",
            "1e3",
            "10000000000000000",
            "NaN",
            "-",
        ]
    elif column in ("sale_date", "updated_at"):
        valid = ["2025-03-01", "2024-02-29", ""]
        invalid = ["2025-02-30", "2025-3-1", "0000-01-01", "2025-03-01 "]
        invalid.append("2025-03-01\N{LINE SEPARATOR}")
    else:
        valid = [
            "plain",
            "",
            " ",
            '"a,b"',
            '"12"" pan"',
            '12" pan',
            'a""b',
            '""""',
            "\\",
            "#",
            "é",
        ]
        invalid = ['"open', '"closed"x', '"', 'a,"b', "a\rb"]
    return rng.choice(invalid if rng.random() < 0.04 else valid)


def _csv(rng, columns):
    standard_header = ",".join(columns)
    headers = [standard_header] * 5 + [
        BOM + standard_header,
        BOM + ", ".join(columns).upper(),
        ",".join(reversed(columns)),
        ",".join([*columns[1:], "channel", "x", "X", columns[1]]),
        standard_header + ",",
        "",
    ]
    rows = [{"source_file": "only a header", "line_no": 4, "line": standard_header}]
    for file_index, header in enumerate(headers):
        names = header.lstrip(BOM).lower().replace(" ", "").split(",")
        row_count = rng.choice([4, 40])
        lines = [
            ",".join(_generate_csv_field(rng, name) for name in names)
            for _ in range(row_count)
        ]
        lines += rng.sample(
            ["", " ", header, lines[0], lines[0] + ",", lines[0][:9], "a;b"], 4
        )
        rows += [
            {
                "source_file": f"_in/é {file_index}%.csv",
                "line_no": file_index + 1 + 2 * i,
                "line": line,
            }
            for i, line in enumerate([header, *rng.sample(lines, len(lines))])
        ]
    return rng.sample(rows, len(rows))


def _generate_storage_events(rng):
    keys = [f"raw/sales/{folder}/{i}.csv" for folder in "ab" for i in range(20)]
    keys += [
        None,
        "raw/sales/",
        "raw/sales_old/a.csv",
        "RAW/Sales/a.csv",
        "trusted/a.parquet",
    ]
    rows = []
    for i in range(150):
        storage_object = {"key": rng.choice(keys), "size": rng.choice([None, 0, 1200])}
        bucket = {"name": rng.choice(["lake-main"] * 12 + ["other", None])}
        details = [{"bucket": bucket, "object": storage_object}] * 15 + [
            {"bucket": bucket},
            None,
        ]
        offset = timedelta(seconds=300 * rng.randrange(120) + rng.randrange(2))
        rows.append(
            {
                "event_id": f"e{i}",
                "event_time": datetime(2025, 2, 28, 20) + offset,
                "event_source": rng.choice(["storage"] * 15 + ["Storage"]),
                "detail_type": rng.choice(["Object Created"] * 15 + ["Object Deleted"]),
                "detail": rng.choice(details),
            }
        )
    return rows + rng.sample(rows, 40)


def _generate_log_body(rng):
    input_rows = rng.choice([0, 100, 100, 200, 10**12])
    rejected_rows = input_rows * rng.choice([0, 3, 5, 6, 6, 12, 30, 31]) // 100
    executed_at = rng.choice(TIMESTAMPS) + timedelta(minutes=rng.randrange(40) * 3)
    reasons = [{}, {"a.b": rejected_rows}, {"": 1, 'é "x"': rejected_rows - 1}]
    log = {
        "executed_at": executed_at.isoformat(),
        "input_rows": input_rows,
        "trusted_rows": input_rows - rejected_rows + rng.choice([0, 0, 0, 1]),
        "quarantined_rows": rejected_rows,
        "rejection_rate": rejected_rows * 100 / max(input_rows, 1)
        + rng.choice([0, 0, 0.005, 0.01]),
        "rejections_by_reason": rng.choice(reasons),
        "status": rng.choice(["SUCCESS", "WARNING", "CRITICAL", "FAILED", "success"]),
        "duration_seconds": rng.choice(
            [0.1, 0.15, 0.2, 0.3, 0.1, 0.2, 20, 20.01, 30.0]
        ),
    }
    if rng.random() < 0.35:
        invalid = [
            None,
            "12",
            -1,
            1.5,
            3.0,
            True,
            [1],
            {"x": None},
            {"x": "1"},
            {"x": 1.5},
            "NaN",
        ]
        invalid += [
            "2025-02-30T00:00:00",
            "2025-03-01 00:00:00",
            "2025-03-01T00:00:00Z",
        ]
        log[rng.choice([*log, "extra"])] = rng.choice(invalid)
    if rng.random() < 0.1:
        del log[rng.choice(list(log))]
    body = json.dumps(log, indent=rng.choice([None, 4]))
    malformed = [
        "",
        "null",
        body[:-1],
        f"{body} x",
        f"{body}]",
        f"{body},{body}",
        f"[{body}]",
    ]
    malformed += [body + body, body.replace('"', "'"), f"\n {body}\n"]
    return rng.choice(malformed) if rng.random() < 0.15 else body


def _generate_run_logs(rng):
    jobs = ["busy"] * 30 + ["quiet"] * 6 + ["", "rare"]
    return [
        {
            "log_key": f"logs/{i}.json",
            "job_name": rng.choice(jobs),
            "body": _generate_log_body(rng),
        }
        for i in range(400)
    ]


def _rules(rng):
    rules = [
        ("coupon", "not_null", None, None),
        ("Customer_ID", "not_null", None, None),
        ("customer_id", "NOT_NULL", None, None),
        ("product", "min", "1", None),
        ("sale_date", "max", "1", None),
        ("quantity", "min", None, None),
        ("quantity", "one_of", None, ["1"]),
        ("quantity", "max_length", "0", None),
        ("status", "one_of", None, None),
        ("customer_id", "not_null", None, None),
        ("quantity", "min", "0.5", None),
        ("sale_id", "max", "390", None),
        ("total_amount", "max", "20", None),
        ("category", "max_length", "5.5", None),
        ("payment_method", "one_of", None, ["card", None, "transfer", ""]),
        ("source_file", "max_length", "24", None),
        ("sale_date", "not_null", None, None),
    ]
    stages = ["active"] * 9 + rng.choices(
        ["active", "active", "proposed", "Active"], k=8
    )
    rules.append(("status", "one_of", None, []))
    stages.append("retired")
    return [
        {
            "rule_id": 2**40 - i,
            "reason": f"{column}_bad",
            "column_name": column,
            "kind": kind,
            "bound": bound and Decimal(bound),
            "allowed": allowed,
            "stage": stage,
        }
        for i, ((column, kind, bound, allowed), stage) in enumerate(zip(rules, stages))
    ]


def _generate_other_feeds(rng):
    float_values = [None, float("nan"), float("-inf"), -1.0, 0.0, 2.5]
    return {
        "customer": [{"c_custkey": key} for key in range(5)],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": rng.choice([None, *range(7)]),
                "o_totalprice": rng.choice(float_values),
            }
            for key in range(30)
        ],
        "lineitem": [
            {"l_orderkey": rng.randrange(33), "l_linenumber": rng.choice([None, 1, 2])}
            for _ in range(90)
        ],
        "events": [
            {
                "event_id": rng.randrange(2),
                "ts": rng.choice([None, None, TIMESTAMPS[0]]),
                "user_id": rng.choice([None, *range(20)]),
                "event_type": rng.choice([None, "view"]),
                "value": rng.choice(float_values),
                "props": rng.choice(TEXTS),
            }
            for _ in range(150)
        ],
    }
