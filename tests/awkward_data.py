"""Edge-case test data. All names, contact details and malformed lines are synthetic.

Each column is sampled from a short list of boundary values, so nulls, ties, duplicate ids,
duplicate rows and extreme amounts occur in many combinations.
"""

from random import Random

from tillhouse.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    SOURCE_SCHEMAS,
    TEXT,
    TIMESTAMP,
)

MAX_INT = 2**31 - 1
MAX_BIGINT = 2**63 - 1


def _code_variants(prefix: str, count: int) -> list[str | None]:
    clean_codes = [f"{prefix}{i}" for i in range(count)]
    return [
        *clean_codes,
        *(f" {code.lower()} " for code in clean_codes),
        None,
        "",
        "  ",
        f"{prefix}1\t",
    ]


CUSTOMER_KEYS = _code_variants("É", 30)
PRODUCT_KEYS = _code_variants("P", 9)
CUSTOMER_IDS = [*range(25), MAX_BIGINT, -1, None]
ORDER_TIMES = [
    "2019-12-31 23:59:59.999999",
    "2020-01-01",
    "2020-02-28",
    "2020-02-29 12:00",
    "2020-12-31 23:59:59.999999",
    "2021-01-01",
    "2021-01-04",
    "2021-02-28",
    "2021-03-14 02:30",
    "2021-12-31 23:00",
    "2023-02-28",
    "2023-09-30",
    "2023-10-01",
    "2024-02-29",
    "2024-10-01",
    "2025-02-28",
    None,
]
EXPORT_TIMES = ["2024-08-22 01:00", "2024-08-23 01:00", "2024-09-30 01:00"]
PRICES = ["0.00", "0.01", "0.07", "19.99", "19.99", "1000.00", "-5.10", None]

CUSTOMER_VALUES = {
    "cust_id": CUSTOMER_IDS,
    "cust_key": CUSTOMER_KEYS,
    "cust_firstname": [
        "Ada",
        " Ada ",
        "ADA",
        "Zoë",
        "Ada ",
        "\U0001d49c",
        "Ａ",
        "",
        None,
    ],
    "cust_lastname": ["Quill", "Quill\t", "Marsh", "Ørn", " ", "x" * 101, None],
    "cust_email": [
        *(f"p{i}@mail.example" for i in range(200)),
        *[" P1@MAIL.example", "none", None] * 3,
    ],
    "cust_phone": ["555-0100", "(555) 0100", *["123456", "unlisted", None] * 12],
    "cust_gender": ["M", " male", "f", "FEMALE ", "x", "", None],
    "cust_create_date": [
        "2020-12-31 23:59:59",
        "2021-01-01",
        "2021-01-01 00:00:00.000001",
        "2022-12-31",
        "2023-01-01",
        "2024-10-01 18:00",
        "2031-05-05",
        None,
    ],
}
LINE_VALUES = {
    "ord_id": [*range(70), MAX_BIGINT, MAX_BIGINT - 1, None, None],
    "ord_number": ["N1", "n" * 36, None],
    "cust_id": [*CUSTOMER_IDS, 98, 99],
    "prd_key": [*PRODUCT_KEYS, "unknown"],
    "qty": [*[1, 1, 2, 3, -1] * 3, 0, MAX_INT, -MAX_INT - 1, None],
    "unit_price": [*PRICES * 2, "99999999.99", "-99999999.99"],
    "order_date": ORDER_TIMES,
    "ship_date": ORDER_TIMES,
    "due_date": ORDER_TIMES,
    "channel": ["Online", " ONLINE", "Phone", " ", None],
    "status": ["Shipped", "\U0001f4e6" * 20, "s" * 21, None],
}
BIRTHDATES = [
    "2000-02-29",
    "1999-10-01",
    "1990-10-02",
    "1980-01-01",
    "1969-12-31",
    "2030-01-01",
]
PRODUCT_DAYS = ["2020-02-29", "2021-01-01", "2021-12-31", "2030-01-01", None]
LOG_TIMES = ["2024-03-10 01:59:59.5", "2024-03-10 02:30", "2024-03-10 03:00:01.25"]

# Table name -> (number of rows to generate, candidate values for each column).
TABLE_SPECS = {
    "crm_cust_info": (70, CUSTOMER_VALUES),
    "crm_cust_delta": (
        40,
        {
            **CUSTOMER_VALUES,
            "cust_id": [*range(20), 98, 99, 99, None],
            "exported_at": EXPORT_TIMES,
        },
    ),
    "crm_sales_details": (600, LINE_VALUES),
    "crm_sales_delta": (
        60,
        {**LINE_VALUES, "ord_id": [*range(60, 80), None], "exported_at": EXPORT_TIMES},
    ),
    "crm_prd_info": (
        40,
        {
            "prd_id": [1, 2, None],
            "prd_key": [*PRODUCT_KEYS, "unsold"],
            "prd_name": ["Lamp", "Lamp ", "Radio", '55" Screen', None],
            "prd_category": ["Home", "home", "Sound", None],
            "prd_subcategory": [None],
            "prd_cost": [*PRICES, "99999999.99"],
            "prd_list_price": [
                "0",
                "1000",
                "1000.01",
                "1500",
                "1500.01",
                "2000",
                "2000.01",
                None,
            ],
            "prd_launch_date": PRODUCT_DAYS,
            "prd_discontinued_date": [*PRODUCT_DAYS, None, None, None],
        },
    ),
    "erp_cust_info": (
        35,
        {"cust_key": [*CUSTOMER_KEYS, "other"], "birthdate": [*BIRTHDATES, None]},
    ),
    "erp_locations": (
        35,
        {
            "cust_key": [*CUSTOMER_KEYS, "other"],
            "street_address": ["1 Mill Lane", "2 Quay Road", None],
            "city": ["Northwick", None],
            "province": ["AA", " aa", "BB", "Far Too Long", " ", None],
            "postal_code": ["A1 1AA", None],
            "country": ["Norland", "norland", None],
        },
    ),
    "etl_run_log": (
        60,
        {
            "run_id": [f"run-{i}" for i in range(25)],
            "layer": ["bronze", "silver"],
            "procedure_name": ["load_a", "load_B"],
            "status": [*["succeeded"] * 6, "failed", "running", "Succeeded"],
            "started_at": LOG_TIMES,
            "ended_at": [*LOG_TIMES, None],
            "row_count": [0, 10, 25, None],
            "error_message": ["first line\nsecond line", None],
            "created_at": LOG_TIMES[:2],
        },
    ),
    "kpi_thresholds": (
        80,
        {
            "metric": [
                "total_sales",
                "total_gross_profit",
                "profit_margin",
                "total_orders",
                "unique_customers",
                "Total_Sales",
            ],
            "order_year": [2020, 2021, 2022, None],
            "category": ["Home", "Sound", "Toys", None],
            "min_value": [0.0, 5.0, None],
            "max_value": [0.0, 20.0, None],
        },
    ),
    "report_selections": (
        40,
        {
            "order_year": [2020, 2021, 2023, None, None],
            "provinces": [
                ["AA"],
                ["AA", "AA", "BB"],
                ["aa"],
                [None],
                ["BB", None],
                [],
                None,
            ],
            "provinces_inverted": [True, False, None],
            "segments": [["New", "Loyal"], [], None, None],
            "price_tiers": [["Budget", "Premium", None], [], None, None],
            "clicked_channel": ["ONLINE", None, None, None],
            "clicked_category": ["Home", None, None, None],
            "min_sales": ["0.00", "19.99", None],
        },
    ),
}
UNIQUE_ID_COLUMNS = {"kpi_thresholds": "rule_id", "report_selections": "selection_id"}

VALID_FIELDS = {
    TEXT: ["K1", " k2 ", "K3", '"open', 'a\\"b', " ", "é" * 10, "a\rb", "NULL", ""],
    BIGINT: ["1", "2", "003", "-0", str(MAX_BIGINT), str(-MAX_BIGINT - 1), ""],
    INT: ["1", "-2", str(MAX_INT), ""],
    MONEY: ["5", "1.5", "-0.25", "99999999.99", ""],
    DATE: ["2020-02-29", "1582-10-10", "0001-01-01", "9999-12-31", ""],
    TIMESTAMP: ["2021-03-14 02:30:00", "2020-02-29", "2021-12-31 23:59:59", ""],
}
INVALID_FIELDS = {
    TEXT: ["w" * 151, '"a,b"'],
    BIGINT: ["+1", " 1", "1.0", "1e3", "٣", "-", str(MAX_BIGINT + 1)],
    INT: ["two", "1 ", str(MAX_INT + 1)],
    MONEY: [".5", "5.", "1.234", "123456789", "$1", "NaN"],
    DATE: [
        "2021-02-29",
        "2021-2-3",
        "0000-01-01",
        "2021-01-01 00:00:00",
        "2021-01-01\r\r",
    ],
    TIMESTAMP: [
        "2021-01-01T10:00:00",
        "2021-01-01 24:00:00",
        "2021-04-31",
        "2021-01-01 10:00",
    ],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every table in a data directory, keyed by table name."""
    rng = Random(seed)
    tables = {"export_lines": _generate_export_lines(rng)}
    for name, (num_rows, column_values) in TABLE_SPECS.items():
        rows = [
            {c: rng.choice(values) for c, values in column_values.items()}
            for _ in range(num_rows)
        ]
        if name in UNIQUE_ID_COLUMNS:
            tables[name] = [
                {UNIQUE_ID_COLUMNS[name]: row_id, **row}
                for row_id, row in enumerate(rows)
            ]
        else:
            tables[name] = rows + rng.sample(rows, num_rows // 10)
    return tables


def _generate_export_lines(rng: Random) -> list[dict]:
    def make_line(table: str, malformed: bool = False) -> str:
        data_types = [field.dataType for field in SOURCE_SCHEMAS[table]]
        fields = [rng.choice(VALID_FIELDS[data_type]) for data_type in data_types]
        if malformed:
            position = rng.randrange(len(data_types))
            fields[position] = rng.choice(INVALID_FIELDS[data_types[position]])
        return ",".join(fields) + rng.choice(["", "\r"])

    def make_body(table: str, num_bad_lines: int) -> list[str]:
        lines = [
            make_line(table, malformed=i < num_bad_lines - 1)
            for i in range(num_bad_lines + 15)
        ]
        return [*rng.sample(lines, len(lines)), ""]

    files = {("notes", "other.csv"): ["title", "not a source table"]}
    for table, schema in SOURCE_SCHEMAS.items():
        header = ",".join(schema.names)
        files[table, "at the limit.csv"] = ["﻿" + header, *make_body(table, 10)]
        files[table, "50%/over=1.csv"] = [header, *make_body(table, 11)]
        files[table, "_far_over"] = [make_line(table), *make_body(table, 60)]
        files[table, "007"] = [make_line(table)] * 3
        files[table, "blank_header.csv"] = ["", make_line(table), header]
        files[table, "header_only.csv"] = [header]
    return [
        {"source_table": table, "file_name": name, "line_no": line_no, "raw_line": text}
        for (table, name), lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
