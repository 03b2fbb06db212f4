"""Generate a small snapshot made up mostly of edge cases.

All names and malformed extract lines are synthetic. Values are sampled from short lists to produce duplicate keys,
duplicate rows and tied dates. Sales are skewed: one customer and one product each account for about a third.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from cupel import schemas

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_NAMES = [
    None,
    "",
    "  ",
    "Ann",
    " Ann",
    "ANN ",
    "Anna",
    "Änn",
    "An\tn",
    'A"n,n',
    "A\nn",
    "A\r\nn",
    "\\N",
    "𝒜n",
    "￮n",
]
_DATES = [
    None,
    date(2019, 3, 1),
    date(2020, 3, 1),
    date(2023, 1, 1),
    date(2023, 12, 31),
    date(2024, 2, 29),
]
_BIRTH_DATES = [
    None,
    date(1500, 1, 1),
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(2025, 1, 1),
    date(2025, 1, 2),
]
_VALID_INT_DATES = [
    20200229,
    20230101,
    20230615,
    20231231,
    20240229,
    20240630,
    20240701,
    20241231,
    20250101,
]
_INVALID_INT_DATES = [
    None,
    0,
    -1,
    -2023011,
    2023011,
    202301011,
    20230229,
    20231301,
    20230100,
    20230001,
    INT_MIN,
    INT_MAX,
]
_AMOUNTS = [None, 0, -25, -10, 1, 10, 10, 10, 20, 25, 1000, INT_MIN, INT_MAX]
_QUANTITIES = [None, 0, -1, -2, 1, 1, 2, 2, 1000]
_INVALID_FIELDS = [
    "+7",
    " 7",
    "7 ",
    "1e3",
    "7.0",
    "-",
    "٧",
    "2147483648",
    "9" * 20,
    "2023-02-29",
    "2023-1-05",
    "x" * 51,
]
_VALID_FIELDS = [
    "",
    "-0",
    "007",
    "0" * 30 + "1",
    "-2147483648",
    "é" * 10,
    "𝒜" * 50,
    '"',
    "a\rb",
    "1582-10-10",
]


def generate_edge_case_tables(
    seed: int = 0, null_keys: bool = False
) -> dict[str, list[tuple]]:
    """Generate rows for every snapshot table. ``null_keys`` also allows null customer numbers and product keys."""
    rng = Random(seed)
    choice = rng.choice
    null_values = [None] if null_keys else []
    customer_ids = [None, -1, *range(1, 40), 2**62]
    customer_numbers = [
        *null_values,
        "",
        " ",
        "k1",
        "K1 ",
        *(f"K{n}" for n in range(1, 25)),
    ]
    product_numbers = ["", "P1", "P2", "P3", "P4", "P5", "p1", "P1 "]
    product_keys = [
        *null_values,
        "AB",
        "AB-CD",
        *(f"{c}-{p}" for c in ("AB-CD", "EF-GH", "ZZ-ZZ") for p in product_numbers[:6]),
    ]

    def make_customer() -> tuple:
        status = choice([None, "", "S", " m", "Single"])
        gender = choice([None, "F", "m ", "Female", "x"])
        return (
            choice(customer_ids),
            choice(customer_numbers),
            choice(_NAMES),
            choice(_NAMES[:7]),
            status,
            gender,
            choice(_DATES),
        )

    def make_product_version() -> tuple:
        cost = choice([None, 0, -5, 7, INT_MAX])
        product_line = choice([None, "M ", "r", "S", "T", "X"])
        return (
            choice([None, 1, 2, 3]),
            choice(product_keys),
            choice(_NAMES),
            cost,
            product_line,
            choice(_DATES),
            choice(_DATES),
        )

    def make_sales_line() -> tuple:
        order_number = choice([None, "", *(f"O{n}" for n in range(30))])
        product_number = (
            "P1" if rng.random() < 0.3 else choice([None, "P9", *product_numbers])
        )
        customer_id = 1 if rng.random() < 0.3 else choice([*customer_ids, 77, 78])
        int_dates = [
            choice(_VALID_INT_DATES * 3 + _INVALID_INT_DATES) for _ in range(3)
        ]
        return (
            order_number,
            product_number,
            customer_id,
            *int_dates,
            choice(_AMOUNTS),
            choice(_QUANTITIES),
            choice(_AMOUNTS),
        )

    def make_erp_key(templates: list[str]) -> str | None:
        customer_number = choice(customer_numbers)
        return (
            None
            if customer_number is None or rng.random() < 0.05
            else choice(templates).format(customer_number)
        )

    def make_change_event(change_id: int) -> tuple:
        # 02:00 on the two March dates falls in the daylight saving time gap in Berlin and New York, respectively.
        base_time = choice(
            [datetime(2025, 2, 15), datetime(2025, 3, 30, 2), datetime(2025, 3, 9, 2)]
        )
        return (
            change_id,
            base_time + timedelta(microseconds=choice([-1, 0, 0, 1800e6])),
            choice("IIUUDDiX"),
            *make_sales_line(),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    customers = add_duplicates([make_customer() for _ in range(90)])
    labels = [None, "", "Tents", " Tents", "tents", "Boots ", "\tBoots"]
    tables = {
        schemas.CUSTOMERS: customers,
        schemas.PRODUCTS: add_duplicates([make_product_version() for _ in range(50)]),
        schemas.SALES: add_duplicates([make_sales_line() for _ in range(900)])
        + [
            ("O1", "P2", 2, 10000101, 10000105, 10000103, 10, 1, 10),
            ("O2", "P2", 2, 15821010, 15821012, 0, 5, 1, 5),
        ]
        + [("O3", "P3", 3, 99991231, 99991231, 99991231, 10, 1, 10)],
        schemas.CUSTOMER_DETAILS: add_duplicates(
            [
                (
                    make_erp_key(["{}", "NAS{}", "nas{}", "NASNAS{}"]),
                    choice(_BIRTH_DATES),
                    choice([None, "", " female", "M", "?"]),
                )
                for _ in range(50)
            ]
        ),
        schemas.LOCATIONS: add_duplicates(
            [
                (
                    make_erp_key(["{}", "-{}-", "X-{}"]),
                    choice([None, "", " ", "de", " US ", "USA", " Ostrémie", "n/a"]),
                )
                for _ in range(30)
            ]
        ),
        schemas.CATEGORIES: [
            (category_id, choice(labels), choice(labels), choice(labels))
            for category_id in (None, "AB_CD", "AB_CD", "EF_GH", "ef_gh", "AB")
        ],
    }
    return tables | {
        "crm_cust_info_next": customers[25:]
        + [make_customer() for _ in range(20)]
        + [(77, *make_customer()[1:])],
        "crm_sales_feed": add_duplicates(
            [make_change_event(change_id) for change_id in range(200)]
        ),
        "extract_lines": _generate_extract_lines(rng, tables),
    }


def _generate_extract_lines(rng: Random, tables: dict[str, list[tuple]]) -> list[tuple]:
    """Split the tables into CSV extracts with unusual file names, headers and line endings, plus malformed lines."""
    files = {
        "elsewhere/a.csv": ["header", "ignored"],
        "crm_cust_info_old/a.csv": ["header", "ignored"],
    }
    for table, rows in tables.items():
        csv_lines = [
            ",".join("" if value is None else str(value) for value in row)
            for row in rows
        ]
        num_columns = len(schemas.BRONZE[table])
        well_formed_lines = [
            line
            for line in csv_lines
            if "\n" not in line and line.count(",") == num_columns - 1
        ]
        header = ",".join(schemas.BRONZE[table].names)
        for file_index, (file_name, first_line) in enumerate(
            [("a.csv", header), ("b c+%41.csv", ""), ("x/d.csv", well_formed_lines[0])]
        ):
            lines = [
                *well_formed_lines[file_index::3],
                "",
                header,
                well_formed_lines[0] + ",",
                well_formed_lines[0] + "\r",
            ]
            for field in rng.sample(_INVALID_FIELDS, 3) + rng.sample(_VALID_FIELDS, 3):
                fields = well_formed_lines[0].split(",")
                fields[rng.randrange(num_columns)] = field
                lines.append(",".join(fields))
            rng.shuffle(lines)
            files[f"{table}/{file_name}"] = [
                line + "\r" * (file_index == 0) for line in [first_line, *lines]
            ]
        files[f"{table}/header_only.csv"] = [header]
    rows = [
        (file_name, 3 * line_index + 5, line)
        for file_name, lines in files.items()
        for line_index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows
