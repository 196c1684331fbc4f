"""Small input tables full of edge cases. All data, including the corrupt records, is synthetic.

The tables cover nulls in every nullable column, duplicate rows, a hot key, a heavily duplicated
row, ties, extreme numbers, and timestamps on and around the boundaries that the jobs use.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from chronoshelf.schemas import INPUT_SCHEMAS
from tests.support.frames import OPEN_END_DT, SECOND
from tests.support.handmade import build_workbook

SCHEMAS = INPUT_SCHEMAS | {
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
    "l_discount DOUBLE, l_tax DOUBLE, l_shipdate TIMESTAMP_NTZ"
}
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

_TITLES = [
    "Чай",
    "Кофе 1",
    "Кофе 2",
    "caf\xe9",
    'a,"b"',
    "<&>_x0041_",
    "a\r\nb",
    "😀" * 300,
    "",
]
_UNLISTED_TITLES = [
    " чай\xa0",
    "Кофе 3",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "Чайй",
    "😀" * 299,
    "\x01",
]
_NAMES = ["Чай"] * 10 + _TITLES + _UNLISTED_TITLES + [None]
_PRICES = [100] * 6 + [90, 90, 91, 50, 200, 20, 500, 1000, 5000, 5001]
_PRICES += [0, -1, 2**31 - 1, -(2**31), None]
_IDS = [7] * 8 + [0, 1, 2, 3, 4, -5, 2**40, None]
_VALUES = [
    "a",
    "b",
    "",
    " a ",
    "it's;",
    "<\\>",
    "1\r\n2",
    "😀" * 10,
    "=1+1",
    "007",
    "NULL",
    None,
]
_INPUT_VALUES = _VALUES + ["ten letter   ", "eleven long", "ten letter\t"]
_ID_TEXTS = [
    "7",
    "7",
    " 1 ",
    "+2",
    "2.5",
    "-4.5",
    "11",
    "0" * 50 + "3",
    "1.4" + "9" * 50,
    "",
    " ",
]
_ID_TEXTS += [
    "2147483647.4",
    "2147483647.5",
    "9" * 50,
    "1.",
    ".5",
    "1e3",
    "\t1",
    "1\n",
    "٣",
    None,
]
_INVALID_TIMESTAMPS = [
    "2024-02-30",
    "2024-1-1",
    "0000-01-01",
    "2024-01-01 24:00:00",
    "now",
    "",
    None,
]

# Month boundaries, the jobs' reporting timestamps, and times in daylight-saving gaps.
_REPORTED_AT = "2024-11-07 18:10:48"
_HISTORY_BOUNDARIES = [
    "2024-02-01",
    "2024-03-10 02:30",
    "2024-06-01",
    "2024-07-01",
    _REPORTED_AT,
]
_CHANGE_BOUNDARIES = [
    _REPORTED_AT,
    "2025-01-01",
    "2025-03-01",
    "2025-03-09 02:30",
    "2025-05-01",
]
_BOUNDARY_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 1e-6, -1e-6, 0.5, 1, -1, 1800, 3600, -30 * 86400)
]


def _generate_timestamp(rng, boundaries):
    boundary = datetime.fromisoformat(rng.choice(boundaries))
    if rng.random() < 0.4:
        return boundary + timedelta(days=rng.uniform(-70, 20))
    return boundary + rng.choice(_BOUNDARY_OFFSETS) + rng.choice(_BOUNDARY_OFFSETS)


def _add_duplicates(rng, rows, hot_row):
    rows = rows + rng.sample(rows, len(rows) // 10) + [hot_row] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_price_changes(rng):
    rows = []
    for seq in rng.sample(range(1, 10_000), 400):
        changed_at = _generate_timestamp(rng, _CHANGE_BOUNDARIES)
        received_at = rng.choice([datetime(2025, month, 1) for month in (2, 3, 4)])
        received_at += rng.choice(_BOUNDARY_OFFSETS[:-1]) * (received_at.month > 2)
        rows.append(
            (seq, rng.choice(_NAMES), rng.choice(_PRICES), changed_at, received_at)
        )
    return _add_duplicates(
        rng, rows, (0, "Чай", 999, datetime(2025, 2, 2), datetime(2025, 2, 3))
    )


def _generate_price_history(rng):
    rows = []
    for name in _NAMES:
        times = sorted(
            _generate_timestamp(rng, _HISTORY_BOUNDARIES)
            for _ in range(rng.randint(1, 16))
        )
        for changed_at, end in zip(times, [*times[1:], OPEN_END_DT]):
            start = changed_at + SECOND if rng.random() < 0.95 else None
            if rng.random() < 0.15:
                end = rng.choice(
                    [None, OPEN_END_DT, datetime(2999, 12, 31), rng.choice(times)]
                )
            rows.append((name, rng.choice(_PRICES), start, end))
    return _add_duplicates(
        rng, rows, ("Чай", 5, datetime(2024, 4, 4), datetime(2024, 4, 9))
    )


def _generate_price_lookups(rng):
    def generate_timestamp_text():
        ts = _generate_timestamp(rng, _HISTORY_BOUNDARIES)
        valid = [
            str(ts),
            str(ts),
            ts.isoformat(),
            f" {ts.date()} ",
            str(OPEN_END_DT),
            "3000-01-01",
        ]
        return rng.choice([*valid, rng.choice(_INVALID_TIMESTAMPS)])

    return [
        (
            lookup_id,
            rng.choice(_NAMES),
            generate_timestamp_text(),
            _generate_timestamp(rng, _CHANGE_BOUNDARIES),
        )
        for lookup_id in range(200)
    ]


def _generate_products(rng):
    def generate_product():
        title = rng.choice(_TITLES + [None])
        product_id = rng.choice([0, None, rng.randint(1, 60)])
        return (
            product_id,
            rng.choice([1, 1, 2, 3, -4, None]),
            title,
            rng.choice(_PRICES),
        )

    return _add_duplicates(
        rng, [generate_product() for _ in range(45)], (1, 2, "Чай", 100)
    )


def _generate_kv_requests(rng):
    ops = ["insert", "get_or_create", "get_or_create", "delete", "select", "INSERT"]
    rows = [
        (
            seq,
            rng.choice(ops),
            rng.choice([*_IDS, *rng.sample(range(10, 40), 4)]),
            rng.choice(_INPUT_VALUES),
            _generate_timestamp(rng, _CHANGE_BOUNDARIES),
        )
        for seq in rng.sample(range(1, 10_000), 300)
    ]
    return _add_duplicates(rng, rows, (0, "insert", 7, "z", datetime(2025, 5, 30)))


def _generate_csv_text(rng):
    numbers = ["1", "1", "1", "2", " 3 ", "+4", "", "2147483648", "5.0", "n/a"]
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(["", "\n"]))
    buffer.write(
        rng.choice(["id,category_id,title,price\n"] * 5 + ["id;title\r\n", ""])
    )
    for _ in range(rng.choice([0, 8, 30])):
        record = [
            rng.choice(numbers),
            "1",
            rng.choice(_NAMES),
            rng.choice(numbers),
            "x",
        ]
        line_end = rng.choice(["\n", "\r\n", "\r\n\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerow(record[: rng.choice([4] * 8 + [2, 5])])
    return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])


def _generate_workbooks(rng):
    def generate_valid_rows():
        ids = [1, 2.5, -2.5, " +3 ", 1e-07, 2147483647.4, None]
        return [(rng.choice(ids), rng.choice([*_VALUES, 12.5])) for _ in range(12)]

    valid_workbook = build_workbook(*generate_valid_rows())
    invalid_rows = [
        ("", "a"),
        ("1.5", "a"),
        (2147483647.5, "a"),
        (1, "eleven long"),
        (None, None, "c"),
    ]
    return [
        valid_workbook,
        valid_workbook,
        build_workbook(
            *generate_valid_rows(), (1, "ten letter   "), header=("val", None, "note")
        ),
        build_workbook(),
        build_workbook((1, "a"), sheet="Sheet1"),
        *(
            build_workbook(*generate_valid_rows(), invalid_row)
            for invalid_row in invalid_rows
        ),
        valid_workbook[:200],
        b"id\tval\n",
        b"",
    ]


def _generate_scripts():
    def build_script(table, *values, end=";"):
        inserts = (
            f"Insert Into {table.upper()}( id,val )\n VALUES ({row})" for row in values
        )
        return (
            ";\n".join([f"create table {table} (id int, val varchar(10))", *inserts])
            + end
        )

    return [
        build_script("s.a", "1, 'eleven long'"),
        build_script(
            "s.a",
            "1, 'x ; y'",
            "-2, 'it''s'",
            "NULL, 'a\\'",
            "3, null",
            "4, ''",
            "4, ''",
        ),
        build_script("s.a", "5, 'second'"),
        build_script(
            "s.b", "6, '--\n;'", "+7, 'ten letter   '", "8, 'NULL'", "9, ''''''", end=""
        ),
        build_script("s.c", end=" ; ;\n"),
        build_script("s.c", "1, 'a'"),
        build_script("s.d", "2147483648, 'a'"),
        build_script("s.e", "1, 'a'", "2, 'b;c'")[:-4],
        build_script("s.f", "1, 'a'") + "insert into s.b (id, val) values (1, 'a')",
        build_script("s.g", "1, 'a'") + build_script("s.h"),
        "insert into s.a (id, val) values (1, 'a');",
        "",
    ]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def build_file_rows(contents):
        numbered = enumerate(contents, start=-1)
        times = [datetime(2025, 3, day, 2, 30) for day in (1, 9, 20)]
        return [
            (file_id, "same name", choice(times), content)
            for file_id, content in numbered
        ]

    def generate_lineitem():
        ship_date = choice([None, *(datetime(1998, 1, day) for day in range(1, 9))])
        rates = [0.0, 0.05, None]
        keys = choice([1, 1, 1, 2, None]), choice([1, 1, 1, 2, None])
        return (
            choice([1, 2, 3]),
            *keys,
            choice([1, 2, None]),
            choice(rates),
            choice(rates),
            ship_date,
        )

    kv_rows = [
        (choice([*_IDS, *rng.sample(range(10, 40), 8)]), choice(_VALUES))
        for _ in range(80)
    ]
    hot_lineitem = (1, 1, 1, 1, 0.0, 0.0, datetime(1998, 1, 4))
    return {
        "price_changes": _generate_price_changes(rng),
        "price_history": _generate_price_history(rng),
        "price_lookups": _generate_price_lookups(rng),
        "products": _generate_products(rng),
        "kv_rows": _add_duplicates(rng, kv_rows, (7, "a")) + [(None, None)],
        "kv_requests": _generate_kv_requests(rng),
        "sheet_rows": [
            (n, choice(_ID_TEXTS), choice(_INPUT_VALUES)) for n in range(150)
        ],
        "catalog_files": build_file_rows(
            ["", *(_generate_csv_text(rng) for _ in range(24))]
        ),
        "workbook_files": build_file_rows(_generate_workbooks(rng)),
        "sql_scripts": [
            (n, "same name", text) for n, text in enumerate(_generate_scripts())
        ],
        "lineitem": _add_duplicates(
            rng, [generate_lineitem() for _ in range(200)], hot_lineitem
        ),
    }


def write(tables: dict[str, list[tuple]], data_dir) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = (column.split() for column in ddl.split(","))
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type]) for column, sql_type in fields
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)
