"""Small adversarial tables with ties, boundary values and malformed text. All data is synthetic.

Values are drawn from small pools so that edge cases occur often: equal timestamps, ids at edit
distance 1, and delays exactly at the tolerance. One hot key accounts for about a third of the rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product
from random import Random

from twinledger.model import BILLING, INTERNAL
from twinledger.sources.lookups import DEFAULT_ENTRIES

HOT_KEY_ID = "GUEST"
# U+FF21 sorts before U+1F600 by code point, but after it in UTF-16.
EDGE_CASE_IDS = (
    None,
    "",
    " ",
    "é",
    "e\u0301",
    "\uff21",
    "😀",
    "😀😀😀😀😀",
    "TOOLONG",
    "a,b",
    "NULL",
)
PAIRED_IDS = tuple(f"U{number:03d}{suffix}" for number in range(40) for suffix in "A7")
SIMILAR_IDS = tuple(
    "".join(chars) for length in (2, 3) for chars in product("AB😀Z", repeat=length)
)
APP_ONLY_IDS = (*SIMILAR_IDS[::2], "MX1", "MX2", "mx2", "MX3", "ß1", "CUS_CUS_Q")
BILLING_ONLY_IDS = (
    *SIMILAR_IDS[1::2],
    "cus_mx1",
    "\xa0MX1 ",
    "Mx2",
    "\ufeffMX3",
    "SS1",
    "cus_",
)

EDGE_CASE_VALUES = (
    None,
    "",
    " ",
    "\u2003",
    "Active",
    "active ",
    "paused",
    "\uff21",
    "😀",
    "x" * 3000,
)
EDGE_CASE_TIMESTAMPS = (
    *(
        None,
        None,
        None,
        "",
        "soon",
        "45361",
        "10/03/2024",
        "2024-3-10",
        "2024-02-30",
        "2023-02-29",
    ),
    *(
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "2024-03-10 10:00",
        "2024-03-10T10:00:00Z",
    ),
    *(" 2024-03-10", "2024-03-10\n", "2024-03-10 10:00:00.1234567", "2024-03-1\uff10"),
    *(
        "1899-12-31",
        "0001-01-01",
        "1900-01-01",
        "9999-12-31",
        "9999-12-31 23:59:59.999999",
    ),
)
# Boundary values for the double-write gap, the tolerance and one day.
OFFSET_SECONDS = (
    0,
    0,
    0,
    1e-6,
    1,
    10,
    10.000001,
    60,
    3600,
    7199.999999,
    7200,
    7200.000001,
    7200.5,
    86400,
)
# The first falls in New York's DST gap; the second corresponds to midnight UTC.
BASE_TIMESTAMPS = (
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 8),
    datetime(2023, 12, 31, 23),
    datetime(2025, 7, 1),
)
CDC_BASE_TIMESTAMPS = tuple(
    datetime(2025, 7, 30, 22) + timedelta(hours=13 * step) for step in range(6)
)

CSV_FIELDS = (
    *(
        "",
        "NA",
        '"NA"',
        " NA",
        "null",
        "None",
        '""',
        '""""',
        '"a,b"',
        '"say ""hi"""',
        "\\",
        "#1",
    ),
    *(
        "TRUE",
        "false",
        "-7",
        "+0012",
        "1234567890123456789",
        "1.5",
        "1.",
        "😀",
        "a\r\nb",
        "\t",
    ),
)
MALFORMED_LINES = (
    "",
    " ",
    "a;b;c",
    'a"b,c',
    '"open,b',
    '"a"b,c',
    ' "a",b',
    ",,,,,,,,,,,,",
)
HEADERS = (
    ("internal_subscriptions", ",".join(INTERNAL.columns)),
    (
        "\u3000Internal \xa0Subscriptions",
        '\ufeffUser ID,"plan", STATUS ,start\xa0date,end_date,last_updated*',
    ),
    ("internal_subscriptions", "last_updated,user_id,status,Extra,"),
    ("internal_subscriptions", "user_id,plan,Plan!,x,X"),
    ("internal_subscriptions", 'user_id,pl"an'),
    ("BILLING_SUBSCRIPTIONS?", ",".join(BILLING.columns)),
    ("billing_subscriptions", "user_id,plan,status,current_period_start"),
    ("2025 Promo/Codes%", 'Code,% Off,"Notes, ""free""",dw_id,line_id,\u212a'),
    ("", ""),
    ("numbers", "flag,whole,real,nothing"),
    ("Read me", "Topic,Remark"),
)


def generate_adversarial_tables(seed: int = 0, num_rows: int = 400) -> dict[str, list]:
    """Generate rows for every input table, about ``num_rows`` for each large table."""
    rng = Random(seed)
    files = [
        (file_id, sheet, BASE_TIMESTAMPS[0], header)
        for file_id, (sheet, header) in enumerate(HEADERS)
    ]
    return {
        INTERNAL.export: _with_duplicates(
            rng, [_random_app_row(rng) for _ in range(num_rows)]
        ),
        BILLING.export: _with_duplicates(
            rng, [_random_billing_row(rng) for _ in range(num_rows)]
        ),
        INTERNAL.feed: _generate_change_feed(
            rng, [_random_app_row(rng) for _ in range(num_rows)]
        ),
        BILLING.feed: _generate_change_feed(
            rng, [_random_billing_row(rng) for _ in range(num_rows)]
        ),
        "export_files": files,
        "export_lines": [(3 * i - 9, *_random_csv_line(rng)) for i in range(num_rows)],
        "match_reviews": [
            (
                review_id,
                *map(rng.choice, (APP_ONLY_IDS, BILLING_ONLY_IDS, (True, False, None))),
            )
            for review_id in range(-5, num_rows // 4)
        ],
        "plan_mapping": [
            *DEFAULT_ENTRIES["plan_mapping"],
            ("", "😀"),
            (' "Pro", yearly\\', "NULL"),
        ],
        "status_mapping": [*DEFAULT_ENTRIES["status_mapping"], ("paused", "ON\nHOLD ")],
        "user_dq_issue_category": DEFAULT_ENTRIES["user_dq_issue_category"][1:],
    }


def _id(rng: Random, source_only_ids: tuple[str, ...]) -> str | None:
    pools = rng.choices(
        [(HOT_KEY_ID,), PAIRED_IDS, source_only_ids, EDGE_CASE_IDS], [34, 44, 16, 6]
    )
    return rng.choice(pools[0])


def _value(rng: Random, valid_values: tuple[str, ...]) -> str | None:
    return rng.choice(
        EDGE_CASE_VALUES if rng.random() < 0.1 else valid_values[:1] * 2 + valid_values
    )


def _random_timestamp(rng: Random, base_timestamps: tuple[datetime, ...]) -> datetime:
    base = rng.choice(base_timestamps)
    sign = rng.choice((1, 1, -1))
    return base + sign * timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _random_timestamp_string(rng: Random, offset_days: int = 0) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    timestamp = _random_timestamp(
        rng, BASE_TIMESTAMPS[:2] * 3 + BASE_TIMESTAMPS
    ) + timedelta(days=offset_days)
    return rng.choice(
        (str(timestamp), str(timestamp), timestamp.isoformat(), str(timestamp.date()))
    )


def _random_app_row(rng: Random) -> dict:
    values = (
        _id(rng, APP_ONLY_IDS),
        _value(rng, INTERNAL.plans),
        _value(rng, INTERNAL.statuses),
        rng.choice(("2024-03-10", "2024-03-10", _random_timestamp_string(rng))),
        rng.choice((None, None, None, "9999-12-31", _random_timestamp_string(rng, 30))),
        _random_timestamp_string(rng),
    )
    return dict(zip(INTERNAL.columns, values, strict=True))


def _random_billing_row(rng: Random) -> dict:
    values = (
        _id(rng, BILLING_ONLY_IDS),
        _value(rng, BILLING.plans),
        _value(rng, BILLING.statuses),
        _random_timestamp_string(rng),
        _random_timestamp_string(rng, rng.choice((0, 0, 30, 400))),
        rng.choice((None, None, _random_timestamp_string(rng, 30))),
    )
    return dict(zip(BILLING.columns, values, strict=True))


def _with_duplicates(rng: Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(all_rows)
    return all_rows


def _generate_change_feed(rng: Random, records: list[dict]) -> list[dict]:
    change_ids = rng.sample(range(-len(records), len(records)), len(records))
    changes = []
    for change_id, record in zip(change_ids, records, strict=True):
        changed_at = _random_timestamp(rng, CDC_BASE_TIMESTAMPS)
        lag = timedelta(seconds=rng.choice((*OFFSET_SECONDS, -5, 40 * 86400)))
        timestamps = {"changed_at": changed_at, "received_at": changed_at + lag}
        extra_fields = {
            "note": rng.choice(EDGE_CASE_VALUES),
            "is_deleted": rng.random() < 0.12,
        }
        changes.append({"change_id": change_id, **record, **timestamps, **extra_fields})
    return _with_duplicates(rng, changes)


def _random_csv_line(rng: Random) -> tuple[int, str]:
    # The last file gets no lines, and file id 99 has no matching row in export_files.
    file_id = rng.choice((0, 0, 0, 5, 5, 5, *range(len(HEADERS) - 1), 99))
    if rng.random() < 0.1:
        return file_id, rng.choice(MALFORMED_LINES)
    if file_id in (0, 1, 5):
        record = _random_billing_row(rng) if file_id == 5 else _random_app_row(rng)
        return file_id, ",".join(
            "" if value is None else f'"{value}"' for value in record.values()
        )
    if file_id == 9:
        choices = (
            ("TRUE", "false"),
            ("-7", "+0012", "NA"),
            ("1.5", "1234567890123456789"),
            ("",),
        )
        return file_id, ",".join(map(rng.choice, choices))
    num_fields = {6: 4, 7: 6, 8: 1}.get(file_id, 5)
    return file_id, ",".join(rng.choices(CSV_FIELDS, k=num_fields))
