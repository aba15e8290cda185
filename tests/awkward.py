"""Small source tables of edge-case test data. All names, text and model responses are synthetic.

Required columns are non-null and keys are unique, but nothing else is guaranteed. The data includes orphaned
foreign keys, zero and negative amounts, ties, boundary timestamps, and padded, empty or mixed-case strings.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support import parse_utc

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'a "quoted", name',
    "two\nlines\r\nand\ta tab",
    "back\\slash {x} %s",
    "Ünï 💸",
    "null",
]

CATEGORIES = [
    (1, "Eating", None, "expense"),
    (2, "Retail", None, "expense"),
    (3, "Retail", None, "expense"),
    (4, 'Odd "group"\n\\ é', None, "expense"),
    (5, "Earnings", None, "income"),
    (6, "", None, "expense"),
    (11, "Cafés", 1, "expense"),
    (12, "Leisure", 1, "income"),
    (21, "Gadgets", 2, "expense"),
    (22, "Third level", 21, "expense"),
    (23, "Lost parent", 999, "expense"),
    (24, "Shouting", 2, "EXPENSE"),
    (25, "Own parent", 25, "expense"),
    (51, "Wages", 5, "income"),
]
MERCHANTS = [
    (n, EDGE_CASE_STRINGS[n % 7], [11, 11, 21, 1, 999, 22][n % 6]) for n in range(1, 10)
]

FEED_TIMES = [
    "2025-12-31T23:59:59Z",
    "2025-12-31T23:30:00-05:00",
    "2025-03-09T02:30:00",
    "2024-02-29T00:00:00+18:00",
    "2025-06-01T00:00:00-00:00",
    "2025-02-29T00:00:00Z",
    "2025-01-01T24:00:00Z",
    "2025-01-01T23:59:60Z",
    "2025-01-01T00:00:00+18:01",
    "2025-01-01T00:00:00+05:60",
    "2025-01-01T00:00:00+0500",
    "2025-01-01T00:00:00.5Z",
    "2025-01-01 00:00:00",
    "2025-1-1T00:00:00Z",
    "2025-01-01T00:00:00z",
    "2025-01-01T00:00:00Z\n",
    " 2025-01-01T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2025-13-01T00:00:00",
    "",
    None,
]
FEED_AMOUNTS = [
    *[
        "7.125",
        "540",
        "0.005",
        "9999999999.994",
        "0" * 50 + "1.5",
        "1." + "4" + "9" * 60,
        "2.00499999",
    ],
    *[
        "0.0049",
        "9999999999.995",
        "9" * 50,
        "0",
        "-5",
        "+5",
        "1e3",
        "5.",
        ".5",
        "1,000",
        " 5",
        "5\n",
        "٥",
        "NaN",
    ],
    *["", None],
]
REPLY_TEXTS = [
    json.dumps({"title": 'A "title" 🌱', "body": " two\nlines "}),
    '\n {"body": "", "title": "", "extra": {"title": 1}}\t\r',
    '{"title": 1, "title": "the last counts", "body": "b"}',
    '{"title": "t", "title": null, "body": "b"}',
    '{"title": "7", "body": "\\u00e9\\/"}',
    '{"title": 7, "body": "b"}',
    '{"title": "t", "body": ["b"]}',
    '{"Title": "t", "Body": "b"}',
    '{"title": "t"}',
    '[{"title": "t", "body": "b"}]',
    "null",
    '"text"',
    '{"title": "t", "body": "b"} and more',
    '{"title": "t", "body": "b"}, {"title": "t", "body": "b"}',
    '{"title": "t", "body": "b"}, "x"]',
    "{'title': 't', 'body': 'b'}",
    '```json\n{"title": "t", "body": "b"}\n```',
    '{"title": "t", "body": "cut o',
    " \x1c An answer. \n",
    " ",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    accounts = _generate_accounts(rng)
    account_ids = [account[0] for account in accounts]
    return {
        "users": _generate_users(rng),
        "categories": CATEGORIES,
        "merchants": MERCHANTS,
        "accounts": accounts,
        "bank_transactions": _generate_transactions(rng, account_ids),
        "budgets": _generate_budgets(rng),
        "account_balances": _generate_balances(rng, account_ids),
        "holdings": _generate_holdings(rng, account_ids),
        "insights": _generate_insights(rng),
        "transaction_feed": _generate_feed(rng, account_ids),
        "model_calls": _generate_model_calls(rng),
        "spans": _generate_spans(rng),
    }


def _month_start(months_back: int) -> date:
    """Return the first day of the month ``months_back`` months before December 2025."""
    year, month = divmod(2025 * 12 + 11 - months_back, 12)
    return date(year, month + 1, 1)


def _sample_with_outliers(
    rng: Random, default: object, outliers: list, outlier_rate: float = 0.1
) -> object:
    return rng.choice(outliers) if rng.random() < outlier_rate else default


def _random_amount(rng: Random) -> Decimal:
    typical_amount = rng.choice(
        ["10.00", "45.00", "50.00", "57.50", f"{rng.randint(1, 20_000) / 100:.2f}"]
    )
    return Decimal(
        _sample_with_outliers(
            rng, typical_amount, ["0.00", "-12.34", "0.01", "9999999999.99"], 0.03
        )
    )


def _generate_users(rng: Random) -> list[tuple]:
    return [
        (
            user_id,
            rng.choice(EDGE_CASE_STRINGS),
            f"user{user_id % 23}@mail.example",
            "Veldoria",
            rng.choice(["18-25", "18-25", "56+", "old"]),
            rng.choice(["low", "mid", "mid", "Mid ", "high"]),
            rng.choice(["employed", "retired", "Student", ""]),
            date(2020, 1, 1),
            parse_utc("2020-01-01T10:00:00.000001"),
        )
        for user_id in range(-1, 27)
    ]


def _generate_accounts(rng: Random) -> list[tuple]:
    account_types = [
        "checking",
        "checking",
        "savings",
        "credit_card",
        "investment",
        "Checking",
    ]
    user_ids = [*range(-1, 23), 6, 6, 7, 8, 9, 404]
    return [
        (
            100 + n,
            user_id,
            rng.choice(account_types),
            rng.choice(EDGE_CASE_STRINGS),
            "USD",
            date(2021, 1, 1),
            n % 5 > 0,
        )
        for n, user_id in enumerate(user_ids)
    ]


def _generate_transactions(rng: Random, account_ids: list[int]) -> list[tuple]:
    rows = []

    def add_transaction(
        account_id,
        txn_ts,
        amount,
        direction="debit",
        category_id=11,
        merchant_id=1,
        currency="USD",
    ):
        description = rng.choice([None, *EDGE_CASE_STRINGS])
        rows.append(
            (
                len(rows) - 5,
                account_id,
                txn_ts,
                amount,
                direction,
                category_id,
                merchant_id,
                description,
                currency,
            )
        )

    for _ in range(2_400):
        account_id = _sample_with_outliers(
            rng, rng.choice([*account_ids[:-8], *account_ids[-6:], 999]), [107], 0.33
        )
        inactive_months = account_id % 4 if account_id % 3 == 0 else 0
        start = parse_utc(
            _month_start(
                inactive_months
                + _sample_with_outliers(rng, rng.randrange(9), [23, 24, 30])
            ).isoformat()
        )
        offset = _sample_with_outliers(
            rng, rng.randrange(28 * 86_400) * 10**6, [0, -1, 15 * 86_400 * 10**6]
        )
        add_transaction(
            account_id,
            start + timedelta(microseconds=offset),
            _random_amount(rng),
            _sample_with_outliers(
                rng, rng.choice(["debit"] * 4 + ["credit"]), ["Debit", ""], 0.03
            ),
            rng.choice([1, 11, 11, 999, *[category[0] for category in CATEGORIES]]),
            rng.choice([None, 77, *range(1, 9)]),
        )
    for seconds in [0, 0, 300, 600, 901, 1_000, 5_000, 5_300.000001, 5_299]:
        txn_ts = parse_utc("2025-10-31T23:52:00") + timedelta(seconds=seconds)
        add_transaction(
            107, txn_ts, Decimal("9.99"), currency="usd" if seconds == 5_299 else "USD"
        )
    for months_back, amount in enumerate(
        ["20", "20", "20", "12.11", "11", "10", "10", "10.5", "10.5"]
    ):
        add_transaction(
            104,
            parse_utc(_month_start(months_back).isoformat()),
            Decimal(amount),
            merchant_id=9,
        )
    add_transaction(
        122, parse_utc("2025-12-05T00:00:00"), Decimal("5.00"), direction="credit"
    )
    rng.shuffle(rows)
    return rows


def _generate_budgets(rng: Random) -> list[tuple]:
    keys = [
        (
            user_id,
            category_id,
            _month_start(months_back)
            + timedelta(days=_sample_with_outliers(rng, 0, [14], 0.05)),
        )
        for user_id in [-1, 1, 2, 3, 6, 7, 8, 9, 25, 404]
        for category_id in [1, 2, 3, 4, 11, 21, 999]
        for months_back in range(-1, 8)
        if rng.random() < 0.85
    ]
    limits = ["10.00", "45.00", "50.00", "50.00", "200.00", "0.01", "0.00", "-5.00"]
    return [(n, *key, Decimal(rng.choice(limits)), "USD") for n, key in enumerate(keys)]


def _generate_balances(rng: Random, account_ids: list[int]) -> list[tuple]:
    return [
        (
            account_id,
            _month_start(months_back) - timedelta(days=days),
            _random_amount(rng) * rng.choice([1, 9, -1]),
        )
        for account_id in [*account_ids[2:], 999]
        for months_back in range(
            -1 + (account_id % 7 == 0) * 8, 3 if account_id % 5 == 0 else 27
        )
        for days in [1, 12]
        if rng.random() < (0.8 if days == 1 else 0.1)
    ]


def _generate_holdings(rng: Random, account_ids: list[int]) -> list[tuple]:
    return [
        (
            n - 20,
            rng.choice([*account_ids, 999]),
            rng.choice(["AAA", "aaa", "BBB"]),
            rng.choice(["equity", "etf", "Equity"]),
            Decimal(rng.choice(["0", "-1", "3", "0.000007", "12.345678"])),
            rng.choice([Decimal("0.00"), _random_amount(rng), _random_amount(rng)]),
            rng.choice(
                [
                    Decimal("0.00"),
                    -_random_amount(rng),
                    _random_amount(rng),
                    _random_amount(rng),
                ]
            ),
            _month_start(rng.randrange(-1, 3))
            - timedelta(days=_sample_with_outliers(rng, 1, [9])),
        )
        for n in range(240)
    ]


def _generate_insights(rng: Random) -> list[tuple]:
    return [
        (
            3 * n,
            rng.choice([404, *range(12)]),
            rng.choice(["monthly", "anomaly", "recommendation", "Monthly"]),
            rng.choice([None, _month_start(0), _month_start(1), date(2025, 12, 15)]),
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice(
                [
                    "You spent $57.50 on Eating.",
                    "That is 12% more, or $1,000.",
                    "$" + "9" * 60,
                    "",
                ]
            ),
            "made-up",
            parse_utc(f"2025-12-0{rng.randint(1, 3)}T00:00:00"),
        )
        for n in range(80)
    ]


def _generate_feed(rng: Random, account_ids: list[int]) -> list[tuple]:
    edge_cases = [(timestamp, "1") for timestamp in FEED_TIMES] + [
        (FEED_TIMES[0], amount) for amount in FEED_AMOUNTS
    ]
    valid_cases = [
        (rng.choice(FEED_TIMES[:5]), rng.choice(FEED_AMOUNTS[:7])) for _ in range(260)
    ]
    rows = [
        (
            n,
            parse_utc(
                f"2026-01-0{rng.randint(1, 3)}T{rng.choice(['00:00:00', '23:59:59'])}"
            ),
            _sample_with_outliers(
                rng,
                rng.choice([rng.randrange(60), 9_000 + rng.randrange(40)]),
                [None],
                0.03,
            ),
            _sample_with_outliers(rng, rng.choice(account_ids), [None, 999, 0], 0.05),
            timestamp,
            amount,
            _sample_with_outliers(
                rng,
                rng.choice(["debit", "debit", "credit"]),
                [None, "DEBIT", "debit ", ""],
                0.05,
            ),
            _sample_with_outliers(rng, rng.choice(CATEGORIES)[0], [None, 999], 0.05),
            _sample_with_outliers(rng, rng.randint(1, 9), [None, None, 77]),
            rng.choice([None, *EDGE_CASE_STRINGS]),
            _sample_with_outliers(
                rng, rng.choice([None, "USD"]), ["💶💶💶", "us ", "US", "EURO", ""]
            ),
        )
        for n, (timestamp, amount) in enumerate(edge_cases + valid_cases)
    ]
    return rows + rng.choices(rows, k=60)


def _generate_model_calls(rng: Random) -> list[tuple]:
    questions = [
        None,
        "",
        "  ",
        "💸" * 2_000,
        "x" * 2_001,
        *EDGE_CASE_STRINGS,
        "What about {facts} and {question}?",
    ]
    rows = []
    for n, text in enumerate(REPLY_TEXTS * 10):
        is_first_pass = n < len(REPLY_TEXTS)
        block = {"block_type": "text", "text": text}
        extra_blocks = [
            {"block_type": block_type, "text": " more "}
            for block_type in ["thinking", "Text", None, "text"]
        ]
        rows.append(
            (
                n,
                parse_utc("2025-12-01T23:59:59") + timedelta(seconds=rng.randrange(2)),
                (
                    "monthly"
                    if is_first_pass
                    else rng.choice(
                        ["anomaly", "recommendation", "chat", "chat", "Chat"]
                    )
                ),
                _sample_with_outliers(
                    rng, rng.randrange(1, 27), [None, 0, -1, 404], 0.2
                ),
                rng.choice(questions),
                (
                    200
                    if is_first_pass
                    else _sample_with_outliers(rng, 200, [None, 429, 503], 0.2)
                ),
                rng.choice(["small", "small", "large", None]),
                (
                    [block]
                    if is_first_pass
                    else _sample_with_outliers(
                        rng,
                        [*extra_blocks[:3], None, block, extra_blocks[3]],
                        [None, []],
                    )
                ),
                rng.choice(
                    [
                        None,
                        *[
                            {"input_tokens": 2**31 - 1, "output_tokens": k}
                            for k in (None, 9)
                        ],
                    ]
                ),
                rng.choice([None, "", "end_turn"]),
            )
        )
    return rows + rng.choices(rows, k=30)


def _generate_spans(rng: Random) -> list[tuple]:
    links = [("deep", f"d{n}", f"d{n - 1}" if n else None) for n in range(70)]
    links += [("wide", f"w{n}", "w0" if n else None) for n in range(150)]
    links += [
        ("loop", "a", "b"),
        ("loop", "b", "a"),
        ("loop", "c", "a"),
        ("loop", "self", "self"),
    ]
    links += [
        ("loop", "x", "y"),
        ("loop", "y", "z"),
        ("loop", "z", "x"),
        ("loop", "root", None),
    ]
    links += [("blank", "", None), ("blank", "child", ""), ("blank", "CHILD", "Child")]
    for trace_index in range(30):
        for n in range(rng.randint(1, 9)):
            parent_span_id = f"s{rng.randrange(n)}" if n else None
            links.append(
                (
                    f"t{trace_index}",
                    f"s{n}",
                    _sample_with_outliers(rng, parent_span_id, [None, "lost"], 0.15),
                )
            )
    edge_case_durations = [
        None,
        -1.0,
        float("nan"),
        float("inf"),
        0.0,
        2.0,
        50.0,
        50.0,
        15_000.0,
        99_999.0,
    ]
    rows = [
        (
            span_id,
            trace_id,
            parent_span_id,
            parse_utc("2025-12-31T23:50:00")
            + timedelta(seconds=30 * rng.randrange(40) - rng.choice([0, 1e-6])),
            rng.choice(["gateway", "gateway", "Gateway", "é", ""]),
            rng.choice(["GET /a", "GET /a ", "SELECT"]),
            rng.choice(
                [
                    "SPAN_KIND_SERVER",
                    "SPAN_KIND_SERVER",
                    "SPAN_KIND_CLIENT",
                    "span_kind_server",
                ]
            ),
            rng.choice(["STATUS_CODE_OK", "STATUS_CODE_UNSET", "STATUS_CODE_ERROR"]),
            _sample_with_outliers(rng, rng.expovariate(0.01), edge_case_durations, 0.4),
            parse_utc("2026-01-01T00:00:00") + timedelta(minutes=rng.randrange(90)),
        )
        for trace_id, span_id, parent_span_id in links
    ]
    return rows + rng.choices(rows, k=50)
