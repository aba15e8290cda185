"""Test data for five synthetic users, small enough to verify by hand. All tables pass the validation rules."""

from datetime import date
from decimal import Decimal

from tests.support import parse_utc

MAY = date(2026, 5, 1)


def user(user_id: int, income_band: str = "mid") -> tuple:
    signup_ts = parse_utc("2020-01-01T00:00:00")
    name = f"User {user_id}"
    email = f"u{user_id}@mail.example"
    return (
        user_id,
        name,
        email,
        "Veldoria",
        "26-35",
        income_band,
        "employed",
        signup_ts.date(),
        signup_ts,
    )


def make_account(
    account_id: int, user_id: int, account_type: str = "checking", active: bool = True
) -> tuple:
    return (account_id, user_id, account_type, "Bank", "USD", date(2020, 1, 1), active)


def make_transaction(
    txn_id,
    account_id,
    time,
    amount,
    category_id,
    direction="debit",
    merchant=None,
    line=None,
):
    return (
        txn_id,
        account_id,
        parse_utc(time),
        Decimal(amount),
        direction,
        category_id,
        merchant,
        line,
        "USD",
    )


def make_delivery(
    feed_id,
    received_at,
    txn_id,
    account_id,
    time,
    amount,
    category_id,
    direction="debit",
) -> tuple:
    return (
        feed_id,
        parse_utc(received_at),
        txn_id,
        account_id,
        time,
        amount,
        direction,
        category_id,
        None,
        None,
        None,
    )


def budget(
    budget_id: int, user_id: int, category_id: int, limit: str, month: date = MAY
) -> tuple:
    return (budget_id, user_id, category_id, month, Decimal(limit), "USD")


def span(
    trace_id,
    span_id,
    parent_span_id,
    duration=1.0,
    time="2026-05-01T00:00:00",
    service="api",
    failed=False,
):
    status = "STATUS_CODE_ERROR" if failed else "STATUS_CODE_OK"
    name = f"op {span_id}"
    return (
        span_id,
        trace_id,
        parent_span_id,
        parse_utc(time),
        service,
        name,
        "SPAN_KIND_SERVER",
        status,
        duration,
        parse_utc(time),
    )


_MONTH_ENDS = [
    "2025-11-30",
    "2025-12-31",
    "2026-01-31",
    "2026-02-28",
    "2026-03-31",
    "2026-04-30",
    "2026-05-31",
]

HOUSEHOLD_TABLES = {
    "users": [user(1), user(2), user(3, "low"), user(4, "high"), user(5, "high")],
    "categories": [
        (1, "Housing", None, "expense"),
        (2, "Food", None, "expense"),
        (3, "Transport", None, "expense"),
        (50, "Income", None, "income"),
        (101, "Rent", 1, "expense"),
        (201, "Groceries", 2, "expense"),
        (5001, "Salary", 50, "income"),
    ],
    "merchants": [(1, "Corner shop", 201)],
    "accounts": [
        make_account(11, 1),
        make_account(12, 1, "credit_card", active=False),
        make_account(21, 2),
        make_account(31, 3),
        make_account(41, 4),
    ],
    "bank_transactions": [
        make_transaction(1, 11, "2026-04-30T23:59:59", "100.00", 201),
        make_transaction(2, 11, "2026-05-01T00:00:00", "1000.00", 5001, "credit"),
        make_transaction(3, 11, "2026-05-02", "90.00", 101),
        make_transaction(4, 12, "2026-05-03", "60.00", 201),
        make_transaction(5, 12, "2026-05-04", "30.00", 2),
        make_transaction(6, 12, "2026-05-05", "25.00", 201, "credit"),
        make_transaction(7, 21, "2026-05-06", "57.50", 201),
        make_transaction(8, 21, "2026-05-07", "100.01", 101),
        make_transaction(9, 31, "2026-03-10", "40.00", 201),
        make_transaction(10, 41, "2026-05-08", "10.00", 5001),
    ],
    "budgets": [
        budget(1, 1, 1, "90.00"),
        budget(2, 1, 2, "100.00"),
        budget(3, 1, 3, "50.00"),
        budget(4, 2, 2, "200.00"),
        budget(5, 2, 1, "100.00"),
        budget(6, 2, 201, "10.00"),
    ],
    "account_balances": [
        *[
            (11, date.fromisoformat(day), Decimal(100 * n))
            for n, day in enumerate(_MONTH_ENDS, 1)
        ],
        (12, date(2026, 5, 31), Decimal(-50)),
        (21, date(2026, 5, 31), Decimal(10)),
    ],
    "holdings": [
        (1, 41, "AAA", "etf", Decimal(2), Decimal(100), Decimal(110), date(2026, 4, 30))
    ],
    "insights": [
        (
            7,
            1,
            "monthly",
            MAY,
            "Earlier",
            "An earlier insight.",
            "made-up",
            parse_utc("2026-05-20"),
        )
    ],
}
