"""Schemas for all input tables and accepted values for their enum columns."""

from collections.abc import Iterable

SCHEMAS: dict[str, dict[str, str]] = {
    "users": {
        "user_id": "bigint",
        "full_name": "string",
        "email": "string",
        "country": "string",
        "age_band": "string",
        "income_band": "string",
        "employment_status": "string",
        "signup_date": "date",
        "created_at": "timestamp",
    },
    "categories": {
        "category_id": "bigint",
        "name": "string",
        "parent_category_id": "bigint",
        "kind": "string",
    },
    "merchants": {
        "merchant_id": "bigint",
        "name": "string",
        "default_category_id": "bigint",
    },
    "accounts": {
        "account_id": "bigint",
        "user_id": "bigint",
        "account_type": "string",
        "institution": "string",
        "currency": "string",
        "opened_at": "date",
        "is_active": "boolean",
    },
    "bank_transactions": {
        "transaction_id": "bigint",
        "account_id": "bigint",
        "txn_ts": "timestamp",
        "amount": "decimal(12,2)",
        "direction": "string",
        "category_id": "bigint",
        "merchant_id": "bigint",
        "description": "string",
        "currency": "string",
    },
    "budgets": {
        "budget_id": "bigint",
        "user_id": "bigint",
        "category_id": "bigint",
        "period_month": "date",
        "limit_amount": "decimal(12,2)",
        "currency": "string",
    },
    "account_balances": {
        "account_id": "bigint",
        "as_of_date": "date",
        "balance": "decimal(14,2)",
    },
    "holdings": {
        "holding_id": "bigint",
        "account_id": "bigint",
        "symbol": "string",
        "asset_class": "string",
        "quantity": "decimal(18,6)",
        "cost_basis": "decimal(14,2)",
        "market_value": "decimal(14,2)",
        "as_of_date": "date",
    },
    "insights": {
        "insight_id": "bigint",
        "user_id": "bigint",
        "insight_type": "string",
        "period_month": "date",
        "title": "string",
        "body": "string",
        "model": "string",
        "created_at": "timestamp",
    },
    "transaction_feed": {
        "feed_id": "bigint",
        "received_at": "timestamp",
        "transaction_id": "bigint",
        "account_id": "bigint",
        "txn_ts": "string",
        "amount": "string",
        "direction": "string",
        "category_id": "bigint",
        "merchant_id": "bigint",
        "description": "string",
        "currency": "string",
    },
    "model_calls": {
        "call_id": "bigint",
        "requested_at": "timestamp",
        "call_type": "string",
        "user_id": "bigint",
        "question": "string",
        "http_status": "int",
        "model": "string",
        "blocks": "array<struct<block_type:string,text:string>>",
        "token_usage": "struct<input_tokens:int,output_tokens:int>",
        "stop_reason": "string",
    },
    "spans": {
        "span_id": "string",
        "trace_id": "string",
        "parent_span_id": "string",
        "ts": "timestamp",
        "service_name": "string",
        "span_name": "string",
        "span_kind": "string",
        "status_code": "string",
        "duration_ms": "double",
        "exported_at": "timestamp",
    },
}
SCHEMAS["insight_drafts"] = SCHEMAS["insights"]

TAXONOMY_TABLES = ("categories", "merchants")
OPERATIONAL_TABLES = (
    "users",
    "accounts",
    "bank_transactions",
    "budgets",
    "account_balances",
    "holdings",
)
CORE_TABLES = TAXONOMY_TABLES + OPERATIONAL_TABLES

# Accepted values for each enum column.
AGE_BANDS = ("18-25", "26-35", "36-45", "46-55", "56+")
INCOME_BANDS = ("low", "mid", "high")
EMPLOYMENT_STATUSES = ("employed", "self_employed", "student", "retired")
CATEGORY_KINDS = ("expense", "income")
ACCOUNT_TYPES = ("checking", "savings", "credit_card", "investment")
DIRECTIONS = ("debit", "credit")
ASSET_CLASSES = ("equity", "etf", "crypto", "bond", "cash")
INSIGHT_TYPES = ("monthly", "anomaly", "recommendation")

DEFAULT_CURRENCY = "USD"


def schema_ddl(table: str, columns: Iterable[str] | None = None) -> str:
    """Return the table's schema as a DDL string, optionally limited to the given columns."""
    column_types = SCHEMAS[table]
    return ", ".join(f"{name} {column_types[name]}" for name in columns or column_types)
