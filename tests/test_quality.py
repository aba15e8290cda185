import pytest

from hearthbook.operators import lookup
from hearthbook.quality import queries, sql, suites
from hearthbook.quality.checks import (
    AcceptedValues,
    ChecksFailedError,
    Grain,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from hearthbook.quality.constraints import check_constraints
from hearthbook.sources.tables import SourceFolder
from tests.household import HOUSEHOLD_TABLES, budget, make_transaction, user
from tests.support import (
    assert_matches_sql,
    capture_plans,
    find_table_scans,
    write_sources,
)

REFERENCE_SQL = {
    queries.check_not_null: sql.MISSING_FEED_VALUES,
    queries.check_unique: sql.DUPLICATE_IDS,
    queries.check_grain: sql.DUPLICATE_INSIGHTS,
    queries.check_accepted_values: sql.UNACCEPTED_VALUES,
    queries.check_relationships: sql.MISSING_PARENTS,
    queries.mart_checks: sql.MART_CHECK_REPORT,
    queries.quality_report: sql.FULL_CHECK_REPORT,
}
# Expected checks for the sources, staging views and marts. Each line lists a column followed by its rules.
EXPECTED_CHECKS = """
users.user_id not_null unique
users.email not_null unique
users.income_band low|mid|high
categories.category_id not_null unique
categories.kind expense|income
merchants.merchant_id not_null unique
merchants.default_category_id ->categories.category_id
accounts.account_id not_null unique
accounts.user_id not_null ->users.user_id
accounts.account_type checking|savings|credit_card|investment
bank_transactions.transaction_id not_null unique
bank_transactions.account_id not_null ->accounts.account_id
bank_transactions.category_id not_null ->categories.category_id
bank_transactions.direction debit|credit
budgets.budget_id not_null unique
budgets.user_id ->users.user_id
account_balances.account_id not_null ->accounts.account_id
holdings.holding_id not_null unique
holdings.account_id ->accounts.account_id

stg_users.user_id not_null unique
stg_categories.category_id not_null unique
stg_merchants.merchant_id not_null unique
stg_accounts.account_id not_null unique
stg_accounts.user_id not_null ->stg_users.user_id
stg_transactions.transaction_id not_null unique
stg_transactions.account_id not_null ->stg_accounts.account_id
stg_transactions.category_id not_null ->stg_categories.category_id
stg_transactions.amount not_null
stg_transactions.direction debit|credit
stg_budgets.budget_id not_null unique
stg_account_balances.account_id ->stg_accounts.account_id
stg_holdings.holding_id not_null unique

dim_user.user_id not_null unique
dim_category.category_id not_null unique
monthly_spending.user_id,txn_month,group_id grain
monthly_spending.total_spend not_null
monthly_cashflow.user_id,txn_month grain
budget_variance.budget_id not_null unique
budget_variance.status over|near|under
net_worth_monthly.user_id,balance_month grain
peer_comparison.user_id,txn_month grain
user_context.user_id not_null unique
user_context.latest_month not_null
insights_view.insight_id not_null unique
"""


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_failure_counts_for_each_check_type(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "B"),
        (9, "B"),
        (9, " a"),
        (None, None),
        (None, None),
    ]
    tables = {
        "child": spark.createDataFrame(rows, "id long, kind string"),
        "parent": spark.createDataFrame([(1,), (1,), (None,)], "key long"),
    }
    expected = {
        NotNull("child", "id"): 2,
        Unique("child", "id"): 2,
        Unique("parent", "key"): 1,
        Grain("child", "id,kind"): 2,
        AcceptedValues("child", "kind", ("a", "b")): 2,
        Relationship("child", "id", "parent", "key"): 2,
        Relationship("parent", "key", "child", "id"): 0,
    }
    report = run_checks(tables, expected)
    assert {result.check: result.failures for result in report.results} == expected
    assert report.row_counts == {"child": 7, "parent": 3}
    with pytest.raises(ChecksFailedError, match="unique on parent.key: 1 failures"):
        report.raise_if_failed()


def test_suites_declare_expected_checks():
    def format_rule(check) -> str:
        if isinstance(check, Relationship):
            return f"->{check.parent}.{check.key}"
        return (
            "|".join(check.accepted)
            if isinstance(check, AcceptedValues)
            else check.name
        )

    for suite, spec in zip(
        [suites.SOURCE_CHECKS, suites.STAGING_CHECKS, suites.MART_CHECKS],
        EXPECTED_CHECKS.split("\n\n"),
    ):
        expected = [
            (target, rule)
            for target, *rules in map(str.split, spec.strip().splitlines())
            for rule in rules
        ]
        assert sorted(
            (f"{check.table}.{check.column}", format_rule(check)) for check in suite
        ) == sorted(expected)
    assert len(suites.ALL_CHECKS) == 71


def test_clean_sources_pass(spark, household_dir):
    sources = SourceFolder(spark, household_dir)
    assert run_checks(sources, suites.SOURCE_CHECKS).passed
    assert (
        queries.constraint_report(spark, sources).filter("violations = 0").count() == 36
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_violating_row_is_counted_once_per_constraint_type(
    spark, tmp_path, settings, threshold
):
    duplicate_email_user = (7, *user(3)[1:])
    null_id_user = (None, *user(8, "rich")[1:])
    invalid_rows = {
        "users": [user(1), duplicate_email_user, null_id_user],
        "categories": [(9, "Lost", 404, "expense")],
        "bank_transactions": [
            make_transaction(
                11, 404, "2026-05-01", "0.00", 404, "refund", merchant=404
            ),
            make_transaction(None, None, "2026-05-01", "1.00", None),
            make_transaction(None, 11, "2026-05-01", "1.00", 201, None),
        ],
        "budgets": [
            budget(1, 1, 1, "5.00"),
            budget(7, 1, 2, "5.00"),
            budget(3, 2, 3, "-1.00"),
        ],
    }
    tables = {
        name: rows + invalid_rows.get(name, [])
        for name, rows in HOUSEHOLD_TABLES.items()
    }
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        results = check_constraints(
            SourceFolder(spark, write_sources(tmp_path, tables))
        )
    assert {(table, rule): count for table, rule, _, count in results if count} == {
        ("users", "required"): 1,
        ("users", "key"): 4,
        ("users", "value"): 1,
        ("categories", "reference"): 1,
        ("bank_transactions", "required"): 2,
        ("bank_transactions", "reference"): 1,
        ("bank_transactions", "value"): 1,
        ("budgets", "key"): 6,
        ("budgets", "value"): 1,
    }


def test_foreign_key_check_aggregates_before_joining_large_parent_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "SMALL_TABLE_ROWS", 0)
    foreign_keys = [
        (21, 201),
        (404, 201),
        (404, 201),
        (404, 404),
        (21, 404),
        (None, 201),
    ]
    rows = [
        make_transaction(n, account, "2026-05-01", "1.00", category)
        for n, (account, category) in enumerate(foreign_keys)
    ]
    sources = SourceFolder(
        spark, write_sources(tmp_path, HOUSEHOLD_TABLES | {"bank_transactions": rows})
    )
    with capture_plans(spark) as plans:
        results = check_constraints(sources, ["bank_transactions"])
    expected = [("required", 6, 1), ("key", 6, 0), ("reference", 6, 4), ("value", 6, 0)]
    assert [result[1:] for result in results] == expected
    (plan,) = [plan for plan in plans if find_table_scans("accounts", [plan])]
    (scan,) = find_table_scans("bank_transactions", [plan])
    assert "partial_count" in plan.partition(scan)[0].rpartition("Join")[2]
