"""DuckDB SQL reference queries for the rows each model scores, used in tests. Predictions are omitted."""

from hearthbook.marts.sql import (
    BUDGET_VARIANCE,
    ENRICHED_TRANSACTIONS,
    LATEST_MONTH,
    MONTHLY_CASHFLOW,
    PURCHASES,
    STAGED_TRANSACTIONS,
)

HELD_OUT_CATEGORIES = f"""
SELECT transaction_id, category_id FROM ({STAGED_TRANSACTIONS})
QUALIFY date_diff('month', txn_month, max(txn_month) OVER ()) < 3
"""

HELD_OUT_SPEND = f"""
SELECT user_id, txn_month, total_spend, lag(total_spend) OVER timeline AS naive_spend
FROM ({MONTHLY_CASHFLOW}) WINDOW timeline AS (PARTITION BY user_id ORDER BY txn_month)
QUALIFY row_number() OVER timeline > 3 AND date_diff('month', txn_month, ({LATEST_MONTH})) < 3
"""

HELD_OUT_BUDGETS = f"""
SELECT budget_id, (
    SELECT ifnull(sum(amount), 0) FROM ({PURCHASES}) spent
    WHERE spent.user_id = budget.user_id AND spent.group_id = budget.group_id
    AND txn_month = period_month AND day(txn_date) <= 15
)::DECIMAL(22, 2) AS mid_month_spend, over_budget
FROM ({BUDGET_VARIANCE}) budget
WHERE day(period_month) = 1 AND date_diff('month', period_month, ({LATEST_MONTH})) BETWEEN 0 AND 2
"""

LATEST_TRANSACTIONS = f"""
SELECT transaction_id, user_id FROM ({ENRICHED_TRANSACTIONS}) WHERE txn_month = ({LATEST_MONTH})
"""

COMING_MONTHS = f"""
SELECT user_id, (max(txn_month) + INTERVAL 1 MONTH)::DATE AS txn_month
FROM ({MONTHLY_CASHFLOW}) GROUP BY user_id HAVING count(*) >= 3
"""
