"""DuckDB SQL reference implementations of the ledger queries, used by the tests to verify their results."""

from hearthbook.marts.sql import LATEST_MONTH, MONTHLY_CASHFLOW, STAGED_TRANSACTIONS

PORTFOLIO_BALANCES = """
SELECT account_id, as_of_date, count(*) AS positions,
       greatest(sum(market_value), 0.01)::DECIMAL(22, 2) AS balance
FROM holdings GROUP BY ALL
"""

_ACCOUNT_MONTHS = f"""
WITH grid AS (
    SELECT account_id, account_type, unnest(range(24)) AS step,
           (SELECT max(txn_month) - INTERVAL 23 MONTH FROM ({STAGED_TRANSACTIONS}))::DATE AS first_month
    FROM accounts
)
SELECT grid.account_id, account_type, step, last_day(first_month + to_months(step::INT)) AS as_of_date,
       ifnull(earlier.balance, 0) AS opening,
       ifnull(sum(amount) FILTER (direction = 'credit'), 0) AS credits,
       ifnull(sum(amount) FILTER (direction = 'debit'), 0) AS debits
FROM grid
ASOF LEFT JOIN account_balances earlier
    ON grid.account_id = earlier.account_id AND first_month > earlier.as_of_date
LEFT JOIN ({STAGED_TRANSACTIONS}) posted
    ON posted.account_id = grid.account_id AND txn_month = first_month + to_months(step::INT)
WHERE first_month IS NOT NULL
GROUP BY ALL
"""

RUNNING_BALANCES = f"""
WITH RECURSIVE month AS MATERIALIZED (
    SELECT *, (credits - debits)::DECIMAL(22, 2) AS net_flow
    FROM ({_ACCOUNT_MONTHS}) WHERE account_type = 'checking'
),
rolled AS (
    SELECT account_id, step, greatest(opening + net_flow, 50)::DECIMAL(22, 2) AS balance
    FROM month WHERE step = 0
    UNION ALL
    SELECT month.account_id, month.step, greatest(balance + net_flow, 50)
    FROM rolled JOIN month ON month.account_id = rolled.account_id AND month.step = rolled.step + 1
)
SELECT account_id, as_of_date, net_flow, balance FROM month JOIN rolled USING (account_id, step)
"""

BALANCE_SNAPSHOTS = f"""
SELECT account_id, as_of_date, account_type, amount::DECIMAL(22, 2) AS balance
FROM (
    SELECT account_id, as_of_date, account_type,
           CASE account_type
               WHEN 'checking' THEN rolled.balance
               WHEN 'savings'
                   THEN greatest(opening + sum(credits) OVER (PARTITION BY account_id ORDER BY step), 0.01)
               WHEN 'credit_card' THEN -greatest(debits, 0.01)
               WHEN 'investment' THEN held.balance
           END AS amount
    FROM ({_ACCOUNT_MONTHS})
    LEFT JOIN ({RUNNING_BALANCES}) rolled USING (account_id, as_of_date)
    LEFT JOIN ({PORTFOLIO_BALANCES}) held USING (account_id, as_of_date)
)
WHERE amount IS NOT NULL
"""

BALANCE_RECONCILIATION = f"""
SELECT pair.account_id, as_of_date, previous_date, reported_change, count(transaction_id) AS txn_count,
       sum(CASE direction WHEN 'credit' THEN amount WHEN 'debit' THEN -amount ELSE 0 END)::DECIMAL(22, 2)
           AS net_flow,
       (reported_change - net_flow)::DECIMAL(22, 2) AS unexplained, unexplained = 0 AS reconciled
FROM (
    SELECT account_id, as_of_date, lag(as_of_date) OVER timeline AS previous_date,
           (balance - lag(balance) OVER timeline)::DECIMAL(22, 2) AS reported_change
    FROM account_balances JOIN accounts USING (account_id) WHERE account_type IN ('checking', 'savings')
    WINDOW timeline AS (PARTITION BY account_id ORDER BY as_of_date)
) pair
LEFT JOIN ({STAGED_TRANSACTIONS}) posted
    ON posted.account_id = pair.account_id AND txn_date > previous_date AND txn_date <= as_of_date
WHERE previous_date IS NOT NULL
GROUP BY pair.account_id, as_of_date, previous_date, reported_change
"""

ALLOCATED_BUDGETS = f"""
SELECT user_id, (txn_month + INTERVAL 1 MONTH)::DATE AS period_month, category_id AS group_id,
       total_income AS income,
       (((exact + 49 + exact // 100 % 2) // 100)::DECIMAL(30, 0) * 0.01)::DECIMAL(22, 2) AS limit_amount
FROM (
    SELECT *, unnest(['Eating', 'Getting Around', 'Retail', 'Leisure']) AS name,
           greatest((total_income * 100)::HUGEINT * unnest([14, 6, 8, 4]), 100) AS exact
    FROM ({MONTHLY_CASHFLOW})
) JOIN categories USING (name)
WHERE parent_category_id IS NULL
"""

CASHFLOW_CALENDAR = f"""
SELECT user_id, txn_month AS month_start, last_day(txn_month) AS month_end, month_no,
       net_cashflow IS NOT NULL AS has_activity, ifnull(net_cashflow, 0)::DECIMAL(22, 2) AS net_cashflow
FROM (
    SELECT *, (({LATEST_MONTH}) - to_months(24 - month_no))::DATE AS txn_month
    FROM (SELECT user_id, unnest(range(1, 25))::INT AS month_no FROM users)
) LEFT JOIN ({MONTHLY_CASHFLOW}) USING (user_id, txn_month)
WHERE txn_month IS NOT NULL
"""
