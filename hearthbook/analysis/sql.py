"""The analyses restated in DuckDB SQL, which the tests compare them with."""

from hearthbook.marts.sql import (
    BUDGET_VARIANCE,
    LATEST_MONTH,
    MONTHLY_CASHFLOW,
    MONTHLY_SPENDING,
    PEER_COMPARISON,
    PURCHASES,
    rounded_ratio,
)

SPEND_CHANGES = f"""
SELECT user_id, group_id, group_name,
       ifnull(sum(amount) FILTER (age = 0), 0)::DECIMAL(22, 2) AS spend,
       ifnull(sum(amount) FILTER (age = 1), 0)::DECIMAL(22, 2) AS previous_spend,
       (spend - previous_spend)::DECIMAL(22, 2) AS spend_change,
       row_number() OVER (PARTITION BY user_id ORDER BY spend_change DESC, group_id)::INT AS driver_rank,
       first(transaction_id ORDER BY amount DESC, transaction_id) FILTER (age = 0) AS largest_transaction_id,
       max(amount) FILTER (age = 0) AS largest_amount
FROM (SELECT *, date_diff('month', txn_month, ({LATEST_MONTH})) AS age FROM ({PURCHASES}))
WHERE age <= 1 GROUP BY user_id, group_id, group_name
"""

SPENDING_ANOMALIES = f"""
SELECT user_id, txn_month, total_spend,
       if(known >= 3, {rounded_ratio("earlier", "known", 2)}, NULL) AS trend_spend, pct_of_peer,
       ifnull(trend_spend > 0 AND total_spend > 2 * trend_spend, false) AS above_trend,
       ifnull(pct_of_peer > 200, false) AS above_peers
FROM (
    SELECT *, sum(total_spend) OVER history AS earlier, count(*) OVER history AS known
    FROM ({PEER_COMPARISON})
    WINDOW history AS (PARTITION BY user_id ORDER BY txn_month ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
WHERE above_trend OR above_peers
"""

OVERRUN_STREAKS = f"""
SELECT user_id, group_id, min(period_month) AS first_month, max(period_month) AS last_month,
       count(*)::INT AS month_count, sum(variance)::DECIMAL(22, 2) AS total_overrun,
       max(period_month) IS NOT DISTINCT FROM ({LATEST_MONTH}) AS ongoing
FROM (
    SELECT *, period_month - to_months(row_number() OVER months::INT) AS streak
    FROM ({BUDGET_VARIANCE}) WHERE over_budget AND day(period_month) = 1
    WINDOW months AS (PARTITION BY user_id, group_id ORDER BY period_month)
)
GROUP BY user_id, group_id, streak HAVING month_count >= 2
"""

PROFILE_BENCHMARK = f"""
SELECT user_id, txn_month, income_band, age_band, total_spend, len(spends) AS peer_count,
       {rounded_ratio("spends[(peer_count + 1) // 2] + spends[peer_count // 2 + 1]", "2", 2)}
           AS peer_median_spend,
       (list_position(spends, total_spend) - 1) / peer_count AS share_spending_less
FROM (
    SELECT *, list_sort(list(total_spend) OVER (PARTITION BY txn_month, income_band, age_band)) AS spends
    FROM ({MONTHLY_CASHFLOW}) JOIN users USING (user_id)
)
"""

RECURRING_PAYMENTS = f"""
WITH single AS (
    SELECT user_id, merchant_id, txn_month, min(amount) AS amount FROM ({PURCHASES})
    WHERE amount > 0 AND merchant_id IS NOT NULL GROUP BY ALL HAVING count(*) = 1
),
starts AS (
    SELECT user_id, merchant_id, txn_month AS first_month
    FROM single later ANTI JOIN single earlier
        ON earlier.user_id = later.user_id AND earlier.merchant_id = later.merchant_id
        AND earlier.txn_month + INTERVAL 1 MONTH = later.txn_month
        AND 10 * abs(later.amount - earlier.amount) <= earlier.amount
)
SELECT single.user_id, single.merchant_id, first_month, max(txn_month) AS last_month,
       count(*)::INT AS month_count, sum(amount)::DECIMAL(22, 2) AS total_paid,
       last(amount ORDER BY txn_month) AS last_amount
FROM single ASOF JOIN starts
    ON single.user_id = starts.user_id AND single.merchant_id = starts.merchant_id
    AND txn_month >= first_month
GROUP BY ALL HAVING month_count >= 3
"""

DUPLICATE_CHARGES = """
WITH charge AS (
    SELECT *, (account_id, merchant_id, amount, currency) AS alike FROM bank_transactions
    WHERE direction = 'debit' AND merchant_id IS NOT NULL
),
spaced AS (
    SELECT *, epoch_us(txn_ts) - lag(epoch_us(txn_ts)) OVER in_order AS gap
    FROM charge WINDOW in_order AS (PARTITION BY alike ORDER BY txn_ts, transaction_id)
),
chained AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER so_far AS chain
    FROM spaced WINDOW so_far AS (PARTITION BY alike ORDER BY txn_ts, transaction_id)
)
SELECT first(transaction_id ORDER BY txn_ts, transaction_id) AS first_transaction_id,
       account_id, merchant_id, amount, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS charges,
       (sum(amount) - amount)::DECIMAL(22, 2) AS excess_amount
FROM chained GROUP BY account_id, merchant_id, amount, currency, chain HAVING charges > 1
"""

TOP_MERCHANTS = f"""
SELECT txn_month, group_id,
       row_number() OVER (PARTITION BY txn_month, group_id ORDER BY total_spend DESC, merchant_id)::INT
           AS merchant_rank,
       merchant_id, name AS merchant_name, total_spend, user_count,
       {rounded_ratio("100 * total_spend", "group_spend", 1)} AS share_pct
FROM (
    SELECT txn_month, group_id, merchant_id, sum(amount)::DECIMAL(22, 2) AS total_spend,
           count(DISTINCT user_id) AS user_count,
           sum(sum(amount)) OVER (PARTITION BY txn_month, group_id) AS group_spend
    FROM ({PURCHASES}) GROUP BY txn_month, group_id, merchant_id
) JOIN merchants USING (merchant_id)
QUALIFY merchant_rank <= 5
"""

MERCHANTS_BY_CATEGORY = """
SELECT category_id, name AS category_name,
       ARRAY(SELECT merchant_id FROM merchants WHERE default_category_id = category_id ORDER BY merchant_id)
           AS merchant_ids
FROM categories WHERE parent_category_id IS NOT NULL
"""

NET_WORTH_TREND = """
WITH grid AS (
    SELECT *, (
        (SELECT date_trunc('month', max(as_of_date)) FROM account_balances) - to_months(unnest(range(6))::INT)
    )::DATE AS balance_month
    FROM accounts
)
SELECT user_id, balance_month,
       sum(if(account_type IN ('checking', 'savings'), balance, 0))::DECIMAL(22, 2) AS cash,
       sum(if(account_type = 'credit_card', balance, 0))::DECIMAL(22, 2) AS card_balance,
       sum(if(account_type = 'investment', balance, 0))::DECIMAL(22, 2) AS investments,
       sum(balance)::DECIMAL(22, 2) AS net_worth,
       count(*) FILTER (as_of_date < balance_month) AS carried_accounts
FROM grid ASOF JOIN account_balances known
    ON grid.account_id = known.account_id AND last_day(balance_month) >= as_of_date
GROUP BY ALL
"""

PORTFOLIO_ALLOCATION = f"""
SELECT *, (market_value - cost_basis)::DECIMAL(22, 2) AS gain,
       {rounded_ratio("100 * gain", "cost_basis", 1)} AS gain_pct,
       {rounded_ratio("100 * market_value", "sum(market_value) OVER (PARTITION BY user_id)", 1)} AS weight_pct
FROM (
    SELECT user_id, asset_class, count(DISTINCT symbol) AS symbols,
           sum(market_value)::DECIMAL(22, 2) AS market_value, sum(cost_basis)::DECIMAL(22, 2) AS cost_basis
    FROM (SELECT * FROM holdings QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY account_id))
    JOIN accounts USING (account_id) GROUP BY ALL
)
"""

PEER_SPEND_LISTS = f"""
SELECT income_band, txn_month, group_id, list(total_spend) AS spends
FROM ({MONTHLY_SPENDING}) JOIN users USING (user_id) GROUP BY ALL
"""

EXACT_ACTIVE_USERS = f"""
SELECT group_id, txn_month, count(*) AS txn_count, count(DISTINCT user_id) AS users_in_month, (
    SELECT count(DISTINCT user_id) FROM ({PURCHASES}) earlier
    WHERE earlier.group_id = later.group_id AND date_diff('month', earlier.txn_month, later.txn_month) BETWEEN 0 AND 5
) AS users_in_6_months
FROM ({PURCHASES}) later GROUP BY group_id, txn_month
"""

CASH_RUNWAY = f"""
SELECT user_id, active_months, {rounded_ratio("spend", "active_months", 2)} AS mean_spend,
       {rounded_ratio("100 * kept", "income", 1)} AS savings_rate_pct, net_cash,
       {rounded_ratio("net_cash * active_months", "spend", 1)} AS runway_months
FROM (
    SELECT user_id, count(*) AS active_months, sum(total_income) AS income, sum(total_spend) AS spend,
           sum(net_cashflow) AS kept
    FROM ({MONTHLY_CASHFLOW}) WHERE date_diff('month', txn_month, ({LATEST_MONTH})) < 6 GROUP BY user_id
) LEFT JOIN (
    SELECT user_id, sum(balance)::DECIMAL(22, 2) AS net_cash
    FROM (SELECT * FROM account_balances QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY account_id))
    JOIN accounts USING (account_id) WHERE account_type IN ('checking', 'savings', 'credit_card') GROUP BY user_id
) USING (user_id)
"""
