"""DuckDB SQL equivalents of the warehouse queries, used as reference implementations in tests.

Each query reads the source tables by their original names.
"""


def rounded_ratio(dividend: str, divisor: str, scale: int) -> str:
    """Return SQL that divides two amounts, rounding half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as floats.
    """
    numerator = f"(({dividend})::DECIMAL(34, 2) * 100)::HUGEINT * {10**scale}"
    denominator = f"nullif((({divisor})::DECIMAL(34, 2) * 100)::HUGEINT, 0)"
    unscaled = f"sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    return f"(({unscaled})::DECIMAL(30, 0) * {10**-scale})::DECIMAL(22, {scale})"


def utc_time(timestamp: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


STAGED_USERS = "SELECT * FROM users"
STAGED_ACCOUNTS = "SELECT * FROM accounts"
STAGED_BUDGETS = "SELECT * FROM budgets"
STAGED_HOLDINGS = "SELECT * FROM holdings"
STAGED_CATEGORIES = "SELECT * RENAME (name AS category_name) FROM categories"
STAGED_MERCHANTS = "SELECT * RENAME (name AS merchant_name) FROM merchants"
STAGED_BALANCES = "SELECT *, date_trunc('month', as_of_date)::DATE AS balance_month FROM account_balances"
STAGED_TRANSACTIONS = f"""
SELECT *, {utc_time("txn_ts")}::DATE AS txn_date, date_trunc('month', txn_date)::DATE AS txn_month
FROM bank_transactions
"""

STAGING_DESCRIPTION = " UNION ALL ".join(
    f"""
    SELECT '{view}' AS view_name,
           (SELECT list(column_name ORDER BY column_name) FROM (DESCRIBE {query})) AS column_names,
           count(*) AS row_count,
           {f"count(DISTINCT {period_col})" if period_col else "NULL"}::BIGINT AS period_count,
           {f"max({period_col})" if period_col else "NULL"}::DATE AS last_period
    FROM ({query})
    """
    for view, query, period_col in [
        ("stg_users", STAGED_USERS, None),
        ("stg_categories", STAGED_CATEGORIES, None),
        ("stg_merchants", STAGED_MERCHANTS, None),
        ("stg_accounts", STAGED_ACCOUNTS, None),
        ("stg_transactions", STAGED_TRANSACTIONS, "txn_month"),
        ("stg_budgets", STAGED_BUDGETS, "period_month"),
        ("stg_account_balances", STAGED_BALANCES, "balance_month"),
        ("stg_holdings", STAGED_HOLDINGS, None),
    ]
)

DIM_USER = "SELECT * EXCLUDE (created_at) FROM users"

DIM_CATEGORY = """
SELECT category_id, name AS category_name, kind, group_id,
       (SELECT name FROM categories WHERE categories.category_id = placed.group_id) AS group_name,
       parent_category_id IS NULL AS is_group
FROM (SELECT *, ifnull(parent_category_id, category_id) AS group_id FROM categories) placed
"""

ENRICHED_TRANSACTIONS = f"""
SELECT transaction_id, user_id, account_id, merchant_id, txn_ts, txn_date, txn_month, direction, amount,
       category_id, category_name, kind AS category_kind, group_id, group_name
FROM ({STAGED_TRANSACTIONS}) JOIN accounts USING (account_id) JOIN ({DIM_CATEGORY}) USING (category_id)
"""

PURCHASES = f"SELECT * FROM ({ENRICHED_TRANSACTIONS}) WHERE (direction, category_kind) = ('debit', 'expense')"

MONTHLY_SPENDING = f"""
SELECT user_id, txn_month, group_id, group_name,
       sum(amount)::DECIMAL(22, 2) AS total_spend, count(*) AS txn_count
FROM ({PURCHASES}) GROUP BY ALL
"""

MONTHLY_CASHFLOW = f"""
SELECT *, (total_income - total_spend)::DECIMAL(22, 2) AS net_cashflow
FROM (
    SELECT user_id, txn_month,
           sum(if(flow = ('credit', 'income'), amount, 0))::DECIMAL(22, 2) AS total_income,
           sum(if(flow = ('debit', 'expense'), amount, 0))::DECIMAL(22, 2) AS total_spend
    FROM (SELECT *, (direction, category_kind) AS flow FROM ({ENRICHED_TRANSACTIONS})) GROUP BY ALL
)
"""

NET_WORTH_MONTHLY = f"""
SELECT user_id, balance_month, sum(balance)::DECIMAL(22, 2) AS net_worth
FROM ({STAGED_BALANCES}) JOIN accounts USING (account_id) GROUP BY ALL
"""

BUDGET_VARIANCE = f"""
SELECT *, (actual_spend - limit_amount)::DECIMAL(22, 2) AS variance,
       {rounded_ratio("100 * actual_spend", "limit_amount", 1)} AS pct_of_limit,
       if(variance > 0, 'over', if(10 * actual_spend >= 9 * limit_amount, 'near', 'under')) AS status,
       variance > 0 AS over_budget
FROM (
    SELECT budget_id, user_id, category_id AS group_id, period_month, limit_amount,
           (SELECT ifnull(sum(amount), 0) FROM ({PURCHASES}) p
            WHERE p.user_id = b.user_id AND p.group_id = b.category_id AND p.txn_month = b.period_month
           )::DECIMAL(22, 2) AS actual_spend
    FROM budgets b
)
"""

PEER_COMPARISON = f"""
SELECT user_id, income_band, txn_month, total_spend,
       {rounded_ratio("band_spend", "band_size", 2)} AS peer_avg_spend,
       {rounded_ratio("total_spend * band_size - band_spend", "band_size", 2)} AS spend_vs_peer,
       {rounded_ratio("100 * total_spend * band_size", "band_spend", 1)} AS pct_of_peer
FROM (
    SELECT *, sum(total_spend) OVER band AS band_spend, count(*) OVER band AS band_size
    FROM ({MONTHLY_CASHFLOW}) JOIN users USING (user_id)
    WINDOW band AS (PARTITION BY income_band, txn_month)
)
"""

LATEST_MONTH = f"SELECT max(txn_month) AS latest_month FROM ({ENRICHED_TRANSACTIONS})"

USER_LATEST_MONTH = f"SELECT user_id, max(txn_month) AS latest_month FROM ({MONTHLY_CASHFLOW}) GROUP BY ALL"

TOP_CATEGORY = f"""
SELECT user_id, group_id, group_name AS top_category, total_spend AS top_category_spend
FROM ({MONTHLY_SPENDING}) WHERE txn_month = ({LATEST_MONTH})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY total_spend DESC, group_id) = 1
"""

CATEGORY_BREAKDOWN = f"""
SELECT user_id,
       list({{category: group_name, spend: total_spend}} ORDER BY total_spend DESC, group_id)
           AS category_breakdown,
       '[' || string_agg(
           '{{"category":' || ifnull(to_json(group_name)::VARCHAR, 'null')
           || ',"spend":' || total_spend || '}}',
           ',' ORDER BY total_spend DESC, group_id
       ) || ']' AS breakdown_json
FROM ({MONTHLY_SPENDING}) WHERE txn_month = ({LATEST_MONTH}) GROUP BY user_id
"""

OVER_BUDGET_SUMMARY = f"""
SELECT user_id, sum(over_budget::INT)::BIGINT AS over_budget_count,
       list(group_name ORDER BY group_name NULLS LAST) FILTER (over_budget) AS over_budget_categories
FROM ({BUDGET_VARIANCE}) budget LEFT JOIN ({DIM_CATEGORY}) ON category_id = budget.group_id
WHERE period_month = ({LATEST_MONTH}) GROUP BY user_id
"""

NET_WORTH_CHANGE = f"""
SELECT user_id, worth[1] AS net_worth_latest, worth[6] AS net_worth_6m_ago,
       (worth[1] - worth[6])::DECIMAL(22, 2) AS net_worth_6m_change
FROM (
    SELECT user_id, list(net_worth ORDER BY balance_month DESC) AS worth
    FROM ({NET_WORTH_MONTHLY}) GROUP BY user_id
)
"""

SPEND_SERIES = f"""
SELECT user_id,
       list_reverse(max_by({{month: txn_month, spend: total_spend}}, txn_month, 6)) AS monthly_spend_6m
FROM ({MONTHLY_CASHFLOW}) GROUP BY user_id
"""

USER_CONTEXT = f"""
SELECT user_id, income_band, txn_month AS latest_month,
       total_income AS last_month_income, total_spend AS last_month_spend, net_cashflow AS last_month_net,
       top_category, top_category_spend, ifnull(over_budget_count, 0) AS over_budget_count,
       over_budget_categories, net_worth_latest, net_worth_6m_ago, net_worth_6m_change,
       peer_avg_spend, pct_of_peer, monthly_spend_6m, category_breakdown
FROM (SELECT user_id, income_band, ({LATEST_MONTH}) AS txn_month FROM users)
NATURAL LEFT JOIN ({MONTHLY_CASHFLOW})
NATURAL LEFT JOIN ({PEER_COMPARISON})
NATURAL LEFT JOIN ({TOP_CATEGORY})
NATURAL LEFT JOIN ({OVER_BUDGET_SUMMARY})
NATURAL LEFT JOIN ({NET_WORTH_CHANGE})
NATURAL LEFT JOIN ({SPEND_SERIES})
NATURAL LEFT JOIN ({CATEGORY_BREAKDOWN})
"""

_QUALIFY_USER_LATEST_MONTH = (
    "QUALIFY txn_month = max(txn_month) OVER (PARTITION BY user_id)"
)

USER_SUMMARY = f"""
SELECT user_id, full_name, income_band, txn_month AS latest_month, total_income AS last_month_income,
       total_spend AS last_month_spend, net_cashflow AS last_month_net, net_worth_latest
FROM users
LEFT JOIN (SELECT * FROM ({MONTHLY_CASHFLOW}) {_QUALIFY_USER_LATEST_MONTH}) USING (user_id)
LEFT JOIN ({NET_WORTH_CHANGE}) USING (user_id)
"""

CASHFLOW_SERIES = f"""
SELECT user_id, ARRAY(
    SELECT {{month: txn_month, income: total_income, spend: total_spend, net: net_cashflow}}
    FROM ({MONTHLY_CASHFLOW}) flow WHERE flow.user_id = users.user_id ORDER BY txn_month
) AS points
FROM users
"""

NET_WORTH_SERIES = f"""
SELECT user_id, ARRAY(
    SELECT {{month: balance_month, net_worth: net_worth}}
    FROM ({NET_WORTH_MONTHLY}) worth WHERE worth.user_id = users.user_id ORDER BY balance_month
) AS points
FROM users
"""

SPENDING_BREAKDOWN = f"""
SELECT user_id, latest_month AS month, ARRAY(
    SELECT {{category: group_name, spend: total_spend, txn_count: txn_count}}
    FROM ({MONTHLY_SPENDING}) spent WHERE spent.user_id = users.user_id AND txn_month = latest_month
    ORDER BY total_spend DESC, group_id
) AS categories
FROM users LEFT JOIN ({USER_LATEST_MONTH}) USING (user_id)
"""

LATEST_PEER_COMPARISON = f"""
SELECT user_id, txn_month AS month, newest.* EXCLUDE (user_id, txn_month)
FROM users LEFT JOIN (SELECT * FROM ({PEER_COMPARISON}) {_QUALIFY_USER_LATEST_MONTH}) newest USING (user_id)
"""

REQUESTED_CONTEXT = f"""
SELECT asked.user_id, context.user_id IS NOT NULL AS found, context.* EXCLUDE (user_id)
FROM (SELECT DISTINCT user_id FROM model_calls WHERE user_id IS NOT NULL) asked
LEFT JOIN ({USER_CONTEXT}) context ON asked.user_id = context.user_id
"""

REQUESTED_USERS = f"""
SELECT user_id, found, full_name, users.income_band, if(found, own.latest_month, NULL) AS own_latest_month,
       context.latest_month, last_month_spend, over_budget_count, net_worth_latest
FROM ({REQUESTED_CONTEXT}) context
LEFT JOIN users USING (user_id) LEFT JOIN ({USER_LATEST_MONTH}) own USING (user_id)
"""

BUSIEST_USER_DASHBOARD = f"""
SELECT * FROM (
    SELECT 'monthly_spending', user_id, txn_month, group_id, total_spend FROM ({MONTHLY_SPENDING})
    UNION ALL SELECT 'monthly_cashflow', user_id, txn_month, NULL, net_cashflow FROM ({MONTHLY_CASHFLOW})
    UNION ALL SELECT 'budget_variance', user_id, period_month, budget_id, variance FROM ({BUDGET_VARIANCE})
    UNION ALL SELECT 'net_worth_monthly', user_id, balance_month, NULL, net_worth FROM ({NET_WORTH_MONTHLY})
    UNION ALL SELECT 'peer_comparison', user_id, txn_month, NULL, peer_avg_spend FROM ({PEER_COMPARISON})
) facts(mart, user_id, month, item_id, figure)
WHERE user_id = (
    SELECT user_id FROM ({ENRICHED_TRANSACTIONS}) WHERE user_id >= 1
    GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
"""
