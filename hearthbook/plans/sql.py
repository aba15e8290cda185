"""DuckDB SQL reference implementations of the feed jobs, used to compute expected results in tests."""

from hearthbook.marts.sql import MONTHLY_SPENDING

TYPED_FEED = r"""
SELECT feed_id, received_at, transaction_id, account_id,
       if(well_formed AND year(clock) > 0 AND strftime(clock, '%Y-%m-%dT%H:%M:%S') = txn_ts[:19]
              AND abs(minutes_ahead) <= 1080,
          timezone('UTC', clock - to_minutes(minutes_ahead)), NULL) AS txn_ts,
       if(cents BETWEEN 1 AND 999999999999, cents * 0.01, NULL)::DECIMAL(12, 2) AS amount,
       direction, category_id, merchant_id, description, ifnull(currency, 'USD') AS currency
FROM (
    SELECT *, regexp_full_match(txn_ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)?') AS well_formed,
           try_strptime(txn_ts[:19], '%Y-%m-%dT%H:%M:%S') AS clock,
           ifnull(TRY_CAST(txn_ts[21:22] AS INT) * 60 + TRY_CAST(txn_ts[24:25] AS INT), 0)
               * if(txn_ts[20] = '-', -1, 1) AS minutes_ahead,
           regexp_extract(amount, '^0*(\d{1,11})(?:\.(\d+))?$', ['whole', 'fraction']) AS digits,
           (TRY_CAST(digits['whole'] || rpad(digits['fraction'], 3, '0') AS BIGINT) + 5) // 10 AS cents
    FROM transaction_feed
)
"""

_VALIDATED_FEED = f"""
SELECT DISTINCT *, CASE
    WHEN transaction_id IS NULL THEN 'transaction_id'
    WHEN (account_id IN (SELECT account_id FROM accounts)) IS NOT TRUE THEN 'account_id'
    WHEN txn_ts IS NULL THEN 'txn_ts'
    WHEN amount IS NULL THEN 'amount'
    WHEN (direction IN ('debit', 'credit')) IS NOT TRUE THEN 'direction'
    WHEN (category_id IN (SELECT category_id FROM categories)) IS NOT TRUE THEN 'category_id'
    WHEN merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants) THEN 'merchant_id'
    WHEN length(currency) <> 3 THEN 'currency'
END AS reason
FROM ({TYPED_FEED})
"""

VALIDATED_DELIVERIES = f"SELECT feed_id, transaction_id, txn_ts, amount, currency, reason FROM ({_VALIDATED_FEED})"

QUARANTINED_DELIVERIES = f"""
SELECT DISTINCT sent.*, reason FROM transaction_feed sent JOIN ({VALIDATED_DELIVERIES}) USING (feed_id)
WHERE reason IS NOT NULL
"""

_LATEST_VALID_DELIVERIES = f"""
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS versions FROM ({_VALIDATED_FEED}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, feed_id DESC) = 1
"""

NEWEST_DELIVERIES = f"""
SELECT transaction_id, feed_id, account_id, txn_ts, amount, direction, category_id, versions FROM ({_LATEST_VALID_DELIVERIES})
"""

MERGED_TRANSACTIONS = f"""
SELECT *, 'kept' AS origin FROM main.bank_transactions ANTI JOIN ({_LATEST_VALID_DELIVERIES}) USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE (feed_id, received_at, reason, versions),
       if(transaction_id IN (SELECT transaction_id FROM main.bank_transactions), 'updated', 'inserted') AS origin
FROM ({_LATEST_VALID_DELIVERIES})
"""

MERGED_SPENDING = (
    f"WITH bank_transactions AS ({MERGED_TRANSACTIONS}) {MONTHLY_SPENDING}"
)

CASHFLOW_HISTORY = f"""
WITH days AS (
    SELECT list_prepend(NULL::DATE, ifnull(list(DISTINCT received_at::DATE), [])) AS list FROM transaction_feed
), offered AS (
    SELECT *, unnest((SELECT list FROM days)) AS day
    FROM (SELECT * FROM bank_transactions UNION ALL BY NAME SELECT * FROM ({_VALIDATED_FEED}) WHERE reason IS NULL)
), merged AS (
    SELECT * FROM offered WHERE received_at IS NULL OR received_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, transaction_id ORDER BY received_at DESC NULLS LAST, feed_id DESC) = 1
), snapshots AS (
    SELECT day, user_id, date_trunc('month', txn_ts)::DATE AS txn_month,
           sum(if(direction = 'credit' AND kind = 'income', amount, 0))::DECIMAL(22, 2) AS total_income,
           sum(if(direction = 'debit' AND kind = 'expense', amount, 0))::DECIMAL(22, 2) AS total_spend
    FROM merged JOIN accounts USING (account_id) JOIN categories USING (category_id) GROUP BY ALL
), calendar AS (
    SELECT *, unnest((SELECT list FROM days)) AS day FROM (SELECT DISTINCT user_id, txn_month FROM snapshots)
), filled AS (
    SELECT user_id, txn_month, day, max(total_income) AS total_income, max(total_spend) AS total_spend
    FROM (SELECT * FROM snapshots UNION ALL BY NAME SELECT * FROM calendar) GROUP BY ALL
), changes AS (
    SELECT * FROM filled WINDOW onward AS (PARTITION BY user_id, txn_month ORDER BY day NULLS FIRST)
    QUALIFY total_income IS DISTINCT FROM lag(total_income) OVER onward
         OR total_spend IS DISTINCT FROM lag(total_spend) OVER onward
)
SELECT user_id, txn_month, (count(total_spend) OVER onward)::INT AS version_no, day AS valid_from,
       lead(day) OVER onward AS valid_to, total_income, total_spend,
       (total_income - total_spend)::DECIMAL(22, 2) AS net_cashflow
FROM changes WINDOW onward AS (PARTITION BY user_id, txn_month ORDER BY day NULLS FIRST)
QUALIFY total_spend IS NOT NULL
"""
