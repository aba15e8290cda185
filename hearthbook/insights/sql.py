"""DuckDB SQL reference implementations of the insight queries, used for comparison in tests.

Prompt wording and generated IDs are implementation-specific, so those columns are omitted.
"""

from hearthbook.marts.sql import LATEST_MONTH

INSIGHT_LOG = "SELECT * FROM insights"

_CALLS = """
SELECT *, [block.text FOR block IN blocks IF block.block_type = 'text'] AS texts,
       CASE http_status WHEN 200 THEN NULL WHEN 429 THEN 'rate_limited' ELSE 'api_error' END AS failure
FROM (SELECT DISTINCT * FROM model_calls)
"""

VALIDATED_QUESTIONS = f"""
SELECT call_id, user_id, length(question)::INT AS question_length,
       CASE WHEN ifnull(user_id, 0) < 1 THEN 'bad_user_id'
            WHEN ifnull(question, '') = '' THEN 'no_question'
            WHEN question_length > 2000 THEN 'too_long' END AS error
FROM ({_CALLS}) WHERE call_type = 'chat'
"""

_SPACE = r"[\p{Z}\t-\r\x1c-\x1f\x85]+"

ANSWERED_QUESTIONS = f"""
SELECT call_id, user_id, question,
       CASE WHEN error IS NOT NULL THEN 'invalid'
            WHEN email IS NULL THEN 'unknown_user'
            ELSE ifnull(failure, 'answered') END AS status,
       if(status = 'answered', regexp_replace(joined, '^{_SPACE}|{_SPACE}$', '', 'g'), NULL) AS answer,
       if(status = 'answered', model, NULL) AS model
FROM (SELECT *, ifnull(array_to_string(texts, ''), '') AS joined FROM ({_CALLS}))
JOIN (SELECT call_id, error FROM ({VALIDATED_QUESTIONS})) USING (call_id) LEFT JOIN users USING (user_id)
"""

PARSED_INSIGHTS = f"""
WITH reply AS (
    SELECT call_id, failure, texts[1] AS text, if(json_valid(text), text, NULL)::JSON AS document
    FROM ({_CALLS}) WHERE call_type IN ('monthly', 'anomaly', 'recommendation')
),
member AS (
    SELECT *, list_reverse(json_keys(document)) AS keys, list_reverse(document -> '$.*') AS members,
           members[list_position(keys, 'title')] AS last_title, members[list_position(keys, 'body')] AS last_body
    FROM reply
)
SELECT call_id,
       CASE WHEN failure IS NOT NULL THEN failure
            WHEN ifnull(text, '') = '' THEN 'empty_text'
            WHEN NOT json_valid(text) THEN 'bad_json'
            WHEN json_type(last_title) = 'VARCHAR' AND json_type(last_body) = 'VARCHAR' THEN 'ok'
            ELSE 'bad_fields' END AS status,
       if(status = 'ok', last_title ->> '$', NULL) AS title, if(status = 'ok', last_body ->> '$', NULL) AS body
FROM member
"""

REQUEST_OUTCOMES = f"""
SELECT call_id, user_id, call_type AS insight_type, outcome AS status,
       if(outcome = 'stored', ({LATEST_MONTH}), NULL) AS period_month,
       if(outcome = 'stored', title, NULL) AS title, if(outcome = 'stored', body, NULL) AS body
FROM (
    SELECT *, if(email IS NULL, 'unknown_user', if(status = 'ok', 'stored', status)) AS outcome
    FROM ({_CALLS}) JOIN ({PARSED_INSIGHTS}) USING (call_id) LEFT JOIN users USING (user_id)
)
"""

DAILY_USAGE = f"""
SELECT make_timestamp(epoch_us(requested_at))::DATE AS usage_date, model, call_type,
       ifnull(stop_reason, '') AS stop_reason, count(*) AS calls,
       sum(ifnull(token_usage.input_tokens, 0))::BIGINT AS input_tokens,
       sum(ifnull(token_usage.output_tokens, 0))::BIGINT AS output_tokens,
       count(*) FILTER (token_usage.input_tokens IS NULL OR token_usage.output_tokens IS NULL)
           AS calls_without_usage
FROM ({_CALLS}) WHERE failure IS NULL GROUP BY ALL
"""

LATEST_INSIGHTS = f"""
SELECT user_id, insight_type, count(insight_id) OVER (PARTITION BY user_id, insight_type) AS insight_count,
       insight_id, period_month, title, created_at,
       if(insight_id IS NULL, 'missing', if(period_month = ({LATEST_MONTH}), 'current', 'stale')) AS freshness
FROM (SELECT user_id, unnest(['monthly', 'anomaly', 'recommendation']) AS insight_type FROM users)
LEFT JOIN insights USING (user_id, insight_type)
QUALIFY row_number() OVER (PARTITION BY user_id, insight_type ORDER BY created_at DESC, insight_id DESC) = 1
"""
