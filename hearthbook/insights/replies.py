"""Parse live and recorded model replies and aggregate their token usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import utc_date
from hearthbook.functions.text import strip_whitespace

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": "2500",
}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def call_failure() -> Column:
    """Return 'rate_limited' or 'api_error' for a failed call, otherwise null."""
    status = F.col("http_status")
    return F.when(status == 429, "rate_limited").when(
        ~status.eqNullSafe(200), "api_error"
    )


def answer_text() -> Column:
    """Concatenate a reply's text blocks and strip whitespace; return an empty string if there are none."""
    return strip_whitespace(F.concat_ws("", _extract_text_blocks()))


def with_parsed_insight(calls: DataFrame) -> DataFrame:
    """Add ``status`` and, where it is 'ok', the ``title`` and ``body`` parsed from the reply's first text block."""
    text = F.col("first_text")
    # from_json coerces numbers to strings, so prefix every JSON string (including keys) with "s" to tell them apart.
    # VARIANT preserves types but is parsed recursively, so a deeply nested reply can cause a stack overflow in a task.
    prefixed_json = F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1')
    parsed_df = calls.withColumn(
        "first_text", F.get(_extract_text_blocks(), 0)
    ).withColumn(
        "parsed",
        F.from_json(prefixed_json, "stitle string, sbody string", _STRICT_JSON_OPTIONS),
    )
    fields = {name: F.col("parsed")[f"s{name}"] for name in ("title", "body")}
    title_ok, body_ok = (
        field.startswith("s").eqNullSafe(True) for field in fields.values()
    )
    parse_status = (
        F.when(text.isNull() | (text == ""), "empty_text")
        .when(~_is_single_json_value(text), "bad_json")
        .when(~(title_ok & body_ok), "bad_fields")
        .otherwise("ok")
    )
    decoded = {
        name: F.when(F.col("status") == "ok", F.substr(field, F.lit(2)))
        for name, field in fields.items()
    }
    validated_df = parsed_df.withColumn(
        "status", F.coalesce(call_failure(), parse_status)
    )
    return validated_df.withColumns(decoded).drop("first_text", "parsed")


def usage_per_call(calls: DataFrame) -> DataFrame:
    """Return the model, token usage and stop reason of each HTTP 200 call, even if its reply is invalid."""
    return calls.filter(F.col("http_status") == 200).select(
        utc_date("requested_at").alias("usage_date"),
        "model",
        "call_type",
        F.coalesce("stop_reason", F.lit("")).alias("stop_reason"),
        "token_usage.*",
    )


def daily_usage(calls: DataFrame) -> DataFrame:
    """Aggregate HTTP 200 calls and their token usage by day, model, call type and stop reason."""
    return (
        usage_per_call(calls)
        .groupBy("usage_date", "model", "call_type", "stop_reason")
        .agg(
            F.count("*").alias("calls"),
            F.zeroifnull(F.sum("input_tokens")).alias("input_tokens"),
            F.zeroifnull(F.sum("output_tokens")).alias("output_tokens"),
            F.count_if(F.isnull("input_tokens") | F.isnull("output_tokens")).alias(
                "calls_without_usage"
            ),
        )
    )


def _extract_text_blocks() -> Column:
    return F.filter("blocks", lambda block: block["block_type"] == "text")["text"]


def _is_single_json_value(text: Column) -> Column:
    """Check that ``text`` is exactly one well-formed JSON value.

    Spark's JSON parsers ignore trailing content after the first value. To detect it, embed the text in an object
    ahead of a sentinel it cannot contain (its own hash), once as a field value and once as array contents.
    The parser reaches the sentinel in both cases only if the text is a single well-formed value.
    """
    sentinel = F.sha2(text, 256)

    def parses_to_sentinel(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit('{"value":' + prefix),
            text,
            F.lit(suffix + ',"marker":"'),
            sentinel,
            F.lit('"}'),
        )
        return F.from_json(wrapped, "marker string", _STRICT_JSON_OPTIONS)[
            "marker"
        ].eqNullSafe(sentinel)

    return parses_to_sentinel("", "") & parses_to_sentinel("[", "]")
