"""Extract claims from English insight text: numeric figures, group mentions and qualitative statements.

A claim refers to a ``measure``, optionally for a spending ``group``, and has a ``form``: an amount, a percentage,
a change in either, or a statement such as "rose". A figure also has a ``value`` and a ``margin`` of error implied
by its precision. A figure's measure is null if it cannot be inferred from the text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.operators.compose import union_all

# Keywords for each measure, both in prose and as prompt field names. The last match before a figure is used.
_MEASURE_PATTERNS = {
    "peer spend": r"(?:pct_of_)?peers?[^,]*|similar (?:households|users|people)[^,]*",
    "budgets exceeded": r"budgets exceeded|exceeded budgets|over_budget_count",
    "top spend": r"top[ _]category[ _]spend",
    "net worth": r"net[ _]worth|balances|savings|cushion",
    "net cashflow": r"net|cash ?flow|kept|saved|left over|surplus",
    "income": r"income|earned|earns?|took in|brought in",
    "spend": r"spent|spends?|spending|outgoings|expenses|paid|costs?",
    "budget": r"budget|limit",
}
_STATEMENT_PATTERNS = {
    "rose": r"rose|grew|increased|climbed|jumped|went up|bigger",
    "fell": r"fell|shrank|decreased|dropped|went down|smaller|calmer",
    "is within budget": r"(?:not|\w+n['’]t) over budget|(?:under|within) budget",
    "is over budget": r"over budget|exceeded|overspent",
    "is largest": r"led the way|on top|(?:largest|biggest|top) (?:category|group)",
}
_SCALE_MULTIPLIERS = {
    "k": 1e3,
    "thousand": 1e3,
    "m": 1e6,
    "million": 1e6,
    "b": 1e9,
    "bn": 1e9,
    "billion": 1e9,
}

# Matches dates, years, durations and the 6m in field names, so that they are not parsed as figures.
_DATE_PATTERN = (
    r"[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?|(?<=\bin |\bsince |(?:ary|rch|ril|may|une|uly|ust|ber) )(?:19|20)[0-9]{2}"
    r"(?![.,]?[0-9]| ?(?:%|usd|dollars))|[0-9]{1,3}(?:[-–][0-9]{1,3})?[ -](?:day|week|month|year)s?\b|(?<=_)6m"
)
_FIGURE_PATTERN = (
    r"(?:(?<![\p{L}\p{Nd}])[-−])?(?:[$€£] ?[-−]?)?\p{Nd}++(?:[.,]\p{Nd}++)*+"
    rf"(?: ?(?:{'|'.join(_SCALE_MULTIPLIERS)})\b)?(?: ?%| ?(?:percent|usd|eur|gbp|dollars)\b)?"
)
_DIGITS_PATTERN = (
    r"^[^\p{Nd}]*((?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?)[^\p{Nd}]*$"
)
_MONTH_PATTERN = r"\b[0-9]{4}-[0-9]{2}\b"
_SENTENCE_END_PATTERN = r"[.!;]\s+|\?\s+(?!(?i:it|that) )|\n"
_ADVICE_PATTERN = r"(?i)\b(if|would|could|may be|might|should|try|aim|consider)\b"
_NEGATION_PATTERN = r"(?i)\b(no|not|never|nothing|none)\b|n['’]t\b"
_NONE_EXCEEDED_PATTERN = r"(?i)\b(nothing|no budgets?|none of your budgets) (is|was|are|were|went) (over|exceeded)\b"
_HEDGE_PATTERN = (
    r"(?i)(\b(about|around|roughly|approximately|nearly|almost|some)|~)\s*$"
)
_CHANGE_PATTERN = r"(?i)(\b(by|up|down)|change:?|(rise|fall|drop|increase|decrease|gain|change) of)(\s+\w+ly|\s+a\w+)?\s*$"
_DECREASE_PATTERN = (
    rf"(?i)\b({_STATEMENT_PATTERNS['fell']}|down|drop|fall|decrease|under)\b"
)
_COMPARISON_PATTERN = (
    r"(?i)^\s*(?:(more|higher|above|over budget)|(less|lower|below|under budget))\b"
)

_KEY_COLUMNS = ["insight_id", "user_id", "month"]


def extract_claims(
    insights: DataFrame, group_names: Sequence[str], tolerance: float
) -> DataFrame:
    """Return one row per claim, with its ``text`` and a ``place`` sort key. Insights must have a ``month``.

    A hedged figure, such as "about $500", is also allowed a relative error of ``tolerance``. If a sentence mentions
    exactly one month, as in 2025-10-01, its claims use that month instead of the insight's.
    """
    name_variants = sorted(
        {*group_names, *map(str.upper, group_names)},
        key=lambda name: (-len(name), name),
    )
    group_pattern = _whole_word_pattern(
        "|".join(map(re.escape, name_variants)) or "(?!)"
    )
    sentence_array = F.array_distinct(
        F.split(F.concat_ws("\n", "title", "body"), _SENTENCE_END_PATTERN)
    )
    sentences = insights.select(
        *_KEY_COLUMNS, F.posexplode(sentence_array).alias("sentence_no", "sentence")
    )
    mentioned_months = F.array_distinct(_find_all_matches("sentence", _MONTH_PATTERN))
    sentence_month = F.when(
        F.size(mentioned_months) == 1, F.get(mentioned_months, 0).try_cast("date")
    )
    sentences = sentences.withColumn("month", F.coalesce(sentence_month, "month"))
    figures_df = _extract_figures(sentences, group_pattern, tolerance)
    claim_dfs = [
        figures_df,
        _extract_group_mentions(sentences, group_pattern),
        _extract_statements(sentences, group_pattern),
    ]
    return union_all(
        claims_df.select(
            *_KEY_COLUMNS,
            F.array(F.lit(rank), "sentence_no", "number").alias("place"),
            "text",
            "measure",
            F.upper(F.coalesce("group", F.lit(""))).alias("group"),
            "form",
            *[
                F.col(name) if name in claims_df.columns else F.lit(0.0).alias(name)
                for name in ("value", "margin")
            ],
        )
        for rank, claims_df in enumerate(claim_dfs)
    )


def _extract_figures(
    sentences: DataFrame, group_pattern: str, tolerance: float
) -> DataFrame:
    """Extract figures. The subject comes from the text after ("on Food"), else before, else the previous figure."""
    text = F.col("text")
    before = F.col("before")
    after = F.col("after")
    matches_df = _extract_matches_with_context(
        sentences.withColumn("sentence", _strip_dates()), f"(?i){_FIGURE_PATTERN}"
    )
    measure_pattern = _whole_word_pattern("(?i:income|spend(?:ing)?)")
    suffix_pattern = rf"^\s*(?i:on|in|of|for|to|towards?)\s+(?i:your\s+)?\"?(?:({group_pattern})|{measure_pattern})"
    prefix = F.when(
        F.col("number") > 0, F.regexp_replace(before, suffix_pattern, "")
    ).otherwise(before)
    is_percent = text.rlike("(?i)%|percent")
    measure = F.coalesce(
        F.when(
            after.rlike(r"(?i)^\s*(of (your|the) )?budgets?\b")
            & text.rlike("^[0-9]+$"),
            "budgets exceeded",
        ),
        F.when(
            after.rlike(r"(?i)^\s*(of|\w+ than|above|below)( \w+)? (peers?|similar)\b"),
            "peer spend",
        ),
        F.when(
            ~is_percent, _find_last_measure(F.regexp_extract(after, suffix_pattern, 0))
        ),
        _find_last_measure(prefix),
    )
    group = F.coalesce(
        F.nullif(F.regexp_extract(after, suffix_pattern, 1), F.lit("")),
        _find_last_match(prefix, group_pattern),
    )
    matches_df = matches_df.withColumns({"measure": measure, "group": group})
    explicit_subject = F.when(
        F.coalesce("measure", "group").isNotNull(), F.struct("measure", "group")
    )
    sentence_window = Window.partitionBy("insight_id", "sentence_no").orderBy("number")
    matches_df = matches_df.withColumn(
        "subject", F.last(explicit_subject, ignorenulls=True).over(sentence_window)
    )

    measure = F.coalesce(
        "subject.measure", F.when(F.isnotnull("subject.group"), "spend")
    )
    digits = F.replace(F.regexp_extract(text, _DIGITS_PATTERN, 1), F.lit(","))
    scales = [
        F.when(text.rlike(rf"(?i)[0-9] ?{name}\b"), factor)
        for name, factor in _SCALE_MULTIPLIERS.items()
    ]
    scale = F.coalesce(*scales, F.lit(1.0))
    magnitude = digits.try_cast("double") * scale
    precision = scale * F.pow(10, -F.length(F.regexp_extract(digits, r"\.([0-9]+)", 1)))
    is_change = before.rlike(_CHANGE_PATTERN) | after.rlike(_COMPARISON_PATTERN)
    is_decrease = is_change & (
        before.rlike(_DECREASE_PATTERN)
        | (F.regexp_extract(after, _COMPARISON_PATTERN, 2) != "")
    )
    unit = F.when(is_percent | before.contains("pct_of_"), "percent").otherwise(
        "amount"
    )
    return matches_df.withColumns(
        {
            "measure": F.when(magnitude.isNotNull() & ~F.col("advises"), measure),
            "group": F.when(measure.isin("spend", "budget"), F.col("subject.group")),
            "form": F.concat(unit, F.when(is_change, " of change").otherwise("")),
            "value": F.when(text.rlike("[-−]") | is_decrease, -magnitude).otherwise(
                magnitude
            ),
            "margin": F.greatest(
                precision / 2,
                F.when(before.rlike(_HEDGE_PATTERN), magnitude * tolerance),
            ),
        }
    )


def _extract_group_mentions(sentences: DataFrame, group_pattern: str) -> DataFrame:
    mentions_df = sentences.select(
        "*",
        F.posexplode(_find_all_matches("sentence", group_pattern)).alias(
            "number", "text"
        ),
    )
    return mentions_df.withColumns(
        {"measure": F.lit("spend"), "group": F.col("text"), "form": F.lit("is known")}
    )


def _extract_statements(sentences: DataFrame, group_pattern: str) -> DataFrame:
    """Extract statements. A verb applies to every subject before it or, if there are none, to those after it."""
    subject_pattern = (
        f"{group_pattern}|(?i:{_whole_word_pattern(_MEASURE_PATTERNS['net worth'])})"
    )
    matches_df = _extract_matches_with_context(
        sentences, f"(?i){_whole_word_pattern('|'.join(_STATEMENT_PATTERNS.values()))}"
    )
    matches_df = matches_df.filter(
        ~F.col("advises") & ~F.col("before").rlike(_NEGATION_PATTERN)
    )
    subjects = _find_all_matches(
        F.when(F.col("before").rlike(subject_pattern), F.col("before")).otherwise(
            F.col("after")
        ),
        subject_pattern,
    )
    matches_df = matches_df.withColumn(
        "form", _classify_phrase(F.col("text"), _STATEMENT_PATTERNS)
    ).withColumn("subject", F.explode(subjects))
    group = F.when(F.col("subject").rlike(group_pattern), F.col("subject"))
    statements_df = matches_df.filter(
        group.isNotNull() | F.col("form").isin("rose", "fell")
    ).withColumns(
        {
            "measure": F.when(group.isNull(), "net worth").otherwise("spend"),
            "group": group,
            "text": F.concat_ws(" ", F.coalesce(group, F.lit("net worth")), "form"),
        }
    )
    none_exceeded_claim = {
        "number": 0,
        "text": "no budget is exceeded",
        "measure": "budgets exceeded",
        "form": "amount",
    }
    none_exceeded_df = sentences.filter(
        F.col("sentence").rlike(_NONE_EXCEEDED_PATTERN)
    ).drop("sentence")
    return statements_df.unionByName(
        none_exceeded_df.withColumns(
            {name: F.lit(value) for name, value in none_exceeded_claim.items()}
        ),
        True,
    )


def _extract_matches_with_context(sentences: DataFrame, pattern: str) -> DataFrame:
    """Return each match as ``text``, with the context ``before`` and ``after`` it up to the adjacent matches."""
    is_advice = F.col("sentence").rlike(_ADVICE_PATTERN).alias("advises")
    array_cols = [
        _find_all_matches("sentence", pattern).alias("text"),
        F.split("sentence", pattern).alias("before"),
    ]
    matched_df = sentences.filter(F.col("sentence").rlike(pattern)).select(
        *_KEY_COLUMNS, "sentence_no", is_advice, *array_cols
    )
    segments = F.arrays_zip(
        "text", "before", F.slice("before", 2, F.size("before")).alias("after")
    )
    exploded_df = matched_df.select(
        *_KEY_COLUMNS,
        "sentence_no",
        "advises",
        F.posexplode(segments).alias("number", "piece"),
    )
    return exploded_df.select("*", "piece.*").drop("piece").filter(F.isnotnull("text"))


def _strip_dates() -> Column:
    return F.regexp_replace("sentence", rf"(?i)(?<![0-9$€£.,])(?:{_DATE_PATTERN})", "")


def _find_last_measure(text: Column) -> Column:
    return _classify_phrase(
        _find_last_match(
            text, f"(?i){_whole_word_pattern('|'.join(_MEASURE_PATTERNS.values()))}"
        ),
        _MEASURE_PATTERNS,
    )


def _classify_phrase(text: Column, patterns: dict[str, str]) -> Column:
    def match_label(phrase: Column) -> Column:
        return F.coalesce(
            *[
                F.when(phrase.rlike(f"(?i)^(?:{pattern})$"), label)
                for label, pattern in patterns.items()
            ]
        )

    # Bind the text to a lambda variable so that it is evaluated once rather than once per pattern.
    return F.get(F.transform(F.array(text), match_label), 0)


def _find_all_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _find_last_match(text: Column, pattern: str) -> Column:
    return F.try_element_at(_find_all_matches(text, pattern), F.lit(-1))


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?<!\p{{L}})(?:{pattern})(?!\p{{L}})"
