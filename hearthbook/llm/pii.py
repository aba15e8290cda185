"""PII detection and masking using regex matching, validators and context-based scoring.

All operations are row-level Spark expressions, so no shuffle is needed. The patterns never backtrack into a
repeated group, which avoids stack overflows and quadratic run time on long runs of digits or letters.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.corpus import updated_text_fields, with_struct_fields
from hearthbook.llm.expressions import let, positions, prefix_scan

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5

# Context words that suggest a nearby number is not PII.
_NON_PII_CUES = "order|invoice|serial|tracking|isbn|version|sku|part"
_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII entity type.

    ``pattern`` is matched left to right without overlap, and matches that fail ``valid`` are dropped. The rest get
    the base ``score``, which is raised near one of the ``cues`` and lowered near a word such as "invoice". A match
    must reach the minimum score unless ``certain`` is set. ``marker`` is a prefilter pattern that every match
    must contain.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    cues: str
    certain: bool = False
    marker: str = "[0-9]"


def _digit_count(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]"))


def _weighted_digit_sum(
    value: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``weight_fn(digit, index)`` over all digits, indexed from the right starting at 0."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    return F.aggregate(F.transform(digits, weight_fn), F.lit(0), lambda acc, x: acc + x)


def passes_luhn(value: Column) -> Column:
    """Validate the Luhn checksum of a payment card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _weighted_digit_sum(value, weight_digit) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Validate an IBAN checksum: with the first four characters moved to the end and A-Z as 10-35, mod 97 is 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    chars = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))), F.lit("[^ ]"), 0
    )
    return F.aggregate(chars, F.lit(0), update_remainder) == 1


def passes_routing_check(value: Column) -> Column:
    """Validate the checksum of a US bank (ABA) routing number."""
    return (
        _weighted_digit_sum(
            value, lambda digit, index: digit * F.get(F.lit([1, 7, 3]), index % 3)
        )
        % 10
        == 0
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


_PHONE_CUES = "phone|telephone|tel|mobile|cell|call|fax"

# Recognizer order breaks ties between spans with the same start offset.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.85,
        "mail|email|contact|write",
        certain=True,
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.6,
        "ip|host|address|client",
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        lambda value: (_digit_count(value) <= 19) & passes_luhn(value),
        0.7,
        "card|credit|debit|visa|mastercard|amex",
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _digit_count(value).between(10, 15),
        0.6,
        _PHONE_CUES,
        certain=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod97,
        0.9,
        "iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing",
        r"(?<![\w.+-])[0-9]{9}(?![\w-])",
        passes_routing_check,
        0.3,
        "routing|aba|transit",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda value: value.rlike(r"^\(?[2-9]"),
        0.4,
        _PHONE_CUES,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace a ``pii`` column of ``kind, start, end, score`` spans, sorted by start, then recognizer order.

    Offsets are zero-based code point positions with an exclusive end. Spans of different entity types may overlap.
    Null and empty texts have no spans, and long texts are not truncated. The result depends only on ``text``, so
    duplicate rows get the same spans. Empty input produces empty output.
    """

    def to_output_struct(span: Column) -> Column:
        return F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end", "score")]
        )

    return with_struct_fields(
        docs,
        F.struct(
            F.transform(_detect_spans(recognizers, min_score), to_output_struct).alias(
                "pii"
            )
        ),
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans detected by :func:`find_pii` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows and columns are preserved. Texts
    without PII, including nulls, are unchanged.
    """

    def replace_spans(spans: Column, chars: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            prefix = F.array_join(
                F.slice(chars, prev_end + 1, span["start"] - prev_end), ""
            )
            return F.when(
                span["start"] >= prev_end,
                F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        suffix = F.substr("text", F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def mask_text(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], F.greatest)
        text = let(
            F.split("text", ""),
            lambda chars: let(max_ends, lambda ends: replace_spans(spans, chars, ends)),
        )
        return F.when(F.array_size(spans) > 0, text)

    masked_text = let(_detect_spans(recognizers, min_score), mask_text)
    return with_struct_fields(
        docs, let(masked_text, lambda text: F.struct(*updated_text_fields(docs, text)))
    )


def _detect_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    span_arrays = []
    for marker in dict.fromkeys(rec.marker for rec in recognizers):
        entity_spans = [
            _find_entity_spans(rec, rank, min_score)
            for rank, rec in enumerate(recognizers)
            if rec.marker == marker
        ]
        span_arrays.append(
            F.when(F.col("text").rlike(marker), F.concat(*entity_spans)).otherwise(
                F.array().cast(_SPANS_SCHEMA)
            )
        )
    return F.sort_array(F.concat(*span_arrays))


def _find_entity_spans(recognizer: Recognizer, rank: int, min_score: float) -> Column:
    """Return the scored spans for one recognizer.

    Spark does not return offsets with regex matches, so they are derived from the cumulative lengths of the
    matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(index: Column) -> Column:
            end = F.element_at(ends, index)
            score = _score(
                recognizer, F.element_at(gaps, index), F.element_at(gaps, index + 1)
            )
            start = end - F.length(F.element_at(matches, index))
            return F.struct(start, F.lit(rank), end, F.lit(recognizer.kind), score)

        valid_indices = F.filter(
            positions(F.array_size(matches)),
            lambda i: recognizer.valid(F.element_at(matches, i)),
        )
        spans = F.transform(valid_indices, build_span).cast(_SPANS_SCHEMA)
        return (
            spans
            if recognizer.certain
            else F.filter(spans, lambda span: span["score"] >= min_score)
        )

    def spans_from_matches(matches: Column) -> Column:
        def spans_from_gaps(gaps: Column) -> Column:
            lengths = F.transform(
                matches,
                lambda match, index: F.length(F.get(gaps, index)) + F.length(match),
            )
            return let(
                prefix_scan(lengths, operator.add),
                lambda ends: build_spans(matches, gaps, ends),
            )

        spans = let(F.split("text", recognizer.pattern), spans_from_gaps)
        return F.when(F.array_size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(
        F.regexp_extract_all("text", F.lit(recognizer.pattern), 0), spans_from_matches
    )


def _score(recognizer: Recognizer, gap_before: Column, gap_after: Column) -> Column:
    context_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(gap_before, context_size), F.left(gap_after, context_size)
    )
    has_pii_cue, has_non_pii_cue = (
        context.rlike(rf"(?i)\b(?:{words})\b").cast("int")
        for words in (recognizer.cues, _NON_PII_CUES)
    )
    score = recognizer.score + CONTEXT_WEIGHT * (has_pii_cue - has_non_pii_cue)
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 2)
