# All addresses and numbers in this file are synthetic test data or published examples.

import hashlib
import random
import re
from collections import Counter

from hearthbook.llm import queries
from hearthbook.llm.pii import find_pii, mask_pii
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import get_sample_dir

CARD_NUMBER = "4111 1111 1111 1111"


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits(value)[::-1])
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts: list[str]) -> list[list]:
    return [
        row.pii
        for row in sorted(find_pii(documents(spark, enumerate(texts))).collect())
    ]


def test_sample_matches_reference_patterns_without_python_udfs_or_shuffles(
    spark, sample
):
    pii_df = queries.personal_data(spark, get_sample_dir("sf0.01"))
    for row, doc in zip(sorted(pii_df.collect()), sample, strict=True):
        spans = reference_pii_spans(doc.text)
        serialized_spans, counts = ",".join(
            "{}:{}:{}".format(*span) for span in spans
        ), Counter(kind for kind, *_ in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert tuple(row) == (
            doc.doc_id,
            *[counts[kind] for kind in REFERENCE_PATTERNS],
            digest,
            serialized_spans,
        )
    assert not re.search(
        "Python|Arrow|Exchange", pii_df._jdf.queryExecution().executedPlan().toString()
    )


def test_matches_reference_patterns_on_random_texts(spark):
    rng = random.Random(9)
    fragments = [
        *"@@..--  +_(x0719😀é\n",
        "a@b.c",
        "1.2.3",
        ".255",
        ".256",
        "000000000000",
        CARD_NUMBER,
        "+1 (202) 555",
        "0142",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_PATTERNS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [reference_pii_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(REFERENCE_PATTERNS)


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        "Pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.9)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "My SSN is 123-45-6789": [("ssn", 0.75)],
        "See 123-45-6789": [],
        "My SSN is 666-45-6789": [],
        "SSN, and a great many words until we come to 123-45-6789": [],
        "123456780 is the routing number": [("routing", 0.65)],
        "123456789 is the routing number": [],
        "Call (202) 555-0142": [("local_phone", 0.75)],
        "Call about order 202-555-0142": [],
        "Call +1 (202) 555-0142": [("phone", 0.95)],
        f"Visa {CARD_NUMBER}": [("card", 1.0)],
        f"Invoice {CARD_NUMBER}": [("card", 0.35)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, list(cases))
    ]
    assert actual == list(cases.values())


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 150_000,
        "é x@y.zz 1.2.3.4 " * 20_000,
    ]
    *long_run_spans, many_match_spans = collect_pii_spans(spark, texts)
    assert [[span[:3] for span in spans] for spans in long_run_spans] == [
        [],
        [],
        [],
        [("email", 0, 300_001)],
    ]
    assert [span[:3] for span in many_match_spans] == reference_pii_spans(texts[-1])
    assert (
        mask_pii(documents(spark, [(1, texts[-1])])).first().text
        == "é [EMAIL] [IP] " * 20_000
    )


def test_masking_preserves_non_pii_text_and_other_columns(spark, no_docs):
    cases = {
        f"😀 jo@example.com,{CARD_NUMBER}\né 10.0.0.1": "😀 [EMAIL],[CARD]\né [IP]",
        "a.1.2.3.4.b.5.6.7.8@example.com!": "[EMAIL]!",
        "1.2.3.4+1 202 555 0142": "[IP][PHONE]",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(cases, 20)]), "pii"
    )
    expected_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(cases.values(), 20)]), "pii"
    )
    assert Counter(mask_pii(docs_df).collect()) == Counter(expected_df.collect())
    assert sum(row.pii == [] for row in find_pii(docs_df).collect()) == len(
        EDGE_CASE_ROWS
    )
    assert mask_pii(no_docs).collect() == find_pii(no_docs).collect() == []
