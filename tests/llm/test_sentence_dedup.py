import random
import re
from collections import Counter
from itertools import compress

from hearthbook.llm import queries
from hearthbook.llm.sentence_dedup import remove_repeated_spans
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import get_sample_dir

PASSAGE = generate_text(56, seed=10)


def collect_deduplicated_texts(spark, texts: list[str]) -> list[str]:
    return [
        row.text
        for row in sorted(
            remove_repeated_spans(documents(spark, enumerate(texts))).collect()
        )
    ]


def reference_sentence_dedup(texts: list[str]) -> list[tuple[list[str], int]]:
    """Deduplicate texts sequentially and return the retained words and removed sentence count for each."""
    seen_spans = set()
    seen_ngrams = set()
    results = []
    for text in texts:
        sentences = [
            part.split() for part in re.split(r"\n|(?<=[.!?])\s", text) if part.split()
        ]
        spans, removed_indices = [], set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                n_chars = len("".join(sum(sentences[start:stop], [])))
                if n_chars >= 200 or n_chars >= 60 and stop - start >= 3:
                    spans.append((start, stop))
                    break
        if spans and spans[-1][1] < len(sentences):
            spans.append((spans[-1][0], len(sentences)))
        for start, stop in spans:
            if (key := tuple(sum(sentences[start:stop], []))) in seen_spans:
                removed_indices.update(range(start, stop))
            seen_spans.add(key)
        sentence_indices = [n for n, sentence in enumerate(sentences) for _ in sentence]
        tokens = text.split()
        keep_mask = [n not in removed_indices for n in sentence_indices]
        for start in range(len(tokens) - 50):
            if (ngram := " ".join(tokens[start : start + 51])) in seen_ngrams:
                keep_mask[start : start + 51] = [False] * 51
            seen_ngrams.add(ngram)
        results.append(
            (
                [*compress(tokens, keep_mask)],
                len(sentences) - len({*compress(sentence_indices, keep_mask)}),
            )
        )
    return results


def test_sample_matches_sequential_reference(spark, sample):
    rows = sorted(
        queries.texts_without_repeats(spark, get_sample_dir("sf0.01")).collect()
    )
    assert [
        (row.text.split(), row.n_removed_sentences) for row in rows
    ] == reference_sentence_dedup([r.text for r in sample])
    assert all(
        len(original.text) - len(row.text) == row.n_removed_chars
        for original, row in zip(sample, rows)
    )
    assert 50 < sum(row.n_removed_chars > 0 for row in rows) < 400


def test_keeps_only_first_occurrence_of_passage(spark, as_if_huge):
    unique_parts = [
        (generate_text(24, seed=100 + n), generate_text(24, seed=200 + n))
        for n in range(40)
    ]
    texts = [f"{prefix} {PASSAGE}\n{suffix}" for prefix, suffix in unique_parts]
    assert collect_deduplicated_texts(spark, texts) == [
        texts[0],
        *[f"{prefix}\n{suffix}" for prefix, suffix in unique_parts[1:]],
    ]


def test_removes_51_word_duplicates_at_any_offset_but_not_50(spark, as_if_huge):
    source_words = words(300, seed=14)
    texts = [" ".join(source_words)]
    expected = [" ".join(source_words)]
    for n in range(120):
        passage = " ".join(source_words[n : n + 50 + n % 3])
        texts.append(f"It starts{n} {passage} ends{n} here.")
        expected.append(f"It starts{n} ends{n} here." if n % 3 else texts[-1])
    repeated_passage = " ".join(words(51, seed=15))
    texts += [f"One {repeated_passage} two {repeated_passage} three.", "echo " * 200]
    assert collect_deduplicated_texts(spark, texts) == [
        *expected,
        f"One {repeated_passage} two three.",
        "echo",
    ]


def test_randomly_spliced_texts_match_sequential_reference(spark):
    rng = random.Random(16)
    texts = [
        generate_text(400, seed=17),
        " ".join(words(400, seed=18)),
        "tick tock tack " * 40,
    ]
    for _ in range(150):
        spliced_words = []
        for source_words in map(str.split, rng.choices(texts, k=3)):
            spliced_words += source_words[rng.randrange(len(source_words)) :][
                : rng.randint(30, 130)
            ]
        texts.append(" ".join(spliced_words))
    rng.shuffle(texts)
    rows = sorted(remove_repeated_spans(documents(spark, enumerate(texts))).collect())
    assert [
        (row.text.split(), row.n_removed_sentences) for row in rows
    ] == reference_sentence_dedup(texts)


def test_duplicate_span_matching_rules(spark):
    long_sentence = " ".join(words(55, seed=11)) + "."
    filler = generate_text(24, seed=12)
    cases = [
        (f"{PASSAGE} {filler} {PASSAGE}", f"{PASSAGE} {filler}"),
        (PASSAGE.replace(" ", " \t "), ""),
        (PASSAGE.upper(), PASSAGE.upper()),
        (generate_text(16, seed=10), generate_text(16, seed=10)),
        ("Yes. No. Yes. No.", "Yes. No. Yes. No."),
        (
            f"Yes. No. Yes. No. {long_sentence} End.",
            f"Yes. No. Yes. No. {long_sentence} End.",
        ),
        (f'"Begin!" {long_sentence} Stop.', '"Begin!" Stop.'),
        (f"{long_sentence} End.", ""),
        ("。".join(words(20, seed=13, letters="語文字")) + "。",) * 2,
        ("前。" + "。".join(words(20, seed=13, letters="語文字")) + "。", "前。"),
    ]
    assert collect_deduplicated_texts(spark, [text for text, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark, no_docs):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (None, PASSAGE), (99, PASSAGE)])
    rows = remove_repeated_spans(
        with_conflicting_columns(docs_df, "doc", "digest", "cuts", "n_removed_chars")
    ).collect()
    expected = [(*row, 0) for row in [*EDGE_CASE_ROWS, (99, PASSAGE)]] + [
        (None, "", len(PASSAGE))
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_removed_chars) for row in rows
    ) == Counter(expected)
    assert all(
        row.cuts == "mine" and (row.n_chars or 0) == len(row.text or "") for row in rows
    )
    assert remove_repeated_spans(no_docs).collect() == []
