import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import tokenizer as tokenizer_module
from hearthbook.llm.tokenizer import Tokenizer
from tests.llm.texts import EDGE_CASE_ROWS, reference_token_ids, generate_text

EDGE_CASE_CHARS = "\u00a0\u0085\u2003\u3000\u180e\u0301\u200b\x1c\uffff"
FRAGMENTS = [*"aZ9 \n\t\r.,!'éßΣ×語😀", *EDGE_CASE_CHARS, "'s", "  ", "<|endoftext|>"]


def encode(
    tokenizer: Tokenizer, texts: list[str], end_id: int | None = None
) -> list[list[int]]:
    ids, offsets = tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary()), end_id
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def tokenizer(request):
    return request.getfixturevalue(request.param)


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, texts):
    assert encode(tokenizer, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_appends_end_id_to_each_text(tokenizer):
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert encode(tokenizer, texts, end_id=2) == [
        [*reference_token_ids(tokenizer, text), 2] for text in texts
    ]


def test_token_ids_are_unchanged_when_cache_is_full(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "REMEMBERED_BYTES", 0)
    text = generate_text(200, seed=77)
    assert (
        encode(tokenizer, [text])
        == encode(tokenizer, [text])
        == [reference_token_ids(tokenizer, text)]
    )


def test_custom_pre_tokenizer_encodes_unsplit_text_and_changes_version(byte_tokenizer):
    definition = json.loads(byte_tokenizer.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    custom_tokenizer = Tokenizer(byte_tokenizer.name, json.dumps(definition))
    assert encode(custom_tokenizer, ["One, two.\nThree"]) == [
        reference_token_ids(custom_tokenizer, "One, two.\nThree")
    ]
    assert custom_tokenizer.version != byte_tokenizer.version
