import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from hearthbook.llm import pfor, queries
from hearthbook.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_sample_dir


def decode_token_stream(rows) -> list[int]:
    return np.frombuffer(
        b"".join(row.token_ids for row in sorted(rows, key=lambda row: row.start)),
        "<u4",
    ).tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(count, base_bits, outlier_bits, percentile):
    rng = np.random.default_rng(count)
    values = rng.integers(
        0, 1 << np.where(rng.random(count) < 0.08, outlier_bits, base_bits)
    )
    assert (
        pfor.decode(*pfor.encode(values, percentile))[:count].tolist()
        == values.tolist()
    )


def test_pfor_block_stores_minimum_bit_packed_values_and_outliers():
    values = np.tile([1000, 1001, 1002, 1003], 32)
    values[5] = 1001 + (0x1234 << 2)
    blocks, offsets = pfor.encode(np.append(values, [7] * 128))
    first_block = (
        (1000).to_bytes(4, "little")
        + bytes([2, 1, 2])
        + bytes([0b11100100] * 32)
        + bytes([5, 0x34, 0x12])
    )
    assert blocks == first_block + bytes(
        [7, 0, 0, 0, 0, 0, 0]
    ) and offsets.tolist() == [0, len(first_block)]
    assert pfor.decode(blocks, offsets[1:]).tolist() == [7] * 128


def test_sample_round_trips_in_doc_id_order(spark, sample, word_tokenizer):
    expected, start = [], 0
    for row in sample:
        token_ids = np.array([*reference_token_ids(word_tokenizer, row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(
            map(
                tuple,
                queries.token_file_index(spark, get_sample_dir("sf0.01")).collect(),
            )
        )
        == expected
    )


def test_random_access_by_document_or_token_offset_across_files(
    spark, tmp_path, no_broadcast, word_tokenizer
):
    rows = [(n * 37 % 101, generate_text(n, seed=n)) for n in range(101)]
    tokens_by_doc = {
        doc_id: [*reference_token_ids(word_tokenizer, text), 2]
        for doc_id, text in sorted(rows)
    }
    stream = sum(tokens_by_doc.values(), [])
    output_dir = str(tmp_path)
    write_token_files(
        documents(spark, rows), word_tokenizer, 2, output_dir, segment_tokens=600
    )
    assert len(list(tmp_path.glob("segments/*.parquet"))) > 2
    assert decode_token_stream(read_token_files(spark, output_dir).collect()) == stream
    assert (
        decode_token_stream(
            read_token_files(spark, output_dir, range(40, 43)).collect()
        )
        == tokens_by_doc[40] + tokens_by_doc[41] + tokens_by_doc[42]
    )
    for start, stop in [
        (0, 1),
        (127, 129),
        (1000, 7001),
        (50, 50),
        (len(stream) - 3, len(stream) + 9),
    ]:
        assert (
            decode_token_stream(
                read_token_range(spark, output_dir, start, stop).collect()
            )
            == stream[start:stop]
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, rows), word_tokenizer, 2, output_dir)


def test_distributes_null_id_rows_across_shards_in_text_order(
    spark, tmp_path, no_broadcast, word_tokenizer
):
    texts = [generate_text(16, seed=n, letters="aelnéж語") for n in range(400)]
    write_token_files(
        documents(spark, [(None, text) for text in texts]),
        word_tokenizer,
        2,
        str(tmp_path),
    )
    segments_df = spark.read.parquet(str(tmp_path / "segments"))
    shard_sizes = (
        segments_df.selectExpr("shard", "explode(doc_ids)")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert max(size for _, size in shard_sizes) < len(texts) / 4
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [decode_token_stream([row]) for row in actual] == [
        [*reference_token_ids(word_tokenizer, text), 2] for text in sorted(texts)
    ]


def test_writes_all_edge_case_rows(spark, tmp_path, odd_docs, no_docs, word_tokenizer):
    write_token_files(
        with_conflicting_columns(odd_docs, "shard", "start"),
        word_tokenizer,
        2,
        str(tmp_path / "odd"),
    )
    actual = read_token_files(spark, str(tmp_path / "odd")).orderBy("start").collect()
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    expected = [
        (doc_id, [*reference_token_ids(word_tokenizer, text), 2])
        for doc_id, text in sorted_rows
    ]
    assert [(row.doc_id, decode_token_stream([row])) for row in actual] == expected
    write_token_files(no_docs, word_tokenizer, 2, str(tmp_path / "empty"))
    assert read_token_files(spark, str(tmp_path / "empty")).collect() == []
