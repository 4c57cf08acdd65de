import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from fluebook.llm import queries, range_coder, token_files
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    create_docs_df,
    generate_edge_case_rows,
    generate_text,
    collect_records,
)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 5000),
    st.sampled_from([1, 2, 300, 70_000]),
    st.floats(0.01, 1),
    st.integers(0),
)
def test_range_coder_round_trips(num_symbols, alphabet_size, uniformity, seed):
    symbols = (
        np.random.default_rng(seed).random(num_symbols) ** (1 / uniformity)
        * alphabet_size
    ).astype(int)
    decoded = range_coder.decode(
        range_coder.encode(symbols, alphabet_size), num_symbols, alphabet_size
    )
    assert np.array_equal(decoded, symbols)


def test_each_context_order_improves_compression():
    def measure_bits_per_symbol(symbols) -> float:
        payload = range_coder.encode(np.array(symbols), 64)
        assert np.array_equal(range_coder.decode(payload, len(symbols), 64), symbols)
        return 8 * len(payload) / len(symbols)

    skewed = np.minimum(np.random.default_rng(0).geometric(0.5, 200_000), 63)
    second_order = [1, 1]
    while len(second_order) < 200_000:
        second_order.append((second_order[-1] + 7 * second_order[-2]) % 61)
    assert measure_bits_per_symbol(skewed) < 2.5
    assert measure_bits_per_symbol(np.arange(200_000) * 5 % 61) < 0.5
    assert measure_bits_per_symbol(second_order) < 1


def test_detects_corruption_anywhere_in_block():
    ids = np.arange(40, dtype="<u4") ** 2
    block = token_files.pack_block(
        token_files.Documents(pa.array([1, 2]), np.array([39, 1]), ids)
    )
    assert np.array_equal(token_files.unpack_block(block).ids, ids)
    # Simulate corruption by flipping one bit in each byte in turn.
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*flipped_blocks, block[:-4], b""]:
        with pytest.raises(token_files.CorruptBlockError):
            token_files.unpack_block(corrupt_block)


def test_edge_case_rows_round_trip_in_order_across_blocks(
    spark, encoder, plain_ids, tmp_path
):
    rng = Random(0)
    rows = generate_edge_case_rows() + [
        (doc_id, generate_text(rng, 30)) for doc_id in rng.sample(range(10, 9000), 300)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = create_docs_df(spark, rows)
        token_files.write_token_files(docs, encoder, str(tmp_path), block_tokens=3000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    blocks = pq.read_table(tmp_path / "blocks")
    assert len(blocks) > len(blocks["part"].unique()) > 1

    stored_rows = collect_records(
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start")
    )
    assert [row["doc_id"] for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]
    end_offsets = accumulate(row["n_tokens"] for row in stored_rows)
    assert [row["start"] for row in stored_rows] == [0, *end_offsets][:-1]
    actual = Counter(
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4").tolist())
        for row in stored_rows
    )
    assert actual == Counter((doc_id, *plain_ids(text)) for doc_id, text in rows)


def test_empty_input_writes_empty_output_that_is_not_overwritten(
    spark, encoder, tmp_path
):
    token_files.write_token_files(create_docs_df(spark, []), encoder, str(tmp_path))
    with pytest.raises(AnalysisException):
        token_files.write_token_files(
            create_docs_df(spark, [(1, "a")]), encoder, str(tmp_path)
        )
    assert collect_records(token_files.read_token_files(spark, str(tmp_path))) == []


def test_roundtrip_query_matches_reference_tokenization(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_roundtrip(spark, sample_dir)) == expected
    )
