import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fluebook.llm import packing, queries
from fluebook.llm.packing import (
    OpenWindows,
    chunk_documents,
    pack_documents,
    assign_chunk_positions,
)
from fluebook.llm.tokenizing import TextEncoder
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    create_docs_df,
    generate_edge_case_rows,
    generate_text,
    collect_records,
)


def check_and_get_sequence_lengths(chunks: list[dict]) -> list[int]:
    """Assert that each sequence's chunks are contiguous from offset 0; return sequence lengths."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n'sΣİ́e1.  \x1c\x85"), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, counts = encoder.encode(pa.array(texts))
    assert [row.tolist() for row in np.split(ids, np.cumsum(counts))[:-1]] == [
        plain_ids(text) for text in texts
    ]


def test_punctuation_after_unicode_characters_matches_full_text_encoding(
    encoder, plain_ids
):
    code_points = [*range(0x3100), *range(0xF900, 0x12000)]
    text = (
        " ".join(
            f"A{chr(code_point)}'. {chr(code_point)}!" for code_point in code_points
        )
        + " <|ENDOFTEXT|>."
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    encoder = TextEncoder.from_file(spark, "byte_bpe_50k.json", 50256)
    text = "Two  words\n and more"
    expected = Tokenizer.from_str(encoder.definition.value).encode(text).ids
    assert encoder.encode(pa.array([text]))[0].tolist() == [*expected, 50256]


@given(st.data(), st.integers(1, 40))
def test_open_windows_selects_best_fit(data, window_size):
    windows, free_capacities = OpenWindows(window_size), []
    for length in data.draw(st.lists(st.integers(1, window_size), max_size=60)):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length),
            default=window_size,
        )
        window_index, offset = windows.put(length)
        free_capacities += [window_size] * (window_index == len(free_capacities))
        assert free_capacities[window_index] == best_fit == window_size - offset
        free_capacities[window_index] -= length


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, encoder, plain_ids):
    actual = Counter()
    for sequence in collect_records(
        pack_documents(
            create_docs_df(spark, generate_edge_case_rows()), encoder, 1000, pad_id=7
        )
    ):
        ids, num_tokens = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["n_tokens"],
        )
        assert ids[num_tokens:] == [7] * (
            0 if num_tokens.bit_count() == 1 else 1000 - num_tokens
        )
        for chunk in sequence["pieces"]:
            chunk_tokens = ids[chunk["offset"] : chunk["offset"] + chunk["length"]]
            actual[chunk["doc_id"], chunk["start"], *chunk_tokens] += 1
    tokenized_docs = [
        (doc_id, plain_ids(text)) for doc_id, text in generate_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 1000])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 1000)
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark, encoder):
    (sequence,) = collect_records(
        pack_documents(create_docs_df(spark, [(1, "a"), (2, "b")]), encoder, 16)
    )
    assert len(sequence["ids"]) == 4 * 4


def test_sharded_packing_is_dense_and_independent_of_partitioning(spark, encoder):
    rng = Random(0)
    docs = create_docs_df(
        spark,
        [(doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(1500)],
    )
    positions = assign_chunk_positions(
        chunk_documents(docs, encoder, 256), 256, shards=4
    ).toArrow()
    lengths = check_and_get_sequence_lengths(collect_records(positions))
    assert max(lengths) <= 256 and sum(lengths) > 0.98 * 256 * len(lengths)
    repartitioned_result = assign_chunk_positions(
        chunk_documents(docs.repartition(5), encoder, 256), 256, shards=4
    )
    assert collect_sorted_rows(repartitioned_result) == collect_sorted_rows(positions)


def test_assigns_positions_to_all_duplicate_rows(spark, encoder):
    docs = spark.range(30_000).selectExpr("7L AS doc_id", "'a b' AS text")
    positions = collect_records(
        assign_chunk_positions(chunk_documents(docs, encoder, 100), 100, shards=3)
    )
    lengths = check_and_get_sequence_lengths(positions)
    assert len(positions) == 30_000 and max(lengths) == 99 and len(lengths) < 920


def test_handles_empty_input_and_rejects_oversized_chunk(spark, encoder):
    assert collect_records(pack_documents(create_docs_df(spark, []), encoder, 8)) == []
    with pytest.raises(ValueError):
        OpenWindows(8).put(9)


def test_packed_pieces_query_covers_every_document(spark, sample_dir, plain_ids):
    docs = collect_records(pq.read_table(f"{sample_dir}/documents.parquet"))
    tokens_by_doc = {
        doc["doc_id"]: np.array(plain_ids(doc["text"]), "<u4") for doc in docs
    }
    chunks = collect_records(queries.packed_pieces(spark, sample_dir))
    for chunk in chunks:
        doc_tokens = tokens_by_doc[chunk["doc_id"]]
        assert chunk["doc_tokens"] == len(doc_tokens)
        assert chunk["ids_crc32"] == zlib.crc32(
            doc_tokens[chunk["start"] :][: chunk["length"]]
        )
    lengths = check_and_get_sequence_lengths(chunks)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 4096 * len(lengths)
    )


def test_packed_pieces_query_computes_checksums_from_packed_ids(
    spark, tmp_path, monkeypatch, plain_ids
):
    def pack_with_zeroed_ids(*args, **kwargs):
        # Simulate corruption by setting every packed token ID to 0.
        return pack_documents(*args, **kwargs).withColumn("ids", lit(bytes(4 * 4096)))

    monkeypatch.setattr(packing, "pack_documents", pack_with_zeroed_ids)
    create_docs_df(spark, generate_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    chunks = queries.packed_pieces(spark, str(tmp_path))
    token_counts = [
        (doc_id, len(plain_ids(text))) for doc_id, text in generate_edge_case_rows()
    ]
    assert Counter(
        collect_sorted_rows(chunks, "doc_id", "start", "doc_tokens", "ids_crc32")
    ) == Counter(
        (
            doc_id,
            start,
            num_tokens,
            zlib.crc32(bytes(4 * min(4096, num_tokens - start))),
        )
        for doc_id, num_tokens in token_counts
        for start in range(0, num_tokens, 4096)
    )
