"""Tests for sequence packing against a reference best-fit loop, and for exact round trips of token IDs."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, read, tuples
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    table,
    with_conflicting_columns,
)
from trug.llm import queries, tokens
from trug.llm.packing import best_fit_decreasing, pack_documents


def tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def tokenize_and_chunk(
    tokenizer: Tokenizer, doc_id: int | None, text: str | None, max_length: int
) -> list[tuple]:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    return [
        (doc_id, start, len(ids), ids[start : start + max_length])
        for start in range(0, len(ids), max_length)
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_assigns_each_chunk_to_best_fit_bin(case):
    capacity, lengths = case
    bin_ids, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    bin_loads = defaultdict(int)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        best_load = max(
            (load for load in bin_loads.values() if load + lengths[i] <= capacity),
            default=0,
        )
        assert offsets[i] == bin_loads[bin_ids[i]] == best_load
        bin_loads[bin_ids[i]] += lengths[i]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = tokens.Encoder(tokenizer.to_str())
    fragments = [
        *"aZİΣé'1.😀\x00\x1c\x85   \t\n",
        "'s",
        "word",
        "<|endoftext|>",
        tokens.SEPARATOR,
    ]

    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=15).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, sizes = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected

    assert_matches_tokenizer()


def test_edge_case_rows_round_trip_through_packing(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    actual = []
    packed_df = pack_documents(
        with_conflicting_columns(table(spark, edge_case_rows())),
        tokenizer_path(),
        500,
        2,
        pad_id=7,
        pool_windows=2,
    )
    sequences = tuples(packed_df)
    for _, size, packed_ids, chunks in sequences:
        ids = np.frombuffer(packed_ids, "<u4").tolist()
        assert ids[size:] == [7] * (0 if size.bit_count() == 1 else 500 - size)
        assert [0, *np.cumsum([chunk["length"] for chunk in chunks])] == [
            *(chunk["offset"] for chunk in chunks),
            size,
        ]
        actual += [
            (
                c["doc_id"],
                c["start"],
                c["doc_tokens"],
                ids[c["offset"] :][: c["length"]],
            )
            for c in chunks
        ]
    assert len({sequence[0] for sequence in sequences}) == len(sequences)
    assert_same_rows(
        actual,
        [
            chunk
            for doc_id, text, *_ in edge_case_rows()
            for chunk in tokenize_and_chunk(tokenizer, doc_id, text, 500)
        ],
    )


@pytest.mark.parametrize(("texts", "lengths"), [(0, []), (3, [16]), (4, [4])])
def test_power_of_two_length_sequence_is_not_padded(spark, texts, lengths):
    packed_df = pack_documents(
        create_documents_df(spark, [None] * texts).coalesce(1), tokenizer_path(), 16, 2
    )
    assert [len(ids) // 4 for (ids,) in tuples(packed_df.select("ids"))] == lengths


def test_packs_entire_corpus_with_low_padding_overhead(spark, larger_tables):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    chunks = tuples(queries.packed_pieces(spark, larger_tables))
    expected = [
        (
            doc_id,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
            doc_tokens,
        )
        for row in read(larger_tables, "documents", "doc_id", "text")
        for doc_id, start, doc_tokens, ids in tokenize_and_chunk(tokenizer, *row, 4096)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert max(chunk[2] + chunk[6] for chunk in chunks) == 4096
    assert 4096 * len({chunk[5] for chunk in chunks}) <= 1.01 * sum(
        chunk[2] for chunk in chunks
    )
