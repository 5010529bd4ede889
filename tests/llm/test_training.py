"""Test that training samples respect row and byte limits regardless of text size, duplicates and partitioning."""

import pytest

from tests.helpers import assert_same_rows, get_scratch_size_bytes, tuples
from tests.llm.corpus import LONG_DOC_ID, create_documents_df, edge_case_rows, table
from trug.llm.training import fetch_texts


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "expected"), [(7, 10**6, 7), (50, 4500, 4), (50, 100, 0)]
)
def test_applies_stricter_limit_without_truncating_texts(
    spark, max_rows, max_bytes, expected
):
    corpus_df = create_documents_df(spark, ["é" * 500] * 40).select("doc_id", "text")
    scratch_bytes_before = get_scratch_size_bytes(spark)
    sample = fetch_texts(corpus_df, max_rows, max_bytes, 0)
    assert sample["text"].to_pylist() == ["é" * 500] * expected
    assert sample.equals(
        fetch_texts(corpus_df.union(corpus_df).repartition(5), max_rows, max_bytes, 0)
    )
    assert get_scratch_size_bytes(spark) == scratch_bytes_before


def test_deduplicates_edge_case_rows_and_skips_oversized_text(spark):
    sample = fetch_texts(
        table(spark, edge_case_rows()).select("doc_id", "text"), 100, 100_000, 0
    )
    assert_same_rows(
        tuples(sample),
        {
            (doc_id, text or "")
            for doc_id, text, *_ in edge_case_rows()
            if doc_id != LONG_DOC_ID
        },
    )
