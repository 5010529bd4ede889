"""Tests that texts are passed to tasks untruncated, in size-limited batches."""

import pyarrow.compute as pc
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import create_documents_df
from trug.llm.columns import BATCH_BYTES, BATCH_BYTES_CONF_KEY, with_text_analysis


@pytest.mark.parametrize("own_limit", [None, 1000])
def test_preserves_oversized_text_and_custom_batch_limit(spark, own_limit):
    session = spark.newSession()
    sizes = [3, BATCH_BYTES + 1, 0, 5000]
    if own_limit:
        session.conf.set(BATCH_BYTES_CONF_KEY, own_limit)
    docs_df = create_documents_df(session, ["x" * size for size in sizes])
    result_df = with_text_analysis(
        docs_df, lambda texts: {"size": pc.binary_length(texts)}, "size int"
    )
    assert_same_rows(result_df.select("doc_id", "size"), enumerate(sizes))
    assert int(session.conf.get(BATCH_BYTES_CONF_KEY)) == (own_limit or BATCH_BYTES)
