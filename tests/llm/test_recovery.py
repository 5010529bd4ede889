"""Test that shuffle-dependent results can be recomputed after executor loss."""

import pytest

from tests.helpers import assert_same_rows, simulate_executor_loss, tuples
from trug.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.nearest_embeddings,
        queries.source_mix,
        queries.secret_report,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, sample_tables, query):
    result_df = query(spark, sample_tables)
    rows_before_loss = tuples(result_df)
    simulate_executor_loss(spark)
    assert rows_before_loss
    assert_same_rows(result_df, rows_before_loss)
