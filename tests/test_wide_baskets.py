"""Test that the join-based itemset search distributes the subsets of a single wide basket across tasks."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import tuples
from trug.operators.mining import search
from trug.operators.summaries import create_local_df


@pytest.mark.parametrize(("width", "size"), [(90, 1), (91, 1), (92, 1), (25, 2)])
def test_extend_itemsets_generates_each_candidate_once_without_skew(
    spark, monkeypatch, width, size
):
    monkeypatch.setattr(search, "STRIP", 3)
    rows = [(0, list(items)) for items in combinations(range(width), size)] + [
        (1, list(range(size)))
    ]
    extended_df = search._extend_itemsets(
        create_local_df(spark, rows, "basket bigint, items array<int>"), size
    )
    candidates, partition_ids = zip(
        *tuples(extended_df.select("items", F.spark_partition_id()))
    )
    assert sorted(map(tuple, candidates)) == list(combinations(range(width), size + 1))
    assert max(Counter(partition_ids).values()) < len(candidates) / 2
