"""Tests for the output of each pipeline stage on the sample corpus and on edge-case rows."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, get_scratch_size_bytes, tuples
from tests.llm.corpus import (
    LONG_DOC_ID,
    create_documents_df,
    edge_case_rows,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from trug.llm.queries import read_documents

DOC_ID_COUNTS = Counter(doc_id for doc_id, *_ in edge_case_rows())


def test_each_stage_consumes_previous_stage_output(spark, sample_tables, tmp_path):
    scratch_bytes = get_scratch_size_bytes(spark)
    chunks = tuples(corpus_pipeline.run(spark, sample_tables, str(tmp_path)))
    part_files = set(tmp_path.rglob("part-*"))
    assert_same_rows(corpus_pipeline.run(spark, sample_tables, str(tmp_path)), chunks)
    assert (
        set(tmp_path.rglob("part-*")) == part_files
        and get_scratch_size_bytes(spark) == scratch_bytes
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    input_df = read_documents(spark, sample_tables)
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:4])
    original, identified, deduped, redacted, mixed = map(
        tuples, [input_df, *stage_dfs[:4]]
    )

    assert set(deduped) < set(identified) <= set(original) and len(
        identified
    ) >= 0.98 * len(original)
    assert (
        len({row[1] for row in deduped})
        == len(deduped)
        >= 0.97 * len({row[1] for row in identified})
    )
    assert any("@" in row[1] for row in deduped) and not any(
        "@" in row[1] for row in redacted
    )
    assert {row for row in deduped if not re.search("[0-9]", row[1])} < set(redacted)
    assert len(redacted) == len(deduped) and all(
        row[4] == len(row[1]) for row in redacted
    )
    words_before, words_after = (
        sum(len(split_on_whitespace(row[1])) for row in rows)
        for rows in (redacted, mixed)
    )
    assert set(mixed) <= set(redacted) and words_after == pytest.approx(
        1.5 * words_before, rel=0.05
    )
    assert Counter(chunk[0] for chunk in chunks if chunk[1] == 0) == Counter(
        row[0] for row in mixed
    )
    assert all(len(chunk[-1]) == 4 * chunk[2] for chunk in chunks)
    assert len({(chunk[0], chunk[5]) for chunk in chunks}) == len(
        chunks
    ), "a sequence holds a document twice"


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (
            corpus_pipeline.keep_identified_languages,
            Counter([1, 1, 2, 7, None, LONG_DOC_ID]),
        ),
        (corpus_pipeline.remove_near_duplicates, Counter([1, 3, 6, 7, LONG_DOC_ID])),
        (corpus_pipeline.redact, DOC_ID_COUNTS),
        (corpus_pipeline.pack, DOC_ID_COUNTS),
    ],
)
def test_stage_retains_expected_edge_case_rows(spark, stage, expected):
    result_df = stage(
        spark, with_conflicting_columns(table(spark, edge_case_rows())), "unused"
    )
    if stage is corpus_pipeline.pack:
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.columns == corpus_pipeline.COLUMNS
    assert (
        Counter(doc_id for (doc_id,) in tuples(result_df.select("doc_id"))) == expected
    )


def test_small_edge_case_sources_are_sampled_twice(spark):
    mixed_df = corpus_pipeline.mix_sources(
        spark, with_conflicting_columns(table(spark, edge_case_rows())), "unused"
    )
    small_source_rows = [row for row in edge_case_rows() if row[3] in ("web", None)]
    assert mixed_df.columns == corpus_pipeline.COLUMNS
    assert Counter(
        row[:4] for row in tuples(mixed_df) if row[3] in ("web", None)
    ) == Counter(2 * small_source_rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
