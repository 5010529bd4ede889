"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. Its result is
checkpointed as Parquet in shared storage, so losing an executor recomputes at most one stage.

All stages process texts without truncation, drop extra columns, return empty output for empty input, and use the
tie-breaking rules of the underlying operator.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.llm import queries
from trug.llm.language import UNDETERMINED, fit_language_model, identify_languages
from trug.llm.mixing import compute_document_sizes
from trug.llm.personal_data import fit_skip_chain_crf, redact_personal_data
from trug.llm.simhash import drop_near_duplicates
from trug.sources.store import ensure_table, ensure_settings
from trug.workspace import new_scratch_path, temporary_tables

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose dominant language is one of the corpus's language labels.

    Texts that are null or contain no letters are dropped, as are all rows if there are no ``lang`` labels. A null
    ``lang`` alone does not exclude a row, and duplicate rows are kept or dropped together.
    """
    identified_df = identify_languages(docs.select(COLUMNS), fit_language_model(docs))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.filter(is_identified).select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per SimHash cluster. Texts without words form one cluster; null IDs are dropped."""
    return drop_near_duplicates(
        docs.select(COLUMNS), queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null texts remain null."""
    redacted_df = redact_personal_data(docs.select(COLUMNS), fit_skip_chain_crf(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the training mix. Null is treated as its own source.

    Rows are emitted epoch by epoch, because adjacent copies would be packed into the same sequence.
    """
    mix = queries.plan_training_mix(compute_document_sizes(docs))
    return reduce(
        DataFrame.union,
        [mix.epoch(docs.select(COLUMNS), epoch) for epoch in range(queries.MAX_EPOCHS)],
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``; ``offset`` orders the chunks within a sequence.

    Every row is packed, including duplicates. A null or empty text produces only the EOS token.
    """
    return queries.pack_training_pieces(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the last stage's stored result.

    Results are written to ``output``, which defaults to a new path in the session's scratch directory. Rerunning with
    the same ``output`` resumes an interrupted pipeline after its last completed stage.
    """
    docs = queries.read_documents(spark, sf_dir)
    output = output or new_scratch_path(spark, "corpus")
    ensure_settings(spark, output, input=sf_dir)
    for name, stage in STAGES:
        with temporary_tables():
            docs = ensure_table(
                spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
            )
    return docs
