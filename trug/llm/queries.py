"""Queries that apply the corpus operators to the ``documents``, ``labels`` and ``embeddings`` tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.llm.language import fit_language_model, identify_languages
from trug.llm.mixing import Mix, assign_cyclic_weights, compute_document_sizes, plan_mix
from trug.llm.packing import pack_documents, sequence_pieces
from trug.llm.personal_data import find_personal_data, fit_skip_chain_crf
from trug.llm.personal_patterns import PATTERNS
from trug.llm.quality import assess_quality
from trug.llm.search import PivotIndex, quantize
from trug.llm.secret_scan import GENERIC_RULES, BlobScanStore
from trug.llm.simhash import find_near_duplicates
from trug.llm.toxicity import fit_toxicity_model, score_toxicity
from trug.sources.tables import read_table
from trug.workspace import new_scratch_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2
MIN_WORDS = 50


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table using ``DOCUMENTS_SCHEMA``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{sf_dir}/documents.parquet")


def plan_training_mix(sizes: DataFrame) -> Mix:
    """Plan a training mix from document sizes using ``SOURCE_WEIGHTS``, ``MIX_SIZE_RATIO`` and ``MAX_EPOCHS``."""
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_SIZE_RATIO, MAX_EPOCHS
    )


def pack_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per piece. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = sequence_pieces(
        pack_documents(documents, tokenizer_file, CONTEXT_LENGTH, EOS_TOKEN_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: list[str]
) -> list[Column]:
    """Build report columns: per-type counts and a SHA-256 digest of ``base_spans``, plus all ``spans`` as a string."""
    counts = [
        (F.size(base_spans) - F.size(F.array_remove(base_spans["kind"], kind))).cast(
            "bigint"
        )
        for kind in kinds
    ]
    count_cols = [count.alias(f"n_{kind}") for count, kind in zip(counts, kinds)]
    return [
        *count_cols,
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    sizes = compute_document_sizes(read_documents(spark, sf_dir))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mixed = plan_training_mix(sizes).with_copies(sizes)
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the pattern matches only."""
    documents = read_documents(spark, sf_dir)
    spans = F.col("personal_spans")
    report_cols = _span_report_columns(
        spans, F.filter(spans, lambda span: span["by_pattern"]), list(PATTERNS)
    )
    return find_personal_data(documents, fit_skip_chain_crf(documents)).select(
        "doc_id", *report_cols
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, excluding self-matches.

    Embeddings are quantized in steps of 1/256.
    """
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    query_vectors = vectors.filter(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return PivotIndex.build(vectors).search(query_vectors, k=5, skip_own=True)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A fifth of the labels are held out from training."""
    documents = read_documents(spark, sf_dir)
    held_out = _in_fold(0, 5)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(
        documents, fit_toxicity_model(documents, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_spans",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's primary language and language spans. A quarter of the rows are held out from training."""
    documents = read_documents(spark, sf_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets using a fresh scan store, with counts and a digest of the generic rule matches."""
    scanned = BlobScanStore(spark, new_scratch_path(spark, "blob-ledger")).scan(
        read_documents(spark, sf_dir), ["doc_id"]
    )
    spans = F.col("secrets")
    kinds = [rule.kind for rule in GENERIC_RULES]
    return scanned.select(
        "doc_id",
        *_span_report_columns(
            spans, F.filter(spans, lambda s: s["kind"].isin(kinds)), kinds
        ),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents to keep: those with a quality of at least 0.5 that are neither too short nor mostly repetition."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    flag_cols = base_failed.alias("base_failed"), (
        ~base_failed & (F.col("quality") >= 0.5)
    ).alias("kept")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assess_quality(read_documents(spark, sf_dir)).select(
        "doc_id", *count_cols, *flag_cols, "quality", "against"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_training_pieces(read_documents(spark, sf_dir)).drop("ids")
