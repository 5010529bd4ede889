"""Decode small basket files stored as raw bytes in a table, with mixed encodings and line endings.

An upload table has ``upload_id``, ``text_encoding`` (``utf-8``, ``latin-1``, or null for ``utf-8``) and
``file_bytes``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trug.functions.baskets import parse_basket_items, parse_basket_name
from trug.sources.basket_files import BYTE_ORDER_MARK

LINE_END_PATTERN = r"\r\n|\n|\r"


def _decode_error_reason() -> Column:
    """Return the reason an upload cannot be decoded, or null if it can. Any byte sequence is valid Latin-1."""
    encoding = F.coalesce("text_encoding", F.lit("utf-8"))
    is_invalid_utf8 = (encoding == "utf-8") & ~F.is_valid_utf8(
        F.col("file_bytes").cast("string")
    )
    return F.when(~encoding.isin("utf-8", "latin-1"), "unknown_encoding").when(
        is_invalid_utf8, "invalid_bytes"
    )


def undecodable_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the uploads that cannot be decoded, with an added ``reason`` column."""
    return uploads_df.withColumn("reason", _decode_error_reason()).filter(
        F.col("reason").isNotNull()
    )


def decode_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse decodable uploads into one row per line: ``upload_id``, zero-based ``line_no``, ``name``, ``items``."""
    utf8_text = F.regexp_replace(
        F.col("file_bytes").cast("string"), f"^{BYTE_ORDER_MARK}", ""
    )
    latin1_text = F.decode("file_bytes", "ISO-8859-1")
    text = F.when(F.col("text_encoding") == "latin-1", latin1_text).otherwise(utf8_text)
    split_df = uploads_df.filter(_decode_error_reason().isNull()).select(
        "upload_id", F.split(text, LINE_END_PATTERN).alias("pieces")
    )
    # Text after the final line ending counts as a line only if it is non-empty.
    line_count = F.size("pieces") - (F.element_at("pieces", -1) == "").cast("int")
    lines_df = split_df.select(
        "upload_id",
        F.posexplode(F.slice("pieces", 1, line_count)).alias("line_no", "line"),
    )
    return lines_df.select(
        "upload_id",
        F.col("line_no").cast("bigint"),
        parse_basket_name("line").alias("name"),
        parse_basket_items("line").alias("items"),
    )
