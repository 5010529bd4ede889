"""Jobs that ingest and export baskets as tables and files.

The load jobs are idempotent: they reuse any table completed by an earlier run, so reruns create no duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.functions.rendering import format_report_line
from trug.operators.baskets import build_basket_lines, validate_lines
from trug.sources.basket_files import (
    read_numbered_baskets,
    write_basket_lines,
    write_lines,
)
from trug.sources.store import ensure_table, exists
from trug.sources.uploads import decode_uploads, undecodable_uploads
from trug.workspace import temporary_tables


@dataclass(frozen=True)
class IngestResult:
    """Input split into the ``accepted`` rows and a stored ``quarantine`` table of rejected rows."""

    accepted: DataFrame
    quarantine: DataFrame


def load_baskets(
    spark: SparkSession, path: str, output: str, encoding: str = "utf-8"
) -> DataFrame:
    """Load basket files into a table with ``id bigint`` (the line number), ``name`` and ``items``."""
    with temporary_tables():
        return ensure_table(
            spark, output, lambda: read_numbered_baskets(spark, path, encoding)
        )


def load_validated(
    lines_df: DataFrame,
    known_items: Sequence[str],
    output: str,
    nouns: tuple[str, str] = ("name", "item"),
) -> IngestResult:
    """Validate lines (``file_name``, ``byte_offset``, ``line_text``) and load the valid ones into ``output/baskets``.

    Invalid lines are written unchanged, with their ``verdict``, to ``output/quarantine``; see ``validate_lines``.
    """
    spark = lines_df.sparkSession
    checked_df = validate_lines(lines_df, "line_text", known_items, nouns)
    valid_df = checked_df.filter(F.col("verdict") == "ok").select(
        "file_name", "byte_offset", "name", "items"
    )
    invalid_df = checked_df.filter(F.col("verdict") != "ok").select(
        "file_name", "byte_offset", "line_text", "verdict"
    )
    return IngestResult(
        ensure_table(spark, f"{output}/baskets", lambda: valid_df),
        ensure_table(spark, f"{output}/quarantine", lambda: invalid_df),
    )


def load_uploads(uploads_df: DataFrame, output: str) -> IngestResult:
    """Write decoded upload lines to ``output/baskets`` and undecodable uploads to ``output/quarantine``."""
    spark = uploads_df.sparkSession
    return IngestResult(
        ensure_table(spark, f"{output}/baskets", lambda: decode_uploads(uploads_df)),
        ensure_table(
            spark, f"{output}/quarantine", lambda: undecodable_uploads(uploads_df)
        ),
    )


def write_basket_files(
    records_df: DataFrame, name_col: str, item_col: str, output: str
) -> IngestResult:
    """Group (name, item) records into basket files in ``output/files``, globally sorted by name.

    Records that the line format cannot represent are written to ``output/quarantine``.
    """
    lines_df, invalid_df = build_basket_lines(records_df, name_col, item_col)
    spark = records_df.sparkSession
    if not exists(spark, f"{output}/files"):
        write_basket_lines(lines_df, f"{output}/files")
    return IngestResult(
        lines_df, ensure_table(spark, f"{output}/quarantine", lambda: invalid_df)
    )


def export_lines(df: DataFrame, output: str) -> DataFrame:
    """Write each row as a line of text, in parallel, and return ``df`` with that ``report_line`` column added."""
    formatted_df = df.withColumn("report_line", format_report_line(df))
    write_lines(formatted_df.select("report_line"), output)
    return formatted_df
