"""Read and write basket files: headerless text with one ``name,item,item,...`` line per basket.

Multiple files are treated as one sequence of lines, sorted by path in code point order.
"""

from contextlib import closing
from itertools import groupby
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.functions.baskets import parse_basket_items, parse_basket_name
from trug.operators.ordering import top_n_rows, with_offset
from trug.sources.store import write_atomically
from trug.workspace import checkpointed, get_fs_and_path, pin_partitions

BYTE_ORDER_MARK = "\ufeff"
SEGMENT_BYTES = 4 * 1024 * 1024
# Number of file name bytes encoded in each directory level.
NAME_BYTES_PER_FOLDER = 100
# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
PARTITION_ROW_BITS = 33
# At three numbers per split and 128 MB of text per split, this covers about 250 TB.
MAX_BROADCAST_SPLITS = 2_000_000


def _scan_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read each ``line`` with its ``file``, ``split`` start offset and ``step``, an id consecutive within a split."""
    line = F.col("value")
    if encoding.lower() != "utf-8":
        line = F.decode(line.cast("binary"), encoding)
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("step"),
        line.alias("line"),
    )


def _with_decoded_path(df: DataFrame) -> DataFrame:
    """Add the decoded file URI as ``path``, since percent-encoding would change the sort order."""
    return df.withColumn(
        "path", F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    )


def _parse_lines(lines: DataFrame, *keep_cols: str) -> DataFrame:
    return lines.select(
        *keep_cols,
        parse_basket_name("line").alias("name"),
        parse_basket_items("line").alias("items"),
    )


def read_baskets(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Parse each line of the file or directory at ``path`` into a row with ``name`` and ``items``.

    ``encoding`` is ``utf-8`` or ``iso-8859-1``.
    """
    return _parse_lines(_scan_lines(spark, path, encoding))


def read_numbered_baskets(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read baskets like :func:`read_baskets`, adding the zero-based line number as ``id``.

    The lines are neither sorted nor materialized. A first scan checkpoints one row per file split to compute
    each split's starting line number, and a second scan produces the result.
    """
    lines = pin_partitions(_scan_lines(spark, path, encoding))
    splits = lines.groupBy("file", "split").agg(
        F.min("step").alias("step"), F.count("*").alias("lines")
    )
    splits = checkpointed(_with_decoded_path(splits))
    # A task reads only a few splits, so a hash of the file and offset is enough to identify one within the task.
    join_keys = {
        "task": F.shiftright("step", PARTITION_ROW_BITS),
        "piece": F.xxhash64("file", "split"),
    }
    split_offsets = with_offset(splits, ["path", "split"], "lines").withColumns(
        join_keys
    )
    shifts = split_offsets.select(
        *join_keys, (F.col("offset") - F.col("step")).alias("shift")
    )
    if splits.count() <= MAX_BROADCAST_SPLITS:
        shifts = F.broadcast(shifts)
    numbered = (
        lines.withColumns(join_keys)
        .join(shifts, list(join_keys))
        .withColumn("id", F.col("step") + F.col("shift"))
    )
    return _parse_lines(numbered, "id")


def read_first_baskets(
    spark: SparkSession, path: str, n: int, encoding: str = "utf-8"
) -> DataFrame:
    """Return the first ``n`` rows of :func:`read_numbered_baskets` in one scan, without numbering the rest."""
    first_lines = top_n_rows(
        _with_decoded_path(_scan_lines(spark, path, encoding)),
        ["path", "split", "step"],
        n,
    )
    return _parse_lines(
        first_lines.withColumn("id", F.col("rank").cast("bigint") - 1), "id"
    )


def _write_text(lines: DataFrame, path: str, *partition_cols: str) -> None:
    lines.write.partitionBy(*partition_cols).option("maxRecordsPerFile", 0).text(
        path, lineSep="\n"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Atomically write a column of lines as UTF-8 text with LF line endings, one file per partition."""
    write_atomically(
        lines.sparkSession, path, lambda staging_path: _write_text(lines, staging_path)
    )


def write_basket_lines(lines: DataFrame, path: str) -> None:
    """Atomically write the ``line`` column so that :func:`read_numbered_baskets` reads it back in partition order."""
    indexed = lines.select(
        "line",
        (F.monotonically_increasing_id() % (1 << PARTITION_ROW_BITS)).alias("row"),
    )
    write_lines(
        indexed.select(_escape_leading_bom(F.col("line"), F.col("row") == 0)), path
    )


def restore_files(
    lines: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Rebuild one text file per name from archived lines (``file_name``, ``byte_offset``, ``line_text``).

    Files larger than ``segment_bytes`` are sorted and written in parallel, then their parts are concatenated. Names
    are hex-encoded across nested directories, which preserves sort order and works for any file system or name length.
    """
    spark = lines.sparkSession
    max_name_bytes = lines.agg(F.max(F.octet_length("file_name"))).first()[0] or 1
    digits_per_level = 2 * NAME_BYTES_PER_FOLDER
    partition_cols = {
        f"name{level}": F.concat(
            F.lit("x"), F.substring(F.hex("file_name"), start, digits_per_level)
        )
        for level, start in enumerate(range(1, 2 * max_name_bytes, digits_per_level))
    }
    segments = lines.withColumn(
        "segment", F.floor(F.col("byte_offset") / segment_bytes)
    )
    partitioned = segments.repartitionByRange("file_name", "segment").withColumns(
        partition_cols
    )
    line = _escape_leading_bom(F.col("line_text"), F.col("byte_offset") == 0)
    ordered = partitioned.sortWithinPartitions(*partition_cols, "byte_offset").select(
        *partition_cols, line.alias("line")
    )

    def write(staging_path: str) -> None:
        _write_text(ordered, staging_path, *partition_cols)
        part_files = sorted(
            map(
                unquote,
                spark.read.text(staging_path, recursiveFileLookup=True).inputFiles(),
            )
        )
        for folder, group in groupby(part_files, dirname):
            if len(parts := list(group)) > 1:
                _concat_parts(spark, parts, f"{folder}/part-joined.txt")

    write_atomically(spark, path, write)


def _concat_parts(spark: SparkSession, parts: list[str], target: str) -> None:
    """Concatenate the part files just written by :func:`restore_files` into ``target``, then delete them.

    HDFS does this by relinking blocks. File systems without concat support fall back to a streaming copy.
    """
    fs, target_path = get_fs_and_path(spark, target)
    sources = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(parts)
    )
    for i, part in enumerate(parts):
        sources[i] = get_fs_and_path(spark, part)[1]
    supports_concat = fs.hasPathCapability(target_path, "fs.capability.paths.concat")
    with closing(fs.create(target_path, False)) as output:
        for source in () if supports_concat else sources:
            with closing(fs.open(source)) as stream:
                stream.transferTo(output)
    if supports_concat:
        fs.concat(target_path, sources)
    for source in sources:
        fs.delete(source, False)


def _escape_leading_bom(line: Column, is_first: Column) -> Column:
    """Double a byte order mark at the start of a file, since readers strip the first one."""
    return F.when(
        is_first & line.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), line),
    ).otherwise(line)
