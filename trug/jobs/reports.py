"""Top-n reports computed directly from basket files.

Each job returns its rows and, if ``output`` is given, also writes them there as a single text file: one line per
row, in order, without a header or rank. See :mod:`trug.functions.rendering` for the line format.
"""

from pyspark.sql import DataFrame, SparkSession

from trug.arguments import check_at_least, check_fraction
from trug.functions.rendering import format_report_line
from trug.operators.mining.itemsets import frequent_itemsets
from trug.operators.mining.rules import top_n_by_length, mine_rules
from trug.sources.basket_files import read_baskets, read_first_baskets, write_lines
from trug.sources.store import check_path_absent
from trug.workspace import checkpointed


def first_baskets(
    spark: SparkSession,
    path: str,
    n: int,
    output: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Return the first ``n`` baskets: ``id`` (the zero-based line number), ``name`` and ``items`` as in the file."""
    check_path_absent(spark, output)
    baskets_df = read_first_baskets(spark, path, n, encoding)
    return _build_report(baskets_df, "id", baskets_df.columns, output)


def top_itemsets(
    spark: SparkSession,
    path: str,
    n: int,
    support: float,
    confidence: float = 0.0,
    output: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Return the top ``n`` itemsets by size, then frequency: ``rank``, ``items`` and ``freq``.

    ``confidence`` has no effect on itemsets; it is accepted so that all mining reports take the same arguments.
    """
    _validate_args(spark, n, support, confidence, output)
    itemsets_df = frequent_itemsets(read_baskets(spark, path, encoding), support).table
    return _build_report(
        top_n_by_length(itemsets_df, ["items"], "freq", n),
        "rank",
        itemsets_df.columns,
        output,
    )


def top_rules(
    spark: SparkSession,
    path: str,
    n: int,
    support: float,
    confidence: float,
    output: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Return the top ``n`` rules by length, then confidence.

    The columns are ``rank``, ``antecedent``, ``consequent`` and ``confidence``.
    """
    _validate_args(spark, n, support, confidence, output)
    rules_df = mine_rules(read_baskets(spark, path, encoding), support, confidence)
    report_df = rules_df.select("antecedent", "consequent", "confidence")
    ranked_df = top_n_by_length(
        report_df, ["antecedent", "consequent"], "confidence", n
    )
    return _build_report(ranked_df, "rank", report_df.columns, output)


def top_interests(
    spark: SparkSession,
    path: str,
    n: int,
    support: float,
    confidence: float,
    output: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Return the top ``n`` rules by length, then interest.

    The columns of :func:`top_rules` are followed by the consequent's ``items`` and ``freq``, and ``interest``.
    """
    _validate_args(spark, n, support, confidence, output)
    rules_df = mine_rules(read_baskets(spark, path, encoding), support, confidence)
    report_df = rules_df.selectExpr(
        "antecedent",
        "consequent",
        "confidence",
        "consequent AS items",
        "freq_consequent AS freq",
        "interest",
    )
    ranked_df = top_n_by_length(report_df, ["antecedent", "consequent"], "interest", n)
    return _build_report(ranked_df, "rank", report_df.columns, output)


def _validate_args(
    spark: SparkSession, n: int, support: float, confidence: float, output: str | None
) -> None:
    check_at_least("n", n, 0)
    check_fraction("support", support)
    check_fraction("confidence", confidence)
    check_path_absent(spark, output)


def _build_report(
    df: DataFrame, order_col: str, output_cols: list[str], output: str | None
) -> DataFrame:
    if output is not None:
        df = checkpointed(df)
        write_lines(
            df.coalesce(1)
            .sortWithinPartitions(order_col)
            .select(format_report_line(df, *output_cols)),
            output,
        )
    return df
