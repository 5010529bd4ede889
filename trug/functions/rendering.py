"""Text formatting for report rows: comma-separated fields, arrays in brackets and no escaping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
)

NULL_TEXT = "None"


def format_report_line(df: DataFrame, *columns: str) -> Column:
    """Format the given columns of ``df`` (all by default) as one line, such as ``7,some name,['a', 'b']``."""
    fields = [
        _format_field(F.col(name), df.schema[name].dataType)
        for name in columns or df.columns
    ]
    return F.concat_ws(",", *fields)


def _format_field(value: Column, data_type: DataType, in_list: bool = False) -> Column:
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            value,
            lambda element: _format_field(element, data_type.elementType, in_list=True),
        )
        text = F.concat(F.lit("["), F.array_join(elements, ", "), F.lit("]"))
    elif isinstance(data_type, StringType):
        text = F.concat(F.lit("'"), value, F.lit("'")) if in_list else value
    elif isinstance(data_type, BooleanType):
        text = F.initcap(value.cast("string"))
    elif isinstance(data_type, (DoubleType, FloatType)):
        text = _format_double(value.cast("double"))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def _format_double(value: Column) -> Column:
    """Format a double as Python does: ``0.0005`` and ``5e-05`` instead of Spark's ``5.0E-4`` and ``5.0E-5``."""
    text = value.cast("string")
    fixed_point = F.regexp_replace(
        text.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0+$", "$1"
    )
    mantissa = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    return (
        F.when(
            ~text.contains("E"),
            F.lower(F.replace(text, F.lit("Infinity"), F.lit("inf"))),
        )
        .when(exponent.between(-4, 15), fixed_point)
        .when(text.isNotNull(), F.format_string("%se%+03d", mantissa, exponent))
    )
