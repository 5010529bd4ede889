"""Column expressions over basket lines and item arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","
# A slice length larger than any array. Using the actual size would make a filter evaluate the array twice.
MAX_SLICE_LENGTH = 1 << 30


def parse_basket_name(line: Column | str) -> Column:
    """Return the first field of a basket line. The format has no quoting and nothing is trimmed."""
    return F.substring_index(line, SEPARATOR, 1)


def parse_basket_items(line: Column | str) -> Column:
    """Return the fields after the basket name, preserving order, duplicates and empty fields."""
    return F.slice(F.split(line, SEPARATOR), 2, MAX_SLICE_LENGTH)


def format_basket_line(name: Column | str, items: Column | str) -> Column:
    """Serialize a basket as a line; the inverse of :func:`parse_basket_name` and :func:`parse_basket_items`."""
    return F.concat_ws(SEPARATOR, name, items)


def is_valid_basket_field(col_name: str) -> Column:
    """Check that a value is a valid basket field: not null or empty, with no comma or line break."""
    text = F.col(col_name)
    has_delimiter = text.contains(SEPARATOR) | text.contains("\r") | text.contains("\n")
    return text.isNotNull() & (text != "") & ~has_delimiter


def distinct_items(items: Column | str) -> Column:
    """Deduplicate an array and drop null elements. A null array becomes an empty array."""
    return F.coalesce(F.array_except(items, F.array(F.lit(None))), F.array())


def item_set(items: Column | str) -> Column:
    """Return :func:`distinct_items` in ascending order, so that equal sets compare equal."""
    return F.sort_array(distinct_items(items))


def subset_join_keys(items: Column | str) -> Column:
    """Return the empty set and each singleton subset as join keys, so any subset can match on its first item."""
    return F.concat(F.array(F.array()), F.transform(items, lambda item: F.array(item)))


def items_after(items_col: str, index_col: str) -> Column:
    """Return the elements of ``items_col`` after the zero-based index in ``index_col``."""
    return F.slice(items_col, F.col(index_col) + 2, MAX_SLICE_LENGTH)
