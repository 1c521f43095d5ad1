"""Label encoding. Raw labels are 1 for a negative review and 2 for a positive one; classifiers need 0 and 1."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, when

BAD = 0.0
GOOD = 1.0

# Spark's cast also accepts literals such as "2d" and "0x1p1", which are not valid labels.
_DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def strip_quotes(field: Column | str) -> Column:
    """Remove all double quotes, including embedded ones."""
    return replace(field, lit('"'), lit(""))


def encode_label(raw_label: Column | str, offset: float = 1.0) -> Column:
    """Parse a raw label, ignoring quotes and padding, and subtract ``offset``. Non-numeric labels become null."""
    unquoted = strip_quotes(raw_label)
    return when(unquoted.rlike(_DECIMAL_NUMBER), unquoted.try_cast("double") - offset)


def is_valid_label(label: Column) -> Column:
    """Check whether an encoded label is one of the two classes. The result is never null."""
    return coalesce(label.isin(BAD, GOOD), lit(False))
