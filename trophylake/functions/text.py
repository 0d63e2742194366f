"""String conversions that return null instead of raising on invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when


def to_integer(text: Column) -> Column:
    """Parse a plain decimal integer that fits in 64 bits."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a decimal number or ``NaN``. A plain cast would also accept forms such as ``5f`` and ``inf``."""
    number_pattern = (
        r"\A(?:[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?|NaN)\z"
    )
    return when(text.rlike(number_pattern), text.try_cast("double"))


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def normalize_studio_name(text: Column) -> Column:
    """Trim and lowercase a developer or publisher name, returning null if it is blank."""
    return when(~is_blank(text), lower(trim(text)))
