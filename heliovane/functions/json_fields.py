"""Typed extraction of JSON fields stored as variants. Invalid values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

_DECIMAL_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,3})?\z"

# Matches the contents of a JSON string, excluding the enclosing quotes.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'

# The parser rejects the whole document if any number exceeds 1,000 characters. Three runs of _MAX_DIGITS
# digits (integer, fraction, exponent) fit within that limit, while one run still overflows every numeric type.
_PARSER_NUMBER_LIMIT = 1_000
_MAX_DIGITS = 330


def is_blank(text: Column) -> Column:
    """Check whether a line is empty or all whitespace. Lines starting with ``{``, the common case, skip the regex."""
    return ~(text.startswith("{") | text.rlike(r"(?U)\S"))


def starts_with_object(text: Column) -> Column:
    """Check whether JSON text starts with an object."""
    return text.startswith("{") | text.rlike(r"\A\s*\{")


def truncate_long_numbers(text: Column) -> Column:
    """Truncate overlong digit sequences outside JSON strings without changing whether the syntax is valid."""
    truncated = F.regexp_replace(
        text, rf'("{_STRING_BODY}"?)|(\d{{{_MAX_DIGITS}}})\d++', "$1$2"
    )
    return F.when(F.octet_length(text) > _PARSER_NUMBER_LIMIT, truncated).otherwise(
        text
    )


def json_shape(text: Column) -> Column:
    """Normalise valid JSON by emptying string values and replacing digit sequences with 0, keeping keys and types."""
    without_strings = F.regexp_replace(
        text, rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")', "$1$2$3"
    )
    return F.regexp_replace(
        without_strings, rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)-?\d++', r"$1\0"
    )


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)


def parse_number_lenient(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a number, truncating toward zero for integer types. Return null if invalid or on overflow."""
    if isinstance(data_type, IntegralType):
        # Truncate to 18 decimal places first: the cast rounds there, which could carry into the integer part.
        # Cast via long, which is exact; casting directly to a narrower type goes through a double.
        truncated = F.when(
            F.octet_length(text) > 19, F.regexp_replace(text, r"(\.\d{18})\d++", "$1")
        ).otherwise(text)
        number = (
            truncated.try_cast("decimal(38,18)").try_cast("long").try_cast(data_type)
        )
    else:
        number = _finite_or_null(text.try_cast(data_type))
    return F.when(text.rlike(_DECIMAL_NUMBER), number)


def cast_variant_strict(field: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON type doesn't match.

    Integer types accept in-range integer literals, doubles accept any number, and strings accept only strings.
    """
    variant_type = F.schema_of_variant(field)
    if isinstance(data_type, StringType):
        return F.when(variant_type == "STRING", field.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return F.when(variant_type == "BIGINT", field.try_cast(data_type))
    is_number = F.substring_index(variant_type, "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_number, _finite_or_null(field.try_cast(data_type)))
