"""Column expressions for parsing CSV text whose schema can vary from row to row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field: either fully quoted, or everything up to the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields. Unlike ``from_csv``, this does not need a fixed field count."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def phone_number(text: Column) -> Column:
    """Parse up to 18 digits as a bigint, allowing the ``.0`` suffix that spreadsheets add. Return null if invalid."""
    return F.when(
        text.rlike(r"\A\d{1,18}(?:\.0)?\z"),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction. Return null for exponents, words or padded values."""
    return F.when(text.rlike(r"\A-?\d+(?:\.\d+)?\z"), text.try_cast("double"))
