"""Column expressions for parsing the keys of files in the landing zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.times import parse_iso_date

# Only files whose keys have this prefix and suffix contain call records.
CALL_FILE_PREFIX = "cdrs/"
CALL_FILE_SUFFIX = ".csv"


def is_call_file(key: Column) -> Column:
    return key.startswith(CALL_FILE_PREFIX) & key.endswith(CALL_FILE_SUFFIX)


def batch_date_of(key: Column) -> Column:
    """Extract the batch date immediately after the key prefix, or return null if there is none."""
    return F.when(
        key.startswith(CALL_FILE_PREFIX),
        parse_iso_date(F.substring(key, len(CALL_FILE_PREFIX) + 1, 10)),
    )
