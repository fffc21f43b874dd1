"""JSON scoring requests of the form ``{"records": [{"msisdn": ..., "date": ..., <measures>}, ...]}``.

Bodies are read as variants, which, unlike ``from_json``, keep an explicit null apart from an absent
field and a number apart from a string of digits. A request is judged within its own row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.values import with_pushdown_barrier
from callsift.operators.records import is_in_range
from callsift.schemas import MEASURES, to_ddl
from callsift.session import temporary_setting
from callsift.sources.scratch import materialize

_RECORDS_DDL = (
    f"array<struct<{to_ddl(dict.fromkeys(['msisdn', 'date', *MEASURES], 'variant'))}>>"
)


def _parse_records(payload: Column) -> Column:
    """Parse the payload's array of records, or return null. Elements that are not objects become null.

    The parser stops after the first value and ignores trailing text. To detect this, the payload is wrapped
    in an array with a checksum, and is valid only if the checksum is parsed as the second element.
    """
    checksum = F.xxhash64(payload)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), payload, F.lit(","), checksum, F.lit("]"))
    )

    def extract_records(parsed: Column) -> Column:
        checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == checksum
        return F.when(
            checksum_matches, F.try_variant_get(parsed, "$[0].records", _RECORDS_DDL)
        )

    return F.transform(F.array(wrapped), extract_records)[0]


def _cast_json_number(value: Column, sql_type: str) -> Column:
    """Cast a JSON number to ``sql_type``. Return null for non-numbers and numbers the type cannot represent."""
    json_type = F.schema_of_variant(value)
    cast_value = value.try_cast(sql_type)
    # A number is parsed as BIGINT, or as DECIMAL or DOUBLE if it is very large or has a decimal point or exponent.
    is_integer = json_type == "BIGINT"
    is_decimal_or_double = json_type.startswith("D")
    if sql_type == "double":
        return F.when(is_decimal_or_double | is_integer, cast_value)
    # Check both casts: a decimal loses tiny fractions, and a double loses the fractions of very large numbers.
    is_whole = (value.try_cast("decimal(38, 18)") == cast_value) & (
        value.try_cast("double") == cast_value
    )
    return F.when(is_integer | (is_decimal_or_double & is_whole), cast_value)


def _parse_record(fields: Column) -> Column:
    """Return a struct of the typed fields and the number of measures sent. Values of the wrong type become null."""
    return F.struct(
        _cast_json_number(fields["msisdn"], "bigint").alias("msisdn"),
        F.when(
            F.schema_of_variant(fields["date"]) == "STRING",
            fields["date"].cast("string"),
        ).alias("activity_date"),
        *(
            _cast_json_number(fields[name], sql_type).alias(name)
            for name, sql_type in MEASURES.items()
        ),
        F.size(F.array_compact(F.array(*(fields[name] for name in MEASURES)))).alias(
            "measures_sent"
        ),
    )


def _is_invalid_record(record: Column) -> Column:
    in_range_flags = F.array(
        *(F.when(is_in_range(name, record[name]), True) for name in MEASURES)
    )
    return (
        record["msisdn"].isNull()
        | record["activity_date"].isNull()
        | (F.size(F.array_compact(in_range_flags)) < record["measures_sent"])
    )


def _with_request_status(requests: DataFrame) -> DataFrame:
    parsed = requests.withColumn(
        "records",
        with_pushdown_barrier(
            F.transform(_parse_records(F.col("payload")), _parse_record)
        ),
    )
    invalid_flags = F.col("bad")
    status = (
        F.when(invalid_flags.isNull(), "malformed")
        .when(F.array_size(invalid_flags) == 0, "empty")
        .when(F.array_contains(invalid_flags, True), "invalid")
        .otherwise("accepted")
    )
    return parsed.withColumn(
        "bad", with_pushdown_barrier(F.transform("records", _is_invalid_record))
    ).select(
        "request_id",
        status.alias("status"),
        F.array_size(invalid_flags).alias("record_count"),
        F.array_size(F.array_remove(invalid_flags, False)).alias("bad_records"),
        (F.nullifzero(F.array_position(invalid_flags, True)) - 1)
        .cast("int")
        .alias("first_bad"),
        F.when(status == "accepted", F.col("records")).alias("records"),
        F.when(status != "accepted", F.col("payload")).alias("payload"),
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate each request and return its ``status``, with typed ``records`` if accepted or else the ``payload``.

    The status is 'malformed' if there is no array of records, 'empty' if the array is empty, 'invalid' if any
    record fails validation, and 'accepted' otherwise. If a JSON object has duplicate keys, the last value is
    used. Each payload is parsed once.
    """
    # Duplicate keys are valid JSON, but the parser can only be set to allow them through the session config.
    with temporary_setting(
        requests.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        return materialize(_with_request_status(requests))


def filter_rejected_requests(checked_requests: DataFrame) -> DataFrame:
    return checked_requests.filter(F.col("status") != "accepted").drop("records")


def explode_accepted_records(checked_requests: DataFrame) -> DataFrame:
    """Return one row per record of each accepted request, with a zero-based ``record_no``."""
    return (
        checked_requests.filter(F.col("status") == "accepted")
        .select("request_id", F.posexplode("records").alias("record_no", "record"))
        .select("request_id", "record_no", "record.*")
        .drop("measures_sent")
    )


def build_responses(scored: DataFrame) -> DataFrame:
    """Build one response per request, with results in record order. A response is no larger than its request row."""
    result = F.struct(
        "msisdn",
        F.col("activity_date").alias("date"),
        "fraud_probability",
        "is_fraud",
        "risk_tier",
    )
    sorted_results = F.sort_array(
        F.collect_list(F.struct("record_no", result.alias("result")))
    )
    return scored.groupBy(
        "request_id", "model_version", F.col("threshold").alias("threshold_used")
    ).agg(sorted_results["result"].alias("results"))
