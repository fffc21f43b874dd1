"""Replacing personal data with pseudonyms of the same format, in one pass of built-in functions.

A candidate is replaced only if it is valid for its kind, and its pseudonym is valid too. Under one key, equal values
get equal pseudonyms in every document, however they are spaced, and different values get different ones.
"""

import json
from collections import defaultdict
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.columns import bind, unique_column_name
from callsift.llm.feistel import (
    FeistelCipher,
    split_characters,
    restore_format,
    extract_symbols,
)

# As the number YYYYMMDD, a day of 1900 to 2099 is the origin, so many cycles of four years, and a day of its cycle.
_ORIGIN, _CYCLE, _CYCLES = 1900_00_00, 4_00_00, 50
_SKIPPED_LEAP_DAY = 1900_02_29

# The countries whose IBANs have each length, by ISO 13616.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _pseudonymize_email(found: Column, cipher: FeistelCipher) -> Column:
    """Everything but the top-level domain is permuted."""
    ending = F.substring_index(found, ".", -1)
    return restore_format(
        found,
        F.concat(
            cipher.symbols(extract_symbols(F.regexp_replace(found, r"[^.]+$", ""))),
            ending,
        ),
    )


def _iban_pattern() -> str:
    """In groups of four, only the country's length tells where an IBAN ends and the next word begins."""
    known = []
    for length, countries in _IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        last_group = rf" [A-Z\d]{{{rest}}}" if rest else ""
        known.append(
            rf"(?:{'|'.join(countries.split())})\d\d(?: [A-Z\d]{{4}}){{{groups}}}{last_group}"
        )
    of_any_country = (
        r".{4}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2}(?: \d{4}){0,5}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(known)}|{of_any_country})"


def _with_iban_check(country: Column, account: Column) -> Column:
    values = F.transform(
        split_characters(F.concat(account, country, F.lit("00"))),
        lambda x: F.conv(x, 36, 10).cast("int"),
    )
    rest = F.aggregate(
        values,
        F.lit(0),
        lambda rest, x: (rest * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)


def _pseudonymize_iban(found: Column, cipher: FeistelCipher) -> Column:
    """The country stays, and the check digits are computed anew."""
    number = extract_symbols(found)
    country = number.substr(1, 2)
    account = F.substr(number, F.lit(5))
    pseudonym = bind(
        cipher.symbols(account), lambda permuted: _with_iban_check(country, permuted)
    )
    return F.when(
        _with_iban_check(country, account) == number, restore_format(found, pseudonym)
    )


def _with_luhn_check(digits: Column) -> Column:
    weighted = F.transform(
        split_characters(F.reverse(digits)),
        lambda digit, at: digit.cast("int") * (2 - at % 2),
    )
    total = F.aggregate(
        weighted,
        F.lit(0),
        lambda total, value: total + F.when(value > 9, value - 9).otherwise(value),
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _pseudonymize_card(found: Column, cipher: FeistelCipher) -> Column:
    """The first digit, which names the network, stays, and the Luhn digit is computed anew."""
    number = extract_symbols(found)
    body = F.left(number, F.length(number) - 1)
    pseudonym = bind(
        F.concat(body.substr(1, 1), cipher.symbols(F.substr(body, F.lit(2)))),
        _with_luhn_check,
    )
    return F.when(_with_luhn_check(body) == number, restore_format(found, pseudonym))


def _pseudonymize_ssn(found: Column, cipher: FeistelCipher) -> Column:
    """The area is 001 to 899 without 666, and neither group nor serial is zero."""
    area, group, serial = (F.split(found, "-")[part].cast("int") for part in range(3))

    def spelled(values: Column) -> Column:
        new_area = values[0] + F.when(values[0] < 665, 1).otherwise(2)
        return F.format_string("%03d-%02d-%04d", new_area, values[1] + 1, values[2] + 1)

    values = F.array(area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, bind(cipher.digits(values, F.lit([898, 99, 9999])), spelled)
    )


def _pseudonymize_ip_address(found: Column, cipher: FeistelCipher) -> Column:
    """Each part stays among the numbers up to 255 with as many digits."""
    parts = F.split(found, r"\.")
    lowest = F.transform(parts, lambda part: F.lit([0, 10, 100])[F.length(part) - 1])
    bases = F.transform(parts, lambda part: F.lit([10, 90, 156])[F.length(part) - 1])
    values = F.zip_with(parts, lowest, lambda part, low: part.cast("int") - low)
    in_range = F.zip_with(
        values, bases, lambda value, base: (value >= 0) & (value < base)
    )
    pseudonym = F.zip_with(
        cipher.digits(values, bases),
        lowest,
        lambda value, low: (value + low).cast("string"),
    )
    return F.when(F.array_min(in_range), F.array_join(pseudonym, "."))


def _days_by_format_class() -> Column:
    """The days of a cycle as YMMDD, grouped by the digits they need and by whether the day could be a month."""
    groups = defaultdict(list)
    for day in (date(2000, 1, 1) + timedelta(days) for days in range(4 * 365 + 1)):
        groups[day.month > 9, day.day > 9, day.day > 12].append(int(f"{day:%y%m%d}"))
    return F.from_json(F.lit(json.dumps(list(groups.values()))), "array<array<bigint>>")


def _permute_day(day: Column, cipher: FeistelCipher) -> Column:
    """A day that looks alike, both as YYYYMMDD, or null for a number that is no day of 1900 to 2099."""
    cycle = F.floor((day - _ORIGIN) / _CYCLE)
    in_cycle = (day - _ORIGIN) % _CYCLE

    def among(alike: Column) -> Column:
        def spelled(values: Column) -> Column:
            return _ORIGIN + values[0] * _CYCLE + alike[values[1]]

        # Permuting the one day that does not exist a second time keeps this a permutation of the real days.
        def step(values: Column, is_first: Column) -> Column:
            permuted = cipher.digits(values, F.array(F.lit(_CYCLES), F.size(alike)))
            return F.when(
                is_first | (spelled(values) == _SKIPPED_LEAP_DAY), permuted
            ).otherwise(values)

        start = F.array(cycle, F.array_position(alike, in_cycle) - 1)
        is_valid = (
            alike.isNotNull()
            & cycle.between(0, _CYCLES - 1)
            & (day != _SKIPPED_LEAP_DAY)
        )
        return F.when(is_valid, F.aggregate(F.lit([True, False]), start, step, spelled))

    return bind(
        F.get(
            F.filter(
                _days_by_format_class(), lambda days: F.array_contains(days, in_cycle)
            ),
            0,
        ),
        among,
    )


def _pseudonymize_date(found: Column, cipher: FeistelCipher) -> Column:
    """The new day fits the same digits and is read in the same order, so it is the same day in every layout.

    Where either of the first two fields could be the month, it is the first with slashes and the second otherwise.
    """
    fields = F.split(found, r"\D")
    first, second = (fields[at].cast("int") for at in range(2))
    year, month, day = 1_00_00, 1_00, 1
    weights = (
        F.when(F.length(fields[0]) == 4, F.lit([year, month, day]))
        .when(
            (first <= 12) & ((second > 12) | found.contains("/")),
            F.lit([month, day, year]),
        )
        .otherwise(F.lit([day, month, year]))
    )

    def written(number: Column) -> Column:
        def field(old: Column, weight: Column) -> Column:
            return F.right(F.floor(number / weight).cast("string"), F.length(old))

        return F.when(
            number.isNotNull(),
            restore_format(found, F.array_join(F.zip_with(fields, weights, field), "")),
        )

    number = sum(fields[at].cast("bigint") * weights[at] for at in range(3))
    return bind(bind(number, lambda plain: _permute_day(plain, cipher)), written)


def _pseudonymize_phone(found: Column, cipher: FeistelCipher) -> Column:
    """The digits that begin a country code stay: one in the zones 1 and 7, two elsewhere."""
    number = extract_symbols(found)
    is_national = ~found.startswith("+") & (F.length(number) == 10)
    kept = F.when(is_national, 0).when(number.rlike("^[17]"), 1).otherwise(2)
    return restore_format(
        found,
        F.concat(F.left(number, kept), cipher.symbols(F.substr(number, kept + 1))),
    )


class _PiiKind(NamedTuple):
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


# Where patterns overlap, the earlier kind wins.
_PII_KINDS = {
    "email": _PiiKind(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": _PiiKind(_iban_pattern(), _pseudonymize_iban),
    "card": _PiiKind(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "social_security": _PiiKind(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip_address": _PiiKind(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "date": _PiiKind(
        r"\d{4}(?:-\d\d?-|/\d\d?/)\d\d?|\d\d?(?:-\d\d?-|/\d\d?/|\.\d\d?\.)\d{4}",
        _pseudonymize_date,
    ),
    "phone": _PiiKind(
        r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
}
_ANY_PII_PATTERN = "|".join(kind.pattern for kind in _PII_KINDS.values())
# A value is not part of a longer word or dotted number, though a time may follow a date.
_CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z\d])(?<!\d\.)(?:{_ANY_PII_PATTERN})(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"
)


def pseudonymize_text(text: Column, key: str, inverse: bool = False) -> Column:
    """A struct of the ``text`` with its pseudonyms, and the ``kinds`` of the values replaced, in their order."""
    if not key:
        raise ValueError("pseudonyms need a key")

    def judge(found: Column) -> Column:
        def as_kind(name: str, kind: _PiiKind) -> Column:
            pseudonym = kind.pseudonym(found, FeistelCipher(key, name, inverse))
            judged = F.struct(
                found.alias("found"),
                F.lit(name).alias("kind"),
                pseudonym.alias("pseudonym"),
            )
            return F.when(found.rlike(f"^(?:{kind.pattern})$"), judged)

        return F.coalesce(*(as_kind(name, kind) for name, kind in _PII_KINDS.items()))

    def rebuilt(values: Column) -> Column:
        pieces = F.zip_with(
            F.split(text, _CANDIDATE_PATTERN),
            values,
            lambda gap, value: F.concat_ws(
                "", gap, F.coalesce(value["pseudonym"], value["found"])
            ),
        )
        kinds = F.filter(values, lambda value: value["pseudonym"].isNotNull())["kind"]
        new_text = F.when(F.size(kinds) > 0, F.array_join(pieces, "")).otherwise(text)
        return F.struct(new_text.alias("text"), kinds.alias("kinds"))

    candidates = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    ).otherwise(F.array())
    return bind(F.transform(candidates, judge), rebuilt)


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Replace the personal data in ``text``, and add the ``pii_kinds`` of the values replaced, in their order.

    It knows e-mail addresses, IBANs, card numbers, US social security numbers, IPv4 addresses, dates in figures and
    phone numbers. A text keeps its length, so offsets into it stay right. ``inverse`` restores the originals.
    Whoever has the key, or can read the job's plan, can do so too, so guard both like the data itself.
    Names, dates in words, IPv6 addresses and phone numbers outside North America without a country code stay as
    they are.

    Null and empty texts are unchanged, with no kinds, and long texts are read whole. Every row stays, repeated or
    not, with its other columns, and no rows give no rows.
    """
    result = unique_column_name(docs, "result")
    replaced = docs.withColumn(result, pseudonymize_text(F.col("text"), key, inverse))
    return replaced.withColumns(
        {"text": F.col(result)["text"], "pii_kinds": F.col(result)["kinds"]}
    ).drop(result)
