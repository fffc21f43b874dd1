"""All keys, addresses, numbers and dates in these tests are synthetic or published example values."""

import datetime
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from callsift.llm import queries
from callsift.llm.feistel import FeistelCipher
from callsift.llm.pseudonyms import pseudonymize
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_documents,
    preserves_input_columns,
    with_conflicting_columns,
)

PSEUDONYM_KEY = "a key for the tests"

PII_VALUES = {
    "email": ["Zoé.Doe+7@mail.example.com", "ZOÉ.DOE+7@MAIL.EXAMPLE.COM"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "social_security": ["078-05-1120"],
    "ip_address": ["192.0.2.17"],
    "date": ["1984-02-29", "1984/02/29", "02/29/1984", "29.02.1984", "29-02-1984"],
    "phone": [
        "+1 (212) 555-0100",
        "212-555-0100",
        "1-212-555-0100",
        "+12125550100",
        "+44 20 7946 0958",
    ],
}
INVALID_PII_VALUES = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-05-1120 and 078-00-1120",
    "256.1.1.1 or 1.2.3.4.5 or 01.2.3.4",
    "1983-02-29, 13/13/2000, 1899-12-31",
    "1900-02-29, 2100-01-01, 31/4/2000, 0.1.2000, 0000-00-00, 9999-99-99",
    "version 2.0, 42 apples, a4111111111111111, @handle",
]


def pseudonymize_texts(spark, texts, key=PSEUDONYM_KEY, **kwargs):
    return (
        pseudonymize(make_documents(spark, enumerate(texts)), key, **kwargs)
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    cases = [(kind, value) for kind, values in PII_VALUES.items() for value in values]
    rows = pseudonymize_texts(spark, [f"See {value}, then." for _, value in cases])
    assert [row.pii_kinds for row in rows] == [[kind] for kind, _ in cases]
    pseudonym_by_value = {
        value: row.text.removeprefix("See ").removesuffix(", then.")
        for (_, value), row in zip(cases, rows)
    }
    return {
        kind: [pseudonym_by_value[value] for value in values]
        for kind, values in PII_VALUES.items()
    }


def shape(text):
    return "".join(
        (
            "9"
            if char.isdigit()
            else "a" if char.islower() else "A" if char.isupper() else char
        )
        for char in text
    )


def test_feistel_cipher_is_an_invertible_permutation(spark):
    digits = F.array(
        F.col("id") % 7, F.floor(F.col("id") / 7) % 10, F.floor(F.col("id") / 70)
    )
    rows = spark.range(210).select(digits.alias("plain"))
    rows = rows.withColumn(
        "hidden",
        FeistelCipher(PSEUDONYM_KEY, "t").digits(F.col("plain"), F.lit([7, 10, 3])),
    )
    rows = rows.withColumn(
        "back",
        FeistelCipher(PSEUDONYM_KEY, "t", inverse=True).digits(
            F.col("hidden"), F.lit([7, 10, 3])
        ),
    ).collect()
    assert sorted(row.hidden for row in rows) == sorted(row.plain for row in rows)
    assert (
        all(row.back == row.plain for row in rows)
        and sum(row.hidden == row.plain for row in rows) < 6
    )


def test_pseudonyms_differ_from_originals_and_preserve_format(pseudonyms):
    for kind, values in PII_VALUES.items():
        assert all(
            new != old and shape(new) == shape(old)
            for old, new in zip(values, pseudonyms[kind])
        )


def test_pseudonyms_are_valid_and_consistent_across_formats(pseudonyms):
    (card,) = {re.sub(r"\D", "", text) for text in pseudonyms["card"]}
    assert (
        card[0] == "4"
        and sum(
            sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card)
        )
        % 10
        == 0
    )
    (iban,) = {text.replace(" ", "") for text in pseudonyms["iban"]}
    assert (
        iban.startswith("GB")
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )
    date_formats = ["%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d.%m.%Y", "%d-%m-%Y"]
    assert (
        len(set(map(datetime.datetime.strptime, pseudonyms["date"], date_formats))) == 1
    )
    assert len({re.sub(r"\D", "", text)[-10:] for text in pseudonyms["phone"][:4]}) == 1
    assert pseudonyms["phone"][4].startswith("+44") and ipaddress.ip_address(
        pseudonyms["ip_address"][0]
    )
    (email,) = {text.lower() for text in pseudonyms["email"]}
    assert email.endswith(".com") and "example" not in email


def test_pseudonyms_are_collision_free_and_reversible_only_with_same_key(spark):
    start_date = datetime.date(1900, 1, 1)
    texts = [
        f"{start_date + datetime.timedelta(n * 365)} {n}.{255 - n}.9.10 {4 * n + 1:03}-99-0001"
        for n in range(201)
    ]
    texts.append(" ".join(value for values in PII_VALUES.values() for value in values))
    pseudonymized = [row.text for row in pseudonymize_texts(spark, texts)]
    assert (
        len({word for text in pseudonymized[:-1] for word in text.split()}) == 3 * 201
    )
    assert [
        row.text for row in pseudonymize_texts(spark, pseudonymized, inverse=True)
    ] == texts
    assert not {
        row.text
        for row in pseudonymize_texts(spark, pseudonymized, "another key", inverse=True)
    } & set(texts)


def test_detects_spaced_iban_with_letters_in_any_group_and_trailing_number(spark):
    spaced_ibans = [
        "FR14 2004 1010 0505 0001 3M02 606",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
        "BE68 5390 0754 7034",
    ]
    rows = pseudonymize_texts(
        spark, [f"{iban} 2020 EUR {iban.replace(' ', '')}" for iban in spaced_ibans]
    )
    for iban, row in zip(spaced_ibans, rows):
        grouped, compact = row.text.split(" 2020 EUR ")
        assert (
            row.pii_kinds == ["iban"] * 2
            and grouped != iban
            and grouped.replace(" ", "") == compact
        )


def test_date_pseudonyms_are_consistent_across_field_order_and_zero_padding(spark):
    date_formats = ["{0}-{1:02}-{2:02}", "{0}/{1}/{2}", "{1}/{2}/{0}", "{2}.{1}.{0}"]
    swapped_formats = ["{2}/{1:02}/{0}", "{1}-{2}-{0}"]

    def format_variants(day):
        applicable_formats = (
            date_formats + swapped_formats if day.day > 12 else date_formats
        )
        return " ".join(
            fmt.format(day.year, day.month, day.day) for fmt in applicable_formats
        )

    days = [datetime.date(1984, 1, 1) + datetime.timedelta(n) for n in range(366)]
    pseudonymized = [
        row.text for row in pseudonymize_texts(spark, map(format_variants, days))
    ]
    new_days = [datetime.date.fromisoformat(text[:10]) for text in pseudonymized]
    assert (
        pseudonymized == list(map(format_variants, new_days))
        and sum(old == new for old, new in zip(days, new_days)) < 3
    )
    assert [
        row.text for row in pseudonymize_texts(spark, pseudonymized, inverse=True)
    ] == list(map(format_variants, days))


def test_date_pseudonyms_are_a_permutation_of_1900_to_2099(spark):
    days = [
        str(datetime.date(1900, 1, 1) + datetime.timedelta(n)) for n in range(73_049)
    ]
    rows = pseudonymize_texts(spark, [" ".join(days[start::64]) for start in range(64)])
    assert (
        days[-1] == "2099-12-31"
        and sorted(day for row in rows for day in row.text.split()) == days
    )
    assert sum(len(row.pii_kinds) for row in rows) == len(days)


def test_invalid_values_are_unchanged(spark):
    assert [
        (row.text, row.pii_kinds)
        for row in pseudonymize_texts(spark, INVALID_PII_VALUES)
    ] == [(text, []) for text in INVALID_PII_VALUES]


def test_handles_edge_cases_and_column_name_conflicts(spark, pseudonyms):
    filler = "9" * 100_000 + " a" * 300_000 + "@ 😀\n"
    address = PII_VALUES["ip_address"][0]
    pseudonym = pseudonyms["ip_address"][0]
    docs_df = make_documents(
        spark,
        [
            (None, address),
            (1, None),
            (2, ""),
            (3, filler + address),
            (3, filler + address),
        ],
    )
    rows = (
        pseudonymize(with_conflicting_columns(docs_df, "pii_kinds"), PSEUDONYM_KEY)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        pseudonym,
        None,
        "",
        filler + pseudonym,
        filler + pseudonym,
    ]
    assert [len(row.pii_kinds) for row in rows] == [
        1,
        0,
        0,
        1,
        1,
    ] and preserves_input_columns(rows)
    assert pseudonymize(make_documents(spark, []), PSEUDONYM_KEY).isEmpty()
    with pytest.raises(ValueError):
        pseudonymize(docs_df, "")


def test_sample_corpus_round_trips_without_python_udfs_or_shuffle(
    spark, medium_tables, configure
):
    configure(queries.PSEUDONYM_SECRET_CONF, PSEUDONYM_KEY)
    pseudonymized_df = queries.pseudonymized_documents(spark, medium_tables)
    assert not re.search(
        f"Python|Arrow|Exchange|{PSEUDONYM_KEY}", get_physical_plan(pseudonymized_df)
    )
    assert (
        pseudonymized_df.filter("pii_count > 0").count() > 20
        and pseudonymized_df.filter("text LIKE '%@mail_.example.com%'").isEmpty()
    )
    original_df = queries.read(spark, medium_tables, "documents").select(
        "doc_id", "text"
    )
    assert_same_rows(
        pseudonymize(pseudonymized_df, PSEUDONYM_KEY, inverse=True).select(
            "doc_id", "text"
        ),
        original_df,
    )
