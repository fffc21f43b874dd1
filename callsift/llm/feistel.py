"""A keyed permutation of short sequences of digits, each in its own base, from built-in functions."""

import hashlib
import string
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.llm.columns import bind

# A character is replaced by another of its own alphabet.
_LOWERCASE_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABETS = (
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *(letters.upper() for letters in _LOWERCASE_ALPHABETS),
)
_NON_ALPHABET_PATTERN = f"[^{''.join(_ALPHABETS)}]"

_ROUNDS = 10


def split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def extract_symbols(text: Column) -> Column:
    """The text without what belongs to no alphabet, such as spaces and dashes."""
    return F.regexp_replace(text, _NON_ALPHABET_PATTERN, "")


def restore_format(original: Column, symbols: Column) -> Column:
    """The original with its symbols replaced, one by one, and everything between them kept."""
    gaps = F.split(original, f"[{''.join(_ALPHABETS)}]")
    return F.array_join(
        F.zip_with(
            gaps,
            split_characters(symbols),
            lambda gap, symbol: F.concat_ws("", gap, symbol),
        ),
        "",
    )


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network over SHA-256. Each ``tweak`` gives another permutation for the same key."""

    key: str = field(repr=False)
    tweak: str
    inverse: bool = False

    def digits(self, values: Column, bases: Column) -> Column:
        """Permute an array of numbers, each below its base. Its even and its odd places are the two halves."""
        secret = hashlib.sha256(f"{self.tweak}|{self.key}".encode()).hexdigest()
        first, last, sign = (
            (_ROUNDS - 1, 0, -1) if self.inverse else (0, _ROUNDS - 1, 1)
        )

        def network(bases: Column) -> Column:
            def one_round(state: Column, number: Column) -> Column:
                resting = F.filter(state, lambda _, at: at % 2 != number % 2).cast(
                    "array<string>"
                )
                seed = F.concat_ws("|", F.lit(secret), number, F.size(state), resting)

                def shifted(seed: Column, value: Column, at: Column) -> Column:
                    shift = F.conv(
                        F.sha2(F.concat_ws("|", seed, at), 256).substr(1, 12), 16, 10
                    ).cast("bigint")
                    return F.when(
                        at % 2 == number % 2, F.pmod(value + sign * shift, bases[at])
                    ).otherwise(value)

                return bind(
                    seed,
                    lambda seed: F.transform(
                        state, lambda value, at: shifted(seed, value, at)
                    ),
                )

            return F.aggregate(
                F.sequence(F.lit(first), F.lit(last)),
                values.cast("array<bigint>"),
                one_round,
            )

        return bind(bases, network)

    def symbols(self, text: Column) -> Column:
        """Permute a text of symbols, so that digits stay digits and letters keep their alphabet and case."""

        def alphabet_of(symbol: Column) -> Column:
            return F.get(
                F.filter(
                    F.lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(symbol)
                ),
                0,
            )

        def within(alphabets: Column) -> Column:
            values = F.zip_with(
                alphabets,
                split_characters(text),
                lambda alphabet, symbol: F.position(symbol, alphabet) - 1,
            )
            permuted = self.digits(
                values, F.transform(alphabets, lambda alphabet: F.length(alphabet))
            )
            spelled = F.zip_with(
                alphabets,
                permuted,
                lambda alphabet, value: F.substr(alphabet, value + 1, F.lit(1)),
            )
            return F.array_join(spelled, "")

        return bind(F.transform(split_characters(text), alphabet_of), within)
