"""Recognising licences by the Dice coefficient of word bigrams, in one pass of built-in functions.

A notice is a small part of its document, so the whole text, each of its paragraphs, lines and sentences, and each run
of paragraphs in the wording of licences are compared with the templates. So are template-sized windows of each
sentence, whose other words would drown a short notice. With sets of a and b bigrams, Dice is at most
2 min(a, b) / (a + b). That bound first drops the templates of which the whole text holds too little, and then those
too long or short for a passage.
"""

import json
from collections.abc import Iterable
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.columns import bind
from callsift.llm.license_templates import TEMPLATES

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# In a comment, a line of marks alone ends a paragraph.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END = r"(?<=[.!?])\s+"
_PASSAGE_DELIMITERS = (_PARAGRAPH_END, r"\n", _SENTENCE_END)
_RUN_SEPARATOR = "\f"

# Templates are part of the plan, which every task receives.
_MAX_TEMPLATE_BIGRAMS = 200_000
_TEMPLATES_TYPE = "array<struct<license: string, bigrams: array<string>, length: int>>"
_MATCHES_TYPE = "array<struct<license: string, dice: double, passage: string>>"


def _build_template(name: str, text: str) -> dict:
    words = regex.findall(_WORD_PATTERN, text.lower().replace("licence", "license"))
    bigrams = [" ".join(pair) for pair in pairwise(words)]
    return {"license": name, "bigrams": sorted(set(bigrams)), "length": len(bigrams)}


def _extract_bigrams(text: Column) -> Column:
    def paired(words: Column) -> Column:
        followers = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.transform(
            followers, lambda word, at: F.concat(words[at], F.lit(" "), word)
        )

    normalised = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return bind(F.regexp_extract_all(normalised, F.lit(_WORD_PATTERN), 0), paired)


def _dice_coefficient(shared: Column, one: Column, other: Column) -> Column:
    return 2 * shared / (one + other)


def _candidate_templates(known: Column, templates: Column, threshold: float) -> Column:
    """The templates that a passage could match if it held all the ``known`` bigrams of its text and no others."""

    def reaches(shared: Column, template: Column) -> Column:
        return (
            _dice_coefficient(shared, shared, F.size(template["bigrams"])) >= threshold
        )

    small_enough = F.filter(
        templates, lambda template: reaches(F.size(known), template)
    )
    return F.filter(
        small_enough,
        lambda template: bind(
            F.size(F.array_intersect(known, template["bigrams"])),
            lambda n: reaches(n, template),
        ),
    )


def _best_match(passage: Column, templates: Column, threshold: float) -> Column:
    """The template closest to a passage, if its size allows any. Matches sort from best to worst."""

    def among(bigrams: Column) -> Column:
        def fits(template: Column) -> Column:
            sizes = F.size(bigrams), F.size(template["bigrams"])
            return _dice_coefficient(F.least(*sizes), *sizes) >= threshold

        def compare(template: Column) -> Column:
            shared = F.size(F.array_intersect(bigrams, template["bigrams"]))
            negated_dice = (
                -_dice_coefficient(shared, F.size(bigrams), F.size(template["bigrams"]))
            ).alias("negated_dice")
            return F.struct(
                negated_dice,
                template["license"].alias("license"),
                passage.alias("passage"),
            )

        return F.array_min(F.transform(F.filter(templates, fits), compare))

    return bind(F.array_distinct(_extract_bigrams(passage)), among)


def _best_window(bigrams: Column, template: Column) -> Column:
    """The closest window of a template's length. One starts at each of its bigrams, or earlier if it would not fit."""
    length = template["length"]
    wanted = template["bigrams"]
    last_start = F.greatest(F.size(bigrams) - length, F.lit(0))
    starts = F.transform(
        bigrams,
        lambda bigram, at: F.when(
            F.array_contains(wanted, bigram), F.least(at, last_start)
        ),
    )

    def compare(start: Column) -> Column:
        window = F.array_distinct(F.slice(bigrams, start + 1, length))
        dice = bind(
            window,
            lambda own: _dice_coefficient(
                F.size(F.array_intersect(own, wanted)), F.size(own), F.size(wanted)
            ),
        )
        place = start.alias("start"), (start + length).alias("end")
        return F.struct(
            (-dice).alias("negated_dice"), template["license"].alias("license"), *place
        )

    return F.array_min(
        F.transform(F.filter(starts, lambda start: start.isNotNull()), compare)
    )


def _window_matches(sentence: Column, templates: Column, threshold: float) -> Column:
    """Each template's best window in a sentence, unless a better one overlaps it, as that of a related licence does."""

    def close_windows(bigrams: Column) -> Column:
        reachable = _candidate_templates(bigrams, templates, threshold)
        windows = F.transform(
            reachable, lambda template: _best_window(bigrams, template)
        )
        return F.sort_array(
            F.filter(windows, lambda window: -window["negated_dice"] >= threshold)
        )

    def unbeaten(windows: Column) -> Column:
        def is_beaten(window: Column, at: Column) -> Column:
            better = F.slice(windows, 1, at)
            return F.exists(
                better,
                lambda other: (other["start"] < window["end"])
                & (window["start"] < other["end"]),
            )

        return F.filter(windows, lambda window, at: ~is_beaten(window, at))

    def as_match(window: Column) -> Column:
        return F.struct(
            *(window[name].alias(name) for name in ("negated_dice", "license")),
            sentence.alias("passage"),
        )

    return F.transform(
        bind(bind(_extract_bigrams(sentence), close_windows), unbeaten), as_match
    )


def _best_match_per_license(matches: Column) -> Column:
    names = matches["license"]
    firsts = F.transform(
        F.array_distinct(names), lambda name: matches[F.array_position(names, name) - 1]
    )
    return F.transform(
        firsts,
        lambda match: F.struct(
            match["license"], -match["negated_dice"], match["passage"]
        ),
    )


def _extract_license_blocks(text: Column, known: Column) -> Column:
    """The runs of paragraphs that each have at least half of their bigrams among the ``known``, joined as lines."""

    def kept(paragraph: Column) -> Column:
        own = F.array_distinct(_extract_bigrams(paragraph))
        is_legal = bind(
            own,
            lambda bigrams: 2 * F.size(F.array_intersect(bigrams, known))
            >= F.size(bigrams),
        )
        return F.when(is_legal, paragraph).otherwise(_RUN_SEPARATOR)

    joined = F.array_join(F.transform(F.split(text, _PARAGRAPH_END), kept), "\n")
    return F.split(joined, f"\n?{_RUN_SEPARATOR}\n?")


def _match_licenses(
    text: Column, known: Column, templates: Column, threshold: float
) -> Column:
    parts = (F.split(text, ending) for ending in _PASSAGE_DELIMITERS)
    passages = F.array_distinct(
        F.concat(F.array(text), *parts, _extract_license_blocks(text, known))
    )
    best = F.transform(
        passages, lambda passage: _best_match(passage, templates, threshold)
    )
    within = F.transform(
        F.split(text, _SENTENCE_END),
        lambda sentence: _window_matches(sentence, templates, threshold),
    )
    found = F.concat(best, F.flatten(within))
    close = F.sort_array(
        F.filter(found, lambda match: -match["negated_dice"] >= threshold)
    )
    return F.when(
        F.size(templates) > 0, bind(close, _best_match_per_license).cast(_MATCHES_TYPE)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add each text's ``licenses``, best first, and the ``license`` and ``dice`` of the best.

    ``templates`` are pairs of a licence's name and a text of two words or more. Case, punctuation and the spelling
    "licence" do not matter. A passage counts only for its closest template, and an entry of ``licenses`` holds a
    licence's highest ``dice`` and the ``passage`` that reached it. Ties go to the name that sorts first. A sentence
    also counts for each notice within it, unless a closer one overlaps that notice.

    A text without a match, which may be null or empty, gets an empty list and nulls. Long texts are scanned whole.
    Every row stays, repeated or not, with its other columns, and no rows give no rows.
    """
    prepared = [_build_template(name, text) for name, text in templates]
    if (
        not 0 < threshold <= 1
        or not prepared
        or not all(template["bigrams"] for template in prepared)
    ):
        raise ValueError(
            "a scan needs a threshold above 0 and up to 1, and templates of two words or more"
        )
    if sum(len(template["bigrams"]) for template in prepared) > _MAX_TEMPLATE_BIGRAMS:
        raise ValueError(
            f"one scan takes templates of {_MAX_TEMPLATE_BIGRAMS} bigrams in all; split them over several"
        )

    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    table = F.from_json(F.lit(json.dumps(prepared)), _TEMPLATES_TYPE)
    text = F.coalesce("text", F.lit(""))
    known = F.array_distinct(
        F.filter(_extract_bigrams(text), lambda bigram: bigram.isin(vocabulary))
    )

    def matches(bigrams: Column) -> Column:
        candidates = _candidate_templates(bigrams, table, threshold)
        return bind(
            candidates,
            lambda reachable: _match_licenses(text, bigrams, reachable, threshold),
        )

    best = F.get("licenses", 0)
    scanned = docs.withColumn(
        "licenses", F.coalesce(bind(known, matches), F.array().cast(_MATCHES_TYPE))
    )
    return scanned.withColumns({"license": best["license"], "dice": best["dice"]})
