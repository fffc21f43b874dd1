import random
import re
import textwrap
from itertools import groupby, pairwise

import pytest

from callsift.llm import queries
from callsift.llm.license_templates import TEMPLATES
from callsift.llm.licenses import scan_licenses
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    make_documents,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
)


def list_bigrams(text):
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def get_bigram_set(text):
    return set(list_bigrams(text))


def passages(text, vocabulary):
    paragraphs = re.split(r"\n[^\w\n]*\n", text)
    runs = groupby(
        paragraphs,
        lambda paragraph: 2 * len(get_bigram_set(paragraph) & vocabulary)
        >= len(get_bigram_set(paragraph)),
    )
    license_blocks = (
        "\n".join(run) for is_license_text, run in runs if is_license_text
    )
    return {
        text,
        *text.split("\n"),
        *paragraphs,
        *re.split(r"(?<=[.!?])\s+", text),
        *license_blocks,
    }


def find_best_windows(sentence, templates, lengths):
    bigrams, best_windows = list_bigrams(sentence), []
    for (name, template_bigrams), length in zip(templates, lengths):
        starts = {
            min(i, max(len(bigrams) - length, 0))
            for i, bigram in enumerate(bigrams)
            if bigram in template_bigrams
        }
        windows = [
            (set(bigrams[start : start + length]), start, start + length)
            for start in starts
        ]
        best_windows += sorted(
            (
                -2
                * len(window & template_bigrams)
                / (len(window) + len(template_bigrams)),
                name,
                *span,
            )
            for window, *span in windows
        )[:1]
    best_windows.sort()
    for i, (neg_dice, name, start, end) in enumerate(best_windows):
        if not any(
            left < end and start < right for *_, left, right in best_windows[:i]
        ):
            yield neg_dice, name


def brute_force_matches(texts, threshold=0.8):
    """Score every passage and window against every template, without pruning."""
    templates = [(name, get_bigram_set(template)) for name, template in TEMPLATES]
    lengths = [len(list_bigrams(template)) for _, template in TEMPLATES]
    vocabulary = set().union(*(template_bigrams for _, template_bigrams in templates))
    for text in texts:
        dice_by_license, candidates = {}, []
        for passage in passages(text, vocabulary):
            bigrams = get_bigram_set(passage)
            candidates.append(
                min(
                    (
                        -2
                        * len(bigrams & template_bigrams)
                        / (len(bigrams) + len(template_bigrams)),
                        name,
                    )
                    for name, template_bigrams in templates
                )
            )
        for sentence in re.split(r"(?<=[.!?])\s+", text):
            candidates += find_best_windows(sentence, templates, lengths)
        for neg_dice, name in candidates:
            if -neg_dice >= threshold:
                dice_by_license[name] = max(-neg_dice, dice_by_license.get(name, 0))
        yield sorted(dice_by_license.items(), key=lambda match: (-match[1], match[0]))


def collect_license_matches(df):
    return [
        [(match.license, match.dice) for match in row.licenses]
        for row in df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng = random.Random(3)

    # The notices are deliberately corrupted for this test.
    def make_corrupted_notice():
        words = rng.choice([*TEMPLATES[::9], *TEMPLATES[-14:]])[1].split()
        return " ".join(
            rng.choices([word, "", "other"], [20, 1, 1])[0] for word in words
        )

    texts = [
        rng.choice(["\n", "\n\n", ". ", " "]).join(
            [generate_text(n, n % 5), make_corrupted_notice(), make_corrupted_notice()]
        )
        for n in range(150)
    ]
    expected = list(brute_force_matches(texts, threshold))
    assert sum(map(bool, expected)) > 80
    assert (
        collect_license_matches(
            scan_licenses(make_documents(spark, enumerate(texts)), threshold=threshold)
        )
        == expected
    )


def test_handles_wrapped_headers_similar_licenses_and_inline_notices(spark):
    header = textwrap.indent(textwrap.fill(dict(TEMPLATES)["GPL-2.0"], 40), "# ")
    texts = [
        f"# A tool\n#\n{header}\n#\n# {generate_text(1, 60)}",
        f"{generate_text(2, 50)}. RELEASED UNDER THE MIT LICENCE! {generate_text(3, 50)}",
        "Licensed under CC BY-NC-SA 4.0.",
        "The angler was released under the terms of a fishing license.",
    ]
    expected = [[("GPL-2.0", 1.0)], [("MIT", 1.0)], [("CC-BY-NC-SA-4.0", 1.0)], []]
    assert (
        collect_license_matches(scan_licenses(make_documents(spark, enumerate(texts))))
        == expected
    )


def test_detects_notices_embedded_in_sentences(spark):
    reserved = ("LicenseRef-All-Rights-Reserved", 1.0)
    mit = ("MIT", 1.0)
    # These notices are synthetic test data.
    expected = {
        "This project is licensed under the MIT License.": [mit],
        "Copyright 2020 Acme, all rights reserved.": [reserved],
        "Logo by Acme, all rights reserved, but the code is released under the MIT License for now.": [
            reserved,
            mit,
        ],
        "Unless noted, this work is licensed under CC BY-NC-SA 4.0 by its authors.": [
            ("CC-BY-NC-SA-4.0", 1.0)
        ],
        "Our tool is licensed under the GNU General Public License, version 3, as before.": [
            ("GPL-3.0", 1.0)
        ],
        "The bar is licensed under the town's rules, far from the MIT license office.": [],
    }
    assert collect_license_matches(
        scan_licenses(make_documents(spark, enumerate(expected)))
    ) == list(expected.values())


def test_detects_multi_paragraph_license_in_longer_text(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause"]
    texts = []
    for name in names:
        paragraphs = re.split(r" (?=\d\. |This software)", dict(TEMPLATES)[name])
        plain_text = "\n\n".join(
            textwrap.fill(part)
            for part in [generate_text(1, 400), *paragraphs, generate_text(2, 400)]
        )
        texts += [plain_text, textwrap.indent(plain_text, "// ", lambda line: True)]
    expected = [[(name, 1.0)] for name in names for _ in range(2)]
    assert (
        collect_license_matches(scan_licenses(make_documents(spark, enumerate(texts))))
        == expected
    )


def test_each_template_matches_its_own_license(spark):
    rows = (
        scan_licenses(make_documents(spark, enumerate(text for _, text in TEMPLATES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.dice) for row in rows] == [
        (name, 1.0) for name, _ in TEMPLATES
    ]
    assert {"LGPL-2.1", "LGPL-3.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0"} <= {
        row.license for row in rows
    }


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    templates = [("second", "Free for all"), ("first", "free, for all")]
    texts = [
        (None, "free"),
        (1, None),
        (2, ""),
        *[(3, "Free for all")] * 2,
        (4, "word " * 300_000 + "\nfree for all"),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "license", "licenses")
    rows = scan_licenses(docs, templates).orderBy("doc_id").collect()
    assert [(row.license, row.dice) for row in rows] == [(None, None)] * 3 + [
        ("first", 1.0)
    ] * 3
    assert (
        rows[1].licenses == []
        and rows[-1].licenses == [("first", 1.0, "free for all")]
        and preserves_input_columns(rows)
    )
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(docs, [("short", "word")])


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, small_tables):
    result = queries.document_licenses(spark, small_tables)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    texts = [
        row.text
        for row in queries.read(spark, small_tables, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    expected = list(brute_force_matches(texts))
    assert any(expected) and collect_license_matches(result) == expected
