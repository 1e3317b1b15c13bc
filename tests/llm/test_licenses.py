import math
import random
import re
from fractions import Fraction

import pytest

from halfstar.llm.license_templates import FULL_TEXTS, TEMPLATES, LicenseTemplate
from halfstar.llm.licenses import scan_licenses
from tests.llm.made_up import (
    LONG_TEXT,
    make_edge_case_rows,
    documents,
    sort_rows,
    prose,
)
from tests.support import get_physical_plan


def tokenise(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_license_matches(text, templates, threshold, slack):
    words, matches = tokenise(text), []
    for index, template in enumerate(templates):
        tokens = set(template_words := tokenise(template.text))
        for start in (i for i, word in enumerate(words) if word in tokens):
            block = words[
                start : start
                + math.floor(len(template_words) * (1 + Fraction(str(slack))))
            ]
            score = len(set(block) & tokens) / len(tokens)
            last = start + max(i for i, word in enumerate(block) if word in tokens)
            if score >= threshold:
                matches.append(
                    (
                        index,
                        template.label,
                        start,
                        last,
                        score,
                        block[: len(template_words)] == template_words,
                    )
                )
    return len(words), sorted(matches, key=lambda match: (match[2], match[0]))


def assert_matches_reference(spark, rows, *settings):
    actual = scan_licenses(documents(spark, rows), *settings).collect()
    expected = [
        (doc_id, *brute_force_license_matches(text, *settings)) for doc_id, text in rows
    ]
    assert sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.matches))) for row in actual
    ) == sort_rows(expected)
    assert any(row.matches for row in actual)


@pytest.mark.parametrize(("threshold", "slack"), [(1.0, 0), (0.75, 0.5), (0.4, 0.2)])
def test_candidate_filters_have_no_false_negatives(
    spark, monkeypatch, threshold, slack
):
    monkeypatch.setattr("halfstar.llm.licenses.WORDS_VERIFIED_AT_ONCE", 500)
    rng = random.Random(1)
    templates = [
        LicenseTemplate(f"t{size}", " ".join(rng.choices("abcdéfgh", k=size)))
        for size in (1, 3, 4, 6, 9)
    ]
    texts = [
        " ".join(rng.choices("abcdéfghXY", range(10, 0, -1), k=rng.randrange(30)))
        for _ in range(150)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), templates, threshold, slack)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [
        "Under the MIT-license; under the mit LICENSE",
        "cc by",
        "nc",
        f"{LONG_TEXT} (CC_BY_NC)",
        "nc by cc",
    ]
    assert_matches_reference(spark, make_edge_case_rows(texts), TEMPLATES[:5], 0.9, 0.2)


def test_detects_edited_notices_and_ignores_prose(spark):
    bsd = next(template.text for template in TEMPLATES if template.label == "bsd")
    notices = {
        bsd.replace("permitted", "hereby allowed").upper(): {"bsd"},
        "This work is licensed under the GNU General Public License, version 3.": {
            "gpl"
        },
        "GNU Lesser General Public License. All rights reserved.": {
            "lgpl",
            "all-rights-reserved",
        },
        "Er kam mit der license, under the bridge": set(),
    }
    rows = [
        (n, f"{prose(n, 50)}\n{notice}\n{prose(n + 9, 50)}")
        for n, notice in enumerate(notices)
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    assert [
        {match.label for match in row.matches} for row in sorted(scanned_df.collect())
    ] == list(notices.values())
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_accepts_empty_input_and_rejects_templates_without_words(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="templates need words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("blank", "...")])


def perturb_text(text, seed, edit_rate):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["", "zz", f"{word} yy"]) if rng.random() < edit_rate else word
        for word in text.split()
    )


def test_full_text_templates_have_no_false_negatives(spark):
    templates = [*FULL_TEXTS, LicenseTemplate("long", prose(7, 1500))]
    texts = [
        perturb_text(template.text, 1, edit_rate)
        for template in templates
        for edit_rate in (0, 0.1, 0.2)
    ]
    texts += [
        f"{prose(1, 99)} {FULL_TEXTS[0].text * 3}",
        FULL_TEXTS[0].text[:500],
        FULL_TEXTS[0].text[500:],
    ]
    assert_matches_reference(spark, list(enumerate(texts)), templates, 0.9, 0.2)


def test_labels_tags_and_edited_licenses_but_not_incidental_word_overlap(spark):
    text_by_label = dict(FULL_TEXTS)
    notices = {
        "// SPDX-License-Identifier: MIT": (["mit"], 1),
        "# SPDX-License-Identifier: LGPL-2.1-or-later": (["lgpl"], 1),
        "Photo: CC BY 4.0": (["cc-by"], 1),
        "Photo: CC BY-NC 4.0": (["cc-by-nc"], 1),
        perturb_text(text_by_label["zlib"], 2, 0.05): (
            ["zlib"],
            pytest.approx(0.95, abs=0.049),
        ),
        text_by_label["mit"].replace("hereby granted, free of charge", "given"): (
            ["mit"],
            pytest.approx(0.95, abs=0.049),
        ),
        "The king reserved all rights to hunt": ([], 0),
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(notices))))
    assert [(row.labels, row.score) for row in sorted(scanned_df.collect())] == list(
        notices.values()
    )
