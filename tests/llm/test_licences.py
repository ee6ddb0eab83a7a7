"""Tests for licence detection. The copyright holders and the in-house licence are fictional."""

import random
import re
import textwrap
from pathlib import Path

import pytest

from frostline.llm import licences
from frostline.llm.licences import (
    builtin_catalogue,
    passage_digests,
    read_catalogue,
    scan_licences,
)
from frostline.runtime import checkpoint
from tests.building import values
from tests.llm.building import with_colliding_columns

LICENCE_TEXTS = {
    file.stem: file.read_text()
    for file in Path(licences.__file__).with_name("licence_texts").iterdir()
}


def digest(text):
    return next(passage_digests(text))[3]


def get_licence_terms(name):
    return LICENCE_TEXTS[name].partition("holders>")[2]


@pytest.mark.parametrize("width", range(30, 100, 7))
def test_digest_ignores_wrapping_case_comment_markers_and_holders(width):
    lines = [
        "Copyright © 2031 Nobody Ltd.",
        "All rights reserved.",
        *textwrap.wrap(get_licence_terms("MIT").upper(), width),
    ]
    assert digest(
        "The MIT Licence (MIT)\r\n" + "\r\n".join(f" * {line}" for line in lines)
    ) == digest(LICENCE_TEXTS["MIT"])


def test_digest_ignores_spelling_variants_and_list_markers_but_detects_word_changes():
    variant = (
        get_licence_terms("BSD-3-Clause")
        .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
        .replace(" and ", " & ")
    )
    assert digest(
        variant.replace("1.", "*").replace("2.", "(b)").replace('"', "“")
    ) == digest(LICENCE_TEXTS["BSD-3-Clause"])
    assert digest(LICENCE_TEXTS["MIT"].replace("sublicense", "sub-licence")) == digest(
        LICENCE_TEXTS["MIT"]
    )
    assert digest(
        LICENCE_TEXTS["MIT"].replace("without restriction", "with restriction")
    ) != digest(LICENCE_TEXTS["MIT"])
    assert len({digest(text) for text in LICENCE_TEXTS.values()}) == len(LICENCE_TEXTS)


def test_matches_full_texts_paragraphs_and_lines_in_edge_case_rows(
    spark, docs, either_size
):
    notice = "Released under the MIT License."
    rows = [
        (
            1,
            "(c) 2031 Nobody\nAll rights reserved." + get_licence_terms("BSD-2-Clause"),
        ),
        (
            2,
            f"Some words.\n\n{LICENCE_TEXTS['MPL-2.0.header']}\nMore words.\nLicenced under CC BY-NC 4.0",
        ),
        (3, f"It is not {notice}"),
        (4, None),
        (5, ""),
        (6, notice),
        (6, notice),
        (None, "A line.\n" * 50_000 + "© 2031 Nobody. All rights reserved."),
    ]
    result_df = checkpoint(
        scan_licences(with_colliding_columns(docs(rows)), builtin_catalogue(spark))
    )
    projected_df = result_df.selectExpr(
        "*",
        "matches.first_line",
        "matches.last_line",
        "length(canonical_sha256) AS digits",
    )
    assert values(
        projected_df,
        "doc_id",
        "is_licence_text",
        "licences",
        "first_line",
        "last_line",
        "digits",
    ) == [
        (None, False, [licences.ALL_RIGHTS_RESERVED], [50_001], [50_001], 64),
        (1, True, ["BSD-2-Clause"], [1], [len(rows[0][1].splitlines())], 64),
        (2, False, ["CC-BY-NC-4.0", "MPL-2.0"], [3, 7], [4, 7], 64),
        (3, False, [], [], [], 64),
        (4, False, [], [], [], None),
        (5, False, [], [], [], None),
        (6, True, ["MIT"], [1], [1], 64),
    ]


def test_digest_ignores_title_length_and_holder_name():
    assert digest(
        " " * 200 + "MIT License" + " *" * 200 + get_licence_terms("MIT")
    ) == digest(LICENCE_TEXTS["MIT"])
    text_with_holder = re.sub(
        r"(?i)the\s+copyright\s+holders?",
        "Nobody Ltd.",
        get_licence_terms("BSD-3-Clause"),
    )
    assert text_with_holder.count("Nobody") == 3 and digest(text_with_holder) == digest(
        LICENCE_TEXTS["BSD-3-Clause"]
    )


def test_detects_every_licence_text_standalone_and_as_source_header(spark, docs):
    texts, expected = [], []
    for name, text in LICENCE_TEXTS.items():
        commented = "\n".join(
            ["#!/bin/sh", *(f"# {line}" for line in text.splitlines()), "echo made up"]
        )
        texts += [text, commented, re.sub("(?i) of ", " on ", commented)]
        expected += [
            (True, [name.removesuffix(".header")]),
            (False, [name.removesuffix(".header")]),
            (False, []),
        ]
    result_df = scan_licences(docs(enumerate(texts)), builtin_catalogue(spark))
    assert (
        values(result_df, "is_licence_text", "matches.licence", by="doc_id") == expected
    )


def reference_normalise(lines):
    """Drop copyright lines and concatenate the remaining words in lowercase American spelling."""
    american_spellings = {
        "licence": "license",
        "whilst": "while",
        "programme": "program",
        "&": "and",
    }
    body = " ".join(line for line in lines if "copyright 20" not in line.lower())
    return "".join(
        american_spellings.get(word, word)
        for word in re.findall("[a-z]+|&", body.lower())
    )


def test_scan_matches_brute_force_over_all_line_ranges(docs, table):
    rng = random.Random(3)
    vocabulary = "you may copy share sell this program license while and not without notice".split()
    catalogue = {f"House-{index}": rng.choices(vocabulary, k=30) for index in range(6)}
    british_spellings = {
        "license": "licence",
        "while": "whilst",
        "program": "programme",
        "and": "&",
    }

    def make_variant(words):
        styled = [
            rng.choice(
                [word, word.upper(), f"{word},", british_spellings.get(word, word)]
            )
            for word in words
        ]
        if rng.random() < 0.4:
            styled[rng.randrange(len(styled))] = "never"
        lines = [
            f"// {line}"
            for line in textwrap.wrap(" ".join(styled), rng.randint(60, 90))
        ]
        surrounding_code = rng.choice([[], ["print(42)"]])
        return [
            *surrounding_code,
            *rng.choice([[], ["Copyright 2031 Nobody"]]),
            *lines,
            *surrounding_code,
        ]

    texts = [make_variant(rng.choice(list(catalogue.values()))) for _ in range(150)]
    expected = []
    canonical_texts = {
        name: reference_normalise(words) for name, words in catalogue.items()
    }
    for lines in texts:
        passages = {
            reference_normalise(lines[start:end])
            for end in range(len(lines) + 1)
            for start in range(end)
        }
        expected.append(
            (
                reference_normalise(lines) in canonical_texts.values(),
                [name for name in canonical_texts if canonical_texts[name] in passages],
            )
        )
    catalogue_df = table(
        "licence string, text string",
        ((name, " ".join(words)) for name, words in catalogue.items()),
    )
    result_df = scan_licences(docs(enumerate(map("\n".join, texts))), catalogue_df)
    assert values(result_df, "is_licence_text", "licences", by="doc_id") == expected
    assert {(is_licence_text, len(names)) for is_licence_text, names in expected} == {
        (True, 1),
        (False, 1),
        (False, 0),
    }


def test_file_catalogue_allows_duplicate_and_blank_texts(spark, docs, tmp_path):
    for name, text in {
        "House": "Do as you like.",
        "Twin": "DO as you like",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    result_df = scan_licences(
        docs([(1, "do as\nyou like"), (2, "")]), read_catalogue(spark, str(tmp_path))
    )
    assert values(result_df, "licences", by="doc_id") == [["House", "Twin"], []]


def test_handles_empty_corpus_or_catalogue(spark, docs):
    assert scan_licences(docs(), builtin_catalogue(spark)).isEmpty()
    assert values(
        scan_licences(
            docs([(1, LICENCE_TEXTS["ISC"])]), builtin_catalogue(spark).limit(0)
        ),
        "licences",
    ) == [[]]
