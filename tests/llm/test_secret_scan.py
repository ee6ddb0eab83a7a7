"""Tests for guess cost estimation and secret scanning. All passwords, keys and tokens are fake."""

import random
from functools import cache
from itertools import pairwise
from math import log2

import pytest
from hypothesis import given, settings, strategies

from frostline.llm import guess_cost
from frostline.llm.guess_cost import (
    COMMON_WORDS,
    SEGMENT_BITS,
    GuessCostEstimator,
    character_bits,
)
from frostline.llm.secret_scan import (
    find_secrets,
    frequent_words,
    redact_secrets,
    scan_secrets,
)
from frostline.runtime import checkpoint
from tests.building import values
from tests.llm.building import (
    assert_colliding_columns_preserved,
    with_colliding_columns,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3
HEX_TOKEN = "0123456789abcdef" * 2
FRAGMENT_STRATEGY = strategies.sampled_from(
    ["pass", "word", "Love", "1999", "0102", "qwer", "a", "a", "ab", "#", "é"]
)


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("Summer2019", ["word", "date"]),
        ("31.12.1999", ["date"]),
        ("zxcvbnm", ["keyboard"]),
        ("1qazxsw2", ["keyboard"]),
        ("k9k9k9k9", ["repeat"]),
        ("nogard7f#Lxxxxxx", ["word", "brute_force", "repeat"]),
        ("", []),
    ],
)
def test_each_pattern_is_recognised(value, patterns):
    assert [
        pattern for pattern, _, _ in GuessCostEstimator().cheapest(value)[1]
    ] == patterns


def compute_single_segment_costs(segment):
    """Yield the cost in bits of each pattern that matches the segment, computed independently."""
    yield sum(map(character_bits, segment))
    lower = segment.lower()
    case_bits = (
        0
        if segment == lower
        else 1 if segment in (segment.upper(), segment.capitalize()) else len(segment)
    )
    for word, leet_bits in (
        (lower, 0),
        (lower.translate(str.maketrans("4@31!05$7", "aaeiiosst")), 3),
    ):
        matches = [
            (candidate, reversal_bits)
            for reversal_bits, candidate in enumerate((word, word[::-1]))
            if candidate in COMMON_WORDS
        ]
        word_costs = [
            log2(COMMON_WORDS.index(candidate) + 1) + reversal_bits
            for candidate, reversal_bits in matches
        ]
        yield from (word_bits + leet_bits + case_bits for word_bits in word_costs[:1])
    yield from (
        bits + 2 * (not segment.isdigit())
        for pattern, bits in guess_cost._DATE_PATTERNS
        if pattern.fullmatch(segment)
    )
    if (period := (segment * 2).index(segment, 1)) < len(segment):
        yield least_cost(segment[:period]) + log2(len(segment) // period)
    keys = [guess_cost._KEYS.get(character) for character in segment]
    if len(keys) > 2 and all(keys):
        moves = [
            (curr[0] - prev[0], curr[1] - prev[1]) for prev, curr in pairwise(keys)
        ]
        if set(moves) <= guess_cost._KEY_MOVES:
            move_bits = sum(
                0.5 if move == prev_move else log2(6)
                for prev_move, move in pairwise([None, *moves])
            )
            yield log2(len(guess_cost._KEYS)) + move_bits + sum(
                prev[2] != curr[2] for prev, curr in pairwise(keys)
            )


@cache
def least_cost(value):
    split_points = range(1, len(value) + 1)
    return min(
        (
            SEGMENT_BITS
            + min(compute_single_segment_costs(value[:n]))
            + least_cost(value[n:])
            for n in split_points
        ),
        default=0,
    )


@pytest.mark.parametrize("length", [16, 17, 100])
def test_repeated_substring_cost_is_counted_once_at_any_length(length):
    substring = "".join(random.Random(length).choices("bgjpxz%", k=length))
    assert GuessCostEstimator().cheapest(substring * 4)[0] == pytest.approx(
        GuessCostEstimator().cheapest(substring)[0] + SEGMENT_BITS + 2
    )


def test_long_keyboard_walk_is_a_single_segment():
    assert GuessCostEstimator().cheapest("1234567890poiuytrewqasdfghjkl.,mnbvcxz")[
        1
    ] == [("keyboard", 0, 38)]


def test_frequent_corpus_words_are_not_flagged_as_secrets(docs):
    df = docs(
        [
            (1, "pwd='Kennwort' pwd='Xqzhvbtr'"),
            (2, "das Kennwort"),
            (3, "das kennwort das"),
            (4, None),
        ]
    )
    words = frequent_words(df, 2)
    assert words[-2:] == ["kennwort", "das"]
    assert [
        len(scan_secrets(df, words=wordlist).first().findings)
        for wordlist in (COMMON_WORDS, words)
    ] == [2, 1]


@settings(deadline=None, max_examples=300)
@given(strategies.lists(FRAGMENT_STRATEGY, max_size=6).map("".join))
def test_cost_is_minimum_over_all_segmentations(value):
    bits, segments = GuessCostEstimator().cheapest(value)
    assert bits == pytest.approx(least_cost(value))
    assert "".join(value[start:end] for _, start, end in segments) == value


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'😀 API_KEY\' = "{HEX_TOKEN}"', [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)]),
        (
            f"{FAKE_ACCESS_KEY[:19]} {FAKE_ACCESS_KEY} {HEX_TOKEN[:23]}",
            [("access", FAKE_ACCESS_KEY)],
        ),
        ("password=xxxxxx", [("assign", "xxxxxx")]),
        (
            "token:token:xxxxxx to\N{KELVIN SIGN}en=abcdefg",
            [("password", "token:xxxxxx")],
        ),
        ("pwd: 'g7!Lm 2#q'", [("password", "g7!Lm 2#q")]),
        ("secret=abcdef#9z", [("assign", "abcdef"), ("password", "abcdef#9z")]),
        (
            "db://app:r8Vk2pQ@db.test, db://app:password@db.test",
            [("password", "r8Vk2pQ")],
        ),
        (
            "My password is Tr0ub4dor3. The password is forgotten.",
            [("password", "Tr0ub4dor3")],
        ),
        ("pwd=${DB_PASSWORD} pwd='********' pwd=\"changeme\" pwd=input()", []),
        (
            'the secret is well-known, secret: "see documentation", pwd: /home/user/project',
            [],
        ),
        (
            "passphrase = 'lamp otter brick violet'",
            [("password", "lamp otter brick violet")],
        ),
    ],
)
def test_guess_cost_threshold_applies_only_to_contextual_matches(text, expected):
    assert [
        (kind, text[start:end])
        for kind, start, end, *_ in find_secrets(text, GuessCostEstimator(), 12)
    ] == expected


def test_scans_and_redacts_edge_case_rows(docs):
    padding = "é " * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"token={HEX_TOKEN} and {FAKE_ACCESS_KEY}."),
        (4, "see db://app:r8Vk2pQ@db.test"),
        (4, "see db://app:r8Vk2pQ@db.test"),
        (None, f"{padding}passwd={'xy' * 10_000}"),
    ]
    findings_df = scan_secrets(with_colliding_columns(docs(rows))).selectExpr(
        "doc_id", "findings.kind", "findings.start"
    )
    assert values(checkpoint(findings_df), "doc_id", "kind", "start") == [
        (None, ["assign"], [2_000_007]),
        (1, [], []),
        (2, [], []),
        (3, ["assign", "hex", "access"], [6, 6, 43]),
        (4, ["password"], [13]),
        (4, ["password"], [13]),
    ]
    redacted_df = checkpoint(
        redact_secrets(with_colliding_columns(docs(rows)), mask="#")
    )
    expected_texts = [
        f"{padding}passwd=#",
        None,
        "",
        "token=# and #.",
        *["see db://app:#@db.test"] * 2,
    ]
    assert values(redacted_df, "text", by="doc_id") == expected_texts
    assert_colliding_columns_preserved(redacted_df, docs().columns)


def test_redaction_handles_invalid_utf8(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, concat(CAST(X'FF' AS string), ' token=abcdefg') AS text"
    )
    assert values(redact_secrets(invalid_utf8_df, mask="#"), "text") == [
        "\ufffd token=#"
    ]


def test_empty_input_returns_empty_result(docs):
    assert scan_secrets(docs()).isEmpty()
