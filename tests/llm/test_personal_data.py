"""Tests for detecting and redacting PII and disclosive terms. All names, addresses and numbers are synthetic."""

import random
import re
from math import log2

import pytest

from frostline.llm import personal_data
from frostline.llm.personal_data import (
    ENTITY_PATTERNS,
    RedactionPolicy,
    find_disclosures,
    find_personal_data,
    build_phrase_pattern,
    sanitise,
)
from tests.llm.brute_force import reference_personal_data
from tests.llm.building import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)

TEXT_FRAGMENTS = """a@b.c _d@e.f x@y Ann@Mail.example ann@mail.example 1.2.3.4 0001.255.0.9 256.1.1.1 4111111111111111
    4111-1111-1111-1111 4111111111111112 +4111111111111111 +30569309025904 +1 (555) 010-0000 . - @ + 7 é 😀 İ""".split()
BENIGN_TEXTS = [f"write to us at the shop in town {n}" for n in range(30)]


def collect_spans(df, policy=RedactionPolicy()):
    def normalise_kind(kind):
        return (
            "term"
            if kind in (personal_data.GENERALISED, personal_data.REMOVED)
            else kind
        )

    rows = find_personal_data(df, policy).orderBy("doc_id").collect()
    return [
        [
            (normalise_kind(finding.kind), finding.start, finding.end)
            for finding in row.findings
        ]
        for row in rows
    ]


def sanitise_texts(docs, texts, policy=RedactionPolicy()):
    return [
        row.text
        for row in sanitise(docs(enumerate(texts)), policy).orderBy("doc_id").collect()
    ]


def test_findings_match_python_reference(docs, either_size):
    rng = random.Random(3)
    words = generate_text(3, 400).split()
    texts = [
        "".join(
            rng.choice(rng.choice([TEXT_FRAGMENTS, words])) + rng.choice(["", " ", " "])
            for _ in range(14)
        )
        for _ in range(400)
    ]
    texts += [f"{text} again" for text in texts[:30]]
    expected = reference_personal_data(texts, max_disclosure=0.8, reach=3)
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
        "term",
    }
    assert (
        collect_spans(
            docs(enumerate(texts)), RedactionPolicy(max_disclosure=0.8, context_terms=3)
        )
        == expected
    )


def test_redacts_term_only_in_documents_mentioning_the_disclosed_entity(docs):
    padding = "the " * 20
    texts = [
        *["write to Zorbel at z@mail.example"] * 8,
        f"Z@mail.example {padding}zorbel",
        "zorbel",
        "1.2.3.4 once",
    ]
    texts += BENIGN_TEXTS
    policy = RedactionPolicy(max_disclosure=0.8)
    assert sanitise_texts(docs, texts, policy)[7:] == [
        "write to [REMOVED] at [EMAIL]",
        f"[EMAIL] {padding}[REMOVED]",
        "zorbel",
        "[IP] once",
        *BENIGN_TEXTS,
    ]
    (disclosure,) = find_disclosures(docs(enumerate(texts)), policy).collect()
    assert disclosure == (
        "email:z@mail.example",
        "zorbel",
        pytest.approx(log2(41 * 8 / (9 * 10))),
        None,
    )


def test_generalises_term_to_nearest_safe_ancestor(docs, table, either_size):
    taxonomy_rows = [
        ("oboist", ["wind player", "musician"]),
        ("pianist", ["musician"]),
        ("ulmby", ["hamlet"]),
        (None, None),
    ]
    policy = RedactionPolicy(
        taxonomy=table("term string, broader array<string>", taxonomy_rows)
    )
    background_texts = [f"the pianist at 941{n}" for n in range(10, 30)]
    texts = [*["the Oboist at 94107 Ulmby: +1 555 010 0000"] * 3, *background_texts]
    assert sanitise_texts(docs, texts, policy)[2:] == [
        "the [musician] at [941xx] [REMOVED]: [PHONE]",
        *background_texts,
    ]


def test_redacts_entities_from_custom_phrase_list(docs):
    policy = RedactionPolicy(
        [*ENTITY_PATTERNS, build_phrase_pattern("illness", ["grey", "grey fever (b)"])]
    )
    texts = [
        "the GREY fever (b) in town, quellix",
        "quellix to grey fever (B)",
        "greyhound",
        *BENIGN_TEXTS,
    ]
    expected = [
        "the [ILLNESS] in town, [REMOVED]",
        "[REMOVED] to [ILLNESS]",
        "greyhound",
    ]
    assert sanitise_texts(docs, texts, policy)[:3] == expected


def test_preserves_null_empty_and_duplicate_rows(docs, either_size):
    df = docs(
        [
            (None, "é +30569309025904!"),
            (None, "é +30569309025904!"),
            (1, None),
            (2, ""),
            (2, "1.1.1.1@a.b c"),
        ]
    )
    sanitised_df = sanitise(with_colliding_columns(df))
    assert_colliding_columns_preserved(sanitised_df, df.columns)
    expected = [(None, "[REMOVED] [PHONE]!")] * 2 + [
        (1, None),
        (2, ""),
        (2, "[EMAIL] c"),
    ]
    assert [
        row[:2] for row in sanitised_df.orderBy("doc_id", "text").collect()
    ] == expected


def test_scans_long_texts_without_truncation(docs):
    log = " ".join(f"é 10.0.{n // 250}.{n % 250}" for n in range(20_000))
    texts = [
        "1" * 300_000 + " a@b.c",
        "a" * 300_000 + " @",
        "x@" + "y." * 100_000 + "z",
        log,
    ]
    spans = collect_spans(docs(enumerate(texts)))
    assert spans[:3] == [[("email", 300_001, 300_006)], [], [("email", 0, 200_003)]]
    assert [log[start:end] for _, start, end in spans[3]] == log.split()[1::2]


def test_empty_input_returns_no_rows(docs):
    assert collect_spans(docs()) == [] and sanitise(docs()).collect() == []


def test_plans_have_no_python_udfs_or_cartesian_or_nested_loop_joins(
    docs, capsys, monkeypatch
):
    for name in ("checkpoint", "as_parquet"):
        checkpoint_fn = getattr(personal_data, name)
        monkeypatch.setattr(
            personal_data,
            name,
            lambda df, *args, checkpoint_fn=checkpoint_fn: df.explain()
            or checkpoint_fn(df, *args),
        )
    sanitise(docs([(1, "a@b.c")])).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "options", [{"shapes": ()}, {"max_disclosure": 0}, {"context_terms": 0}]
)
def test_policy_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        RedactionPolicy(**options)
