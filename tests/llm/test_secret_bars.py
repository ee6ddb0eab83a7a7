"""Test how well guess cost thresholds separate passwords from placeholders. All values are synthetic."""

import random
from string import ascii_letters, digits

import pytest

from frostline.llm.guess_cost import GuessCostEstimator
from frostline.llm.secret_scan import MIN_BITS, find_secrets, evaluate_thresholds
from tests.llm.building import generate_text, with_colliding_columns

LABELLED_SCHEMA = "text string, has_secret boolean"
CONTEXT_TEMPLATES = (
    "pwd='{}'",
    "db://app:{}@db.test",
    'passphrase: "{}"',
    "run --pwd {} now",
)


def password(chance):
    """Generate a realistic password: random characters, a name with a year, a passphrase or a number."""
    seed = chance.randrange(1 << 30)
    return chance.choice(
        [
            "".join(
                chance.choices(ascii_letters + digits + "!#%+", k=chance.randint(8, 20))
            ),
            f"{generate_text(seed, 1).capitalize()}{chance.randint(1960, 2025)}{chance.choice('!#+')}",
            generate_text(seed, 4).replace(" ", "-"),
            "".join(chance.choices(digits, k=chance.randint(6, 10))),
        ]
    )


def placeholder(chance):
    """Generate a documentation placeholder: a common word, a mask, a keyboard walk or a phrase like "your_key_here"."""
    prefix = chance.choice(
        ["your", "my", "test", "example", "dummy", "default", "db", "insert"]
    )
    keyword = chance.choice(["password", "secret", "token", "key", "pass"])
    phrase = chance.choice(["", "_", "-"]).join(
        [prefix, keyword, "here"][: chance.randint(2, 3)]
    )
    common_value = chance.choice(
        [
            "changeme",
            "none",
            "redacted",
            "todo",
            "admin",
            "qwerty",
            "123456",
            keyword + "123",
        ]
    )
    value = chance.choice(
        [
            phrase,
            phrase,
            common_value,
            keyword,
            chance.choice("x*#") * chance.randint(3, 16),
        ]
    )
    return chance.choice([value, value, value.upper()])


def generate_labelled_texts(seed, count=500):
    rng = random.Random(seed)
    generators = [password, placeholder] * count
    return [
        (rng.choice(CONTEXT_TEMPLATES).format(generator(rng)), generator is password)
        for generator in generators
    ]


def reference_precision_recall(rows, min_bits):
    estimator = GuessCostEstimator()
    flagged_labels = [
        has_secret
        for text, has_secret in rows
        if find_secrets(text or "", estimator, min_bits)
    ]
    return sum(flagged_labels) / len(flagged_labels), sum(flagged_labels) / sum(
        has_secret for _, has_secret in rows
    )


def test_single_pass_evaluation_matches_per_threshold_scans(table):
    rows = [
        *generate_labelled_texts(1, 50),
        (None, True),
        ("", False),
        *[("password=xxxxxx", False)] * 2,
    ]
    metrics = evaluate_thresholds(
        with_colliding_columns(
            table(LABELLED_SCHEMA, [*rows, ("pwd='r8Vk2pQ'", None)])
        ),
        highest=40,
    ).collect()
    assert sorted(row.min_bits for row in metrics) == list(range(41))
    assert all(
        (row.precision, row.recall)
        == pytest.approx(reference_precision_recall(rows, row.min_bits))
        for row in metrics
    )


def test_best_threshold_generalises_to_held_out_data(table):
    best = (
        evaluate_thresholds(table(LABELLED_SCHEMA, generate_labelled_texts(2)))
        .orderBy("f1", "min_bits", ascending=False)
        .first()
    )
    assert (
        min(reference_precision_recall(generate_labelled_texts(3), best.min_bits))
        >= 0.8
    )


def test_default_threshold_meets_precision_and_recall_targets():
    precision, recall = reference_precision_recall(generate_labelled_texts(4), MIN_BITS)
    assert precision >= 0.8 and recall >= 0.99


def test_unlabelled_input_returns_no_metrics(table):
    assert evaluate_thresholds(
        table(LABELLED_SCHEMA, [("pwd='r8Vk2pQ'", None)])
    ).isEmpty()
