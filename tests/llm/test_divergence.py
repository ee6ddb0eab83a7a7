"""Tests for the source divergence audit and its underlying pointer sort."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from frostline.llm import queries
from frostline.llm.buffers import byte_class, find_words, shards
from frostline.llm.divergence import profile_sources
from frostline.llm.pointer_sort import sort_words
from frostline.queries.sql import build_statement
from tests.llm.building import generate_text, with_colliding_columns

# Generate words that share long prefixes and end before, at and after a sort key boundary.
STEM_STRATEGY = some.sampled_from(["k" * length for length in (0, 6, 7, 15, 40)])
WORD_STRATEGY = some.tuples(
    STEM_STRATEGY, some.text("abé", min_size=1, max_size=3)
).map("".join)


def report(docs_df, **options):
    profiles = profile_sources(docs_df, **options)
    sections = {"pair": profiles.distances(), "term": profiles.typical_terms()}
    return sorted(
        (row.lang, row.source, section, *row[2:])
        for section, df in sections.items()
        for row in df.collect()
    )


def run_reference_sql(docs_df):
    with duckdb.connect() as db:
        db.register("documents", docs_df.select("text", "lang", "source").toArrow())
        return sorted(
            db.sql(
                build_statement("source_divergence", [queries.SQL_FOLDER])
            ).fetchall()
        )


@settings(max_examples=150, deadline=None)
@given(some.lists(WORD_STRATEGY, max_size=120), some.integers(1, 9))
def test_pointer_sort_is_lexicographic_and_stable(words, num_copies):
    encoded_words = [word.encode() for word in words * num_copies]
    tokens = find_words(pa.array([b" ".join(encoded_words)]), byte_class([]))
    order, is_run_start = sort_words(tokens.data, tokens.starts, tokens.ends)
    assert order.tolist() == sorted(
        range(len(encoded_words)), key=encoded_words.__getitem__
    )
    assert [encoded_words[index] for index in order[is_run_start]] == sorted(
        set(encoded_words)
    )


@given(some.lists(some.lists(some.text("a", max_size=9))), some.integers(1, 30))
def test_shards_preserve_texts_and_exceed_size_by_at_most_one_row(batches, shard_bytes):
    result = list(
        shards(
            [
                pa.record_batch([pa.array(texts, pa.string())], ["text"])
                for texts in batches
            ],
            shard_bytes,
        )
    )
    assert [text for shard in result for text in shard["text"].to_pylist()] == sum(
        batches, []
    )
    assert all(
        sum(len(text) + 1 for text in shard["text"].to_pylist()[:-1]) < shard_bytes
        for shard in result
    )


def test_divergence_matches_hand_computed_values(docs):
    corpus_df = docs(
        [(1, "A a, a;b", "en", "left"), (2, "a B b b 7 once", "en", "right")]
    )
    high_freq = 625_000_001
    low_freq = 375_000_001
    mean_freq = 500_000_001
    distance = 2 * ((high_freq - low_freq) ** 2 // (high_freq + low_freq))
    term_score = (high_freq - mean_freq) ** 2 // (high_freq + mean_freq)
    assert report(corpus_df, min_documents=2) == [
        ("en", "left", "pair", "right", distance, 1),
        ("en", "left", "term", "a", term_score, 1),
        ("en", "right", "pair", "left", distance, 1),
        ("en", "right", "term", "b", term_score, 1),
    ]


@pytest.mark.parametrize("shard_bytes", [700, 1 << 20])
def test_edge_case_rows_match_reference_sql(docs, either_size, shard_bytes):
    sources = ["hot", "hot", "hot", "Z", "é", "😀", "￮", "", None]
    rows = [
        (
            n,
            generate_text(n, 40, "th Er É é 😀 x_9"),
            ["en", None, ""][n % 5 % 3],
            sources[n % 9],
        )
        for n in range(150)
    ]
    rows += [(None, "same Row", "en", "copies")] * 10 + [
        (200, "nine times only", "en", "Z")
    ] * 9
    rows += [
        (201, None, "en", "silent"),
        (202, "", "en", "mute"),
        (203, "1 2 3", "xx", "a"),
        (204, "few", "xx", "b"),
    ]
    rows += [
        (205, "alone", "yy", "a"),
        (206, generate_text(1, 60_000), "en", "long"),
        *[(207, "w" * 90_000, "en", "Z")] * 2,
    ]
    corpus_df = docs(rows)
    result = report(with_colliding_columns(corpus_df), shard_bytes=shard_bytes)
    assert result == run_reference_sql(corpus_df)
    assert ("xx", "a", "pair", "b", 0, 1) in result
    assert ("en", "mute", "pair", "silent", 0) in [row[:5] for row in result]


def test_many_sources_match_reference_sql(docs):
    corpus_df = docs(
        [(n, generate_text(n, 12, "a b c"), "en", f"site{n % 150}") for n in range(450)]
    )
    assert report(corpus_df) == run_reference_sql(corpus_df)


def test_empty_input_returns_empty_report(docs):
    assert report(docs()) == []


def test_repeated_word_sorts_into_single_run():
    tokens = find_words(pa.array([b"again " * 1_000_000]), byte_class([]))
    order, is_run_start = sort_words(tokens.data, tokens.starts, tokens.ends)
    assert np.array_equal(order, np.arange(1_000_000)) and is_run_start.sum() == 1


def test_rejects_zero_smoothing(docs):
    with pytest.raises(ValueError):
        profile_sources(docs(), smoothing=0)
