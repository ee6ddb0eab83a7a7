import random
import re
from fractions import Fraction

import pytest

from frostline.llm.decontamination import drop_contaminated, find_contamination
from frostline.runtime import checkpoint
from tests.building import values
from tests.llm.building import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)

TEN_WORDS = "one two three four five six seven eight nine ten"


@pytest.fixture
def benchmark(table):
    return lambda rows=(): table("item_id bigint, text string", rows)


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_ngram_overlap(text, items, window_size):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        width = min(window_size, len(item))
        windows = {
            item[start : start + width] for start in range(len(item) - width + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + width] in windows
        ):
            matched_positions |= set(range(start, start + width))
            matched_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def test_small_vocabulary_matches_sliding_window_reference(
    docs, benchmark, either_size
):
    rng = random.Random(1)

    def random_text(length):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice(" ,\n_")
            for _ in range(length)
        )

    items = [
        (8, "rare"),
        (9, "a rare"),
        *((item_id, random_text(item_id % 9 + 3)) for item_id in range(10, 40)),
    ]
    texts = [
        random_text(rng.randint(0, 40)) + rng.choice(["", "", "Rare"])
        for _ in range(120)
    ]
    result_df = find_contamination(
        docs(enumerate(texts)), benchmark(items), window_words=5
    )
    assert values(result_df, "n_words", "n_hit", "item_ids", by="doc_id") == [
        reference_ngram_overlap(t, items, 5) for t in texts
    ]


def reference_containment(text, items, window_size, shingle_size, min_containment):
    def get_shingles(words, width):
        return {words[start : start + width] for start in range(len(words) - width + 1)}

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        for item_window in get_shingles(item, min(window_size, len(item))):
            width, length = min(shingle_size, len(item_window)), min(
                len(item_window), len(words)
            )
            item_shingles = get_shingles(item_window, width)
            for start in range(len(words) - length + 1):
                if len(
                    item_shingles & get_shingles(words[start : start + length], width)
                ) >= min_containment * len(item_shingles):
                    matched_positions |= set(range(start, start + length))
                    matched_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def test_partial_containment_matches_brute_force(docs, benchmark, either_size):
    rng = random.Random(2)

    def random_text(length):
        return " ".join(rng.choices("abcdefg", k=length))

    items = [
        (1, "rare"),
        (2, "z z z z z z z"),
        (3, None),
        *((item_id, random_text(item_id)) for item_id in range(5, 11)),
    ]
    texts = [
        None,
        "",
        "Rare",
        "z z",
        *(random_text(rng.randint(1, 30)) for _ in range(150)),
    ]
    result_df = find_contamination(
        docs(enumerate(texts)),
        benchmark(items),
        6,
        shingle_words=2,
        min_containment=0.6,
    )
    expected = [
        reference_containment(text, items, 6, 2, Fraction("0.6")) for text in texts
    ]
    assert values(result_df, "n_words", "n_hit", "item_ids", by="doc_id") == expected
    assert 30 < sum(n_hit > 0 for _, n_hit, _ in expected) < 130


def test_detects_edited_item_only_with_partial_containment(docs, benchmark):
    words = generate_text(1, 36).split()
    edited = " ".join(
        [*words[:9], "added", *words[9:17], *words[18:26], "changed", *words[27:]]
    )
    corpus_df = docs(
        [
            (1, f"{generate_text(2, 50)} {edited} {generate_text(3, 50)}"),
            (2, generate_text(4, 150)),
        ]
    )
    benchmark_df = benchmark([(1, " ".join(words))])
    assert values(drop_contaminated(corpus_df, benchmark_df), "doc_id") == [1, 2]
    assert values(
        drop_contaminated(
            corpus_df, benchmark_df, window_words=50, min_containment=0.7
        ),
        "doc_id",
    ) == [2]


@pytest.mark.parametrize(
    "settings",
    [{"min_containment": 0}, {"min_containment": 1.1}, {"shingle_words": 11}],
)
def test_rejects_invalid_settings(docs, benchmark, settings):
    with pytest.raises(ValueError):
        find_contamination(docs(), benchmark(), **settings)


EDGE_CASE_ITEMS = [
    (10, TEN_WORDS + " eleven"),
    (9, TEN_WORDS),
    (9, TEN_WORDS),
    (None, "no id"),
    (3, None),
    (4, "?!"),
]
EDGE_CASE_ROWS = [
    (1, f"Before: {TEN_WORDS.upper()}, eleven; after. {TEN_WORDS}"),
    (2, TEN_WORDS.removesuffix("ten") + "or ten"),
    (3, None),
    (4, ""),
    (5, "clean"),
    (5, "clean"),
    (6, "has no id"),
    (6, "shares an id"),
    (None, TEN_WORDS),
    (7, "filler " * 300_000 + f"{TEN_WORDS} " * 5_000),
]


def test_reports_spans_and_item_ids_for_edge_case_rows(docs, benchmark):
    result_df = checkpoint(
        find_contamination(
            with_colliding_columns(docs(EDGE_CASE_ROWS)),
            with_colliding_columns(benchmark(EDGE_CASE_ITEMS)),
        )
    )
    assert values(
        result_df, "doc_id", "n_hit", "n_words", "item_ids", "contaminated"
    ) == [
        (None, 10, 10, ["10", "9"], True),
        (1, 21, 23, ["10", "9"], True),
        (2, 0, 11, [], False),
        (3, 0, 0, [], False),
        (4, 0, 0, [], False),
        (5, 0, 1, [], False),
        (6, 0, 3, [], False),
        (6, 2, 3, [], True),
        (7, 50_000, 350_000, ["10", "9"], True),
    ]
    assert values(result_df.filter("doc_id IN (1, 7)"), "spans") == [
        [{"start": 1, "end": 12}, {"start": 13, "end": 23}],
        [{"start": 300_000, "end": 350_000}],
    ]


def test_window_shared_by_all_items_reports_every_item_id(docs, benchmark):
    benchmark_df = benchmark(
        (item_id, f"{TEN_WORDS} own{item_id}") for item_id in range(3_000)
    )
    result_df = find_contamination(
        docs(
            [(1, TEN_WORDS), (2, f"{TEN_WORDS.removeprefix('one')} own7"), (3, "clean")]
        ),
        benchmark_df,
    )
    expected = [(10, sorted(map(str, range(3_000)))), (10, ["7"]), (0, [])]
    assert values(result_df, "n_hit", "item_ids", by="doc_id") == expected


def test_drops_only_contaminated_rows(docs, benchmark):
    clean_df = checkpoint(
        drop_contaminated(
            with_colliding_columns(docs(EDGE_CASE_ROWS)), benchmark(EDGE_CASE_ITEMS)
        )
    )
    assert values(clean_df, "doc_id") == [2, 3, 4, 5, 5, 6]
    assert_colliding_columns_preserved(clean_df, docs().columns)


def test_handles_empty_corpus_or_benchmark(docs, benchmark):
    assert values(
        find_contamination(docs([(1, TEN_WORDS)]), benchmark()), "n_words", "n_hit"
    ) == [(10, 0)]
    assert find_contamination(docs(), benchmark(EDGE_CASE_ITEMS)).isEmpty()
