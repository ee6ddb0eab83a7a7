import random
from hashlib import sha256

from frostline.llm.bloom import BloomFilter
from frostline.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from frostline.runtime import checkpoint
from tests.building import values
from tests.llm.building import (
    assert_colliding_columns_preserved,
    with_colliding_columns,
)

LONG_TEXT = "Ünd So " * 300_000
EDGE_CASE_ROWS = [
    (1, "Straße Á"),
    (2, "STRAßE Á"),
    (3, "straße á"),
    (4, None),
    (5, ""),
    (6, "twice"),
    (6, "twice"),
    (None, "Twice"),
    (None, "nameless"),
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "A"),
    (9, LONG_TEXT + "b"),
    (10, "@[`{ İ \N{KELVIN SIGN} ZA"),
]


def test_marks_duplicates_by_full_text_with_ascii_only_lowercasing(docs):
    marked_df = checkpoint(
        mark_exact_duplicates(with_colliding_columns(docs(EDGE_CASE_ROWS)))
    )
    assert values(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 6, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 3, True),
        (6, 6, 3, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, 10, 1, True),
    ]
    expected_digests = sorted(
        sha256((text or "").encode().lower()).hexdigest() for _, text in EDGE_CASE_ROWS
    )
    assert values(marked_df, "text_sha256") == expected_digests


def test_keeps_one_row_per_text_and_preserves_columns(docs):
    deduplicated_df = checkpoint(
        drop_exact_duplicates(with_colliding_columns(docs(EDGE_CASE_ROWS)))
    )
    assert values(deduplicated_df, "doc_id") == [None, 2, 3, 5, 6, 8, 9, 10]
    assert_colliding_columns_preserved(deduplicated_df, docs().columns)


def test_duplicate_groups_of_varying_size_match_python_reference(docs, either_size):
    texts = [f"text {group}" for group in range(300) for _ in range(group % 7 + 1)] + [
        "hot"
    ] * 601
    random.Random(1).shuffle(texts)
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    marked_df = mark_exact_duplicates(docs(enumerate(texts)))
    assert values(marked_df, "keep_id", "group_size", by="doc_id") == [
        (max_id_by_text[text], texts.count(text)) for text in texts
    ]
    assert values(drop_exact_duplicates(docs(enumerate(texts))), "doc_id") == sorted(
        max_id_by_text.values()
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(20_000).selectExpr("if(id < 1000, id % 400, id) AS key")
    unique_df, candidates_df = BloomFilter.of_repeats(keys_df, "key").split(
        keys_df, "key"
    )
    assert candidates_df.filter("key < 400").count() == 1000
    assert unique_df.count() > 0.98 * 19_000


def test_empty_input_returns_empty_results(docs):
    assert (
        mark_exact_duplicates(docs()).isEmpty()
        and drop_exact_duplicates(docs()).isEmpty()
    )
