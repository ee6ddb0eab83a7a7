from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings, strategies

from frostline.llm.mixing import (
    mix_sources,
    repeating_weights,
    van_der_corput_ranks,
    with_targets,
)
from frostline.runtime import checkpoint
from tests.building import values
from tests.llm.building import with_colliding_columns

BLOCK_SIZE = 16
WEIGHTS = {"hot": 5, "mild": 3, "tiny": 4, "unused": 0}


@settings(deadline=None)
@example(sources=[(9, 0), (9, 1), (8, 8), (4, 9), (1, 4), (1, 99)])
@given(
    sources=strategies.lists(
        strategies.tuples(strategies.integers(1, 9), strategies.integers(0, 99)),
        min_size=1,
    )
)
def test_targets_match_iterative_redistribution(table, sources):
    weights = [Fraction(weight) for weight, _ in sources]
    caps = [3 * size for _, size in sources]
    total, capped = Fraction(sum(size for _, size in sources)), set()
    while True:
        remaining_budget = total - sum(caps[index] for index in capped)
        uncapped_weight = sum(
            weight for index, weight in enumerate(weights) if index not in capped
        )
        targets = [
            (
                cap
                if index in capped
                else remaining_budget * weights[index] / uncapped_weight
            )
            for index, cap in enumerate(caps)
        ]
        if not (
            over_cap := {
                index for index, cap in enumerate(caps) if targets[index] > cap
            }
        ):
            break
        capped |= over_cap
    sources_df = table(
        "place bigint, weight bigint, source_size bigint",
        [(index, *row) for index, row in enumerate(sources)],
    )
    assert values(
        with_targets(sources_df.coalesce(1), 1.0, 3), "target", by="place"
    ) == list(map(float, targets))


@pytest.mark.parametrize("count", [1, 2, 7, 64, 1000])
def test_ranks_match_van_der_corput_order(count):
    points = [int(f"{slot:016b}"[::-1], 2) / 2**16 for slot in range(count)]
    assert (
        van_der_corput_ranks(np.arange(count), count).tolist()
        == np.argsort(np.argsort(points)).tolist()
    )


@pytest.fixture(scope="module")
def corpus():
    """Return document rows in which each word encodes its document ID and position."""
    sources = ["hot"] * 150 + ["mild"] * 40 + ["tiny"] * 4 + ["unused"] * 6
    texts = [
        "\n".join(f"{doc_id}:{position}" for position in range(doc_id * 7 % 50))
        for doc_id in range(len(sources))
    ]
    return [
        (doc_id, texts[doc_id], None, source) for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mixed(docs, corpus):
    mix = mix_sources(docs(corpus), WEIGHTS, block_words=BLOCK_SIZE)
    return mix.documents.toPandas(), mix.texts(docs(corpus)).toPandas().sort_values(
        ["slot", "position"]
    )


def test_each_source_meets_target_and_samples_documents_evenly(mixed):
    documents, stream = mixed
    sources = documents.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert (abs(sources["taken"] - sources["target"]) <= 0.5).all()
    assert sources["target"].sum() == pytest.approx(sources["size"].sum())
    assert (
        sources["taken"]["tiny"] == 3 * sources["size"]["tiny"]
        and sources["taken"]["unused"] == 0
    )
    assert sources["target"]["hot"] / sources["target"]["mild"] == pytest.approx(5 / 3)
    word_counts = Counter(" ".join(stream["text"]).split())
    for row in documents.itertuples():
        counts = [
            word_counts[f"{row.doc_id}:{position}"] for position in range(row.size)
        ]
        assert sum(counts) == row.taken and all(
            abs(count - row.target / row.source_size) < 1 for count in counts
        )


def test_blocks_are_full_and_every_schedule_prefix_is_balanced(mixed):
    _, stream = mixed
    blocks = stream.groupby("slot").agg({"source": "first", "words": "sum"})
    assert list(blocks.index) == list(range(len(blocks)))
    assert (
        stream.groupby("slot")["words"].cumsum() - stream["words"] == stream["position"]
    ).all()
    for source, source_blocks in blocks.groupby("source"):
        assert (source_blocks["words"] != BLOCK_SIZE).sum() <= 1
        expected = np.arange(1, len(blocks) + 1) * len(source_blocks) / len(blocks)
        assert abs((blocks["source"] == source).cumsum() - expected).max() < 4


def test_mix_depends_on_seed_but_not_partitioning(spark, docs, corpus, mixed):
    def get_doc_order(seed):
        segments_df = mix_sources(
            docs(reversed(corpus)).repartition(5),
            WEIGHTS,
            block_words=BLOCK_SIZE,
            seed=seed,
        ).pieces
        return values(segments_df, "identity.doc_id", by="slot position")

    spark.conf.set("spark.sql.shuffle.partitions", 2)
    assert get_doc_order(42) == list(mixed[1]["doc_id"]) != get_doc_order(43)


def test_handles_nulls_duplicates_and_long_texts(docs, either_size):
    rows = [
        (1, "word " * 399_992, None, "a"),
        (2, "a\xa0b c", None, "Z"),
        (2, "a\xa0b c", None, "Z"),
        (3, None, None, "b"),
        (4, " ", None, None),
        (None, "w x y z", None, None),
    ]
    mix = mix_sources(with_colliding_columns(docs(rows)), repeating_weights(5, 2, 1))
    assert values(
        checkpoint(mix.documents), "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 4, 4, 12, 12),
        (1, 399_992, 399_992, 399_976, 399_976),
        (2, 2, 4, 12, 6),
        (2, 2, 4, 12, 6),
        (3, 0, 0, 0, 0),
        (4, 0, 4, 12, 0),
    ]
    texts = values(mix.texts(with_colliding_columns(docs(rows))), "text")
    assert sum(len(text.encode().split()) for text in texts) == 400_000


def test_assigns_weights_in_order_when_sources_exceed_broadcast_limit(spark):
    corpus_df = spark.range(300_000).selectExpr(
        "id AS doc_id", "repeat('w ', 8) AS text", "lpad(id, 6, '0') AS source"
    )
    documents_df = mix_sources(corpus_df, repeating_weights(5, 2, 1)).documents
    assert (
        documents_df.where(
            "taken = target AND target = 3 * array(5, 2, 1)[int(doc_id % 3)]"
        ).count()
        == 300_000
    )


def test_targets_are_capped_when_budget_exceeds_all_caps(table):
    sources_df = table("source_size bigint, weight bigint", [(1, 1), (2, 5), (3, 0)])
    assert values(with_targets(sources_df, 10.0, 3), "target", by="source_size") == [
        3,
        6,
        0,
    ]


def test_rejects_negative_weight(docs):
    with pytest.raises(ValueError):
        mix_sources(docs([(1, "two words", None, "a")]), "1 - source_size")


def test_empty_input_returns_empty_mix(docs):
    assert mix_sources(docs(), WEIGHTS).documents.isEmpty()


def test_slots_match_reference_van_der_corput_schedule(docs):
    corpus_df = docs(
        [(doc_id, "word " * 4, "en", "abc"[doc_id % 3]) for doc_id in range(48)]
    )
    mix = mix_sources(corpus_df, repeating_weights(5, 2, 1), block_words=4)
    source_by_slot = {
        slot: row.source for row in mix.documents.collect() for slot in row.slots
    }
    ordered_slots = sorted(range(48), key=lambda slot: int(f"{slot:08b}"[::-1], 2))
    assert source_by_slot == dict(zip(ordered_slots, "a" * 30 + "b" * 12 + "c" * 6))


def test_duplicate_rows_are_shuffled_independently(docs, monkeypatch):
    monkeypatch.setattr("frostline.llm.mixing._COPIES_PER_BATCH", 64)
    rows = [
        *[(0, "again", None, "a")] * 300,
        *((doc_id, "once", None, "a") for doc_id in range(1, 301)),
    ]
    segments_df = mix_sources(docs(rows), {"a": 1}, block_words=600).pieces
    order = values(
        segments_df.selectExpr("position", "identity.doc_id"), "doc_id", by="position"
    )
    assert sorted(order) == [row[0] for row in rows]
    assert all(
        25 < order[start : start + 100].count(0) < 75 for start in range(0, 600, 100)
    )
