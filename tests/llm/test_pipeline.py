import pytest

import corpus_pipeline
from tests.building import values
from tests.llm.building import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)

LEAKED_TEXT = generate_text(900, 12)


@pytest.fixture
def run_on(spark, table, tmp_path):
    """Return a function that runs the pipeline on documents and returns each stage's output."""

    def run_pipeline(docs_df):
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        table("item_id bigint, text string", [(1, LEAKED_TEXT)]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        final_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        return [
            *(
                spark.read.parquet(str(stage_path))
                for stage_path in sorted((tmp_path / "out").iterdir())[:-1]
            ),
            final_df,
        ]

    return run_pipeline


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(docs, run_on):
    clean_rows = [
        (doc_id, generate_text(doc_id, 40 + doc_id), "north", "ab"[doc_id % 2])
        for doc_id in range(30)
    ]
    edge_case_rows = [
        (None, generate_text(50, 80), None, None),
        (31, generate_text(51, 200_000), "north", "a"),
        (32, generate_text(52, 2000), None, "b"),
    ]
    low_quality_rows = [
        (100, None, "north", "a"),
        (101, "", None, "a"),
        (102, "ψυχή κόσμος λόγος " * 30, None, "a"),
    ]
    duplicate_rows = [(-1, clean_rows[0][1].upper(), "north", "a"), clean_rows[1]]
    near_duplicate_row = (300, edge_case_rows[2][1] + " more", "north", "b")
    contaminated_row = (400, f"{generate_text(53, 50)} {LEAKED_TEXT}", "north", "a")
    *filtered_dfs, mixed_df = run_on(
        with_colliding_columns(
            docs(
                [
                    *clean_rows,
                    *edge_case_rows,
                    *low_quality_rows,
                    *duplicate_rows,
                    near_duplicate_row,
                    contaminated_row,
                ]
            )
        )
    )

    expected_ids = [None, *range(30), 31, 32]
    assert [values(stage_df, "doc_id") for stage_df in filtered_dfs] == [
        [None, -1, 0, 1, *expected_ids[2:], 300, 400],
        [*expected_ids, 300, 400],
        [*expected_ids, 400],
        expected_ids,
    ]
    assert_colliding_columns_preserved(filtered_dfs[-1], docs().columns)
    word_counts = [
        sum(len(text.split()) for text in values(df, "text"))
        for df in (filtered_dfs[-1], mixed_df)
    ]
    assert word_counts[0] == word_counts[1] and set(values(mixed_df, "doc_id")) <= set(
        expected_ids
    )


@pytest.fixture
def on_odd_rows(spark, docs, table, tmp_path):
    """Return a function that runs one stage on unfiltered rows: blank texts, duplicates and a null ID."""
    table("item_id bigint, text string", [(1, LEAKED_TEXT), (2, None)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    edge_case_df = docs(
        [
            (1, None),
            (2, ""),
            (3, " \n"),
            *[(4, generate_text(4, 60), "north", "a")] * 2,
            (None, generate_text(5, 80)),
        ]
    )
    return lambda stage_name: dict(corpus_pipeline.STAGES)[stage_name](
        spark, with_colliding_columns(edge_case_df), str(tmp_path)
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("exact_dedup", [None, 2, 3, 4]),
        ("simhash_near_dedup", [None, 1, 4]),
        ("benchmark_decontamination", [None, 1, 2, 3, 4, 4]),
    ],
)
def test_downstream_filter_handles_edge_case_rows_in_isolation(
    docs, on_odd_rows, stage, kept
):
    result_df = on_odd_rows(stage)
    assert values(result_df, "doc_id") == kept
    assert_colliding_columns_preserved(result_df, docs().columns)


def test_source_mixing_skips_blank_texts(on_odd_rows):
    segments = values(on_odd_rows("source_mixing"), "doc_id", "text")
    assert {doc_id for doc_id, _ in segments} == {None, 4} and sum(
        len(text.split()) for _, text in segments
    ) == 200


def test_every_stage_handles_empty_corpus(docs, run_on):
    assert [stage_df.count() for stage_df in run_on(docs())] == [0] * len(
        corpus_pipeline.STAGES
    )
