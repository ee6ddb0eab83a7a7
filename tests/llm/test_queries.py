"""Compare the corpus queries on the test tables with DuckDB or pure Python reference implementations."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from frostline.llm import queries
from frostline.queries.sql import build_statement
from tests.comparing import assert_same_rows
from tests.llm.brute_force import (
    REFERENCE_PII_PATTERNS,
    find_pairs_within_radius,
    find_connected_components,
    reference_simhash,
    reference_personal_data,
)

QUERIES_WITH_REFERENCE_SQL = [
    queries.exact_duplicates,
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.source_divergence,
]


@pytest.fixture
def documents(statements):
    return {row["doc_id"]: row for row in statements.rows("FROM documents").to_pylist()}


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, statements, query):
    assert_same_rows(
        query(spark, statements.folder),
        statements.rows(build_statement(query.__name__, [queries.SQL_FOLDER])),
    )


def test_chat_digests_match_reference_sql(spark, statements):
    digests_df = queries.chat_digests(
        queries.read_table(spark, statements.folder, "conversations")
    )
    assert_same_rows(
        digests_df,
        statements.rows(build_statement("chat_digests", [queries.SQL_FOLDER])),
    )


def test_native_query_plans_avoid_python_udfs_and_cross_joins(
    spark, snapshot_dir, capsys, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df, original=dataframe_cls.checkpoint: df.explain() or original(df),
    )
    queries.exact_duplicates(spark, snapshot_dir).explain()
    queries.benchmark_overlap(spark, snapshot_dir).explain()
    queries.chat_digests(
        queries.read_table(spark, snapshot_dir, "conversations")
    ).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_near_duplicates_match_brute_force(spark, snapshot_dir, documents):
    fingerprints = {
        doc_id: reference_simhash(row["text"]) for doc_id, row in documents.items()
    }
    min_doc_ids = {
        simhash: doc_id
        for doc_id, simhash in sorted(fingerprints.items(), reverse=True)
    }
    clusters = find_connected_components(
        min_doc_ids, find_pairs_within_radius(min_doc_ids)
    )
    cluster_ids = {
        simhash: min(map(min_doc_ids.get, cluster))
        for cluster in clusters
        for simhash in cluster
    }
    actual = {
        row.doc_id: row[1:3]
        for row in queries.near_duplicates(spark, snapshot_dir).collect()
    }
    assert actual == {
        doc_id: (f"{simhash:016x}", cluster_ids[simhash])
        for doc_id, simhash in fingerprints.items()
    }
    assert len(clusters) < len(fingerprints)


def test_pattern_based_secrets_match_reference_regexes(spark, snapshot_dir, documents):
    patterns = {
        "assign": (
            r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rows = queries.document_secrets(spark, snapshot_dir).collect()
    for row in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, documents[row.doc_id]["text"])
            if len(match[1]) >= min_length
        ]
        expected_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row[1:4] == tuple(
            Counter(span[0] for span in spans)[kind] for kind in patterns
        )
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(row.spans.split(","))
    assert len(rows) == len(documents) and any(row.spans for row in rows)


def test_assignment_span_starts_at_key_name(spark, docs, tmp_path):
    # These credentials are fake.
    texts = [
        f"😀 Api_Key' = \"{'0a' * 12}\"",
        f"token=abc AKIA{'MADEUP' * 3} passwd:abcdef",
        None,
    ]
    docs(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    expected_spans = ["assign:2:38,hex:14:38", "access:10:32,assign:33:46", ""]
    assert [row.spans for row in rows] == expected_spans
    assert [row.base_sha256 for row in rows] == [
        sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert [row[1:4] for row in rows] == [(1, 0, 1), (1, 1, 0), (0, 0, 0)]


def test_detects_all_standalone_licence_notices(spark, snapshot_dir, documents):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    rows = queries.document_licences(spark, snapshot_dir).collect()
    for row in rows:
        lines = documents[row.doc_id]["text"].splitlines()
        assert {notices[line] for line in lines if line in notices} <= set(row.licences)
        assert all(
            re.search("(?i)licens|rights", lines[match.first_line - 1])
            for match in row.matches
        )
    assert len(rows) == len(documents) and any(row.licences for row in rows)


def test_predicts_language_of_held_out_documents(spark, snapshot_dir, documents):
    rows = queries.document_languages(spark, snapshot_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(correct) > 0.97 * len(correct) and sum(
        row.rejected for row in rows
    ) < 0.005 * len(documents)


def test_source_mix_preserves_corpus_size_and_meets_targets(
    spark, snapshot_dir, documents
):
    mix_pdf = queries.source_mix(spark, snapshot_dir).toPandas().set_index("doc_id")
    assert dict(mix_pdf["size"]) == {
        doc_id: len(row["text"].encode().split()) for doc_id, row in documents.items()
    }
    sources_pdf = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (abs(sources_pdf["taken"] - sources_pdf["target"]) <= 0.5).all() and (
        mix_pdf["taken"] <= 3 * mix_pdf["size"]
    ).all()
    assert sources_pdf["target"].sum() == pytest.approx(mix_pdf["size"].sum())


def test_pii_detection_matches_python_reference(spark, snapshot_dir, documents):
    expected = dict(
        zip(
            documents,
            reference_personal_data([row["text"] for row in documents.values()]),
        )
    )
    rows = queries.document_personal_data(spark, snapshot_dir).collect()
    assert len(rows) == len(documents) and any(row.n_removed for row in rows)
    for row in rows:
        spans = [f"{kind}:{start}:{end}" for kind, start, end in expected[row.doc_id]]
        assert re.sub("generalised|removed", "term", row.spans) == ",".join(spans)
        pattern_spans = [span for span in spans if not span.startswith("term")]
        assert row.base_sha256 == sha256(",".join(pattern_spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_PII_PATTERNS
        )
