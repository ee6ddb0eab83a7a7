"""Predefined queries over a directory of corpus tables, each stored as ``<name>.parquet``.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``benchmark`` has ``item_id`` and ``text``; ``pages``
has ``page_id``, ``url`` and ``html``; ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. The ``sql/``
directory contains the DuckDB reference queries used to test some of these.
"""

from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.literals import sql_literal_list
from frostline.llm import chat
from frostline.llm.decontamination import find_contamination
from frostline.llm.divergence import profile_sources
from frostline.llm.exact_dedup import mark_exact_duplicates
from frostline.llm.fixity import audit_replicas
from frostline.llm.language_id import fit_and_identify
from frostline.llm.licences import builtin_catalogue, scan_licences
from frostline.llm.mixing import mix_sources, repeating_weights
from frostline.llm.periodic_runs import find_runs
from frostline.llm.personal_data import (
    GENERALISED,
    REMOVED,
    ENTITY_PATTERNS,
    find_personal_data,
)
from frostline.llm.secret_scan import KINDS, PATTERN_KINDS, frequent_words, scan_secrets
from frostline.llm.simhash import group_near_duplicates
from frostline.llm.url_filter import (
    ALLOW,
    BLOCK,
    NO_PROSE_RULES,
    UrlRule,
    classify_urls,
)
from frostline.llm.warc import list_replicas
from frostline.operators.rows import union_all

SQL_FOLDER = Path(__file__).parent / "sql"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = repeating_weights(5, 2, 1)

_HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def replica_fixity(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Report the Merkle root of each WARC file in each replica, and every record on which the replicas disagree."""
    return audit_replicas(
        list_replicas(spark, replica_dirs), list(replica_dirs)
    ).report()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical copy of its text and the number of exact copies."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest match in ``URL_RULES``, falling back to ``NO_PROSE_RULES``."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, fallback=NO_PROSE_RULES
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the built-in licences and notices that it matches or contains."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), builtin_catalogue(spark)
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through ChatML and hash the result, to verify that nothing was lost or injected."""
    transcript_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return chat.parse_chats(chat.format_chats(turns)).selectExpr(
        "conv_id",
        "CAST(size(turns) AS bigint) AS n_turns",
        f"sha2({transcript_expr}, 256) AS turns_sha256",
        "CAST(length(loss_text) AS bigint) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "CAST(length(text) AS bigint) AS formatted_chars",
        "problem",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def _finding_report(
    pattern_kinds: Sequence[str], other_kinds: Sequence[str]
) -> list[str]:
    """Build expressions that count ``findings`` by kind, list them as ``kind:start:end`` and hash pattern matches."""

    def format_spans(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, each -> concat_ws(':', each.kind, each.start, each.end)), ',')"

    def count_findings(kind: str) -> str:
        return f"CAST(size(filter(findings, each -> each.kind = '{kind}')) AS bigint) AS n_{kind}"

    pattern_findings_expr = (
        f"filter(findings, each -> each.kind IN ({sql_literal_list(pattern_kinds)}))"
    )
    return [
        *map(count_findings, pattern_kinds),
        f"sha2({format_spans(pattern_findings_expr)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        *map(count_findings, other_kinds),
    ]


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets, counted by kind and listed as ``kind:start:end``.

    Pattern-based spans cover the full match, so an assignment extends from the credential name to the end of its value.
    """
    docs = read_table(spark, data_dir, "documents")
    full_match_expr = f"""named_struct('start', each.match_start, 'place', array_position(array({sql_literal_list(KINDS)}), each.kind),
        'end', each.end, 'kind', each.kind, 'guess_bits', each.guess_bits)"""
    scanned_docs = scan_secrets(docs, words=frequent_words(docs))
    return scanned_docs.selectExpr(
        "doc_id",
        f"sort_array(transform(findings, each -> {full_match_expr})) AS findings",
    ).selectExpr(
        "doc_id",
        *_finding_report(PATTERN_KINDS, ["password"]),
        "array_max(findings.guess_bits) AS max_guess_bits",
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data and quasi-identifiers, counted by kind and listed as ``kind:start:end``."""
    report_exprs = _finding_report(
        [pattern.kind for pattern in ENTITY_PATTERNS], [GENERALISED, REMOVED]
    )
    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", *report_exprs
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_and_identify(
        docs.selectExpr("doc_id", "text", f"if({_HELD_OUT}, NULL, lang) AS lang")
    )
    return predictions.selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and slots in a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    mix_plan = mix_sources(
        read_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        share=1.0,
        max_epochs=3,
    )
    return mix_plan.documents.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "array_min(slots) AS first_slot",
        "array_max(slots) AS last_slot",
        "sha2(array_join(CAST(slots AS array<string>), ','), 256) AS slots_sha256",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per language, pairwise source distances (part 'pair') and each source's ten typical terms ('term')."""
    profiles = profile_sources(
        read_table(spark, data_dir, "documents"), min_documents=10, smoothing=2
    )
    parts = {"pair": profiles.distances(), "term": profiles.typical_terms(10)}
    return union_all(
        df.selectExpr("lang", "source", f"'{part}' AS part", "item", "value", "rank")
        for part, df in parts.items()
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of its runs and collapsed text."""
    has_more_repeats = "run.length * best.period > best.length * run.period"
    top_run_expr = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best)) AS strongest"
    run_lines_expr = r"transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\n'))"
    normalised_text_expr = (
        r"trim(regexp_replace(coalesce(collapsed, ''), '[\\x09-\\x0D]\\s*| \\s+', ' '))"
    )
    doc_runs = find_runs(docs, min_words=6, min_repeats=4)
    return doc_runs.selectExpr("*", top_run_expr).selectExpr(
        "doc_id",
        "CAST(size(runs) AS bigint) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        f"sha2({normalised_text_expr}, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped",
    )
