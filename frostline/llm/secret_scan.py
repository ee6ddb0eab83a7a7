"""Detect secrets in text using regex patterns and the estimated guess cost of values in credential contexts.

Three patterns are always reported: ``assign``, a plain value of six or more characters assigned to a credential name;
``access``, a cloud access key id; and ``hex``, 24 or more hexadecimal digits. Looser contexts, such as a password in a
URL or a sentence, mostly contain placeholders. A value there is reported as a ``password`` only if its guess cost meets
the threshold and it is not a variable reference, file path or short prose phrase.

Null and empty texts have no findings, and long texts are not truncated. Findings may overlap, and are sorted by start
and then by kind. Rows are scanned independently, so null ids and duplicate rows pass through. Empty input returns an
empty result.
"""

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from frostline.llm.guess_cost import COMMON_WORDS, GuessCostEstimator
from frostline.llm.text import decode_texts
from frostline.operators.rows import summarise, top_n_per_key

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "password")

# Most placeholders score below this, and even six random digits score above it. Tune with ``evaluate_thresholds``.
MIN_BITS = 16.0

_ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 6
_RANKING_TASKS = 8
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

_CREDENTIAL_NAME = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key)"
_CONTEXT = re.compile(
    rf"""{_CREDENTIAL_NAME}["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|(?P<bare>[^\s"',;]+))
    | ://[^\s/:@]*:([^\s/@]+)@
    | (?:{_CREDENTIAL_NAME}[ ](?:is|was)|--{_CREDENTIAL_NAME}|bearer)[ ]+["']?(?P<spoken>[^\s"',;]*[^\s"',;.])""",
    re.I | re.A | re.X,
)
_REFERENCE = re.compile(
    r"\$\{?[A-Z_][A-Z0-9_]*\}?|\$\{.*\}|\{\{.*|<.*>|%\(?\w+\)?[s%]|[a-z_.]+[(\[].*"
)
_PATH = re.compile(r"(?:~|\.{0,2})(?:/[a-z._-][a-z0-9._-]*)+/?")
_PROSE = re.compile(r"[^\W\d_]+(?:[ -][^\W\d_]+){0,2}[.!?:)]*")

# Any text with a finding matches this prefilter. Arrow runs it in linear time, so most texts skip the patterns above.
_PREFILTER_PATTERN = f"(?i:{_CREDENTIAL_NAME}|bearer )|://[^\\s/:@]*:|{'|'.join(regex.pattern for regex in _SECRET_PATTERNS.values())}"

Finding = tuple[str, int, int, float | None, list[str] | None, int]
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "guess_bits": pa.float64(),
            "patterns": pa.list_(pa.string()),
            "match_start": pa.int32(),
        }
    )
)


def frequent_words(docs: DataFrame, count: int = 20_000) -> list[str]:
    """Build a corpus-aware attack dictionary for ``words``: the common words, then the corpus's top ``count``.

    Words are ranked by document frequency in ``docs`` (``text``), with ties broken alphabetically.
    """
    doc_words = docs.selectExpr(
        "explode(array_distinct(regexp_extract_all(lower(text), '[a-z]{3,}', 0))) AS word"
    )
    word_counts = summarise(doc_words, ["word"], "-count(*) AS rarity")
    top_words = top_n_per_key(
        word_counts,
        [f"pmod(xxhash64(word), {_RANKING_TASKS})"],
        "rarity, word",
        count,
        "place",
    )
    return [
        *COMMON_WORDS,
        *(row.word for row in top_words.orderBy("rarity", "word").take(count)),
    ]


def scan_secrets(
    docs: DataFrame, min_bits: float = MIN_BITS, words: Iterable[str] = COMMON_WORDS
) -> DataFrame:
    """Return ``findings`` for each row of ``docs`` (``doc_id``, ``text``) without a shuffle. Other columns are ignored.

    A finding has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Values in a credential context also
    have ``guess_bits`` and the ``patterns`` of their lowest-cost segmentation, given the attack dictionary ``words``.
    ``match_start`` is the start of the full match: the credential name for ``assign``, otherwise ``start``.
    """
    scan = _build_scanner(GuessCostEstimator(words), min_bits)

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(scan(texts)), _FINDINGS_TYPE)

    return docs.select("doc_id", scan_udf("text").alias("findings"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    min_bits: float = MIN_BITS,
    words: Iterable[str] = COMMON_WORDS,
) -> DataFrame:
    """Replace findings in ``text`` with ``mask``, merging overlaps. Null texts and other columns are unchanged."""
    scan = _build_scanner(GuessCostEstimator(words), min_bits)

    def apply_mask(text: str, findings: list[Finding]) -> str:
        parts, cursor = [], 0
        for _, start, end, *_ in findings:
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        redacted = [
            apply_mask(text, findings) if findings else None
            for text, findings in zip(decode_texts(texts), scan(texts))
        ]
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return docs.withColumn("text", redact_udf("text"))


def evaluate_thresholds(
    labelled: DataFrame, words: Iterable[str] = COMMON_WORDS, highest: int = 64
) -> DataFrame:
    """Compute ``precision``, ``recall`` and ``f1`` for each integer ``min_bits`` up to ``highest``, in one pass.

    ``labelled`` has a ``text`` and a ``has_secret`` label. A text is predicted positive if it has any finding.
    Unlabelled rows are dropped, metrics with a zero denominator are null, and the result is empty if no row is labelled.
    """
    scanned = scan_secrets(
        labelled.selectExpr("has_secret AS doc_id", "text").dropna(subset="doc_id"),
        0,
        words,
    )
    scores_expr = f"transform(findings, each -> least(if(each.kind = 'password', floor(each.guess_bits), NULL), {highest}))"
    score_counts = summarise(
        scanned,
        ["doc_id AS has_secret", f"array_max({scores_expr}) AS passed"],
        "count(*) AS texts",
    )
    return summarise(
        score_counts.selectExpr("*", f"explode(sequence(0, {highest})) AS min_bits"),
        ["min_bits"],
        "sum(if(has_secret, texts, 0)) AS secrets",
        "sum(if(passed >= min_bits, texts, 0)) AS reported",
        "sum(if(has_secret AND passed >= min_bits, texts, 0)) AS caught",
    ).selectExpr(
        "min_bits",
        "try_divide(caught, reported) AS precision",
        "try_divide(caught, secrets) AS recall",
        "try_divide(2 * caught, reported + secrets) AS f1",
    )


def find_secrets(
    text: str, estimator: GuessCostEstimator, min_bits: float
) -> list[Finding]:
    """Return the findings for a single text, sorted by start and then by kind."""

    def build_scored_finding(
        kind: str, start: int, end: int, match_start: int
    ) -> Finding:
        bits, segments = estimator.cheapest(text[start:end])
        return (
            kind,
            start,
            end,
            round(bits, 2),
            [pattern for pattern, _, _ in segments],
            match_start,
        )

    assignments = {
        match.span(1): match.start()
        for match in _ASSIGN.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    }
    findings = [
        build_scored_finding("assign", *span, name_start)
        for span, name_start in assignments.items()
    ]
    for kind, regex in _SECRET_PATTERNS.items():
        findings += [
            (kind, *match.span(), None, None, match.start())
            for match in regex.finditer(text)
        ]
    for match in _CONTEXT.finditer(text):
        value, span = match[match.lastindex], match.span(match.lastindex)
        is_prose = (
            (match.lastgroup or " " in value)
            and _PROSE.fullmatch(value)
            and value[1:] == value[1:].lower()
        )
        if span not in assignments and not (
            is_prose or _REFERENCE.fullmatch(value) or _PATH.fullmatch(value)
        ):
            if (finding := build_scored_finding("password", *span, span[0]))[
                3
            ] >= min_bits:
                findings.append(finding)
    return sorted(findings, key=lambda finding: (finding[1], KINDS.index(finding[0])))


def _build_scanner(
    estimator: GuessCostEstimator, min_bits: float
) -> Callable[[pa.Array], Iterator[list[Finding]]]:
    def scan(texts: pa.Array) -> Iterator[list[Finding]]:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        candidates = decode_texts(texts.filter(candidate_mask))
        for is_candidate in candidate_mask.to_pylist():
            yield (
                find_secrets(next(candidates), estimator, min_bits)
                if is_candidate
                else []
            )

    return scan
