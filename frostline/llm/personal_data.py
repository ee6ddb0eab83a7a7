"""Detect and redact personal data (PII) and its quasi-identifiers using only Spark SQL.

Protected entities are addresses, numbers and names that match a known pattern. Masking an entity is not enough if a
nickname or street that occurs only near it remains in the text. Corpus statistics are therefore used to estimate how
much each term discloses about each entity, following Sánchez and Batet, "C-sanitized: a privacy model for document
redaction and sanitization" (2016):

- An entity that occurs in ``n(e)`` of ``N`` documents has an information content of ``log2(N / n(e))`` bits.
- A term that occurs in ``n(t)`` documents, and near the entity in ``n(e, t)`` of them, discloses
  ``log2(N n(e, t) / (n(e) n(t)))`` bits (their pointwise mutual information).
- A term that reaches the disclosure threshold is redacted throughout the documents that mention the entity. It is
  replaced by its most specific safe generalisation, or removed if there is none. Counts for a generalisation are
  summed over all the terms it covers.

A term is a lowercased sequence of letters, marks and digits outside any entity mention. Documents without mentions are
never modified. Null and empty texts have no findings, and long texts are scanned in full. Findings may overlap and are
sorted by start offset, then pattern order. Every row counts as a document and gets its own result, including duplicate
rows and rows with null ids. Empty input produces an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal
from frostline.llm.bloom import BloomFilter
from frostline.llm.spans import bind_once, extract_gaps, matches, prefix_scan
from frostline.llm.text import IDENTITY, TEXT
from frostline.operators.placement import skew_safe_left_join
from frostline.operators.rows import with_pushdown_barrier, first_per_key, summarise
from frostline.runtime import as_parquet, checkpoint

GENERALISED, REMOVED = "generalised", "removed"

_TERM = r"[\p{L}\p{M}\p{Nd}]+"
_VALID_UTF8_TEXT = f"make_valid_utf8({TEXT})"
_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(transform(split(reverse({_DIGITS}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, product) -> total + int(product DIV 10) + product % 10)"""
# Generalise numbers by masking trailing digits: 94107 becomes 9410x, 941xx and 94xxx.
_GENERALISED_NUMBERS = """if(term RLIKE '^[0-9]{2,}$', transform(sequence(1, least(length(term) - 1, 3)),
    blurred -> rpad(left(term, length(term) - blurred), length(term), 'x')), array())"""


@dataclass(frozen=True)
class EntityPattern:
    """A detection rule for one ``kind`` of entity: matches of the Java regex ``pattern`` that satisfy ``is_valid``.

    ``is_valid`` and ``canonical`` are SQL expressions over the matched text, ``value``. ``canonical`` normalises all
    variants of an entity to the same form. ``clue`` is a prefilter: only texts containing that substring are searched.
    """

    kind: str
    pattern: str
    is_valid: str = "true"
    canonical: str = "lower(value)"
    clue: str = ""


# The possessive quantifiers and lookbehinds don't affect what matches. They prevent quadratic backtracking and stack
# overflows on long sequences of letters or digits.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    EntityPattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> try_cast(part AS int) <= 255)",
    ),
    EntityPattern(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        f"CASE WHEN length({_DIGITS}) <= 19 THEN {_LUHN_SUM} % 10 = 0 END",
        _DIGITS,
    ),
    EntityPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 10 AND 15",
        _DIGITS,
        clue="+",
    ),
)


def build_phrase_pattern(kind: str, phrases: Sequence[str]) -> EntityPattern:
    """Build a pattern from a list of known phrases, such as personal names or diagnoses.

    Phrases match case-insensitively at word boundaries, longest first.
    """
    if not phrases or not all(phrases):
        raise ValueError("a shape needs phrases, and none may be empty")
    sorted_phrases = sorted(phrases, key=len, reverse=True)
    escaped_phrases = (
        "".join(rf"\x{{{ord(character):x}}}" for character in phrase)
        for phrase in sorted_phrases
    )
    return EntityPattern(
        kind,
        rf"(?iu)(?<![\p{{L}}\p{{Nd}}])(?:{'|'.join(escaped_phrases)})(?![\p{{L}}\p{{Nd}}])",
    )


@dataclass(frozen=True)
class RedactionPolicy:
    """Entity patterns and disclosure thresholds for redaction.

    A term co-occurs with a mention if it is within ``context_terms`` terms on either side. It is redacted if it
    discloses at least the fraction ``max_disclosure`` of the entity's information content and co-occurs with the entity
    in at least ``min_documents`` documents. ``taxonomy`` maps each lowercase ``term`` to its ``broader`` terms, most
    specific first. Numbers missing from the taxonomy are generalised by masking their trailing digits.
    """

    shapes: Sequence[EntityPattern] = ENTITY_PATTERNS
    max_disclosure: float = 0.9
    min_documents: int = 2
    context_terms: int = 10
    taxonomy: DataFrame | None = None

    def __post_init__(self) -> None:
        if not (
            self.shapes
            and 0 < self.max_disclosure <= 1
            and min(self.min_documents, self.context_terms) >= 1
        ):
            raise ValueError(
                "a policy needs shapes, a disclosure in (0, 1], and positive counts"
            )


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the ``findings`` for each row of ``docs`` (``doc_id``, ``text``). Extra columns are ignored.

    Each finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``. Findings for
    disclosing terms have the kind 'generalised' or 'removed' and include the number of ``bits`` disclosed.
    """
    return _compute_findings(docs, policy).selectExpr("identity.doc_id", "findings")


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact all findings in ``text``, leaving everything else unchanged.

    Overlapping findings are merged and use the first finding's replacement.
    """
    findings = checkpoint(
        first_per_key(
            _compute_findings(docs, policy).filter("size(findings) > 0"),
            ["identity"],
            "identity",
        )
    )
    keyed_docs = docs.selectExpr("struct(*) AS row", f"{IDENTITY} AS identity")
    clean_docs, candidate_docs = BloomFilter.of(findings, "identity").split(
        keyed_docs, "identity"
    )
    candidate_docs = skew_safe_left_join(
        candidate_docs,
        findings,
        ["identity"],
        "to_json(row)",
        "64 + 128 * size(findings)",
    )
    segments_expr = f"""transform({extract_gaps("make_valid_utf8(row.text)", "findings")},
        (gap, place) -> concat(gap.value, coalesce(get(findings, place).replacement, '')))"""
    redacted_docs = candidate_docs.selectExpr(
        "row",
        f"if(findings IS NULL, row.text, array_join({segments_expr}, '')) AS text",
    )
    return (
        clean_docs.select("row")
        .union(
            redacted_docs.select(
                redacted_docs.row.withField("text", redacted_docs.text)
            )
        )
        .select("row.*")
    )


def find_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each ``term`` that discloses an ``entity``, the ``bits`` disclosed and a safe ``broader`` term, if any."""
    annotated_docs = _with_mentions(docs, policy.shapes)
    disclosures = _find_disclosing_terms(
        annotated_docs, _stored(annotated_docs), policy
    )
    return disclosures.selectExpr(
        "entity", "term", "bits", "get(array_except(ladder, unsafe), 0) AS broader"
    )


def _with_mentions(docs: DataFrame, shapes: Sequence[EntityPattern]) -> DataFrame:
    """Return each row's ``identity``, ``mentions``, canonical ``entities`` and the text around them as ``gaps``."""

    def build_mentions_expr(rank: int, rule: EntityPattern) -> str:
        text_expr = f"if(contains(text, {sql_literal(rule.clue)}), text, '')"
        valid_matches_expr = f"filter({matches(text_expr, rule.pattern)}, span -> {bind_once('value', 'span.value', rule.is_valid)})"
        entity_expr = f"concat({sql_literal(rule.kind + ':')}, {bind_once('value', 'span.value', rule.canonical)})"
        finding_expr = _finding_struct(
            "span",
            rank,
            sql_literal(rule.kind),
            sql_literal(f"[{rule.kind.upper()}]"),
            "double(NULL)",
        )
        return f"transform({valid_matches_expr}, span -> named_struct('finding', {finding_expr}, 'entity', {entity_expr}))"

    mention_exprs = ", ".join(
        build_mentions_expr(rank, rule) for rank, rule in enumerate(shapes)
    )
    texts = docs.selectExpr(f"{IDENTITY} AS identity", f"{_VALID_UTF8_TEXT} AS text")
    spans = with_pushdown_barrier(
        texts, "found", f"sort_array(concat({mention_exprs}))"
    )
    return spans.selectExpr(
        "*", "found.finding AS mentions", "found.entity AS entities"
    ).selectExpr(
        "identity",
        "mentions",
        "entities",
        f"{bind_once('placed', 'mentions', extract_gaps('text', 'placed'))} AS gaps",
    )


def _finding_struct(
    span: str, rank: int, kind: str, replacement: str, bits: str
) -> str:
    return f"""named_struct('start', {span}.start, 'rank', {rank}, 'end', {span}.end, 'kind', {kind},
        'replacement', {replacement}, 'bits', {bits}, 'byte_start', {span}.byte_start, 'byte_end', {span}.byte_end)"""


def _stored(annotated_docs: DataFrame) -> DataFrame:
    """Checkpoint the rows to avoid recomputation, keeping the text (``gaps``) only for rows with a mention."""
    return as_parquet(
        annotated_docs.selectExpr(
            "* EXCEPT (gaps)", "if(size(mentions) > 0, gaps, NULL) AS gaps"
        ),
        "mentions",
    )


def _terms_by_gap() -> str:
    terms_expr = f"regexp_extract_all(coalesce(gap.value, ''), {sql_literal(_TERM)}, 0)"
    return f"transform(gaps, gap -> transform({terms_expr}, term -> lower(term)))"


def _co_occurrences(docs_with_mentions: DataFrame, reach: int) -> DataFrame:
    """Count the documents in which each ``term`` co-occurs with each ``entity``, as the column ``near``.

    The context window is ``reach`` terms on either side, so each mention produces at most ``2 * reach`` rows.
    """
    context_expr = f"slice(terms, greatest(before[place] - {reach}, 0) + 1, least(before[place], {reach}) + {reach})"
    # Encode pairs as strings, which array_distinct deduplicates in linear time, unlike structs.
    # A space is a safe delimiter because terms never contain one.
    pairs_expr = f"transform(entities, (entity, place) -> transform({context_expr}, term -> concat(term, ' ', entity)))"
    term_offsets_expr = prefix_scan("transform(by_gap, terms -> size(terms))")
    bound_pairs_expr = bind_once(
        "before", term_offsets_expr, bind_once("terms", "flatten(by_gap)", pairs_expr)
    )
    distinct_pairs_expr = f"explode(array_distinct(flatten({bind_once('by_gap', _terms_by_gap(), bound_pairs_expr)}))) AS pair"
    return summarise(
        docs_with_mentions.selectExpr(distinct_pairs_expr), ["pair"], "count(*) AS near"
    ).selectExpr(
        "substring_index(pair, ' ', 1) AS term",
        "substring(pair, instr(pair, ' ') + 1) AS entity",
        "near",
    )


def _with_generalisations(
    terms: DataFrame, taxonomy: DataFrame | None, spread: str
) -> DataFrame:
    """Add ``ladder``, the generalisation hierarchy: the ``term`` followed by increasingly broad terms in brackets."""
    broader_expr = _GENERALISED_NUMBERS
    if taxonomy is not None:
        terms = skew_safe_left_join(
            terms,
            taxonomy,
            ["term"],
            spread,
            "64 + octet_length(concat_ws('        ', term, broader))",
        )
        broader_expr = f"coalesce(array_compact(broader), {broader_expr})"
    bracketed_expr = f"transform({broader_expr}, form -> '[' || form || ']')"
    return terms.selectExpr(
        "*", f"array_prepend(array_distinct({bracketed_expr}), term) AS ladder"
    )


def _find_disclosing_terms(
    annotated_docs: DataFrame, checkpointed_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that reach the disclosure threshold.

    Each row includes the ``bits`` disclosed, the term's hierarchy (``ladder``) and the ``unsafe`` forms within it.
    """
    taxonomy = policy.taxonomy
    if taxonomy is not None:
        taxonomy = checkpoint(summarise(taxonomy, ["term"], "min(broader) AS broader"))
    docs_with_mentions = checkpointed_docs.filter("gaps IS NOT NULL")
    doc_entities = docs_with_mentions.selectExpr(
        "explode(array_distinct(entities)) AS entity"
    )
    entity_counts = checkpoint(
        summarise(doc_entities, ["entity"], "count(*) AS mentioned").filter(
            f"mentioned >= {policy.min_documents}"
        )
    )
    pairs = as_parquet(
        _with_generalisations(
            _co_occurrences(docs_with_mentions, policy.context_terms),
            taxonomy,
            "entity",
        ),
        "contexts",
    )
    pair_forms = pairs.selectExpr("*", "explode(ladder) AS form")
    co_occurrences = checkpoint(
        summarise(pair_forms, ["entity", "form"], "sum(near) AS near").filter(
            f"near >= {policy.min_documents}"
        )
    )

    # Compute document frequencies over the whole corpus, but only for forms with enough co-occurrences.
    terms = annotated_docs.selectExpr(
        "identity", f"explode(array_distinct(flatten({_terms_by_gap()}))) AS term"
    )
    forms = _with_generalisations(terms, taxonomy, "identity").selectExpr(
        "explode(ladder) AS form"
    )
    _, candidate_forms = BloomFilter.of(co_occurrences, "form").split(forms, "form")
    frequencies = checkpoint(
        summarise(candidate_forms, ["form"], "count(*) AS frequency")
    )

    entity_bits_expr = f"log2({checkpointed_docs.count()} / mentioned)"
    unsafe_forms = (
        skew_safe_left_join(
            skew_safe_left_join(co_occurrences, frequencies, ["form"], "entity"),
            entity_counts,
            ["entity"],
            "form",
        )
        .selectExpr(
            "entity",
            "form",
            f"{entity_bits_expr} AS worth",
            f"{entity_bits_expr} + log2(near / frequency) AS bits",
        )
        .filter(f"bits > 0 AND bits >= {policy.max_disclosure} * worth")
    )
    return summarise(
        pair_forms.filter(f"near >= {policy.min_documents}").join(
            unsafe_forms, ["entity", "form"]
        ),
        ["entity", "term", "ladder"],
        "max(bits) FILTER (WHERE form = term) AS bits",
        "collect_list(form) AS unsafe",
    ).filter("bits IS NOT NULL")


def _compute_findings(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    annotated_docs = _with_mentions(docs, policy.shapes)
    checkpointed_docs = _stored(annotated_docs)
    disclosures = checkpoint(
        _find_disclosing_terms(annotated_docs, checkpointed_docs, policy)
    )
    docs_with_mentions = checkpointed_docs.filter("gaps IS NOT NULL")

    span_expr = """named_struct('start', start + word.start, 'end', start + word.end,
        'byte_start', byte_start + word.byte_start, 'byte_end', byte_start + word.byte_end)"""
    terms = (
        docs_with_mentions.selectExpr("identity", "inline(gaps)")
        .selectExpr(
            "identity",
            "start",
            "byte_start",
            f"explode({matches('value', _TERM)}) AS word",
        )
        .selectExpr("identity", "lower(word.value) AS term", f"{span_expr} AS span")
    )
    _, candidate_terms = BloomFilter.of(disclosures, "term").split(terms, "term")
    term_spans = checkpoint(
        summarise(candidate_terms, ["identity", "term"], "collect_set(span) AS spans")
    )
    row_bytes_expr = (
        "128 + octet_length(entity) + 2 * octet_length(concat_ws('        ', ladder))"
    )
    doc_entities = docs_with_mentions.selectExpr(
        "identity", "explode(entities) AS entity"
    ).distinct()
    doc_disclosures = skew_safe_left_join(
        term_spans.drop("spans"), disclosures, ["term"], "identity", row_bytes_expr
    ).join(doc_entities, doc_entities.columns)
    terms_to_redact = summarise(
        doc_disclosures.selectExpr("*", "explode(unsafe) AS form"),
        ["identity", "term", "ladder"],
        "max(bits) AS bits",
        "collect_set(form) AS unsafe",
    ).selectExpr("*", "get(array_except(ladder, unsafe), 0) AS broader")

    kind_expr = f"if(broader IS NULL, '{REMOVED}', '{GENERALISED}')"
    replacement_expr = "coalesce(broader, '[REMOVED]')"
    finding_expr = _finding_struct(
        "span", len(policy.shapes), kind_expr, replacement_expr, "bits"
    )
    spans_to_redact = terms_to_redact.join(term_spans, ["identity", "term"]).selectExpr(
        "*", "explode(spans) AS span"
    )
    term_findings = checkpoint(
        summarise(
            spans_to_redact, ["identity"], f"collect_list({finding_expr}) AS added"
        )
    )
    entity_findings = checkpointed_docs.select("identity", "mentions")
    combined_findings = skew_safe_left_join(
        entity_findings.filter("size(mentions) > 0"),
        term_findings,
        ["identity"],
        "identity",
        "64 + 128 * size(added)",
    )
    return (
        entity_findings.filter("size(mentions) = 0")
        .unionByName(combined_findings, allowMissingColumns=True)
        .selectExpr(
            "identity",
            "coalesce(sort_array(concat(mentions, added)), mentions) AS findings",
        )
    )
