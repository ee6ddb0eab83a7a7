"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows of ``window_words`` words; a shorter item is one window. A window is
represented by its set of shingles, ordered by ascending frequency across the corpus and benchmark. A document span with
the required overlap must contain one of the first ``size - required + 1`` shingles, so only that prefix is joined.
Candidates are pruned by length and shingle position. The rest are verified against the actual words, and only then
joined to their items, so a window shared by many items costs no more to search for than any other.

With a ``min_containment`` of 1, a window must match word for word, and its prefix is a single shingle. A lower
threshold also finds edited copies: a window then matches any span of the same length, or any whole shorter document,
that contains at least that fraction of its distinct shingles.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Null and empty texts have no words in
either input, and long texts are never truncated. Rows with the same ``doc_id`` and ``text`` are one document, and a
null ``doc_id`` is a valid id. Items that share an id count as one; an item with a null id contributes hits but isn't
listed. An empty benchmark matches nothing, an empty corpus returns no rows, and other columns are ignored.
"""

from math import ceil

from pyspark.sql import DataFrame

from frostline.functions.literals import sql_literal
from frostline.llm.bloom import BloomFilter
from frostline.llm.removal import remove_documents
from frostline.llm.text import IDENTITY, TEXT, lower_ascii
from frostline.operators.placement import skew_safe_left_join
from frostline.operators.rows import with_pushdown_barrier, summarise, top_n_per_key
from frostline.runtime import checkpoint

# List the separators individually: Java's regex engine matches them several times faster than ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_WORDS = f"regexp_extract_all({lower_ascii(TEXT)}, {sql_literal(_WORD)}, 0) AS words"
_SPAN_WORDS = "least(size(wording), n_words)"
_WINDOW_ID = "unhex(sha2(array_join(wording, ' '), 256))"
_PREFIX_ROW_BYTES = "64 + 16 * size(wording) + octet_length(concat_ws('', wording))"
_ITEM_ROW_BYTES = "96 + octet_length(item)"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1,
) -> DataFrame:
    """Measure how much each document in ``docs`` (``doc_id``, ``text``) overlaps ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any window match), ``contaminated``, ``item_ids``
    (as sorted strings) and ``spans``, the matched ranges as ``start`` and exclusive ``end`` word indices.
    """
    hit_positions = (
        "flatten(transform(occurrences, found -> sequence(found.start, found.end - 1)))"
    )
    starts = "filter(hit, (word, place) -> NOT get(hit, place - 1) <=> word - 1)"
    ends = "filter(hit, (word, place) -> NOT get(hit, place + 1) <=> word + 1)"
    occurrences = checkpoint(
        _find_occurrences(docs, benchmark, window_words, shingle_words, min_containment)
    )
    items = (
        _item_windows(benchmark, window_words)
        .selectExpr(f"{_WINDOW_ID} AS window_id", "item")
        .dropna()
        .distinct()
    )
    per_document = summarise(
        skew_safe_left_join(
            occurrences,
            checkpoint(items),
            ["window_id"],
            spread="identity",
            row_bytes=_ITEM_ROW_BYTES,
        ),
        ["identity", "n_words"],
        "collect_set(occurrence) AS occurrences",
        "sort_array(collect_set(item)) AS item_ids",
    )
    return with_pushdown_barrier(
        per_document, "hit", f"sort_array(array_distinct({hit_positions}))"
    ).selectExpr(
        "identity.doc_id",
        "CAST(n_words AS bigint) AS n_words",
        "CAST(size(hit) AS bigint) AS n_hit",
        "size(hit) > 0 AS contaminated",
        "item_ids",
        f"zip_with({starts}, {ends}, (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1,
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark window, preserving all columns and duplicate rows."""
    occurrences = _find_occurrences(
        docs, benchmark, window_words, shingle_words, min_containment
    )
    return remove_documents(docs, occurrences.filter("occurrence IS NOT NULL"))


def _find_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    """Return a row per window ``occurrence``. Every document gets at least one row, with nulls if necessary."""
    if not 1 <= shingle_words <= window_words:
        raise ValueError("a shingle must have between one word and as many as a window")
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    windows = checkpoint(
        _item_windows(benchmark, window_words).select("wording").distinct()
    )
    width = f"least(size(wording), {shingle_words})"
    widths = sorted(windows.selectExpr(f"collect_set({width})").first()[0]) or [
        shingle_words
    ]
    shingles = _document_shingles(docs, widths)
    prefixes = _build_prefix_index(
        _window_shingles(windows, width, widths),
        shingles,
        window_words,
        min_containment,
    )

    # Prune to shingles that may be in a prefix, and carry only their context rather than the whole document.
    is_marker = "coalesce(position, 0) = 0"
    context_start = f"greatest(position - {window_words - 1}, 0)"
    probes = (
        BloomFilter.of(prefixes, "shingle")
        .probe(shingles, "shingle", "may_be_prefix")
        .filter(f"may_be_prefix OR {is_marker}")
        .selectExpr(
            "identity",
            "size(words) AS n_words",
            "position",
            "shingle",
            f"if(may_be_prefix, slice(words, {context_start} + 1, {2 * window_words - 1}), NULL) AS nearby",
        )
    )
    candidates = skew_safe_left_join(
        probes, prefixes, ["shingle"], spread="identity", row_bytes=_PREFIX_ROW_BYTES
    )

    span = f"slice(nearby, start - {context_start} + 1, {_SPAN_WORDS})"
    start, is_match = (
        _exact_match_exprs(span)
        if min_containment == 1
        else _containment_match_exprs(span, width)
    )
    aligned = candidates.selectExpr("*", f"{start} AS start")
    verified = aligned.selectExpr(
        "*", f"if(start IS NULL, false, {is_match}) AS verified"
    )
    return verified.filter(f"verified OR {is_marker}").selectExpr(
        "identity",
        "n_words",
        f"if(verified, named_struct('start', start, 'end', start + {_SPAN_WORDS}), NULL) AS occurrence",
        f"if(verified, {_WINDOW_ID}, NULL) AS window_id",
    )


def _exact_match_exprs(span: str) -> tuple[str, str]:
    """Return SQL for a candidate's only possible start (null if out of bounds) and the exact-match predicate."""
    long_enough = "size(wording) <= n_words"
    in_bounds = "position - place BETWEEN 0 AND n_words - size(wording)"
    return (
        f"if({long_enough} AND {in_bounds}, position - place, NULL)",
        f"{span} = wording",
    )


def _containment_match_exprs(span: str, width: str) -> tuple[str, str]:
    """Return SQL to generate the start of each span covering a candidate's shingle, and the containment predicate."""
    long_enough = f"n_words - {width} + 1 >= required"
    min_start = f"greatest(position + {width} - {_SPAN_WORDS}, 0)"
    max_start = f"least(position, n_words - {_SPAN_WORDS})"
    starts = f"explode_outer(if({long_enough} AND {min_start} <= {max_start}, sequence({min_start}, {max_start}), NULL))"
    return (
        starts,
        f"size(array_intersect({_shingle_strings('wording', width)}, {_shingle_strings(span, width)})) >= required",
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split each benchmark ``item`` into sliding windows, with each window's words in ``wording``."""
    items = benchmark.selectExpr("CAST(item_id AS string) AS item", _WORDS).filter(
        "size(words) > 0"
    )
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS first",
    )
    return starts.selectExpr("item", f"slice(words, first, {window_words}) AS wording")


def _shingle_hash(words: str, start: str, width: int) -> str:
    return f"xxhash64({width}, {', '.join(f'get({words}, {start} + {offset})' for offset in range(width))})"


def _shingle_strings(words: str, width: str) -> str:
    """Return SQL for the shingles of ``words`` as strings, which avoids hash collisions."""
    starts = f"sequence(1, size({words}) - {width} + 1)"
    return (
        f"transform({starts}, first -> array_join(slice({words}, first, {width}), ' '))"
    )


def _window_shingles(windows: DataFrame, width: str, widths: list[int]) -> DataFrame:
    """Explode each window into its ``set_size`` distinct shingles, with the first offset of each in ``place``.

    A window shorter than the shingle width produces a single shingle.
    """
    width_cases = " ".join(
        f"WHEN {n} THEN {_shingle_hash('wording', 'place', n)}" for n in widths
    )
    shingled = windows.selectExpr(
        "*",
        f"{_shingle_strings('wording', width)} AS spelled",
        "array_distinct(spelled) AS members",
    )
    positions = shingled.selectExpr("*", "explode(members) AS member").selectExpr(
        *windows.columns,
        "size(members) AS set_size",
        "int(array_position(spelled, member)) - 1 AS place",
    )
    return positions.selectExpr("*", f"CASE {width} {width_cases} END AS shingle")


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Hash a ``shingle`` of each width at every ``position``. A document without words has a null position."""
    keyed_docs = with_pushdown_barrier(
        docs.select("doc_id", "text"), "identity", IDENTITY
    )
    positions = keyed_docs.selectExpr("identity", _WORDS).selectExpr(
        "*", "posexplode_outer(words) AS (position, word)"
    )
    hashes = [_shingle_hash("words", "position", width) for width in widths]
    shingle = hashes[0] if len(hashes) == 1 else f"explode(array({', '.join(hashes)}))"
    return positions.selectExpr(
        "identity", "words", "position", f"{shingle} AS shingle"
    )


def _build_prefix_index(
    window_shingles: DataFrame,
    doc_shingles: DataFrame,
    window_words: int,
    min_containment: float,
) -> DataFrame:
    """Return each window's ``required`` overlap and rarest shingles, by frequency across all documents and windows."""
    shared = (
        BloomFilter.of(window_shingles, "shingle")
        .probe(doc_shingles, "shingle", "shared")
        .filter("shared")
    )
    combined = shared.select("shingle").union(window_shingles.select("shingle"))
    frequencies = checkpoint(summarise(combined, ["shingle"], "count(*) AS frequency"))
    with_frequency = skew_safe_left_join(
        window_shingles, frequencies, ["shingle"], spread="wording"
    )
    max_prefix_length = ceil((1 - min_containment) * window_words) + 1
    rarest = top_n_per_key(
        with_frequency,
        ["wording"],
        "frequency, shingle, place",
        max_prefix_length,
        "rarity",
    ).selectExpr(
        "*", f"int(ceil({sql_literal(min_containment)} * set_size)) AS required"
    )
    return checkpoint(
        rarest.filter("rarity <= set_size - required + 1").drop(
            "frequency", "rarity", "set_size"
        )
    )
