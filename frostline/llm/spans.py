"""Spark SQL expression builders for regex match spans and the gaps between them.

A span has a ``start`` and exclusive ``end`` in code points, and the equivalent ``byte_start`` and ``byte_end``.
Spark locates a code point by scanning from the start of the string, so texts are sliced by byte offset. This keeps the
runtime close to linear even for texts with very many spans.
"""

from frostline.functions.literals import sql_literal


def bind_once(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated once rather than once per array element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine_template: str = "{} + {}") -> str:
    """Build an inclusive prefix scan over an array using ``combine_template``, doubling the stride at each step."""
    step = (
        f"if(at < reach, own, {combine_template.format('own', 'so_far[at - reach]')})"
    )
    strides = "transform(sequence(0, int(log2(size(scanned) + 1))), level -> shiftleft(1, level))"
    scan = f"aggregate({strides}, scanned, (so_far, reach) -> transform(so_far, (own, at) -> {step}))"
    return bind_once("scanned", values, scan)


def matches(text: str, pattern: str) -> str:
    """Return the spans of the leftmost non-overlapping matches, each with its ``value``. Matches must not be empty."""
    ends = {
        length_fn: prefix_scan(
            f"transform(hits, (hit, place) -> {length_fn}(between[place]) + {length_fn}(hit))"
        )
        for length_fn in ("length", "octet_length")
    }
    span = """named_struct('start', hit.chars - length(hit.hits), 'end', hit.chars,
        'byte_start', hit.bytes - octet_length(hit.hits), 'byte_end', hit.bytes, 'value', hit.hits)"""
    spans = f"transform(arrays_zip(hits, chars, bytes), hit -> {span})"
    with_offsets = bind_once(
        "chars", ends["length"], bind_once("bytes", ends["octet_length"], spans)
    )
    gaps = f"if(size(hits) > 0, split({text}, {sql_literal(pattern)}), array())"
    return bind_once(
        "hits",
        f"regexp_extract_all({text}, {sql_literal(pattern)}, 0)",
        bind_once("between", gaps, with_offsets),
    )


def extract_gaps(text: str, spans: str) -> str:
    """Return the gap before each span and after the last one. ``spans`` must be sorted by start.

    A gap has a ``start``, ``byte_start`` and ``value``. The value is null before a span that starts inside another.
    """
    origin = "array(named_struct('chars', 0, 'bytes', 0))"
    ends = f"concat({origin}, transform({spans}, span -> named_struct('chars', span.end, 'bytes', span.byte_end)))"
    size = f"coalesce(get({spans}, place).byte_start, length(encoded)) - reached.bytes"
    gap = f"""named_struct('start', reached.chars, 'byte_start', reached.bytes,
        'value', if({size} >= 0, CAST(substring(encoded, reached.bytes + 1, {size}) AS string), NULL))"""
    gaps = (
        f"transform({prefix_scan(ends, 'greatest({}, {})')}, (reached, place) -> {gap})"
    )
    return bind_once("encoded", f"CAST({text} AS binary)", gaps)
