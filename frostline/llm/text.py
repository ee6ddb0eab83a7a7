"""Shared document identity and text helpers that must be consistent across operators."""

from collections.abc import Iterator

import pyarrow as pa

TEXT = "coalesce(text, '')"

# Composite key that distinguishes documents even with null or duplicate ids. Struct joins are null-safe per field.
IDENTITY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"


def lower_ascii(text: str) -> str:
    """Build an expression that lowercases A-Z in ``text`` and leaves all other characters unchanged.

    ``lower`` alone would also change non-ASCII letters, and ``translate`` does a lookup per character, so non-ASCII
    text is split into runs and only the A-Z runs are lowercased.
    """
    runs = f"regexp_extract_all({text}, '[^A-Z]+|[A-Z]+', 0)"
    lowercased = f"concat_ws('', transform({runs}, run -> if(run >= 'A' AND run < '[', lower(run), run)))"
    return f"if(length({text}) = octet_length({text}), lower({text}), {lowercased})"


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode an Arrow text array, treating null as empty. Invalid UTF-8, which Spark allows, is replaced."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )
