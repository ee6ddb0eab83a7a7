"""Licence detection by hashing canonicalised text.

Canonicalisation keeps only letters and digits, normalises case and spelling, and strips copyright lines, list numbers,
the title and the copyright holder's name. The SHA-256 digest is the join key against known licences, so matching is
exact: changing one word makes it a different licence. Each document is looked up as a whole. To find licences and
notices embedded in other text, so is each paragraph, each line, and each span of lines with the prefix and suffix of a
known licence. Matches nested inside a larger match are dropped.

Null and empty texts never match, in either the documents or the catalogue, and long texts are not truncated. Rows are
deduplicated on ``doc_id`` and ``text``, with a null ``doc_id`` treated like any other value. Catalogue entries with the
same canonical text are all reported, and those with a null name are skipped. An empty catalogue matches nothing, empty
input produces an empty result, and other columns are ignored.
"""

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256
from importlib.resources import files
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from frostline.llm.spans import bind_once
from frostline.llm.text import IDENTITY, decode_texts
from frostline.operators.placement import skew_safe_left_join
from frostline.operators.rows import with_pushdown_barrier, summarise
from frostline.runtime import checkpoint

# Spelling variants mapped to their canonical form. Applied after spaces and punctuation are stripped.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "copyright\nowner": "copyright\nholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Licence aliases used in one-line notices, keyed by SPDX identifier.
NOTICE_NAMES = {
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPL v3",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("Simplified BSD",),
    "BSD-3-Clause": ("New BSD",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL v3"),
    "ISC": (),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPL v3",
    ),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
)
_RIGHTS_RESERVED_TEXT = "allrightsreserved"
_COPYRIGHT = re.compile(
    r"[^\w©]*(?:copyright[ :]*(?:\(c\)|©|\d{4}|[<\[])|©|c\) *\d{4}|all rights reserved\W*$)"
)
_LIST_NUMBER = re.compile(r"\n[^\w\n]*(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])")
_ASCII_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum() and chr(code) != "\n"
)
_TITLE = re.compile(r"\W*+(?:[\w.\"-]++ ++){1,5}licen[cs]e(?: +\(\w+\))?\W*")
# Canonical text immediately before and after the copyright holder's name in the BSD licences.
_HOLDER_DELIMITERS = (
    ("neitherthenameof", "northenamesofitscontributors"),
    ("thissoftwareisprovidedby", "asisandanyexpress"),
    ("disclaimedinnoeventshall", "beliableforanydirect"),
)
_EDGE_CHARACTERS = 24
_MAX_OUTLINES = 100_000
_MULTILINE_MATCHES = "filter(in_parts, part -> part.last_line > part.first_line)"
_OUTERMOST_MATCHES = """filter(in_parts, part -> NOT exists(runs, run -> run.first_line <= part.first_line
    AND run.last_line >= part.last_line AND run.last_line - run.first_line > part.last_line - part.first_line))"""
_PASSAGE_TYPE = pa.struct(
    {
        "whole": pa.bool_(),
        "first_line": pa.int32(),
        "last_line": pa.int32(),
        "digest": pa.binary(),
    }
)
_CATALOGUE_ENTRY_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "openings": pa.list_(pa.utf8()),
        "closing": pa.utf8(),
        "times": pa.int32(),
    }
)

# Maps a canonical text's prefix to (suffix, number of occurrences of that suffix in the text) pairs.
Outlines = Mapping[str, Sequence[tuple[str, int]]]


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return a catalogue (``licence``, ``text``) of common licences: full texts, headers and one-line notices."""
    entries = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for file in (files(__package__) / "licence_texts").iterdir():
        entries.append(
            (
                file.name.removesuffix(".txt").removesuffix(".header"),
                file.read_text(encoding="utf-8"),
            )
        )
    for licence, aliases in NOTICE_NAMES.items():
        entries.append((licence, f"SPDX-License-Identifier: {licence}"))
        for name in (licence, *aliases):
            variants = (
                name,
                f"the {name}",
                f"{name} License",
                f"the {name} License",
                f"a {name} License",
            )
            entries += [
                (licence, f"{prefix} {variant}.")
                for prefix in _NOTICE_PREFIXES
                for variant in variants
            ]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*entries))), ["licence", "text"])
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of text files, each named after its licence, such as the SPDX License List."""
    texts = spark.read.text(directory, wholetext=True)
    return texts.selectExpr(
        r"regexp_replace(_metadata.file_name, '\\.txt$', '') AS licence",
        "value AS text",
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Detect licences from ``catalogue`` (``licence``, ``text``) in each document of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``canonical_sha256`` (null if the canonical text is empty), ``is_licence_text``, the sorted
    ``licences``, and ``matches``, each with a 1-based ``first_line`` and ``last_line`` and its ``licence``.
    """
    fingerprints = catalogue.filter("licence IS NOT NULL").select(
        "licence", _describe_catalogue_entry().alias("entry")
    )
    entries = checkpoint(fingerprints.select("licence", "entry.*").distinct()).filter(
        "digest IS NOT NULL"
    )
    known_digests = checkpoint(entries.select("licence", "digest").distinct())
    hashed_docs = docs.select(
        "doc_id",
        "text",
        _extract_passages(_collect_outlines(entries)).alias("passages"),
    )
    passages = with_pushdown_barrier(hashed_docs, "identity", IDENTITY).selectExpr(
        "identity", "inline_outer(passages)"
    )
    joined = skew_safe_left_join(
        passages,
        known_digests,
        ["digest"],
        spread="identity",
        row_bytes="96 + octet_length(licence)",
    )

    def build_matches_expr(condition: str) -> str:
        return f"sort_array(collect_set(struct(first_line, last_line, licence)) FILTER (WHERE {condition}))"

    per_document = summarise(
        joined.filter("whole OR licence IS NOT NULL"),
        ["identity"],
        "lower(hex(max(digest) FILTER (WHERE whole))) AS canonical_sha256",
        f"{build_matches_expr('whole AND licence IS NOT NULL')} AS as_whole",
        f"{build_matches_expr('NOT whole')} AS in_parts",
    ).selectExpr(
        "*",
        "size(as_whole) > 0 AS is_licence_text",
        f"if(is_licence_text, as_whole, {bind_once('runs', _MULTILINE_MATCHES, _OUTERMOST_MATCHES)}) AS matches",
    )
    return per_document.selectExpr(
        "identity.doc_id",
        "canonical_sha256",
        "is_licence_text",
        "sort_array(array_distinct(matches.licence)) AS licences",
        "matches",
    )


class _NormalisedLines:
    """A text split into lines. ``spelled`` holds the canonical lines and ``filled`` the indices of non-empty ones."""

    def __init__(self, text: str) -> None:
        casefolded = "\n".join(
            unicodedata.normalize("NFKC", text)
            .casefold()
            .replace("&", "and")
            .splitlines()
        )
        self.written = casefolded.split("\n")
        self.spelled = _normalise_lines(casefolded)
        self.filled = [index for index, line in enumerate(self.spelled) if line]
        self.is_copyright = [
            _COPYRIGHT.match(line) is not None for line in self.written
        ]

    def terms(self, line_indices: Sequence[int], with_title: bool = False) -> list[int]:
        """Filter ``line_indices`` to the licence body, dropping copyright lines and, unless requested, the title."""
        body = [index for index in line_indices if not self.is_copyright[index]]
        return (
            body[1:]
            if len(body) > 1
            and not with_title
            and _TITLE.fullmatch(self.written[body[0]])
            else body
        )

    def joined(self, line_indices: Sequence[int]) -> str:
        """Concatenate the given lines into one canonical string."""
        return "".join([self.spelled[index] for index in line_indices])

    def digest(self, line_indices: Sequence[int]) -> bytes | None:
        """Return the SHA-256 digest of the licence terms in the given lines, or None if there are none."""
        canonical = self.joined(self.terms(line_indices))
        for before, after in _HOLDER_DELIMITERS:
            if (start := canonical.find(before)) >= 0 and (
                end := canonical.find(after, start)
            ) >= 0:
                canonical = canonical[:start] + before + canonical[end:]
        if not canonical and any(
            self.spelled[index].endswith(_RIGHTS_RESERVED_TEXT)
            for index in line_indices
        ):
            canonical = _RIGHTS_RESERVED_TEXT
        return sha256(canonical.encode()).digest() if canonical else None

    def outlined_runs(self, outlines: Outlines) -> Iterator[list[int]]:
        """Yield the line indices of each span whose prefix and suffix match an entry in ``outlines``."""
        line_indices = self.terms(self.filled, with_title=True)
        canonical = self.joined(line_indices)
        line_ends = list(accumulate(len(self.spelled[index]) for index in line_indices))
        suffix_offsets = {}
        for first, start in enumerate([0, *line_ends[:-1]]):
            for suffix, suffix_count in outlines.get(
                canonical[start : start + _EDGE_CHARACTERS], ()
            ):
                if suffix not in suffix_offsets:
                    suffix_offsets[suffix] = [
                        match.start() for match in re.finditer(suffix, canonical)
                    ]
                last = bisect_left(suffix_offsets[suffix], start) + suffix_count - 1
                if last < len(suffix_offsets[suffix]):
                    yield line_indices[
                        first : bisect_left(
                            line_ends, suffix_offsets[suffix][last] + len(suffix)
                        )
                        + 1
                    ]


def passage_digests(
    text: str, outlines: Outlines | None = None
) -> Iterator[tuple[bool, int, int, bytes | None]]:
    """Yield (whole, first_line, last_line, digest) for the full text, then each smaller paragraph, span and line."""
    lines = _NormalisedLines(text)
    yield True, 1, len(lines.written), lines.digest(lines.filled)
    line_groups = groupby(
        range(len(lines.written)), lambda index: bool(lines.spelled[index])
    )
    spans = (
        *(list(group) for has_text, group in line_groups if has_text),
        *lines.outlined_runs(outlines or {}),
    )
    for span in (
        *(span for span in spans if len(span) > 1),
        *([index] for index in lines.filled),
    ):
        if len(span) < len(lines.filled) and (digest := lines.digest(span)):
            yield False, span[0] + 1, span[-1] + 1, digest


def _normalise_lines(casefolded: str) -> list[str]:
    """Split text into lines, stripping list numbers and non-alphanumeric characters and normalising spelling."""
    stripped = (
        _LIST_NUMBER.sub("\n", f"\n{casefolded}")[1:]
        .encode()
        .translate(None, _ASCII_PUNCTUATION)
        .decode()
    )
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        stripped = stripped.replace(variant, standard)
    return [
        line if line.isalnum() else "".join(filter(str.isalnum, line))
        for line in stripped.split("\n")
    ]


def _extract_passages(outlines: Outlines) -> Column:
    @arrow_udf(
        "array<struct<whole: boolean, first_line: int, last_line: int, digest: binary>>"
    )
    def hash_passages(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(passage_digests(text, outlines)) for text in decode_texts(texts)],
            pa.list_(_PASSAGE_TYPE),
        )

    return hash_passages("text")


def _describe_catalogue_entry() -> Column:
    """Return a struct of an entry's ``digest``, its prefixes without and with the title, suffix and suffix count."""

    def fingerprint_entry(
        lines: _NormalisedLines,
    ) -> tuple[bytes | None, list[str], str, int]:
        variants = [
            lines.joined(lines.terms(lines.filled, with_title))
            for with_title in (False, True)
        ]
        suffix = variants[0][-_EDGE_CHARACTERS:]
        return (
            lines.digest(lines.filled),
            [variant[:_EDGE_CHARACTERS] for variant in variants],
            suffix,
            variants[0].count(suffix),
        )

    @arrow_udf(
        "struct<digest: binary, openings: array<string>, closing: string, times: int>"
    )
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_entry(_NormalisedLines(text)) for text in decode_texts(texts)],
            _CATALOGUE_ENTRY_TYPE,
        )

    return fingerprint_batch("text")


def _collect_outlines(entries: DataFrame) -> Outlines:
    """Collect the catalogue's prefix-to-suffix lookup table to the driver.

    Raises ``ValueError`` above ``_MAX_OUTLINES`` rows, since every task holds them in memory at about 100 bytes each.
    """
    rows = (
        entries.selectExpr("explode(openings)", "closing", "times")
        .distinct()
        .take(_MAX_OUTLINES + 1)
    )
    if len(rows) > _MAX_OUTLINES:
        raise ValueError(
            f"the catalogue's texts begin and end in more than {_MAX_OUTLINES} ways"
        )
    outlines = {}
    for prefix, suffix, suffix_count in rows:
        outlines.setdefault(prefix, []).append((suffix, suffix_count))
    return outlines
