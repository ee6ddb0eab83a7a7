"""URL allowlist and blocklist filtering with a bit-parallel wildcard automaton.

All rules are packed into a single bit vector, one bit per state, and simulated together with Shift-And.
A single pass over a URL finds every matching rule without backtracking, regardless of the wildcards used.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows it, up
to ``?`` or ``#``. Together they form the canonical URL. A null URL, or one without ``://``, has an empty host and path.
URLs of any length are scanned for as long as a rule is undecided. Rows are classified independently, so null ids and
duplicate rows pass through. Empty input returns an empty result, and other columns are ignored.

Links that a crawler has not normalised can represent the same address in many ways and so bypass a rule. With
``resolve``, URLs and rules are normalised to what a client would request before matching: see ``resolved``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from frostline.functions.literals import sql_literal
from frostline.llm.text import decode_texts, lower_ascii

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = sql_literal("://([^/?#]*)([^?#]*)")
_STATE_WORDS_PER_STEP = 1 << 16
_MAX_LABEL_LENGTH = 63
_PORT = re.compile(r":[0-9]*\Z")

# Percent escapes that are safe to decode: letters, digits, "-._~" and all non-ASCII bytes.
_DECODABLE_ESCAPES = re.compile(
    r"(?i)(?:%(?:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e|[89a-f][0-9a-f]))+"
)

_ANY_BYTE = np.ones(256, bool)
_HOST_BYTE = np.arange(256) != ord("/")
_CONTINUATION_BYTE = np.arange(256) >> 6 == 0b10


@dataclass(frozen=True)
class UrlRule:
    """An allow or block ``verdict`` for a ``host`` and its subdomains, limited to paths that start with ``path``.

    In both, ``*`` matches any sequence of characters and ``?`` matches one. Host wildcards never match past the host.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
        if "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(
                "a rule's host has no slash, and its path is empty or starts with one"
            )

    def __str__(self) -> str:
        return self.host + self.path


# URLs that contain no prose on any site: advertising and tracking hosts, account and shop pages, listings and assets.
NO_PROSE_RULES = (
    UrlRule(BLOCK, "ads.*.*"),
    UrlRule(BLOCK, "adserver*.*"),
    UrlRule(BLOCK, "tracking.*.*"),
    UrlRule(BLOCK, "*", "/*wp-admin/"),
    UrlRule(BLOCK, "*", "/*login.php"),
    UrlRule(BLOCK, "*", "/cart/"),
    UrlRule(BLOCK, "*", "/*/cart/"),
    UrlRule(BLOCK, "*", "/*tag/*/page/"),
    UrlRule(BLOCK, "*", "/*calendar/????/??/"),
    UrlRule(BLOCK, "*", "/*sitemap*.xml"),
    UrlRule(BLOCK, "*", "/*.min.js"),
    UrlRule(BLOCK, "*", "/*.min.css"),
)


class WildcardAutomaton:
    """Shift-And automaton for inputs of the form ``.host/`` + path, using as many 64-bit words as the rules need.

    The leading dot lets one pattern match a host and its subdomains, and the extra slash terminates the host even if
    the path is empty. For each byte, ``enter`` holds the states it transitions into and ``stay`` its self-loops.
    """

    def __init__(self, rules: Sequence[UrlRule]) -> None:
        patterns = [
            (b"*." + rule.host.encode().lower(), b"/" + rule.path.encode() + b"*")
            for rule in rules
        ]
        state_counts = [
            1 + len((host + path).replace(b"*", b"")) for host, path in patterns
        ]
        self.last_states = np.cumsum(state_counts, dtype=np.int64) - 1
        num_words = sum(state_counts) // 64 + 1
        self.enter, self.stay = np.zeros((2, 256, num_words), np.uint64)
        self.start, self.accept = np.zeros((2, num_words), np.uint64)

        def set_state_bit(
            masks: np.ndarray, state: int, byte_selector: np.ndarray | int = ...
        ) -> None:
            masks[byte_selector, state // 64] |= np.uint64(1 << state % 64)

        for (host, path), num_states, last_state in zip(
            patterns, state_counts, self.last_states.tolist()
        ):
            state = last_state - num_states + 1
            set_state_bit(self.start, state)
            for glob, wildcard_bytes in ((host, _HOST_BYTE), (path, _ANY_BYTE)):
                for byte in glob:
                    if byte == ord("*"):
                        set_state_bit(self.stay, state, wildcard_bytes)
                    elif byte == ord("?"):
                        state += 1
                        set_state_bit(
                            self.enter, state, wildcard_bytes & ~_CONTINUATION_BYTE
                        )
                        set_state_bit(self.stay, state, _CONTINUATION_BYTE)
                    else:
                        state += 1
                        set_state_bit(self.enter, state, byte)
            set_state_bit(self.accept, state)

    def first_fits(self, inputs: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching rule for each input, or the number of rules if none matches."""
        lengths = np.fromiter(map(len, inputs), np.int64, len(inputs))
        data = np.frombuffer(b"".join(inputs), np.uint8)
        starts = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths)
        rule_indices = np.empty(len(inputs), np.int64)
        batch_size = _STATE_WORDS_PER_STEP // len(self.start) + 1
        for batch_start in range(0, len(inputs), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            rule_indices[rows] = self._first_accepted(
                self._run(data, starts[rows], lengths[rows])
            )
        return rule_indices

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final states for inputs sorted longest first. Rules end in ``*``, so accepting states stay set."""
        states = np.tile(self.start, (len(starts), 1))
        for step in range(lengths[0]):
            active = states[: np.count_nonzero(lengths > step)]
            if not (active & ~self.accept).any():
                break
            input_bytes = data[starts[: len(active)] + step]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active[:] = (shifted & self.enter[input_bytes]) | (
                active & self.stay[input_bytes]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accept
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        lowest_state = 64 * word_index + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(
            bits != 0,
            np.searchsorted(self.last_states, lowest_state),
            len(self.last_states),
        )


def resolved(host: str, path: str) -> tuple[str, str]:
    """Normalise a host and path so that equivalent URLs compare equal, following section 6.2 of RFC 3986.

    The host is stripped of user info, port and trailing dot, and converted to lowercase Unicode. The path is at least
    ``/`` and has no ``.`` or ``..`` segments. Unnecessary percent escapes are decoded in both; escaped slashes are not.
    """

    def decode_escapes(part: str) -> str:
        return _DECODABLE_ESCAPES.sub(lambda match: unquote(match[0]), part)

    labels = (
        decode_escapes(_PORT.sub("", host.rpartition("@")[2]))
        .lower()
        .rstrip(".")
        .split(".")
    )
    raw_segments = decode_escapes(path).split("/")
    segments = []
    for segment in raw_segments[1:]:
        if segment == "..":
            del segments[-1:]
        elif segment != ".":
            segments.append(segment)
    if raw_segments[-1] in (".", ".."):
        segments.append("")
    return ".".join(map(_decode_punycode, labels)), "/" + "/".join(segments)


def _decode_punycode(label: str) -> str:
    """Decode a Punycode host label, or return it unchanged if it is not valid Punycode."""
    if not label.startswith("xn--") or len(label) > _MAX_LABEL_LENGTH:
        return label
    try:
        return label.encode().decode("idna")
    except UnicodeError:
        return label


def _precedence(rule: UrlRule) -> tuple[int, bool]:
    return -len(str(rule)), rule.verdict != BLOCK


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    resolve: bool = False,
    fallback: Sequence[UrlRule] = (),
) -> DataFrame:
    """Return ``host``, ``path``, the matched ``rule`` and its ``verdict`` for each of ``pages`` (``page_id``, ``url``).

    The longest matching rule takes precedence; ties go to block rules, then to list order. If none matches, ``rule`` is
    null and the ``fallback`` rules are applied the same way, reported in ``fallback_rule``; otherwise ``default`` applies.
    Both lists run in one automaton. There is no shuffle, and the masks use 64 bytes per rule character.
    Host, path and rule are reported as written, even when ``resolve`` normalises them for matching.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    rules, fallback = sorted(rules, key=_precedence), sorted(fallback, key=_precedence)
    ordered_rules = [*rules, *fallback]
    automaton = WildcardAutomaton(
        [
            UrlRule(rule.verdict, *resolved(rule.host, rule.path))
            for rule in ordered_rules
        ]
        if resolve
        else ordered_rules
    )
    outcomes = pa.array(
        [
            *((str(rule), rule.verdict, None) for rule in rules),
            *((None, rule.verdict, str(rule)) for rule in fallback),
            (None, default, None),
        ],
        pa.struct(
            {"rule": pa.string(), "verdict": pa.string(), "fallback_rule": pa.string()}
        ),
    )

    @arrow_udf("struct<rule: string, verdict: string, fallback_rule: string>")
    def classify_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        raw_urls = zip(decode_texts(hosts), decode_texts(paths))
        urls = starmap(resolved, raw_urls) if resolve else raw_urls
        return outcomes.take(
            automaton.first_fits([f".{host}/{path}".encode() for host, path in urls])
        )

    url_parts = pages.selectExpr(
        "page_id",
        f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH}, 1) AS host",
        f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH}, 2) AS path",
    ).selectExpr("page_id", f"{lower_ascii('host')} AS host", "path")
    return url_parts.select("*", classify_udf("host", "path").alias("outcome")).select(
        "page_id", "host", "path", "outcome.*"
    )
