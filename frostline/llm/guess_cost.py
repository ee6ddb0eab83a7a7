"""Estimate how hard a credential is to guess from its minimum-cost segmentation into common password patterns.

Costs are in bits (log2 of the number of guesses), so the costs of consecutive segments are additive. The approach
follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (USENIX Security 2016).
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from math import inf, log2

# Placeholders, common passwords and everyday words, ranked from most to least likely.
COMMON_WORDS = tuple(
    """password secret token key api test example changeme none null true false your my the here admin user pass default
    dummy sample placeholder redacted hidden empty string value todo required optional undefined invalid incorrect
    expired wrong missing root guest login welcome letmein master access hello love iloveyou monkey dragon shadow
    sunshine princess football baseball soccer hockey superman batman starwars trustno freedom whatever computer
    internet server database system manager office company spring summer autumn winter january february march april
    may june july august september october november december monday friday sunday michael jennifer jordan thomas
    robert daniel jessica charlie andrew ashley hunter ranger buster tiger pepper ginger cookie cheese coffee orange
    banana apple flower silver golden purple yellow green black white blue red cat dog new old and not this
    change""".split()
)

# QWERTY keyboard rows, unshifted and shifted, and leetspeak substitutions.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_LEET_TRANSLATION = str.maketrans("4@31!05$7", "aaeiiosst")

_KEYS = {
    key: (row, column, shifted)
    for shifted, rows in enumerate((_KEY_ROWS, _SHIFTED_KEY_ROWS))
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_KEY_MOVES = {
    (0, -1),
    (0, 1),
    (-1, 0),
    (-1, 1),
    (1, -1),
    (1, 0),
}  # each row is offset half a key right of the previous

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = [(re.compile(_YEAR), log2(200))] + [
    (re.compile(rf"{first}([-./_]?){second}\1{third}"), log2(366 * num_years))
    for year, num_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
]

SEGMENT_BITS = 1.0
BRUTE_FORCE = "brute_force"
_LEET_BITS = 3
_STRAIGHT_STEP_BITS = 0.5

Segment = tuple[str, int, int]
ScoredSegment = tuple[
    float, Segment
]  # cumulative cost and a pattern's lowest-cost segment ending at a given position


def character_bits(character: str) -> float:
    """Return the brute-force cost of one character, based on the size of its character class."""
    if not character.isascii():
        return log2(100)
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


class GuessCostEstimator:
    """Estimates guess cost using dates, repeats, keyboard walks and a dictionary of ``words`` (most likely first)."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS) -> None:
        forward_bits = {
            word: log2(rank)
            for rank, word in enumerate(dict.fromkeys(map(str.lower, words)), 1)
        }
        self.word_bits = {
            word[::-1]: bits + 1 for word, bits in forward_bits.items()
        } | forward_bits
        self.in_order = sorted(self.word_bits)

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of ``value`` and the (pattern, start, end) segments that achieve it.

        Uses dynamic programming: ``min_bits[n]`` is the minimum cost of the first ``n`` characters. Brute-force spans,
        keyboard walks and repeats have unbounded length, so each has its own recurrence that tracks only the start
        positions that can still be optimal.
        """
        min_bits = [0.0] + [inf] * len(value)
        backpointers = [None] * (len(value) + 1)
        unbounded_matches = zip(
            _match_brute_force(value, min_bits),
            _match_keyboard_walks(value, min_bits),
            self._repeats(value, min_bits),
        )
        for pos, ending_matches in enumerate(unbounded_matches):
            starting_matches = (*self._words(value, pos), *_match_dates(value, pos))
            candidates = [
                (min_bits[pos] + bits, (pattern, pos, end))
                for pattern, end, bits in starting_matches
            ]
            for bits, segment in (*candidates, *ending_matches):
                if bits + SEGMENT_BITS < min_bits[segment[2]]:
                    min_bits[segment[2]], backpointers[segment[2]] = (
                        bits + SEGMENT_BITS,
                        segment,
                    )
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end][1]
        return min_bits[-1], segments[::-1]

    def _words(self, value: str, start: int) -> Iterator[tuple[str, int, float]]:
        for end in range(start + 2, len(value) + 1):
            lower = value[start:end].lower()
            variants = {lower.translate(_LEET_TRANSLATION): _LEET_BITS, lower: 0}
            if not any(map(self._begins_a_word, variants)):
                return
            for word, leet_bits in variants.items():
                if word in self.word_bits:
                    yield "word", end, self.word_bits[word] + leet_bits + _case_bits(
                        value[start:end]
                    )

    def _begins_a_word(self, prefix: str) -> bool:
        index = bisect_left(self.in_order, prefix)
        return index < len(self.in_order) and self.in_order[index].startswith(prefix)

    def _repeats(self, value: str, min_bits: list[float]) -> Iterator[ScoredSegment]:
        """Yield the lowest-cost repeat ending at each position.

        A repeat is two or more copies of a unit that is not itself a repeat. Its cost is that of the unit plus log2 of
        the repeat count. That term grows more slowly for longer repeats, so a start position is pruned permanently
        once an earlier one costs no more.
        """
        unit_bits, active_starts = {}, {}
        for end, runs in enumerate(_find_tandem_repeats(value), 1):
            candidates = [(inf, ("repeat", 0, end))]
            for run_start, period in runs:
                key, frontier = (run_start, period, end % period), []
                for start in (*active_starts.get(key, ()), end - 2 * period):
                    bits = min_bits[start] + log2((end - start) // period)
                    if not frontier or bits < frontier[-1][0]:
                        frontier.append((bits, start))
                if key not in active_starts:
                    unit_bits[key] = self.cheapest(value[end - period : end])[0]
                active_starts[key] = [start for _, start in frontier]
                candidates.append(
                    (frontier[-1][0] + unit_bits[key], ("repeat", frontier[-1][1], end))
                )
            yield min(candidates)


def _find_tandem_repeats(value: str) -> list[list[tuple[int, int]]]:
    """Return, for each position, the (start, period) of every run with a tandem repeat ending there.

    Every such run spans two consecutive multiples of its period, so only those positions are compared and extended.
    """
    runs_by_end = [[] for _ in value]
    farthest_run = [(0, 1)] * len(value)
    seen_spans = set()
    for period in range(1, len(value) // 2 + 1):
        end = 0
        for anchor in range(0, len(value) - period, period):
            known_end, known_period = farthest_run[anchor]
            is_covered = anchor + period < end or (
                anchor + period < known_end and period % known_period == 0
            )
            if is_covered or value[anchor] != value[anchor + period]:
                continue
            start, end = anchor, anchor + period
            while start and value[start - 1] == value[start - 1 + period]:
                start -= 1
            while end < len(value) and value[end] == value[end - period]:
                end += 1
            if end - start >= 2 * period and (start, end) not in seen_spans:
                seen_spans.add((start, end))
                farthest_run[start:end] = [
                    max(known_run, (end, period))
                    for known_run in farthest_run[start:end]
                ]
                for runs in runs_by_end[start + 2 * period - 1 : end]:
                    runs.append((start, period))
    return runs_by_end


def _match_brute_force(value: str, min_bits: list[float]) -> Iterator[ScoredSegment]:
    bits, start = inf, 0
    for pos, character in enumerate(value):
        bits, start = min((bits, start), (min_bits[pos], pos))
        bits += character_bits(character)
        yield bits, (BRUTE_FORCE, start, pos + 1)


def _case_bits(token: str) -> int:
    if token == token.lower():
        return 0
    return 1 if token in (token.upper(), token.capitalize()) else len(token)


def _match_dates(value: str, start: int) -> Iterator[tuple[str, int, float]]:
    if value[start].isdigit():
        for pattern, bits in _DATE_PATTERNS:
            if match := pattern.match(value, start):
                yield "date", match.end(), bits if match[0].isdigit() else bits + 2


def _match_keyboard_walks(value: str, min_bits: list[float]) -> Iterator[ScoredSegment]:
    """Yield the lowest-cost keyboard walk (three or more adjacent keys) ending at each position.

    Steps in the same direction are cheap; changing direction or toggling Shift costs more.
    """
    bits = inf
    start = 0
    two_key_bits = inf
    key = None
    prev_move = None
    for pos, character in enumerate(value):
        prev_key, key = key, _KEYS.get(character)
        move = (
            (key[0] - prev_key[0], key[1] - prev_key[1]) if key and prev_key else None
        )
        if move in _KEY_MOVES:
            turn_bits = log2(len(_KEY_MOVES))
            shift_changed = key[2] != prev_key[2]
            bits, start = min((bits, start), (two_key_bits, pos - 2))
            bits += (
                _STRAIGHT_STEP_BITS if move == prev_move else turn_bits
            ) + shift_changed
            two_key_bits = (
                min_bits[pos - 1] + log2(len(_KEYS)) + turn_bits + shift_changed
            )
        else:
            bits = two_key_bits = inf
        prev_move = move
        yield bits, ("keyboard", start, pos + 1)
