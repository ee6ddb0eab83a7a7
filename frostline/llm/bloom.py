"""Blocked Bloom filters in plain Spark SQL, used to pre-filter a large table before a shuffle.

A key sets one bit in each 16-bit lane of a single 64-bit word. A filter is a table of pages of these words, built with
one aggregation and probed with one broadcast join. It grows with the key count up to ``MAX_WORDS`` (512 MB, half a
billion keys). Further keys only increase the false positive rate, and every caller verifies matches exactly.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from frostline.operators.rows import summarise
from frostline.runtime import checkpoint

MAX_WORDS = 1 << 26
_LANES = 4
_WORDS_PER_PAGE = 16
_PAGE = "shiftright(_word, 4) AS _page"
_SLOT = "int(_word & 15)"

# The low bits of a key's hash select the word, and the top 16 bits select the bit in each lane.
_MASK = " | ".join(
    f"shiftleft(1L, {16 * lane} + int(shiftrightunsigned(_hash, {48 + 4 * lane}) & 15))"
    for lane in range(_LANES)
)


def _with_bit_positions(rows: DataFrame, key: str, words: int) -> DataFrame:
    """Add the word index (``_word``) and bitmask (``_bits``) of ``key`` for a filter of size ``words``."""
    hashed = rows.selectExpr("*", f"xxhash64({key}) AS _hash")
    return hashed.selectExpr(
        "* EXCEPT (_hash)", f"_hash & {words - 1} AS _word", f"{_MASK} AS _bits"
    )


def _power_of_two_above(number: int) -> int:
    return 1 << number.bit_length()


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``words`` 64-bit words, stored as its non-empty ``pages`` (``_page``, ``_words``)."""

    pages: DataFrame
    words: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> Self:
        """Build a filter containing every ``key`` in ``rows``."""
        return cls._folded(_with_bit_positions(rows, key, MAX_WORDS), MAX_WORDS)

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: str) -> Self:
        """Build a filter from the bits set more than once, so it contains every duplicate ``key`` in ``rows``.

        Three mergeable aggregates replace the counters of a counting Bloom filter. A bit in a word's OR but not in its
        XOR was set an even number of times. If the total bit count shows that none was set more than twice, those are
        exactly the repeated bits; otherwise every set bit of the word is treated as repeated.

        The counting filter has two words per row and stays distributed. Only its repeated bits are broadcast.
        """
        words = _power_of_two_above(2 * rows.count())
        word_stats = summarise(
            _with_bit_positions(rows, key, words),
            ["_word"],
            "bit_or(_bits) AS seen",
            "bit_xor(_bits) AS odd",
            f"{_LANES} * count(*) AS total",
        )
        repeated_bits = (
            "if(total = bit_count(odd) + 2 * bit_count(seen & ~odd), seen & ~odd, seen)"
        )
        entries = word_stats.selectExpr("_word", f"{repeated_bits} AS _bits").filter(
            f"bit_count(_bits) >= {_LANES}"
        )
        return cls._folded(checkpoint(entries), words)

    @classmethod
    def _folded(cls, entries: DataFrame, words: int) -> Self:
        """Shrink a sparse filter of size ``words`` by folding it to about one or two ``entries`` per word."""
        words = min(_power_of_two_above(entries.count() // 2), words, MAX_WORDS)
        slot_exprs = (
            f"bit_or(if({_SLOT} = {slot}, _bits, 0))" for slot in range(_WORDS_PER_PAGE)
        )
        folded = entries.selectExpr(f"_word & {words - 1} AS _word", "_bits")
        return cls(
            checkpoint(
                summarise(folded, [_PAGE], f"array({', '.join(slot_exprs)}) AS _words")
            ),
            words,
        )

    def probe(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is false only if ``key`` is definitely absent. Requires no shuffle."""
        joined = (
            _with_bit_positions(rows, key, self.words)
            .selectExpr("*", _PAGE)
            .join(broadcast(self.pages), "_page", "left")
        )
        might_contain = f"coalesce((_words[{_SLOT}] & _bits) = _bits, false) AS {name}"
        return joined.selectExpr(
            "* EXCEPT (_page, _word, _bits, _words)", might_contain
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose ``key`` is definitely absent and those whose key may be present."""
        probed = self.probe(rows, key, "_held")
        return probed.filter("NOT _held").drop("_held"), probed.filter("_held").drop(
            "_held"
        )
