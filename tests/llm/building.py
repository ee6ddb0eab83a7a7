"""Test data builders for the corpus tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = """row digest identity fingerprint keep_id kept words shingle position size offset target taken verdict score
    host path rule findings passages licence segments order node length _hash _word _bits _salt a.b""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "th er on an re he in ed nd ha at en es"
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each of ``COLLIDING_COLUMNS`` to ``df`` as a literal column containing its own name."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(df: DataFrame, columns: list[str]) -> None:
    """Assert that ``df`` has exactly the input columns and that the colliding columns' values are unchanged."""
    assert df.columns == [*columns, *COLLIDING_COLUMNS]
    assert all(list(row[len(columns) :]) == COLLIDING_COLUMNS for row in df.collect())
