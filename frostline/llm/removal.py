"""Remove specified documents without shuffling the whole corpus."""

from pyspark.sql import DataFrame

from frostline.llm.bloom import BloomFilter
from frostline.llm.text import IDENTITY
from frostline.runtime import checkpoint


def remove_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``identity`` is not in ``exclusions``, preserving all columns.

    Only rows that match a Bloom filter are shuffled for the anti join.
    """
    exclusions = checkpoint(exclusions.select("identity").distinct())
    keyed_docs = docs.selectExpr("struct(*) AS row", f"{IDENTITY} AS identity")
    unmatched_docs, candidate_docs = BloomFilter.of(exclusions, "identity").split(
        keyed_docs, "identity"
    )
    return (
        unmatched_docs.select("row")
        .union(candidate_docs.join(exclusions, "identity", "left_anti").select("row"))
        .select("row.*")
    )
