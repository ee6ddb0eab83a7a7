"""Build a training stream from raw documents: language filtering, deduplication, decontamination and source mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. The first four only filter rows and pass all columns through, regardless of name. Long
texts are not truncated, a null ``doc_id`` ranks last among duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from frostline.llm.decontamination import drop_contaminated
from frostline.llm.exact_dedup import drop_exact_duplicates
from frostline.llm.language_id import fit_and_drop_rejected
from frostline.llm.mixing import mix_sources
from frostline.llm.queries import SOURCE_WEIGHTS, read_table
from frostline.llm.simhash import drop_near_duplicates
from frostline.runtime import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on rows with a ``lang`` label; drop texts that match no language or have no letters."""
    return fit_and_drop_rejected(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight into a training stream of text chunks, to be read in ``slot`` and ``position`` order.

    Null and blank texts produce no chunks. Of the other input columns, only ``doc_id`` and ``source`` are kept.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3).texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output under ``out_dir`` (default: a new shared directory)."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        result = stage(spark, docs, sf_dir)
        path = f"{out_dir}/{stage_number}_{name}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
