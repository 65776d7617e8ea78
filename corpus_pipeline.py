"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema. Ids may be null or duplicated, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from spokewise.llm.bpe import Tokenizer, encode
from spokewise.llm.decontamination import drop_contaminated, find_benchmark_items
from spokewise.llm.language import filter_by_language_score, train_language_model
from spokewise.llm.simhash import drop_near_duplicates
from spokewise.llm.substrings import deduplicate_substrings
from spokewise.llm.tables import read_benchmark, read_documents
from spokewise.workspace import materialise, replace_checkpoint

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Lower the Arrow batch limit from 64 MB to 4 MB, unless the session already sets it."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(_BATCH_BYTES_SETTING, "4m")
        return stage(spark, docs, sf_dir)

    return run_stage


@_with_arrow_batch_limit
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a model on ``lang`` and drop texts that are null or clearly match no known language.

    Documents with a null ``lang`` are scored on their text like any other.
    """
    return filter_by_language_score(docs, train_language_model(docs))


@_with_arrow_batch_limit
def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings, drop documents left with no words, and compute ``n_chars``."""
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


@_with_arrow_batch_limit
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null texts never match."""
    return drop_contaminated(
        docs, find_benchmark_items(docs, read_benchmark(spark, sf_dir))
    )


@_with_arrow_batch_limit
def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row. Null text yields no tokens."""
    encoded_df = docs.select(
        "doc_id", encode("text", Tokenizer.load()).alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialise(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
    for _, stage in remaining_stages:
        docs = replace_checkpoint(docs, stage(spark, docs, sf_dir))
    return docs
