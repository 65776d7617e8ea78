"""Exact corpus token statistics, all derived from a single histogram of document lengths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from spokewise.llm.batches import map_column
from spokewise.llm.bpe import Tokenizer, encode
from spokewise.workspace import materialise

_BAND_BITS = 12


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``n_docs`` per distinct ``n_tokens``. All rows are counted; null text has 0 tokens."""
    # Compute the length in Python to avoid serialising the token ids to the JVM.
    length = map_column(len, encode("text", tokenizer), "BIGINT")
    lengths = docs.select(length.alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add cumulative statistics that treat each length in the histogram as a context limit.

    ``docs_at_least`` and ``tokens_at_least`` sum over documents of at least this length, and
    ``total_docs`` and ``total_tokens`` over all documents. ``share_fitting`` is the fraction of
    documents of at most this length, and ``truncated_tokens`` is the total token count after
    truncating longer documents to it.

    Cumulative sums are partitioned into bands of 4,096 lengths, so only the per-band totals are
    shuffled to a single partition.
    """
    banded = materialise(histogram.select("n_tokens", "n_docs")).withColumns(
        {
            "band": shiftright("n_tokens", _BAND_BITS),
            "tokens": expr("n_tokens * n_docs"),
        }
    )
    longer_bands_window = Window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_bands_window = longer_bands_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = banded.groupBy("band").agg(
        zeroifnull(F.sum(F.sum("n_docs")).over(longer_bands_window)).alias(
            "longer_docs"
        ),
        zeroifnull(F.sum(F.sum("tokens")).over(longer_bands_window)).alias(
            "longer_tokens"
        ),
        F.sum(F.sum("n_docs")).over(all_bands_window).alias("total_docs"),
        F.sum(F.sum("tokens")).over(all_bands_window).alias("total_tokens"),
    )
    band_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums = banded.join(band_totals, "band").select(
        "n_tokens",
        "n_docs",
        (col("longer_docs") + F.sum("n_docs").over(band_window)).alias("docs_at_least"),
        (col("longer_tokens") + F.sum("tokens").over(band_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.withColumns(
        {
            "share_fitting": expr("(total_docs - docs_at_least + n_docs) / total_docs"),
            "truncated_tokens": expr(
                "total_tokens - tokens_at_least + n_tokens * docs_at_least"
            ),
        }
    )


def length_quantiles(
    suffix_sums: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each given fraction (``share``) of documents."""
    probability = explode(lit(list(probabilities)).cast("array<double>")).alias("share")
    return (
        suffix_sums.select(probability, "n_tokens", "share_fitting")
        .filter(col("share_fitting") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(suffix_sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation totals for each ``context_limit``.

    ``docs_cut`` counts the truncated documents, and ``truncated_tokens`` the tokens that remain.
    """
    limit = col("context_limit")
    long_doc_count, long_doc_tokens = (
        F.max(when(col("n_tokens") > limit, col(name)).otherwise(0))
        for name in ("docs_at_least", "tokens_at_least")
    )
    return (
        suffix_sums.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy(limit)
        .agg(
            long_doc_count.alias("docs_cut"),
            (F.max("total_tokens") - long_doc_tokens + limit * long_doc_count).alias(
                "truncated_tokens"
            ),
        )
    )
