"""Exact substring deduplication using one FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size. Instead, the corpus
is sharded by content, so that all occurrences of a word window land in the same shard:

1. A window's *anchor* is its minimizer: the smallest hash among its n-grams, where n is a third of
   the window length. Identical windows therefore have the same anchor. Consecutive windows with
   the same anchor form a *segment*.
2. A segment with a unique anchor contains no repeats and is skipped. Identical segments are counted
   and deduplicated, so a passage costs the same no matter how many documents contain it. Most
   anchors are unique, so segment occurrences (``places``) are shuffled as packed binary blobs
   (``packs``) rather than one row each.
3. Segments and their text (``pieces``) are partitioned into shards by anchor. Each shard is indexed
   and queried with its own segments. A match of at least one window that occurs twice is a repeated
   interval. A hot anchor that exceeds the shard size is split, and each of its distinct windows is
   sharded independently.
4. The intervals are joined back to every occurrence of their segment and removed from the texts.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from spokewise.llm.batches import chunks, map_column, to_utf8_bytes
from spokewise.llm.fm_index import END, FMIndex
from spokewise.llm.words import hash_words, is_space
from spokewise.operators.evaluation import with_columns_no_pushdown
from spokewise.workspace import materialise, release_checkpoints

WINDOW_WORDS = 35
SHARD_WORDS = 400_000

_DOCUMENT_KEYS = ["doc_id", "version"]
_SEGMENT_KEYS = ["anchor", "digest"]
_OCCURRENCE_SCHEMA = (
    "doc_id BIGINT, version BIGINT, anchor BIGINT, digest BIGINT, start INT, words INT"
)
_OCCURRENCE_DTYPE = np.dtype(
    [(name, "<i8") for name in (*_DOCUMENT_KEYS, *_SEGMENT_KEYS)]
    + [("start", "<i4"), ("words", "<i4"), ("lacks_id", "?"), ("shared", "?")]
)
_PACKED_OCCURRENCES_SCHEMA = "bucket INT, places BINARY"
_OCCURRENCE_BATCH_SIZE = 200_000
_MIN_BUCKETS = 4096
_BUCKETS_PER_PARTITION = 8
_SEGMENT_TEXT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "digest": pa.int64(),
        "doubled": pa.bool_(),
        "text": pa.binary(),
    }
)
_INTERVAL_SCHEMA = "anchor BIGINT, digest BIGINT, first BIGINT, end BIGINT"
_REMOVAL_RESULT_SCHEMA = (
    "text STRING, n_words BIGINT, n_removed BIGINT, "
    "removed ARRAY<STRUCT<first: BIGINT, end: BIGINT>>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


def remove_repeated_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from ``text`` every word window that occurs more than once, within or across rows.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including the first, along with each word's trailing whitespace. Adds ``n_words``,
    ``n_removed`` and ``removed`` (the removed intervals, as word offsets). Null texts and texts
    shorter than a window are unchanged. Duplicate rows count as repeats of each other. Ids may be
    null or non-unique.

    ``shard_words`` bounds the memory of a task and has no effect on the result.
    """
    results = _compute_removal_results(docs, window_words, shard_words)
    result_fields = results.schema["cut"].dataType.names
    return results.select(_replace_fields(result_fields).alias("row")).select("row.*")


def deduplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Like ``remove_repeated_substrings``, but add no columns and drop rows that lose all words."""
    results = _compute_removal_results(docs, window_words, shard_words)
    filtered = results.where("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
    return filtered.select(_replace_fields(["text"]).alias("row")).select("row.*")


def _replace_fields(names: list[str]) -> Column:
    return reduce(
        lambda row, name: row.withField(name, col("cut")[name]), names, col("row")
    )


def _compute_removal_results(
    docs: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return each result as ``cut``, with input columns nested in ``row`` to avoid name clashes."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    # Passthrough columns get positional aliases. If there are none, both joins share one shuffle.
    aliases = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    versioned = docs.toDF(*aliases).withColumn("version", xxhash64("text"))
    row = struct(
        *(col(alias).alias(name) for alias, name in zip(aliases, docs.columns))
    )
    intervals = _find_repeated_intervals(
        versioned.select("doc_id", "text", "version"), window, shard_words
    )
    bounds_by_doc = intervals.groupBy(_DOCUMENT_KEYS).agg(
        flatten(collect_set(F.array("first", "end"))).alias("bounds")
    )
    result = map_column(
        _remove_intervals,
        struct(col("text").cast("binary"), "bounds"),
        _REMOVAL_RESULT_SCHEMA,
    )
    joined = _join_on_document(versioned, bounds_by_doc, "left")
    return with_columns_no_pushdown(joined, cut=result).select(row.alias("row"), "cut")


def _find_repeated_intervals(
    texts: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Find the repeated word intervals ``[first, end)`` in each document. They may overlap."""
    occurrences = _find_shared_anchor_occurrences(texts, window)
    segments = _distinct_segments(occurrences)
    anchor_sizes = segments.groupBy("anchor").agg(F.sum("words").alias("words"))
    hot_anchors = materialise(
        anchor_sizes.where(col("words") > shard_words).select("anchor")
    )
    segment_texts = _with_segment_text(segments, texts)
    if hot_anchors.isEmpty():
        intervals = _search(segment_texts, window, shard_words)
    else:
        # Extracting segment text shuffles every document, so materialise it once for both searches.
        segment_texts = materialise(segment_texts)
        release_checkpoints(segments)
        regular, skewed = (
            segment_texts.join(hot_anchors, "anchor", how) for how in ("anti", "semi")
        )
        intervals = _search(regular, window, shard_words)
        intervals = intervals.union(_search_by_window(skewed, window, shard_words))
    return occurrences.join(intervals, _SEGMENT_KEYS).select(
        *_DOCUMENT_KEYS,
        *((col("start") + col(name)).alias(name) for name in ("first", "end")),
    )


def _find_shared_anchor_occurrences(texts: DataFrame, window: int) -> DataFrame:
    encoded = texts.select(
        col("doc_id").cast("long"), "version", to_utf8_bytes("text").alias("text")
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_PARTITION * num_partitions)
    packed = encoded.mapInArrow(
        partial(_pack_occurrences, window, num_buckets), _PACKED_OCCURRENCES_SCHEMA
    )
    by_bucket = packed.repartition("bucket").sortWithinPartitions("bucket")
    return materialise(
        by_bucket.mapInArrow(_unpack_shared_occurrences, _OCCURRENCE_SCHEMA)
    )


def _distinct_segments(places: DataFrame) -> DataFrame:
    """Deduplicate to one occurrence per segment, setting ``doubled`` if it had duplicates."""
    return materialise(
        places.groupBy(_SEGMENT_KEYS)
        .agg(
            F.min(struct(*_DOCUMENT_KEYS, "start", "words")).alias("place"),
            (F.count("*") > 1).alias("doubled"),
        )
        .select(*_SEGMENT_KEYS, "place.*", "doubled")
    )


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each segment with the ``text`` to search: its words joined by single spaces."""
    doc_segments = collect_list(
        struct(*_SEGMENT_KEYS, "doubled", "start", "words")
    ).alias("wanted")
    return (
        _join_on_document(
            texts, segments.groupBy(_DOCUMENT_KEYS).agg(doc_segments), "inner"
        )
        .select(to_utf8_bytes("text").alias("text"), "wanted")
        .mapInArrow(_extract_segment_texts, from_arrow_schema(_SEGMENT_TEXT_SCHEMA))
    )


def _search(pieces: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return the repeated interval of each segment that has one."""
    by_anchor = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        partial(_search_shards, window, shard_words), _INTERVAL_SCHEMA
    )


def _search_by_window(pieces: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Run ``_search`` on segments with hot anchors, rekeying each distinct window by its hash."""
    window_texts = map_column(partial(_word_windows, window), "text", "ARRAY<BINARY>")
    windows = materialise(
        pieces.select(
            *_SEGMENT_KEYS, "doubled", posexplode(window_texts).alias("offset", "text")
        )
    )
    window_keys = {"anchor": xxhash64("text"), "digest": xxhash64(lit(1), "text")}
    is_duplicate = (bool_or("doubled") | (F.count("*") > 1)).alias("doubled")
    intervals = _search(
        windows.groupBy("text").agg(is_duplicate).withColumns(window_keys),
        window,
        shard_words,
    )
    return (
        windows.withColumns({"segment": struct(*_SEGMENT_KEYS), **window_keys})
        .join(intervals, _SEGMENT_KEYS)
        .selectExpr("segment.*", "offset + first AS first", "offset + end AS end")
    )


def _join_on_document(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    right_renamed = right.withColumnsRenamed(
        {"doc_id": "their_id", "version": "their_version"}
    )
    join_condition = col("doc_id").eqNullSafe(col("their_id")) & (
        col("version") == col("their_version")
    )
    return left.join(right_renamed, join_condition, how).drop(
        "their_id", "their_version"
    )


def _pack_occurrences(window: int, buckets: int, batches: Batches) -> Batches:
    """Serialise all segment occurrences into binary blobs, bucketed by anchor.

    Within a batch, only one occurrence per anchor goes to that anchor's bucket. The rest are
    already marked as shared and are distributed round-robin, so a hot anchor cannot skew a bucket.
    """
    for occurrences in _batch_occurrences(_find_segments(window, batches)):
        duplicate_indices = _mark_shared_anchors(occurrences)
        bucket_ids = (occurrences["anchor"] % buckets).astype(np.int32)
        bucket_ids[duplicate_indices] = (
            bucket_ids[0] + np.arange(len(duplicate_indices))
        ) % buckets
        unique_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
        packed = occurrences.take(np.argsort(bucket_ids)).tobytes()
        end_offsets = (np.cumsum(bucket_sizes) * _OCCURRENCE_DTYPE.itemsize).tolist()
        blobs = [
            packed[begin:end] for begin, end in zip([0, *end_offsets], end_offsets)
        ]
        yield pa.record_batch(
            {"bucket": unique_buckets, "places": pa.array(blobs, pa.binary())}
        )


def _unpack_shared_occurrences(batches: Batches) -> Batches:
    """Deserialise blobs sorted by bucket and yield the occurrences with a non-unique anchor."""
    packed_rows = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    )
    buckets = (
        map(itemgetter(1), group) for _, group in groupby(packed_rows, itemgetter(0))
    )
    for occurrences in _batch_occurrences(map(_filter_shared_in_bucket, buckets)):
        columns = {
            name: occurrences[name].copy()
            for name in _OCCURRENCE_DTYPE.names
            if name != "shared"
        }
        columns["doc_id"] = pa.array(columns["doc_id"], mask=columns.pop("lacks_id"))
        yield pa.record_batch(columns)


def _filter_shared_in_bucket(packs: Iterator[bytes]) -> np.ndarray:
    occurrences = np.frombuffer(bytearray().join(packs), _OCCURRENCE_DTYPE)
    _mark_shared_anchors(occurrences)
    return occurrences.compress(occurrences["shared"])


def _mark_shared_anchors(places: np.ndarray) -> np.ndarray:
    """Mark occurrences that share an anchor, and return the indices of all but one per anchor."""
    order = np.argsort(places["anchor"])
    anchors = places["anchor"][order]
    duplicates = np.flatnonzero(anchors[1:] == anchors[:-1])
    places["shared"][order[duplicates]] = places["shared"][order[duplicates + 1]] = True
    return order[duplicates + 1]


def _batch_occurrences(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays until a batch reaches ``_OCCURRENCE_BATCH_SIZE``. No batch is empty."""
    buffer = bytearray()
    for array in arrays:
        buffer += array.tobytes()
        if len(buffer) >= _OCCURRENCE_BATCH_SIZE * _OCCURRENCE_DTYPE.itemsize:
            yield np.frombuffer(buffer, _OCCURRENCE_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, _OCCURRENCE_DTYPE)


def _find_segments(window: int, batches: Batches) -> Iterator[np.ndarray]:
    """Split texts into segments, with each window in exactly one, and yield their occurrences."""
    ngram_size = -(-window // 3)
    ngrams_per_window = window - ngram_size + 1
    for chunk in chain.from_iterable(map(chunks, batches)):
        hashes, word_counts = hash_words(chunk["text"].to_pylist())
        if word_counts.max() < window:
            continue
        row_ids = np.repeat(np.arange(len(word_counts), dtype=np.int32), word_counts)
        starts = np.flatnonzero(
            row_ids[: len(row_ids) - window + 1] == row_ids[window - 1 :]
        )
        ngram_hashes = _rolling_hashes(hashes, ngram_size)
        anchor_positions = _sliding_argmin(ngram_hashes, ngrams_per_window)[starts]
        anchors = ngram_hashes[anchor_positions]
        row_ids = row_ids[starts]
        is_run_start = np.append(
            True, (anchors[1:] != anchors[:-1]) | (row_ids[1:] != row_ids[:-1])
        )
        # Periodic text keeps the same anchor indefinitely, so also cap the windows per segment.
        first = np.flatnonzero(
            (starts - np.maximum.accumulate(starts * is_run_start)) % ngrams_per_window
            == 0
        )
        last = np.append(first[1:], len(starts)) - 1
        begin = starts[first]
        end = starts[last] + window
        row_ids = row_ids[first]
        contents = map(
            memoryview(hashes).__getitem__, map(slice, begin.tolist(), end.tolist())
        )
        occurrences = np.empty(len(row_ids), _OCCURRENCE_DTYPE)
        occurrences["doc_id"] = chunk["doc_id"].fill_null(0).to_numpy()[row_ids]
        occurrences["lacks_id"] = (
            chunk["doc_id"].is_null().to_numpy(zero_copy_only=False)[row_ids]
        )
        occurrences["version"] = chunk["version"].to_numpy()[row_ids]
        occurrences["anchor"] = anchors[first].view(np.int64)
        occurrences["digest"] = np.fromiter(
            map(xxh3_64_intdigest, contents), np.uint64
        ).view(np.int64)
        occurrences["start"] = begin - (np.cumsum(word_counts) - word_counts)[row_ids]
        occurrences["words"] = end - begin
        occurrences["shared"] = anchor_positions[first] != anchor_positions[last]
        yield occurrences


def _rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    ngram_hashes = np.zeros(len(hashes) - length + 1, np.uint64)
    for offset in range(length):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes


def _sliding_argmin(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``length`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < length:
        step = min(width, length - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def _extract_segment_texts(batches: Batches) -> Batches:
    for chunk in chain.from_iterable(map(chunks, batches)):
        anchor, digest, is_duplicate, start, size = chunk["wanted"].flatten().flatten()
        spans = map(
            slice, start.to_numpy().tolist(), pc.add(start, size).to_numpy().tolist()
        )
        segment_counts = pc.list_value_length(chunk["wanted"]).to_numpy().tolist()
        segment_texts = []
        for text, count in zip(chunk["text"].to_pylist(), segment_counts):
            words = text.split()
            segment_texts += [b" ".join(words[span]) for span in islice(spans, count)]
        yield pa.record_batch(
            [anchor, digest, is_duplicate, pa.array(segment_texts, pa.binary())],
            _SEGMENT_TEXT_SCHEMA,
        )


def _word_windows(window: int, text: bytes) -> list[bytes]:
    words = text.split()
    return [
        b" ".join(words[start : start + window])
        for start in range(len(words) - window + 1)
    ]


def _search_shards(window: int, shard_words: int, batches: Batches) -> Batches:
    for shard in _iter_shards(batches, shard_words):
        words = pc.split_pattern(shard["text"].combine_chunks(), " ")
        word_counts = pc.list_value_length(words).to_numpy()
        word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
        symbols = np.insert(word_ids, np.cumsum(word_counts), END)
        index = FMIndex(
            symbols, np.repeat(shard["doubled"].to_numpy(), word_counts + 1)
        )
        match_lengths = index.matching_statistics(symbols, min_count=2)
        hits = np.flatnonzero(match_lengths >= window)
        # A segment is shorter than two windows, so all its matches merge into one interval.
        offsets = np.cumsum(word_counts + 1) - word_counts - 1
        row_ids, first = np.unique(
            np.searchsorted(offsets, hits, "right") - 1, return_index=True
        )
        yield pa.record_batch(
            {
                "anchor": shard["anchor"].to_numpy()[row_ids],
                "digest": shard["digest"].to_numpy()[row_ids],
                "first": hits[first] - offsets[row_ids],
                "end": np.maximum.reduceat(hits + match_lengths[hits], first)
                - offsets[row_ids],
            }
        )


def _iter_shards(batches: Batches, shard_words: int) -> Iterator[pa.Table]:
    """Group segments sorted by anchor into shards, never splitting an anchor across shards."""
    buffer, num_words = [], 0
    for chunk in chain.from_iterable(map(chunks, batches)):
        if num_words >= shard_words:
            same_anchor = chunk["anchor"].to_numpy() == buffer[-1]["anchor"][-1].as_py()
            if not same_anchor.all():
                yield pa.Table.from_batches([*buffer, chunk.filter(same_anchor)])
                buffer = []
                num_words = 0
                chunk = chunk.filter(~same_anchor)
        buffer.append(chunk)
        num_words += len(chunk) + pc.sum(pc.count_substring(chunk["text"], " ")).as_py()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _remove_intervals(row: tuple[bytes | None, np.ndarray | None]) -> tuple:
    text, bounds = row
    if text is None:
        return None, 0, 0, []
    space_mask = is_space(b" " + text)
    word_starts = np.append(
        np.flatnonzero(space_mask[:-1] & ~space_mask[1:]), len(text)
    )
    removed = [] if bounds is None else _merge(bounds.reshape(-1, 2).tolist())
    offsets = [0, *word_starts[list(chain.from_iterable(removed))], len(text)]
    cleaned_text = b"".join(
        text[begin:end] for begin, end in zip(offsets[::2], offsets[1::2])
    )
    n_removed = sum(end - first for first, end in removed)
    return (
        cleaned_text.decode(errors="replace"),
        len(word_starts) - 1,
        n_removed,
        removed,
    )


def _merge(intervals: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for first, end in sorted(intervals):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((first, end))
    return merged
