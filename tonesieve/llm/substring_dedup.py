"""Exact substring deduplication across documents, using sharded suffix arrays.

A suffix array only finds duplicates within its shard, so the data is sharded by content. Identical windows have
the same anchor, and each anchor that occurs in multiple rows is assigned an *owner*, one of the texts containing
it. Adjacent windows usually have the same owner, so they are shuffled to its shard as a single chunk. A window
whose anchor occurs nowhere else cannot be a duplicate and is not shuffled.

An owner whose chunks exceed the shard size is split across several shards. The first occurrence of a window in
each of those shards is unresolved (``unsettled``) and goes through a second pass, with the whole window as anchor.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tonesieve.llm.anchors import (
    MIN_WINDOW_BYTES,
    find_anchor_runs,
    distinct_anchors,
    choose_gram_bytes,
)
from tonesieve.llm.arrays import (
    mark_run_starts,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    find_runs,
    unpack_binary,
)
from tonesieve.llm.runtime import (
    Store,
    broadcast_if_small,
    make_kernel_udf,
    map_groups,
    map_texts,
    with_lookup_fields,
    workspace,
)
from tonesieve.llm.shared_tokens import (
    COMMON_SAMPLE_SHARE,
    Exchange,
    SharedEntries,
    find_common_tokens,
)
from tonesieve.llm.suffix_array import permuted_lcp, build_suffix_array
from tonesieve.sources.tables import materialise

# Maximum windows per chunk, so that a long document cannot overflow a shard.
WINDOWS_PER_CHUNK = 4096

_DOC_KEY_SCHEMA = "doc_id long, text_hash long"
_CHUNK_COLUMNS = ["doc_id", "text_hash", "start", "content"]
_SPAN_COLUMNS = ["doc_id", "text_hash", "start", "end", "unsettled"]


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 20,
    sample_share: float = COMMON_SAMPLE_SHARE,
) -> DataFrame:
    """Remove substrings of ``text`` of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal ranges of removed UTF-8 bytes, and ``kept_bytes``, the remaining content.
    The latter is binary because a span may end inside a character. Substrings are matched against the original
    input and never cross documents. The result is exact; ``shard_bytes`` and ``sample_share`` only affect
    how the work is distributed.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against
    each other. Rows with a null id are excluded from matching. Other columns are preserved unless their names
    collide with the output columns.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"Strings must have at least {MIN_WINDOW_BYTES} bytes.")
    is_eligible = col("doc_id").isNotNull() & (octet_length("text") >= min_bytes)
    key_columns = [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]
    with workspace(docs.sparkSession, "substring-dedup") as store:
        texts = docs.filter(is_eligible).select(
            *key_columns, lit(0).alias("start"), "text"
        )
        duplicates = reduce(
            DataFrame.union,
            _find_duplicate_spans(texts, min_bytes, shard_bytes, sample_share, store),
        )
        by_text = duplicates.groupBy(struct("doc_id", "text_hash").alias("key"))
        spans = materialise(
            by_text.agg(collect_set(struct("start", "end")).alias("spans")),
            "repeated-spans",
        )
    remove_spans_udf = make_kernel_udf(
        docs.sparkSession,
        _remove_spans,
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary",
    )
    return with_lookup_fields(
        docs,
        struct(*key_columns),
        spans,
        lambda row: remove_spans_udf(text=col("text"), spans=row["spans"]),
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, shard_bytes: int, sample_share: float, store: Store
) -> Iterator[DataFrame]:
    """Yield the duplicate spans found in each pass. Each ``text`` is a document fragment at offset ``start``."""
    search = partial(_search_shard, window=window)
    schema = f"{_DOC_KEY_SCHEMA}, start int, end int, unsettled binary"
    for gram in (choose_gram_bytes(window), window):
        chunks = store(
            _extract_candidate_chunks(texts, window, gram, sample_share, store)
        )
        spans = store(
            map_groups(
                [_assign_shards(chunks, shard_bytes, store)], ["shard"], search, schema
            )
        )
        yield spans.filter(col("unsettled").isNull()).drop("unsettled")
        texts = (
            spans.dropna(subset="unsettled")
            .drop("end")
            .withColumnRenamed("unsettled", "text")
        )
        if texts.isEmpty():
            return
    yield _resolve_remaining_windows(texts, window, store)


def _extract_candidate_chunks(
    texts: DataFrame, window: int, gram: int, sample_share: float, store: Store
) -> DataFrame:
    """Return the text chunks that may contain duplicate windows, each with its ``owner``."""
    tokenise = partial(distinct_anchors, window=window, gram=gram)
    common = find_common_tokens(texts, tokenise, sample_share)
    n_texts, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    exchange = Exchange.sized_for(n_texts, 2 * (n_bytes or 0) // (window - gram + 2))
    owners = exchange.map_shared(
        texts, tokenise, common, _assign_owners, "holder long, key long, owner long"
    )
    by_holder = store(
        owners.groupBy("holder").agg(
            collect_list(struct("key", "owner")).alias("owners")
        )
    )
    with_owners = texts.withColumn("holder", exchange.holder(xxhash64("text"))).join(
        by_holder, "holder", "left"
    )
    extract_chunks = partial(
        _extract_batch_chunks,
        window=window,
        gram=gram,
        exchange=exchange,
        common=common,
    )
    return map_texts(
        with_owners,
        extract_chunks,
        f"{_DOC_KEY_SCHEMA}, owner long, start int, content binary",
    )


def _assign_owners(shared: SharedEntries) -> list:
    """Return distinct (holder, key, owner) entries, using each shared anchor's first holder as its owner."""
    starts, lengths = find_runs(shared.keys)
    owners = np.repeat(shared.holders[starts], lengths)
    distinct = np.flatnonzero(mark_run_starts(shared.keys, shared.holders))
    by_holder = distinct[np.argsort(shared.holders[distinct])]
    return [
        column[by_holder]
        for column in (shared.holders, shared.keys.view(np.int64), owners)
    ]


def _extract_batch_chunks(
    batch: pa.RecordBatch, window: int, gram: int, exchange: Exchange, common: Broadcast
) -> list:
    anchors, rows, starts, stops = find_anchor_runs(
        batch["text"], window, gram, WINDOWS_PER_CHUNK
    )
    keys, assigned_owners = batch["owners"].flatten().flatten()
    shared_idx = (
        pc.index_in(exchange.keys(anchors).view(np.int64), keys)
        .fill_null(-1)
        .to_numpy()
    )
    common_idx = common.value.find(anchors)
    owners = np.zeros(len(anchors), np.int64)
    has_owner = (shared_idx >= 0) | (common_idx >= 0)
    owners[shared_idx >= 0] = assigned_owners.to_numpy()[shared_idx[shared_idx >= 0]]
    owners[common_idx >= 0] = common.value.first_holder[common_idx[common_idx >= 0]]

    first, n_runs = find_runs(rows, owners, has_owner, starts // WINDOWS_PER_CHUNK)
    first, last = first[has_owner[first]], (first + n_runs - 1)[has_owner[first]]
    lengths = stops[last] + window - 1 - starts[first]
    data, text_lengths = unpack_binary(batch["text"])
    content = data[
        concat_ranges(
            lengths_to_offsets(text_lengths)[rows[first]] + starts[first], lengths
        )
    ]
    *key_columns, text_starts = (
        batch.select(["doc_id", "text_hash", "start"]).take(rows[first]).columns
    )
    return [
        *key_columns,
        owners[first],
        text_starts.to_numpy() + starts[first],
        pack_binary(content, lengths),
    ]


def _assign_shards(pieces: DataFrame, shard_bytes: int, store: Store) -> DataFrame:
    """Add ``shard`` by hashing the owner. Owners above ``shard_bytes`` are salted and flagged ``is_split``."""
    sizes = store(
        pieces.groupBy("owner").agg(F.sum(octet_length("content")).alias("size"))
    )
    n_shards = math.ceil((sizes.agg(F.sum("size")).first()[0] or 1) / shard_bytes)
    skewed_owners = sizes.select(
        "owner", ceil(col("size") / shard_bytes).alias("n_parts")
    ).filter("n_parts > 1")
    is_split = col("n_parts").isNotNull()
    salt = pmod(xxhash64("doc_id", "text_hash", "start"), "n_parts")
    shard = when(is_split, xxhash64("owner", salt)).otherwise(
        pmod(xxhash64("owner"), lit(n_shards))
    )
    joined = pieces.join(broadcast_if_small(skewed_owners), "owner", "left")
    return joined.withColumns({"shard": shard, "is_split": is_split}).drop(
        "owner", "n_parts"
    )


def _search_shard(pieces: pa.Table, window: int) -> list:
    """Return a shard's duplicate spans, plus the remaining spans of split owners as ``unsettled``.

    Among identical chunks, only those with the smallest id need suffix sorting; the rest are full duplicates.
    """
    content_ids = pieces["content"].combine_chunks().dictionary_encode().indices
    doc_ids = pieces["doc_id"].to_numpy()
    min_doc_ids = np.full(len(pieces), doc_ids.max())
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    doc_id, text_hash, start, content = (
        pieces.select(_CHUNK_COLUMNS).filter(is_duplicate).columns
    )
    chunk_spans = [
        doc_id,
        text_hash,
        start,
        pc.add(start, pc.binary_length(content)),
        pa.nulls(len(start), pa.binary()),
    ]
    spans = (
        pa.table(columns, _SPAN_COLUMNS)
        for columns in (
            chunk_spans,
            _search_suffixes(pieces.filter(~is_duplicate), window),
        )
    )
    return pa.concat_tables(spans, promote_options="permissive").columns


def _search_suffixes(pieces: pa.Table, window: int) -> list:
    data, lengths = unpack_binary(pieces["content"])
    offsets = lengths_to_offsets(lengths)
    chunk_indices = lengths_to_parent_indices(lengths)
    in_bounds = np.arange(len(data)) + window <= offsets[1:][chunk_indices]
    _, doc_ranks = np.unique(pieces["doc_id"].to_numpy(), return_inverse=True)

    # Suffixes starting with the same window are adjacent. Ignore windows that cross a chunk boundary.
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_lcp(data, suffix_array) < window)[suffix_array]
    )
    ranks = np.where(in_bounds, doc_ranks[chunk_indices], len(pieces)).astype(np.int32)[
        suffix_array
    ]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array] = ranks > np.repeat(
        np.minimum.reduceat(ranks, group_starts),
        np.diff(group_starts, append=len(data)),
    )

    starts, n_windows = find_runs(in_bounds, is_duplicate)
    should_emit = in_bounds[starts] & (
        is_duplicate[starts] | pieces["is_split"].to_numpy()[chunk_indices[starts]]
    )
    starts = starts[should_emit]
    sizes = n_windows[should_emit] + window - 1
    rows = chunk_indices[starts]
    unresolved_sizes = np.where(is_duplicate[starts], 0, sizes)
    unresolved = pc.if_else(
        is_duplicate[starts],
        None,
        pack_binary(data[concat_ranges(starts, unresolved_sizes)], unresolved_sizes),
    )
    doc_offsets = pieces["start"].to_numpy()[rows] + starts - offsets[rows]
    return [
        *pieces.select(["doc_id", "text_hash"]).take(rows).columns,
        doc_offsets,
        doc_offsets + sizes,
        unresolved,
    ]


def _resolve_remaining_windows(
    texts: DataFrame, window: int, store: Store
) -> DataFrame:
    """Fall back to aggregation for windows unresolved after two passes, e.g. in a huge run of one character."""
    shift = col("shift")
    windows = texts.withColumn(
        "shift", explode(sequence(lit(0), octet_length("text") - window))
    ).select(
        "doc_id",
        "text_hash",
        substring("text", shift + 1, window).alias("window"),
        (col("start") + shift).alias("start"),
    )
    window_stats = windows.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n")
    )
    return (
        windows.join(
            broadcast_if_small(store(window_stats.filter(col("n") > 1).drop("n"))),
            "window",
        )
        .filter(col("doc_id") > col("first_id"))
        .select("doc_id", "text_hash", "start", (col("start") + window).alias("end"))
    )


def _remove_spans(batch: pa.RecordBatch) -> list:
    """Merge each text's overlapping spans and remove them from the text."""
    data, lengths = unpack_binary(batch["text"])
    spans = batch["spans"].flatten()
    offsets = lengths_to_offsets(lengths)
    rows = lengths_to_parent_indices(
        batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    # Pad between texts and sort starts and ends separately: a start past the previous end begins a new merged span.
    starts, ends = (
        np.sort(spans.field(bound).to_numpy() + offsets[rows] + rows)
        for bound in ("start", "end")
    )
    is_new_span = starts > np.append(-1, ends)[:-1]
    rows, starts, sizes = (
        rows[is_new_span],
        (starts - rows)[is_new_span],
        ends[np.roll(is_new_span, -1)] - starts[is_new_span],
    )
    doc_offsets = (starts - offsets[rows]).astype(np.int32)
    merged = pa.StructArray.from_arrays(
        [doc_offsets, (doc_offsets + sizes).astype(np.int32)], ["start", "end"]
    )
    kept_lengths = lengths - np.bincount(rows, sizes, len(batch)).astype(np.int64)
    kept_bytes = pack_binary(
        np.delete(data, concat_ranges(starts, sizes)), kept_lengths
    )
    return [to_list_array(merged, np.bincount(rows, minlength=len(batch))), kept_bytes]
