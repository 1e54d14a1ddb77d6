"""Mix sources to target weights with Sainte-Lague apportionment, using only DataFrame operations.

The mix consists of blocks with a fixed word count. Blocks are allocated to sources in proportion to their
targets, then to each source's shards in proportion to their sizes. Within a shard, documents are concatenated
in seeded random order, and the quota is filled with full passes followed by a contiguous range of blocks at a
seeded offset. The random order makes this a random sample while splitting at most two documents per shard.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    when,
    xxhash64,
)

from tonesieve.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from tonesieve.llm.runtime import (
    broadcast_if_small,
    isolate_passthrough_columns,
    temp_column_name,
    with_struct_fields,
    workspace,
)
from tonesieve.llm.words import WORD_PATTERN, words
from tonesieve.sources.tables import materialise

# Reduce the block size until the smallest target spans this many blocks, to limit rounding error.
MIN_BLOCKS_PER_SOURCE = 200
# Cap on the shard count (plus one per source), which bounds the quota table. Shards grow to stay within it.
MAX_SHARDS = 1 << 16

Weights = Callable[[Column], Column]


def weights_by_name(weights: Mapping[str | None, float]) -> Weights:
    """Look up weights by source name, defaulting to 0."""
    return lambda source: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(0.0)
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""
    return lambda source: lit([float(weight) for weight in weights])[
        (row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % len(weights)
    ]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 1024,
    shard_words: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each document's ``text`` to sample, based on the weight of its ``source``.

    The total budget is ``budget`` times the corpus word count. Each source is capped at ``max_repeats`` times
    its own size, and the excess is redistributed. Adds ``size`` in words, ``source_size``, the source's
    ``target``, the ``shard`` and its block ``quota``, the number of full ``copies``, the word range from
    ``part_start`` up to ``part_end`` for an extra partial copy, and ``taken``, the total words sampled.

    Null is treated as a regular source. Null or blank texts have size 0 and are not sampled. Duplicate rows
    count as separate documents, and ties between sources are broken by sort order. The result depends on the
    seed but not on partitioning. Other columns pass through unless an output column overwrites them. A single
    task ranks a few quotients per source, so there should be far fewer sources than documents.
    """
    isolated_df, restore_columns = isolate_passthrough_columns(docs)
    doc_id, text, source = (
        col(isolated_df.columns[docs.columns.index(name)])
        for name in ("doc_id", "text", "source")
    )
    derived_columns = {
        "source": source.cast("string"),
        "size": F.size(words(text)).cast("long"),
        "draw": xxhash64(lit(seed), doc_id, text),
    }
    sized_df = isolated_df.withColumns(derived_columns)
    with workspace(docs.sparkSession, "mix") as store:
        sizes = store(sized_df.select(*derived_columns))
        sources = _compute_source_targets(sizes, weights, budget, max_repeats)
        sources = materialise(
            _allocate_source_blocks(sources, block_words, shard_words), "mix-sources"
        )
        quotas = materialise(
            _allocate_shard_quotas(_with_shard(sizes, sources)), "mix-quotas"
        )
    sharded_df = _with_shard(sized_df, sources).join(
        broadcast_if_small(quotas), ["source_id", "shard"]
    )
    name = temp_column_name()
    plan_df = restore_columns(
        _select_blocks(sharded_df, max_repeats, seed), col("choice").alias(name)
    )
    return with_struct_fields(plan_df, col(name)).drop(name)


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result into one row per full copy, plus one with sliced ``text`` for any partial copy."""
    n_part_words = col("part_end") - col("part_start")
    words_with_whitespace = regexp_extract_all(
        "text", lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )
    partial_copy = array_join(
        F.slice(
            words_with_whitespace,
            (col("part_start") + 1).cast("int"),
            n_part_words.cast("int"),
        ),
        "",
    )
    full_copies = array_repeat("text", col("copies").cast("int"))
    return plan_df.withColumn(
        "text",
        explode(
            when(n_part_words > 0, array_append(full_copies, partial_copy)).otherwise(
                full_copies
            )
        ),
    )


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    weighted_df = sources.withColumns(
        {
            "source_id": row_number().over(Window.orderBy(asc_nulls_last("source"))),
            "weight": weights(col("source")),
            "total": budget * F.sum("source_size").over(Window.partitionBy()),
        }
    )
    return allocate_capped_shares(
        weighted_df, col("total"), col("weight"), max_repeats * col("source_size")
    )


def _allocate_source_blocks(
    sources: DataFrame, block_words: int, shard_words: int
) -> DataFrame:
    """Compute the block size and each source's ``n_blocks`` and ``n_shards``."""
    global_window = Window.partitionBy()
    min_target = F.min(when(col("target") > 0, col("target"))).over(global_window)
    block_size = greatest(
        least(floor(min_target / MIN_BLOCKS_PER_SOURCE), lit(block_words)), lit(1)
    )
    load = col("source_size") + col("n_docs")
    n_shards = ceil(
        load / greatest(F.sum(load).over(global_window) / MAX_SHARDS, lit(shard_words))
    )
    total_blocks = F.round(F.sum("target").over(global_window) / col("block")).cast(
        "long"
    )
    sized_sources = sources.withColumns(
        {"block": block_size, "n_shards": n_shards}
    ).withColumn("house", total_blocks)
    return allocate_sainte_lague(
        sized_sources, [], "target", "house", col("source_id")
    ).select(
        "source",
        "source_id",
        "source_size",
        "target",
        "block",
        "n_shards",
        col("seats").alias("n_blocks"),
    )


def _with_shard(sized_df: DataFrame, sources: DataFrame) -> DataFrame:
    lookup_df = broadcast_if_small(sources).withColumnRenamed("source", "name")
    joined_df = sized_df.join(lookup_df, col("source").eqNullSafe(col("name")))
    return joined_df.withColumn("shard", pmod("draw", "n_shards"))


def _allocate_shard_quotas(sharded_df: DataFrame) -> DataFrame:
    shards = sharded_df.groupBy("source_id", "n_blocks", "shard").agg(
        F.sum("size").alias("shard_size")
    )
    allocated_df = allocate_sainte_lague(
        shards, ["source_id"], "shard_size", "n_blocks", col("shard")
    )
    return allocated_df.select(
        "source_id", "shard", "shard_size", col("seats").alias("quota")
    )


def _select_blocks(sharded_df: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Add a ``choice`` struct describing each document's overlap with the blocks sampled from its shard."""
    size = col("size")
    block_size = col("block")
    shard_size = greatest("shard_size", lit(1))
    shard_window = Window.partitionBy("source_id", "shard").orderBy("draw", "size")
    quota_words = least(col("quota") * block_size, max_repeats * shard_size)
    offsets_df = sharded_df.withColumns(
        {
            "start": F.sum(size).over(
                shard_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - size,
            "passes": call_function("div", quota_words, shard_size),
            "run_words": quota_words % shard_size,
        }
    )
    n_start_positions = (
        call_function("div", shard_size - col("run_words"), block_size) + 1
    )
    run_start = pmod(
        xxhash64(lit(seed), "source", "shard"), n_start_positions
    ) * block_size - col("start")
    start, end = (
        least(greatest(offset, lit(0)), size)
        for offset in (run_start, run_start + col("run_words"))
    )
    is_partial = (end - start).between(1, size - 1)
    choice = struct(
        "size",
        "source_size",
        "target",
        "shard",
        "quota",
        when(size > 0, col("passes") + (end - start == size).cast("long"))
        .otherwise(0)
        .alias("copies"),
        when(is_partial, start).otherwise(0).alias("part_start"),
        when(is_partial, end).otherwise(0).alias("part_end"),
        (col("passes") * size + end - start).alias("taken"),
    )
    return offsets_df.withColumn("choice", choice)
