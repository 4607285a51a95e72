"""Mix sources to target weights using only DataFrame operations. Tokens are counted as words.

1. Concatenate each source's documents and split them into fixed-length blocks.
2. Sample how many slots each source fills in each output shard. The draw is multinomial,
   conditioned on the source totals, so individual shards vary but the overall mix does not.
3. Map a source's n-th slot to a block with a pseudorandom permutation that changes each epoch.
4. Join slots to blocks on the block index.

All randomness comes from seeded hashes, so results are reproducible under any input partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from forgeboard.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    deduplicate_by_doc_id,
    text_or_empty,
)
from forgeboard.operators.joins import join_spread
from forgeboard.runtime.scratch import stash
from forgeboard.runtime.session import shuffle_partitions

_SHUFFLE_ROUNDS = 32
_DRAWS_PER_ROW = 4096


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``volume`` is the size of the mix as a multiple of the corpus size.

    No word is sampled more than ``max_epochs`` times. A source's shortfall is redistributed to the
    others by weight; if all sources are exhausted, the mix is smaller than requested.
    """

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self):
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "epochs and sizes must be positive, and the volume not negative"
            )


@dataclass(frozen=True)
class Mix:
    """A sampled mix of ``docs``, with document ``sizes`` and per-source targets in ``sources``.

    ``spans`` defines the training order by ``shard``, ``slot`` and ``offset`` within the slot. Each
    span covers ``n_words`` of ``doc_id`` starting at ``first_word``, and records its ``epoch``.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame
    rule: MixConfig

    def report(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and words ``taken``."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        doc_counts = self.sizes.join(sampled_counts, "doc_id", "left")
        return join_spread(
            doc_counts, self.sources, ["source"], match_nulls=True
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def passages(self) -> DataFrame:
        """Return ``spans`` with the exact sampled words as ``text``, preserving whitespace."""
        spans = self.spans.groupBy("doc_id").agg(
            collect_list(struct("*")).alias("spans")
        )

        def extract_passages(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                span_words = F.slice(words, span["first_word"] + 1, span["n_words"])
                return span.withField("text", array_join(span_words, ""))

            return transform("spans", with_text)

        # Wrap in a one-element array so each text is split once rather than once per span.
        words = array(
            regexp_extract_all("text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
        )
        texts = self.docs.select("doc_id", "text").join(
            spans.hint("shuffle_hash"), "doc_id"
        )
        return texts.select(inline(transform(words, extract_passages)[0]))

    def documents(self) -> DataFrame:
        """Round the mix to whole input rows, so downstream packing can minimize document splits.

        A document appears once per epoch that samples it in full. Partially sampled documents are
        rounded up or down, keeping each source within half a document of its target.
        """
        contains_midpoint = "size div 2 - first_word BETWEEN 0 AND n_words - 1"
        sampled_docs = stash(
            self.spans.groupBy("doc_id", "source_rank", "size").agg(
                expr("sum(n_words) div size AS whole"),
                expr("sum(n_words) % size AS part"),
                expr(f"count_if({contains_midpoint}) AS middles"),
            )
        )
        copies = sampled_docs.selectExpr(
            "explode(array_repeat(doc_id, int(whole))) AS doc_id"
        )
        copies = copies.union(
            _round_to_whole_docs(sampled_docs.where("part > 0"), self.rule)
        )
        rows = self.docs.select("doc_id", struct("*").alias("row"))
        return rows.join(copies.hint("shuffle_hash"), "doc_id").select("row.*")


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    return array(*map(lit, weights))[col("source_rank") % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0) -> Column:
    weight_map = map_from_arrays(lit(list(weights)), array(*map(lit, weights.values())))
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def mix_sources(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> Mix:
    """Sample a mix in which each source meets its target size to the nearest word.

    ``weight`` is an expression over ``source``, ``source_rank`` and ``source_size``; sources with a
    null or non-positive weight are not sampled. A null source is treated as a regular source. Null
    and empty texts have size 0 and are never sampled; long texts span multiple blocks. IDs follow
    ``deduplicate_by_doc_id``. Other columns don't affect sampling. Empty input yields an empty mix.
    """
    docs = deduplicate_by_doc_id(docs)
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    sizes = stash(docs.select("doc_id", "source", size))
    sources = stash(_compute_source_targets(sizes, weight, config))
    slots = _assign_slots(_shard_counts(sources, config), sources, config)
    block_start = f"block * {config.block_words}"
    # Force a sort-merge join: slots are exploded from a small table, so Spark would broadcast them.
    spans = (
        _assign_blocks(sizes, sources, config)
        .join(slots.hint("merge"), ["source_rank", "block"])
        .withColumn("low", expr(f"greatest(start, {block_start})"))
        .withColumn("high", expr(f"least(start + size, {block_start} + slot_words)"))
        .where("high > low")
        .selectExpr(
            *(
                "shard",
                "slot",
                f"low - {block_start} AS `offset`",
                "epoch",
                "doc_id",
                "size",
            ),
            "int(low - start) AS first_word",
            "int(high - low) AS n_words",
            "source_rank",
        )
    )
    return Mix(docs, sizes, sources, spans, config)


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def swap(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(round_num, *key), size) - position, size)
        should_swap = xxhash64(round_num, greatest(position, partner), *key) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap)


def _compute_source_targets(
    sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Return one row per source with its ``target`` and the number of blocks to sample.

    Sources are exhausted in order of ceiling / weight. For each source, compute the share per unit
    weight assuming all earlier sources are exhausted; the largest such share fills the volume.
    The windows are unpartitioned, but contain only one row per source.
    """
    global_window = Window.partitionBy()
    by_name = Window.orderBy(asc_nulls_last("source"))
    ceiling_per_weight = try_divide("ceiling", "weight")
    exhaustion_order = Window.orderBy(ceiling_per_weight, "source_rank")
    # Sum in reverse order, since Spark recomputes an unbounded-following frame for every row.
    reverse_order = Window.orderBy(ceiling_per_weight.desc(), desc("source_rank"))
    remaining_window = reverse_order.rowsBetween(Window.unboundedPreceding, 0)
    volume = F.sum("source_size").over(global_window) * float(config.volume)
    share = try_divide(
        volume - _exclusive_running_sum("ceiling", exhaustion_order),
        F.sum("weight").over(remaining_window),
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_rank", row_number().over(by_name) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "ceiling", expr(f"if(weight > 0, source_size * {config.max_epochs}, 0)")
        )
        .withColumn("share", share)
        .withColumn(
            "target",
            least("ceiling", col("weight") * F.max("share").over(global_window)),
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("n_blocks", _words_to_blocks(col("source_size"), config))
        .withColumn("full_epochs", expr("quota div greatest(source_size, 1)"))
        .withColumn(
            "last_draws",
            _words_to_blocks(expr("quota - full_epochs * source_size"), config),
        )
        .withColumn("n_draws", expr("full_epochs * n_blocks + last_draws"))
        .withColumn("draws_before", _exclusive_running_sum("n_draws", by_name))
        .withColumn("all_draws", F.sum("n_draws").over(global_window))
        .drop("ceiling", "share", "full_epochs", "last_draws")
    )


def _assign_blocks(
    sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each document's ``start`` in its shuffled source, one row per overlapping ``block``."""
    ranks = sources.select("source", "source_rank")
    ranked = join_spread(sizes.where("size > 0"), ranks, ["source"], match_nulls=True)
    block_range = f"sequence(start div {config.block_words}, (start + size - 1) div {config.block_words})"
    return _with_start_offsets(ranked, config).selectExpr(
        "source_rank", "doc_id", "size", "start", f"explode({block_range}) AS block"
    )


def _round_to_whole_docs(partial_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return IDs of partial documents whose full sizes approximate their source's total ``part``.

    A document is assigned to the block containing its midpoint, which avoids length bias. The
    shortest documents absorb any surplus or shortfall: those with a sampled midpoint are ordered
    longest first, followed by the rest shortest first, and selected until the total is reached.
    """
    tier = expr("if(middles > whole, -1, 1) * (1 + floor(log2(size)))")
    ordered_docs = _with_start_offsets(
        partial_docs.withColumn("tier", tier), config, "tier"
    )
    word_budgets = partial_docs.groupBy("source_rank").agg(F.sum("part").alias("owed"))
    within_budget = "2 * start + size <= 2 * owed"
    return join_spread(
        ordered_docs, word_budgets, ["source_rank"], condition=within_budget
    ).select("doc_id")


def _with_start_offsets(
    docs: DataFrame, config: MixConfig, *sort_cols: str
) -> DataFrame:
    """Add each document's ``start`` offset in its source, ordered by ``sort_cols`` then by hash.

    The running sum is computed per hash range, so no single task sorts an entire source.
    """
    bits = (32 * shuffle_partitions(docs.sparkSession)).bit_length()
    shuffle_key = xxhash64(lit(config.seed), "doc_id")
    shuffled = docs.withColumns(
        {"lot": shuffle_key, "stratum": shiftright(shuffle_key, 64 - bits)}
    )
    stratum_keys = ["source_rank", *sort_cols, "stratum"]
    stratum_offset = _exclusive_running_sum(
        "words", Window.partitionBy("source_rank").orderBy(*sort_cols, "stratum")
    )
    stratum_sizes = shuffled.groupBy(*stratum_keys).agg(F.sum("size").alias("words"))
    local_offset = _exclusive_running_sum(
        "size", Window.partitionBy(*stratum_keys).orderBy("lot", "doc_id")
    )
    with_offsets = shuffled.join(
        stratum_sizes.withColumn("earlier", stratum_offset), stratum_keys
    )
    return with_offsets.withColumn("start", col("earlier") + local_offset)


def _shard_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Randomly assign all draws to shards and return the slot ``count`` per source and shard."""
    batch_starts = expr(f"explode(sequence(0, n_draws - 1, {_DRAWS_PER_ROW})) AS first")
    draws = expr(
        f"explode(sequence(first, least(first + {_DRAWS_PER_ROW}, n_draws) - 1))"
    )
    position = permute_index(
        expr("draws_before + draw"), col("all_draws"), lit(config.seed)
    )
    return (
        sources.where("n_draws > 0")
        .select("source_rank", "n_draws", "draws_before", "all_draws", batch_starts)
        .repartition(shuffle_partitions(sources.sparkSession), "source_rank", "first")
        .withColumn("draw", draws)
        .withColumn("place", position)
        .groupBy("source_rank", expr(f"place div {config.shard_blocks} AS shard"))
        .count()
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign each slot a source, ``epoch``, ``block`` and number of words to read from the block.

    A source's last block may be partial, so it comes last in every epoch. The source's final draw
    is truncated to its quota.
    """
    seed = lit(config.seed)
    by_shard = Window.partitionBy("shard")
    by_source = Window.partitionBy("source_rank").orderBy("shard")
    draw_index = col("turn")
    last_block = col("n_blocks") - 1
    sampled_block = permute_index(
        draw_index, last_block, seed, col("source_rank"), col("epoch")
    )
    slot = permute_index(expr("first_slot + nth"), col("n_slots"), seed, col("shard"))
    remaining_quota = expr(f"quota - epoch * source_size - turn * {config.block_words}")
    return (
        join_spread(counts, sources, ["source_rank"])
        .withColumn("first_draw", _exclusive_running_sum("count", by_source))
        .repartition(shuffle_partitions(counts.sparkSession), "shard")
        .withColumn(
            "first_slot",
            _exclusive_running_sum("count", by_shard.orderBy("source_rank")),
        )
        .withColumn("n_slots", F.sum("count").over(by_shard))
        .withColumn("nth", expr("explode(sequence(0, count - 1))"))
        .withColumn("epoch", expr("(first_draw + nth) div n_blocks"))
        .withColumn("turn", expr("(first_draw + nth) % n_blocks"))
        .select(
            *("source_rank", "epoch", "shard", slot.alias("slot")),
            when(draw_index < last_block, sampled_block)
            .otherwise(last_block)
            .alias("block"),
            least(remaining_quota, lit(config.block_words)).alias("slot_words"),
        )
    )


def _words_to_blocks(words: Column, config: MixConfig) -> Column:
    return call_function("div", words + config.block_words - 1, lit(config.block_words))


def _exclusive_running_sum(column: str, order: WindowSpec) -> Column:
    return F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )
