"""Mix sources to target weights by Sainte-Lague apportionment of equal word blocks.

Each source gets a share of the mix by its weight, up to `max_repeats` times its own size; what a
full source cannot take is shared again among the others. A source is cut into shards of about
`shard_rows` documents, so a source with a third of the corpus spreads over many tasks.

The mix has a fixed number of blocks of `block_words` words. They go one by one to the shard with
the highest quotient weight / (2 s + 1), s being the blocks it has. Blocks that a shard gets at any
outcome are counted at once; only the last few, about two per shard, are ranked by quotient.

A shard with more blocks than one pass over its words holds gives whole passes first. The rest are
drawn at even steps from a seeded start, over its documents in seeded order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .tables import written

WORD = r"[^\x20\x09-\x0D]+"


def in_order(values: DataFrame, column: str) -> DataFrame:
    """`values` with `position` (from 0) by `column` ascending, nulls last, without one big task."""
    ranged = written(values.repartitionByRange(F.col(column).asc_nulls_last())
                     .sortWithinPartitions(F.col(column).asc_nulls_last())
                     .select("*", F.spark_partition_id().alias("_part"),
                             F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")),
                     "ordered")
    # One row per range partition: their number is a setting, not a matter of the data.
    sizes = ranged.groupBy("_part").count()
    offsets = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count"))
                           .alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_part").select(
        *values.columns, (F.col("_offset") + F.col("_at")).alias("position"))


def with_targets(sources: DataFrame, size: float, max_repeats: float) -> DataFrame:
    """`sources` (source_size, weight, ...) with `target` words of a mix of `size` words.

    Targets are in proportion to the weights; one that would pass max_repeats times its source's
    size stops there, and the rest is shared again by weight until none is above.
    """
    full, open_ = F.col("source_size") * max_repeats, F.col("weight")
    per_weight = 0.0
    while True:
        capped = full <= open_ * F.lit(per_weight)
        left = sources.agg(F.sum(F.when(capped, full).otherwise(0.0)),
                           F.sum(F.when(capped, 0.0).otherwise(open_))).first()
        if not left[1] or (size - left[0]) / left[1] <= per_weight:
            break
        per_weight = (size - left[0]) / left[1]
    level = float("inf") if left and left[1] == 0 else per_weight
    return sources.withColumn("target", F.when(full <= open_ * F.lit(level), full)
                              .otherwise(open_ * F.lit(level)).cast("double"))


def apportioned(parties: DataFrame, blocks: int) -> DataFrame:
    """(party, blocks) of `parties` (party, weight > 0): `blocks` handed out by highest quotients.

    Equal quotients go to the smaller party first. Parties are distinct.
    """
    total, n = parties.agg(F.sum("weight"), F.count("*")).first()
    if not n or not blocks:
        return parties.select("party", F.lit(0).cast("bigint").alias("blocks"))

    def above(quotient):
        return F.floor((F.col("weight") / F.lit(quotient) + 1) / 2)

    # Rounding moves a party by half a block at most: above the first quotient no more than all blocks
    # are taken, above the second no fewer.
    sure = above(total / (2 * blocks - n) * (1 + 1e-9)) if 2 * blocks > n else F.lit(0).cast("bigint")
    parties = written(parties.select("party", "weight", sure.alias("sure"),
                                     above(total / (2 * blocks + n) * (1 - 1e-9)).alias("most")), "sure-blocks")
    left = blocks - parties.agg(F.sum("sure")).first()[0]
    contested = parties.select("party", "weight", F.explode(F.sequence("sure", "most")).alias("held"))
    ranked = in_order(contested.select("party", F.struct(-F.col("weight") / (2 * F.col("held") + 1), "party", "held")
                                       .alias("quotient")), "quotient")
    won = ranked.filter(F.col("position") < left).select("party", F.lit(1).cast("bigint"))
    return (parties.select("party", F.col("sure").alias("blocks")).union(won)
            .groupBy("party").agg(F.sum("blocks").alias("blocks")))


def with_draw(shards: DataFrame, block_words: int, max_repeats: int, seed: int) -> DataFrame:
    """`shards` (party, shard_size, blocks) with what `words_drawn` needs to draw their blocks."""
    size = F.greatest("shard_size", F.lit(1))
    shards = shards.withColumn("blocks", F.least("blocks", F.floor(max_repeats * F.col("shard_size") / block_words)))
    shards = shards.withColumn("_end", (F.floor(F.col("blocks") * block_words / size) + 1) * F.col("shard_size"))
    shards = shards.withColumn("_whole", F.floor((F.col("_end") - F.col("shard_size")) / block_words))
    shards = shards.withColumn("_drawn", F.col("blocks") - F.col("_whole"))
    shards = shards.withColumn("_among", F.greatest(F.lit(1), F.ceil(F.col("_end") / block_words) - F.col("_whole")))
    # From this range of starts the last block, which may be short, is never drawn.
    start = F.col("_drawn") + F.pmod(F.xxhash64(F.lit(seed), "party"), F.greatest(F.lit(1), F.col("_among") - F.col("_drawn")))
    return shards.withColumn("_start", start)


def words_drawn(first, block_words: int):
    """How many of the first `first` words of a shard, repeated end to end, lie in its blocks."""
    whole = F.col("_whole") * block_words
    rest = F.greatest(F.lit(0), F.least(first, F.col("_end")) - whole)

    def drawn(blocks):
        return F.floor((blocks * F.col("_drawn") + F.col("_start")).cast("decimal(38,0)") / F.col("_among"))

    full = F.floor(rest / block_words)
    return F.least(first, whole) + block_words * drawn(full) + (rest - full * block_words) * (drawn(full + 1) - drawn(full))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
        max_repeats: int = 2, block_words: int = 8, shard_rows: int = 100_000,
        seed: int = 42) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every row of `docs`.

    `weights` repeat over the sources in code-point order, a null source being the last; the mix
    has `share` times all words. `taken` counts the words of the document that the mix holds,
    repeats included: never over max_repeats times its size, the same at every run. Null and
    empty texts have size 0 and nothing taken. Repeated rows are documents of their own.
    """
    sized = written(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                .cast("bigint").alias("size")), "sizes")
    sources = in_order(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                   F.count("*").alias("source_rows")), "source")
    table = F.array(*[F.lit(float(w)) for w in weights])
    sources = written(sources.withColumn(
        "weight", F.element_at(table, (F.col("position") % len(weights) + 1).cast("int"))), "sources")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    targets = written(with_targets(sources, share * total, max_repeats).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.ceil(F.col("source_rows") / shard_rows).alias("_shards")), "targets")

    shard = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("_shards"))
    rows = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select(*sized.columns, "source_size", "target", F.struct("source", shard.alias("shard")).alias("party")))
    shards = written(rows.groupBy("party", "source_size", "target").agg(F.sum("size").alias("shard_size"))
                     .filter(F.col("shard_size") > 0)
                     .select("party", "shard_size", (F.col("target") * F.col("shard_size") / F.col("source_size")).alias("weight")),
                     "shards").filter(F.col("weight") > 0)
    words = shards.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    blocks = apportioned(shards.select("party", "weight"), round(words / block_words))
    draws = written(with_draw(shards.join(blocks, "party"), block_words, max_repeats, seed + 2)
                    .withColumnRenamed("party", "_party").drop("weight"), "draws")

    before = F.sum("size").over(Window.partitionBy("party").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rows = rows.withColumn("_before", before).join(draws, F.col("party").eqNullSafe(F.col("_party")), "left")
    taken = F.lit(0)
    for turn in range(max_repeats):
        at = turn * F.col("shard_size") + F.col("_before")
        taken += words_drawn(at + F.col("size"), block_words) - words_drawn(at, block_words)
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       F.coalesce(taken, F.lit(0)).cast("bigint").alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix with `words_taken`, how many of their words it holds.

    A document that the mix takes twice has up to twice its own words. doc_id must be unique.
    """
    taken = mix(docs).filter(F.col("taken") > 0).select(F.col("doc_id").alias("_taken"), F.col("taken").alias("words_taken"))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken"))).drop("_taken")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of all words, weighted 5, 2, 1 by source, takes of each document."""
    return mix(read_table(spark, folder, "documents")).drop("source")
