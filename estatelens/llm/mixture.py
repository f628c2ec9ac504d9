"""Mix sources to target weights from fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks. Each output
shard draws from the multinomial distribution of the sources' shares how many of
its slots each source fills. Slots that a source has drawn beyond its target go to
sources that have drawn too few. A source's slots are numbered through all shards
and mapped to its blocks by a pseudorandom permutation of their indices, a new
one each time all blocks have been taken; slots and blocks join on the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.staging import staged

#: Words in a block, slots of an output shard, and how often a word may be taken.
BLOCK, SLOTS, MAX_REPEATS = 64, 4096, 3
#: Seed of the draws, and cells of equal width in which a drawn number finds its source.
SEED, CELLS = 17, 1024
WORD = r"[^\x20\x09-\x0D]+"
#: Two primes; one of them has no factor in common with a source's number of blocks.
PRIMES = (1000003, 999983)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target of each source, from rows of ``source`` and ``source_size``.

    Sources in the order of their names, null last, weigh 1, 2, 3, 1, ... and
    share all words by weight. None gets more than ``MAX_REPEATS`` times its
    size; what is over goes to the others by weight.
    """
    everything, size = Window.partitionBy(), F.col("source_size")
    by_room = Window.orderBy(size / F.col("weight"), "rank")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum(size).over(everything) - F.coalesce(F.sum(MAX_REPEATS * size).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
            .withColumn("weight", (F.col("rank") - 1) % 3 + 1)
            .withColumn("level", level)
            .withColumn("target", F.least(MAX_REPEATS * size.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .drop("level"))


def lay_out(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Place each row's words in the blocks of its source.

    Takes rows of ``row``, ``source``, ``size`` and a hash ``key``. Returns
    them with ``first`` and ``last`` block and the ``start`` within the first,
    and for each source its number of ``blocks``. A source is cut into as many
    stretches as the square root of its rows, so that no task has to order a
    whole source; the last block of a stretch may be short.
    """
    counts = rows.groupBy("source").agg(F.ceil(F.sqrt(F.count("*"))).alias("stretches"))
    spread = (rows.alias("r").join(F.broadcast(counts.alias("c")), F.col("r.source").eqNullSafe(F.col("c.source")))
              .select("r.*", F.pmod("key", "stretches").alias("stretch")))
    ordered = Window.partitionBy("source", "stretch").orderBy("key", "row")
    placed = spread.withColumn("start", F.sum("size").over(ordered) - F.col("size"))
    stretches = (spread.groupBy("source", "stretch").agg(F.ceil(F.sum("size") / BLOCK).alias("n"))
                 .withColumn("base", F.sum("n").over(Window.partitionBy("source").orderBy("stretch")) - F.col("n")))
    blocks = stretches.groupBy("source").agg(F.sum("n").alias("blocks"))
    at = lambda word: (F.col("s.base") + F.floor(word / BLOCK)).cast("bigint")
    rows = (placed.where("size > 0").alias("p")
            .join(F.broadcast(stretches.alias("s")), F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.stretch") == F.col("s.stretch")))
            .select("p.row", "p.source", "p.size", at(F.col("start")).alias("first"),
                    at(F.col("start") + F.col("size") - 1).alias("last"), (F.col("start") % BLOCK).alias("start")))
    return rows, blocks


def draw_counts(sources: DataFrame) -> DataFrame:
    """How many slots of each ``shard`` each ``source`` fills, as ``n``: a multinomial draw.

    Takes rows of ``source``, ``rank`` and ``wanted`` slots. Each slot draws a
    number that depends on the seed and the slot only.
    """
    total = sources.agg(F.sum("wanted")).first()[0] or 0
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    shares = (sources.where("wanted > 0").withColumn("from", F.coalesce(F.sum("wanted").over(before), F.lit(0)) / F.lit(total or 1))
              .withColumn("upto", F.coalesce(F.lead("from").over(Window.orderBy("rank")), F.lit(1.0)))
              .select("source", "from", "upto", F.explode(F.sequence(F.floor(F.col("from") * CELLS), F.floor(F.col("upto") * CELLS))).alias("cell")))
    drawn = sources.sparkSession.range(total).select(
        F.floor(F.col("id") / SLOTS).alias("shard"), (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "id"), 11) / 2.0**53).alias("drawn"))
    return (drawn.withColumn("cell", F.floor(F.col("drawn") * CELLS)).join(F.broadcast(shares), "cell")
            .where("drawn >= from and drawn < upto").groupBy("shard", "source").agg(F.count("*").alias("n")))


def draw_slots(sources: DataFrame) -> DataFrame:
    """One row for each output slot: ``shard``, ``source`` and ``block``.

    Takes rows of ``source``, ``rank``, ``source_size``, ``target`` and ``blocks``.
    """
    upto = F.round(F.sum(F.col("blocks") * F.col("target") / F.col("source_size")).over(Window.orderBy("rank"))).cast("bigint")
    sources = sources.where("source_size > 0").withColumn("upto", upto).withColumn(
        "wanted", F.least(F.col("upto") - F.coalesce(F.lag("upto").over(Window.orderBy("rank")), F.lit(0)), MAX_REPEATS * F.col("blocks")))
    counts = staged(draw_counts(sources))
    totals = counts.groupBy("source").agg(F.sum("n").alias("drawn"))
    before = lambda n: F.sum(n).over(Window.orderBy("rank")) - F.col(n)
    sources = (sources.alias("s").join(totals.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")), "left")
               .select("s.source", "rank", "blocks", "wanted", F.coalesce("drawn", F.lit(0)).alias("drawn"))
               .withColumn("over", F.greatest(F.col("drawn") - F.col("wanted"), F.lit(0))).withColumn("over_before", before("over"))
               .withColumn("short", F.greatest(F.col("wanted") - F.col("drawn"), F.lit(0))).withColumn("short_before", before("short")))
    number = F.sum("n").over(Window.partitionBy("source").orderBy("shard")) - F.col("n")
    drawn = (counts.withColumn("number", number).alias("c").join(F.broadcast(sources.alias("s")), F.col("c.source").eqNullSafe(F.col("s.source")))
             .select("shard", "s.*", F.explode(F.sequence("number", F.col("number") + F.col("n") - 1)).alias("draw"))
             .withColumn("given", F.expr("draw * over div drawn")))  # so many earlier slots go to others, spread over all shards
    goes = F.expr("(draw + 1) * over div drawn") > F.col("given")
    spare = drawn.where(goes).select("shard", (F.col("over_before") + F.col("given")).alias("number"))
    missing = (sources.where("short > 0").withColumn("draw", F.explode(F.sequence("drawn", F.col("wanted") - 1)))
               .select("source", "blocks", "draw", (F.col("short_before") + F.col("draw") - F.col("drawn")).alias("number")))
    slots = (drawn.where(~goes).select("shard", "source", "blocks", (F.col("draw") - F.col("given")).alias("draw"))
             .unionByName(spare.join(missing, "number").select("shard", "source", "blocks", "draw")))
    step = F.when(F.col("blocks") % PRIMES[0] == 0, PRIMES[1]).otherwise(PRIMES[0])
    turned = F.pmod(F.xxhash64("source", F.floor(F.col("draw") / F.col("blocks"))), F.col("blocks"))
    return slots.select("shard", "source", ((F.col("draw") % F.col("blocks") * step + turned) % F.col("blocks")).alias("block"))


def mix_sources(docs: DataFrame, text: str, source: str, keep: list[str]) -> DataFrame:
    """What the mix takes of each row of ``docs``.

    Returns the columns ``keep`` in the struct ``document``, and ``size``,
    ``source_size``, ``target`` and ``taken``, all in words. A row of null or
    empty text has size 0 and gives nothing. Rows may repeat; each counts by
    itself. The same rows give the same mix. Only tables of sources are
    broadcast, none that grows with the rows.
    """
    words = word_count(docs[text])
    rows = staged(docs.select(F.struct(*keep).alias("document"), docs[source].cast("string").alias("source"), words.alias("size"),
                              F.xxhash64(*keep, docs[text]).alias("key"), F.monotonically_increasing_id().alias("row")))
    placed, blocks = lay_out(rows.select("row", "source", "size", "key"))
    sizes = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = staged(sizes.alias("t").join(blocks.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")), "left")
                     .select("t.*", F.coalesce("b.blocks", F.lit(0)).alias("blocks")))
    times = draw_slots(sources).groupBy("source", "block").agg(F.count("*").alias("times"))
    pieces = placed.withColumn("block", F.explode(F.sequence("first", "last")))
    begins = F.greatest(F.lit(0), (F.col("block") - F.col("first")) * BLOCK - F.col("start"))
    ends = F.least("size", (F.col("block") - F.col("first") + 1) * BLOCK - F.col("start"))
    taken = (pieces.withColumn("words", ends - begins).alias("p")
             .join(times.alias("t").hint("merge"), F.col("p.source").eqNullSafe(F.col("t.source")) & (F.col("p.block") == F.col("t.block")))
             .groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken")))
    return (rows.join(taken.hint("merge"), "row", "left").alias("r")
            .join(F.broadcast(sources.alias("s")), F.col("r.source").eqNullSafe(F.col("s.source")))
            .select("document", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "key"))
