"""Mixing sources to target weights by a low-discrepancy schedule.

Every source gets a target number of words from its weight. Its documents are
shuffled by hash, laid end to end and cut into blocks of equal word count. A
schedule of slots is then drawn from the van der Corput sequence: point i is i
with its bits reversed, mapped through the cumulative weights, so any stretch
of the schedule holds the sources in their target shares. The slots of a
source are ranked; rank r plays block r modulo the number of blocks, and the
last slot plays only what is missing to the target.

Long sources are summed in many hash buckets, so no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepaidlens.llm.corpus import count_words, read_documents

WEIGHT_CYCLE = (5, 2, 1)
MAX_REPEATS = 3
SLOTS = 4096
ROWS_PER_BUCKET = 2_000


def source_targets(sizes: DataFrame, weight_cycle: tuple[int, ...] = WEIGHT_CYCLE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source; ``sizes`` has (source, source_size).

    Sources in ascending code-point order, null last, take the weights of the
    cycle in turn. The sum of all sizes is shared by weight; a target stops at
    ``max_repeats`` times its source's size and the excess is shared again by
    weight. Sorted by size per weight, the capped sources come first, so one
    running sum finds the final share per unit of weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weight_cycle])
    s = (sizes.withColumn("weight", F.get(cycle, place % len(weight_cycle)))
         .withColumn("_cap", F.col("source_size").cast("double") * max_repeats))
    w = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    s = (s.withColumn("_total", F.sum("source_size").over(everything).cast("double"))
         .withColumn("_rate", (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                     / F.sum("weight").over(after))
         .withColumn("_free", F.col("_cap") > F.col("_rate") * F.col("weight")))
    # The first source that is not capped fixes the share of all that follow.
    share = F.min(F.when(F.col("_free"), F.struct(F.col("_cap") / F.col("weight"), F.col("_rate").alias("r")))
                  ).over(everything)["r"]
    return s.withColumn("_share", share).select(
        "source", "source_size", "weight",
        F.coalesce(F.least(F.col("_cap"), F.col("_share") * F.col("weight")), F.col("_cap")).alias("target"))


def reversed_bits(value: Column, bits: int) -> Column:
    """``value`` with its lowest ``bits`` bits in reverse order."""
    return F.conv(F.reverse(F.lpad(F.bin(value), bits, "0")), 2, 10).cast("long")


def schedule(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The mix as rows (slot, source, block, block_start, used).

    ``slot`` orders the mix. A slot plays the first ``used`` words of a block
    that starts ``block_start`` words into its shuffled source. The number of
    slots is about ``slots`` plus two per source, whatever the input's size.
    """
    t = (targets.withColumn("_quota", F.round("target").cast("long"))
         .withColumn("_sum", F.sum("source_size").over(Window.partitionBy()))
         .where((F.col("source_size") > 0) & (F.col("_quota") > 0))
         .withColumn("blocks", F.greatest(F.lit(1), F.least(
             F.col("source_size"), F.ceil(F.col("source_size") * F.lit(float(slots)) / F.col("_sum"))))
             .cast("long"))
         .withColumn("_need", (F.ceil(F.col("_quota") * F.col("blocks") / F.col("source_size")) + 1)
                     .cast("long")))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    t = (t.withColumn("_all", F.sum("_need").over(Window.partitionBy()))
         .withColumn("_bits", F.ceil(F.log2(F.col("_all").cast("double") + 1)).cast("int"))
         .withColumn("_points", F.expr("shiftleft(1L, _bits)"))
         .withColumn("_to", F.sum("_need").over(order))
         .withColumn("_lo", F.expr("(_to - _need) * _points div _all"))
         .withColumn("_hi", F.expr("_to * _points div _all")))
    # Reversing bits is its own inverse: the points of a source's interval give its slots.
    point = F.explode(F.sequence(F.col("_lo"), F.col("_hi") - 1))
    played = (t.withColumn("_x", point)
              .withColumn("slot", F.expr("cast(conv(reverse(lpad(bin(_x), _bits, '0')), 2, 10) as bigint)"))
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy("source").orderBy("slot")).cast("long") - 1)
              .withColumn("block", F.col("_rank") % F.col("blocks"))
              .withColumn("block_start", F.expr("block * source_size div blocks"))
              .withColumn("_length", F.expr("(block + 1) * source_size div blocks") - F.col("block_start"))
              .withColumn("used", F.least("_length", F.col("_quota") - F.col("block_start")
                                          - F.expr("_rank div blocks") * F.col("source_size"))))
    return played.where("used > 0").select("slot", "source", "source_size", "blocks", "block",
                                           "block_start", "used")


def _block_uses(slots: DataFrame) -> DataFrame:
    """Per source, its blocks in order with the words played before each and the
    length of every play: at most as many entries as the schedule has slots."""
    per_block = (slots.groupBy("source", "source_size", "blocks", "block", "block_start")
                 .agg(F.collect_list("used").alias("plays"), F.sum("used").alias("_sum")))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    listed = per_block.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    return listed.groupBy("source", "blocks").agg(F.sort_array(F.collect_list(F.struct(
        "block", F.col("block_start").alias("start"), F.col("_before").alias("before"), "plays"))).alias("uses"))


def mix(docs: DataFrame, weight_cycle: tuple[int, ...] = WEIGHT_CYCLE,
        max_repeats: int = MAX_REPEATS, slots: int = SLOTS) -> DataFrame:
    """Every row of ``docs`` with what the mix takes of it.

    Adds ``_size`` (words), ``_source_size``, ``_target`` (of its source) and
    ``_taken`` (words taken, repeats counted). ``docs`` needs doc_id, text and
    source; other columns pass through. Texts without words have size 0 and
    are not taken. Null sources form one source. Repeated rows are laid end to
    end like any others. The result depends only on the rows, not on their order.
    """
    sized = docs.withColumn("_size", count_words(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("_n"))
    rows = sizes.agg(F.max("_n")).first()[0] or 0
    buckets = rows // ROWS_PER_BUCKET + 1

    targets = source_targets(sizes.drop("_n"), weight_cycle, max_repeats)
    uses = _block_uses(schedule(targets, slots))
    plan = (targets.alias("t").join(uses.alias("u"), F.col("t.source").eqNullSafe(F.col("u.source")), "left")
            .select(F.col("t.source").alias("_source"), F.col("source_size").alias("_source_size"),
                    F.col("target").alias("_target"), F.col("blocks").alias("_blocks"), F.col("uses").alias("_uses")))

    # Position in the shuffled source: a running sum inside each bucket plus the buckets before it.
    keyed = (sized.withColumn("_h", F.xxhash64("doc_id", "text"))
             .withColumn("_bucket", F.pmod("_h", F.lit(buckets)).cast("int")))
    per_bucket = keyed.groupBy("source", "_bucket").agg(F.sum("_size").alias("_s"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_bucket.withColumn("_offset", F.coalesce(F.sum("_s").over(earlier), F.lit(0)))
               .select(F.col("source").alias("_src"), F.col("_bucket").alias("_b"), "_offset"))

    inside = (Window.partitionBy("source", "_bucket").orderBy("_h", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The plan has one row per source: joined by itself, it isn't repeated for every bucket.
    placed = (keyed.withColumn("_end", F.sum("_size").over(inside))
              .join(offsets, F.col("source").eqNullSafe(F.col("_src")) & (F.col("_bucket") == F.col("_b")))
              .join(plan, F.col("source").eqNullSafe(F.col("_source"))))

    def played_before(x: Column) -> Column:
        """Words the mix plays from the first ``x`` words of the source."""
        block = F.least(F.expr("0L") + F.floor(((x + 1) * F.col("_blocks") - 1) / F.col("_source_size")),
                        F.size("_uses") - 1)
        use = F.get(F.col("_uses"), block.cast("int"))
        return F.coalesce(use["before"] + F.aggregate(
            use["plays"], F.lit(0).cast("long"), lambda acc, p: acc + F.least(p, x - use["start"])), F.lit(0))

    end = F.col("_offset") + F.col("_end")
    taken = F.when(F.col("_size") > 0, played_before(end) - played_before(end - F.col("_size")))
    return placed.select(*docs.columns, "_size", "_source_size", "_target",
                         F.coalesce(taken, F.lit(0)).cast("long").alias("_taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it.

    A text is repeated as a whole, rounded to the nearest number of copies, so
    at most the texts at the edge of a source's target differ from the exact mix.
    """
    copies = F.round(F.col("_taken") / F.greatest(F.col("_size"), F.lit(1))).cast("int")
    return (mix(docs, **options).withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "source")
    return mix(docs).select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                            F.col("_target").alias("target"), F.col("_taken").alias("taken"))
