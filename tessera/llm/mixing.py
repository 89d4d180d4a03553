"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equal token count.  Slot ``i`` gets the golden
ratio point ``frac(i * phi)``, which falls into one source's part of the unit
interval; so in every stretch of the mix each source has its share, without
random clumps.  A source's documents are shuffled and laid end to end, repeated
as often as its target needs, and cut into blocks of the slots' size.  Its
``k``-th block goes into its ``k``-th slot.

Documents stay whole: one belongs to the block in which it begins.  Only the last
document that a source contributes may be cut, so that targets are met exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import with_running_total
from tessera.session import checkpointed

GOLDEN = 0.6180339887498949
ROWS_PER_BUCKET = 1000


def source_targets(sizes: DataFrame, share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Tokens to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size`` and ``weight``.
    The mix takes ``share`` times all tokens, split by weight; no source gives more
    than ``most_repeats`` times its size, and what it can't give goes to the others
    by weight.  Adds ``target``.
    """
    cap = most_repeats * F.col("source_size")
    ratio = cap / F.col("weight")
    # Sources reach their cap in the order of this ratio as the level rises.  The level is settled
    # at the first source that stays below its cap.
    rising = Window.partitionBy(F.lit(0)).orderBy("_ratio", "source")
    everything = Window.partitionBy(F.lit(0))
    capped = F.coalesce(F.sum("_cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - capped) / open_weight
    ranked = sizes.withColumns({"_cap": cap, "_ratio": ratio}).withColumn("_level", level)
    settled = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(everything)["_level"]
    target = F.least(F.col("_cap"), F.col("weight") * F.coalesce(settled, F.lit(float("inf"))))
    return ranked.withColumn("target", target).select(*sizes.columns, "target")


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """The slots of the mix: ``slot``, ``number`` of its source and ``turn``, the source's how-many-eth slot it is.

    ``targets`` has ``number`` and ``target`` per source.
    """
    spark = targets.sparkSession
    total, sources = targets.agg(F.sum("target"), F.count("*")).first()
    slots = int((total or 0) // block) + 1
    # Each source owns a part of the unit interval.  A grid of cells turns the search into an equality join.
    grid = max(1, 2 * sources)
    upto = F.sum("target").over(Window.partitionBy(F.lit(0)).orderBy("number")) / F.lit(max(total or 0, 1e-9))
    parts = targets.select("number", (upto - F.col("target") / F.lit(max(total or 0, 1e-9))).alias("low"), upto.alias("high"))
    cells = F.sequence(F.floor(F.col("low") * grid), F.floor(F.col("high") * grid))
    parts = parts.select("number", "low", "high", F.explode(cells).alias("cell"))
    point = F.col("slot") * F.lit(GOLDEN) - F.floor(F.col("slot") * F.lit(GOLDEN))
    points = (spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point)
              .withColumn("cell", F.floor(F.col("point") * grid)))
    owned = (points.join(parts, "cell").where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
             .select("slot", "number", F.floor(F.col("slot") / ROWS_PER_BUCKET).alias("_stretch")))
    return with_running_total(owned, ["number"], "_stretch", ["slot"], F.lit(1).cast("long"), "turn").drop("_stretch")


def mix_sources(docs: DataFrame, size: Column, source: str = "source", weights: Column | None = None,
                share: float = 1.5, most_repeats: float = 2.0, block: int = 2048) -> DataFrame:
    """One row for each use of a document in the mix, with its columns.

    ``size`` is a document's number of tokens.  ``weights`` gives a source's weight
    from ``source`` and its ``rank`` by name (from 0, null last); equal without it.

    Adds ``source_size``, ``target`` (both of the source, in tokens), ``slot`` (the
    place in the mix), ``use`` (0 for the first time the mix takes the document,
    then 1, ...), ``taken`` (its tokens taken by this use) and ``row`` (a number
    that the uses of one input row share).  A document that isn't taken keeps one
    row with ``taken`` 0 and a null ``slot``.

    Null is a source of its own, null sizes count as 0, repeated rows are separate
    documents, and an empty table gives an empty mix.  The shuffle depends on
    nothing but the rows' values, so reruns agree.  Input columns named like added
    ones are replaced.
    """
    added = ("source_size", "target", "slot", "use", "taken", "row")
    columns = [c for c in docs.columns if c not in added]
    sized = docs.withColumn("_size", F.coalesce(size, F.lit(0)).cast("long")).select(*columns, "_size")
    totals = sized.groupBy(F.col(source).alias("source")).agg(F.sum("_size").alias("source_size"), F.count("*").alias("_rows"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    totals = totals.withColumn("rank", F.row_number().over(by_name) - 1)
    totals = totals.withColumn("weight", (weights if weights is not None else F.lit(1)).cast("double"))
    targets = checkpointed(source_targets(totals, share, most_repeats).withColumnRenamed("rank", "number"))

    shuffled = F.xxhash64(F.lit("mix"), *[c for c in columns])
    placed = sized.join(targets.withColumnRenamed("source", "_source"), F.col(source).eqNullSafe(F.col("_source")))
    buckets = F.ceil(F.col("_rows") / ROWS_PER_BUCKET)
    placed = placed.withColumn("_hash", shuffled).withColumn("_bucket", F.pmod("_hash", buckets))
    placed = with_running_total(placed, ["number"], "_bucket", ["_hash"], F.col("_size"), "_start")

    goal = F.round("target").cast("long")
    laps = F.when(F.col("source_size") > 0, F.ceil(goal / F.col("source_size"))).otherwise(0)
    uses = placed.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "use", F.explode(F.sequence(F.lit(0), F.greatest(laps - 1, F.lit(0)).cast("int"))))
    begin = F.col("_start") + F.col("use") * F.col("source_size")
    uses = uses.withColumn("_begin", begin).withColumn(
        "taken", F.greatest(F.lit(0), F.least("_size", goal - F.col("_begin"))).cast("long"))
    uses = uses.where((F.col("taken") > 0) | (F.col("use") == 0))
    uses = uses.withColumn("turn", F.when(F.col("taken") > 0, F.floor(F.col("_begin") / block)))
    slots = schedule(targets.select("number", "target"), block)
    last = F.when(F.col("taken") > 0, F.lit((1 << 62)))
    mixed = uses.join(slots, ["number", "turn"], "left").withColumn("slot", F.coalesce("slot", last))
    return mixed.select(*columns, *added)
