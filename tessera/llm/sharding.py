"""Consistent hashing with bounded loads: spread rows over shards that end up equally full.

Every shard owns many points of a ring (virtual nodes) and takes the rows whose
hash falls in the arc before each point.  A shard that is full passes the rest
of its rows clockwise to the next shards that have room.  Only those rows leave
their home, and no shard exceeds its share.

The ring has a fixed number of cells.  Loads are summed per cell on the cluster,
the overflow is settled on these totals, and rows find their shard by their place
in the arc; so the planning does not grow with the data and no task holds more
than the rows of one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import let
from tessera.operators.ranking import with_running_total
from tessera.session import checkpointed

CELLS = 1 << 16
PIECES = "array<struct<arc:int,shard:int,start:bigint,end:bigint>>"


def ring(spark: SparkSession, shards: int, nodes_per_shard: int) -> DataFrame:
    """The ring's cells: ``cell``, the arc it lies in and the shard that owns the arc."""
    nodes = spark.range(shards * nodes_per_shard).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.col("id").alias("_node"),
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(CELLS)).alias("_point"))
    clockwise = Window.partitionBy(F.lit(0)).orderBy("_point", "_node")
    arcs = nodes.select("shard", "_point", (F.row_number().over(clockwise) - 1).alias("arc"),
                        F.lag("_point", 1, -1).over(clockwise).alias("_before"))
    # The cells after the last point belong to the first arc: the ring is closed.
    last = F.max("_point").over(Window.partitionBy(F.lit(0)))
    cells = F.when(F.col("_point") > F.col("_before"), F.sequence(F.col("_before") + 1, F.col("_point"))).otherwise(F.array())
    rest = F.when((F.col("arc") == 0) & (F.col("_last") < CELLS - 1), F.sequence(F.col("_last") + 1, F.lit(CELLS - 1))).otherwise(F.array())
    return (arcs.withColumn("_last", last)
            .select("arc", "shard", F.explode(F.concat(cells, rest)).alias("cell")))


def _settle_overflow(waiting: Column, owners: Column, room: Column) -> Column:
    """Pieces of arcs placed on shards with room, each arc going clockwise from its own place."""
    def place(state: Column, arc: Column) -> Column:
        clockwise = F.array_distinct(F.slice(F.concat(owners, owners), arc["arc"] + 1, F.size(owners)))

        def offer(inner: Column, shard: Column) -> Column:
            taken = F.least(F.get(inner["room"], shard), arc["end"] - inner["at"])
            return F.when(taken <= 0, inner).otherwise(F.struct(
                F.transform(inner["room"], lambda free, i: free - F.when(i == shard, taken).otherwise(0)).alias("room"),
                F.concat(inner["placed"], F.array(F.struct(
                    arc["arc"].alias("arc"), shard.alias("shard"), inner["at"].alias("start"),
                    (inner["at"] + taken).alias("end")))).alias("placed"),
                (inner["at"] + taken).alias("at")))

        begin = F.struct(state["room"].alias("room"), state["placed"].alias("placed"), arc["start"].alias("at"))
        return F.aggregate(clockwise, begin, offer)

    empty = F.struct(room.alias("room"), F.array().cast(PIECES).alias("placed"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(waiting, empty, place, lambda state: state["placed"])


def plan_shards(loads: DataFrame, cells: DataFrame, shards: int) -> DataFrame:
    """Which piece of each arc's load goes to which shard: ``arc``, ``shard``, ``start``, ``end``.

    ``loads`` has a load per cell.  Shards get equal shares, those with the
    lowest numbers one more where the total doesn't divide evenly.
    """
    arcs = (cells.join(loads, "cell", "left").groupBy("arc", "shard")
            .agg(F.coalesce(F.sum("load"), F.lit(0)).alias("load")))
    everything = Window.partitionBy(F.lit(0))
    own = Window.partitionBy("shard").orderBy("arc")
    total = F.sum("load").over(everything)
    share = F.floor(total / shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)
    before = F.coalesce(F.sum("load").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stays = F.greatest(F.lit(0), F.least("load", F.col("_share") - F.col("_before")))
    arcs = (arcs.withColumns({"_share": share.cast("long"), "_before": before})
            .withColumn("_stays", stays.cast("long")))
    home = F.struct("arc", "shard", F.lit(0).cast("long").alias("start"), F.col("_stays").alias("end"))
    waiting = F.struct("arc", F.col("_stays").alias("start"), F.col("load").alias("end"))
    state = arcs.agg(
        F.array_sort(F.collect_list(F.struct("arc", "shard"))).alias("owners"),
        F.array_sort(F.collect_list(F.when(F.col("load") > F.col("_stays"), waiting))).alias("waiting"),
        F.collect_list(home).cast(PIECES).alias("home"),
        F.array_sort(F.collect_set(F.struct("shard", "_share"))).alias("shares"))
    used = lambda s: F.aggregate(F.filter("home", lambda h: h["shard"] == s["shard"]), F.lit(0).cast("long"),
                                 lambda total, h: total + h["end"])
    state = state.select("waiting", "home", F.transform("owners", lambda x: x["shard"]).alias("owners"),
                         F.transform("shares", lambda s: s["_share"] - used(s)).alias("room"))
    placed = let(F.struct("owners", "room"), lambda s: _settle_overflow(F.col("waiting"), s["owners"], s["room"]))
    return (state.select(F.inline(F.concat("home", placed))).where("end > start"))


def shard_rows(rows: DataFrame, key: str, shards: int, load: Column | None = None,
               nodes_per_shard: int = 64) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (the row's place in its shard, without gaps from 0).

    ``load`` is a whole number per row; without it every row counts as one, and
    then shard sizes differ by one row at most.  With other loads a shard exceeds
    its share by less than a row for each piece of an arc that it takes.

    Rows with equal keys share a place on the ring, null keys too, and may be
    split between neighbouring shards when one is full; a frequent key is no
    problem.  Null loads count as 0.  Input columns named ``shard`` or ``slot`` are
    replaced.  The rows are checkpointed once with all their columns, so pass only
    those that are needed.
    """
    spark = rows.sparkSession
    cells = ring(spark, shards, nodes_per_shard)
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(*columns, F.xxhash64(F.lit("row"), key).alias("_hash"),
                         F.coalesce(load if load is not None else F.lit(1), F.lit(0)).cast("long").alias("_load"))
    placed = checkpointed(placed.withColumn("cell", F.pmod("_hash", F.lit(CELLS))))
    loads = placed.groupBy("cell").agg(F.sum("_load").alias("load"))
    pieces = plan_shards(loads, cells, shards)
    # One row per cell, and at most two pieces per virtual node and one per shard: both have a fixed bound.
    placed = placed.join(F.broadcast(cells.withColumnRenamed("shard", "_owner")), "cell")
    # Rows that tie in this order are interchangeable: they have the same load.
    placed = with_running_total(placed, ["arc"], "cell", ["_hash", "_load"], F.col("_load"), "_at")
    pieces = F.broadcast(pieces.withColumnRenamed("arc", "_arc"))
    inside = (F.col("arc") == F.col("_arc")) & (F.col("_at") >= F.col("start")) & (F.col("_at") < F.col("end"))
    placed = placed.join(pieces, inside, "left").withColumn("shard", F.coalesce("shard", "_owner"))
    placed = with_running_total(placed, ["shard"], "cell", ["_hash", "_load"], F.lit(1).cast("long"), "slot")
    return placed.select(*columns, "shard", "slot")
