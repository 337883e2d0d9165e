"""Fire events: connected groups of detections close in place and time.

Two detections are linked when their stored latitudes and longitudes differ
by at most ``DEGREES`` and their times by at most ``HOURS``. Space-time cells
of exactly that size are cliques (any two members are linked), and linked
detections always sit in the same or adjacent cells. So the graph is built on
cells, not detections:

1. summarise each cell (count and coordinate/time ranges);
2. for each pair of adjacent cells, the coordinate/time ranges decide whether
   some member pair links: exactly across a shared face, and across edges and
   corners when every pair or no pair links. Open edge neighbours are settled
   by a dominance sweep over their points (no member pairs); only open corner
   neighbours compare their members;
3. connected components of the cell graph, by iterated minimum-label
   propagation with pointer jumping, checkpointed to cut lineage;
4. each detection takes its cell's component, and events are aggregated.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.operators.components import components
from brasa.session import ensure_checkpointing

DEGREES = "0.01"
HOURS = 24

_CELL = ["cx", "cy", "ct"]


def _cells(points: DataFrame, degrees: str, seconds: int) -> DataFrame:
    size = F.lit(degrees).cast("decimal(10,6)")
    t = F.unix_seconds(F.col("data").cast("timestamp"))
    return (points.withColumn("_t", t)
            .withColumn("cx", F.floor(F.col("lat") / size).cast("long"))
            .withColumn("cy", F.floor(F.col("lon") / size).cast("long"))
            .withColumn("ct", F.floor(F.col("_t") / F.lit(seconds)).cast("long")))


def _forward_offsets() -> list[tuple[int, int, int]]:
    """Half of the 26 neighbour offsets: each adjacent pair of cells is seen once."""
    return [o for o in itertools.product((-1, 0, 1), repeat=3) if o > (0, 0, 0)]


def _dim_verdict(delta: Column, a_min: Column, a_max: Column, b_min: Column, b_max: Column, limit: Column):
    """(all linked, none linked) along one dimension for a cell offset ``delta``."""
    all_up, none_up = (b_max - a_min) <= limit, (b_min - a_max) > limit
    all_dn, none_dn = (a_max - b_min) <= limit, (a_min - b_max) > limit
    every = F.when(delta == 1, all_up).when(delta == -1, all_dn).otherwise(F.lit(True))
    none = F.when(delta == 1, none_up).when(delta == -1, none_dn).otherwise(F.lit(False))
    return every, none


def _edge_sweep(unsure: DataFrame, pa: DataFrame, pb: DataFrame, limit: Column, seconds: int) -> DataFrame:
    """Linked cell pairs among neighbours that differ in exactly two dimensions.

    Along a differing dimension with offset d, members a and b link when
    d*a >= d*b - limit; the shared dimension always links. With (u, v) the two
    differing dimensions transformed that way, some pair links when some A
    point dominates some shifted B point. Sorting each pair's points by u
    (descending, A first on ties) and keeping the running maximum of v over A
    points decides it in one pass, without forming member pairs.
    """
    wide = "decimal(20,6)"
    span = {"lat": limit.cast(wide), "lon": limit.cast(wide), "t": F.lit(seconds).cast(wide)}
    delta = {"lat": F.col("dx"), "lon": F.col("dy"), "t": F.col("dt")}

    def coords(prefix: str, shift: bool):
        values = {"lat": F.col(f"{prefix}lat"), "lon": F.col(f"{prefix}lon"), "t": F.col(f"{prefix}t")}
        out = {}
        for dim, x in values.items():
            signed = (delta[dim].cast(wide) * x.cast(wide)).cast(wide)
            out[dim] = (signed - span[dim]).cast(wide) if shift else signed
        # u is the first differing dimension in (lat, lon, t), v the second.
        u = F.when(F.col("dx") != 0, out["lat"]).otherwise(out["lon"])
        v = F.when(F.col("dt") != 0, out["t"]).otherwise(out["lon"])
        return u, v

    ua, va = coords("a", False)
    ub, vb = coords("b", True)
    a_side = unsure.join(pa, ["acx", "acy", "act"]).select("a", "b", ua.alias("u"), va.alias("v"), F.lit(0).alias("kind"))
    b_side = unsure.join(pb, _CELL).select("a", "b", ub.alias("u"), vb.alias("v"), F.lit(1).alias("kind"))
    order = Window.partitionBy("a", "b").orderBy(F.col("u").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.when(F.col("kind") == 0, F.col("v"))).over(order)
    swept = a_side.unionByName(b_side).withColumn("_best", best)
    return (swept.where((F.col("kind") == 1) & (F.col("_best") >= F.col("v"))).select("a", "b").distinct())


def fire_events(table: DataFrame, degrees: str = DEGREES, hours: int = HOURS) -> DataFrame:
    """One row per fire event with its first member, time span, size and extent."""
    seconds = hours * 3600
    ensure_checkpointing(table.sparkSession)
    limit = F.lit(degrees).cast("decimal(10,6)")
    # Read four times below; a reliable checkpoint computes it once and cuts the lineage.
    pts = _cells(table.select("lat", "lon", "data"), degrees, seconds).checkpoint()
    cell_id = F.struct(*_CELL)
    summary = pts.groupBy(*_CELL).agg(
        F.min("lat").alias("lat0"), F.max("lat").alias("lat1"), F.min("lon").alias("lon0"), F.max("lon").alias("lon1"),
        F.min("_t").alias("t0"), F.max("_t").alias("t1")).withColumn("node", cell_id)

    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"), F.lit(k).alias("dt"))
                        for i, j, k in _forward_offsets()])
    a = summary.select(*[F.col(c).alias(f"a_{c}") for c in summary.columns], F.explode(offsets).alias("o"))
    a = a.select("*", (F.col("a_cx") + F.col("o.dx")).alias("cx"), (F.col("a_cy") + F.col("o.dy")).alias("cy"),
                 (F.col("a_ct") + F.col("o.dt")).alias("ct"))
    pairs = a.join(summary.select(*[F.col(c).alias(c if c in _CELL else f"b_{c}") for c in summary.columns]), _CELL)
    e_lat, n_lat = _dim_verdict(F.col("o.dx"), F.col("a_lat0"), F.col("a_lat1"), F.col("b_lat0"), F.col("b_lat1"), limit)
    e_lon, n_lon = _dim_verdict(F.col("o.dy"), F.col("a_lon0"), F.col("a_lon1"), F.col("b_lon0"), F.col("b_lon1"), limit)
    e_t, n_t = _dim_verdict(F.col("o.dt"), F.col("a_t0"), F.col("a_t1"), F.col("b_t0"), F.col("b_t1"), F.lit(seconds))
    # Cells are cliques, so one linked pair joins two cells. Across a face (one
    # dimension differs) the other dimensions always link, and the closest
    # extremes decide exactly; otherwise the ranges decide when every pair or
    # no pair links.
    face = (F.abs(F.col("o.dx")) + F.abs(F.col("o.dy")) + F.abs(F.col("o.dt"))) == 1
    none = n_lat | n_lon | n_t
    pairs = pairs.withColumn("_every", (e_lat & e_lon & e_t) | (face & ~none)).withColumn("_none", none)
    certain = pairs.where(F.col("_every")).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    unsure = pairs.where(~F.col("_every") & ~F.col("_none")).select(
        F.col("a_node").alias("a"), F.col("b_node").alias("b"), "cx", "cy", "ct",
        F.col("a_cx").alias("acx"), F.col("a_cy").alias("acy"), F.col("a_ct").alias("act"),
        F.col("o.dx").alias("dx"), F.col("o.dy").alias("dy"), F.col("o.dt").alias("dt"))
    corner = (F.col("dx") != 0) & (F.col("dy") != 0) & (F.col("dt") != 0)
    pa = pts.select(F.col("cx").alias("acx"), F.col("cy").alias("acy"), F.col("ct").alias("act"),
                    F.col("lat").alias("alat"), F.col("lon").alias("alon"), F.col("_t").alias("at"))
    pb = pts.select(*_CELL, F.col("lat").alias("blat"), F.col("lon").alias("blon"), F.col("_t").alias("bt"))

    swept = _edge_sweep(unsure.where(~corner), pa, pb, limit, seconds)
    # Corner neighbours whose ranges leave the answer open compare their members.
    checked = (unsure.where(corner).join(pa, ["acx", "acy", "act"]).join(pb, _CELL)
               .where((F.abs(F.col("alat") - F.col("blat")) <= limit) & (F.abs(F.col("alon") - F.col("blon")) <= limit)
                      & (F.abs(F.col("at") - F.col("bt")) <= seconds))
               .select("a", "b").distinct())
    edges = certain.unionByName(swept).unionByName(checked)
    labels = components(edges).toDF("node", "label")

    members = (pts.withColumn("node", cell_id).join(labels, "node", "left")
               .withColumn("label", F.coalesce("label", "node")))
    events = members.groupBy("label").agg(
        F.min(F.struct("data", "lat", "lon")).alias("rep"), F.min("data").alias("first_seen"),
        F.max("data").alias("last_seen"), F.count(F.lit(1)).cast("bigint").alias("members"),
        (F.max("lat") - F.min("lat")).cast("decimal(10,6)").alias("lat_span"),
        (F.max("lon") - F.min("lon")).cast("decimal(10,6)").alias("lon_span"))
    return events.select(F.col("rep.lat").alias("rep_lat"), F.col("rep.lon").alias("rep_lon"),
                         F.col("rep.data").alias("rep_data"), "first_seen", "last_seen", "members", "lat_span",
                         "lon_span")
