"""The nearest recent sales of the same kind for every home on the market.

A join of each home with all sales would grow with their product. Sales lie in
square cells of eleven sizes instead. A home starts at the finest size at which
its own cell has enough sales, and meets those of its cell and the eight around
it. If a sale outside could still be nearer than the last one found, the home
goes on to the next size, and so on until no farther cell can win.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from estatelens.functions import parse_date, parse_number
from estatelens.functions.measures import measure
from estatelens.operators.history import newest_values
from estatelens.sinks.writers import work_folder, write_version

EARTH_KM = 6371.0
#: Days before a listing in which a sale compares.
RECENT_DAYS = 180
#: Side of the finest cells in degrees; each size is four times the last, and one cell of the last holds all.
FINEST, SIZES = 0.0005, 11


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _side(size: Column) -> Column:
    return FINEST * F.pow(F.lit(4.0), size)


def _safe_km(lat: Column, size: Column) -> Column:
    """No sale outside the nine cells is nearer than this."""
    side = F.radians(_side(size))
    # Meridians meet at the pole: the cells are narrowest at their highest latitude.
    top = F.least(F.radians(lat) + 2 * side, F.lit(1.5707))
    east = 2 * F.asin(F.sqrt(F.cos(F.radians(lat)) * F.cos(top)) * F.sin(F.least(side, F.lit(3.14)) / 2))
    return F.when(size < SIZES - 1, EARTH_KM * F.least(side, east)).otherwise(float("inf"))


def _period(date: Column, shift: int = 0) -> Column:
    """Number of the span of ``RECENT_DAYS`` that holds a date."""
    return F.floor((F.unix_date(date.cast("date")) + shift) / RECENT_DAYS)


def active_homes(rows: DataFrame) -> DataFrame:
    """Residential homes on the market by the newest rows of each ListingKey."""
    fields = {c: F.col(c) for c in ("MlsStatus", "PropertyType", "PropertySubType")}
    fields |= {"lat": parse_number("Latitude"), "lon": parse_number("Longitude"), "listed": parse_date("ListingContractDate")}
    homes = newest_values(rows, fields).filter((F.col("MlsStatus") == "Active") & (F.col("PropertyType") == "Residential"))
    return homes.select("ListingKey", F.col("PropertySubType").alias("kind"), "lat", "lon", "listed")


def past_sales(clean: DataFrame) -> DataFrame:
    """Sales with a price, as ``comparable_sales`` takes them."""
    return clean.select(
        F.col("ListingKey").alias("sale_key"), F.col("PropertySubType").alias("kind"), parse_number("Latitude").alias("lat"),
        parse_number("Longitude").alias("lon"), F.col("CloseDate").alias("close_date"), measure(clean, "ClosePrice").alias("close_price"),
        "price_per_sqft").filter("close_price IS NOT NULL")


def comparable_sales(homes: DataFrame, sales: DataFrame, count: int = 5, out_dir: str | None = None) -> DataFrame:
    """Up to ``count`` sales per home, nearest first: ListingKey, rank and the sale's values.

    A sale compares if its key differs, its kind is equal and it closed less than
    ``RECENT_DAYS`` before the home was listed. Of sales equally far (in metres) the
    later, dearer one goes first, then that with the higher price per square foot and the smaller
    key. A sale key counts once. Only points of the north-western quarter of the
    globe take part. Steps are written below ``out_dir``.
    """
    spark = homes.sparkSession
    folder = out_dir or work_folder(spark, f"comparable_sales-{uuid.uuid4().hex}")
    staged = lambda df, name: write_version(df, f"{folder}/{name}")[0]
    usable = (F.col("lat") > 0) & (F.col("lat") <= 90) & (F.col("lon") >= -180) & (F.col("lon") < 0) & F.col("kind").isNotNull()
    sales = staged(sales.filter(usable & F.col("close_date").isNotNull()), "sales")

    def cells(df: DataFrame, size: Column) -> DataFrame:
        return df.withColumn("size", size).withColumns({
            "cx": F.floor(F.col("lon") / _side(F.col("size"))), "cy": F.floor(F.col("lat") / _side(F.col("size")))})

    every_size = F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1)))
    placed = cells(sales.withColumn("period", _period(F.col("close_date"))), every_size)
    place = ["kind", "period", "size", "cx", "cy"]
    crowded = placed.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= count)

    homes = homes.filter(usable & F.col("listed").isNotNull())
    periods = F.explode(F.array_distinct(F.array(_period(F.col("listed")), _period(F.col("listed"), -RECENT_DAYS))))
    start = cells(homes.withColumn("period", periods), every_size).join(crowded, place, "left_semi")
    start = start.groupBy("ListingKey").agg(F.min("size").alias("size"))
    waiting = staged(homes.join(start, "ListingKey", "left").fillna(SIZES - 1, "size"), "homes")

    found = None
    for step in range(SIZES):
        around = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1))
        near = cells(waiting.withColumn("period", periods), F.col("size")).withColumn("cx", around("cx")).withColumn("cy", around("cy"))
        near = near.withColumnsRenamed({"lat": "home_lat", "lon": "home_lon"})
        pairs = near.join(placed, place).filter(
            (F.col("sale_key") != F.col("ListingKey")) & (F.col("close_date") < F.col("listed"))
            & (F.col("close_date") >= F.col("listed") - F.expr(f"INTERVAL {RECENT_DAYS} DAYS")))
        km = F.round(distance_km(F.col("home_lat"), F.col("home_lon"), F.col("lat"), F.col("lon")), 3)
        order = F.struct(
            km.alias("distance_km"), (-F.unix_micros(F.col("close_date").cast("timestamp"))).alias("recent"), (-F.col("close_price")).alias("dear"),
            F.col("price_per_sqft").isNull().alias("unknown"), (-F.col("price_per_sqft")).alias("dense"), "sale_key", "close_date", "close_price", "price_per_sqft")
        once = pairs.groupBy("ListingKey", "sale_key").agg(F.min(order).alias("sale"))
        ranked = once.select("ListingKey", "sale", F.row_number().over(Window.partitionBy("ListingKey").orderBy("sale")).alias("rank"))
        step_found = staged(ranked.filter(F.col("rank") <= count), f"found{step}")
        last = step_found.filter(F.col("rank") == count).select("ListingKey", F.col("sale.distance_km").alias("last_km"))
        judged = waiting.join(last, "ListingKey", "left").withColumn(
            "done", (F.col("size") == SIZES - 1) | F.coalesce(F.col("last_km") + 0.001 < _safe_km(F.col("lat"), F.col("size")), F.lit(False)))
        judged = staged(judged, f"judged{step}")
        mine = step_found.join(judged.filter("done").select("ListingKey"), "ListingKey")
        found = mine if found is None else found.unionByName(mine)
        waiting = judged.filter(~F.col("done")).withColumn("size", F.col("size") + 1).drop("last_km", "done")
        if waiting.isEmpty():
            break
    return found.select("ListingKey", "rank", "sale.sale_key", "sale.distance_km", "sale.close_date", "sale.close_price", "sale.price_per_sqft")
