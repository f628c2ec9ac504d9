"""Homes across relistings: rows that share a listing key or an address belong together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import floor_days_between, is_missing, parse_date, parse_number
from estatelens.operators.history import normalize_address
from estatelens.sinks.writers import work_folder, write_version


def home_ids(links: DataFrame, folder: str) -> DataFrame:
    """The smallest ListingKey that each key reaches through shared addresses.

    ``links`` has ListingKey and address, null for a key without one. Each round
    passes the smallest key on over addresses and then takes over what that key
    itself has found, so long chains need few rounds. Rounds are written below ``folder``.
    """
    staged = lambda df, name: write_version(df, f"{folder}/{name}")[0]
    links = staged(links.distinct(), "links")
    homes = staged(links.select("ListingKey", F.col("ListingKey").alias("home")).distinct(), "homes")
    links = links.filter("address IS NOT NULL")
    while True:
        at = links.join(homes, "ListingKey").groupBy("address").agg(F.min("home").alias("home"))
        reached = links.join(at, "address").groupBy("ListingKey").agg(F.min("home").alias("reached"))
        step = homes.join(reached, "ListingKey", "left").select("ListingKey", F.col("home").alias("was"), F.coalesce("reached", "home").alias("home"))
        step = staged(step, "steps")
        found = step.select(F.col("ListingKey").alias("home"), F.col("home").alias("further"))
        homes = staged(step.join(found, "home").select("ListingKey", "was", F.col("further").alias("home")), "homes")
        if homes.filter("home <> was").isEmpty():
            return homes.drop("was")
        homes = homes.drop("was")


def home_market_history(listings: DataFrame, sales: DataFrame, out_dir: str | None = None) -> DataFrame:
    """One row per home: first listing, sale, days between and change of price.

    The sale is the earliest closed one that is not before the first listing. A
    value that is missing leaves those built on it null. Repeated rows don't matter.
    """
    folder = out_dir or work_folder(listings.sparkSession, f"home_market_history-{uuid.uuid4().hex}")

    def rows(df: DataFrame, sold: bool) -> DataFrame:
        closed = (F.col("MlsStatus") == "Closed") if sold else F.lit(False)
        return df.filter(F.col("ListingKey").isNotNull()).select(
            "ListingKey", F.when(~is_missing("UnparsedAddress"), F.col("UnparsedAddress")).alias("written"),
            parse_date("ListingContractDate").alias("listed"), parse_number("OriginalListPrice").alias("asked"),
            F.when(closed, parse_date("CloseDate")).alias("closed"), F.when(closed, parse_number("ClosePrice")).alias("paid"))

    both = rows(listings, False).unionByName(rows(sales, True))
    both = write_version(both, f"{folder}/rows")[0]
    links = both.select("ListingKey", "written").distinct().select("ListingKey", normalize_address("written").alias("address"))
    homes = home_ids(links, folder)
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    earliest = lambda date, price: F.max(F.when(F.col(date).isNotNull(), F.struct((-micros(date)).alias("order"), price.alias("price"), F.col(date).alias("date"))))

    asked = F.when((F.col("asked") > 0) & (F.col("asked") < float("inf")), F.col("asked"))
    of_home = both.drop("written").distinct().join(homes, "ListingKey")
    first = of_home.groupBy("home").agg(F.count_distinct("ListingKey").alias("listing_keys"), earliest("listed", asked).alias("first"))
    sold = of_home.filter("closed IS NOT NULL").select("home", "closed", "paid").join(first.select("home", F.col("first.date").alias("begun")), "home")
    sold = sold.filter("closed >= begun").groupBy("home").agg(earliest("closed", F.col("paid")).alias("sold"))
    begun, price = F.col("first.date"), F.col("first.price")
    return first.join(sold, "home", "left").select(
        F.col("home").alias("home_id"), "listing_keys", begun.alias("first_listed"), price.alias("first_price"),
        F.col("sold.date").alias("sold_date"), F.col("sold.price").alias("sold_price"), floor_days_between(begun, F.col("sold.date")).alias("days_to_sale"),
        (100 * (F.col("sold.price") - price) / price).alias("price_change_pct"))
