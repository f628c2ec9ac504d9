"""How long homes wait for a buyer, with those still waiting counted in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import floor_days_between, parse_date
from estatelens.operators.history import newest_values

#: Statuses of homes that left the market without a buyer.
OFF_MARKET = ["Expired", "Canceled", "Withdrawn"]


def time_to_contract(rows: DataFrame) -> DataFrame:
    """Per county: homes, contracts and the Kaplan-Meier median of days to a contract.

    ``rows`` are listing rows with ``landed_at``; the newest of each key count.
    Homes are counted by county and day first, so the estimate runs over days,
    not homes. ``median_days`` is null where half of the homes never find a buyer.
    """
    dates = ["PurchaseContractDate", "ContractStatusChangeDate", "ListingContractDate"]
    fields = {c: F.col(c) for c in ("PropertyType", "MlsStatus", "CountyOrParish")} | {c: parse_date(c) for c in dates}
    homes = newest_values(rows, fields).filter((F.col("PropertyType") == "Residential") & F.col("CountyOrParish").isNotNull())
    landed = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("landed_at").cast("timestamp_ntz"))
    left = F.when(F.col("MlsStatus").isin(OFF_MARKET), F.col("ContractStatusChangeDate")).otherwise(landed)
    days = floor_days_between(F.col("ListingContractDate"), F.coalesce("PurchaseContractDate", left))
    by_day = (homes.select("CountyOrParish", F.col("PurchaseContractDate").isNotNull().alias("bought"), days.alias("days"))
              .filter("days >= 0").groupBy("CountyOrParish", "days")
              .agg(F.count(F.lit(1)).alias("homes"), F.count_if("bought").alias("contracts")))
    county = Window.partitionBy("CountyOrParish")
    waiting = F.sum("homes").over(county.orderBy(F.desc("days")))
    so_far = county.orderBy("days")
    # The running product is a sum of logarithms; a day on which all find a buyer ends it.
    steps = by_day.withColumn("waiting", waiting).withColumns({
        "share": F.exp(F.sum(F.log1p(-F.col("contracts") / F.col("waiting"))).over(so_far)),
        "none": F.bool_or(F.col("contracts") == F.col("waiting")).over(so_far)})
    half = F.col("none") | (F.col("share") <= 0.5 + 1e-9)
    return steps.groupBy("CountyOrParish").agg(
        F.sum("homes").alias("homes"), F.sum("contracts").alias("contracts"), F.min(F.when(half, F.col("days"))).alias("median_days"))
