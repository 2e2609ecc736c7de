"""Where exported revenue ends up: by reason, and as corrections arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crateledger.functions.text import norm

KEY = ["sales_id", "load_id", "item_id"]
MONEY = "decimal(38,10)"


def _precedence() -> Column:
    """The copy of a line that counts has the greatest of these: exported
    last, then the higher revenue, then the earlier ship date. NULLs are least."""
    return F.struct("exported_at", F.col("revenue").cast(MONEY).alias("revenue"),
                    (-F.unix_date("ship_date")).alias("earliness"), "ship_date")


def _month(date: str | Column) -> Column:
    return F.trunc(date, "month")


def revenue_restatement_monthly(lines: DataFrame, export: DataFrame) -> DataFrame:
    """Revenue of each ship month as it stood at the end of each export month.

    ``lines`` are raw lines with ship date and revenue; ``export`` gives the
    last export month. Copies of a line are reduced to one for each export
    month before they are shuffled, so a line with many copies stays cheap.
    Each standing copy adds its revenue to its ship month and takes away what
    the copy before it had added.
    """
    def exported(df: DataFrame) -> DataFrame:
        utc = F.to_utc_timestamp("exported_at", F.current_timezone())
        return df.where("exported_at is not null").withColumn("export_month", _month(utc))

    whole = lines.where(" and ".join(f"{k} is not null" for k in KEY))
    standing = exported(whole).groupBy(*KEY, "export_month").agg(F.max(_precedence()).alias("now"))
    earlier = F.lag("now").over(Window.partitionBy(*KEY).orderBy("export_month"))
    moves = standing.withColumn("before", earlier).select("export_month", F.inline(F.array(*[
        F.struct(_month(F.col(copy)["ship_date"]).alias("ship_month"), F.lit(sign).alias("lines"),
                 (F.col(copy)["revenue"] * sign).cast(MONEY).alias("revenue"))
        for copy, sign in (("now", 1), ("before", -1))]))).where("ship_month is not null and revenue is not null")
    changes = moves.groupBy("ship_month", "export_month").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    last = exported(export).agg(F.max("export_month")).scalar()
    months = changes.groupBy("ship_month").agg(F.min("export_month").alias("first")).withColumn("last", last).select(
        "ship_month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("export_month"))
    so_far = Window.partitionBy("ship_month").orderBy("export_month")
    return months.join(changes, ["ship_month", "export_month"], "left").select(
        "ship_month", "export_month",
        F.sum(F.coalesce("lines", F.lit(0))).over(so_far).cast("long").alias("lines"),
        F.sum(F.coalesce("revenue", F.lit(0))).over(so_far).cast(MONEY).alias("revenue"),
        F.when(F.row_number().over(so_far) > 1, F.coalesce("revenue", F.lit(0))).cast(MONEY).alias("change"))


def unreported_revenue_monthly(without_ids: DataFrame, lines: DataFrame, staged: DataFrame,
                               products: DataFrame) -> DataFrame:
    """Exported lines and their revenue by ship month and by what became of them.

    ``without_ids`` and ``lines`` are the typed lines without and with IDs,
    with ship date and revenue. Of a key with several copies one is REPEATED
    and the others are SUPERSEDED: all copies are summed by month first, then
    the best one moves from one reason to the other, so no group of copies is
    ever gathered.
    """
    month = [F.year("ship_date").alias("year"), F.month("ship_date").alias("month")]
    totals = [F.count(F.lit(1)).alias("lines"), F.count("revenue").alias("priced"), F.sum("revenue").cast(MONEY).alias("revenue")]
    columns = ["year", "month", "reason", "lines", "priced", "revenue"]

    no_id = without_ids.groupBy(*month).agg(*totals).withColumn("reason", F.lit("NO_ID"))

    copies = lines.groupBy(*KEY, *month).agg(*totals, F.max(_precedence()).alias("best"))
    by_key = Window.partitionBy(*KEY)
    repeated = copies.withColumns({
        "copies": F.sum("lines").over(by_key),
        "place": F.row_number().over(by_key.orderBy(F.desc("best")))}).where("copies > 1")
    superseded = repeated.withColumn("reason", F.lit("SUPERSEDED")).select(*columns)
    moved = repeated.where("place = 1").select("year", "month", F.inline(F.array(*[
        F.struct(F.lit(reason).alias("reason"), F.lit(sign).cast("long").alias("lines"),
                 F.when(F.col("best.revenue").isNull(), 0).otherwise(sign).cast("long").alias("priced"),
                 (F.col("best.revenue") * sign).cast(MONEY).alias("revenue"))
        for reason, sign in (("REPEATED", 1), ("SUPERSEDED", -1))])))

    excluded = products.where("non_produce = 1").select(norm("item_id").alias("_item")).where("_item is not null").distinct()
    single = staged.where("dup_count = 1").withColumn("_id", norm("item_id")).join(
        excluded, F.col("_id") == F.col("_item"), "left")
    reason = F.when(F.col("is_clean") == 0, "INCOMPLETE").when(F.col("_item").isNotNull(), "NON_PRODUCE").otherwise("REPORTED")
    others = single.groupBy(*month, reason.alias("reason")).agg(*totals)

    every = no_id.select(*columns)
    for part in (superseded, moved, others):
        every = every.unionByName(part.select(*columns))
    return every.groupBy("year", "month", "reason").agg(
        F.sum("lines").alias("lines"), F.when(F.sum("priced") > 0, F.sum("revenue")).cast(MONEY).alias("revenue")
    ).where("lines > 0")
