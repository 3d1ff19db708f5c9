"""What to know about the sales export before relying on it: late bookings and wrong prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tirage.sources import Tables


def sales_completeness(tables: Tables) -> DataFrame:
    """Per region and supply month, the final copies sold that had reached the export after so many months.

    ``share`` compares them with all known now. It can fall or pass 1 on the way, since
    returns are booked too.
    """
    final = tables.outlet_sales.where("ready = 1 AND region_id IS NOT NULL AND supply_date IS NOT NULL")

    def month(column: str) -> F.Column:
        return F.year(column) * 12 + F.month(column)

    counts = final.groupBy(
        "region_id", F.trunc("supply_date", "month").alias("supply_month"),
        F.greatest(month("loaded_at") - month("supply_date"), F.lit(0)).alias("age")).agg(
        F.count("*").alias("n_rows"), F.coalesce(-F.sum("sold"), F.lit(0)).cast("decimal(38,2)").alias("copies"))
    # A group has one row for each month of age.
    whole = Window.partitionBy("region_id", "supply_month")
    so_far = F.sum("copies").over(whole.orderBy("age")).cast("decimal(38,2)")
    total = F.sum("copies").over(whole)
    return counts.select("*", so_far.alias("copies_so_far"), F.when(
        total != 0, so_far.cast("double") / total.cast("double")).alias("share"))


def price_outliers(tables: Tables, factor: float = 3.0) -> DataFrame:
    """Bookings whose price is over ``factor`` times the title's usual one, or as far below it.

    The usual price is the median over all regions. ``clean_price`` is what the title's
    price in the region would be without such bookings.
    """
    priced = tables.outlet_sales.where("region_id IS NOT NULL AND title_id IS NOT NULL AND retail_price IS NOT NULL")
    usual = priced.groupBy("title_id").agg(F.percentile("retail_price", 0.5).alias("usual_price"))
    price, far = F.col("retail_price"), F.lit(factor)
    judged = priced.join(usual, "title_id").withColumn(
        "_outlier", (price > far * F.col("usual_price")) | (far * price < F.col("usual_price")))
    clean = judged.where("NOT _outlier").groupBy("region_id", "title_id").agg(F.max("retail_price").alias("clean_price"))
    return judged.where("_outlier").join(clean, ["region_id", "title_id"], "left").select(
        "region_id", "outlet_id", "title_id", "issue_id", "supply_date", "loaded_at", "retail_price", "usual_price",
        "clean_price")


# --- jobs: (spark, folder of input tables) -> DataFrame -------------------------

def run_sales_completeness(spark: SparkSession, root: str) -> DataFrame:
    return sales_completeness(Tables(spark, root))


def run_price_outliers(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    return price_outliers(Tables(spark, root), factor)
