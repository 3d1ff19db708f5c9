"""Sales of single deliveries, predicted by a model that is fitted to past ones."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.functions.periods import add_months, as_datetime, ts_lit
from tirage.operators import forecast as op
from tirage.session import materialize
from tirage.sources import Tables

# From the broadest to the narrowest group of deliveries whose mean sales are learnt.
LEVELS = (("title_id",), ("region_id", "title_id"), op.CELL)
HELD_OUT_MONTHS = 3
FACTORS = tuple(i / 20 for i in range(8, 27))  # tried on the predictions


@dataclass(frozen=True)
class SalesModel:
    """Mean sales per delivery: over all, and per group of each level; predictions are multiplied by ``factor``."""

    overall: float
    rates: tuple[DataFrame, ...]
    factor: float = 1.0

    def predict(self, deliveries: DataFrame) -> DataFrame:
        """``deliveries`` with ``predicted``: the rate of the narrowest group that has been learnt."""
        known = [f"_rate{i}" for i in range(len(LEVELS))]
        found = reduce(lambda df, level: df.join(
            level[1].withColumnRenamed("rate", level[2]), list(level[0]), "left"),
            zip(LEVELS, self.rates, known, strict=True), deliveries)
        rate = F.coalesce(*reversed(known), F.lit(self.overall))
        return found.select(*deliveries.columns, F.greatest(rate * self.factor, F.lit(0.0)).alias("predicted"))


def fit_rates(deliveries: DataFrame) -> SalesModel:
    """Mean ``sold`` per group, each drawn towards the mean of the broader group around it.

    How far depends on the group's size and, for each level, on how much groups differ
    compared with the deliveries inside a group: where they hardly do, a small group says
    little of its own. Both variances are estimated from sums per group.
    """
    sold = F.col("sold").cast("double")
    sums = materialize(deliveries.where("sold IS NOT NULL").groupBy(*op.CELL).agg(
        F.count("*").alias("n"), F.sum(sold).alias("s"), F.sum(sold * sold).alias("q")))
    n, s = sums.agg(F.sum("n"), F.sum("s")).first()
    overall = s / n if n else 0.0
    rates: list[DataFrame] = []
    for level, keys in enumerate(LEVELS):
        groups = sums.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in "nsq"))
        if level:
            groups = groups.join(rates[-1].withColumnRenamed("rate", "around"), list(LEVELS[level - 1]))
        else:
            groups = groups.withColumn("around", F.lit(overall))
        mean = F.col("s") / F.col("n")
        rows, count, inside, between = groups.agg(
            F.sum("n"), F.count("*"), F.sum(F.col("q") - F.col("s") * mean),
            F.sum(F.col("n") * (mean - F.col("around")) ** 2)).first()
        within = inside / max(rows - count, 1) if count else 0.0
        apart = max((between - count * within) / rows, 0.0) if count else 0.0
        # The weight of the broader group, in deliveries; without difference between groups only it counts.
        weight = within / apart if apart else float(rows or 1) * 1e3
        rates.append(materialize(groups.select(
            *keys, ((F.col("s") + weight * F.col("around")) / (F.col("n") + weight)).alias("rate"))))
    return SalesModel(overall, tuple(rates))


def fit_sales(deliveries: DataFrame, until: dt.date) -> SalesModel:
    """A model of ``sold`` from deliveries before ``until``.

    Few large deliveries raise a mean, so a somewhat smaller prediction is usually nearer.
    By how much is found on the last three months, with a model of the time before.
    """
    cut = ts_lit(add_months(until, -HELD_OUT_MONTHS))
    recent = fit_rates(deliveries.where(F.col("supply_date") < cut)).predict(
        deliveries.where((F.col("supply_date") >= cut) & F.col("sold").isNotNull()))
    errors = recent.agg(*(F.sum(F.abs(F.col("sold").cast("double") - F.col("predicted") * x)) for x in FACTORS)).first()
    tried = [(error, factor) for error, factor in zip(errors, FACTORS, strict=True) if error is not None]
    model = fit_rates(deliveries)
    return SalesModel(model.overall, model.rates, min(tried)[1] if tried else 1.0)


def learned_sales_forecast(tables: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Deliveries supplied from ``first`` to before ``last``, with their actual and their predicted sales.

    The model knows only deliveries before ``first``, and of a predicted one only its keys.
    """
    final = op.clean_sales(tables.outlet_sales).where("ready = 1")

    def deliveries(rows: DataFrame) -> DataFrame:
        return op.sellout_uplift(op.issue_sales(rows)).select(*op.SALES_KEYS, "sold")

    past = materialize(deliveries(final.where(F.col("supply_date") < ts_lit(first))))
    coming = deliveries(final.where((F.col("supply_date") >= ts_lit(first)) & (F.col("supply_date") < ts_lit(last))))
    return fit_sales(past, as_datetime(first).date()).predict(coming).select(
        *op.SALES_KEYS, F.col("sold").alias("actual"), "predicted")


def run_learned_sales_forecast(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 2, 15),
                               last: dt.date = dt.date(2025, 5, 15)) -> DataFrame:
    return learned_sales_forecast(Tables(spark, root), first, last)
