"""How many units of each product will sell next."""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loyaltylens.functions.calendar import date_lit

FORECAST_FROM = dt.date(2024, 1, 4)
#: Units sold in the last so many periods are what a forecast is made of.
SPANS = (1, 3, 13)
#: Past periods whose sales the weights are fitted to.
FITTED = 12
COUNT = DecimalType(19, 0)


def units_by_period(txns: DataFrame, cutoff: dt.date, days: int, periods: int) -> DataFrame:
    """(product_id, units): units sold in each of the ``periods`` before ``cutoff``, the latest first; returns subtract."""
    period = F.floor((F.date_diff(date_lit(cutoff), "transaction_date") - 1) / days).cast("int")
    sums = (
        txns.where(F.col("product_id").isNotNull() & (F.col("transaction_date") < date_lit(cutoff)))
        .select("transaction_id", "product_id", "quantity", period.alias("period"))
        .where(F.col("period") < periods)
        .dropDuplicates(["transaction_id"])
        .groupBy("product_id", "period")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )
    sold = F.map_from_entries(F.collect_list(F.struct("period", "units")))
    every = F.sequence(F.lit(0), F.lit(periods - 1))
    return sums.groupBy("product_id").agg(sold.alias("sold")).select(
        "product_id", F.transform(every, lambda p: F.coalesce(F.col("sold")[p], F.lit(0))).alias("units")
    )


def _signals(first: Column | int) -> list[Column]:
    """What is known before the period that precedes place ``first`` of ``units``: units over each span, and one."""
    start = F.lit(first) + 1
    return [
        F.aggregate(F.slice("units", start, F.lit(span)), F.lit(0).cast("long"), lambda total, u: total + u) for span in SPANS
    ] + [F.lit(1)]


def fit_weights(history: DataFrame) -> np.ndarray:
    """Weights of the signals that would have forecast the latest ``FITTED`` periods with the least squared error.

    Only sums of products of whole numbers leave the executors, so the weights don't depend on how rows are partitioned.
    """
    columns = [f"s{i}" for i in range(len(SPANS) + 1)] + ["actual"]
    past = history.select("units", F.explode(F.sequence(F.lit(1), F.lit(FITTED))).alias("first"))
    rows = past.select(*(c.cast(COUNT).alias(n) for n, c in zip(columns, [*_signals(F.col("first")), F.get("units", F.col("first") - 1)])))
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = rows.agg(*(F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs)).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = float(total or 0)
    return np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=None)[0]


def demand_forecast(txns: DataFrame, products: DataFrame, cutoff: dt.date = FORECAST_FROM, days: int = 28) -> DataFrame:
    """Expected units of every catalog product in the ``days`` from ``cutoff`` on, learned from earlier lines only.

    A forecast weighs what the product sold in the last period, quarter and year.  The weights are those that would have
    served best over the year before ``cutoff``, so steady sellers lean on their long record.  Lines repeated under one
    transaction id count once.
    """
    sold = units_by_period(txns, cutoff, days, FITTED + max(SPANS))
    never = F.array_repeat(F.lit(0).cast("long"), FITTED + max(SPANS))
    history = products.select("product_id").join(sold, "product_id", "left").withColumn("units", F.coalesce("units", never))
    weights = fit_weights(history)
    expected = sum((F.lit(float(w)) * s for w, s in zip(weights, _signals(0))), F.lit(0.0))
    return history.select("product_id", F.greatest(expected, F.lit(0.0)).alias("forecast_units"))
