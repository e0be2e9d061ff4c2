"""How well models find fraud they have not seen: month by month, and field by field."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.timeparts import month_utc
from txrisk.functions.uniform import uniform
from txrisk.operators import models
from txrisk.operators.metrics import auc_from_counts, score_counts
from txrisk.operators.ranking import running_totals
from txrisk.schema import TRANSACTION_COLUMNS
from txrisk.session import materialize

PARALLEL_FITS = 3
FIELDS = ["tx_amount", "terminal_id", "tx_datetime"]


def _start(month: dt.date) -> Column:
    """First instant of a UTC month, as a constant that the table scan can filter by."""
    return F.timestamp_seconds(F.lit((month - dt.date(1970, 1, 1)).days * 86_400))


def monthly_backtest(rows: DataFrame, settings: models.GbtSettings = models.GbtSettings()) -> DataFrame:
    """For each month but the first, the AUC on it of a model fitted on all rows before it.

    One row per UTC month with rows: the rows and frauds before it and in it, and the
    exact AUC, null when either class is missing before the month or in it.  Scaling,
    trees and counts for a month use earlier rows only.  ``rows`` are prepared ones,
    best read from a stored table, since every fit reads them again.
    """
    fraud = F.count(F.when(F.col("tx_fraud") == 1, 1)).alias("frauds")
    months = rows.groupBy(month_utc("tx_datetime").alias("month")).agg(F.count("*").alias("n"), fraud)
    found, before = [], (0, 0)
    for m in months.orderBy("month").collect():
        found.append((m["month"], *before, m["n"], m["frauds"]))
        before = before[0] + m["n"], before[1] + m["frauds"]
    found = found[1:]
    schema = "month date, train_rows long, train_frauds long, test_rows long, test_frauds long"
    table = rows.sparkSession.createDataFrame(found, schema)
    both = [f[0] for f in found if 0 < f[2] < f[1] and 0 < f[4] < f[3]]

    def scored(month: dt.date) -> DataFrame:
        model = models.fit_model(rows.where(F.col("tx_datetime") < _start(month)), settings)
        end = (month + dt.timedelta(days=31)).replace(day=1)
        tested = rows.where((F.col("tx_datetime") >= _start(month)) & (F.col("tx_datetime") < _start(end)))
        return models.score(model, tested, keep=["tx_fraud"]).withColumn("month", F.lit(month))

    if not both:
        return table.withColumn("auc", F.lit(None).cast("double"))
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        parts = list(pool.map(scored, both))
    aucs = auc_from_counts(score_counts(reduce(DataFrame.unionByName, parts), ["month"]), ["month"])
    return table.join(aucs.select("month", "auc"), "month", "left")


def random_order(salt: str, columns: list[str]) -> Column:
    """A key that puts rows in a random order set by ``salt`` and their content.

    Sorting into ranges sends a sample of the keys to the driver, so the key holds a hash
    of the row instead of its ``columns`` to order rows with the same random number.
    """
    return F.struct(uniform(salt, F.concat_ws("|", *columns)).alias("u"), F.xxhash64(*columns).alias("row"))


def rearranged(rows: DataFrame, field: str, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """``rows`` with the values of ``field`` dealt out anew at random, each used once.

    All rows are numbered twice, in two random orders, and each takes the value of the
    row that has its first number as its second.  The orders come from the rows'
    content, so the result does not depend on how they are partitioned.
    """
    columns = [c for c in TRANSACTION_COLUMNS if c in rows.columns]

    def numbered(order: str, kept: list[str]) -> DataFrame:
        key = random_order(f"{order}:{field}:{seed}", columns)
        ordered = rows.select(*kept, key.alias("order"), F.lit(1).alias("number"))
        return running_totals(ordered, [], "order", ["number"]).drop("order", "number")

    takers = numbered("taker", [c for c in rows.columns if c != field])
    return takers.join(numbered("giver", [field]), "number_cum").select(*rows.columns)


def permutation_importance(rows: DataFrame, model: PipelineModel, seed: int = models.DEFAULT_SEED) -> DataFrame:
    """For each field the model may use, how far its AUC falls when the field is rearranged.

    One row per field: test_rows, auc on ``rows`` as they are, shuffled_auc with the
    field's values rearranged among them, and their difference.  The three are null
    when ``rows`` lack frauds or other rows.
    """
    rows = materialize(rows)

    def scored(name: str, changed: DataFrame) -> DataFrame:
        return models.score(model, changed, keep=["tx_fraud"]).withColumn("field", F.lit(name))

    parts = [scored("", rows), *[scored(f, rearranged(rows, f, seed)) for f in FIELDS]]
    aucs = auc_from_counts(score_counts(reduce(DataFrame.unionByName, parts), ["field"]), ["field"])
    found = {r["field"]: r["auc"] for r in aucs.collect()}
    n, plain = rows.count(), found.get("")
    result = [(f, n, plain, found.get(f), None if plain is None else plain - found[f]) for f in FIELDS]
    return rows.sparkSession.createDataFrame(
        result, "field string, test_rows long, auc double, shuffled_auc double, auc_drop double"
    )
