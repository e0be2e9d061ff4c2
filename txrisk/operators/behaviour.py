"""Recent history of a payment's customer and terminal, as known at that moment.

A count or sum over a past period is the difference of two running totals: all
rows before the period's end less all rows before its start.  So each row asks
for totals at a few moments of its customer's and its terminal's history, and one
ordered walk per history answers them, however many rows a period holds.

The history of a busy customer or terminal is cut into pieces of time, which
different tasks walk; the totals of earlier pieces are added afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import materialize

DAY = 86_400_000_000  # microseconds
LABEL_DELAY_DAYS = 7  # until a fraud label is known
PIECE_ROWS = 1_000_000
MOST_BUSY = 1_000_000  # histories that are cut, at most; pieces grow beyond that
FEATURES = [
    "customer_rows_1d", "customer_mean_1d", "customer_rows_30d", "customer_mean_30d",
    "terminal_rows", "terminal_fraud_share",
]
_SUM = "decimal(38,18)"
# Moments asked for, in days before the payment, by whose history it is.
_MOMENTS = {"customer_id": [0, 1, 30], "terminal_id": [LABEL_DELAY_DAYS, LABEL_DELAY_DAYS + 30]}
_HISTORY = ["side", "key"]


def _entries(keep: list[str]) -> Column:
    """What a row adds to each history (``moment`` null) and the moments it asks about."""
    t = F.unix_micros("tx_datetime")
    adds = {"customer_id": F.col("tx_amount"), "terminal_id": (F.col("tx_fraud") == 1).cast("int")}
    found, moment = [], 0
    for side, days in _MOMENTS.items():
        both = {"side": F.lit(side), "key": F.col(side)}
        found.append({**both, "at": t, "n": F.lit(1), "value": adds[side].cast(_SUM)})
        for d in days:
            found.append({**both, "at": t - d * DAY, "moment": F.lit(moment), "n": F.lit(0), "value": F.lit(0).cast(_SUM)})
            moment += 1
    kinds = {"moment": F.lit(None).cast("int"), "row": F.lit(None)}
    found[1]["row"] = F.struct(*keep)  # the row itself travels once
    names = ["side", "key", "at", "moment", "n", "value", "row"]
    return F.array(*[F.struct(*[(e.get(c, kinds.get(c))).alias(c) for c in names]) for e in found])


def _pieces(entries: DataFrame, piece_rows: int) -> DataFrame:
    """Start and width in time of the pieces of each history with over ``piece_rows`` rows."""
    rows = entries.where("moment IS NULL").groupBy(*_HISTORY)
    sizes = rows.agg(F.count("*").alias("rows"), F.min("at").alias("start"), F.max("at").alias("end"))
    # Divided first: a span of microseconds times a million rows does not fit a long.
    width = F.ceil((F.col("end") - F.col("start") + 1) / F.col("rows") * piece_rows)
    return sizes.where(F.col("rows") > piece_rows).select(*_HISTORY, "start", width.alias("width"))


def behaviour_features(rows: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Each row with the history of its customer and terminal before it.

    Counts and mean amounts cover the customer's rows of the last 1 and 30 days;
    the terminal's count and share of fraud cover the 30 days that ended a week
    ago, since labels take that long.  Periods include their start and exclude
    their end, so rows at one instant do not see each other.  An empty past gives
    a count of 0 and a null mean or share.  Repeated rows count each.  Expects
    prepared rows: no nulls in the columns used.
    """
    keep = ["transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_fraud"]
    # Two histories per row, so at most MOST_BUSY can be longer than a piece.  That bounds the table
    # of them, which goes to every task: a join by history would bring all its pieces into one.
    piece_rows = max(piece_rows, 2 * rows.count() // MOST_BUSY)
    numbered = rows.select(*keep).withColumn("id", F.monotonically_increasing_id())
    entries = numbered.select("id", F.explode(_entries(keep)).alias("e")).select("id", "e.*")
    busy = F.broadcast(materialize(_pieces(entries, piece_rows)))
    piece = F.greatest(F.floor((F.col("at") - F.col("start")) / F.col("width")), F.lit(0))
    cut = entries.join(busy, _HISTORY, "left").withColumn("piece", F.coalesce(piece, F.lit(0))).drop("start", "width")

    # A row counts for later moments only, so at one instant the moments come first.
    walk = Window.partitionBy(*_HISTORY, "piece").orderBy("at", F.col("moment").isNull())
    walk = walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = cut.select(
        "id", *_HISTORY, "piece", "moment", "row", F.sum("n").over(walk).alias("n"), F.sum("value").over(walk).alias("value")
    ).where("moment IS NOT NULL")
    before = Window.partitionBy(*_HISTORY).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.join(busy, _HISTORY, "left_semi").groupBy(*_HISTORY, "piece")
    earlier = totals.agg(F.sum("n").alias("n"), F.sum("value").alias("value")).select(
        *_HISTORY, "piece", F.sum("n").over(before).alias("n_before"), F.sum("value").over(before).alias("value_before")
    )
    answers = walked.join(earlier, [*_HISTORY, "piece"], "left").select(
        "id", "moment", "row",
        (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("n"),
        (F.col("value") + F.coalesce("value_before", F.lit(0))).cast(_SUM).alias("value"),
    )

    moments = range(sum(map(len, _MOMENTS.values())))
    per_row = answers.groupBy("id").agg(
        F.first("row", ignorenulls=True).alias("row"),
        *[F.max(F.when(F.col("moment") == m, F.col(c))).alias(f"{c}{m}") for m in moments for c in ("n", "value")],
    )

    def period(end: int, start: int) -> tuple[Column, Column]:
        n = (F.col(f"n{end}") - F.col(f"n{start}")).cast("long")
        total = (F.col(f"value{end}") - F.col(f"value{start}")).cast("double")
        return n, F.when(n > 0, total / n)

    columns = [*period(0, 1), *period(0, 2), *period(3, 4)]
    return per_row.select("row.*", *[c.alias(name) for c, name in zip(columns, FEATURES)])
