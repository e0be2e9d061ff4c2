"""The four cleaning rules of the transaction history and their report.

Rules, applied in this order (the quartiles of rule 3 depend on the rows the
first two leave):

1. duplicates: keep one copy of rows equal in all nine columns (null equals
   null, NaN equals NaN); rows sharing an id but differing elsewhere, such as
   a corrected amount, are all kept;
2. missing: drop rows with a null in any column or a NaN amount;
3. outliers: keep amounts inside the inclusive Tukey fences
   q1 - k*iqr .. q3 + k*iqr of the remaining amounts (exact quartiles);
4. unknown customer: drop rows whose customer is the sentinel -9999.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collections.abc import Callable

from txrisk.operators.ranking import exact_quantiles
from txrisk.schema import TRANSACTION_COLUMNS, UNKNOWN_CUSTOMER

# Writes a DataFrame once (for example as Parquet in a work folder) and
# returns it read back, so later steps do not recompute it.
Stage = Callable[[DataFrame], DataFrame]

DEFAULT_FENCE_K = 1.5


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns.

    A shuffle on the hash of all columns with map-side pre-aggregation, so a
    hot terminal or customer does not concentrate the work.
    """
    return df.dropDuplicates()


def drop_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with every column non-null and a non-NaN amount; repeats stay."""
    cols = columns or df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    if "tx_amount" in cols:
        cond = cond & ~F.isnan("tx_amount")
    return df.where(cond)


def drop_unknown_customer(df: DataFrame, sentinel: int = UNKNOWN_CUSTOMER) -> DataFrame:
    """Rows whose customer is not the unknown sentinel; null customers are kept."""
    return df.where(~F.col("customer_id").eqNullSafe(F.lit(sentinel)))


def amount_fences(df: DataFrame, k: float = DEFAULT_FENCE_K, column: str = "tx_amount") -> DataFrame:
    """One row: n, exact q1 and q3, iqr, lower and upper fence of the amounts.

    Quartiles interpolate linearly at p*(n-1) over the non-null, non-NaN
    amounts, repeats counted.  All but n are null when n = 0.
    """
    q = exact_quantiles(df, column, [0.25, 0.75])
    return _fences_from_quartiles(q, k)


def amount_fences_approx(
    df: DataFrame,
    k: float = DEFAULT_FENCE_K,
    column: str = "tx_amount",
    accuracy: int = 10_000,
) -> DataFrame:
    """Like ``amount_fences`` but in one pass with a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them; each quartile is a value whose rank is within n/accuracy of the
    exact position.  n is exact.
    """
    a = F.col(column)
    valid = df.where(a.isNotNull() & ~F.isnan(a))
    q = valid.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(a.cast("double"), [0.25, 0.75], accuracy).alias("qs"),
    ).select("n", F.col("qs")[0].alias("q0"), F.col("qs")[1].alias("q1"))
    return _fences_from_quartiles(q, k)


def _fences_from_quartiles(q: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q1") - F.col("q0")
    return q.select(
        F.col("n").cast("long").alias("n"),
        F.col("q0").alias("q1"),
        F.col("q1").alias("q3"),
        iqr.alias("iqr"),
        (F.col("q0") - F.lit(k) * iqr).alias("lower"),
        (F.col("q1") + F.lit(k) * iqr).alias("upper"),
    )


def drop_amount_outliers(
    df: DataFrame, k: float = DEFAULT_FENCE_K, fences: DataFrame | None = None
) -> DataFrame:
    """Rows whose amount lies within the Tukey fences, bounds included.

    The fences are one row, broadcast to every task; rows with a null or NaN
    amount are dropped.
    """
    f = fences if fences is not None else amount_fences(df, k)
    bounds = F.broadcast(f.select(F.col("lower").alias("_lower"), F.col("upper").alias("_upper")))
    a = F.col("tx_amount")
    return (
        df.crossJoin(bounds)
        .where(a.isNotNull() & ~F.isnan(a) & (a >= F.col("_lower")) & (a <= F.col("_upper")))
        .select(*df.columns)
    )


RULES = ["duplicates", "missing", "outliers", "unknown_customer"]


def clean_stages(raw: DataFrame, k: float = DEFAULT_FENCE_K, stage: Stage | None = None) -> dict[str, DataFrame]:
    """The table after each rule, keyed by rule name, plus ``raw``.

    The outlier fences are computed once over the rows the first two rules
    leave and shared by every later use.  With ``stage``, those rows are
    written once: the quartiles read only their amounts and the output reads
    them again, instead of de-duplicating the history twice.
    """
    deduped = drop_duplicates(raw)
    complete = drop_missing(deduped, TRANSACTION_COLUMNS)
    if stage is not None:
        complete = stage(complete)
    fences = amount_fences(complete, k)
    trimmed = drop_amount_outliers(complete, fences=fences)
    known = drop_unknown_customer(trimmed)
    return {
        "raw": raw,
        "duplicates": deduped,
        "missing": complete,
        "outliers": trimmed,
        "unknown_customer": known,
    }


def prepare(raw: DataFrame, k: float = DEFAULT_FENCE_K, stage: Stage | None = None) -> DataFrame:
    """The prepared table: the four rules applied in order."""
    return clean_stages(raw, k, stage)["unknown_customer"]


def row_copies(raw: DataFrame) -> DataFrame:
    """One row per distinct row with ``_copies``, the number of times it occurs.

    A single shuffle with map-side pre-aggregation: a row repeated very many
    times arrives at its reducer as one partial count per task.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))


def prepare_with_report(
    raw: DataFrame, k: float = DEFAULT_FENCE_K, stage: Stage | None = None
) -> tuple[DataFrame, DataFrame]:
    """The prepared table and the per-rule report from one grouping of the history.

    The distinct rows with their copy counts are computed once (and written
    once with ``stage``); the prepared rows are the distinct rows that pass
    rules 2 to 4, and the report counts what each rule removes.
    """
    copies = row_copies(raw)
    if stage is not None:
        copies = stage(copies)
    deduped = copies.drop("_copies")
    complete = drop_missing(deduped, TRANSACTION_COLUMNS)
    fences = amount_fences(complete, k)
    prepared = drop_unknown_customer(drop_amount_outliers(complete, fences=fences))
    return prepared, _report_from_copies(copies, fences)


def cleaning_report(raw: DataFrame, k: float = DEFAULT_FENCE_K, stage: Stage | None = None) -> DataFrame:
    """Rows each rule removes, per fraud label (0, 1 or null): twelve rows.

    One shuffle groups identical rows and counts their copies; each distinct
    row then carries the first rule that removes it.  A single global
    aggregation (partial per task) sums the removals per rule and label, and
    the one result row is unpivoted to step, rule, tx_fraud, rows_dropped.
    """
    copies = row_copies(raw)
    if stage is not None:
        copies = stage(copies)
    complete = drop_missing(copies.drop("_copies"), TRANSACTION_COLUMNS)
    return _report_from_copies(copies, amount_fences(complete, k))


def _report_from_copies(copies: DataFrame, fence_row: DataFrame) -> DataFrame:
    fences = F.broadcast(
        fence_row.select(F.col("lower").alias("_lower"), F.col("upper").alias("_upper"))
    )
    missing = F.lit(False)
    for c in TRANSACTION_COLUMNS:
        missing = missing | F.col(c).isNull()
    missing = missing | F.isnan("tx_amount")
    a = F.col("tx_amount")
    outlier = ~((a >= F.col("_lower")) & (a <= F.col("_upper")))
    unknown = F.col("customer_id").eqNullSafe(F.lit(UNKNOWN_CUSTOMER))
    first_rule = (
        F.when(missing, F.lit(2))
        .when(F.coalesce(outlier, F.lit(True)), F.lit(3))
        .when(unknown, F.lit(4))
    )
    tagged = copies.crossJoin(fences).select(
        "tx_fraud", "_copies", first_rule.alias("_rule")
    )
    labels = [0, 1, None]

    def label_is(value):
        return F.col("tx_fraud").isNull() if value is None else (F.col("tx_fraud") == value)

    sums = []
    for li, label in enumerate(labels):
        sums.append(F.sum(F.when(label_is(label), F.col("_copies") - 1)).alias(f"d1_{li}"))
        for step in (2, 3, 4):
            hit = label_is(label) & (F.col("_rule") == step)
            sums.append(F.count(F.when(hit, F.lit(1))).alias(f"d{step}_{li}"))
    totals = tagged.agg(*sums)
    entries = []
    for step, rule in enumerate(RULES, start=1):
        for li, label in enumerate(labels):
            entries.append(
                F.struct(
                    F.lit(step).alias("step"),
                    F.lit(rule).alias("rule"),
                    F.lit(label).cast("int").alias("tx_fraud"),
                    F.coalesce(F.col(f"d{step}_{li}"), F.lit(0)).cast("long").alias("rows_dropped"),
                )
            )
    return totals.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
