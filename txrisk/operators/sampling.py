"""Reproducible splits and capped samples keyed by transaction id.

Membership depends only on u(salt, transaction_id) (see
``txrisk.functions.uniform``), never on partitioning or file order, so rows
sharing an id always fall on the same side and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.uniform import uniform
from txrisk.schema import TRANSACTION_COLUMNS

SPLIT_SALT = "split42"
SAMPLE_SALT = "sample"


def with_split(df: DataFrame, train_fraction: float = 0.7, salt: str = SPLIT_SALT) -> DataFrame:
    """Add ``split``: 'train' when u(salt, transaction_id) < fraction, else 'test'."""
    u = uniform(salt, F.col("transaction_id"))
    return df.withColumn("split", F.when(u < train_fraction, "train").otherwise("test"))


def train_rows(df: DataFrame, train_fraction: float = 0.7, salt: str = SPLIT_SALT) -> DataFrame:
    """Rows on the 'train' side of the split."""
    return df.where(uniform(salt, F.col("transaction_id")) < train_fraction)


def test_rows(df: DataFrame, train_fraction: float = 0.7, salt: str = SPLIT_SALT) -> DataFrame:
    """Rows on the 'test' side of the split."""
    return df.where(uniform(salt, F.col("transaction_id")) >= train_fraction)


def sample_capped(
    df: DataFrame, fraction: float = 0.1, cap: int = 400, salt: str = SAMPLE_SALT
) -> DataFrame:
    """The ``cap`` eligible rows with the smallest u, eligible meaning u < fraction.

    Ties are broken by transaction_id, then the nine columns with nulls first.
    Spark plans the ordered limit as a top-k: each task keeps at most ``cap``
    rows and one task merges those, so no sort of the whole table happens and
    the start of the file is not favoured.
    """
    u = uniform(salt, F.col("transaction_id"))
    eligible = df.withColumn("_u", u).where(F.col("_u") < fraction)
    order = [F.col("_u").asc(), *[F.col(c).asc_nulls_first() for c in TRANSACTION_COLUMNS]]
    return eligible.orderBy(*order).limit(cap).select(*df.columns)
