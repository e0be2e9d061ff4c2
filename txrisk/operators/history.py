"""Live transactions folded into the stored history, and copies of it to share."""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.schema import TRANSACTION_COLUMNS, UNKNOWN_CUSTOMER
from txrisk.session import materialize

ID_COLUMNS = ["transaction_id", "customer_id", "terminal_id"]


def not_in_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """One copy of each distinct live transaction that is no row of ``history``.

    Rows are compared on all nine columns, null equal to null and NaN to NaN.  The
    history is first cut to rows whose id occurs among the live ones.  These are few,
    so adaptive execution can send them to the history instead of shuffling it.
    """
    new = materialize(live.select(*TRANSACTION_COLUMNS).dropDuplicates())
    ids = new.select("transaction_id").distinct()
    near = history.select(*TRANSACTION_COLUMNS).join(ids, "transaction_id", "left_semi").alias("old")
    new = new.alias("new")
    same = reduce(Column.__and__, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in TRANSACTION_COLUMNS])
    return new.join(near, same, "left_anti")


_HALF = 0xFFFFFFFF
_ROUNDS = 6


def masked_id(value: Column, secret: str, column: str) -> Column:
    """A 64-bit token for each 64-bit id: a permutation of all ids chosen by ``secret``.

    A Feistel network: in each round one half of the bits is changed by a keyed
    SHA-256 of the other half.  That can be undone whatever the hash gives, so
    different ids never share a token.
    """
    keys = [hashlib.sha256(f"{column}:{i}:{secret}".encode()).hexdigest() for i in range(_ROUNDS)]

    def one_round(halves: Column, key: Column) -> Column:
        digest = F.sha2(F.concat(key, halves["right"].cast("string")), 256)
        changed = halves["left"].bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"))
        return F.struct(halves["right"].alias("left"), changed.alias("right"))

    halves = F.struct(F.shiftrightunsigned(value, 32).alias("left"), value.bitwiseAND(F.lit(_HALF)).alias("right"))

    def joined(halves: Column) -> Column:
        return F.shiftleft(halves["left"], 32).bitwiseOR(halves["right"])

    return F.when(value.isNotNull(), F.aggregate(F.array(*map(F.lit, keys)), halves, one_round, joined))


def mask_history(rows: DataFrame, secret: str | None = None) -> DataFrame:
    """``rows`` with tokens for transaction, customer and terminal ids, all else unchanged.

    The same secret gives the same tokens in every run, so later copies fit earlier
    ones; without one, a new random secret is used and then forgotten.  Nulls stay
    null.  The unknown customer stays as it is, and no other customer's token equals
    it.  Keys made from the secret stand in the query plan, so treat plans and event
    logs of this job as secret, too.
    """
    secret = secret or secrets.token_hex(32)
    tokens = {c: masked_id(F.col(c).cast("long"), secret, c) for c in ID_COLUMNS}
    unknown = F.lit(UNKNOWN_CUSTOMER).cast("long")
    # The one customer whose token is the marker gets the marker's own token instead.
    spare = masked_id(unknown, secret, "customer_id")
    customer = F.when(F.col("customer_id") == unknown, unknown)
    tokens["customer_id"] = customer.otherwise(F.when(tokens["customer_id"] == unknown, spare).otherwise(tokens["customer_id"]))
    return rows.select(*[tokens[c].alias(c) if c in tokens else F.col(c) for c in rows.columns])
