"""JSON message formats and strict, typed decoding of messages and requests.

Decoding parses each text once into Spark's VARIANT type and inspects the JSON
type of every field, so a quoted number, a fraction where an integer belongs,
an id beyond 64 bits or an impossible date is told apart from a good value and
reported, instead of silently becoming null as ``from_json`` would make it.
Each refused record gets the name of the first check it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.schema import REQUEST_COLUMNS, TRANSACTION_COLUMNS

# ISO-8601 date and time: 'T' or space, optional fraction, optional Z or +hh:mm.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1
_JSON_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- encoding


def encode_transaction_value(prefix: str = "") -> Column:
    """JSON text of the nine transaction fields in schema order.

    Null fields and a NaN or infinite amount are left out; tx_datetime is UTC
    text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` cut to milliseconds.
    """
    fields = []
    for name in TRANSACTION_COLUMNS:
        c = F.col(prefix + name)
        if name == "tx_amount":
            c = F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
        fields.append(c.alias(name))
    return F.to_json(
        F.struct(*fields),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"},
    )


def prediction_message(transaction_id, probability, prediction) -> Column:
    """``{"transaction_id":id,"probability":{"type":1,"values":[1-p,p]},"prediction":c}``.

    The probability is written the way Spark ML serialises a dense vector.
    """
    p = _col(probability).cast("double")
    vector = F.struct(F.lit(1).alias("type"), F.array(1 - p, p).alias("values"))
    return F.to_json(
        F.struct(
            _col(transaction_id).cast("long").alias("transaction_id"),
            vector.alias("probability"),
            _col(prediction).cast("double").alias("prediction"),
        )
    )


# ---------------------------------------------------------------- decoding

_TYPES = {
    "transaction_id": "bigint",
    "tx_datetime": "timestamp",
    "customer_id": "bigint",
    "terminal_id": "bigint",
    "tx_amount": "double",
    "tx_time_seconds": "int",
    "tx_time_days": "int",
    "tx_fraud": "int",
    "tx_fraud_scenario": "int",
}


def parse_utc_timestamp(text) -> Column:
    """ISO-8601 text to a timestamp; no zone means UTC; null when not valid."""
    s = _col(text)
    with_zone = F.when(s.rlike(HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_DATETIME), with_zone.try_cast("timestamp"))


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """Text of the first check whose condition holds (null conditions count as failed)."""
    expr = None
    for failed, text in checks:
        cond = F.coalesce(failed, F.lit(True))
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def _parsed(df: DataFrame, text_col: str, names: list[str], what: str) -> DataFrame:
    """Stage the parse: the document once, each field's sub-value and JSON type once.

    The parser ignores what follows the first value, so the text must also parse
    inside an object and inside an array: trailing text breaks at least one.
    """
    text = F.col(text_col)
    alone = (
        F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    )
    doc = F.when(alone, F.try_parse_json(text))
    staged = df.withColumn("_doc", doc)
    staged = staged.select(
        "*", *[F.variant_get(F.col("_doc"), f"$.{n}", "variant").alias(f"_v_{n}") for n in names]
    )
    staged = staged.select(
        "*",
        F.schema_of_variant(F.col("_doc")).alias("_t_doc"),
        *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in names],
    )
    t = F.col(text_col)
    doc_reason = _first_failure(
        (t.isNull(), f"null {what}"),
        (~F.is_valid_utf8(t), f"{what} is not valid UTF-8"),
        (F.trim(t) == "", f"empty {what}"),
        (F.col("_doc").isNull(), f"{what} is not valid JSON"),
        (~F.col("_t_doc").startswith("OBJECT"), f"{what} is not a JSON object"),
    )
    return staged.withColumn("_r_doc", doc_reason)


def _missing(n: str) -> Column:
    v = F.col(f"_v_{n}")
    return v.isNull() | F.is_variant_null(v)


def _datetime_check(n: str) -> tuple[Column, Column]:
    text = F.try_variant_get(F.col(f"_v_{n}"), "$", "string")
    ts = parse_utc_timestamp(text)
    reason = _first_failure(
        (_missing(n), f"missing {n}"),
        (F.col(f"_t_{n}") != "STRING", f"{n} is not a JSON string"),
        (~text.rlike(ISO_DATETIME), f"{n} is not an ISO-8601 date and time"),
        (ts.isNull(), f"{n} is not a valid date and time"),
    )
    return ts, reason


def _finish(staged: DataFrame, keep: list[str], names: list[str], types: dict[str, str]) -> DataFrame:
    """Typed columns and the first failed check of each row, decoded once.

    The optimizer moves a filter on ``accepted`` below the columns it is made of and
    would repeat the whole decoding in it, many times per row.  Filters stay above
    a generator's output.
    """
    reason = F.coalesce(F.col("_r_doc"), *[F.col(f"_r_{n}") for n in names])
    fields = F.struct(*[F.col(f"_x_{n}") for n in types], reason.alias("reason"))
    with_reason = staged.select(*keep, F.inline(F.array(fields)))
    ok = F.col("reason").isNull()
    return with_reason.select(
        *keep,
        ok.alias("accepted"),
        "reason",
        *[F.when(ok, F.col(f"_x_{n}")).otherwise(F.lit(None).cast(t)).alias(n) for n, t in types.items()],
    )


def decode_messages_frame(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Strict decoding of topic message texts into typed transaction columns.

    Adds ``accepted``, ``reason`` (the first failed check, null when
    accepted) and the nine transaction columns (null when refused) to the
    ``keep`` columns.  Rules: one JSON object; ids JSON integers within 64
    bits; tx_time_seconds and tx_time_days JSON integers within 32 bits;
    tx_amount a finite JSON number; tx_datetime an ISO-8601 string.  Labels
    are kept when JSON integers within 32 bits, else null.  Extra fields are
    ignored.
    """
    names = TRANSACTION_COLUMNS
    staged = _parsed(df, text_col, names, "value")
    cols = []
    for n in names:
        v, typ = F.col(f"_v_{n}"), F.col(f"_t_{n}")
        as_long = F.try_variant_get(v, "$", "bigint")
        if n == "tx_datetime":
            value, reason = _datetime_check(n)
        elif n in ("transaction_id", "customer_id", "terminal_id"):
            value = as_long
            reason = _first_failure(
                (_missing(n), f"missing {n}"),
                (~typ.isin(_JSON_INTEGER_TYPES), f"{n} is not a 64-bit JSON integer"),
            )
        elif n in ("tx_time_seconds", "tx_time_days"):
            value = as_long.try_cast("int")
            reason = _first_failure(
                (_missing(n), f"missing {n}"),
                (~typ.isin(_JSON_INTEGER_TYPES) | ~as_long.between(_INT32_MIN, _INT32_MAX),
                 f"{n} is not a 32-bit JSON integer"),
            )
        elif n == "tx_amount":
            value = F.try_variant_get(v, "$", "double")
            number = typ.isin(*_JSON_INTEGER_TYPES, "DOUBLE", "FLOAT") | typ.startswith("DECIMAL")
            reason = _first_failure(
                (_missing(n), f"missing {n}"),
                (~number, f"{n} is not a JSON number"),
                (F.isnan(value) | (F.abs(value) == float("inf")), f"{n} is not finite"),
            )
        else:
            ok = typ.isin(_JSON_INTEGER_TYPES) & as_long.between(_INT32_MIN, _INT32_MAX)
            value = F.when(ok, as_long.cast("int"))
            reason = F.lit(None).cast("string")
        cols += [value.alias(f"_x_{n}"), reason.alias(f"_r_{n}")]
    checked = staged.select(*keep, "_r_doc", *cols)
    return _finish(checked, keep, names, _TYPES)


def _lenient_long(n: str) -> tuple[Column, Column]:
    """A JSON integer, a JSON number with zero fraction, or a string of digits (64 bits)."""
    v, typ = F.col(f"_v_{n}"), F.col(f"_t_{n}")
    as_long = F.try_variant_get(v, "$", "bigint")
    exact = F.try_variant_get(v, "$", "decimal(38,18)")
    as_double = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    value = (
        F.when(typ.isin(_JSON_INTEGER_TYPES), as_long)
        .when(typ.startswith("DECIMAL") & (as_long.cast("decimal(38,18)") == exact), as_long)
        .when(
            typ.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)) & (as_double >= -(2.0**63)) & (as_double < 2.0**63),
            as_double.cast("bigint"),
        )
        .when((typ == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    )
    reason = _first_failure((_missing(n), f"missing {n}"), (value.isNull(), f"{n} is not a 64-bit integer"))
    return value, reason


def _lenient_double(n: str) -> tuple[Column, Column]:
    """A finite JSON number or a string holding a decimal number."""
    v, typ = F.col(f"_v_{n}"), F.col(f"_t_{n}")
    as_double = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    number = typ.isin(*_JSON_INTEGER_TYPES, "DOUBLE", "FLOAT") | typ.startswith("DECIMAL")
    value = F.when(number, as_double).when((typ == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    reason = _first_failure(
        (_missing(n), f"missing {n}"),
        (value.isNull(), f"{n} is not a number"),
        (F.isnan(value) | (F.abs(value) == float("inf")), f"{n} is not finite"),
    )
    return value, reason


def validate_requests_frame(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Validation of scoring request bodies into seven typed columns.

    Valid when the body is one JSON object with the seven request fields, none
    null: integer fields as JSON integers, numbers with zero fraction or digit
    strings within 64 bits; tx_amount a finite number or a decimal string;
    tx_datetime an ISO-8601 string.  Adds ``accepted``, ``reason`` and the
    seven fields (integers as bigint, null when refused) to ``keep``.
    """
    names = REQUEST_COLUMNS
    staged = _parsed(df, text_col, names, "body")
    cols = []
    for n in names:
        if n == "tx_datetime":
            value, reason = _datetime_check(n)
        elif n == "tx_amount":
            value, reason = _lenient_double(n)
        else:
            value, reason = _lenient_long(n)
        cols += [value.alias(f"_x_{n}"), reason.alias(f"_r_{n}")]
    checked = staged.select(*keep, "_r_doc", *cols)
    types = {n: ("bigint" if _TYPES[n] == "int" else _TYPES[n]) for n in names}
    return _finish(checked, keep, names, types)
