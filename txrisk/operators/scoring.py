"""Decoding and scoring of message records and request bodies.

Refused records are kept beside the scored ones with a status and a reason,
never dropped and never allowed to fail the job.  Scoring runs the model over
every row in one pass: refused rows get harmless stand-in inputs and their
outputs are nulled, so no second reading of the input is needed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.codec import decode_messages_frame, prediction_message, validate_requests_frame

def _stand_in_inputs() -> dict:
    """Harmless model inputs for refused rows, whose outputs are nulled anyway."""
    return {
        "tx_amount": F.lit(0.0),
        "terminal_id": F.lit(0).cast("bigint"),
        "tx_datetime": F.lit("1970-01-01T00:00:00Z").cast("timestamp"),
    }


def decode_messages(records: DataFrame) -> DataFrame:
    """partition, offset, timestamp, raw text, accepted, reason and the nine typed fields."""
    with_raw = records.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("raw"))
    return decode_messages_frame(with_raw, "raw", ["partition", "offset", "timestamp", "raw"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, received_at, body, accepted, reason and the seven typed fields."""
    return validate_requests_frame(requests, "body", ["request_id", "received_at", "body"])


def score_decoded(model: PipelineModel, decoded: DataFrame, keep: list[str]) -> DataFrame:
    """Add probability and prediction for accepted rows (null for refused ones).

    ``decoded`` has ``accepted`` and the model inputs (tx_amount, terminal_id,
    tx_datetime); ``keep`` columns are carried through unchanged.
    """
    from pyspark.ml.functions import vector_to_array

    ok = F.col("accepted")
    inputs = decoded.select(
        ok.alias("_ok"),
        *[F.col(c).alias(f"_k_{c}") for c in keep],
        *[F.when(ok, F.col(c)).otherwise(stand_in).alias(c) for c, stand_in in _stand_in_inputs().items()],
    )
    out = model.transform(inputs)
    p = vector_to_array("probability")[1]
    okc = F.col("_ok")
    return out.select(
        *[F.col(f"_k_{c}").alias(c) for c in keep],
        F.when(okc, p).alias("probability"),
        F.when(okc, F.when(p > 0.5, 1.0).otherwise(0.0)).alias("prediction"),
    )


def scored_messages(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Every record with status 'scored' or 'rejected', score, prediction message and reason."""
    decoded = decode_messages(records)
    keep = ["partition", "offset", "timestamp", "accepted", "reason", "transaction_id", "tx_datetime",
            "tx_amount", "tx_fraud", "raw"]
    s = score_decoded(model, decoded, keep)
    ok = F.col("accepted")
    return s.select(
        "partition", "offset", "timestamp",
        F.when(ok, "scored").otherwise("rejected").alias("status"),
        "transaction_id", "tx_datetime", "tx_amount", "tx_fraud", "probability", "prediction",
        F.when(ok, prediction_message(F.col("transaction_id"), F.col("probability"), F.col("prediction"))).alias("value"),
        "reason", "raw",
    )
