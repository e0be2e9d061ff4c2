"""Column names and types shared by every job."""

from pyspark.sql import types as T

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_datetime", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_time_seconds", T.IntegerType()),
        T.StructField("tx_time_days", T.IntegerType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField("tx_fraud_scenario", T.IntegerType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# The seven fields a scoring request or message must carry; labels are optional.
REQUEST_COLUMNS = TRANSACTION_COLUMNS[:7]

# Marker the exporting system writes when the paying customer is unknown.
UNKNOWN_CUSTOMER = -9999

# Record layout of a message topic, as Spark's Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

HOLDOUT_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_datetime", T.TimestampType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

PARAM_ENTRY = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

RUN_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("params", T.ArrayType(PARAM_ENTRY)),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("val_roc_auc", T.DoubleType()),
        T.StructField("test_bootstrap_roc_auc", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
    ]
)

REQUEST_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Names of the six model feature slots, in vector order.
FEATURE_NAMES = [
    "tx_amount",
    "terminal_id",
    "hour",
    "time_of_day_0",
    "time_of_day_1",
    "time_of_day_2",
]
