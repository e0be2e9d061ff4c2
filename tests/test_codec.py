"""Strict decoding of messages and requests, and the message formats.

All message and request texts here are made up for the tests.
"""

import datetime as dt
import json

import pytest

from txrisk.functions.codec import encode_transaction_value, validate_requests_frame
from txrisk.operators.scoring import decode_messages, validate_requests
from txrisk.schema import MESSAGE_SCHEMA, REQUEST_COLUMNS, TRANSACTION_SCHEMA

GOOD = {
    "transaction_id": 9000000017,
    "tx_datetime": "2026-03-01T23:11:54+03:00",
    "customer_id": 10008656,
    "terminal_id": 1002173,
    "tx_amount": 276.65,
    "tx_time_seconds": 72714,
    "tx_time_days": 0,
    "tx_fraud": 1,
    "tx_fraud_scenario": 1,
}


def message_frame(spark, values):
    rows = [(0, i, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), "tx-input", None,
             None if v is None else (v if isinstance(v, bytes) else v.encode("utf-8")))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def with_(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def test_message_acceptance(spark):
    cases = {
        json.dumps(GOOD): True,
        with_(channel="web", device_note="x" * 5000): True,
        with_(tx_fraud=..., tx_fraud_scenario=...): True,
        json.dumps(GOOD, indent=2): True,
        with_(tx_datetime="2026-03-01 10:00:00"): True,
        "not json": False,
        '{"transaction_id": 1': False,
        with_(transaction_id=...): False,
        with_(customer_id=None): False,
        with_(tx_amount="41.80"): False,
        with_(terminal_id="T-1001924"): False,
        with_(transaction_id=123456789012345678901234): False,
        with_(tx_time_days=12.5): False,
        with_(tx_time_seconds=2**40): False,
        with_(tx_datetime="2026-02-30T10:00:00Z"): False,
        with_(tx_datetime=""): False,
        with_(tx_datetime=1714580000): False,
        json.dumps(GOOD).replace("276.65", "NaN"): False,
        "[1, 2]": False,
    }
    values = list(cases) + [None, b"\xff\xfe{}"]
    expected = list(cases.values()) + [False, False]
    got = decode_messages(message_frame(spark, values)).orderBy("offset").collect()
    assert [r.accepted for r in got] == expected
    for r in got:
        assert (r.reason is None) == r.accepted
        if not r.accepted:
            assert r.reason and r.transaction_id is None
    assert got[2].tx_fraud is None and got[2].transaction_id == GOOD["transaction_id"]


def test_message_times_are_utc_instants(spark):
    values = [with_(tx_datetime=s) for s in ("2026-05-01T17:30:00Z", "2026-05-01T20:30:00+03:00", "2026-05-01 17:30:00")]
    from pyspark.sql import functions as F

    got = decode_messages(message_frame(spark, values)).select(F.unix_seconds("tx_datetime")).collect()
    assert len({r[0] for r in got}) == 1


def request_frame(spark, bodies):
    rows = [(i, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")


def test_request_validation(spark):
    base = {k: GOOD[k] for k in list(GOOD)[:7]}

    def body(**changes):
        d = dict(base)
        d.update(changes)
        return json.dumps(d)

    cases = {
        body(): True,
        body(transaction_id="9000000017"): True,
        body(customer_id=10008656.0): True,
        body(tx_amount="276.65"): True,
        body(tx_datetime="2026-03-01T20:11:54Z"): True,
        body(tx_fraud=1, comment="made-up free text"): True,
        body(customer_id=-9999): True,
        body(terminal_id=1002173.5): False,
        body(tx_amount="abc"): False,
        body(tx_datetime=1714580000): False,
        body(tx_datetime="yesterday"): False,
        "": False,
        '{"transaction_id": 1': False,
        json.dumps({k: v for k, v in base.items() if k != "tx_time_days"}): False,
    }
    got = validate_requests(request_frame(spark, list(cases))).orderBy("request_id").collect()
    assert [r.accepted for r in got] == list(cases.values())
    ok = [r for r in got if r.accepted]
    assert len({(r.transaction_id, r.customer_id, r.tx_amount) for r in ok[:5]}) == 1
    assert len({r.tx_datetime for r in ok[:5]}) == 1


def test_encode_then_decode_round_trip(spark):
    rows = [
        (1, dt.datetime(2026, 3, 1, 1, 2, 3, 456789, tzinfo=dt.timezone.utc), 10, 20, 12.5, 3, 0, 1, 2),
        (2, dt.datetime(2026, 3, 1, 1, 2, 3, tzinfo=dt.timezone.utc), None, 20, 12.5, 3, 0, None, None),
        (3, dt.datetime(2026, 3, 1, 1, 2, 3, tzinfo=dt.timezone.utc), 10, 20, float("nan"), 3, 0, 0, 0),
    ]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    encoded = df.select(encode_transaction_value().alias("value"))
    texts = [json.loads(r.value) for r in encoded.collect()]
    assert texts[0]["tx_datetime"] == "2026-03-01T01:02:03.456Z"
    assert "customer_id" not in texts[1] and "tx_amount" not in texts[2]
    from pyspark.sql import functions as F

    msgs = encoded.select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit("t").alias("topic"),
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
    )
    decoded = decode_messages(msgs).collect()
    assert [r.accepted for r in sorted(decoded, key=lambda r: r.transaction_id or 0)] in ([True, False, False], [False, False, True])
    good = [r for r in decoded if r.accepted][0]
    assert good.tx_amount == 12.5 and good.tx_fraud_scenario == 2


def test_message_lateness_against_brute_force(spark):
    from txrisk.plans.messages import LATENESS_BUCKETS
    from txrisk.plans import messages as plans

    broker = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    offsets_s = [-30, 0, 59, 60, 3599, 3600, 86399, 86400, 500000]
    values = [with_(tx_datetime=(broker - dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ")) for s in offsets_s]
    values.append("not json")
    rows = [(0, i, broker, "tx-input", None, v.encode()) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    import tempfile, os

    folder = tempfile.mkdtemp(prefix="lateness-")
    df.write.parquet(os.path.join(folder, "tx_messages.parquet"))
    got = {r.bucket: r for r in plans.message_lateness(spark, folder).collect()}

    def bucket_of(s):
        for lo, hi, name in LATENESS_BUCKETS:
            if (lo is None or s >= lo) and (hi is None or s < hi):
                return name

    expected = {}
    for s in offsets_s:
        expected.setdefault(bucket_of(s), []).append(s)
    assert set(got) == set(expected)
    for name, seen in expected.items():
        assert got[name].records == len(seen)
        assert got[name].max_lateness_seconds == max(seen)
        assert got[name].share == pytest.approx(len(seen) / len(offsets_s))


def test_reason_names_the_first_failed_check(spark):
    bad = json.dumps({k: v for k, v in GOOD.items() if k != "transaction_id"} | {"tx_datetime": "2026-02-30T00:00:00Z"})
    got = decode_messages(message_frame(spark, [bad, "{}", "[]"])).orderBy("offset").collect()
    assert got[0].reason == "missing transaction_id"
    assert got[1].reason == "missing transaction_id"
    assert got[2].reason == "value is not a JSON object"


def test_nothing_may_follow_the_object(spark):
    # Bodies made up for the test: one good request with various endings.
    good = (
        '{"transaction_id": 1, "tx_datetime": "2026-05-01T10:00:00", "customer_id": 2, "terminal_id": 3,'
        ' "tx_amount": 4.5, "tx_time_seconds": 5, "tx_time_days": 6}'
    )
    bodies = [good, f" {good} \n", f"{good} garbage", good + good, f"{good}]", f"{good}}}", f"{good},{good}"]
    bodies.append(good.replace(": 2,", ': "2\\n",'))
    rows = [(i, None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")
    got = validate_requests_frame(df, "body", ["request_id"]).collect()
    assert {r.request_id for r in got if r.accepted} == {0, 1}


def test_integers_in_exponent_form_up_to_64_bits(spark):
    cases = {"9.21e18": 9210000000000000000, "-9.223372036854775808e18": -(2**63), "9.223372036854775808e18": None, "1e300": None}
    fields = {n: 1 for n in REQUEST_COLUMNS} | {"tx_datetime": "2020-01-01T00:00:00"}
    body = json.dumps(fields | {"transaction_id": "ID"}).replace('"ID"', "%s")
    df = spark.createDataFrame([(n, body % n) for n in cases], "n string, body string")
    got = {r.n: r.transaction_id for r in validate_requests_frame(df, "body", ["n"]).collect()}
    assert got == cases


def test_a_filter_on_accepted_does_not_repeat_the_decoding(spark, capsys):
    decoded = decode_messages(message_frame(spark, [json.dumps(GOOD), "{"]))

    def reads(df):
        df.explain()
        return capsys.readouterr().out.count("try_variant_get")

    plain = reads(decoded.select("accepted", "tx_datetime"))
    assert 0 < reads(decoded.where("accepted").select("tx_datetime")) <= plain
