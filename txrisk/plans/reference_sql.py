"""Reference SQL (DuckDB dialect) of the reports whose result SQL can state.

Each constant computes the same rows as the plan function of the same name,
over views named like the stored tables (``tx_raw``, ``holdout_scores``,
``model_runs``).  Tests run them in DuckDB and compare with the Spark result.
They are written for clarity, not speed.
"""

from txrisk.functions.uniform import POISSON1_CDF

_COLS = (
    "transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, "
    "tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario"
)

_NOT_MISSING = (
    "transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL "
    "AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_time_seconds IS NOT NULL "
    "AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL "
    "AND NOT isnan(tx_amount)"
)

_HOUR = "CAST(hour(timezone('UTC', tx_datetime)) AS INTEGER)"
_MONTH = "CAST(date_trunc('month', timezone('UTC', tx_datetime)) AS DATE)"


def _u(salt_sql: str, key: str = "transaction_id") -> str:
    return (
        f"(CAST(concat('0x', substr(md5(concat({salt_sql}, ':', CAST({key} AS VARCHAR))), 1, 8)) AS BIGINT)"
        " / 4294967296.0)"
    )


# Deduplicated, complete rows; the fences; the prepared table.
_PREPARED_CTES = f"""
dedup AS (SELECT DISTINCT {_COLS} FROM tx_raw),
complete AS (SELECT * FROM dedup WHERE {_NOT_MISSING}),
fences AS (
  SELECT quantile_cont(tx_amount, 0.25) AS q1, quantile_cont(tx_amount, 0.75) AS q3 FROM complete
),
prepared AS (
  SELECT c.* FROM complete c, fences f
  WHERE c.tx_amount >= f.q1 - 1.5 * (f.q3 - f.q1) AND c.tx_amount <= f.q3 + 1.5 * (f.q3 - f.q1)
    AND c.customer_id IS DISTINCT FROM -9999
)"""

SCAN_TRANSACTIONS = f"SELECT {_COLS} FROM tx_raw"

DROP_DUPLICATES = f"SELECT DISTINCT {_COLS} FROM tx_raw"

DROP_MISSING = f"SELECT {_COLS} FROM tx_raw WHERE {_NOT_MISSING}"

DROP_UNKNOWN_CUSTOMER = f"SELECT {_COLS} FROM tx_raw WHERE customer_id IS DISTINCT FROM -9999"

DROP_AMOUNT_OUTLIERS = f"""
WITH q AS (
  SELECT quantile_cont(tx_amount, 0.25) AS q1, quantile_cont(tx_amount, 0.75) AS q3
  FROM tx_raw WHERE tx_amount IS NOT NULL AND NOT isnan(tx_amount)
)
SELECT {_COLS} FROM tx_raw, q
WHERE tx_amount IS NOT NULL AND NOT isnan(tx_amount)
  AND tx_amount >= q1 - 1.5 * (q3 - q1) AND tx_amount <= q3 + 1.5 * (q3 - q1)
"""

AMOUNT_FENCES = f"""
WITH {_PREPARED_CTES.strip()}
SELECT CAST(count(*) AS BIGINT) AS n,
       quantile_cont(tx_amount, 0.25) AS q1,
       quantile_cont(tx_amount, 0.75) AS q3,
       quantile_cont(tx_amount, 0.75) - quantile_cont(tx_amount, 0.25) AS iqr,
       quantile_cont(tx_amount, 0.25) - 1.5 * (quantile_cont(tx_amount, 0.75) - quantile_cont(tx_amount, 0.25)) AS lower,
       quantile_cont(tx_amount, 0.75) + 1.5 * (quantile_cont(tx_amount, 0.75) - quantile_cont(tx_amount, 0.25)) AS upper
FROM complete
"""

PREPARE_TRANSACTIONS = f"WITH {_PREPARED_CTES.strip()} SELECT * FROM prepared"

CLEANING_REPORT = f"""
WITH copies AS (SELECT {_COLS}, count(*) AS c FROM tx_raw GROUP BY ALL),
complete AS (SELECT * FROM copies WHERE {_NOT_MISSING}),
q AS (SELECT quantile_cont(tx_amount, 0.25) AS q1, quantile_cont(tx_amount, 0.75) AS q3 FROM complete),
tagged AS (
  SELECT tx_fraud, c,
         CASE WHEN NOT ({_NOT_MISSING}) THEN 2
              WHEN NOT (tx_amount >= q1 - 1.5 * (q3 - q1) AND tx_amount <= q3 + 1.5 * (q3 - q1)) THEN 3
              WHEN customer_id = -9999 THEN 4 END AS rule
  FROM copies, q
),
labels AS (SELECT * FROM (VALUES (0), (1), (NULL)) t(tx_fraud)),
steps AS (SELECT * FROM (VALUES (1, 'duplicates'), (2, 'missing'), (3, 'outliers'), (4, 'unknown_customer')) s(step, rule))
SELECT CAST(s.step AS INTEGER) AS step, s.rule, CAST(l.tx_fraud AS INTEGER) AS tx_fraud,
       CAST(coalesce((SELECT sum(CASE WHEN s.step = 1 THEN t.c - 1 WHEN t.rule = s.step THEN 1 ELSE 0 END)
                      FROM tagged t WHERE t.tx_fraud IS NOT DISTINCT FROM l.tx_fraud), 0) AS BIGINT) AS rows_dropped
FROM steps s, labels l
"""

HOUR_OF_DAY = f"SELECT transaction_id, tx_datetime, {_HOUR} AS hour FROM tx_raw"

TIME_OF_DAY = f"SELECT transaction_id, {_HOUR} AS hour, CAST({_HOUR} // 6 AS INTEGER) AS time_of_day FROM tx_raw"

FRAUD_RATE_BY_TIME_OF_DAY = f"""
WITH {_PREPARED_CTES.strip()},
t AS (SELECT CAST({_HOUR} // 6 AS INTEGER) AS time_of_day, tx_fraud, tx_amount FROM prepared)
SELECT time_of_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS frauds,
       count(*) FILTER (WHERE tx_fraud = 1) / count(*) AS fraud_rate,
       coalesce(sum(tx_amount) FILTER (WHERE tx_fraud = 1), 0.0) AS fraud_amount
FROM t GROUP BY time_of_day
"""

_MONTHLY = f"""
m AS (
  SELECT {_MONTH} AS month, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS frauds,
         coalesce(sum(tx_amount) FILTER (WHERE tx_fraud = 1), 0.0) AS fraud_amount
  FROM complete WHERE customer_id IS DISTINCT FROM -9999 GROUP BY 1
)"""

MONTHLY_FRAUD_TOTALS = f"""
WITH {_PREPARED_CTES.strip()}, {_MONTHLY.strip()}
SELECT month, rows, frauds, frauds / rows AS fraud_share, fraud_amount,
       CASE WHEN fraud_amount > 0 THEN greatest(0.0, 1 - 500000.0 / fraud_amount) ELSE 0.0 END AS required_recall
FROM m
"""

REQUIRED_RECALL = f"""
WITH {_PREPARED_CTES.strip()}, {_MONTHLY.strip()},
w AS (SELECT month, fraud_amount FROM m WHERE frauds > 0 ORDER BY fraud_amount DESC, month ASC LIMIT 1)
SELECT CAST(500000.0 AS DOUBLE) AS budget,
       (SELECT CAST(count(*) AS BIGINT) FROM m WHERE frauds > 0) AS months,
       w.month AS worst_month, w.fraud_amount AS worst_fraud_amount,
       CASE WHEN w.fraud_amount > 0 THEN greatest(0.0, 1 - 500000.0 / w.fraud_amount) ELSE 0.0 END AS required_recall
FROM (SELECT 1 AS one) d LEFT JOIN w ON true
"""

TRAIN_TEST_SPLIT = f"""
WITH {_PREPARED_CTES.strip()}
SELECT transaction_id, tx_fraud, CASE WHEN {_u("'split42'")} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM prepared
"""

PREPARED_SPLIT_COUNTS = f"""
WITH s AS ({TRAIN_TEST_SPLIT.replace("SELECT transaction_id, tx_fraud,", "SELECT transaction_id, tx_fraud, tx_amount,")})
SELECT split, tx_fraud, CAST(count(*) AS BIGINT) AS rows, sum(tx_amount) AS amount FROM s GROUP BY split, tx_fraud
"""

SAMPLE_CAPPED = f"""
SELECT {_COLS} FROM (SELECT *, {_u("'sample'")} AS u FROM tx_raw) t
WHERE u < 0.1
ORDER BY u, transaction_id NULLS FIRST, tx_datetime NULLS FIRST, customer_id NULLS FIRST,
         terminal_id NULLS FIRST, tx_amount NULLS FIRST, tx_time_seconds NULLS FIRST,
         tx_time_days NULLS FIRST, tx_fraud NULLS FIRST, tx_fraud_scenario NULLS FIRST
LIMIT 400
"""

ONE_HOT = f"""
WITH {_PREPARED_CTES.strip()},
t AS (SELECT transaction_id, CAST({_HOUR} // 6 AS INTEGER) AS time_of_day FROM prepared)
SELECT transaction_id, time_of_day,
       [CAST(time_of_day = 0 AS DOUBLE), CAST(time_of_day = 1 AS DOUBLE), CAST(time_of_day = 2 AS DOUBLE)] AS ohe
FROM t
"""

_FEATURES = f"""
feat AS (
  SELECT transaction_id, tx_fraud,
         CASE WHEN {_u("'split42'")} < 0.7 THEN 'train' ELSE 'test' END AS split,
         CAST(tx_amount AS DOUBLE) AS f0, CAST(terminal_id AS DOUBLE) AS f1, CAST({_HOUR} AS DOUBLE) AS f2,
         CAST({_HOUR} // 6 = 0 AS DOUBLE) AS f3, CAST({_HOUR} // 6 = 1 AS DOUBLE) AS f4,
         CAST({_HOUR} // 6 = 2 AS DOUBLE) AS f5
  FROM prepared
)"""

ASSEMBLE_FEATURES = f"""
WITH {_PREPARED_CTES.strip()}, {_FEATURES.strip()}
SELECT transaction_id, tx_fraud, [f0, f1, f2, f3, f4, f5] AS features FROM feat
"""

_STDDEVS = """
sd AS (
  SELECT stddev_samp(f0) AS s0, stddev_samp(f1) AS s1, stddev_samp(f2) AS s2,
         stddev_samp(f3) AS s3, stddev_samp(f4) AS s4, stddev_samp(f5) AS s5
  FROM feat WHERE split = 'train'
)"""

SCALER_STDDEVS = f"""
WITH {_PREPARED_CTES.strip()}, {_FEATURES.strip()}, {_STDDEVS.strip()}
SELECT 0 AS slot, 'tx_amount' AS name, s0 AS stddev FROM sd UNION ALL
SELECT 1, 'terminal_id', s1 FROM sd UNION ALL
SELECT 2, 'hour', s2 FROM sd UNION ALL
SELECT 3, 'time_of_day_0', s3 FROM sd UNION ALL
SELECT 4, 'time_of_day_1', s4 FROM sd UNION ALL
SELECT 5, 'time_of_day_2', s5 FROM sd
"""


def _scaled(i: int) -> str:
    return f"CASE WHEN s{i} IS NULL OR s{i} = 0 OR isnan(s{i}) THEN 0.0 ELSE f{i} / s{i} END"


SCALE_FEATURES = f"""
WITH {_PREPARED_CTES.strip()}, {_FEATURES.strip()}, {_STDDEVS.strip()}
SELECT transaction_id, split, [{", ".join(_scaled(i) for i in range(6))}] AS scaled FROM feat, sd
"""

# ------------------------------------------------------------------ holdout scores

_OBS = "obs AS (SELECT DISTINCT run_id, transaction_id, tx_datetime, tx_amount, tx_fraud, probability FROM holdout_scores)"

_COUNTS = """
c AS (
  SELECT run_id, probability,
         sum(CASE WHEN tx_fraud = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN tx_fraud = 1 THEN 0 ELSE 1 END) AS neg
  FROM obs GROUP BY run_id, probability
)"""

ROC_AUC = f"""
WITH {_OBS}, {_COUNTS.strip()},
r AS (SELECT *, sum(neg) OVER (PARTITION BY run_id ORDER BY probability ROWS UNBOUNDED PRECEDING) - neg AS below FROM c)
SELECT run_id, CAST(sum(pos) AS BIGINT) AS n_fraud, CAST(sum(neg) AS BIGINT) AS n_other,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
FROM r GROUP BY run_id
"""

_CURVE = """
curve AS (
  SELECT run_id, probability AS threshold,
         sum(pos + neg) OVER w AS flagged, sum(pos) OVER w AS tp,
         sum(pos) OVER (PARTITION BY run_id) AS frauds
  FROM c WINDOW w AS (PARTITION BY run_id ORDER BY probability DESC ROWS UNBOUNDED PRECEDING)
)"""

PRECISION_RECALL_CURVE = f"""
WITH {_OBS}, {_COUNTS.strip()}, {_CURVE.strip()}
SELECT run_id, threshold, CAST(flagged AS BIGINT) AS flagged, CAST(tp AS BIGINT) AS tp,
       tp / flagged AS precision, CASE WHEN frauds > 0 THEN tp / frauds END AS recall
FROM curve
"""

_BEST = """
best AS (
  SELECT * FROM (
    SELECT run_id, threshold, tp, flagged, tp / flagged AS precision, tp / frauds AS recall,
           row_number() OVER (PARTITION BY run_id ORDER BY tp / frauds DESC, threshold DESC) AS rn
    FROM curve WHERE frauds > 0 AND tp / flagged >= 0.95
  ) x WHERE rn = 1
)"""

THRESHOLD_AT_PRECISION = f"""
WITH {_OBS}, {_COUNTS.strip()}, {_CURVE.strip()}, {_BEST.strip()}
SELECT run_id, threshold, CAST(tp AS BIGINT) AS tp, CAST(flagged - tp AS BIGINT) AS fp, precision, recall FROM best
"""

EVALUATE_HOLDOUT = f"""
WITH {_OBS}, {_COUNTS.strip()}, {_CURVE.strip()}, {_BEST.strip()},
auc AS ({ROC_AUC.replace(f"WITH {_OBS}, {_COUNTS.strip()},", "WITH").strip()}),
n AS (SELECT run_id, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS n_fraud FROM obs GROUP BY run_id)
SELECT n.run_id, n.n, n.n_fraud, auc.auc, best.threshold, best.precision, best.recall
FROM n LEFT JOIN auc USING (run_id) LEFT JOIN best USING (run_id)
"""

CONFUSION_AT_THRESHOLD = f"""
WITH {_OBS},
k AS (
  SELECT run_id,
         count(*) FILTER (WHERE probability >= 0.5 AND tx_fraud = 1) AS tp,
         count(*) FILTER (WHERE probability >= 0.5 AND tx_fraud = 0) AS fp,
         count(*) FILTER (WHERE probability < 0.5 AND tx_fraud = 1) AS fn,
         count(*) FILTER (WHERE probability < 0.5 AND tx_fraud = 0) AS tn
  FROM obs GROUP BY run_id
)
SELECT run_id, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM k
"""

MONTHLY_LOSS = f"""
WITH {_OBS}
SELECT run_id, {_MONTH} AS month,
       CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS frauds,
       coalesce(sum(tx_amount) FILTER (WHERE tx_fraud = 1), 0.0) AS fraud_amount,
       CAST(count(*) FILTER (WHERE tx_fraud = 1 AND probability < 0.5) AS BIGINT) AS missed,
       coalesce(sum(tx_amount) FILTER (WHERE tx_fraud = 1 AND probability < 0.5), 0.0) AS missed_amount,
       coalesce(sum(tx_amount) FILTER (WHERE tx_fraud = 1 AND probability < 0.5), 0.0) <= 500000.0 AS within_budget
FROM obs GROUP BY run_id, {_MONTH}
"""

_POISSON_COUNT = " + ".join(f"CAST(u >= {v!r} AS INTEGER)" for v in POISSON1_CDF)

_WEIGHTS = f"""
w AS (
  SELECT run_id, replicate, transaction_id, probability, tx_fraud, {_POISSON_COUNT} AS weight
  FROM (
    SELECT o.*, CAST(b.replicate AS INTEGER) AS replicate,
           {_u("concat('boot:', o.run_id, ':', CAST(b.replicate AS VARCHAR))", "o.transaction_id")} AS u
    FROM obs o, range(100) b(replicate)
  ) x
)"""

BOOTSTRAP_RESAMPLE = f"""
WITH {_OBS}, {_WEIGHTS.strip()}
SELECT run_id, replicate, transaction_id, CAST(weight AS INTEGER) AS weight FROM w WHERE weight > 0
"""

BOOTSTRAP_AUC = f"""
WITH {_OBS}, {_WEIGHTS.strip()},
c AS (
  SELECT run_id, replicate, probability,
         sum(CASE WHEN tx_fraud = 1 THEN weight ELSE 0 END) AS pos,
         sum(CASE WHEN tx_fraud = 1 THEN 0 ELSE weight END) AS neg
  FROM w GROUP BY ALL
),
r AS (
  SELECT *, sum(neg) OVER (PARTITION BY run_id, replicate ORDER BY probability ROWS UNBOUNDED PRECEDING) - neg AS below
  FROM c
),
a AS (
  SELECT run_id, replicate,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
  FROM r GROUP BY run_id, replicate
),
g AS (SELECT DISTINCT o.run_id, CAST(b.replicate AS INTEGER) AS replicate FROM obs o, range(100) b(replicate))
SELECT g.run_id, g.replicate, a.auc FROM g LEFT JOIN a USING (run_id, replicate)
"""

BOOTSTRAP_MEAN = f"""
WITH b AS ({BOOTSTRAP_AUC.strip()})
SELECT run_id, CAST(count(auc) AS BIGINT) AS replicates, avg(auc) AS mean_auc FROM b GROUP BY run_id
"""

# ------------------------------------------------------------------ run history


def _param(suffix: str) -> str:
    hits = f"list_filter(params, lambda e: suffix(e.key, '{suffix}'))"
    return f"CASE WHEN len({hits}) > 0 THEN {hits}[-1].value END"


def _int_param(suffix: str) -> str:
    d = f"TRY_CAST({_param(suffix)} AS DOUBLE)"
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS INTEGER) END"


RUN_PARAMS = f"""
SELECT run_id, experiment,
       {_int_param('__maxDepth')} AS max_depth,
       {_int_param('__maxIter')} AS max_iter,
       TRY_CAST({_param('__subsamplingRate')} AS DOUBLE) AS subsampling_rate
FROM model_runs
"""

CHAMPION_FROM_HISTORY = """
SELECT experiment, run_id, started_at, test_bootstrap_roc_auc, model_path
FROM model_runs
WHERE experiment = 'tx-risk' AND test_bootstrap_roc_auc IS NOT NULL AND NOT isnan(test_bootstrap_roc_auc)
ORDER BY test_bootstrap_roc_auc DESC, started_at DESC, run_id DESC
LIMIT 1
"""

TERMINAL_FRAUD_PROFILE = f"""
WITH {_PREPARED_CTES.strip()},
per AS (
  SELECT terminal_id, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS frauds,
         coalesce(sum(tx_amount) FILTER (WHERE tx_fraud = 1), 0.0) AS fraud_amount
  FROM prepared GROUP BY terminal_id
)
SELECT terminal_id, rows, frauds, frauds / rows AS fraud_rate, fraud_amount,
       rows / (SELECT count(*) FROM prepared) AS share
FROM per
"""

THRESHOLD_COST_CURVE = f"""
WITH {_OBS},
c AS (
  SELECT run_id, probability, count(*) AS n,
         count(*) FILTER (WHERE tx_fraud = 1) AS pos,
         coalesce(sum(CAST(tx_amount AS DECIMAL(38, 9))) FILTER (WHERE tx_fraud = 1), 0) AS amount
  FROM obs GROUP BY run_id, probability
),
w AS (
  SELECT run_id, probability, sum(n) OVER o AS flagged, sum(pos) OVER o AS tp, sum(amount) OVER o AS caught,
         sum(amount) OVER (PARTITION BY run_id) AS total
  FROM c WINDOW o AS (PARTITION BY run_id ORDER BY probability DESC ROWS UNBOUNDED PRECEDING)
)
SELECT run_id, probability AS threshold, CAST(flagged AS BIGINT) AS flagged, CAST(tp AS BIGINT) AS tp,
       CAST(flagged - tp AS BIGINT) AS false_positives, CAST(caught AS DOUBLE) AS caught_amount,
       CAST(total - caught AS DOUBLE) AS missed_amount
FROM w
"""

BEHAVIOUR_FEATURES = f"""
WITH {_PREPARED_CTES.strip()}
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_fraud,
       count(*) OVER day AS customer_rows_1d, avg(tx_amount) OVER day AS customer_mean_1d,
       count(*) OVER month AS customer_rows_30d, avg(tx_amount) OVER month AS customer_mean_30d,
       count(*) OVER labelled AS terminal_rows,
       avg(CASE WHEN tx_fraud = 1 THEN 1.0 ELSE 0.0 END) OVER labelled AS terminal_fraud_share
FROM prepared
WINDOW
  day AS (PARTITION BY customer_id ORDER BY tx_datetime
          RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  month AS (PARTITION BY customer_id ORDER BY tx_datetime
            RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  labelled AS (PARTITION BY terminal_id ORDER BY tx_datetime
               RANGE BETWEEN INTERVAL 888 HOURS PRECEDING AND INTERVAL '604800.000001 seconds' PRECEDING)
"""

BY_QUERY = {
    "behaviour_features": BEHAVIOUR_FEATURES,
    "scan_transactions": SCAN_TRANSACTIONS,
    "drop_duplicates": DROP_DUPLICATES,
    "drop_missing": DROP_MISSING,
    "drop_unknown_customer": DROP_UNKNOWN_CUSTOMER,
    "drop_amount_outliers": DROP_AMOUNT_OUTLIERS,
    "amount_fences": AMOUNT_FENCES,
    "prepare_transactions": PREPARE_TRANSACTIONS,
    "write_prepared": PREPARE_TRANSACTIONS,
    "cleaning_report": CLEANING_REPORT,
    "hour_of_day": HOUR_OF_DAY,
    "time_of_day": TIME_OF_DAY,
    "fraud_rate_by_time_of_day": FRAUD_RATE_BY_TIME_OF_DAY,
    "monthly_fraud_totals": MONTHLY_FRAUD_TOTALS,
    "required_recall": REQUIRED_RECALL,
    "train_test_split": TRAIN_TEST_SPLIT,
    "prepared_split_counts": PREPARED_SPLIT_COUNTS,
    "sample_capped": SAMPLE_CAPPED,
    "one_hot": ONE_HOT,
    "assemble_features": ASSEMBLE_FEATURES,
    "scaler_stddevs": SCALER_STDDEVS,
    "scale_features": SCALE_FEATURES,
    "roc_auc": ROC_AUC,
    "precision_recall_curve": PRECISION_RECALL_CURVE,
    "threshold_at_precision": THRESHOLD_AT_PRECISION,
    "evaluate_holdout": EVALUATE_HOLDOUT,
    "confusion_at_threshold": CONFUSION_AT_THRESHOLD,
    "monthly_loss": MONTHLY_LOSS,
    "bootstrap_resample": BOOTSTRAP_RESAMPLE,
    "bootstrap_auc": BOOTSTRAP_AUC,
    "bootstrap_mean": BOOTSTRAP_MEAN,
    "run_params": RUN_PARAMS,
    "champion_from_history": CHAMPION_FROM_HISTORY,
    "terminal_fraud_profile": TERMINAL_FRAUD_PROFILE,
    "threshold_cost_curve": THRESHOLD_COST_CURVE,
}
