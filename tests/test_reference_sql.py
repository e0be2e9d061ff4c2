"""Each report equals its DuckDB reference SQL on the stored tables.

The session time zone of the tests is not UTC, so these also show that
hours and months are taken in UTC whatever the session says.
"""

import pytest

from tests.compare import assert_same_rows, duckdb_columns, duckdb_rows
from txrisk.plans import evaluation, history, prepared
from txrisk.plans import reference_sql as R

CASES = {
    "behaviour_features": (prepared.behaviour_features, R.BEHAVIOUR_FEATURES),
    "scan_transactions": (prepared.scan_transactions, R.SCAN_TRANSACTIONS),
    "drop_duplicates": (prepared.drop_duplicates, R.DROP_DUPLICATES),
    "drop_missing": (prepared.drop_missing, R.DROP_MISSING),
    "drop_unknown_customer": (prepared.drop_unknown_customer, R.DROP_UNKNOWN_CUSTOMER),
    "drop_amount_outliers": (prepared.drop_amount_outliers, R.DROP_AMOUNT_OUTLIERS),
    "amount_fences": (prepared.amount_fences, R.AMOUNT_FENCES),
    "prepare_transactions": (prepared.prepare_transactions, R.PREPARE_TRANSACTIONS),
    "write_prepared": (prepared.write_prepared, R.PREPARE_TRANSACTIONS),
    "cleaning_report": (prepared.cleaning_report, R.CLEANING_REPORT),
    "hour_of_day": (prepared.hour_of_day, R.HOUR_OF_DAY),
    "time_of_day": (prepared.time_of_day, R.TIME_OF_DAY),
    "fraud_rate_by_time_of_day": (prepared.fraud_rate_by_time_of_day, R.FRAUD_RATE_BY_TIME_OF_DAY),
    "monthly_fraud_totals": (prepared.monthly_fraud_totals, R.MONTHLY_FRAUD_TOTALS),
    "required_recall": (prepared.required_recall, R.REQUIRED_RECALL),
    "train_test_split": (prepared.train_test_split, R.TRAIN_TEST_SPLIT),
    "prepared_split_counts": (prepared.prepared_split_counts, R.PREPARED_SPLIT_COUNTS),
    "sample_capped": (prepared.sample_capped, R.SAMPLE_CAPPED),
    "one_hot": (prepared.one_hot, R.ONE_HOT),
    "assemble_features": (prepared.assemble_features, R.ASSEMBLE_FEATURES),
    "scaler_stddevs": (prepared.scaler_stddevs, R.SCALER_STDDEVS),
    "scale_features": (prepared.scale_features, R.SCALE_FEATURES),
    "roc_auc": (evaluation.roc_auc, R.ROC_AUC),
    "precision_recall_curve": (evaluation.precision_recall_curve, R.PRECISION_RECALL_CURVE),
    "threshold_at_precision": (evaluation.threshold_at_precision, R.THRESHOLD_AT_PRECISION),
    "evaluate_holdout": (evaluation.evaluate_holdout, R.EVALUATE_HOLDOUT),
    "confusion_at_threshold": (evaluation.confusion_at_threshold, R.CONFUSION_AT_THRESHOLD),
    "monthly_loss": (evaluation.monthly_loss, R.MONTHLY_LOSS),
    "bootstrap_resample": (evaluation.bootstrap_resample, R.BOOTSTRAP_RESAMPLE),
    "bootstrap_auc": (evaluation.bootstrap_auc, R.BOOTSTRAP_AUC),
    "bootstrap_mean": (evaluation.bootstrap_mean, R.BOOTSTRAP_MEAN),
    "run_params": (history.run_params, R.RUN_PARAMS),
    "champion_from_history": (history.champion_from_history, R.CHAMPION_FROM_HISTORY),
    "terminal_fraud_profile": (prepared.terminal_fraud_profile, R.TERMINAL_FRAUD_PROFILE),
    "threshold_cost_curve": (evaluation.threshold_cost_curve, R.THRESHOLD_COST_CURVE),
}


def test_every_reference_has_a_case():
    assert set(R.BY_QUERY) == set(CASES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, tables, name):
    plan, sql = CASES[name]
    df = plan(spark, tables)
    assert df.columns == duckdb_columns(tables, sql)
    assert_same_rows(df.collect(), duckdb_rows(tables, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_tables(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    plan, sql = CASES[name]
    assert_same_rows(plan(spark, odd).collect(), duckdb_rows(odd, sql))
