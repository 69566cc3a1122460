"""Compare every query expressible in SQL with its DuckDB reference query on the shared test tables."""

import pytest

from swipewatch.plans import (
    datasets,
    datasets_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    monitoring,
    monitoring_sql,
    payloads,
    payloads_sql,
    registry,
    registry_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

QUERIES = [
    (datasets.file_fingerprints, datasets_sql.FILE_FINGERPRINTS),
    (datasets.validate_transactions, datasets_sql.RULE_REPORT),
    (datasets.quarantine_transactions, datasets_sql.QUARANTINED_TRANSACTIONS),
    (datasets.dataset_profile, datasets_sql.DATASET_PROFILE),
    (datasets.feature_profile, datasets_sql.FEATURE_PROFILE),
    (datasets.first_rows, datasets_sql.FIRST_ROWS),
    (datasets.split_export, datasets_sql.SPLIT_SIZES),
    (datasets.standard_scale, datasets_sql.SCALED_TRANSACTIONS),
    (datasets.assemble_features, datasets_sql.FEATURE_VECTORS),
    (datasets.class_weights, datasets_sql.CLASS_WEIGHTS),
    (payloads.decode_messages, payloads_sql.DECODED_MESSAGES),
    (payloads.dead_letter_redrive, payloads_sql.RECOVERED_DEAD_LETTERS),
    (payloads.enrich_predictions, payloads_sql.ENRICHED_PREDICTIONS),
    (payloads.display_predictions, payloads_sql.DISPLAYED_PREDICTIONS),
    (payloads.validator_disagreement, payloads_sql.VALIDATOR_DISAGREEMENT),
    (payloads.validate_payloads, payloads_sql.VALIDATED_PAYLOADS),
    (scoring.batch_score_linear, scoring_sql.LINEAR_PREDICTIONS),
    (scoring.batch_score_forest, scoring_sql.FOREST_PREDICTIONS),
    (scoring.shadow_comparison, scoring_sql.SHADOW_COMPARISON),
    (scoring.bundle_backtest, scoring_sql.BACKTEST),
    (scoring.retune_served_threshold, scoring_sql.RETUNED_THRESHOLD),
    (scoring.alert_explanations, scoring_sql.ALERT_EXPLANATIONS),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP),
    (evaluation.choose_threshold, evaluation_sql.CHOSEN_THRESHOLDS),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC),
    (evaluation.average_precision, evaluation_sql.AVERAGE_PRECISION),
    (evaluation.evaluate_candidates, evaluation_sql.CANDIDATE_EVALUATION),
    (evaluation.training_report, evaluation_sql.TRIAL_WINNERS),
    (registry.promotion_gates, registry_sql.PROMOTION_GATES),
    (registry.select_candidate, registry_sql.SELECTED_CANDIDATES),
    (registry.run_metrics, registry_sql.RUN_ENTRIES),
    (registry.champion_history, registry_sql.CHAMPION_HISTORY),
    (registry.model_versions, registry_sql.MODEL_VERSIONS),
    (registry.register_winners, registry_sql.MODEL_STANDINGS),
    (drift.reference_stats, drift_sql.BASELINE_STATISTICS),
    (drift.mean_shift_drift, drift_sql.MEAN_SHIFT),
    (drift.rolling_drift, drift_sql.ROLLING_DRIFT),
    (drift.drift_episodes, drift_sql.DRIFT_EPISODES),
    (drift.drift_gauges, drift_sql.DRIFT_GAUGES),
    (drift.drift_snapshot, drift_sql.DRIFT_SNAPSHOT),
    (drift.amount_distribution_shift, drift_sql.AMOUNT_DISTRIBUTION_SHIFT),
    (drift.fraud_rate_shift, drift_sql.FRAUD_RATE_SHIFT),
    (monitoring.service_dashboard, monitoring_sql.DASHBOARD),
    (monitoring.request_counts, monitoring_sql.REQUEST_COUNTS),
    (monitoring.error_counts, monitoring_sql.ERROR_COUNTS),
    (monitoring.class_counts, monitoring_sql.CLASS_COUNTS),
    (monitoring.probability_histogram, monitoring_sql.PROBABILITY_HISTOGRAM),
    (monitoring.latency_histogram, monitoring_sql.LATENCY_HISTOGRAM),
    (monitoring.request_rate, monitoring_sql.REQUEST_RATE),
    (monitoring.error_rate, monitoring_sql.ERROR_RATE),
    (monitoring.latency_p95, monitoring_sql.LATENCY_P95),
    (monitoring.rejection_reasons, monitoring_sql.REJECTION_REASONS),
    (monitoring.model_lineage, monitoring_sql.PREDICTION_LINEAGE),
    (monitoring.model_rollout, monitoring_sql.ROLLOUT),
    (monitoring.model_outages, monitoring_sql.MODEL_OUTAGES),
    (monitoring.stale_model_traffic, monitoring_sql.STALE_TRAFFIC),
    (monitoring.live_performance, monitoring_sql.LIVE_PERFORMANCE),
    (monitoring.ab_test_versions, monitoring_sql.VERSION_COMPARISON),
    (streams.stream_scoring, streams_sql.ROUTED_MESSAGES),
    (streams.stream_strict_scoring, streams_sql.STRICTLY_ROUTED_MESSAGES),
    (streams.stream_forest_scoring, streams_sql.FOREST_MESSAGE_PREDICTIONS),
    (streams.replay_and_score, streams_sql.REPLAY_OUTCOMES),
    (streams.stream_prediction_audit, streams_sql.HOURLY_RECONCILIATION),
    (streams.serve_and_monitor, streams_sql.SERVICE_METRICS),
    (streams.stream_drift, streams_sql.REPLICA_DRIFT),
    (streams.stream_hourly_drift, streams_sql.HOURLY_DRIFT),
    (streams.stream_request_rate, monitoring_sql.REQUEST_RATE),
    (streams.stream_latency_p95, monitoring_sql.LATENCY_P95),
    (streams.upsert_labels, monitoring_sql.CURRENT_LABELS),
    (streams.stream_label_join, streams_sql.LABEL_MATCHES),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
