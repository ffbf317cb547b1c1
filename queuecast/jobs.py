"""Registry of the jobs exposed by the CLI."""

from __future__ import annotations

from queuecast.plans.baselines import lag_blends, profiles
from queuecast.plans.features import frames, refresh, series, splits, tables
from queuecast.plans.history import expiry, runs, searches
from queuecast.plans.ingest import feeds, uploads
from queuecast.plans.monitoring import accuracy, saved_models
from queuecast.plans.profiling import coverage, features
from queuecast.plans.training import (
    families,
    finished,
    per_queue,
    pooled,
    search,
    studies,
)
from queuecast.streaming import ingest, scores, serving
from queuecast.streaming import series as live_series

JOBS_BY_TOPIC = {
    "Ingest": [
        feeds.calls_load,
        feeds.reservations_load,
        feeds.feed_validation,
        feeds.series_gaps,
        feeds.suspect_counts,
        uploads.calls_csv_ingest,
        uploads.reservations_csv_ingest,
        uploads.csv_quarantine,
        uploads.calls_upsert,
    ],
    "Features": [
        series.calendar_features,
        series.calls_window_features,
        series.reservation_window_features,
        series.market_series_features,
        series.day_based_features,
        frames.supervised_frame,
        frames.multi_horizon_frame,
        frames.point_in_time_frame,
        tables.feature_table,
        tables.features_from_files,
        tables.leak_free_features,
        tables.future_features,
        refresh.feature_table_refresh,
    ],
    "Splits": [
        splits.train_test_table,
        splits.expanding_folds,
        splits.fold_bounds,
        splits.split_summary,
        splits.pooled_split,
        splits.pooled_fold_bounds,
    ],
    "Profiling": [
        coverage.covariate_join_coverage,
        coverage.feed_coverage_estimate,
        features.feature_drift,
        features.feature_label_correlation,
        features.feature_bin_edges,
        features.lag_correlations,
    ],
    "Baselines": [
        lag_blends.baseline_backtest,
        lag_blends.baseline_experiment,
        lag_blends.param_log,
        lag_blends.metric_log,
        profiles.window_offset_sweep,
        profiles.recursive_forecast,
        profiles.calendar_boosting,
    ],
    "Training": [
        search.forecast_experiment,
        search.grid_search_cv,
        finished.experiment_runs,
        finished.predict_with_run,
        per_queue.per_queue_search,
        per_queue.refit_holdout,
        pooled.gbt_fit_and_reload,
        pooled.gbt_fit,
        pooled.regularized_boosting,
        pooled.walk_forward_backtest,
        pooled.next_week_forecast,
        pooled.train_from_exports,
        families.per_queue_forecast,
        families.model_family_comparison,
        studies.leakage_comparison,
        studies.covariate_ablation,
        studies.permutation_importance,
    ],
    "Monitoring": [
        accuracy.forecast_errors,
        accuracy.market_errors,
        accuracy.errors_by_day_type,
        accuracy.rolling_error_monitor,
        accuracy.forecast_skill,
        accuracy.champion_model,
        accuracy.worst_misses,
        accuracy.prediction_intervals,
        accuracy.interval_coverage,
        accuracy.error_quantiles,
        saved_models.batch_predict,
        saved_models.forecast_explanations,
        saved_models.score_feeds,
        saved_models.staged_model_errors,
        saved_models.model_feature_usage,
    ],
    "Run history": [
        runs.run_log,
        runs.cv_average,
        runs.run_comparison,
        runs.stored_runs,
        expiry.run_expiry,
        runs.run_log_audit,
        searches.best_trial,
        searches.search_progress,
        searches.hyperparameter_effects,
        searches.validation_test_gap,
        searches.search_resume,
        searches.grid_shortlist,
    ],
    "Streaming": [
        ingest.stream_csv_ingest,
        ingest.stream_calls_upsert,
        ingest.stream_arrival_monitor,
        live_series.stream_weekly_totals,
        live_series.stream_window_features,
        live_series.stream_covariate_join,
        scores.stream_forecast_errors,
        scores.stream_best_trial,
        serving.stream_model_refresh,
    ],
}
JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
