"""Registry of the jobs available from the CLI."""

from furrow.plans import (
    audits,
    backtests,
    band_models,
    bands,
    datasets,
    enrichment,
    evaluation,
    exploration,
    features,
    generalisation,
    geography,
    grading,
    grading_trials,
    harvests,
    history,
    holdouts,
    revisions,
    spatial,
    training,
    votes,
    workflow,
    yield_models,
)
from furrow.streaming import monitoring, scoring, vegetation, weather

_ALL_JOBS = (
    workflow.run_all_stages,
    features.build_feature_table,
    history.point_in_time_features,
    backtests.backtest_yield_forecast,
    exploration.regional_yield_rainfall,
    exploration.describe_weather,
    exploration.approx_weather_quartiles,
    exploration.yield_histogram,
    exploration.yield_density,
    exploration.stacked_yield_curves,
    exploration.yield_box_stats,
    exploration.yield_outliers,
    exploration.feature_correlations,
    exploration.temperature_yield_grid,
    spatial.yield_spatial_autocorrelation,
    exploration.profile_feature_table,
    datasets.prepare_datasets,
    training.train_yield_regressors,
    training.train_band_classifiers,
    evaluation.evaluate_saved_models,
    harvests.load_production_yields,
    harvests.production_csv_round_trip,
    harvests.top_yields,
    harvests.score_fixed_line,
    harvests.baseline_regression_metrics,
    geography.municipality_locations,
    geography.station_climate,
    geography.nearest_station,
    geography.approx_nearest_station,
    geography.municipality_climate,
    geography.station_distance_summary,
    enrichment.zoning_risk_means,
    enrichment.fertilizer_supplier_counts,
    enrichment.price_level_means,
    enrichment.price_with_fallback,
    enrichment.fill_ndvi_gaps,
    enrichment.fill_risk_gaps,
    audits.source_null_counts,
    audits.source_key_audit,
    audits.feature_row_attrition,
    audits.feature_imputation_audit,
    audits.approx_municipality_coverage,
    bands.yield_band_cuts,
    bands.approx_band_cuts,
    bands.yield_bands,
    bands.refresh_yield_bands,
    holdouts.stratified_split,
    holdouts.municipality_grouped_split,
    holdouts.split_leakage_report,
    holdouts.one_hot_crop_region,
    revisions.upsert_production_revisions,
    yield_models.forest_yield_model,
    yield_models.boosted_yield_model,
    yield_models.mlp_yield_model,
    yield_models.forest_feature_importance,
    yield_models.actual_vs_predicted_grid,
    yield_models.forest_grid_search,
    generalisation.score_new_season,
    generalisation.classify_new_season,
    generalisation.boosting_error_curve,
    generalisation.spatial_cross_validation,
    generalisation.split_leakage_effect,
    band_models.naive_bayes_band_model,
    band_models.knn_band_model,
    band_models.mlp_band_model,
    band_models.bagged_mlp_band_model,
    band_models.band_vote_ensemble,
    band_models.mlp_loss_curve,
    grading.standardize_samples,
    grading.naive_bayes_grade_samples,
    grading.knn_grade_samples,
    grading.approx_graded_neighbours,
    grading.tree_grade_samples,
    grading.bagged_trees_grade_samples,
    grading_trials.stratified_folds,
    grading_trials.out_of_fold_predictions,
    grading_trials.knn_grid_search,
    grading_trials.knn_scaling_ablation,
    grading_trials.scaling_ablation,
    votes.majority_vote,
    votes.vote_ensemble_report,
    votes.confusion_matrices,
    votes.classifier_macro_metrics,
    votes.per_class_report,
    weather.stream_station_climate,
    weather.stream_monthly_weather,
    vegetation.stream_ndvi_upsert,
    scoring.stream_band_new_harvest,
    scoring.stream_grade_samples,
    monitoring.stream_vote_accuracy,
)
JOBS = {job.__name__: job for job in _ALL_JOBS}

# Jobs that can run from an existing output directory alone. They fail if their inputs are missing.
STORED_INPUT_STAGES = {
    "profile_feature_table": exploration.profile_stage,
    "prepare_datasets": datasets.prepare_stage,
    "train_yield_regressors": training.regression_stage,
    "train_band_classifiers": training.classification_stage,
    "evaluate_saved_models": evaluation.evaluation_stage,
}
