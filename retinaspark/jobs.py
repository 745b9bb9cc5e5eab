"""Registry of end-to-end jobs by name, for the command line and schedulers."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import archive, curation, features, grading, ingest, network, preprocessing, score_reports, training
from .streaming import jobs as streams
from .streaming import quotas

Job = Callable[[SparkSession, str], DataFrame]

#: Every job, by name: a function of (spark, data_dir) returning a DataFrame.
JOBS: dict[str, Job] = {
    "model_metrics": score_reports.model_metrics,
    "confusion_metrics": score_reports.confusion_metrics,
    "rmse": score_reports.rmse,
    "cross_entropy": score_reports.cross_entropy,
    "score_summary": score_reports.score_summary,
    "control_image_stability": score_reports.control_image_stability,
    "live_prediction_mix": score_reports.live_prediction_mix,
    "prediction_report": score_reports.prediction_report,
    "approx_images_scored": score_reports.approx_images_scored,
    "confidence_quantiles": score_reports.confidence_quantiles,
    "sampled_accuracy_estimate": score_reports.sampled_accuracy_estimate,
    "read_images": curation.read_images,
    "file_key": curation.file_key_job,
    "file_stem": curation.file_stem_job,
    "dataset_size": curation.dataset_size,
    "invalid_image_report": curation.invalid_image_report,
    "read_class_folders": curation.read_class_folders,
    "with_label": curation.with_label,
    "exclude_files": curation.exclude_files,
    "split_leakage_check": curation.split_leakage_check,
    "read_labels": curation.read_labels,
    "validate_manifest": curation.validate_manifest,
    "filter_label": curation.filter_label,
    "image_path": curation.image_path,
    "number_within": curation.number_within,
    "take_first": curation.take_first,
    "class_quota": curation.class_quota,
    "attach_labels": curation.attach_labels,
    "lookup_labels": curation.lookup_labels,
    "select_images": curation.select_images,
    "missing_files": curation.missing_files,
    "zip_labels": curation.zip_labels,
    "union_all": curation.union_all,
    "class_counts": curation.class_counts,
    "write_images": curation.write_images,
    "extract_class_subset": curation.extract_class_subset,
    "resume_class_extraction": curation.resume_class_extraction,
    "extract_until_exhausted": curation.extract_until_exhausted,
    "split_per_class": curation.split_per_class,
    "holdout_split": curation.holdout_split,
    "shuffle_rows": curation.shuffle_rows,
    "epoch_batches": curation.epoch_batches,
    "extraction_progress": curation.extraction_progress,
    "manifest_conflicts": curation.manifest_conflicts,
    "merge_archive": archive.merge_archive,
    "duplicate_image_report": archive.duplicate_image_report,
    "folder_grade_agreement": archive.folder_grade_agreement,
    "delivery_delay_profile": score_reports.delivery_delay_profile,
    "calibrate_ovr_scores": grading.calibrate_ovr_scores,
    "suspect_grades": grading.suspect_grades,
    "nightly_model_releases": grading.nightly_model_releases,
    "materialize_features": features.materialize_features,
    "latest_features": features.latest_features,
    "feature_drift": features.feature_drift,
    "fit_naive_bayes": training.fit_naive_bayes,
    "predict": training.predict,
    "update_naive_bayes": training.update_naive_bayes,
    "train_ovr_from_manifest": training.train_ovr_from_manifest,
    "score_saved_model": training.score_saved_model,
    "cross_validated_accuracy": training.cross_validated_accuracy,
    "compare_learners": training.compare_learners,
    "fit_tree_regressor": training.fit_tree_regressor,
    "folder_classifier_train_test": training.folder_classifier_train_test,
    "binary_folder_demo": training.binary_folder_demo,
    "retrain_folder_model": training.retrain_folder_model,
    "screen_patients": training.screen_patients,
    "fit_neural_classifier": training.fit_neural_classifier,
    "train_in_batches": training.train_in_batches,
    "pixel_features": preprocessing.pixel_features,
    "network_inputs": preprocessing.network_inputs,
    "conv_features": preprocessing.conv_features,
    "preprocess_color_folder": preprocessing.preprocess_color_folder,
    "preprocess_gray_folder": preprocessing.preprocess_gray_folder,
    "preprocess_sharp_folder": preprocessing.preprocess_sharp_folder,
    "preprocess_equalized_folder": preprocessing.preprocess_equalized_folder,
    "preprocess_undistorted_folder": preprocessing.preprocess_undistorted_folder,
    "equalize_own_size_folder": preprocessing.equalize_own_size_folder,
    "equalize_large_sheets": preprocessing.equalize_large_sheets,
    "augment_training_images": preprocessing.augment_training_images,
    "deep_features": network.deep_features,
    "train_on_network_features": network.train_on_network_features,
    "ingest_collection": ingest.ingest_collection,
    "curate_and_train_network": network.curate_and_train_network,
    "stream_dedup_scores": streams.stream_dedup_scores,
    "stream_windowed_accuracy": streams.stream_windowed_accuracy,
    "stream_label_upsert": streams.stream_label_upsert,
    "stream_class_extraction": quotas.stream_class_extraction,
    "stream_score_new_images": streams.stream_score_new_images,
}
