"""Every job whose result can be stated in SQL equals that SQL (run by DuckDB) on real and dirty data."""

import pytest

from retinaspark.plans import archive, curation, features, grading, score_reports, training
from retinaspark.streaming import jobs as streams

from helpers import as_rows, data_root, duck

CASES = [
    (score_reports.model_metrics, score_reports.MODEL_METRICS_SQL),
    (score_reports.confusion_metrics, score_reports.CONFUSION_METRICS_SQL),
    (score_reports.rmse, score_reports.RMSE_SQL),
    (score_reports.cross_entropy, score_reports.CROSS_ENTROPY_SQL),
    (score_reports.score_summary, score_reports.SCORE_SUMMARY_SQL),
    (score_reports.control_image_stability, score_reports.CONTROL_IMAGE_STABILITY_SQL),
    (score_reports.live_prediction_mix, score_reports.LIVE_PREDICTION_MIX_SQL),
    (score_reports.prediction_report, score_reports.PREDICTION_REPORT_SQL),
    (curation.read_images, curation.READ_IMAGES_SQL),
    (curation.file_key_job, curation.FILE_KEY_SQL),
    (curation.file_stem_job, curation.FILE_STEM_SQL),
    (curation.dataset_size, curation.DATASET_SIZE_SQL),
    (curation.invalid_image_report, curation.INVALID_IMAGE_REPORT_SQL),
    (curation.read_class_folders, curation.READ_CLASS_FOLDERS_SQL),
    (curation.with_label, curation.WITH_LABEL_SQL),
    (curation.exclude_files, curation.EXCLUDE_FILES_SQL),
    (curation.split_leakage_check, curation.SPLIT_LEAKAGE_CHECK_SQL),
    (curation.read_labels, curation.READ_LABELS_SQL),
    (curation.validate_manifest, curation.VALIDATE_MANIFEST_SQL),
    (curation.filter_label, curation.FILTER_LABEL_SQL),
    (curation.image_path, curation.IMAGE_PATH_SQL),
    (curation.number_within, curation.NUMBER_WITHIN_SQL),
    (curation.take_first, curation.TAKE_FIRST_SQL),
    (curation.class_quota, curation.CLASS_QUOTA_SQL),
    (curation.attach_labels, curation.ATTACH_LABELS_SQL),
    (curation.lookup_labels, curation.LOOKUP_LABELS_SQL),
    (curation.select_images, curation.SELECT_IMAGES_SQL),
    (curation.missing_files, curation.MISSING_FILES_SQL),
    (curation.zip_labels, curation.ZIP_LABELS_SQL),
    (curation.union_all, curation.UNION_ALL_SQL),
    (curation.class_counts, curation.CLASS_COUNTS_SQL),
    (curation.write_images, curation.WRITE_IMAGES_SQL),
    (curation.extract_class_subset, curation.EXTRACT_CLASS_SUBSET_SQL),
    (curation.resume_class_extraction, curation.RESUME_CLASS_EXTRACTION_SQL),
    (curation.extract_until_exhausted, curation.EXTRACT_UNTIL_EXHAUSTED_SQL),
    (archive.merge_archive, archive.MERGE_ARCHIVE_SQL),
    (archive.duplicate_image_report, archive.DUPLICATE_IMAGE_REPORT_SQL),
    (archive.folder_grade_agreement, archive.FOLDER_GRADE_AGREEMENT_SQL),
    (curation.split_per_class, curation.SPLIT_PER_CLASS_SQL),
    (curation.holdout_split, curation.HOLDOUT_SPLIT_SQL),
    (curation.shuffle_rows, curation.SHUFFLE_ROWS_SQL),
    (curation.epoch_batches, curation.EPOCH_BATCHES_SQL),
    (curation.extraction_progress, curation.EXTRACTION_PROGRESS_SQL),
    (curation.manifest_conflicts, curation.MANIFEST_CONFLICTS_SQL),
    (score_reports.delivery_delay_profile, score_reports.DELIVERY_DELAY_PROFILE_SQL),
    (grading.suspect_grades, grading.SUSPECT_GRADES_SQL),
    (grading.nightly_model_releases, grading.NIGHTLY_MODEL_RELEASES_SQL),
    (features.materialize_features, features.MATERIALIZE_FEATURES_SQL),
    (features.latest_features, features.LATEST_FEATURES_SQL),
    (features.feature_drift, features.FEATURE_DRIFT_SQL),
    (training.fit_naive_bayes, training.FIT_NAIVE_BAYES_SQL),
    (streams.stream_dedup_scores, streams.STREAM_DEDUP_SCORES_SQL),
    (streams.stream_windowed_accuracy, streams.STREAM_WINDOWED_ACCURACY_SQL),
    (streams.stream_label_upsert, streams.STREAM_LABEL_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_its_sql(spark, folder, job, sql):
    d = f"{data_root()}/{folder}"
    got = as_rows(job(spark, d).collect())
    expected = as_rows(duck(d).execute(sql).fetchall())
    assert got == expected
