"""Test every job that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.tables import assert_same_rows, run_sql
from yearmark.plans import (
    candidates,
    candidates_sql,
    careers,
    careers_sql,
    collection,
    collection_sql,
    companies,
    companies_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    monitoring,
    monitoring_sql,
    profiles,
    profiles_sql,
    profiling,
    profiling_sql,
    retention,
    retention_sql,
    schools,
    schools_sql,
    splits,
    splits_sql,
    text,
    text_sql,
    vectors,
    vectors_sql,
)
from yearmark.streaming.predictions import stream_model_metrics
from yearmark.streaming.predictions_sql import DAILY_METRICS
from yearmark.streaming.profiles import stream_job_features, stream_title_retention
from yearmark.streaming.profiles_sql import CRAWL_FEATURES, TITLE_RETENTION

SQL_BY_JOB = {
    profiles.validate_profiles: profiles_sql.PROFILE_STATUS,
    profiles.backfill_profiles: profiles_sql.LATEST_PROFILES,
    careers.career_steps: careers_sql.CAREER_STEPS,
    careers.job_tenure: careers_sql.JOB_TENURE,
    careers.past_tenure: careers_sql.PAST_TENURE,
    careers.duration_readability: careers_sql.DURATION_PARSE_COVERAGE,
    careers.build_job_history: careers_sql.JOB_HISTORY,
    schools.school_means: schools_sql.SCHOOL_MEANS,
    schools.school_duplicates: schools_sql.SCHOOL_DUPLICATES,
    schools.school_match_coverage: schools_sql.SCHOOL_MATCH_COVERAGE,
    schools.load_school_csv: schools_sql.TYPED_CSV_LINES,
    schools.export_school_csv: schools_sql.EXPORTED_SCHOOL_STATS,
    collection.build_worklist: collection_sql.REFERENCED_SCHOOLS,
    collection.pending_schools: collection_sql.PENDING_SCHOOLS,
    collection.resume_by_count: collection_sql.RESUME_BY_COUNT,
    companies.size_bands: companies_sql.SIZE_BANDS,
    companies.screen_by_size: companies_sql.SCREENED_JOBS,
    companies.headcount_check: companies_sql.HEADCOUNT_CHECK,
    features.job_features: features_sql.JOB_FEATURES,
    features.feature_medians: features_sql.FEATURE_MEDIANS,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.feature_gap_report: features_sql.MISSING_VALUE_REPORT,
    features.build_training_rows: features_sql.TRAINING_ROWS,
    features.training_row_funnel: features_sql.TRAINING_ROW_FUNNEL,
    incremental.backfill_job_features: incremental_sql.REFRESHED_JOB_FEATURES,
    text.text_tokens: text_sql.TEXT_TOKENS,
    text.lemma_counts: text_sql.LEMMA_COUNTS,
    text.vector_coverage: text_sql.VECTOR_COVERAGE,
    text.text_vectors: text_sql.TEXT_VECTORS,
    text.about_vectors: text_sql.ABOUT_VECTORS,
    vectors.build_feature_vectors: vectors_sql.FEATURE_VECTORS,
    vectors.build_title_vectors: vectors_sql.TITLE_VECTORS,
    splits.weight_classes: splits_sql.CLASS_WEIGHTS,
    candidates.prepare_candidates: candidates_sql.CANDIDATE_FEATURES,
    monitoring.candidate_drift: monitoring_sql.CANDIDATE_DRIFT,
    evaluation.binary_metrics: evaluation_sql.BINARY_METRICS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION,
    evaluation.exact_auc: evaluation_sql.EXACT_AUC,
    profiling.feature_histograms: profiling_sql.HISTOGRAMS,
    profiling.shared_histograms: profiling_sql.SHARED_HISTOGRAMS,
    profiling.feature_correlations: profiling_sql.CORRELATIONS,
    profiling.top_titles: profiling_sql.TOP_TITLES,
    profiling.profile_report: profiling_sql.PROFILE_REPORT,
    retention.retention_by_company_size: retention_sql.RETENTION_BY_COMPANY_SIZE,
    retention.retention_by_employer: retention_sql.RETENTION_BY_EMPLOYER,
    retention.retention_by_school: retention_sql.RETENTION_BY_SCHOOL,
    retention.retention_by_feature_band: retention_sql.RETENTION_BY_FEATURE_BAND,
    retention.retention_curve: retention_sql.RETENTION_CURVE,
    stream_job_features: CRAWL_FEATURES,
    stream_title_retention: TITLE_RETENTION,
    stream_model_metrics: DAILY_METRICS,
}

# The Spark session fixture and the data fixture for each test case.
CASES = {
    "sample tables": ("spark", "sample_data"),
    "awkward rows": ("spark", "awkward_data"),
    "plans for large tables without ANSI mode": ("large_lenient_spark", "awkward_data"),
    "no rows": ("spark", "empty_data"),
}


def check(job, spark, data):
    result_df = job(spark, data)
    expected = run_sql(data, SQL_BY_JOB[job])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module")
def checks(request):
    """Yield futures for the selected checks, run concurrently since each mostly waits for Spark."""
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.module is request.module:
            job = item.callspec.params["job"]
            case = item.callspec.params["case"]
            futures[job, case] = pool.submit(
                check, job, *map(request.getfixturevalue, CASES[case])
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(checks, job, case):
    checks[job, case].result()
