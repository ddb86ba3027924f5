"""Run a job from the command line. Options are derived from the job's function signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from yearmark.errors import YearmarkError
from yearmark.plans import (
    candidates,
    careers,
    collection,
    companies,
    evaluation,
    experiments,
    features,
    incremental,
    monitoring,
    portable,
    profiles,
    profiling,
    retention,
    schools,
    scoring,
    splits,
    text,
    training,
    vectors,
)
from yearmark.session import build_session
from yearmark.sources.tables import Inputs
from yearmark.streaming.candidates import stream_candidate_scores
from yearmark.streaming.pages import stream_school_facts
from yearmark.streaming.predictions import stream_model_metrics
from yearmark.streaming.profiles import stream_job_features, stream_title_retention

JOBS = (
    training.run_end_to_end,
    training.run_screened,
    profiles.validate_profiles,
    profiles.merge_profiles,
    profiles.backfill_profiles,
    careers.career_steps,
    careers.job_tenure,
    careers.past_tenure,
    careers.duration_readability,
    careers.build_job_history,
    careers.job_history_from_flat,
    collection.build_worklist,
    collection.pending_schools,
    collection.resume_by_count,
    collection.page_fact_texts,
    collection.page_fact_values,
    collection.page_fact_yield,
    collection.collect_school_facts,
    collection.collect_school_csv,
    collection.refresh_school_means,
    collection.merge_school_stats,
    schools.load_school_csv,
    schools.export_school_csv,
    schools.school_means,
    schools.school_duplicates,
    schools.school_match_coverage,
    companies.size_bands,
    companies.headcount_check,
    companies.screen_by_size,
    features.job_features,
    features.feature_medians,
    features.approximate_feature_medians,
    features.build_feature_table,
    features.feature_gap_report,
    features.build_training_rows,
    features.training_row_funnel,
    incremental.update_job_features,
    incremental.backfill_job_features,
    text.text_tokens,
    text.lemma_counts,
    text.vector_coverage,
    text.text_vectors,
    text.about_vectors,
    vectors.build_feature_vectors,
    vectors.build_title_vectors,
    splits.weight_classes,
    splits.split_train_test,
    splits.prepare_without_leakage,
    training.train_model,
    training.fit_model,
    training.fit_numeric_model,
    portable.train_own_vectors,
    portable.build_model_bundle,
    scoring.score_jobs,
    scoring.rank_coefficients,
    scoring.feature_importance,
    experiments.compare_feature_sets,
    experiments.cross_validate,
    candidates.prepare_candidates,
    candidates.score_candidates,
    candidates.shortlist_candidates,
    candidates.explain_candidate_scores,
    monitoring.backtest_hiring,
    monitoring.candidate_drift,
    evaluation.binary_metrics,
    evaluation.threshold_sweep,
    evaluation.score_calibration,
    evaluation.exact_auc,
    evaluation.monthly_auc,
    profiling.profile_report,
    profiling.feature_histograms,
    profiling.shared_histograms,
    profiling.feature_correlations,
    profiling.top_titles,
    profiling.frequent_titles,
    retention.retention_by_company_size,
    retention.retention_by_employer,
    retention.retention_by_school,
    retention.retention_by_feature_band,
    retention.retention_curve,
    stream_school_facts,
    stream_job_features,
    stream_title_retention,
    stream_candidate_scores,
    stream_model_metrics,
)

# Without an output path, a job writes to a scratch folder and would lose its model or checkpoint.
JOBS_REQUIRING_OUTPUT = {
    training.run_end_to_end,
    training.run_screened,
    training.train_model,
    training.fit_model,
    training.fit_numeric_model,
    portable.train_own_vectors,
    portable.build_model_bundle,
    stream_school_facts,
    stream_job_features,
    stream_title_retention,
    stream_candidate_scores,
    stream_model_metrics,
}


def _instant(value: str) -> datetime:
    timestamp = datetime.fromisoformat(value)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _assignment(value: str) -> tuple[str, str]:
    key, separator, parsed_value = value.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {value}")
    return key, parsed_value


# argparse settings for each parameter annotation. Unlisted types are parsed as strings.
ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": _instant},
    Sequence[str]: {"nargs": "*"},
}

OPTION_HELP = {
    "bands": "the number of equal score bands",
    "bins": "the number of equal bins",
    "column": "the name of the vector column",
    "compact": "store vectors as bytes, which train-model reads faster than arrays",
    "cut_off": "the instant that divides the two loads or rounds, in UTC unless it names a zone",
    "dimension": "the length of the vectors",
    "extra_fields": "further fields of a job to carry along",
    "features": "the output of build-feature-table",
    "files_per_batch": "the most files that one batch takes",
    "first_test_year": "the first start year whose hires are held out",
    "folds": "the number of folds",
    "key_columns": "the columns that identify a row",
    "label_column": "the name of the label column",
    "limit": "the number of titles to report",
    "load_name": "the name of the delivery; a name that was applied before changes nothing",
    "medians": "the output of feature-medians",
    "min_employees": "the least size of an employer to trust",
    "min_share": "the least share of all jobs that a title must have",
    "model": "the output of a training job",
    "newest_first": "whether careers list the newest job first",
    "numeric_columns": "the numbers in the feature vector, in order",
    "only_new": "whether to leave out the schools that the folder has",
    "output": "where the job stores its tables",
    "places": "the number of applicants to keep per employer",
    "positive": "the label that counts as 1",
    "seed": "the seed of the random draw",
    "solver": "newton or lbfgs",
    "text_columns": "the texts in the feature vector, in order",
    "train_share": "the share to train on, from 0 to 1",
    "vector_set": "the name of the table of word vectors",
    "vector_sets": "the names of the tables of word vectors",
    "vector_table": "the name of the table of vectors and labels",
    "vectors": "the output of build-feature-vectors",
}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session and input tables."""
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(
    jobs: Sequence[Callable] = JOBS, option_help: Mapping[str, str] = OPTION_HELP
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common = argparse.ArgumentParser(add_help=False)
    kv_kwargs = {"type": _assignment, "action": "append", "default": []}
    common.add_argument(
        "--data", help="the folder that holds <table>.parquet for each input"
    )
    common.add_argument(
        "--table", metavar="NAME=PATH", help="an input lying elsewhere", **kv_kwargs
    )
    common.add_argument(
        "--result", metavar="PATH", help="write the result here, not to the screen"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    common.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **kv_kwargs
    )

    parser = argparse.ArgumentParser(prog="yearmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            parents=[common],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for option in _get_job_options(job):
            is_required_output = (
                option.name == "output" and job in JOBS_REQUIRING_OUTPUT
            )
            required = option.default is option.empty or is_required_output
            help_suffix = (
                "" if required or option.default is None else " (default: %(default)s)"
            )
            subparser.add_argument(
                "--" + option.name.replace("_", "-"),
                required=required,
                default=option.default,
                help=option_help[option.name] + help_suffix,
                **ARGPARSE_KWARGS_BY_TYPE.get(option.annotation, {}),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit status."""
    return run(build_parser().parse_args(argv))


def run(args: argparse.Namespace) -> int:
    """Run a parsed command and return the exit status."""
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("yearmark").setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    try:
        result_df = args.job(spark, Inputs(args.data, dict(args.table)), **options)
    except YearmarkError as error:
        print(f"yearmark: {error}", file=sys.stderr)
        return 1
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
    return 0
