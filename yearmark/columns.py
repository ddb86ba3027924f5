"""Column names shared across modules."""

LABEL = "more_than_year"
CRAWL_KEY = ("id", "crawled_at")
JOB_KEY = (*CRAWL_KEY, "pos")

# School statistics columns and the CSV import/export header, which also includes the school name.
SCHOOL_STAT_COLUMNS = ("avg_cost_after_aid", "graduation_rate", "acceptance_rate")
SCHOOL_CSV_HEADER = (
    "University",
    "Avg Cost After Aid",
    "Graduation Rate",
    "Acceptance Rate",
)

# Model inputs, in feature vector order.
TEXT_FEATURES = ("title", "subtitle")
SCHOOL_MEANS = (
    "mean_acceptance_rate",
    "mean_graduation_rate",
    "mean_avg_cost_after_aid",
)
NUMERIC_FEATURES = (
    *SCHOOL_MEANS,
    "num_past_experience",
    "num_education",
    "recommendations_count",
    "avg_past_months",
)

# A missing recommendation count means zero; all other numeric features use median imputation.
IMPUTED_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name != "recommendations_count"
)
