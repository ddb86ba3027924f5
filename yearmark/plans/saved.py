"""Persisted artifacts shared between jobs: medians, models and job outputs."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from yearmark.columns import JOB_KEY
from yearmark.errors import ModelError
from yearmark.folders import create_scratch_folder
from yearmark.functions.draws import SEED, TRAIN_SHARE, assign_split
from yearmark.model.regression import FittedRegression
from yearmark.operators.features import Medians
from yearmark.operators.vectors import Vectorizer
from yearmark.sources.outputs import Version, open_output
from yearmark.sources.tables import InputSource


def load_or_run(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data: InputSource,
    output: str | None,
) -> Version:
    """Open the latest version at ``output``, or run ``job`` and open its output if no path is given."""
    if output is None:
        output = create_scratch_folder(spark)
        job(spark, data, output)
    return open_output(spark, output)


@dataclass(frozen=True)
class Preparation:
    """Preprocessing settings used in training, which must also be applied at inference time."""

    medians: Medians
    text_columns: Sequence[str]
    numeric_columns: Sequence[str]
    vector_set: str
    dictionary_fingerprint: int | None

    @classmethod
    def of(
        cls, medians: Medians, vectorizer: Vectorizer, vector_set: str
    ) -> "Preparation":
        """Capture the settings for rows imputed with ``medians`` and encoded by ``vectorizer``."""
        columns = vectorizer.text_columns, vectorizer.numeric_columns
        return cls(medians, *columns, vector_set, vectorizer.fingerprint)


@dataclass(frozen=True)
class SavedModel:
    """A fitted regression with the metadata needed to apply it and reproduce its train/test split."""

    regression: FittedRegression
    preparation: Preparation
    train_share: float = TRAIN_SHARE
    seed: int = SEED

    def split(self) -> Column:
        """Return the split (``train`` or ``test``) assigned to each job row at training time."""
        return assign_split(JOB_KEY, self.train_share, self.seed).alias("split")

    def save(self, out: Version) -> None:
        """Write the model to ``model.json`` and its terms to the ``coefficients`` table."""
        out.write_note("model", asdict(self))
        out.write("coefficients", self.regression.terms(out.spark))

    @classmethod
    def load(cls, version: Version) -> "SavedModel":
        """Load the model saved by a training job."""
        payload = version.read_note("model")
        regression = payload.pop("regression")
        preparation = payload.pop("preparation")
        return cls(
            FittedRegression(**regression), Preparation(**preparation), **payload
        )

    def require_match(self, vectorizer: Vectorizer) -> None:
        """Raise if the vectorizer's layout or dictionary fingerprint has changed since training."""
        self.regression.require_layout(vectorizer.layout)
        if vectorizer.fingerprint != self.preparation.dictionary_fingerprint:
            raise ModelError("the model was trained with other word vectors or lemmas")
