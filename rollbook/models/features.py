"""Feature engineering for the linear models: numeric percentages and one-hot encoded student attributes."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.enrolment import STUDENT_ATTRIBUTES
from rollbook.sources.scratch import Scratch

# Enrolments before this date are used for training; those on or after it are scored.
TERM_START = date(2023, 9, 1)

# Weight of the prior, in rows, that shrinks each attribute coefficient towards zero.
ATTRIBUTE_PRIOR_ROWS = 20.0


def percentage_means(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the mean of each column's valid values, for use with ``percentage_features``."""
    return [
        F.coalesce(F.avg(_valid_percentage_or_null(name)), F.lit(0.0))
        for name in columns
    ]


def percentage_features(means: Mapping[str, float]) -> list[Column]:
    """Return a mean-centred value and a missing-value indicator for each percentage column.

    Both are on a scale of 100, so the regularisation intended for the attributes has little effect on them.
    """
    centred_features = [
        F.coalesce(_valid_percentage_or_null(name) - mean, F.lit(0.0))
        for name, mean in means.items()
    ]
    return [
        *centred_features,
        *(
            _valid_percentage_or_null(name).isNull().cast("double") * 100
            for name in means
        ),
    ]


def fit_and_predict(
    estimator_factory: Callable[[int], Estimator],
    training_df: DataFrame,
    scoring_df: DataFrame,
    numeric_features: Sequence[Column],
    label: Column,
) -> DataFrame:
    """Fit a model on ``numeric_features`` and student attributes, and return ``scoring_df`` with a ``prediction``.

    Attributes are one-hot encoded into a sparse vector covering every value in ``training_df``, however rare; the
    estimator's regularisation shrinks the rare ones. Missing students and unseen values encode as zeros. The training
    data is cached so its joins run once, however many passes the estimator makes. ``estimator_factory`` is called
    with the number of features.
    """
    attribute_tokens = F.array_compact(
        F.array(
            *(F.concat(F.lit(f"{name}="), F.col(name)) for name in STUDENT_ATTRIBUTES)
        )
    )
    numeric_columns = {
        f"number_{index}": feature for index, feature in enumerate(numeric_features)
    }
    input_columns = numeric_columns | {"traits": attribute_tokens}
    labelled_df = (
        training_df.withColumns(input_columns)
        .select(*input_columns, label.cast("double").alias("label"))
        .persist()
    )
    try:
        vocabulary = sorted(
            token
            for (token,) in labelled_df.select(F.explode("traits")).distinct().collect()
        )
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary or [""], inputCol="traits", outputCol="indicators"
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_columns, "indicators"], outputCol="features"
        )
        model = estimator_factory(len(numeric_columns) + len(vocabulary)).fit(
            assembler.transform(encoder.transform(labelled_df))
        )
    finally:
        labelled_df.unpersist()
    if isinstance(model, LogisticRegressionModel):
        model = _drop_training_summary(model, scoring_df.sparkSession)
    return model.transform(
        assembler.transform(encoder.transform(scoring_df.withColumns(input_columns)))
    )


def _drop_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the Spark session, which is no longer serialisable once an upsert has observed metrics.
    """
    with Scratch(spark, "model") as scratch:
        path = scratch.new_path()
        model.save(path)
        return LogisticRegressionModel.load(path)


def _valid_percentage_or_null(column: str) -> Column:
    """Return the percentage, or null if it is out of range or zero (the placeholder for a missing value)."""
    value = F.col(column)
    return F.when((value > 0) & (value <= 100), value)
