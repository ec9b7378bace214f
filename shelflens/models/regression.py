"""Ridge regression on sets of terms, using feature hashing to include every term without storing a vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefix_terms(prefix: str, values: Column) -> Column:
    """Convert an array of values to ``prefix=value`` terms, keeping terms from different sources distinct."""
    return F.transform(
        F.coalesce(values, F.array()),
        lambda value: F.concat_ws("=", F.lit(prefix), value.cast("string")),
    )


def log2_bucket(value: Column) -> Column:
    """Bucket a non-negative value on a log2 scale so that a linear model can fit nonlinear effects."""
    return F.floor(F.log2(value + 1.0))


@dataclass(frozen=True)
class TermRegression:
    """A fitted model of ``label`` given ``terms``. Predicts the label itself if constant, or null if fitted on no rows."""

    mean: float | None
    pipeline: PipelineModel | None = None

    @classmethod
    def fit(
        cls, examples: DataFrame, n_features: int = 2**16, ridge: float = 30.0
    ) -> TermRegression:
        """Fit ``n_features`` hashed feature weights. ``ridge`` is the L2 penalty, in pseudo-observations per feature."""
        n_rows, mean, variance = examples.agg(
            F.count("*"), F.avg("label"), F.var_pop("label")
        ).first()
        if not variance:
            return cls(mean)
        vectorizer = HashingTF(
            numFeatures=n_features, binary=True, inputCol="terms", outputCol="features"
        )
        penalty = ridge * variance**0.5 / n_rows
        regression = LinearRegression(
            solver="l-bfgs", regParam=penalty, standardization=False, maxIter=10_000
        )
        return cls(
            mean,
            PipelineModel([vectorizer, regression.fit(vectorizer.transform(examples))]),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the ``terms`` column."""
        if self.pipeline is None:
            return rows.withColumn("prediction", F.lit(self.mean).cast("double"))
        return self.pipeline.transform(rows).drop("features")
