"""A generalized linear model with per-restaurant or per-courier offsets.

These keys have too high a cardinality for one coefficient each, so their offsets are estimated by
aggregation, stored as tables and applied with joins. Offsets shrink toward zero for keys with
little data, and unseen keys get no offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffin.operators.groups import summarize

# SQL expressions for each family's mean (the inverse link of the score) and variance.
_MOMENTS = {
    "gaussian": ("score", "1"),
    "binomial": ("1 / (1 + exp(-score))", "prediction * (1 - prediction)"),
}
_RIDGE_PENALTY = 1e-4
_TOLERANCE = 1e-2


@dataclass(frozen=True)
class EffectsModel:
    """Specification of a generalized linear model with per-group offsets.

    Attributes:
        family: ``gaussian`` for a continuous target, ``binomial`` for a probability.
        features: Numeric SQL expressions that must not be null.
        groups: Maps each string grouping column to its prior strength, the total observation
            weight at which an offset is shrunk by half.
    """

    family: str
    features: Sequence[str]
    groups: Mapping[str, float]

    def train(self, train_df: DataFrame, model_dir: str) -> None:
        """Fit the model to the ``label`` column and save it to a new directory."""
        regression = GeneralizedLinearRegression(
            family=self.family,
            regParam=_RIDGE_PENALTY,
            tol=_TOLERANCE,
            linkPredictionCol="score",
        )
        train_df = self._with_features(train_df)
        linear_model = regression.fit(train_df)
        linear_model.save(f"{model_dir}/linear")
        scored_df = linear_model.transform(train_df)
        for key, prior in self.groups.items():
            offset_expr = (
                f"sum(label - prediction) / (sum({_MOMENTS[self.family][1]}) + {prior})"
            )
            summarize(scored_df, [key], f"{offset_expr} as offset").write.parquet(
                f"{model_dir}/{key}"
            )
            scored_df = self._shifted(scored_df, model_dir, key)

    def predict(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Add a ``prediction`` column using the model saved in ``model_dir``."""
        linear_model = GeneralizedLinearRegressionModel.load(f"{model_dir}/linear")
        scored_df = linear_model.transform(self._with_features(df))
        for key in self.groups:
            scored_df = self._shifted(scored_df, model_dir, key)
        return scored_df.drop("features", "score")

    def train_and_predict(
        self, train_df: DataFrame, test_df: DataFrame, model_dir: str
    ) -> DataFrame:
        """Train, then predict with the saved model. Predictions are null if ``train_df`` is empty."""
        if train_df.isEmpty():
            return test_df.selectExpr("*", "double(null) as prediction")
        self.train(train_df, model_dir)
        return self.predict(test_df, model_dir)

    def _with_features(self, df: DataFrame) -> DataFrame:
        feature_exprs = ", ".join(f"double({feature})" for feature in self.features)
        return df.withColumn(
            "features", array_to_vector(expr(f"array({feature_exprs})"))
        )

    def _shifted(self, scored_df: DataFrame, model_dir: str, key: str) -> DataFrame:
        reader = scored_df.sparkSession.read.schema(f"{key} string, offset double")
        return (
            scored_df.join(reader.parquet(f"{model_dir}/{key}"), key, "left")
            .selectExpr(
                "* except (score, offset, prediction)",
                "score + nvl(offset, 0) as score",
            )
            .selectExpr("*", f"{_MOMENTS[self.family][0]} as prediction")
        )
