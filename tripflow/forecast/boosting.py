"""The city-wide demand model: gradient-boosted regression trees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from tripflow.forecast.features import FEATURES, PREDICTION, TARGET
from tripflow.sources.scratch import materialize

# Spark ML trees do not accept nulls. A sentinel below all real values lets a split isolate missing weather data.
MISSING_SENTINEL = -9999.0


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the gradient-boosted tree model."""

    trees: int = 500
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42


def train(
    train_df: DataFrame, params: BoostingParams = BoostingParams()
) -> PipelineModel:
    """Fit a model that predicts total trips from the 17 features. Missing-value imputation is saved with the model."""
    impute_exprs = {
        f"_{name}": f"nanvl(coalesce(double({name}), {MISSING_SENTINEL}D), {MISSING_SENTINEL}D)"
        for name in FEATURES
    }
    impute_sql = ", ".join(f"{expr} AS {name}" for name, expr in impute_exprs.items())
    regressor = GBTRegressor(
        featuresCol="_features",
        labelCol=TARGET,
        predictionCol=PREDICTION,
        lossType="squared",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=str(params.feature_share),
        seed=params.seed,
    )
    preprocessing_stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(impute_exprs), outputCol="_features"),
    ]
    # Each level of each tree runs as a Spark job, so materialize the training data to truncate its lineage.
    prepared_df = materialize(
        PipelineModel(preprocessing_stages)
        .transform(train_df)
        .select("_features", TARGET)
    )
    if prepared_df.isEmpty():
        raise EmptyTrainingSetError(
            "the demand model needs trips on at least eight days before the holdout year"
        )
    return PipelineModel([*preprocessing_stages, regressor.fit(prepared_df)])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's ``predicted_total_trips`` column to ``df``."""
    return model.transform(df).select(*df.columns, PREDICTION)


def gain_importances(model: PipelineModel) -> dict[str, float]:
    """Return each feature's importance as its share of the squared-error reduction across all splits."""
    return dict(
        zip(
            FEATURES,
            model.stages[-1].featureImportances.toArray().tolist(),
            strict=True,
        )
    )
