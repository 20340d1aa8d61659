"""Jobs that train and evaluate a volatility model on the stored feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.features.quotes import INSTRUMENT_ROW_COLUMNS
from tickloom.features.taker import taker_features
from tickloom.plans.research import range_and_move_labels
from tickloom.research import training
from tickloom.research.classifier import (
    DECISION_THRESHOLD,
    VolatilityModel,
    compute_classification_metrics,
)
from tickloom.research.labels import MoveLabels
from tickloom.research.training import TARGET, TEST, TRAIN
from tickloom.schemas import INSTRUMENT_KEY
from tickloom.session import run_concurrently, resolve_output_dir
from tickloom.sources.feeds import open_feeds
from tickloom.sources.scope import FULL_SCOPE, Scope


def training_set(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Sample complete taker feature rows one minute apart and add range, move and excursion labels."""
    return training.build_training_set(
        taker_features(open_feeds(spark, data_dir, scope))
    )


def _split_samples(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    return training.purged_split(training_set(spark, data_dir, scope))


def _fit_and_score(samples: DataFrame) -> tuple[VolatilityModel, DataFrame]:
    model = VolatilityModel.fit(samples.filter(F.col("split") == TRAIN))
    return model, model.score(samples.filter(F.col("split").isin(TRAIN, TEST)))


def _compute_split_metrics(predictions: DataFrame) -> DataFrame:
    return compute_classification_metrics(
        predictions, ["split"], "probability", DECISION_THRESHOLD
    )


def purged_split(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Split the training set chronologically, with a purge gap to prevent label leakage into the test period."""
    return _split_samples(spark, data_dir, scope).select(
        *INSTRUMENT_ROW_COLUMNS, "cut_timestamp", "split", TARGET
    )


def label_balance(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the class balance of the volatility label, overall and per split."""
    return training.label_balance(_split_samples(spark, data_dir, scope))


def volatility_classifier(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Train the model and score both splits. Write weights, label balance and metrics to a new ``output`` directory."""
    output = resolve_output_dir(spark, output)
    samples = _split_samples(spark, data_dir, scope)
    model, predictions = _fit_and_score(samples)
    run_concurrently(
        spark,
        lambda: model.save(spark, output),
        lambda: training.label_balance(samples).write.parquet(
            f"{output}/label_balance"
        ),
        lambda: _compute_split_metrics(predictions).write.parquet(f"{output}/metrics"),
    )
    return predictions.select(
        *INSTRUMENT_ROW_COLUMNS, "split", TARGET, "probability", "prediction"
    )


def volatility_forecasts(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    model: str | None = None,
) -> DataFrame:
    """Forecast large moves at every low-volatility quote, using the model saved in the ``model`` directory.

    Pass the ``output`` of ``volatility_classifier``. If it holds no model yet, one is fitted and saved there first.
    """
    model_dir = resolve_output_dir(spark, model)
    complete_features = training.drop_incomplete_rows(
        taker_features(open_feeds(spark, data_dir, scope))
    )
    if not VolatilityModel.is_saved(spark, model_dir):
        fitted_model, _ = _fit_and_score(
            training.purged_split(training.build_labelled_samples(complete_features))
        )
        fitted_model.save(spark, model_dir)
    return VolatilityModel.load(spark, model_dir).forecast(complete_features)


def classifier_weights(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Fit the model and return its scaling parameters and weights."""
    model, _ = _fit_and_score(_split_samples(spark, data_dir, scope))
    return model.to_table(spark)


def classifier_metrics(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Fit the model and evaluate it on the train and held-out test splits."""
    _, predictions = _fit_and_score(_split_samples(spark, data_dir, scope))
    return _compute_split_metrics(predictions)


def baseline_score_metrics(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute classification metrics over all swap quotes, using the past range as an untrained baseline score."""
    labelled = range_and_move_labels(spark, data_dir, scope)
    return compute_classification_metrics(
        labelled, INSTRUMENT_KEY, "past_range_bps_5m", MoveLabels().trigger_bps
    )
