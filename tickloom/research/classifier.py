"""Volatility classifier that predicts whether a low-volatility market will make a large move within minutes."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.features.quotes import INSTRUMENT_ROW_COLUMNS
from tickloom.features.taker import FLOW_WIDTHS_S
from tickloom.operators.running import running, total
from tickloom.operators.timeline import range_partition_and_sort
from tickloom.research.labels import MoveLabels, with_move_labels
from tickloom.research.training import TARGET
from tickloom.sources import files

FEATURES = (
    "past_range_bps_5m",
    "realized_vol_bps_1m",
    "realized_vol_bps_5m",
    "trade_count_acceleration",
    "swap_obi_l1",
    "swap_obi_l5",
    "spread_swap",
    *(
        f"{measure}_{width}s"
        for measure in (
            "swap_trade_flow",
            "swap_ob_ofi",
            "swap_trade_turnover",
            "swap_trade_count",
        )
        for width in FLOW_WIDTHS_S
    ),
)
DECISION_THRESHOLD = 0.5

_INTERCEPT = "intercept"
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class FeatureTerm:
    """A feature's scaling parameters and its weight on the standardised scale."""

    feature: str
    train_mean: float
    train_scale: float
    weight: float = 0.0

    @property
    def standardised(self) -> str:
        """SQL expression for the standardised feature."""
        return (
            "1D"
            if self.feature == _INTERCEPT
            else f"({self.feature} - {self.train_mean}D) / {self.train_scale}D"
        )


@dataclass(frozen=True)
class VolatilityModel:
    """Logistic regression on standardised features. ``terms`` is empty if the model could not be fitted."""

    terms: tuple[FeatureTerm, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str] = FEATURES) -> Self:
        """Fit by minimising the summed log loss plus half the weights' squared L2 norm. Requires both classes."""
        moments = ", ".join(
            f"array(avg({name}), stddev_pop({name}))" for name in features
        )
        row_count, positive_count, moments = train_df.selectExpr(
            "count(*)", f"count_if({TARGET} = 1)", f"array({moments})"
        ).first()
        if positive_count in (0, row_count):
            return cls(())
        unfitted_terms = [
            FeatureTerm(name, mean, stddev or 1.0)
            for name, (mean, stddev) in zip(features, moments)
        ]
        feature_vector = array_to_vector(
            F.expr(f"array({', '.join(term.standardised for term in unfitted_terms)})")
        )
        examples = train_df.select(
            feature_vector.alias("features"), TARGET
        ).repartition(math.ceil(row_count / _ROWS_PER_TASK))
        # MLlib averages the loss, so average the penalty too. Its built-in standardisation would change the penalty.
        lr_model = LogisticRegression(
            labelCol=TARGET,
            regParam=1 / row_count,
            standardization=False,
            maxIter=1_000,
            tol=1e-10,
        ).fit(examples)
        terms = [
            replace(term, weight=float(weight))
            for term, weight in zip(unfitted_terms, lr_model.coefficients.toArray())
        ]
        return cls((*terms, FeatureTerm(_INTERCEPT, 0.0, 1.0, lr_model.intercept)))

    @classmethod
    def from_table(cls, weights: DataFrame) -> Self:
        """Reconstruct a model from the output of ``to_table``."""
        return cls(tuple(FeatureTerm(**row.asDict()) for row in weights.collect()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return all model parameters for inspection or reuse, with one row per feature and one for the intercept."""
        schema = "feature STRING, train_mean DOUBLE, train_scale DOUBLE, weight DOUBLE"
        return spark.createDataFrame([astuple(term) for term in self.terms], schema)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Atomically write the model to a new ``weights`` table in ``model_dir``."""
        if not files.publish(
            spark,
            f"{model_dir}/weights",
            self.to_table(spark).coalesce(1).write.parquet,
        ):
            raise FileExistsError(f"{model_dir} holds a model already")

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a saved model."""
        return files.exists(spark, f"{model_dir}/weights")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by ``save``."""
        return cls.from_table(spark.read.parquet(f"{model_dir}/weights"))

    def score(self, samples: DataFrame) -> DataFrame:
        """Add the ``probability`` of a large move and the ``prediction``. An unfitted model returns no rows."""
        logit_expr = " + ".join(
            ["0D", *(f"{term.weight}D * ({term.standardised})" for term in self.terms)]
        )
        scored = samples.selectExpr(
            "*", f"1 / (1 + exp(-({logit_expr}))) AS probability"
        )
        return scored.selectExpr(
            "*", f"int(probability >= {DECISION_THRESHOLD}D) AS prediction"
        ).filter(F.lit(bool(self.terms)))

    def forecast(
        self, complete_features: DataFrame, move_labels: MoveLabels = MoveLabels()
    ) -> DataFrame:
        """Score the rows from ``drop_incomplete_rows`` whose past range is below the trigger, without look-ahead."""
        past_range_col = f"past_range_bps_{move_labels.minutes}m"
        feature_cols = [
            term.feature
            for term in self.terms
            if term.feature in complete_features.columns
        ]
        quotes = complete_features.selectExpr(
            *INSTRUMENT_ROW_COLUMNS, *feature_cols, "mid_price_swap AS mid_price"
        )
        low_vol_quotes = with_move_labels(quotes, move_labels).filter(
            f"{past_range_col} < {move_labels.trigger_bps}D"
        )
        return self.score(low_vol_quotes).select(
            *INSTRUMENT_ROW_COLUMNS, past_range_col, "probability", "prediction"
        )


def compute_classification_metrics(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    threshold: float,
    label_col: str = TARGET,
) -> DataFrame:
    """Compute binary classification metrics per key, treating scores at or above ``threshold`` as predicted positives.

    ``score_col`` must be non-null and ``label_col`` must be 0 or 1.

    ROC AUC and average precision are exact sums over the distinct scores, with ties counting half. MLlib's evaluators
    bin the scores and interpolate precision, and handle only one group at a time.
    """
    counts_by_score = df.groupBy(F.col(score_col).alias("score"), *keys).agg(
        F.expr(f"count_if({label_col} = 1) AS hits"),
        F.expr(f"count_if({label_col} = 0) AS misses"),
    )
    sorted_counts, timeline = range_partition_and_sort(
        counts_by_score, keys, [F.desc("score")]
    )
    predicted_positive = f"score >= {threshold}D"
    return (
        running(
            sorted_counts,
            timeline,
            hits_so_far=total("hits"),
            rows_so_far=total("hits + misses"),
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(hits) AS positives"),
            F.expr("sum(misses) AS negatives"),
            F.expr("sum(misses * (hits_so_far - hits / 2)) AS ordered_pairs"),
            F.expr("sum(hits * (hits_so_far / rows_so_far)) AS precision_sum"),
            F.expr(f"sum(IF({predicted_positive}, hits, 0)) AS true_positives"),
            F.expr(f"sum(IF({predicted_positive}, misses, 0)) AS false_positives"),
        )
        .selectExpr(
            *keys,
            "positives + negatives AS row_count",
            "positives",
            "try_divide(ordered_pairs, double(positives) * negatives) AS roc_auc",
            "try_divide(precision_sum, positives) AS average_precision",
            "coalesce(try_divide(true_positives, true_positives + false_positives), 0D) AS precision_rate",
            "coalesce(try_divide(true_positives, positives), 0D) AS recall_rate",
            "true_positives",
            "false_positives",
            "positives - true_positives AS false_negatives",
            "negatives - false_positives AS true_negatives",
        )
    )
