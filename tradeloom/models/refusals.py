"""Predict which new bookings the clearing house is likely to refuse."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.reports import TENOR_FIELDS, VERSION_KEY, tenor_in_years
from tradeloom.sources.tables import replace_table
from tradeloom.sources.workspace import materialize

EXAMPLE_FIELDS = (
    *VERSION_KEY,
    *TENOR_FIELDS,
    "clearing_status",
    "deal_date",
    "notional",
    "broker",
    "venue",
)
NUMERIC_INPUTS = ["log_notional", "years", "no_broker"]

# Feature hashing keeps the model size fixed and handles unseen venues automatically.
_NUM_HASH_FEATURES = 1 << 12


def build_refusal_examples(reports: DataFrame) -> DataFrame:
    """Return each cleared or refused trade's initial booking features and ``refused`` label."""
    booking = F.struct(
        "deal_date",
        F.log10(F.when(F.col("notional") > 0, F.col("notional"))).alias("log_notional"),
        tenor_in_years().alias("years"),
        F.col("broker").isNull().cast("double").alias("no_broker"),
        "venue",
    )
    trades = (
        reports.dropna(subset=list(VERSION_KEY))
        .groupBy("trade_id")
        .agg(
            F.max_by("clearing_status", F.struct("sequence_no", "row_id")).alias(
                "status"
            ),
            F.max_by(booking, F.when(F.col("sequence_no") == 1, F.col("row_id"))).alias(
                "booking"
            ),
        )
    )
    return (
        trades.where(F.col("status").isin("Cleared", "Refused"))
        .select(
            "trade_id", (F.col("status") == "Refused").alias("refused"), "booking.*"
        )
        .dropna(subset=["deal_date", "log_notional", "years"])
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression, falling back to a constant score of 0.5 if a class is missing."""
    label_counts = dict(examples.groupBy("refused").count().collect())
    if len(label_counts) < 2:
        constant_scorer = SQLTransformer(
            statement="SELECT *, 0.5D AS refusal_score FROM __THIS__"
        )
        return PipelineModel([constant_scorer])
    # L2 regularization with the weight of one example keeps rare venues' coefficients finite.
    stages = [
        FeatureHasher(
            inputCols=["venue"], outputCol="venue_slots", numFeatures=_NUM_HASH_FEATURES
        ),
        VectorAssembler(
            inputCols=[*NUMERIC_INPUTS, "venue_slots"], outputCol="features"
        ),
        LogisticRegression(regParam=1 / sum(label_counts.values()), tol=1e-5),
    ]
    labelled = examples.withColumn("label", F.col("refused").cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``refusal_score``, the probability of a refusal."""
    predictions = model.transform(examples)
    if "probability" in predictions.columns:
        predictions = predictions.withColumn(
            "refusal_score", vector_to_array(F.col("probability"))[1]
        )
    return predictions.select(*examples.columns, "refusal_score")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``refused`` and ``cleared`` counts and the ``area_under_roc``."""
    label_counts = predictions.agg(
        F.count_if("refused").alias("refused"),
        F.count_if(~F.col("refused")).alias("cleared"),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="refusal_score", numBins=0
    )
    labelled = predictions.withColumn("label", F.col("refused").cast("double"))
    auc = evaluator.evaluate(labelled) if all(label_counts.first()) else None
    return label_counts.withColumn("area_under_roc", F.lit(auc).cast("double"))


def train_and_score(examples: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Train on deals before the cutoff and score the rest with the saved model.

    The ``model`` and its ``quality`` metrics on the scored rows are written to ``output_dir``,
    which should be a new directory.
    """
    examples = materialize(examples)
    is_train = F.col("deal_date") < cutoff.isoformat()
    train(examples.where(is_train)).save(f"{output_dir}/model")
    predictions = score(
        examples.where(~is_train), PipelineModel.load(f"{output_dir}/model")
    )
    replace_table(evaluate_predictions(predictions), f"{output_dir}/quality")
    return predictions.select("trade_id", "refused", "refusal_score")
