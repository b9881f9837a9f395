"""Trade modeling jobs: rate curves, clearing rejections and portfolio segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.models import refusals, regressions, segments
from tradeloom.operators.reports import current_reports, reports
from tradeloom.sources.dataset import Dataset
from tradeloom.sources.tables import replace_table
from tradeloom.sources.workspace import materialize, new_temp_path
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

TRAINING_CUTOFF = date(2025, 3, 27)


def rate_curve_outliers(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Fit and save a rate-versus-tenor curve per currency, and flag outlier trades."""
    trades = current_reports(
        Dataset(spark, data_dir).documents(), regressions.CURVE_FIELDS, vocabulary
    )
    points = materialize(regressions.build_curve_points(trades))
    curves = replace_table(
        regressions.fit_rate_curves(points), new_temp_path(spark, "curves")
    )
    return regressions.flag_off_market(points, curves)


def clearing_rejection_model(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Train on clearing decisions before the cutoff and predict rejections of later bookings."""
    reports_df = reports(
        Dataset(spark, data_dir).documents(), refusals.EXAMPLE_FIELDS, vocabulary
    )
    examples = refusals.build_refusal_examples(reports_df)
    return refusals.train_and_score(
        examples, TRAINING_CUTOFF, new_temp_path(spark, "refusals")
    )


def portfolio_segments(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Cluster portfolios into four segments by size and tenor, and save the segmentation."""
    trades = current_reports(
        Dataset(spark, data_dir).documents(), segments.PROFILE_FIELDS, vocabulary
    )
    profiles = materialize(segments.build_portfolio_profiles(trades))
    segmentation = segments.fit_segmentation(profiles)
    replace_table(segmentation.to_table(spark), new_temp_path(spark, "segments"))
    return segmentation.assign(profiles)
