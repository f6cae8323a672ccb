"""Visitor segmentation by frequency, tenure and recency."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, datediff, lit, log1p

from daybook.analytics.visitors import filter_valid_visits
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Source, Warehouse

VISITOR_FEATURES = ("sessions", "span_days", "idle_days")


def visitor_habits(sessions_df: DataFrame, last_date: date) -> DataFrame:
    """Return each visitor's distinct sessions, days from first to last visit, and days inactive."""
    first_visit_day = F.min("date_aest")
    last_visit_day = F.max("date_aest")
    return (
        filter_valid_visits(sessions_df)
        .filter(col("date_aest") <= last_date)
        .groupBy("fullvisitorid")
        .agg(
            count_distinct("sessionid").alias("sessions"),
            datediff(last_visit_day, first_visit_day).alias("span_days"),
            datediff(lit(last_date), last_visit_day).alias("idle_days"),
        )
    )


def visitor_segments(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    segments: int = 5,
) -> DataFrame:
    """Return each visitor's features and k-means segment. Segment 0 has the fewest sessions.

    Features are log-transformed so that bots do not dominate the clusters. Visitors with identical
    features are aggregated into one weighted point for fitting.
    """
    sessions_df = Warehouse.open(spark, source).web_sessions
    visitors_df = materialize(
        visitor_habits(sessions_df, ReportCalendar(run_day).last_date), "habits"
    )
    weighted_points_df = materialize(
        visitors_df.groupBy(*VISITOR_FEATURES).count(), "different-habits"
    )
    if len(weighted_points_df.take(2)) < 2:
        return visitors_df.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*(log1p(name) for name in VISITOR_FEATURES)))
    # Each initialisation step adds a new point, so k steps find k distinct centres if they exist.
    kmeans = KMeans(
        k=segments, initSteps=segments, weightCol="count", maxIter=40, tol=0.01, seed=0
    )
    model = kmeans.fit(weighted_points_df.withColumn("features", feature_vector))
    centres = [tuple(centre) for centre in model.clusterCenters()]
    segment = lit([sorted(centres).index(centre) for centre in centres])[
        col("prediction")
    ]
    predictions_df = model.transform(visitors_df.withColumn("features", feature_vector))
    return predictions_df.select(*visitors_df.columns, segment.alias("segment"))
