"""Duration forecasts, failure risk scores and tuning advice based on the fleet's job history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableferry.history import forecasts, tuning
from tableferry.queries.data import read_tables

TRAINING_CUTOFF = datetime(2024, 9, 1)


def duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stages before ``TRAINING_CUTOFF`` and predict the durations of later jobs."""
    names = (
        "copy_jobs",
        "copy_stages",
        "copy_tasks",
        "catalog_tables",
        "catalog_columns",
    )
    return forecasts.forecast_durations(
        *read_tables(spark, data_dir, *names), TRAINING_CUTOFF
    )


def failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on target failures before ``TRAINING_CUTOFF`` and score later jobs' failure risk."""
    names = ("copy_jobs", "copy_stages", "catalog_tables")
    return forecasts.forecast_failures(
        *read_tables(spark, data_dir, *names), TRAINING_CUTOFF
    )


def load_tuning_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a shard count, batch size and priority per rule to speed up the next stage."""
    names = ("copy_rules", "copy_jobs", "copy_tasks", "copy_commits")
    return tuning.recommend_settings(*read_tables(spark, data_dir, *names))
