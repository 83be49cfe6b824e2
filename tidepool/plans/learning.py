"""Learning jobs: user segments, checkout propensity scores and a daily forecast."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import learning as ml
from tidepool.plans.inputs import page_load_model
from tidepool.session import materialize

log = logging.getLogger(__name__)


def kmeans_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by similar page mixes (k-means of page shares)."""
    shares = materialize(spark, ml.user_page_shares(page_load_model(spark, data_dir)), "shares")
    return ml.kmeans_user_segments(shares)


def checkout_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: whether checkout was reached and the model's probability of it."""
    examples = materialize(spark, ml.checkout_examples(page_load_model(spark, data_dir)), "examples")
    fitted = ml.checkout_propensity(examples)
    log.info("checkout propensity AUC on held-out users: %.3f", fitted.test_auc)
    return fitted.scores


def daily_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-load forecast for the seven days after the last event date."""
    per_day = materialize(spark, ml.daily_counts(page_load_model(spark, data_dir)), "daily")
    return ml.daily_load_forecast(per_day)
