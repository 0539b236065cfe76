"""Queries that run the models on a data directory. Predictions are made on held-out stays."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from wardbook.functions.stays import stay_days
from wardbook.models import forecasts, peer_groups, predictions, raking, ratings
from wardbook.sources.inputs import read_stays
from wardbook.workspace import new_scratch_folder

log = logging.getLogger(__name__)

TRAINING_END = date(2024, 7, 1)
FORECAST_ORIGIN = date(2025, 1, 6)


def predict_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of stay predicted at admission and the actual length, in days."""
    stays = read_stays(spark, data_dir)
    admitted = stays.filter(col("admit_date") >= TRAINING_END)
    actual_days = when(stay_days() >= 0, stay_days()).alias("actual_days")
    scored = _fit_save_and_score(predictions.LENGTH_OF_STAY, stays, admitted)
    return scored.select("patient_id", actual_days, "predicted_days")


def predict_missed_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk of a missed follow-up, scored at discharge, and the outcome to date."""
    stays = read_stays(spark, data_dir)
    discharged = stays.filter(col("discharge_date") >= TRAINING_END)
    missed = isnull("followup_date").alias("missed")
    scored = _fit_save_and_score(predictions.MISSED_FOLLOWUP, stays, discharged)
    return scored.select("patient_id", "discharge_date", missed, "risk")


def predict_billing_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual billing amount for each completed stay."""
    stays = read_stays(spark, data_dir)
    completed = stays.filter(
        (col("discharge_date") >= TRAINING_END) & (stay_days() >= 0)
    )
    scored = _fit_save_and_score(predictions.BILLING_AMOUNT, stays, completed)
    return scored.select("patient_id", "billing_amount", "predicted_amount")


def forecast_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve weeks of daily admissions per bed type."""
    return forecasts.forecast_admissions(read_stays(spark, data_dir), FORECAST_ORIGIN)


def forecast_lab_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve weeks of demand for the standard lab tests, with stock levels."""
    return forecasts.forecast_lab_demand(read_stays(spark, data_dir), FORECAST_ORIGIN)


def doctor_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doctor ratings adjusted for diagnosis mix."""
    return ratings.doctor_rating_effects(read_stays(spark, data_dir))


def feedback_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raking weights that make the rated stays representative of all stays."""
    return raking.feedback_raking_weights(read_stays(spark, data_dir))


def doctor_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster doctors into twelve peer groups by diagnosis mix."""
    return peer_groups.doctor_peer_groups(read_stays(spark, data_dir))


def _fit_save_and_score(
    predictor: predictions.Predictor, stays: DataFrame, holdout_stays: DataFrame
) -> DataFrame:
    model = predictor.fit(stays, discharged_before=TRAINING_END)
    model_dir = new_scratch_folder(stays.sparkSession, f"{predictor.column}_model")
    model.save(model_dir)
    log.info("saved the model to %s", model_dir)
    return predictor.score(model, holdout_stays)
