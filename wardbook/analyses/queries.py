"""Entry points that run each report against a data directory; see :mod:`wardbook.sources.inputs`."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardbook.analyses import (
    capacity,
    charts,
    combinations,
    doctors,
    durations,
    estimates,
    followups,
    highlights,
    panels,
    quality,
    revenue,
    trends,
    typos,
)
from wardbook.sources.database import Database
from wardbook.sources.inputs import read_changes, read_stays

REPORT_DATE = date(2025, 3, 31)
BOOKS_CLOSED_AT = datetime(2025, 5, 1)


def monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per month."""
    return panels.monthly_admissions(read_stays(spark, data_dir))


def seasonal_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per year and season."""
    return panels.seasonal_admissions(read_stays(spark, data_dir))


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common diagnoses."""
    return panels.top_diagnoses(read_stays(spark, data_dir))


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum length of stay per diagnosis."""
    return panels.length_of_stay(read_stays(spark, data_dir))


def average_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean length of stay per diagnosis."""
    return panels.average_stay(read_stays(spark, data_dir))


def tests_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a crosstab of standard test counts by diagnosis."""
    return panels.tests_by_diagnosis(read_stays(spark, data_dir))


def test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays per test."""
    return panels.test_counts(read_stays(spark, data_dir))


def distinct_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct test labels."""
    return panels.distinct_tests(read_stays(spark, data_dir))


def lab_supply_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count standard tests per year."""
    return panels.lab_supply_by_year(read_stays(spark, data_dir))


def billing_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean billing per year and diagnosis."""
    return panels.billing_by_diagnosis(read_stays(spark, data_dir))


def insurance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insured percentage of billing per diagnosis."""
    return panels.insurance_coverage(read_stays(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue (billed minus insured amount) per year."""
    return panels.net_revenue(read_stays(spark, data_dir))


def followup_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients with and without a follow-up per diagnosis."""
    return panels.followup_compliance(read_stays(spark, data_dir))


def followup_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize early and late follow-ups per diagnosis."""
    return panels.followup_timeline(read_stays(spark, data_dir))


def doctor_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, mean and maximum length of stay per doctor."""
    return panels.doctor_recovery_time(read_stays(spark, data_dir))


def top_rated_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank doctors by their number of five-star ratings."""
    return panels.top_rated_doctors(read_stays(spark, data_dir))


def diagnosis_test_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the test crosstab to chart points with category codes and labels."""
    return charts.diagnosis_test_points(tests_by_diagnosis(spark, data_dir))


def billing_year_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing for the charted years, with the totals used to scale the charts."""
    return charts.billing_year_slices(billing_by_diagnosis(spark, data_dir))


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied beds per night and bed type."""
    return capacity.daily_bed_census(read_stays(spark, data_dir), REPORT_DATE)


def doctor_peak_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's peak concurrent patient count and longest continuous busy period."""
    return capacity.doctor_peak_caseload(read_stays(spark, data_dir), REPORT_DATE)


def admission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare admissions per diagnosis month over month and year over year."""
    return trends.admission_trend(read_stays(spark, data_dir))


def top_diagnoses_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common diagnoses per year and season."""
    return trends.top_diagnoses_by_season(read_stays(spark, data_dir))


def outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which admissions for a diagnosis far exceed its historical baseline."""
    return trends.outbreak_alerts(read_stays(spark, data_dir))


def stay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length-of-stay percentiles and bands per diagnosis."""
    return durations.stay_distribution(read_stays(spark, data_dir))


def discharge_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of patients still in hospital after each day."""
    return durations.discharge_survival_curve(read_stays(spark, data_dir), REPORT_DATE)


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of dashboard filters."""
    return combinations.dashboard_filter_cube(read_stays(spark, data_dir))


def diagnosis_test_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift (observed over expected frequency) for diagnosis and test pairs."""
    return combinations.diagnosis_test_lift(read_stays(spark, data_dir))


def approx_frequent_care_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of doctor, diagnosis and test."""
    return combinations.frequent_care_patterns(read_stays(spark, data_dir))


def doctor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary metrics per doctor."""
    return doctors.doctor_scorecard(read_stays(spark, data_dir))


def case_mix_adjusted_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each doctor's observed length of stay with that expected for their case mix."""
    return doctors.case_mix_adjusted_stay(read_stays(spark, data_dir))


def doctor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the name spellings that refer to the same doctor."""
    return typos.doctor_name_clusters(read_stays(spark, data_dir))


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for rare labels that look like typos of a common label."""
    return typos.label_corrections(read_stays(spark, data_dir))


def overdue_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's call list of patients whose follow-up is overdue."""
    return followups.overdue_followups(read_stays(spark, data_dir), REPORT_DATE)


def followup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by time to follow-up for each monthly discharge cohort."""
    return followups.followup_cohorts(read_stays(spark, data_dir))


def revenue_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accrued revenue per month and bed type."""
    return revenue.revenue_accrual(read_stays(spark, data_dir))


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills whose daily charge is an outlier among comparable stays."""
    return revenue.billing_outliers(read_stays(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per percentile bucket of stays."""
    return revenue.revenue_concentration(read_stays(spark, data_dir))


def billing_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the year-over-year billing change per diagnosis into volume, price and mix effects."""
    return revenue.billing_change_breakdown(read_stays(spark, data_dir))


def yearly_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's highest and lowest diagnosis, doctor, season and test, with stay counts."""
    return highlights.yearly_captions(read_stays(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly net revenue for changes that arrived after the books closed."""
    stays = read_stays(spark, data_dir)
    changes = read_changes(spark, data_dir)
    return revenue.revenue_restatement(stays, changes, BOOKS_CLOSED_AT)


def stay_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored stays that fail data quality checks, per month."""
    return quality.stay_quality_audit(read_stays(spark, data_dir))


def duplicate_stay_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays recorded under more than one patient id."""
    return quality.duplicate_stay_entries(read_stays(spark, data_dir))


def lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect admission, discharge, billing and follow-up events missing from the change feed."""
    return quality.lost_changes(
        read_stays(spark, data_dir), read_changes(spark, data_dir)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to twenty random stays per diagnosis, with sampling weights."""
    return quality.audit_sample(read_stays(spark, data_dir))


def approx_billing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate billing percentiles per year and diagnosis."""
    return estimates.billing_quantiles(read_stays(spark, data_dir))


def approx_patients_attended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per doctor and month from stored sketches."""
    sketches = estimates.build_patient_sketches(read_changes(spark, data_dir))
    with Database.scratch(spark, "sketches").next_release() as draft:
        return estimates.estimate_distinct_patients(
            draft.replace("patient_sketches", sketches)
        )
