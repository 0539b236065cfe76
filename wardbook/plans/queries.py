"""Jobs exposed as queries over a data folder. Each run publishes to its own scratch database."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from wardbook.analyses.highlights import build_highlights
from wardbook.functions.stays import FOLLOWUP_DUE_DAYS
from wardbook.ingest.profile import describe_columns
from wardbook.plans import (
    ad_hoc,
    append,
    bed_flow,
    curation,
    dashboard,
    end_to_end,
    load,
    merge,
)
from wardbook.schema import STAYS_TABLE
from wardbook.sources.csv_folder import write_csv_folder
from wardbook.sources.database import Database
from wardbook.sources.inputs import (
    find_export_folder,
    read_changes,
    read_exports,
    read_pending,
    read_staged,
    read_stays,
)
from wardbook.sources.jdbc import JdbcDatabase
from wardbook.workspace import new_scratch_folder

SYNCED_TABLE = "synced_stays"
SCAN_FOLLOWUPS_OF_2023 = {
    "first_day": date(2023, 1, 1),
    "last_day": date(2023, 12, 31),
    "tests": ["CT SCAN", "MRI"],
    "due_days": FOLLOWUP_DUE_DAYS,
}


def load_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV exports into the typed table, and return the table."""
    return load.load_exports(
        read_exports(spark, data_dir), Database.scratch(spark, "load")
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid raw rows, quarantine the rest, and return the loaded rows."""
    database = Database.scratch(spark, "quarantine")
    return load.load_with_quarantine(read_staged(spark, data_dir), database)


def detect_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw rows with dates parsed in each sheet's format, and list those formats."""
    return load.parse_sheet_dates(
        read_staged(spark, data_dir), Database.scratch(spark, "dates")
    )


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the typed table, and describe its columns as registered in the catalog."""
    database = _copy_stays_to_database(spark, data_dir, "describe")
    return describe_columns(spark.table(f"{database.name}.{STAYS_TABLE}"))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending batches to a copy of the stays, and report on each batch."""
    database = _copy_stays_to_database(spark, data_dir, "append")
    return append.append_batches(read_pending(spark, data_dir), database)


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize the pending rows' labels, and list every spelling with its canonical form."""
    stays = read_stays(spark, data_dir)
    pending = read_pending(spark, data_dir)
    return append.unify_labels(stays, pending, Database.scratch(spark, "labels"))


def merge_stay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a copy of the stays, and return the merged table."""
    database = _copy_stays_to_database(spark, data_dir, "merge")
    return merge.merge_changes(read_changes(spark, data_dir), database)


def stay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the version history of each stay."""
    stays = read_stays(spark, data_dir)
    changes = read_changes(spark, data_dir)
    return merge.publish_history(stays, changes, Database.scratch(spark, "history"))


def stays_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays as of the start of May 2025, applying the changes received by then."""
    stays = read_stays(spark, data_dir)
    changes = read_changes(spark, data_dir)
    return merge.stays_as_of(stays, changes, datetime(2025, 5, 1))


def curate_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the stays with labels corrected and invalid or duplicate rows removed."""
    return curation.curate_stays(
        read_stays(spark, data_dir), Database.scratch(spark, "curated")
    )


def research_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the anonymized extract for external analysis."""
    database = Database.scratch(spark, "extract")
    return curation.publish_research_extract(read_stays(spark, data_dir), database)


def bed_flow_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly bed counts, then update them incrementally from the change feed."""
    stays = read_stays(spark, data_dir)
    changes = read_changes(spark, data_dir)
    return bed_flow.update_bed_flow(stays, changes, Database.scratch(spark, "bed_flow"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full dashboard, and count each panel's rows."""
    database = Database.scratch(spark, "dashboard")
    return dashboard.refresh_dashboard(read_stays(spark, data_dir), database)


def dashboard_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard, and return the highest and lowest entry of each panel."""
    database = Database.scratch(spark, "highlights")
    dashboard.refresh_dashboard(read_stays(spark, data_dir), database)
    return build_highlights(database.current().read)


def bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the table of admissions and discharges per month and bed type."""
    return dashboard.rebuild_bed_table(
        read_stays(spark, data_dir), Database.scratch(spark, "beds")
    )


def bed_occupancy_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two month-by-bed-type matrices, and return their cells in long format."""
    database = Database.scratch(spark, "bed_matrices")
    return dashboard.publish_bed_matrices(read_stays(spark, data_dir), database)


def doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the workload chart tables; return each doctor's yearly patient count and mean rating."""
    database = Database.scratch(spark, "workload")
    return dashboard.publish_workload(read_stays(spark, data_dir), database)


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the CSV exports, publish the dashboard, and summarize the run."""
    database = Database.scratch(spark, "end_to_end")
    if folder := find_export_folder(spark, data_dir):
        return end_to_end.csv_folder_to_dashboard(folder, database)
    return end_to_end.csv_to_dashboard(read_exports(spark, data_dir), database)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized SQL query for late follow-ups after CT and MRI scans in 2023."""
    sql_text = ad_hoc.LATE_FOLLOWUPS.read_text(encoding="utf-8")
    tables = {STAYS_TABLE: read_stays(spark, data_dir)}
    return ad_hoc.run_sql(spark, sql_text, tables, SCAN_FOLLOWUPS_OF_2023)


def sql_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyst report script, and return each query's position and result row count."""
    results_db = Database.scratch(spark, "report")
    tables = {STAYS_TABLE: read_stays(spark, data_dir)}
    query_names = ad_hoc.run_script(ad_hoc.ANALYST_REPORT, tables, results_db)
    query_no = array_position(lit(query_names), col("query_name")).alias("query_no")
    return dashboard.count_table_rows(
        results_db.current(), query_names, "query_name"
    ).select(query_no, "*")


def jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stays to the session's JDBC database, and read them back."""
    stays = read_stays(spark, data_dir)
    target = JdbcDatabase.from_settings(spark) or JdbcDatabase.embedded(spark)
    target.publish(stays, STAYS_TABLE)
    return target.read(STAYS_TABLE, target.even_cuts(stays))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stays as a folder of CSV files, and load that folder into a new table."""
    folder = new_scratch_folder(spark, "csv_export")
    write_csv_folder(read_stays(spark, data_dir), folder)
    return load.restore_export(folder, Database.scratch(spark, "csv_import"))


def _copy_stays_to_database(
    spark: SparkSession, data_dir: str, purpose: str
) -> Database:
    database = Database.scratch(spark, purpose)
    load.store_stays(read_stays(spark, data_dir), database)
    return database
