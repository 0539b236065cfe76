"""Load, check and analyse hospital admission records on Apache Spark."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from wardbook.analyses import highlights as extremes
from wardbook.functions.cells import DATE_FORMATS
from wardbook.ingest.date_forms import AUTO_DETECT
from wardbook.ingest.exports import parse_records
from wardbook.ingest.profile import describe_columns, preview_rows, profile_sheets
from wardbook.models import predictions
from wardbook.plans import ad_hoc, curation
from wardbook.plans.append import append_batches
from wardbook.plans.dashboard import refresh_dashboard, count_table_rows
from wardbook.plans.end_to_end import csv_folder_to_dashboard
from wardbook.plans.load import LOAD_REPORT, load_csv_folder, store_stays
from wardbook.plans.merge import merge_changes
from wardbook.plans.sync import sync_changes
from wardbook.registry import QUERIES
from wardbook.schema import CHANGE_SCHEMA, PENDING_SCHEMA, STAY_SCHEMA, STAYS_TABLE
from wardbook.session import get_session
from wardbook.sources.csv_folder import (
    read_csv_folder,
    watch_csv_folder,
    write_csv_folder,
)
from wardbook.sources.database import Database
from wardbook.sources.inputs import stream_parquet
from wardbook.sources.jdbc import JdbcDatabase
from wardbook.streaming import alerts, balances, counts, intake

PREDICTORS = {
    "length_of_stay": predictions.LENGTH_OF_STAY,
    "missed_followup": predictions.MISSED_FOLLOWUP,
    "billing_amount": predictions.BILLING_AMOUNT,
}

STREAM_SOURCES = {
    "exports": watch_csv_folder,
    "stays": lambda spark, folder: stream_parquet(spark, folder, STAY_SCHEMA),
    "changes": lambda spark, folder: stream_parquet(spark, folder, CHANGE_SCHEMA),
}

# Each stream: how it starts, the feed that it watches, and whether it starts from the stored stays.
STREAMS = {
    "csv_intake": (intake.start_csv_intake, "exports", False),
    "current_stays": (intake.start_current_stays, "changes", False),
    "monthly_admissions": (counts.start_monthly_admissions, "stays", False),
    "hourly_activity": (counts.start_hourly_activity, "changes", False),
    "rolling_test_demand": (counts.start_rolling_test_demand, "changes", False),
    "beds_in_use": (balances.start_beds_in_use, "changes", True),
    "net_revenue": (balances.start_net_revenue, "changes", True),
    "billing_alerts": (alerts.start_billing_alerts, "changes", True),
    "followup_alerts": (alerts.start_followup_alerts, "changes", False),
}


def run(database: Database, given: Namespace) -> DataFrame:
    """Load a folder of CSV exports and publish the dashboard, resuming a stopped run."""
    return csv_folder_to_dashboard(given.csv_folder, database, given.date_format)


def load(database: Database, given: Namespace) -> DataFrame:
    """Replace the stays by a folder of CSV exports, and list the refused files."""
    load_csv_folder(given.csv_folder, database, given.date_format)
    return database.read(LOAD_REPORT).dropna(subset="reason").orderBy("file_id")


def profile(database: Database, given: Namespace) -> DataFrame:
    """Look at a folder of CSV exports before loading: filled cells and apparent types."""
    cells = parse_records(read_csv_folder(database.spark, given.csv_folder))
    return profile_sheets(cells, "file_id").orderBy("file_id", "column_name")


def append(database: Database, given: Namespace) -> DataFrame:
    """Append the batches in a Parquet input, and list the refused ones."""
    pending = database.spark.read.schema(PENDING_SCHEMA).parquet(given.batches)
    return append_batches(pending, database).filter("NOT accepted").orderBy("batch_id")


def merge(database: Database, given: Namespace) -> DataFrame:
    """Merge the changes in a Parquet input into the stays."""
    merge_changes(
        database.spark.read.schema(CHANGE_SCHEMA).parquet(given.changes), database
    )
    return count_table_rows(database.current(), [STAYS_TABLE], "table")


def dashboard(database: Database, given: Namespace) -> DataFrame:
    """Publish all panels and chart data from the stored stays."""
    return refresh_dashboard(database.read(STAYS_TABLE), database)


def highlights(database: Database, given: Namespace) -> DataFrame:
    """List the highest and lowest entry of each published panel, with the stays behind them."""
    return extremes.build_highlights(
        database.current().read, given.least_stays
    ).orderBy("panel")


def captions(database: Database, given: Namespace) -> DataFrame:
    """List each year's highest and lowest diagnosis, doctor, season and test."""
    return extremes.yearly_captions(database.read(STAYS_TABLE)).orderBy(
        "Years", "panel", "extreme"
    )


def curate(database: Database, given: Namespace) -> DataFrame:
    """Publish a cleaned copy of the stays, what was set aside, and the log of mended labels."""
    curation.curate_stays(database.read(STAYS_TABLE), database)
    tables = [curation.CURATED_STAYS, curation.SET_ASIDE_STAYS, curation.LABEL_CHANGES]
    return count_table_rows(database.current(), tables, "table")


def extract(database: Database, given: Namespace) -> DataFrame:
    """Publish the anonymous extract, and count the stays that were released and withheld."""
    curation.publish_research_extract(database.read(STAYS_TABLE), database)
    return database.read(curation.EXTRACT_REPORT).orderBy("release_round")


def describe(database: Database, given: Namespace) -> DataFrame:
    """List a stored table's columns, types and filled values."""
    return describe_columns(database.read(given.table))


def sql(database: Database, given: Namespace) -> DataFrame:
    """Run one SQL statement over the stored tables."""
    return ad_hoc.run_sql(
        database.spark, given.text, _read_tables(database), given.parameters
    )


def script(database: Database, given: Namespace) -> DataFrame:
    """Run a file of SQL statements over the stays; results go to the database NAME_report."""
    results = Database(
        database.spark, f"{database.folder}/_report", f"{database.name}_report"
    )
    names = ad_hoc.run_script(
        given.file, {STAYS_TABLE: database.read(STAYS_TABLE)}, results
    )
    return count_table_rows(results.current(), names, "result")


def stream(database: Database, given: Namespace) -> None:
    """Feed the database from the files that arrive in a folder."""
    start, feed, needs_stays = STREAMS[given.job]
    inputs = [STREAM_SOURCES[feed](database.spark, given.folder)]
    if needs_stays:
        if not given.stays:
            raise SystemExit(f"{given.job} needs --stays")
        inputs.insert(0, database.spark.read.schema(STAY_SCHEMA).parquet(given.stays))
    options = {"date_forms": given.date_format} if feed == "exports" else {}
    start(*inputs, database, given.every, **options).awaitTermination()


def fit(database: Database, given: Namespace) -> None:
    """Fit a model on the stored stays and save it to a new folder."""
    model = PREDICTORS[given.outcome].fit(
        database.read(STAYS_TABLE), given.discharged_before
    )
    model.save(given.model_folder)


def score(database: Database, given: Namespace) -> DataFrame:
    """Score the stored stays with a saved model, into the table predicted_OUTCOME."""
    model = PipelineModel.load(given.model_folder)
    with database.next_release() as draft:
        scored = PREDICTORS[given.outcome].score(model, draft.read(STAYS_TABLE))
        return draft.replace(f"predicted_{given.outcome}", scored)


def export_csv(database: Database, given: Namespace) -> DataFrame:
    """Write the stays to a new folder of CSV files, and list those that text cannot carry."""
    return write_csv_folder(database.read(STAYS_TABLE), given.csv_folder)


def export_jdbc(database: Database, given: Namespace) -> None:
    """Replace a table in the relational database that spark.wardbook.jdbc.* names."""
    _get_jdbc_database(database).publish(database.read(STAYS_TABLE), given.table)


def import_jdbc(database: Database, given: Namespace) -> DataFrame:
    """Replace the stays by a table, keyed by patient_id, of that relational database."""
    return preview_rows(
        store_stays(_get_jdbc_database(database).read(given.table), database)
    )


def sync_jdbc(database: Database, given: Namespace) -> DataFrame:
    """Apply the changes in a Parquet input to a table that export-jdbc has filled."""
    changes = database.spark.read.schema(CHANGE_SCHEMA).parquet(given.changes)
    return (
        sync_changes(changes, _get_jdbc_database(database), given.table)
        .groupBy("action")
        .count()
    )


def query(database: Database, given: Namespace) -> DataFrame:
    """Run a named query over a data folder, and store its result under that name."""
    with database.next_release() as draft:
        return draft.replace(
            given.query, QUERIES[given.query](database.spark, given.data_dir)
        )


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result."""
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = given.command(Database(get_session(), given.database, given.name), given)
    if result is not None:
        result.show(given.rows, truncate=False)


def _get_jdbc_database(database: Database) -> JdbcDatabase:
    if relational := JdbcDatabase.from_settings(database.spark):
        return relational
    raise SystemExit("set spark.wardbook.jdbc.url")


def _read_tables(database: Database) -> dict[str, DataFrame]:
    release = database.current()
    return {table: release.read(table) for table in release.parts}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardbook", description=__doc__)
    parser.add_argument(
        "--database", required=True, help="the folder of the stored tables"
    )
    parser.add_argument(
        "--name", default="hospital", help="the database's name in the catalog"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many result rows to show"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *arguments: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        choices = {"job": STREAMS, "outcome": PREDICTORS, "query": QUERIES}
        for argument in arguments:
            options.add_argument(argument, choices=choices.get(argument))
        return options

    loaders = [add(run, "csv_folder"), add(load, "csv_folder")]
    add(profile, "csv_folder")
    add(append, "batches")
    add(merge, "changes")
    add(dashboard)
    add(highlights).add_argument(
        "--least-stays", type=int, default=0, help="pass over rarer rows"
    )
    add(captions)
    add(curate)
    add(extract)
    add(describe, "table")
    add(sql, "text").add_argument(
        "--parameters", type=json.loads, help="values, as a JSON object"
    )
    add(script).add_argument("file", nargs="?", default=ad_hoc.ANALYST_REPORT)
    streaming = add(stream, "job", "folder")
    streaming.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and end"
    )
    streaming.add_argument(
        "--stays", help="the Parquet input of the stays before any change"
    )
    for loader in (*loaders, streaming):
        explanation = (
            f"how CSV files write dates, such as 'd.M.yyyy H:mm', or '{AUTO_DETECT}'"
        )
        loader.add_argument(
            "--date-format", nargs="+", default=DATE_FORMATS, help=explanation
        )
    add(fit, "outcome", "model_folder").add_argument(
        "discharged_before", type=date.fromisoformat
    )
    add(score, "outcome", "model_folder")
    add(export_csv, "csv_folder")
    add(export_jdbc, "table")
    add(import_jdbc, "table")
    add(sync_jdbc, "table", "changes")
    add(query, "query", "data_dir")
    return parser
