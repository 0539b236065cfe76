"""Ad hoc Spark SQL over stored tables, as a single statement or a script.

Both can call ``label_key(text)`` for case- and accent-insensitive label comparison.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.labels import register_label_key
from wardbook.sources.catalog import create_database
from wardbook.sources.database import Database

SCRIPTS_DIR = files(__package__) / "scripts"
ANALYST_REPORT = SCRIPTS_DIR / "analyst_report.sql"
LATE_FOLLOWUPS = SCRIPTS_DIR / "late_followups.sql"

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT_RE = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)
_RESULT_NAME_RE = re.compile(r"^\s*--\s*result:\s*(\w+)", re.MULTILINE)


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run one statement over the named tables, binding ``parameters`` to its ``:name`` markers."""
    _register_temp_views(spark, tables)
    return spark.sql(statement, dict(parameters or {}))


def run_script(
    path: str | Traversable, tables: Mapping[str, DataFrame], results_db: Database
) -> list[str]:
    """Run a SQL script's statements in order, in one session, and return the result table names.

    Every statement that returns rows is written as a table in ``results_db``, named by a
    ``-- result: name`` comment or else by its result number. All results are published together
    once the script succeeds. Tables that the script creates with unqualified names go to the
    catalog database ``<results_db.name>_work``.
    """
    spark = results_db.spark
    script = (Path(path) if isinstance(path, str) else path).read_text(encoding="utf-8")
    result_names, pending_writes = [], {}
    with _use_database(results_db), results_db.next_release() as draft:
        _register_temp_views(spark, tables)
        for statement in split_statements(script):
            # Consecutive SELECTs are independent, so their results are written concurrently.
            if not _strip_comments(statement).upper().startswith("SELECT"):
                draft.replace_all(pending_writes)
                pending_writes = {}
            result_df = spark.sql(statement)
            if result_df.columns:
                name_match = _RESULT_NAME_RE.search(statement)
                name = (
                    name_match[1] if name_match else f"result_{len(result_names) + 1}"
                )
                if name in result_names:
                    raise ValueError(f"{path} has two results named {name}")
                result_names.append(name)
                pending_writes[name] = result_df
        draft.replace_all(pending_writes)
    return result_names


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons that are outside quotes and comments."""
    return [
        text.strip() for text in _STATEMENT_RE.findall(script) if _strip_comments(text)
    ]


def _strip_comments(statement: str) -> str:
    return re.sub(_COMMENT_PATTERN, " ", statement, flags=re.DOTALL).strip()


def _register_temp_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    register_label_key(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


@contextmanager
def _use_database(results_db: Database) -> Iterator[None]:
    """Temporarily switch to a scratch database so that a script cannot drop a published table."""
    spark = results_db.spark
    work_db = f"{results_db.name}_work"
    create_database(spark, work_db, f"{results_db.folder}/work-{uuid.uuid4().hex[:12]}")
    previous_db = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(work_db)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_db)
