"""Read and write the stays table in a relational database, in parallel over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import percentile_approx

from wardbook.schema import (
    PRIMARY_KEY,
    MAX_LABEL_LENGTHS,
    STAY_COLUMNS,
    STAY_SCHEMA,
    VALUE_COLUMNS,
)
from wardbook.sources.catalog import validate_identifier
from wardbook.workspace import is_local_mode

JDBC_CONF_PREFIX = "spark.wardbook.jdbc."
FETCH_SIZE = 10_000
MAX_STAGING_ATTEMPTS = 3
NUM_CONNECTIONS = 8

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

_SQL_TYPES = {"bigint": "BIGINT", "date": "DATE", "float": "REAL", "int": "INTEGER"}


class JdbcDatabase:
    """A JDBC database at ``url``. ``properties`` holds the credentials and connection options."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        num_connections: int = NUM_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.connections = num_connections
        self._properties = dict(properties or {})
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "JdbcDatabase | None":
        """The database of ``spark.wardbook.jdbc.url``, ``.user``, ``.connections`` and so on."""
        properties = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONF_PREFIX)
        }
        url = properties.pop("url", None)
        num_connections = int(properties.pop("connections", NUM_CONNECTIONS))
        return cls(spark, url, properties, num_connections) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "JdbcDatabase":
        """Return an in-memory Derby database for experimenting in local mode without a server."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(spark, "jdbc:derby:memory:wardbook;create=true")

    def publish(self, stays: DataFrame, table: str) -> None:
        """Replace ``table`` with a typed, keyed table. The old one stays readable until the swap."""
        with self._typed_copy(stays.to(STAY_SCHEMA), table) as staging_table:
            statements = [self._renaming(staging_table, table)]
            if self._exists(table):
                old_table = f"{staging_table}_old"
                statements = [
                    self._renaming(table, old_table),
                    *statements,
                    f"DROP TABLE {old_table}",
                ]
            self._execute(*statements)

    def apply(self, diff_df: DataFrame, table: str) -> None:
        """Insert, update or delete each stay according to its ``action``, in one transaction."""
        key = self._key()
        columns = ", ".join(map(self._quoted, STAY_COLUMNS))
        with self._typed_copy(
            diff_df.select(*STAY_COLUMNS, "action"), table
        ) as staging_table:

            def build_select(action: str, select_list: str) -> str:
                condition = f"{self._quoted('action')} = '{action}'"
                return f"SELECT {select_list} FROM {staging_table} WHERE {condition}"

            assignments = ", ".join(
                f"{name} = (SELECT s.{name} FROM {staging_table} s WHERE s.{key} = {table}.{key})"
                for name in map(self._quoted, VALUE_COLUMNS)
            )
            self._execute(
                f"DELETE FROM {table} WHERE {key} IN ({build_select(DELETED, key)})",
                f"UPDATE {table} SET {assignments} WHERE {key} IN ({build_select(UPDATED, key)})",
                f"INSERT INTO {table} ({columns}) {build_select(INSERTED, columns)}",
            )

    def read(self, table: str, split_points: Sequence[int] | None = None) -> DataFrame:
        """Read the stays with one partition per ID range between the ascending ``split_points``.

        Ranges have equal width by default; use :meth:`even_cuts` for equal row counts.
        """
        key = self._key()
        if split_points is None:
            split_points = self._equal_width_cuts(validate_identifier(table))
        bounds = sorted(set(split_points)) or [0]
        predicates = [
            f"{key} < {bounds[0]:d} OR {key} IS NULL",
            *(
                f"{key} >= {low:d} AND {key} < {high:d}"
                for low, high in pairwise(bounds)
            ),
            f"{key} >= {bounds[-1]:d}",
        ]
        options = {"fetchsize": str(FETCH_SIZE), **self._properties}
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )
        return df.to(STAY_SCHEMA)

    def even_cuts(self, stays: DataFrame) -> list[int]:
        """Return approximate ID quantiles that split the stays evenly across the connections."""
        fractions = [i / self.connections for i in range(1, self.connections)]
        split_points = stays.agg(
            percentile_approx(PRIMARY_KEY, fractions or [0.0])
        ).first()[0]
        return split_points or []

    @contextmanager
    def _typed_copy(self, df: DataFrame, table: str) -> Iterator[str]:
        """Yield a staging table of ``df`` with declared types and a primary key; drop it on exit."""
        staging_table = self._stage(df, validate_identifier(table))
        typed_table = f"{staging_table}_typed"
        column_defs = []
        select_exprs = []
        for name, dtype in df.dtypes:
            column = self._quoted(name)
            sql_type = (
                _SQL_TYPES.get(dtype) or f"VARCHAR({MAX_LABEL_LENGTHS.get(name, 20)})"
            )
            column_defs.append(
                f"{column} {sql_type}" + " NOT NULL" * (name == PRIMARY_KEY)
            )
            # Spark uses CLOB on Derby and DB2. The wide cast lets the table reject overlong values.
            needs_cast = dtype == "string" and self._is_derby_or_db2()
            select_exprs.append(
                f"CAST({column} AS VARCHAR(32000))" if needs_cast else column
            )
        try:
            self._execute(
                f"CREATE TABLE {typed_table} ({', '.join(column_defs)})",
                f"INSERT INTO {typed_table} SELECT {', '.join(select_exprs)} FROM {staging_table}",
                f"ALTER TABLE {typed_table} ADD PRIMARY KEY ({self._key()})",
            )
            yield typed_table
        finally:
            self._execute(
                *(
                    f"DROP TABLE {name}"
                    for name in (staging_table, typed_table)
                    if self._exists(name)
                )
            )

    def _stage(self, stays: DataFrame, table: str) -> str:
        """Write each stay exactly once to a new staging table, and return the table name.

        A task that is lost after committing is retried, which duplicates its rows. A row count
        check detects this and restarts the write.
        """
        options = {"numPartitions": str(self.connections), **self._properties}
        expected_count = stays.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
            stays.write.jdbc(self.url, staging_table, properties=options)
            if (
                self._first_row(f"SELECT COUNT(*) AS stored FROM {staging_table}")[0]
                == expected_count
            ):
                return staging_table
            self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"{table} was not replaced: retried tasks kept doubling rows"
        )

    def _equal_width_cuts(self, table: str) -> list[int]:
        key = self._key()
        low, high = self._first_row(
            f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}"
        )
        if low is None:
            return []
        return [
            low + (high - low) * i // self.connections
            for i in range(1, self.connections)
        ]

    def _is_derby_or_db2(self) -> bool:
        return self.url.startswith(("jdbc:derby:", "jdbc:db2:"))

    def _renaming(self, table: str, new_name: str) -> str:
        if self._is_derby_or_db2():
            return f"RENAME TABLE {table} TO {new_name}"
        return f"ALTER TABLE {table} RENAME TO {new_name}"

    def _key(self) -> str:
        return self._quoted(PRIMARY_KEY)

    def _quoted(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def _first_row(self, query: str) -> Row:
        return self.spark.read.jdbc(
            self.url, f"({query}) q", properties=self._properties
        ).first()

    def _exists(self, table: str) -> bool:
        try:
            self._execute(self._dialect.getTableExistsQuery(table))
        except Py4JJavaError:
            return False
        return True

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
