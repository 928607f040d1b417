"""The payload tracker, backed by a table in a SQL database.

Spark's JDBC writer only supports inserts, so executors insert each batch into a staging table, in
parallel and with bound parameters. Two set-based statements then update outdated rows and
insert missing ones. Document text is never interpolated into SQL.

Each batch is counted and split into key ranges, which are staged a few at a time and committed individually. This
bounds the size of both transactions and the staging table. Applying a range is idempotent, so
after a failure between ranges the whole batch can simply be retried.
"""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from hashlib import sha256
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    java_method,
    lit,
    sha2,
    shiftright,
    substring,
)

from tidemark.functions.numbers import int_divide
from tidemark.operators.tracker import TRACKER_COLUMNS, merge_rows
from tidemark.session import is_local
from tidemark.workspace import ScratchSpace, cached

log = logging.getLogger(__name__)

URL_SETTING = "spark.tidemark.database.url"
TABLE_SETTING = "spark.tidemark.database.table"
TEXT_TYPE_SETTING = "spark.tidemark.database.textType"
TRANSACTIONS_SETTING = "spark.tidemark.database.transactions"
TRANSACTION_ROWS_SETTING = "spark.tidemark.database.transactionRows"
PROPERTY_PREFIX = "spark.tidemark.database.property."
_SETTING_ENV_VARS = {
    URL_SETTING: "TIDEMARK_DATABASE_URL",
    TABLE_SETTING: "TIDEMARK_DATABASE_TABLE",
}

_TABLE_NAME_PATTERN = r"[A-Za-z][A-Za-z0-9_]*(\.[A-Za-z][A-Za-z0-9_]*)?"
# SQLSTATE classes for cardinality and constraint violations.
_DUPLICATE_ROW_SQLSTATES = ("21", "23")
# SQLSTATEs for a missing table or schema in Derby, PostgreSQL, MySQL and SQL Server, DB2 and H2.
_MISSING_TABLE_SQLSTATES = (
    "42X05",
    "42Y07",
    "42P01",
    "42S02",
    "S0002",
    "42704",
    "42S04",
)

# Database collations may ignore case or trailing spaces, and key length is limited. Rows are
# therefore identified by a digest of the key, and ties are broken on hex-encoded text.
_COLUMNS_DDL = """
    key_digest VARCHAR(64) NOT NULL, row_key {text} NOT NULL, kind {text} NOT NULL, payload {text} NOT NULL,
    doc_version BIGINT, tie_break VARCHAR(4000) NOT NULL"""

_UPDATE_OUTDATED_SQL = """
    MERGE INTO {table} t USING {staging} s ON t.key_digest = s.key_digest AND {keys}
    WHEN MATCHED AND (t.doc_version IS NULL OR s.doc_version > t.doc_version
                      OR (s.doc_version = t.doc_version AND s.tie_break >= t.tie_break))
        THEN UPDATE SET kind = s.kind, payload = s.payload, doc_version = s.doc_version, tie_break = s.tie_break"""

_INSERT_ALL_SQL = """
    INSERT INTO {table} (key_digest, row_key, kind, payload, doc_version, tie_break)
    SELECT key_digest, row_key, kind, payload, doc_version, tie_break FROM {staging} s WHERE {keys}"""

_INSERT_MISSING_SQL = (
    _INSERT_ALL_SQL
    + " AND NOT EXISTS (SELECT 1 FROM {table} t WHERE t.key_digest = s.key_digest)"
)

_DELETE_DUPLICATES_SQL = """
    DELETE FROM {staging} WHERE EXISTS (
        SELECT 1 FROM {staging} other
        WHERE other.key_digest = {staging}.key_digest AND other.copy_id < {staging}.copy_id)"""


@dataclass(frozen=True)
class DatabaseSettings:
    """Connection and write settings for the tracker table.

    Attributes:
        url: The JDBC URL.
        table: The table name, optionally schema-qualified.
        properties: Additional options for Spark's JDBC source, such as ``user`` or ``keytab``.
        text_type: The database's type for unbounded text, such as ``CLOB`` or ``TEXT``.
        connections: Maximum number of concurrent connections per read or write.
        transactions: Number of key ranges applied concurrently.
        transaction_rows: Maximum rows per key range, accurate to a few percent because keys are hashed.
    """

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str = "CLOB"
    connections: int = 8
    transactions: int = 1
    transaction_rows: int = 100_000

    def __post_init__(self) -> None:
        for setting, value in {
            URL_SETTING: self.url,
            TABLE_SETTING: self.table,
        }.items():
            if not value:
                raise ValueError(
                    f"the database tracker needs {setting} or {_SETTING_ENV_VARS[setting]}"
                )
        if not re.fullmatch(_TABLE_NAME_PATTERN, self.table):
            raise ValueError(f"{self.table!r} is not a plain table name")
        if min(self.connections, self.transactions, self.transaction_rows) < 1:
            raise ValueError(
                "the database tracker needs a connection and a transaction with room for a row"
            )

    @classmethod
    def from_session(
        cls, spark: SparkSession, url: str | None = None, table: str | None = None
    ) -> DatabaseSettings:
        """Build settings from the session config. URL and table precedence: arguments, session, environment."""
        settings = spark.conf.getAll
        property_keys = [key for key in settings if key.startswith(PROPERTY_PREFIX)]
        return cls(
            url or get_database_setting(spark, URL_SETTING),
            table or get_database_setting(spark, TABLE_SETTING),
            {key.removeprefix(PROPERTY_PREFIX): settings[key] for key in property_keys},
            settings.get(TEXT_TYPE_SETTING, cls.text_type),
            transactions=int(settings.get(TRANSACTIONS_SETTING, cls.transactions)),
            transaction_rows=int(
                settings.get(TRANSACTION_ROWS_SETTING, cls.transaction_rows)
            ),
        )


def get_database_setting(spark: SparkSession, setting: str) -> str | None:
    """Return a database setting from the session config, falling back to the environment."""
    return spark.conf.get(setting, None) or os.environ.get(_SETTING_ENV_VARS[setting])


def get_embedded_database_url(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL of a Derby database embedded in the driver process.

    It opens no port, so it is unreachable from other machines and only works in local mode. Data is
    stored in ``folder`` if that is on a local disk, and in memory otherwise.
    """
    if not is_local(spark):
        raise ValueError(
            f"executors can't reach an embedded database: set {URL_SETTING} and {TABLE_SETTING}"
        )
    folder_uri = urlsplit(folder)
    if folder_uri.scheme not in ("", "file"):
        return f"jdbc:derby:memory:{sha256(folder.encode()).hexdigest()};create=true"
    # Derby writes its log to the working directory by default.
    java_system = spark._jvm.java.lang.System
    if java_system.getProperty("derby.stream.error.file") is None:
        os.makedirs(folder_uri.path, exist_ok=True)
        java_system.setProperty(
            "derby.stream.error.file", f"{folder_uri.path}/derby.log"
        )
    return f"jdbc:derby:{folder_uri.path}/database;create=true"


class DatabaseTracker:
    """A JDBC-backed tracker table, created if it does not exist."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self.spark = spark
        self.settings = settings
        self._columns = _COLUMNS_DDL.format(text=settings.text_type)
        if not self._exists(settings.table):
            self._execute(
                f"CREATE TABLE {settings.table} ({self._columns}, PRIMARY KEY (key_digest))"
            )

    def read(self) -> DataFrame:
        """Read the full table in parallel, partitioned by primary key range."""
        connections = self.settings.connections
        predicates = [
            _build_key_range_predicate("key_digest", index, connections)
            for index in range(connections)
        ]
        df = self.spark.read.jdbc(
            self.settings.url,
            self.settings.table,
            predicates=predicates,
            properties=dict(self.settings.properties),
        )
        return df.select(*[col(column).alias(column) for column in TRACKER_COLUMNS])

    def load(self, df: DataFrame) -> None:
        """Run the initial load of an empty table, using plain inserts.

        An empty marker table ``<table>_loading`` exists until the load completes, so an interrupted load can resume.
        """
        marker_table = f"{self.settings.table}_loading"
        with self._transaction() as statement:
            statement.setMaxRows(1)
            has_rows = statement.executeQuery(
                f"SELECT 1 FROM {self.settings.table}"
            ).next()
        if not self._exists(marker_table):
            if has_rows:
                return
            self._execute(f"CREATE TABLE {marker_table} (unused INTEGER)")
        self._apply(
            df, "first rows", [_INSERT_MISSING_SQL if has_rows else _INSERT_ALL_SQL]
        )
        self._execute(f"DROP TABLE {marker_table}")

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Upsert the rows in ``df``. Replaying a batch is idempotent.

        The staging table name is derived from the batch name, so a retry cleans up any table left by
        a killed run. Unnamed batches share one staging table and must not run concurrently.
        """
        self._apply(df, batch_name or "", [_UPDATE_OUTDATED_SQL, _INSERT_MISSING_SQL])

    def _apply(self, df: DataFrame, batch_name: str, statements: list[str]) -> None:
        updates_df = merge_rows(df).select(
            sha2("row_key", 256).alias("key_digest"),
            *TRACKER_COLUMNS,
            coalesce(F.hex("tie_break"), lit("")).alias("tie_break"),
        )
        ranges_per_chunk = self.settings.connections
        with cached(updates_df), ScratchSpace() as scratch:
            row_count = updates_df.count()
            num_ranges = max(
                -(-row_count // self.settings.transaction_rows),
                min(row_count, self.settings.transactions),
            )
            chunked_df = updates_df.withColumn(
                "turn",
                int_divide(
                    _get_key_range_index("key_digest", num_ranges),
                    lit(ranges_per_chunk),
                ),
            )
            if num_ranges > ranges_per_chunk:
                chunked_df = scratch.store(
                    chunked_df.hint("rebalance", "turn"),
                    "offers",
                    partition_by=["turn"],
                )
            for chunk_index, start in enumerate(range(0, num_ranges, ranges_per_chunk)):
                range_indices = range(start, min(start + ranges_per_chunk, num_ranges))
                predicates = [
                    _build_key_range_predicate("s.key_digest", index, num_ranges)
                    for index in range_indices
                ]
                self._apply_ranges(
                    chunked_df.filter(col("turn") == chunk_index).drop("turn"),
                    predicates,
                    batch_name,
                    statements,
                )

    def _apply_ranges(
        self,
        updates_df: DataFrame,
        predicates: list[str],
        batch_name: str,
        statements: list[str],
    ) -> None:
        staging_table = (
            f"{self.settings.table}_{sha256(batch_name.encode()).hexdigest()[:12]}"
        )
        if self._exists(staging_table):
            self._execute(f"DROP TABLE {staging_table}")
        self._execute(
            f"CREATE TABLE {staging_table} ({self._columns}, copy_id VARCHAR(36) NOT NULL)"
        )
        try:
            self._stage(updates_df, staging_table)
            self._merge(staging_table, predicates, batch_name, statements)
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _stage(self, updates_df: DataFrame, staging_table: str) -> None:
        # Sort by key so the merge accesses the target table's index sequentially rather than randomly.
        sorted_df = updates_df.repartition(
            self.settings.connections, "key_digest"
        ).sortWithinPartitions("key_digest")
        # Unlike Spark's uuid(), this generates different values when a task is retried.
        staging_df = sorted_df.withColumn(
            "copy_id", java_method(lit("java.util.UUID"), lit("randomUUID"))
        )
        staging_df.write.jdbc(
            self.settings.url, staging_table, "append", dict(self.settings.properties)
        )

    def _merge(
        self,
        staging_table: str,
        predicates: list[str],
        batch_name: str,
        statements: list[str],
    ) -> None:
        def merge_range(predicate: str) -> None:
            self._execute(
                *[
                    sql.format(
                        table=self.settings.table, staging=staging_table, keys=predicate
                    )
                    for sql in statements
                ]
            )

        def merge_all_ranges() -> None:
            with ThreadPoolExecutor(self.settings.transactions) as pool:
                list(pool.map(merge_range, predicates))

        try:
            merge_all_ranges()
        except Py4JJavaError as error:
            if not self._sql_state(error).startswith(_DUPLICATE_ROW_SQLSTATES):
                raise
            # If an executor is lost just after a task commits, the task is retried and stages duplicate rows.
            log.warning(
                "batch %s has rows that were staged twice; removing the copies",
                batch_name,
            )
            self._execute(
                f"CREATE INDEX {staging_table.rpartition('.')[2]}_key ON {staging_table} (key_digest, copy_id)",
                _DELETE_DUPLICATES_SQL.format(staging=staging_table),
            )
            merge_all_ranges()

    def _exists(self, table: str) -> bool:
        with self._transaction() as statement:
            try:
                statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError as error:
                if self._sql_state(error) not in _MISSING_TABLE_SQLSTATES:
                    raise
                return False
        return True

    def _execute(self, *statements: str) -> None:
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)
            statement.getConnection().commit()

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement on a new connection. On exit, roll back uncommitted work and close both."""
        jvm, settings = self.spark._jvm, self.settings
        # Connect the same way as Spark's JDBC source to get the same class loading and Kerberos login.
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(
            settings.url,
            settings.table,
            jvm.PythonUtils.toScalaMap(dict(settings.properties)),
        )
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            settings.url
        )
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
            finally:
                connection.rollback()

    def _sql_state(self, error: Py4JJavaError) -> str:
        is_sql_exception = getattr(
            self.spark._jvm, "java.sql.SQLException"
        )._java_lang_class.isInstance(error.java_exception)
        return (error.java_exception.getSQLState() or "") if is_sql_exception else ""


def _build_key_range_predicate(column: str, range_index: int, num_ranges: int) -> str:
    """Build the SQL predicate for one of ``num_ranges`` equal-width ranges of hex digests."""
    lower, upper = (
        f"{-(-(boundary << 32) // num_ranges):08x}" if boundary < num_ranges else "g"
        for boundary in (range_index, range_index + 1)
    )
    return f"{column} >= '{lower}' AND {column} < '{upper}'"


def _get_key_range_index(column: str, num_ranges: int) -> Column:
    return shiftright(
        conv(substring(column, 1, 8), 16, 10).cast("long") * num_ranges, 32
    )
