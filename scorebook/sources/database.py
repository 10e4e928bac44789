"""JDBC access to tables in a relational database."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from scorebook.functions.keys import all_of
from scorebook.operators.frames import lowercase_columns
from scorebook.schemas import BOOLEAN, DATE, INT, LONG, TEXT, TIMESTAMP, TableSpec
from scorebook.session import runs_in_one_process
from scorebook.workspace import materialize

log = logging.getLogger(__name__)

# ``<prefix>url`` is the JDBC URL; every other setting with this prefix is a connection property.
SETTING_PREFIX = "spark.scorebook.jdbc."

BATCH_ROWS = 1_000
MAX_WRITE_ATTEMPTS = 3
UUID_LENGTH = 36
DEFAULT_TEXT_LENGTH = 255

_SQL_TYPES = {
    BOOLEAN: "BOOLEAN",
    DATE: "DATE",
    INT: "INTEGER",
    LONG: "BIGINT",
    TIMESTAMP: "TIMESTAMP",
}
_DERBY_DATABASE_DROPPED = "08006"

# Ids are first reduced modulo this prime, so that ids with a stride of 8 or 10 still spread across all connections.
_PARTITION_HASH_PRIME = 997


class DatabaseUnavailable(RuntimeError):
    """The database is misconfigured or unreachable; raised before any data is read."""


def create_table_sql(spec: TableSpec, dialect: str) -> str:
    """Build a table's DDL with its primary key, nullability and column lengths. ``dialect`` is the JDBC subprotocol."""

    def get_sql_type(field: StructField) -> str:
        if dialect == "postgresql" and field.name in spec.uuid_columns:
            return "UUID"
        if dialect == "postgresql" and field.dataType == TIMESTAMP:
            return "TIMESTAMP WITH TIME ZONE"
        if field.name in spec.uuid_columns:
            return f"VARCHAR({UUID_LENGTH})"
        if field.dataType == TEXT:
            length = spec.max_lengths.get(field.name, DEFAULT_TEXT_LENGTH)
            # Derby measures string length in UTF-16 code units, and a character can take two.
            return f"VARCHAR({2 * length if dialect == 'derby' else length})"
        return _SQL_TYPES[field.dataType]

    column_defs = [
        f"{field.name} {get_sql_type(field)}{'' if field.nullable else ' NOT NULL'}"
        for field in spec.schema
    ]
    return f"CREATE TABLE {spec.name} ({', '.join(column_defs)}, PRIMARY KEY ({', '.join(spec.key)}))"


class Database:
    """A JDBC database. Executors read and write it in parallel over at most ``connections`` connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        if not url.startswith("jdbc:"):
            raise DatabaseUnavailable(
                "A database URL has the form jdbc:<kind>:<address>."
            )
        self.spark = spark
        self.url = url
        self.dialect = url.split(":")[1]
        self.connections = connections
        # PostgreSQL accepts a string for a UUID column only if it is bound as an untyped parameter.
        dialect_defaults = (
            {"stringtype": "unspecified"} if self.dialect == "postgresql" else {}
        )
        self.properties = {**dialect_defaults, **(properties or {})}

    @classmethod
    def from_url(cls, spark: SparkSession, url: str) -> Database:
        """Create an instance from a JDBC URL or a URL like ``postgresql://user:password@host:5432/name``."""
        if url.startswith("jdbc:"):
            return cls(spark, url)
        parts = urlsplit(url)
        auth = {"user": parts.username, "password": parts.password}
        address = parts._replace(
            scheme=parts.scheme.partition("+")[0],
            netloc=parts.netloc.rpartition("@")[2],
        )
        return cls(
            spark,
            f"jdbc:{address.geturl()}",
            {name: unquote(value) for name, value in auth.items() if value},
        )

    def check_connection(self) -> None:
        """Raise :class:`DatabaseUnavailable` if a connection can't be opened."""
        try:
            with self._connect():
                log.info("Connected to the %s database.", self.dialect)
        except Py4JJavaError as error:
            raise DatabaseUnavailable(
                f"Could not connect to the {self.dialect} database."
            ) from error

    def reset_tables(self, specs: Sequence[TableSpec]) -> None:
        with self._connect() as connection:
            statement = connection.createStatement()
            for spec in specs:
                if self.has_table(spec.name):
                    statement.executeUpdate(f"DROP TABLE {spec.name}")
                statement.executeUpdate(create_table_sql(spec, self.dialect))

    @contextmanager
    def trial_table(self, spec: TableSpec) -> Iterator[TableSpec]:
        """Create an empty, uniquely named table with the same definition as ``spec``, and drop it on exit."""
        trial_spec = replace(spec, name=f"{spec.name}_trial_{uuid.uuid4().hex}")
        with self._connect() as connection:
            connection.createStatement().executeUpdate(
                create_table_sql(trial_spec, self.dialect)
            )
        try:
            yield trial_spec
        finally:
            with self._connect() as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {trial_spec.name}"
                )

    def has_table(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def append(self, batches: Mapping[str, DataFrame]) -> None:
        for table, df in batches.items():
            self._append(table, df)

    def scan_table(self, table: str) -> DataFrame:
        """Read a table in parallel, partitioned by modulo of ``gamepk`` because outliers would skew ranges."""
        partition_expr = (
            f"ABS(MOD(MOD(gamepk, {_PARTITION_HASH_PRIME}), {self.connections}))"
        )
        predicates = [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(self.connections)
        ]
        properties = {**self.properties, "fetchsize": str(BATCH_ROWS)}
        return lowercase_columns(
            self.spark.read.jdbc(
                self.url, table, predicates=predicates, properties=properties
            )
        )

    def _append(self, table: str, df: DataFrame) -> None:
        """Insert rows in batches, one transaction per partition.

        A task lost just after its commit hits a primary key violation when Spark retries it. The next attempt
        therefore inserts only the missing rows, which also makes the append idempotent.
        """
        for _ in range(MAX_WRITE_ATTEMPTS - 1):
            try:
                return self._insert(table, df)
            except (Py4JJavaError, PySparkException):
                log.warning(
                    "Appending to %s failed; sending the rows that are still missing.",
                    table,
                    exc_info=True,
                )
                df = materialize(
                    df.exceptAll(self.scan_table(table).select(*df.columns)),
                    "missing-rows",
                )
        return self._insert(table, df)

    def _insert(self, table: str, df: DataFrame) -> None:
        for batch in (
            _split_by_null_text_columns(df) if self.dialect == "derby" else [df]
        ):
            writer = batch.write.options(
                batchsize=BATCH_ROWS, numPartitions=self.connections
            )
            writer.jdbc(self.url, table, mode="append", properties=self.properties)

    @contextmanager
    def _connect(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the session's configured database after a connection check, or fall back to :func:`embedded_database`."""
    settings = {
        name.removeprefix(SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTING_PREFIX)
    }
    if "url" in settings:
        database = Database(spark, settings.pop("url"), settings)
        database.check_connection()
        yield database
    else:
        with embedded_database(spark) as database:
            yield database


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database in the driver JVM and drop it on exit. Cluster executors can't reach it."""
    if not runs_in_one_process(spark):
        raise DatabaseUnavailable(
            f"Set {SETTING_PREFIX}url to a database that every executor can reach."
        )
    jvm = spark._jvm
    # Derby would otherwise leave a log file in the working directory; its errors are raised as exceptions anyway.
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:scorebook_{uuid.uuid4().hex}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports even a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DATABASE_DROPPED:
                raise


def _split_by_null_text_columns(df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per combination of null text columns, with those columns dropped.

    Spark binds null strings as CLOB for Derby, which VARCHAR columns reject. Omitted columns default to null
    instead. Tables have at most two nullable text columns, so there are at most four groups.
    """
    text_columns = [field.name for field in df.schema if field.dataType == TEXT]
    for null_mask in (
        df.select(*(F.col(name).isNull().alias(name) for name in text_columns))
        .distinct()
        .collect()
    ):
        group = df.where(
            all_of(F.col(name).isNull() == null_mask[name] for name in text_columns)
        )
        yield group.drop(*(name for name in text_columns if null_mask[name]))
