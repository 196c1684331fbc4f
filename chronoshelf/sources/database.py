"""Read and write SQL database tables over JDBC.

JDBC converts timestamps using the JVM time zone, which shifts values that fall in a DST gap. To
avoid this, timestamps are written as strings that the database casts, and read as date/time fields.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_timestamp_ntz,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from chronoshelf.functions.instants import format_timestamp
from chronoshelf.sources.tables import validate_table_name
from chronoshelf.workspace import (
    is_local,
    materialize,
    removing_steps,
    get_shared_folder,
)

JDBC_URL_KEY = "spark.chronoshelf.jdbc.url"
JDBC_CONNECTIONS_KEY = "spark.chronoshelf.jdbc.connections"
CODE_LENGTH = 64

_DEFAULT_CONNECTIONS = 4
_SAMPLES_PER_CONNECTION = 200
_TIME_UNITS = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
_MAX_STAGING_ATTEMPTS = 8
_PIECE, _MAX_PIECES = "_piece", 1000
_ROWS_PER_REQUEST = "10000"
# Spark type names that differ from their standard SQL equivalents.
_SQL_TYPES = {
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "timestamp_ntz": "TIMESTAMP",
}

_log = logging.getLogger(__name__)


def quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def literal(value: object) -> str:
    """Format a number, date or timestamp as a database-independent JDBC literal."""
    if isinstance(value, date):
        return f"{{{'ts' if isinstance(value, datetime) else 'd'} '{value}'}}"
    return str(value)


def _build_range_predicates(
    exprs: Sequence[str], sample: Sequence[tuple], target_size: float
) -> list[str]:
    """Build disjoint predicates covering all rows, each matching about `target_size` samples."""
    if not exprs or len(sample) <= target_size:
        return ["1 = 1"]
    expr, rows_by_value = exprs[0], defaultdict(list)
    for value, *rest in sample:
        rows_by_value[value].append(rest)

    def subdivide(predicate: str, rows: list) -> list[str]:
        return [
            f"{predicate} AND {clause}"
            for clause in _build_range_predicates(exprs[1:], rows, target_size)
        ]

    predicates = subdivide(f"{expr} IS NULL", rows_by_value.pop(None, []))
    lower_predicate = f"{expr} IS NOT NULL"
    row_count = 0
    for value, rows in sorted(rows_by_value.items()):
        row_count = row_count + len(rows)
        bound = literal(value)
        if len(rows) > target_size / 2:
            predicates += [
                f"{lower_predicate} AND {expr} < {bound}",
                *subdivide(f"{expr} = {bound}", rows),
            ]
        elif row_count >= target_size:
            predicates.append(f"{lower_predicate} AND {expr} <= {bound}")
        else:
            continue
        lower_predicate = f"{expr} > {bound}"
        row_count = 0
    return [*predicates, lower_predicate]


@dataclass(frozen=True)
class StagingTable:
    """A staging table's name, row count, and SQL expressions that restore each column's type."""

    table: str
    columns: Mapping[str, str]
    rows: int

    def select(self, *names: str) -> str:
        """Build a SELECT statement for the given columns, or for all columns by default."""
        select_list = ", ".join(self.columns[name] for name in names or self.columns)
        return f"SELECT {select_list} FROM {self.table}"


@dataclass(frozen=True)
class Database:
    """A JDBC database accessed by at most `connections` concurrent tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = _DEFAULT_CONNECTIONS

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database configured by `spark.chronoshelf.jdbc.url`.

        If unset, a local session with local storage falls back to the Derby database bundled with
        Spark. Derby is embedded in the driver JVM, so remote executors cannot reach it.
        """
        url = spark.conf.get(JDBC_URL_KEY, None)
        if url:
            connections = spark.conf.get(
                JDBC_CONNECTIONS_KEY, str(_DEFAULT_CONNECTIONS)
            )
            return cls(spark, url, connections=int(connections))
        folder = get_shared_folder(spark).removeprefix("file:")
        if not is_local(spark) or ":/" in folder:
            raise RuntimeError(
                f"Set {JDBC_URL_KEY} to a database that every executor can reach"
            )
        os.makedirs(folder, exist_ok=True)
        jvm_properties = spark._jvm.System.getProperties()
        jvm_properties.putIfAbsent("derby.stream.error.file", f"{folder}/derby.log")
        return cls(spark, f"jdbc:derby:directory:{folder}/database;create=true")

    def has_table(self, table: str) -> bool:
        try:
            self._execute(f"SELECT 1 FROM {validate_table_name(table)} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def create_table(
        self,
        table: str,
        columns: str | StructType,
        *,
        defaults: Mapping[str, str] | None = None,
        indexed: Sequence[str] = (),
        if_absent: bool = False,
    ) -> None:
        """Create a table from a Spark schema, with `defaults` in the database's SQL dialect.

        Fails if the table exists, unless `if_absent` is set. In that case the existing table is
        left unchanged and its schema is not checked.
        """
        if if_absent and self.has_table(table):
            return
        schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        definitions = {
            f.name: f"{quote_identifier(f.name)} {self._sql_type(f.dataType)}"
            for f in schema
        }
        for column, default in (defaults or {}).items():
            definitions[column] += f" DEFAULT {default}"
        self._execute(
            f"CREATE TABLE {validate_table_name(table)} ({', '.join(definitions.values())})"
        )
        for column in indexed:
            self.create_index(table, column)

    def create_index(self, table: str, column: str) -> None:
        index_name = f"index_{uuid.uuid4().hex}"
        self._execute(
            f"CREATE INDEX {index_name} ON {validate_table_name(table)} ({quote_identifier(column)})"
        )

    def insert_values(self, table: str, *values: object) -> None:
        """Insert and commit a single row using bind parameters."""
        placeholders = ", ".join("?" * len(values))
        self._execute(
            f"INSERT INTO {validate_table_name(table)} VALUES ({placeholders})", values
        )

    def append(self, table: str, rows: DataFrame, *, from_files: bool = False) -> None:
        """Append rows atomically and exactly once, matching columns by position."""
        with self.staged(table, rows, from_files=from_files) as staging:
            self.commit((f"INSERT INTO {table} {staging.select()}", staging.rows))

    @contextmanager
    def staged(
        self,
        target_table: str,
        rows: DataFrame,
        *,
        codes: Sequence[str] = (),
        from_files: bool = False,
    ) -> Iterator[StagingTable]:
        """Stage rows exactly once in a table in the target's namespace, dropping it on exit.

        Spark commits each task separately, so a retried task can write duplicates. Tasks therefore
        write to a staging table, which the database can load from in a single transaction. Rows are
        materialized first so that partitions can be rewritten, unless `from_files` indicates that
        they are read directly from files.
        `codes` lists short, non-null string columns that the database must be able to compare.
        """
        schema = StructType()
        projections = []
        sql_exprs = {}
        for name, data_type in zip(
            rows.columns, (column.dataType for column in rows.schema)
        ):
            # Casting drops VARCHAR lengths from source columns; the target enforces its own.
            value, sql_exprs[name] = rows[name].cast(data_type), quote_identifier(name)
            if is_timestamp := isinstance(data_type, TimestampNTZType):
                value = coalesce(format_timestamp(value), lit(""))
                sql_exprs[name] = self._parse_instant(
                    f"NULLIF({quote_identifier(name)}, '')"
                )
            schema.add(
                name,
                (
                    VarcharType(CODE_LENGTH)
                    if is_timestamp or name in codes
                    else data_type
                ),
            )
            projections.append(value.alias(name))
        partition_id = pmod(spark_partition_id(), lit(_MAX_PIECES))
        staging_df = rows.select(*projections, partition_id.alias(_PIECE))
        with removing_steps(), self._staging_table(
            target_table, schema.add(_PIECE, "integer")
        ) as table:
            staging_df = staging_df if from_files else materialize(staging_df)
            expected_counts = dict(staging_df.groupBy(_PIECE).count().collect())
            self._stage(staging_df, expected_counts, table)
            yield StagingTable(table, sql_exprs, sum(expected_counts.values()))

    def commit(self, *statements: tuple[str, int | None]) -> None:
        """Run `(sql, expected_count)` pairs in one transaction, validating affected row counts.

        The check is needed because a zombie task may still write to the staging table. An expected
        count of None skips it.
        """
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for sql, expected_count in statements:
                    affected_count = connection.prepareStatement(
                        sql
                    ).executeLargeUpdate()
                    if expected_count not in (None, affected_count):
                        raise RuntimeError(
                            "The staged rows changed; the table is unchanged"
                        )
                connection.commit()
            finally:
                connection.rollback()

    def read(
        self,
        table: str,
        split_by: Sequence[str],
        *,
        where: str = "1 = 1",
        push_filters: bool = True,
    ) -> DataFrame:
        """Read a table in parallel, using the schema reported by the database.

        Each task reads a range of the first `split_by` column, so an index on it can be used. The
        remaining columns only split skewed values that are too frequent for one task. Every row is
        read by exactly one task.

        `where` (in the database's SQL dialect) is pushed down, as are filters and projections on
        the result. Disable `push_filters` for exact string comparison if the database pads strings
        or cannot compare long text.
        """
        properties = self._reading(pushDownPredicate=str(push_filters))
        schema = self.spark.read.jdbc(
            self.url, validate_table_name(table), properties=properties
        ).schema
        sql_exprs, columns = ["t.*"], []
        for column in schema:
            value = col(f"`{column.name}`")
            if isinstance(column.dataType, TimestampNTZType):
                aliases = {unit: f"{unit}_{len(columns)}" for unit in _TIME_UNITS}
                sql_exprs += [
                    f"{self._extract(unit, column.name)} AS {alias}"
                    for unit, alias in aliases.items()
                ]
                *integer_fields, seconds = map(col, aliases.values())
                value = make_timestamp_ntz(
                    *integer_fields, seconds.cast("decimal(8,6)")
                )
            columns.append(value.alias(column.name))
        subquery = (
            f"(SELECT {', '.join(sql_exprs)} FROM {table} t WHERE {where}) scanned"
        )
        predicates = self.split(table, [schema[column] for column in split_by], where)
        df = self.spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=properties
        )
        return df.select(columns).coalesce(self.connections)

    def split(
        self, table: str, split_fields: Sequence[StructField], where: str = "1 = 1"
    ) -> list[str]:
        """Build predicates that partition the rows evenly, based on a database-side sample.

        String columns are split by length because collation differs between databases.
        """
        exprs = [
            (
                f"LENGTH({quote_identifier(f.name)})"
                if isinstance(f.dataType, StringType)
                else quote_identifier(f.name)
            )
            for f in split_fields
        ]
        ((row_count,),) = self._numbers(
            f"SELECT COUNT(*) FROM {table} WHERE {where}", columns=1
        )
        fraction = _SAMPLES_PER_CONNECTION * self.connections / max(row_count, 1)
        select_list = ", ".join(
            f"{expr} AS term_{index}" for index, expr in enumerate(exprs)
        )
        query = f"(SELECT {select_list} FROM {table} WHERE ({where}) AND RANDOM() < {fraction:E}) drawn"
        sample = self.spark.read.jdbc(
            self.url, query, properties=self._reading()
        ).collect()
        return _build_range_predicates(exprs, sample, len(sample) / self.connections)

    def _reading(self, **options: str) -> dict[str, str]:
        default_options = {"fetchsize": _ROWS_PER_REQUEST, "preferTimestampNTZ": "true"}
        return {**self.properties, **default_options, **options}

    def _parse_instant(self, expr: str) -> str:
        # Derby's CAST also converts using the JVM time zone.
        return f"TIMESTAMP({expr})" if self._is_derby else f"CAST({expr} AS TIMESTAMP)"

    def _extract(self, unit: str, column: str) -> str:
        column = quote_identifier(column)
        return (
            f"{unit}({column})" if self._is_derby else f"EXTRACT({unit} FROM {column})"
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _stage(
        self, df: DataFrame, pending_counts: dict[int, int], staging_table: str
    ) -> None:
        """Write partitions to the staging table, retrying any with an unexpected row count."""
        options = {
            "batchsize": _ROWS_PER_REQUEST,
            "numPartitions": str(self.connections),
        }
        for _ in range(_MAX_STAGING_ATTEMPTS):
            writer = df.where(col(_PIECE).isin(*pending_counts)).write
            writer.jdbc(
                self.url, staging_table, "append", {**self.properties, **options}
            )
            pending_counts = dict(
                pending_counts.items() - set(self._piece_sizes(staging_table))
            )
            if not pending_counts:
                return
            _log.warning(
                "%d pieces did not arrive exactly once; writing them again",
                len(pending_counts),
            )
            partition_ids = ", ".join(map(str, pending_counts))
            self._execute(
                f"DELETE FROM {staging_table} WHERE {quote_identifier(_PIECE)} IN ({partition_ids})"
            )
        raise RuntimeError(
            "Could not stage the rows exactly once; the table is unchanged"
        )

    def _sql_type(self, data_type: DataType) -> str:
        if isinstance(data_type, VarcharType):
            # Derby measures length in UTF-16 code units, and a character can take two.
            return f"VARCHAR({data_type.length * (2 if self._is_derby else 1)})"
        if isinstance(data_type, StringType):
            return "CLOB" if self._is_derby else "TEXT"
        return _SQL_TYPES.get(data_type.simpleString(), data_type.simpleString())

    @contextmanager
    def _staging_table(self, target_table: str, schema: StructType) -> Iterator[str]:
        namespace, dot, _ = validate_table_name(target_table).rpartition(".")
        staging_table = f"{namespace}{dot}staging_{uuid.uuid4().hex}"
        self.create_table(staging_table, schema)
        try:
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def _execute(self, sql: str, values: Sequence[object] = ()) -> None:
        with self._connection() as connection:
            statement = connection.prepareStatement(sql)
            for position, value in enumerate(values, start=1):
                statement.setObject(position, value)
            statement.execute()

    def _numbers(self, sql: str, columns: int) -> Iterator[tuple[int, ...]]:
        with self._connection() as connection:
            result_set = connection.prepareStatement(sql).executeQuery()
            while result_set.next():
                yield tuple(result_set.getLong(index + 1) for index in range(columns))

    def _piece_sizes(self, staging_table: str) -> Iterator[tuple[int, ...]]:
        column = quote_identifier(_PIECE)
        return self._numbers(
            f"SELECT {column}, COUNT(*) FROM {staging_table} GROUP BY {column}",
            columns=2,
        )
