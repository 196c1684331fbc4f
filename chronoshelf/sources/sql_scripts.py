"""Execute a SQL script in Spark, or bulk load the data from many simple load scripts."""

from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    length,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    when,
)

from chronoshelf.functions.coercion import is_too_long, to_int, to_varchar
from chronoshelf.operators.skew import lookup_join, repartition_across_cores
from chronoshelf.schemas import MAX_VALUE_LENGTH
from chronoshelf.sources import files, tables
from chronoshelf.sources.folder_table import FolderTable
from chronoshelf.workspace import materialize, removing_steps

PATTERN = "*.sql"

_STATEMENTS_PER_CHUNK = 500

# Load scripts contain CREATE and INSERT in standard SQL, where a backslash is not an escape.
_STATEMENT_PATTERN = r"(?=[^;\s])(?:[^;']++|'[^']*+'?)++"
_IDENTIFIER_PATTERN = r"[\p{L}_][\p{L}\p{N}_$]*+"
_TABLE_NAME_PATTERN = rf"({_IDENTIFIER_PATTERN}(?:\s*\.\s*{_IDENTIFIER_PATTERN})?+)"
_CREATE_PATTERN = (
    rf"(?i)\Acreate\s+table\s+{_TABLE_NAME_PATTERN}\s*"
    r"\(\s*id\s+int\s*,\s*val\s+varchar\s*\(\s*10\s*\)\s*\)\s*\z"
)
_INSERT_PATTERN = (
    rf"(?i)\Ainsert\s+into\s+{_TABLE_NAME_PATTERN}\s*\(\s*id\s*,\s*val\s*\)\s*values\s*"
    r"\(\s*(?:null|([+-]?\s*[0-9]+))\s*,\s*(?:null|('(?:[^']++|'')*+'))\s*\)\s*\z"
)


class ScriptError(RuntimeError):
    """A statement failed. Earlier statements are not rolled back, and later ones did not run."""

    def __init__(self, number: int, statement: str):
        super().__init__(f"Statement {number} failed: {statement}")
        self.number, self.statement = number, statement


def _can_parse(spark: SparkSession, sql: str) -> bool:
    try:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except ParseException:
        return False
    return True


def _split_statements(spark: SparkSession, script: str) -> Iterator[str]:
    """Split a script into statements at the semicolons found by Spark's SQL lexer.

    A BEGIN block contains semicolons, so it ends at the first one where the block parses.
    """
    antlr = spark._jvm.org.antlr.v4.runtime
    parser_package = spark._jvm.org.apache.spark.sql.catalyst.parser
    lexer = parser_package.SqlBaseLexer
    char_stream = parser_package.UpperCaseCharStream(
        antlr.CharStreams.fromString(script)
    )
    tokens = antlr.CommonTokenStream(lexer(char_stream))
    tokens.fill()
    start_token = tokens.LT(1)
    for semicolon in tokens.getTokens(0, tokens.size() - 1, lexer.SEMICOLON) or ():
        statement = script[
            start_token.getStartIndex() : semicolon.getStartIndex()
        ].rstrip()
        if start_token.getType() != lexer.BEGIN or _can_parse(spark, statement):
            yield statement
            tokens.seek(semicolon.getTokenIndex() + 1)
            start_token = tokens.LT(1)
    yield script[start_token.getStartIndex() :].rstrip()


def run(spark: SparkSession, script: str, **parameters: object) -> None:
    """Run the Spark SQL statements of a script in order, binding `:name` markers to parameters."""
    for number, statement in enumerate(
        filter(None, _split_statements(spark, script)), start=1
    ):
        try:
            spark.sql(statement, args=parameters)
        except (PySparkException, Py4JJavaError) as error:
            raise ScriptError(number, statement) from error


def _extract_table_name(statement: Column, pattern: str) -> Column:
    """Extract a statement's table name in lowercase, or null if the pattern does not match."""
    name = regexp_replace(regexp_extract(statement, pattern, 1), r"\s", "")
    return nullif(lower(name), lit(""))


def _validate_statements(scripts: DataFrame) -> DataFrame:
    """Return one row per statement with its script's table, inserted values and any error."""
    statement = col("statement")
    position = coalesce("position", lit(0))
    digits = col("digits")
    literal = col("literal")
    unquoted = literal.substr(lit(2), length(literal) - 2)
    text = when(literal != "", replace(unquoted, lit("''"), lit("'")))
    validation_error = (
        when(col("table_name").isNull(), "not the CREATE TABLE of an (id, val) table")
        .when(position == 0, None)
        .when(col("target").isNull(), "not a one-row INSERT")
        .when(col("target") != col("table_name"), "inserts into another table")
        .when((digits != "") & to_int(digits).isNull(), "id does not fit 32 bits")
        .when(is_too_long(text, MAX_VALUE_LENGTH), "val is too long")
    )
    statements = (
        files.cut(scripts, _STATEMENT_PATTERN)
        .withColumn("table_name", _extract_table_name(col("first"), _CREATE_PATTERN))
        .where((size("records") > 0) | (col("records_before") == 0))
        .select("*", posexplode_outer("records").alias("place", "statement"))
        .selectExpr(
            "script_id", "table_name", "records_before + place AS position", "statement"
        )
    )
    # Only splitting runs per script. Repartition so that large scripts are validated in parallel.
    return (
        repartition_across_cores(
            statements, "script_id", floor(position / _STATEMENTS_PER_CHUNK)
        )
        .withColumns(
            {
                "target": _extract_table_name(statement, _INSERT_PATTERN),
                "digits": regexp_replace(
                    regexp_extract(statement, _INSERT_PATTERN, 2), r"\s", ""
                ),
                "literal": regexp_extract(statement, _INSERT_PATTERN, 3),
            }
        )
        .select(
            "script_id",
            "table_name",
            (position + 1).alias("statement_no"),
            to_int(digits).cast("long").alias("id"),
            to_varchar(text, MAX_VALUE_LENGTH).alias("val"),
            validation_error.alias("problem"),
        )
    )


class ScriptTables:
    """The (id, val) tables defined by load scripts: one CREATE TABLE, then single-row INSERTs.

    Executing the scripts would need a Spark job per row and a folder per table. Instead they are
    parsed as data, validated and bulk loaded into a single store sorted by table name.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "script_id BIGINT, table_name STRING, id BIGINT, val STRING, reason STRING, "
            "record STRING"
        )
        self._store = FolderTable(spark, root, schema, partition_by="record")
        self._view: str | None = None

    @removing_steps()
    def load(self, scripts: DataFrame) -> None:
        """Load scripts as if executed in `script_id` order. Each script is all-or-nothing.

        `scripts` must have a `path` or a `content` column.
        """
        statements = materialize(_validate_statements(scripts))
        validation_results = materialize(self._judge(statements))
        valid_script_ids = validation_results.where("reason IS NULL").select(
            "script_id"
        )
        inserts = statements.where("statement_no > 1").drop("problem")
        rows = lookup_join(inserts, valid_script_ids, ["script_id"], "left_semi")
        statuses = validation_results.withColumn(
            "record", expr("if(reason IS NULL, 'table', 'failure')")
        )
        records = statuses.unionByName(
            rows.withColumn("record", lit("row")), allowMissingColumns=True
        )
        partitioned = records.repartitionByRange(
            "table_name", "statement_no", "script_id"
        )
        self._store.append(partitioned.sortWithinPartitions("record", "table_name"))
        if self._view:
            self.expose(self._view)

    def rows(self) -> DataFrame:
        """Return the rows of all loaded tables."""
        return self._records("row").select("script_id", "table_name", "id", "val")

    def expose(self, view: str) -> None:
        """Create two catalog views over current and future loads, for SQL and `tables.scan`.

        `view` contains the rows of all tables with their `table_name`, and `<view>_tables` lists
        the tables, including empty ones.
        """
        self._view = tables.validate_table_name(view)
        store_sql = self._store.as_sql(self._store.schema.names)
        view_specs = (view, "id, val", "row"), (f"{view}_tables", "script_id", "table")
        for name, columns, record_type in view_specs:
            self._store.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS "
                f"SELECT table_name, {columns} FROM ({store_sql}) WHERE record = '{record_type}'"
            )

    def failures(self) -> DataFrame:
        return self._records("failure").select("script_id", "reason")

    def _records(self, record_type: str) -> DataFrame:
        return self._store.scan().where(col("record") == record_type)

    def _judge(self, statements: DataFrame) -> DataFrame:
        """Return one row per script with its failure `reason`, or null if it can be loaded."""
        error = when(col("problem").isNotNull(), struct("statement_no", "problem"))
        scripts = statements.groupBy("script_id", "table_name").agg(
            F.min(error).alias("first")
        )
        new_table_scripts = (
            scripts.where("first IS NULL")
            .groupBy("table_name")
            .agg(F.min("script_id").alias("script_id"))
            .join(self._records("table"), "table_name", "left_anti")
            .select("script_id", lit(True).alias("creates"))
        )
        reason = coalesce(
            expr("'statement ' || first.statement_no || ': ' || first.problem"),
            when(col("creates").isNull(), "statement 1: the table exists already"),
        )
        flagged_scripts = scripts.join(new_table_scripts, "script_id", "left")
        return flagged_scripts.select("script_id", "table_name", reason.alias("reason"))
