import pytest

from chronoshelf.sources import sql_scripts, tables
from tests.support.frames import assert_same_rows, create_df


def test_script_runs_in_order_and_stops_at_first_failure(spark, workspace):
    table_name = workspace.table("built")
    script = """
        -- A comment; it isn't a statement.
        CREATE TABLE IDENTIFIER(:name) (id INT, `val;` VARCHAR(10)) USING parquet; ;
        INSERT /* nor; this */ INTO IDENTIFIER(:name) VALUES (1, 'a ; b'), (2, 'it\\'s;');
        INSERT INTO IDENTIFIER(:name) VALUES (3, 'eleven long');
        INSERT INTO IDENTIFIER(:name) VALUES (4, 'never')
    """
    with pytest.raises(
        sql_scripts.ScriptError, match="Statement 3 failed: .*eleven long"
    ):
        sql_scripts.run(spark, script, name=table_name)
    assert_same_rows(spark.table(table_name), [(1, "a ; b"), (2, "it's;")])


def test_statement_splitting_preserves_blocks_raw_literals_and_nested_comments(
    spark, workspace
):
    table_name = workspace.table("built")
    script = rf"""
        CREATE TABLE {table_name} (val STRING) USING parquet;
        INSERT INTO {table_name} SELECT r'😀\'; INSERT INTO {table_name} SELECT 'x ; y';
        begin INSERT INTO {table_name} SELECT 'in'; INSERT INTO {table_name} SELECT 'block'; end;
        INSERT INTO {table_name} /* a /* b; */ c; */ SELECT 'one' -- d; e
            || ' line'; -- Nothing follows.
    """
    sql_scripts.run(spark, script)
    assert_same_rows(
        spark.table(table_name), zip(["😀\\", "x ; y", "in", "block", "one line"])
    )


def test_loaded_tables_are_queryable_by_name_and_failures_report_reasons(
    spark, workspace
):
    store = sql_scripts.ScriptTables(spark, workspace.folder("store"))
    view_name = workspace.table("scripts")
    store.expose(view_name)

    def make_script(script_id, table_name, *values):
        inserts = "".join(
            f"INSERT INTO {table_name} (id, val) VALUES ({row});" for row in values
        )
        return (
            script_id,
            f"CREATE TABLE {table_name} (id int, val varchar(10));{inserts}".encode(),
        )

    def load_scripts(*scripts):
        store.load(create_df(spark, "script_id BIGINT, content BINARY", scripts))

    load_scripts(
        make_script(1, "s.full", "1, 'a ; b'"),
        make_script(2, "s.empty"),
        make_script(3, "s.bad", "1, 'a'", "1"),
    )
    load_scripts(
        make_script(4, "S.Full", "2, 'b'"), make_script(5, "s.big", *["3, 'c'"] * 5000)
    )

    assert_same_rows(tables.scan(spark, "S.FULL", among=view_name), [(1, "a ; b")])
    assert tables.scan(spark, "s.empty", among=view_name).count() == 0
    assert (
        spark.sql(f"SELECT * FROM {view_name} WHERE table_name = 's.big'").count()
        == 5000
    )
    with pytest.raises(LookupError):
        tables.scan(spark, "s.bad", among=view_name)
    assert_same_rows(
        store.failures(),
        [
            (3, "statement 3: not a one-row INSERT"),
            (4, "statement 1: the table exists already"),
        ],
    )
