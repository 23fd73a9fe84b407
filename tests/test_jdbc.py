"""JDBC statement generation. No server runs here, so the statements and
options are checked as text, and moving staged rows is tried in DuckDB."""

import duckdb

from tableshift.plans import constants as C
from tableshift.sources import jdbc
from tableshift.sources.jdbc import JdbcConnection, refresh_statements


def once(columns, staging, quote="[]"):
    """The part of a statement that reads each staged row once."""
    a, b = quote
    cols = ", ".join(f"{a}{c}{b}" for c in columns)
    return (f"({cols}) SELECT {cols} FROM (SELECT {cols}, ROW_NUMBER() OVER (PARTITION BY {a}load_row{b} "
            f"ORDER BY {a}load_row{b}) AS delivery FROM {a}{staging}{b}) staged WHERE delivery = 1")


def test_quoting_by_dialect():
    assert JdbcConnection("jdbc:x", dialect="sqlserver").quote("User") == "[User]"
    assert JdbcConnection("jdbc:x", dialect="postgresql").quote('or"der') == '"or""der"'
    assert JdbcConnection("jdbc:x", dialect="mysql").quote("end") == "`end`"


def test_refresh_deletes_children_first_and_inserts_parents_first():
    conn = JdbcConnection("jdbc:sqlserver://db", {"user": "u"}, dialect="sqlserver")
    staged = [(C.TICKET_CATEGORY, "TicketCategory__s", ["id", "name", "order"]),
              (C.TICKET, "Ticket__s", ["id", "name"]),
              (C.TICKET_COMMENT, "TicketComment__s", ["ticket_id", "comment"])]
    sql = refresh_statements(conn, staged)
    assert sql[:3] == ["DELETE FROM [TicketComment]", "DELETE FROM [Ticket]",
                       "DELETE FROM [TicketCategory]"]
    assert sql[3:6] == ["SET IDENTITY_INSERT [TicketCategory] ON",
                        "INSERT INTO [TicketCategory] " + once(["id", "name", "order"], "TicketCategory__s"),
                        "SET IDENTITY_INSERT [TicketCategory] OFF"]
    assert sql[-1] == "INSERT INTO [TicketComment] " + once(["ticket_id", "comment"], "TicketComment__s")


def test_other_dialects_insert_ids_directly_and_clear_named_tables():
    conn = JdbcConnection("jdbc:postgresql://db", dialect="postgresql")
    sql = refresh_statements(conn, [(C.EVENT, "Event__s", ["id", "end"])], ["EventComment"])
    assert sql == ['DELETE FROM "EventComment"', 'DELETE FROM "Event"',
                   'INSERT INTO "Event" ' + once(["id", "end"], "Event__s", '""')]


def test_connection_options():
    conn = JdbcConnection("jdbc:x", {"user": "u", "driver": "d"})
    assert conn.options(dbtable="t", fetchsize=10, numPartitions=None) == {
        "url": "jdbc:x", "user": "u", "driver": "d", "dbtable": "t", "fetchsize": "10"}


def test_open_tickets_query_filters_in_the_source():
    from tableshift.plans.tickets import open_tickets_sql
    conn = JdbcConnection("jdbc:postgresql://db", dialect="postgresql")
    assert open_tickets_sql(conn.quote, "Ticket") == 'SELECT * FROM "Ticket" WHERE "status" <> \'Cerrado\''


class RecordingTarget:
    """Wraps the JDBC target so that writes and statements are recorded
    instead of reaching a database."""

    @staticmethod
    def make(spark, fail_on=None):
        from tableshift.sources.jdbc import JdbcTarget

        class Recording(JdbcTarget):
            def __init__(self):
                super().__init__(spark, JdbcConnection("jdbc:x", dialect="sqlserver"))
                self.log = []

            def _write_staging(self, frame, staging):
                frame.write.format("noop").mode("overwrite").save()
                self.log.append(("stage", staging.split("__")[0], tuple(frame.columns)))

            def _execute(self, statements):
                self.log.extend(("sql", s) for s in statements)

            def row_count(self, name):
                return 0

        return Recording()


def test_jdbc_refresh_stages_everything_before_any_statement(spark):
    import pytest
    from pyspark.sql import functions as F

    from tableshift.sources.targets import Load

    ok = spark.createDataFrame([(1, "a")], "id bigint, name string")
    target = RecordingTarget.make(spark)
    target.refresh([Load(C.TICKET, ok), Load(C.TICKET_COMMENT, ok)])
    kinds = [entry[0] for entry in target.log]
    assert kinds[:2] == ["stage", "stage"] and set(kinds[2:]) == {"sql"}
    assert ("stage", "TicketComment", ("name",)) in target.log
    assert target.log[-1][1].startswith("DROP TABLE IF EXISTS [TicketComment__staging_")

    failing = RecordingTarget.make(spark)
    bad = ok.select("id", F.raise_error(F.lit("bad row")).cast("string").alias("name"))
    with pytest.raises(Exception):
        failing.refresh([Load(C.TICKET, ok), Load(C.TICKET_COMMENT, bad)])
    statements = [entry[1] for entry in failing.log if entry[0] == "sql"]
    assert len(statements) == 2 and all(s.startswith("DROP TABLE IF EXISTS [Ticket") for s in statements)


class DuckTarget(jdbc.JdbcTarget):
    """A target in DuckDB whose first writing task delivers its rows three times:
    some of them before it is lost, all of them, and all of them again."""

    def __init__(self, spark, duck):
        super().__init__(spark, JdbcConnection("jdbc:x"))
        self.duck = duck

    def _write_staging(self, frame, staging):
        numbered = jdbc.numbered_rows(frame)
        task = jdbc.F.shiftright(jdbc.ROW_NUMBER, 33)
        first = numbered.agg(jdbc.F.min(task)).first()[0]
        repeated = numbered.where(task == first)
        sent = numbered.unionByName(repeated.limit(2)).unionByName(repeated).toPandas()
        assert len(sent) > frame.count()
        self.duck.execute(f'CREATE TABLE "{staging}" AS SELECT * FROM sent')

    def _execute(self, statements):
        for sql in statements:
            self.duck.execute(sql)


def test_repeated_tasks_double_no_rows(spark):
    duck = duckdb.connect()
    duck.execute('CREATE SEQUENCE keys; CREATE TABLE "TicketComment" (id BIGINT DEFAULT nextval(\'keys\'), ticket_id BIGINT, comment VARCHAR)')
    duck.execute('CREATE TABLE "Ticket" (id BIGINT, name VARCHAR)')
    target = DuckTarget(spark, duck)
    # Rows that are equal in the source stay so in the target.
    rows = [(i // 2, "x") for i in range(20)]
    comments = spark.createDataFrame(rows, "ticket_id bigint, comment string").repartition(4)
    target.append(C.TICKET_COMMENT, comments)
    target.append(C.TICKET_COMMENT, comments)
    found = duck.sql('SELECT ticket_id, comment FROM "TicketComment"').fetchall()
    assert sorted(found) == sorted(rows * 2)
    assert duck.sql('SELECT count(DISTINCT id) FROM "TicketComment"').fetchall() == [(40,)]
    tickets = comments.selectExpr("ticket_id AS id", "comment AS name").distinct()
    target.move_in(C.TICKET, tickets)
    assert sorted(duck.sql('SELECT id FROM "Ticket"').fetchall()) == [(i,) for i in range(10)]
    assert duck.sql("SELECT count(*) FROM duckdb_tables() WHERE table_name LIKE '%staging%'").fetchall() == [(0,)]
