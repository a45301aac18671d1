"""SQL fences, statement screening and ad-hoc queries; replies are made up for the tests."""

import datetime as dt

import pytest

from airspark.operators import chat

T = dt.datetime(2024, 1, 1)


def turns(spark, contents, role="assistant"):
    rows = [(1, i, role, c, T) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, content string, sent_at timestamp")


def test_greedy_capture_rules(spark):
    texts = [
        "no fence here",
        "```SQL\nSELECT 1\n```",
        "```sql\r\nSELECT 1\r\n```",
        "```\nSELECT 1\n```",
        "a\n```sql\nA\n```\nmid\n```sql\nB\n```\nz",
        "```sql\nSELECT 'ünï' AS x\n```",
    ]
    got = [r.sql for r in chat.extract_sql(turns(spark, texts)).orderBy("turn").collect()]
    assert got == [None, None, None, None, "A\n```\nmid\n```sql\nB", "SELECT 'ünï' AS x"]
    blocks = chat.extract_sql_blocks(turns(spark, texts)).orderBy("turn", "block_no").collect()
    assert [(r.turn, r.block_no, r.sql) for r in blocks] == [(4, 1, "A"), (4, 2, "B"), (5, 1, "SELECT 'ünï' AS x")]


def test_only_assistant_rows_and_repeats_kept(spark):
    df = turns(spark, ["```sql\nSELECT 1\n```"] * 2).unionByName(turns(spark, ["```sql\nSELECT 2\n```"], role="user"))
    assert chat.extract_sql(df).count() == 2


@pytest.mark.parametrize(
    "sql,accepted",
    [
        ("SELECT 1", True),
        ("SELECT Location FROM aqi_record WHERE Humidity > 80\nUNION\nSELECT Location FROM aqi_record", True),
        ("WITH d AS (SELECT 1 AS x)\nSELECT x FROM d", True),
        ("select * from aqi_record limit 10;", True),
        ("VALUES (1), (2)", True),
        ("(SELECT 1)", True),
        ("SELECT 1 EXCEPT SELECT 2", True),
        ("DROP TABLE raw_aqi_data", False),
        ("DELETE FROM aqi_record", False),
        ("WITH c AS (SELECT 1) INSERT INTO aqi_record SELECT * FROM c", False),
        ("SELECT 1; DELETE FROM aqi_record", False),
        ("SELECT 1;;", False),
        ("CREATE TABLE t AS SELECT 1", False),
        ("SELEC 1", False),
        ("-- top rows\nSELECT 1", True),
        ("/* note */ DROP TABLE t", False),
        ("SELECT * FROM aqi_record WHERE Date >= DATE '2024-05-01'", True),
        ("SELECT * FROM aqi_record WHERE Date >= date'2024-05-01' AND Location = 'A'", True),
        ("SELECT * FROM aqi_record WHERE Date >= DATE 'last week'", False),
        ("SELECT TIMESTAMP '2024-05-01 10:00:00' - INTERVAL '24' HOUR", True),
        ("SELECT current_timestamp() - INTERVAL 24 HOURS, INTERVAL '1 day 2 hours'", True),
        ("SELECT INTERVAL '' HOUR", False),
        ("SELECT INTERVAL '1-' YEAR TO MONTH", False),
        ("SELECT X'1F', X'zz'", False),
    ],
)
def test_statement_screen(spark, sql, accepted):
    df = turns(spark, [f"```sql\n{sql}\n```"])
    got = chat.sql_statement_screen(spark, df).collect()
    assert [r.accepted for r in got] == [accepted]


def test_run_query_rejects_commands_and_leaves_catalog(spark):
    spark.range(3).createOrReplaceTempView("screen_probe")
    for bad in ("DROP VIEW screen_probe", "SELECT 1; DROP VIEW screen_probe", "WITH c AS (SELECT 1) INSERT INTO screen_probe SELECT * FROM c"):
        with pytest.raises(ValueError):
            chat.run_query(spark, bad)
    assert spark.catalog.tableExists("screen_probe")
    assert chat.run_query(spark, "SELECT id FROM screen_probe ORDER BY id;", limit=2).count() == 2


def test_latency_and_unanswered(spark):
    rows = [
        (1, 0, "user", "q1", dt.datetime(2024, 1, 1, 10, 0, 0)),
        (1, 1, "assistant", "```sql\nSELECT 1\n```", dt.datetime(2024, 1, 1, 10, 0, 1, 500000)),
        (1, 2, "user", "q2", dt.datetime(2024, 1, 1, 10, 1)),
        (1, 2, "user", "q2", dt.datetime(2024, 1, 1, 10, 1)),
        (1, 4, "assistant", "no sql", dt.datetime(2024, 1, 1, 9, 0)),
        (1, 5, "user", "q3", dt.datetime(2024, 1, 1, 10, 3)),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, content string, sent_at timestamp")
    lat = chat.reply_latency(df).orderBy("turn").collect()
    assert [(r.turn, r.latency_seconds) for r in lat] == [(1, 1.5), (4, -3660.0)]
    open_q = chat.unanswered_questions(df).orderBy("turn").collect()
    assert [r.turn for r in open_q] == [2, 5]


def test_chat_answers_keep_errors_and_empty_results(spark):
    import json
    import tempfile

    spark.createDataFrame([("A", 10.0), ("B", 20.0)], "Location string, AQI_US double").createOrReplaceTempView("answer_probe")
    replies = [
        "```sql\nSELECT Location FROM answer_probe WHERE AQI_US > 15\n```",
        "```sql\nSELECT nowhere FROM answer_probe\n```",
        "```sql\nSELECT Location FROM answer_probe WHERE AQI_US > 99\n```",
        "```sql\nDROP VIEW answer_probe\n```",
    ]
    screened = chat.sql_statement_screen(spark, turns(spark, replies))
    out = chat.chat_answers(spark, screened, tempfile.mkdtemp(prefix="run-", dir="/tmp")).orderBy("turn").collect()
    assert [(r.turn, r.answer and json.loads(r.answer), r.error is not None) for r in out] == [
        (0, {"Location": "B"}, False),
        (1, None, True),
        (2, None, False),
    ]
    assert spark.catalog.tableExists("answer_probe")


def test_statements_that_differ_in_texts_are_answered_together(spark, monkeypatch, tmp_path):
    import json

    rows = [("O'Hare", 10.0, dt.date(2024, 1, 1)), ("Ohio", 20.0, dt.date(2024, 1, 1)), ("Bern", 30.0, dt.date(2024, 1, 2)), (None, 1.0, None)]
    spark.createDataFrame(rows, "Location string, AQI_US double, Date date").createOrReplaceTempView("together_probe")
    statements = [
        *(f"SELECT Date, avg(AQI_US) AS a FROM together_probe WHERE Location ILIKE '{p}' GROUP BY Date" for p in ("%o%", "%er%", "%zz%")),
        *(f"SELECT count(*) AS n FROM together_probe WHERE Location LIKE '{p}' OR AQI_US = 1" for p in ("O%", "%zz%")),
        *(f"SELECT AQI_US FROM together_probe WHERE Location = '{p}'" for p in ("O''Hare", "Bern")),
        *(f"SELECT Location FROM together_probe WHERE Date = '{d}' ORDER BY AQI_US DESC LIMIT 1" for d in ("2024-01-01", "2024-01-02")),
        *(f"SELECT Location = '{p}' FROM together_probe WHERE AQI_US = 30" for p in ("Bern", "Ohio")),
        *(f"SELECT max(AQI_US) AS m FROM together_probe WHERE Date = '{d}'" for d in ("2024-01-01", "2024-01-02", "soon")),
    ]
    alone = []
    answer_rows = chat.answer_rows
    monkeypatch.setattr(chat, "answer_rows", lambda s, key, text: alone.append(text) or answer_rows(s, key, text))
    screened = chat.sql_statement_screen(spark, turns(spark, [f"```sql\n{s}\n```" for s in statements]))
    out = chat.chat_answers(spark, screened, str(tmp_path / "answers")).orderBy("turn").collect()
    assert [(r.turn, r.answer and json.loads(r.answer)) for r in out] == [
        (0, {"Date": "2024-01-01", "a": 15.0}), (1, {"Date": "2024-01-02", "a": 30.0}), (2, None),
        (3, {"n": 3}), (4, {"n": 1}), (5, {"AQI_US": 10.0}), (6, {"AQI_US": 30.0}),
        (7, {"Location": "Ohio"}), (8, {"Location": "Bern"}),
        (9, {"(Location = Bern)": True}), (10, {"(Location = Ohio)": False}), (11, {"m": 20.0}), (12, {"m": 30.0}), (13, None),
    ]
    assert [r.turn for r in out if r.error] == [13]
    assert sorted(alone) == sorted(statements[7:])


def test_table_usage_skips_cte_names_and_rejected_blocks(spark):
    replies = [
        "```sql\nWITH d AS (SELECT * FROM aqi_record)\nSELECT * FROM d JOIN current_aqi_data c ON d.Location = c.Location\n```",
        "```sql\nSELECT * FROM aqi_record\n```\n```sql\nSELECT 1 FROM aqi_record\n```",
        "```sql\nDELETE FROM raw_aqi_data\n```",
    ]
    screened = chat.sql_statement_screen(spark, turns(spark, replies), with_tables=True)
    got = {r.table_name: (r.blocks, r.replies) for r in chat.query_table_usage(screened).collect()}
    assert got == {"aqi_record": (3, 2), "current_aqi_data": (1, 1)}


def test_conversation_stats(spark):
    t0 = dt.datetime(2024, 2, 1, 9)
    rows = [
        (7, 0, "system", "You answer with SQL.", t0),
        (7, 1, "user", "worst places?", t0 + dt.timedelta(minutes=1)),
        (7, 1, "user", "worst places?", t0 + dt.timedelta(minutes=1)),
        (7, 2, "assistant", "```sql\nSELECT 1\n```\n```sql\nDROP TABLE x\n```", t0 + dt.timedelta(minutes=2)),
        (7, 3, "user", "and now?", t0 + dt.timedelta(minutes=3)),
        (7, 4, "assistant", "no query", t0 + dt.timedelta(minutes=4)),
        (8, 0, "user", "hi", t0),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, content string, sent_at timestamp")
    got = {r.conv_id: r for r in chat.conversation_sql_stats(df, chat.sql_statement_screen(spark, df)).collect()}
    a = got[7]
    assert (a.turns, a.user_turns, a.assistant_turns, a.replies_with_sql, a.accepted_blocks) == (5, 2, 2, 1, 1)
    assert (a.first_at, a.last_at) == (t0, t0 + dt.timedelta(minutes=4))
    b = got[8]
    assert (b.turns, b.user_turns, b.assistant_turns, b.replies_with_sql, b.accepted_blocks) == (1, 1, 0, 0, 0)


@pytest.mark.parametrize(
    "sql,tables",
    [
        ("SELECT t.* FROM current_aqi_data c, parquet.`/any/path` t", ["current_aqi_data", "parquet./any/path"]),
        ("SELECT * FROM `other_table`", ["other_table"]),
        ("SELECT extract(MONTH FROM Date), 'away from home' FROM aqi_record", ["aqi_record"]),
        ("WITH d AS (SELECT * FROM A.b) SELECT * FROM d WHERE x IN (SELECT y FROM c) AND EXISTS (SELECT 1 FROM e)", ["a.b", "c", "e"]),
        ("SELECT 1", []),
    ],
)
def test_tables_are_those_of_the_parsed_statement(spark, sql, tables):
    assert chat.tables_read(spark, sql) == tables


def test_answers_come_only_from_the_history_and_its_views(spark):
    from airspark.plans.answers import check_query

    check_query(spark, "SELECT extract(MONTH FROM Date), 'away from home' FROM aqi_record;")
    for other in ("SELECT t.* FROM current_aqi_data c, parquet.`/any/path` t", "SELECT * FROM `other_table`", "DROP TABLE aqi_record"):
        with pytest.raises(ValueError):
            check_query(spark, other)
