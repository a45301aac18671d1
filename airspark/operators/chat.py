"""Chat transcripts: SQL in assistant replies, screening, execution, and conversation statistics."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspark.functions.sqltext import (
    greedy_sql,
    may_be_query,
    sql_blocks,
    statement_shape,
    statement_text,
    text_template,
    text_values,
)
from airspark.functions.neighbours import with_neighbour
from airspark.functions.times import seconds_between
from airspark.session import stored, work_folder

PARSE_THREADS = 8
# So few statements are run one by one if they fail together.
FEW_STATEMENTS = 16
# Rows are counted or placed within one statement's result, which a join of many statements does not keep apart.
_COUNTS_ROWS = r"(?i)\b(?:limit|offset|fetch|over|tablesample)\b"
# Verdicts and errors go to storage in parts of this many.
PART_ROWS = 5000
# How Spark prints the tables of a parsed statement, and the names it defines in WITH.
_RELATION = re.compile(r"'UnresolvedRelation \[(.*?)\], \[")
_DEFINED = re.compile(r"\bCTE \[(.*?)\]")
_TABLE_STATEMENT = re.compile(r"(?:\s|\(|--[^\n]*\n|/\*.*?\*/)*table\b", re.IGNORECASE | re.DOTALL)


def assistant_replies(turns: DataFrame) -> DataFrame:
    return turns.where(F.col("role") == F.lit("assistant"))


def extract_sql(turns: DataFrame) -> DataFrame:
    """The fenced SQL of every assistant reply under the greedy single-capture rule."""
    return assistant_replies(turns).select("conv_id", "turn", greedy_sql(F.col("content")).alias("sql"))


def extract_sql_blocks(turns: DataFrame) -> DataFrame:
    """Every fenced SQL block of every assistant reply, numbered from 1 in text order."""
    blocks = assistant_replies(turns).select("conv_id", "turn", F.posexplode(sql_blocks(F.col("content"))).alias("pos", "sql"))
    return blocks.select("conv_id", "turn", (F.col("pos") + 1).cast("bigint").alias("block_no"), "sql")


def wrap_statement(statement: str) -> str:
    """The statement as a subquery: only a single query parses in that position."""
    return "SELECT * FROM (\n" + statement + "\n)"


def _analyze_query(spark: SparkSession, statement: str) -> DataFrame:
    """The statement's rows, lazily; a ParseException unless it is one query.

    It has to parse both as a subquery and as a common table expression: brackets that close the one
    early, and bare table names, do not fit the other. ``TABLE name`` is no query here.
    """
    if _TABLE_STATEMENT.match(statement):
        raise ParseException("a TABLE statement is not a query")
    try:
        spark.sql("WITH q AS (\n" + statement + "\n) SELECT 1")
    except ParseException:
        raise
    except AnalysisException:
        pass  # it parses; what it names is checked below
    return spark.sql(wrap_statement(statement))


def parses_as_query(spark: SparkSession, statement: str) -> bool:
    """True when Spark's parser reads the statement as one query.

    DDL, DML and multiple statements fail to parse; a query that parses but names unknown
    tables or columns is still a query. Any other error comes from text that the parser cannot take, so it
    is a verdict too. Nothing is executed.
    """
    try:
        _analyze_query(spark, statement)
    except ParseException:
        return False
    except AnalysisException:
        return True
    except (PySparkException, Py4JError):
        return False
    return True


def tables_read(spark: SparkSession, statement: str) -> list[str]:
    """Tables, views and paths that a query reads, as Spark's parser sees them: lower-case, parts joined by dots.

    Names that the statement defines in WITH are left out. Nothing is looked up or executed, so the tables need not exist.
    """
    plan = spark.sql("EXPLAIN EXTENDED " + wrap_statement(statement)).first()[0].split("== Analyzed Logical Plan ==")[0]
    defined = {name.strip().lower() for names in _DEFINED.findall(plan) for name in names.split(",")}
    names = {".".join(part.strip() for part in parts.split(",")).lower() for parts in _RELATION.findall(plan)}
    return sorted(names - defined)


def _store_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType, path: str) -> DataFrame:
    """Writes rows as they come, a bounded part at a time, and returns them as a table."""
    rows = iter(rows)
    spark.createDataFrame([], schema).write.parquet(path)
    while part := list(islice(rows, PART_ROWS)):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def screen_statements(spark: SparkSession, blocks: DataFrame, with_tables: bool = False) -> DataFrame:
    """Adds ``accepted`` to SQL blocks: true for a single read-only query.

    ``with_tables`` adds ``tables`` too: the names that an accepted block reads.

    A cheap expression rejects statements that cannot be queries on the executors. Only
    the distinct shapes of the remaining statements (string literals emptied) go to the
    Spark SQL parser, which lives on the driver, so parse calls grow with the number of
    statement templates rather than replies; they stream there partition by partition and
    are parsed on a few threads. Verdicts come back as a table keyed by a digest of the
    shape and are joined to the blocks.
    """
    stmt = statement_text(F.col("sql"))
    staged = blocks.withColumn("_stmt", statement_shape(stmt)).withColumn("_key", F.sha2(F.col("_stmt"), 256))
    candidates = staged.where(may_be_query(F.col("_stmt"))).select("_key", "_stmt").dropDuplicates(["_key"])

    def verdict(row):
        accepted = parses_as_query(spark, row["_stmt"])
        return (row["_key"], accepted, tables_read(spark, row["_stmt"]) if accepted and with_tables else None)

    def verdicts(pool):
        shapes = candidates.toLocalIterator(prefetchPartitions=True)
        while part := list(islice(shapes, PART_ROWS)):
            yield from pool.map(verdict, part)

    schema = T.StructType(
        [T.StructField("_key", T.StringType()), T.StructField("_ok", T.BooleanType()), T.StructField("tables", T.ArrayType(T.StringType()))]
    )
    with ThreadPoolExecutor(PARSE_THREADS) as pool:
        table = _store_rows(spark, verdicts(pool), schema, work_folder(spark, "verdicts"))
    joined = staged.join(table, "_key", "left")
    return joined.select(*blocks.columns, F.coalesce(F.col("_ok"), F.lit(False)).alias("accepted"), *["tables"] * with_tables)


def sql_statement_screen(spark: SparkSession, turns: DataFrame, with_tables: bool = False) -> DataFrame:
    """Every SQL block of the assistant replies with its ``accepted`` verdict, and if asked the tables it reads."""
    return screen_statements(spark, extract_sql_blocks(turns), with_tables)


def conversation_sql_stats(turns: DataFrame, screened: DataFrame) -> DataFrame:
    """Per conversation: distinct turns by role, replies carrying SQL, accepted blocks, first and last time."""
    has_sql = (F.col("role") == "assistant") & greedy_sql(F.col("content")).isNotNull()
    stats = turns.groupBy("conv_id").agg(
        F.countDistinct("turn").alias("turns"),
        F.countDistinct(F.when(F.col("role") == "user", F.col("turn"))).alias("user_turns"),
        F.countDistinct(F.when(F.col("role") == "assistant", F.col("turn"))).alias("assistant_turns"),
        F.countDistinct(F.when(has_sql, F.col("turn"))).alias("replies_with_sql"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    )
    accepted = (
        screened.where("accepted").select("conv_id", "turn", "block_no").distinct()
        .groupBy("conv_id").agg(F.count(F.lit(1)).alias("accepted_blocks"))
    )
    out = stats.join(accepted, "conv_id", "left")
    return out.select(
        "conv_id", "turns", "user_turns", "assistant_turns", "replies_with_sql",
        F.coalesce(F.col("accepted_blocks"), F.lit(0)).cast("bigint").alias("accepted_blocks"),
        "first_at", "last_at",
    )


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn).

    Resent turns are whole-row copies; where rows of one key differ, the earliest
    ``sent_at`` wins, then role, then content, so the choice is deterministic. The pick is
    a partial aggregate, combined inside each task before the shuffle.
    """
    first = F.min(F.struct("sent_at", "role", "content")).alias("r")
    return turns.groupBy("conv_id", "turn").agg(first).select(
        "conv_id", "turn", "r.role", "r.content", "r.sent_at"
    )


def unanswered_questions(turns: DataFrame) -> DataFrame:
    """User turns whose next turn is missing, not an assistant reply, or a reply without SQL."""
    t = distinct_turns(turns).select(
        "conv_id", "turn", "role", "content", "sent_at", greedy_sql(F.col("content")).alias("sql")
    )
    t = with_neighbour(t, "conv_id", "turn", ["role", "sql"], "next")
    open_q = (F.col("role") == "user") & (
        F.col("next_turn").isNull() | (F.col("next_role") != "assistant") | F.col("next_sql").isNull()
    )
    return t.where(open_q).select("conv_id", "turn", "content", "sent_at")


def reply_latency(turns: DataFrame) -> DataFrame:
    """Seconds from each user question to the assistant reply directly after it."""
    t = distinct_turns(turns).select("conv_id", "turn", "role", "sent_at")
    t = with_neighbour(t, "conv_id", "turn", ["role", "sent_at"], "previous")
    return t.where((F.col("role") == "assistant") & (F.col("prev_role") == "user")).select(
        "conv_id", "turn", seconds_between(F.col("sent_at"), F.col("prev_sent_at")).alias("latency_seconds")
    )


def query_table_usage(screened: DataFrame) -> DataFrame:
    """Tables and views read by accepted SQL blocks (screened with their tables): blocks and replies per name."""
    refs = screened.where("accepted").select("conv_id", "turn", "block_no", F.explode("tables").alias("table_name"))
    return refs.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("blocks"), F.countDistinct("conv_id", "turn").alias("replies")
    )


def run_query(spark: SparkSession, sql: str, limit: int | None = None) -> DataFrame:
    """Run one ad-hoc read-only query and return its rows lazily.

    The text is stripped of surrounding white space and one trailing ';' and must parse as
    a single query; commands, DML and several statements raise ``ValueError`` before
    anything runs. This is a guard against accidents, not a sandbox: a query can still
    call any function the session allows.
    """
    statement = sql.strip()
    if statement.endswith(";"):
        statement = statement[:-1].strip()
    try:
        df = _analyze_query(spark, statement)
    except ParseException as err:
        raise ValueError(f"not a single read-only query: {err}") from err
    return df.limit(limit) if limit is not None else df


def answer_rows(spark: SparkSession, key: str, statement: str) -> tuple[DataFrame | None, str | None]:
    """The rows of one statement as JSON text tagged with its key, or the analysis error."""
    try:
        df = spark.sql(wrap_statement(statement))
    except AnalysisException as err:
        return None, str(err)
    cols = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
    return df.select(F.to_json(F.struct(*cols)).alias("answer"), F.lit(key).alias("_key")), None


def _match_first(spark: SparkSession, query: str, texts: str) -> str:
    """Lets ``FROM table WHERE column LIKE text`` look up the column's matching values, found once, instead of matching every row."""

    def looked_up(found: re.Match) -> str:
        table, column, like, text = found.groups()
        try:
            values = spark.table(table).select(F.col(column).alias("_value")).distinct()
        except AnalysisException:
            return found[0]  # a name that the statement itself defines
        patterns = spark.table(texts).select(F.col(text).alias("_text")).distinct().repartition(spark.sparkContext.defaultParallelism)
        pairs = f"{texts}{text}"
        stored(patterns.join(F.broadcast(values), F.expr(f"_value {like} _text")), "matches").createOrReplaceTempView(pairs)
        matching = f"SELECT r.* FROM {table} r JOIN {pairs} m ON r.{column} = m._value WHERE m._text = {texts}.{text}"
        return f"FROM ({matching}) AS {table}"

    ends = r"(?=\s*(?:$|\)|GROUP\s+BY\b|HAVING\b|ORDER\s+BY\b|LIMIT\b))"
    return re.sub(rf"(?i)\bFROM\s+(\w+)\s+WHERE\s+(\w+)\s+(I?LIKE)\s+{texts}\.(_text\d+){ends}", looked_up, query)


def answer_together(spark: SparkSession, statements: DataFrame, template: str, sample: str) -> DataFrame | None:
    """The answers of all ``statements`` of one template, from one join of their texts with what the template reads.

    None if the template means something else, or nothing, once its texts are columns; ``sample`` is one of the statements.
    """
    first, *rest = template.split("''")
    texts = f"chat_texts_{uuid.uuid4().hex}"
    statements.select("_key", *(F.col("_texts")[i].alias(f"_text{i}") for i in range(len(rest)))).createOrReplaceTempView(texts)
    query = first + "".join(f"{texts}._text{i}{part}" for i, part in enumerate(rest))
    try:
        expected = spark.sql(wrap_statement(sample)).schema
        found = spark.sql(f"SELECT q.* FROM {texts}, LATERAL (\n{query}\n) AS q").schema
        if [(f.name, f.dataType) for f in found] != [(f.name, f.dataType) for f in expected]:
            return None
        query = _match_first(spark, query, texts)
        return spark.sql(f"SELECT to_json(struct(q.*)) AS answer, {texts}._key FROM {texts}, LATERAL (\n{query}\n) AS q")
    except AnalysisException:
        return None


def _answer_templates(spark: SparkSession, texts: DataFrame, answers_path: str, done_path: str) -> None:
    """Answers statements that differ only in their texts together; the keys of those answered go to ``done_path``.

    If a text makes its template fail, the statements are split by their keys until few are left with it.
    """
    alike = texts.where(~F.col("_template").rlike(_COUNTS_ROWS)).groupBy("_template").agg(F.count(F.lit(1)).alias("n"), F.min("_stmt").alias("sample"))
    parts = ((r["_template"], r["sample"], "") for r in alike.where("n > 1").toLocalIterator())
    for part in parts:
        waiting = [part]
        while waiting:
            template, sample, prefix = waiting.pop()
            statements = texts.where((F.col("_template") == template) & F.col("_key").startswith(prefix))
            answers = answer_together(spark, statements, template, sample)
            if answers is None:
                break
            try:
                answers.write.mode("append").parquet(answers_path)
                statements.select("_key").write.mode("append").parquet(done_path)
            except PySparkException:
                digits = statements.groupBy(F.substring("_key", 1, len(prefix) + 1).alias("prefix")).count()
                waiting += [(template, sample, r["prefix"]) for r in digits.where(F.col("count") > FEW_STATEMENTS).collect()]


def chat_answers(spark: SparkSession, screened: DataFrame, out_path: str, chunk: int = 64) -> DataFrame:
    """Run each distinct accepted statement once over the registered views; answers per block.

    Statements that differ only in their text literals are answered together, by one join for each template,
    unless they limit or number rows.
    Every other statement needs planning by the driver, so these distinct texts stream
    there; their results are unioned in chunks and appended to ``out_path``, so no plan
    grows with the number of statements. A chunk that fails at run time is retried one
    statement at a time. Blocks whose statement fails keep one row with ``error`` set;
    blocks whose statement returns nothing keep one row with a NULL answer.
    """
    accepted = screened.where("accepted").withColumn("_stmt", statement_text(F.col("sql"))).withColumn(
        "_key", F.sha2(F.col("_stmt"), 256)
    )
    stmt = F.col("_stmt")
    distinct = accepted.select("_key", "_stmt").dropDuplicates(["_key"])
    texts = stored(distinct.select("_key", "_stmt", text_template(stmt).alias("_template"), text_values(stmt).alias("_texts")), "statements")
    schema = T.StructType([T.StructField("answer", T.StringType()), T.StructField("_key", T.StringType())])
    answers_path, errors_path, done_path = out_path + "/answers", out_path + "/errors", out_path + "/together"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(answers_path)
    spark.createDataFrame([], "_key string").write.mode("overwrite").parquet(done_path)
    _answer_templates(spark, texts, answers_path, done_path)
    single = texts.select("_key", "_stmt").join(spark.read.parquet(done_path), "_key", "left_anti")
    errors: list[tuple[str, str]] = []

    def plan(row):
        frame, err = answer_rows(spark, row["_key"], row["_stmt"])
        return row["_key"], frame, err

    batch: list = []
    with ThreadPoolExecutor(PARSE_THREADS) as pool:
        for key, frame, err in pool.map(plan, single.toLocalIterator(prefetchPartitions=True)):
            if err is not None:
                errors.append((key, err))
            else:
                batch.append((key, frame))
            if len(batch) >= chunk:
                errors.extend(_append_answers(batch, answers_path))
                batch = []
    if batch:
        errors.extend(_append_answers(batch, answers_path))
    error_schema = T.StructType([T.StructField("_key", T.StringType()), T.StructField("error", T.StringType())])
    spark.createDataFrame(errors, error_schema).write.mode("overwrite").parquet(errors_path)
    answers = spark.read.parquet(answers_path)
    failed = spark.read.parquet(errors_path)
    return (
        accepted.join(answers, "_key", "left")
        .join(failed, "_key", "left")
        .select("conv_id", "turn", "block_no", "sql", "answer", "error")
    )


def _append_answers(batch: list, out_path: str) -> list[tuple[str, str]]:
    """Appends a chunk of answer frames; on a run-time failure, one statement at a time."""
    union = batch[0][1]
    for _, frame in batch[1:]:
        union = union.unionByName(frame)
    try:
        union.write.mode("append").parquet(out_path)
        return []
    except Exception:
        failed = []
        for key, frame in batch:
            try:
                frame.write.mode("append").parquet(out_path)
            except Exception as err:
                failed.append((key, str(err)))
        return failed


_GREEDY = "NULLIF(regexp_extract(content, '(?s)```sql\\n(.*)\\n```', 1), '')"

EXTRACT_SQL_SQL = f"SELECT conv_id, turn, {_GREEDY} AS sql FROM chat_turns WHERE role = 'assistant'"

EXTRACT_SQL_BLOCKS_SQL = """
WITH a AS (SELECT conv_id, turn, regexp_extract_all(content, '(?s)```sql\\n(.*?)\\n```', 1) AS b
           FROM chat_turns WHERE role = 'assistant')
SELECT conv_id, turn, CAST(i AS BIGINT) AS block_no, b[i] AS sql FROM a, range(1, len(b) + 1) AS r(i)
"""

REPLY_LATENCY_SQL = """
WITH d AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, sent_at FROM chat_turns
           ORDER BY conv_id, turn, sent_at, role, content),
l AS (SELECT *, lag(role) OVER w AS prev_role, lag(sent_at) OVER w AS prev_at FROM d
      WINDOW w AS (PARTITION BY conv_id ORDER BY turn))
SELECT conv_id, turn, (epoch_us(sent_at) - epoch_us(prev_at)) / 1e6 AS latency_seconds
FROM l WHERE role = 'assistant' AND prev_role = 'user'
"""

UNANSWERED_QUESTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, content, sent_at FROM chat_turns
           ORDER BY conv_id, turn, sent_at, role, content),
l AS (SELECT *, lead(role) OVER w AS next_role, lead({_GREEDY}) OVER w AS next_sql FROM d
      WINDOW w AS (PARTITION BY conv_id ORDER BY turn))
SELECT conv_id, turn, content, sent_at FROM l
WHERE role = 'user' AND (next_role IS NULL OR next_role <> 'assistant' OR next_sql IS NULL)
"""

STREAMING_CHAT_SQL_SQL = f"""
WITH a AS (SELECT conv_id, turn, {_GREEDY} AS sql,
                  row_number() OVER (PARTITION BY conv_id, turn ORDER BY sent_at, content) AS n
           FROM chat_turns WHERE role = 'assistant')
SELECT conv_id, turn, sql FROM a WHERE n = 1
"""
