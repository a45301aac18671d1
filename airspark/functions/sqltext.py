"""Expressions over chat text: SQL fences and statement normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reply's greedy rule: from the leftmost "```sql" + line feed to the last line feed + "```".
GREEDY_FENCE = r"(?s)```sql\n(.*)\n```"
# One block: the shortest text after "```sql" + line feed up to a line feed + "```".
BLOCK_FENCE = r"(?s)```sql\n(.*?)\n```"

# First word of a statement, after any opening parentheses.
_LEAD_WORD = r"^[\s(]*([A-Za-z]+)"
# A literal after a type's name, or an interval.
_TYPED_LITERAL = r"(?i)\b(?:date|time|timestamp|timestamp_ntz|timestamp_ltz|x)\s*'|\binterval\b"
# A text literal; a doubled quote inside stands for one.
_TEXT_LITERAL = r"'((?:[^']++|'')*+)'"
# Statements that can only be queries start with one of these words (or a parenthesis).
QUERY_LEAD_WORDS = ("SELECT", "WITH", "VALUES", "FROM")


def greedy_sql(text: Column) -> Column:
    """SQL captured by the greedy single-fence rule; NULL when nothing (or nothing but '') matches."""
    found = F.regexp_extract(text, GREEDY_FENCE, 1)
    return F.when(found != F.lit(""), found)


def sql_blocks(text: Column) -> Column:
    """Every fenced SQL block of a text, in order."""
    return F.regexp_extract_all(text, F.lit(BLOCK_FENCE), 1)


def statement_text(sql: Column) -> Column:
    """A block with surrounding white space and at most one trailing ';' removed."""
    stripped = F.regexp_replace(sql, r"^\s+|\s+$", "")
    return F.regexp_replace(F.regexp_replace(stripped, r";$", ""), r"^\s+|\s+$", "")


def may_be_query(statement: Column) -> Column:
    """Cheap test run on executors: the statement starts like a query.

    Statements failing it (DROP, DELETE, INSERT, CREATE, ...) are rejected without parsing;
    the rest, and statements opening with a comment, are decided by Spark's SQL parser.
    """
    lead = F.upper(F.regexp_extract(statement, _LEAD_WORD, 1))
    return lead.isin(list(QUERY_LEAD_WORDS)) | statement.rlike(r"^[\s(]*(--|/\*)")


def _plain(statement: Column) -> Column:
    return ~statement.rlike(r"[\\`\"]|--|/\*") & ~statement.rlike(_TYPED_LITERAL)


def statement_shape(statement: Column) -> Column:
    """The statement with literals emptied and white space reduced, for parse checks.

    Whether a statement parses depends neither on the text inside its string literals nor on
    which numbers it has or how it is spaced.
    Masking is exact only when every single quote delimits a literal, so statements with
    backslashes, backticks, double quotes or comments keep their full text. So do those with a literal
    of a named type, such as ``DATE '2024-05-01'``, or an interval: these parse only if their text fits.
    """
    plain = _plain(statement)
    shape = F.regexp_replace(F.regexp_replace(statement, r"'[^']*'", "''"), r"\b[0-9]+\b", "0")
    return F.when(plain, F.regexp_replace(shape, r"\s+", " ")).otherwise(statement)


def text_template(statement: Column) -> Column:
    """The statement with its text literals emptied; NULL if it has none or its quotes may mean something else."""
    plain = _plain(statement) & statement.contains("'") & ~F.regexp_replace(statement, _TEXT_LITERAL, "''").rlike(r"\w'")
    return F.when(plain, F.regexp_replace(statement, _TEXT_LITERAL, "''"))


def text_values(statement: Column) -> Column:
    """The texts that :func:`text_template` takes out, in order."""
    return F.transform(F.regexp_extract_all(statement, F.lit(_TEXT_LITERAL), 1), lambda t: F.replace(t, F.lit("''"), F.lit("'")))
