"""Run ad hoc SQL against the warehouse."""

import re

from pyspark.sql import DataFrame

from wardlens.jobs.workspace import Workspace
from wardlens.sources.schemas import WAREHOUSE_TABLES

# Tokenize Spark SQL so that semicolons in quotes and line comments are not treated as terminators.
# Block comments can nest and are handled separately. Backslashes are literal in raw strings.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?P<blank> \s+ | --(?:\\\n|[^\r\n])* | /\*(?!\+) )
        | [rR]'[^']*' | [rR]"[^"]*" | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | \w+ | . """,
    re.DOTALL | re.VERBOSE,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*(?!\+)|\*/")

# Compatibility shim for scripts that use SQLite's strftime. Unsupported format codes are left unchanged.
_STRFTIME_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION strftime(pattern STRING, day DATE) RETURNS STRING
RETURN replace(replace(replace(replace(replace(pattern,
    '%Y', date_format(day, 'yyyy')),
    '%m', date_format(day, 'MM')),
    '%d', date_format(day, 'dd')),
    '%j', date_format(day, 'DDD')),
    '%w', string(dayofweek(day) - 1))
"""


def split_statements(script: str) -> list[str]:
    """Split a SQL script on semicolons, ignoring those inside quotes and comments."""
    statements, start, position, has_code = [], 0, 0, False
    while token := _SQL_TOKEN_PATTERN.match(script, position):
        position = (
            _find_comment_end(script, position) if token[0] == "/*" else token.end()
        )
        if token[0] == ";":
            statements += [script[start : token.start()]] * has_code
            start, has_code = position, False
        elif not token["blank"]:
            has_code = True
    return [statement.strip() for statement in statements + [script[start:]] * has_code]


def run_sql(workspace: Workspace, script: str) -> list[DataFrame]:
    """Register one warehouse snapshot as temp views named after its tables, and return each statement's result."""
    warehouse = workspace.warehouse.current()
    for table in WAREHOUSE_TABLES:
        warehouse[table].createOrReplaceTempView(table)
    workspace.spark.sql(_STRFTIME_DDL)
    return [workspace.spark.sql(statement) for statement in split_statements(script)]


def _find_comment_end(script: str, start: int) -> int:
    """Return the end offset of the block comment at ``start``. Unterminated comments are left for Spark to reject."""
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    return start + 1
