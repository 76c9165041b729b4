"""Ad-hoc analysis job: run user-supplied SQL on the stored tables and save each result in full."""

import posixpath
import re
from collections.abc import Callable, Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from finpanel.errors import SqlStatementError
from finpanel.plans.analysis import open_warehouse, register_views
from finpanel.sources.files import Folder
from finpanel.sources.releases import Release, publish

_RESULT_PREFIX = "statement_"

_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_SQL_TOKEN_PATTERN = re.compile(
    rf"{_QUOTED_PATTERN}|/\*\+.*?\*/|--[^\n]*|/\*|;|\Z", re.DOTALL
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")
_PERSISTENT_VIEW_PATTERN = re.compile(
    r"\A(CREATE\s+(?:OR\s+REPLACE\s+)?)(?=VIEW\b)", re.IGNORECASE
)
_UNSUPPORTED_PARQUET_TYPE_PATTERN = re.compile(
    r"(?:^|[<,:])(?:void|interval|struct<>)(?:$|[>,])"
)


def run_sql_file(
    spark: SparkSession, sql_path: str, tables_location: str, output: str
) -> Release:
    """Run a SQL file and publish its results; see ``save_results``."""
    return save_results(spark, read_script(spark, sql_path), tables_location, output)


def read_script(spark: SparkSession, path: str) -> str:
    """Read a SQL file from any file system that Spark can access."""
    folder = Folder(spark, posixpath.dirname(path) or ".")
    filename = posixpath.basename(path)
    if not folder.holds(filename):
        raise FileNotFoundError(f"{path} does not exist")
    return folder.read_text(filename).removeprefix("\N{BYTE ORDER MARK}")


def save_results(
    spark: SparkSession, script: str, tables_location: str, output: str
) -> Release:
    """Publish each query result as ``statement_<number>``, preserving row order across part files.

    If any statement fails, nothing is published. Duplicate column names get a suffix, and types
    that Parquet does not support are cast to string.
    """
    with publish(spark, output) as release:

        def write_result(statement_number: int, df: DataFrame) -> None:
            release.write(
                f"{_RESULT_PREFIX}{statement_number}", _make_parquet_compatible(df)
            )

        run_statements(spark, script, tables_location, write_result)
    return release


def read_results(release: Release) -> dict[int, DataFrame]:
    """Read the results published by ``save_results``, keyed by statement number."""
    return {
        int(name.removeprefix(_RESULT_PREFIX)): release.read(name)
        for name in release.datasets
    }


def run_statements(
    spark: SparkSession,
    script: str,
    tables_location: str,
    on_result: Callable[[int, DataFrame], None],
) -> None:
    """Run statements in order, calling ``on_result`` with each query's 1-based number and result.

    Statements can read ``companies``, ``financials`` and ``v_latest_snapshot``. Views they create
    are temporary and scoped to an isolated session. A failure raises ``SqlStatementError``.
    """
    session = _create_isolated_session(spark)
    register_views(open_warehouse(session, tables_location))
    for statement_number, statement in enumerate(split_statements(script), 1):
        try:
            result_df = session.sql(
                _PERSISTENT_VIEW_PATTERN.sub(r"\1TEMPORARY ", statement)
            )
            if result_df.columns:
                on_result(statement_number, result_df)
        except (PySparkException, Py4JJavaError) as error:
            raise SqlStatementError(
                f"statement {statement_number} failed: {error}"
            ) from error


def split_statements(script: str) -> Iterator[str]:
    """Split on semicolons outside quotes and comments, dropping comments and empty statements."""
    fragments, position = [], 0
    while True:
        match = _SQL_TOKEN_PATTERN.search(script, position)
        token = match[0]
        fragments.append(script[position : match.start()])
        position = (
            _find_comment_end(script, match.end()) if token == "/*" else match.end()
        )
        if token not in (";", ""):
            fragments.append(" " if token == "/*" or token.startswith("--") else token)
            continue
        if statement := "".join(fragments).strip():
            yield statement
        if not token:
            return
        fragments = []


def _find_comment_end(script: str, start: int) -> int:
    depth = 1
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise SqlStatementError("a block comment is never closed")


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    unique_names = []
    for name in df.columns:
        while name.lower() in map(str.lower, unique_names):
            name = f"{name}_{len(unique_names) + 1}"
        unique_names.append(name)
    positional_df = df.toDF(*(f"_{position}" for position in range(len(unique_names))))
    select_exprs = (
        (
            f"string({name})"
            if _UNSUPPORTED_PARQUET_TYPE_PATTERN.search(data_type)
            else name
        )
        for name, data_type in positional_df.dtypes
    )
    return positional_df.selectExpr(*select_exprs).toDF(*unique_names)
