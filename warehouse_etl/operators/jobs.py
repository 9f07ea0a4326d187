"""Multi-statement SQL jobs: cut scripts into statements, bind ``$name$`` variables, run in order.

Spark's ``spark.sql`` takes one statement, so a job script is cut at top-level semicolons first.
The cutter only tracks quotes and comments; parsing stays with Spark. Variables are bound after
cutting and in one pass, so a value holding ``;`` or ``$other$`` never changes the statement
structure. Untrusted values belong in ``args`` (Spark's parameter markers), not in ``$name$``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

try:
    from py4j.protocol import Py4JJavaError
except ImportError:
    Py4JJavaError = RuntimeError

# Placeholders: '$', one or more ASCII letters, digits or underscores, '$'.
PLACEHOLDER = r"\$([A-Za-z0-9_]+)\$"
_PLACEHOLDER_RE = re.compile(PLACEHOLDER)

# Statements whose result the runner hands back, and those whose first rows it prints with show=True.
RESULT_KEYWORDS = ("SELECT", "WITH", "VALUES", "DESC", "DESCRIBE", "SHOW", "LIST", "EXPLAIN", "(")
SHOWN_KEYWORDS = ("SELECT", "DESC", "DESCRIBE", "SHOW", "LIST", "EXPLAIN")

_WORD = re.compile(r"[A-Za-z0-9_]+")


def _skip_quoted(text: str, i: int) -> int:
    """Index just past the quoted text opening at ``i`` (or the end when unclosed)."""
    quote, n, j = text[i], len(text), i + 1
    while j < n:
        c = text[j]
        if c == "\\":
            j += 2
            continue
        if c == quote:
            return j + 1
        j += 1
    return n


def _comment_end(text: str, i: int) -> int:
    """Index just past the comment opening at ``i``, or -1 when no comment opens there."""
    if text.startswith("--", i):
        j = text.find("\n", i)
        return len(text) if j < 0 else j
    if text.startswith("/*", i):
        j = text.find("*/", i + 2)
        return len(text) if j < 0 else j + 2
    return -1


def _stretches(text: str) -> list[str]:
    """Text between top-level semicolons, comments and quotes left in place."""
    out, start, i, n = [], 0, 0, len(text)
    while i < n:
        c = text[i]
        if c in "'\"`":
            i = _skip_quoted(text, i)
            continue
        end = _comment_end(text, i) if c in "-/" else -1
        if end >= 0:
            i = end
            continue
        if c == ";":
            out.append(text[start:i])
            start = i + 1
        i += 1
    out.append(text[start:])
    return out


def strip_comments(text: str) -> str:
    """``text`` without comments outside quoted text."""
    parts, i, n, start = [], 0, len(text), 0
    while i < n:
        c = text[i]
        if c in "'\"`":
            i = _skip_quoted(text, i)
            continue
        end = _comment_end(text, i) if c in "-/" else -1
        if end >= 0:
            parts.append(text[start:i])
            parts.append(" ")
            i = start = end
            continue
        i += 1
    parts.append(text[start:])
    return "".join(parts)


def leading_keyword(statement: str) -> str | None:
    """First word after leading comments and white space, upper-cased; '(' for a parenthesis."""
    i, n = 0, len(statement)
    while i < n:
        if statement[i].isspace():
            i += 1
            continue
        end = _comment_end(statement, i)
        if end < 0:
            break
        i = end
    if i >= n:
        return None
    if statement[i] == "(":
        return "("
    m = _WORD.match(statement, i)
    return m.group(0).upper() if m else None


def split_statements(script: str) -> list[str]:
    """Cut a script into its statements, in order, dropping ones that hold only comments."""
    statements = []
    for stretch in _stretches(script):
        if strip_comments(stretch).strip():
            statements.append(stretch.strip())
    return statements


def render(statement: str, variables: Mapping[str, object] | None) -> str:
    """Replace every bound ``$name$`` in one left-to-right pass; unbound ones stay as written."""
    if not variables:
        return statement

    def sub(m: re.Match) -> str:
        value = variables.get(m.group(1))
        return m.group(0) if value is None else str(value)

    return _PLACEHOLDER_RE.sub(sub, statement)


def placeholders(statement: str) -> list[str]:
    return _PLACEHOLDER_RE.findall(statement)


@dataclass
class StepResult:
    step: int
    statement: str
    keyword: str | None
    result: DataFrame | None = None


@dataclass
class JobResult:
    """Outcome of a job: status 0 on success, 1 when a step failed (and which one, and why)."""

    status: int
    steps: list[StepResult] = field(default_factory=list)
    failed_step: int | None = None
    failed_statement: str | None = None
    error: BaseException | None = None

    @property
    def results(self) -> list[DataFrame]:
        return [s.result for s in self.steps if s.result is not None]


class JobFailed(RuntimeError):
    def __init__(self, result: JobResult):
        super().__init__(f"job step {result.failed_step} failed: {result.error}")
        self.result = result


def run_job(
    spark: SparkSession,
    script: str | Sequence[str],
    variables: Mapping[str, object] | None = None,
    *,
    args: Mapping[str, object] | None = None,
    show: bool = False,
    consume: bool = False,
    check: bool = True,
) -> JobResult:
    """Run a job's statements in order on ``spark``, stopping at the first failing one.

    DDL and DML run at once; queries come back as lazy DataFrames in ``JobResult.results``. With
    ``show=True`` the first 20 rows of each query are printed untruncated; with ``consume=True``
    every query is run to its last row, so that one failing on its data fails its step. A failure raises
    :class:`JobFailed` unless ``check=False``, which returns status 1 instead; earlier steps'
    writes stay either way.
    """
    statements = split_statements(script) if isinstance(script, str) else list(script)
    result = JobResult(status=0)
    for step, raw in enumerate(statements, start=1):
        statement = render(raw, variables)
        keyword = leading_keyword(statement)
        try:
            df = spark.sql(statement, args=dict(args)) if args else spark.sql(statement)
            returned = df if keyword in RESULT_KEYWORDS else None
            if show and keyword in SHOWN_KEYWORDS:
                df.show(20, truncate=False)
            if consume and returned is not None:
                returned.write.format("noop").mode("overwrite").save()
        except (PySparkException, Py4JJavaError) as exc:
            result.status = 1
            result.failed_step = step
            result.failed_statement = statement
            result.error = exc
            break
        result.steps.append(StepResult(step, statement, keyword, returned))
    if result.status and check:
        raise JobFailed(result)
    return result


def run_job_file(spark: SparkSession, path: str, variables: Mapping[str, object] | None = None, **kw) -> JobResult:
    """Read a ``.sql`` job file through Spark (any file system Spark reads) and run it."""
    return run_job(spark, read_script(spark, path), variables, **kw)


def read_script(spark: SparkSession, path: str) -> str:
    """The exact text of one script file, read as a whole file through Spark."""
    rows = spark.read.text(path, wholetext=True).collect()
    if len(rows) != 1:
        raise FileNotFoundError(path)
    return rows[0][0]


def statements_of(scripts: Iterable[str]) -> list[list[str]]:
    return [split_statements(s) for s in scripts]
