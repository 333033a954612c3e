"""Declarative data-quality rules evaluated as Spark aggregates.

A ruleset is a list of rule objects.  ``evaluate`` compiles every single-table
metric of a ruleset into ONE aggregation over the table (its reference table
for row-count matching rides in the same scan through a tagged union), each
primary-key rule into a distinct count of that column alone, and each referential-integrity rule into a join of two pre-aggregated key sets.
The scan count therefore does not grow with the number of rules.

Semantics:

* a metric is a share of rows (completeness, bounds, references), a count
  (row and column counts), a ratio (row-count match) or the distinct share
  of a key (primary key);
* NULL fails every bound and never matches a parent key;
* an empty table passes the rules about its rows and keys; row counts, their match (0/0)
  and references have nothing to show and fail;
* results are advisory: evaluating never raises on a failed rule.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.joins import salted_join

RESULT_COLUMNS = ["position", "rule", "column_name", "metric", "passed"]


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _lit(value: object) -> Column:
    """A literal; datetimes become zone-free timestamps to match the columns."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


@dataclass(frozen=True)
class Rule:
    """Base class; ``position`` orders results and keeps repeated rules apart."""

    position: int

    column: str | None = field(default=None, kw_only=True)

    def text(self) -> str:
        raise NotImplementedError

    @property
    def row_level(self) -> bool:
        return False


@dataclass(frozen=True)
class ColumnCount(Rule):
    expected: int = 0

    def text(self) -> str:
        return f"ColumnCount = {self.expected}"


@dataclass(frozen=True)
class RowCount(Rule):
    greater_than: int = 0

    def text(self) -> str:
        return f"RowCount > {self.greater_than}"


@dataclass(frozen=True)
class RowCountMatch(Rule):
    """Rows of the table divided by rows of a reference table equals ``ratio``."""

    reference: str = ""
    ratio: float = 1.0

    def text(self) -> str:
        return f'RowCountMatch "{self.reference}" = {self.ratio}'


@dataclass(frozen=True)
class IsPrimaryKey(Rule):
    def text(self) -> str:
        return f'IsPrimaryKey "{self.column}"'


@dataclass(frozen=True)
class RowRule(Rule):
    """A rule every row must satisfy; the metric is the share that does."""

    @property
    def row_level(self) -> bool:
        return True

    def row_ok(self) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class IsComplete(RowRule):
    """No NULLs; an empty string counts as present."""

    def text(self) -> str:
        return f'IsComplete "{self.column}"'

    def row_ok(self) -> Column:
        return _c(self.column).isNotNull()


@dataclass(frozen=True)
class AtLeast(RowRule):
    bound: object = 0

    def text(self) -> str:
        return f'ColumnValues "{self.column}" >= {self.bound}'

    def row_ok(self) -> Column:
        return F.coalesce(_c(self.column) >= _lit(self.bound), F.lit(False))


@dataclass(frozen=True)
class AtMost(RowRule):
    bound: object = 0

    def text(self) -> str:
        return f'ColumnValues "{self.column}" <= {self.bound}'

    def row_ok(self) -> Column:
        return F.coalesce(_c(self.column) <= _lit(self.bound), F.lit(False))


@dataclass(frozen=True)
class Between(RowRule):
    """Strictly between both bounds (a 0-to-13 month range admits 1 to 12)."""

    low: object = 0
    high: object = 0

    def text(self) -> str:
        return f'ColumnValues "{self.column}" between {self.low} and {self.high}'

    def row_ok(self) -> Column:
        c = _c(self.column)
        return F.coalesce((c > _lit(self.low)) & (c < _lit(self.high)), F.lit(False))


@dataclass(frozen=True)
class ReferentialIntegrity(RowRule):
    """At least ``threshold`` of rows have a value found in ``parent.parent_column``."""

    parent: str = ""
    parent_column: str = ""
    threshold: float = 0.9

    def text(self) -> str:
        return (f'ReferentialIntegrity "{self.column}" '
                f'"{self.parent}.{self.parent_column}" >= {self.threshold}')

    @property
    def flag(self) -> str:
        return f"_ref_ok_{self.position}"

    def row_ok(self) -> Column:
        return F.coalesce(F.col(self.flag), F.lit(False))


@dataclass(frozen=True)
class Ruleset:
    name: str
    rules: tuple[Rule, ...]


def reference_match_counts(child: DataFrame, column: str, parent: DataFrame,
                           parent_column: str) -> DataFrame:
    """One row (rows, matched): child rows, and those whose value is a parent key.

    The child is first reduced to one row per distinct value with a map-side
    combined count, so a value that holds a large share of the rows is one
    row per task before the shuffle; the parent is reduced to distinct keys.
    The join then runs between two key sets, never between raw rows.
    """
    counts = child.groupBy(_c(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = (parent.select(_c(parent_column).alias("_k")).where(F.col("_k").isNotNull())
            .distinct().withColumn("_hit", F.lit(True)))
    joined = counts.join(keys, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("bigint").alias("matched"))


def with_reference_flags(df: DataFrame, rules: tuple[Rule, ...] | list[Rule],
                         tables: dict[str, DataFrame]) -> DataFrame:
    """Add a boolean flag per referential rule: the row's value is a parent key.

    A left join against the parent's distinct keys, in which the rows of a frequent
    child value, or of NULL, are dealt over several tasks (``tierline.operators.joins``).
    """
    for rule in rules:
        if isinstance(rule, ReferentialIntegrity):
            keys = (tables[rule.parent].select(_c(rule.parent_column).alias(rule.flag + "_k"))
                    .where(F.col(rule.flag + "_k").isNotNull()).distinct()
                    .withColumn(rule.flag, F.lit(True)))
            df = salted_join(df, keys, rule.column, rule.flag + "_k", "left").drop(rule.flag + "_k")
    return df


def evaluate(ruleset: Ruleset, table: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate a ruleset; returns (position, rule, column_name, metric, passed).

    ``tables`` resolves the reference and parent tables that rules name.
    """
    rules = ruleset.rules
    present = set(table.columns)
    side = F.col("_side") == 0
    tagged = table.withColumn("_side", F.lit(0))
    match_rules = [r for r in rules if isinstance(r, RowCountMatch)]
    for i, rule in enumerate(match_rules):
        ref = tables[rule.reference].select(F.lit(i + 1).alias("_side"))
        tagged = tagged.unionByName(ref, allowMissingColumns=True)

    distinct = []
    aggs = [F.count_if(side).alias("rows")]
    for i, rule in enumerate(match_rules):
        aggs.append(F.count_if(F.col("_side") == i + 1).alias(f"ref_{rule.position}"))
    for rule in rules:
        if rule.column is not None and rule.column not in present:
            continue
        if isinstance(rule, IsPrimaryKey):
            distinct.append(table.agg(F.count_distinct(_c(rule.column)).alias(f"distinct_{rule.position}")))
            aggs.append(F.count_if(side & _c(rule.column).isNull()).alias(f"nulls_{rule.position}"))
        elif rule.row_level and not isinstance(rule, ReferentialIntegrity):
            aggs.append(F.count_if(side & rule.row_ok()).alias(f"ok_{rule.position}"))
    stats = tagged.agg(*aggs)
    # Distinct keys are counted apart: their shuffle then carries the key alone.
    for count in distinct:
        stats = stats.unionByName(count, allowMissingColumns=True)
    if distinct:
        stats = stats.agg(*[F.max(name).alias(name) for name in stats.columns])

    rows = F.col("rows")
    results = []
    for rule in rules:
        if isinstance(rule, ReferentialIntegrity):
            continue
        missing = rule.column is not None and rule.column not in present
        results.append(_result(rule, rows, len(table.columns), missing))
    out = stats.select(F.inline(F.array(*results))) if results else None

    for rule in rules:
        if not isinstance(rule, ReferentialIntegrity):
            continue
        if rule.column not in present:
            part = table.sparkSession.range(1).select(
                F.lit(rule.position).alias("position"), F.lit(rule.text()).alias("rule"),
                F.lit(rule.column).alias("column_name"), F.lit(None).cast("double").alias("metric"),
                F.lit(False).alias("passed"))
        else:
            counts = reference_match_counts(table, rule.column, tables[rule.parent], rule.parent_column)
            ratio = F.try_divide(F.col("matched").cast("double"), F.col("rows").cast("double"))
            part = counts.select(
                F.lit(rule.position).alias("position"), F.lit(rule.text()).alias("rule"),
                F.lit(rule.column).alias("column_name"), ratio.alias("metric"),
                F.coalesce(ratio >= rule.threshold, F.lit(False)))
            part = part.toDF(*RESULT_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out.select(*RESULT_COLUMNS)


def evaluate_by(ruleset: Ruleset, table: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Evaluate a ruleset for every group of rows: ``keys`` and the columns of ``evaluate``.

    ``columns`` are those of the table that the rules are about. ``_row`` tells rows from
    groups without any (one row whose ``_row`` is false). The reference of a row-count
    match is the group itself, and references are flags of the rows (``with_reference_flags``).
    All rules are one aggregate; a bound may be a column.
    """
    row, aggs = F.col("_row"), [F.count_if("_row").alias("rows")]
    for rule in ruleset.rules:
        if isinstance(rule, RowCountMatch):
            aggs.append(F.count_if("_row").alias(f"ref_{rule.position}"))
        elif isinstance(rule, IsPrimaryKey):
            aggs.append(F.count_distinct(F.when(row, _c(rule.column))).alias(f"distinct_{rule.position}"))
            aggs.append(F.count_if(row & _c(rule.column).isNull()).alias(f"nulls_{rule.position}"))
        elif rule.row_level:
            aggs.append(F.count_if(row & rule.row_ok()).alias(f"ok_{rule.position}"))
    results = [_result(rule, F.col("rows"), len(columns), rule.column is not None and rule.column not in columns) for rule in ruleset.rules]
    return table.groupBy(*keys).agg(*aggs).select(*keys, F.inline(F.array(*results)))


def _result(rule: Rule, rows: Column, n_columns: int, missing: bool) -> Column:
    """A rule's position, text, column, metric and verdict from the figures of an aggregate."""
    metric, passed = _metric(rule, rows, n_columns, missing)
    of_rows = isinstance(rule, IsPrimaryKey) or rule.row_level and not isinstance(rule, ReferentialIntegrity)
    passed = (F.when(F.lit(missing), F.lit(False)).when((rows == 0) & F.lit(of_rows), F.lit(True))
              .otherwise(F.coalesce(passed, F.lit(False))))
    return F.struct(F.lit(rule.position).alias("position"), F.lit(rule.text()).alias("rule"),
                    F.lit(rule.column).cast("string").alias("column_name"), metric.cast("double").alias("metric"), passed.alias("passed"))


def _metric(rule: Rule, rows: Column, n_columns: int, missing: bool) -> tuple[Column, Column]:
    if missing:
        return F.lit(None).cast("double"), F.lit(False)
    def share(name: str) -> Column:
        return F.try_divide(F.col(name).cast("double"), rows.cast("double"))

    if isinstance(rule, ColumnCount):
        m = F.lit(float(n_columns))
        return m, m == float(rule.expected)
    if isinstance(rule, RowCount):
        return rows.cast("double"), rows > rule.greater_than
    if isinstance(rule, RowCountMatch):
        m = F.try_divide(rows.cast("double"), F.col(f"ref_{rule.position}").cast("double"))
        return m, m == rule.ratio
    if isinstance(rule, IsPrimaryKey):
        m = share(f"distinct_{rule.position}")
        return m, (F.col(f"nulls_{rule.position}") == 0) & (m == 1.0)
    m = share(f"ok_{rule.position}")
    return m, m >= (rule.threshold if isinstance(rule, ReferentialIntegrity) else 1.0)


def failing_rows(ruleset: Ruleset, table: DataFrame, tables: dict[str, DataFrame],
                 keep: list[str]) -> DataFrame:
    """Rows that break at least one row-level rule, with the positions they break.

    Narrow (no shuffle) except for the parent-key join of referential rules.
    Repeated rows appear as often as they occur.
    """
    row_rules = [r for r in ruleset.rules if r.row_level]
    flagged = with_reference_flags(table, row_rules, tables)
    failed = F.filter(F.array(*[F.when(~r.row_ok(), F.lit(r.position)) for r in row_rules]),
                      lambda x: x.isNotNull())
    return (flagged.select(*[_c(c) for c in keep], failed.alias("failed_positions"))
            .where(F.size("failed_positions") > 0))


def as_of_timestamp(value: str) -> dt.datetime:
    """Parse an ``as_of`` setting such as '2026-01-01 00:00:00'."""
    return dt.datetime.fromisoformat(value)
