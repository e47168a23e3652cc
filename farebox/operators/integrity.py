"""Integrity of the transit tables as a data-quality job.

The declared constraints of :mod:`farebox.sources.tables` become row-level
rules: ``primary_key`` (NULL or repeated key), ``not_null``, ``check``
(capacity must be positive), ``length`` (more characters than declared),
``unique`` (a non-NULL value held by several rows; NULLs never clash) and
``foreign_key`` (a non-NULL value with no exactly equal parent value).

Every table is flagged once, rule by rule; the report counts the flags and
the quarantine keeps the first broken rule of each row. Keys and foreign
keys are checked through small sets of *offending values* (values held more
than once; child values missing from the parent), which are found by
aggregating before any join, so a heavily repeated value such as the feed's
group pass never lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.sources.tables import TABLES

RULE_ORDER = ("primary_key", "not_null", "check", "length", "unique", "foreign_key")


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    rule: str

    @property
    def flag(self) -> str:
        return f"_v_{self.rule}_{self.column}"


def rules_of(name: str) -> list[Rule]:
    """The rules of one table, in quarantine order (rule kind, then column order)."""
    t = TABLES[name]
    found: list[Rule] = []
    for c in t.columns:
        if t.primary_key == c.name:
            found.append(Rule(name, c.name, "primary_key"))
        if c.not_null and t.primary_key != c.name:
            found.append(Rule(name, c.name, "not_null"))
        if name == "transport_type" and c.name == "capacity":
            found.append(Rule(name, c.name, "check"))
        if c.length is not None:
            found.append(Rule(name, c.name, "length"))
        if c.name in t.unique:
            found.append(Rule(name, c.name, "unique"))
        if c.references is not None:
            found.append(Rule(name, c.name, "foreign_key"))
    return sorted(found, key=lambda r: RULE_ORDER.index(r.rule))


# Keys over which the rows with one value are dealt.
SPREAD = 16


def _repeated_values(df: DataFrame, col: str) -> DataFrame:
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("_val"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_val")
    )


def _orphan_values(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_val")).distinct()
    parents = parent.select(F.col(parent_col).alias("_val")).where(F.col("_val").isNotNull()).distinct()
    return values.join(parents, "_val", "left_anti")


def _flag_values(df: DataFrame, col: str, values: DataFrame, flag: str) -> DataFrame:
    # Rows with one value, NULL included, are dealt over several keys; the broken values are repeated for each.
    v = values.select(F.col("_val").alias(f"{flag}_val"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_key"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD)).cast("int"))
    same = (F.col(col) == F.col(f"{flag}_val")) & (F.col("_part") == F.col("_key"))
    joined = dealt.join(v.withColumn(flag, F.lit(True)), same, "left").drop("_part", "_key", f"{flag}_val")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _broken_row(r: Rule) -> Column:
    """Whether a row breaks a rule that looks at nothing but the row."""
    c = F.col(r.column)
    if r.rule == "not_null":
        return c.isNull()
    if r.rule == "check":
        return F.coalesce(c <= 0, F.lit(False))
    return F.coalesce(F.char_length(c) > TABLES[r.table].column(r.column).length, F.lit(False))


def flag_rows(name: str, tables: dict[str, DataFrame]) -> tuple[DataFrame, list[Rule]]:
    """The table with one boolean column per rule (true = broken)."""
    t = TABLES[name]
    df = tables[name]
    rules = rules_of(name)
    for r in rules:
        c = F.col(r.column)
        if r.rule == "primary_key":
            df = _flag_values(df, r.column, _repeated_values(tables[name], r.column), r.flag)
            df = df.withColumn(r.flag, F.col(r.flag) | c.isNull())
        elif r.rule == "unique":
            df = _flag_values(df, r.column, _repeated_values(tables[name], r.column), r.flag)
        elif r.rule in ("not_null", "check", "length"):
            df = df.withColumn(r.flag, _broken_row(r))
        elif r.rule == "foreign_key":
            parent, parent_col = t.column(r.column).references
            orphans = _orphan_values(tables[name], r.column, tables[parent], parent_col)
            df = _flag_values(df, r.column, orphans, r.flag)
    return df, rules


def _violations_by_value(r: Rule, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break a key or foreign-key rule, counted from the number of rows per value."""
    c = F.col(r.column)
    sizes = tables[r.table].groupBy(c.alias("_val")).agg(F.count(F.lit(1)).alias("_n"))
    if r.rule == "foreign_key":
        parent, parent_col = TABLES[r.table].column(r.column).references
        parents = tables[parent].select(F.col(parent_col).alias("_val")).distinct()
        return sizes.where(F.col("_val").isNotNull()).join(parents, "_val", "left_anti")
    repeated = F.col("_val").isNotNull() & (F.col("_n") > 1)
    return sizes.where(repeated | F.col("_val").isNull() if r.rule == "primary_key" else repeated)


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, rule, violations) for every rule, zero counts included.

    Rules on single rows are counted in one scan of a table. Rules on keys are
    counted from row numbers per value, so no table is joined row by row.
    """
    parts = []
    for name in tables:
        if name not in TABLES:
            continue
        rules = rules_of(name)
        on_rows = [r for r in rules if r.rule in ("not_null", "check", "length")]
        if on_rows:
            sums = tables[name].agg(*[F.count_if(_broken_row(r)).alias(r.flag) for r in on_rows])
            found = F.explode(F.array(*[
                F.struct(F.lit(r.column).alias("column"), F.lit(r.rule).alias("rule"), F.col(r.flag).alias("violations"))
                for r in on_rows
            ]))
            parts.append(sums.select(F.lit(name).alias("table"), found.alias("_r")).select("table", "_r.*"))
        parts += [
            _violations_by_value(r, tables).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(name).alias("table"), F.lit(r.column).alias("column"), F.lit(r.rule).alias("rule"), "violations")
            for r in rules if r not in on_rows
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with ``_rule`` / ``_column``: the first broken rule, NULL when kept."""
    flagged, rules = flag_rows(name, tables)
    first_rule = None
    first_col = None
    for r in rules:
        cond = F.col(r.flag)
        first_rule = F.when(cond, F.lit(r.rule)) if first_rule is None else first_rule.when(cond, F.lit(r.rule))
        first_col = F.when(cond, F.lit(r.column)) if first_col is None else first_col.when(cond, F.lit(r.column))
    cols = [c.name for c in TABLES[name].columns]
    if first_rule is None:
        return flagged.select(*cols, F.lit(None).cast("string").alias("_rule"), F.lit(None).cast("string").alias("_column"))
    return flagged.select(*cols, first_rule.alias("_rule"), first_col.alias("_column"))


# Reference SQL (DuckDB) for the journey and rider rules of the report, the
# two tables that grow with the data; the test compares these counts.
JOURNEY_RIDER_INTEGRITY_SQL = """
SELECT 'journey' AS "table", 'email' AS "column", 'length' AS rule,
       count(*) FILTER (WHERE length(email) > 128)::BIGINT AS violations FROM journey
UNION ALL
SELECT 'journey', 'email', 'foreign_key',
       count(*) FILTER (WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM rider WHERE email IS NOT NULL))::BIGINT
FROM journey
UNION ALL
SELECT 'journey', 'station_start', 'foreign_key',
       count(*) FILTER (WHERE station_start IS NOT NULL AND station_start NOT IN (SELECT id FROM station))::BIGINT
FROM journey
UNION ALL
SELECT 'journey', 'station_end', 'foreign_key',
       count(*) FILTER (WHERE station_end IS NOT NULL AND station_end NOT IN (SELECT id FROM station))::BIGINT
FROM journey
UNION ALL
SELECT 'rider', 'id', 'primary_key',
       (count(*) FILTER (WHERE id IS NULL) + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM rider
         WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 0))::BIGINT FROM rider
UNION ALL
SELECT 'rider', 'email', 'unique',
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM rider WHERE email IS NOT NULL
         GROUP BY email HAVING count(*) > 1)), 0)::BIGINT
"""
