"""Data-quality checks: contracts, rules, references, panel continuity, null patterns, freshness.

Checks that need keys pre-aggregate before joining (child rows are counted per
key first), so a parent with a large share of the children does not create a
hot join partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.missing import missing_flags, nan_to_null
from riskforge.functions.ratios import exact_sum
from riskforge.operators.common import attach_total, parameter_table, qcol, unpivot
from riskforge.operators.profile import column_stats


def check_contract(df: DataFrame, contract: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Compare columns with a contract of (column, type, required) rows.

    ``issue`` is missing, extra (allowed), type, nulls (a required column with
    missing values) or ok.
    """
    spark = df.sparkSession
    expected = parameter_table(
        spark, [(c, t, bool(r), i) for i, (c, t, r) in enumerate(contract)], "column_name string, expected_type string, required boolean, ord int"
    )
    actual = column_stats(df).select("column_name", F.col("dtype").alias("actual_type"), "null_count", "position")
    j = expected.join(actual, "column_name", "full")
    issue = (
        F.when(F.col("actual_type").isNull(), "missing")
        .when(F.col("expected_type").isNull(), "extra")
        .when(F.col("expected_type") != F.col("actual_type"), "type")
        .when(F.col("required") & (F.col("null_count") > 0), "nulls")
        .otherwise("ok")
    )
    return j.orderBy(F.coalesce("ord", F.lit(10_000) + F.col("position"))).select(
        "column_name", "expected_type", "actual_type", issue.alias("issue"), "null_count"
    )


@dataclass(frozen=True)
class Rule:
    """A data-quality rule on one table.

    kind 'predicate': ``predicate`` must be true (false or null fails).
    kind 'unique': the values of ``column`` must not repeat; every row of a
    repeated value fails.
    """

    rule_id: str
    table: str
    kind: str
    column: str | None = None
    predicate: Column | None = None


def not_null(rule_id: str, table: str, column: str) -> Rule:
    return Rule(rule_id, table, "predicate", column, qcol(column).isNotNull())


def unique(rule_id: str, table: str, column: str) -> Rule:
    return Rule(rule_id, table, "unique", column)


def allowed(rule_id: str, table: str, column: str, values: Sequence[str]) -> Rule:
    return Rule(rule_id, table, "predicate", column, qcol(column).isin(*values))


def at_least(rule_id: str, table: str, column: str, low: float) -> Rule:
    return Rule(rule_id, table, "predicate", column, nan_to_null(qcol(column)) >= low)


def check(rule_id: str, table: str, predicate: Column) -> Rule:
    return Rule(rule_id, table, "predicate", None, predicate)


def _fails(rule: Rule) -> Column:
    return ~F.coalesce(rule.predicate, F.lit(False))


def rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows of one table that fail ``rules``, as (rule_id, table_name, row as JSON), one for each rule failed.

    All predicates are tested in one scan; each rule on unique values adds a join of its own.
    """
    row = F.to_json(F.struct(*[qcol(x) for x in df.columns]), {"ignoreNullFields": "false"}).alias("row")
    found = []
    predicates = [r for r in rules if r.kind != "unique"]
    if predicates:
        failed = F.array_compact(F.array(*[F.when(_fails(r), F.lit(r.rule_id)) for r in predicates]))
        found.append(df.select(F.explode(failed).alias("rule_id"), F.lit(predicates[0].table).alias("table_name"), row))
    for rule in (r for r in rules if r.kind == "unique"):
        c = qcol(rule.column)
        repeated = df.groupBy(c.alias("__v")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__v")
        failing = df.join(repeated, c.eqNullSafe(F.col("__v")), "left_semi")
        found.append(failing.select(F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.table).alias("table_name"), row))
    return reduce(DataFrame.unionByName, found)


def rule_summary(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row for each of the ``rules`` of one table: rule_id, table_name, checked, failed, passed.

    One aggregate counts the failures of all predicates; each rule on unique values has one of its own.
    """
    counts = []
    predicates = [r for r in rules if r.kind != "unique"]
    if predicates:
        totals = df.agg(F.count(F.lit(1)).alias("checked"), *[F.count_if(_fails(r)).alias(f"f{i}") for i, r in enumerate(predicates)])
        rows = [[F.lit(r.rule_id), F.lit(r.table), F.col("checked"), F.col(f"f{i}")] for i, r in enumerate(predicates)]
        counts.append(unpivot(totals, rows, ["rule_id", "table_name", "checked", "failed"]))
    for rule in (r for r in rules if r.kind == "unique"):
        per_value = df.groupBy(qcol(rule.column)).agg(F.count(F.lit(1)).alias("n"))
        counts.append(
            per_value.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked"),
                F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("failed"),
            ).select(F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.table).alias("table_name"), "checked", "failed")
        )
    return reduce(DataFrame.unionByName, counts).withColumn("passed", F.col("failed") == 0)


def check_references(child: DataFrame, fk: str, parent: DataFrame, pk: str | None = None) -> DataFrame:
    """Orphan child rows and keys, childless parents and null keys for one relation.

    Both sides are first counted per key (partial aggregation absorbs a parent
    that owns a large share of the children), then one full outer join on the
    key and one aggregate give all four measures.  Null keys never match.
    """
    pk = pk or fk
    kids = child.groupBy(qcol(fk).alias("k")).agg(F.count(F.lit(1)).alias("child_n"))
    parents = parent.groupBy(qcol(pk).alias("k")).agg(F.count(F.lit(1)).alias("parent_n"))
    j = kids.join(parents, kids["k"] == parents["k"], "full").select(
        F.coalesce(kids["k"], parents["k"]).alias("k"), "child_n", "parent_n"
    )
    orphan = F.col("k").isNotNull() & F.col("child_n").isNotNull() & F.col("parent_n").isNull()
    return j.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("child_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("child_n").isNull(), F.col("parent_n"))), F.lit(0)).cast("bigint").alias("childless_parents"),
        F.coalesce(
            F.sum(F.when(F.col("k").isNull() & F.col("child_n").isNotNull(), F.col("child_n"))), F.lit(0)
        ).cast("bigint").alias("null_fk_rows"),
    )


def month_continuity(panel: DataFrame, entity: str, month: str = "months_balance") -> DataFrame:
    """Per entity: distinct months, first and last, missing months, gap runs, repeats, null months.

    A gap run starts at each present month whose next month is absent (except
    the last).  Rows are counted per month first, so the window that looks for
    the next month holds one row a month, however many rows an entity has.
    """
    cells = panel.groupBy(qcol(entity).alias("entity_id"), qcol(month).alias("m")).agg(F.count(F.lit(1)).alias("n"))
    following = F.lead("m").over(Window.partitionBy("entity_id").orderBy("m"))
    flagged = cells.withColumn("has_next", following == F.col("m") + 1)
    agg = flagged.groupBy("entity_id").agg(
        F.count("m").alias("months"),
        F.min("m").alias("first_month"),
        F.max("m").alias("last_month"),
        F.coalesce(F.sum(F.when(F.col("m").isNotNull(), F.col("n"))), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("m").isNull(), F.col("n"))), F.lit(0)).alias("null_month_rows"),
        F.count_if(F.col("m").isNotNull() & ~F.coalesce("has_next", F.lit(False))).alias("_ends"),
    )
    return agg.select(
        F.col("entity_id").cast("bigint"),
        F.col("months").cast("bigint"),
        F.col("first_month").cast("bigint"),
        F.col("last_month").cast("bigint"),
        (F.col("last_month") - F.col("first_month") + 1 - F.col("months")).cast("bigint").alias("missing_months"),
        # Every run of present months ends once; all but the last end are followed by a gap.
        F.greatest(F.col("_ends") - 1, F.lit(0)).cast("bigint").alias("gaps"),
        (F.col("_rows") - F.col("months")).cast("bigint").alias("repeated_rows"),
        F.col("null_month_rows").cast("bigint"),
    )


def null_patterns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct combinations of missing columns, with counts and shares of all rows.

    Without ``cols``, every column with at least one missing value is used
    (found with one aggregate; its result has one row per column).
    """
    flags = missing_flags(df)
    if cols is None:
        stats = column_stats(df).where("null_count > 0").orderBy("position").select("column_name").collect()
        cols = [r["column_name"] for r in stats]
    pattern = F.concat_ws(",", *[F.when(flags[c], F.lit(c)) for c in cols]) if cols else F.lit("")
    count = sum((flags[c].cast("int") for c in cols), F.lit(0)) if cols else F.lit(0)
    agg = df.groupBy(pattern.alias("pattern"), count.cast("int").alias("missing_columns")).agg(F.count(F.lit(1)).alias("rows"))
    total = agg.agg(F.sum("rows").alias("__total"))
    return attach_total(agg, total).select(
        "pattern", "missing_columns", "rows", (F.col("rows") * 100.0 / F.col("__total")).alias("pct")
    )


def freshness(dates: Column, df: DataFrame, as_of: str, max_age_days: int) -> DataFrame:
    """Newest parsable record date, its age at ``as_of`` and whether it is within ``max_age_days``."""
    newest = df.agg(F.max(dates).alias("newest_date"))
    age = F.datediff(F.to_date(F.lit(as_of)), F.col("newest_date"))
    return newest.select(
        "newest_date",
        age.cast("int").alias("age_days"),
        F.coalesce(age <= max_age_days, F.lit(False)).alias("fresh"),
    )


def duplicate_impact(df: DataFrame, by: str, measure: str) -> DataFrame:
    """A measure before and after removing exact duplicate rows, per group and overall."""
    distinct_rows = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    m = nan_to_null(qcol(measure))
    g = qcol(by)
    agg = distinct_rows.groupingSets([[g], []], g).agg(
        F.grouping_id().alias("gid"),
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        exact_sum(m * F.col("__n")).alias("amount_total"),
        exact_sum(m).alias("amount_dedup"),
    )
    return agg.select(
        F.when(F.col("gid") == 1, "all").otherwise(F.lit(by)).alias("scope"),
        g.alias(by),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "amount_total",
        "amount_dedup",
        (F.col("amount_total") - F.col("amount_dedup")).alias("amount_inflation"),
    )


def null_cells(df: DataFrame) -> DataFrame:
    """Rows and total missing cells (null, or NaN in float columns) over all columns, in one pass."""
    flags = missing_flags(df).values()
    total = sum((F.count_if(f) for f in flags), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("rows"), total.cast("bigint").alias("null_cells"))


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows beyond the first among exact copies (null equal to null)."""
    groups = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows beyond the first per key value (null equal to null)."""
    groups = df.groupBy(*[qcol(c) for c in keys]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("key_duplicates"))
