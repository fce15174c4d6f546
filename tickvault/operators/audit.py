"""Data-quality audits as aggregate expressions.

A check is a set of aggregate expressions over the audited table plus a rule
that turns the aggregated values into ``(name, passed, message)`` and the
observed numbers.  A suite evaluates all of its checks in one pass over the
table, completeness against an expected universe included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Check:
    """One audit rule.

    ``aggregates`` maps a local name to an aggregate over a symbol's rows and
    the function that merges the symbols' values; ``result`` receives the merged
    values (as columns of the one-row result, by local name) and returns the
    output columns, which must include ``passed`` and ``message``.  With
    ``expected`` symbols it also receives those ``missing`` from the table.
    """

    name: str
    aggregates: dict[str, tuple[Column, Callable[[str], Column]]]
    result: Callable[[dict[str, Column]], dict[str, Column]]
    details: tuple[str, ...] = field(default=())
    expected: DataFrame | Sequence[str] | None = None


def row_count(min_rows: int = 1) -> Check:
    def result(v):
        n = v["n"]
        return {
            "passed": n >= F.lit(min_rows),
            "observed": n,
            "message": F.format_string(f"holds %d rows; {min_rows} or more are needed", n),
        }
    return Check("row_count", {"n": (F.count("*"), F.sum)}, result, ("observed",))


def row_count_at_least(expected: int | DataFrame, name: str = "row_count") -> Check:
    """Count is at least an upstream table's count."""
    def result(v):
        n, e = v["n"], _expected_count(expected)
        return {
            "passed": n >= e,
            "observed": n,
            "expected": e,
            "message": F.format_string("holds %d rows; upstream has %d", n, e),
        }
    return Check(name, {"n": (F.count("*"), F.sum)}, result, ("observed", "expected"))


def row_count_matches(expected: int | DataFrame) -> Check:
    """Count equals an upstream table's count (a number or a DataFrame)."""
    def result(v):
        n, e = v["n"], _expected_count(expected)
        return {
            "passed": n == e,
            "observed": n,
            "expected": e,
            "message": F.format_string("holds %d rows; upstream has %d", n, e),
        }
    return Check("row_count_matches", {"n": (F.count("*"), F.sum)}, result, ("observed", "expected"))


def _expected_count(expected: int | DataFrame) -> Column:
    if isinstance(expected, DataFrame):
        return expected.select(F.count(F.lit(1))).scalar()
    return F.lit(int(expected)).cast("long")


def no_nulls(column: str) -> Check:
    """NULLs in ``column``; a NaN is a value, not a NULL."""
    def result(v):
        n = v["nulls"]
        return {
            "passed": n == 0,
            "observed": n,
            "message": F.format_string(f"{column} is null in %d rows", n),
        }
    return Check(f"no_nulls_{column}", {"nulls": (F.count_if(F.col(column).isNull()), F.sum)}, result,
                 ("observed",))


def column_range(column: str, min_value: float, max_value: float) -> Check:
    """Min and max of the non-null values lie in ``[min_value, max_value]``;
    passes when there are none."""
    def result(v):
        lo, hi = v["lo"], v["hi"]
        inside = (lo >= F.lit(min_value)) & (hi <= F.lit(max_value))
        return {
            "passed": F.coalesce(inside, F.lit(True)),
            "observed_min": lo,
            "observed_max": hi,
            "message": F.when(
                lo.isNull(), F.lit(f"{column} has no values")
            ).otherwise(F.format_string(
                f"{column} runs from %.4f to %.4f; {min_value} to {max_value} is allowed", lo, hi)),
        }
    c = F.col(column).cast("double")
    return Check(f"range_{column}", {"lo": (F.min(c), F.min), "hi": (F.max(c), F.max)}, result,
                 ("observed_min", "observed_max"))


def symbols_complete(expected: DataFrame | Sequence[str]) -> Check:
    """Every expected symbol appears somewhere in the table; extras allowed."""
    def result(v):
        missing = v["missing"]
        n = F.size(missing).cast("long")
        return {
            "passed": n == 0,
            "observed": n,
            "missing": missing,
            "message": F.when(n == 0, F.lit("no expected symbol is missing")).otherwise(
                F.concat(F.lit("absent from the table: "), F.array_join(missing, ", "))),
        }
    return Check("symbols_complete", {}, result, ("observed", "missing"), expected)


def _expected_symbols(spark: SparkSession, expected: DataFrame | Sequence[str]) -> DataFrame:
    if isinstance(expected, DataFrame):
        return expected.select(F.col("symbol").alias("_expected")).dropna().distinct()
    return spark.createDataFrame([(s,) for s in expected], "_expected string")


def run_checks(table: DataFrame, checks: Sequence[Check], details: Sequence[str] = ()) -> DataFrame:
    """Evaluate the checks in one pass over the table; one report row per check, in order.

    The table is aggregated per symbol and these few rows once more, beside the expected symbols,
    so completeness needs no second pass. Columns: ``name, passed, message`` and then any
    requested ``details`` (observed values) that the checks provide.
    """
    partial, total = [F.count("*").alias("_rows")], []
    for i, check in enumerate(checks):
        for local, (aggregate, merge) in check.aggregates.items():
            partial.append(aggregate.alias(f"_c{i}_{local}"))
            merged = merge(f"_c{i}_{local}")
            total.append((F.coalesce(merged, F.lit(0)) if merge is F.sum else merged).alias(f"_c{i}_{local}"))
        if check.expected is not None:
            absent = F.when(F.col("_rows").isNull(), F.col("_expected"))
            total.append(F.sort_array(F.collect_set(absent)).alias(f"_c{i}_missing"))
    per_symbol = table.groupBy("symbol").agg(*partial)
    for expected in [c.expected for c in checks if c.expected is not None][:1]:
        wanted = _expected_symbols(table.sparkSession, expected)
        per_symbol = per_symbol.join(wanted, F.col("symbol") == F.col("_expected"), "full_outer")
    one_row = per_symbol.agg(*total)
    rows = []
    for i, check in enumerate(checks):
        names = [*check.aggregates, *(["missing"] if check.expected is not None else [])]
        out = check.result({local: F.col(f"_c{i}_{local}") for local in names})
        fields = [F.lit(check.name).alias("name"), out["passed"].alias("passed"),
                  out["message"].alias("message")]
        for d in details:
            fields.append(_detail(out, d).alias(d))
        rows.append(F.struct(*fields))
    return one_row.select(F.inline(F.array(*rows)))


_DETAIL_TYPES = {
    "observed": "bigint", "expected": "bigint", "observed_min": "double",
    "observed_max": "double", "missing": "array<string>",
}


def _detail(out: dict[str, Column], name: str) -> Column:
    if name in out:
        return out[name].cast(_DETAIL_TYPES.get(name, "string"))
    return F.lit(None).cast(_DETAIL_TYPES.get(name, "string"))


def run_check(table: DataFrame, check: Check) -> DataFrame:
    """One check with its own observed columns."""
    return run_checks(table, [check], details=check.details).select(
        "name", "passed", *check.details, "message")


# Suites -------------------------------------------------------------------------

CLOSE_BOUNDS = (0.01, 1_000_000.0)
RSI_BOUNDS = (0.0, 100.0)
STRENGTH_BOUNDS = (-1.0, 1.0)


def silver_checks(expected_symbols, close_bounds=CLOSE_BOUNDS) -> list[Check]:
    return [
        row_count(1),
        symbols_complete(expected_symbols),
        no_nulls("symbol"),
        no_nulls("date"),
        no_nulls("close"),
        column_range("close", *close_bounds),
    ]


def gold_checks(silver_count: int | DataFrame, expected_symbols,
                sma_bounds=CLOSE_BOUNDS) -> list[Check]:
    return [
        row_count_matches(silver_count),
        symbols_complete(expected_symbols),
        column_range("rsi_14", *RSI_BOUNDS),
        column_range("sma_20", *sma_bounds),
    ]


def signals_checks(gold_count: int | DataFrame, expected_symbols) -> list[Check]:
    return [
        row_count_at_least(gold_count),
        symbols_complete(expected_symbols),
        column_range("signal_strength", *STRENGTH_BOUNDS),
    ]


def audit_silver(silver: DataFrame, expected_symbols, close_bounds=CLOSE_BOUNDS) -> DataFrame:
    return run_checks(silver, silver_checks(expected_symbols, close_bounds))


def audit_gold(gold: DataFrame, silver_count, expected_symbols) -> DataFrame:
    return run_checks(gold, gold_checks(silver_count, expected_symbols))


def audit_signals(signals: DataFrame, gold_count, expected_symbols) -> DataFrame:
    return run_checks(signals, signals_checks(gold_count, expected_symbols))


def failures(report_rows) -> list:
    return [r for r in report_rows if not r["passed"]]
