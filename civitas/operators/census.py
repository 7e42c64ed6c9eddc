"""Population-register operators: cleaning, totals, subtotals, pivots, shares.

All totals are hash aggregations with partial aggregation, so a hot district
or neighbourhood is pre-summed in every task before the shuffle.  Subtotals
joined back onto rows use an equi-join that adaptive execution turns into a
broadcast when the subtotal table is small, and into a skew-split sort-merge
join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civitas.functions.text import trim_spaces

# The four head-count columns of the register.
MEASURES = ("ESPANOLESHOMBRES", "ESPANOLESMUJERES", "EXTRANJEROSHOMBRES", "EXTRANJEROSMUJERES")
FOREIGN_MEASURES = ("EXTRANJEROSHOMBRES", "EXTRANJEROSMUJERES")
DISTRICT = "DESC_DISTRITO"
BARRIO = "DESC_BARRIO"
NAME_COLUMNS = (DISTRICT, BARRIO)
# The ten register columns, in register order, with their types.
CENSUS_COLUMNS = (
    ("COD_DISTRITO", "int"), ("DESC_DISTRITO", "string"), ("COD_BARRIO", "int"),
    ("DESC_BARRIO", "string"), ("COD_SECCION", "bigint"), ("COD_EDAD_INT", "int"),
    ("ESPANOLESHOMBRES", "int"), ("ESPANOLESMUJERES", "int"), ("EXTRANJEROSHOMBRES", "int"),
    ("EXTRANJEROSMUJERES", "int"),
)
CENSUS_NAMES = tuple(name for name, _ in CENSUS_COLUMNS)
# The three districts of the women-by-age contingency table, as column order.
PIVOT_DISTRICTS = ("BARAJAS", "CENTRO", "RETIRO")
# Order in which the three shares are appended.
SHARE_ORDER = ("CENTRO", "BARAJAS", "RETIRO")


def census_schema_ddl() -> str:
    return ", ".join(f"{n} {t.upper()}" for n, t in CENSUS_COLUMNS)


def trim_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim U+0020 spaces from string columns, keeping names and order.

    Without ``cols`` every ``StringType`` column of the schema is trimmed;
    with ``cols`` only those (matched case-insensitively, as Spark resolves
    names).
    """
    if cols is None:
        targets = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    else:
        wanted = {c.lower() for c in cols}
        targets = [f.name for f in df.schema.fields if f.name.lower() in wanted]
    return df.withColumns({c: trim_spaces(c) for c in targets})


def trimmed_names(df: DataFrame) -> DataFrame:
    """The register with district and neighbourhood names trimmed."""
    return trim_strings(df, NAME_COLUMNS)


def nonnull_sum(cols: Sequence[str]) -> Column:
    """Per-row sum of the non-NULL values of ``cols`` (0 when all are NULL)."""
    return sum((F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in cols), F.lit(0).cast("bigint"))


def residents(cols: Sequence[str] = MEASURES) -> Column:
    """Aggregate: all non-NULL head counts of the group's rows, 0 if none."""
    return F.sum(nonnull_sum(cols))


def summed_or_null(cols: Sequence[str]) -> Column:
    """Aggregate: the sum of the non-NULL values of ``cols`` over the group,
    NULL when the group has no non-NULL value in any of them."""
    any_value = sum((F.count(F.col(c)) for c in cols), F.lit(0))
    return F.when(any_value > 0, F.sum(nonnull_sum(cols)))


def total_name(measure: str) -> str:
    return f"total_{measure.lower()}"


def measure_totals(measures: Sequence[str] = MEASURES) -> list[Column]:
    """``total_<measure>`` sums; NULL when every value is NULL."""
    return [F.sum(F.col(m).cast("bigint")).alias(total_name(m)) for m in measures]


def population_totals(df: DataFrame, keys: Sequence[str] = NAME_COLUMNS,
                      measures: Sequence[str] = MEASURES) -> DataFrame:
    """The four head-count totals per key group."""
    return df.groupBy(*keys).agg(*measure_totals(measures))


def sum_by(df: DataFrame, keys: Sequence[str], measure: str, out: str | None = None) -> DataFrame:
    """One subtotal of ``measure`` per key group."""
    return df.groupBy(*keys).agg(F.sum(F.col(measure).cast("bigint")).alias(out or total_name(measure)))


def join_group_total(df: DataFrame, keys: Sequence[str], measure: str, out: str | None = None,
                     on: Sequence[str] | None = None, suffix: str = "_group") -> DataFrame:
    """Join each row to the subtotal of its ``keys`` group.

    With ``on`` left out the join matches on all ``keys`` with NULL equal to
    NULL, so every row finds exactly its own group.  With ``on`` a subset of
    the keys, the join uses plain equality on that subset: a row pairs with
    the subtotal of every group sharing those values, rows with a NULL value
    find none, and the subtotal's remaining keys come back with ``suffix``.
    """
    out = out or total_name(measure)
    totals = sum_by(df, keys, measure, out)
    if on is None:
        renamed = totals.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], out)
        cond = None
        for i, k in enumerate(keys):
            part = df[k].eqNullSafe(renamed[f"__k{i}"])
            cond = part if cond is None else cond & part
        return df.join(renamed, cond, "inner").select(*df.columns, out)
    rest = [k for k in keys if k not in on]
    renamed = totals.select(*[F.col(k).alias(f"__on{i}") for i, k in enumerate(on)],
                            *[F.col(k).alias(k + suffix) for k in rest], out)
    cond = None
    for i, k in enumerate(on):
        part = df[k] == renamed[f"__on{i}"]
        cond = part if cond is None else cond & part
    return df.join(renamed, cond, "inner").select(*df.columns, *[k + suffix for k in rest], out)


def with_group_total(df: DataFrame, keys: Sequence[str], measure: str, out: str | None = None,
                     method: str = "join") -> DataFrame:
    """Put the subtotal of each row's ``keys`` group on the row; row count kept.

    ``method="join"`` sums with partial aggregation and joins the totals back
    (NULL keys matching NULL).  It is the default because a window partition
    sends a whole group to one task, which a hot group turns into a straggler.
    ``method="window"`` is the plain ``sum().over(partitionBy(keys))`` form,
    fine when every group is known to be small.
    """
    out = out or total_name(measure)
    if method == "window":
        return df.withColumn(out, F.sum(F.col(measure).cast("bigint")).over(Window.partitionBy(*keys)))
    if method != "join":
        raise ValueError(f"unknown method {method!r}")
    return join_group_total(df, keys, measure, out)


def distinct_columns(df: DataFrame) -> DataFrame:
    """``df`` with a numbered suffix on column names that repeat an earlier
    one but for letter case."""
    taken: set[str] = set()
    names = []
    for column in df.columns:
        name, number = column, 1
        while name.lower() in taken:
            number += 1
            name = f"{column}_{number}"
        taken.add(name.lower())
        names.append(name)
    return df.toDF(*names)


def pivot_sum(df: DataFrame, row: str, col: str, measure: str,
              values: Sequence[str] | None = None) -> DataFrame:
    """Contingency table: one row per ``row`` value, one column per ``col``
    value, holding the sum of ``measure`` (NULL for a missing cell).

    Passing ``values`` fixes the columns, skips the extra job that discovers
    them, and makes a value absent from the data an all-NULL column.
    """
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(col, list(values)) if values is not None else grouped.pivot(col)
    return pivoted.agg(F.sum(F.col(measure).cast("bigint")))


def rounded_percent(part: Column, total: Column, scale: int = 2) -> Column:
    """100 * part / total rounded half up to ``scale`` decimals, computed on
    integers so the exact quotient is rounded (no binary-fraction error).
    NULL when either is NULL or the total is 0."""
    factor = 10 ** scale
    num = part.cast("bigint") * F.lit(100 * factor)
    den = total.cast("bigint")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    a, b = F.abs(num), F.abs(den)
    x, y = a * 2 + b, b * 2
    # Exact integer floor(x / y): x - pmod(x, y) is a multiple of y.
    rounded = ((x - F.pmod(x, y)) / y).cast("bigint")
    return F.when(den != 0, sign * rounded / F.lit(float(factor)))


def with_row_shares(df: DataFrame, cols: Sequence[str] = SHARE_ORDER, prefix: str = "MUJERES_",
                    scale: int = 2) -> DataFrame:
    """Append each column's percentage of the row total of ``cols``.

    The total is a plain sum, so one NULL cell makes every share NULL, as
    does a zero total.  No helper column is added.
    """
    total = None
    for c in sorted(cols):
        total = F.col(c) if total is None else total + F.col(c)
    return df.withColumns({f"{prefix}{c}": rounded_percent(F.col(c), total, scale) for c in cols})
