"""Checks of a register delivery, what its stored forms take on disk, and a
table of it that is safe to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import trim_spaces
from civitas.operators import census as C
from civitas.operators.disclosure import protect_counts
from civitas.operators.layout import cached
from civitas.plans.census_load import export_partitioned_csv, export_partitioned_parquet
from civitas.session import run_folder
from civitas.sources.files import stage
from civitas.sources.tables import read_table


def quality_checks(census: DataFrame) -> DataFrame:
    """One row per check with the number of cases ``found``."""
    missing_name = F.lit(False)
    for name in C.NAME_COLUMNS:
        missing_name = missing_name | (F.coalesce(trim_spaces(name), F.lit("")) == "")
    missing_count, negative = F.lit(False), F.lit(False)
    for measure in C.MEASURES:
        missing_count = missing_count | F.col(measure).isNull()
        negative = negative | (F.col(measure) < 0)
    age = F.col("COD_EDAD_INT")
    rows = census.agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing_name).alias("missing_name"),
                      F.count_if(age.isNull()).alias("missing_age"), F.count_if(missing_count).alias("missing_count"),
                      F.count_if(negative | ~age.between(0, 100)).alias("impossible_value"))
    copies = (census.groupBy(*C.CENSUS_NAMES).agg((F.count(F.lit(1)) - 1).alias("more"))
              .agg(F.coalesce(F.sum("more"), F.lit(0)).alias("repeated_rows")))

    def contradictory(keys: list[str], values: list[str], name: str) -> DataFrame:
        held = F.struct(*values)
        groups = census.dropna(subset=keys).groupBy(*keys).agg(F.min(held).alias("low"), F.max(held).alias("high"))
        return groups.agg(F.count_if(F.col("low") != F.col("high")).alias(name))

    tables = [rows, copies, contradictory(["COD_SECCION"], ["COD_DISTRITO", "COD_BARRIO"], "split_sections"),
              contradictory(["COD_SECCION", "COD_EDAD_INT"], list(C.MEASURES), "conflicting_ages")]
    found = [t.unpivot([], t.columns, "check_name", "found") for t in tables]
    return found[0].union(found[1]).union(found[2]).union(found[3])


def census_small_count_protection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign residents by neighbourhood and five-year age band with all totals.

    Counts from 1 to 4 are hidden, and as many others as it takes to keep them
    from being worked out.
    """
    age = F.least("COD_EDAD_INT", F.lit(100))
    age_from = F.when(F.col("COD_EDAD_INT").isNotNull(), age - F.pmod(age, F.lit(5))).alias("age_from")
    foreign = sum(F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("bigint") for name in C.FOREIGN_MEASURES)
    cells = read_table(spark, tables_dir, "census").groupBy("COD_DISTRITO", "COD_BARRIO", age_from).agg(F.sum(foreign).alias("foreign"))
    return protect_counts(cells, ["COD_DISTRITO", "COD_BARRIO"], "age_from", "foreign", ("cell", "barrio", "age", "city"))


def census_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, missing, impossible and contradictory data of the register.
    It stays in memory for the checks and is released once they are stored."""
    with cached(read_table(spark, tables_dir, "census")) as census:
        return stage(quality_checks(census), run_folder(spark, "census_quality_report") + "/checks")


def stored_size(table: DataFrame) -> DataFrame:
    """Rows, neighbourhood folders and bytes of a register read from files."""
    files = (table.select("_metadata.file_path", "_metadata.file_size", *C.NAME_COLUMNS)
             .groupBy("file_path", "file_size", *C.NAME_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    folder = F.struct(*[F.coalesce(name, F.lit("")) for name in C.NAME_COLUMNS])
    return files.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count_distinct(folder).alias("folders"),
                     F.coalesce(F.sum("file_size"), F.lit(0)).alias("bytes"))


def census_storage_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the register as comma-separated files and as Parquet, and compare
    what both take on disk."""
    base = run_folder(spark, "census_storage_comparison")
    csv = stored_size(export_partitioned_csv(spark, tables_dir, f"{base}/csv"))
    parquet = stored_size(export_partitioned_parquet(spark, tables_dir, f"{base}/parquet"))
    return csv.select(F.lit("csv").alias("format"), "*").union(parquet.select(F.lit("parquet"), "*"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

_COUNTS = ", ".join(C.MEASURES)

QUALITY_REPORT_SQL = f"""
SELECT 'rows' AS check_name, count(*) AS found FROM census
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM census) - (SELECT count(*) FROM (SELECT DISTINCT * FROM census))
UNION ALL SELECT 'missing_name', count(*) FROM census
  WHERE coalesce(trim(DESC_DISTRITO, ' '), '') = '' OR coalesce(trim(DESC_BARRIO, ' '), '') = ''
UNION ALL SELECT 'missing_age', count(*) FROM census WHERE COD_EDAD_INT IS NULL
UNION ALL SELECT 'missing_count', count(*) FROM census
  WHERE ESPANOLESHOMBRES + ESPANOLESMUJERES + EXTRANJEROSHOMBRES + EXTRANJEROSMUJERES IS NULL
UNION ALL SELECT 'impossible_value', count(*) FROM census
  WHERE COD_EDAD_INT < 0 OR COD_EDAD_INT > 100 OR least({_COUNTS}) < 0
UNION ALL SELECT 'split_sections', count(*) FROM (
  SELECT COD_SECCION FROM (SELECT DISTINCT COD_SECCION, COD_DISTRITO, COD_BARRIO FROM census)
  WHERE COD_SECCION IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'conflicting_ages', count(*) FROM (
  SELECT COD_SECCION, COD_EDAD_INT FROM (SELECT DISTINCT COD_SECCION, COD_EDAD_INT, {_COUNTS} FROM census)
  WHERE COD_SECCION IS NOT NULL AND COD_EDAD_INT IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
"""
