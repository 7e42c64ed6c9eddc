"""The census exercise job: load and clean the register export, then answer
the fifteen exercises and store each answer as a table.

The cleaned register is written once to the run folder and every exercise
reads that table, so the export is parsed a single time and a lost executor
costs a re-read of Parquet, not a re-parse.  Exercises 6.9 to 6.11 keep the
repartitioned register in memory for the population totals and release it.
The job returns a manifest with one row per answer: its exercise, name, rows
and location, which is NULL for what is only held in memory.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from civitas.operators import census as C
from civitas.operators.layout import cached, repartition_by_keys
from civitas.operators.reports import ranking
from civitas.plans import census_reports as R
from civitas.plans.census_load import EXPORT_SCHEMA, load_census_lines
from civitas.session import run_folder
from civitas.sources.files import read_csv_back, read_parquet_back, write_csv, write_parquet
from civitas.sources.tables import read_table

MANIFEST_SCHEMA = StructType([StructField("exercise", StringType()), StructField("report", StringType()),
                              StructField("rows", LongType()), StructField("path", StringType())])
D, B = C.DISTRICT, C.BARRIO


def exercise_reports(spark: SparkSession, padron: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """The exercise answers over the cleaned register ``padron``, in order."""
    padron.createOrReplaceTempView(R.PADRON_VIEW)
    with_length = padron.withColumn("longitud", F.length(D).cast("int"))
    with_five = R.with_constant(padron)
    women = R.women_by_age(padron)
    return [
        ("6.3", "neighbourhoods", padron.select("COD_BARRIO", B).distinct()
         .orderBy(F.col("COD_BARRIO").asc_nulls_first(), F.col(B).asc_nulls_last())),
        ("6.4", "count_distinct_barrios", spark.sql(R.COUNT_DISTINCT_BARRIOS_QUERY)),
        ("6.5", "district_name_length", with_length.select(D, "longitud")),
        ("6.6", "constant_column", with_five),
        ("6.7", "drop_column", with_five.drop("VALOR_5")),
        ("6.8", "repartitioned", repartition_by_keys(padron, [D, B], split_skew=True)),
        ("6.12", "group_subtotal", C.sum_by(padron, [B, D], "ESPANOLESHOMBRES")),
        ("6.12", "join_by_name", C.join_group_total(padron, [B, D], "ESPANOLESHOMBRES", on=[B])),
        ("6.13", "window_total", C.with_group_total(padron, [B, D], "ESPANOLESHOMBRES")),
        ("6.14", "pivot_women_by_age", women),
        ("6.15", "women_shares_by_age", C.with_row_shares(women)),
    ]


def _store_table(spark: SparkSession, number: str, name: str, report: DataFrame, path: str) -> tuple:
    write_parquet(report, path, mode="overwrite")
    return number, name, spark.read.parquet(path).count(), path


def _totals_from_memory(spark: SparkSession, padron: DataFrame, out: str) -> list[tuple]:
    """Exercises 6.9 to 6.11: hold the register, total it per neighbourhood, release it."""
    with cached(repartition_by_keys(padron, [D, B], split_skew=True)) as held:
        in_memory = ("6.9", "held_in_memory", held.count(), None)
        totals = C.population_totals(held).orderBy(*ranking(["total_extranjerosmujeres", "total_extranjeroshombres"], [D, B]))
        stored = _store_table(spark, "6.10", "population_totals", totals, f"{out}/6.10_population_totals")
    return [in_memory, stored, ("6.11", "left_in_memory", held.count() if held.is_cached else 0, None)]


def _store_layout(spark: SparkSession, number: str, name: str, export: DataFrame, path: str,
                  fmt: str) -> tuple:
    if fmt == "csv":
        write_csv(export, path, header=False, mode="overwrite", partition_by=C.NAME_COLUMNS)
        back = read_csv_back(spark, path, EXPORT_SCHEMA)
    else:
        write_parquet(export, path, partition_by=C.NAME_COLUMNS, mode="overwrite")
        back = read_parquet_back(spark, path, EXPORT_SCHEMA)
    return number, name, back.count(), path


def run_census_exercises(spark: SparkSession, lines: DataFrame, out: str, parallel_jobs: int = 4) -> DataFrame:
    """Run every exercise over the export ``lines``, storing answers under ``out``.

    The answers are independent Spark jobs over the stored cleaned table, so
    up to ``parallel_jobs`` of them are submitted at once from driver
    threads; the cluster runs their tasks side by side.
    """
    clean_path = f"{out}/padron"
    write_parquet(load_census_lines(lines), clean_path, mode="overwrite")
    padron = spark.read.parquet(clean_path)
    export = padron.select(*[f.name for f in EXPORT_SCHEMA.fields])
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        futures = [pool.submit(_store_table, spark, number, name, report, f"{out}/{number}_{name}")
                   for number, name, report in exercise_reports(spark, padron)]
        # 6.16 and 6.17: the register laid out by district, then neighbourhood.
        futures.append(pool.submit(_store_layout, spark, "6.16", "partitioned_csv", export,
                                   f"{out}/6.16_partitioned_csv", "csv"))
        futures.append(pool.submit(_store_layout, spark, "6.17", "partitioned_parquet", export,
                                   f"{out}/6.17_partitioned_parquet", "parquet"))
        in_memory = pool.submit(_totals_from_memory, spark, padron, out)
        manifest = [f.result() for f in futures] + in_memory.result()
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def census_exercise_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and clean the register export, answer the census exercises, and
    return the manifest of stored answers."""
    lines = read_table(spark, tables_dir, "census_lines")
    return run_census_exercises(spark, lines, run_folder(spark, "census_exercise_reports"))
