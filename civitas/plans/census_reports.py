"""Population-register reports over the ``census`` table.

Unless a job says otherwise it works on the register with district and
neighbourhood names trimmed of U+0020 spaces; names then compare exactly
(case, tabs and Unicode form kept) and repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.operators import census as C
from civitas.operators.dedup import count_copies
from civitas.operators.reports import ranking
from civitas.sources.tables import query_view, read_table

CENSUS = "census"
PADRON_VIEW = "padron"
D, B = C.DISTRICT, C.BARRIO


def raw_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CENSUS)


def trimmed_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register with district and neighbourhood names trimmed."""
    return C.trimmed_names(raw_census(spark, tables_dir))


def census_trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string column of the register trimmed, found from the schema."""
    return C.trim_strings(raw_census(spark, tables_dir))


def census_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct neighbourhood code and name pairs, by code then name."""
    pairs = trimmed_census(spark, tables_dir).select("COD_BARRIO", B).distinct()
    return pairs.orderBy(F.col("COD_BARRIO").asc_nulls_first(), F.col(B).asc_nulls_last())


COUNT_DISTINCT_BARRIOS_QUERY = f"SELECT COUNT(DISTINCT {B}) AS n_barrios FROM {PADRON_VIEW}"


def census_count_distinct_barrios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct neighbourhood names, counted in SQL over the view ``padron``."""
    return query_view(trimmed_census(spark, tables_dir), PADRON_VIEW, COUNT_DISTINCT_BARRIOS_QUERY)


def census_district_name_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's trimmed district name and its length in code points."""
    t = trimmed_census(spark, tables_dir)
    return t.select(D, F.length(D).cast("int").alias("longitud"))


def with_constant(df: DataFrame, name: str = "VALOR_5", value: int = 5) -> DataFrame:
    return df.withColumn(name, F.lit(value).cast("int"))


def census_constant_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trimmed register with a constant column VALOR_5 = 5."""
    return with_constant(trimmed_census(spark, tables_dir))


def census_drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constant column dropped again: the trimmed register."""
    return with_constant(trimmed_census(spark, tables_dir)).drop("VALOR_5")


def census_population_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four head-count totals per district and neighbourhood, most foreign women first."""
    totals = C.population_totals(trimmed_census(spark, tables_dir))
    return totals.orderBy(*ranking(["total_extranjerosmujeres", "total_extranjeroshombres"], [D, B]))


def census_group_subtotal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spanish men per neighbourhood and district."""
    return C.sum_by(trimmed_census(spark, tables_dir), [B, D], "ESPANOLESHOMBRES")


def census_join_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows joined to the Spanish-men subtotals on the neighbourhood name alone."""
    return C.join_group_total(trimmed_census(spark, tables_dir), [B, D], "ESPANOLESHOMBRES", on=[B])


def census_join_full_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows joined to the subtotal of their own neighbourhood and district."""
    return C.join_group_total(trimmed_census(spark, tables_dir), [B, D], "ESPANOLESHOMBRES")


def census_window_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its neighbourhood-and-district Spanish-men subtotal."""
    return C.with_group_total(trimmed_census(spark, tables_dir), [B, D], "ESPANOLESHOMBRES")


def women_by_age(census: DataFrame) -> DataFrame:
    """Spanish women by age band (rows) for CENTRO, BARAJAS and RETIRO (columns)."""
    three = census.filter(F.col(D).isin(*C.PIVOT_DISTRICTS))
    table = C.pivot_sum(three, "COD_EDAD_INT", D, "ESPANOLESMUJERES", values=C.PIVOT_DISTRICTS)
    return table.orderBy(F.col("COD_EDAD_INT").asc_nulls_first())


def census_pivot_women_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of Spanish women by age band and district."""
    return women_by_age(trimmed_census(spark, tables_dir))


def census_women_shares_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contingency table plus each district's percentage of the row."""
    return C.with_row_shares(women_by_age(trimmed_census(spark, tables_dir)))


def census_pivot_all_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spanish women by age band, one column per district found in the data
    (columns sorted by name).  Of names that differ only in letter case, the
    second and later ones get the suffix ``_2``, ``_3`` and so on, since a
    stored table cannot tell them apart otherwise."""
    t = trimmed_census(spark, tables_dir)
    table = C.distinct_columns(C.pivot_sum(t, "COD_EDAD_INT", D, "ESPANOLESMUJERES"))
    return table.orderBy(F.col("COD_EDAD_INT").asc_nulls_first())


def census_dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct register rows (untrimmed, NULL equal to NULL) with copies."""
    return count_copies(raw_census(spark, tables_dir), C.CENSUS_NAMES)


def census_district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four totals and all residents per district."""
    t = trimmed_census(spark, tables_dir)
    return t.groupBy(D).agg(*C.measure_totals(), C.residents().alias("residents"))


def census_age_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men and women per age band over the whole city, nationalities pooled."""
    t = raw_census(spark, tables_dir)
    men = C.summed_or_null(["ESPANOLESHOMBRES", "EXTRANJEROSHOMBRES"]).alias("hombres")
    women = C.summed_or_null(["ESPANOLESMUJERES", "EXTRANJEROSMUJERES"]).alias("mujeres")
    return t.groupBy("COD_EDAD_INT").agg(men, women).orderBy(F.col("COD_EDAD_INT").asc_nulls_first())


def barrio_residents(census: DataFrame) -> DataFrame:
    return census.groupBy(D, B).agg(C.residents().alias("residents"),
                                    C.residents(C.FOREIGN_MEASURES).alias("foreign"))


def census_foreign_share_by_barrio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhoods ranked by the share of foreign residents."""
    r = barrio_residents(trimmed_census(spark, tables_dir))
    r = r.withColumn("foreign_share",
                     F.when(F.col("residents") != 0, F.col("foreign") / F.col("residents")))
    return r.orderBy(F.col("foreign_share").desc_nulls_last(), F.col(D).asc_nulls_last(),
                     F.col(B).asc_nulls_last())


def census_barrio_rank_in_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhoods of each district ranked by residents (ties share a rank).

    The window runs over the per-neighbourhood totals, so its partitions
    hold one row per neighbourhood, not the register's rows.
    """
    r = trimmed_census(spark, tables_dir).groupBy(D, B).agg(C.residents().alias("residents"))
    w = Window.partitionBy(D).orderBy(F.col("residents").desc())
    return r.withColumn("rank", F.rank().over(w).cast("int"))




def census_rollup_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four totals per neighbourhood, per district and for the city."""
    t = trimmed_census(spark, tables_dir)
    g = t.rollup(D, B).agg(*C.measure_totals(), F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, "barrio").when(F.col("__g") == 1, "district").otherwise("city")
    return g.select(level.alias("level"), D, B, *[C.total_name(m) for m in C.MEASURES])


def census_sections_per_barrio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sections, rows and residents per neighbourhood."""
    t = trimmed_census(spark, tables_dir)
    return t.groupBy(D, B).agg(F.count_distinct("COD_SECCION").alias("sections"),
                               F.count(F.lit(1)).alias("n_rows"), C.residents().alias("residents"))


def census_median_age_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's median resident age band (residents-weighted).

    Residents are first summed per (district, age band), so the running sum
    over age bands handles at most one row per band and district.
    """
    t = trimmed_census(spark, tables_dir).filter(F.col("COD_EDAD_INT").isNotNull())
    bands = t.groupBy(D, "COD_EDAD_INT").agg(C.residents().alias("__r"))
    upto = Window.partitionBy(D).orderBy("COD_EDAD_INT").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(D)
    bands = (bands.withColumn("__cum", F.sum("__r").over(upto))
             .withColumn("__tot", F.sum("__r").over(whole)))
    reached = (F.col("__tot") > 0) & (F.col("__cum") * 2 >= F.col("__tot"))
    return bands.groupBy(D).agg(F.max("__tot").alias("residents"),
                                F.min(F.when(reached, F.col("COD_EDAD_INT"))).cast("int").alias("median_age"))


def census_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood codes whose names are spelled in more than one way."""
    t = raw_census(spark, tables_dir).withColumn(B, F.trim(F.col(B)))
    spellings = t.filter(F.col(B).isNotNull()).select("COD_DISTRITO", "COD_BARRIO", B).distinct()
    grouped = spellings.groupBy("COD_DISTRITO", "COD_BARRIO").agg(
        F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list(B)).alias("names"))
    return grouped.filter(F.col("n_names") >= 2)


def census_age_bands_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men and women per district in five-year age bands; 100 holds all from 100 on."""
    census = C.trim_strings(read_table(spark, tables_dir, "census"), [C.DISTRICT])
    age = F.when(F.col("COD_EDAD_INT") > 100, 100).otherwise(F.col("COD_EDAD_INT"))
    men, women = ("ESPANOLESHOMBRES", "EXTRANJEROSHOMBRES"), ("ESPANOLESMUJERES", "EXTRANJEROSMUJERES")
    return (census.groupBy(C.DISTRICT, (age - F.pmod(age, F.lit(5))).alias("age_from"))
            .agg(C.residents(men).alias("hombres"), C.residents(women).alias("mujeres"),
                 C.residents().alias("residents")))


def census_foreign_segregation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly foreign and Spanish residents are spread over the sections of
    each district: 0 for alike, 1 for wholly apart (the index of dissimilarity)."""
    sections = (read_table(spark, tables_dir, "census").groupBy("COD_DISTRITO", "COD_SECCION")
                .agg(C.residents(C.FOREIGN_MEASURES).alias("f"),
                     C.residents(("ESPANOLESHOMBRES", "ESPANOLESMUJERES")).alias("s")))
    districts = sections.groupBy("COD_DISTRITO").agg(F.count("COD_SECCION").alias("sections"),
                                                     F.sum("f").alias("foreign"), F.sum("s").alias("spanish"))
    apart = F.abs(F.try_divide("f", "foreign") - F.try_divide("s", "spanish"))
    return (sections.join(districts, "COD_DISTRITO").groupBy(*districts.columns)
            .agg((F.sum(apart) / 2).alias("dissimilarity")))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

TRIMMED_CENSUS_SQL = """
SELECT COD_DISTRITO, trim(DESC_DISTRITO, ' ') AS DESC_DISTRITO, COD_BARRIO,
       trim(DESC_BARRIO, ' ') AS DESC_BARRIO, COD_SECCION, COD_EDAD_INT, ESPANOLESHOMBRES,
       ESPANOLESMUJERES, EXTRANJEROSHOMBRES, EXTRANJEROSMUJERES
FROM census
"""
_T = f"({TRIMMED_CENSUS_SQL}) t"
_RES = ("coalesce(ESPANOLESHOMBRES, 0) + coalesce(ESPANOLESMUJERES, 0) + "
        "coalesce(EXTRANJEROSHOMBRES, 0) + coalesce(EXTRANJEROSMUJERES, 0)")
_FOREIGN = "coalesce(EXTRANJEROSHOMBRES, 0) + coalesce(EXTRANJEROSMUJERES, 0)"
_TOTALS = ", ".join(f"CAST(sum({m}) AS BIGINT) AS total_{m.lower()}" for m in C.MEASURES)

TRIM_STRINGS_SQL = TRIMMED_CENSUS_SQL
NEIGHBOURHOODS_SQL = f"SELECT DISTINCT COD_BARRIO, DESC_BARRIO FROM {_T} ORDER BY COD_BARRIO, DESC_BARRIO NULLS LAST"
COUNT_DISTINCT_BARRIOS_SQL = f"SELECT count(DISTINCT DESC_BARRIO) AS n_barrios FROM {_T}"
DISTRICT_NAME_LENGTH_SQL = f"SELECT DESC_DISTRITO, CAST(length(DESC_DISTRITO) AS INTEGER) AS longitud FROM {_T}"
CONSTANT_COLUMN_SQL = f"SELECT *, CAST(5 AS INTEGER) AS VALOR_5 FROM {_T}"
DROP_COLUMN_SQL = TRIMMED_CENSUS_SQL
POPULATION_TOTALS_SQL = f"""
SELECT DESC_DISTRITO, DESC_BARRIO, {_TOTALS} FROM {_T} GROUP BY DESC_DISTRITO, DESC_BARRIO
ORDER BY total_extranjerosmujeres DESC NULLS LAST, total_extranjeroshombres DESC NULLS LAST,
         DESC_DISTRITO NULLS LAST, DESC_BARRIO NULLS LAST
"""
GROUP_SUBTOTAL_SQL = (f"SELECT DESC_BARRIO, DESC_DISTRITO, CAST(sum(ESPANOLESHOMBRES) AS BIGINT) "
                      f"AS total_espanoleshombres FROM {_T} GROUP BY DESC_BARRIO, DESC_DISTRITO")
JOIN_BY_NAME_SQL = f"""
SELECT t.*, s.DESC_DISTRITO AS DESC_DISTRITO_group, s.total_espanoleshombres
FROM {_T} JOIN ({GROUP_SUBTOTAL_SQL}) s ON t.DESC_BARRIO = s.DESC_BARRIO
"""
JOIN_FULL_KEY_SQL = f"""
SELECT t.*, s.total_espanoleshombres
FROM {_T} JOIN ({GROUP_SUBTOTAL_SQL}) s
  ON t.DESC_BARRIO IS NOT DISTINCT FROM s.DESC_BARRIO AND t.DESC_DISTRITO IS NOT DISTINCT FROM s.DESC_DISTRITO
"""
WINDOW_TOTAL_SQL = f"""
SELECT *, CAST(sum(ESPANOLESHOMBRES) OVER (PARTITION BY DESC_BARRIO, DESC_DISTRITO) AS BIGINT)
       AS total_espanoleshombres FROM {_T}
"""
_PIVOT = f"""
SELECT COD_EDAD_INT,
  CAST(sum(CASE WHEN DESC_DISTRITO = 'BARAJAS' THEN ESPANOLESMUJERES END) AS BIGINT) AS BARAJAS,
  CAST(sum(CASE WHEN DESC_DISTRITO = 'CENTRO' THEN ESPANOLESMUJERES END) AS BIGINT) AS CENTRO,
  CAST(sum(CASE WHEN DESC_DISTRITO = 'RETIRO' THEN ESPANOLESMUJERES END) AS BIGINT) AS RETIRO
FROM {_T} WHERE DESC_DISTRITO IN ('CENTRO', 'BARAJAS', 'RETIRO') GROUP BY COD_EDAD_INT
"""
PIVOT_WOMEN_BY_AGE_SQL = _PIVOT + " ORDER BY COD_EDAD_INT NULLS FIRST"


def _share(c: str) -> str:
    total = "(BARAJAS + CENTRO + RETIRO)"
    return (f"CASE WHEN {total} <> 0 THEN CAST((2 * {c} * 10000 + {total}) // (2 * {total}) AS BIGINT) "
            f"/ 100.0 END")


WOMEN_SHARES_BY_AGE_SQL = f"""
SELECT *, {_share('CENTRO')} AS MUJERES_CENTRO, {_share('BARAJAS')} AS MUJERES_BARAJAS,
       {_share('RETIRO')} AS MUJERES_RETIRO
FROM ({_PIVOT}) p ORDER BY COD_EDAD_INT NULLS FIRST
"""
DEDUP_ROWS_SQL = """
SELECT COD_DISTRITO, DESC_DISTRITO, COD_BARRIO, DESC_BARRIO, COD_SECCION, COD_EDAD_INT, ESPANOLESHOMBRES,
       ESPANOLESMUJERES, EXTRANJEROSHOMBRES, EXTRANJEROSMUJERES, count(*) AS copies
FROM census GROUP BY ALL
"""
DISTRICT_TOTALS_SQL = (f"SELECT DESC_DISTRITO, {_TOTALS}, CAST(sum({_RES}) AS BIGINT) AS residents "
                       f"FROM {_T} GROUP BY DESC_DISTRITO")
AGE_PYRAMID_SQL = """
SELECT COD_EDAD_INT,
  CASE WHEN count(ESPANOLESHOMBRES) + count(EXTRANJEROSHOMBRES) > 0
       THEN CAST(sum(coalesce(ESPANOLESHOMBRES, 0) + coalesce(EXTRANJEROSHOMBRES, 0)) AS BIGINT) END AS hombres,
  CASE WHEN count(ESPANOLESMUJERES) + count(EXTRANJEROSMUJERES) > 0
       THEN CAST(sum(coalesce(ESPANOLESMUJERES, 0) + coalesce(EXTRANJEROSMUJERES, 0)) AS BIGINT) END AS mujeres
FROM census GROUP BY COD_EDAD_INT ORDER BY COD_EDAD_INT NULLS FIRST
"""
FOREIGN_SHARE_BY_BARRIO_SQL = f"""
SELECT DESC_DISTRITO, DESC_BARRIO, residents, "foreign",
       CASE WHEN residents <> 0 THEN "foreign" / residents END AS foreign_share
FROM (SELECT DESC_DISTRITO, DESC_BARRIO, CAST(sum({_RES}) AS BIGINT) AS residents,
             CAST(sum({_FOREIGN}) AS BIGINT) AS "foreign"
      FROM {_T} GROUP BY DESC_DISTRITO, DESC_BARRIO) r
ORDER BY foreign_share DESC NULLS LAST, DESC_DISTRITO NULLS LAST, DESC_BARRIO NULLS LAST
"""
BARRIO_RANK_IN_DISTRICT_SQL = f"""
SELECT DESC_DISTRITO, DESC_BARRIO, residents,
       CAST(rank() OVER (PARTITION BY DESC_DISTRITO ORDER BY residents DESC) AS INTEGER) AS rank
FROM (SELECT DESC_DISTRITO, DESC_BARRIO, CAST(sum({_RES}) AS BIGINT) AS residents
      FROM {_T} GROUP BY DESC_DISTRITO, DESC_BARRIO) r
"""
ROLLUP_TOTALS_SQL = f"""
SELECT CASE grouping(DESC_DISTRITO, DESC_BARRIO) WHEN 0 THEN 'barrio' WHEN 1 THEN 'district' ELSE 'city' END
         AS level, DESC_DISTRITO, DESC_BARRIO, {_TOTALS}
FROM {_T} GROUP BY ROLLUP (DESC_DISTRITO, DESC_BARRIO)
"""
SECTIONS_PER_BARRIO_SQL = f"""
SELECT DESC_DISTRITO, DESC_BARRIO, count(DISTINCT COD_SECCION) AS sections, count(*) AS n_rows,
       CAST(sum({_RES}) AS BIGINT) AS residents
FROM {_T} GROUP BY DESC_DISTRITO, DESC_BARRIO
"""
MEDIAN_AGE_BY_DISTRICT_SQL = f"""
SELECT DESC_DISTRITO, max(tot) AS residents,
       CAST(min(CASE WHEN tot > 0 AND 2 * cum >= tot THEN COD_EDAD_INT END) AS INTEGER) AS median_age
FROM (SELECT DESC_DISTRITO, COD_EDAD_INT,
             CAST(sum(r) OVER (PARTITION BY DESC_DISTRITO ORDER BY COD_EDAD_INT) AS BIGINT) AS cum,
             CAST(sum(r) OVER (PARTITION BY DESC_DISTRITO) AS BIGINT) AS tot
      FROM (SELECT DESC_DISTRITO, COD_EDAD_INT, sum({_RES}) AS r FROM {_T}
            WHERE COD_EDAD_INT IS NOT NULL GROUP BY 1, 2) b) c
GROUP BY DESC_DISTRITO
"""
NAME_VARIANTS_SQL = """
SELECT COD_DISTRITO, COD_BARRIO, count(*) AS n_names, list_sort(list(name)) AS names
FROM (SELECT DISTINCT COD_DISTRITO, COD_BARRIO, trim(DESC_BARRIO, ' ') AS name FROM census
      WHERE DESC_BARRIO IS NOT NULL) s
GROUP BY COD_DISTRITO, COD_BARRIO HAVING count(*) >= 2
"""


# ---------------------------------------------------------------------------
# Further register views.

def census_shared_barrio_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood names (trimmed) used in more than one district, with the
    districts sorted; these are the names that a join on the name alone fans
    out."""
    t = trimmed_census(spark, tables_dir).filter(F.col(B).isNotNull())
    pairs = t.select(B, D).distinct()
    grouped = pairs.groupBy(B).agg(F.count(F.lit(1)).alias("n_districts"),
                                   F.array_sort(F.collect_list(D)).alias("districts"))
    return grouped.filter(F.col("n_districts") >= 2)


def census_sex_ratio_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men, women and men per 100 women per district, nationalities pooled
    (NULL ratio when a district has no women counted)."""
    t = trimmed_census(spark, tables_dir)
    men = C.residents(["ESPANOLESHOMBRES", "EXTRANJEROSHOMBRES"]).alias("men")
    women = C.residents(["ESPANOLESMUJERES", "EXTRANJEROSMUJERES"]).alias("women")
    g = t.groupBy(D).agg(men, women)
    return g.withColumn("men_per_100_women",
                        F.when(F.col("women") != 0, F.col("men") * 100.0 / F.col("women")))


SHARED_BARRIO_NAMES_SQL = f"""
SELECT DESC_BARRIO, count(*) AS n_districts, list_sort(list(DESC_DISTRITO)) AS districts
FROM (SELECT DISTINCT DESC_BARRIO, DESC_DISTRITO FROM {_T} WHERE DESC_BARRIO IS NOT NULL) p
GROUP BY DESC_BARRIO HAVING count(*) >= 2
"""

SEX_RATIO_BY_DISTRICT_SQL = f"""
SELECT DESC_DISTRITO, men, women, CASE WHEN women <> 0 THEN men * 100.0 / women END AS men_per_100_women
FROM (SELECT DESC_DISTRITO,
             CAST(sum(coalesce(ESPANOLESHOMBRES, 0) + coalesce(EXTRANJEROSHOMBRES, 0)) AS BIGINT) AS men,
             CAST(sum(coalesce(ESPANOLESMUJERES, 0) + coalesce(EXTRANJEROSMUJERES, 0)) AS BIGINT) AS women
      FROM {_T} GROUP BY DESC_DISTRITO) g
"""

AGE_BANDS_BY_DISTRICT_SQL = """
SELECT trim(DESC_DISTRITO, ' ') AS DESC_DISTRITO,
  CAST(CASE WHEN COD_EDAD_INT > 100 THEN 100 ELSE floor(COD_EDAD_INT / 5) * 5 END AS INTEGER) AS age_from,
  CAST(sum(coalesce(ESPANOLESHOMBRES, 0) + coalesce(EXTRANJEROSHOMBRES, 0)) AS BIGINT) AS hombres,
  CAST(sum(coalesce(ESPANOLESMUJERES, 0) + coalesce(EXTRANJEROSMUJERES, 0)) AS BIGINT) AS mujeres,
  hombres + mujeres AS residents
FROM census GROUP BY 1, 2
"""

FOREIGN_SEGREGATION_SQL = """
WITH s AS (SELECT COD_DISTRITO, COD_SECCION,
             sum(coalesce(EXTRANJEROSHOMBRES, 0) + coalesce(EXTRANJEROSMUJERES, 0)) AS f,
             sum(coalesce(ESPANOLESHOMBRES, 0) + coalesce(ESPANOLESMUJERES, 0)) AS e
           FROM census GROUP BY ALL),
t AS (SELECT *, sum(f) OVER d AS tf, sum(e) OVER d AS te FROM s WINDOW d AS (PARTITION BY COD_DISTRITO))
SELECT COD_DISTRITO, count(*) AS sections, CAST(sum(f) AS BIGINT) AS "foreign", CAST(sum(e) AS BIGINT) AS spanish,
  sum(abs(f / nullif(tf, 0) - e / nullif(te, 0))) / 2 AS dissimilarity
FROM t GROUP BY COD_DISTRITO
"""
