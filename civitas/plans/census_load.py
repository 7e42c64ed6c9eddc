"""Loading the register's ';'-delimited export, quarantining bad lines,
comparing months, and storing the register in partitioned layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from civitas.functions.text import integer_or_null, trim_spaces
from civitas.operators import census as C
from civitas.operators.editdistance import similar_pairs
from civitas.operators.history import first_state, state_at, with_state
from civitas.session import run_folder
from civitas.sources.delimited import CENSUS_HEADER, parse_delimited_lines
from civitas.sources.files import read_csv_back, read_parquet_back, stage, write_csv, write_parquet
from civitas.sources.tables import read_lines, read_table

CENSUS_LINES = "census_lines"
_TYPES = {"int": IntegerType(), "bigint": LongType(), "string": StringType()}
# Column layout of the partitioned exports: the eight non-name columns in
# register order, then the two partition columns.
EXPORT_VALUE_COLUMNS = tuple((n, t) for n, t in C.CENSUS_COLUMNS if n not in C.NAME_COLUMNS)
EXPORT_VALUE_SCHEMA = StructType([StructField(n, _TYPES[t]) for n, t in EXPORT_VALUE_COLUMNS])
EXPORT_SCHEMA = StructType(EXPORT_VALUE_SCHEMA.fields + [StructField(C.DISTRICT, StringType()),
                                                         StructField(C.BARRIO, StringType())])

# A field of a record ends at the next ';' outside double quotes.
_ANY_FIELD = r'[^;"]*(?:"[^"]*"[^;"]*)*'
# A count or code: empty, quoted empty, or an integer, quoted or not, space-padded.
_INT_FIELD = r'(?:|""| *[+-]?[0-9]+ *|" *[+-]?[0-9]+ *")'
# A valid register record: ten ';'-separated fields, names free, the rest integers.
VALID_RECORD_PATTERN = ("^" + ";".join(_ANY_FIELD if n in C.NAME_COLUMNS else _INT_FIELD
                                       for n in C.CENSUS_NAMES) + r"\z")


def export_header(lines: DataFrame) -> str:
    """The header line of the export: the first line of the first file.

    Only that one line reaches the driver; the standard header is used when
    the table is empty.
    """
    first = (lines.filter(F.col("line_no") == 1).orderBy("export_file")
             .select("value").limit(1).collect())
    return first[0][0] if first else CENSUS_HEADER


def load_census_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Typed register rows from raw export lines.

    Records are parsed with the CSV parser inside the JVM; a quoted empty
    field reads as 0, an unquoted empty or missing field is NULL, extra
    fields are ignored, numbers may be space-padded and anything that is not
    an integer is NULL.  District and neighbourhood names are trimmed.
    """
    header = header or export_header(lines)
    fields = parse_delimited_lines(lines, header, empty_value="0")
    present = {c.lower(): c for c in fields.columns}
    cols = []
    for name, dtype in C.CENSUS_COLUMNS:
        src = present.get(name.lower())
        value = F.col(src) if src else F.lit(None).cast("string")
        if dtype == "string":
            cols.append(trim_spaces(value).alias(name))
        else:
            cols.append(integer_or_null(value, dtype, padded=True).alias(name))
    return fields.select(*cols)


def census_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows loaded from the ';'-delimited export lines."""
    return load_census_lines(read_table(spark, tables_dir, CENSUS_LINES))


def load_census_files(spark: SparkSession, delivery: str) -> DataFrame:
    """Register rows from the ``;``-delimited text files in folder ``delivery``.

    Header lines are known by their content, so files may come split, merged
    or without one.
    """
    return load_census_lines(read_lines(spark, delivery), CENSUS_HEADER)


def load_rejects(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Export lines that are not valid ten-field records (empty lines
    included; header lines excluded), with their origin."""
    header = header or export_header(lines)
    bad = lines.filter((F.col("value") != header) & ~F.col("value").rlike(VALID_RECORD_PATTERN))
    return bad.select("export_file", "line_no", "value")


def quarantine_rejects(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the rejected lines to a quarantine table at ``out`` and read it back."""
    write_parquet(load_rejects(read_table(spark, tables_dir, CENSUS_LINES)), out, mode="overwrite")
    return spark.read.parquet(out)


def census_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of export lines that are not valid register records."""
    return quarantine_rejects(spark, tables_dir, run_folder(spark, "census_load_rejects") + "/rejects")


def updated_register(register: DataFrame, lines: DataFrame) -> DataFrame:
    """``register`` with the sections that the export ``lines`` deliver replaced.

    Only valid records count as delivered.  A delivered section loses all its
    earlier rows; all others stay.  Equal rows are kept once, so applying the
    same export again changes nothing.
    """
    delivered = load_census_lines(lines.filter(F.col("value").rlike(VALID_RECORD_PATTERN)), CENSUS_HEADER)
    sections = delivered.select("COD_SECCION").distinct()
    kept = C.trimmed_names(register).select(*C.CENSUS_NAMES).join(sections, "COD_SECCION", "left_anti")
    return delivered.unionByName(kept).distinct()


def census_register_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored register up to date with the later export, and keep
    the export's rejected lines in a quarantine table beside it."""
    base = run_folder(spark, "census_register_update")
    quarantine_rejects(spark, tables_dir, f"{base}/rejects")
    register = stage(read_table(spark, tables_dir, "census"), f"{base}/register")
    # The old register is read until the new one is complete.
    update = stage(updated_register(register, read_table(spark, tables_dir, CENSUS_LINES)), f"{base}/update")
    return stage(update, f"{base}/register")


def add_delivery(history: DataFrame, lines: DataFrame, number: int) -> DataFrame:
    """The register's ``history`` with the export ``lines`` brought in as state ``number``."""
    return with_state(history, updated_register(state_at(history, number - 1), lines), number)


def census_register_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the register has held, with the states it was valid in: the
    earlier register is state 1, the later export makes state 2.  The stored
    history of state 1 stays until that of state 2 is complete."""
    base = run_folder(spark, "census_register_history")
    register = C.trimmed_names(read_table(spark, tables_dir, "census")).select(*C.CENSUS_NAMES)
    history = stage(first_state(register), f"{base}/state-1")
    return stage(add_delivery(history, read_table(spark, tables_dir, CENSUS_LINES), 2), f"{base}/state-2")


def census_fuzzy_barrio_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood names of the register and of the later export that differ
    by at most two typing errors."""
    register = read_table(spark, tables_dir, "census").select(trim_spaces(C.BARRIO).alias("register_name"))
    export = census_csv_load(spark, tables_dir).select(F.col(C.BARRIO).alias("export_name"))
    return similar_pairs(register, export, "register_name", "export_name")


def section_residents(census: DataFrame, out: str) -> DataFrame:
    return (census.filter(F.col("COD_SECCION").isNotNull()).groupBy("COD_SECCION")
            .agg(C.residents().alias(out)))


def census_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents per census section in the earlier register and the later
    export, and the change.  Both months are summed per section before the
    full outer join, so the join handles one row per section and side."""
    before = section_residents(read_table(spark, tables_dir, "census"), "residents_before")
    after = section_residents(census_csv_load(spark, tables_dir), "residents_after")
    joined = before.join(after, "COD_SECCION", "full_outer")
    return joined.select("COD_SECCION", "residents_before", "residents_after",
                         (F.col("residents_after") - F.col("residents_before")).alias("change"))


def _export_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    census = read_table(spark, tables_dir, "census")
    t = C.trimmed_names(census)
    return t.select(*[n for n, _ in EXPORT_VALUE_COLUMNS], *C.NAME_COLUMNS)


def export_partitioned_parquet(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Store the trimmed register as Parquet, one folder per district and,
    inside it, per neighbourhood, replacing earlier contents; read it back."""
    frame = _export_frame(spark, tables_dir)
    write_parquet(frame, out, partition_by=C.NAME_COLUMNS, mode="overwrite")
    return read_parquet_back(spark, out, EXPORT_SCHEMA)


def export_partitioned_csv(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Store the trimmed register as header-less comma-separated files laid
    out by district, then neighbourhood, replacing earlier contents; read it back."""
    frame = _export_frame(spark, tables_dir)
    write_csv(frame, out, header=False, mode="overwrite", partition_by=C.NAME_COLUMNS)
    return read_csv_back(spark, out, EXPORT_SCHEMA, header=False)


def census_partitioned_parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed register stored as Parquet partitioned by district and neighbourhood."""
    return export_partitioned_parquet(spark, tables_dir,
                                      run_folder(spark, "census_partitioned_parquet_export") + "/padron")


def census_partitioned_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed register stored as CSV partitioned by district and neighbourhood."""
    return export_partitioned_csv(spark, tables_dir,
                                  run_folder(spark, "census_partitioned_csv_export") + "/padron")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

_NUM = r"^ *[+-]?[0-9]+ *$"


def _field(i: int) -> str:
    return f"f[{i}]"


def _num(i: int, dtype: str) -> str:
    raw = (f"CASE WHEN len(f) >= {i} THEN (CASE WHEN f[{i}] = '\"\"' THEN '0' "
           f"WHEN f[{i}] LIKE '\"%\"' THEN substr(f[{i}], 2, length(f[{i}]) - 2) "
           f"WHEN f[{i}] = '' THEN NULL ELSE f[{i}] END) END")
    return f"CASE WHEN regexp_matches({raw}, '{_NUM}') THEN TRY_CAST(trim({raw}, ' ') AS {dtype}) END"


def _name(i: int) -> str:
    raw = (f"CASE WHEN len(f) >= {i} THEN (CASE WHEN f[{i}] = '\"\"' THEN '0' "
           f"WHEN f[{i}] LIKE '\"%\"' THEN substr(f[{i}], 2, length(f[{i}]) - 2) "
           f"WHEN f[{i}] = '' THEN NULL ELSE f[{i}] END) END")
    return f"trim({raw}, ' ')"


_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT"}

# Register rows from the export lines (fields split on ';', none of the
# export's fields hold a ';' inside quotes).
CSV_LOAD_SQL = ("SELECT " + ",\n  ".join(
    (_name(i) if t == "string" else _num(i, _SQL_TYPES[t])) + f" AS {n}"
    for i, (n, t) in enumerate(C.CENSUS_COLUMNS, start=1))
    + "\nFROM (SELECT string_split(value, ';') AS f FROM census_lines\n"
    "      WHERE value <> '' AND value <> (SELECT value FROM census_lines WHERE line_no = 1 "
    "ORDER BY export_file LIMIT 1)) s")

LOAD_REJECTS_SQL = f"""
SELECT export_file, line_no, value FROM census_lines
WHERE value <> (SELECT value FROM census_lines WHERE line_no = 1 ORDER BY export_file LIMIT 1)
  AND NOT regexp_matches(value, '{VALID_RECORD_PATTERN}')
"""

VALID_LINES = f"FROM (SELECT value FROM census_lines WHERE regexp_matches(value, '{VALID_RECORD_PATTERN}'))"
REGISTER_UPDATE_SQL = f"""
WITH delivered AS ({CSV_LOAD_SQL.replace("FROM census_lines", VALID_LINES, 1)})
SELECT * FROM delivered
UNION
SELECT * REPLACE (trim(DESC_DISTRITO, ' ') AS DESC_DISTRITO, trim(DESC_BARRIO, ' ') AS DESC_BARRIO) FROM census
WHERE COD_SECCION IS NULL OR COD_SECCION NOT IN (SELECT COD_SECCION FROM delivered WHERE COD_SECCION IS NOT NULL)
"""

REGISTER_HISTORY_SQL = f"""
WITH before AS (SELECT DISTINCT * REPLACE (trim(DESC_DISTRITO, ' ') AS DESC_DISTRITO, trim(DESC_BARRIO, ' ') AS DESC_BARRIO) FROM census),
after AS ({REGISTER_UPDATE_SQL})
SELECT *, 1 AS valid_from, 1 AS valid_to FROM (FROM before EXCEPT FROM after)
UNION ALL SELECT *, 1, NULL FROM (FROM before INTERSECT FROM after)
UNION ALL SELECT *, 2, NULL FROM (FROM after EXCEPT FROM before)
"""

_RES = ("coalesce(ESPANOLESHOMBRES, 0) + coalesce(ESPANOLESMUJERES, 0) + "
        "coalesce(EXTRANJEROSHOMBRES, 0) + coalesce(EXTRANJEROSMUJERES, 0)")

MONTH_CHANGE_SQL = f"""
SELECT coalesce(b.COD_SECCION, a.COD_SECCION) AS COD_SECCION, b.r AS residents_before,
       a.r AS residents_after, a.r - b.r AS change
FROM (SELECT COD_SECCION, CAST(sum({_RES}) AS BIGINT) AS r FROM census WHERE COD_SECCION IS NOT NULL
      GROUP BY 1) b
FULL OUTER JOIN (SELECT COD_SECCION, CAST(sum({_RES}) AS BIGINT) AS r FROM ({CSV_LOAD_SQL}) l
                 WHERE COD_SECCION IS NOT NULL GROUP BY 1) a
ON a.COD_SECCION = b.COD_SECCION
"""

PARTITIONED_EXPORT_SQL = """
SELECT COD_DISTRITO, COD_BARRIO, COD_SECCION, COD_EDAD_INT, ESPANOLESHOMBRES, ESPANOLESMUJERES,
       EXTRANJEROSHOMBRES, EXTRANJEROSMUJERES,
       NULLIF(trim(DESC_DISTRITO, ' '), '') AS DESC_DISTRITO, NULLIF(trim(DESC_BARRIO, ' '), '') AS DESC_BARRIO
FROM census
"""
