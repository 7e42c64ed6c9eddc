"""Delimited (CSV-like) input.

Two entry points: ``read_delimited`` scans delimited files with Spark's CSV
reader, and ``parse_delimited_lines`` parses delimited records that are
already held as lines of a table, with ``from_csv`` inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header line of the register's ';'-delimited export, in its field order.
CENSUS_HEADER = ('"COD_DISTRITO";"DESC_DISTRITO";"COD_BARRIO";"DESC_BARRIO";"COD_SECCION";'
                 '"COD_EDAD_INT";"ESPANOLESHOMBRES";"ESPANOLESMUJERES";"EXTRANJEROSHOMBRES";'
                 '"EXTRANJEROSMUJERES"')


def read_delimited(spark: SparkSession, path: str, sep: str = ";", empty_value: str = "0",
                   schema=None, encoding: str = "UTF-8", quote: str = '"') -> DataFrame:
    """Scan delimited files that carry a header line.

    A quoted empty field reads as ``empty_value``; an unquoted empty field
    is NULL.  Pass ``schema`` to skip the extra pass that type inference
    costs; without it types are inferred.
    """
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("quote", quote).option("escape", quote).option("emptyValue", empty_value)
              .option("encoding", encoding))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def header_names(header: str, sep: str = ";", quote: str = '"') -> list[str]:
    """Field names of a header line, quotes removed."""
    names = []
    for field in header.split(sep):
        field = field.strip(" ")
        if len(field) >= 2 and field[0] == quote and field[-1] == quote:
            field = field[1:-1]
        names.append(field)
    return names


def parse_delimited_lines(lines: DataFrame, header: str, value: str = "value",
                          sep: str = ";", quote: str = '"', empty_value: str = "0",
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each line of column ``value`` as one delimited record.

    Fields are named by ``header`` and returned as strings, in the header's
    order, after the ``keep`` columns.  Lines equal to the header and empty
    lines are not records and are dropped.  A short record gives NULL for
    its missing fields; fields past the header's width are ignored; a quoted
    empty field reads as ``empty_value``.
    """
    names = header_names(header, sep, quote)
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    options = {"sep": sep, "quote": quote, "escape": quote, "emptyValue": empty_value, "mode": "PERMISSIVE"}
    record = F.from_csv(F.col(value), ddl, options)
    body = lines.filter((F.col(value) != header) & (F.col(value) != ""))
    return body.select(*keep, *[record.getField(n).alias(n) for n in names])
