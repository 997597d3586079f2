"""Parsing car-price CSV exports held in a landing table into typed car rows, on the JVM.

Each file's bytes are decoded and split into lines inside the row that holds the file, so the
header travels with its data lines and no join or shuffle is needed. Each line is split once:
quotes around a field are removed, a quoted comma stays in its field, and a doubled quote inside
quotes is one quote. Fields are matched to the target columns by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.config import spread
from gapwise.sources.tables import read_landing_folder

# Target columns of a car export after the leading row-number column, matched by header name.
CAR_EXPORT_COLUMNS = (
    ("model_key", "string"),
    ("mileage", "bigint"),
    ("engine_power", "bigint"),
    ("fuel", "string"),
    ("paint_color", "string"),
    ("car_type", "string"),
    ("private_parking_available", "boolean"),
    ("has_gps", "boolean"),
    ("has_air_conditioning", "boolean"),
    ("automatic_car", "boolean"),
    ("has_connect", "boolean"),
    ("has_speed_regulator", "boolean"),
    ("winter_tires", "boolean"),
    ("rental_price_per_day", "bigint"),
)
# Tokens that mean a missing value in the exports.
MISSING_TOKENS = ("", "NA", "n/a")
# A field with the comma before it: quoted, or up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

RAW_CAR_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("line_number", T.LongType(), False),
        T.StructField("row_index", T.LongType()),
    ]
    + [
        T.StructField(name, {"bigint": T.LongType(), "string": T.StringType(), "boolean": T.BooleanType()}[kind])
        for name, kind in CAR_EXPORT_COLUMNS
    ]
)


def _fields(line: Column) -> Column:
    """The fields of one line, however many there are."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _typed(raw: Column, kind: str) -> Column:
    value = F.when(~raw.isin(*MISSING_TOKENS), raw)
    if kind == "bigint":
        return value.try_cast("bigint")
    if kind == "boolean":
        return F.when(value == "True", F.lit(True)).when(value == "False", F.lit(False))
    return value


def _lines_of(content: str) -> Column:
    """The lines of a file; invalid UTF-8 sequences become U+FFFD and a leading BOM goes."""
    text = F.regexp_replace(F.expr(f"make_valid_utf8(CAST({content} AS STRING))"), "^\ufeff", "")
    return F.split(text, "\r?\n")


def header_names(content: str = "content") -> Column:
    """The column names in the first line of a CSV file's bytes."""
    return _fields(_lines_of(content)[0])


def parse_car_exports(landing: DataFrame) -> DataFrame:
    """One row per non-empty data line of every '.csv' file of a landing table."""
    files = spread(landing.where(F.col("path").endswith(".csv")).select("path", "content"), "path")
    lines = F.when(F.col("path").endswith(".csv"), _lines_of("content"))
    staged = files.select(
        "path",
        lines[0].alias("_header"),
        F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1))), lambda s: s != "").alias("_lines"),
    )
    header = staged.withColumn("_names", _fields(F.col("_header")))
    exploded = header.select("path", "_names", F.posexplode("_lines").alias("_pos", "_line"))
    with_fields = exploded.withColumn("_f", _fields(F.col("_line")))

    def by_name(name: str) -> Column:
        position = F.array_position(F.col("_names"), F.lit(name))
        return F.when(position > 0, F.get(F.col("_f"), position.cast("int") - 1))

    return with_fields.select(
        "path",
        (F.col("_pos") + 1).cast("bigint").alias("line_number"),
        _typed(F.col("_f")[0], "bigint").alias("row_index"),
        *[_typed(by_name(name), kind).alias(name) for name, kind in CAR_EXPORT_COLUMNS],
    )


def read_car_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of car CSV exports by the same rules; each file's own header names its columns."""
    return parse_car_exports(read_landing_folder(spark, path))
