"""Reading landed feed files: header check, line splitting, typed rows and
rejections.

Everything works on rows shaped like a landed-lines table (``file_name``,
``landed_at``, ``line_no``, ``line``) so the same expressions serve the batch
jobs over the lines table and the streaming job, which turns each new file
into such rows. All parsing is Spark column expressions: nothing leaves the
JVM and nothing is grouped by file except one small row per landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import columns as C
from cardwatch.functions.numeric import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NAN_PATTERN,
    label_from_number,
    parse_decimal,
    trim_space,
)
from cardwatch.operators.ordering import with_position
from cardwatch.session import broadcast_few, cut_lineage

N_FIELDS = len(C.TRANSACTION_COLUMNS)
#: Most files whose table is broadcast, at about 100 bytes each.
BROADCAST_FILES = 200_000
BOM = "﻿"

# Splits on commas that are outside double quotes (an even number of quotes follows).
_QUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def strip_line_end(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def header_ok(line: Column) -> Column:
    """Whether a header line names the 31 columns in file order, after removing
    a leading byte-order mark and a trailing carriage return."""
    cleaned = F.regexp_replace(strip_line_end(line), f"^{BOM}", "")
    return F.coalesce(cleaned == F.lit(C.HEADER_LINE), F.lit(False))


def split_fields(line: Column, unquote: bool = True) -> Column:
    """Fields of a data line; double quotes enclose a field, and ``unquote`` removes them."""
    text = strip_line_end(line)
    quoted = F.split(text, _QUOTED_COMMA, -1)
    if unquote:
        quoted = F.transform(quoted, lambda f: F.regexp_replace(f, r'^\s*"(.*)"\s*$', "$1"))
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ",", -1))


def landings(lines: DataFrame) -> DataFrame:
    """One row per (file_name, landed_at) with ``landing_no`` (1 = earliest),
    whether its header is valid, and its raw header line."""
    keys = ["file_name", "landed_at"]
    # Only header lines are read as text; a landing without one still counts.
    first = lines.where("line_no = 0").groupBy(*keys).agg(F.max("line").alias("header"))
    heads = lines.select(*keys).distinct().join(first, keys, "left")
    w = Window.partitionBy("file_name").orderBy("landed_at")
    return heads.withColumn("landing_no", F.row_number().over(w)).withColumn(
        "accepted", (F.col("landing_no") == 1) & header_ok(F.col("header"))
    )


def accepted_files(lines: DataFrame) -> DataFrame:
    """Accepted files (first landing, valid header) with ``batch_id`` 0, 1, 2...
    in (landed_at, file_name) order. One row per file; header-only files count."""
    acc = landings(lines).where("accepted").select("file_name", "landed_at")
    ordered = acc.withColumn("landed_us", F.unix_micros(F.col("landed_at").cast("timestamp")))
    return with_position(ordered, ["landed_us", "file_name"], "batch_id").drop("landed_us")


def split_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines (line_no > 0) with their ``fields`` and ``n_fields``."""
    data = lines.where((F.col("line_no") > 0) & (strip_line_end(F.col("line")) != ""))
    return data.withColumn("fields", split_fields(F.col("line"))).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def wrong_field_count(line: Column) -> Column:
    """Whether a data line is rejected: not empty, and without exactly 31 fields."""
    return (strip_line_end(line) != "") & (F.size(split_fields(line, unquote=False)) != N_FIELDS)


def typed_columns(values: Column) -> list[Column]:
    """The 31 typed transaction columns from an array of 31 parsed numbers."""
    cells = [F.get(values, F.lit(i)) for i in range(N_FIELDS)]
    return [(label_from_number(x) if c == C.LABEL else x).alias(c) for c, x in zip(C.TRANSACTION_COLUMNS, cells)]


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The data lines with 31 fields, with the numbers in them as the array ``values``.

    One expression parses all cells: 31 copies of it take long to compile. It stands in an
    ``explode`` of one element because filters on its result would otherwise repeat it."""
    values = F.transform("fields", parse_decimal)
    return split_lines(lines).where(F.col("n_fields") == N_FIELDS).withColumn("values", F.explode(F.array(values)))


def typed_rows(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """One typed row per kept data line of an accepted file:
    file_name, line_no, batch_id and the 31 columns (bad numbers become null)."""
    files = files if files is not None else accepted_files(lines)
    accepted = lines.join(broadcast_few(files, BROADCAST_FILES), ["file_name", "landed_at"])
    return parsed_lines(accepted).select(
        "file_name", "line_no", F.col("batch_id").cast("long").alias("batch_id"), *typed_columns(F.col("values"))
    )


REJECTION_SCHEMA = "file_name string, landed_at timestamp, line_no int, reason string, n_fields int, line string"


def rejections(lines: DataFrame) -> DataFrame:
    """Every rejected landing and every rejected line with its reason.

    'relanded': a later landing of a file name already seen; 'bad_header': a
    first landing whose header is wrong (its lines get no rows of their own);
    'field_count': a non-empty data line of an accepted file that does not
    split into exactly 31 fields.
    """
    land = cut_lineage(landings(lines))
    relanded = land.where(F.col("landing_no") > 1).select(
        "file_name", "landed_at", F.lit(None).cast("int").alias("line_no"), F.lit("relanded").alias("reason"),
        F.lit(None).cast("int").alias("n_fields"), F.lit(None).cast("string").alias("line"),
    )
    bad = land.where((F.col("landing_no") == 1) & ~F.col("accepted")).select(
        "file_name", "landed_at", F.lit(0).alias("line_no"), F.lit("bad_header").alias("reason"),
        F.lit(None).cast("int").alias("n_fields"), F.col("header").alias("line"),
    )
    acc = broadcast_few(land.where("accepted").select("file_name", "landed_at"), BROADCAST_FILES)
    wrong = split_lines(lines).join(acc, ["file_name", "landed_at"]).where(F.col("n_fields") != N_FIELDS).select(
        "file_name", "landed_at", "line_no", F.lit("field_count").alias("reason"), "n_fields", "line"
    )
    return relanded.unionByName(bad).unionByName(wrong)


def cells(lines: DataFrame) -> DataFrame:
    """One row per cell of the 31-field data lines of accepted files:
    file_name, line_no, position (1..31), column_name, cell (unquoted) and value."""
    acc = broadcast_few(landings(lines).where("accepted").select("file_name", "landed_at"), BROADCAST_FILES)
    rows = split_lines(lines).join(acc, ["file_name", "landed_at"]).where(F.col("n_fields") == N_FIELDS)
    names = F.array(*[F.lit(c) for c in C.TRANSACTION_COLUMNS])
    exploded = rows.select("file_name", "line_no", F.posexplode("fields").alias("pos", "cell"))
    return exploded.select(
        "file_name",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.element_at(names, F.col("pos") + 1).alias("column_name"),
        "cell",
        parse_decimal(F.col("cell")).alias("value"),
    )


def column_inference(lines: DataFrame) -> DataFrame:
    """Per header column: the type inference from the cells would give
    (INT, DOUBLE or STRING), with cell, empty and non-numeric counts."""
    c = cells(lines)
    t = trim_space(F.col("cell"))
    non_empty = t != ""
    is_number = t.rlike(DECIMAL_PATTERN) | t.rlike(NAN_PATTERN)
    as_long = F.when(t.rlike(INTEGER_PATTERN) & (F.length(F.regexp_replace(t, "^[+-]?0*", "")) <= 10), t.cast("long"))
    is_int = as_long.between(-(2**31), 2**31 - 1)
    agg = c.groupBy("position", "column_name").agg(
        F.count("*").alias("n_cells"),
        F.count_if(~non_empty).alias("n_empty"),
        F.count_if(non_empty & ~is_number).alias("n_not_number"),
        F.count_if(non_empty).alias("n_non_empty"),
        F.count_if(non_empty & F.coalesce(is_int, F.lit(False))).alias("n_int"),
    )
    inferred = (
        F.when(F.col("n_non_empty") == 0, F.lit("STRING"))
        .when(F.col("n_int") == F.col("n_non_empty"), F.lit("INT"))
        .when(F.col("n_not_number") == 0, F.lit("DOUBLE"))
        .otherwise(F.lit("STRING"))
    )
    frame = lines.sparkSession.createDataFrame(
        list(enumerate(C.TRANSACTION_COLUMNS, start=1)), "position int, column_name string"
    )
    return frame.join(agg, ["position", "column_name"], "left").select(
        "position", "column_name",
        F.coalesce(inferred, F.lit("STRING")).alias("inferred_type"),
        *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in ["n_cells", "n_empty", "n_not_number"]],
    )


def complete_features(rows: DataFrame) -> DataFrame:
    """Typed rows with no null in Time, V1..V28 or Amount (Class may be null)."""
    # As text, since the stream asks this of every file and building 30 columns takes longer than the check.
    return rows.where(" AND ".join(f"{c} IS NOT NULL" for c in C.KMEANS_COLUMNS))
