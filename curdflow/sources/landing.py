"""Parse landed CSV text, line by line, against the declared schemas.

A landed table for one day is every file under ``data-<ds>/<name>.csv/``.  The
lines arrive as rows ``(file_path, line_no, line)``: that is what
``spark.read.text`` gives for real files plus a line number, and it is how the
landing zone is handed to these jobs.  Parsing is done with native string
functions only, so it runs inside whole-stage code generation and scales with
the number of lines, with no per-row Python:

* fields are split on commas outside double quotes; a quoted field has its
  inner quotes doubled; spaces and Unicode are kept as landed;
* an empty field is null, a quoted empty field is an empty string;
* line 1 of each file is its header and must list the declared columns in
  order (a leading byte-order mark is ignored);
* blank lines are not records;
* dates are yyyy-MM-dd naming a real day, timestamps yyyy-MM-dd HH:mm:ss read
  as UTC, integers fit 64 bits, prices are decimal numbers with a point.

Every line is judged on its own, so no step groups a whole file into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curdflow.functions.dates import as_date, parse_iso_date, parse_utc_timestamp
from curdflow.schemas import LANDED, REQUIRED

# One CSV field: a quoted field with doubled inner quotes, or an unquoted run
# without commas and quotes.  The quoted form is an unrolled loop so that the
# regex engine never recurses per character on long fields.
_FIELD = r'"[^"]*(?:""[^"]*)*"|[^,"]*'
_LINE_SHAPE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*$"
# A field with the comma before it; a line read with a comma put in front
# yields one non-empty match per field, so empty fields are never skipped.
_COMMA_FIELD = rf",({_FIELD})"
# The text of non-empty fields; removing it leaves the separating commas.
_FIELD_CONTENT = r'"[^"]*(?:""[^"]*)*"|[^,"]+'

_PATH_DAY = r"(?:^|/)data-(\d{4}-\d{2}-\d{2})/"
_PATH_TABLE = r"([^/]+)\.csv/"

BOM = "﻿"


def header_line(name: str) -> str:
    """The header a landed file of table ``name`` must carry."""
    return ",".join(f.name for f in LANDED[name].fields)


def with_file_info(lines: DataFrame) -> DataFrame:
    """Add ``table_name`` and ``ds`` taken from each line's file path."""
    day = F.regexp_extract("file_path", _PATH_DAY, 1)
    return lines.withColumn("table_name", F.regexp_extract("file_path", _PATH_TABLE, 1)).withColumn(
        "ds", F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))
    )


def select_files(lines: DataFrame, name: str | None = None, ds: dt.date | str | None = None) -> DataFrame:
    """Lines of the files of one table and/or one landing day.

    The path test is a prefix/substring match on the file path, which
    Parquet can use to skip row groups.
    """
    out = lines
    if ds is not None:
        out = out.where(F.col("file_path").contains(f"data-{as_date(ds)}/"))
    if name is not None:
        out = out.where(F.col("file_path").contains(f"/{name}.csv/") | F.col("file_path").startswith(f"{name}.csv/"))
    return out


def _unquote(field: Column) -> Column:
    """Null for an empty field; a quoted field loses its quotes and undoubles inner ones."""
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field == "", F.lit(None).cast("string"))
        .when(field.startswith('"'), F.replace(body, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def shape_ok(line: Column) -> Column:
    """True when every double quote of the line belongs to a well-formed quoted field."""
    return line.rlike(_LINE_SHAPE)


def field_count(line: Column) -> Column:
    """Number of fields of a well-formed line: commas outside quotes, plus one."""
    return F.length(F.regexp_replace(line, _FIELD_CONTENT, "")) + 1


def raw_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a well-formed line, in one regex pass."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_FIELD), F.lit(1))


def field_at(fields: Column, i: int) -> Column:
    """The i-th field (from 0) of ``raw_fields``, unquoted; null when empty or absent."""
    return _unquote(F.try_element_at(fields, F.lit(i + 1)))


def _typed(raw: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, T.DateType):
        return parse_iso_date(raw)
    if isinstance(data_type, T.TimestampType):
        return parse_utc_timestamp(raw)
    if isinstance(data_type, T.LongType):
        return F.when(raw.rlike(r"^[+-]?\d+$"), raw.try_cast("long"))
    if isinstance(data_type, T.DoubleType):
        return F.when(raw.rlike(r"^[+-]?(?:\d+\.?\d*|\.\d+)$"), raw.try_cast("double"))
    raise TypeError(f"no landed parser for {data_type}")


def _reason(ok: Column, count: Column, raws: list[Column], name: str) -> Column:
    """Why a data line does not parse, from its shape, field count and raw fields."""
    schema = LANDED[name]
    n = len(schema.fields)
    unparsable = [
        F.when(raws[i].isNotNull() & _typed(raws[i], f.dataType).isNull(), F.lit(f.name))
        for i, f in enumerate(schema.fields)
        if not isinstance(f.dataType, T.StringType)
    ]
    bad_values = F.nullif(F.concat_ws(", ", *unparsable), F.lit("")) if unparsable else F.lit(None)
    return (
        F.when(~ok, F.lit("broken quoting"))
        .when(count != n, F.concat(F.lit(f"expected {n} fields, found "), count.cast("string")))
        .otherwise(F.concat(F.lit("unparsable: "), bad_values))
    )


def _split_columns(data: DataFrame) -> DataFrame:
    """Add ``_ok`` (quoting well formed), ``_f`` (raw fields) and ``_n`` (field count)."""
    line = F.col("line")
    data = data.withColumn("_ok", shape_ok(line)).withColumn("_f", F.when(F.col("_ok"), raw_fields(line)))
    return data.withColumn("_n", F.when(F.col("_ok"), F.size("_f")))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every data line of any landed table that does not parse.

    Each table's lines are selected by a path predicate (pushed to the scan)
    and judged by that table's own parser, so every line is split once and
    each table's checks compile to compact generated code.  Returns
    ``file_path``, ``line_no``, ``line`` and ``reason``.
    """
    parts = []
    for name in LANDED:
        mine = with_file_info(select_files(lines, name).select("file_path", "line_no", "line"))
        mine = mine.where(F.col("table_name") == name).select("file_path", "line_no", "line")
        recs = parse_records(mine, name)
        # The reason is emitted through a one-element explode: a filter on a
        # generated column stays above the generator, so the parse is not
        # inlined into the filter and evaluated twice.
        judged = recs.select("file_path", "line_no", "line", F.explode(F.array("bad_reason")).alias("reason"))
        parts.append(judged.where(F.col("reason").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_records(lines: DataFrame, name: str, wrapper: str | None = None) -> DataFrame:
    """Parse the data lines of table ``name`` and flag the bad ones.

    Input rows are ``(file_path, line_no, line)`` of that table's files.
    Returns one row per non-blank data line (line_no > 1) with the typed
    declared columns, plus ``file_path``, ``line_no``, ``line``,
    ``bad_reason`` (null when the line parses) and ``required_nulls`` (the
    number of REQUIRED columns that are null).  ``wrapper`` is a pattern of
    names that a price may be wrapped in, as in ``np.float64(21.73)``.
    """
    schema = LANDED[name]
    n = len(schema.fields)
    data = _split_columns(lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != "")))
    raws = [F.when(F.col("_n") == n, field_at(F.col("_f"), i)) for i in range(n)]
    if wrapper:
        wrapped = rf"^(?:{wrapper})\((.*)\)$"
        raws = [
            F.regexp_replace(raw, wrapped, "$1") if isinstance(field.dataType, T.DoubleType) else raw
            for raw, field in zip(raws, schema.fields)
        ]
    data = data.select("file_path", "line_no", "line", "_ok", "_n", *[r.alias(f"_raw{i}") for i, r in enumerate(raws)])
    raw = [F.col(f"_raw{i}") for i in range(n)]
    typed = [_typed(raw[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    reason = _reason(F.col("_ok"), F.col("_n"), raw, name)
    parsed = data.select("file_path", "line_no", "line", *typed, reason.alias("bad_reason"))
    required = [F.col(c).isNull().cast("int") for c in REQUIRED[name]]
    return parsed.withColumn("required_nulls", sum(required[1:], required[0]))


def parse_day_files(lines: DataFrame, name: str, wrapper: str | None = None) -> DataFrame:
    """Every line of table ``name``'s files, parsed and judged in one pass.

    Adds ``is_header`` and ``header_ok`` for line 1 and ``is_record`` for
    non-blank data lines; records carry the typed columns, ``bad_reason`` and
    ``required_nulls`` as in ``parse_records``.
    """
    base = lines.select("file_path", "line_no", "line")
    header = F.regexp_replace(F.col("line"), f"^{BOM}", "")
    is_header = F.col("line_no") == 1
    is_record = (F.col("line_no") > 1) & (F.trim(F.col("line")) != "")
    flagged = base.select(
        "file_path",
        "line_no",
        "line",
        is_header.alias("is_header"),
        (is_header & (header == F.lit(header_line(name)))).alias("header_ok"),
        is_record.alias("is_record"),
    )
    records = parse_records(flagged.where("is_record"), name, wrapper)
    others = flagged.where(~F.col("is_record"))
    for f in LANDED[name].fields:
        others = others.withColumn(f.name, F.lit(None).cast(f.dataType))
    others = others.withColumn("bad_reason", F.lit(None).cast("string")).withColumn("required_nulls", F.lit(0))
    marks = records.select(
        "*", F.lit(False).alias("is_header"), F.lit(False).alias("header_ok"), F.lit(True).alias("is_record")
    )
    return others.unionByName(marks)


def header_check(lines: DataFrame) -> DataFrame:
    """One row per landed file: ``file_path``, ``table_name``, ``header_ok``.

    ``header_ok`` is true when the file's line 1 lists its table's declared
    columns in order; case and spacing count.  A file without a line 1, or of
    an unknown table, is not ok.
    """
    info = with_file_info(lines.select("file_path", "line_no", "line"))
    expected = F.create_map(*[x for name in LANDED for x in (F.lit(name), F.lit(header_line(name)))])
    header = F.regexp_replace(F.col("line"), f"^{BOM}", "")
    per_line = info.select(
        "file_path",
        "table_name",
        F.when(F.col("line_no") == 1, header == F.coalesce(expected[F.col("table_name")], F.lit(None))).alias("ok"),
    )
    return per_line.groupBy("file_path", "table_name").agg(
        F.coalesce(F.bool_or(F.col("ok")), F.lit(False)).alias("header_ok")
    )
