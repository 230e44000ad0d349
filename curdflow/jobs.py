"""Runnable jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the landed
tables (``shoppers``, ``cheeses``, ``utms``, ``purchases``,
``sales_transformed`` and ``landing_lines`` as Parquet), plus keyword
parameters with defaults, and returns a DataFrame.  Jobs that write (sinks,
merges, staging) work in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curdflow.functions import dates as D
from curdflow.functions.columns import category_label as label_expr
from curdflow.functions.columns import stamp_batch_date as stamp
from curdflow.functions.columns import total_revenue as revenue_expr
from curdflow.functions.draws import Draws
from curdflow.functions.vocab import UTM_CONTENTS, UTM_SOURCES
from curdflow.operators import enrich as E
from curdflow.operators import forecast as U
from curdflow.operators import history as S
from curdflow.operators import merge as M
from curdflow.operators import quality as Q
from curdflow.operators import reports as R
from curdflow.plans import daily, generate
from curdflow.plans.staging import ANY_NAME, TABLE_ORDER, LoadRejected, StagingArea, check_load
from curdflow.plans.target import RevenueTable, write_partitioned
from curdflow.plans.versions import VersionedTable
from curdflow.schemas import KEY_COLUMN, LANDED, SALES, TARGET_COLUMNS, TYPED_TABLE, UTMS, columns
from curdflow.session import enable_adaptive, literal_rows, new_work_dir, stable
from curdflow.sources import csv_files
from curdflow.sources import landing as L
from curdflow.sources.tables import LandedTables
from curdflow.streaming.ingest import IncrementalIngest, land_sales

LOG = logging.getLogger("curdflow")
RUN_DATE = dt.date(2024, 1, 15)
SEED = generate.DEFAULT_SEED
SALES_COLUMNS = columns(SALES)
# Landed dimension -> the column that tells when a sale's key last landed in it.
ORPHAN_DAYS = {"users": "user_day", "cheeses": "cheese_day", "utms": "utm_day"}
LOAD_REPORT = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()), T.StructField("rows", T.LongType())]
)
TABLE_COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def _tables(spark: SparkSession, tables_dir: str) -> LandedTables:
    enable_adaptive(spark)
    return LandedTables(spark, tables_dir)


def _day_inputs(t: LandedTables, ds) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return t.day("sales", ds), t.day("users", ds), t.day("cheeses", ds), t.day("utms", ds)


def _file_days(t: LandedTables, name: str | None = None) -> list[dt.date]:
    """The days on which files (of table ``name``, if given) landed, ascending."""
    files = L.with_file_info(t.landing_lines().select("file_path").distinct())
    if name is not None:
        files = files.where(F.col("table_name") == name)
    days = sorted(row["ds"] for row in files.where("ds is not null").select("ds").distinct().collect())
    if not days:
        raise ValueError("no landed files")
    return days


def _first_landed_day(t: LandedTables, name: str | None = None) -> dt.date:
    """The earliest landing day (of table ``name``, if given): the default of line-based jobs."""
    return _file_days(t, name)[0]


def _stored(
    spark: SparkSession, t: LandedTables, work: str, target: str | None = None, database: str | None = None
) -> RevenueTable:
    """The revenue table at ``target``, used in place and lasting between runs.

    Without a target, a copy of ``sales_transformed`` under ``work`` stands in
    for it; its rows keep the day partition they are stored under.
    """
    if target is not None:
        table = RevenueTable(spark, target, database=database)
        table.ensure()
        return table
    table = RevenueTable(spark, f"{work}/sales_transformed", database=database)
    table.overwrite_all(t.target())
    return table


# -- scalar functions ------------------------------------------------------
def sale_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC calendar day of every sale timestamp (the partition value)."""
    p = _tables(spark, tables_dir).landed("sales")
    return p.select("sale_id", "sale_date", D.utc_day(F.col("sale_date")).alias("sale_day"))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sale, price times quantity unrounded, with the same day's catalogue."""
    t = _tables(spark, tables_dir)
    p = t.landed("sales").select("sale_id", "ds", "cheese_id", "quantity")
    c = t.landed("cheeses").select("ds", "cheese_id", "price")
    j = p.join(c, ["ds", "cheese_id"], "inner")
    return j.select("sale_id", "ds", "quantity", "price", revenue_expr(F.col("price"), F.col("quantity")).alias("total_revenue"))


def format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale timestamp as yyyy-MM-dd HH:mm:ss in UTC, as landed files carry it."""
    p = _tables(spark, tables_dir).landed("sales")
    return p.select("sale_id", "sale_date", D.utc_text(F.col("sale_date")).alias("sale_date_text"))


def parse_batch_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-date texts written three ways, parsed to midnight or passed through."""
    p = _tables(spark, tables_dir).landed("sales")
    days = p.select("ds").where(F.col("ds").isNotNull()).distinct()
    forms = days.select(
        F.explode(
            F.array(
                F.date_format("ds", "yyyy-MM-dd"),
                F.concat_ws("-", F.year("ds").cast("string"), F.month("ds").cast("string"), F.dayofmonth("ds").cast("string")),
                F.concat(F.date_format("ds", "yyyy-MM-dd"), F.lit(" 00:00:00")),
            )
        ).alias("raw_date")
    ).distinct()
    return forms.select("raw_date", D.parse_batch_date(F.col("raw_date")).alias("parsed"))


def stamp_batch_date(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """A day's campaign tags with ``updated_at`` set to the batch date."""
    u = _tables(spark, tables_dir).day("utms", ds)
    return stamp(u, ds).select(*columns(UTMS))


def category_label(spark: SparkSession, tables_dir: str, swiss_names: list[str] | None = None) -> DataFrame:
    """Label every catalogue row Swiss or Other by its name.

    Without a list, the Swiss names are those the catalogue lands with type
    Swiss; they are looked up with a join, never collected.
    """
    c = _tables(spark, tables_dir).landed("cheeses").select("cheese_id", "cheese_name", "cheese_type")
    if swiss_names is not None:
        return c.select("cheese_id", "cheese_name", label_expr(F.col("cheese_name"), swiss_names).alias("label"))
    swiss = c.where(F.col("cheese_type") == "Swiss").select("cheese_name").distinct().withColumn("_swiss", F.lit(True))
    j = c.join(swiss, "cheese_name", "left")
    return j.select(
        "cheese_id", "cheese_name", F.when(F.col("_swiss"), F.lit("Swiss")).otherwise(F.lit("Other")).alias("label")
    )


# -- draws -------------------------------------------------------------------
def _count(df: DataFrame) -> int:
    return int(df.count())


def uuid_key(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A version-4 UUID key for each of n rows, n = the number of sales rows."""
    n = _count(_tables(spark, tables_dir).landed("sales"))
    d = Draws(seed, "uuid_key", RUN_DATE)
    return spark.range(n).select(F.col("id"), d.uuid4("uuid").alias("uuid"))


def person_name(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A full name for each of n rows, n = the number of shopper rows."""
    n = _count(_tables(spark, tables_dir).landed("users"))
    d = Draws(seed, "person_name", RUN_DATE)
    return spark.range(n).select(F.col("id"), d.person_name("person_name").alias("person_name"))


def birth_date(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, seed: int = SEED) -> DataFrame:
    """A birth date, age 18 to 70 on ``as_of``, for each shopper row."""
    n = _count(_tables(spark, tables_dir).landed("users"))
    d = Draws(seed, "birth_date", as_of)
    return spark.range(n).select(F.col("id"), d.birth_date(F.lit(D.as_date(as_of))).alias("date_of_birth"))


def date_between(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, seed: int = SEED) -> DataFrame:
    """A day in the three years up to ``as_of``, for each shopper row."""
    n = _count(_tables(spark, tables_dir).landed("users"))
    d = Draws(seed, "date_between", as_of)
    return spark.range(n).select(F.col("id"), d.within_three_years(F.lit(D.as_date(as_of)), "day").alias("day"))


def uniform_price(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A whole-cent price from 5.00 to 25.00 for each sales row."""
    n = _count(_tables(spark, tables_dir).landed("sales"))
    d = Draws(seed, "uniform_price", RUN_DATE)
    return spark.range(n).select(F.col("id"), d.price_cents().alias("price"))


def categorical_choice(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A uniform source and ad-content pick (null among the content choices) per tag row."""
    n = _count(_tables(spark, tables_dir).landed("utms"))
    d = Draws(seed, "categorical_choice", RUN_DATE)
    return spark.range(n).select(
        F.col("id"), d.choice("utm_source", UTM_SOURCES).alias("utm_source"), d.choice("utm_content", UTM_CONTENTS).alias("utm_content")
    )


def random_quantity(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A quantity from 1 to 9 for each sales row."""
    n = _count(_tables(spark, tables_dir).landed("sales"))
    d = Draws(seed, "random_quantity", RUN_DATE)
    return spark.range(n).select(F.col("id"), d.quantity().alias("quantity"))


# -- generators ----------------------------------------------------------
def gen_users(spark: SparkSession, tables_dir: str, ds=RUN_DATE, seed: int = SEED) -> DataFrame:
    """As many generated shoppers as landed on ``ds``."""
    n = _count(_tables(spark, tables_dir).day("users", ds))
    return generate.gen_users(spark, n, ds, seed)


def gen_cheeses(spark: SparkSession, tables_dir: str, ds=RUN_DATE, seed: int | None = None) -> DataFrame:
    """A generated 30-product catalogue standing in for the one landed on ``ds``.

    Every call draws new ids and prices, unless a seed is given; the landed
    catalogue's rows (an order-independent hash of them) enter the draw.
    """
    landed = _tables(spark, tables_dir).day("cheeses", ds)
    digest = landed.agg(F.bit_xor(F.xxhash64(*landed.columns)).alias("h")).first()["h"] or 0
    return generate.gen_cheeses(spark, ds, (secrets.randbits(62) if seed is None else seed) ^ int(digest))


def gen_utms(spark: SparkSession, tables_dir: str, ds=RUN_DATE, seed: int = SEED) -> DataFrame:
    """As many generated campaign tags as landed on ``ds``."""
    n = _count(_tables(spark, tables_dir).day("utms", ds))
    return generate.gen_utms(spark, n, ds, seed)


def gen_sales(spark: SparkSession, tables_dir: str, n: int = 1000, ds=RUN_DATE, seed: int = SEED) -> DataFrame:
    """``n`` generated sales drawing their keys from the dimensions landed on ``ds``."""
    t = _tables(spark, tables_dir)
    return generate.gen_sales(spark, n, ds, t.day("users", ds), t.day("cheeses", ds), t.day("utms", ds), seed)


def gen_daily_batch(spark: SparkSession, tables_dir: str, ds=RUN_DATE, seed: int = SEED) -> DataFrame:
    """Generate a batch as large as the sales landed on ``ds``; summarise each table."""
    n = _count(_tables(spark, tables_dir).day("sales", ds))
    return generate.batch_summary(generate.gen_daily_batch(spark, n, ds, seed))


def generate_and_land_day(spark: SparkSession, tables_dir: str, ds=RUN_DATE, seed: int = SEED, root: str | None = None) -> DataFrame:
    """Generate a day's batch, sized by the sales landed on ``ds``, and land it as CSV."""
    n = _count(_tables(spark, tables_dir).day("sales", ds))
    batch = generate.gen_daily_batch(spark, n, ds, seed)
    return generate.land_batch(batch, root or new_work_dir(spark, "landing"), ds)


# -- landing, scans and sinks ---------------------------------------------------
def csv_sink(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Write a day's landed sales as header CSV and read them back typed."""
    rows = _tables(spark, tables_dir).day("sales", ds).select(*SALES_COLUMNS)
    path = f"{new_work_dir(spark, 'csv-sink')}/sales.csv"
    csv_files.write_csv(rows, path)
    return csv_files.read_csv(spark, path, SALES)


def land_daily_batch(spark: SparkSession, tables_dir: str, ds=RUN_DATE, root: str | None = None) -> DataFrame:
    """Land a day's four landed tables as CSV under ``data-<ds>/``; count rows read back."""
    t = _tables(spark, tables_dir)
    batch = {}
    for name in TABLE_ORDER:
        rows = t.day(name, ds).select(*columns(LANDED[name]))
        if rows.limit(1).count():
            batch[name] = rows
    root = root or new_work_dir(spark, "landing")
    if not batch:
        csv_files.note_tables_without_rows(spark, root, ds, list(TABLE_ORDER))
        return literal_rows(spark, [], TABLE_COUNTS)
    return generate.land_batch(batch, root, ds)


def csv_scan(spark: SparkSession, tables_dir: str, ds=None, table: str = "sales") -> DataFrame:
    """One table-day of landed CSV lines, typed; any malformed line fails the scan."""
    t = _tables(spark, tables_dir)
    ds = ds or _first_landed_day(t, table)
    lines = L.select_files(t.landing_lines(), table, ds)
    parsed = L.parse_day_files(lines, table)
    check = check_load(parsed)
    problems = [p for p in check.reasons() if "REQUIRED" not in p]
    if problems:
        raise ValueError(f"scan of {table} for {D.as_date(ds)} failed: " + "; ".join(problems))
    return parsed.where("is_record").select(*columns(LANDED[table]))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with whether its header lists its table's columns in order."""
    return L.header_check(_tables(spark, tables_dir).landing_lines())


def bad_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every landed data line that does not parse against its table."""
    return L.bad_lines(_tables(spark, tables_dir).landing_lines())


def complete_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing dates on which all four tables landed at least one row."""
    t = _tables(spark, tables_dir)
    typed = [t.landed(name).select(F.lit(name).alias("table_name"), "ds") for name in TABLE_ORDER]
    lines = L.with_file_info(t.landing_lines())
    landed = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != "") & F.col("table_name").isin(TABLE_ORDER))
    seen = landed.select("table_name", "ds")
    for df in typed:
        seen = seen.unionByName(df)
    per_day = seen.where(F.col("ds").isNotNull()).distinct().groupBy("ds").agg(F.count(F.lit(1)).alias("_tables"))
    return per_day.where(F.col("_tables") == len(TABLE_ORDER)).select("ds")


def _staging(spark: SparkSession, label: str) -> StagingArea:
    work = new_work_dir(spark, label)
    return StagingArea(spark, f"{work}/staging", f"{work}/scratch")


def _load(spark: SparkSession, tables_dir: str, name: str, ds) -> DataFrame:
    t = _tables(spark, tables_dir)
    ds = ds or _first_landed_day(t, name)
    return _staging(spark, f"load-{name}").load_lines(t.landing_lines(), name, ds)


def _load_first_accepted(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load the landed days of a table in turn until one is accepted; if none is, raise the first rejection."""
    t = _tables(spark, tables_dir)
    staging, rejections = _staging(spark, f"load-{name}"), []
    for day in _file_days(t, name):
        try:
            return staging.load_lines(t.landing_lines(), name, day)
        except LoadRejected as exc:
            LOG.warning("%s; trying the next landed day", exc)
            rejections.append(exc)
    raise rejections[0]


def load_users(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Validate and stage a day's landed users file(s), by default those of the first day that is accepted."""
    return _load(spark, tables_dir, "users", ds) if ds else _load_first_accepted(spark, tables_dir, "users")


def load_cheeses(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Validate and stage a day's landed product catalogue."""
    return _load(spark, tables_dir, "cheeses", ds)


def load_cheeses_lenient(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Validate and stage a day's landed catalogue, whatever name its prices are wrapped in, as in float(21.73)."""
    t = _tables(spark, tables_dir)
    ds = ds or _first_landed_day(t, "cheeses")
    return _staging(spark, "load-cheeses-lenient").load_lines(t.landing_lines(), "cheeses", ds, ANY_NAME)


def load_utms(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Validate and stage a day's landed campaign tags, by default those of the first day that is accepted."""
    return _load(spark, tables_dir, "utms", ds) if ds else _load_first_accepted(spark, tables_dir, "utms")


def load_sales(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Validate and stage a day's landed sales, by default those of the first day that is accepted."""
    return _load(spark, tables_dir, "sales", ds) if ds else _load_first_accepted(spark, tables_dir, "sales")


def stage_day(spark: SparkSession, tables_dir: str, ds=None) -> DataFrame:
    """Stage a landed day's four tables independently; report each load."""
    t = _tables(spark, tables_dir)
    ds = ds or _first_landed_day(t)
    report = _staging(spark, "stage-day").stage_day(t.landing_lines(), ds)
    rows = [(name, status, n) for name, status, n, _ in report]
    return literal_rows(spark, rows, LOAD_REPORT)


def required_check(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Null counts of every REQUIRED column in a day's landed batch (17 rows)."""
    t = _tables(spark, tables_dir)
    parts = [
        Q.required_nulls(t.day(name, ds), name).withColumn("table_name", F.lit(TYPED_TABLE[name])) for name in TABLE_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def truncate_load(spark: SparkSession, tables_dir: str, first_day=dt.date(2024, 1, 14), second_day=RUN_DATE) -> DataFrame:
    """Load two days of shoppers into staging in turn; a rejected day keeps the old rows."""
    t = _tables(spark, tables_dir)
    staging = _staging(spark, "truncate-load")
    for d in (first_day, second_day):
        try:
            staging.load_rows(t.day("users", d), "users")
        except LoadRejected as exc:
            LOG.warning("shoppers of %s rejected, staging unchanged: %s", d, exc)
    return staging.read("users")


def preview_head(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """The first five of a day's landed sales in sale_id order, for a log."""
    rows = _tables(spark, tables_dir).day("sales", ds).select(*SALES_COLUMNS)
    return Q.preview_head(rows, SALES_COLUMNS, 5)


# -- the stored target -------------------------------------------------------------
def ensure_target(spark: SparkSession, tables_dir: str, target: str | None = None, database: str | None = None) -> DataFrame:
    """Create the namespace and table if absent; an existing table keeps its rows.

    Without a ``database``, the namespace is a new one named after this run.
    """
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "ensure-target")
    return _stored(spark, t, work, target, database or f"retail_{work[-8:]}").ensure()


def day_partitioned_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the revenue rows partitioned by the UTC day of sale_date; read back."""
    rows = _tables(spark, tables_dir).target().select(*TARGET_COLUMNS)
    return write_partitioned(rows, f"{new_work_dir(spark, 'partitioned')}/sales_transformed")


def read_target_days(spark: SparkSession, tables_dir: str, from_day=dt.date(2024, 1, 10), to_day=dt.date(2024, 1, 20)) -> DataFrame:
    """Stored rows of a range of days, reading only those partitions."""
    day = F.col("sale_day").between(D.as_date(from_day), D.as_date(to_day))
    return _tables(spark, tables_dir).target().where(day & F.col("sale_date").isNotNull())


# -- the star join ----------------------------------------------------------------
def filter_sale_day(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """A landed batch's sales dated on the run date (UTC)."""
    return E.filter_sale_day(_tables(spark, tables_dir).day("sales", ds), ds).select(*SALES_COLUMNS)


def join_users(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """A landed batch's sales with the buyer's name from the same day's shoppers."""
    t = _tables(spark, tables_dir)
    return E.join_users(t.day("sales", ds), t.day("users", ds)).select(*SALES_COLUMNS, "user_name")


def join_cheeses(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """A landed batch's sales with product name, type and price of the same day."""
    t = _tables(spark, tables_dir)
    return E.join_cheeses(t.day("sales", ds), t.day("cheeses", ds)).select(*SALES_COLUMNS, "cheese_name", "cheese_type", "price")


def join_utms(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """A landed batch's sales with the five campaign attributes of the same day."""
    t = _tables(spark, tables_dir)
    cols = ["utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content"]
    return E.join_utms(t.day("sales", ds), t.day("utms", ds)).select(*SALES_COLUMNS, *cols)


def project_enriched(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """A landed batch's sales with all dimension attributes (sale_date not filtered)."""
    return E.project_enriched(*_day_inputs(_tables(spark, tables_dir), ds))


def enrich_daily_sales(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """The merge source of a run date before projection (15 columns)."""
    return E.enrich_daily_sales(*_day_inputs(_tables(spark, tables_dir), ds), ds)


def project_target(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """The merge source of a run date in the 13 target columns."""
    return E.merge_source(*_day_inputs(_tables(spark, tables_dir), ds), ds)


def late_sales(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Sales of a batch that the run-date filter drops, with how late they are."""
    return E.late_sales(_tables(spark, tables_dir).day("sales", ds), ds)


def orphan_sales(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Run-date sales the star join drops, with the dimensions they miss."""
    return E.orphan_sales(*_day_inputs(_tables(spark, tables_dir), ds), ds)


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Dimension keys landed more than once on a day, which multiply sales."""
    t = _tables(spark, tables_dir)
    parts = [E.duplicate_keys(t.day(name, ds), TYPED_TABLE[name], KEY_COLUMN[name]) for name in ("users", "cheeses", "utms")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- merge ----------------------------------------------------------------------
def _merge_inputs(spark: SparkSession, tables_dir: str, ds) -> tuple[DataFrame, DataFrame]:
    """The stored rows and the day's merge source, computed once for all that reads it."""
    t = _tables(spark, tables_dir)
    return t.target(), stable(E.merge_source(*_day_inputs(t, ds), ds), new_work_dir(spark, "merge-source"))


def merge_update_matched(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Target rows matched by the day's source, carrying the source values."""
    target, source = _merge_inputs(spark, tables_dir, ds)
    return M.updated_rows(target, source)


def merge_insert_unmatched(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Source rows of the day whose sale_id is not yet in the target."""
    target, source = _merge_inputs(spark, tables_dir, ds)
    return M.inserted_rows(target, source)


def merge_upsert(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """The revenue table after upserting a day's source; fails when ambiguous."""
    target, source = _merge_inputs(spark, tables_dir, ds)
    M.check_cardinality(target, source)
    return M.upsert(target.select(*TARGET_COLUMNS), source)


def merge_cardinality_check(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """sale_ids with several source rows and a target row: the merge must fail on any."""
    target, source = _merge_inputs(spark, tables_dir, ds)
    return M.cardinality_violations(target, source)


def duplicate_source_keys(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """sale_ids repeated in a day's merge source, with whether the target has them."""
    target, source = _merge_inputs(spark, tables_dir, ds)
    return M.duplicate_source_keys(source, target)


def affected_days(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Stored days a run date's merge rewrites."""
    target, source = _merge_inputs(spark, tables_dir, ds)
    return M.affected_days(target, source)


def emptied_days(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Stored days a run date's merge leaves without rows, with their size before."""
    target, source = _merge_inputs(spark, tables_dir, ds)
    return M.emptied_days(target, source)


def merge_into_partitioned(spark: SparkSession, tables_dir: str, ds=RUN_DATE, target: str | None = None) -> DataFrame:
    """Upsert a day into the stored day-partitioned table; rewrite only affected days."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "merge")
    table = _stored(spark, t, work, target)
    table.merge(E.merge_source(*_day_inputs(t, ds), ds), f"{work}/scratch")
    return table.read()


def transform_day(spark: SparkSession, tables_dir: str, ds=RUN_DATE, target: str | None = None) -> DataFrame:
    """Ensure the target, then enrich and upsert the run date's sales into it.

    Returns the stored table after the run.  An ambiguous merge raises
    ``MergeCardinalityError`` and leaves the table as it was.
    """
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "transform")
    return daily.transform_day(_stored(spark, t, work, target), *_day_inputs(t, ds), ds, f"{work}/scratch")


def lasting_target(
    spark: SparkSession, tables_dir: str, from_day=dt.date(2024, 1, 1), to_day=dt.date(2024, 1, 7), target: str | None = None
) -> DataFrame:
    """Run the daily transform for each day of a range on one stored table that lasts between runs.

    A day whose merge is refused is logged, and the next day still runs.
    """
    t = _tables(spark, tables_dir)
    table = _stored(spark, t, new_work_dir(spark, "lasting"), target)
    day, last = D.as_date(from_day), D.as_date(to_day)
    while day <= last:
        try:
            transform_day(spark, tables_dir, day, table.path)
        except M.MergeCardinalityError as exc:
            LOG.warning("transform of %s refused, target unchanged: %s", day, exc)
        day += dt.timedelta(days=1)
    return table.read()


def daily_run(spark: SparkSession, tables_dir: str, ds=dt.date(2024, 3, 5), target: str | None = None) -> DataFrame:
    """Stage a landed day's files and merge that day into the stored target.

    Returns the stored table after the run.  A missing or rejected file raises
    ``DailyRunFailed`` and leaves staging and the table as they were.
    """
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "daily-run")
    table = _stored(spark, t, work, target)
    staging = StagingArea(spark, f"{work}/staging", f"{work}/staging-scratch")
    return daily.daily_run(table, staging, t.landing_lines(), ds, f"{work}/scratch")


def stage_landed_files(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Land a day's four landed tables as CSV files, then stage each from its files.

    Exercises the file path of staging: Spark's CSV reader with the header
    checked and malformed values failing the load.  One row per table:
    ``table_name``, ``status`` and staged ``rows`` (null when rejected).
    """
    work = new_work_dir(spark, "stage-files")
    land_daily_batch(spark, tables_dir, ds, root=f"{work}/landing").collect()
    staging = StagingArea(spark, f"{work}/staging", f"{work}/scratch")
    report = staging.stage_day(None, ds, f"{work}/landing")
    rows = [(name, status, n) for name, status, n, _ in report]
    return literal_rows(spark, rows, LOAD_REPORT)


def daily_run_from_files(spark: SparkSession, tables_dir: str, ds=RUN_DATE, target: str | None = None) -> DataFrame:
    """Land a day's tables as CSV files, stage them from the files, merge the day.

    The whole daily chain on real files: land, stage with validation,
    enrich and upsert into the stored target.  Returns the stored table; a
    day with a missing or rejected table raises ``DailyRunFailed``.
    """
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "daily-files")
    land_daily_batch(spark, tables_dir, ds, root=f"{work}/landing").collect()
    table = _stored(spark, t, work, target)
    staging = StagingArea(spark, f"{work}/staging", f"{work}/staging-scratch")
    return daily.daily_run(table, staging, None, ds, f"{work}/scratch", landing_root=f"{work}/landing")


def backfill_days(
    spark: SparkSession, tables_dir: str, from_day=dt.date(2024, 1, 1), to_day=dt.date(2024, 2, 29), target: str | None = None
) -> DataFrame:
    """Merge every landed day in the range, ascending, skipping days that cannot merge."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "backfill")
    table = _stored(spark, t, work, target)
    sales = t.landed("sales").where(F.col("ds").between(D.as_date(from_day), D.as_date(to_day)))
    daily.catch_up(table, sales, t.landed("users"), t.landed("cheeses"), t.landed("utms"), f"{work}/scratch")
    return table.read()


def backfill_skipped_days(
    spark: SparkSession, tables_dir: str, from_day=dt.date(2024, 1, 1), to_day=dt.date(2024, 2, 29)
) -> DataFrame:
    """The days a backfill of the range skips, with the reason for each.

    A day is skipped when a dimension has no rows that day, a REQUIRED
    column is null in the day's rows, or its merge would put several source
    rows on a sale_id already in the target as it stands by then.
    """
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "backfill-plan")
    sales = t.landed("sales").where(F.col("ds").between(D.as_date(from_day), D.as_date(to_day)))
    plan = daily.plan_catch_up(
        t.target(), sales, t.landed("users"), t.landed("cheeses"), t.landed("utms"), f"{work}/scratch"
    )
    return literal_rows(spark, plan.skipped, daily.SKIP_SCHEMA)


def campaign_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each campaign earned per day, and the new shoppers it brought."""
    return R.campaign_revenue(_tables(spark, tables_dir).target())


def reconcile_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that the stored table lacks, or holds with outdated values, by all that has landed."""
    t = _tables(spark, tables_dir)
    expected = E.multi_day_source(t.landed("sales"), t.landed("users"), t.landed("cheeses"), t.landed("utms"))
    return R.reconcile(t.target(), stable(expected, new_work_dir(spark, "reconcile")))


def recover_late_sales(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Insert the landed sales that are dated on another day than their batch and that the stored table lacks."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "recover")
    table = _stored(spark, t, work, target)
    sales = t.landed("sales").where(D.utc_day(F.col("sale_date")) != F.col("ds"))
    rows = E.star_join(sales, t.landed("users"), t.landed("cheeses"), t.landed("utms"))
    absent = stable(R.absent(rows, table.read()), f"{work}/absent")
    table.merge(R.newest(absent), f"{work}/scratch")
    return table.read()


def _dated_orphans(t: LandedTables) -> DataFrame:
    """Dated sales that miss a dimension row on their own landing day, with the last day each key landed."""
    sales = t.landed("sales").where("sale_date is not null")
    for name, day in ORPHAN_DAYS.items():
        sales = S.with_last_landing(sales, t.landed(name), KEY_COLUMN[name], day)
    whole = F.lit(True)
    for day in ORPHAN_DAYS.values():
        whole = whole & F.col(day).eqNullSafe(F.col("ds"))
    return sales.where(~whole)


def recover_orphan_sales(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Insert the sales that the star join drops, with the details that their keys had when they last landed."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "recover-orphans")
    table = _stored(spark, t, work, target)
    rows = stable(R.absent(_dated_orphans(t), table.read()), f"{work}/orphans")
    for name, day in ORPHAN_DAYS.items():
        details = t.landed(name).withColumnRenamed("ds", day).drop("updated_at")
        rows = rows.join(details, [KEY_COLUMN[name], day])
    rows = rows.withColumn("total_revenue", revenue_expr(F.col("price"), F.col("quantity")))
    table.merge(R.newest(stable(rows.select("ds", *TARGET_COLUMNS), f"{work}/rows")), f"{work}/scratch")
    return table.read()


def lost_orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orphans that cannot be recovered, with the keys that never landed by their day."""
    keys = [F.when(F.col(day).isNull(), F.lit(KEY_COLUMN[name])) for name, day in ORPHAN_DAYS.items()]
    lost = _dated_orphans(_tables(spark, tables_dir)).withColumn("missing", F.concat_ws(", ", *keys))
    return lost.where("missing != ''").select("sale_id", "ds", "missing")


def forget_shoppers(spark: SparkSession, tables_dir: str, cutoff=dt.date(2024, 2, 1), target: str | None = None) -> DataFrame:
    """Remove id and name of shoppers without a sale since ``cutoff`` from the stored table.

    Only days that hold such a shopper are rewritten, in place, so the table
    keeps no copy.  Scratch folders of earlier merges are not the table's; let
    the storage's expiry rules clear them.
    """
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "forget")
    table = _stored(spark, t, work, target)
    table.finish_pending()
    since = F.unix_date(D.utc_day(F.col("sale_date"))) >= F.unix_date(F.lit(D.as_date(cutoff)))
    buyers = table.read().where(since).select("user_id").unionByName(t.landed("sales").where(since).select("user_id"))
    active = stable(buyers.where("user_id is not null").distinct().withColumn("active", F.lit(True)), f"{work}/active")
    known = F.col("user_id").isNotNull() | F.col("user_name").isNotNull()
    idle = table.read().where(known).join(active, "user_id", "left_anti").select("sale_day").distinct()
    days = [row["sale_day"] for row in idle.collect()]
    if days:
        rows = table.read_days(days).join(active, "user_id", "left")
        for name in ("user_id", "user_name"):
            rows = rows.withColumn(name, F.when(F.col("active"), F.col(name)))
        table.publish(table.stage_days(rows.drop("active"), days, f"{work}/scratch"))
    return table.read()


def shopper_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name, birth date and sign-up date each shopper had from when to when."""
    return S.shopper_periods(_tables(spark, tables_dir).landed("users"))


def demand_forecast(spark: SparkSession, tables_dir: str, from_day=dt.date(2024, 2, 23)) -> DataFrame:
    """Expected units of each product on the seven days from ``from_day``."""
    t = _tables(spark, tables_dir)
    known = [t.landed(name).where(F.col("ds") < F.lit(D.as_date(from_day))) for name in ("sales", "cheeses")]
    return U.forecast(stable(U.units_sold(*known), new_work_dir(spark, "units")), D.as_date(from_day))


def demand_forecast_errors(spark: SparkSession, tables_dir: str, last_week=dt.date(2024, 2, 23), weeks: int = 4) -> DataFrame:
    """The forecast's error in each of some past weeks, beside that of repeating the week before."""
    t = _tables(spark, tables_dir)
    units = stable(U.units_sold(t.landed("sales"), t.landed("cheeses")), new_work_dir(spark, "units"))
    return U.forecast_errors(units, [D.as_date(last_week) - dt.timedelta(weeks=week) for week in range(weeks)])


def _versioned(t: LandedTables, work: str) -> VersionedTable:
    """A versioned revenue table under ``work`` that holds the stored rows."""
    table = VersionedTable(t.spark, f"{work}/revenue")
    table.create(t.target())
    return table


def _all_merged(t: LandedTables, work: str) -> VersionedTable:
    """The stored table after every landed day was merged, ascending; refused days are in its log of merges."""
    table = _versioned(t, work)
    sources = E.multi_day_source(t.landed("sales"), t.landed("users"), t.landed("cheeses"), t.landed("utms"))
    table.merge("landed days", sources, _landed_days(t))
    return table


def undo_day(spark: SparkSession, tables_dir: str, bad_day=dt.date(2024, 1, 15)) -> DataFrame:
    """Merge every landed day, then take one back: the table as if that day had never been merged."""
    table = _all_merged(_tables(spark, tables_dir), new_work_dir(spark, "undo-day"))
    table.undo(bad_day)
    return table.read()


def target_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that merging the landed days inserts or overwrites, with its old and new values."""
    table = _all_merged(_tables(spark, tables_dir), new_work_dir(spark, "changes"))
    return table.changes().select("ds", "change", *TARGET_COLUMNS)


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, quantity, revenue and shoppers so far per stored day, as kept by the merges of all landed days."""
    return _all_merged(_tables(spark, tables_dir), new_work_dir(spark, "totals")).totals()


def compact_target(spark: SparkSession, tables_dir: str, max_rows: int = 1_000_000) -> DataFrame:
    """Rewrite the stored table into as few files per day as ``max_rows`` allows, ordered by sale_id; list them."""
    table = _versioned(_tables(spark, tables_dir), new_work_dir(spark, "compact"))
    table.compact(max_rows)
    return table.files().drop("file")


def _ingest(spark: SparkSession, t: LandedTables, work: str) -> IncrementalIngest:
    return IncrementalIngest(
        spark, _versioned(t, work), f"{work}/landing", t.landed("users"), t.landed("cheeses"), t.landed("utms"), f"{work}/stream"
    )


def _landed_days(t: LandedTables) -> list[dt.date]:
    return sorted(r["ds"] for r in t.landed("sales").select("ds").distinct().collect() if r["ds"] is not None)


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day's sales, stream them into the stored target; return the target."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "ingest")
    ingest = _ingest(spark, t, work)
    land_sales(t.landed("sales"), ingest.landing_root, _landed_days(t))
    ingest.run_available()
    return ingest.table.read()


def incremental_ingest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day the incremental ingest consumed: merged, or skipped with the reason.

    Lands every day's sales, streams them into a copy of the stored target
    and returns the stream's day log (``ds``, ``status``, ``reason``,
    ``batch_id``).
    """
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "ingest-days")
    ingest = _ingest(spark, t, work)
    land_sales(t.landed("sales"), ingest.landing_root, _landed_days(t))
    ingest.run_available()
    return ingest.consumed_days()


def incremental_ingest_restart(spark: SparkSession, tables_dir: str, stop_day=dt.date(2024, 1, 31)) -> DataFrame:
    """Stream the days up to ``stop_day``, stop, land the rest and resume from the checkpoint."""
    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "ingest-restart")
    ingest = _ingest(spark, t, work)
    days = _landed_days(t)
    stop = D.as_date(stop_day)
    land_sales(t.landed("sales"), ingest.landing_root, [d for d in days if d <= stop])
    ingest.run_available()
    land_sales(t.landed("sales"), ingest.landing_root, [d for d in days if d > stop])
    ingest.run_available()
    return ingest.table.read()
