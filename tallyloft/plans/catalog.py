"""The warehouse as named SQL tables, and the reports as views over these names.

Tables declare their column types and defaults in Spark's catalog. Views are
kept as SQL over the tables' names, so they show whatever the tables hold when
they are read. Spark's file tables do not enforce required columns;
:func:`insert_rows` does, and it adds no row twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyloft.operators.dimensions import CALENDAR_COLUMNS
from tallyloft.operators.lookup import are_few
from tallyloft.plans.warehouse import TABLES, PublishedWarehouse

KEYS = {"dim_times": ["time_id"], "dim_gender": ["gender_id"], "dim_cities": ["id"], "population": ["time_id", "city_id"],
        "births": ["time_id", "city_id"], "earnings": ["time_id", "city_id", "gender_id"], "kindergartens": ["ece_id"]}
#: Columns that must have a value, besides the keys.
REQUIRED = {"dim_times": CALENDAR_COLUMNS[1:], "dim_gender": ["sex"], "dim_cities": ["city_country"]}
#: What a column holds in rows inserted without it, as SQL.
DEFAULTS = {"population": {"time_id": "'2020Q4'"}}

#: 100 * part / whole to two decimals, half away from zero; whole numbers keep it exact.
PERCENT = """
CREATE FUNCTION IF NOT EXISTS {db}.exact_percent(part DECIMAL(38,0), whole DECIMAL(38,0)) RETURNS DECIMAL(38,2)
RETURN CAST((CASE WHEN (part < 0) = (whole < 0) THEN 1 ELSE -1 END)
            * CAST((abs(part) * 20000 + abs(whole)) DIV (abs(whole) * 2) AS DECIMAL(30,0)) * 0.01BD AS DECIMAL(38,2))"""

LAGS = range(1, 6)

VIEWS = {
    "births_analyse": f"""
WITH yearly AS (
  SELECT calendar_year, city, country, CAST(sum(births_count) AS BIGINT) AS births0
  FROM {{db}}.births JOIN {{db}}.dim_times USING (time_id) JOIN {{db}}.dim_cities ON id = city_id
  GROUP BY calendar_year, city, country HAVING births0 IS NOT NULL),
history AS (
  SELECT *, {", ".join(f"lag(births0, {k}) OVER by_year AS births{k}" for k in LAGS)}
  FROM yearly WINDOW by_year AS (PARTITION BY city ORDER BY calendar_year, country))
SELECT city, country, births0 AS current_births,
  {", ".join(f"concat({{db}}.exact_percent(births{k - 1} - births{k}, births{k}), '%') AS prev_year{k}" for k in LAGS)}
FROM history WHERE calendar_year = {{year}} - 1
ORDER BY births0 DESC, city, country LIMIT 10""",
    "salary_analyse": """
WITH pay AS (
  SELECT time_id, calendar_year, city_ascii, country, count(ordinary_time_weekly + overtime_weekly) AS n,
    CASE WHEN n > 0 THEN 100 * sum(ordinary_time_weekly + overtime_weekly) END AS cents
  FROM {db}.earnings JOIN {db}.dim_times USING (time_id) JOIN {db}.dim_cities ON id = city_id
  GROUP BY time_id, calendar_year, city_ascii, country),
history AS (
  SELECT *, lag(n) OVER by_quarter AS n_before, lag(cents) OVER by_quarter AS cents_before
  FROM pay WINDOW by_quarter AS (PARTITION BY city_ascii, country ORDER BY time_id))
SELECT time_id, city_ascii, CAST({db}.exact_percent(CAST(cents AS DECIMAL(28,0)) * CAST(n_before AS DECIMAL(9,0)),
  CAST(cents_before AS DECIMAL(28,0)) * CAST(n AS DECIMAL(9,0))) - 100 AS DECIMAL(38,2)) AS percent_avg_salary
FROM history WHERE calendar_year BETWEEN {year} - 5 AND {year} - 1""",
    "population_kindergarten_analyse": """
WITH services AS (SELECT city_id, count(*) AS k FROM {db}.kindergartens WHERE city_id IS NOT NULL GROUP BY city_id)
SELECT city_ascii, admin_name, country, population, sum(k) AS count
FROM {db}.population JOIN services USING (city_id) JOIN {db}.dim_cities ON id = city_id
WHERE country = {country} GROUP BY city_ascii, admin_name, country, population""",
    "analysis_of_free_places": """
WITH born AS (
  SELECT city_id, count(*) AS quarters, sum(births_count) AS births FROM {db}.births JOIN {db}.dim_times USING (time_id)
  WHERE calendar_year BETWEEN {year} - 5 AND {year} - 1 GROUP BY city_id),
services AS (
  SELECT city_id, count(*) AS k, sum(all_children) AS places FROM {db}.kindergartens WHERE city_id IS NOT NULL GROUP BY city_id),
totals AS (
  SELECT city_ascii, admin_name, country, CAST(sum(k * births) AS BIGINT) AS childs_born, CAST(sum(quarters * places) AS BIGINT) AS max_studying
  FROM born JOIN services USING (city_id) JOIN {db}.dim_cities ON id = city_id GROUP BY city_ascii, admin_name, country)
SELECT *, {db}.exact_percent(max_studying, childs_born) AS child_perc_can_go_to_kindergarten
FROM totals WHERE childs_born IS NOT NULL""",
}


def _declared(table: str, field: StructField) -> str:
    default = DEFAULTS.get(table, {}).get(field.name)
    return f"{field.name} {field.dataType.simpleString()}" + (f" DEFAULT {default}" if default else "")


def rows_beyond(rows: DataFrame, held: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose key is not among those ``held``.

    A few new rows are picked by their keys, so that all others are not shuffled only to be left out.
    """
    missing = rows.select(*keys).join(held, keys, "left_anti")
    return rows.join(F.broadcast(missing), keys, "left_semi") if are_few(missing) else rows.join(held, keys, "left_anti")


def insert_rows(spark: SparkSession, database: str, table: str, rows: DataFrame) -> None:
    """Add the rows whose key the named table lacks, so that a repeated insert adds nothing.

    Columns that ``rows`` does not have get their default. A NULL in a key or another required column fails.
    """
    required = KEYS[table] + REQUIRED.get(table, [])
    checked = rows.select(*[
        F.coalesce(F.col(f.name), F.raise_error(F.lit(f"{table}.{f.name} needs a value")).cast(f.dataType)).alias(f.name)
        if f.name in required else F.col(f.name) for f in rows.schema])
    left_out = {c: F.expr(d) for c, d in DEFAULTS.get(table, {}).items() if c not in rows.columns}
    held = spark.table(f"{database}.{table}").select(*KEYS[table])
    new, columns = rows_beyond(checked.withColumns(left_out), held, KEYS[table]), ", ".join(rows.columns)
    view = f"rows_{uuid.uuid4().hex}"
    new.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {database}.{table} ({columns}) SELECT {columns} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def fill_tables(spark: SparkSession, database: str, wh: PublishedWarehouse) -> None:
    """Add to the named tables what the published ones have beyond them; population gets its default period."""
    for name in TABLES:
        rows = wh.table(name)
        insert_rows(spark, database, name, rows.drop(*DEFAULTS.get(name, {})))


def publish_catalog(spark: SparkSession, database: str, location: str, wh: PublishedWarehouse, as_of_year: int,
                    country: str = "Maravia") -> None:
    """Create the warehouse's tables and the four report views in ``database``, and fill the tables.

    ``location`` is a shared folder for the tables' files. What exists already stays.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name in TABLES:
        columns = ", ".join(_declared(name, field) for field in wh.table(name).schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet")
    spark.sql(PERCENT.format(db=database))
    quoted = "'" + country.replace("\\", "\\\\").replace("'", "\\'") + "'"
    for name, text in VIEWS.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {text.format(db=database, year=as_of_year, country=quoted)}")
    fill_tables(spark, database, wh)


def named_row_counts(spark: SparkSession, database: str) -> dict[str, int]:
    """How many rows each table and view returns by its name now."""
    return {name: spark.table(f"{database}.{name}").count() for name in [*TABLES, *VIEWS]}
