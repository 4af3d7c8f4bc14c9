"""Data-quality reports over the raw inputs, and referential actions on the city keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.operators.keys import cascade_key_update, restrict_delete
from tallyloft.plans import births as B
from tallyloft.plans import ece as E
from tallyloft.plans import wages as W
from tallyloft.sources.raw import ECE_COLUMNS, PLACES_COLUMNS, SHEET_COLUMNS, WAGE_COLUMNS, RawInputs


def _key_text(parts: list[Column]) -> Column:
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def _key_violations(df: DataFrame, table: str, key: list[Column], cols: list[str]) -> DataFrame:
    """Keys with a NULL part or more than one different row (two-level aggregate)."""
    any_null = F.lit(False)
    named = []
    for i, k in enumerate(key):
        named.append(k.alias(f"__k{i}"))
    per_row = (df.select(*named, *cols).groupBy(*[f"__k{i}" for i in range(len(key))], *cols)
               .agg(F.count(F.lit(1)).alias("__n")))
    for i in range(len(key)):
        any_null = any_null | F.col(f"__k{i}").isNull()
    per_key = (per_row.groupBy(*[f"__k{i}" for i in range(len(key))])
               .agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    return (per_key.where(any_null | (F.col("distinct_rows") > 1))
            .select(F.lit(table).alias("table_name"),
                    _key_text([F.col(f"__k{i}") for i in range(len(key))]).alias("key_text"),
                    "rows", "distinct_rows"))


def raw_key_violations(raw: RawInputs) -> DataFrame:
    """NULL keys and keys carrying different rows, per raw input; exact repeats pass."""
    parts = [
        _key_violations(raw.places, "places", [F.col("id")], PLACES_COLUMNS),
        _key_violations(raw.birth_sheets, "birth_sheets", [F.col("source_file"), F.col("line_no")],
                        SHEET_COLUMNS),
        _key_violations(raw.wage_returns, "wage_returns",
                        [F.col("time_id"), F.upper("region"), F.upper("gender"), F.upper("country")],
                        WAGE_COLUMNS),
        _key_violations(raw.ece_directory, "ece_directory", [F.col("ece_id")], ECE_COLUMNS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    aggs = [F.count_if(expr.isNull() | (expr.cast("string") == "")).alias(name) for name, expr in checks.items()]
    totals = df.agg(*aggs, F.count(F.lit(1)).alias("__rows"))
    s = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("missing"))
                           for n in checks]))
    return totals.select(F.lit(table).alias("table_name"), s.alias("s"), "__rows").select(
        "table_name", "s.column_name", F.col("s.missing").cast("bigint").alias("missing"),
        F.col("__rows").alias("rows"))


def required_value_check(raw: RawInputs) -> DataFrame:
    """Missing values (NULL or empty text) in every column the warehouse requires."""
    sheets = raw.birth_sheets.where(F.col("line_no") > 1)
    parts = [
        _missing(raw.places, "places", {c: F.col(c) for c in ("id", "city_ascii", "country")}),
        _missing(raw.wage_returns, "wage_returns", {"time_id": F.col("time_id")}),
        _missing(raw.ece_directory, "ece_directory", {"ece_id": F.col("ece_id")}),
        _missing(sheets, "birth_sheets", {"time_id": F.substring_index(F.col("line"), ",", 1)}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_foreign_key_check(raw: RawInputs, calendar: DataFrame, genders: DataFrame) -> DataFrame:
    """Every non-NULL reference from a staged fact row that finds no parent row.

    References are checked before quarantine, against the raw places (the
    lookups' own rules) and the calendar.
    """
    cal = F.broadcast(calendar.select("time_id"))
    places = raw.places

    def orphans(df: DataFrame, fact: str, column: str, value: Column) -> DataFrame:
        return (df.select(value.alias("value")).where(F.col("value").isNotNull() & (F.col("value") != ""))
                .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(fact).alias("fact"), F.lit(column).alias("column_name"), "value", "rows"))

    splice = B.birth_series_splice(raw.birth_sheets)
    births_time = splice.join(cal, "time_id", "left_anti")
    births_area = B.births_area_key_lookup(raw.birth_sheets, places).where(F.col("matches") == 0)
    births_city = splice.join(births_area.select("country", "area"), ["country", "area"], "left_semi")

    returns = raw.wage_returns.dropDuplicates()
    earn_time = returns.join(cal, "time_id", "left_anti")
    earn_gender = W.with_gender_id(returns, genders).where(F.col("gender_id").isNull())
    earn_city = W.with_city_id(returns, places).where(F.col("matches") == 0)

    services = raw.ece_directory.dropDuplicates().where(F.col("add1_city") != "")
    ece_city = (services.join(E.city_index(places).select("city_name"),
                              F.upper(services["add1_city"]) == F.col("city_name"), "left_anti"))

    parts = [
        orphans(births_time, "births", "time_id", F.col("time_id")),
        orphans(births_city, "births", "city_id", F.concat_ws("|", "country", "area")),
        orphans(earn_time, "earnings", "time_id", F.col("time_id")),
        orphans(earn_gender, "earnings", "gender_id", F.col("gender")),
        orphans(earn_city, "earnings", "city_id", F.concat_ws("|", "region", "country")),
        orphans(ece_city, "kindergartens", "city_id", F.col("add1_city")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_city_keys(tables: dict[str, DataFrame], key_map: DataFrame) -> dict[str, DataFrame]:
    """Apply one city key change to the dimension and every fact referencing it.

    ``key_map`` has columns ``old_id`` and ``new_id``; ``tables`` holds
    ``dim_cities`` and any of the facts. Returns the rewritten tables.
    """
    out = {}
    for name, df in tables.items():
        column = "id" if name == "dim_cities" else "city_id"
        out[name] = cascade_key_update(df, key_map, column)
    return out


def city_delete_restrict(dim_cities: DataFrame, request: DataFrame,
                         facts: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Delete requested city rows no fact references; report the blocked ones."""
    return restrict_delete(dim_cities, request, facts, "city_id", "id")
