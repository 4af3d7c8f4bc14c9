"""Birth sheets: raw lines of wide comma-delimited files to the births fact.

Each delivered file is a wide sheet: line 1 names a quarter column and one
area per column; later lines hold a quarter id and one count per area. The
raw table holds one row per delivered line, in no order, possibly repeated.

Plan shape, chosen for very many files and one possibly huge file:

* Lines are de-duplicated and checked for repeated quarters in one shuffle
  keyed by (file, quarter field); those groups are a handful of rows each,
  so a giant file spreads evenly.
* Each header is parsed once per file (split, then pair ``N (to Y)`` with
  ``N (from Z)``) and joined to its data lines by file. The header side has
  one row per file; adaptive execution broadcasts it when it is small and
  splits a skewed file's lines otherwise.
* A data line becomes its cells with array functions on the row itself
  (no shuffle); splicing also happens inside the row.
* Area names resolve to place ids through a one-row-per-key index, and the
  winning file per (quarter, place) is a ``max`` over a precedence struct.
  A place has few cells, so they are dealt by place before they are compared,
  over as many tasks as their number asks for: no task sorts more as sheets grow,
  and reports that sum or join births by place find them together already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloft.functions.numbers import INT_TEXT_PATTERN, is_int32_text
from tallyloft.functions.quarters import QUARTER_PATTERN
from tallyloft.operators.lookup import broadcast_if_few, key_index, lookup
from tallyloft.operators.quality import assert_no_rows

_TO = r"^(.*) \(to [0-9]+\)$"
_FROM = r"^(.*) \(from [0-9]+\)$"

CELL_COLUMNS = ["source_file", "country", "received_at", "time_id", "column_name", "births_count"]
#: About how many cells one task compares when it looks for the latest count of each key.
CELLS_A_TASK = 1_000_000
SPLICE_COLUMNS = ["source_file", "country", "received_at", "time_id", "area", "births_count"]


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def distinct_lines(sheets: DataFrame) -> DataFrame:
    """Delivered lines with identical repeats removed, plus the first field.

    Partitioned by (file, first field): both the de-duplication and the
    repeated-quarter window reuse this one shuffle.
    """
    first = F.substring_index(F.col("line"), ",", 1)
    # An explicit partition count: each line expands into one row per column,
    # so its cost follows the cell count, not the few bytes adaptive
    # execution would size partitions by.
    n = int(sheets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (sheets.withColumn("first_field", first)
            .repartition(n, "source_file", "first_field")
            .dropDuplicates(["source_file", "country", "received_at", "line_no", "line", "first_field"]))


def header_rows(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields and the area layout after splicing.

    ``columns`` lists (position, column_name) for every field after the
    first. ``areas`` lists the spliced areas: a ``N (to Y)`` column paired with
    a ``N (from Z)`` column becomes area ``N`` at the 'to' position, reading
    the 'from' position when the 'to' cell is empty; the paired 'from' entry
    disappears. Pairing is a self-join of the header columns on the base
    name, computed once per file over header columns only (never per line).
    """
    h = lines.where(F.col("line_no") == 1).select(
        "source_file", _fields(F.col("line")).alias("hfields"))
    names = F.slice(F.col("hfields"), 2, F.greatest(F.size("hfields") - 1, F.lit(0)))
    cols = (h.select("source_file", F.posexplode(names).alias("pos", "column_name"))
            .select("source_file", (F.col("pos") + 1).cast("int").alias("position"), "column_name",
                    F.regexp_extract("column_name", _TO, 1).alias("to_base"),
                    F.regexp_extract("column_name", _FROM, 1).alias("from_base")))
    tos = cols.where(F.col("to_base") != "").select(
        "source_file", F.col("position").alias("to_pos"), F.col("to_base").alias("base"))
    froms = cols.where(F.col("from_base") != "").select(
        "source_file", F.col("position").alias("from_pos"), F.col("from_base").alias("base"))
    pairs = tos.join(froms, ["source_file", "base"])
    # A name split more than once has no single other half to read: the header is refused.
    once = (F.min("to_pos") == F.max("to_pos")) & (F.min("from_pos") == F.max("from_pos"))
    partner = pairs.groupBy("source_file", "base").agg(
        F.min("to_pos").alias("position"),
        F.when(once, F.min("from_pos")).otherwise(F.raise_error(F.concat(
            F.lit("area split more than once in "), F.first("source_file"), F.lit(": "), F.first("base"))))
        .alias("partner")).drop("base")
    paired_from = pairs.select("source_file", F.col("from_pos").alias("position")).distinct()
    areas = (cols.join(paired_from, ["source_file", "position"], "left_anti")
             .join(partner, ["source_file", "position"], "left")
             .select("source_file", F.struct(
                 "position",
                 F.when(F.col("partner").isNotNull(), F.col("to_base")).otherwise(F.col("column_name")).alias("area"),
                 "partner").alias("a"))
             .groupBy("source_file").agg(F.sort_array(F.collect_list("a")).alias("areas")))
    columns = (cols.groupBy("source_file")
               .agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("columns")))
    empty_cols = F.array().cast("array<struct<position:int,column_name:string>>")
    empty_areas = F.array().cast("array<struct<position:int,area:string,partner:int>>")
    return (h.join(columns, "source_file", "left").join(areas, "source_file", "left")
            .select("source_file", "hfields",
                    F.coalesce("columns", empty_cols).alias("columns"),
                    F.coalesce("areas", empty_areas).alias("areas")))


def _count_at(fields: Column, position: Column) -> Column:
    """The count in header position ``position`` (field ``position + 1``)."""
    raw = F.element_at(fields, position + 1)
    return (F.when(raw == "", F.lit(None).cast("int"))
            .when(is_int32_text(raw), raw.try_cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("non-integer birth count '"), raw, F.lit("'")))))


def parsed_lines(sheets: DataFrame, strict: bool = True) -> DataFrame:
    """Data lines joined to their file's header, with shape rules enforced.

    Lines of a file without a header are dropped here (see
    :func:`birth_sheet_shape_check`). With ``strict``, a field count that
    differs from the header's, or two different lines with one quarter in a
    file, fail the job.
    """
    lines = distinct_lines(sheets)
    return parse_data_lines(lines.where(F.col("line_no") > 1), header_rows(lines), strict)


def parse_data_lines(data: DataFrame, headers: DataFrame, strict: bool = True) -> DataFrame:
    """Join distinct data lines (with ``first_field``) to parsed headers by file.

    With ``strict``, every line is checked whole before anything is read from
    it. The checks are a filter, so no later selection of columns skips them.
    """
    if strict:
        w = Window.partitionBy("source_file", "first_field")
        data = data.withColumn("__dup", F.count(F.lit(1)).over(w))
    else:
        data = data.withColumn("__dup", F.lit(1))
    data = data.select("source_file", "country", "received_at", "line_no", F.col("first_field").alias("time_id"),
                       _fields(F.col("line")).alias("fields"), "__dup")
    joined = data.join(headers, "source_file", "inner")
    if strict:
        counts = F.slice("fields", 2, F.size("fields"))
        bad = F.filter(counts, lambda f: (f != "") & ~is_int32_text(f))
        where = F.concat(F.col("source_file"), F.lit(" line "), F.col("line_no").cast("string"))
        joined = joined.where(
            F.when(F.col("__dup") > 1, F.raise_error(F.concat(
                F.lit("quarter repeated in "), F.col("source_file"), F.lit(": "), F.col("time_id"))))
            .when(F.size("fields") != F.size("hfields"), F.raise_error(F.concat(
                F.lit("field count differs from header in "), where)))
            .when(F.size(bad) > 0, F.raise_error(F.concat(
                F.lit("non-integer birth count '"), F.get(bad, F.lit(0)), F.lit("' in "), where)))
            .otherwise(F.lit(True)))
    return joined.drop("__dup")


def birth_sheet_headers(sheets: DataFrame) -> DataFrame:
    """Each file's area columns from its header line, in order."""
    h = (sheets.where(F.col("line_no") == 1).select("source_file", "line").dropDuplicates()
         .select("source_file", _fields(F.col("line")).alias("f")))
    return h.select(
        "source_file", F.element_at("f", 1).alias("quarter_column"),
        F.posexplode(F.slice("f", 2, F.greatest(F.size("f") - 1, F.lit(0)))).alias("pos", "column_name"),
    ).select("source_file", (F.col("pos") + 1).cast("int").alias("position"), "column_name", "quarter_column")


def birth_sheet_cells(sheets: DataFrame) -> DataFrame:
    """One row per (file, quarter, header column); empty cells are NULL counts."""
    p = parsed_lines(sheets)
    return p.select("source_file", "country", "received_at", "time_id", "fields",
                    F.explode("columns").alias("c")).select(
        "source_file", "country", "received_at", "time_id",
        F.col("c.column_name").alias("column_name"),
        _count_at(F.col("fields"), F.col("c.position")).alias("births_count"))


def spliced_cells(sheets: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Cells with split series joined, keeping the area's header position."""
    p = parsed if parsed is not None else parsed_lines(sheets)
    e = p.select("source_file", "country", "received_at", "time_id", "fields",
                 F.explode("areas").alias("a"))
    own = _count_at(F.col("fields"), F.col("a.position"))
    other = F.when(F.col("a.partner").isNotNull(), _count_at(F.col("fields"), F.col("a.partner")))
    return e.select("source_file", "country", "received_at", "time_id",
                    F.col("a.area").alias("area"), F.coalesce(own, other).alias("births_count"),
                    F.col("a.position").alias("position"))


def birth_series_splice(sheets: DataFrame) -> DataFrame:
    """The unkeyed long births staging: one row per (file, quarter, area)."""
    return spliced_cells(sheets).select(*SPLICE_COLUMNS)


def area_index(places: DataFrame) -> DataFrame:
    """Places by exact (country, city_ascii): lowest id and number of matches."""
    return key_index(places, {"country": F.col("country"), "area": F.col("city_ascii")})


def births_area_key_lookup(sheets: DataFrame, places: DataFrame) -> DataFrame:
    """Each distinct (country, area) of the sheets with its place id and match count."""
    areas = birth_series_splice(sheets).select("country", "area").distinct()
    return lookup(areas, area_index(places), {"country": F.col("country"), "area": F.col("area")}) \
        .select("country", "area", "city_id", "matches")


def _unmatched(spliced: DataFrame, places: DataFrame) -> DataFrame:
    return unmatched_from(lookup(spliced, area_index(places), {"country": F.col("country"), "area": F.col("area")}))


def unmatched_from(keyed: DataFrame) -> DataFrame:
    """Areas of keyed cells (see :func:`keyed_births`) that match no place."""
    return (keyed.where(F.col("matches") == 0)
            .groupBy("source_file", "country", "area")
            .agg(F.count(F.lit(1)).alias("cells"), F.count("births_count").alias("observed")))


def births_unmatched_areas(sheets: DataFrame, places: DataFrame) -> DataFrame:
    """Sheet areas that match no place of the sheet's country, with their cell counts."""
    return _unmatched(birth_series_splice(sheets), places).select(
        "source_file", "country", "area", "cells", "observed")


def birth_sheet_shape_check(sheets: DataFrame) -> DataFrame:
    """Lines breaking a shape rule, each with the first rule it breaks.

    Rules, in order: ``no_header`` (every line of a file without line 1),
    ``field_count``, ``bad_quarter``, ``bad_count``, ``repeated_quarter``.
    """
    lines = distinct_lines(sheets)
    headers = (lines.where(F.col("line_no") == 1)
               .select("source_file", F.size(_fields(F.col("line"))).alias("header_fields")))
    w = Window.partitionBy("source_file", "first_field")
    data = (lines.where(F.col("line_no") > 1)
            .withColumn("__same_q", F.count(F.lit(1)).over(w))
            .withColumn("f", _fields(F.col("line"))))
    all_lines = lines.select("source_file", "line_no").join(headers, "source_file", "left")
    j = all_lines.join(data.select("source_file", "line_no", "first_field", "__same_q", "f"),
                       ["source_file", "line_no"], "left")
    counts = F.slice("f", 2, F.greatest(F.size("f") - 1, F.lit(0)))
    bad_count = F.exists(counts, lambda v: (v != "") & ~v.rlike(INT_TEXT_PATTERN))
    is_data = F.col("line_no") > 1
    rule = (F.when(F.col("header_fields").isNull(), F.lit("no_header"))
            .when(is_data & (F.size("f") != F.col("header_fields")), F.lit("field_count"))
            .when(is_data & ~F.col("first_field").rlike(QUARTER_PATTERN), F.lit("bad_quarter"))
            .when(is_data & bad_count, F.lit("bad_count"))
            .when(is_data & (F.col("__same_q") > 1), F.lit("repeated_quarter")))
    return (j.withColumn("rule", rule).where(F.col("rule").isNotNull())
            .select("source_file", "line_no", "rule").dropDuplicates())


def keyed_births(sheets: DataFrame, places_dim: DataFrame) -> DataFrame:
    """Spliced cells with the place id of their area (NULL when unmatched)."""
    spliced = spliced_cells(sheets)
    return lookup(spliced, broadcast_if_few(area_index(places_dim)), {"country": F.col("country"), "area": F.col("area")})


def cell_count(sheets: DataFrame) -> int:
    """About how many cells the sheets have: their commas."""
    commas = F.length("line") - F.length(F.translate("line", ",", ""))
    return sheets.agg(F.sum(commas)).first()[0] or 0


def latest_per_key(keyed: DataFrame, with_source: bool = False, cells: int | None = None) -> DataFrame:
    """One row per (time_id, city_id): latest file, then greater name, then later column.

    ``with_source`` adds the name of the file that the count comes from. ``cells`` is about how many rows ``keyed``
    has; without it they are counted, which is cheap for stored rows only.
    """
    n = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(n, -(-(keyed.count() if cells is None else cells) // CELLS_A_TASK))
    win = F.max(F.struct("received_at", "source_file", "position", "births_count")).alias("w")
    return (keyed.where(F.col("city_id").isNotNull())
            .select("time_id", "city_id", "received_at", "source_file", "position", "births_count")
            .repartition(tasks, "city_id")
            .groupBy("time_id", "city_id").agg(win)
            .select("time_id", "city_id", F.col("w.births_count").cast("int").alias("births_count"),
                    *([F.col("w.source_file").alias("source_file")] if with_source else [])))


def check_quarters(births: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fail the job on any time_id outside the calendar (bounded, broadcast)."""
    cal = F.broadcast(calendar.select(F.col("time_id").alias("__cal")))
    j = births.join(cal, births["time_id"] == cal["__cal"], "left")
    return j.select(*[
        F.when(F.col("__cal").isNull(), F.raise_error(F.concat(
            F.lit("time_id not in calendar: "), F.col("time_id")))).otherwise(F.col("time_id")).alias("time_id")
        if c == "time_id" else F.col(c) for c in births.columns])


def births_load(sheets: DataFrame, places_dim: DataFrame, calendar: DataFrame) -> DataFrame:
    """The births fact: one row per (time_id, city_id) with the winning count.

    Repeats count once, split series are spliced, revisions win by arrival,
    unmatched areas are left out (see :func:`births_quarantine`), and every
    time_id must be a calendar quarter.
    """
    return births_from(keyed_births(sheets, places_dim), calendar, cells=cell_count(sheets))


def births_from(keyed: DataFrame, calendar: DataFrame, with_source: bool = False, cells: int | None = None) -> DataFrame:
    """The births fact from keyed cells (see :func:`keyed_births` and, for ``cells``, :func:`latest_per_key`)."""
    return check_quarters(latest_per_key(keyed, with_source, cells), calendar)


def births_quarantine(sheets: DataFrame, places_dim: DataFrame) -> DataFrame:
    """What the births load leaves out: unmatched areas, and files with no header."""
    return births_quarantine_from(keyed_births(sheets, places_dim), sheets)


def births_quarantine_from(keyed: DataFrame, sheets: DataFrame) -> DataFrame:
    """The births quarantine from keyed cells, plus the raw sheets' headless files."""
    unmatched = unmatched_from(keyed).withColumn("reason", F.lit("unmatched_area"))
    lines = sheets.select("source_file", "country", "line_no").distinct()
    headless = (lines.groupBy("source_file", "country")
                .agg(F.count_if(F.col("line_no") == 1).alias("h"), F.count(F.lit(1)).alias("n"))
                .where(F.col("h") == 0)
                .select("source_file", "country", F.lit(None).cast("string").alias("area"),
                        F.col("n").alias("cells"), F.lit(0).cast("bigint").alias("observed"),
                        F.lit("no_header").alias("reason")))
    return unmatched.select("source_file", "country", "area", "cells", "observed", "reason").unionByName(headless)


def assert_quarters(keyed: DataFrame, calendar: DataFrame) -> None:
    """Fail if any cell, matched to a place or not, has a quarter outside the calendar."""
    cal = F.broadcast(calendar.select("time_id"))
    assert_no_rows(keyed.select("source_file", "time_id").join(cal, "time_id", "left_anti"),
                   "birth sheet quarters not in the calendar")


def births_annual_totals(births: DataFrame, calendar: DataFrame) -> DataFrame:
    """Annual births per place id; years whose quarters are all NULL are absent."""
    cal = F.broadcast(calendar.select("time_id", "calendar_year"))
    return (births.join(cal, "time_id")
            .groupBy("city_id", "calendar_year")
            .agg(F.sum("births_count").cast("bigint").alias("births"),
                 F.count("births_count").alias("observed_quarters"))
            .where(F.col("births").isNotNull()))


def wide_staging_columns(sheets: DataFrame) -> DataFrame:
    """The wide staging table's columns: one per area name ignoring case.

    ``key`` is the upper-cased name used in :func:`births_wide_staging` and
    ``column_name`` the first spelling seen. ``received_at``, ``source_file``
    and ``position`` say where that was; they put the columns in order.
    """
    received = sheets.where(F.col("line_no") == 1).select("source_file", "received_at").distinct()
    first = F.min(F.struct("received_at", "source_file", "position", "column_name")).alias("first")
    return (birth_sheet_headers(sheets).join(received, "source_file")
            .groupBy(F.upper("column_name").alias("key")).agg(first).select("key", "first.*"))


def births_wide_staging(sheets: DataFrame) -> DataFrame:
    """One wide staging row per (file, quarter) holding every area's count.

    The wide row is a map from upper-cased area name (names compare
    ignoring case) to the cell's count, NULL for an empty cell; a new header
    name simply adds a key, as a new column would. Where a header repeats a
    name, the first cell that is not empty counts. ``counts[name]`` reads one
    column; :func:`wide_staging_columns` lists the columns and their order.
    A map keeps the staging narrow in the plan: real columns would make the
    schema grow with every distinct area name in the data (thousands per unit
    of scale, nearly all empty on any row). Names are put together once for
    each header; each row is then built from its own line.
    """
    names = (birth_sheet_headers(sheets).groupBy("source_file", F.upper("column_name").alias("name"))
             .agg(F.sort_array(F.collect_list("position")).alias("positions"))
             .groupBy("source_file").agg(F.collect_list(F.struct("name", "positions")).alias("names")))
    first_count = lambda positions: F.get(F.filter(
        F.transform(positions, lambda at: _count_at(F.col("fields"), at)), lambda n: n.isNotNull()), F.lit(0))
    counts = F.map_from_entries(F.transform("names", lambda n: F.struct(n["name"], first_count(n["positions"]))))
    return (parsed_lines(sheets).join(names, "source_file")
            .select("source_file", "country", "received_at", "time_id", counts.alias("counts")))
