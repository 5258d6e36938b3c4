"""Bulk changes to the case tables: inserts, updates, deletes and transfers.

Every job reads the current tables, computes the new ones as DataFrames and
writes them to new folders in the shared work area before returning them.
Jobs that change two tables write both before either is returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.dates import as_timestamp, day_start
from casebook.operators.mutations import add_deltas, delete_where, remap_keys, update_where
from casebook.plans.common import id_frame, table, tables
from casebook.plans.lookups import CRIME_COLUMNS, DETECTIVE_COLUMNS
from casebook.plans import reports
from casebook.sources import catalog
from casebook.sources.storage import publish_all, snapshot
from casebook.tables import CRIMES, OPEN_END

# Literal crime rows appended by insert_crime_rows when no rows are given.
DEFAULT_NEW_CRIMES = [
    (1, dt.datetime(2024, 3, 1, 9, 30), None, "Theft", None),
    (2, dt.datetime(2024, 3, 2, 22, 15, 0, 250000), None, "Fraud", None),
]


def insert_crime_rows(spark: SparkSession, folder: str, rows=None) -> DataFrame:
    """Append literal crime rows (a list of 5-tuples or a DataFrame)."""
    crimes = table(spark, folder, "crime_reports").select(*CRIME_COLUMNS)
    new = rows if isinstance(rows, DataFrame) else spark.createDataFrame(
        DEFAULT_NEW_CRIMES if rows is None else rows, CRIMES)
    return snapshot(spark, crimes.unionByName(new.select(*CRIME_COLUMNS)), "crime_reports")


INSERT_CRIME_ROWS_SQL = """
SELECT crime_id, crime_date, crime_place, crime_type, detective FROM crime_reports
UNION ALL
SELECT * FROM (VALUES (1, TIMESTAMP '2024-03-01 09:30:00', NULL, 'Theft', NULL),
                      (2, TIMESTAMP '2024-03-02 22:15:00.25', NULL, 'Fraud', NULL)) v
"""


def insert_crime_from_query(spark: SparkSession, folder: str, detective_name: str | None = None,
                            day="2024-01-15", place_object: str = "Rail station",
                            crime_type: str = "Robbery") -> DataFrame:
    """One new crime per detective named ``detective_name``.

    The new id is the table's maximum id plus one, the same for every new
    row; the place is the smallest place id of the given object. Without a
    name, the name of the lowest-id detective is used.
    """
    crimes, dets, places = tables(spark, folder, "crime_reports", "detective_roster", "crime_places")
    name = (dets.select(F.min_by("full_name", "detective_id")).scalar() if detective_name is None
            else F.lit(detective_name))
    chosen = dets.where(F.col("full_name") == name)
    next_id = crimes.select(F.max("crime_id") + 1).scalar()
    place = places.where(F.col("place_object") == place_object).select(F.min("place_id")).scalar()
    new = chosen.select(next_id.alias("crime_id"), day_start(day).alias("crime_date"),
                        place.alias("crime_place"), F.lit(crime_type).alias("crime_type"),
                        F.col("detective_id").alias("detective"))
    return snapshot(spark, crimes.select(*CRIME_COLUMNS).unionByName(new), "crime_reports")


INSERT_CRIME_FROM_QUERY_SQL = """
SELECT crime_id, crime_date, crime_place, crime_type, detective FROM crime_reports
UNION ALL
SELECT (SELECT max(crime_id) + 1 FROM crime_reports), TIMESTAMP '2024-01-15 00:00:00',
       (SELECT min(place_id) FROM crime_places WHERE place_object = 'Rail station'),
       'Robbery', d.detective_id
FROM detective_roster d
WHERE d.full_name = (SELECT arg_min(full_name, detective_id) FROM detective_roster)
"""


def grow_low_id_departments(spark: SparkSession, folder: str, amount: int = 50,
                            span: int = 100) -> DataFrame:
    """Add ``amount`` to departments with id below the smallest id plus ``span``."""
    deps = table(spark, folder, "police_departments")
    low = deps.select(F.min("department_id")).scalar()
    out = update_where(deps, F.col("department_id") < low + span,
                       {"department_size": F.col("department_size") + amount})
    return snapshot(spark, out, "police_departments")


GROW_LOW_ID_DEPARTMENTS_SQL = """
SELECT department_id, address,
  CAST(CASE WHEN department_id < (SELECT min(department_id) FROM police_departments) + 100
       THEN department_size + 50 ELSE department_size END AS INTEGER) AS department_size,
  phone_number, email
FROM police_departments
"""


def update_last_department_size(spark: SparkSession, folder: str, gap: int = 100) -> DataFrame:
    """Give the highest-id department the largest size among ids well below it."""
    deps = table(spark, folder, "police_departments")
    top = deps.select(F.max("department_id")).scalar()
    largest = deps.where(F.col("department_id") < top - gap).select(F.max("department_size")).scalar()
    out = update_where(deps, F.col("department_id") == top, {"department_size": largest})
    return snapshot(spark, out, "police_departments")


UPDATE_LAST_DEPARTMENT_SIZE_SQL = """
SELECT department_id, address,
  CASE WHEN department_id = (SELECT max(department_id) FROM police_departments)
       THEN (SELECT max(department_size) FROM police_departments
             WHERE department_id < (SELECT max(department_id) FROM police_departments) - 100)
       ELSE department_size END AS department_size,
  phone_number, email
FROM police_departments
"""


def default_detective_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes derived from the tables: each detective's open assignment sets
    the department, and each of their crime rows in the latest crime year
    adds one solved case."""
    assign, crimes = tables(spark, folder, "assignment_history", "crime_reports")
    moves = (assign.where((F.col("valid_to") == F.lit(OPEN_END).cast("date"))
                          & F.col("detective_id").isNotNull())
             .select("detective_id", F.col("department").alias("new_department"),
                     F.lit(None).cast("int").alias("solved_increment"),
                     F.unix_date("valid_from").cast("bigint").alias("seq")))
    last_year = crimes.select(F.max(F.year("crime_date"))).scalar()
    credits = (crimes.where((F.year("crime_date") == last_year) & F.col("detective").isNotNull())
               .select(F.col("detective").alias("detective_id"),
                       F.lit(None).cast("bigint").alias("new_department"),
                       F.lit(1).alias("solved_increment"), F.lit(None).cast("bigint").alias("seq")))
    return moves.unionByName(credits)


def _changes_frame(spark: SparkSession, changes) -> DataFrame:
    if isinstance(changes, DataFrame):
        return changes
    schema = "detective_id bigint, new_department bigint, solved_increment int, seq bigint"
    return spark.createDataFrame([(a, b, c, i) for i, (a, b, c) in enumerate(changes)], schema)


def update_detectives_by_key(spark: SparkSession, folder: str, changes=None) -> DataFrame:
    """Apply keyed changes: set a department and add to the solved count.

    ``changes`` holds (detective_id, new_department, solved_increment) rows
    in order (a list, or a DataFrame with a ``seq`` order column). For one
    id, increments add up and the last non-null department wins (equal
    ``seq`` values fall to the larger department, so the result is fixed). Changes
    are reduced to one row per id before they meet the roster.
    """
    dets = table(spark, folder, "detective_roster").select(*DETECTIVE_COLUMNS)
    ch = default_detective_changes(spark, folder) if changes is None else _changes_frame(spark, changes)
    per_id = ch.groupBy(F.col("detective_id").alias("_id")).agg(
        F.sum("solved_increment").alias("_inc"),
        F.max_by("new_department", F.when(F.col("new_department").isNotNull(),
                                          F.struct("seq", "new_department"))).alias("_dep"))
    joined = dets.join(per_id, dets.detective_id == per_id["_id"], "left")
    out = joined.select(
        "detective_id", "full_name", "experience",
        (F.col("solved_crimes_num") + F.coalesce("_inc", F.lit(0))).cast("int").alias("solved_crimes_num"),
        F.coalesce("_dep", "department").alias("department"))
    return snapshot(spark, out, "detective_roster")


UPDATE_DETECTIVES_BY_KEY_SQL = """
WITH moves AS (
  SELECT detective_id, arg_max(department, [epoch(valid_from)::BIGINT, department]) AS dep
  FROM assignment_history WHERE valid_to = DATE '5999-12-31' AND detective_id IS NOT NULL
  GROUP BY detective_id),
credits AS (
  SELECT detective AS detective_id, count(*) AS inc FROM crime_reports
  WHERE year(crime_date) = (SELECT max(year(crime_date)) FROM crime_reports) AND detective IS NOT NULL
  GROUP BY detective)
SELECT d.detective_id, d.full_name, d.experience,
       CAST(d.solved_crimes_num + coalesce(c.inc, 0) AS INTEGER) AS solved_crimes_num,
       coalesce(m.dep, d.department) AS department
FROM detective_roster d LEFT JOIN moves m ON m.detective_id = d.detective_id
LEFT JOIN credits c ON c.detective_id = d.detective_id
"""


def delete_crimes_where(spark: SparkSession, folder: str, crime_type: str = "Theft",
                        before="2010-01-01 00:00:00") -> DataFrame:
    """Delete crimes of a type dated before an instant; unknowns are kept."""
    crimes = table(spark, folder, "crime_reports").select(*CRIME_COLUMNS)
    cond = (F.col("crime_type") == crime_type) & (F.col("crime_date") < as_timestamp(before))
    return snapshot(spark, delete_where(crimes, cond), "crime_reports")


DELETE_CRIMES_WHERE_SQL = """
SELECT * FROM crime_reports
WHERE NOT coalesce(crime_type = 'Theft' AND crime_date < TIMESTAMP '2010-01-01 00:00:00', false)
"""


def purge_inexperienced_detectives(spark: SparkSession, folder: str) -> DataFrame:
    """Delete links, then crimes, of detectives with no experience but over
    ten solved cases; the detectives themselves stay."""
    dets, crimes, links = tables(spark, folder, "detective_roster", "crime_reports", "suspect_links")
    doomed_dets = dets.where((F.col("experience") == 0) & (F.col("solved_crimes_num") > 10)) \
        .select(F.col("detective_id").alias("detective"))
    doomed = crimes.join(doomed_dets, "detective", "left_semi").select("crime_id").distinct()
    out = publish_all(spark, {
        "suspect_links": links.join(doomed, "crime_id", "left_anti").select(*links.columns),
        "crime_reports": crimes.select(*CRIME_COLUMNS).join(doomed, "crime_id", "left_anti"),
    }, "purge_inexperienced_detectives")
    return out["crime_reports"]


PURGE_INEXPERIENCED_DETECTIVES_SQL = """
SELECT * FROM crime_reports WHERE crime_id IS NULL OR crime_id NOT IN (
  SELECT crime_id FROM crime_reports WHERE detective IN (
    SELECT detective_id FROM detective_roster WHERE experience = 0 AND solved_crimes_num > 10))
"""


def reload_period(spark: SparkSession, source: DataFrame, target: str, ts: str, lo, hi) -> DataFrame:
    """Empty the catalog table ``target`` whole and refill it with one period.

    The table is created if absent. Rows with lo 00:00 <= ts <= hi 00:00 are
    loaded, so most of day ``hi`` is excluded.
    """
    period = source.where(F.col(ts).between(day_start(lo), day_start(hi)))
    database = target.split(".")[0] if "." in target else None
    if database:
        catalog.create_database(spark, database)
    catalog.create_table(spark, target, period.schema)
    period.write.insertInto(target, overwrite=True)
    return spark.table(target)


def reload_crime_period(spark: SparkSession, folder: str, lo="2020-01-01", hi="2020-12-31",
                        target: str = "casebook.crime_period") -> DataFrame:
    """Reload the crime period table with the crimes of [lo, hi] at midnight."""
    crimes = table(spark, folder, "crime_reports").select(*CRIME_COLUMNS)
    return reload_period(spark, crimes, target, "crime_date", lo, hi)


RELOAD_CRIME_PERIOD_SQL = """
SELECT * FROM crime_reports
WHERE crime_date BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'
"""


def default_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Moves derived from the tables: each open assignment in the history,
    ordered by its start date."""
    assign = table(spark, folder, "assignment_history")
    return (assign.where((F.col("valid_to") == F.lit(OPEN_END).cast("date"))
                         & F.col("detective_id").isNotNull())
            .select("detective_id", F.col("department").alias("to_department"),
                    F.unix_date("valid_from").cast("bigint").alias("seq")))


def transfer_detectives(spark: SparkSession, folder: str, moves=None) -> DataFrame:
    """Move detectives between departments, keeping department sizes in step.

    ``moves`` holds (detective_id, to_department) rows in order (a list, or
    a DataFrame with a ``seq`` column); a detective's last move wins. Each
    effective move takes 1 from the old department and adds 1 to the new.
    """
    dets, deps = tables(spark, folder, "detective_roster", "police_departments")
    if moves is None:
        mv = default_moves(spark, folder)
    elif isinstance(moves, DataFrame):
        mv = moves
    else:
        mv = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(moves)],
                                   "detective_id bigint, to_department bigint, seq bigint")
    last = (mv.where(F.col("to_department").isNotNull())
            .groupBy("detective_id").agg(F.max_by("to_department", F.struct("seq", "to_department"))
                                         .alias("_to")))
    moved = (dets.select(*DETECTIVE_COLUMNS).join(last, "detective_id", "inner")
             .where(~F.col("department").eqNullSafe(F.col("_to"))))
    deltas = (moved.select(F.col("department").alias("_dep"), F.lit(-1).alias("_d"))
              .where(F.col("_dep").isNotNull())
              .unionByName(moved.select(F.col("_to").alias("_dep"), F.lit(1).alias("_d"))))
    new_deps = add_deltas(deps, "department_id", "department_size", deltas, "_dep", "_d")
    new_dets = (dets.select(*DETECTIVE_COLUMNS).join(last, "detective_id", "left")
                .withColumn("department", F.coalesce("_to", "department")).drop("_to"))
    out = publish_all(spark, {"detective_roster": new_dets, "police_departments": new_deps},
                      "transfer_detectives")
    return out["police_departments"]


TRANSFER_DETECTIVES_SQL = """
WITH last AS (
  SELECT detective_id, arg_max(department, [epoch(valid_from)::BIGINT, department]) AS dep
  FROM assignment_history WHERE valid_to = DATE '5999-12-31' AND detective_id IS NOT NULL
  GROUP BY detective_id),
moved AS (SELECT d.department AS old, l.dep AS new FROM detective_roster d
          JOIN last l ON l.detective_id = d.detective_id WHERE d.department IS DISTINCT FROM l.dep),
deltas AS (SELECT old AS dep, -1 AS delta FROM moved WHERE old IS NOT NULL
           UNION ALL SELECT new, 1 FROM moved),
summed AS (SELECT dep, sum(delta) AS delta FROM deltas GROUP BY dep)
SELECT p.department_id, p.address, CAST(p.department_size + coalesce(s.delta, 0) AS INTEGER) AS department_size,
       p.phone_number, p.email
FROM police_departments p LEFT JOIN summed s ON s.dep = p.department_id
"""


def reduce_department_sizes(spark: SparkSession, folder: str, cur: int = 1, start=None,
                            stride: int = 2, n: int = 5, amount: int = 10) -> DataFrame:
    """Subtract ``amount`` from departments start, start + k, ... (n - cur + 1 ids).

    A department hit several times (stride 0) loses the amount per hit. An
    amount over 100 changes nothing. Without a start, the lowest id is used.
    """
    deps = table(spark, folder, "police_departments")
    steps = max(n - cur + 1, 0)
    if amount > 100 or steps == 0:
        return snapshot(spark, deps, "police_departments")
    first = deps.select(F.min("department_id")).scalar() if start is None else F.lit(start).cast("bigint")
    targets = spark.range(steps).select((first + F.col("id") * stride).alias("_dep"),
                                        F.lit(-amount).alias("_d"))
    out = add_deltas(deps, "department_id", "department_size", targets, "_dep", "_d")
    return snapshot(spark, out, "police_departments")


REDUCE_DEPARTMENT_SIZES_SQL = """
WITH s AS (SELECT min(department_id) AS s FROM police_departments),
t AS (SELECT s.s + 2 * i AS id FROM s, range(5) r(i)),
h AS (SELECT id, count(*) AS hits FROM t GROUP BY id)
SELECT d.department_id, d.address,
  CAST(d.department_size - 10 * coalesce(h.hits, 0) AS INTEGER) AS department_size,
  d.phone_number, d.email
FROM police_departments d LEFT JOIN h ON h.id = d.department_id
"""


def repair_department_sizes(spark: SparkSession, folder: str, tolerance: int = 0) -> DataFrame:
    """Every department, with a stale stored size set to its roster head count.

    Stale as in ``stale_department_sizes``; other sizes stay. The head count
    is one map-side aggregation of the roster, so the repair never gathers a
    department's detectives in one place. Written as a table.
    """
    deps = table(spark, folder, "police_departments")
    fixed = (reports.stale_department_sizes(spark, folder, tolerance)
             .where(F.col("department_id").isNotNull())
             .select("department_id", F.col("members").cast("int").alias("_n")).distinct())
    out = deps.join(fixed, "department_id", "left").select(
        "department_id", "address", F.coalesce("_n", "department_size").alias("department_size"),
        "phone_number", "email")
    return snapshot(spark, out, "police_departments")


REPAIR_DEPARTMENT_SIZES_SQL = """
WITH s AS (""" + reports.STALE_DEPARTMENT_SIZES_SQL + """)
SELECT d.department_id, d.address,
  CAST(coalesce(s.members, d.department_size) AS INTEGER) AS department_size,
  d.phone_number, d.email
FROM police_departments d
LEFT JOIN (SELECT DISTINCT department_id, members FROM s WHERE department_id IS NOT NULL) s
  ON s.department_id = d.department_id
"""


def default_dropped_crimes(spark: SparkSession, folder: str) -> DataFrame:
    """Crimes whose charges are dropped by default: every Extortion crime."""
    crimes = table(spark, folder, "crime_reports")
    return crimes.where(F.col("crime_type") == "Extortion").select("crime_id")


def drop_charges(spark: SparkSession, folder: str, crimes=None) -> DataFrame:
    """Decrement each suspect's crime count per link to a listed crime, then
    remove those links. Counts may go negative; nothing is clamped."""
    sus, links = tables(spark, folder, "suspect_records", "suspect_links")
    listed = id_frame(spark, default_dropped_crimes(spark, folder) if crimes is None else crimes,
                      "crime_id")
    hits = links.join(listed, "crime_id", "left_semi").where(F.col("suspect_id").isNotNull()) \
        .select("suspect_id", F.lit(-1).alias("_d"))
    new_sus = add_deltas(sus, "suspect_id", "crimes_num", hits, "suspect_id", "_d")
    out = publish_all(spark, {"suspect_records": new_sus,
                              "suspect_links": links.join(listed, "crime_id", "left_anti").select(*links.columns)},
                      "drop_charges")
    return out["suspect_records"]


DROP_CHARGES_SQL = """
WITH x AS (SELECT crime_id FROM crime_reports WHERE crime_type = 'Extortion'),
h AS (SELECT suspect_id, count(*) AS h FROM suspect_links
      WHERE crime_id IN (SELECT crime_id FROM x) AND suspect_id IS NOT NULL GROUP BY suspect_id)
SELECT s.suspect_id, s.full_name, s.gender, s.age, s.home_town,
       CAST(s.crimes_num - coalesce(h.h, 0) AS INTEGER) AS crimes_num, s.registered_at
FROM suspect_records s LEFT JOIN h ON h.suspect_id = s.suspect_id
"""


def default_place_renumbering(spark: SparkSession, folder: str) -> DataFrame:
    """A key map that mirrors the place id range: lowest and highest swap,
    and so on inward, so every mapping is applied simultaneously."""
    places = table(spark, folder, "crime_places")
    total = places.select(F.min("place_id") + F.max("place_id")).scalar()
    return places.select("place_id").distinct() \
        .select(F.col("place_id").alias("old_id"), (total - F.col("place_id")).alias("new_id"))


def renumber_places(spark: SparkSession, folder: str, key_map=None) -> DataFrame:
    """Change place ids and carry each new id into the crimes that use it."""
    places, crimes = tables(spark, folder, "crime_places", "crime_reports")
    if key_map is None:
        km = default_place_renumbering(spark, folder)
    elif isinstance(key_map, DataFrame):
        km = key_map
    else:
        km = spark.createDataFrame(list(key_map), "old_id bigint, new_id bigint")
    out = publish_all(spark, {
        "crime_places": remap_keys(places, "place_id", km),
        "crime_reports": remap_keys(crimes.select(*CRIME_COLUMNS), "crime_place", km),
    }, "renumber_places")
    return out["crime_reports"]


RENUMBER_PLACES_SQL = """
WITH b AS (SELECT min(place_id) + max(place_id) AS s FROM crime_places),
m AS (SELECT DISTINCT place_id AS old_id, b.s - place_id AS new_id FROM crime_places, b)
SELECT c.crime_id, c.crime_date, CASE WHEN m.old_id IS NOT NULL THEN m.new_id ELSE c.crime_place END
       AS crime_place, c.crime_type, c.detective
FROM crime_reports c LEFT JOIN m ON c.crime_place = m.old_id
"""


def default_soft_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Detectives soft-deleted by default: those whose department is unknown."""
    dets, deps = tables(spark, folder, "detective_roster", "police_departments")
    return (dets.where(F.col("department").isNotNull())
            .join(deps, dets.department == deps.department_id, "left_anti").select("detective_id"))


def soft_delete_detectives(spark: SparkSession, folder: str, ids=None) -> DataFrame:
    """Keep the listed detectives' rows but clear their department."""
    dets = table(spark, folder, "detective_roster").select(*DETECTIVE_COLUMNS)
    listed = id_frame(spark, default_soft_deleted(spark, folder) if ids is None else ids, "_id")
    marked = dets.join(listed, dets.detective_id == listed["_id"], "left")
    out = update_where(marked, F.col("_id").isNotNull(),
                       {"department": F.lit(None).cast("bigint")}).drop("_id")
    return snapshot(spark, out, "detective_roster")


SOFT_DELETE_DETECTIVES_SQL = """
SELECT detective_id, full_name, experience, solved_crimes_num,
  CASE WHEN department IS NOT NULL AND department NOT IN (SELECT department_id FROM police_departments)
       THEN NULL ELSE department END AS department
FROM detective_roster
"""
