"""Constraint checks and the validated load of the six core tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import constraints as ck
from casebook.plans.common import table
from casebook.session import work_folder
from casebook.sources.storage import snapshot
from casebook.tables import CORE_TABLES

# Declared maximum text lengths, in characters, per table and column.
TEXT_LIMITS = {
    "crime_reports": {"crime_type": 20},
    "crime_places": {"place_type": 20, "place_object": 20},
    "suspect_records": {"full_name": 40, "gender": 1, "home_town": 40},
    "detective_roster": {"full_name": 40},
    "police_departments": {"phone_number": 17, "email": 30},
}

# Primary key of each keyed core table.
PRIMARY_KEYS = {
    "crime_reports": "crime_id",
    "crime_places": "place_id",
    "suspect_records": "suspect_id",
    "detective_roster": "detective_id",
    "police_departments": "department_id",
}

# Foreign keys as (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("crime_reports", "crime_place", "crime_places", "place_id"),
    ("crime_reports", "detective", "detective_roster", "detective_id"),
    ("detective_roster", "department", "police_departments", "department_id"),
    ("suspect_links", "suspect_id", "suspect_records", "suspect_id"),
    ("suspect_links", "crime_id", "crime_reports", "crime_id"),
]


def range_rules() -> dict[str, tuple[str, Column]]:
    """The seven declared range checks: name -> (table, condition)."""
    c = F.col
    return {
        "latitude_range": ("crime_places", c("latitude").between(-90, 90)),
        "longitude_range": ("crime_places", c("longitude").between(-180, 180)),
        "age_min": ("suspect_records", c("age") >= 14),
        "crimes_num_min": ("suspect_records", c("crimes_num") >= 0),
        "department_size_range": ("police_departments", c("department_size").between(1, 1000)),
        "experience_range": ("detective_roster", c("experience").between(0, 50)),
        "solved_min": ("detective_roster", c("solved_crimes_num") >= 0),
    }


def _rules_of(name: str) -> dict[str, Column]:
    return {rule: cond for rule, (t, cond) in range_rules().items() if t == name}


def check_required_fields(spark: SparkSession, folder: str, exempt: list[str] = ()) -> DataFrame:
    """Null counts of every non-exempt column of the six core tables."""
    parts = []
    for name in CORE_TABLES:
        df = table(spark, folder, name)
        cols = [c for c in df.columns if f"{name}.{c}" not in set(exempt)]
        parts.append(ck.null_counts(df, name, cols))
    return ck.union_all(parts)


CHECK_REQUIRED_FIELDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_rows "
    f"FROM {t}"
    for t, schema in CORE_TABLES.items() for f in schema.fields)


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their declared maximum length."""
    return ck.union_all([
        ck.length_violations(table(spark, folder, name), name, table(spark, folder, name).columns[0], limits)
        for name, limits in TEXT_LIMITS.items()])


CHECK_TEXT_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS BIGINT) AS row_key, {c} AS value, "
    f"CAST(length({c}) AS INTEGER) AS char_length FROM {t} WHERE length({c}) > {n}"
    for t, limits in TEXT_LIMITS.items()
    for k in [{"crime_reports": "crime_id", "crime_places": "place_id", "suspect_records": "suspect_id",
               "detective_roster": "detective_id", "police_departments": "department_id"}[t]]
    for c, n in limits.items())


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each of the seven range checks, with the offenders kept.

    Each table is scanned once: its offending rows, tagged with the rule,
    are written to a side table, and the counts per rule are taken from
    that table (0 for a rule without offenders).
    """
    offenders = ck.union_all([ck.rule_offenders(table(spark, folder, name), name, _rules_of(name))
                              for name in ["crime_places", "suspect_records", "police_departments",
                                           "detective_roster"]])
    path = work_folder(spark, "range_offenders")
    offenders.write.parquet(path)
    counts = spark.read.parquet(path).groupBy("rule_name").agg(F.count(F.lit(1)).alias("_n"))
    rules = spark.createDataFrame([(rule, t) for rule, (t, _) in range_rules().items()],
                                  "rule_name string, table_name string")
    return rules.join(counts, "rule_name", "left").select(
        "rule_name", "table_name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("violations"))


CHECK_VALUE_RANGES_SQL = """
SELECT 'latitude_range' AS rule_name, 'crime_places' AS table_name, count(*) FILTER (WHERE NOT latitude BETWEEN -90 AND 90) AS violations FROM crime_places
UNION ALL SELECT 'longitude_range', 'crime_places', count(*) FILTER (WHERE NOT longitude BETWEEN -180 AND 180) FROM crime_places
UNION ALL SELECT 'age_min', 'suspect_records', count(*) FILTER (WHERE age < 14) FROM suspect_records
UNION ALL SELECT 'crimes_num_min', 'suspect_records', count(*) FILTER (WHERE crimes_num < 0) FROM suspect_records
UNION ALL SELECT 'department_size_range', 'police_departments', count(*) FILTER (WHERE NOT department_size BETWEEN 1 AND 1000) FROM police_departments
UNION ALL SELECT 'experience_range', 'detective_roster', count(*) FILTER (WHERE NOT experience BETWEEN 0 AND 50) FROM detective_roster
UNION ALL SELECT 'solved_min', 'detective_roster', count(*) FILTER (WHERE solved_crimes_num < 0) FROM detective_roster
"""


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values that are null or occur on several rows."""
    return ck.union_all([ck.duplicate_keys(table(spark, folder, name), name, key)
                         for name, key in PRIMARY_KEYS.items()])


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS occurrences "
    f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in PRIMARY_KEYS.items())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key values with no parent row, per foreign key."""
    return ck.union_all([
        ck.orphan_keys(table(spark, folder, child), fk, table(spark, folder, parent), pk, f"{child}.{fk}")
        for child, fk, parent, pk in FOREIGN_KEYS])


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{fk}' AS fk_name, CAST(x.{fk} AS BIGINT) AS missing_key, count(*) AS referencing_rows "
    f"FROM {c} x WHERE x.{fk} IS NOT NULL AND x.{fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) "
    f"GROUP BY x.{fk}"
    for c, fk, p, pk in FOREIGN_KEYS)


def _null_rule(df: DataFrame, exempt: set[str]) -> Column:
    conds = [F.col(c).isNull() for c in df.columns if c not in exempt]
    return F.greatest(*conds) if len(conds) > 1 else conds[0]


def judge_rows(rows: DataFrame, name: str, parents: dict[str, DataFrame], stored: DataFrame | None = None) -> DataFrame:
    """``rows`` of a core table and ``reason``, the first rule that a row breaks, or null.

    With the ``stored`` rows of the table, their keys count as taken.
    """
    cols = rows.columns
    exempt = {"department"} if name == "detective_roster" else set()
    checks: list[tuple[str, Column]] = [("null", _null_rule(rows, exempt))]
    for c, n in TEXT_LIMITS.get(name, {}).items():
        checks.append(("length", F.coalesce(F.char_length(c) > n, F.lit(False))))
    for _, cond in _rules_of(name).items():
        checks.append(("range", ck.breaks(cond)))
    staged = rows
    if name in PRIMARY_KEYS:
        key = PRIMARY_KEYS[name]
        dup = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_dups"))
        staged = staged.join(dup, key, "left")
        checks.append(("duplicate_key", F.coalesce(F.col("_dups") > 1, F.lit(False))))
        if stored is not None:
            taken = stored.select(key).join(rows.select(key), key, "left_semi").distinct()
            staged = staged.join(taken.withColumn("_taken", F.lit(True)), key, "left")
            checks.append(("existing_key", F.col("_taken").isNotNull()))
    for child, fk, parent, pk in FOREIGN_KEYS:
        if child != name:
            continue
        keys = parents[parent].select(F.col(pk).alias(f"_pk_{fk}")).distinct()
        staged = staged.join(keys, staged[fk] == keys[f"_pk_{fk}"], "left")
        checks.append(("orphan_" + fk, F.col(fk).isNotNull() & F.col(f"_pk_{fk}").isNull()))
    return staged.select(*cols, F.coalesce(*[F.when(cond, F.lit(label)) for label, cond in checks]).alias("reason"))


def append_rows(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to a core table if all of them keep its rules, else none.

    Returns the written table, or the old one if a row is at fault, and the
    rows at fault with the ``reason``.
    """
    stored = table(spark, folder, name)
    parents = {parent: table(spark, folder, parent) for child, _, parent, _ in FOREIGN_KEYS if child == name}
    judged = snapshot(spark, judge_rows(rows.select(*stored.columns), name, parents, stored), "append_rows_judged")
    broken = judged.where(F.col("reason").isNotNull())
    if not broken.isEmpty():
        return stored, broken
    return snapshot(spark, stored.unionByName(judged.drop("reason")), f"append_rows_{name}"), broken


def load_clean_tables(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Validate and store the core tables, parents first: the clean tables, the quarantine, and counts by table.

    Per table: exact repeats collapse (links keep theirs); a row is rejected
    for a null, an over-long text, a broken range, a primary key still on
    several rows, or a foreign key missing from the already loaded parent.
    Each table is written once, partitioned by outcome, so that the folder
    ``outcome=clean`` is the clean table with its own columns alone. The
    rejected rows of all tables form one table: ``table_name``, ``reason`` and
    the ``row`` as JSON.
    """
    root = work_folder(spark, "load_case_database")
    loaded: dict[str, DataFrame] = {}
    rejects, summaries = [], []
    for name in CORE_TABLES:
        raw = table(spark, folder, name)
        cols = raw.columns
        rows = raw if name == "suspect_links" else raw.distinct()
        judged = judge_rows(rows, name, loaded).select(*cols, F.coalesce("reason", F.lit("clean")).alias("outcome"))
        judged.write.partitionBy("outcome").parquet(f"{root}/{name}")
        stored = spark.read.schema(judged.schema).parquet(f"{root}/{name}")
        loaded[name] = stored.where(F.col("outcome") == "clean").select(*cols)
        rejects.append(stored.where(F.col("outcome") != "clean").select(
            F.lit(name).alias("table_name"), F.col("outcome").alias("reason"),
            F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row")))
        inputs = raw.select(F.count(F.lit(1))).scalar()
        kept = stored.select(F.count(F.lit(1))).scalar()
        rejected = stored.select(F.count_if(F.col("outcome") != "clean")).scalar()
        summaries.append(spark.range(1).select(
            F.lit(name).alias("table_name"), inputs.alias("input_rows"),
            (inputs - kept).alias("collapsed_rows"), rejected.alias("rejected_rows"),
            (kept - rejected).alias("loaded_rows")))
    return loaded, snapshot(spark, ck.union_all(rejects), "quarantine"), ck.union_all(summaries)


def load_case_database(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean core tables and the quarantine (see ``load_clean_tables``); the result counts rows by table."""
    return load_clean_tables(spark, folder)[2]


LOAD_CASE_DATABASE_SQL = """
WITH
dep_c AS (SELECT DISTINCT * FROM police_departments),
dep_ok AS (SELECT * FROM dep_c d WHERE department_id IS NOT NULL AND address IS NOT NULL
  AND department_size IS NOT NULL AND phone_number IS NOT NULL AND email IS NOT NULL
  AND length(phone_number) <= 17 AND length(email) <= 30 AND department_size BETWEEN 1 AND 1000
  AND (SELECT count(*) FROM dep_c x WHERE x.department_id = d.department_id) = 1),
det_c AS (SELECT DISTINCT * FROM detective_roster),
det_ok AS (SELECT * FROM det_c d WHERE detective_id IS NOT NULL AND full_name IS NOT NULL
  AND experience IS NOT NULL AND solved_crimes_num IS NOT NULL
  AND length(full_name) <= 40 AND experience BETWEEN 0 AND 50 AND solved_crimes_num >= 0
  AND (SELECT count(*) FROM det_c x WHERE x.detective_id = d.detective_id) = 1
  AND (department IS NULL OR department IN (SELECT department_id FROM dep_ok))),
pl_c AS (SELECT DISTINCT * FROM crime_places),
pl_ok AS (SELECT * FROM pl_c p WHERE place_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND place_type IS NOT NULL AND place_object IS NOT NULL
  AND length(place_type) <= 20 AND length(place_object) <= 20
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND (SELECT count(*) FROM pl_c x WHERE x.place_id = p.place_id) = 1),
su_c AS (SELECT DISTINCT * FROM suspect_records),
su_ok AS (SELECT * FROM su_c s WHERE suspect_id IS NOT NULL AND full_name IS NOT NULL AND gender IS NOT NULL
  AND age IS NOT NULL AND home_town IS NOT NULL AND crimes_num IS NOT NULL AND registered_at IS NOT NULL
  AND length(full_name) <= 40 AND length(gender) <= 1 AND length(home_town) <= 40
  AND age >= 14 AND crimes_num >= 0
  AND (SELECT count(*) FROM su_c x WHERE x.suspect_id = s.suspect_id) = 1),
cr_c AS (SELECT DISTINCT * FROM crime_reports),
cr_ok AS (SELECT * FROM cr_c c WHERE crime_id IS NOT NULL AND crime_date IS NOT NULL AND crime_place IS NOT NULL
  AND crime_type IS NOT NULL AND detective IS NOT NULL AND length(crime_type) <= 20
  AND (SELECT count(*) FROM cr_c x WHERE x.crime_id = c.crime_id) = 1
  AND crime_place IN (SELECT place_id FROM pl_ok) AND detective IN (SELECT detective_id FROM det_ok)),
li_ok AS (SELECT * FROM suspect_links WHERE suspect_id IS NOT NULL AND crime_id IS NOT NULL
  AND suspect_id IN (SELECT suspect_id FROM su_ok) AND crime_id IN (SELECT crime_id FROM cr_ok))
SELECT 'police_departments' AS table_name, (SELECT count(*) FROM police_departments) AS input_rows,
  (SELECT count(*) FROM police_departments) - (SELECT count(*) FROM dep_c) AS collapsed_rows,
  (SELECT count(*) FROM dep_c) - (SELECT count(*) FROM dep_ok) AS rejected_rows,
  (SELECT count(*) FROM dep_ok) AS loaded_rows
UNION ALL SELECT 'detective_roster', (SELECT count(*) FROM detective_roster),
  (SELECT count(*) FROM detective_roster) - (SELECT count(*) FROM det_c),
  (SELECT count(*) FROM det_c) - (SELECT count(*) FROM det_ok), (SELECT count(*) FROM det_ok)
UNION ALL SELECT 'crime_places', (SELECT count(*) FROM crime_places),
  (SELECT count(*) FROM crime_places) - (SELECT count(*) FROM pl_c),
  (SELECT count(*) FROM pl_c) - (SELECT count(*) FROM pl_ok), (SELECT count(*) FROM pl_ok)
UNION ALL SELECT 'suspect_records', (SELECT count(*) FROM suspect_records),
  (SELECT count(*) FROM suspect_records) - (SELECT count(*) FROM su_c),
  (SELECT count(*) FROM su_c) - (SELECT count(*) FROM su_ok), (SELECT count(*) FROM su_ok)
UNION ALL SELECT 'crime_reports', (SELECT count(*) FROM crime_reports),
  (SELECT count(*) FROM crime_reports) - (SELECT count(*) FROM cr_c),
  (SELECT count(*) FROM cr_c) - (SELECT count(*) FROM cr_ok), (SELECT count(*) FROM cr_ok)
UNION ALL SELECT 'suspect_links', (SELECT count(*) FROM suspect_links), 0,
  (SELECT count(*) FROM suspect_links) - (SELECT count(*) FROM li_ok), (SELECT count(*) FROM li_ok)
"""
