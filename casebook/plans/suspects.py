"""Suspects: groups through shared crimes, records of one person, invented names, and checked additions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.text import plain_spaces
from casebook.operators.components import components
from casebook.operators.relational import block_join, salted_join
from casebook.plans.common import table, tables
from casebook.plans.history import DEDUP_SUSPECT_RECORDS_SQL, current_suspects
from casebook.plans.quality import judge_rows
from casebook.sources.generate import GIVEN_NAMES, SURNAMES
from casebook.sources.storage import publish_all, snapshot
from casebook.tables import SUSPECTS


def suspect_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every linked suspect: all suspects reached through shared crimes.

    A group is named by its smallest suspect id. The suspects of a crime are
    linked to the smallest of them only, so a crime of many suspects makes as
    many links as it has suspects, not as many as it has pairs.
    """
    links = table(spark, folder, "suspect_links").where("suspect_id is not null")
    known = links.where("crime_id is not null")
    first = known.groupBy("crime_id").agg(F.min("suspect_id").alias("first"))
    linked = components(salted_join(known, first, "crime_id").select(F.col("suspect_id").alias("a"), F.col("first").alias("b")))
    groups = (links.select("suspect_id").distinct()
              .join(linked.withColumnRenamed("node", "suspect_id"), "suspect_id", "left")
              .select("suspect_id", F.coalesce("component", "suspect_id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return salted_join(groups, sizes, "group_id").select("suspect_id", "group_id", "group_size")


SUSPECT_GROUPS_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT suspect_id, crime_id FROM suspect_links WHERE suspect_id IS NOT NULL),
near AS (SELECT DISTINCT a.suspect_id AS a, b.suspect_id AS b FROM links a JOIN links b ON a.crime_id = b.crime_id),
reached AS (SELECT DISTINCT suspect_id, suspect_id AS other FROM links
            UNION SELECT r.suspect_id, n.b FROM reached r JOIN near n ON r.other = n.a)
SELECT suspect_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY suspect_id
"""


def suspect_accomplices(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of suspects with common crimes: their number, and the first and last date."""
    links, crimes = tables(spark, folder, "suspect_links", "crime_reports")
    dates = crimes.where("crime_id is not null").groupBy("crime_id").agg(F.min("crime_date").alias("first"), F.max("crime_date").alias("last"))
    members = links.where("suspect_id is not null and crime_id is not null").distinct()
    # Most crimes have one suspect and make no pair.
    shared = members.groupBy("crime_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("crime_id")
    members = members.join(shared, "crime_id", "left_semi")
    dated = members.join(dates, "crime_id", "left")
    pairs = block_join(dated.withColumnRenamed("suspect_id", "suspect_a"),
                       members.withColumnRenamed("suspect_id", "suspect_b"), ["crime_id"]).where("suspect_a < suspect_b")
    return pairs.groupBy("suspect_a", "suspect_b").agg(
        F.count(F.lit(1)).alias("shared_crimes"), F.min("first").alias("first_crime"), F.max("last").alias("last_crime"))


SUSPECT_ACCOMPLICES_SQL = """
SELECT a.suspect_id AS suspect_a, b.suspect_id AS suspect_b, count(DISTINCT a.crime_id) AS shared_crimes,
       min(c.crime_date) AS first_crime, max(c.crime_date) AS last_crime
FROM suspect_links a JOIN suspect_links b ON a.crime_id = b.crime_id AND a.suspect_id < b.suspect_id
LEFT JOIN crime_reports c ON c.crime_id = a.crime_id
GROUP BY a.suspect_id, b.suspect_id
"""


def _names_one_edit_apart(names: DataFrame, same: list[str]) -> DataFrame:
    """Pairs of different names, ``name`` before ``other``, one edit apart, among rows that agree in ``same``.

    Names one edit apart are equal once the right character is left out of the
    longer one, or of both. So each name is listed under itself and under what
    remains without each of its characters, and only names that share such a
    key are compared.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.char_length("name")),
                          lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.char_length("name"))))
    forms = F.when(F.char_length("name") > 0, F.array_distinct(F.array_append(shorter, F.col("name")))).otherwise(F.array("name"))
    keyed = names.select(*same, "name", F.explode(forms).alias("form")) \
        .select(F.xxhash64(*same, "form").alias("key"), *same, "name")
    others = keyed.toDF("key", *[f"other_{c}" for c in same], "other")
    agree = [F.col(c) == F.col(f"other_{c}") for c in same]
    near = F.levenshtein("name", "other") == 1
    pairs = block_join(keyed, others, ["key"])
    for rule in (F.col("name") < F.col("other"), *agree, near):
        pairs = pairs.where(rule)
    return pairs.select(*same, "name", "other").distinct()


def match_suspect_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of suspects who may be one person: equal but for one edit in the name and one year of age.

    Distinct names are compared first, so a name that many suspects bear is
    compared once. Suspects then meet only those whose name and age fit, which
    makes no pair that is not returned, but for the order of its ids.
    """
    text = {c: F.lower(plain_spaces(F.col(c))) for c in ("gender", "home_town", "full_name")}
    people = snapshot(spark, current_suspects(table(spark, folder, "suspect_records"))
                      .select("suspect_id", text["gender"].alias("gender"), text["home_town"].alias("town"),
                              text["full_name"].alias("name"), "age").dropna(), "current_people")
    same = ["gender", "town"]
    near = snapshot(spark, _names_one_edit_apart(people.select(*same, "name").distinct(), same), "near_names")
    # Every suspect looks for its own name, and for those after it in the alphabet that are one edit away.
    seeking = people.select(*same, "name", "age", F.col("suspect_id").alias("id_a"), F.lit(0).alias("name_edits")).unionByName(
        block_join(people, near, [*same, "name"]).select(
            *same, F.col("other").alias("name"), "age", F.col("suspect_id").alias("id_a"), F.lit(1).alias("name_edits")))
    ages = F.explode(F.array(F.col("age") - 1, F.col("age"), F.col("age") + 1)).alias("age")
    pairs = block_join(seeking.select(*same, "name", ages, "id_a", "name_edits"), people.withColumnRenamed("suspect_id", "id_b"),
                       [*same, "name", "age"]).where("name_edits = 1 or id_a < id_b")
    return pairs.select(F.least("id_a", "id_b").alias("suspect_a"), F.greatest("id_a", "id_b").alias("suspect_b"), "name_edits")


MATCH_SUSPECT_IDENTITIES_SQL = """
WITH people AS (
  SELECT suspect_id, age, lower(trim(regexp_replace(full_name, '\\s+', ' ', 'g'))) AS name,
         lower(trim(regexp_replace(gender, '\\s+', ' ', 'g'))) AS gender,
         lower(trim(regexp_replace(home_town, '\\s+', ' ', 'g'))) AS town
  FROM (""" + DEDUP_SUSPECT_RECORDS_SQL + """) t)
SELECT a.suspect_id AS suspect_a, b.suspect_id AS suspect_b, (a.name <> b.name)::INT AS name_edits
FROM people a JOIN people b ON a.gender = b.gender AND a.town = b.town AND a.suspect_id < b.suspect_id
  AND abs(a.age - b.age) <= 1 AND abs(length(a.name) - length(b.name)) <= 1
WHERE a.name = b.name OR (
  -- One edit: the texts agree once the common start and the common end are taken away.
  SELECT bool_or(left(a.name, k) = left(b.name, k)
                 AND (substr(a.name, k + 2) = substr(b.name, k + 2) OR substr(a.name, k + 2) = substr(b.name, k + 1)
                      OR substr(a.name, k + 1) = substr(b.name, k + 2)))
  FROM (SELECT unnest(range(0, greatest(length(a.name), length(b.name)))) AS k))
"""


def pseudonymize_suspects(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """The suspect table with an invented name in place of the real one, written as a table.

    The name depends on the suspect's id and ``seed`` alone, and its given name
    fits the gender of the current record. Names that the suspect has borne are
    passed over: the next in the list is taken. A suspect would need some
    hundred real names from the list to run out of them.
    """
    rows = table(spark, folder, "suspect_records")
    names = {gender: [f"{given} {surname}" for given in GIVEN_NAMES[gender] for surname in SURNAMES] for gender in GIVEN_NAMES}
    listed = names["f"] + names["m"]
    # A null id counts as one suspect.
    person = F.coalesce("suspect_id", F.lit(-2**63)).alias("person")
    bare = F.lower(F.regexp_replace("full_name", r"\s+", ""))
    used = rows.select(person, (F.array_position(F.array(*[F.lit(name.lower().replace(" ", "")) for name in listed]), bare) - 1)
                       .alias("place")).where("place >= 0").groupBy("person").agg(F.collect_set("place").alias("used"))
    gender = F.lower("gender")
    people = (current_suspects(rows).select(
        person, F.when(gender == "m", len(names["f"])).otherwise(0).alias("first"),
        F.when(gender == "f", len(names["f"])).when(gender == "m", len(names["m"])).otherwise(len(listed)).alias("n"))
        .join(used, "person", "left").withColumn("used", F.coalesce("used", F.array().cast("array<bigint>")))
        .withColumn("start", F.pmod(F.xxhash64("person", F.lit(seed)), "n")))
    steps = F.expr("array_min(array_except(sequence(0L, cast(size(used) as long)), transform(used, u -> pmod(u - first - start, n))))")
    place = F.col("first") + F.pmod(F.col("start") + steps, "n") + 1
    invented = people.select("person", F.element_at(F.array(*map(F.lit, listed)), place.cast("int")).alias("pseudonym"))
    shared = salted_join(rows.withColumn("person", person), invented, "person", "left")
    return snapshot(spark, shared.select("suspect_id", "pseudonym", *[c for c in SUSPECTS.names if c not in ("suspect_id", "full_name")]),
                    "pseudonymized_suspects")


def suspect_reoffending_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the suspects whose first crime falls in one year, how many have crimes in each later year.

    Links are reduced to one row per suspect and year before anything is
    counted, so a suspect of very many crimes is a few rows.
    """
    links, crimes = tables(spark, folder, "suspect_links", "crime_reports")
    dated = crimes.groupBy("crime_id").agg(F.year(F.min("crime_date")).alias("year")).where("year is not null")
    active = (links.where("suspect_id is not null").join(dated, "crime_id").select("suspect_id", "year").distinct())
    started = active.groupBy("suspect_id").agg(F.min("year").alias("first_year"))
    last = active.select(F.max("year")).scalar()
    cohorts = started.groupBy("first_year").agg(F.count(F.lit(1)).alias("cohort_size")).select(
        "*", F.explode(F.sequence(F.lit(0), last - F.col("first_year"))).alias("years_later"))
    again = (active.join(started, "suspect_id").groupBy("first_year", (F.col("year") - F.col("first_year")).alias("years_later"))
             .agg(F.count(F.lit(1)).alias("n")))
    return cohorts.join(again, ["first_year", "years_later"], "left").select(
        "first_year", "years_later", "cohort_size", F.coalesce("n", F.lit(0).cast("long")).alias("active_suspects"))


SUSPECT_REOFFENDING_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT l.suspect_id, c.year FROM suspect_links l
  JOIN (SELECT crime_id, CAST(year(min(crime_date)) AS INTEGER) AS year FROM crime_reports GROUP BY crime_id) c ON c.crime_id = l.crime_id
  WHERE l.suspect_id IS NOT NULL AND c.year IS NOT NULL),
started AS (SELECT suspect_id, min(year) AS first_year FROM active GROUP BY suspect_id)
SELECT f.first_year, CAST(y.year - f.first_year AS INTEGER) AS years_later,
       (SELECT count(*) FROM started s WHERE s.first_year = f.first_year) AS cohort_size,
       (SELECT count(*) FROM started s JOIN active a ON a.suspect_id = s.suspect_id
        WHERE s.first_year = f.first_year AND a.year = y.year) AS active_suspects
FROM (SELECT DISTINCT first_year FROM started) f
JOIN (SELECT unnest(range((SELECT min(year) FROM active), (SELECT max(year) FROM active) + 1)) AS year) y ON y.year >= f.first_year
"""


_ADDED_AT = dt.datetime(2027, 1, 1)
NEW_SUSPECTS = (
    ((1, "Ida Fenn", "f", 30, "Corvane", 2, _ADDED_AT),),
    ((2, "Olo Varr", "m", 13, "Corvane", 0, _ADDED_AT), (3, "Una Pike", "f", 45, "Corvane", 1, _ADDED_AT)),
    ((3, "Una Pike", "f", 45, "Corvane", 1, _ADDED_AT),),
)


def append_checked_suspects(spark: SparkSession, folder: str, batches: Sequence[Sequence[tuple]] = NEW_SUSPECTS) -> DataFrame:
    """The suspect table after batches of new rows, each added whole if all its rows keep the rules, else not at all.

    Later batches see the ids of accepted ones. The table is written once, after
    the last batch, beside ``rejected``: each row at fault, its batch from 0,
    and the first rule that it breaks.
    """
    suspects = table(spark, folder, "suspect_records").select(*SUSPECTS.names)
    rejected = [spark.createDataFrame([], SUSPECTS).selectExpr("*", "'' as reason", "0 as batch")]
    for number, batch in enumerate(batches):
        judged = snapshot(spark, judge_rows(spark.createDataFrame(list(batch), SUSPECTS), "suspect_records", {}, suspects), "judged_suspects")
        broken = judged.where("reason is not null")
        if broken.isEmpty():
            suspects = suspects.unionByName(judged.drop("reason"))
        else:
            rejected.append(broken.withColumn("batch", F.lit(number)))
    return publish_all(spark, {"suspect_records": suspects, "rejected": reduce(DataFrame.unionByName, rejected)},
                       "appended_suspects")["suspect_records"]


APPEND_CHECKED_SUSPECTS_SQL = """
SELECT * FROM suspect_records
UNION ALL SELECT 1, 'Ida Fenn', 'f', 30, 'Corvane', 2, TIMESTAMP '2027-01-01' WHERE 1 NOT IN (SELECT suspect_id FROM suspect_records WHERE suspect_id IS NOT NULL)
UNION ALL SELECT 3, 'Una Pike', 'f', 45, 'Corvane', 1, TIMESTAMP '2027-01-01' WHERE 3 NOT IN (SELECT suspect_id FROM suspect_records WHERE suspect_id IS NOT NULL)
"""
