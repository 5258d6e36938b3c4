"""Synthetic case data at any size, generated in parallel by Spark.

Every value is a pure function of (row id, seed, column): a 64-bit hash
picks numbers, list entries and weighted choices, so the output does not
depend on the number of partitions and needs no driver-side loop. Foreign
keys are drawn uniformly from the parent id range; crime ids rise with
crime time because the time is derived from the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pick-lists for generated text columns.
GIVEN_NAMES = {
    "f": ["Ada", "Cora", "Elin", "Greta", "Iris", "Kira", "Mira", "Olga", "Rhea", "Tove", "Uma"],
    "m": ["Bram", "Dev", "Finn", "Hugo", "Jonas", "Luca", "Nils", "Pavel", "Sami", "Tarek", "Ulf"],
}
SURNAMES = ["Ashdown", "Blackwell", "Crane", "Dunmore", "Everly", "Fairholt", "Greaves",
            "Hollins", "Ingram", "Kettering", "Lowmoor", "Marsh", "Northam", "Pellworth",
            "Quarrington", "Redvale", "Stonebury", "Thorne", "Underhill", "Whitcombe"]
TOWNS = ["Ashford Vale", "Brynmoor", "Corvane", "Dunwold", "Elmstead Reach", "Fenwick",
         "Greyhaven", "Hollowmere", "Kestrel Bay", "Lindqvist", "Marrowby", "Northcliff"]
STREETS = ["High Street", "Mill Lane", "Church Road", "Station Road", "Park Avenue", "Quay Side"]
MAIL_DOMAINS = ["example.org", "example.com", "example.net", "example.edu"]
CRIME_TYPES = ["Theft", "Burglary", "Assault", "Fraud", "Vandalism", "Robbery"]
# Place types with their weights and the objects that belong to each type.
PLACE_TYPES = [
    ("Outdoor", 36, ["Parking lot", "Market", "Park", "Square", "Beach", "Playground", "Alley",
                     "Riverbank", "Forest trail"]),
    ("Indoor", 45, ["Office", "Hotel", "Warehouse", "Apartment", "Shop", "Bar", "School"]),
    ("Transit", 20, ["Rail station", "Airport hall", "Bus stop", "Metro car"]),
]


def draw(seed: int, column: str, k: int | Column) -> Column:
    """A uniform integer in [0, k) for each row, fixed by (id, seed, column)."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(column)), k if isinstance(k, Column) else F.lit(k))


def pick(values: list[str], seed: int, column: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, column, len(values)) + 1).cast("int"))


def between(lo: int, hi: int, seed: int, column: str) -> Column:
    return (F.lit(lo) + draw(seed, column, hi - lo + 1)).cast("int")


def _rows(spark: SparkSession, n: int, first_id: int, name: str) -> DataFrame:
    return spark.range(n).withColumn(name, F.col("id") + F.lit(first_id))


def departments(spark: SparkSession, n: int, first_id: int, seed: int) -> DataFrame:
    rows = _rows(spark, n, first_id, "department_id")
    return rows.select(
        "department_id",
        F.format_string("%d %s", between(1, 999, seed, "house"), pick(STREETS, seed, "street")).alias("address"),
        between(50, 600, seed, "size").alias("department_size"),
        F.format_string("(555) 01%d-%04d", draw(seed, "ph1", 10), draw(seed, "ph2", 10000)).alias("phone_number"),
        F.format_string("dept%d@%s", F.col("department_id"), pick(MAIL_DOMAINS, seed, "mail")).alias("email"))


def detectives(spark: SparkSession, n: int, first_id: int, deps: tuple[int, int], seed: int) -> DataFrame:
    rows = _rows(spark, n, first_id, "detective_id")
    return rows.select(
        "detective_id",
        F.concat_ws(" ", pick(GIVEN_NAMES["f"] + GIVEN_NAMES["m"], seed, "given"), pick(SURNAMES, seed, "surname")).alias("full_name"),
        between(0, 30, seed, "experience").alias("experience"),
        between(0, 50, seed, "solved").alias("solved_crimes_num"),
        (F.lit(deps[0]) + draw(seed, "department", deps[1])).alias("department"))


def places(spark: SparkSession, n: int, first_id: int, seed: int) -> DataFrame:
    rows = _rows(spark, n, first_id, "place_id")
    total = sum(w for _, w, _ in PLACE_TYPES)
    u = draw(seed, "type", total)
    kind, obj, edge = None, None, 0
    for name, weight, objects in PLACE_TYPES:
        edge += weight
        kind = (F.when(u < edge, F.lit(name)) if kind is None else kind.when(u < edge, F.lit(name)))
        chosen = pick(objects, seed, "object")
        obj = F.when(u < edge, chosen) if obj is None else obj.when(u < edge, chosen)
    coord = lambda col, span: ((draw(seed, col, 2 * span * 1_000_000 + 1) - span * 1_000_000)
                               / F.lit(1_000_000)).cast("decimal(10,6)")
    return rows.select("place_id", coord("lat", 90).alias("latitude"), coord("lon", 180).alias("longitude"),
                       kind.alias("place_type"), obj.alias("place_object"))


def suspects(spark: SparkSession, n: int, first_id: int, seed: int) -> DataFrame:
    rows = _rows(spark, n, first_id, "suspect_id").withColumn("gender", pick(["f", "m"], seed, "gender"))
    given = F.when(F.col("gender") == "f", pick(GIVEN_NAMES["f"], seed, "given")).otherwise(pick(GIVEN_NAMES["m"], seed, "given"))
    return rows.select(
        "suspect_id", F.concat_ws(" ", given, pick(SURNAMES, seed, "surname")).alias("full_name"), "gender",
        between(18, 60, seed, "age").alias("age"),
        pick(TOWNS, seed, "town").alias("home_town"),
        between(0, 10, seed, "crimes").alias("crimes_num"),
        F.timestamp_seconds(F.lit(1_577_836_800) + F.col("id") * 60).cast("timestamp_ntz").alias("registered_at"))


def crimes(spark: SparkSession, n: int, first_id: int, places_: tuple[int, int],
           dets: tuple[int, int], seed: int, start_s: int = 978_307_200,
           span_s: int = 820_000_000) -> DataFrame:
    """Crimes whose time rises with the id: each id owns one slice of the span."""
    rows = _rows(spark, n, first_id, "crime_id")
    step = max(span_s // max(n, 1), 1)
    when = F.lit(start_s) + F.col("id") * F.lit(step) + draw(seed, "jitter", step)
    return rows.select(
        "crime_id", F.timestamp_seconds(when).cast("timestamp_ntz").alias("crime_date"),
        (F.lit(places_[0]) + draw(seed, "place", places_[1])).alias("crime_place"),
        pick(CRIME_TYPES, seed, "type").alias("crime_type"),
        (F.lit(dets[0]) + draw(seed, "detective", dets[1])).alias("detective"))


def links(spark: SparkSession, n: int, sus: tuple[int, int], crimes_: tuple[int, int], seed: int) -> DataFrame:
    """Suspect-crime pairs drawn with replacement, so pairs may repeat."""
    return spark.range(n).select(
        (F.lit(sus[0]) + draw(seed, "suspect", sus[1])).alias("suspect_id"),
        (F.lit(crimes_[0]) + draw(seed, "crime", crimes_[1])).alias("crime_id"))


def case_tables(spark: SparkSession, sizes: dict[str, int], seed: int = 7) -> dict[str, DataFrame]:
    """All six core tables with the given row counts, keys in disjoint ranges."""
    first = {"police_departments": 1_000_000, "detective_roster": 3_000_000, "crime_places": 8_000_000,
             "suspect_records": 5_000_000, "crime_reports": 2_000_000}
    n = sizes
    return {
        "police_departments": departments(spark, n["police_departments"], first["police_departments"], seed),
        "detective_roster": detectives(spark, n["detective_roster"], first["detective_roster"],
                                       (first["police_departments"], n["police_departments"]), seed),
        "crime_places": places(spark, n["crime_places"], first["crime_places"], seed),
        "suspect_records": suspects(spark, n["suspect_records"], first["suspect_records"], seed),
        "crime_reports": crimes(spark, n["crime_reports"], first["crime_reports"],
                                (first["crime_places"], n["crime_places"]),
                                (first["detective_roster"], n["detective_roster"]), seed),
        "suspect_links": links(spark, n["suspect_links"], (first["suspect_records"], n["suspect_records"]),
                               (first["crime_reports"], n["crime_reports"]), seed),
    }
