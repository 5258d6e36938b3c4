"""JSON case documents: export, typed reads, key tests, patches and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions import json as js
from casebook.operators.relational import salted_join
from casebook.plans.common import table, tables
from casebook.plans.lookups import CRIME_COLUMNS
from casebook.sources.crime_lines import INTEGER_TEXT, TIME_TEXT
from casebook.sources.storage import publish_all, snapshot

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def iso_timestamp_text(ts: Column) -> Column:
    """YYYY-MM-DDTHH:MM:SS, plus a fraction without trailing zeros when the
    microseconds are not zero."""
    micros = F.pmod(F.unix_micros(ts.cast("timestamp")), F.lit(1_000_000))
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(ts.isNotNull(), F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros > 0, F.concat(F.lit("."), fraction)).otherwise(F.lit(""))))


def rows_to_json(df: DataFrame, key: str, text_columns: dict[str, Column] | None = None) -> DataFrame:
    """One JSON object per row with every column as a key, nulls kept."""
    text_columns = text_columns or {}
    fields = [text_columns.get(c, F.col(c)).alias(c) for c in df.columns]
    return df.select(key, F.to_json(F.struct(*fields), JSON_KEEP_NULLS).alias("doc"))


def crimes_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each crime row as one JSON object, null fields written as JSON null."""
    crimes = table(spark, folder, "crime_reports").select(*CRIME_COLUMNS)
    return rows_to_json(crimes, "crime_id", {"crime_date": iso_timestamp_text(F.col("crime_date"))})


def detective_flat_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flat detective documents from parallel key and value lists, all values text."""
    dets = table(spark, folder, "detective_roster")
    keys = ["detective_id", "full_name", "experience", "solved_crimes_num", "department"]
    doc = F.to_json(F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                                      F.array(*[F.col(k).cast("string") for k in keys])),
                    JSON_KEEP_NULLS)
    return dets.select("detective_id", doc.alias("doc"))


def _parsed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_v", js.parse(F.col("doc")))


def _crime_fields(v: Column) -> dict[str, Column]:
    """The typed crime columns of a parsed crime document."""
    return {
        "crime_id": js.checked_field(v, "crime_id", "bigint", INTEGER_TEXT),
        "crime_date": js.checked_field(v, "crime_date", "timestamp_ntz", TIME_TEXT),
        "crime_place": js.checked_field(v, "crime_place", "bigint", INTEGER_TEXT),
        "crime_type": js.field(v, "crime_type", "string"),
        "detective": js.checked_field(v, "detective", "bigint", INTEGER_TEXT)}


def document_typed_fields(spark: SparkSession, folder: str, crime_type: str | None = None) -> DataFrame:
    """Typed crime fields read from crime documents, optionally one type only."""
    docs = _parsed(table(spark, folder, "case_documents").where(F.col("doc_type") == "crime"))
    v = F.col("_v")
    out = docs.where(v.isNotNull() & js.is_object(v)).select(
        "doc_id",
        *[value.alias(name) for name, value in _crime_fields(v).items() if name != "crime_place"])
    if crime_type is not None:
        out = out.where(F.col("crime_type") == crime_type)
    return out


def merge_crime_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The crime table after its crime documents are merged in by crime id, written as a table.

    Of a crime's documents the one loaded last decides. Its values replace
    those of the crime's rows where they are not null; a crime that the table
    lacks is added if all its values are known. Documents that can't be merged
    are stored beside the table, as ``rejected``, with the reason.
    """
    crimes, docs = tables(spark, folder, "crime_reports", "case_documents")
    docs = _parsed(docs.where(F.col("doc_type") == "crime"))
    v = F.col("_v")
    reason = F.when(v.isNull(), "malformed").when(~js.is_object(v), "not_object")
    read = snapshot(spark, docs.select("doc_id", "doc", "loaded_at", reason.alias("reason"),
                                       *[value.alias(name) for name, value in _crime_fields(v).items()]), "crime_documents")
    read = read.withColumn("reason", F.coalesce("reason", F.when(F.col("crime_id").isNull(), "no_crime_id")))
    others = [c for c in CRIME_COLUMNS if c != "crime_id"]
    deciding = read.where("reason is null").groupBy("crime_id").agg(
        F.max_by(F.struct("doc_id", "doc", "loaded_at", *others), F.struct("loaded_at", "doc_id", "doc")).alias("new"))
    merged = crimes.join(deciding, "crime_id", "left").select(
        "crime_id", *[F.coalesce(F.col(f"new.{c}"), F.col(c)).alias(c) for c in others],
        F.when(F.col("new").isNull(), "kept").otherwise("updated").alias("outcome"))
    unknown = deciding.join(crimes.select("crime_id"), "crime_id", "left_anti").select("crime_id", "new.*")
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in others])
    inserted = unknown.where(complete).select("crime_id", *others, F.lit("inserted").alias("outcome"))
    columns = ["doc_id", "doc", "loaded_at", "reason"]
    rejected = read.where("reason is not null").select(*columns).unionAll(
        unknown.where(~complete).withColumn("reason", F.lit("incomplete_new_crime")).select(*columns))
    return publish_all(spark, {"crime_reports": merged.select(*CRIME_COLUMNS, "outcome").unionAll(inserted.select(*CRIME_COLUMNS, "outcome")),
                               "rejected": rejected}, "merged_crime_documents")["crime_reports"]


def document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flat detective documents expanded into typed columns beside the text."""
    docs = _parsed(table(spark, folder, "case_documents").where(F.col("doc_type") == "detective"))
    v = F.col("_v")
    return docs.select(
        "doc_id", "doc",
        js.checked_field(v, "detective_id", "bigint", INTEGER_TEXT).alias("detective_id"),
        js.field(v, "full_name", "string").alias("full_name"),
        js.checked_field(v, "experience", "int", INTEGER_TEXT).alias("experience"),
        js.checked_field(v, "solved_crimes_num", "int", INTEGER_TEXT).alias("solved_crimes_num"),
        js.checked_field(v, "department", "bigint", INTEGER_TEXT).alias("department"))


def documents_with_key(spark: SparkSession, folder: str, key: str = "evidence") -> DataFrame:
    """Whether each document has a top-level member named ``key``."""
    docs = _parsed(table(spark, folder, "case_documents"))
    return docs.select("doc_id", js.has_member(F.col("_v"), key).alias("has_key"))


def _valid_patches(patches: DataFrame) -> DataFrame:
    parsed = patches.withColumn("_p", js.parse(F.col("patch")))
    valid = F.col("_p").isNotNull() & js.is_object(F.col("_p"))
    return parsed.where(valid) \
        .select("patch_id", "doc_id", "issued_at", js.member_texts(F.when(valid, F.col("patch"))).alias("_m"))


def latest_members(valid: DataFrame) -> DataFrame:
    """Per document, the latest value of each patched key and the patch count.

    Patches are exploded to (doc, key) entries and reduced map-side to the
    entry of the latest (issued_at, patch_id); a document with many patches
    never gathers them in one place.
    """
    entries = valid.select("doc_id", "issued_at", "patch_id",
                           F.explode("_m").alias("_k", "_val"))
    latest = (entries.groupBy("doc_id", "_k")
              .agg(F.max_by("_val", F.struct("issued_at", "patch_id")).alias("_val")))
    merged = latest.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_k", "_val"))).alias("_patch"))
    counts = valid.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_applied"))
    return counts.join(merged, "doc_id", "left")


def apply_patch_state(docs: DataFrame, state: DataFrame) -> DataFrame:
    """Apply per-document merged patches to the distinct documents."""
    base = _parsed(docs.select("doc_id", "doc").distinct())
    ok = F.col("_v").isNotNull() & js.is_object(F.col("_v"))
    joined = base.join(state, "doc_id", "left")
    none = F.array().cast("array<string>")
    patched = js.replace_members(F.when(ok & F.col("_applied").isNotNull(), F.col("doc")),
                                 F.coalesce(F.map_keys("_patch"), none), F.coalesce(F.map_values("_patch"), none))
    return joined.select(
        "doc_id",
        F.when(ok & F.col("_applied").isNotNull(), patched).otherwise(F.col("doc")).alias("doc"),
        F.when(ok, F.coalesce("_applied", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("patches_applied"))


def apply_document_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply shallow patches to documents in issue order; the patch wins per key."""
    docs, patches = tables(spark, folder, "case_documents", "document_patches")
    present = docs.select("doc_id").distinct()
    valid = _valid_patches(patches).join(present, "doc_id", "left_semi")
    return apply_patch_state(docs, latest_members(valid))


def nested_detective_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Detective documents with a nested department object, stored and read back."""
    dets, deps = tables(spark, folder, "detective_roster", "police_departments")
    dep = deps.select(F.col("department_id").alias("department"),
                      F.struct("department_id", "department_size").alias("_dep"))
    # Headquarters can hold a large share of all detectives: salt its rows.
    docs = salted_join(dets.select("detective_id", "full_name", "solved_crimes_num", "department"),
                       dep, "department", "left").select(
        "detective_id",
        F.to_json(F.struct("detective_id", F.col("full_name").alias("detective_name"),
                           "solved_crimes_num", F.col("_dep").alias("department")),
                  JSON_KEEP_NULLS).alias("doc"))
    stored = snapshot(spark, docs, "nested_detective_documents")
    return stored.select("detective_id", "doc",
                         F.try_variant_get(js.parse(F.col("doc")), "$.department.department_size", "int")
                         .alias("department_size"))


def normalize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document in one canonical text form; null when malformed."""
    docs = _parsed(table(spark, folder, "case_documents"))
    return docs.select("doc_id", js.canonical(F.when(F.col("_v").isNotNull(), F.col("doc"))).alias("normalized"))


def explode_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each crime document's evidence array."""
    docs = _parsed(table(spark, folder, "case_documents"))
    items = F.try_variant_get(F.col("_v"), "$['evidence']", "array<variant>")
    ok = docs.where(F.col("_v").isNotNull() & js.is_object(F.col("_v")))
    exploded = ok.select("doc_id", F.posexplode(items).alias("position", "_e"))
    return exploded.select("doc_id", F.col("position").cast("int"),
                           F.try_variant_get("_e", "$.item_id", "bigint").alias("item_id"),
                           F.try_variant_get("_e", "$.kind", "string").alias("kind"))


def pretty_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as indented text, four spaces per level; null when malformed."""
    docs = _parsed(table(spark, folder, "case_documents"))
    return docs.select("doc_id", js.pretty(js.canonical(F.when(F.col("_v").isNotNull(), F.col("doc")))).alias("pretty"))


def document_problems(docs: DataFrame) -> DataFrame:
    """Rows whose document is malformed, not an object, or repeats a key."""
    parsed = _parsed(docs)
    v = F.col("_v")
    reason = (F.when(v.isNull(), F.lit("malformed"))
              .when(~js.is_object(v), F.lit("not_object"))
              .when(js.repeats_key(F.col("doc")), F.lit("duplicate_key")))
    return parsed.select("doc_id", "doc_type", reason.alias("reason")).where(F.col("reason").isNotNull())


def check_documents_json(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine documents that are not well-formed objects or repeat a key."""
    docs = table(spark, folder, "case_documents")
    return snapshot(spark, document_problems(docs), "document_quarantine")
