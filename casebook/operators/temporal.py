"""Joins and checks over versioned tables with closed validity ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, key: str, valid_from: str,
                  valid_to: str, left_values: list[str], right_values: list[str],
                  bin_days: int = 1461) -> DataFrame:
    """Full outer join of two histories, one row per overlapping version pair.

    A pair is clipped to its overlap (later start, earlier end). A row whose
    key is null or absent on the other side stands alone with its own range
    and nulls for the other side's values. Rows whose range ends before it
    starts are dropped, so non-overlapping pairs and reversed ranges vanish.
    A null bound is skipped when the later start or earlier end is taken.

    Versions meet on the key and a time bin: the calendar is cut into
    bins of ``bin_days`` and each version is listed in the bins it covers (ends past the last start are clipped to it). A pair is kept only
    in the bin of its overlap start, so it appears once, and a key with many
    versions meets each version only with the versions around it. Both
    histories may be large, so rows are merged in order and no task holds
    all keys of one side.
    """
    lf, lt, rf, rt = "_lf", "_lt", "_rf", "_rt"
    l = left.select(F.col(key).alias("_lk"), *left_values,
                    F.col(valid_from).alias(lf), F.col(valid_to).alias(lt))
    r = right.select(F.col(key).alias("_rk"), *right_values,
                     F.col(valid_from).alias(rf), F.col(valid_to).alias(rt))
    out_cols = [key, *left_values, *right_values, valid_from, valid_to]

    def alone(rows, own, other, other_key, f, t, missing):
        keys = other.where(F.col(other_key).isNotNull()).select(F.col(other_key).alias("_ok")).distinct()
        solo = rows.join(keys.hint("merge"), rows[own] == keys["_ok"], "left_anti")
        return solo.select(F.col(own).alias(key), *[F.lit(None).alias(c) if c in missing else F.col(c)
                                                    for c in [*left_values, *right_values]],
                           F.col(f).alias(valid_from), F.col(t).alias(valid_to))

    left_alone = alone(l.withColumns({c: F.lit(None).cast(right.schema[c].dataType) for c in right_values}),
                       "_lk", r, "_rk", lf, lt, set())
    right_alone = alone(r.withColumns({c: F.lit(None).cast(left.schema[c].dataType) for c in left_values}),
                        "_rk", l, "_lk", rf, rt, set())

    first = F.least(l.select(F.min(F.unix_date(lf))).scalar(), r.select(F.min(F.unix_date(rf))).scalar())
    last = F.greatest(l.select(F.max(F.unix_date(lf))).scalar(), r.select(F.max(F.unix_date(rf))).scalar())

    def bin_of(d):
        return F.floor(d / F.lit(bin_days))

    def listed(rows, k, f, t, name):
        lo = F.coalesce(F.unix_date(f), first)
        hi = F.coalesce(F.least(F.unix_date(t), last), last)
        return rows.where(F.col(k).isNotNull() & (lo <= hi)) \
            .withColumn(name, F.explode(F.sequence(bin_of(lo), bin_of(hi))))

    lb, rb = listed(l, "_lk", lf, lt, "_lb"), listed(r, "_rk", rf, rt, "_rb")
    start, stop = F.greatest(lf, rf), F.least(lt, rt)
    pairs = lb.join(rb.hint("merge"), (lb["_lk"] == rb["_rk"]) & (lb["_lb"] == rb["_rb"])).where(
        (start <= stop) & (bin_of(F.unix_date(start)) == F.col("_lb")))
    paired = pairs.select(F.col("_lk").alias(key), *left_values, *right_values,
                          start.alias(valid_from), stop.alias(valid_to))
    singles = left_alone.unionByName(right_alone).where(F.col(valid_from) <= F.col(valid_to))
    return paired.select(*out_cols).unionByName(singles.select(*out_cols))


def as_of_value(events: DataFrame, key: str, day: str, history: DataFrame, hist_key: str,
                value: str, valid_from: str, valid_to: str, bin_days: int = 1461) -> DataFrame:
    """For each distinct (key, day) of ``events``, the history value valid that day.

    Among several matching versions the latest start wins, then the smallest
    value. Events are reduced to distinct (key, day) pairs before the range
    join, so a busy key costs one row per day, not one per event. The join
    is on the key and a time bin: the calendar is cut into bins of
    ``bin_days``, each version is listed once in every bin its range
    covers (clipped to that span, so open-ended ranges stay short) and each
    day falls in one bin. A key with many versions thus meets each day only
    with the versions around it, never all of its versions.
    """
    dated = events.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    days = dated.select(key, day).distinct()
    first = dated.select(F.min(F.unix_date(day))).scalar()
    last = dated.select(F.max(F.unix_date(day))).scalar()

    def bin_of(d):
        return F.floor(d / F.lit(bin_days))

    days = days.withColumn("_b", bin_of(F.unix_date(day)))
    versions = history.where(F.col(hist_key).isNotNull()).select(
        F.col(hist_key).alias("_hk"), F.col(value).alias("_v"),
        F.col(valid_from).alias("_vf"), F.col(valid_to).alias("_vt"))
    lo = F.greatest(F.unix_date("_vf"), first)
    hi = F.least(F.unix_date("_vt"), last)
    versions = versions.where(lo <= hi).withColumn("_vb", F.explode(F.sequence(bin_of(lo), bin_of(hi))))
    matched = days.join(versions, (days[key] == versions["_hk"]) & (days["_b"] == versions["_vb"])
                        & (versions["_vf"] <= days[day]) & (days[day] <= versions["_vt"]))
    best = F.min_by("_v", F.struct((-F.unix_date("_vf")).alias("start"), F.col("_v").isNull().alias("missing"), "_v"))
    return matched.groupBy(key, day).agg(best.alias(value))


def settled_history(history: DataFrame, key: str, value: str, valid_from: str, valid_to: str) -> DataFrame:
    """A versioned table with one value per key and day: (key, value, valid_from, valid_to).

    Ranges are closed days. On each covered day the version with the latest
    start holds, among ties the one with the smallest value; an older version
    holds again once a younger one has ended. Neighbouring days of one value
    form one row, and days that no version covers stay uncovered. Versions
    with a null key or bound, or a reversed range, cover no day.

    The value can only change on the first day of a version or the day after
    one ends. It is looked up for these days alone, and lasts until the next.
    """
    rows = history.where(F.col(key).isNotNull() & (F.col(valid_from) <= F.col(valid_to))) \
        .select(key, value, valid_from, valid_to).distinct()
    turns = rows.select(key, F.explode(F.array(F.col(valid_from), F.date_add(valid_to, 1))).alias("_day")).distinct()
    # Nothing can hold after the last end; an open end would otherwise stretch the days to look up over ages.
    inside = turns.where(F.col("_day") <= rows.select(F.max(valid_to)).scalar())
    held = as_of_value(inside, key, "_day", rows, key, value, valid_from, valid_to).withColumn("_held", F.lit(True))
    order = Window.partitionBy(key).orderBy("_day")
    stretches = turns.join(held, [key, "_day"], "left").select(
        key, value, "_day", "_held", F.date_sub(F.lead("_day").over(order), 1).alias("_end"),
        (F.lag("_held").over(order).isNull() | ~F.lag(value).over(order).eqNullSafe(F.col(value))).alias("_new"))
    numbered = stretches.where("_held").withColumn("_run", F.count_if("_new").over(order))
    return numbered.groupBy(key, "_run").agg(
        F.min_by(value, "_day").alias(value), F.min("_day").alias(valid_from), F.max("_end").alias(valid_to)).drop("_run")


def concurrent_counts(ranges: DataFrame, key: str, valid_from: str, valid_to: str, name: str) -> DataFrame:
    """How many of a key's ranges hold at any time: (key, valid_from, valid_to, ``name``), one row while the number stays.

    Ranges are closed days and may overlap. Starts and ends are first summed
    per key and day, so a key has at most one row for each day of the calendar
    when they are added up in order. Days without ranges give no row.
    """
    starts = ranges.select(key, F.col(valid_from).alias("_day"), F.lit(1).alias("_step"))
    ends = ranges.select(key, F.date_add(valid_to, 1).alias("_day"), F.lit(-1).alias("_step"))
    steps = starts.unionAll(ends).groupBy(key, "_day").agg(F.sum("_step").alias("_step")).where("_step <> 0")
    order = Window.partitionBy(key).orderBy("_day")
    return steps.select(key, F.col("_day").alias(valid_from), F.date_sub(F.lead("_day").over(order), 1).alias(valid_to),
                        F.sum("_step").over(order).alias(name)).where(F.col(name) > 0)


def range_problems(history: DataFrame, key: str, value: str, valid_from: str,
                   valid_to: str) -> DataFrame:
    """Problems of a versioned table, one row per distinct row and problem.

    'null_id': the key is null. 'reversed': the range ends before it starts.
    Among a key's non-reversed rows, 'overlap': the range shares a day with
    another distinct row; 'gap': the row with the next later start begins
    more than one day after this row ends. Found with running extremes over
    the rows ordered by start and in reverse, so no pairs of versions are
    formed and each key is one linear pass after its sort.
    """
    rows = history.select(key, F.col(value).cast("string").alias("value"),
                          valid_from, valid_to).distinct()
    null_id = rows.where(F.col(key).isNull()).withColumn("problem", F.lit("null_id"))
    reversed_ = rows.where(F.col(valid_from) > F.col(valid_to)).withColumn("problem", F.lit("reversed"))
    ok = rows.where(F.col(key).isNotNull() & (F.col(valid_from) <= F.col(valid_to))) \
        .withColumn("_f", F.unix_date(valid_from)).withColumn("_t", F.unix_date(valid_to))
    # Every frame runs from the partition start to the row before, which
    # Spark evaluates in one pass; "rows after" is the same frame over the
    # exactly reversed order (a total order, so both agree on ties).
    tie = ["_f", "_t", "value", valid_from, valid_to]
    before = Window.partitionBy(key).orderBy(*tie).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in tie]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    later_start = Window.partitionBy(key).orderBy(F.col("_f").desc()) \
        .rangeBetween(Window.unboundedPreceding, -1)
    flagged = ok.select(
        "*",
        ((F.max("_t").over(before) >= F.col("_f"))
         | (F.min("_f").over(after) <= F.col("_t"))).alias("_overlap"),
        (F.min("_f").over(later_start) - F.col("_t") > 1).alias("_gap"))
    overlap = flagged.where(F.col("_overlap")).withColumn("problem", F.lit("overlap"))
    gap = flagged.where(F.col("_gap")).withColumn("problem", F.lit("gap"))
    cols = [key, "value", valid_from, valid_to, "problem"]
    return (null_id.select(*cols).unionByName(reversed_.select(*cols))
            .unionByName(overlap.select(*cols)).unionByName(gap.select(*cols)))
