"""People operators: appraisal scores and bands, the nine-box grid, section
completeness, supervisor chains and daily payroll rows.

Appraisal sections arrive as long tables of lines: ``appraisal_id``, the
line's ``marks`` (NULL when not yet marked) and, for KPI lines, its
``weight``. Every score is one aggregation per appraisal.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.functions import date_lit, day_grid, nz

SCORE = "decimal(38,2)"

# Performance category by overall score band (lower edge inclusive, upper edge 5).
OVERALL_BANDS = [(4, "EXCEEDS EXPECTATION"), (3, "MEETS EXPECTATION"),
                 (2, "IMPROVEMENT NEEDED"), (0, "UNACCEPTABLE")]
# Potential category by potential score band.
POTENTIAL_BANDS = [(4, "HIGH"), (3, "MODERATE"), (0, "LOW")]
# Nine-box labels: performance category, then the label for LOW, MODERATE and
# HIGH potential.
NINE_BOX = {
    "IMPROVEMENT NEEDED": ["Risk (Low Potential/Low Performance)",
                           "Inconsistent Player (Moderate Potential/Low Performance)",
                           "Potential Gem (High Potential/Low Performance)"],
    "MEETS EXPECTATION": ["Average Performer (Low Potential/Moderate Performance)",
                          "Core Player (Moderate Potential/Moderate Performance)",
                          "High Potential (High Potential/Moderate Performance)"],
    "EXCEEDS EXPECTATION": ["Solid Performer (Low Potential/High Performance)",
                            "High Performer (Moderate Potential/High Performance)",
                            "Star (High Potential/High Performance)"],
}
NINE_BOX_OTHER = "Unacceptable"
POTENTIAL_ORDER = ["LOW", "MODERATE", "HIGH"]


def _band(score: Column, bands: list[tuple[int, str]], top: int = 5) -> Column:
    """Label of the band holding ``score`` (edges inclusive below, ``top``
    inclusive above); NULL outside every band."""
    expr = F.when(score.isNull() | (score > top), F.lit(None).cast("string"))
    for edge, label in bands:
        expr = expr.when(score >= edge, F.lit(label))
    return expr


def kpi_scores(kpi_lines: DataFrame) -> DataFrame:
    """kpi_pct = round(100 x sum marks / sum weight, 2) and its 1-5 band.

    Exactly 100 gives 5, from 95 gives 4, from 91 gives 3, from 81 gives 2,
    from 1 gives 1; above 100, below 1 or a zero weight gives NULL.
    """
    sums = kpi_lines.groupBy("appraisal_id").agg(
        F.sum("marks").alias("m"), F.sum("weight").alias("w"))
    pct = F.round(F.try_divide(F.col("m") * 100, F.nullif(F.col("w"), F.lit(0))), 2).cast(SCORE)
    p = F.col("kpi_pct")
    band = (F.when(p == 100, 5).when((p >= 95) & (p < 100), 4).when((p >= 91) & (p < 95), 3)
            .when((p >= 81) & (p < 91), 2).when((p >= 1) & (p < 81), 1)
            .otherwise(F.lit(None)).cast("int"))
    return sums.select("appraisal_id", pct.alias("kpi_pct")).withColumn("kpi_score", band)


def mean_marks(lines: DataFrame, out: str) -> DataFrame:
    """round(sum of marks / count of all lines, 2): unmarked lines count in
    the denominator and so lower the score."""
    return lines.groupBy("appraisal_id").agg(
        F.round(F.try_divide(F.sum("marks"), F.count(F.lit(1))), 2).cast(SCORE).alias(out))


def evaluation_scores(general_lines: DataFrame, potential_lines: DataFrame) -> DataFrame:
    """General score, potential score and potential category per appraisal."""
    gen = mean_marks(general_lines, "general_score")
    pot = mean_marks(potential_lines, "potential_score")
    return (gen.join(pot, "appraisal_id", "full_outer")
            .withColumn("potential_category",
                        _band(F.col("potential_score"), POTENTIAL_BANDS)))


def appraisal_scores(kpi_lines: DataFrame, general_lines: DataFrame,
                     potential_lines: DataFrame) -> DataFrame:
    """KPI percentage and band, general and potential scores and category."""
    ids = (kpi_lines.select("appraisal_id").unionByName(general_lines.select("appraisal_id"))
           .unionByName(potential_lines.select("appraisal_id")).distinct())
    return (ids.join(kpi_scores(kpi_lines), "appraisal_id", "left")
            .join(evaluation_scores(general_lines, potential_lines), "appraisal_id", "left")
            .select("appraisal_id", "kpi_pct", "kpi_score", "general_score", "potential_score",
                    "potential_category"))


def overall_scores(scores: DataFrame) -> DataFrame:
    """overall = round((KPI band + general score) / 2, 2), NULL terms as 0,
    and its performance category."""
    overall = F.round((nz(F.col("kpi_score").cast("decimal(10,0)")) + nz("general_score")) / 2,
                      2).cast(SCORE)
    return (scores.withColumn("overall_score", overall)
            .withColumn("overall_category", _band(F.col("overall_score"), OVERALL_BANDS)))


def nine_box(scores: DataFrame) -> DataFrame:
    """Grid label of overall category against potential category; anything
    outside the nine boxes, NULL included, is 'Unacceptable'."""
    pairs = []
    for perf, labels in NINE_BOX.items():
        for pot, label in zip(POTENTIAL_ORDER, labels):
            pairs += [F.lit(f"{perf}|{pot}"), F.lit(label)]
    grid = F.create_map(*pairs)
    key = F.concat_ws("|", F.col("overall_category"), F.col("potential_category"))
    return scores.withColumn("grid_label", F.coalesce(grid[key], F.lit(NINE_BOX_OTHER)))


def appraisal_completeness(kpi_lines: DataFrame, general_lines: DataFrame) -> DataFrame:
    """Total and marked line counts of the KPI and general sections."""
    kpi = kpi_lines.groupBy("appraisal_id").agg(
        F.count(F.lit(1)).alias("kpi_total"), F.count("marks").alias("kpi_marked"))
    gen = general_lines.groupBy("appraisal_id").agg(
        F.count(F.lit(1)).alias("general_total"), F.count("marks").alias("general_marked"))
    return kpi.join(gen, "appraisal_id", "full_outer").select(
        "appraisal_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                          for c in ["kpi_total", "kpi_marked", "general_total",
                                    "general_marked"]])


def supervisor_pairs(employees: DataFrame) -> DataFrame:
    """(employee, supervisor, level) up to three levels up.

    ``employees`` has emp_id, supervisor_id (NULL at the top) and a boolean
    ``resigned``. Level 1 needs the employee not resigned, level 2 the direct
    supervisor not resigned, level 3 both intermediate supervisors not
    resigned. A pair reachable at several levels keeps the lowest.
    """
    e = employees.select("emp_id", F.col("supervisor_id").alias("s1"),
                         F.coalesce(F.col("resigned"), F.lit(False)).alias("e_res"))
    up = employees.select(F.col("emp_id").alias("_id"), F.col("supervisor_id").alias("_sup"),
                          F.coalesce(F.col("resigned"), F.lit(False)).alias("_res"))
    l2 = (e.join(up, e["s1"] == up["_id"], "inner")
          .select("emp_id", "s1", "e_res", F.col("_sup").alias("s2"),
                  F.col("_res").alias("s1_res")))
    l3 = (l2.join(up, l2["s2"] == up["_id"], "inner")
          .select("emp_id", "s1_res", F.col("_sup").alias("s3"), F.col("_res").alias("s2_res")))
    pairs = (e.filter(~F.col("e_res") & F.col("s1").isNotNull())
             .select("emp_id", F.col("s1").alias("supervisor_id"), F.lit(1).alias("level"))
             .unionByName(l2.filter(~F.col("s1_res") & F.col("s2").isNotNull())
                          .select("emp_id", F.col("s2").alias("supervisor_id"),
                                  F.lit(2).alias("level")))
             .unionByName(l3.filter(~F.col("s1_res") & ~F.col("s2_res") & F.col("s3").isNotNull())
                          .select("emp_id", F.col("s3").alias("supervisor_id"),
                                  F.lit(3).alias("level"))))
    return pairs.groupBy("emp_id", "supervisor_id").agg(F.min("level").cast("int").alias("level"))


DAILY = "decimal(28,10)"


def daily_salary(components: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """One unposted row per employee and component for all days of the period,
    from ``day`` to ``last_day``. Each day is worth the monthly amount / days
    in the period, rounded to 10 places."""
    if end < start:
        raise ValueError("period ends before it starts")
    days = (end - start).days + 1
    return components.select(
        "emp_id", "component", date_lit(start).alias("day"), date_lit(end).alias("last_day"),
        F.round(F.col("amount").cast("decimal(28,10)") / F.lit(days), 10).cast(DAILY)
        .alias("amount"),
        F.lit("N").alias("posted"))


def apply_salary_changes(pay: DataFrame, changes: DataFrame, end: _dt.date) -> DataFrame:
    """Apply mid-period changes from their effective day inclusive.

    ``pay`` comes from ``daily_salary``; the result has a row for every run of
    days with the same amount, so that days become rows only at the end.
    ``changes`` has emp_id, component, effective_date, action ('REPLACE',
    'ADD' or 'REMOVE'), new_amount (a daily amount, stored undivided) and a
    ``seq`` ordering changes of the same day. The latest applicable change
    of a day wins, except that a removal wins over later replacements. 'ADD'
    creates the component's days from its effective day to ``end``.
    Changes are few per (employee, component), so they travel as one sorted
    array per key and are matched to its days with array functions.
    """
    key = ["emp_id", "component"]
    per_key = changes.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(
        "effective_date", "seq", "action", F.col("new_amount").cast(DAILY).alias("new_amount")
    ))).alias("_chg"))
    once = pay.groupBy(*key).agg(*[F.first(c).alias(c) for c in ("day", "last_day", "amount")])
    joined = once.join(per_key, key, "full_outer").withColumn(
        "_chg", F.filter(F.coalesce("_chg", F.array()), lambda c: c["effective_date"].isNotNull()))

    def first_of(action: str) -> Column:
        return F.array_min(F.transform(F.filter("_chg", lambda c: c["action"] == action),
                                       lambda c: c["effective_date"]))

    def run(first: Column, last: Column, amount: Column) -> Column:
        return F.named_struct(F.lit("first"), first.cast("date"), F.lit("last"), last.cast("date"),
                              F.lit("amount"), amount.cast(DAILY))

    joined = joined.select("*", first_of("ADD").alias("_added"), first_of("REMOVE").alias("_removed"),
                           F.filter("_chg", lambda c: c["action"] != "REMOVE").alias("_set"))
    # Days that exist: those of the pay, and added ones before and after them.
    both = F.col("day").isNotNull() & F.col("_added").isNotNull()
    exist = F.array(
        F.struct(F.col("day").alias("first"), F.col("last_day").alias("last")),
        F.struct(F.col("_added").alias("first"), F.least(date_lit(end), F.date_sub("day", 1)).alias("last")),
        F.struct(F.when(both, F.greatest("_added", F.date_add("last_day", 1))).alias("first"),
                 date_lit(end).alias("last")))

    def until(i: Column) -> Column:
        # An amount holds until the day before the next one; NULL is no bound.
        return F.date_sub(F.get("_set", i)["effective_date"], 1)

    amounts = F.concat(
        F.array(run(F.lit(None), until(F.lit(0)), F.col("amount"))),
        F.transform("_set", lambda c, i: run(c["effective_date"], until(i + 1), c["new_amount"])))
    runs = (joined.select(*key, "_removed", amounts.alias("_amounts"), F.explode(exist).alias("_days"))
            .filter("_days.first <= _days.last")
            .select(*key, "_removed", "_days", F.explode("_amounts").alias("_amount")))
    return runs.select(
        *key, F.greatest("_days.first", "_amount.first").alias("day"),
        F.least("_days.last", "_amount.last", F.date_sub("_removed", 1)).alias("last_day"),
        F.col("_amount.amount").alias("amount"), F.lit("N").alias("posted")
    ).filter("day <= last_day")


def cut_off_resigned(pay: DataFrame, resignations: DataFrame) -> DataFrame:
    """One row per day, without the days strictly after an employee's resignation date.

    Rows of ``pay`` stand for their ``day``, or for all days up to ``last_day``
    if there is such a column.
    """
    r = resignations.select("emp_id", F.col("resign_date").alias("_resign"))
    rows = pay.join(r, "emp_id", "left")
    if "last_day" in pay.columns:
        days = day_grid(F.col("day"), F.least("last_day", "_resign"))
        rows = rows.withColumn("day", F.explode(days)).drop("last_day")
    return (rows.filter(F.col("_resign").isNull() | (F.col("day") <= F.col("_resign")))
            .drop("_resign"))


def close_objectives(activities: DataFrame, closures: DataFrame) -> DataFrame:
    """Mark activities 'CLOSED' whose employee, start and end dates all match a
    closure request exactly; the rest keep their status."""
    keys = ["emp_id", "start_date", "end_date"]
    hits = closures.select(*keys).distinct().withColumn("_hit", F.lit(True))
    return (activities.join(hits, keys, "left")
            .withColumn("status", F.when(F.col("_hit"), F.lit("CLOSED"))
                        .otherwise(F.col("status")))
            .drop("_hit"))
