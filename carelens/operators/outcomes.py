"""Outcomes over time: return to hospital after a nursing stay, and care per thousand covered members."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import day_number
from carelens.operators.intervals import coverage_spans
from carelens.operators.stays import is_inpatient, is_snf, keep_eligible_period, select_claim_kinds


def nursing_stays(stays: DataFrame, as_of: datetime.date, transfer_days: int = 3) -> DataFrame:
    """SNF stays that began 0..``transfer_days`` after a hospital stay and ended by ``as_of``.

    ``index`` is the hospital claim before it, NULL if there are several.
    """
    base = stays.where("mbi is not null")
    end = day_number("clm_thru_dt")
    before = base.where(is_inpatient() & F.col("clm_thru_dt").isNotNull()).select(
        "mbi", F.col("claim_id").alias("index"), F.explode(F.sequence(end, end + transfer_days)).alias("day")
    ).distinct()
    snf = base.where(is_snf() & (F.col("clm_thru_dt") <= F.lit(as_of))).select("mbi", "claim_id", end.alias("left"), day_number("clm_from_dt").alias("day"))
    return snf.join(before, ["mbi", "day"]).groupBy("mbi", "claim_id", "left").agg(
        F.when(F.min("index") == F.max("index"), F.min("index")).alias("index")
    )


def next_admissions(found: DataFrame, stays: DataFrame, as_of: datetime.date) -> DataFrame:
    """Add ``admitted``: the first day from ``left`` on with a hospital claim other than ``index``.

    Each member's admission days lie in one order with the stays.  A day on which only
    one claim starts also knows the next day on which another one does, so looking
    past the stay's own index claim needs no second search.
    """
    days = (
        stays.where(is_inpatient() & F.col("mbi").isNotNull() & (F.col("clm_from_dt") <= F.lit(as_of)))
        .groupBy("mbi", day_number("clm_from_dt").alias("day"))
        .agg(F.when(F.min("claim_id") == F.max("claim_id"), F.min("claim_id")).alias("only"))
    )
    along = Window.partitionBy("mbi").orderBy("day")
    differs = F.col("only").isNull() | ~F.lag("only").over(along).eqNullSafe(F.col("only"))
    later = F.first(F.when(F.col("differs"), F.col("day")), ignorenulls=True).over(along.rowsBetween(1, Window.unboundedFollowing))
    days = days.withColumn("differs", differs).select("mbi", "day", F.struct("day", "only", later.alias("later")).alias("admission"))
    both = found.withColumn("day", F.col("left")).unionByName(days, allowMissingColumns=True)
    onward = Window.partitionBy("mbi").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    upcoming = both.withColumn("next", F.first("admission", ignorenulls=True).over(onward)).where("admission is null")
    return upcoming.select(*found.columns, F.when(F.col("next.only") == F.col("index"), F.col("next.later")).otherwise(F.col("next.day")).alias("admitted"))


def time_to_readmission(stays: DataFrame, as_of: datetime.date) -> DataFrame:
    """Share of nursing stays back in hospital by the days since they ended.

    Stays without a readmission are followed until ``as_of`` and leave the count there, so a
    recent stay is not taken for a success (the product-limit estimate).
    """
    followed = next_admissions(nursing_stays(stays, as_of), stays, as_of)
    until = F.coalesce("admitted", day_number(F.lit(as_of)))
    times = followed.groupBy((until - F.col("left")).cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("stays"), F.count("admitted").alias("readmitted")
    )
    # One row per day of follow-up from here on.
    at_risk = F.sum("stays").over(Window.orderBy(F.desc("days")))
    events = times.withColumn("at_risk", at_risk).where("readmitted > 0")
    out = F.product(1 - F.col("readmitted") / F.col("at_risk")).over(Window.orderBy("days"))
    return events.select("days", "at_risk", "readmitted", (1 - out).alias("readmitted_share"))


def utilization_per_thousand(stays: DataFrame, eligibility: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Hospital and SNF claims per thousand covered members for each month from ``first`` to ``last``.

    ``member_months`` are the covered days of all members over the days of the month.
    Spans are merged per member first, so a day counts once however many spans cover it.
    """
    real = eligibility.where("eligible_thru is null or eligible_thru >= eligible_from")
    end = F.last_day(F.lit(last))
    spans = coverage_spans(real).select(
        F.greatest("coverage_from", F.lit(first)).alias("from"), F.least(F.coalesce("coverage_thru", end), end).alias("thru")
    )
    month = F.explode(F.sequence(F.trunc("from", "month"), "thru", F.expr("interval 1 month"))).alias("month")
    days = F.datediff(F.least("thru", F.last_day("month")), F.greatest("from", "month")) + 1
    covered = spans.where("from <= thru").select("from", "thru", month).groupBy("month").agg(F.sum(days).alias("days"))
    claims = keep_eligible_period(select_claim_kinds(stays), real).groupBy(F.trunc("clm_from_dt", "month").alias("month")).agg(
        *[F.count_distinct(F.when(F.col("claim_kind") == k, F.col("claim_id"))).alias(c) for k, c in (("INPATIENT", "inpatient_claims"), ("SNF", "snf_claims"))]
    )
    months = stays.sparkSession.range(1).select(F.explode(F.sequence(F.trunc(F.lit(first), "month"), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    all_months = months.join(covered, "month", "left").join(claims, "month", "left")
    members = F.coalesce("days", F.lit(0)) / F.dayofmonth(F.last_day("month"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    rate = lambda c: (F.col(c) * 1000.0 / F.nullif("member_months", F.lit(0.0))).alias(c.replace("_claims", "_per_thousand"))
    counted = all_months.select("month", members.cast("double").alias("member_months"), count("inpatient_claims"), count("snf_claims"))
    return counted.select("*", rate("inpatient_claims"), rate("snf_claims"))
