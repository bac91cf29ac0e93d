"""Skilled-nursing (SNF) and inpatient stay measures over facility claims.

Claims are one row per facility claim: ``claim_id``, ``mbi`` (member),
``claim_type_w_ed``, ``clm_from_dt``, ``clm_thru_dt`` and ``pcp_npi``.  Only two
labels matter, compared exactly (case and spaces count).  NULL members never
pair and a NULL date gives no day difference.

Pair-based measures are answered without materialising pairs.  Each member's
claims are first reduced to a *timeline*: one row per (member, day) holding
the SNF starts and inpatient ends of that day, built with a partial aggregate
so a member with a huge share of the rows costs no more than the number of
distinct days it spans.  Range-frame windows over that timeline then count,
for every SNF start day ``d``, the inpatient ends in ``[d - 3, +inf)`` (the
"at most three days after" rule, which has no lower bound) or exactly at
``d + 30`` / ``d - 30`` (the two readmission rules).  Only :func:`stay_pairs`
and :func:`discharge_pairs`, whose output *is* the pairs, join claims to claims.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import day_number, top_k

# Claim-type labels of the two facility claims the measures use.
SNF_LABEL = "Medicare Non-Swing Bed Skilled Nursing Facility (SNF) Claim"
INPATIENT_LABEL = "Medicare Inpatient Claim"

STAY_COLUMNS = ["claim_id", "mbi", "claim_type_w_ed", "clm_from_dt", "clm_thru_dt", "pcp_npi"]


def in_year(col: str, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a date range the Parquet scan can use to skip data."""
    return (F.col(col) >= F.lit(f"{year:04d}-01-01").cast("date")) & (F.col(col) < F.lit(f"{year + 1:04d}-01-01").cast("date"))


def is_snf(col: str = "claim_type_w_ed") -> Column:
    return F.col(col) == F.lit(SNF_LABEL)


def is_inpatient(col: str = "claim_type_w_ed") -> Column:
    return F.col(col) == F.lit(INPATIENT_LABEL)


def select_claim_kinds(stays: DataFrame) -> DataFrame:
    """SNF and inpatient rows only, tagged ``claim_kind`` 'SNF' or 'INPATIENT'."""
    return stays.where(is_snf() | is_inpatient()).withColumn(
        "claim_kind", F.when(is_snf(), F.lit("SNF")).otherwise(F.lit("INPATIENT"))
    )


def day_gap(end: Column, start: Column) -> Column:
    """Signed whole days from ``start`` to ``end``; a same-day stay is 0."""
    return F.datediff(end, start)


def _sides(stays: DataFrame) -> tuple[DataFrame, DataFrame]:
    snf = stays.where(is_snf() & F.col("mbi").isNotNull()).select(
        "mbi",
        F.col("claim_id").alias("snf_claim_id"),
        F.col("clm_from_dt").alias("snf_from"),
        F.col("clm_thru_dt").alias("snf_thru"),
    )
    ip = stays.where(is_inpatient() & F.col("mbi").isNotNull()).select(
        "mbi",
        F.col("claim_id").alias("ip_claim_id"),
        F.col("clm_thru_dt").alias("ip_thru"),
    )
    return snf, ip


def stay_pairs(stays: DataFrame) -> DataFrame:
    """Every (SNF row, inpatient row) of one member with ``gap_days``.

    The output is quadratic in a member's claims by definition; the join is
    on the member id, and adaptive execution splits a skewed member's
    partition across tasks.
    """
    snf, ip = _sides(stays)
    return snf.join(ip, "mbi").select(
        "mbi", "snf_claim_id", "ip_claim_id", day_gap(F.col("snf_from"), F.col("ip_thru")).alias("gap_days")
    )


def discharge_pairs(stays: DataFrame, max_gap: int = 3, min_gap: int | None = None) -> DataFrame:
    """Pairs whose SNF start is at most ``max_gap`` days after the inpatient end.

    There is no lower bound unless ``min_gap`` is given.  The day test runs
    inside the join as a residual condition.
    """
    snf, ip = _sides(stays)
    gap = day_gap(snf["snf_from"], ip["ip_thru"])
    cond = (snf["mbi"] == ip["mbi"]) & (gap <= max_gap)
    if min_gap is not None:
        cond = cond & (gap >= min_gap)
    return snf.join(ip, cond).select(
        snf["mbi"],
        "snf_claim_id",
        "ip_claim_id",
        gap.alias("gap_days"),
        day_gap(F.col("snf_thru"), F.col("snf_from")).alias("snf_days"),
    )


def exact_gap_pairs(stays: DataFrame, gap: int, keys: tuple[str, ...] = ("mbi",)) -> DataFrame:
    """Pairs whose SNF start minus inpatient end is exactly ``gap`` days.

    A pure equi-join on the keys and the inpatient end shifted by ``gap``;
    with ``keys=("mbi", "pcp_npi")`` both claims must share the provider.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    snf = stays.where(is_snf() & present).select(
        *keys, F.col("claim_id").alias("snf_claim_id"), day_number("clm_from_dt").alias("_day")
    )
    ip = stays.where(is_inpatient() & present & F.col("clm_thru_dt").isNotNull()).select(
        *keys, F.col("claim_id").alias("ip_claim_id"), (day_number("clm_thru_dt") + F.lit(gap)).alias("_day")
    )
    return snf.join(ip, [*keys, "_day"]).select(*keys, "snf_claim_id", "ip_claim_id", F.lit(gap).alias("gap_days"))


def timeline(stays: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, day) of SNF starts and inpatient ends.

    Columns: ``_day`` (days since epoch), ``snf_n`` (SNF rows starting that
    day), ``snf_len_n`` and ``snf_len_sum`` (count and sum of their lengths,
    where the end is known) and ``ip_n`` (inpatient rows ending that day).
    Repeated rows count separately.
    """
    present = F.col("mbi").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    length = day_gap(F.col("clm_thru_dt"), F.col("clm_from_dt"))
    snf, ip = is_snf(), is_inpatient()
    # One scan: an SNF row lands on its start day, an inpatient row on its end day.
    events = stays.where(present & (snf | ip)).select(
        *keys,
        F.when(snf, day_number("clm_from_dt")).otherwise(day_number("clm_thru_dt")).alias("_day"),
        F.when(snf, 1).otherwise(0).alias("snf_n"),
        F.when(snf & length.isNotNull(), 1).otherwise(0).alias("snf_len_n"),
        F.when(snf, F.coalesce(length, F.lit(0))).otherwise(0).cast("long").alias("snf_len_sum"),
        F.when(ip, 1).otherwise(0).alias("ip_n"),
    ).where(F.col("_day").isNotNull())
    return events.groupBy(*keys, "_day").agg(
        F.sum("snf_n").alias("snf_n"),
        F.sum("snf_len_n").alias("snf_len_n"),
        F.sum("snf_len_sum").alias("snf_len_sum"),
        F.sum("ip_n").alias("ip_n"),
    )


def member_facts(
    stays: DataFrame, keys: list[str], transfer_days: int = 3, readmit_offset: int = 30
) -> DataFrame:
    """Per ``keys`` (a member, or member and provider): the pair-based facts.

    ``discharged``: some SNF start is at most ``transfer_days`` after some
    inpatient end.  ``readmitted``: some inpatient end lies exactly
    ``readmit_offset`` days after (negative: before) some SNF start.
    ``pair_len_sum`` / ``pair_len_n``: SNF length summed over discharge pairs,
    each SNF row weighted by its number of qualifying inpatient rows.
    """
    tl = timeline(stays, keys)
    # Latest day first: the later ends then lie behind each row and add up in one pass.
    w = Window.partitionBy(*keys).orderBy(F.desc("_day"))
    later_ends = F.sum("ip_n").over(w.rangeBetween(Window.unboundedPreceding, transfer_days))
    offset_ends = F.sum("ip_n").over(w.rangeBetween(-readmit_offset, -readmit_offset))
    tl = tl.withColumns({"_w": F.coalesce(later_ends, F.lit(0)), "_r": F.coalesce(offset_ends, F.lit(0))})
    has_snf = F.col("snf_n") > 0
    return tl.groupBy(*keys).agg(
        F.max(has_snf & (F.col("_w") > 0)).alias("discharged"),
        F.max(has_snf & (F.col("_r") > 0)).alias("readmitted"),
        F.sum(F.col("snf_len_sum") * F.col("_w")).alias("pair_len_sum"),
        F.sum(F.col("snf_len_n") * F.col("_w")).alias("pair_len_n"),
    )


def rate(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator to two decimals, halves to even; NULL for 0."""
    return F.bround(F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double")), 2)


def snf_measures(stays: DataFrame) -> DataFrame:
    """One row: discharged and readmitted members, their rate and the pair-weighted SNF length."""
    facts = member_facts(stays, ["mbi"])
    return facts.agg(
        F.count_if(F.col("discharged")).alias("discharged_patients"),
        F.count_if(F.col("readmitted")).alias("readmitted_patients"),
        F.try_divide(F.sum("pair_len_sum").cast("double"), F.sum("pair_len_n").cast("double")).alias("avg_snf_length_of_stay"),
    ).select(
        "discharged_patients",
        "readmitted_patients",
        rate(F.col("readmitted_patients"), F.col("discharged_patients")).alias("readmission_rate"),
        "avg_snf_length_of_stay",
    )


def discharged_members(stays: DataFrame) -> DataFrame:
    """Members with an SNF start at most three days after an inpatient end (no lower bound).

    Exact without pairs: a member qualifies when its earliest SNF start minus
    its latest inpatient end is at most three days.
    """
    sides = stays.where(F.col("mbi").isNotNull() & (is_snf() | is_inpatient())).groupBy("mbi").agg(
        F.min(F.when(is_snf(), F.col("clm_from_dt"))).alias("_first_snf"),
        F.max(F.when(is_inpatient(), F.col("clm_thru_dt"))).alias("_last_ip"),
    )
    return sides.agg(F.count_if(day_gap(F.col("_first_snf"), F.col("_last_ip")) <= 3).alias("discharged_patients"))


def readmitted_members(stays: DataFrame) -> DataFrame:
    """Members with an inpatient end exactly thirty days after an SNF start."""
    facts = member_facts(stays, ["mbi"])
    return facts.agg(F.count_if(F.col("readmitted")).alias("readmitted_patients"))


def readmission_rate(stays: DataFrame) -> DataFrame:
    """Readmitted members as a percentage of discharged members, with both counts."""
    return snf_measures(stays).select("discharged_patients", "readmitted_patients", "readmission_rate")


def avg_snf_length_of_stay(stays: DataFrame) -> DataFrame:
    """Mean SNF length over discharge pairs, each SNF row once per qualifying inpatient row."""
    return snf_measures(stays).select("avg_snf_length_of_stay")


def provider_discharges(stays: DataFrame) -> DataFrame:
    """Discharged members per provider; both claims must carry that provider."""
    known = F.col("mbi").isNotNull() & F.col("pcp_npi").isNotNull()
    sides = stays.where(known & (is_snf() | is_inpatient())).groupBy("mbi", "pcp_npi").agg(
        F.min(F.when(is_snf(), F.col("clm_from_dt"))).alias("_first_snf"),
        F.max(F.when(is_inpatient(), F.col("clm_thru_dt"))).alias("_last_ip"),
    )
    qualifying = sides.where(day_gap(F.col("_first_snf"), F.col("_last_ip")) <= 3)
    return qualifying.groupBy("pcp_npi").agg(F.count(F.lit(1)).alias("discharged_patients"))


def provider_readmissions(stays: DataFrame) -> DataFrame:
    """Members per provider with an SNF start exactly thirty days after an inpatient end."""
    facts = member_facts(stays, ["mbi", "pcp_npi"], readmit_offset=-30)
    return facts.where(F.col("readmitted")).groupBy("pcp_npi").agg(F.count(F.lit(1)).alias("readmitted_patients"))


def top_providers(
    stays: DataFrame, k: int = 20, discharges: DataFrame | None = None, readmissions: DataFrame | None = None
) -> DataFrame:
    """The ``k`` providers with most discharged members, with readmitted counts (0 if none).

    ``discharges`` and ``readmissions`` may pass in the provider counts
    already computed.
    """
    discharges = provider_discharges(stays) if discharges is None else discharges
    readmits = provider_readmissions(stays) if readmissions is None else readmissions
    ranked = top_k(discharges, [F.col("discharged_patients").desc(), F.col("pcp_npi").asc()], k)
    return ranked.join(readmits, "pcp_npi", "left").select(
        F.col("rank").cast("int"),
        "pcp_npi",
        "discharged_patients",
        F.coalesce(F.col("readmitted_patients"), F.lit(0)).cast("long").alias("readmitted_patients"),
    )


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows under ``order_by`` (ascending, NULLs first)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def drop_single_claim_members(stays: DataFrame) -> DataFrame:
    """Rows of members with two or more distinct claim ids; NULL members dropped."""
    multi = (
        stays.where(F.col("mbi").isNotNull())
        .groupBy("mbi")
        .agg(F.min("claim_id").alias("_lo"), F.max("claim_id").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select("mbi")
    )
    return stays.join(multi, "mbi", "left_semi").select(*stays.columns)


def keep_eligible_members(stays: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Rows of members on the eligibility list, each once."""
    listed = eligibility.select("mbi").where(F.col("mbi").isNotNull()).distinct()
    return stays.join(listed, "mbi", "left_semi").select(*stays.columns)


def keep_eligible_period(stays: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Rows whose start lies in one of the member's spans, bounds inclusive, NULL end open."""
    e = eligibility.select(
        F.col("mbi").alias("_e_mbi"), F.col("eligible_from").alias("_e_from"), F.col("eligible_thru").alias("_e_thru")
    ).distinct()
    cond = (
        (stays["mbi"] == e["_e_mbi"])
        & (e["_e_from"] <= stays["clm_from_dt"])
        & (e["_e_thru"].isNull() | (stays["clm_from_dt"] <= e["_e_thru"]))
    )
    return stays.join(e, cond, "left_semi")


def _shifted(df: DataFrame, date_col: str, days: int, out: str) -> DataFrame:
    """Each row repeated for ``date_col + 0 .. date_col + days``, as day numbers in ``out``."""
    return df.withColumn(out, F.explode(F.sequence(day_number(date_col), day_number(date_col) + F.lit(days))))


def _thirty_day_index(
    stays: DataFrame, year: int, transfer_days: int, keys: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Index pairs ``(mbi, i_claim, s_thru, *keys)`` and the member's inpatient claims.

    ``keys`` are columns of the index inpatient row carried along (for
    example its provider).
    """
    base = stays.where(F.col("mbi").isNotNull())
    ip = base.where(is_inpatient())
    index_ip = ip.where(in_year("clm_thru_dt", year)).select(
        "mbi", F.col("claim_id").alias("i_claim"), "clm_thru_dt", *keys
    ).distinct()
    index_ip = _shifted(index_ip, "clm_thru_dt", transfer_days, "_day").drop("clm_thru_dt")
    snf = base.where(is_snf() & F.col("clm_from_dt").isNotNull()).select(
        "mbi", day_number("clm_from_dt").alias("_day"), F.col("clm_thru_dt").alias("s_thru")
    ).distinct()
    index = index_ip.join(snf, ["mbi", "_day"]).select("mbi", "i_claim", "s_thru", *keys).distinct()
    return index, ip


def admission_days(ip: DataFrame) -> DataFrame:
    """Per member and day with an inpatient start, the lowest and highest claim id.

    A claim other than a given one starts that day exactly when one of the two differs from it.
    """
    return ip.where(F.col("mbi").isNotNull() & F.col("clm_from_dt").isNotNull()).groupBy("mbi", day_number("clm_from_dt").alias("_day")).agg(
        F.min("claim_id").alias("_lo"), F.max("claim_id").alias("_hi")
    )


def in_window(events: DataFrame, after: str, days: DataFrame, window_days: int) -> DataFrame:
    """``events`` joined to the member's ``days`` that lie 0..``window_days`` after the date ``after``.

    Days are grouped into buckets as long as the window, so a window touches two buckets at most.
    """
    width = F.lit(window_days + 1)
    bucket = lambda day: F.floor(day / width)
    first = day_number(after)
    near = events.where(F.col(after).isNotNull()).withColumn("_bucket", F.explode(F.array_distinct(F.array(bucket(first), bucket(first + F.lit(window_days))))))
    joined = near.join(days.withColumn("_bucket", bucket(F.col("_day"))), ["mbi", "_bucket"])
    return joined.where((F.col("_day") >= first) & (F.col("_day") <= first + F.lit(window_days))).drop("_bucket")


def _readmitted_members(index: DataFrame, ip: DataFrame, window_days: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per ``(mbi, *keys)`` of the index pairs: ``_readmitted``, whether any pair was followed by a readmission.

    A pair is followed by a readmission when an inpatient claim other than
    its own starts 0..``window_days`` after the SNF end.  Pairs without an
    SNF end count as discharged only.
    """
    members = index.select("mbi", *keys).distinct()
    hits = (
        in_window(index, "s_thru", admission_days(ip), window_days)
        .where((F.col("_lo") != F.col("i_claim")) | (F.col("_hi") != F.col("i_claim")))
        .select("mbi", *keys, F.lit(True).alias("_hit"))
        .distinct()
    )
    return members.join(hits, ["mbi", *keys], "left").withColumn("_readmitted", F.coalesce("_hit", F.lit(False))).drop("_hit")


def _member_rate(members: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Discharged and readmitted member counts and their rate, overall or per ``keys``."""
    counts = [
        F.count(F.lit(1)).cast("long").alias("discharged_members"),
        F.count_if(F.col("_readmitted")).cast("long").alias("readmitted_members"),
    ]
    grouped = members.groupBy(*keys).agg(*counts) if keys else members.agg(*counts)
    return grouped.withColumn("readmission_rate", rate(F.col("readmitted_members"), F.col("discharged_members")))


def readmission_rate_30d(
    stays: DataFrame, year: int = 2023, transfer_days: int = 3, window_days: int = 30
) -> DataFrame:
    """Thirty-day readmission after a hospital-to-SNF transfer in ``year``.

    Index pair: inpatient row ``i`` ending in ``year`` and SNF row ``s`` of the
    member starting 0..``transfer_days`` after.  A member is readmitted when
    for some index pair another inpatient claim ``r`` (id differing from
    ``i``) starts 0..``window_days`` after ``s`` ends.  Discharged and
    readmitted members come out of one pass over the index pairs.
    """
    index, ip = _thirty_day_index(stays, year, transfer_days)
    return _member_rate(_readmitted_members(index, ip, window_days))


def provider_readmission_rate_30d(
    stays: DataFrame, year: int = 2023, transfer_days: int = 3, window_days: int = 30
) -> DataFrame:
    """The thirty-day readmission rate per provider of the index inpatient claim.

    Same index pairs and readmission test as :func:`readmission_rate_30d`.  A
    member counts for provider ``p`` when an index pair's inpatient row names
    ``p``, and as readmitted there when one of those pairs is followed by a
    readmission.  Index rows without a provider are left out.  Members are
    reduced per (provider, member) before the per-provider count, so a
    provider holding many members is a partial aggregate, not one task.
    """
    index, ip = _thirty_day_index(stays, year, transfer_days, keys=("pcp_npi",))
    members = _readmitted_members(index.where(F.col("pcp_npi").isNotNull()), ip, window_days, keys=("pcp_npi",))
    return _member_rate(members, keys=("pcp_npi",))


def avg_length_of_stay_per_claim(stays: DataFrame, year: int = 2023, transfer_days: int = 3) -> DataFrame:
    """Mean length of SNF claims ending in ``year`` that start 0..3 days after an inpatient end.

    Each qualifying SNF claim id counts once; should one id carry rows of
    different lengths, its shortest qualifying row is used.
    """
    base = stays.where(F.col("mbi").isNotNull())
    ends = base.where(is_inpatient() & F.col("clm_thru_dt").isNotNull()).select("mbi", "clm_thru_dt").distinct()
    ends = _shifted(ends, "clm_thru_dt", transfer_days, "_day").select("mbi", "_day").distinct()
    snf = base.where(is_snf() & in_year("clm_thru_dt", year)).select(
        "mbi", "claim_id", day_number("clm_from_dt").alias("_day"),
        day_gap(F.col("clm_thru_dt"), F.col("clm_from_dt")).alias("_len"),
    )
    qualifying = snf.join(ends, ["mbi", "_day"], "left_semi").groupBy("claim_id").agg(F.min("_len").alias("_len"))
    return qualifying.agg(
        F.count(F.lit(1)).alias("snf_claims"), F.avg(F.col("_len").cast("double")).alias("avg_length_of_stay")
    )


def admission_trends(stays: DataFrame, year: int = 2023) -> DataFrame:
    """Distinct inpatient claims per provider and admission month in ``year``."""
    ip = stays.where(is_inpatient() & in_year("clm_from_dt", year))
    return ip.groupBy("pcp_npi", F.trunc("clm_from_dt", "month").alias("admit_month")).agg(
        F.count_distinct("claim_id").alias("admissions")
    )
