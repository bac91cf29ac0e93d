"""Readmission risk after a hospital-to-SNF transfer, scored from claim history.

An *index discharge* is an inpatient claim ``i`` followed by an SNF claim ``s``
of the same member starting 0-3 days after ``i`` ends.  Its label is whether
another inpatient claim starts 0-30 days after ``s`` ends.  Features use only
what is known when ``s`` ends: the two stay lengths, the member's claim counts
by kind in the year before the inpatient admission, and whether the member
is covered by an eligibility span on the discharge day.

Prior counts come from the member's day timeline (one row per member and day,
built by a partial aggregate) with range-frame windows, so no claim is paired
with another.  The model is Spark ML logistic regression, trained on the
members whose id hash falls outside the held-out fifth and applied to all.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import day_number
from carelens.operators.stays import admission_days, in_window, is_inpatient, is_snf

FEATURES = ["ip_days", "snf_days", "prior_ip", "prior_snf", "prior_other", "covered"]
HOLDOUT_BUCKETS = 5


def index_discharges(stays: DataFrame, transfer_days: int = 3, window_days: int = 30) -> DataFrame:
    """One row per (inpatient claim, SNF claim) transfer with its readmission label.

    Both claims need a member and both dates.  ``readmitted``: another
    inpatient claim of the member (any claim id but the index one, end date
    not needed) starts 0..``window_days`` after the SNF end; NULL if none did but
    the data end before the window does.  Each transfer
    row is labelled by its own SNF end, even when an SNF claim id is repeated
    with other dates.
    """
    base = stays.where(F.col("mbi").isNotNull() & F.col("clm_from_dt").isNotNull() & F.col("clm_thru_dt").isNotNull())
    ip = base.where(is_inpatient()).select(
        "mbi", F.col("claim_id").alias("ip_claim_id"), F.col("clm_from_dt").alias("ip_from"), F.col("clm_thru_dt").alias("ip_thru")
    ).distinct()
    snf = base.where(is_snf()).select(
        "mbi", F.col("claim_id").alias("snf_claim_id"), F.col("clm_from_dt").alias("snf_from"), F.col("clm_thru_dt").alias("snf_thru")
    ).distinct()
    shifted = ip.withColumn("_day", F.explode(F.sequence(day_number("ip_thru"), day_number("ip_thru") + F.lit(transfer_days))))
    pairs = shifted.join(snf.withColumn("_day", day_number("snf_from")), ["mbi", "_day"]).drop("_day")
    ip_rows = stays.where(is_inpatient())
    label_keys = ["mbi", "ip_claim_id", "snf_thru"]
    hits = (
        in_window(pairs.select(*label_keys).distinct(), "snf_thru", admission_days(ip_rows), window_days)
        .where((F.col("_lo") != F.col("ip_claim_id")) | (F.col("_hi") != F.col("ip_claim_id")))
        .select(*label_keys, F.lit(True).alias("_readmitted"))
        .distinct()
    )
    # Past the last admission in the data, a window is only partly observed.
    last = ip_rows.agg(F.max("clm_from_dt")).first()[0]
    observed = F.date_add("snf_thru", window_days) <= F.lit(last)
    return pairs.join(hits, label_keys, "left").withColumn(
        "readmitted", F.coalesce(F.col("_readmitted"), F.when(observed, F.lit(False)))
    ).drop("_readmitted")


def _prior_counts(stays: DataFrame, events: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Claims of each kind starting in the ``lookback_days`` before each event's admission."""
    kinds = stays.where(F.col("mbi").isNotNull() & F.col("clm_from_dt").isNotNull()).select(
        "mbi",
        day_number("clm_from_dt").alias("_day"),
        is_inpatient().cast("int").alias("_ip"),
        is_snf().cast("int").alias("_snf"),
        (~is_inpatient() & ~is_snf()).cast("int").alias("_other"),
    )
    days = kinds.groupBy("mbi", "_day").agg(
        F.sum("_ip").alias("_ip"), F.sum("_snf").alias("_snf"), F.sum("_other").alias("_other"), F.lit(None).cast(events.schema["_event_id"].dataType).alias("_event")
    )
    marks = events.select(
        "mbi", day_number("ip_from").alias("_day"), F.lit(0).cast("long").alias("_ip"), F.lit(0).cast("long").alias("_snf"),
        F.lit(0).cast("long").alias("_other"), F.col("_event_id").alias("_event"),
    )
    w = Window.partitionBy("mbi").orderBy("_day").rangeBetween(-lookback_days, -1)
    scored = days.unionByName(marks).withColumns(
        {"prior_ip": F.sum("_ip").over(w), "prior_snf": F.sum("_snf").over(w), "prior_other": F.sum("_other").over(w)}
    )
    return scored.where(F.col("_event").isNotNull()).select(
        F.col("_event").alias("_event_id"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ["prior_ip", "prior_snf", "prior_other"]],
    )


def discharge_features(stays: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Index discharges with their features and label."""
    # The columns themselves identify an event; a hash of them could merge two.
    events = index_discharges(stays).withColumn(
        "_event_id", F.struct("mbi", "ip_claim_id", "snf_claim_id", "ip_from", "ip_thru", "snf_from", "snf_thru")
    )
    spans = eligibility.select(F.col("mbi").alias("_e_mbi"), "eligible_from", "eligible_thru").distinct()
    covered_cond = (
        (events["mbi"] == spans["_e_mbi"])
        & (spans["eligible_from"] <= events["snf_thru"])
        & (spans["eligible_thru"].isNull() | (events["snf_thru"] <= spans["eligible_thru"]))
    )
    covered = events.join(spans, covered_cond, "left_semi").select("_event_id", F.lit(1.0).alias("covered"))
    prior = _prior_counts(stays, events)
    return (
        events.join(prior, "_event_id", "left")
        .join(covered, "_event_id", "left")
        .withColumns(
            {
                "ip_days": F.datediff("ip_thru", "ip_from").cast("double"),
                "snf_days": F.datediff("snf_thru", "snf_from").cast("double"),
                "covered": F.coalesce(F.col("covered"), F.lit(0.0)),
                "label": F.col("readmitted").cast("double"),
                "holdout": F.pmod(F.xxhash64("mbi"), F.lit(HOLDOUT_BUCKETS)) == 0,
            }
        )
        .fillna(0.0, subset=["prior_ip", "prior_snf", "prior_other"])
    )


def fit_risk_model(features: DataFrame):
    """Fit scaling and logistic regression on the training members; None if there are none."""
    training = features.where(~F.col("holdout") & F.col("label").isNotNull())
    if training.isEmpty():
        return None
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    return pipeline.fit(training)


def score_members(stays: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Risk of readmission for each member's latest index discharge.

    Columns: ``mbi``, ``snf_claim_id``, ``discharge_date``, ``risk_score``
    (probability of readmission), ``readmitted`` (what happened) and
    ``holdout`` (the member was not used for training).  Without any outcome to
    learn from, scores are NULL.
    """
    features = discharge_features(stays, eligibility).checkpoint()
    model = fit_risk_model(features)
    if model is None:
        scored = features.withColumn("risk_score", F.lit(None).cast("double"))
    else:
        scored = model.transform(features).withColumn("risk_score", vector_to_array("probability")[1])
    latest = scored.groupBy("mbi").agg(
        F.max_by(
            F.struct("snf_claim_id", F.col("snf_thru").alias("discharge_date"), "risk_score", "readmitted", "holdout"),
            F.struct("snf_thru", "snf_claim_id", "ip_claim_id"),
        ).alias("_latest")
    )
    return latest.select("mbi", "_latest.*")
