"""Diagnosis codes on claims: repairing the ones the valid list does not know, and rolling valid ones up.

A claim lists its codes in one text, separated by ``^``.  Claims are reduced to one
row per distinct code before any code is compared with the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.joins import left_join_skip_nulls
from carelens.sources import saved

CODES = "diagnosis_codes"
BLOCK_CODES = 256  # valid codes that one row carries when a code is compared with the whole list


def _pieces() -> Column:
    return F.split(CODES, r"\^")


def code_rows(claims: DataFrame) -> DataFrame:
    """Claim rows per distinct non-empty ``piece`` of the diagnosis lists; a row counts once for each."""
    found = claims.select(F.explode(F.array_distinct(_pieces())).alias("piece"))
    return found.where("piece != ''").groupBy("piece").agg(F.count(F.lit(1)).alias("claim_rows"))


def _shortened(word: Column) -> Column:
    """The word itself and all forms of it without one or two of its characters."""
    less = lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substring(w, 1, i - 1), F.substring(w, i + 1, F.length(w))))
    once = F.when(F.length(word) > 0, less(word)).otherwise(F.array().cast("array<string>"))
    twice = F.flatten(F.transform(F.filter(once, lambda w: w != ""), less))
    return F.array_distinct(F.concat(F.array(word), once, twice))


def _best(pairs: DataFrame) -> DataFrame:
    """For each ``piece`` its nearest code: fewest edits, then listed on most claim rows, then the lowest."""
    return pairs.groupBy("piece").agg(F.min(F.struct("edits", (-F.col("listed")).alias("rare"), "code")).alias("best"))


def _near_codes(words: DataFrame, valid: DataFrame) -> DataFrame:
    """Nearest codes within two edits: the two words then agree once each has lost up to two characters."""
    longest = valid.agg(F.max(F.length("code"))).first()[0] or 0
    short = words.where(F.length("word") <= longest + 2).select("piece", "word", F.explode(_shortened(F.col("word"))).alias("form"))
    forms = valid.select("code", "listed", F.explode(_shortened(F.col("code"))).alias("form"))
    pairs = short.join(forms, "form").select("piece", "word", "code", "listed").distinct()
    return _best(pairs.withColumn("edits", F.levenshtein("word", "code")).where("edits <= 2"))


def _far_codes(words: DataFrame, valid: DataFrame) -> DataFrame:
    """Nearest codes however far: every word visits the list in blocks and leaves each with one candidate."""
    blocks = valid.count() // BLOCK_CODES + 1
    block = F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block")
    lists = valid.groupBy(block).agg(F.collect_list(F.struct("code", "listed")).alias("codes"))
    visits = words.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(lists, "block")
    near = lambda x: F.struct(F.levenshtein(F.col("word"), x["code"]).alias("edits"), (-x["listed"]).alias("rare"), x["code"].alias("code"))
    return visits.select("piece", F.array_min(F.transform("codes", near)).alias("best")).groupBy("piece").agg(F.min("best").alias("best"))


def suggest_codes(claims: DataFrame, icd: DataFrame) -> DataFrame:
    """One row per code on the claims that the list does not hold, with the nearest valid one.

    ``edits`` counts the characters to insert, delete or replace after formatting is
    removed: 0 if nothing else was wrong.  Both are NULL if the list is empty.
    """
    rows = saved(code_rows(claims), "diagnosis-code-rows")
    valid = saved(
        icd.where("code is not null").select("code").distinct().join(rows.withColumnRenamed("piece", "code"), "code", "left")
        .select("code", F.coalesce("claim_rows", F.lit(0)).alias("listed")),
        "valid-codes",
    )
    unknown = rows.join(valid.select(F.col("code").alias("piece")), "piece", "left_anti")
    words = saved(unknown.withColumn("word", F.upper(F.regexp_replace("piece", "[^A-Za-z0-9]", ""))), "unknown-codes")
    same = _best(words.join(valid, words["word"] == valid["code"]).withColumn("edits", F.lit(0)))
    left = words.join(same, "piece", "left_anti")
    near = saved(_near_codes(left, valid), "near-codes")
    found = same.union(near).union(_far_codes(left.join(near, "piece", "left_anti"), valid))
    return words.join(found, "piece", "left").select(
        F.col("piece").alias("diagnosis_code"), "claim_rows", F.col("best.code").alias("suggested_code"), F.col("best.edits").alias("edits")
    )


def repaired_claims(claims: DataFrame, suggestions: DataFrame) -> DataFrame:
    """``claims`` with badly formatted codes replaced by the valid ones they stand for; all else stays as it is.

    Each distinct diagnosis list is repaired once and joined back.
    """
    fixes = suggestions.where("edits = 0").select(F.col("diagnosis_code").alias("piece"), "suggested_code")
    parts = claims.select(CODES).where(F.col(CODES).isNotNull()).distinct().select(CODES, F.posexplode(_pieces()).alias("at", "piece"))
    code = F.coalesce("suggested_code", "piece").alias("code")
    lists = parts.join(fixes, "piece", "left").groupBy(CODES).agg(
        F.sort_array(F.collect_list(F.struct("at", code))).alias("codes"), F.count("suggested_code").alias("fixed")
    )
    changed = lists.where("fixed > 0").select(CODES, F.array_join("codes.code", "^").alias("_repaired"))
    joined = left_join_skip_nulls(claims, changed, [CODES])
    return joined.withColumn(CODES, F.coalesce("_repaired", CODES)).select(*claims.columns)


def diagnosis_families(icd: DataFrame) -> DataFrame:
    """``code`` and every valid ``member`` that begins with it, itself included."""
    codes = icd.where("code is not null").select("code").distinct()
    starts = codes.select(F.col("code").alias("member"), F.explode(F.transform(F.sequence(F.lit(1), F.length("code")), lambda i: F.substring("code", 1, i))).alias("code"))
    return starts.join(codes, "code").select("code", "member").distinct()


def _family_counts(claims: DataFrame, families: DataFrame, key: str) -> DataFrame:
    """For each valid ``code`` the distinct values of ``key`` that have it (``own``) or any code of its family (``family``).

    The codes that begin with the same text are neighbours in sorted order.  So each value
    of ``key`` walks through its sorted codes, and a code counts for those families that
    the code before it is not in.  Claim rows meet by ``key`` before their lists are taken
    apart, so a row is shuffled once and not once per code.
    """
    shortest = families.agg(F.min(F.length("code"))).first()[0] or 0
    met = claims.select(key, CODES).where(F.col(key).isNotNull() & F.col(CODES).isNotNull()).repartition(key)
    listed = met.select(key, F.explode(_pieces()).alias("member"))
    valid = listed.join(families.select("member").distinct(), "member", "left_semi")
    walked = valid.withColumn("before", F.lag("member").over(Window.partitionBy(key).orderBy("member")))
    near = F.when(F.substring("before", 1, shortest) == F.substring("member", 1, shortest), F.col("before"))  # others share no family
    steps = walked.where("before is null or before != member").groupBy("member", near.alias("before")).agg(F.count(F.lit(1)).alias("n"))
    new = steps.join(families, "member").where("before is null or not startswith(before, code)")
    return new.groupBy("code").agg(F.sum(F.when(F.col("member") == F.col("code"), F.col("n"))).alias("own"), F.sum("n").alias("family"))


def diagnosis_rollup(claims: DataFrame, icd: DataFrame) -> DataFrame:
    """Patients and claims of each valid code with all its more specific ones, each counted once.

    A claim row counts for the codes it lists exactly.  ``parent_code`` is the longest other
    valid code that a code begins with.
    """
    families = saved(diagnosis_families(icd), "diagnosis-families")
    patients = _family_counts(claims, families, "patient_id").toDF("code", "own_patients", "family_patients")
    numbered = _family_counts(claims, families, "claim_id").select("code", F.col("family").alias("family_claims"))
    parents = families.groupBy(F.col("member").alias("code")).agg(
        F.max_by(F.when(F.col("code") != F.col("member"), F.col("code")), F.when(F.col("code") != F.col("member"), F.length("code"))).alias("parent_code")
    )
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("own_patients", "family_patients", "family_claims")]
    return parents.join(patients, "code", "left").join(numbered, "code", "left").select("code", "parent_code", *numbers)
