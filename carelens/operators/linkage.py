"""Find roster rows that are the same person without relying on record numbers.

Rows meet in blocks: same birth date with the same first or last name, same address, same
phone.  In a block every row is compared with the ``NEIGHBOURS`` rows before it in the order of
its details, so a family address or a much repeated patient never gives all pairs.

Each pair has a pattern: for every detail, whether the two rows agree, differ, or one of them
lacks it.  Only the numbers of pairs per pattern leave the cluster.  From them
expectation-maximization learns how often details agree among same and among different
persons, and from that the probability that a pattern is a match.  Matches are linked, and
linked rows form a person.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import strict_date
from carelens.operators.components import connected_components
from carelens.sources import saved

#: Details, each with how often it agrees between different persons of one block, as a first guess: relatives share most.
DETAILS = {"first": 0.05, "last": 0.5, "birth": 0.05, "address": 0.5, "phone": 0.5, "email": 0.5}
NEIGHBOURS = 3
MIN_PROBABILITY = 0.9
ROUNDS = 200


def _clean(column: str) -> Column:
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def person_details(roster: DataFrame) -> DataFrame:
    """``row_seq`` with comparable details; several values of one detail are an array."""
    birth = F.coalesce(
        strict_date(F.trim("dob"), "yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"), strict_date(F.trim("dob"), "MM/dd/yyyy", r"^\d{2}/\d{2}/\d{4}$")
    )
    phones = F.array(*[F.nullif(F.regexp_replace(c, r"\D", ""), F.lit("")) for c in ("home_phone", "cell_phone", "main_phone")])
    some = lambda values: F.when(F.size(values) > 0, values)
    return roster.select(
        "row_seq",
        F.array(_clean("first_name")).alias("first"),
        F.split(_clean("last_name"), "[- ]+").alias("last"),  # a double name agrees with either part
        F.array(birth.cast("string")).alias("birth"),
        F.array(F.concat_ws(" ", _clean("address_line1"), _clean("zip"))).alias("address"),
        phones.alias("phone"),
        F.array(_clean("email")).alias("email"),
    ).select("row_seq", *[some(F.array_distinct(F.filter(d, lambda x: x.isNotNull() & (x != "")))).alias(d) for d in DETAILS])


def compared_pairs(details: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of rows that are near in some block, with their ``pattern``: 1 agrees, 0 differs, - unknown."""
    key = lambda *parts: F.when(F.greatest(*[p.isNull() for p in parts], F.lit(False)), None).otherwise(F.concat_ws("|", *parts))
    one = lambda c: F.get(c, F.lit(0))
    blocks = F.concat(
        F.array(key(F.lit("f"), one("birth"), one("first")), key(F.lit("a"), one("address"))),
        F.coalesce(F.transform("last", lambda x: key(F.lit("l"), one("birth"), x)), F.array().cast("array<string>")),
        F.coalesce(F.transform("phone", lambda x: key(F.lit("p"), x)), F.array().cast("array<string>")),
    )
    row = F.struct("row_seq", *DETAILS).alias("row")
    placed = details.select(row, F.explode(F.array_distinct(blocks)).alias("block")).where("block is not null")
    along = Window.partitionBy("block").orderBy("row.first", "row.last", "row.birth", "row.row_seq")
    before = placed.select("row", F.array(*[F.lag("row", k).over(along) for k in range(1, NEIGHBOURS + 1)]).alias("before"))
    near = before.select("row", F.explode("before").alias("other")).where("other is not null")
    state = lambda d: F.coalesce(F.arrays_overlap(f"row.{d}", f"other.{d}").cast("int").cast("string"), F.lit("-"))
    return near.select(
        F.least("row.row_seq", "other.row_seq").alias("a"), F.greatest("row.row_seq", "other.row_seq").alias("b"), F.concat(*[state(d) for d in DETAILS]).alias("pattern")
    ).where("a < b").distinct()


def match_probabilities(patterns: dict[str, int], other: list[float]) -> dict[str, float]:
    """Learn from the number of pairs per pattern how likely each pattern is one person.

    Starts from the belief that details of one person mostly agree, and those of others as often as ``other`` says.
    """
    share, same = 0.5, [0.9] * len(other)
    chance = lambda pattern, agree: math.prod(p if x == "1" else 1 - p for x, p in zip(pattern, agree) if x != "-")
    found: dict[str, float] = {}
    for _ in range(ROUNDS):
        for pattern in patterns:
            yes, no = share * chance(pattern, same), (1 - share) * chance(pattern, other)
            found[pattern] = yes / (yes + no)
        weight = {True: {p: n * found[p] for p, n in patterns.items()}, False: {p: n * (1 - found[p]) for p, n in patterns.items()}}
        # Half a pair of each kind keeps every probability off 0 and 1.
        agreeing = lambda w, i: (0.5 + sum(n for p, n in w.items() if p[i] == "1")) / (1 + sum(n for p, n in w.items() if p[i] != "-"))
        same, other = ([agreeing(weight[kind], i) for i in range(len(same))] for kind in (True, False))
        share = (0.5 + sum(weight[True].values())) / (1 + sum(patterns.values()))
    return found


def same_persons(roster: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``row_seq``, ``person_id`` (the lowest ``row_seq`` of the person) and ``person_rows``."""
    pairs = saved(compared_pairs(person_details(roster)), "roster-pairs")
    # At most three to the number of details: 729 patterns.
    counts = {r["pattern"]: r["count"] for r in pairs.groupBy("pattern").count().collect()}
    matches = [p for p, chance in match_probabilities(counts, list(DETAILS.values())).items() if chance >= min_probability]
    groups = connected_components(pairs.where(F.col("pattern").isin(matches)), "a", "b")
    named = roster.select("row_seq").join(groups, F.col("row_seq") == F.col("node"), "left").select("row_seq", F.coalesce("component", "row_seq").alias("person_id"))
    sizes = named.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_rows"))
    return named.join(sizes, "person_id").select("row_seq", "person_id", "person_rows")
