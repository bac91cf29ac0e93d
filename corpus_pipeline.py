"""The corpus pipeline: from raw documents to a training mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps.
``run`` applies all stages to the ``documents`` table; every result is written as
Parquet under the session's checkpoint folder and read again for the next stage.
Decisions name documents by ``doc_id``; a document without one is kept by every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.columns import free_name
from carelens.llm.decontamination import contamination
from carelens.llm.mixing import mixed_documents
from carelens.llm.quality import THRESHOLD, quality_model, score_quality
from carelens.llm.simhash import simhash_groups
from carelens.llm.substrings import remove_shared_substrings
from carelens.sources import read_table, saved


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = score_quality(docs, quality_model(spark, tables_dir, docs))
    rejected = scores.where(F.col("score") < THRESHOLD).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate group; of a repeated row, one copy."""
    groups = simhash_groups(docs)
    later = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(later.union(repeated), "doc_id", "left_anti")
    copies = docs.join(repeated, "doc_id", "left_semi").join(later, "doc_id", "left_anti")
    return once.unionByName(copies.dropDuplicates(["doc_id"])).select(*docs.columns)


def cut_shared_substrings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without long word sequences of earlier ones; those with no words left go."""
    report = free_name(docs, "substrings")
    removed, words = F.col(f"{report}.n_removed"), F.col(f"{report}.n_words")
    left = remove_shared_substrings(docs, report=report).where((removed == 0) | (removed < words))
    size = F.when(removed > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents repeated and cut so that each source meets its target weight."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("shared substrings", cut_shared_substrings),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, over the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
