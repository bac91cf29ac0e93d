"""Roster rows that belong together: by contacts, and by person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators.clusters import contact_clusters
from carelens.operators.linkage import same_persons
from carelens.sources import read_table


def roster_contact_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows grouped by chains of shared MRNs or emails."""
    return contact_clusters(read_table(spark, tables_dir, "patient_roster").select("row_seq", "mrn", "email"))


def roster_same_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows that are one person by their details, whatever their record numbers say."""
    return same_persons(read_table(spark, tables_dir, "patient_roster"))
