"""Typed loads of delimited extracts: code lists and facility claims."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

CPT_SCHEMA = StructType([StructField("code", IntegerType()), StructField("short_description", StringType())])
ICD_SCHEMA = StructType([StructField("code", StringType())])
STAY_SCHEMA = StructType(
    [
        StructField("claim_id", LongType()),
        StructField("mbi", StringType()),
        StructField("claim_type_w_ed", StringType()),
        StructField("clm_from_dt", DateType()),
        StructField("clm_thru_dt", DateType()),
        StructField("pcp_npi", LongType()),
    ]
)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read headed CSV against ``schema``; LF or CR LF line ends; bad records fail the read.

    A quote inside a quoted field is doubled.  Empty fields are NULL, leading zeros of text columns are kept and no
    surrounding spaces are trimmed.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("dateFormat", date_format)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def load_code_lists(spark: SparkSession, cpt_path: str, icd_path: str, out_dir: str) -> DataFrame:
    """Load both valid-code lists, write each as a table and return them in one long form.

    Columns ``list_name`` ('cpt' or 'icd'), ``code`` as text and
    ``short_description`` (NULL for diagnosis codes).  Repeated list rows stay.
    """
    lists = {
        "cpt": read_csv_typed(spark, cpt_path, CPT_SCHEMA),
        "icd": read_csv_typed(spark, icd_path, ICD_SCHEMA).withColumn("short_description", F.lit(None).cast("string")),
    }
    parts = []
    for name, df in lists.items():
        path = f"{out_dir}/{name}_codes"
        df.write.mode("errorifexists").parquet(path)
        parts.append(
            spark.read.parquet(path).select(
                F.lit(name).alias("list_name"), F.col("code").cast("string").alias("code"), "short_description"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def load_stay_claims(spark: SparkSession, path: str, out_path: str, fmt: str = "csv") -> DataFrame:
    """Load a facility-claims extract with declared types and write it as Parquet.

    ``fmt`` is ``csv`` (headed, dates as yyyy-MM-dd, empty fields NULL) or
    ``parquet``.  Returns the written table read back.
    """
    if fmt == "csv":
        df = read_csv_typed(spark, path, STAY_SCHEMA)
    else:
        df = spark.read.schema(STAY_SCHEMA).format(fmt).load(path)
    df.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
