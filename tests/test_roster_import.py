"""One large roster export is read by several tasks when its fields hold no line breaks."""

from __future__ import annotations

from carelens.plans.enrollment import run_program_enrollment
from carelens.sources.roster_import import RAW_HEADERS, stage_roster_import


def test_one_export_file_is_split_and_enrolls_alike(spark, tmp_path):
    columns = [*RAW_HEADERS, "row_seq", "dob", "insurance_id", "secondary_insurance_id", "main_phone", "tertiary_insurance", "provider_name", *[f"dx{i}" for i in range(1, 5)], "dx_last_visit"]
    values = {"Pat Cv1 Plan Name": "MEDICARE", "Pat Cv2 Plan Name": "BCBS", "dx1": "E119", "dx2": "I10"}  # made-up patients
    path = tmp_path / "export.csv"
    lines = [",".join([str(i), *[values.get(c, str(i) if c == "row_seq" else f"x{i}") for c in columns[1:]]]) for i in range(3000)]
    path.write_text("\n".join([",".join(columns), *lines]) + "\n")
    exclusions = spark.createDataFrame([("7",)], "mrn string")
    providers = spark.createDataFrame([("a", "b", "a b", "a@example.com", "s")], "first_name string, last_name string, name string, email string, signature string")
    codes = spark.createDataFrame([("CCM", "E119", None), ("CCM", "I10", None)], "list_name string, code string, data_point string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert stage_roster_import(spark, str(path)).rdd.getNumPartitions() == 1
        assert stage_roster_import(spark, str(path), multi_line=False).rdd.getNumPartitions() > 4
        found = [
            sorted(map(str, run_program_enrollment(spark, str(path), exclusions, providers, codes, f"{tmp_path}/{name}", "2024-01-01", multi_line=whole)["work_list"].collect()))
            for name, whole in (("whole", True), ("split", False))
        ]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and len(found[0]) == 2999
