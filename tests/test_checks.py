"""Key checks report violations planted in small made-up tables, and write modes keep their promises."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from jobstar.operators import checks
from jobstar.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from jobstar.session import work_path
from jobstar.sources.tables import TableExists, read_written_table, write_table


def test_planted_key_violations_are_reported(spark):
    keys = [*FOREIGN_KEYS.values(), *PRIMARY_KEYS.items()]
    tables = {table: spark.range(1).selectExpr(*{f"1L AS {key}" for other, key in keys if other == table})
              for table, _ in FOREIGN_KEYS.values()}
    tables["dim_company"] = spark.createDataFrame([(1,), (2,), (2,), (None,)], "company_name_id bigint")
    facts = spark.createDataFrame([(1,), (7,), (7,), (None,)], "company_name_id bigint")
    others = [f"1L AS {column}" for column in FOREIGN_KEYS if column != "company_name_id"]
    tables["fact_job_data"] = facts.selectExpr("uuid() AS unique_id", "*", *others)
    assert sorted(map(tuple, checks.primary_key_violations(tables).collect()), key=str) == [
        ("dim_company", "2", 2), ("dim_company", None, 1)]
    assert [tuple(r) for r in checks.foreign_key_violations(tables).collect()] == [("company_name_id", 7, 2)]
    with pytest.raises(checks.IntegrityError):
        checks.require_integrity(tables)


def test_write_modes(spark):
    path = work_path(spark, "modes")
    write_table(spark.range(3), path, "fail")
    with pytest.raises(TableExists):
        write_table(spark.range(3), path, "fail")
    write_table(spark.range(2), path, "append")
    assert read_written_table(spark, path).count() == 5
    with pytest.raises(PythonException):  # a replacement that fails half-way
        write_table(spark.range(8).withColumn("id", F.udf(lambda i: 1 // (7 - i), "long")("id")), path, "replace")
    assert read_written_table(spark, path).count() == 5
    write_table(spark.range(1), path, "replace")
    assert read_written_table(spark, path).count() == 1
