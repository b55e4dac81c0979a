"""Inference-input jobs: parse and quarantine raw request lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.session import job_dir
from tidings.sources import jsonl
from tidings.sources import tables as tb
from tidings.plans.sql_fragments import strip_sql


def read_inference_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid (id, maintext) requests in input order; the other lines go to the quarantine table."""
    quarantine_inference_lines(spark, data_dir)
    return jsonl.read_requests(tb.inference_lines(spark, data_dir))


def quarantine_inference_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected request lines with the reason, written as a table below the job's folder."""
    path = f"{job_dir(spark, 'requests', data_dir)}/quarantine"
    jsonl.quarantine(tb.inference_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views): each line's status, id and maintext.

LINE_STATUS_SQL = f"""
WITH s AS (SELECT *, {strip_sql('line')} AS t FROM inference_lines),
c AS (SELECT *, CASE
        WHEN line IS NULL OR length(t) = 0 THEN 'blank'
        WHEN NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'malformed'
        WHEN json_type(t, '$.id') IS NULL OR json_type(t, '$.id') = 'NULL' THEN 'missing_id'
        WHEN json_type(t, '$.maintext') IS DISTINCT FROM 'VARCHAR' THEN 'missing_maintext'
        ELSE 'valid' END AS status FROM s)
SELECT line_id, file_name, line_no, status,
       CASE WHEN status = 'valid' THEN json_extract_string(t, '$.id') END AS id,
       CASE WHEN status = 'valid' THEN json_extract_string(t, '$.maintext') END AS maintext
FROM c
"""

READ_INFERENCE_LINES_SQL = f"""
SELECT line_id, file_name, line_no, id, maintext FROM ({LINE_STATUS_SQL}) WHERE status = 'valid'
"""

QUARANTINE_INFERENCE_LINES_SQL = f"""
SELECT line_id, file_name, line_no, status AS reason FROM ({LINE_STATUS_SQL}) WHERE status <> 'valid'
"""
