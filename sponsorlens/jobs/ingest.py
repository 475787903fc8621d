"""Ingest valid lines from raw CSV files and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.cleaning.tables import parse_measurements
from sponsorlens.functions.csv_records import is_well_quoted, split_fields
from sponsorlens.functions.parsing import is_missing
from sponsorlens.sources.parquet import write_table
from sponsorlens.sources.schemas import RAW_SCHEMAS

_RAW_FIELD_NAMES = RAW_SCHEMAS["performance"].names


def ingest_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid measurements to ``accepted``, and rejected lines verbatim to ``quarantine``.

    ``lines`` must have a unique ``line_id`` in arrival order, ``file_name``, ``line_no`` and
    ``line_text``. Headers and empty lines are skipped. Returns the ``status`` of each remaining
    line, with the cleaned measurement if ``accepted``. Rejection statuses, in order of precedence,
    are ``bad_quotes``, ``too_many_fields``, ``missing_id`` and ``repeated``.
    """
    records = lines.filter("line_no != 1 AND line_text != ''")
    accepted = write_table(_get_earliest_valid_records(records), output_dir, "accepted")

    # A rejected line with no validation error must have the same id as an earlier line.
    rejected = _parse_and_validate_records(
        records.join(accepted, "line_id", "left_anti")
    )
    rejected = rejected.selectExpr(
        *lines.columns, "coalesce(defect, 'repeated') AS status"
    )
    quarantine = write_table(rejected, output_dir, "quarantine")

    loaded = accepted.selectExpr("line_id", "'accepted' AS status", *_RAW_FIELD_NAMES)
    return loaded.unionByName(
        quarantine.select("line_id", "status"), allowMissingColumns=True
    )


def _parse_and_validate_records(records: DataFrame) -> DataFrame:
    """Add the ten raw fields, null-padded for short lines, and any validation error as ``defect``."""
    validation_error = (
        F.when(~is_well_quoted("line_text"), "bad_quotes")
        .when(F.size("fields") > len(_RAW_FIELD_NAMES), "too_many_fields")
        .when(is_missing("performance_id"), "missing_id")
    )
    # Use explode so the split runs once per line. Filters would re-evaluate a plain projection.
    with_fields = records.select(
        "*", F.explode(F.array(split_fields("line_text"))).alias("fields")
    )
    field_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(_RAW_FIELD_NAMES)
    )
    return with_fields.selectExpr("*", *field_exprs).withColumn(
        "defect", validation_error
    )


def _get_earliest_valid_records(records: DataFrame) -> DataFrame:
    valid = parse_measurements(
        _parse_and_validate_records(records).filter("defect IS NULL")
    )
    earliest = F.min_by(F.struct(*_RAW_FIELD_NAMES[1:], "line_id"), "line_id").alias(
        "earliest"
    )
    return (
        valid.groupBy("performance_id")
        .agg(earliest)
        .select("performance_id", "earliest.*")
    )
