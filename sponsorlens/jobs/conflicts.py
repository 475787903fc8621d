"""Load overlapping measurement batches of equal precedence and quarantine conflicting rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from sponsorlens.cleaning.tables import parse_measurements
from sponsorlens.operators.joins import lookup_join
from sponsorlens.operators.slices import has_dominant_id, sized_partitions
from sponsorlens.operators.tables import aggregate_by, union_all
from sponsorlens.quality.checks import IntegrityError
from sponsorlens.sources.parquet import COMPRESSION, write_table
from sponsorlens.sources.schemas import MEASUREMENT_SCHEMA
from sponsorlens.sources.scratch import temporary_tables

_ID, *_VALUES = MEASUREMENT_SCHEMA.names


def load_without_conflicts(
    raw_batches: Iterable[DataFrame], output_dir: str
) -> DataFrame:
    """Write cleaned, non-conflicting rows to ``measurements`` and return the ``quarantine`` table.

    The quarantine holds every version of each conflicting id, with its source row count
    (``raw_rows``), the id's number of ``versions`` and the ``differing_columns`` among them.
    """
    raw = union_all(df.select(_ID, *_VALUES) for df in raw_batches)
    diff_exprs = ", ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in _VALUES
    )
    conflict_aggs = {
        "versions": "count(*)",
        "differing_columns": f"concat_ws(',', {diff_exprs})",
    }

    partitions = sized_partitions(raw)
    if partitions and has_dominant_id(raw, _ID):
        partitions = None

    with temporary_tables(raw.sparkSession, COMPRESSION) as materialize:
        versions = materialize(_versions(parse_measurements(raw), partitions))
        unique, candidates = (
            versions.filter(condition).drop("is_sole")
            for condition in ("is_sole", "NOT is_sole")
        )
        conflicts = materialize(
            aggregate_by(candidates, [_ID], conflict_aggs).filter("versions > 1")
        )
        hashed = candidates.selectExpr(
            "*", f"xxhash64({', '.join(_VALUES)}) AS version"
        )
        consistent, conflicting = (
            lookup_join(hashed, conflicts, _ID, how, row_id="version").drop("version")
            for how in ("left_anti", "inner")
        )
        loaded = write_table(
            unique.unionByName(consistent).drop("raw_rows"), output_dir, "measurements"
        )
        quarantine = write_table(conflicting, output_dir, "quarantine")
    _validate_outputs(raw, loaded, quarantine, partitions)
    return quarantine


def _versions(cleaned: DataFrame, partitions: int | None) -> DataFrame:
    """Deduplicate rows and set ``is_sole`` on those known to be the only version of their id.

    When partitioned by id, the flag needs no extra shuffle, and flagged rows can skip the conflict
    check and join.
    """
    versions = aggregate_by(
        _repartition_by_id(cleaned, partitions),
        cleaned.columns,
        {"raw_rows": "count(*)"},
    )
    is_only_version = (
        f"count(*) OVER (PARTITION BY {_ID}) = 1" if partitions else "false"
    )
    return versions.selectExpr("*", f"{is_only_version} AS is_sole")


def _repartition_by_id(df: DataFrame, partitions: int | None) -> DataFrame:
    return df.repartition(partitions, _ID) if partitions else df


def _validate_outputs(
    raw: DataFrame, loaded: DataFrame, quarantine: DataFrame, partitions: int | None
) -> None:
    datasets = {"delivered": raw, "loaded": loaded, "held": quarantine}
    ids = union_all(
        df.selectExpr(_ID, f"true AS {name}") for name, df in datasets.items()
    )
    counts = aggregate_by(
        _repartition_by_id(ids, partitions),
        [_ID],
        {name: f"count({name})" for name in datasets},
    )
    if violation := counts.filter(
        "delivered = 0 OR loaded + least(held, 1) != 1"
    ).first():
        raise IntegrityError(
            f"measurement {violation[_ID]} is not in exactly one of the outputs"
        )
