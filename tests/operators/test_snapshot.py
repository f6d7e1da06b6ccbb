import hashlib

import pytest
from pyspark.sql.functions import lit

from cartilha.functions.hashing import record_hash
from cartilha.operators.frames import create_local_df
from cartilha.operators.snapshot import (
    VOLATILE_COLUMNS,
    SnapshotMismatch,
    compare_snapshots,
    snapshot,
)
from tests.support import collect_first_column, collect_sorted_rows

SCHEMA = {"ano": "int", "a": "string", "b": "string"}
ROWS = [(2024, "x", None), (2024, "ab", "c"), (2024, "ab", "c")]


def snapshot_of(spark, records):
    return snapshot(create_local_df(spark, records, SCHEMA), ["ano"])


def test_record_hash_skips_nulls_and_their_separators(spark):
    df = create_local_df(
        spark, [(2024, "é", "3"), (2024, None, "3"), (None, None, None)], SCHEMA
    )
    expected = [
        hashlib.md5(text.encode()).hexdigest() for text in ("2024|é|3", "2024|3", "")
    ]
    assert collect_first_column(df.select(record_hash(SCHEMA))) == expected


def test_fingerprint_ignores_ordering_partitioning_and_volatile_columns(spark):
    reordered_df = (
        create_local_df(spark, reversed(ROWS), SCHEMA)
        .select("b", "ano", "a")
        .withColumns(dict.fromkeys(VOLATILE_COLUMNS, lit("another run")))
        .repartition(3)
    )
    assert collect_sorted_rows(snapshot(reordered_df, ["ano"])) == collect_sorted_rows(
        snapshot_of(spark, ROWS)
    )


def test_fingerprint_changes_when_content_changes(spark):
    variants = [
        ROWS,
        [(2024, "y", None), *ROWS[1:]],
        [(2024, None, "x"), *ROWS[1:]],
        [(2024, "x", ""), *ROWS[1:]],
        [*ROWS[:2], (2024, "a", "bc")],
        [*ROWS, ROWS[0]],
        [*ROWS, ROWS[0], ROWS[0]],
    ]
    fingerprints = {
        snapshot_of(spark, records).first().hash_negocio for records in variants
    }
    assert len(fingerprints) == len(variants)


def test_compare_snapshots_flags_changed_added_and_removed_partitions(spark):
    before_df = snapshot_of(
        spark, [(None, "same", ""), (2023, "gone", ""), (2024, "old", "")]
    )
    after_df = snapshot_of(
        spark, [(None, "same", ""), (2024, "new", ""), (2025, "added", "")]
    )
    assert collect_sorted_rows(
        compare_snapshots(before_df, after_df), "particao", "presence", "idempotente"
    ) == [
        ("ano=2023", "left_only", False),
        ("ano=2024", "both", False),
        ("ano=2025", "right_only", False),
        ("ano=null", "both", True),
    ]
    with pytest.raises(SnapshotMismatch, match="ano=2023, ano=2024, ano=2025$"):
        compare_snapshots(before_df, after_df, strict=True)
