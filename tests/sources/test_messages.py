import json
import random

import pytest

from cartilha.entities import REVISIONS
from cartilha.operators.frames import create_local_df
from cartilha.sources import messages, parquet
from cartilha.streaming import payload
from tests.support import (
    NOON,
    make_df,
    make_municipal_result,
    collect_sorted_rows,
    write_parquet,
)


def test_parses_kafka_address_into_servers_and_topic():
    assert messages.parse_kafka_address("kafka://a:9092,b:9092/rates") == (
        "a:9092,b:9092",
        "rates",
    )
    assert messages.parse_kafka_address("/lake/log") is None
    with pytest.raises(ValueError, match="host:port/topic"):
        messages.parse_kafka_address("kafka://a:9092")


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss():
    options = messages.kafka_read_options("a:9092", "rates", tasks=64, batch_limit=500)
    assert options["startingOffsets"] == "earliest"
    assert options["failOnDataLoss"] == "false"
    assert options["maxOffsetsPerTrigger"] == "500"
    assert options["minPartitions"] == "64"


def test_kafka_message_ids_are_unique_and_increase_within_partition(spark):
    schema = {"partition": "int", "offset": "bigint", "timestamp": "timestamp"}
    schema |= {"key": "binary", "value": "binary"}
    records = [
        (1, 0, NOON, b"k", "ç".encode()),
        (0, 2**40, NOON, None, b"b"),
        (0, 0, NOON, b"k", None),
    ]
    actual = collect_sorted_rows(
        messages.from_kafka_records(create_local_df(spark, records, schema))
    )
    assert actual == [
        (0, NOON, "k", None),
        (2**40, NOON, None, "b"),
        (2**48, NOON, "k", "ç"),
    ]


def test_published_records_are_keyed_utf8_json(spark):
    revisions = [
        make_municipal_result(71.5, revision_id=1, received_at=NOON),
        make_municipal_result(None, None, None, rede="ç"),
    ]
    revisions_df = make_df(spark, REVISIONS.schema, revisions)
    kafka_df = messages.to_kafka_records(
        payload.encode(revisions_df, "revision_id", "received_at", "me")
    )
    assert kafka_df.dtypes == [("key", "binary"), ("value", "binary")]
    (key, value), (null_key, sparse_value) = collect_sorted_rows(kafka_df)
    assert (key, null_key) == (b"3500001", None)
    assert (
        json.loads(value).items()
        >= (make_municipal_result(71.5) | {"rede_desc": "municipal"}).items()
    )
    assert json.loads(sparse_value) == {
        "serie": 2,
        "rede": "ç",
        "rede_desc": "ç",
        "source": "me",
    }


@pytest.mark.parametrize(
    ("n_rows", "ample_bytes", "is_spread"),
    [(10, 2**25, False), (3_000, 2**25, True), (3_000, 1, False)],
)
def test_repartition_if_small_skips_tiny_and_large_inputs(
    spark, tmp_path, monkeypatch, n_rows, ample_bytes, is_spread
):
    monkeypatch.setattr(parquet, "_AMPLE_TASK_BYTES", ample_bytes)
    rng, schema = random.Random(6), {"text": "string"}
    records = [{"text": rng.randbytes(200).hex()} for _ in range(n_rows)]
    path = write_parquet(tmp_path / "texts.parquet", schema, records)
    df = parquet.repartition_if_small(parquet.read_parquet(spark, path, schema), path)
    assert (df.rdd.getNumPartitions() > 1) is is_spread
    assert df.count() == n_rows
