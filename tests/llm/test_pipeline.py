"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

import random

import pytest

import corpus_pipeline
from cartilha.llm import plans
from cartilha.llm.pieces import decode_pieces
from tests.llm.corpora import generate_low_quality_text, generate_prose
from tests.support import collect_sorted_rows, collect_sorted_values, write_parquet

# Extra input columns whose names collide with columns used by the operators.
CONFLICTING_COLUMNS = dict.fromkeys(
    ["score", "predicted", "n_removed", "row", "place"], "string"
)
DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "n_chars": "bigint",
} | CONFLICTING_COLUMNS
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}
JUNK = 100
COPY = 101
QUOTING = 102
REWRAPPED = 103
LEAKING = 104


def write_dataset(dataset_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(dataset_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(dataset_dir)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_texts = {
        i: generate_low_quality_text(rng, 90) if i % 4 == 3 else generate_prose(rng, 90)
        for i in range(60)
    }
    return base_texts | {
        JUNK: generate_low_quality_text(rng, 90),
        COPY: base_texts[0],
        QUOTING: f"{base_texts[1]}\n{generate_prose(rng, 50)}",
        REWRAPPED: base_texts[2][:250] + base_texts[2][250:].replace(" ", "\n", 1),
        LEAKING: generate_prose(rng, 90),
        None: generate_prose(rng, 90),
    }


@pytest.fixture(scope="module")
def stages(spark, texts, tmp_path_factory):
    """Run each stage and return its output DataFrame, keyed by stage name."""
    dataset_dir = tmp_path_factory.mktemp("corpus")
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "mine")
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text), **extra_columns}
        for doc_id, text in texts.items()
    ]
    dataset = write_dataset(
        dataset_dir,
        documents=[
            *rows,
            rows[4],
            {"doc_id": 200},
            {"doc_id": 201, "text": "", "n_chars": 0},
        ],
        labels=[
            {"doc_id": doc_id, "quality": int(doc_id % 4 != 3)}
            for doc_id in [*range(60), 200, 201]
        ],
        benchmark=[{"item_id": 1, "text": texts[LEAKING][100:300]}],
    )
    docs_df = plans.read_table(spark, dataset, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, dataset).write.parquet(f"{dataset_dir}/{name}")
        docs_df = outputs[name] = spark.read.parquet(f"{dataset_dir}/{name}")
    return outputs


def test_each_stage_drops_exactly_the_expected_documents(stages):
    expected_ids = [doc_id for doc_id in range(60) if doc_id % 4 != 3]
    expected_ids = [
        *sorted([*expected_ids, 4]),
        COPY,
        QUOTING,
        REWRAPPED,
        LEAKING,
        200,
        201,
        None,
    ]
    dropped_ids_per_stage = [[], [COPY], [4, REWRAPPED], [LEAKING], []]
    for (name, docs_df), dropped_ids in zip(
        stages.items(), dropped_ids_per_stage, strict=True
    ):
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert collect_sorted_values(docs_df, "doc_id") == expected_ids, name


def test_stages_before_encoding_preserve_schema_and_column_consistency(stages):
    for docs_df in list(stages.values())[:-1]:
        assert dict(docs_df.dtypes) == DOCUMENTS_SCHEMA
        assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        assert set(
            collect_sorted_rows(docs_df.filter("doc_id < 200"), *CONFLICTING_COLUMNS)
        ) == {("mine",) * len(CONFLICTING_COLUMNS)}


def test_piece_ids_decode_to_cleaned_texts(stages, texts):
    decoded_df = decode_pieces(stages["encoding"], plans.load_piece_model())
    decoded_texts = dict(collect_sorted_rows(decoded_df, "doc_id", "text"))
    assert decoded_texts.pop(QUOTING) == texts[QUOTING].split("\n")[1]
    assert (decoded_texts.pop(200), decoded_texts.pop(201)) == (None, "")
    assert decoded_texts.items() <= texts.items()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_dataset(tmp_path))
    assert encoded_df.select("doc_id", "piece_ids").collect() == []
