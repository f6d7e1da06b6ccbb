"""End-to-end CLI tests that follow an operator's workflow from raw delivery to reports."""

import shlex
import shutil

import pyarrow.parquet as pq
import pytest

from cartilha import cli
from cartilha.cli.commands import COMMANDS, REPORTS
from cartilha.entities import CONTEXT_SCHEMA, MUNICIPAL_RESULTS, REVISIONS
from cartilha.jobs.studies import STUDIES, StudyInputs
from cartilha.scratch import unique_name
from cartilha.session import map_concurrently
from tests.jobs.deliveries import write_all_entity_csvs
from tests.support import (
    NOON,
    write_entity_csv,
    message,
    result,
    sample_folder,
    append_to_log,
    write_parquet,
)


@pytest.fixture(scope="module")
def cartilha(spark):
    yield lambda command: cli.main(shlex.split(command), spark)
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def answer(cartilha, tmp_path):
    """Return a function that runs a command, asserts success and returns its output columns."""

    def run_command(command: str) -> dict[str, list]:
        output_dir = tmp_path / unique_name("result")
        assert cartilha(f"{command} --save {output_dir}") == 0
        return pq.read_table(output_dir).to_pydict()

    return run_command


@pytest.fixture(scope="module")
def lake(cartilha, tmp_path_factory):
    raw_dir = write_all_entity_csvs(tmp_path_factory.mktemp("raw"))
    lake_dir = tmp_path_factory.mktemp("lake")
    assert (
        cartilha(f"run --raw {raw_dir} --lake {lake_dir} --run-time 2027-01-04T12:00")
        == 0
    )
    return lake_dir


@pytest.fixture
def revisions(tmp_path):
    records = [result(revision_id=1, received_at=NOON, taxa_alfabetizacao=40.0)]
    return write_parquet(tmp_path / "revisions.parquet", REVISIONS.schema, records)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"cartilha {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "plan quality.Dataset --data d",
        "plan no.such --data d",
        "bronze --files unknown=*",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())


def test_rejected_delivery_returns_exit_code_1(cartilha, tmp_path):
    write_entity_csv(tmp_path, MUNICIPAL_RESULTS, result(), name="good.csv")
    write_entity_csv(tmp_path, MUNICIPAL_RESULTS, result(ano=None), name="bad.csv")
    command = f"bronze --raw {tmp_path} --bronze {tmp_path}/bronze --files indicador_municipio="
    assert [
        cartilha(command + name) for name in ("good.csv", "bad.csv", "none.csv")
    ] == [0, 1, 1]


def test_bookmarked_run_reports_rejection_only_once(cartilha, tmp_path):
    write_entity_csv(
        tmp_path / "raw/delivery=20260101_080000_000000",
        MUNICIPAL_RESULTS,
        result(ano=None),
    )
    args = (
        f"--raw {tmp_path}/raw --lake {tmp_path}/lake --database {unique_name('test')}"
    )
    assert [
        cartilha(f"run --bookmark {args} --run-time 2026-01-02") for _ in range(2)
    ] == [1, 0]


def test_gold_can_be_validated_reported_and_queried(answer, lake):
    assert answer(f"validate --gold {lake}/gold")["passed"] == [True] * 9
    reports = {name: answer(f"report {name} --gold {lake}/gold") for name in REPORTS}
    assert reports["top-municipalities"]["id_municipio"] == [
        "2900001",
        "3500001",
        "3500002",
    ]
    assert reports["goal-status"]["municipios"] == [1, 1, 2]
    assert answer(f"report trend --year 2023 --gold {lake}/gold")["ano"] == [2023, 2023]
    query = "SELECT count(*) AS n FROM ranking_municipios WHERE ano = 2024"
    assert answer(f"sql '{query}' --gold {lake}/gold") == {"n": [3]}


def test_gold_differs_from_snapshot_only_after_reprocessing(cartilha, lake, tmp_path):
    lake_copy = shutil.copytree(lake, tmp_path / "lake")
    rebuild_command = (
        f"gold --silver {lake_copy}/sot --gold {lake_copy}/gold --years 2024"
    )
    compare_command = f"compare gold --lake {lake_copy} --snapshot {tmp_path}/before"
    cartilha(f"snapshot gold --lake {lake_copy} --save {tmp_path}/before")
    cartilha(
        f"silver --bronze {lake_copy}/bronze --silver {lake_copy}/sot --run-time 2027-01-05T12:00"
    )
    assert [cartilha(rebuild_command), cartilha(compare_command)] == [0, 0]
    cartilha(f"reprocess --silver {lake_copy}/sot --day 20270105")
    assert [cartilha(rebuild_command), cartilha(compare_command)] == [0, 1]
    assert cartilha(f"balance --lake {lake_copy} --day 20270105") == 0


def test_revisions_can_be_merged(cartilha, lake, revisions, tmp_path):
    cartilha(
        f"merge --revisions {revisions} --bronze {lake}/bronze --silver {tmp_path}"
    )
    current = pq.read_table(tmp_path / "current/indicador_municipio")
    assert sorted(current["taxa_alfabetizacao"].to_pylist()) == [40, 50, 58, 70]


def test_published_revisions_appear_in_stream_report(
    cartilha, answer, revisions, tmp_path
):
    log_dir = tmp_path / "log"
    landing_dir = tmp_path / "landed"
    cartilha(f"publish --revisions {revisions} --destination {log_dir}")
    cartilha(
        f"stream land --source {log_dir} --output {landing_dir} --progress {tmp_path}/progress"
    )
    cartilha(f"compact --landed {landing_dir} --output {tmp_path}/compacted")
    report = answer(
        f"stream-report --landed {landing_dir} --compacted {tmp_path}/compacted"
    )
    assert report == {
        "risco_alfabetizacao": ["CRITICO"],
        "eventos": [1],
        "taxa_media": [40.0],
    }


def test_inbox_batch_is_loaded_into_silver(cartilha, tmp_path):
    batch_path = tmp_path / "inbox/batch=20260301_080000_000000/results.parquet"
    write_parquet(batch_path, MUNICIPAL_RESULTS.schema, [result(), result(ano=None)])
    cartilha(
        f"increment --inbox {tmp_path}/inbox --silver {tmp_path} --run-time 2026-03-02"
    )
    assert pq.read_table(tmp_path / "pass/indicador_municipio").num_rows == 1


def test_streamed_measurements_are_joined_to_silver_goals(cartilha, lake, tmp_path):
    append_to_log(tmp_path / "log", message(1))
    args = f"--source {tmp_path}/log --output {tmp_path}/gaps --progress {tmp_path}/progress"
    cartilha(f"stream-goal-gaps --silver {lake}/sot {args}")
    assert pq.read_table(tmp_path / "gaps")["gap_meta_2025"].to_pylist() == [5.0]


def test_every_study_runs_on_lake(spark, answer, lake, tmp_path):
    context_path = write_parquet(
        tmp_path / "context", CONTEXT_SCHEMA, [result(program_year=2024)]
    )
    append_to_log(tmp_path / "log", message(1, ano=2026))
    args = f"--silver {lake}/sot --context {context_path} --messages {tmp_path}/log"
    outputs = map_concurrently(
        spark, lambda study: answer(f"study {study} {args}"), STUDIES
    )
    outputs_by_study = dict(zip(STUDIES, outputs))
    assert sorted(outputs_by_study["forecast"]["previous_rate"]) == [50, 70, 70]
    assert outputs_by_study["final-goal-risk"]["origin"] == ["STREAM"]
    with pytest.raises(ValueError, match="needs the register"):
        STUDIES["features"](StudyInputs(spark, f"{lake}/sot"))


def test_plan_runs_on_dataset_folder(answer):
    output = answer(f"plan profiling.risk_counts --data {sample_folder('sf0.001')}")
    assert "CRITICO" in output["risco"]


def test_plan_runs_on_bronze_layer(answer, lake):
    assert answer(f"plan profiling.state_means --data {lake}/bronze")["sigla_uf"] == [
        "SP",
        "BA",
    ]
