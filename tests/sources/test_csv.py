import gzip

from cartilha.entities import MUNICIPAL_RESULTS, NATIONAL_GOALS
from cartilha.operators.frames import create_local_df
from cartilha.sources import deliveries, typed_csv
from tests.support import (
    NOON,
    make_single_column_df,
    to_csv_line,
    write_entity_csv,
    result,
    collect_sorted_rows,
)

SCHEMA = {"year": "int", "id": "string", "rate": "double"}

# Synthetic CSV lines, some deliberately malformed, mapped to their expected parsed rows.
LINES = {
    "2024,0012345,71.5": (2024, "0012345", 71.5),
    '+2024," São, ""A"" ", 71.5 ': (2024, ' São, "A" ', 71.5),
    '"2024","",.5': (2024, None, 0.5),
    '2025.0, x ,"71,5"': (None, " x ", None),
    "99999999999,x,71%": (None, "x", None),
    "-1,x,1e3": (-1, "x", None),
    "n/d,x,NaN": (None, "x", None),
    "2024,#x,1.2.3": (2024, "#x", None),
    "2024": (2024, None, None),
    "2024,a\\b,1,surplus": (2024, "a\\b", 1.0),
    "2024;x;1": (None, None, None),
    "year,id,rate": (None, "id", None),
    ",,": (None, None, None),
}


def test_read_csv_keeps_rows_with_malformed_cells(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_bytes("\r\n".join(["\ufeffyear,id,rate", "", "   ", *LINES]).encode())
    actual = typed_csv.read_csv(spark, str(path), SCHEMA).collect()
    assert list(map(tuple, actual)) == list(LINES.values())


def test_archived_lines_parse_like_csv_files(spark):
    cells_df = make_single_column_df(spark, "string", LINES).select(
        typed_csv.split_line("x", 5).alias("cells")
    )
    actual = cells_df.select(*typed_csv.cast_cells("cells", SCHEMA).values()).collect()
    assert list(map(tuple, actual)) == list(LINES.values())


def test_delivery_files_are_matched_by_entity_or_glob(spark, tmp_path):
    folder = write_entity_csv(
        tmp_path, MUNICIPAL_RESULTS, result(), name="indicador_municipio ç+1.csv"
    )
    write_entity_csv(tmp_path, NATIONAL_GOALS, {"ano": 2024}, name="metas.csv")
    (tmp_path / "indicador_municipio_2.csv.gz").write_bytes(gzip.compress(b"ano\n2023"))
    delivered_df = deliveries.read_delivered(spark, folder, MUNICIPAL_RESULTS)
    assert collect_sorted_rows(delivered_df, "ano", "file_name") == [
        (2023, "indicador_municipio_2.csv.gz"),
        (2024, "indicador_municipio ç+1.csv"),
    ]
    assert deliveries.read_delivered(spark, folder, NATIONAL_GOALS) is None
    assert (
        deliveries.read_delivered(spark, folder, NATIONAL_GOALS, "metas*").count() == 1
    )


def test_large_archived_file_is_fully_restored_as_part_files(spark, tmp_path):
    years = range(2000, 2025)
    file_name = "pasta/_dados: 100% =.csv"
    lines = [
        "header",
        *(to_csv_line(MUNICIPAL_RESULTS, result(ano=year)) for year in years),
    ]
    records = [
        (line_no, NOON, MUNICIPAL_RESULTS.name, file_name, line_no, text)
        for line_no, text in enumerate(lines, 1)
    ]
    archive_df = create_local_df(spark, records, deliveries.CSV_LINE_SCHEMA)
    raw_dir = str(tmp_path / "raw")
    deliveries.restore_deliveries(archive_df.repartition(3), raw_dir, block_lines=10)
    (delivery,) = deliveries.list_deliveries(spark, raw_dir)
    restored_df = deliveries.read_delivered(spark, delivery.folder, MUNICIPAL_RESULTS)
    assert delivery.time == NOON
    assert len(restored_df.inputFiles()) == 3
    assert collect_sorted_rows(restored_df, "ano", "file_name") == [
        (year, file_name) for year in years
    ]
