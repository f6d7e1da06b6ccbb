import math

from cartilha.functions import indicator
from cartilha.operators.frames import create_local_df
from tests.support import make_single_column_df, collect_first_column


def outcomes(spark, sql_type, column_fn, values) -> dict:
    return dict(
        zip(
            values,
            collect_first_column(
                make_single_column_df(spark, sql_type, values).select(column_fn("x"))
            ),
        )
    )


def test_risk_class_thresholds_are_60_and_75(spark):
    expected = {
        None: "SEM_DADO",
        -0.01: "CRITICO",
        59.995: "CRITICO",
        60.0: "ATENCAO",
        74.99: "ATENCAO",
        75.0: "NORMAL",
        math.nan: "NORMAL",
    }
    assert outcomes(spark, "double", indicator.risk_class, expected) == expected


def test_goal_status_is_inclusive_and_treats_null_as_not_met(spark):
    pairs = [(60.0, 60.0), (59.99, 60.0), (None, 60.0), (60.0, None)]
    df = create_local_df(spark, pairs, {"rate": "double", "goal": "double"})
    actual = collect_first_column(df.select(indicator.goal_status("rate", "goal")))
    assert actual == ["ATINGIU", "NAO_ATINGIU", "NAO_ATINGIU", "NAO_ATINGIU"]


def test_network_label_preserves_unknown_codes(spark):
    codes_df = make_single_column_df(
        spark, "string", ["0", "2", "3", "5", "03", " 3", None]
    ).toDF("rede")
    actual = collect_first_column(codes_df.select(indicator.network_label()))
    assert actual == ["total", "estadual", "municipal", "privada", "03", " 3", None]


def test_valid_id_requires_exactly_seven_ascii_digits(spark):
    malformed_ids = ["350001", "35000011", "35000AB", "3500001\n", "３５００００１", ""]
    expected = {"3500001": True, None: None, **dict.fromkeys(malformed_ids, False)}
    assert outcomes(spark, "string", indicator.is_seven_digits, expected) == expected


def test_ids_are_repaired_only_if_seven_digits_remain(spark):
    repairable_ids = ["3500001", " 3500001  ", "3500001.0", "003500001", " 03500001.0 "]
    unrepairable_ids = [
        "0350001",
        "3500001.00",
        "3500001 .0",
        "\t3500001",
        "35000011",
        "",
        None,
    ]
    expected = dict.fromkeys(repairable_ids, "3500001") | {
        value: value for value in unrepairable_ids
    }
    assert outcomes(spark, "string", indicator.repaired_id, expected) == expected
