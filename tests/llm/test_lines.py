import random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from cartilha.llm import cells
from cartilha.llm.lines import remove_repeated_lines
from cartilha.llm.minhash import MinHash
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def jaccard(left, right):
    left = brute_force.shingle_set(left, 5)
    right = brute_force.shingle_set(right, 5)
    return len(left & right) / len(left | right)


def test_minhash_estimates_similarity_and_lsh_finds_pairs_at_threshold():
    rng, minhash = random.Random(1), MinHash()
    pairs = [
        (line := generate_prose(rng, 40, "gr"), make_near_duplicate(rng, line, 3))
        for _ in range(3000)
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.84]
    sides = [pa.array(side) for side in zip(*pairs)]
    left, right = map(minhash.signatures, sides)
    assert len(pairs) > 1000
    assert (left == right).mean() == pytest.approx(0.82, abs=0.015)
    left, right = (
        minhash.band_keys(side).values.reshape(len(pairs), -1) for side in sides
    )
    assert minhash.recall(0.8) > 0.999
    assert (left == right).any(axis=1).mean() > 0.997
    assert (left[1:] == right[:-1]).any(axis=1).mean() < 0.01


@pytest.mark.parametrize("n_shingles", [5, 20, 100, 1000])
def test_lsh_recall_at_threshold_holds_for_short_and_long_lines(n_shingles):
    rng = random.Random(5)
    minhash = MinHash()
    n_pairs = 5000
    lines = [rng.randbytes(n_shingles + 4).decode("latin-1") for _ in range(n_pairs)]
    shortened = [line[n_shingles // 5 :] for line in lines]
    assert jaccard(lines[0], shortened[0]) == 0.8
    left, right = (
        minhash.band_keys(pa.array(side)).values for side in (lines, shortened)
    )
    assert (left == right).reshape(n_pairs, -1).any(axis=1).mean() > 0.998


def test_signature_depends_only_on_shingle_set():
    rng, minhash = random.Random(6), MinHash()
    texts = [
        "abcdef" * 2,
        "abcdef" * 5000,
        "a",
        "",
        *(generate_prose(rng, n) for n in (1, 30, 900)),
    ]
    batch_signatures = minhash.signatures(pa.array(texts)).T.tolist()
    assert batch_signatures == [
        minhash.signatures(pa.array([text]))[:, 0].tolist() for text in texts
    ]
    assert batch_signatures[0] == batch_signatures[1]
    shingles = pa.array(texts[-1][start:][:5] for start in range(len(texts[-1]) - 4))
    assert batch_signatures[-1] == minhash.signatures(shingles).min(axis=1).tolist()


@pytest.mark.parametrize("part_rows", [256, 5])
def test_line_deduplication_matches_brute_force(spark, part_rows):
    rng = random.Random(2)
    base_lines = [
        generate_prose(rng, size, language)
        for size in (2, 20, 70)
        for language in ("ka", "ру")
    ]

    def generate_line():
        near_duplicate = make_near_duplicate(
            rng, rng.choice(base_lines), rng.randint(0, 2)
        )
        return rng.choice([generate_prose(rng, 25), near_duplicate, ""])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(80)
    ]
    result_df = remove_repeated_lines(
        documents(spark, enumerate(texts)), part_rows=part_rows
    )
    expected = brute_force.remove_near_duplicate_lines(texts)
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(expected))


def test_templated_lines_are_partitioned_by_rare_shingles(spark, monkeypatch):
    rng = random.Random(4)
    rare_token_cells_spy = Mock(wraps=cells.rare_token_cells)
    monkeypatch.setattr(cells, "rare_token_cells", rare_token_cells_spy)
    template = generate_prose(rng, 16, "gr")
    texts = [f"{template} {rng.randbytes(9).hex()}" for _ in range(300)]
    texts += [text[:-1] for text in texts[:50]]
    result_df = remove_repeated_lines(documents(spark, enumerate(texts)), part_rows=2)
    expected = brute_force.remove_near_duplicate_lines(texts)
    assert rare_token_cells_spy.called
    assert 50 <= expected.count("") < 60
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(expected))


def test_keeps_line_just_below_similarity_threshold(spark):
    line = "".join(map(chr, range(0x4E00, 0x4E00 + 104)))
    texts = [line, line[:84], line[::-1], line[::-1][:83]]
    assert [jaccard(*texts[:2]), jaccard(*texts[2:])] == [0.8, 0.79]
    actual = collect_sorted_rows(
        remove_repeated_lines(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert actual == [(0, line), (1, ""), (2, texts[2]), (3, texts[3])]


def test_handles_long_lines_and_large_line_counts_without_truncation(spark):
    rng = random.Random(3)
    long_line = " ".join(str(rng.random()) for _ in range(30_000))
    texts = [long_line, f"own\n{long_line[9:]}", "again\n" * 50_000 + "last"]
    actual = collect_sorted_rows(
        remove_repeated_lines(documents(spark, enumerate(texts)))
    )
    assert actual == [
        (0, long_line, 1, 0),
        (1, "own", 2, 1),
        (2, "again\nlast", 50_001, 49_999),
    ]


def test_handles_invalid_utf8(spark):
    # The text deliberately contains invalid UTF-8 bytes.
    docs_df = spark.range(2).selectExpr(
        "id AS doc_id", "string(X'61FF620A63C3') AS text"
    )
    assert collect_sorted_rows(
        remove_repeated_lines(docs_df), "doc_id", "n_removed"
    ) == [(0, 0), (1, 2)]


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (20, "menu\n\nmenu"),
        (20, "menu\n\nmenu"),
        (None, "menu\n \nnews"),
    ]
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), *duplicate_rows])
    docs_df = with_conflicting_columns(
        docs_df, "n_removed", "no", "owner", "check", "place", "at"
    )
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines"]
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_removed") == [
        *(
            (doc_id, text, text.count("\n") + 1 if text else 0, 0)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(20, "menu\n", 3, 1)] * 2,
        (None, " \nnews", 3, 1),
    ]
    assert remove_repeated_lines(documents(spark, [])).collect() == []
