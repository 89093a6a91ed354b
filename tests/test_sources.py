"""Tests for delimited files, stored tables and DOT export. All input lines, valid or malformed, are synthetic."""

import csv
import random
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from giftgraph import Graph
from giftgraph.sources import stored
from giftgraph.sources.delimited import (
    CANDIDATE_LAYOUT,
    DONATION_LAYOUT,
    Field,
    FileOptions,
    load_files,
    parse_lines,
    read_candidates,
    read_donations,
)
from giftgraph.sources.dot import export_dot
from giftgraph.sources.stored import StoredTable, read_graph, write_graph
from tests.helpers import make_raw_line, session_settings, collect_tuples

AMOUNTS = {
    "150,50": "150.50",
    " +200 ": "200.00",
    "99.5": "99.50",
    "0,005": "0.01",
    "-0,005": "-0.01",
    "1,004" + "9" * 60: "1.00",
    "9" * 15 + ",999": "1000000000000000.00",
    **dict.fromkeys(
        ["1.234,56", "R$ 20,00", "5,", ",5", "1e3", "9" * 16, "\t5", "٥", " ", ""]
    ),
}


def write_lines(path, lines, encoding="utf-8"):
    path.write_bytes("\r\n".join(lines).encode(encoding))
    return str(path)


@pytest.mark.parametrize(
    "encoding", ["UTF-8", "utf8", "ISO-8859-1", "latin1", "windows-1252"]
)
@pytest.mark.parametrize("header", [False, True])
def test_candidate_fields_round_trip_through_file(spark, tmp_path, encoding, header):
    values = (
        "00000000001",
        'JOÃO "X"; \\',
        "P1",
        100,
        " CURITIBA",
        None,
        -7,
        "01/02/1970",
        "M",
        1,
        "ELEITO",
    )
    raw_fields = {
        field.name: str(value or "") for field, value in zip(CANDIDATE_LAYOUT, values)
    }
    lines = [make_raw_line(CANDIDATE_LAYOUT)] * header + [
        make_raw_line(CANDIDATE_LAYOUT, **raw_fields) + ";extra;fields"
    ]
    path = write_lines(tmp_path / "candidates.txt", lines, encoding)
    assert collect_tuples(
        read_candidates(spark, path, FileOptions(encoding, header, strict=True))
    ) == [values]


def test_decodes_cp1252_and_rejects_unsupported_multibyte_encodings(spark, tmp_path):
    path = write_lines(
        tmp_path / "donations.txt",
        [make_raw_line(DONATION_LAYOUT, descricao="“€5” – ação")],
        "cp1252",
    )
    assert (
        read_donations(spark, path, FileOptions("windows-1252")).first().descricao
        == "“€5” – ação"
    )
    for encoding in ("utf-16", "shift_jis"):
        with pytest.raises(ValueError, match="one-byte"):
            FileOptions(encoding)


@pytest.mark.parametrize("split_bytes", ["1k", "128m"])
def test_skips_only_file_headers_regardless_of_split_size(spark, tmp_path, split_bytes):
    (tmp_path / "in").mkdir()
    for name in "abc":
        write_lines(
            tmp_path / "in" / name,
            [
                make_raw_line(DONATION_LAYOUT),
                "",
                *[make_raw_line(DONATION_LAYOUT)] * 20,
            ],
        )
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(
        spark, {**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        df = load_files(
            spark,
            str(tmp_path / "in"),
            DONATION_LAYOUT,
            str(tmp_path),
            FileOptions(header=True),
        )
    assert df.count() == 60
    assert collect_tuples(StoredTable(spark, f"{tmp_path}/quarantine").read()) == [
        (name, "", 6, "missing") for name in "abc"
    ]


def test_amounts_are_rounded_to_cents_or_rejected(spark, tmp_path):
    lines = [
        make_raw_line(DONATION_LAYOUT, valor=text, descricao=f"[{text}]")
        for text in AMOUNTS
    ]
    rows = read_donations(
        spark, write_lines(tmp_path / "donations.txt", lines)
    ).collect()
    expected = {text: Decimal(amount) for text, amount in AMOUNTS.items() if amount}
    assert {row.descricao[1:-1]: row.valor for row in rows} == expected


@pytest.mark.parametrize(
    ("null_ids", "ends"),
    [(("#NULO",), (None, "-1")), (("-1",), ("#NULO", None)), ((), ("#NULO", "-1"))],
)
def test_null_placeholders_apply_only_to_id_columns(spark, tmp_path, null_ids, ends):
    line = make_raw_line(
        DONATION_LAYOUT, quote="", src="#NULO", dst="-1", nome_doador="#NULO"
    )
    path = write_lines(tmp_path / "donations.txt", [line])
    df = read_donations(spark, path, FileOptions(null_ids=null_ids))
    assert collect_tuples(df.select("src", "dst", "nome_doador")) == [(*ends, "#NULO")]


def test_parsing_of_quoted_and_truncated_lines_matches_stdlib_csv(spark):
    rng = random.Random(0)

    def generate_field():
        text = "".join(rng.choices('a ;"\\,#\t', k=rng.randrange(4)))
        must_quote = '"' in text or ";" in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.5
            else text
        )

    lines = {
        ";".join(generate_field() for _ in range(5))[: rng.randrange(1, 30)]
        for _ in range(5000)
    }
    lines.add("a;" * 30_000)
    layout = [
        *(Field(f"text{position}", position) for position in range(4)),
        Field("number", 4, "integer"),
    ]
    df = spark.createDataFrame(
        [(line, line) for line in lines], "original string, line string"
    )
    for row in parse_lines(df, layout).collect():
        expected = [*next(csv.reader([row.original], delimiter=";")), "", "", "", ""][
            :4
        ]
        actual = [row[f"text{position}"] for position in range(4)]
        assert actual == [text or None for text in expected], row.original


def test_invalid_lines_are_quarantined_with_first_error(spark, tmp_path):
    valid = make_raw_line(DONATION_LAYOUT)
    malformed = make_raw_line(DONATION_LAYOUT, cod_cidade="1.0", valor="")
    path = write_lines(
        tmp_path / "a b+c%.txt", [valid, malformed, "", valid[:80], valid]
    )
    assert load_files(spark, path, DONATION_LAYOUT, str(tmp_path / "out")).count() == 2
    assert set(
        collect_tuples(StoredTable(spark, str(tmp_path / "out" / "quarantine")).read())
    ) == {
        ("a b+c%.txt", malformed, 6, "malformed"),
        ("a b+c%.txt", "", 6, "missing"),
        ("a b+c%.txt", valid[:80], 25, "missing"),
    }


def test_strict_read_fails_even_if_malformed_field_is_not_selected(spark, tmp_path):
    path = write_lines(
        tmp_path / "donations.txt", [make_raw_line(DONATION_LAYOUT, valor="1.234,56")]
    )
    with pytest.raises(SparkRuntimeException, match="Field 25 is malformed"):
        read_donations(spark, path, FileOptions(strict=True)).select("src").collect()


def test_empty_file_loads_as_empty_table(spark, tmp_path):
    df = load_files(
        spark,
        write_lines(tmp_path / "none.txt", []),
        CANDIDATE_LAYOUT,
        str(tmp_path / "out"),
    )
    assert (df.count(), len(df.columns)) == (0, 11)


def test_stored_table_reads_latest_committed_write(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(5))
    table.replace(table.read().filter("id > 2"))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert collect_tuples(table.read()) == [(3,), (4,)]


def test_write_graph_replaces_vertices_and_edges_atomically(spark, tmp_path):
    edges = spark.sql("SELECT 0L AS src, 1L AS dst")
    write_graph(Graph(spark.range(2), edges, is_clean=True), str(tmp_path))
    failing_edges = edges.filter(assert_true(col("src") > 0).isNull())
    with pytest.raises(SparkRuntimeException):
        write_graph(Graph(spark.range(3), failing_edges, is_clean=True), str(tmp_path))
    assert read_graph(spark, str(tmp_path)).vertices.count() == 2
    write_graph(Graph(spark.range(4), edges, is_clean=True), str(tmp_path))
    assert read_graph(spark, str(tmp_path)).vertices.count() == 4


def test_upserts_merge_by_key_and_ignore_replays(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = StoredTable(spark, str(tmp_path), "id bigint, n bigint", sum_by_id)
    for batch_id in (0, 1, 1, 2, 0, 3):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr("id", "1L AS n"), batch_id
        )
    assert collect_tuples(table.read()) == [(0, 1), (1, 2), (2, 2), (3, 2), (4, 1)]
    assert collect_tuples(table.read(before_batch=2)) == [(0, 1), (1, 2), (2, 1)]
    assert {part_dir.name.split("-")[1] for part_dir in tmp_path.iterdir()} == {
        "full",
        "added",
    }


def test_appends_are_compacted_into_few_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UNMERGED_PARTS", 6)
    table = StoredTable(spark, str(tmp_path), "id bigint")
    for batch_id in (*range(40), 39, 3):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 6
    assert sorted(row.id for row in table.read().collect()) == list(range(40))
    assert table.read(before_batch=17).count() == 17


def test_dot_part_files_concatenate_into_ordered_document(spark, tmp_path, as_if_large):
    vertices = [("B", 'JO\\ÃO "X"\r\n'), ("A", None), ("C", ""), ("isolated", "NOBODY")]
    edges = [("B", "A", Decimal("-1234.5")), ("A", "C", None), ("A", "B", Decimal(0))]
    graph = Graph(
        spark.createDataFrame(vertices, "id string, nome string"),
        spark.createDataFrame(edges, "src string, dst string, valor decimal(28,2)"),
    )
    export_dot(graph, "town", str(tmp_path / "dot"))
    parts = sorted((tmp_path / "dot").glob("part-*"))
    assert len(parts) > 1
    assert "".join(part.read_text("utf-8") for part in parts).splitlines() == [
        'digraph "town" {',
        '"A"',
        r'"B" [label="JO\\ÃO \"X\"\r\n"]',
        '"C" [label=""]',
        '"A" -> "B" [label="0.00"]',
        '"A" -> "C"',
        '"B" -> "A" [label="-1234.50"]',
        "}",
    ]
