"""Tests for jobs that persist their stages: the raw-file study and the incremental graph."""

import random
from decimal import Decimal

import pytest

from giftgraph import cli
from giftgraph.operators.cleaning import clean_graph
from giftgraph.plans.deliveries import IncrementalGraph
from giftgraph.plans.study import Study, analyze_files
from giftgraph.queries.election import ElectionDataset
from giftgraph.sources.delimited import CANDIDATE_LAYOUT, DONATION_LAYOUT, FileOptions
from giftgraph.sources.stored import StoredTable
from giftgraph.sources.tables import SCHEMAS
from tests.helpers import (
    parse_edges,
    generate_messy_edges,
    make_raw_line,
    collect_tuples,
)

EXPECTED_COMMUNITY = ("A", ["P1", "P2", "P2"], "P2", 2, 3)


@pytest.fixture
def study_arguments(tmp_path):
    rows = [
        ("A", "P2", "TOWN"),
        ("B", "P1", "TOWN"),
        ("C", "P2", "TOWN"),
        ("X", "P1", "ELSEWHERE"),
    ]
    candidates = [
        make_raw_line(CANDIDATE_LAYOUT, id=i, partido=party, cidade=city)
        for i, party, city in rows
    ]
    edges = parse_edges("AB AB BC CA XA YX AA")
    donations = [make_raw_line(DONATION_LAYOUT, src=src, dst=dst) for src, dst in edges]
    for name, lines in (("candidates.txt", candidates), ("donations.txt", donations)):
        (tmp_path / name).write_text("\n".join(["a;made-up;header", *lines]))
    return (
        str(tmp_path / "candidates.txt"),
        str(tmp_path / "donations.txt"),
        "TOWN",
        str(tmp_path / "out"),
    )


def test_study_command_writes_all_reports(spark, study_arguments, tmp_path, capsys):
    candidates, donations, city, output = study_arguments
    cli.main(["study", candidates, donations, output, "--city", city])
    assert "largest_wcc_pct" in capsys.readouterr().out

    paths_before = set(tmp_path.rglob("*"))
    reports = analyze_files(spark, *study_arguments)
    assert collect_tuples(reports.summary) == [
        pytest.approx((4, 4, 2.0, 7 / 18, 15 / 9, None, 75.0, 100.0))
    ]
    assert collect_tuples(reports.members.join(reports.dominant, "label")) == [
        EXPECTED_COMMUNITY
    ]
    assert StoredTable(spark, f"{output}/donations/quarantine").read().count() == 1
    assert set(tmp_path.rglob("*")) == paths_before


def test_study_resumes_without_raw_files_and_recomputes_incomplete_stage(
    spark, study_arguments, tmp_path
):
    Study(spark, *study_arguments).graph()
    for raw_file in tmp_path.glob("*.txt"):
        raw_file.unlink()
    labels_dir = tmp_path / "out" / "labels"
    StoredTable(spark, str(labels_dir)).replace(
        spark.sql("SELECT 'A' AS id, 'unfinished' AS label")
    )
    next(labels_dir.rglob("_SUCCESS")).unlink()
    assert collect_tuples(Study(spark, *study_arguments).communities()) == [
        EXPECTED_COMMUNITY
    ]


def test_study_rejects_output_dir_of_another_study(spark, study_arguments):
    candidates, donations, _, output = study_arguments
    Study(spark, *study_arguments)
    with pytest.raises(ValueError, match="another study"):
        Study(spark, candidates, donations, "ELSEWHERE", output)


def test_query_command_writes_result(spark, samples, tmp_path):
    tables_dir = str(samples / "sf0.001")
    cli.main(
        [
            "query",
            "select_seeds",
            tables_dir,
            "--city",
            "CURITIBA",
            "--output",
            str(tmp_path),
        ]
    )
    assert collect_tuples(
        StoredTable(spark, str(tmp_path)).read().select("cidade").distinct()
    ) == [("CURITIBA",)]


def test_latin_1_files_work_with_import_query_study_and_dot_export(
    spark, tmp_path, as_if_large
):
    names_by_file = {"b.txt": ["LATER"], "a.txt": ["JOÃO", "ZÉ"]}
    (tmp_path / "people").mkdir()
    for file_name, names in names_by_file.items():
        lines = [
            make_raw_line(CANDIDATE_LAYOUT, id="A", nome=name, cidade="MARINGÁ")
            for name in names
        ]
        (tmp_path / "people" / file_name).write_text("\n".join(lines), "latin-1")
    (tmp_path / "gifts").write_text(
        f"{make_raw_line(DONATION_LAYOUT, src='X', dst='A')}\n" * 2 + "cut;short"
    )
    inputs = [f"{tmp_path}/people", f"{tmp_path}/gifts"]
    options = ["--encoding", "latin1"]

    cli.main(["import", *inputs, f"{tmp_path}/tables", *options])
    election = ElectionDataset(spark, f"{tmp_path}/tables")
    assert [row.nome for row in election.candidates.orderBy("seq").collect()] == [
        "JOÃO",
        "ZÉ",
        "LATER",
    ]
    assert election.donations.dropna(subset=["filed_at"]).count() == 2
    assert (
        StoredTable(spark, f"{tmp_path}/tables/quarantine/donations").read().count()
        == 1
    )
    for name in ("candidates", "donations"):
        imported_df = spark.read.parquet(f"{tmp_path}/tables/{name}.parquet")
        assert imported_df.dtypes == spark.createDataFrame([], SCHEMAS[name]).dtypes

    cli.main(
        [
            "query",
            "export_dot",
            f"{tmp_path}/tables",
            "--city",
            "MARINGÁ",
            "--output",
            f"{tmp_path}/first",
        ]
    )
    Study(spark, *inputs, "MARINGÁ", f"{tmp_path}/study", FileOptions("latin1")).graph()
    (tmp_path / "gifts").unlink()
    cli.main(["dot", f"{tmp_path}/study", f"{tmp_path}/second"])
    for output_dir in ("first", "second"):
        document = "".join(
            part.read_text("utf-8")
            for part in sorted((tmp_path / output_dir).glob("part-*"))
        )
        assert (
            document
            == 'digraph "maringá_full" {\n"A" [label="JOÃO"]\n"X"\n"X" -> "A" [label="2.00"]\n}\n'
        )


def test_table_writing_query_requires_output_dir_and_overwrites_on_rerun(
    spark, samples, tmp_path
):
    command = ["query", "vertex_profile_table", str(samples / "sf0.001")]
    with pytest.raises(SystemExit, match="--output"):
        cli.main(command)
    row_counts = []
    for city in ("CURITIBA", "NOWHERE"):
        cli.main([*command, "--city", city, "--output", str(tmp_path)])
        row_counts.append(StoredTable(spark, str(tmp_path)).read().count())
    assert row_counts[0] > row_counts[1] == 0


def test_incremental_merges_match_full_rebuild_despite_failures_and_replays(
    spark, tmp_path
):
    rng = random.Random(0)
    amounts = [None, Decimal(0), Decimal(7)]
    donation_rows = [
        (*edge, rng.choice(amounts), rng.randrange(3))
        for edge in generate_messy_edges(15) * 2
    ]
    donations = spark.createDataFrame(
        donation_rows, "src string, dst string, valor decimal(18,2), delivery int"
    )
    seed_rows = [(f"v{index:02d}", "NAME", "P1") for index in (*range(12), 99)]
    seeds = spark.createDataFrame(seed_rows, "id string, nome string, partido string")

    graph = IncrementalGraph(spark, str(tmp_path), seeds)
    for batch_id in range(3):
        graph.merge(donations.filter(f"delivery = {batch_id}"), batch_id)
    max((tmp_path / "links").rglob("_SUCCESS")).unlink()
    with pytest.raises(ValueError, match="out of turn"):
        graph.merge(donations, 3)
    graph.merge(donations.filter("delivery = 2"), 2)
    paths_before = set(tmp_path.rglob("*"))
    graph.merge(donations.filter("delivery = 2"), 2)

    rebuilt = clean_graph(seeds, donations, "true")
    assert collect_tuples(graph.read().vertices) == collect_tuples(rebuilt.vertices)
    assert collect_tuples(graph.read().edges) == collect_tuples(rebuilt.edges)
    assert set(tmp_path.rglob("*")) == paths_before
