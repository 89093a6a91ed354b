"""Tests for streaming jobs with late data, restarts and replayed batches."""

import os
import random
import time
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from giftgraph.sources.delimited import DONATION_LAYOUT, FileOptions, read_donations
from giftgraph.sources.tables import SCHEMAS
from giftgraph.streaming.ingest import DonationFileIngest
from giftgraph.streaming.job import STATE_STORE_SETTING, read_donation_stream
from giftgraph.streaming.network import VertexDegrees, WeakComponents
from giftgraph.streaming.receipts import LatestReceipts, ReturnedDonations
from giftgraph.streaming.totals import DailyPartyReceipts, EdgeTotals
from tests.helpers import (
    collect_by_id,
    checking_stored_plans,
    make_raw_line,
    collect_tuples,
)


def timestamp_at(hour):
    return datetime(2016, 7, 1) + timedelta(hours=hour)


def make_donation(pair, valor=None, hour=0, receipt="R1", day=None):
    return (
        receipt,
        *pair,
        None,
        None,
        None if valor is None else Decimal(valor),
        day,
        None,
        timestamp_at(hour),
    )


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after the batch's writes, forcing a replay."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink()


def backdate(path):
    """Set a file's timestamps to 60 days ago, as can happen when it is moved or extracted."""
    os.utime(path, (time.time() - 60 * 86_400,) * 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a streaming job with one micro-batch per list of rows.

    The job restarts from a simulated crash before the last batch, whose files are backdated.
    """
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "out"

    def write_batch(rows):
        spark.createDataFrame(rows, SCHEMAS["donations"]).repartition(1).write.mode(
            "append"
        ).parquet(input_dir)

    def run_job(job_class, batches, *args):
        for rows in batches[:-1]:
            write_batch(rows)
        job_class(spark, str(output_dir), *args).catch_up(
            read_donation_stream(spark, input_dir, 1)
        )
        delete_last_commit(output_dir)
        existing_files = set((tmp_path / "inbox").iterdir())
        write_batch(batches[-1])
        for path in set((tmp_path / "inbox").iterdir()) - existing_files:
            backdate(path)
        job = job_class(spark, str(output_dir), *args)
        job.catch_up(read_donation_stream(spark, input_dir, 1))
        return job

    return run_job


def test_edge_totals_count_duplicate_rows_but_not_replayed_batches(run):
    batches = [
        [
            make_donation("AB", 5, hour=900),
            make_donation("AA", 1),
            make_donation((None, "B"), 1),
        ],
        [make_donation("AB", 5, hour=900), make_donation("BA")],
        [make_donation("AB", -1, hour=1)],
    ]
    assert collect_tuples(run(EdgeTotals, batches).result()) == [
        ("A", "B", 3, 9, timestamp_at(1), timestamp_at(900)),
        ("B", "A", 1, None, timestamp_at(0), timestamp_at(0)),
    ]


def test_older_filing_does_not_overwrite_latest_receipt(run):
    batches = [
        [make_donation("AB", None, hour=5), make_donation("AC", 1, hour=1)],
        [
            make_donation("XB", -2, hour=5),
            make_donation("AB", 1, receipt=None),
            make_donation(("A", None), 1),
        ],
        [make_donation("AB", 9, hour=4), make_donation("AC", 0, hour=2)],
    ]
    job = run(LatestReceipts, batches)
    assert collect_tuples(job.result()) == [
        ("B", "R1", timestamp_at(5), -2, "X", None),
        ("C", "R1", timestamp_at(2), 0, "A", None),
    ]
    assert job.quarantine.read().count() == 2


def test_late_filings_update_past_daily_totals(spark, run):
    candidates = spark.createDataFrame(
        [("A", "P1"), ("B", None)], "id string, partido string"
    )
    batches = [
        [
            make_donation("XA", 5, day="01/09/2016"),
            make_donation("XB", 5, day="01/09/2016"),
        ],
        [
            make_donation("XA", 5, day="31/09/2016"),
            make_donation((None, "A"), None, day="30/10/2061"),
        ],
        [
            make_donation("AA", 2, day="01/09/2016"),
            make_donation("XA", 5, day="2016-09-01"),
        ],
    ]
    assert collect_tuples(run(DailyPartyReceipts, batches, candidates).result()) == [
        (date(2016, 9, 1), "P1", 2, 7),
        (date(2061, 10, 30), "P1", 1, None),
    ]


def test_vertex_degrees_deduplicate_edges_using_rocksdb_state_store(
    spark, run, tmp_path
):
    batches = [
        [make_donation("AB"), make_donation("ZZ")],
        [make_donation("AB"), make_donation("AC")],
        [make_donation("BA"), make_donation("AC", hour=2000)],
    ]
    assert collect_tuples(run(VertexDegrees, batches).result()) == [
        ("A", 1, 2, 2),
        ("B", 1, 1, 1),
        ("C", 1, 0, 1),
    ]
    assert "RocksDB" in (tmp_path / "out" / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_donation_returned_within_a_week_alerts_once_in_any_arrival_order(run):
    batches = [
        [
            make_donation("BA", hour=168),
            make_donation("BA", hour=169),
            make_donation("CD", hour=5),
        ],
        [
            make_donation("AB", hour=0),
            make_donation("AB", hour=0),
            make_donation("DC", hour=5),
        ],
        [
            make_donation("AB", hour=0),
            make_donation("DC", hour=6),
            make_donation("EE", hour=1),
            make_donation("EE", hour=2),
        ],
    ]
    alerts = run(ReturnedDonations, batches).result()
    assert collect_tuples(alerts) == [
        ("A", "B", timestamp_at(0), timestamp_at(168)),
        ("C", "D", timestamp_at(5), timestamp_at(6)),
    ]


def test_batch_is_matched_to_earlier_filings_with_one_scan_and_one_join(
    spark, tmp_path
):
    job = ReturnedDonations(spark, str(tmp_path))
    batches = [make_donation("AB", hour=5)], [
        make_donation("BA", hour=1),
        make_donation("BA", hour=9),
    ]
    first_batch, second_batch = (
        job.prepare(spark.createDataFrame(rows, SCHEMAS["donations"]))
        for rows in batches
    )
    job.apply(first_batch, 0)
    with checking_stored_plans() as plans:
        job.apply(second_batch, 1)
    plan_lines = "\n".join(plans).splitlines()
    # Three of these scans read the batch: one for each side of the join, and one to persist it.
    assert (
        sum("FileScan" in line and "filed_micros" in line for line in plan_lines) == 4
    )
    assert sum("Join" in line and "period" in line for line in plan_lines) == 1
    assert collect_tuples(job.result()) == [
        ("A", "B", timestamp_at(5), timestamp_at(9)),
        ("B", "A", timestamp_at(1), timestamp_at(5)),
    ]


def test_alerts_are_unaffected_by_duplicates_nulls_and_empty_batches(run, as_if_large):
    rng = random.Random(5)
    ids = ["A", "a", "É", "", None]
    filings = [
        ((rng.choice(ids), rng.choice(ids)), 56 * rng.randrange(20) + rng.randrange(2))
        for _ in range(200)
    ]
    batches = [
        filings[:90],
        [(("A", "A"), 1), ((None, "A"), 2)],
        filings[50:150] * 2,
        [],
        filings[:40],
        filings[120:],
    ]
    alerts = run(
        ReturnedDonations,
        [[make_donation(pair, hour=hour) for pair, hour in rows] for rows in batches],
    ).result()
    expected = {
        (src, dst, timestamp_at(hour), timestamp_at(return_hour))
        for (src, dst), hour in filings
        for return_pair, return_hour in filings
        if return_pair == (dst, src)
        and None not in return_pair
        and src != dst
        and 0 < return_hour - hour <= 168
    }
    assert collect_tuples(alerts) == sorted(expected, key=repr)


def test_late_edge_merges_and_relabels_components(run):
    batches = [
        [make_donation(pair) for pair in pairs.split()]
        for pairs in ("CD EF XY", "ZZ", "GF BD", "DF GA")
    ]
    components = run(WeakComponents, batches).result()
    assert collect_by_id(components, "component") == dict(zip("ABCDEFGXY", "AAAAAAAXX"))


def test_each_raw_file_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    # Synthetic input: one valid line, and one with a malformed city code.
    valid = make_raw_line(DONATION_LAYOUT, valor="2,50")
    malformed = make_raw_line(DONATION_LAYOUT, cod_cidade="?")
    (input_dir / "first.txt").write_text(f"{valid}\n\n{valid}\n{malformed}\n")
    (input_dir / "second file.txt").write_text(f" \n{malformed}\n")
    job = DonationFileIngest(spark, str(output_dir))
    job.catch_up(job.follow(str(input_dir), 1))

    delete_last_commit(output_dir)
    (input_dir / "blank.txt").write_text("\n")
    (input_dir / "third.txt").write_text(valid)
    backdate(input_dir / "third.txt")
    file_stats = job.catch_up(job.follow(str(input_dir), 1))
    assert collect_tuples(file_stats) == [
        ("first.txt", 2, 1, 5),
        ("second file.txt", 0, 2, None),
        ("third.txt", 1, 0, 2.5),
    ]
    assert collect_tuples(job.table.read()) == collect_tuples(
        read_donations(spark, str(input_dir))
    )
    assert job.quarantine.read().count() == 3


def test_stream_skips_only_the_header_of_each_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in "ab":
        (tmp_path / "inbox" / name).write_text(
            f"a;header\n \n{make_raw_line(DONATION_LAYOUT)}"
        )
    job = DonationFileIngest(spark, str(tmp_path / "out"), FileOptions(header=True))
    assert collect_tuples(job.catch_up(job.follow(str(tmp_path / "inbox")))) == [
        ("a", 1, 1, 1),
        ("b", 1, 1, 1),
    ]
