"""Test approximate distinct donor counts and amount quantiles."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from giftgraph.operators import funding
from giftgraph.queries import money
from giftgraph.queries.election_sql import LINKS, PEOPLE
from tests.helpers import open_tables, collect_tuples

MAX_AMOUNT = Decimal("9999999999999999.99")


@pytest.fixture
def small_tables(spark):
    people = [("A", "P1", "PREFEITO"), ("B", None, None)]
    donations = [
        ("", "A", 1, MAX_AMOUNT),
        ("", "A", 1, MAX_AMOUNT),
        ("X", "A", None, None),
        ("X", "B", 2, Decimal(5)),
        ("X", "stranger", 2, Decimal(5)),
        ("A", "A", 3, Decimal(1)),
        (None, "A", 3, Decimal(1)),
    ]
    return (
        spark.createDataFrame(people, "id string, partido string, cargo string"),
        spark.createDataFrame(
            donations, "src string, dst string, cod_cidade bigint, valor decimal(18,2)"
        ),
    )


def test_donor_counts_exclude_self_loops_and_null_groups(small_tables):
    assert collect_tuples(funding.approx_distinct_donors(*small_tables)) == [
        ("all", "all", 5, 2),
        ("city", "1", 2, 1),
        ("city", "2", 2, 1),
        ("party", "P1", 3, 2),
    ]


def test_quantiles_preserve_amounts_beyond_double_precision(small_tables):
    assert collect_tuples(funding.approx_amount_quantiles(*small_tables)) == [
        ("PREFEITO", 1, *[2 * MAX_AMOUNT] * 3)
    ]


def test_donor_counts_are_within_five_percent(spark, samples):
    data_dir = samples / "sf0.01"
    exact = open_tables(data_dir).sql(f"""WITH {PEOPLE}
        SELECT scope, group_key, count(*), count(DISTINCT src)
        FROM (SELECT src, unnest(['city', 'party', 'all']) AS scope,
                     unnest([d.cod_cidade::VARCHAR, partido, 'all']) AS group_key
              FROM donations d LEFT JOIN people ON id = dst WHERE src <> dst)
        WHERE group_key IS NOT NULL GROUP BY ALL""")
    expected = {row[:3]: row[3] for row in exact.fetchall()}
    estimates = {
        row[:3]: row[3]
        for row in money.approx_distinct_donors(spark, str(data_dir)).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.05)


def test_quantile_rank_error_is_within_tolerance(spark, samples):
    data_dir = samples / "sf0.1"
    exact = open_tables(data_dir).sql(f"""WITH {PEOPLE}, {LINKS}
        SELECT cargo, list(valor ORDER BY valor) FROM links JOIN people ON id = dst
        WHERE valor IS NOT NULL AND cargo IS NOT NULL GROUP BY cargo""")
    amounts = dict(exact.fetchall())
    rows = money.approx_amount_quantiles(spark, str(data_dir)).collect()
    assert {row.cargo: row.n_edges for row in rows} == {
        cargo: len(amounts[cargo]) for cargo in amounts
    }
    for row in rows:
        values = amounts[row.cargo]
        tolerance = 0.001 * row.n_edges + 1
        for name, quantile in funding.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.n_edges <= max_rank + tolerance
            )
