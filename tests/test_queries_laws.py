"""Queries whose result is open on ties or approximate, checked by their laws."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from cardlens.plans import card_files, cards, issue_log, report_job, reports
from cardlens.schema import CARD_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def card_rows(spark, folder):
    return [tuple(r) for r in cards.canonical_cards(spark, folder).collect()]


def _year(d):
    return None if d is None else d.year


def _month(d):
    return None if d is None else (d.year, d.month)


def _lowest(values):
    return None if any(v is None for v in values) else min(values)


def _highest(values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def _check_first_records(got, inputs, key, pick, with_rank=True):
    groups = defaultdict(list)
    for r in inputs:
        groups[key(r)].append(r)
    assert len(got) == len(groups)
    available = Counter(inputs)
    for row in got:
        record = row[: len(inputs[0])]
        assert available[record] > 0
        g = key(record)
        assert record[0] == pick([r[0] for r in groups[g]])
        if with_rank:
            assert row[-1] == 1
    numbers = [r[0] for r in got]
    present = [n for n in numbers if n is not None]
    assert present == sorted(present, reverse=True)
    assert numbers[: len(present)] == present


IDX = {c: i for i, c in enumerate(CARD_COLUMNS)}


@pytest.mark.parametrize(
    "query,key,pick,rank",
    [
        (reports.lowest_card_per_year, lambda r: _year(r[IDX["issue_date"]]), _lowest, True),
        (reports.lowest_card_no_rank, lambda r: _year(r[IDX["issue_date"]]), _lowest, False),
        (reports.highest_card_per_year, lambda r: _year(r[IDX["issue_date"]]), _highest, True),
        (reports.lowest_card_per_issue_month, lambda r: _month(r[IDX["issue_date"]]), _lowest, True),
        (reports.lowest_card_per_issuer, lambda r: r[IDX["issuer"]], _lowest, True),
    ],
)
def test_first_record_queries(spark, folder, card_rows, query, key, pick, rank):
    got = [tuple(r) for r in query(spark, folder).collect()]
    _check_first_records(got, card_rows, key, pick, rank)


@pytest.mark.parametrize(
    "query,pick",
    [(issue_log.lowest_issued_card_per_year, min), (issue_log.highest_issued_card_per_year, max)],
)
def test_issue_log_first_records(spark, folder, query, pick):
    log = [tuple(r) for r in spark.read.parquet(f"{folder}/issued_cards.parquet").collect()]
    got = [tuple(r) for r in query(spark, folder).collect()]
    by_year = defaultdict(list)
    for d, n in log:
        by_year[d.year].append(n)
    assert len(got) == len(by_year)
    present = Counter(log)
    for d, n, rank in got:
        assert present[(d, n)] > 0 and rank == 1 and n == pick(by_year[d.year])
    assert [r[1] for r in got] == sorted((r[1] for r in got), reverse=True)


def test_rank_issued_cards_in_year(spark, folder):
    log = [tuple(r) for r in spark.read.parquet(f"{folder}/issued_cards.parquet").collect()]
    got = [tuple(r) for r in issue_log.rank_issued_cards_in_year(spark, folder).collect()]
    assert Counter((d, n) for d, n, _, _ in got) == Counter(log)
    by_year = defaultdict(list)
    for d, n, y, rank in got:
        assert y == d.year
        by_year[y].append((rank, n))
    for entries in by_year.values():
        entries.sort()
        assert [r for r, _ in entries] == list(range(1, len(entries) + 1))
        assert [n for _, n in entries] == sorted(n for _, n in entries)


def _within_rank(sorted_values, got, p):
    n = len(sorted_values)
    target = math.ceil(p * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == got]
    return positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)


def test_approx_limit_median(spark, folder, card_rows):
    (got,), = [tuple(r) for r in reports.approx_limit_median(spark, folder).collect()]
    limits = sorted(r[IDX["credit_limit"]] for r in card_rows if r[IDX["credit_limit"]] is not None)
    assert _within_rank(limits, got, 0.5)


def test_approx_validity_percentiles_by_year(spark, folder, card_rows):
    got = [tuple(r) for r in reports.approx_validity_percentiles_by_year(spark, folder).collect()]
    groups = defaultdict(list)
    for r in card_rows:
        i, e = r[IDX["issue_date"]], r[IDX["expiry_date"]]
        if i is not None and e is not None:
            groups[i.year].append((e - i).days)
    assert len(got) == len(groups)
    for year, count, p25, p50, p75 in got:
        values = sorted(groups[year])
        assert count == len(values)
        assert p25 <= p50 <= p75
        for p, v in ((0.25, p25), (0.5, p50), (0.75, p75)):
            assert _within_rank(values, v, p)


def test_query_clock(spark, folder, card_rows):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    got = [tuple(r) for r in cards.query_clock(spark, folder).collect()]
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(got) == len(card_rows)
    values = {(a, b) for _, a, b in got}
    assert len(values) == 1
    (a, b), = values
    assert a == b
    assert start - dt.timedelta(seconds=1) <= dt.datetime.fromisoformat(a) <= end + dt.timedelta(seconds=1)


def test_preview(spark, folder, card_rows):
    got = [tuple(r) for r in cards.preview(spark, folder).collect()]
    assert len(got) == min(20, len(card_rows))
    available = Counter(card_rows)
    used = Counter(r[:10] for r in got)
    for record, times in used.items():
        assert available[record] >= times
    for r in got:
        i, e = r[IDX["issue_date"]], r[IDX["expiry_date"]]
        assert r[10] == (None if i is None or e is None else (e - i).days)


def test_header_report_matches_sql(spark, folder):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW card_file_lines AS SELECT * FROM read_parquet('{folder}/card_file_lines.parquet')")
    want = sorted(tuple(r) for r in con.execute(card_files.CARD_FILE_HEADER_REPORT_SQL).fetchall())
    got = sorted(tuple(r) for r in card_files.card_file_header_report(spark, folder).collect())
    assert got == want


def test_inferred_read_agrees_with_declared_read_on_loaded_lines(spark, folder):
    inferred = {(r[0], r[1]): tuple(r[2:]) for r in card_files.csv_inferred(spark, folder).collect()}
    loaded = [tuple(r) for r in card_files.load_card_files(spark, folder).collect()]
    assert loaded
    for r in loaded:
        cells = inferred[(r[0], r[1])]
        for value, inferred_value in zip(r[2:], cells):
            if value is not None and isinstance(inferred_value, type(value)):
                assert inferred_value == value


def test_report_job_matches_the_report_from_files(spark, folder):
    job = [tuple(r) for r in report_job.card_report_job(spark, folder).collect()]
    direct = [tuple(r) for r in card_files.max_card_before_year_from_files(spark, folder).collect()]
    assert job == direct


def test_rename_and_lowercase_keep_values(spark, folder):
    base = card_files.csv_inferred(spark, folder)
    renamed = card_files.rename_columns(spark, folder)
    lowered = card_files.lowercase_columns(spark, folder)
    assert renamed.columns[:4] == ["file_name", "line_no", "card_number", "issuer"]
    assert renamed.columns[4:] == base.columns[4:]
    assert lowered.columns == [c.lower() for c in base.columns]
    assert "card holder's name" in lowered.columns and "cvv/cvv2" in lowered.columns
    assert sorted(map(tuple, renamed.collect()), key=str) == sorted(map(tuple, base.collect()), key=str)
