"""Each query that has DuckDB SQL, compared with DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from cardlens.plans import (
    activity,
    card_files,
    card_history,
    card_intake,
    card_recovery,
    cards,
    holders,
    issue_log,
    reports,
    streams,
)

CASES = {
    "canonical_cards": (cards.canonical_cards, cards.CANONICAL_CARDS_SQL),
    "select_columns": (cards.select_columns, cards.SELECT_COLUMNS_SQL),
    "sql_projection": (cards.sql_projection, cards.SQL_PROJECTION_SQL),
    "sql_view": (cards.sql_view, cards.SQL_VIEW_SQL),
    "filter_threshold": (cards.filter_threshold, cards.FILTER_THRESHOLD_SQL),
    "filter_chained": (cards.filter_chained, cards.FILTER_CHAINED_SQL),
    "filter_equal": (cards.filter_equal, cards.FILTER_EQUAL_SQL),
    "card_tenth": (cards.card_tenth, cards.CARD_TENTH_SQL),
    "card_without_last_digit": (cards.card_without_last_digit, cards.CARD_WITHOUT_LAST_DIGIT_SQL),
    "card_label": (cards.card_label, cards.CARD_LABEL_SQL),
    "parse_month": (cards.parse_month, cards.PARSE_MONTH_SQL),
    "format_month": (cards.format_month, cards.FORMAT_MONTH_SQL),
    "validity_days": (cards.validity_days, cards.VALIDITY_DAYS_SQL),
    "issue_year": (cards.issue_year, cards.ISSUE_YEAR_SQL),
    "schema_report": (cards.schema_report, cards.SCHEMA_REPORT_SQL),
    "describe_cards": (cards.describe_cards, cards.DESCRIBE_CARDS_SQL),
    "dedupe_card_records": (cards.dedupe_card_records, cards.DEDUPE_CARD_RECORDS_SQL),
    "validity_summary_by_year": (reports.validity_summary_by_year, reports.VALIDITY_SUMMARY_BY_YEAR_SQL),
    "validity_summary_by_network": (reports.validity_summary_by_network, reports.VALIDITY_SUMMARY_BY_NETWORK_SQL),
    "issuer_name_variants": (reports.issuer_name_variants, reports.ISSUER_NAME_VARIANTS_SQL),
    "limit_median_mode": (reports.limit_median_mode, reports.LIMIT_MEDIAN_MODE_SQL),
    "limit_median_mode_by_year": (reports.limit_median_mode_by_year, reports.LIMIT_MEDIAN_MODE_BY_YEAR_SQL),
    "limit_median_mode_by_issuer": (reports.limit_median_mode_by_issuer, reports.LIMIT_MEDIAN_MODE_BY_ISSUER_SQL),
    "limit_median_mode_by_network": (reports.limit_median_mode_by_network, reports.LIMIT_MEDIAN_MODE_BY_NETWORK_SQL),
    "max_card_before_year": (reports.max_card_before_year, reports.MAX_CARD_BEFORE_YEAR_SQL),
    "max_card_in_year": (reports.max_card_in_year, reports.MAX_CARD_IN_YEAR_SQL),
    "min_card_by_year": (reports.min_card_by_year, reports.MIN_CARD_BY_YEAR_SQL),
    "min_max_card_by_year": (reports.min_max_card_by_year, reports.MIN_MAX_CARD_BY_YEAR_SQL),
    "rank_cards_in_year": (reports.rank_cards_in_year, reports.RANK_CARDS_IN_YEAR_SQL),
    "card_master_upsert": (reports.card_master_upsert, reports.CARD_MASTER_UPSERT_SQL),
    "issued_card_extremes_by_year": (issue_log.issued_card_extremes_by_year, issue_log.ISSUED_CARD_EXTREMES_BY_YEAR_SQL),
    "load_card_files": (card_files.load_card_files, card_files.LOAD_CARD_FILES_SQL),
    "quarantine_card_lines": (card_files.quarantine_card_lines, card_files.QUARANTINE_CARD_LINES_SQL),
    "csv_declared": (card_files.csv_declared, card_files.CSV_DECLARED_SQL),
    "csv_month_dates": (card_files.csv_month_dates, card_files.CSV_MONTH_DATES_SQL),
    "max_card_before_year_from_files": (
        card_files.max_card_before_year_from_files,
        card_files.MAX_CARD_BEFORE_YEAR_FROM_FILES_SQL,
    ),
    "card_master_history": (card_history.card_master_history, card_history.CARD_MASTER_HISTORY_SQL),
    "cards_in_force_by_month": (card_history.cards_in_force_by_month, card_history.CARDS_IN_FORCE_BY_MONTH_SQL),
    "reconcile_issue_log": (card_history.reconcile_issue_log, card_history.RECONCILE_ISSUE_LOG_SQL),
    "audit_card_files": (card_intake.audit_card_files, card_intake.AUDIT_CARD_FILES_SQL),
    "card_intake_job": (card_intake.card_intake_job, card_intake.CARD_INTAKE_JOB_SQL),
    "recover_rejected_lines": (card_recovery.recover_rejected_lines, card_recovery.RECOVER_REJECTED_LINES_SQL),
    "credit_limit_rollforward": (card_history.credit_limit_rollforward, card_history.CREDIT_LIMIT_ROLLFORWARD_SQL),
    "add_issue_day": (issue_log.add_issue_day, issue_log.ADD_ISSUE_DAY_SQL),
    "similar_holder_names": (holders.similar_holder_names, holders.SIMILAR_HOLDER_NAMES_SQL),
    "stream_load_card_files": (streams.stream_load_card_files, card_files.LOAD_CARD_FILES_SQL),
    "stream_card_extremes_by_year": (streams.stream_card_extremes_by_year, reports.MIN_MAX_CARD_BY_YEAR_SQL),
    "stream_limit_median_mode": (streams.stream_limit_median_mode, reports.LIMIT_MEDIAN_MODE_SQL),
}

ORDERED = {"max_card_before_year", "issued_card_extremes_by_year", "max_card_before_year_from_files"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("card_records", "card_file_lines", "issued_cards"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, duck, name):
    query, sql = CASES[name]
    got = [tuple(_norm(x) for x in r) for r in query(spark, folder).collect()]
    want = [tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)


def test_active_cards_stay_near_the_exact_numbers(spark, folder, duck):
    got = {r[:2]: r[2:] for r in map(tuple, activity.active_cards_by_issuer(spark, folder).collect())}
    want = {r[:2]: r[2:] for r in duck.execute(activity.ACTIVE_CARDS_BY_ISSUER_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= max(1, 0.05 * w) and (w or not g) for k in want for g, w in zip(got[k], want[k]))
