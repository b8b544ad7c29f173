"""Physical plan checks: JVM-only evaluation, pushdown and pruning."""

import pytest

from cardlens.plans import cards, issue_log, reports

PLAIN_QUERIES = [
    cards.canonical_cards,
    cards.sql_projection,
    cards.filter_chained,
    cards.card_label,
    cards.parse_month,
    cards.validity_days,
    cards.describe_cards,
    cards.dedupe_card_records,
    reports.limit_median_mode_by_issuer,
    reports.approx_validity_percentiles_by_year,
    reports.max_card_before_year,
    reports.min_max_card_by_year,
    reports.lowest_card_per_year,
    reports.highest_card_per_year,
    reports.issuer_name_variants,
    issue_log.issued_card_extremes_by_year,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("query", PLAIN_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, folder, query):
    plan = plan_text(query(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("query", [reports.max_card_before_year, reports.max_card_in_year], ids=lambda q: q.__name__)
def test_year_bounds_reach_the_scan(spark, folder, query):
    plan = plan_text(query(spark, folder))
    assert "PushedFilters: [IsNotNull(issue_date), LessThan(issue_date," in plan or (
        "GreaterThanOrEqual(issue_date," in plan and "LessThan(issue_date," in plan
    )


@pytest.mark.parametrize(
    "query,columns",
    [
        (cards.select_columns, {"issuer", "card_number"}),
        (cards.card_tenth, {"card_number"}),
        (reports.limit_median_mode, {"credit_limit"}),
        (reports.max_card_before_year, {"card_number", "issue_date"}),
    ],
    ids=lambda x: getattr(x, "__name__", "cols"),
)
def test_scan_reads_only_needed_columns(spark, folder, query, columns):
    plan = plan_text(query(spark, folder))
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    read = {field.split(":")[0] for field in schema.split(",")}
    assert read == columns


def test_first_record_keeps_one_row_per_group_before_the_shuffle(spark, folder):
    plan = plan_text(reports.lowest_card_per_issuer(spark, folder))
    assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan


def test_aggregates_combine_before_the_shuffle(spark, folder):
    plan = plan_text(reports.min_max_card_by_year(spark, folder))
    assert "partial_min" in plan and "partial_max" in plan and "partial_count" in plan
