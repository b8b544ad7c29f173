"""Recovery, sharing, limits over time, issue days, holder names and activity on small tables made up for the test."""

import datetime as dt
import hashlib
import hmac
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlens.plans.activity import active_cards, add_activity
from cardlens.plans.card_history import card_versions, limit_rollforward, reconciled_cards
from cardlens.plans.card_intake import take_in_card_files
from cardlens.plans.card_recovery import BLOCKED_SCHEMA, RECOVERED_SCHEMA, recover_lines
from cardlens.plans.holders import holder_names, one_character_apart
from cardlens.plans.issue_log import with_issue_day
from cardlens.plans.reports import upsert_card_master
from cardlens.plans.sharing import keyed_token
from cardlens.schema import CARD_RECORDS_SCHEMA, CSV_HEADERS
from tests.conftest import rows
from tests.test_card_intake import delivery

D = dt.date
UTC = dt.timezone.utc


def at(*when):
    return dt.datetime(*when, tzinfo=UTC)


def record(number, received_at, issuer="Bank", limit=1, holder="Ann"):
    return (number, issuer, "Visa", holder, 1, None, None, 2, 3, limit, "f", received_at)


def test_certain_repairs_load_and_a_second_run_adds_nothing(spark, scratch):
    card = "{},Bank,Visa,Ann,1,{},{},3,4,{}"
    texts = [
        card.format(1, "1/2020", "2024-12", "2500.00"),  # repaired
        card.format(2, "13/2020", "2024-12", "2500.00"),  # no such month
        card.format(3, "01/2020", "12/2024", "2500.50"),  # not a whole limit
        card.format(4, "01/2020", "12/2024", "5"),  # loads at once
        "5",
    ]
    first = delivery(spark, "a.csv", ",".join(CSV_HEADERS), *texts)
    lines = first.unionByName(delivery(spark, "b.csv", "Credit Limit,Card Number", "7.0,8")).unionByName(delivery(spark, "c.csv", "Level", "9"))
    recovered = [("a.csv", 2, 1, "Bank", "Visa", "Ann", 1, D(2020, 1, 1), D(2024, 12, 1), 3, 4, 2500)]
    log = recover_lines(spark, first, scratch)
    assert rows(log.read("recovered", RECOVERED_SCHEMA)) == recovered
    blocked = [("a.csv", 3, texts[1], "value"), ("a.csv", 4, texts[2], "value"), ("a.csv", 6, "5", "field_count")]
    assert sorted(rows(log.read("blocked", BLOCKED_SCHEMA, latest_only=True))) == blocked
    for _ in range(2):
        log = recover_lines(spark, lines, scratch)
        found = sorted(rows(log.read("recovered", RECOVERED_SCHEMA)))
        assert found == recovered + [("b.csv", 2, 8, *[None] * 8, 7)]
        assert sorted(rows(log.read("blocked", BLOCKED_SCHEMA, latest_only=True))) == blocked + [("c.csv", 2, "9", "header")]


def test_limits_roll_forward_from_month_to_month(spark):
    received = [
        record(1, at(2024, 1, 31, 23), "A", 100),
        record(1, at(2024, 3, 1), "A", 150),
        record(1, at(2024, 3, 2), "B", None),
        record(1, at(2024, 5, 1), "B", 30),
        record(2, at(2024, 3, 5), "A", 50),
        record(2, at(2024, 3, 6), "A", 20),
        record(3, at(2024, 2, 1), None, 7),
        record(3, at(2024, 2, 1), None, 7),
    ]
    found = limit_rollforward(card_versions(spark.createDataFrame(received, CARD_RECORDS_SCHEMA)))
    assert sorted(rows(found), key=lambda r: (r[0] or "", r[1])) == [
        (None, D(2024, 2, 1), 0, 7, 0, 0, 0, 0, 7),
        ("A", D(2024, 1, 1), 0, 100, 0, 0, 0, 0, 100),
        ("A", D(2024, 3, 1), 100, 50, 50, 30, 0, 150, 20),
        ("B", D(2024, 3, 1), 0, 0, 0, 0, 0, 0, 0),
        ("B", D(2024, 5, 1), 0, 0, 30, 0, 0, 0, 30),
    ]


def test_issue_day_is_the_latest_one_up_to_the_day_of_arrival(spark):
    received = [record(1, at(2024, 1, 2, 23, 59)), record(1, at(2024, 1, 1)), record(1, at(2024, 1, 1)), record(2, at(2024, 1, 1)), record(None, at(2024, 1, 1))]
    issued = [(D(2024, 1, 2), 1), (D(2024, 1, 2), 1), (D(2023, 5, 5), 1), (D(2024, 1, 3), 1), (D(2024, 1, 2), 2)]
    table = spark.createDataFrame(received, CARD_RECORDS_SCHEMA)
    found = with_issue_day(table, spark.createDataFrame(issued, "issue_date date, card_number long"))
    assert found.columns == [*table.columns, "issued_on"]
    days = [(r.card_number, r.issued_on) for r in found.collect()]
    assert sorted(days, key=str) == sorted([(1, D(2024, 1, 2)), (1, D(2023, 5, 5)), (1, D(2023, 5, 5)), (2, None), (None, None)], key=str)


def test_tokens_are_keyed_hashes_and_plans_hide_the_key(spark, capsys):
    key = b"a key made up for this test"
    table = spark.createDataFrame([(4111,), (None,)], "card_number long")
    tokens = table.select(keyed_token(spark, table.card_number, key).alias("token"))
    assert [r.token for r in tokens.collect()] == [hmac.new(key, b"4111", hashlib.sha256).hexdigest(), None]
    tokens.explain(True)
    plan = capsys.readouterr().out.lower()
    inner = bytes(b ^ 0x36 for b in key)
    assert "sha2" in plan and key.decode() not in plan and inner.hex() not in plan and str(inner).lower() not in plan
    with pytest.raises(ValueError):
        keyed_token(spark, table.card_number, b"short")


def differ_by_one(a, b):
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 and not ((at[0] == 0 or a[at[0] - 1] == " ") and a[at[0] + 1 : at[0] + 2] == ".")
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@settings(max_examples=15, deadline=None)
@given(st.sets(st.text("ab. é𝒳", min_size=1, max_size=5).map(lambda t: " ".join(t.split())).filter(bool), max_size=60))
def test_name_pairs_equal_those_of_all_comparisons(spark, names):
    found = one_character_apart(spark.createDataFrame([(n, 1) for n in names], "name string, cards long"))
    assert sorted(r[:2] for r in rows(found)) == [p for p in combinations(sorted(names), 2) if differ_by_one(*p)]


def test_long_names_meet_wherever_they_differ(spark):
    # Names made up for the test: one with a character replaced, inserted or left out at every place, and one far from it.
    name = "anna b. lee-smith"
    changed = {name[:i] + c + name[j:] for i in range(len(name) + 1) for j in (i, i + 1) for c in ("", "n", "é")}
    names = {*changed, name, "x" * 500, "x" * 499, "bob", ". lee", "b. lee", "c. lee"}
    found = one_character_apart(spark.createDataFrame([(n, len(n)) for n in names], "name string, cards long"))
    assert sorted(rows(found)) == [(a, b, len(a), len(b)) for a, b in combinations(sorted(names), 2) if differ_by_one(a, b)]


def test_names_are_compared_after_a_single_exchange(spark):
    found = one_character_apart(spark.createDataFrame([("ann", 1)], "name string, cards long"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_names_ignore_case_and_spaces_and_count_cards_once(spark):
    holders = [(1, " Ana  Silva"), (1, "ANA SILVA"), (2, "ana silva"), (None, "ana silva"), (None, "Zoë"), (3, "  "), (4, None)]
    assert sorted(rows(holder_names(spark.createDataFrame(holders, "card_number long, holder string")))) == [("ana silva", 2), ("zoë", 0)]


def test_activity_adds_up_over_batches_in_any_order(spark, scratch):
    month = lambda year, m: at(year, m, 28)
    january = [record(n, month(2024, 1)) for n in range(5000)]
    december = [record(n, month(2024, 12)) for n in range(2500, 7500)]
    later = [record(1, month(2025, 1)), record(None, month(2026, 1), None)]
    for i, batch in enumerate([later, december, january, january[:10]]):
        add_activity(spark, scratch, spark.createDataFrame(batch, CARD_RECORDS_SCHEMA), i)
    add_activity(spark, scratch, spark.createDataFrame([record(9, month(2030, 1))], CARD_RECORDS_SCHEMA), 3)  # already added
    found = {r[:2]: r[2:] for r in rows(active_cards(spark, scratch))}
    exact = {("Bank", D(2024, 1, 1)): (5000, 5000), ("Bank", D(2024, 12, 1)): (5000, 7500), ("Bank", D(2025, 1, 1)): (1, 5001), (None, D(2026, 1, 1)): (0, 0)}
    assert found.keys() == exact.keys()
    assert all(f == pytest.approx(e, rel=0.05) for k in exact for f, e in zip(found[k], exact[k]))


def test_taken_in_files_replace_older_records_only(spark, scratch):
    cards = [record(1, at(2023, 1, 1), "Old", 5), record(2, at(2025, 1, 1), "New", 6)]
    upsert_card_master(spark, f"{scratch}/master", spark.createDataFrame(cards, CARD_RECORDS_SCHEMA))
    texts = [f"{n},Late,Visa,Ann,1,01/2020,01/2024,3,4,9" for n in (1, 2, 3)]
    master = take_in_card_files(spark, delivery(spark, "a.csv", ",".join(CSV_HEADERS), *texts), f"{scratch}/master", f"{scratch}/load")
    assert sorted((r.card_number, r.issuer, r.credit_limit) for r in master.collect()) == [(1, "Late", 9), (2, "New", 6), (3, "Late", 9)]


def test_issue_log_and_records_are_reconciled_card_by_card(spark):
    table = lambda *cards: spark.createDataFrame(cards, "card_number long, issue_date date")
    issued = table((1, D(2020, 1, 9)), (1, D(2020, 1, 9)), (2, D(2020, 2, 9)), (3, D(2020, 1, 1)), (4, D(2020, 1, 1)))
    records = table((1, D(2020, 1, 1)), (2, D(2020, 3, 1)), (4, None), (5, D(2020, 1, 1)), (None, D(2020, 1, 1)))
    assert sorted(rows(reconciled_cards(issued, records))) == [
        (1, True, True, True), (2, True, True, False), (3, True, False, None), (4, True, True, None), (5, False, True, None),
    ]
