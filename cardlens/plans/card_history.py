"""Cards over time: versions of each card, cards in force by month, and agreement with the issue log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import utc_date
from cardlens.operators.dedupe import latest_per_key
from cardlens.plans.reports import CARD_MASTER_UPSERT_SQL
from cardlens.schema import CARD_COLUMNS
from cardlens.sources.card_records import read_card_records, read_issued_cards

_VALUES = [c for c in CARD_COLUMNS if c != "card_number"]


def card_versions(records: DataFrame) -> DataFrame:
    """One row per version of each card: the ten card columns, valid_from and valid_to (NULL for the last).

    A version is an unbroken run, by `received_at`, of records with equal
    values.  Records of one card received at the same time count as one, the
    one that the card master would keep.  Rows without a card number are left
    out.
    """
    at_once = records.where(F.col("card_number").isNotNull()).groupBy("card_number", "received_at")
    received = at_once.agg(F.max(F.struct(*_VALUES)).alias("card"))
    by_time = Window.partitionBy("card_number").orderBy("received_at")
    changes = received.withColumn("before", F.lag("card").over(by_time)).where(~F.col("card").eqNullSafe(F.col("before")))
    return changes.select(
        "card_number",
        *[F.col(f"card.{c}").alias(c) for c in _VALUES],
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_time).alias("valid_to"),
    )


def card_master_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each card in the received records, with the period in which it held."""
    return card_versions(read_card_records(spark, folder))


CARD_MASTER_HISTORY_SQL = f"""
WITH received AS (
  SELECT * FROM card_records WHERE card_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY card_number, received_at
                             ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _VALUES)}) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _VALUES)} AS changed
  FROM received WINDOW w AS (PARTITION BY card_number ORDER BY received_at))
SELECT {", ".join(CARD_COLUMNS)}, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY card_number ORDER BY received_at) AS valid_to
FROM marked WHERE changed
"""


#: What can move a bank's total limit, and whether it raises it.
_MOVES = {"added": 1, "raised": 1, "lowered": -1, "moved_in": 1, "moved_out": -1}


def limit_rollforward(versions: DataFrame) -> DataFrame:
    """issuer, month, opening, the sums of each kind of move, and closing, from the versions of `card_versions`.

    A card's first version adds its limit to its issuer; a later one raises or
    lowers it, or moves the card from one issuer to another.  Months are those
    in which a version of the issuer begins or ends, in UTC.  A NULL limit
    counts as 0 and NULL is an issuer like any other.  Moves are summed inside
    each task, so the running total of an issuer covers one row per month.
    """
    now = F.struct("issuer", F.coalesce(F.col("credit_limit"), F.lit(0)).cast("long").alias("limit")).alias("now")
    by_time = Window.partitionBy("card_number").orderBy("valid_from")
    steps = versions.select("card_number", "valid_from", now).withColumn("before", F.lag("now").over(by_time))

    def entry(issuer: str, move: str, amount: Column) -> Column:
        return F.struct(F.col(issuer).alias("issuer"), *[(amount if m == move else F.lit(0).cast("long")).alias(m) for m in _MOVES])

    change = F.col("now.limit") - F.col("before.limit")
    moves = (
        F.when(F.col("before").isNull(), F.array(entry("now.issuer", "added", F.col("now.limit"))))
        .when(
            ~F.col("now.issuer").eqNullSafe(F.col("before.issuer")),
            F.array(
                entry("before.issuer", "moved_out", F.col("before.limit")),
                entry("now.issuer", "moved_in", F.col("now.limit")),
            ),
        )
        .when(change < 0, F.array(entry("now.issuer", "lowered", -change)))
        .otherwise(F.array(entry("now.issuer", "raised", change)))
    )
    month = F.trunc(utc_date("valid_from"), "month").alias("month")
    monthly = steps.select(month, F.inline(moves)).groupBy("issuer", "month").agg(*[F.sum(m).alias(m) for m in _MOVES])
    net = sum(F.col(m) * sign for m, sign in _MOVES.items())
    closing = F.sum(net).over(Window.partitionBy("issuer").orderBy("month"))
    return monthly.select("issuer", "month", (closing - net).alias("opening"), *_MOVES, closing.alias("closing"))


def credit_limit_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """How each bank's total credit limit moved from month to month."""
    return limit_rollforward(card_versions(read_card_records(spark, folder)))


CREDIT_LIMIT_ROLLFORWARD_SQL = f"""
WITH versions AS (SELECT *, coalesce(credit_limit, 0) AS l FROM ({CARD_MASTER_HISTORY_SQL})),
steps AS (
  SELECT date_trunc('month', CAST(valid_from AT TIME ZONE 'UTC' AS DATE)) AS month, issuer, l, lag(issuer) OVER w AS old_issuer,
         lag(l) OVER w AS old, row_number() OVER w = 1 AS is_first
  FROM versions WINDOW w AS (PARTITION BY card_number ORDER BY valid_from)),
moves AS (
  SELECT issuer, month, CASE WHEN is_first THEN l ELSE 0 END AS added,
         CASE WHEN NOT is_first AND issuer IS NOT DISTINCT FROM old_issuer THEN greatest(l - old, 0) ELSE 0 END AS raised,
         CASE WHEN NOT is_first AND issuer IS NOT DISTINCT FROM old_issuer THEN greatest(old - l, 0) ELSE 0 END AS lowered,
         CASE WHEN NOT is_first AND issuer IS DISTINCT FROM old_issuer THEN l ELSE 0 END AS moved_in, 0 AS moved_out
  FROM steps
  UNION ALL
  SELECT old_issuer, month, 0, 0, 0, 0, old FROM steps WHERE NOT is_first AND issuer IS DISTINCT FROM old_issuer),
monthly AS (
  SELECT issuer, CAST(month AS DATE) AS month, {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _MOVES)}
  FROM moves GROUP BY ALL),
closed AS (
  SELECT *, CAST(sum(added + raised + moved_in - lowered - moved_out) OVER (PARTITION BY issuer ORDER BY month) AS BIGINT) AS closing
  FROM monthly)
SELECT issuer, month, coalesce(lag(closing) OVER (PARTITION BY issuer ORDER BY month), 0) AS opening,
       {", ".join(_MOVES)}, closing
FROM closed
"""


def _month_start_from(date: Column) -> Column:
    """The first day of a month that is `date` or follows it."""
    return F.when(F.dayofmonth(date) == 1, date).otherwise(F.add_months(F.trunc(date, "month"), 1))


def in_force_by_month(cards: DataFrame) -> DataFrame:
    """month, cards and total_limit: cards in force on the first day of each month that has any.

    `cards` holds each card once.  A card is in force from its issue date up
    to the day before its expiry date.  Each card adds one entry where it
    starts and takes one back where it ends, so the shuffle carries months,
    and the running sum runs over as many rows as the calendar has months.
    """
    limit = F.coalesce(F.col("credit_limit"), F.lit(0)).cast("long")
    entry = lambda date, sign: F.struct(
        _month_start_from(F.col(date)).alias("month"), F.lit(sign).alias("cards"), (limit * sign).alias("total_limit")
    )
    valid = cards.where(F.col("issue_date") < F.col("expiry_date"))
    changes = valid.select(F.inline(F.array(entry("issue_date", 1), entry("expiry_date", -1))))
    monthly = changes.groupBy("month").agg(F.sum("cards").alias("cards"), F.sum("total_limit").alias("total_limit"))
    by_month = Window.orderBy("month")
    running = monthly.select(
        "month",
        F.lead("month").over(by_month).alias("next"),
        F.sum("cards").over(by_month).alias("cards"),
        F.sum("total_limit").over(by_month).alias("total_limit"),
    ).where(F.col("cards") > 0)
    months = F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month"))
    return running.select(F.explode(months).alias("month"), "cards", "total_limit")


def cards_in_force_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cards in force, and their total credit limit, at the start of each month, by their latest records."""
    columns = [*CARD_COLUMNS, "received_at"]
    return in_force_by_month(latest_per_key(read_card_records(spark, folder), columns=columns))


CARDS_IN_FORCE_BY_MONTH_SQL = f"""
WITH cards AS (SELECT * FROM ({CARD_MASTER_UPSERT_SQL}) WHERE issue_date < expiry_date),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(issue_date)), max(expiry_date), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM cards)
SELECT month, count(*) AS cards, CAST(sum(coalesce(credit_limit, 0)) AS BIGINT) AS total_limit
FROM months JOIN cards ON issue_date <= month AND month < expiry_date GROUP BY month
"""


def reconciled_cards(issued: DataFrame, records: DataFrame) -> DataFrame:
    """card_number, in_log, in_records and months_agree for every card of either table.

    months_agree tells whether the log and the records share an issue month;
    it is NULL where one side lacks the card or its issue date.  Both tables
    are stacked and grouped, so no card's rows are paired with each other.
    """
    month = F.trunc("issue_date", "month").alias("month")
    side = lambda df, logged: df.where(F.col("card_number").isNotNull()).select(
        "card_number", month, F.lit(logged).alias("in_log"), F.lit(not logged).alias("in_records")
    )
    either = [F.bool_or(c).alias(c) for c in ("in_log", "in_records")]
    monthly = side(issued, True).unionByName(side(records, False)).groupBy("card_number", "month").agg(*either)
    dated = F.col("month").isNotNull()
    cards = monthly.groupBy("card_number").agg(
        *either,
        F.bool_or(dated & F.col("in_records")).alias("dated"),
        F.bool_or(dated & F.col("in_records") & F.col("in_log")).alias("shared"),
    )
    comparable = F.col("in_log") & F.col("in_records") & F.col("dated")
    return cards.select("card_number", "in_log", "in_records", F.when(comparable, F.col("shared")).alias("months_agree"))


def reconcile_issue_log(spark: SparkSession, folder: str) -> DataFrame:
    """The issue log held against the received card records, card by card."""
    return reconciled_cards(read_issued_cards(spark, folder), read_card_records(spark, folder))


RECONCILE_ISSUE_LOG_SQL = """
WITH l AS (SELECT card_number, list(DISTINCT date_trunc('month', issue_date)) AS months
           FROM issued_cards WHERE card_number IS NOT NULL GROUP BY 1),
r AS (SELECT card_number, list(DISTINCT date_trunc('month', issue_date)) FILTER (WHERE issue_date IS NOT NULL) AS months
      FROM card_records WHERE card_number IS NOT NULL GROUP BY 1)
SELECT card_number, l.card_number IS NOT NULL AS in_log, r.card_number IS NOT NULL AS in_records,
       CASE WHEN l.card_number IS NOT NULL AND len(r.months) > 0 THEN list_has_any(l.months, r.months) END AS months_agree
FROM l FULL JOIN r USING (card_number)
"""
