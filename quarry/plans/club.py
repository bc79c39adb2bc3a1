"""Sports-club reports over ``facilities``, ``members`` and ``bookings``.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
``facilities`` is a small fixed dimension; ``bookings`` is the fact table and
is aggregated (or filtered) before any join, so shuffles carry reduced rows.
Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import WEEKDAY_NAMES
from quarry.operators.lineage import chain_ends
from quarry.operators.wrangle import natural_join, rows_at_max, threshold_label
from quarry.sources.tables import Tables

GUEST_ID = 0


def booking_cost(slots="slots", memid="memid", guestcost="guestcost",
                 membercost="membercost"):
    """Slots times the guest rate for the shared guest member, else the member rate."""
    return F.when(F.col(memid) == GUEST_ID, F.col(slots) * F.col(guestcost)) \
            .otherwise(F.col(slots) * F.col(membercost))


def member_label():
    return F.concat(F.col("firstname"), F.lit(","), F.col("surname"))


# --- simple facility filters --------------------------------------------------

def facilities_with_member_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities that charge members a fee (null fee is not a fee)."""
    f = Tables(spark, tables_dir).facilities
    return f.filter(F.col("membercost") > 0).select("facid", "name")


FACILITIES_WITH_MEMBER_FEE_SQL = "SELECT facid, name FROM facilities WHERE membercost > 0"


def free_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities free for members, each row carrying how many there are."""
    f = Tables(spark, tables_dir).facilities.filter(F.col("membercost") == 0)
    n = f.select(F.count(F.lit(1))).scalar()
    return f.select("facid", "name", n.alias("free_count"))


FREE_FACILITIES_SQL = """
SELECT facid, name, count(*) OVER () AS free_count
FROM facilities WHERE membercost = 0
"""


def cheap_member_fee_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member fee positive and under a fifth of monthly maintenance."""
    f = Tables(spark, tables_dir).facilities
    return (f.filter((F.col("membercost") > 0)
                     & (F.col("membercost") < F.lit(0.2) * F.col("monthlymaintenance")))
             .select("facid", "name", "membercost", "monthlymaintenance"))


CHEAP_MEMBER_FEE_FACILITIES_SQL = """
SELECT facid, name, membercost, monthlymaintenance FROM facilities
WHERE membercost > 0 AND membercost < 0.2 * monthlymaintenance
"""


def facilities_by_ids(spark: SparkSession, tables_dir: str, ids=(1, 5)) -> DataFrame:
    """All columns of the facilities whose id is in ``ids``."""
    return Tables(spark, tables_dir).facilities.filter(F.col("facid").isin(list(ids)))


FACILITIES_BY_IDS_SQL = "SELECT * FROM facilities WHERE facid IN (1, 5)"


def facility_cost_label(spark: SparkSession, tables_dir: str, threshold: float = 100) -> DataFrame:
    """'expensive' when monthly maintenance exceeds the threshold, else 'cheap'."""
    f = Tables(spark, tables_dir).facilities
    return f.select("facid", "name", "monthlymaintenance",
                    threshold_label("monthlymaintenance", threshold, "expensive", "cheap")
                    .alias("rating"))


FACILITY_COST_LABEL_SQL = """
SELECT facid, name, monthlymaintenance,
       CASE WHEN monthlymaintenance > 100 THEN 'expensive' ELSE 'cheap' END AS rating
FROM facilities
"""


def latest_members(spark: SparkSession, tables_dir: str, order_col: str = "joindate") -> DataFrame:
    """Members whose ``order_col`` equals its maximum, every tie kept."""
    m = Tables(spark, tables_dir).members
    return rows_at_max(m, order_col).select("memid", "firstname", "surname", "joindate")


LATEST_MEMBERS_SQL = """
SELECT memid, firstname, surname, joindate FROM members
WHERE joindate = (SELECT max(joindate) FROM members)
"""


# --- joins -------------------------------------------------------------------

def court_bookers(spark: SparkSession, tables_dir: str, court_word: str = "tennis") -> DataFrame:
    """Distinct (member, court) pairs for bookings of courts named like ``court_word``.

    Bookings are reduced to distinct (memid, facid) on the map side before the
    joins, so a hot member (the guest) costs one row per court, not one per
    booking.
    """
    t = Tables(spark, tables_dir)
    courts = t.facilities.filter(F.col("name").ilike(f"%{court_word}%")) \
                         .select("facid", F.col("name").alias("court"))
    pairs = t.bookings.select("memid", "facid").join(courts.select("facid"), "facid", "left_semi") \
                      .distinct()
    names = t.members.select("memid", member_label().alias("member"))
    return (pairs.join(names, "memid").join(courts, "facid")
                 .select("member", "court").distinct()
                 .orderBy("member", "court"))


COURT_BOOKERS_SQL = """
SELECT DISTINCT m.firstname || ',' || m.surname AS member, f.name AS court
FROM bookings b JOIN members m ON b.memid = m.memid JOIN facilities f ON b.facid = f.facid
WHERE lower(f.name) LIKE '%tennis%'
ORDER BY member, court
"""


def _day_bounds(day):
    start = dt.datetime.combine(dt.date.fromisoformat(str(day)), dt.time())
    return start, start + dt.timedelta(days=1)


def day_booking_costs(spark: SparkSession, tables_dir: str, day: str = "2025-09-14",
                      min_cost: float = 30) -> DataFrame:
    """One day's bookings costing more than ``min_cost``, most expensive first.

    The day is a half-open timestamp range, which reaches the Parquet scan as
    pushed filters; only that day's rows take part in the joins.
    """
    t = Tables(spark, tables_dir)
    start, end = _day_bounds(day)
    b = t.bookings.filter((F.col("starttime") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("starttime") < F.lit(end).cast("timestamp_ntz")))
    joined = b.join(t.members.select("memid", "firstname", "surname"), "memid") \
              .join(t.facilities.select("facid", F.col("name").alias("facility"),
                                        "membercost", "guestcost"), "facid")
    return (joined.select("bookid", member_label().alias("member"), "facility",
                          booking_cost().alias("cost"))
                  .filter(F.col("cost") > min_cost)
                  .orderBy(F.col("cost").desc(), F.col("bookid")))


DAY_BOOKING_COSTS_SQL = """
SELECT b.bookid, m.firstname || ',' || m.surname AS member, f.name AS facility,
       CASE WHEN b.memid = 0 THEN b.slots * f.guestcost ELSE b.slots * f.membercost END AS cost
FROM bookings b JOIN members m ON b.memid = m.memid JOIN facilities f ON b.facid = f.facid
WHERE b.starttime >= TIMESTAMP '2025-09-14 00:00:00' AND b.starttime < TIMESTAMP '2025-09-15 00:00:00'
  AND (CASE WHEN b.memid = 0 THEN b.slots * f.guestcost ELSE b.slots * f.membercost END) > 30
ORDER BY cost DESC, bookid
"""


def day_booking_costs_subquery(spark: SparkSession, tables_dir: str, day: str = "2025-09-14",
                               min_cost: float = 30) -> DataFrame:
    """The same report through a derived table with the day filter in the join
    condition, written in Spark SQL over DataFrame parameters."""
    t = Tables(spark, tables_dir)
    start, end = _day_bounds(day)
    return spark.sql(
        """
        SELECT bookid, member, facility, cost FROM (
            SELECT b.bookid,
                   concat(m.firstname, ',', m.surname) AS member,
                   f.name AS facility,
                   CASE WHEN b.memid = 0 THEN b.slots * f.guestcost
                        ELSE b.slots * f.membercost END AS cost
            FROM {bookings} b
            JOIN {members} m
              ON b.memid = m.memid
             AND b.starttime >= CAST(:start AS TIMESTAMP_NTZ)
             AND b.starttime < CAST(:end AS TIMESTAMP_NTZ)
            JOIN {facilities} f ON b.facid = f.facid
        ) AS day_costs
        WHERE cost > :min_cost
        ORDER BY cost DESC, bookid
        """,
        args={"start": start.isoformat(sep=" "), "end": end.isoformat(sep=" "),
              "min_cost": float(min_cost)},
        bookings=t.bookings, members=t.members, facilities=t.facilities)


DAY_BOOKING_COSTS_SUBQUERY_SQL = DAY_BOOKING_COSTS_SQL


def facility_revenue(spark: SparkSession, tables_dir: str, threshold: float = 1000) -> DataFrame:
    """Revenue per booked facility, kept when below ``threshold``, ascending.

    Slots are summed per (facility, guest or member) first -- a map-side
    partial aggregate over at most two rows per facility -- and only then
    joined with the facility rates.
    """
    t = Tables(spark, tables_dir)
    slots = (t.bookings.groupBy("facid", (F.col("memid") == GUEST_ID).alias("is_guest"))
                       .agg(F.sum("slots").alias("slots")))
    priced = slots.join(t.facilities.select("facid", "name", "membercost", "guestcost"), "facid")
    rate = F.when(F.col("is_guest"), F.col("guestcost")).otherwise(F.col("membercost"))
    return (priced.groupBy("facid", "name").agg(F.sum(F.col("slots") * rate).alias("revenue"))
                  .filter(F.col("revenue") < threshold)
                  .orderBy("revenue", "facid"))


FACILITY_REVENUE_SQL = """
SELECT f.facid, f.name,
       sum(CASE WHEN b.memid = 0 THEN b.slots * f.guestcost ELSE b.slots * f.membercost END) AS revenue
FROM facilities f, bookings b WHERE f.facid = b.facid
GROUP BY f.facid, f.name HAVING revenue < 1000
ORDER BY revenue, facid
"""


def bookings_natural_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings joined to facilities on every shared column name."""
    t = Tables(spark, tables_dir)
    return natural_join(t.bookings, t.facilities).select(
        "facid", "bookid", "memid", "starttime", "slots", "name", "membercost",
        "guestcost", "initialoutlay", "monthlymaintenance")


BOOKINGS_NATURAL_JOIN_SQL = """
SELECT facid, bookid, memid, starttime, slots, name, membercost, guestcost,
       initialoutlay, monthlymaintenance
FROM bookings NATURAL JOIN facilities
"""


# --- member and usage reports ---------------------------------------------------------

def recommender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members who recommended others, with how many members named them.

    Recommendations are counted per recommender id with a map-side partial
    aggregate, then joined to the recommender's name; ids that do not exist
    as members are left out.
    """
    m = Tables(spark, tables_dir).members
    counts = m.filter(F.col("recommendedby").isNotNull()) \
              .groupBy(F.col("recommendedby").alias("memid")) \
              .agg(F.count(F.lit(1)).alias("recommended"))
    return counts.join(m.select("memid", "firstname", "surname"), "memid") \
                 .select("memid", "firstname", "surname", "recommended")


RECOMMENDER_COUNTS_SQL = """
SELECT r.memid, r.firstname, r.surname, count(*) AS recommended
FROM members m JOIN members r ON r.memid = m.recommendedby
GROUP BY r.memid, r.firstname, r.surname
"""


def facility_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots booked per facility and calendar month, guests and members apart."""
    t = Tables(spark, tables_dir)
    b = t.bookings.select("facid", F.trunc("starttime", "month").alias("month"),
                          (F.col("memid") == GUEST_ID).alias("is_guest"), "slots")
    sums = b.groupBy("facid", "month").agg(
        F.sum(F.when(F.col("is_guest"), F.col("slots")).otherwise(0)).cast("bigint").alias("guest_slots"),
        F.sum(F.when(~F.col("is_guest"), F.col("slots")).otherwise(0)).cast("bigint").alias("member_slots"))
    return sums.join(t.facilities.select("facid", "name"), "facid") \
               .select("facid", "name", "month", "member_slots", "guest_slots")


FACILITY_MONTHLY_USAGE_SQL = """
SELECT b.facid, f.name, CAST(date_trunc('month', b.starttime) AS DATE) AS month,
       sum(CASE WHEN b.memid <> 0 THEN b.slots ELSE 0 END)::BIGINT AS member_slots,
       sum(CASE WHEN b.memid = 0 THEN b.slots ELSE 0 END)::BIGINT AS guest_slots
FROM bookings b JOIN facilities f ON f.facid = b.facid
GROUP BY b.facid, f.name, month
"""


def member_referral_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many recommendations lead from each member back to one whom nobody
    recommended, and who that is."""
    return chain_ends(Tables(spark, tables_dir).members, "memid", "recommendedby")


MEMBER_REFERRAL_DEPTH_SQL = """
WITH RECURSIVE chain AS (
  SELECT memid, 0 AS depth, memid AS root FROM members WHERE recommendedby IS NULL
  UNION ALL
  SELECT m.memid, c.depth + 1, c.root FROM members m JOIN chain c ON m.recommendedby = c.memid)
SELECT m.memid, c.depth, c.root FROM members m LEFT JOIN chain c USING (memid)
"""


def booking_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings of each facility by weekday and the hour they start in."""
    t = Tables(spark, tables_dir)
    booked = t.bookings.select("bookid", "facid", "starttime").dropDuplicates(["bookid"])
    weekday = F.weekday("starttime")
    counts = booked.groupBy("facid", F.hour("starttime").alias("hour")).agg(
        *[F.count_if(weekday == k).alias(day) for k, day in enumerate(WEEKDAY_NAMES)])
    hours = t.facilities.select("facid", "name", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return hours.join(counts, ["facid", "hour"], "left").select(
        "facid", "name", "hour", *[F.coalesce(day, F.lit(0)).alias(day) for day in WEEKDAY_NAMES])


BOOKING_WEEKDAY_HOUR_SQL = f"""
WITH b AS (SELECT DISTINCT ON (bookid) facid, hour(starttime) AS hour, dayname(starttime) AS weekday FROM bookings)
SELECT f.facid, f.name, h.hour::INT AS hour,
       {", ".join(f"count(*) FILTER (weekday = '{day}') AS {day}" for day in WEEKDAY_NAMES)}
FROM facilities f CROSS JOIN range(24) h(hour) LEFT JOIN b ON b.facid = f.facid AND b.hour = h.hour
GROUP BY f.facid, f.name, h.hour
"""
