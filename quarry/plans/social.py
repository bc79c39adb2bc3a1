"""Social-post reports over the message log ``tweet_feed`` and the
``sentiment_lexicon``: the post table, lexicon sentiment, daily friend and
profile moods, timelines and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import social as so
from quarry.session import scratch_path
from quarry.sources.archive import read_column_archive, write_column_archive
from quarry.sources.tables import Tables


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return so.unique_posts(Tables(spark, tables_dir).tweet_feed)


def posts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post with provenance, length, creation time and hashtags."""
    p = posts(spark, tables_dir)
    return p.select("id", "friend_of", "sent_by", "full_text",
                    F.length("full_text").cast("int").alias("text_length"),
                    so.created_time(F.col("date")).alias("created"), "likes", "retweet",
                    so.hashtag_list(F.col("hash_tag")).alias("hashtags"),
                    (F.col("sent_by") == F.col("friend_of")).alias("is_own"))


POSTS_SQL = """
WITH raw AS (SELECT feed_offset, payload FROM tweet_feed
             WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
parsed AS (
  SELECT feed_offset,
    CASE WHEN json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT') THEN json_extract(payload, '$.id')::BIGINT END AS id,
    json_extract_string(payload, '$.full_text') AS full_text,
    CASE WHEN json_type(payload, '$.len') IN ('UBIGINT', 'BIGINT') THEN json_extract(payload, '$.len')::INT END AS len,
    json_extract_string(payload, '$.in_reply_to_status_id') AS in_reply_to_status_id,
    json_extract_string(payload, '$.date') AS date,
    json_extract_string(payload, '$.source') AS source,
    CASE WHEN json_type(payload, '$.likes') IN ('UBIGINT', 'BIGINT') THEN json_extract(payload, '$.likes')::INT END AS likes,
    CASE WHEN json_type(payload, '$.retweet') IN ('UBIGINT', 'BIGINT') THEN json_extract(payload, '$.retweet')::INT END AS retweet,
    json_extract_string(payload, '$.sent_by') AS sent_by,
    json_extract_string(payload, '$.friend_of') AS friend_of,
    json_extract_string(payload, '$.hash_tag') AS hash_tag
  FROM raw),
posts AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, friend_of ORDER BY feed_offset) AS rn
  FROM parsed WHERE id IS NOT NULL) WHERE rn = 1)
"""

POSTS_TABLE_SQL = POSTS_SQL + """
SELECT id, friend_of, sent_by, full_text, length(full_text)::INT AS text_length,
       try_strptime(substr(date, 1, 19), '%Y-%m-%d %H:%M:%S') AS created, likes, retweet,
       coalesce(list_filter(string_split(hash_tag, ' '), lambda x: x <> ''), []) AS hashtags,
       sent_by = friend_of AS is_own
FROM posts
"""


def scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with lexicon scores and the day of posting."""
    t = Tables(spark, tables_dir)
    p = posts(spark, tables_dir).select("id", "friend_of", "sent_by", "date", "full_text")
    s = so.lexicon_scores(p, t.sentiment_lexicon, ["id", "friend_of"])
    return s.withColumn("day", so.post_day(F.col("date")))


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon matches, mean polarity and three-way class of every post."""
    return scored_posts(spark, tables_dir).select("id", "friend_of", "matched", "polarity",
                                                  "lex_sentiment")


LEXICON_SQL = POSTS_SQL + """,
tok AS (SELECT id, friend_of, unnest(regexp_extract_all(lower(full_text), '[\\p{L}\\p{N}]+')) AS term FROM posts),
hits AS (SELECT id, friend_of, count(*) AS m, avg(polarity) AS pol
         FROM tok JOIN sentiment_lexicon USING (term) GROUP BY id, friend_of),
scored AS (
  SELECT p.*, coalesce(h.m, 0)::INT AS matched,
         CASE WHEN p.full_text IS NOT NULL AND coalesce(h.m, 0) > 0 THEN h.pol END AS polarity
  FROM posts p LEFT JOIN hits h ON h.id = p.id AND h.friend_of IS NOT DISTINCT FROM p.friend_of),
lex AS (
  SELECT *, (CASE WHEN polarity IS NULL THEN 1 WHEN polarity < -0.5 THEN 0 WHEN polarity > 0.5 THEN 2 ELSE 1 END)::INT
              AS lex_sentiment,
         try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS day
  FROM scored)
"""

LEXICON_SENTIMENT_SQL = LEXICON_SQL + "SELECT id, friend_of, matched, polarity, lex_sentiment FROM lex"


def _with_flags(s: DataFrame) -> DataFrame:
    scored = F.col("polarity").isNotNull()
    return s.select("*", *so.class_flags(F.col("lex_sentiment"), scored, "lex_"))


def friend_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile, day and friend: post count, flag sums and mean lexicon class."""
    s = _with_flags(scored_posts(spark, tables_dir)).filter(
        F.col("day").isNotNull() & F.col("sent_by").isNotNull() & F.col("friend_of").isNotNull()
        & (F.col("sent_by") != F.col("friend_of")))
    return s.groupBy(F.col("day").alias("date"), F.col("friend_of").alias("profilename"),
                     F.col("sent_by").alias("friendname")).agg(
        F.count(F.lit(1)).alias("total"), F.sum("lex_psentiment").cast("bigint").alias("lex_positive"),
        F.sum("lex_ngsentiment").cast("bigint").alias("lex_negative"),
        F.sum("lex_nsentiment").cast("bigint").alias("lex_neutral"),
        F.avg("lex_sentiment").alias("lex_avg"))


FRIEND_DAILY_SQL = LEXICON_SQL + """,
friend AS (
  SELECT day AS date, friend_of AS profilename, sent_by AS friendname, count(*) AS total,
         count(*) FILTER (WHERE polarity IS NOT NULL AND lex_sentiment = 2) AS lex_positive,
         count(*) FILTER (WHERE polarity IS NOT NULL AND lex_sentiment = 0) AS lex_negative,
         count(*) FILTER (WHERE polarity IS NOT NULL AND lex_sentiment = 1) AS lex_neutral,
         avg(lex_sentiment) AS lex_avg
  FROM lex WHERE day IS NOT NULL AND sent_by IS NOT NULL AND friend_of IS NOT NULL AND sent_by <> friend_of
  GROUP BY ALL)
"""

FRIEND_DAILY_SENTIMENT_SQL = FRIEND_DAILY_SQL + "SELECT * FROM friend"


def profile_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile and day: the profile's own posts and their lexicon mood."""
    s = _with_flags(scored_posts(spark, tables_dir)).filter(
        F.col("day").isNotNull() & (F.col("sent_by") == F.col("friend_of")))
    return s.groupBy(F.col("day").alias("date"), F.col("friend_of").alias("profilename")).agg(
        F.count(F.lit(1)).alias("p_total"),
        F.sum("lex_psentiment").cast("bigint").alias("p_lex_positive"),
        F.sum("lex_ngsentiment").cast("bigint").alias("p_lex_negative"),
        F.sum("lex_nsentiment").cast("bigint").alias("p_lex_neutral"),
        F.avg("lex_sentiment").alias("p_lex_avg"))


PROFILE_DAILY_SENTIMENT_SQL = LEXICON_SQL + """
SELECT day AS date, friend_of AS profilename, count(*) AS p_total,
       count(*) FILTER (WHERE polarity IS NOT NULL AND lex_sentiment = 2) AS p_lex_positive,
       count(*) FILTER (WHERE polarity IS NOT NULL AND lex_sentiment = 0) AS p_lex_negative,
       count(*) FILTER (WHERE polarity IS NOT NULL AND lex_sentiment = 1) AS p_lex_neutral,
       avg(lex_sentiment) AS p_lex_avg
FROM lex WHERE day IS NOT NULL AND sent_by = friend_of GROUP BY ALL
"""


def timeline_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friends' daily moods rolled up per profile and day; every friend
    weighs the same in lex_avg."""
    f = friend_daily_sentiment(spark, tables_dir)
    return f.groupBy("date", "profilename").agg(
        F.sum("total").alias("total"), F.count_distinct("friendname").alias("friends"),
        F.sum("lex_positive").alias("lex_positive"), F.sum("lex_negative").alias("lex_negative"),
        F.sum("lex_neutral").alias("lex_neutral"), F.avg("lex_avg").alias("lex_avg"))


TIMELINE_DAILY_SENTIMENT_SQL = FRIEND_DAILY_SQL + """
SELECT date, profilename, sum(total)::BIGINT AS total, count(DISTINCT friendname) AS friends,
       sum(lex_positive)::BIGINT AS lex_positive, sum(lex_negative)::BIGINT AS lex_negative,
       sum(lex_neutral)::BIGINT AS lex_neutral, avg(lex_avg) AS lex_avg
FROM friend GROUP BY ALL
"""


def profile_timeline(spark: SparkSession, tables_dir: str, friends: int = 50,
                     per_author: int = 25) -> DataFrame:
    """Each profile's 50 most active friends' 25 newest posts, plus the
    profile's own 25 newest posts."""
    p = posts(spark, tables_dir).select("id", "friend_of", "sent_by",
                                        so.created_time(F.col("date")).alias("created")) \
        .filter(F.col("created").isNotNull() & F.col("sent_by").isNotNull())
    activity = p.filter(F.col("sent_by") != F.col("friend_of")) \
                .groupBy("friend_of", "sent_by").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("friend_of").orderBy(F.col("__n").desc(), F.col("sent_by"))
    kept = activity.withColumn("friend_rank", F.row_number().over(w).cast("int")) \
                   .filter(F.col("friend_rank") <= friends).select("friend_of", "sent_by", "friend_rank")
    own = p.filter(F.col("sent_by") == F.col("friend_of")).withColumn("friend_rank", F.lit(0))
    theirs = p.join(kept, ["friend_of", "sent_by"])
    chosen = own.unionByName(theirs)
    top = so.top_n_per_group(chosen, ["friend_of", "sent_by"],
                             [F.col("created").desc(), F.col("id").desc()], per_author,
                             salt_col=F.pmod(F.xxhash64(F.col("id")), F.lit(16)))
    return top.select("friend_of", "sent_by", "id", "created", "friend_rank", "rank")


PROFILE_TIMELINE_SQL = POSTS_SQL + """,
p AS (SELECT id, friend_of, sent_by, try_strptime(substr(date, 1, 19), '%Y-%m-%d %H:%M:%S') AS created FROM posts),
q AS (SELECT * FROM p WHERE created IS NOT NULL AND sent_by IS NOT NULL),
act AS (SELECT friend_of, sent_by, count(*) AS n FROM q WHERE sent_by <> friend_of GROUP BY ALL),
kept AS (SELECT friend_of, sent_by, friend_rank FROM (
           SELECT *, row_number() OVER (PARTITION BY friend_of ORDER BY n DESC, sent_by)::INT AS friend_rank FROM act)
         WHERE friend_rank <= 50),
chosen AS (SELECT q.*, 0 AS friend_rank FROM q WHERE sent_by = friend_of
           UNION ALL SELECT q.*, kept.friend_rank FROM q JOIN kept USING (friend_of, sent_by))
SELECT friend_of, sent_by, id, created, friend_rank::INT AS friend_rank, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY friend_of, sent_by ORDER BY created DESC, id DESC) AS rank FROM chosen)
WHERE rank <= 25
"""


def approx_distinct_authors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct authors and posts per profile (HyperLogLog++)."""
    p = so.parse_messages(Tables(spark, tables_dir).tweet_feed) \
          .filter(F.col("is_object") & F.col("id").isNotNull())
    return p.groupBy("friend_of").agg(F.approx_count_distinct("sent_by", rsd).alias("authors"),
                                      F.approx_count_distinct("id", rsd).alias("posts"))


def tweet_archive_roundtrip(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the post table as column-to-row JSON, one object per
    profile (rows numbered by (friend_of, id)), and reload it into typed columns."""
    path = archive_dir or scratch_path(spark, "posts-archive")
    table = posts_table(spark, tables_dir)
    write_column_archive(table, path, "friend_of", [F.col("friend_of").asc_nulls_first(), F.col("id")])
    return read_column_archive(spark, path, table.schema)


def mood_before_own_posts(posts: DataFrame) -> DataFrame:
    """What each profile had read before it posted, and how it posted.

    ``posts`` has ``friend_of``, ``sent_by``, ``created`` and ``lex_sentiment``.
    A friend's post counts for the profile's first own instant after it.  That
    instant is looked up within the day first, then among the first own posts
    of later days, so that a profile of any size spreads over its days.
    """
    own = F.col("sent_by") == F.col("friend_of")
    instants = posts.where("created IS NOT NULL AND friend_of IS NOT NULL AND sent_by IS NOT NULL").groupBy(
        F.col("friend_of").alias("profile"), "created").agg(
        F.count_if(~own).alias("seen"), F.count_if(~own & (F.col("lex_sentiment") == 2)).alias("glad"),
        F.count_if(~own & (F.col("lex_sentiment") == 0)).alias("sad"), F.count_if(own).alias("posts"),
        *[F.count_if(own & (F.col("lex_sentiment") == k)).alias(name)
          for k, name in enumerate(("negative", "neutral", "positive"))]).withColumn("day", F.to_date("created"))
    # Latest first, so that the last own instant before a row is the next in time.
    earlier = Window.partitionBy("profile", "day").orderBy(F.desc("created")).rowsBetween(
        Window.unboundedPreceding, -1)
    days = Window.partitionBy("profile").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    own_instant = F.when(F.col("posts") > 0, F.col("created"))
    later = instants.groupBy("profile", "day").agg(F.min(own_instant).alias("first")).select(
        "profile", "day", F.last("first", ignorenulls=True).over(days).alias("later"))
    timelines = (instants.withColumn("next", F.last(own_instant, ignorenulls=True).over(earlier))
                 .join(later, ["profile", "day"])
                 .groupBy("profile", F.coalesce("next", "later").alias("created"))
                 .agg(*[F.sum(name).alias(name) for name in ("seen", "glad", "sad")]))
    mood = (F.when(F.coalesce("seen", F.lit(0)) == 0, "none").when(F.col("glad") > F.col("sad"), "positive")
            .when(F.col("glad") < F.col("sad"), "negative").otherwise("neutral"))
    return (instants.where("posts > 0").drop("seen", "glad", "sad").join(timelines, ["profile", "created"], "left")
            .groupBy("profile", mood.alias("mood"))
            .agg(*[F.sum(name).alias(name) for name in ("posts", "negative", "neutral", "positive")]))


def next_post_contagion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the mood of the friends' posts that a profile saw since its last
    post goes with the sentiment of its next one."""
    return mood_before_own_posts(
        scored_posts(spark, tables_dir).withColumn("created", so.created_time(F.col("date"))))


NEXT_POST_CONTAGION_SQL = LEXICON_SQL + """,
p AS (SELECT friend_of AS profile, sent_by = friend_of AS own, lex_sentiment AS class,
             try_strptime(substr(date, 1, 19), '%Y-%m-%d %H:%M:%S') AS created
      FROM lex WHERE friend_of IS NOT NULL AND sent_by IS NOT NULL),
own AS (SELECT profile, created, lag(created) OVER (PARTITION BY profile ORDER BY created) AS previous
        FROM (SELECT DISTINCT profile, created FROM p WHERE own AND created IS NOT NULL)),
seen AS (SELECT o.profile, o.created, count(f.class) AS seen, count(*) FILTER (f.class = 2) AS glad,
                count(*) FILTER (f.class = 0) AS sad
         FROM own o LEFT JOIN p f ON f.profile = o.profile AND NOT f.own AND f.created < o.created
              AND (o.previous IS NULL OR f.created >= o.previous) GROUP BY ALL)
SELECT profile, CASE WHEN seen = 0 THEN 'none' WHEN glad > sad THEN 'positive' WHEN glad < sad THEN 'negative'
                ELSE 'neutral' END AS mood,
       count(*) AS posts, count(*) FILTER (class = 0) AS negative, count(*) FILTER (class = 1) AS neutral,
       count(*) FILTER (class = 2) AS positive
FROM p JOIN seen USING (profile, created) WHERE own GROUP BY ALL
"""
