import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.plans import social
from quarry.sources.archive import read_column_archive, write_column_archive
from tests.oracle_check import assert_same, duck_rows

CASES = [
    (social.posts_table, social.POSTS_TABLE_SQL),
    (social.lexicon_sentiment, social.LEXICON_SENTIMENT_SQL),
    (social.friend_daily_sentiment, social.FRIEND_DAILY_SENTIMENT_SQL),
    (social.profile_daily_sentiment, social.PROFILE_DAILY_SENTIMENT_SQL),
    (social.timeline_daily_sentiment, social.TIMELINE_DAILY_SENTIMENT_SQL),
    (social.profile_timeline, social.PROFILE_TIMELINE_SQL),
    (social.next_post_contagion, social.NEXT_POST_CONTAGION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, fn, sql, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(fn(spark, tables), sql, tables)


def test_approx_distinct_within_error(spark, sf001):
    got = {r.friend_of: r for r in social.approx_distinct_authors(spark, sf001).collect()}
    _, rows = duck_rows(social.POSTS_SQL.replace("posts AS (SELECT * EXCLUDE (rn) FROM (", "unused AS (SELECT 1 FROM (")
                        + "SELECT friend_of, count(DISTINCT sent_by), count(DISTINCT id) FROM parsed "
                          "WHERE id IS NOT NULL GROUP BY friend_of", sf001)
    for friend_of, authors, posts in rows:
        r = got[friend_of]
        assert abs(r.authors - authors) <= max(2, 0.05 * authors)
        assert abs(r.posts - posts) <= max(2, 0.05 * posts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_round_trip(spark, data_dir, folder, scratch_dir):
    tables = f"{data_dir}/{folder}"
    back = social.tweet_archive_roundtrip(spark, tables, archive_dir=f"{scratch_dir}/a")
    table = social.posts_table(spark, tables)
    assert back.count() == table.count()
    assert back.drop("row_number").exceptAll(table).count() == 0
    from pyspark.sql import Window
    w = Window.orderBy(F.col("friend_of").asc_nulls_first(), "id")
    want = table.withColumn("row_number", F.row_number().over(w) - 1)
    assert back.exceptAll(want.select(*back.columns)).count() == 0


def test_archive_objects_of_single_profiles(spark, scratch_dir):
    # Made-up rows with line breaks, quotes and things that look like entries.
    rows = [(k, ["ann", "", None, "b/c=d"][k % 4], ['a\n,"1":2', None, "}}", '\\"é'][k % 3], [None, "x\ny"] * (k % 2))
            for k in range(40)]
    table = spark.createDataFrame(rows, "id long, friend_of string, text string, tags array<string>")
    archive = f"{scratch_dir}/archive"
    write_column_archive(table, archive, "friend_of", [F.col("friend_of").asc_nulls_first(), F.col("id")])
    objects = [json.loads("".join(p.read_text() for p in sorted(folder.glob("*/part-*"))))
               for folder in Path(archive).glob("object=*")]
    found = {(o["friend_of"][k], o["id"][k], o["text"][k], tuple(o["tags"][k])) for o in objects for k in o["id"]}
    assert found == {(f, i, t, tuple(g)) for i, f, t, g in rows}
    assert all(len(set(o["friend_of"].values())) == 1 for o in objects) and len(objects) == 4
    alone = read_column_archive(spark, archive, table.schema, keys=[None, "b/c=d"]).drop("row_number")
    assert alone.exceptAll(table.where("friend_of IS NULL OR friend_of = 'b/c=d'")).count() == 0
    assert alone.count() == 20
