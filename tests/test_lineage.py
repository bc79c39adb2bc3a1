from datetime import datetime, timedelta
from random import Random

from quarry.operators.lineage import chain_ends
from quarry.plans.social import mood_before_own_posts


def test_chains_loops_and_missing_ends(spark):
    chain = [(k, k - 1 if k else None) for k in range(10_000)]
    odd = [(20_000, 20_000), (20_001, 20_002), (20_002, 20_001), (20_003, 20_001), (20_004, 99), (20_005, 50_000),
           (20_006, 20_005)]
    found = {r.key: (r.depth, r.root) for r in chain_ends(
        spark.createDataFrame(chain + odd, "key long, parent long"), "key", "parent").collect()}
    assert all(found[k] == (k, 0) for k in range(10_000)) and found[20_004] == (100, 0)
    assert all(found[k] == (None, None) for k, _ in odd if k != 20_004) and len(found) == 10_007
    assert chain_ends(spark.createDataFrame([], "key long, parent long"), "key", "parent").count() == 0


def test_moods_before_own_posts_against_a_loop(spark):
    # Made-up timelines over three days, with many posts of the same instant.
    pick, start = Random(3), datetime(2025, 3, 1, 12)
    rows = [(profile, pick.choice([profile, "x", "y", "z"]), start + timedelta(minutes=15 * pick.randint(0, 190)),
             pick.randint(0, 2)) for profile in "abc" for _ in range(150)]
    expected = {}
    for profile, author, created, sentiment in rows:
        if author == profile:
            previous = max((t for p, a, t, _ in rows if p == a == profile and t < created), default=datetime.min)
            seen = [s for p, a, t, s in rows if p == profile != a and previous <= t < created]
            balance = seen.count(2) - seen.count(0)
            mood = "none" if not seen else "positive" if balance > 0 else "negative" if balance < 0 else "neutral"
            counts = expected.setdefault((profile, mood), [0] * 4)
            counts[0] += 1
            counts[1 + sentiment] += 1
    posts = spark.createDataFrame(rows + [("a", None, start, 1), ("a", "a", None, 1), (None, "a", start, 1)],
                                  "friend_of string, sent_by string, created timestamp_ntz, lex_sentiment int")
    assert {(r[0], r[1]): list(r[2:]) for r in mood_before_own_posts(posts).collect()} == expected
