"""How many users audiences share.

Each user is reduced to the set of audiences they belong to, and users with equal sets are
counted together. Pairs are formed from these few sets, never from users.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A filter lists the allowed values of some columns.
Audience = Mapping[str, Sequence[str]]

AUDIENCES: dict[str, Audience] = {
    "fans": {"content_id": ["vid_000000001"]},
    "reactors": {"action": ["like", "share", "comment"]},
    "sunday_south": {"event_date": ["2024-03-10"], "region": ["sa-east"]},
    "tablet_viewers": {"platform": ["tablet"], "action": ["view"]},
}


def audience_overlap(events: DataFrame, audiences: Mapping[str, Audience]) -> DataFrame:
    """Exact distinct users of every pair of audiences: of each, of both and of either.

    A user belongs to an audience if one of their events has an allowed value in every
    listed column. Pairs without common users have a row too.
    """
    names = sorted(audiences, key=str.encode)

    def fits(audience: Audience) -> F.Column:
        tests = [F.col(c).isin([F.lit(v).cast(events.schema[c].dataType) for v in values]) for c, values in audience.items()]
        return F.max(reduce(and_, tests, F.lit(True)))

    users = events.groupBy("user_id").agg(F.array(*[fits(audiences[n]) for n in names]).alias("member"))
    sets = users.groupBy("member").agg(F.count("*").alias("users"))
    pairs = [
        F.struct(F.lit(names[a]).alias("audience_a"), F.lit(names[b]).alias("audience_b"),
                 F.get("member", F.lit(a)).alias("in_a"), F.get("member", F.lit(b)).alias("in_b"))
        for a, b in combinations(range(len(names)), 2)
    ]
    if not pairs:
        raise ValueError("an overlap needs two audiences")
    total = lambda test, name: F.coalesce(F.sum(F.when(F.expr(test), F.col("users"))), F.lit(0)).cast("bigint").alias(name)
    return sets.select("users", F.inline(F.array(*pairs))).groupBy("audience_a", "audience_b").agg(
        total("in_a", "users_a"), total("in_b", "users_b"), total("in_a and in_b", "users_both"), total("in_a or in_b", "users_either")
    )


AUDIENCE_OVERLAP_SQL = """
WITH members AS (
  SELECT DISTINCT user_id, 'fans' AS name FROM user_events WHERE content_id = 'vid_000000001'
  UNION SELECT user_id, 'reactors' FROM user_events WHERE action IN ('like', 'share', 'comment')
  UNION SELECT user_id, 'sunday_south' FROM user_events WHERE event_date = DATE '2024-03-10' AND region = 'sa-east'
  UNION SELECT user_id, 'tablet_viewers' FROM user_events WHERE platform = 'tablet' AND action = 'view'),
names AS (SELECT unnest(['fans', 'reactors', 'sunday_south', 'tablet_viewers']) AS name)
SELECT a.name AS audience_a, b.name AS audience_b,
       (SELECT count(*) FROM members WHERE name = a.name) AS users_a,
       (SELECT count(*) FROM members WHERE name = b.name) AS users_b,
       (SELECT count(*) FROM members x JOIN members y USING (user_id) WHERE x.name = a.name AND y.name = b.name) AS users_both,
       (SELECT count(DISTINCT user_id) FROM members WHERE name IN (a.name, b.name)) AS users_either
FROM names a JOIN names b ON a.name < b.name
"""
