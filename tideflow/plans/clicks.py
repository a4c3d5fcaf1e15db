"""Click-log and app-store marketing jobs: page views, unique visitors,
hot items, user sessions and channel counts.

A page view is a row whose behavior equals 'pv' exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideflow.operators import eventtime as et
from tideflow.operators.funnel import chained_firsts
from tideflow.operators.rolling import running_distinct
from tideflow.operators.scan import Agg
from tideflow.sources.tables import read_table


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior")


def _views(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clicks(spark, base_dir).where(F.col("behavior") == "pv")


def page_view_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of page-view rows."""
    return _clicks(spark, base_dir).agg(F.count_if(F.col("behavior") == "pv").alias("pv"))


PAGE_VIEW_COUNT_SQL = "SELECT count(*) FILTER (WHERE behavior = 'pv') AS pv FROM user_behavior"


def unique_visitor_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each page view in arrival order, the number of distinct viewers so far."""
    views = _views(spark, base_dir).select("seq", "user_id")
    return running_distinct(views, "user_id", "seq", "uv").select("seq", "user_id", "uv")


UNIQUE_VISITOR_ROLLING_SQL = """
WITH v AS (SELECT seq, user_id, CASE WHEN seq = min(seq) OVER (PARTITION BY user_id) THEN 1 ELSE 0 END AS f
           FROM user_behavior WHERE behavior = 'pv')
SELECT seq, user_id, sum(f) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS uv FROM v
"""


def hourly_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and exact distinct viewers per hour of event time."""
    views = _views(spark, base_dir)
    return views.groupBy(et.floor_to(F.col("ts"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")
    )


HOURLY_PV_UV_SQL = """
SELECT ts - (ts % 3600) AS hour_start, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""


def approx_hourly_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct viewers per hour (HyperLogLog++ sketches merged
    map-side; relative standard error 1%)."""
    views = _views(spark, base_dir)
    return views.groupBy(et.floor_to(F.col("ts"), 3600).alias("hour_start")).agg(
        F.approx_count_distinct("user_id", 0.01).alias("uv_approx")
    )


def hot_items_hourly_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every five minutes, the three most-viewed items of the last hour.

    Views are first counted per (5-minute slot, item); each slot count then
    feeds the twelve hourly windows that contain the slot, so the fan-out
    is over counts, not rows.  The ranking keeps three rows per window,
    which Spark applies before the shuffle.
    """
    views = _views(spark, base_dir)
    slots = views.groupBy(et.floor_to(F.col("ts"), 300).alias("slot"), "item_id").agg(F.count(F.lit(1)).alias("n"))
    windows = slots.select(
        "item_id", "n", F.explode(F.sequence(F.col("slot") + 300, F.col("slot") + 3600, F.lit(300).cast("bigint"))).alias("window_end")
    )
    counts = windows.groupBy("window_end", "item_id").agg(F.sum("n").alias("pv"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("window_end").orderBy(F.col("pv").desc(), F.col("item_id").asc()))
    )
    return ranked.where(F.col("rank") <= 3).select("window_end", F.col("rank").cast("int"), "item_id", "pv")


HOT_ITEMS_HOURLY_TOP3_SQL = """
WITH v AS (SELECT item_id, ts - (ts % 300) AS slot FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, unnest(range(slot + 300, slot + 3601, 300)) AS window_end FROM v),
c AS (SELECT window_end, item_id, count(*) AS pv FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY pv DESC, item_id) AS rank FROM c)
SELECT window_end, rank::INTEGER AS rank, item_id, pv FROM r WHERE rank <= 3
"""


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of each user separated by 30 minutes of inactivity, with
    event, view and purchase counts."""
    clicks = _clicks(spark, base_dir).select("seq", "user_id", "behavior", "ts")
    totals = [
        Agg("_last", "max", F.col("ts")),
        Agg("events", "count", F.lit(1)),
        Agg("pv", "count", F.when(F.col("behavior") == "pv", 1)),
        Agg("buys", "count", F.when(F.col("behavior") == "buy", 1)),
    ]
    s = et.session_totals(clicks, ["user_id"], "ts", "seq", 1800, totals)
    return s.select("user_id", "session_start", (F.col("_last") + 1800).alias("session_end"), "events", "pv", "buys")


USER_SESSIONS_SQL = """
WITH g AS (
  SELECT user_id, ts, seq, behavior,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= 1800 THEN 0 ELSE 1 END AS s
  FROM user_behavior),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) + 1800 AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM n GROUP BY user_id, sid
"""


def _marketing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_marketing")


def count_by_channel(df: DataFrame) -> DataFrame:
    """Actions per (channel, behavior), exactly as stored; NULL channel is its own group."""
    return df.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))


def channel_behavior_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """App-store actions per channel and behaviour."""
    return count_by_channel(_marketing(spark, base_dir))


CHANNEL_BEHAVIOR_COUNT_SQL = "SELECT channel, behavior, count(*) AS cnt FROM app_marketing GROUP BY ALL"


def channel_behavior_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each app-store action in arrival order, the number of actions
    so far with its channel and behaviour (exactly as stored, NULL channel
    a group of its own) — the per-event output of a running keyed count."""
    from tideflow.operators.rolling import running_count

    df = _marketing(spark, base_dir).select("seq", "channel", "behavior")
    return running_count(df, ["channel", "behavior"], ["seq"], "cnt").select("seq", "channel", "behavior", "cnt")


CHANNEL_BEHAVIOR_ROLLING_SQL = """
SELECT seq, channel, behavior,
       count(*) OVER (PARTITION BY channel, behavior ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt
FROM app_marketing
"""


def generated_channel_behavior_count(spark: SparkSession, rows: int, channels: list[str], seed: int = 0) -> DataFrame:
    """Channel counts over a generated marketing event source."""
    from tideflow.sources.generated import marketing_events

    return count_by_channel(marketing_events(spark, rows, channels, seed=seed))


def channel_behavior_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """App-store actions per hour of event time, channel and behaviour."""
    df = _marketing(spark, base_dir)
    return df.groupBy(et.floor_to(F.col("ts"), 3_600_000).alias("hour_start"), "channel", "behavior").agg(
        F.count(F.lit(1)).alias("cnt")
    )


CHANNEL_BEHAVIOR_HOURLY_SQL = """
SELECT ts - (ts % 3600000) AS hour_start, channel, behavior, count(*) AS cnt FROM app_marketing GROUP BY ALL
"""


def category_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category its distinct viewers and buyers, and those who bought no earlier than
    they first viewed something in it."""
    first_view = F.min(F.when(F.col("behavior") == "pv", F.col("ts")))
    last_buy = F.max(F.when(F.col("behavior") == "buy", F.col("ts")))
    users = _clicks(spark, base_dir).groupBy("category_id", "user_id").agg(first_view.alias("viewed"), last_buy.alias("bought"))
    return users.groupBy("category_id").agg(
        F.count("viewed").alias("viewers"), F.count("bought").alias("buyers"), F.count_if(F.col("bought") >= F.col("viewed")).alias("converted")
    )


CATEGORY_CONVERSION_SQL = """
WITH v AS (SELECT category_id AS c, user_id, min(ts) AS t FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL)
SELECT b.category_id, count(DISTINCT b.user_id) FILTER (behavior = 'pv') AS viewers,
       count(DISTINCT b.user_id) FILTER (behavior = 'buy') AS buyers,
       count(DISTINCT b.user_id) FILTER (behavior = 'buy' AND ts >= t) AS converted
FROM user_behavior b LEFT JOIN v ON b.category_id IS NOT DISTINCT FROM v.c AND b.user_id = v.user_id GROUP BY b.category_id
"""


def channel_install_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app store the users who downloaded the app, installed it from then on, and
    uninstalled it from then on."""
    actions = read_table(spark, base_dir, "app_marketing")
    steps = {"downloaded": "download", "installed": "install", "uninstalled": "uninstall"}
    users = chained_firsts(actions, ["channel", "user_id"], "ts", {name: F.col("behavior") == value for name, value in steps.items()})
    channels = actions.select("channel", *[F.lit(None).cast("bigint").alias(name) for name in steps]).distinct()
    return users.select("channel", *steps).unionByName(channels).groupBy("channel").agg(*[F.count(name).alias(name) for name in steps])


CHANNEL_INSTALL_FUNNEL_SQL = """
WITH d AS (SELECT channel AS c, user_id AS u, min(ts) AS d FROM app_marketing WHERE behavior = 'download' GROUP BY ALL),
i AS (SELECT c, u, min(ts) AS i FROM d JOIN app_marketing ON channel IS NOT DISTINCT FROM c AND user_id = u
      WHERE behavior = 'install' AND ts >= d GROUP BY ALL),
x AS (SELECT c, u, min(ts) AS x FROM i JOIN app_marketing ON channel IS NOT DISTINCT FROM c AND user_id = u
      WHERE behavior = 'uninstall' AND ts >= i GROUP BY ALL)
SELECT channel, (SELECT count(*) FROM d WHERE c IS NOT DISTINCT FROM channel) AS downloaded,
       (SELECT count(*) FROM i WHERE c IS NOT DISTINCT FROM channel) AS installed,
       (SELECT count(*) FROM x WHERE c IS NOT DISTINCT FROM channel) AS uninstalled
FROM (SELECT DISTINCT channel FROM app_marketing)
"""


def hourly_installed_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app store and hour the users who gained or lost the app from that store, and
    how many have it at the end of the hour.  A user has it from one store at a time:
    that of the latest install, until an uninstall.

    Only a user's last action of an hour matters, so users are compared from one such
    hour to the next."""
    actions = read_table(spark, base_dir, "app_marketing").where(F.col("behavior").isin("install", "uninstall"))
    state = F.struct((F.col("behavior") == "install").alias("has"), "channel")
    hours = actions.groupBy("user_id", et.floor_to(F.col("ts"), 3_600_000).alias("hour_start")).agg(
        F.max_by(state, F.struct("ts", "seq")).alias("now")
    )
    hours = hours.withColumn("before", F.lag("now").over(Window.partitionBy("user_id").orderBy("hour_start")))
    had, has = F.coalesce(F.col("before.has"), F.lit(False)), F.col("now.has")
    moved = ~(had & has & F.col("before.channel").eqNullSafe(F.col("now.channel")))
    change = lambda state, side: F.when(state & moved, F.struct(F.col(f"{side}.channel").alias("channel"), F.lit(int(side == "now")).alias("gained")))
    changes = hours.select("hour_start", F.explode(F.array_compact(F.array(change(had, "before"), change(has, "now")))).alias("change"))
    counted = changes.groupBy("change.channel", "hour_start").agg(
        F.sum("change.gained").alias("gained"), F.sum(1 - F.col("change.gained")).alias("lost")
    )
    so_far = Window.partitionBy("channel").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)  # one row an hour
    return counted.withColumn("installed", F.sum(F.col("gained") - F.col("lost")).over(so_far))


HOURLY_INSTALLED_BASE_SQL = """
WITH a AS (SELECT *, ts - ts % 3600000 AS h FROM app_marketing WHERE behavior IN ('install', 'uninstall')),
l AS (SELECT user_id, h, arg_max({'b': behavior, 'c': channel}, (ts, seq)) AS s FROM a GROUP BY ALL),
p AS (SELECT h, s, lag(s) OVER (PARTITION BY user_id ORDER BY h) AS q FROM l),
c AS (
  SELECT s.c AS channel, h, 1 AS g, 0 AS l FROM p
  WHERE s.b = 'install' AND NOT coalesce(q.b = 'install' AND q.c IS NOT DISTINCT FROM s.c, false)
  UNION ALL
  SELECT q.c, h, 0, 1 FROM p WHERE q.b = 'install' AND NOT (s.b = 'install' AND q.c IS NOT DISTINCT FROM s.c)),
n AS (SELECT channel, h AS hour_start, sum(g)::BIGINT AS gained, sum(l)::BIGINT AS lost FROM c GROUP BY ALL)
SELECT *, (sum(gained - lost) OVER (PARTITION BY channel ORDER BY hour_start))::BIGINT AS installed FROM n
"""
