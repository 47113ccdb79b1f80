"""Reports over the stored weekly tables: digests, network and node metrics.

Stored weekly tables may hold reruns of a week; every report first keeps,
per ``week_start``, the row with the latest ``created_at`` (ties by larger
``id``) and ignores rows without a week.  These tables hold one row per week,
so their windows stay small whatever the size of the article data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

W = "week_start"

# The same result in SQL (DuckDB) over the stored ``weekly_network_stats`` table, n = 2.
LATEST_NETWORK_METRICS_SQL = """
with d as (
    select *, row_number() over (partition by week_start order by created_at desc nulls last, id desc) as rn
    from weekly_network_stats where week_start is not null)
select week_start, num_nodes, num_edges, avg_path_length, clustering_coefficient, num_communities
from d where rn = 1
order by week_start desc
limit 2
"""

# The same result in SQL (DuckDB) for the week-over-week changes.
WEEK_OVER_WEEK_SQL = """
with d as (
    select *, row_number() over (partition by week_start order by created_at desc nulls last, id desc) as rn
    from weekly_network_stats where week_start is not null),
l as (
    select week_start, num_nodes, clustering_coefficient as clustering,
           lag(week_start) over (order by week_start) as prev_week_start,
           lag(num_nodes) over (order by week_start) as prev_num_nodes,
           lag(clustering_coefficient) over (order by week_start) as prev_clustering
    from d where rn = 1)
select week_start, prev_week_start, num_nodes, prev_num_nodes, clustering, prev_clustering,
       case when num_nodes = 0 then 0.0 else abs(prev_num_nodes - num_nodes) / num_nodes end as number_change,
       case when clustering = 0 then 0.0 else abs(prev_clustering - clustering) / clustering end as density_change,
       case when prev_num_nodes = 0 then 0.0 else (num_nodes - prev_num_nodes) / prev_num_nodes end as node_change,
       case when prev_clustering = 0 then 0.0 else (clustering - prev_clustering) / prev_clustering end
           as clustering_change
from l where prev_week_start is not null
"""
TOPICS_SCHEMA = "array<struct<topic:string, terms:array<string>, weights:array<double>>>"


def latest_per_week(df: DataFrame) -> DataFrame:
    """One row per non-NULL ``week_start``: latest ``created_at``, then larger ``id``."""
    w = Window.partitionBy(W).orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    return (df.filter(F.col(W).isNotNull()).withColumn("_rn", F.row_number().over(w))
            .filter("_rn = 1").drop("_rn"))


def newest_weeks(df: DataFrame, n: int) -> DataFrame:
    """The rows of the ``n`` greatest weeks of a deduplicated weekly table."""
    return latest_per_week(df).orderBy(F.col(W).desc()).limit(n)


def latest_summary(digests: DataFrame) -> DataFrame:
    """The newest digest, one row per decoded topic (one NULL row without topics)."""
    top = newest_weeks(digests, 1)
    topics = F.from_json(F.col("topic_model"), TOPICS_SCHEMA)
    return top.select(W, "week_end", "summary_text",
                      F.posexplode_outer(topics).alias("topic_no", "t")).select(
        W, "week_end", "summary_text", F.col("topic_no").cast("int"),
        F.col("t.topic").alias("topic"), F.col("t.terms").alias("terms"), F.col("t.weights").alias("weights"))


def latest_network_metrics(stats: DataFrame, n: int = 2) -> DataFrame:
    """The stored graph statistics of the ``n`` newest weeks."""
    return newest_weeks(stats, n).select(W, "num_nodes", "num_edges", "avg_path_length",
                                         "clustering_coefficient", "num_communities")


_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_NUMERIC) | t.startswith("DECIMAL")


def decode_node_metrics(rows: DataFrame) -> DataFrame:
    """``metrics`` JSON (metric -> list of ``[node, score]``) as long rows.

    Invalid JSON, items that are not a two-item list of a string and a number,
    and empty lists give no rows; ``rank`` is the item's 1-based position.
    """
    parsed = F.try_parse_json(F.col("metrics"))
    as_map = F.when(F.schema_of_variant(parsed).startswith("OBJECT"),
                    F.try_variant_get(parsed, "$", "map<string,variant>"))
    entries = rows.select(W, F.explode(as_map).alias("metric", "lst"))
    items = entries.select(W, "metric", F.posexplode(F.when(
        F.schema_of_variant("lst").startswith("ARRAY"),
        F.try_variant_get("lst", "$", "array<variant>"))).alias("pos", "item"))
    pair = F.when(F.schema_of_variant("item").startswith("ARRAY"),
                  F.try_variant_get("item", "$", "array<variant>"))
    valid = (F.size(pair) == 2) & (F.schema_of_variant(pair[0]) == "STRING") & _is_number(pair[1])
    return (items.filter(F.coalesce(valid, F.lit(False)))
            .select(W, "metric", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.try_variant_get(pair[0], "$", "string").alias("node"),
                    F.try_variant_get(pair[1], "$", "double").alias("score")))


def latest_node_metrics(node_stats: DataFrame, n: int = 2) -> DataFrame:
    """Decoded top-node lists of the ``n`` newest weeks."""
    return decode_node_metrics(newest_weeks(node_stats, n))


def weekly_report(digests: DataFrame, stats: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Weeks present in all three stored tables, their columns side by side."""
    d = latest_per_week(digests).select(W, "week_end", "summary_text", "topic_model")
    s = latest_per_week(stats).select(W, "num_nodes", "num_edges", "avg_path_length",
                                      "clustering_coefficient", "num_communities")
    m = latest_per_week(node_stats).select(W, "metrics")
    return d.join(s, W).join(m, W)


def centrality_table(node_stats: DataFrame, sort_by: str = "page_rank") -> DataFrame:
    """PageRank and betweenness of the newest week's top nodes side by side."""
    if sort_by not in ("page_rank", "betweenness"):
        raise ValueError("sort_by must be 'page_rank' or 'betweenness'")
    rows = latest_node_metrics(node_stats, 1)
    pr = rows.filter(F.col("metric") == "page_rank").groupBy("node").agg(F.max("score").alias("page_rank"))
    bt = (rows.filter(F.col("metric") == "betweenness_centrality").groupBy("node")
          .agg(F.max("score").alias("betweenness")))
    both = pr.join(bt, "node", "full_outer").fillna(0.0, ["page_rank", "betweenness"])
    w = Window.orderBy(F.col(sort_by).desc(), F.col("node"))
    return both.select("node", "page_rank", "betweenness", F.row_number().over(w).cast("int").alias("pos"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(num.isNull() | den.isNull(), F.lit(None).cast("double")) \
        .when(den == 0, F.lit(0.0)).otherwise(num / den)


def week_over_week(stats: DataFrame) -> DataFrame:
    """Relative change of size and clustering against the previous stored week.

    ``number_change`` and ``density_change`` keep the historical definition
    |previous - current| / current (the latter is a clustering change);
    ``node_change`` and ``clustering_change`` are the signed changes over the
    previous week.  A zero denominator gives 0 and a NULL operand NULL.
    """
    s = latest_per_week(stats).select(W, "num_nodes", F.col("clustering_coefficient").alias("clustering"))
    w = Window.orderBy(W)
    lagged = s.select("*", F.lag(W).over(w).alias("prev_week_start"),
                      F.lag("num_nodes").over(w).alias("prev_num_nodes"),
                      F.lag("clustering").over(w).alias("prev_clustering"))
    c, p = F.col("num_nodes").cast("double"), F.col("prev_num_nodes").cast("double")
    cc, pc = F.col("clustering"), F.col("prev_clustering")
    return (lagged.filter(F.col("prev_week_start").isNotNull())
            .select(W, "prev_week_start", "num_nodes", "prev_num_nodes", "clustering", "prev_clustering",
                    _ratio(F.abs(p - c), c).alias("number_change"),
                    _ratio(F.abs(pc - cc), cc).alias("density_change"),
                    _ratio(c - p, p).alias("node_change"),
                    _ratio(cc - pc, pc).alias("clustering_change")))


def top_node_shift(node_stats: DataFrame) -> DataFrame:
    """Ranks of each week's top PageRank nodes next to the previous week's."""
    weeks = latest_per_week(node_stats)
    prev = weeks.select(W, F.lag(W).over(Window.orderBy(W)).alias("prev_week_start"))
    ranks = (decode_node_metrics(weeks).filter(F.col("metric") == "page_rank")
             .groupBy(W, "node").agg(F.min("rank").alias("rank")))
    cur = prev.filter(F.col("prev_week_start").isNotNull()).join(ranks, W)
    before = (prev.filter(F.col("prev_week_start").isNotNull())
              .join(ranks.select(F.col(W).alias("prev_week_start"), "node", F.col("rank").alias("prev_rank")),
                    "prev_week_start"))
    return (cur.join(before, [W, "prev_week_start", "node"], "full_outer")
            .select(W, "prev_week_start", "node", F.col("rank").cast("int"), F.col("prev_rank").cast("int")))


def _percent_text(v: Column) -> Column:
    sign = F.when(v >= 0, F.lit("+")).otherwise(F.lit("-"))
    return F.when(v.isNotNull(), F.concat(sign, F.format_string("%.1f", v * 100), F.lit("%")))


def _shortest_number(x: Column) -> Column:
    integral = (x == F.floor(x)) & (F.abs(x) < 1e15)
    return F.when(integral, x.cast("long").cast("string")).otherwise(x.cast("string"))


def report_text_fields(report: DataFrame, changes: DataFrame) -> DataFrame:
    """Display strings of the weekly report."""
    topics = F.from_json(F.col("topic_model"), TOPICS_SCHEMA)
    labels = F.transform(topics, lambda t, i: F.concat(
        F.lit("Topic "), (i + 1).cast("string"), F.lit(": "), F.array_join(t["terms"], ", ")))
    joined = report.join(changes.select(W, "number_change", "density_change"), W, "left")
    return joined.select(
        W, labels.alias("topic_labels"),
        F.when(F.col("avg_path_length").isNull(), F.lit("N/A"))
        .otherwise(_shortest_number(F.col("avg_path_length"))).alias("path_length_text"),
        F.format_string("%.2f", F.col("clustering_coefficient")).alias("clustering_text"),
        _percent_text(F.col("number_change")).alias("number_change_text"),
        _percent_text(F.col("density_change")).alias("density_change_text"))
