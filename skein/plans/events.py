"""News-event jobs over a folder holding ``event_lines.parquet``.

Every job starts from :func:`load_events`: the valid lines of the raw export,
parsed into 58 typed fields, with repeated lines and re-sent event ids kept.
Each job is a function of ``(spark, data_dir)`` that returns a DataFrame; jobs
whose purpose is to produce files also write them below the session's shared
folder (``spark.checkpoint.dir``).

The ``*_SQL`` constants state the same results in plain SQL over a view named
``event_lines``; the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators import relational as R
from skein.session import cut_lineage, work_path
from skein.sources.events import (
    DECIMAL_FIELDS,
    DIGITS_OR_ZERO_FIELDS,
    EVENT_COLUMNS,
    EVENT_FIELDS,
    GEO_COORD_FIELDS,
    SIGNED_INT_FIELDS,
    events_from_lines,
    parse_event_lines,
)
from skein.sources.keyed import merge_rows, next_version, read_keyed, stored_versions
from skein.sources.tables import read_table, spread, write_table, write_text

HALF_YEAR_CUT = 20250630
GEO_COLUMNS = ["actor1_geo_lat", "actor1_geo_long", "actor2_geo_lat", "actor2_geo_long",
               "action_geo_lat", "action_geo_long"]


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines (source_file, line_no, line), spread over all cores when small."""
    return spread(read_table(spark, data_dir, "event_lines"))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events parsed from the raw export lines."""
    return events_from_lines(load_lines(spark, data_dir))


# ---------------------------------------------------------------- ingestion

def ingest_news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export into a typed events table and a quarantine.

    The lines are scanned and parsed once: a single write partitioned by a
    validity flag holds the typed events and, for bad lines only, the raw
    text and the reason.  A one-row table counts read, valid and rejected
    lines; the typed events are returned from the written table.
    """
    lines = load_lines(spark, data_dir)
    parsed = parse_event_lines(lines, keep=("source_file", "line_no", "line"))
    bad = F.col("reject_reason").isNotNull()
    out = work_path(spark, "news_events")
    (parsed.select(*EVENT_COLUMNS, F.col("reject_reason").alias("reason"),
                   F.when(bad, F.col("line")).alias("raw_line"), (~bad).alias("valid"))
     .write.mode("overwrite").partitionBy("valid").parquet(f"{out}/parsed"))
    stored = spark.read.parquet(f"{out}/parsed")
    valid_part = F.col("valid").cast("string") == "true"
    events = stored.filter(valid_part).select(*EVENT_COLUMNS)
    rejects = stored.filter(~valid_part).select(
        "source_file", "line_no", "reason", F.col("raw_line").alias("line"))
    valid, rejected = events.count(), rejects.count()
    counts = {"read": valid + rejected, "valid": valid, "rejected": rejected}
    spark.createDataFrame([counts]).write.mode("overwrite").json(f"{out}/counts")
    return events


def merge_event_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch, of parsed events or of rows that this function gave, into ``current``.

    The kept version of an event has the greatest (date_added, source_file, line_no);
    ``versions`` adds up the valid lines carrying the id.  Both are
    associative, so the result does not depend on how files are batched.
    """
    order = ["date_added", "source_file", "line_no"]
    columns = ["day", "actor1_code", "actor2_code", "event_code", "goldstein_scale", "num_mentions", "num_sources",
               "num_articles", "date_added", "source_url", "source_file", "line_no"]
    lines = F.col("versions") if "versions" in batch.columns else F.lit(1).cast("bigint").alias("versions")
    rows = batch.select("global_event_id", *columns, lines)
    if current is not None:
        rows = rows.unionByName(current)
    best = F.max(F.struct(*order, *[c for c in columns if c not in order])).alias("_best")
    return (rows.groupBy("global_event_id").agg(best, F.sum("versions").alias("versions"))
            .select("global_event_id", *[f"_best.{c}" for c in columns], "versions"))


def merge_event_files(spark: SparkSession, table_dir: str, events: DataFrame) -> DataFrame:
    """Merge parsed events into the keyed table at ``table_dir`` and return the table.

    Each version of the table comes with a log of the files that it has taken in. Files in
    it are left out, so merging a file again changes nothing, in this session or a later one.
    """
    versions = stored_versions(spark, table_dir)
    merged = spark.read.parquet(f"{table_dir}/files/{versions[-1]}") if versions else None
    if merged is not None:
        events = events.join(merged, "source_file", "left_anti")
    files = cut_lineage(events.select("source_file").distinct())
    if versions and files.isEmpty():
        return read_keyed(spark, table_dir)
    # The log is written first: it counts only once the version of its name is complete.
    write_table(files if merged is None else files.unionByName(merged), f"{table_dir}/files/{next_version(versions)}")
    return merge_rows(spark, table_dir, merge_event_versions(None, events), ["global_event_id"], merge_event_versions)


def upsert_news_events(spark: SparkSession, data_dir: str, batches: int = 2,
                       table_dir: str | None = None) -> DataFrame:
    """Merge the export files, in file order and in ``batches`` groups, into the keyed
    events table at ``table_dir`` (a new one if none is given)."""
    events = load_events(spark, data_dir)
    table_dir = table_dir or work_path(spark, "events_table")
    groups = cut_lineage(events.select("source_file").distinct().withColumn(
        "_group", F.ntile(batches).over(Window.orderBy("source_file"))))
    for i in range(1, batches + 1):
        group = groups.filter(F.col("_group") == i).select("source_file")
        table = merge_event_files(spark, table_dir, events.join(group, "source_file", "left_semi"))
    return table


def country_relations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each country acts towards each other one, month by month: events, conflicts and
    the mean Goldstein scale, beside that of the calendar month before.

    Each event counts once, in its newest version; events within a country or without
    both country codes don't count."""
    fields = ["date_added", "source_file", "line_no", "actor1_country_code", "actor2_country_code", "month_year",
              "quad_class", "goldstein_scale"]
    newest = (load_events(spark, data_dir).groupBy("global_event_id").agg(F.max(F.struct(*fields)).alias("_e"))
              .select("_e.*").filter("actor1_country_code <> '' AND actor2_country_code <> '' "
                                     "AND actor1_country_code <> actor2_country_code"))
    mean = F.avg("goldstein_scale")
    monthly = newest.groupBy(F.col("actor1_country_code").alias("source_country"),
                             F.col("actor2_country_code").alias("target_country"),
                             F.col("month_year").alias("month")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("quad_class").isin("3", "4")).alias("conflict_events"),
        F.when(F.abs(mean) <= 1e-9, 0.0).otherwise(mean).alias("mean_goldstein"))
    number = F.floor(F.col("month") / 100) * 12 + F.col("month") % 100
    pair = Window.partitionBy("source_country", "target_country").orderBy("month")
    before = F.when(F.lag(number).over(pair) == number - 1, F.lag("mean_goldstein").over(pair))
    return monthly.withColumn("previous_mean_goldstein", before)


# ---------------------------------------------------------------- exports

def export_event_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each event as 'year: Y actor: A' and write the lines as text."""
    events = load_events(spark, data_dir)
    text = events.select("source_file", "line_no",
                         F.concat(F.lit("year: "), F.col("year").cast("string"),
                                  F.lit(" actor: "), F.col("actor1_code")).alias("text"))
    write_text(text, "text", work_path(spark, "event_text"))
    return text


# ---------------------------------------------------------------- aggregates

def event_actor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per actor1 code; every valid line counts, the empty code is a key."""
    events = load_events(spark, data_dir)
    return events.groupBy("actor1_code").agg(F.count(F.lit(1)).alias("events"))


def duplicate_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines, valid or not, that occur more than once."""
    lines = load_lines(spark, data_dir)
    per_file = lines.groupBy("line", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    return (per_file.groupBy("line")
            .agg(F.sum("_n").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).cast("bigint").alias("files"))
            .filter(F.col("copies") >= 2))


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count and 64-bit sums of mentions, sources and articles (0 when empty)."""
    events = load_events(spark, data_dir)
    return events.agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.col("num_mentions").cast("bigint")), F.lit(0)).alias("mentions"),
        F.coalesce(F.sum(F.col("num_sources").cast("bigint")), F.lit(0)).alias("sources"),
        F.coalesce(F.sum(F.col("num_articles").cast("bigint")), F.lit(0)).alias("articles"))


def event_geo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation and variance, min and max of each geo coordinate, blank coordinates counted as 0."""
    return R.column_summaries(load_events(spark, data_dir), GEO_COLUMNS)


def goldstein_histogram(spark: SparkSession, data_dir: str, buckets: int = 5) -> DataFrame:
    """Equal-width Goldstein-scale buckets between the minimum and maximum, empty buckets included."""
    return R.equal_width_histogram(load_events(spark, data_dir), "goldstein_scale", buckets)


def goldstein_top_bottom(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k highest and k lowest Goldstein scales, ties by id, file and line."""
    return R.top_and_bottom(load_events(spark, data_dir), "goldstein_scale", k,
                            ["global_event_id", "source_file", "line_no"],
                            ["global_event_id", "goldstein_scale", "source_file", "line_no"])


def approx_distinct_year_actor(spark: SparkSession, data_dir: str,
                               rsd: float = 0.05) -> DataFrame:
    """HyperLogLog estimate of distinct (year, actor1 code) pairs."""
    events = load_events(spark, data_dir)
    return events.agg(F.approx_count_distinct(F.struct("year", "actor1_code"), rsd)
                      .cast("double").alias("distinct_estimate"))


def approx_distinct_actors_by_year(spark: SparkSession, data_dir: str,
                                   rsd: float = 0.05) -> DataFrame:
    """HyperLogLog estimate of distinct actor1 codes per year."""
    events = load_events(spark, data_dir)
    return events.groupBy("year").agg(
        F.approx_count_distinct("actor1_code", rsd).cast("double").alias("actors_estimate"))


def actor_year_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicographic minimum and maximum (year, actor1 code) pair; no row when empty."""
    events = load_events(spark, data_dir)
    pair = F.struct("year", "actor1_code")
    one = events.agg(F.min(pair).alias("lo"), F.max(pair).alias("hi"))
    return one.filter(F.col("lo").isNotNull()).select(
        F.col("lo.year").alias("min_year"), F.col("lo.actor1_code").alias("min_actor"),
        F.col("hi.year").alias("max_year"), F.col("hi.actor1_code").alias("max_actor"))


def business_actor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct ids labelled BUS (actor1 code exactly 'BUS') or NOT_BUS."""
    events = load_events(spark, data_dir)
    label = F.when(F.col("actor1_code") == "BUS", "BUS").otherwise("NOT_BUS")
    return events.groupBy(label.alias("label")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("global_event_id").alias("distinct_events"))


def latest_event_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor1 code, the event with the greatest date_added (ties by id, file, line)."""
    events = load_events(spark, data_dir)
    return R.latest_by_key(events, ["actor1_code"],
                           ["date_added", "global_event_id", "source_file", "line_no"],
                           ["global_event_id", "date_added", "day", "source_file", "line_no"])


def actor_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor code, its distinct event ids, newest day first.

    Lines are first reduced to one row per (code, id) with the id's latest
    day, so only distinct ids reach the list; the hot code's list is long but
    complete.
    """
    events = load_events(spark, data_dir)
    per_id = events.groupBy("actor1_code", "global_event_id").agg(
        F.max("day").alias("_day"), F.count(F.lit(1)).alias("_n"))
    grouped = per_id.groupBy("actor1_code").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.sort_array(F.collect_list(F.struct("_day", "global_event_id")), asc=False)
        .alias("_l"))
    return grouped.select("actor1_code", "events",
                          F.transform("_l", lambda s: s["global_event_id"]).alias("event_ids"))


def actor_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-empty actor code, its sorted distinct event ids as actor1 and as actor2."""
    events = load_events(spark, data_dir)
    return R.sorted_distinct_lists(events, "actor_code", "global_event_id",
                                   {"as_actor1": "actor1_code", "as_actor2": "actor2_code"},
                                   "actor_code")


# ---------------------------------------------------------------- filters

def _ids(df: DataFrame) -> DataFrame:
    return df.select("source_file", "line_no", "global_event_id")


def events_for_country(spark: SparkSession, data_dir: str, country: str = "USA") -> DataFrame:
    """Events whose actor2 country code equals ``country`` exactly."""
    events = load_events(spark, data_dir)
    return _ids(events.filter(F.col("actor2_country_code") == F.lit(country)))


def events_in_id_range(spark: SparkSession, data_dir: str, lo: int = 900000000000,
                       hi: int = 900000099999) -> DataFrame:
    """Events whose id lies in [lo, hi]; repeated lines each give a row."""
    events = load_events(spark, data_dir)
    return _ids(events.filter(F.col("global_event_id").between(lo, hi)))


def six_char_actor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose actor1 code is exactly six characters long."""
    events = load_events(spark, data_dir)
    return (events.filter(F.char_length("actor1_code") == 6)
            .select("source_file", "line_no", "actor1_code"))


def events_per_day_quad_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup: events, distinct event ids and summed mentions per event
    day and quad class, with map-side partial aggregation."""
    events = load_events(spark, data_dir)
    return events.groupBy("day", "quad_class").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("global_event_id").alias("distinct_events"),
        F.sum(F.col("num_mentions").cast("bigint")).alias("mentions"))


# ---------------------------------------------------------------- joins and order

def _halves(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    first = events.filter(F.col("date_added") <= HALF_YEAR_CUT)
    second = events.filter(F.col("date_added") > HALF_YEAR_CUT)
    return first, second


def event_join_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner, left, right, full and anti joins on event id between first- and second-half events."""
    left, right = _halves(load_events(spark, data_dir))
    return R.join_variants(left, right, "global_event_id",
                           {"source_file": "left_file", "line_no": "left_line"},
                           {"source_file": "right_file", "line_no": "right_line"})


def rank_events_by_goldstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events in order of their Goldstein scale, then file and line, with their rank."""
    events = load_events(spark, data_dir).select("source_file", "line_no", "global_event_id", "goldstein_scale")
    # 0.0 is added to make -0.0 equal to 0.0.
    ranked = R.global_rank(events.withColumn("_scale", F.col("goldstein_scale") + F.lit(0.0)),
                           ["_scale", "source_file", "line_no"])
    return ranked.select("source_file", "line_no", "rank", "global_event_id", "goldstein_scale")


def event_global_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based position of every event in (file, line) order.

    Positions come from per-(file, block of lines) counts turned into
    offsets, so no single task numbers more than one block of lines.
    """
    events = load_events(spark, data_dir).select("source_file", "line_no", "global_event_id")
    return R.dense_index(events, "line_no", prefix=["source_file"]).select(
        "row_index", "source_file", "line_no", "global_event_id")


def event_position_join(spark: SparkSession, data_dir: str, file_a: str | None = None,
                        file_b: str | None = None) -> DataFrame:
    """Pair the i-th valid event of one export file with the i-th of another."""
    events = load_events(spark, data_dir).select("source_file", "line_no", "global_event_id")
    if file_a is None or file_b is None:
        names = [r[0] for r in events.select("source_file").distinct()
                 .orderBy("source_file").limit(2).collect()]
        if len(names) < 2:
            return spark.createDataFrame(
                [], "position bigint, a_event_id bigint, a_line_no bigint, "
                    "b_event_id bigint, b_line_no bigint")
        file_a = file_a or names[0]
        file_b = file_b or names[1]
    a = R.dense_index(events.filter(F.col("source_file") == file_a), "line_no",
                      index_col="position")
    b = R.dense_index(events.filter(F.col("source_file") == file_b), "line_no",
                      index_col="position")
    return (a.select("position", F.col("global_event_id").alias("a_event_id"),
                     F.col("line_no").alias("a_line_no"))
            .join(b.select("position", F.col("global_event_id").alias("b_event_id"),
                           F.col("line_no").alias("b_line_no")), "position"))


def event_cross_first_ten(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """All ordered pairs of the first ``n`` events in (file, line) order."""
    events = load_events(spark, data_dir)
    return R.first_n_pairs(events, ["source_file", "line_no"], n, "global_event_id",
                           "left_event_id", "right_event_id")


def actor_code_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union, intersection and duplicate-keeping subtraction of (actor1, event code) pairs between half-years."""
    first, second = _halves(load_events(spark, data_dir))
    return R.bag_set_operations(first, second, ["actor1_code", "event_code"])


# ---------------------------------------------------------------- sampling and layout

def event_sample(spark: SparkSession, data_dir: str, fraction: float = 0.001,
                 seed: int = 0) -> DataFrame:
    """Reproducible Bernoulli sample by a hash of seed and line id."""
    events = load_events(spark, data_dir)
    return _ids(R.hash_sample(events, fraction, seed, ["source_file", "line_no"]))


def event_stratified_sample(spark: SparkSession, data_dir: str,
                            fractions: dict[str, float] | None = None,
                            seed: int = 0) -> DataFrame:
    """Reproducible sample with one rate per actor1 code (others 0)."""
    events = load_events(spark, data_dir)
    fractions = fractions or {"GOV": 0.1, "EDU": 0.9}
    return (R.hash_stratified_sample(events, "actor1_code", fractions, seed,
                                     ["source_file", "line_no"])
            .select("source_file", "line_no", "actor1_code"))


def event_random_split(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Reproducible disjoint 50/50 split by a hash of seed and line id."""
    events = load_events(spark, data_dir)
    return (R.hash_split(events, [0.5, 0.5], seed, ["source_file", "line_no"])
            .select("source_file", "line_no", "split"))


def event_shard_aggregates(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Per id-mod-8 shard: size, year sum, its logarithm and the last event by (file, line)."""
    events = load_events(spark, data_dir)
    shard = F.pmod(F.col("global_event_id"), F.lit(shards)).cast("int").alias("shard")
    agg = events.groupBy(shard).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("year").cast("bigint")).alias("year_sum"),
        F.max(F.struct("source_file", "line_no", "global_event_id")).alias("_last"))
    return agg.select("shard", "events", "year_sum",
                      F.ln(F.col("year_sum").cast("double")).alias("ln_year_sum"),
                      F.col("_last.global_event_id").alias("last_event_id"),
                      F.col("_last.source_file").alias("last_source_file"),
                      F.col("_last.line_no").alias("last_line_no"))


# ---------------------------------------------------------------- checking SQL

def _news_events_sql() -> str:
    def fld(i: int) -> str:
        return f"f[{i + 1}]"

    int_re, dec_re, dig_re = "'[+-]?[0-9]+'", r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *'", "'[0-9]+'"
    checks, cols = ["len(f) = 58"], []
    for i, name in enumerate(EVENT_FIELDS):
        x = fld(i)
        if i in SIGNED_INT_FIELDS:
            kind = "BIGINT" if SIGNED_INT_FIELDS[i] == "bigint" else "INTEGER"
            checks.append(f"regexp_full_match({x}, {int_re}) AND TRY_CAST({x} AS {kind}) "
                          "IS NOT NULL")
            cols.append(f"CAST({x} AS {kind}) AS {name}")
        elif i in DECIMAL_FIELDS:
            checks.append(f"regexp_full_match({x}, {dec_re})")
            cols.append(f"CAST({x} AS DOUBLE) AS {name}")
        elif i in GEO_COORD_FIELDS:
            checks.append(f"({x} = '' OR regexp_full_match({x}, {dec_re}))")
            cols.append(f"CASE WHEN {x} = '' THEN 0.0 ELSE CAST({x} AS DOUBLE) END AS {name}")
        elif i in DIGITS_OR_ZERO_FIELDS:
            cols.append(f"CASE WHEN regexp_full_match({x}, {dig_re}) "
                        f"THEN COALESCE(TRY_CAST({x} AS INTEGER), 0) ELSE 0 END AS {name}")
        else:
            cols.append(f"{x} AS {name}")
    return ("news_events AS (SELECT " + ", ".join(cols) + ", source_file, line_no FROM "
            "(SELECT source_file, line_no, string_split(line, chr(9)) AS f FROM event_lines) "
            "WHERE " + " AND ".join(checks) + ")")


# A CTE named news_events holding the valid events, for the queries below.
NEWS_EVENTS_CTE = _news_events_sql()


def _with_events(body: str) -> str:
    return f"WITH {NEWS_EVENTS_CTE} {body}"


INGEST_NEWS_EVENTS_SQL = _with_events(f"SELECT {', '.join(EVENT_COLUMNS)} FROM news_events")

RANK_EVENTS_BY_GOLDSTEIN_SQL = _with_events(
    "SELECT source_file, line_no, row_number() OVER (ORDER BY goldstein_scale + 0.0, source_file, line_no) AS rank, "
    "global_event_id, goldstein_scale FROM news_events")

COUNTRY_RELATIONS_MONTHLY_SQL = _with_events(
    "SELECT m.*, p.mean_goldstein AS previous_mean_goldstein FROM monthly m LEFT JOIN monthly p "
    "ON p.source_country = m.source_country AND p.target_country = m.target_country "
    "AND p.month = CASE WHEN m.month % 100 = 1 THEN m.month - 89 ELSE m.month - 1 END").replace(
    " SELECT m.*", """, newest AS (SELECT * FROM news_events QUALIFY row_number() OVER (PARTITION BY global_event_id
  ORDER BY date_added DESC, source_file DESC, line_no DESC) = 1),
monthly AS (SELECT actor1_country_code AS source_country, actor2_country_code AS target_country, month_year AS month,
  count(*) AS events, count(*) FILTER (WHERE quad_class IN ('3', '4')) AS conflict_events,
  CASE WHEN abs(avg(goldstein_scale)) <= 1e-9 THEN 0.0 ELSE avg(goldstein_scale) END AS mean_goldstein
  FROM newest WHERE actor1_country_code <> '' AND actor2_country_code <> ''
  AND actor1_country_code <> actor2_country_code GROUP BY 1, 2, 3) SELECT m.*""")

EVENT_ACTOR_COUNTS_SQL = _with_events(
    "SELECT actor1_code, count(*) AS events FROM news_events GROUP BY actor1_code")

DUPLICATE_EVENT_LINES_SQL = (
    "SELECT line, count(*) AS copies, count(DISTINCT source_file) AS files "
    "FROM event_lines GROUP BY line HAVING count(*) >= 2")

EVENT_TOTALS_SQL = _with_events(
    "SELECT count(*) AS events, COALESCE(sum(num_mentions), 0)::BIGINT AS mentions, "
    "COALESCE(sum(num_sources), 0)::BIGINT AS sources, "
    "COALESCE(sum(num_articles), 0)::BIGINT AS articles FROM news_events")

EVENT_GEO_STATS_SQL = _with_events(" UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS n, avg({c}) AS mean, stddev_pop({c}) AS stddev_pop, "
    f"var_pop({c}) AS var_pop, min({c}) AS min, max({c}) AS max FROM news_events"
    for c in GEO_COLUMNS))

GOLDSTEIN_HISTOGRAM_SQL = _with_events(
    "SELECT b.bucket::INTEGER AS bucket, s.lo + (b.bucket - 1) * s.w AS lo, "
    "CASE WHEN b.bucket = s.nb THEN s.hi ELSE s.lo + b.bucket * s.w END AS hi, "
    "(SELECT count(*) FROM news_events e WHERE CASE WHEN s.nb = 1 THEN 1 ELSE "
    "least(floor((e.goldstein_scale - s.lo) / s.w)::INTEGER + 1, s.nb) END = b.bucket) AS events "
    "FROM (SELECT min(goldstein_scale) AS lo, max(goldstein_scale) AS hi, "
    "CASE WHEN min(goldstein_scale) = max(goldstein_scale) THEN 1 ELSE 5 END AS nb, "
    "(max(goldstein_scale) - min(goldstein_scale)) / "
    "(CASE WHEN min(goldstein_scale) = max(goldstein_scale) THEN 1 ELSE 5 END) AS w "
    "FROM news_events) s, range(1, 6) b(bucket) WHERE s.lo IS NOT NULL AND b.bucket <= s.nb")

GOLDSTEIN_TOP_BOTTOM_SQL = _with_events(
    "SELECT * FROM (SELECT 'top' AS side, row_number() OVER (ORDER BY goldstein_scale DESC, "
    "global_event_id, source_file, line_no)::INTEGER AS rank, global_event_id, goldstein_scale, "
    "source_file, line_no FROM news_events) WHERE rank <= 3 UNION ALL "
    "SELECT * FROM (SELECT 'bottom' AS side, row_number() OVER (ORDER BY goldstein_scale, "
    "global_event_id, source_file, line_no)::INTEGER AS rank, global_event_id, goldstein_scale, "
    "source_file, line_no FROM news_events) WHERE rank <= 3")

ACTOR_YEAR_EXTREMES_SQL = _with_events(
    "SELECT a.year AS min_year, a.actor1_code AS min_actor, b.year AS max_year, "
    "b.actor1_code AS max_actor FROM "
    "(SELECT year, actor1_code FROM news_events ORDER BY year, actor1_code LIMIT 1) a, "
    "(SELECT year, actor1_code FROM news_events ORDER BY year DESC, actor1_code DESC LIMIT 1) b")

BUSINESS_ACTOR_GROUPS_SQL = _with_events(
    "SELECT CASE WHEN actor1_code = 'BUS' THEN 'BUS' ELSE 'NOT_BUS' END AS label, "
    "count(*) AS events, count(DISTINCT global_event_id) AS distinct_events "
    "FROM news_events GROUP BY 1")

LATEST_EVENT_PER_ACTOR_SQL = _with_events(
    "SELECT actor1_code, global_event_id, date_added, day, source_file, line_no FROM "
    "(SELECT *, row_number() OVER (PARTITION BY actor1_code ORDER BY date_added DESC, "
    "global_event_id DESC, source_file DESC, line_no DESC) AS rn FROM news_events) WHERE rn = 1")

ACTOR_EVENT_HISTORY_SQL = _with_events(
    "SELECT actor1_code, sum(n)::BIGINT AS events, "
    "list(global_event_id ORDER BY d DESC, global_event_id DESC) AS event_ids FROM "
    "(SELECT actor1_code, global_event_id, max(day) AS d, count(*) AS n FROM news_events "
    "GROUP BY 1, 2) GROUP BY actor1_code")

ACTOR_COGROUP_SQL = _with_events(
    "SELECT k AS actor_code, "
    "COALESCE(list_sort(list(DISTINCT v) FILTER (WHERE side = 1)), []) AS as_actor1, "
    "COALESCE(list_sort(list(DISTINCT v) FILTER (WHERE side = 2)), []) AS as_actor2 FROM "
    "(SELECT actor1_code AS k, global_event_id AS v, 1 AS side FROM news_events UNION ALL "
    "SELECT actor2_code, global_event_id, 2 FROM news_events) WHERE k <> '' GROUP BY k")

EVENTS_FOR_COUNTRY_SQL = _with_events(
    "SELECT source_file, line_no, global_event_id FROM news_events "
    "WHERE actor2_country_code = 'USA'")

EVENTS_IN_ID_RANGE_SQL = _with_events(
    "SELECT source_file, line_no, global_event_id FROM news_events "
    "WHERE global_event_id BETWEEN 900000000000 AND 900000099999")

SIX_CHAR_ACTOR_EVENTS_SQL = _with_events(
    "SELECT source_file, line_no, actor1_code FROM news_events WHERE length(actor1_code) = 6")

EVENT_JOIN_VARIANTS_SQL = _with_events(
    "SELECT k.join_kind, COALESCE(l.global_event_id, r.global_event_id) AS global_event_id, "
    "l.source_file AS left_file, l.line_no AS left_line, r.source_file AS right_file, "
    "r.line_no AS right_line FROM "
    "(SELECT * FROM news_events WHERE date_added <= 20250630) l FULL JOIN "
    "(SELECT * FROM news_events WHERE date_added > 20250630) r "
    "ON l.global_event_id = r.global_event_id, "
    "(VALUES ('inner'), ('left'), ('right'), ('full'), ('left_anti')) k(join_kind) "
    "WHERE (k.join_kind = 'inner' AND l.line_no IS NOT NULL AND r.line_no IS NOT NULL) "
    "OR (k.join_kind = 'left' AND l.line_no IS NOT NULL) "
    "OR (k.join_kind = 'right' AND r.line_no IS NOT NULL) OR k.join_kind = 'full' "
    "OR (k.join_kind = 'left_anti' AND r.line_no IS NULL)")

EVENT_GLOBAL_INDEX_SQL = _with_events(
    "SELECT (row_number() OVER (ORDER BY source_file, line_no) - 1)::BIGINT AS row_index, "
    "source_file, line_no, global_event_id FROM news_events")

EVENT_POSITION_JOIN_SQL = _with_events(
    "SELECT a.position, a.global_event_id AS a_event_id, a.line_no AS a_line_no, "
    "b.global_event_id AS b_event_id, b.line_no AS b_line_no FROM "
    "(SELECT (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS position, * FROM news_events "
    "WHERE source_file = (SELECT min(source_file) FROM news_events)) a JOIN "
    "(SELECT (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS position, * FROM news_events "
    "WHERE source_file = (SELECT min(source_file) FROM news_events WHERE source_file > "
    "(SELECT min(source_file) FROM news_events))) b USING (position)")

EVENT_CROSS_FIRST_TEN_SQL = _with_events(
    "SELECT a.p::INTEGER AS left_pos, b.p::INTEGER AS right_pos, a.global_event_id AS "
    "left_event_id, b.global_event_id AS right_event_id FROM "
    "(SELECT row_number() OVER (ORDER BY source_file, line_no) - 1 AS p, global_event_id "
    "FROM news_events ORDER BY source_file, line_no LIMIT 10) a, "
    "(SELECT row_number() OVER (ORDER BY source_file, line_no) - 1 AS p, global_event_id "
    "FROM news_events ORDER BY source_file, line_no LIMIT 10) b")

ACTOR_CODE_SET_OPS_SQL = _with_events(
    "SELECT * FROM (SELECT 'union_all' AS op, actor1_code, event_code, count(*) AS copies "
    "FROM news_events GROUP BY 2, 3 UNION ALL "
    "SELECT 'intersect', actor1_code, event_code, 1 FROM "
    "(SELECT actor1_code, event_code FROM news_events WHERE date_added <= 20250630 INTERSECT "
    "SELECT actor1_code, event_code FROM news_events WHERE date_added > 20250630) UNION ALL "
    "SELECT 'subtract', a.actor1_code, a.event_code, count(*) FROM news_events a "
    "WHERE a.date_added <= 20250630 AND NOT EXISTS (SELECT 1 FROM news_events b WHERE "
    "b.date_added > 20250630 AND b.actor1_code = a.actor1_code AND b.event_code = a.event_code) "
    "GROUP BY 2, 3)")

_UNIT = ("(('0x' || substr(md5('{seed}:' || source_file || ':' || CAST(line_no AS VARCHAR)), "
         "1, 8))::UBIGINT / 4294967296.0)")

EVENT_SAMPLE_SQL = _with_events(
    "SELECT source_file, line_no, global_event_id FROM news_events "
    f"WHERE {_UNIT.format(seed=0)} < 0.001")

EVENT_STRATIFIED_SAMPLE_SQL = _with_events(
    "SELECT source_file, line_no, actor1_code FROM news_events WHERE "
    f"{_UNIT.format(seed=0)} < CASE actor1_code WHEN 'GOV' THEN 0.1 WHEN 'EDU' THEN 0.9 "
    "ELSE 0.0 END")

EVENT_RANDOM_SPLIT_SQL = _with_events(
    f"SELECT source_file, line_no, CASE WHEN {_UNIT.format(seed=11)} < 0.5 THEN 0 ELSE 1 END::INTEGER "
    "AS split FROM news_events")

EVENT_SHARD_AGGREGATES_SQL = _with_events(
    "SELECT s.shard::INTEGER AS shard, s.events, s.year_sum, ln(s.year_sum) AS ln_year_sum, "
    "l.global_event_id AS last_event_id, l.source_file AS last_source_file, "
    "l.line_no AS last_line_no FROM "
    "(SELECT ((global_event_id % 8) + 8) % 8 AS shard, count(*) AS events, sum(year)::BIGINT AS year_sum "
    "FROM news_events GROUP BY 1) s JOIN "
    "(SELECT ((global_event_id % 8) + 8) % 8 AS shard, global_event_id, source_file, line_no, "
    "row_number() OVER (PARTITION BY ((global_event_id % 8) + 8) % 8 ORDER BY source_file DESC, "
    "line_no DESC) AS rn FROM news_events) l ON s.shard = l.shard AND l.rn = 1")

EXPORT_EVENT_TEXT_SQL = _with_events(
    "SELECT source_file, line_no, 'year: ' || CAST(year AS VARCHAR) || ' actor: ' || actor1_code "
    "AS text FROM news_events")

UPSERT_NEWS_EVENTS_SQL = _with_events(
    "SELECT global_event_id, day, actor1_code, actor2_code, event_code, goldstein_scale, "
    "num_mentions, num_sources, num_articles, date_added, source_url, source_file, line_no, "
    "versions FROM (SELECT *, count(*) OVER (PARTITION BY global_event_id) AS versions, "
    "row_number() OVER (PARTITION BY global_event_id ORDER BY date_added DESC, "
    "source_file DESC, line_no DESC) AS rn FROM news_events) WHERE rn = 1")

EVENTS_PER_DAY_QUAD_CLASS_SQL = _with_events(
    "SELECT day, quad_class, count(*) AS events, count(DISTINCT global_event_id) AS "
    "distinct_events, sum(num_mentions)::BIGINT AS mentions FROM news_events GROUP BY 1, 2")
