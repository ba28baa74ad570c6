"""News-event jobs against their checking SQL, on the small tables and on
the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skein.plans import events as E
from skein.session import work_path
from skein.sources.events import events_from_lines, rejected_lines
from tests.oracle import assert_same

CASES = [
    (E.ingest_news_events, E.INGEST_NEWS_EVENTS_SQL),
    (E.rank_events_by_goldstein, E.RANK_EVENTS_BY_GOLDSTEIN_SQL),
    (E.country_relations_monthly, E.COUNTRY_RELATIONS_MONTHLY_SQL),
    (E.event_actor_counts, E.EVENT_ACTOR_COUNTS_SQL),
    (E.duplicate_event_lines, E.DUPLICATE_EVENT_LINES_SQL),
    (E.event_totals, E.EVENT_TOTALS_SQL),
    (E.event_geo_stats, E.EVENT_GEO_STATS_SQL),
    (E.goldstein_histogram, E.GOLDSTEIN_HISTOGRAM_SQL),
    (E.goldstein_top_bottom, E.GOLDSTEIN_TOP_BOTTOM_SQL),
    (E.actor_year_extremes, E.ACTOR_YEAR_EXTREMES_SQL),
    (E.business_actor_groups, E.BUSINESS_ACTOR_GROUPS_SQL),
    (E.latest_event_per_actor, E.LATEST_EVENT_PER_ACTOR_SQL),
    (E.actor_event_history, E.ACTOR_EVENT_HISTORY_SQL),
    (E.actor_cogroup, E.ACTOR_COGROUP_SQL),
    (E.events_for_country, E.EVENTS_FOR_COUNTRY_SQL),
    (E.events_in_id_range, E.EVENTS_IN_ID_RANGE_SQL),
    (E.six_char_actor_events, E.SIX_CHAR_ACTOR_EVENTS_SQL),
    (E.event_join_variants, E.EVENT_JOIN_VARIANTS_SQL),
    (E.event_global_index, E.EVENT_GLOBAL_INDEX_SQL),
    (E.event_position_join, E.EVENT_POSITION_JOIN_SQL),
    (E.event_cross_first_ten, E.EVENT_CROSS_FIRST_TEN_SQL),
    (E.actor_code_set_ops, E.ACTOR_CODE_SET_OPS_SQL),
    (E.event_sample, E.EVENT_SAMPLE_SQL),
    (E.event_stratified_sample, E.EVENT_STRATIFIED_SAMPLE_SQL),
    (E.event_random_split, E.EVENT_RANDOM_SPLIT_SQL),
    (E.event_shard_aggregates, E.EVENT_SHARD_AGGREGATES_SQL),
    (E.export_event_text, E.EXPORT_EVENT_TEXT_SQL),
    (E.upsert_news_events, E.UPSERT_NEWS_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_checking_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def _line(**over):
    fields = ["1", "20250101", "202501", "2025", "2025.0027"] + [""] * 20 + [
        "1", "036", "036", "03", "1", "4.0", "1", "1", "1", "-1.5"] + [
        "", "", "", "", "", "", ""] * 3 + ["20250101", ""]
    for i, v in over.items():
        fields[int(i[1:])] = v
    return "\t".join(fields)


def test_parse_rules(spark):
    # Made-up export lines for the test, some deliberately malformed.
    rows = [
        ("f", 1, _line()),                                  # valid, blanks everywhere
        ("f", 2, _line(f31="1.5")),                         # non-integer mentions
        ("f", 3, _line(f31="n/a")),
        ("f", 4, "\t".join(["1"] * 57)),                    # truncated
        ("f", 5, _line(f41="-12", f35="X1", f56="")),       # digits-or-zero fields
        ("f", 6, _line(f39="1 0")),                         # a space inside is no number
        ("f", 7, _line(f0="+900000000001", f39="34.0522")),
    ]
    lines = _lines(spark, rows)
    ev = {r.line_no: r for r in events_from_lines(lines).collect()}
    assert sorted(ev) == [1, 5, 7]
    assert ev[1].event_base_code == "036" and ev[1].actor1_code == ""
    assert ev[1].actor1_geo_lat == 0.0 and ev[1].source_url == ""
    assert ev[5].actor1_geo_feature_id == 0 and ev[5].actor1_geo_type == 0
    assert ev[5].date_added == 0
    assert ev[7].global_event_id == 900000000001 and ev[7].actor1_geo_lat == 34.0522
    rej = {r.line_no: r.reason for r in rejected_lines(lines).collect()}
    assert rej == {2: "bad_num_mentions", 3: "bad_num_mentions", 4: "field_count",
                   6: "bad_actor1_geo_lat"}


def test_upsert_is_idempotent(spark, sf001):
    events = E.load_events(spark, sf001)
    files = [r[0] for r in events.select("source_file").distinct().orderBy("source_file")
             .collect()]
    half = files[: len(files) // 2]
    one = E.merge_event_versions(None, events)
    a = E.merge_event_versions(None, events.filter(F.col("source_file").isin(half)))
    two = E.merge_event_versions(a, events.filter(~F.col("source_file").isin(half)))
    assert sorted(one.collect()) == sorted(two.collect())


def test_approx_distinct_within_tolerance(spark, sf001):
    events = E.load_events(spark, sf001)
    exact = events.select("year", "actor1_code").distinct().count()
    est = E.approx_distinct_year_actor(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.15 * exact
    by_year = {r.year: r.actors_estimate
               for r in E.approx_distinct_actors_by_year(spark, sf001).collect()}
    for r in events.groupBy("year").agg(F.countDistinct("actor1_code").alias("n")).collect():
        assert abs(by_year[r.year] - r.n) <= 0.15 * r.n


def test_random_split_is_exhaustive_and_disjoint(spark, sf001):
    split = E.event_random_split(spark, sf001)
    assert split.count() == E.load_events(spark, sf001).count()
    assert {r[0] for r in split.select("split").distinct().collect()} <= {0, 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_rollup(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(E.events_per_day_quad_class(spark, d), E.EVENTS_PER_DAY_QUAD_CLASS_SQL, d)


def test_decimals_may_have_exponents_and_outer_spaces(spark):
    rows = [("f", 1, _line(f30=" -8.1e-05 ", f34="+2E1", f39=" 1.5")), ("f", 2, _line(f30="1 5")),
            ("f", 3, _line(f30="1e")), ("f", 4, _line(f34="NaN"))]
    found = events_from_lines(_lines(spark, rows)).select("line_no", "goldstein_scale", "avg_tone", "actor1_geo_lat")
    assert [tuple(r) for r in found.collect()] == [(1, -8.1e-05, 20.0, 1.5)]


def test_merging_files_again_changes_nothing(spark, sf001):
    table = work_path(spark, "events")
    first = sorted(map(str, E.upsert_news_events(spark, sf001, table_dir=table).collect()))
    # The second call knows the merged files from the stored log alone.
    again = E.upsert_news_events(spark, sf001, batches=3, table_dir=table)
    assert sorted(map(str, again.collect())) == first
