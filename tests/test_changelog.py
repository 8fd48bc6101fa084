"""Collapsing appended changelogs and removing retried inserts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from authwatch.functions.columns import trailing_range
from authwatch.operators import changelog
from tests.rows import alerts, counts


def test_latest_prefers_count_then_insert_time_then_id(spark):
    a = alerts(
        spark,
        [
            (1, "s1", 0, "a", "r", 6, "medium", 10),
            (2, "s1", 0, "a", "r", 11, "high", 20),
            (3, "s1", 0, "a", "r", 11, "high", None),  # NULL insert time is the oldest
            (4, "s1", 0, "a", "r", 11, "HIGH", 20),  # same time, greater id wins
            (5, "s2", 0, "a", "r", 7, "medium", 15),
        ],
    )
    rows = {(r.sensor, r["count"], r.severity) for r in changelog.latest_alerts(a).collect()}
    assert rows == {("s1", 11, "HIGH"), ("s2", 7, "medium")}


def test_latest_event_counts_and_final_counts(spark):
    c = counts(
        spark,
        [
            (1, "s", 0, 30, "login_ok", 3, 5),
            (2, "s", 0, 30, "login_ok", 8, 9),
            (3, "s", 0, 3600, "login_ok", 100, 9),
            (4, "s", 0, 30, None, 2, 9),
        ],
    )
    latest = {(r.action, r["count"]) for r in changelog.latest_event_counts(c).collect()}
    # The hourly bulk row shares the key (sensor, window_start, action) and has the greatest count.
    assert latest == {("login_ok", 100), (None, 2)}
    finals = {(r.action, r["count"]) for r in changelog.final_counts(c, 30).collect()}
    assert finals == {("login_ok", 8), (None, 2)}


def test_dedup_keeps_first_insert(spark):
    a = alerts(
        spark,
        [
            (1, "s", 0, "a", "r", 6, "medium", 10),
            (2, "s", 0, "a", "r", 6, "medium", 40),  # retry of id 1
            (3, "s", 0, "a", "r", 7, "medium", 40),
            (4, "s2", 0, "a", "r", 6, "medium", 40),  # another sensor
        ],
    )
    assert sorted(r.id for r in changelog.dedup_retries(a).collect()) == [1, 3, 4]


row = st.tuples(
    st.integers(1, 10_000),
    st.sampled_from(["s1", "s2"]),
    st.sampled_from([0, 30, 60]),
    st.sampled_from(["a", "b"]),
    st.sampled_from(["r1", "r2"]),
    st.integers(1, 20),
    st.sampled_from(["medium", "high"]),
    st.one_of(st.none(), st.integers(0, 100)),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30, unique_by=lambda r: r[0]))
def test_latest_matches_a_sort_and_is_idempotent(spark, rows):
    a = alerts(spark, rows)
    got = {(r.sensor, r.ip, r.rule, r.window_start, r["count"], r.severity) for r in changelog.latest_alerts(a).collect()}
    # Brute force: best row per key by (count, created_at with NULL oldest, id).
    best = {}
    for i, s, w, ip, rule, c, sev, ca in rows:
        key = (s, w, ip, rule)
        rank = (c, -1 if ca is None else ca, i)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (s, ip, rule, w, c, sev))
    want = {(s, ip, rule, w, c, sev) for _, (s, ip, rule, w, c, sev) in best.values()}
    assert {(s, ip, rule, int(ws.timestamp()) - 1704067200, c, sev) for s, ip, rule, ws, c, sev in got} == want
    once = changelog.dedup_retries(a)
    assert changelog.dedup_retries(once).count() == once.count()


def test_trailing_range():
    start, end = trailing_range("2026-02-10 12:00:00")
    assert (end - start).total_seconds() == 3600 and end.hour == 12 and end.tzinfo is not None
