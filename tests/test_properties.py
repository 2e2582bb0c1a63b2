"""Random small inputs against brute-force Python versions of the operators."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings, strategies as st

from skipwise.operators.asof import AsOfSide, asof_join
from skipwise.operators.ranges import trailing_counts_at

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
keys = st.sampled_from(["a", "b", "c", None])
minutes = st.integers(min_value=0, max_value=600)

feature_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), minutes, st.one_of(st.none(), st.integers(0, 99))),
                        max_size=12, unique_by=lambda r: (r[0], r[1]))
left_rows = st.lists(st.tuples(keys, minutes), min_size=1, max_size=12)


def _minutes(t):
    """Minutes after BASE of a collected (session-UTC, zone-less) timestamp."""
    return int((t.replace(tzinfo=timezone.utc) - BASE).total_seconds() // 60)


def brute_asof(feats, lefts, ttl_min):
    out = []
    for k, t in lefts:
        cands = [(s, v) for fk, s, v in feats if k is not None and fk == k and t - ttl_min <= s <= t]
        out.append((k, t, max(cands)[1] if cands else None, max(cands)[0] if cands else None))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feats=feature_rows, lefts=left_rows, ttl=st.integers(1, 240), cell=st.integers(1, 300))
def test_asof_join_matches_brute_force(spark, feats, lefts, ttl, cell):
    fdf = spark.createDataFrame([(k, BASE + timedelta(minutes=s), v) for k, s, v in feats] or [("z", BASE, 0)],
                                "key string, event_timestamp timestamp, v int")
    ldf = spark.createDataFrame([(k, BASE + timedelta(minutes=t)) for k, t in lefts], "key string, event_timestamp timestamp")
    side = AsOfSide(fdf, "key", ("v",), timedelta(minutes=ttl), "matched")
    got = asof_join(ldf, [side], "event_timestamp", timedelta(minutes=cell)).collect()
    got = sorted(((r.key, _minutes(r.event_timestamp), r.v, None if r.matched is None else _minutes(r.matched))
                  for r in got), key=repr)
    assert got == brute_asof(feats if feats else [("z", 0, 0)], lefts, ttl)


events = st.lists(st.tuples(st.sampled_from(["a", "b"]), minutes, st.one_of(st.none(), st.booleans())), max_size=20)
points = st.lists(st.tuples(st.sampled_from(["a", "b"]), minutes), min_size=1, max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(evs=events, pts=points, length=st.integers(1, 120))
def test_trailing_counts_match_brute_force(spark, evs, pts, length):
    edf = spark.createDataFrame([(k, BASE + timedelta(minutes=m), f) for k, m, f in evs] or [("z", BASE, None)],
                                "key string, event_timestamp timestamp, skipped boolean")
    pdf = spark.createDataFrame([(i, k, BASE + timedelta(minutes=m)) for i, (k, m) in enumerate(pts)],
                                "id int, key string, event_timestamp timestamp")
    got = sorted((r.id, r.plays, r.skips) for r in
                 trailing_counts_at(pdf, edf, "key", timedelta(minutes=length)).collect())
    want = []
    for i, (k, m) in enumerate(pts):
        inside = [f for ek, em, f in evs if ek == k and m - length <= em < m]
        want.append((i, len(inside), sum(1 for f in inside if f)))
    assert got == sorted(want)
