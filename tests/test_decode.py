"""Decoding edge cases, quarantine reasons, and the encode/decode round trip."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from authwatch.operators import decode as dec
from tests.rows import BASE, payload, topic


def _decode_one(spark, raw: bytes | None):
    df = topic(spark, [(raw, BASE + 5)])
    out = dec.decode(df, keep=["record_id"]).select("ip", "action", "port", "ts", F.unix_micros("event_time").alias("us"))
    return out.first()


def test_fractional_seconds_and_truncation(spark):
    r = _decode_one(spark, payload(ts=BASE + 0.5))
    assert r.us == (BASE * 1_000_000) + 500_000
    r = _decode_one(spark, b'{"ip": "a", "action": "x", "port": 22, "ts": 1704067229.9999996}')
    assert r.us == 1704067229_999_999


def test_not_an_object_gives_nulls(spark):
    # Broken payloads made up for the test.
    for raw in [b"not json", b"", b'[{"ip": "a", "ts": 1.5}]', b'{"ip": "a", "ts": 1', None]:
        r = _decode_one(spark, raw)
        assert (r.ip, r.action, r.port, r.ts, r.us) == (None, None, None, None, None), raw


def test_text_after_the_object_gives_nulls(spark):
    # Payloads made up for the test: whole objects with something behind them.
    for tail in [b' {"ip": "b"}', b" tail}", b"}", b', {"ip": "b"}', b'] [{"ip": "b"}']:
        r = _decode_one(spark, b'{"ip": "a", "ts": 1.5}' + tail)
        assert (r.ip, r.action, r.port, r.ts) == (None, None, None, None), tail
    for field in [b'{"a": {"b": 1}}', b'"}"', b'"} {"', b"[{}, {}]"]:
        r = _decode_one(spark, b'{"ip": "a", "ts": 1.5, "extra": ' + field + b"} \n")
        assert (r.ip, r.ts) == ("a", 1.5), field


def test_numeric_addresses_keep_their_digits(spark):
    for digits in ["7", "12.50", "1.0", "1e3", "-2.5E-7", "12345678901234567890"]:
        assert _decode_one(spark, f'{{"ip": {digits}, "ts": 1.5}}'.encode()).ip == digits
    assert _decode_one(spark, b'{"ip": "12.50", "ts": 1.5}').ip == "12.50"


def test_times_inside_nested_objects_do_not_count(spark):
    r = _decode_one(spark, b'{"ip": "a", "extra": {"ts": "soon"}, "ts": NaN}')
    assert math.isnan(r.ts)
    r = _decode_one(spark, b'{"ip": "a", "extra": {"ts": NaN}, "ts": "NaN"}')
    assert r.ts is None


def test_raw_control_character_stays_in_the_string(spark):
    r = _decode_one(spark, b'{"ip": "10.0.0.12\t", "action": "connect", "port": 22, "ts": 1.5}')
    assert (r.ip, r.action, r.ts) == ("10.0.0.12\t", "connect", 1.5)


def test_wrong_field_types(spark):
    r = _decode_one(spark, b'{"ip": "a", "action": "x", "port": 22, "ts": "1704067200.5"}')
    assert (r.ip, r.port, r.ts, r.us) == ("a", 22, None, None)
    r = _decode_one(spark, b'{"ip": "a", "action": "x", "port": "22", "ts": 1.5}')
    assert (r.port, r.ts) == (None, 1.5)
    r = _decode_one(spark, b'{"ip": 7, "action": "x", "port": 22, "ts": 1.5}')
    assert r.ip == "7"
    r = _decode_one(spark, b'{"action": "x", "port": 22, "ts": 1.5, "extra": {"a": [1]}}')
    assert (r.ip, r.action) == (None, "x")
    r = _decode_one(spark, b'{"ip": "a", "action": "x", "port": 99999999999, "ts": 1.5}')
    assert r.port is None


def test_non_finite_and_out_of_range_times(spark):
    r = _decode_one(spark, b'{"ip": "a", "action": "x", "port": 22, "ts": NaN}')
    assert math.isnan(r.ts) and r.us is None
    # A quoted "NaN" is a string, not a number.
    r = _decode_one(spark, b'{"ip": "a", "action": "x", "port": 22, "ts": "NaN"}')
    assert r.ts is None and r.us is None
    r = _decode_one(spark, b'{"ip": "a", "action": "x", "port": 22, "ts": 1e30}')
    assert r.ts == 1e30 and r.us is None
    r = _decode_one(spark, b'{"ip": "a", "action": "x", "port": 22, "ts": 1704067200000}')
    assert r.us == 1704067200000 * 1_000_000  # milliseconds are not corrected


def test_action_kept_exactly(spark):
    for action in ["LOGIN_FAIL", "login_fail ", "login​fail", "lоgin_fail"]:
        assert _decode_one(spark, payload(action=action)).action == action


def test_quarantine_reasons_in_order(spark):
    items = [
        (b"[1, 2]", BASE),
        (b'{"action": "x", "ts": 1704067200.0}', BASE),
        (payload(ip=""), BASE),
        (payload(action=None), BASE),
        (payload(ts="soon"), BASE),
        (payload(ts=BASE + 601.0), BASE),
        (payload(ip="1" * 65), BASE),
        (payload(action="a" * 33), BASE),
        (payload(ts=BASE + 599.0, action="LOGIN_FAIL "), BASE),
        (b'{"port": "22"}', BASE),
    ]
    out = dec.quarantine(topic(spark, items)).orderBy("record_id").collect()
    assert [r.reason for r in out] == [
        "undecodable",
        "no_ip",
        "no_ip",
        "no_action",
        "bad_time",
        "future_time",
        "long_ip",
        "long_action",
        None,
        "no_ip",
    ]
    assert [r.quarantined for r in out] == [r.reason is not None for r in out]


def test_may_hold_text_is_a_superset(spark):
    items = [
        (payload(action="login_fail"), BASE),
        (b'{"ip": "a", "action": "login\\u005ffail", "port": 22, "ts": 1704067201.0}', BASE),
        (payload(action="login_ok"), BASE),
    ]
    df = topic(spark, items)
    kept = dec.decode(df.where(dec.may_hold_text("value", "login_fail"))).where(F.col("action") == "login_fail").count()
    assert kept == dec.decode(df).where(F.col("action") == "login_fail").count() == 2


text = st.one_of(st.none(), st.text(max_size=40))
number = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
port = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(text, text, port, number), min_size=1, max_size=20))
def test_encode_then_decode_is_identity(spark, rows):
    df = spark.createDataFrame(rows, "ip string, action string, port int, ts double")
    encoded = dec.encode(df, skip_empty=False)
    back = dec.decode(encoded).select("ip", "action", "port", "ts")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_encode_skips_empty_rows(spark):
    df = spark.createDataFrame([(None, None, None, None), ("a", None, None, None)], "ip string, action string, port int, ts double")
    assert dec.encode(df).count() == 1
