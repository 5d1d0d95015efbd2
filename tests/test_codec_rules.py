"""Wire format, predicate, windows and keys on small hand-built inputs."""

import datetime as dt

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindle.functions.avro import encode_event, encode_string
from spindle.operators.codec import decode_binary_array, decode_records
from spindle.operators.events import (
    DEFAULT_QUERY, apply_sql, assign_windows, indicator_near_misses, match_indicators, time_key)
from spindle.schemas import EVENT_FIELDS
from spindle.sources.generate import template_messages

PRODUCER_EVENT = bytes.fromhex("02330e6261642e6578651039393939393939390c4261644b65791866616b654b657956616c7565")


def events_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in EVENT_FIELDS))


def test_encode_matches_golden_bytes(spark):
    df = events_df(spark, [("3", "bad.exe", "99999999", "BadKey", "fakeKeyValue"), ("é", "", "", "", "")])
    got = [bytes(r.v) for r in df.select(encode_event().alias("v")).collect()]
    assert got == [PRODUCER_EVENT, bytes.fromhex("04c3a900000000")]


@pytest.mark.parametrize("n,prefix", [(0, "00"), (63, "7e"), (64, "8001"), (8191, "fe7f"), (8192, "808001")])
def test_length_prefixes(spark, n, prefix):
    df = spark.createDataFrame([("a" * n,)], "s string")
    got = bytes(df.select(encode_string(F.col("s")).alias("b")).first().b)
    assert got[:len(prefix) // 2].hex() == prefix and len(got) == len(prefix) // 2 + n


def test_encode_fails_on_null_field(spark):
    df = events_df(spark, [("3", None, "", "", "")])
    with pytest.raises(Exception, match="null field"):
        df.select(encode_event()).collect()


@pytest.mark.parametrize("payload,reason", [
    (None, "null"), (b"", "empty"), (PRODUCER_EVENT[:-1], "malformed"), (bytes.fromhex("01"), "malformed"),
    (PRODUCER_EVENT + b"\x00", "malformed"), (bytes.fromhex("02ff00000000"), "malformed"),
    (b'{"event_type":"3"}', "malformed"), (PRODUCER_EVENT, None)])
def test_decode_reasons(payload, reason):
    fields, status = decode_binary_array(pa.array([payload], pa.binary()), 5)
    assert status.to_pylist() == [reason]
    if reason is None:
        assert [f[0].as_py() for f in fields] == ["3", "bad.exe", "99999999", "BadKey", "fakeKeyValue"]


def test_decode_modes(spark):
    df = spark.createDataFrame([(0, 1, PRODUCER_EVENT), (0, 2, None)], "partition int, offset long, value binary")
    assert decode_records(df, on_error="skip").count() == 1
    assert decode_records(df, on_error="keep").where("decode_error = 'null'").count() == 1
    with pytest.raises(Exception, match="partition=0, offset=2"):
        decode_records(df, on_error="fail").collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*[st.text(max_size=70)] * 5), min_size=1, max_size=20))
def test_decode_inverts_encode(spark, rows):
    from spindle.operators.events import with_encoded_event
    events = events_df(spark, rows)
    df = events.select(encode_event().alias("value"))
    back = decode_records(df, on_error="fail").select(*EVENT_FIELDS).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
    both = with_encoded_event(events, "framed").select((F.col("framed") == encode_event()).alias("same"))
    assert all(r.same for r in both.collect())


PREDICATE = [
    (("3", "bad.exe", "99999999"), True), (("3", "bad.exe", "0"), True), (("3", "ok.exe", "99999999"), True),
    (("3", "ok.exe", "0"), False), (("2", "bad.exe", "99999999"), False), (("03", "bad.exe", "99999999"), False),
    (("3", "BAD.EXE", "0"), False), (("3", "badxexe", "0"), False), (("3", "abad.exe", "999999999"), False),
    ((" 3", "bad.exe", "0"), False), (("3", "bad.exe ", "99999999 "), False),
]


def test_indicator_predicate_and_sql_agree(spark):
    df = events_df(spark, [t + ("k", "d") for t, _ in PREDICATE])
    want = sorted(t for t, keep in PREDICATE if keep)
    assert sorted(tuple(r)[:3] for r in match_indicators(df).collect()) == want
    assert sorted(tuple(r)[:3] for r in apply_sql(df, DEFAULT_QUERY).collect()) == want


def test_near_misses(spark):
    df = events_df(spark, [t + ("k", "d") for t, _ in PREDICATE])
    got = sorted(tuple(r)[:3] for r in indicator_near_misses(df).collect())
    assert got == sorted([("03", "bad.exe", "99999999"), ("3", "BAD.EXE", "0"), (" 3", "bad.exe", "0"),
                          ("3", "bad.exe ", "99999999 ")])


def test_windows_are_half_open_and_keep_every_row(spark):
    ts = [dt.datetime(2024, 1, 1, 0, 0, 4, 999000), dt.datetime(2024, 1, 1, 0, 0, 5), None,
          dt.datetime(2024, 1, 1, 0, 0, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    got = [(r.window_start, r.window_end) for r in assign_windows(df, "ts").collect()]
    base = dt.datetime(2024, 1, 1)
    assert got == [(base, base + dt.timedelta(seconds=5)), (base + dt.timedelta(seconds=5), base + dt.timedelta(seconds=10)),
                   (None, None), (base, base + dt.timedelta(seconds=5))]


def test_time_key_rounds_down(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 2, 0, 0, 0, 1900),)], "ts timestamp")
    assert bytes(df.select(time_key("ts").alias("k")).first().k) == b"1793577600001"


def test_template_messages_are_the_producer_event(spark):
    df = template_messages(spark, 1000, partitions=4)
    rows = df.groupBy("key", "value").count().collect()
    assert len(rows) == 1 and rows[0].key is None and bytes(rows[0].value) == PRODUCER_EVENT and rows[0]["count"] == 1000


def test_invalid_utf8_is_malformed_among_valid_rows():
    good = bytes.fromhex("04c3a900000000")
    bad = bytes.fromhex("04c3280000000000")[:-1]  # made-up payload: 'Ã(' is not valid UTF-8
    fields, status = decode_binary_array(pa.array([good, bad, good], pa.binary()), 5)
    assert status.to_pylist() == [None, "malformed", None]
    assert fields[0].to_pylist() == ["é", None, "é"]


def test_template_stream_publishes_one_batch_per_run(spark, tmp_dir):
    from spindle.sources.generate import template_stream
    from spindle.streaming.jobs import run_to_completion, start_template_load
    out, ck = tmp_dir + "/topic", tmp_dir + "/ck"
    for _ in range(2):
        run_to_completion(start_template_load(template_stream(spark, 250, partitions=3), ck, output=out))
    rows = spark.read.parquet(out).groupBy("key", "value").count().collect()
    assert len(rows) == 1 and bytes(rows[0].value) == PRODUCER_EVENT and rows[0]["count"] == 500


def test_frame_encoder_matches_golden_bytes_and_rejects_nulls(spark):
    from spindle.operators.events import with_encoded_event
    df = events_df(spark, [("3", "bad.exe", "99999999", "BadKey", "fakeKeyValue"), ("é", "", "", "", "")])
    got = sorted(bytes(r.v) for r in with_encoded_event(df, "v").collect())
    assert got == sorted([PRODUCER_EVENT, bytes.fromhex("04c3a900000000")])
    with pytest.raises(Exception, match="null field"):
        with_encoded_event(events_df(spark, [("3", "x", None, "", "")]), "v").collect()


def test_prefilter_keeps_every_payload_whose_first_field_can_be_the_type(spark):
    from spindle.operators.events import leading_field_may_equal
    # Made-up payloads: '3' with a minimal and with a non-minimal (two-byte) length, other types, junk.
    rows = [(1, bytes.fromhex("0233") + bytes(4)), (2, bytes.fromhex("820033") + bytes(4)),
            (3, bytes.fromhex("0232") + bytes(4)), (4, bytes.fromhex("043033") + bytes(4)), (5, b""), (6, None),
            (7, PRODUCER_EVENT)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    kept = sorted(r.offset for r in df.where(leading_field_may_equal("3")).collect())
    assert kept == [1, 2, 7]
    decoded = decode_records(df.withColumn("partition", F.lit(0)), on_error="skip").where("event_type = '3'")
    assert sorted(r.offset for r in decoded.collect()) == kept


def test_overlong_and_overflowing_varints_are_malformed():
    # Made-up payloads: a non-minimal but valid two-byte prefix, a ten-byte prefix overflowing
    # 64 bits, and an eleven-byte prefix.
    fine = bytes.fromhex("8200") + b"3" + bytes(4)
    overflow = bytes.fromhex("80808080808080808002") + bytes(4)
    too_long = bytes.fromhex("8080808080808080808000") + bytes(4)
    _, status = decode_binary_array(pa.array([fine, overflow, too_long], pa.binary()), 5)
    assert status.to_pylist() == [None, "malformed", "malformed"]


def _decode_one(payload, n_fields=5):
    """Plain per-row decoder, written independently for comparison."""
    if payload is None:
        return None, "null"
    if len(payload) == 0:
        return None, "empty"
    pos, out = 0, []
    for _ in range(n_fields):
        value, shift, size = 0, 0, 0
        while True:
            if pos >= len(payload) or size == 10:
                return None, "malformed"
            b = payload[pos]
            if size == 9 and b > 1:
                return None, "malformed"
            value |= (b & 0x7F) << shift
            pos, shift, size = pos + 1, shift + 7, size + 1
            if b < 0x80:
                break
        if value & 1:
            return None, "malformed"
        length = value >> 1
        if pos + length > len(payload):
            return None, "malformed"
        try:
            out.append(payload[pos:pos + length].decode("utf-8"))
        except UnicodeDecodeError:
            return None, "malformed"
        pos += length
    if pos != len(payload):
        return None, "malformed"
    return out, None


def _encode_py(fields):
    out = b""
    for f in fields:
        data = f.encode("utf-8")
        n = 2 * len(data)
        while True:
            if n < 0x80:
                out += bytes([n])
                break
            out += bytes([(n & 0x7F) | 0x80])
            n >>= 7
        out += data
    return out


_payload = st.one_of(
    st.none(), st.binary(max_size=30),
    st.lists(st.text(max_size=20), min_size=5, max_size=5).map(_encode_py),
    st.tuples(st.lists(st.text(max_size=20), min_size=5, max_size=5).map(_encode_py),
              st.integers(0, 40), st.integers(0, 255)).map(
        lambda t: t[0][:t[1]] + bytes([t[2]]) + t[0][t[1] + 1:] if t[0] else t[0]),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(_payload, min_size=1, max_size=40))
def test_vectorized_decoder_equals_a_plain_decoder(payloads):
    fields, status = decode_binary_array(pa.array(payloads, pa.binary()), 5)
    cols = [f.to_pylist() for f in fields]
    for i, p in enumerate(payloads):
        want_fields, want_status = _decode_one(p)
        assert status[i].as_py() == want_status, (p, status[i])
        got = [c[i] for c in cols]
        assert got == (want_fields if want_fields is not None else [None] * 5), p
