"""Decoding of feed values: valid readings and the first failing reason."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from roadflow.functions import readings as R
from roadflow.operators import feed as FD

# (value, expected monitor_id, expected speed, expected reason); the first is a usual message,
# the others are made up for the test
CASES = [
    ('{"monitor_id":"0013","speed":"043"}', "0013", 43, None),
    ('{"speed":"000","monitor_id":"0001","x":"y"}', "0001", 0, None),
    ('{"monitor_id":"0002","speed":43}', "0002", 43, None),
    ('{"monitor_id":"0002","speed":" 43"}', "0002", 43, None),
    ('{"monitor_id":"0002","speed":"43 "}', "0002", 43, None),
    ('{"monitor_id":"0002","speed":"\\t43\\n"}', "0002", 43, None),
    ('{ "monitor_id" : "0003", "speed" : "014" }', "0003", 14, None),
    ('{"monitor_id":" 0003","speed":"014"}', " 0003", 14, None),
    ('{"monitor_id":"13","speed":"059"}', "13", 59, None),
    ('{"monitor_id":"0002","speed":"2147483647"}', "0002", 2147483647, None),
    ('{"monitor_id":"0002","speed":"000000000000000057"}', "0002", 57, None),
    ('{"monitor_id":"0002"}', None, None, "missing_speed"),
    ('{"monitor_id":"0002","speed":null}', None, None, "missing_speed"),
    ('{"speed":"010"}', None, None, "missing_id"),
    ('{"monitor_id":null,"speed":"010"}', None, None, "missing_id"),
    ('{"monitor_id":13,"speed":"010"}', None, None, "missing_id"),
    ('{"monitor_id":"0002","speed":"4.5"}', None, None, "bad_speed"),
    ('{"monitor_id":"0002","speed":4.5}', None, None, "bad_speed"),
    ('{"monitor_id":"0002","speed":"99999999999"}', None, None, "bad_speed"),
    ('{"monitor_id":"0002","speed":"2147483648"}', None, None, "bad_speed"),
    ('{"monitor_id":"0002","speed":"-5"}', None, None, "bad_speed"),
    ('{"monitor_id":"0002","speed":-5}', None, None, "bad_speed"),
    ('{"monitor_id":"0002","speed":""}', None, None, "bad_speed"),
    ('{"monitor_id":"0002","speed":"\uff10\uff15"}', None, None, "bad_speed"),
    ('{"monitor_id":"0002","speed":true}', None, None, "bad_speed"),
    ('{"monitor_id":"0002","speed":"\u00a057"}', None, None, "bad_speed"),
    ('{"monitor_id":"0007","speed":"027"', None, None, "malformed"),
    ("monitor_id=0020 speed=030", None, None, "malformed"),
    ("not json", None, None, "malformed"),
    ("", None, None, "malformed"),
    (None, None, None, "malformed"),
    ('{"monitor_id":"0002","speed":"043","x":1,"x":2}', "0002", 43, None),
    ('{"monitor_id":"0002","speed":"043"}}', None, None, "malformed"),
    ('{"monitor_id":"0002","speed":"043"} junk}', None, None, "malformed"),
    ('{"monitor_id":"0002","speed":"043"}{"speed":"044"}', None, None, "malformed"),
    ('{"monitor_id":"0002","speed":"043"},{"speed":"044"}', None, None, "malformed"),
    ('{"monitor_id":"0002","speed":"043"}\n', "0002", 43, None),
    ('{"monitor_id":"0002","speed":-0}', None, None, "bad_speed"),
    ('{"monitor_id":"0002","x":{"speed":1},"speed" : -0 }', None, None, "bad_speed"),
    ('{"monitor_id":"0002","speed":57,"delta":{"speed":-0.5}}', "0002", 57, None),
    ('{"monitor_id":"0002","speed":0,"delta":{"speed":-0}}', "0002", 0, None),
    ('{"monitor_id":"a\\"speed\\":-0,","speed":0}', 'a"speed":-0,', 0, None),
    ("[1, 2]", None, None, "malformed"),
    ('"text"', None, None, "malformed"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, 0, v) for i, (v, *_rest) in enumerate(CASES)]
    msgs = (spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, value string")
            .withColumn("arrival_ts", F.lit("2026-03-04 00:00:00").cast("timestamp")))
    out = FD.decode_messages(msgs).select("msg_offset", "monitor_id", "speed", "reason").collect()
    return {r["msg_offset"]: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(decoded, i):
    value, mid, speed, reason = CASES[i]
    row = decoded[i]
    assert row["reason"] == reason, value
    if reason is None:
        assert row["monitor_id"] == mid
        assert row["speed"] == speed


def test_copies_count_once_and_retries_twice(spark):
    # made-up records: offset 1 delivered twice, offset 2 repeats its value under a new offset
    value = '{"monitor_id":"0005","speed":"040"}'
    rows = [(1, 0, value), (1, 0, value), (2, 0, value), (3, 0, "junk"), (3, 0, "junk")]
    msgs = (spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, value string")
            .withColumn("arrival_ts", F.lit("2026-03-04 00:00:10").cast("timestamp")))
    assert FD.valid_readings(msgs).count() == 2
    assert FD.rejected_messages(msgs).count() == 1
    bucket = FD.minute_buckets(msgs).collect()
    assert [(b.monitor_id, b.speed_sum, b.vehicle_count) for b in bucket] == [("0005", 80, 2)]


def test_encode_round_trip(spark):
    rows = [(1, 0, "0005", 57), (2, 0, 'we"ird\\id', 1234), (3, 0, "0001", 0)]
    readings = (spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, monitor_id string, speed int")
                .withColumn("ts", F.lit("2026-03-04 00:00:10").cast("timestamp")))
    encoded = FD.encode_readings(readings)
    values = {r.msg_offset: r.value for r in encoded.collect()}
    assert values[1] == '{"monitor_id":"0005","speed":"057"}'
    assert values[3] == '{"monitor_id":"0001","speed":"000"}'
    back = FD.valid_readings(encoded).select("msg_offset", "monitor_id", "speed").collect()
    assert sorted((r.msg_offset, r.monitor_id, r.speed) for r in back) == sorted((o, m, s) for o, _, m, s in rows)


def test_fail_mode_raises_on_invalid(spark):
    # made-up records: one valid reading and one broken value
    rows = [(1, 0, '{"monitor_id":"0005","speed":"040"}'), (2, 0, "broken")]
    msgs = (spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, value string")
            .withColumn("arrival_ts", F.lit("2026-03-04 00:00:10").cast("timestamp")))
    assert FD.parse_readings(msgs, "reject").count() == 1
    with pytest.raises(Exception, match="malformed"):
        FD.parse_readings(msgs, "fail").collect()


def test_a_filter_on_decoded_fields_decodes_once(spark):
    messages = spark.createDataFrame([(1, "x")], "msg_offset long, value string")
    plan = FD.decode_messages(messages).where("reason_code = 0")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[0-9]{1,64}") == 1


def test_canonical_messages_are_decoded_in_compiled_code(spark):
    messages = spark.createDataFrame([(1, "x")], "msg_offset long, value string")
    plan = FD.decode_messages(messages)._jdf.queryExecution().executedPlan().toString()
    generator = next(line for line in plan.splitlines() if "Generate" in line)
    assert "lambda" not in generator and "*(" in generator  # a star marks compiled steps


def test_valid_records_are_dropped_before_rejects_are_compared(spark):
    messages = spark.createDataFrame([], "msg_partition int, msg_offset long, arrival_ts timestamp, value string")
    plan = FD.rejected_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Aggregate") < plan.rindex("Filter")


def test_plain_ids_are_encoded_without_a_json_writer(spark):
    # made-up readings: a plain one, long speeds, and ids that JSON must escape or that are not plain digits
    rows = [("0042", 7), ("0042", 999), ("0042", 1234), ('a"b', 57), ("\u0663", 57), ("", 0), ("12\n", 5)]
    value = R.encode_reading("monitor_id", "speed")
    got = spark.createDataFrame(rows, "monitor_id string, speed int").select("monitor_id", "speed", value.alias("value")).collect()
    assert {(r.monitor_id, r.speed): r.value for r in got} == {
        (m, s): json.dumps({"monitor_id": m, "speed": f"{s:03d}"}, ensure_ascii=False, separators=(",", ":")) for m, s in rows}
    assert "concat" in str(value)


def test_plain_texts_are_read_as_the_parser_reads_them(spark):
    # made-up texts: other order and spacing, numbers, and near misses that only the parser may judge
    plain = ['{"speed":"057","monitor_id":"0042"}', '{"monitor_id":"0042","speed":57}', '{ "monitor_id" : "0042" , "speed" : " 057 " }',
             '{"speed":0,"monitor_id":"7"}', '{"speed": 999999999 ,"monitor_id":"0042"}']
    others = ['{"monitor_id":"0042","speed":057}', '{"monitor_id":"0042","speed":-0}', '{"monitor_id":"0042","speed":"5 7"}',
              '{"monitor_id":" 0042","speed":"057"}', '{"monitor_id":"0042","speed":5.0}', '{"monitor_id":42,"speed":"057"}',
              '{"monitor_id":"0042","speed":"057"', '{"speed":"057","speed":"058"}', '{"monitor_id":"0042","speed":"057"}\n', "", None]
    value = F.col("value")
    texts = spark.createDataFrame([(t,) for t in plain + others], "value string")
    assert {r[0] for r in texts.where(R.is_plain(value)).collect()} == set(plain)
    parsed = texts.select("value", R.decoded_fields(value).alias("f")).select("value", "f.*").collect()
    valid = [r for r in FD.decode(texts, ["value"]).collect()]
    key = lambda r: (str(r["value"]), r["reason_code"], *((r["monitor_id"], r["speed"]) if r["reason_code"] == 0 else ()))
    assert sorted(map(key, valid)) == sorted(map(key, parsed))
