"""Column expressions. The malformed payloads here are made up for the tests."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col, lit

from tests.support.rows import (
    make_order_event,
    create_df,
    make_referral_event,
    collect_rows,
    utc,
)
from vouchline.functions import emails, payloads, times
from vouchline.functions.keys import surrogate_key
from vouchline.operators.attribution import parse_order_json


def assert_column_function_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    input_df = create_df(spark, f"given {data_type}", [(value,) for value in cases])
    assert (
        dict(collect_rows(input_df.withColumn("result", column_fn(col("given")))))
        == cases
    )


def test_normalize_email_only_trims_spaces_and_lowercases(spark):
    cases = {
        " A@Example.com  ": "a@example.com",
        "ZOË @x\t": "zoë @x\t",
        "  ": "",
        None: None,
    }
    assert_column_function_results(spark, emails.normalize_email, cases)


def test_drop_plus_tag_stops_at_first_at_sign(spark):
    cases = {
        "a+b@x": "a@x",
        "a+b+c@x+y@z": "a@x+y@z",
        "+b@x": "@x",
        "a+\nb@x": "a@x",
        "a@x+y@z": "a@x+y@z",
        "a+b": "a+b",
        None: None,
    }
    assert_column_function_results(spark, emails.drop_plus_tag, cases)


def test_is_plausible_email_requires_single_inner_at_sign(spark):
    invalid_cases = dict.fromkeys(["a@", "@b", "a@@b", "a@b@c", "ab", "", None], False)
    assert_column_function_results(
        spark, emails.is_plausible_email, {"a@b": True, "\t@\n": True, **invalid_cases}
    )


def test_extracts_referrer_by_position_and_by_key(spark):
    cases = {
        '{"affiliate_id":"A1"}': ("A1", "A1"),
        '{"affiliate_id": " a1 "}': (" a1 ", " a1 "),
        '{"affiliate_id":"A\\u0031"}': ("A\\u0031", "A1"),
        '{"affiliate_id":""}': (None, None),
        '{"affiliate_id":null}': (None, None),
        '{"affiliate_id":77}': (None, "77"),
        f'{{"affiliate_id":{10**39}}}': (None, str(10**39)),
        '{"affiliate_id":"A1"},"more":2': ("A1", None),
        '{"affiliate_id":7.5}': (None, None),
        '{"affiliate_id":true}': (None, None),
        '{"affiliate_id":"true"}': ("true", "true"),
        '{"affiliate_id":["A1"]}': ("A1", None),
        '{"src":"ad","affiliate_id":"A1"}': ("ad", "A1"),
        '{"affiliate-id":"A1"}': ("A1", None),
        '{"AFFILIATE_ID":"A1"}': (None, None),
        '{"affiliate_id"=>"A1"}': ("A1", None),
        '{"affiliate_id":"A1"} more': ("A1", None),
        '{"affiliate_id":"A1': ("A1", None),
        '[{"affiliate_id":"A1"}]': ("A1", None),
        "A1": (None, None),
        None: (None, None),
    }
    assert_column_function_results(
        spark, payloads.referrer_by_position, {tag: cases[tag][0] for tag in cases}
    )
    assert_column_function_results(
        spark, payloads.referrer_by_key, {tag: cases[tag][1] for tag in cases}
    )


def test_is_json_object_accepts_only_single_well_formed_object(spark):
    valid_inputs = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"complete": false}']
    invalid_inputs = [
        "",
        "null",
        "[{}]",
        '"{}"',
        "{",
        "{}}",
        "{}{}",
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid_inputs += ['{},"a":1', '{},"complete":true} junk', '{},"value":{}', "{}] ["]
    cases = dict.fromkeys(valid_inputs, True) | dict.fromkeys(
        [*invalid_inputs, None], False
    )
    assert_column_function_results(spark, payloads.is_json_object, cases)


def test_parse_order_json_returns_nulls_for_malformed_events(spark):
    valid_event = make_referral_event("R1", "s1")
    cases = {
        valid_event: ('{"affiliate_id": "R1"}', "s1"),
        make_order_event({"z": 1, "affiliate_id": "é"}, 'a"b'): (
            '{"z":1,"affiliate_id":"é"}',
            "ab",
        ),
        make_order_event(None): (None, None),
        '{"purchase": {"contact": "nobody", "subscription_id": 7}}': (None, "7"),
        **{valid_event[:length]: (None, None) for length in range(len(valid_event))},
        valid_event + "}": (None, None),
        valid_event + valid_event: (None, None),
        valid_event + ',"event":"purchase"': (None, None),
        valid_event + ',"complete":true} junk': (None, None),
        '{},"value":' + valid_event: (None, None),
        f"[{valid_event}]": (None, None),
        None: (None, None),
    }
    parsed_df = parse_order_json(
        create_df(spark, "json string", [(event,) for event in cases])
    )
    assert {
        event: (tag, subscription_id)
        for event, tag, subscription_id in collect_rows(parsed_df)
    } == cases


def test_surrogate_key_format_is_stable(spark):
    cases = {
        "a@example.com": "93e12f68683ae7fd3b083cd74a5906e2",
        None: "0298c501c2dd93811ba08ebc7075347f",
    }
    assert_column_function_results(
        spark, lambda email: surrogate_key(email, lit(date(2024, 3, 1))), cases
    )
    cases = {"R1": "d019d24d1afb54125f89d0a564b474cf"}
    assert_column_function_results(
        spark, lambda referrer: surrogate_key(referrer, lit(1)), cases
    )


def test_shift_to_utc_ignores_session_time_zone_dst(spark):
    timestamp_strs = [
        "2024-09-29 03:00",
        "2024-04-07 03:00",
        "1969-12-31 16:59:59.999999",
    ]
    cases = {
        datetime.fromisoformat(text): utc(text) + timedelta(hours=7)
        for text in timestamp_strs
    }
    cases[None] = None
    assert_column_function_results(
        spark, lambda ts: times.shift_to_utc(ts, 7), cases, "timestamp_ntz"
    )


def test_timestamp_truncation_and_formatting_use_utc(spark):
    timestamp_strs = [
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
        "1969-12-31 23:59:59.5",
        "9000-12-31",
    ]
    reference_fns = {
        times.utc_hour: lambda ts: ts.replace(minute=0, second=0, microsecond=0),
        times.utc_day: datetime.date,
        times.utc_month: lambda ts: f"{ts:%Y-%m}",
        times.utc_text: lambda ts: f"{ts:%Y-%m-%d %H:%M:%S.%f}",
    }
    for column_fn, reference_fn in reference_fns.items():
        cases = {ts: reference_fn(ts) for ts in map(utc, timestamp_strs)}
        assert_column_function_results(
            spark, column_fn, cases | {None: None}, "timestamp"
        )


def test_as_utc_treats_naive_datetime_as_utc():
    assert times.as_utc(datetime(2025, 1, 1, 5)) == utc("2025-01-01 05:00")
    assert (
        times.as_utc(datetime(2025, 1, 1, 7, tzinfo=timezone(timedelta(hours=2)))).hour
        == 5
    )
