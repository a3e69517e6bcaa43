"""Randomly damaged order events, made up for the test, against Python's strict JSON parser."""

import json
import re
from random import Random

from tests.support.rows import (
    make_order_event,
    create_df,
    make_referral_event,
    collect_rows,
)
from vouchline.functions.payloads import is_json_object
from vouchline.reports.orders import inspect_order_payloads

VALID_EVENTS = [
    make_referral_event("R1", "sub_1"),
    make_order_event('{"via":"ad","affiliate_id":77}'),
    make_order_event({"affiliate_id": "é", "slot": [1, None]}, "sub_2"),
    '{"note": "it\'s \\"fine\\"", "purchase": {"contact": {"cart_affiliate_id": "X"}}, "n": 12}',
]
INSERTIONS = [*"{}[]\",:\\' \t\n\0x7", "null", '"":']


def mutate_payload(payload: str, rng: Random) -> str:
    for _ in range(rng.randint(1, 2)):
        offset = rng.randrange(len(payload) + 1)
        payload = (
            payload[:offset]
            + rng.choice(["", *INSERTIONS])
            + payload[offset + rng.randint(0, 2) :]
        )
    return payload


def try_parse_json(text: str | None) -> object:
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def get_nested_field(value: object, *path: str) -> object:
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def to_json_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def reference_parse_event(payload: str) -> tuple:
    tag = to_json_text(
        get_nested_field(
            try_parse_json(payload), "purchase", "contact", "cart_affiliate_id"
        )
    )
    subscription_id = to_json_text(
        get_nested_field(try_parse_json(payload), "purchase", "subscription_id")
    )
    tokens = tag.split('"') if tag and re.search("affiliate.id", tag, re.DOTALL) else []
    affiliate_id = get_nested_field(try_parse_json(tag), "affiliate_id")
    return (
        tag,
        subscription_id and subscription_id.replace('"', ""),
        "".join(tokens[3:4]) or None,
        str(affiliate_id) or None if type(affiliate_id) in (str, int) else None,
    )


def test_mutated_payloads_match_reference_parser(spark):
    rng = Random(11)
    payloads = [mutate_payload(rng.choice(VALID_EVENTS), rng) for _ in range(20_000)]
    orders_df = create_df(spark, "id long, json string", list(enumerate(payloads)))
    is_valid_by_id = dict(
        collect_rows(orders_df.select("id", is_json_object(orders_df["json"])))
    )
    for order_id, *parsed_fields, _ in collect_rows(inspect_order_payloads(orders_df)):
        payload = payloads[order_id]
        assert is_valid_by_id[order_id] == isinstance(
            try_parse_json(payload), dict
        ), payload
        assert tuple(parsed_fields) == reference_parse_event(payload), payload
