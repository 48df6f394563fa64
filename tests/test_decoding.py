"""Tests for strict click message and JSON decoding. All inputs are synthetic, many malformed."""

from __future__ import annotations

import json
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from tarn import jobs
from tarn.sources.click_messages import decode_clicks, encode_clicks
from tarn.sources.datasets import read_dataset
from tarn.sources.documents import parse_documents
from tarn.sources.files import create_dataframe, read_json_documents
from tarn.sources.schemas import CLICK, INT, MESSAGE
from tarn.sources.topics import FileTopic, KafkaTopic, kafka_records_to_messages
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.inputs import time_at, make_click, make_message


class RawJsonNumber(str):
    """The original text of a JSON number."""


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def reference_decode(payload: bytes | None) -> str | tuple:
    if not payload:
        return "empty"
    try:
        parsed = json.loads(
            payload.decode(),
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return "not_json"
    if not isinstance(parsed, dict):
        return "not_object"
    if parsed.keys() - set(CLICK.names):
        return "unknown_key"
    field_values = []
    for field in CLICK:
        value = parsed.get(field.name)
        if isinstance(value, (dict, list)):
            return "bad_value"
        if value is not None and field.dataType == INT:
            is_number = isinstance(value, RawJsonNumber) or re.fullmatch(
                "-?[0-9]+", str(value)
            )
            if not is_number or not -(2**31) - 1 < Decimal(value) < 2**31:
                return "bad_value"
            value = int(Decimal(value))
        field_values.append(json.dumps(value) if isinstance(value, bool) else value)
    return tuple(field_values)


def assert_decoding_matches_reference(spark, payloads):
    messages_df = create_dataframe(
        spark, [make_message(i, payload) for i, payload in enumerate(payloads)], MESSAGE
    )
    decoded_df = (
        decode_clicks(messages_df).orderBy("msg_offset").select("reason", *CLICK.names)
    )
    for payload, (reason, *field_values) in zip(
        payloads, decoded_df.collect(), strict=True
    ):
        assert (reason or tuple(field_values)) == reference_decode(payload), payload


def test_decoding_matches_reference_for_string_and_integer_fields(spark):
    tokens = r"""
        null true false 0 -0 7 -7 007 1.50 1e3 1E+2 -0.9 55.7 0.99999999999999999999 1e-999999999
        2147483647 2147483647.9 2147483648 -2147483648.5 -2147483649 1e400 123456789012345678901234
        0.99999999999999999999e0 2.1474836479999999999e9 -0.0012e4 0e999 12.5e-1 2.147483648e9
        .5 5. +5 - NaN Infinity 0x10 "55" "-007" "+5" "5.0" "1e2" "5\n" "٣" "" "null" "|" "|7" "7|"
        "2147483648" "{}" {} [] [1] {"a":{"b":[1.0,"]"]}} "a\"b\\" "é🧦" "\x" 'a' tru
    """.split()
    templates = [
        '{"url": %s}',
        '{"viewed_percent":%s}',
        ' {\n"event"\t: %s ,"url":null } ',
    ]
    payloads = [
        (template % token).encode() for template in templates for token in tokens
    ]
    assert_decoding_matches_reference(spark, payloads)


def test_decoding_matches_reference_for_edge_case_payloads(spark):
    payloads = [
        None,
        b"",
        b" ",
        b"{}",
        b"null",
        b"7",
        b'"text"',
        b"[{}]",
        b"\xef\xbb\xbf{}",
    ]
    payloads += [
        b"{} {}",
        b"{},{}",
        b"{}]",
        b"{},0]",
        b"{} x",
        b'{"url": "a",}',
        b'{"url": "a"}\n',
    ]
    payloads += [
        b'{"url": "caf\xe9"}',
        b'{"url": "a\tb"}',
        b"\t" * 7 + b"}",
        b'{"url": "a"}\x00',
    ]
    payloads += [
        b'{"URL": "a"}',
        b'{"url|": "a"}',
        b'{"\\u0075rl": "a"}',
        b'{"x": 1, "url": []}',
    ]
    payloads += [
        b'{"url": "a", "url": null}',
        b'{"url": {}, "url": "b"}',
        b'{"url": "a", "url": []}',
    ]
    payloads += [
        b'{"url": "a""event": "b"}',
        b"{" + b'"url": "a", ' * 3000 + b'"url": "z"}',
    ]
    payloads += [json.dumps({"url": text * 100_000}).encode() for text in ("a", '"é')]
    assert_decoding_matches_reference(spark, payloads)


def test_decoding_matches_reference_for_fuzzed_payloads(spark):
    rng, payloads = random.Random(1), []
    for _ in range(5000):
        fields = list(make_click(0, url=rng.choice(["/a", '/a"b', None])).items())
        fields = rng.choice([fields, rng.sample(fields, rng.randint(1, 7))])
        chars = list(json.dumps(dict(fields)))
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(len(chars))
            del chars[index : index + rng.randint(0, 2)]
            chars.insert(index, rng.choice('{}[]",:\\ 1.e-|\t'))
        payloads.append("".join(chars).encode())
    assert_decoding_matches_reference(spark, payloads)


def test_exported_messages_round_trip_to_source_rows(spark, awkward_data):
    exported_df = jobs.click_message_export(spark, awkward_data)
    clicks_df = read_dataset(spark, awkward_data, "click_history")
    assert_same_rows(exported_df.select(CLICK.names), clicks_df)
    for key, payload, *field_values in exported_df.collect():
        assert list(json.loads(payload).items()) == list(zip(CLICK.names, field_values))
        assert key == field_values[CLICK.names.index("user_id")]


def test_file_topic_assigns_unique_offsets(spark, awkward_data, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    messages_df = encode_clicks(read_dataset(spark, awkward_data, "click_history"))
    topic.publish(messages_df)
    topic.publish(messages_df)
    assert (
        topic.read(spark).select("msg_offset").distinct().count()
        == 2 * messages_df.count()
    )


def test_kafka_topic_reads_from_earliest_offset():
    options = KafkaTopic("broker.example:9092", "clicks").reader_options()
    assert (options["subscribe"], options["startingOffsets"]) == ("clicks", "earliest")


def test_parse_documents_requires_single_array_of_objects(spark):
    valid_cases = {
        "[]": [],
        ' [{}, {"id": "07"}]\n': [None, "07"],
        '[{"id": 1, "id": true}]': ["true"],
    }
    invalid_cases = [
        None,
        "",
        "null",
        "{}",
        "[null]",
        "[1]",
        '["{}"]',
        "[[]]",
        "[{}",
        "[{},]",
        "[{'id': 1}]",
    ]
    invalid_cases += [
        '[{"id": 01}]',
        '[{"id": 1.}]',
        '[{"id": -}]',
        "[{1: 2}]",
        '[{"id": 1 2}]',
    ]
    invalid_cases += [
        "[] []",
        "[],[]",
        "[]]",
        '[],[{"id": "0"}]]',
        '[{"id": NaN}]',
        '[{}, ""]',
    ]
    documents_df = create_dataframe(
        spark, [(body,) for body in [*valid_cases, *invalid_cases]], "body string"
    )
    parsed_df = parse_documents(documents_df, ["id"]).select("body", "records.id")
    assert dict(parsed_df.collect()) == {**valid_cases, **dict.fromkeys(invalid_cases)}


def test_read_json_documents_infers_schema_with_sorted_columns(spark, tmp_path):
    (tmp_path / "one.json").write_text('[{"b": 1,\n "a": "x"},\n {"b": 2}]')
    df = read_json_documents(spark, str(tmp_path))
    assert df.dtypes == [("a", "string"), ("b", "bigint")]
    assert_same_rows(df, [("x", 1), (None, 2)])


def test_invalid_documents_are_quarantined_with_their_ids(spark, data_of, warehouse):
    bodies = ['[{"eventid": "1", "extra": "x"}]', '[{"eventid": "2"}', None]
    feed_rows = [(i, time_at(hours=i), body) for i, body in enumerate(bodies)]
    jobs.permit_json_load(spark, data_of(permit_feed=feed_rows), warehouse)
    rejected_df = warehouse.table("city.downloads_rejects").read()
    assert to_sorted_rows(rejected_df.select("document_id")) == [(1,), (2,)]
    loaded_df = warehouse.table("city.downloads").read()
    assert loaded_df.columns == sorted(loaded_df.columns)
    assert to_sorted_rows(loaded_df.where(F.col("extra") == "x").select("eventid")) == [
        ("1",)
    ]


def test_loaded_values_are_independent_of_json_formatting(spark, data_of):
    records = [
        {
            "eventid": 7,
            "country": False,
            "borough": "Peña",
            "zipcode_s": ["007", {"a": 1.5}],
        }
    ]
    bodies = [json.dumps(records), json.dumps(records, indent=2, ensure_ascii=False)]
    data_dir = data_of(
        permit_feed=[(i, time_at(), body) for i, body in enumerate(bodies)]
    )
    expected = [("7", "false", "Peña", '["007",{"a":1.5}]')]
    assert_same_rows(
        jobs.permit_json_load(spark, data_dir).select(*records[0]), expected * 2
    )
    assert_same_rows(
        jobs.permit_change_history(spark, data_dir).select(*records[0]), expected
    )


def test_json_numbers_preserve_original_text(spark, data_of):
    numbers = [
        "1.50",
        "1.5",
        "1e3",
        "-0",
        "12345678901234567890.12",
        "1234567890123456789012",
    ]
    records = [f'{{"eventid": {n}, "zipcode_s": [{n}, "7 \\" 1.50"]}}' for n in numbers]
    data_dir = data_of(
        permit_feed=[(1, time_at(), f"[{', '.join(records)}]")], film_permits=[]
    )
    expected = [(number, f'[{number},"7 \\" 1.50"]') for number in numbers]
    for job in (
        jobs.permit_json_load,
        jobs.permit_feed_upsert,
        jobs.permit_change_history,
    ):
        assert_same_rows(job(spark, data_dir).select("eventid", "zipcode_s"), expected)


def test_each_json_key_maps_to_a_unique_column(spark, data_of, warehouse):
    body = '[{"_id": 1, "Note": "a", "note": "b", "EventId": "c", "eventid": "d"}]'
    jobs.permit_json_load(spark, data_of(permit_feed=[(1, time_at(), body)]), warehouse)
    row = warehouse.table("city.downloads").read().first().asDict()
    non_null_fields = {name: value for name, value in row.items() if value is not None}
    assert non_null_fields == {
        "key_id": "1",
        "Note_": "a",
        "note": "b",
        "EventId_": "c",
        "eventid": "d",
    }


def test_message_offset_encodes_kafka_partition(spark):
    schema = "partition int, offset long, timestamp timestamp, key binary, value binary"
    records_df = create_dataframe(
        spark, [(partition, 7, time_at(), None, b"{}") for partition in (0, 12)], schema
    )
    assert to_sorted_rows(
        kafka_records_to_messages(records_df).select("msg_offset")
    ) == [(12 * 10**15 + 7,), (7,)]
