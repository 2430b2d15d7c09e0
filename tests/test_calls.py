"""All request bodies in this module, including the malformed ones, are synthetic."""

import json

from tests.builders import make_keyword_weights, model
from tests.support import assert_rows_equal, records, to_sorted_tuples
from wardflow.jobs.serving import serve
from wardflow.operators import calls, traffic
from wardflow.sources.versions import VersionedOutput

TEXT = "a text that is long enough"
ITEM = json.dumps({"texto": TEXT})


def api_calls(table, endpoint, payloads):
    return table(
        "api_calls",
        (dict(call_id=i, endpoint=endpoint, payload=p) for i, p in enumerate(payloads)),
    )


def assert_validation_errors(table, endpoint, cases):
    """Check each (payload, expected errors) pair in ``cases``; None errors mean a valid payload."""
    validated_df = calls.validate_calls(
        api_calls(table, endpoint, [payload for payload, _ in cases])
    )
    expected = [(i, detail) for i, (_, detail) in enumerate(cases) if detail]
    assert_rows_equal(
        calls.build_rejections(validated_df).select("call_id", "detail"), expected
    )
    accepted_df = calls.explode_call_items(validated_df).select("call_id").distinct()
    assert_rows_equal(
        accepted_df, [(i,) for i, (_, detail) in enumerate(cases) if not detail]
    )


def make_batch_payload(*texts):
    return json.dumps({"laudos": [{"texto": text} for text in texts]})


def test_body_must_be_exactly_one_json_object(table):
    invalid_bodies = [
        " ",
        "null",
        "7",
        '"x"',
        f"[{ITEM}]",
        ITEM[:-1],
        ITEM + " x",
        ITEM + ITEM,
    ]
    invalid_bodies += [
        f"{ITEM},1",
        f"{ITEM}]",
        f"{ITEM},1]",
        ITEM.replace('"', "'"),
        "[" * 5000,
    ]
    invalid_bodies += [json.dumps(ITEM), ITEM[:-1] + ",}", ITEM[:-1] + ',"n":NaN}']
    cases = [(None, "body=missing"), ("", "body=missing"), (f"\n {ITEM}\r\n", None)]
    assert_validation_errors(
        table, "/predict", cases + [(body, "body=invalid") for body in invalid_bodies]
    )


def test_single_text_is_validated_for_presence_type_and_length(table):
    def make_payload(value, **options):
        return json.dumps({"texto": value}, **options)

    wrong_types = [None, 10**25, 1.5, True, [TEXT], {"texto": TEXT}]
    cases = [
        ("{}", "texto=missing"),
        (json.dumps({"Texto": TEXT, "meta": {"texto": TEXT}}), "texto=missing"),
        (make_batch_payload(TEXT), "texto=missing"),
        *((make_payload(value), "texto=invalid") for value in wrong_types),
        (make_payload(""), "texto=too_short"),
        (make_payload("\U0001fa7a" * 19), "texto=too_short"),
        (make_payload(" " * 20), None),
        (make_payload("\U0001fa7a" * 20_000, ensure_ascii=False), None),
        (make_payload("x" * 20_001), "texto=too_long"),
        (f'{{"texto": 1, "TEXTO": 2, "t\\u0065xto": "{TEXT}"}}', None),
        (f'{{"texto": "{TEXT}", "texto": null}}', "texto=invalid"),
        (f'{{"texto": "{TEXT}", "extra": {{"a": 1, "a": 1e999}}}}', None),
    ]
    assert_validation_errors(table, "/predict", cases)


def test_items_are_validated_only_when_batch_size_is_valid(table):
    mixed_payload = json.dumps(
        {"laudos": [{}, {"texto": TEXT}, ITEM, None, {"texto": 5}, []]}
    )
    cases = [
        (ITEM, "laudos=missing"),
        ('{"laudos": null}', "laudos=invalid"),
        ('{"laudos": "[]"}', "laudos=invalid"),
        (f'{{"laudos": {ITEM}}}', "laudos=invalid"),
        (make_batch_payload(), "laudos=too_short"),
        (make_batch_payload(*[TEXT] * 100), None),
        (make_batch_payload(*["short"] * 101), "laudos=too_long"),
        (
            make_batch_payload(TEXT, TEXT, "x", *[TEXT] * 7, "y"),
            "laudos.2.texto=too_short laudos.10.texto=too_short",
        ),
        (
            mixed_payload,
            "laudos.0.texto=missing laudos.2=invalid laudos.3=invalid"
            " laudos.4.texto=invalid laudos.5=invalid",
        ),
    ]
    assert_validation_errors(table, "/predict/batch", cases)


def test_validation_handles_deeply_nested_and_oversized_json(table):
    def make_payload_with_field(key, value):
        return f'{ITEM[:-1]}, "{key}": {value}}}'

    cases = [
        (make_payload_with_field("deep", "[" * 1_200 + "]" * 1_200), None),
        (
            make_payload_with_field("deeper", '{"]\\"": [' * 30_000 + "]}" * 30_000),
            None,
        ),
        (
            make_payload_with_field("deep", "[" * 1_200 + "1 2" + "]" * 1_200),
            "body=invalid",
        ),
        (make_payload_with_field("number", "7" * 12_000), None),
        (make_payload_with_field("k" * 60_000, 1), None),
        (make_payload_with_field("texto", "7" * 1_200), "texto=invalid"),
        (json.dumps({"texto": "x" * 21_000_000}), "texto=too_long"),
    ]
    assert_validation_errors(table, "/predict", cases)


def test_rejection_message_lists_each_field_and_violated_constraint(table):
    mixed_payload = json.dumps(
        {"laudos": [{}, {"texto": "x"}, 7, {"texto": "x" * 20_001}]}
    )
    payloads = [
        None,
        make_batch_payload(),
        make_batch_payload(*"x" * 101),
        mixed_payload,
        make_batch_payload(TEXT),
    ]
    calls_df = api_calls(table, "/predict/batch", payloads)
    assert to_sorted_tuples(
        calls.build_rejections(calls.validate_calls(calls_df)), "call_id", "message"
    ) == [
        (0, "'body' is required."),
        (1, "'laudos' needs at least 1 item."),
        (2, "'laudos' accepts at most 100 items."),
        (
            3,
            "'laudos.0.texto' is required. 'laudos.1.texto' must have at least 20 characters."
            " 'laudos.2' is invalid. 'laudos.3.texto' must have at most 20000 characters.",
        ),
    ]


def test_serve_deduplicates_calls_and_preserves_item_order(table, root):
    keywords = ["bleeding", "fine", "fine", "ache"] * 3
    calls_df = api_calls(
        table,
        "/predict/batch",
        [
            make_batch_payload(*(f"{keyword} {TEXT}" for keyword in keywords)),
            make_batch_payload("x"),
        ],
    )
    responses_df = serve(
        calls_df.union(calls_df), model(table, make_keyword_weights()).at("int8"), root
    )
    assert_rows_equal(
        responses_df.drop("confidences"),
        [
            (0, 200, 12, ["urgent", "normal", "normal", "attention"] * 3, "v1", None),
            (1, 422, 0, None, None, "laudos.0.texto=too_short"),
        ],
    )
    (response,) = records((VersionedOutput(root).latest() / "responses").read())
    first = response["results"][0]
    assert (first["backend"], first["confidence"]) == ("int8", first["p_urgent"])
    assert to_sorted_tuples(
        (VersionedOutput(root).latest() / "rejected").read(), "call_id"
    ) == [(1,)]


def test_coverage_flags_out_of_vocabulary_texts(table):
    texts = ["fine fine day", "other words", "? !"]
    texts_df = table(
        "id int, text string", (dict(id=i, text=text) for i, text in enumerate(texts))
    )
    assert_rows_equal(
        traffic.compute_text_coverage(texts_df, model(table, make_keyword_weights())),
        [(0, 4, 1, 0.25, False), (1, 3, 0, 0.0, True), (2, 0, 0, None, True)],
    )
