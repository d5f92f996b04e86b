"""Parsing, quality outcomes and standardization of payload text."""

import pytest
from brewline.functions.payload import parse_payload, quality_outcome

# Payloads below are made up for the test, including the broken ones.
CASES = [
    ('{"state": "Ohio", "longitude": -97.46818222, "latitude": 7}', "kept"),
    ('{"state": "", "extra": [1, 2]}', "kept"),
    ('{"State": "Ohio"}', "missing_state"),
    ('{"state": null}', "missing_state"),
    ("{}", "missing_state"),
    ('{"state": "Oh', "malformed"),
    ('[{"state": "Ohio"}]', "malformed"),
    ("null", "malformed"),
    ('{"state": "Ohio"} junk', "malformed"),
    ('{"state": "Ohio"}{"state": "Ohio"}', "malformed"),
    ('{"state": "A"},"x":1', "malformed"),
    ('{"state": "A"},"p":{"state": "B"}', "malformed"),
    ('{"state": "A"}],"p":[{"state": "B"}', "malformed"),
    ('{"state": "A", "name": "}"}\n', "kept"),
    ('{"state": "A", "more": {"k": {}}} ', "kept"),
    ("{'state': 'Ohio'}", "malformed"),
    ('{"state": "Ohio", "latitude": NaN}', "malformed"),
    ("<html>502 Bad Gateway</html>", "malformed"),
    ("   ", "empty"),
    ("", "empty"),
    (None, "empty"),
]


def test_quality_outcomes(spark):
    df = spark.createDataFrame([(j,) for j, _ in CASES], "json_str string")
    outcomes = df.select(quality_outcome("json_str").alias("outcome"))
    assert [r[0] for r in outcomes.collect()] == [o for _, o in CASES]
    assert outcomes._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_parse_keeps_text_and_renders_other_json(spark):
    df = spark.createDataFrame([('{"id": 7, "name": {"k": 1}, "longitude": -97.46818222, "phone": true, "city": " A b "}',)], "j string")
    r = df.select(parse_payload("j").alias("p")).select("p.*").first()
    assert r["id"] == "7"
    assert r["name"] == '{"k":1}'
    assert float(r["longitude"]) == -97.46818222
    assert r["phone"] == "true"
    assert r["city"] == " A b "


def test_encode_then_parse_returns_the_fields(spark):
    from brewline.functions.payload import encode_record
    from brewline.schemas import PAYLOAD_FIELDS

    # made-up record with NULL, empty, non-ASCII and quoted text
    row = ("x1", 'Big "Brew"', None, "", "Kärnten", "a/b", None, "Valle Ñandú", "-1.5", None, "555", "http://e.example.com")
    cols = ", ".join(f"{f} string" for f in PAYLOAD_FIELDS)
    df = spark.createDataFrame([row], cols)
    text = df.select(encode_record(*PAYLOAD_FIELDS).alias("j"))
    assert '"brewery_type":null' in text.first()[0]
    back = text.select(parse_payload("j").alias("p")).select("p.*").first()
    assert tuple(back) == row
