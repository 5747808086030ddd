"""Column functions against hand-written vectors."""

import pytest
from pyspark.sql import functions as F

from keyedflow.functions import (
    CONTRIBUTOR_FIELDS,
    RATING_FIELDS,
    decode_json_record,
    encode_rating,
    int_to_wire_bytes,
    lenient_int,
    tokens,
    utf16_length,
    wire_bytes_to_int,
    wrapping_int_add,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a b.", ["a", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("...", []),
        ("Café x_1", ["caf", "x_1"]),
        ("one two three one two four", ["one", "two", "three", "one", "two", "four"]),
        ("Odd line1", ["odd", "line1"]),
        ("a\tb,c-d/e'f", ["a", "b", "c", "d", "e", "f"]),
        ("ＥＭＥＡ word", ["", "word"]),
        (None, None),
    ],
)
def test_tokens(spark, text, expected):
    got = one_col(spark, [text], "v string").select(tokens(F.col("v"))).first()[0]
    assert got == expected


def test_utf16_length(spark):
    rows = one_col(spark, ["alice", "a\U0001d400b", "åse", ""], "v string").select(utf16_length(F.col("v"))).collect()
    assert [r[0] for r in rows] == [5, 4, 3, 0]


def test_lenient_int(spark):
    values = ["2", "x", " 1", "+7", "１２", "-0", "1.5", "1e3", "0x1F", "2147483647", "2147483648",
              "-2147483648", "٣", "1 ", "", "NaN", None]
    got = [r[0] for r in one_col(spark, values, "v string").select(lenient_int(F.col("v"))).collect()]
    assert got == [2, 0, 0, 7, 12, 0, 0, 0, 0, 2147483647, 0, -2147483648, 3, 0, 0, 0, 0]


def test_wrapping_add(spark):
    df = spark.createDataFrame([(2147483647, 1), (-2147483648, -1), (3, 4)], "a int, b int")
    got = [r[0] for r in df.select(wrapping_int_add(F.col("a"), F.col("b"))).collect()]
    assert got == [-2147483648, 2147483647, 7]


def test_wire_bytes_round_trip(spark):
    df = one_col(spark, [-2, 0, 1, 2147483647, -2147483648, None], "v int")
    rows = df.select(int_to_wire_bytes(F.col("v")).alias("b")).select("b", wire_bytes_to_int(F.col("b"))).collect()
    assert bytes(rows[0][0]) == bytes.fromhex("FFFFFFFE")
    assert bytes(rows[1][0]) == bytes.fromhex("00000000")
    assert [r[1] for r in rows] == [-2, 0, 1, 2147483647, -2147483648, None]


# Made-up rating values for the test, including malformed and tombstone forms.
RATING_VALUES = [
    ('{"fromEmail":"ann@example.com","toEmail":"bo@example.com","score":1.5}', "rating"),
    ('{ "score" : 2, "toEmail" : "s@x" }', "rating"),
    ('{"fromEmail":"\\u00e5se@x","toEmail":null}', "rating"),
    ("null", "tombstone"),
    (None, "tombstone"),
    ('{"fromEmail":"a@x"', "rejected"),
    ('{"fromEmail":"a@x","comment":"hi"}', "rejected"),
    ('{"fromEmail":5}', "rejected"),
    ('{"score":"1.5"}', "rejected"),
    ('{"fromEmail":"a@x"} trailing', "rejected"),
    ("[1, 2]", "rejected"),
    ('{"fromEmail":"a@x"}{"fromEmail":"b@x"}', "rejected"),
    ('{"fromEmail":"a@x"},{"fromEmail":"b@x"}', "rejected"),
    ('{"fromEmail":"a@x"},"#end"', "rejected"),
    ('{"fromEmail":"a@x"} junk }', "rejected"),
    ("null junk", "rejected"),
    ('{"score":1e300}', "rejected"),
    ('{"score":1.5e3}', "rating"),
    ("{}", "rating"),
    ('{"score":true}', "rejected"),
    ('{"fromEmail":{"score":1}}', "rejected"),
    ('{"from Email: STRING, score":1}', "rejected"),
    ('{"score":1,"score":2}', "rejected"),
    ("", "rejected"),
    (" null ", "tombstone"),
    ("{bad", "rejected"),
]


def test_decode_ratings(spark):
    df = spark.createDataFrame(
        [(i, None if v is None else bytearray(v.encode())) for i, (v, _) in enumerate(RATING_VALUES)],
        "log_offset long, value binary",
    )
    rows = decode_json_record(df, RATING_FIELDS, record_status="rating").orderBy("log_offset").collect()
    assert [r.status for r in rows] == [s for _, s in RATING_VALUES]
    assert (rows[0].from_email, rows[0].to_email, rows[0].score) == ("ann@example.com", "bo@example.com", 1.5)
    assert rows[2].from_email == "åse@x"
    assert all(r.raw is None for r in rows if r.status != "rejected")
    assert all(r.raw is not None for r in rows if r.status == "rejected")


def test_a_filter_on_the_status_repeats_little_parsing(spark):
    df = spark.createDataFrame([(1, bytearray(b"{}"))], "log_offset long, value binary")
    kept = decode_json_record(df, RATING_FIELDS).where("status = 'record'").select("log_offset")
    assert 1 <= kept._jdf.queryExecution().optimizedPlan().toString().count("parseJson") <= 4


def test_decode_contributor_integer_time(spark):
    # Made-up contributor values for the test.
    vals = ['{"email":"e@x","ranking":0.0,"lastUpdatedTime":1748822451864}',
            '{"email":"e@x","lastUpdatedTime":1.5}',
            '{"email":"e@x","ranking":-1}']
    df = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(vals)], "log_offset long, value binary")
    rows = decode_json_record(df, CONTRIBUTOR_FIELDS, record_status="contributor").orderBy("log_offset").collect()
    assert [r.status for r in rows] == ["contributor", "rejected", "contributor"]
    assert rows[0].last_updated_time == 1748822451864
    assert rows[2].ranking == -1.0


def test_encode_rating_leaves_out_nulls(spark):
    df = spark.createDataFrame(
        [("a@x", "b@x", 4.0), (None, "b@x", 0.1), ("a@x", None, None), ("é\"", "b", 2.25)],
        "f string, t string, s float",
    )
    got = [r[0] for r in df.select(encode_rating(F.col("f"), F.col("t"), F.col("s"))).collect()]
    assert got == [
        '{"fromEmail":"a@x","toEmail":"b@x","score":4.0}',
        '{"toEmail":"b@x","score":0.1}',
        '{"fromEmail":"a@x"}',
        '{"fromEmail":"é\\"","toEmail":"b","score":2.25}',
    ]
