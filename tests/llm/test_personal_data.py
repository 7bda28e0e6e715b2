"""Personal data spans against Python's regular expressions. All data in the texts is made up."""

import random
import re

from ledgerlens.llm import personal_data


def _digits(value):
    return re.sub("[^0-9]", "", value)


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(_digits(v)) <= 19 and _luhn(_digits(v))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(_digits(v)) <= 15),
]


def _plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern, right in PLAIN for m in re.finditer(pattern, text or "") if right(m.group())]


def _found(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = personal_data.find_personal_data(df).orderBy("doc_id").collect()
    return [[(s["kind"], s["start"], s["end"], s["value"]) for s in r["personal_data"]] for r in rows]


def test_plain_kinds_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        None, "", "a@b.c_d@e.f", "x@y z@w.c.d. a@b.c.d@e.f", "1.2.3.4.5.6.7.8", "256.1.1.1 00.01.002.0255", "4111-1111-1111-1111 4111--1111",
        "\U0001f600 a@b.co \U0001f600 1.1.1.1", "+1 (017) 555-7713, +12-", "1.2.3.4 " * 1500,
    ]
    texts += ["".join(rng.choice("0123456789ab.@+- ()_%é\U0001f600\n") for _ in range(rng.randint(1, 80))) for _ in range(1500)]
    plain = {kind.name for kind in personal_data.PLAIN_KINDS}
    for text, spans in zip(texts, _found(spark, texts), strict=True):
        assert [s[:3] for s in spans if s[0] in plain] == _plain_spans(text)
        assert all(text[start:end] == value for _, start, end, value in spans)


def test_long_runs_take_linear_time(spark):
    texts = ["1" * 300_000, "a" * 300_000, "1." * 100_000 + "x", "a.b@" * 50_000]
    assert [len(s) for s in _found(spark, texts)] == [0, 0, 25_000, 25_000]


def test_checksums_and_context_decide(spark):
    spans = _found(
        spark,
        ["pay to GB82 WEST 1234 5698 7654 32", "pay to GB83 WEST 1234 5698 7654 32", "call 555-123-4567 now", "part 555-123-4567 now", "call 555-123-45678"],
    )
    assert [[(kind, value) for kind, _, _, value in s] for s in spans] == [
        [("iban", "GB82 WEST 1234 5698 7654 32")], [], [("local_phone", "555-123-4567")], [], [],
    ]


def test_clashing_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a@b.c", 5), (1, "a@b.c", 5)], "doc_id int, text string, personal_data int")
    rows = personal_data.find_personal_data(df).collect()
    assert [len(r["personal_data"]) for r in rows] == [1, 1] and len(rows[0]) == 3
    assert personal_data.find_personal_data(df.where("false")).count() == 0
