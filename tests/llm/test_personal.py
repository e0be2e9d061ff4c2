"""Spans against plain regular expressions; all personal data here is made up for the test."""

import hashlib
import re

from txrisk.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(value):
    digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0


def valid(kind, value):
    n = len(re.sub("[^0-9]", "", value))
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 16 <= n <= 19 and luhn(value),
        "phone": lambda: 8 <= n <= 15,
    }[kind]()


TEXTS = [
    "write to a.b@mail.example.com_c@x.example.org or aa@bb@c.d, 😀 +1 (743) 555-3824 ok",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 and 010.0.0.255, 1.2.3",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111 1111 and 12 4111 1111 1111 1111",
    "+12 +1234567890123456 +1-2-3-4-5-6-7-8- +49 30 1234567",
    "",
    None,
    "a" * 2000 + " x@y.z " + "1.2." * 2000 + "a@" * 3000 + "9" * 5000,
    'token = "11acdfb36bb72224148e6160f674b4be45601bff" then words',
    "The commit 11acdfb36bb72224148e6160f674b4be45601bff of internationalizationsandmore",
]


def test_spans_match_plain_expressions(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in personal.personal_data_of_documents(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        spans = []
        for kind, pattern in PLAIN.items():
            mine = [m for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
            assert got[i][f"n_{kind}"] == len(mine), (i, kind)
            spans += [f"{kind}:{m.start()}:{m.end()}" for m in mine]
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(got[i].spans.split(","))
    assert got[7].spans == "token:9:49" and got[8].spans == ""
    assert got[None].spans == got[0].spans


def test_loose_forms_are_found(spark):
    cases = {
        "see 7536784127813050 4845168114407329 there": ["7536784127813050", "4845168114407329"],
        "see 4111 1111 1111 1111 5500 0000 0000 0004 there": ["4111 1111 1111 1111", "5500 0000 0000 0004"],
        "reach me at 06 12 34 56 78 today": ["06 12 34 56 78"],
        "pay to DE89 3704 0044 0532 0130 00 now": ["DE89 3704 0044 0532 0130 00"],
        "PAY BE68 5390 0754 7034 NOW": ["BE68 5390 0754 7034"],
        "password: hT4x9-Kq27 is set": ["hT4x9-Kq27"],
        "on 12.05.2024 the password is required and the key question stays": [],
        "see 7536784127813051 4845168114407320 there": [],
        "pay to DE88 3704 0044 0532 0130 00 now": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.text: {r.text[s.start : s.stop] for s in r.found} for r in personal.personal_data(docs).collect()}
    assert got == {text: set(values) for text, values in cases.items()}


def test_redaction(spark):
    docs = spark.createDataFrame([(1, TEXTS[0], 5), (2, None, None), (3, "clean", 5)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in personal.redacted(docs).collect()}
    assert got[1].text == "write to [email][email] or aa@[email], 😀 [phone] ok"
    assert got[1].n_chars == len(got[1].text)
    assert got[2].text is None and got[3].text == "clean"


def test_long_runs_take_linear_time(spark):
    text = "a" * 3_000_000 + " x@y.z " + "9" * 1_000_000
    found = personal.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().found
    assert [tuple(s) for s in found] == [(0, 3_000_001, 3_000_006)]
