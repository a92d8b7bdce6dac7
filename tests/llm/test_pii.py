"""Personal data against the plain patterns, one match at a time.

All names, numbers and addresses are made up for the test.
"""

import random
import re

from merchwise.llm import pii
from merchwise.llm.pii import annotate, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": all(int(x) <= 255 for x in match.split(".")) if kind == "ip" else None,
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain(text):
    return [
        (kind, m.start(), m.end())
        for kind, pattern in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if holds(kind, m[0])
    ]


def found(df):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in annotate(df).collect()}


def test_spans_match_the_plain_patterns(spark):
    rng = random.Random(2)
    bits = ["a@b.co", "x@y", "@", ".", "-", " ", "+1 (017) 555-7713", "+", "1.2.3.4", "255.256.1.1",
            "4111 1111 1111 1111", "4111111111111112", "007.8.9.10", "7", "42", "é", "\U0001f600",
            "漢", "_", "%", "(", ")", "\n", "word", "+49 30 1234567", "12", "x.y-z@mail.example.com"]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "9" * 50_000, "a" * 9_000, "+1" + " " * 50_000,
             "a@b.co " * 3000]
    texts += ["".join(rng.choices(bits, k=rng.randrange(1, 25))) for _ in range(3000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = found(df.repartition(8))
    for i, t in enumerate(texts):
        assert [s for s in got[i] if s[0] in PLAIN] == plain(t), t[:200]


def test_checksums_and_context_decide(spark):
    texts = [
        "IBAN GB82 WEST 1234 5698 7654 32 ok",
        "code GB83 WEST 1234 5698 7654 32 no",
        "her SSN is 078-05-1120.",
        "part 078-05-1120.",
    ]
    got = found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert got == {0: [("iban", 5, 32)], 1: [], 2: [("ssn", 11, 22)], 3: []}


def test_account_numbers_end_where_their_country_says(spark):
    accounts = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947",
                "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "FR14 2004 1010 0505 0001 3M02 606"]
    after = ["", " Thanks", " A", " PLEASE PAY", " 7", " 2024 B", ", Ok", " DE89 3704 0044 0532 0130 00"]
    texts = [f"to {account}{end}" for account in accounts for end in after]
    got = found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for i, text in enumerate(texts):
        account = accounts[i // len(after)]
        spans = [text[s:e] for kind, s, e in got[i] if kind == "iban"]
        assert spans == [account] + [x[1:] for x in after[-1:] if text.endswith(x)], text
    joined = spark.createDataFrame([(0, f"{accounts[0]}1 {accounts[0]}x")], "doc_id long, text string")
    assert not [s for s in found(joined)[0] if s[0] == "iban"]


def test_redaction_leaves_no_span_and_no_other_change(spark):
    rows = [
        (0, "é write to jo@mail.example.com or +1 (017) 555-7713!", "x"),
        (1, "+1 555 123 4567@mail.example.com", "x"),
        (2, "nothing here 12 34", None),
        (3, None, "a@b.co"),
        (4, "", "x"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string")
    out = redact(df)
    assert out.columns == df.columns
    assert {r.doc_id: (r.text, r.row) for r in out.collect()} == {
        0: ("é write to [EMAIL] or [PHONE]!", "x"),
        1: ("[PHONE]", "x"),
        2: (rows[2][1], None),
        3: (None, "a@b.co"),
        4: ("", "x"),
    }


def test_texts_with_many_matches_keep_every_place(spark):
    """Made-up contact lists that take several blocks of matches."""
    count = 3 * pii.BLOCK + 5
    text = "ü " + "".join(f"{'card ' * (i % 5 == 0)}n{i}@ex.org; 078-05-{i:04d} | " for i in range(count))
    text = text.replace("card ", "tax id ")
    row = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = pii.annotate(row).first().spans
    emails = [(m.start(), m.end()) for m in re.finditer(r"n\d+@ex\.org", text)]
    assert [(s.start, s.end) for s in spans if s.kind == "email"] == emails
    numbers = [
        (m.start(), m.end())
        for m in re.finditer(r"078-05-\d{4}", text)
        if "tax id" in text[max(0, m.start() - pii.CONTEXT_CHARS) : m.end() + pii.CONTEXT_CHARS]
    ]
    assert [(s.start, s.end) for s in spans if s.kind == "ssn"] == numbers and len(numbers) > pii.BLOCK
    want, at = "", 0
    for start, end, kind in sorted([(*x, "[EMAIL]") for x in emails] + [(*x, "[SSN]") for x in numbers]):
        want, at = want + text[at:start] + kind, end
    assert pii.redact(row).first().text == want + text[at:]
