"""Personal data against plain regular expressions. All addresses, cards and numbers are made up for the test."""

import hashlib
import random
import re

from estuary.llm import private_data

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
PIECES = ["ann.b@example.com", "@", "a@b", "x@y.z.", "10.0.0.1", "10.0.0.256", "1.2.3.4.5", "010.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
          "+1 (555) 010-9999", "+12", "+1.2.3.4.5.6.7.8.9", "é", "😀", " ", "\n", "7", "-", ".", "word"]


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        twice = [sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_counts_and_spans_match_plain_patterns(spark):
    rng = random.Random(9)
    texts = [None, "", "10.0.0.1 and 10.0.0.2", *["".join(rng.choices(PIECES, k=rng.randrange(1, 9))) for _ in range(1500)]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in private_data.span_report(rows).collect()}
    for i, text in enumerate(texts):
        spans = {kind: [m.span() for m in re.finditer(p, text or "") if valid(kind, m[0])] for kind, p in PATTERNS}
        assert [got[i][f"n_{kind}"] for kind in spans] == [len(s) for s in spans.values()], text
        listed = ",".join(f"{kind}:{a}:{b}" for kind, own in spans.items() for a, b in own)
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and got[i]["spans"].startswith(listed)
