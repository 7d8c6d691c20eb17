"""Secret spans against Python's ``re``, ownership and masking. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from starmart.llm.secret_scan import BASE_KINDS, listed, masked, scan, with_spans

MADE_UP_KEY = "AKIA" + "Q7" * 8


def expected_spans(text: str | None) -> list[tuple[int, int, int]]:
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assign = assign.replace("(password|passwd|secret|token|api_?key)", "((?i:password|passwd|secret|token|api_?key))")
    text, found = text or "", []
    for rank, (pattern, group, least) in enumerate(((assign, 2, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24))):
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_spans_equal_python(spark):
    rng = random.Random(3)
    parts = ["token", "=", ": ", '"', "API_key", "secret", "ab12", "é𝒳", " ", "\n", MADE_UP_KEY, "AKIA", "0f" * 12, "password='", "hunter22!", "x."]
    texts = [None, "", "token=token: abcdefgh", "PASSWD = abcdef"] + ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in with_spans(docs).collect():
        got = [(s.start, s.rank, s.end) for s in row.spans if s.rank < len(BASE_KINDS)]
        assert got == expected_spans(row.text), row.text


def test_copied_examples_are_not_live(spark):
    vendor = "ghp_" + "a1B2" * 9
    rows = [(i, f"key {MADE_UP_KEY} and {vendor}", f"owner{i}", "x") for i in range(4)]
    rows += [(9, "password=only0wners and token: only0wners", "owner9", "x"), (9, "password=only0wners and token: only0wners", "owner9", "x")]
    rows += [(None, None, None, None), (11, "", "owner9", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, secrets string")
    found = scan(docs)
    assert found.columns == ["doc_id", "text", "source", "secrets"]
    texts = found.select("doc_id", listed(F.col("secrets")).alias("l"), masked(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert len(texts) == len(rows)
    by_id = {r.doc_id: r for r in texts}
    assert by_id[0].l == "access:4:24" and by_id[0].t == rows[0][1]
    assert by_id[9].t == "[SECRET] and [SECRET]"
    assert (by_id[None].l, by_id[None].t, by_id[11].t) == ("", None, "")
    assert scan(docs.limit(0)).count() == 0


def test_private_keys_are_whole_and_known_by_their_body(spark):
    # These keys are random letters, made up for the test.
    rng = random.Random(6)

    def made_up_lines():
        return ["".join(rng.choices("ABCxyz019+/", k=n)) for n in (64, 64, 64, 18)]

    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    own = ["\n".join([begin, *made_up_lines(), end]) for _ in range(4)]
    copied = [begin, *made_up_lines(), end]
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    texts = [f"mine: {key} so" for key in own]
    texts += [f"copy {glue.join(copied)} so" for glue in ("\n", "\r\n", "\\n")]
    texts += ["\n".join(["cut", begin, *fields, *made_up_lines(), "The text goes on"]), begin + " -a" * 100_000]
    docs = spark.createDataFrame([(i, t, f"owner{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = scan(docs).select("doc_id", masked(F.col("text"), F.col("secrets")).alias("t"))
    got = [r.t for r in found.orderBy("doc_id").collect()]
    assert got[:4] == ["mine: [SECRET] so"] * 4
    assert got[4:7] == texts[4:7]
    assert got[7:] == ["cut\n[SECRET]\nThe text goes on", "[SECRET]" + " -a" * 100_000]
