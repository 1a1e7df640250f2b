"""Secret spans against Python's regular expressions, and the Markov models on held-out strings."""

from __future__ import annotations

import random
import re
import string
import time

from pyspark.sql import functions as F

from racemart.llm import secrets
from tests.llm.samples import documents, sentence

KEY = "AKIA" + "Q7Z" * 6  # an invented key
# All credentials here are made up for the test.
TEXTS = [
    f"{sentence(1, 20)} password = 'hunter2.hunter2' {sentence(2, 5)}",
    f'é😀 API_KEY:"{KEY}" token=abc {KEY} SECRET: abcdef',
    "0123456789abcdef01234567 " * 3 + "ABCDEF0123456789abcdef0123456",
    "akia" + KEY + "\ntoken =\nabcdefgh token= passwd=longenough",
    "", None, "AKIASHORT", sentence(3, 3000) + " secret=zzzzzz",
]


def expected(text: str | None) -> str:
    patterns = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p, g, least) in enumerate(patterns) for m in re.finditer(p, text or "") if len(m[g]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_fixed_patterns(spark):
    docs = documents(spark, TEXTS).withColumn("matches", F.lit(1))
    rows = secrets.find(docs, None).select("doc_id", secrets.listed("base").alias("spans")).where("doc_id is not null").collect()
    assert len(rows) == len(TEXTS) + 1
    assert {row["doc_id"]: row["spans"] for row in rows} == {i: expected(text) for i, text in enumerate(TEXTS)}


def invented(draw: random.Random, kind: bool) -> str:
    if kind:
        return "".join(draw.choices(string.ascii_letters + string.digits, k=32))
    return "_".join(sentence(draw.randrange(10**9), 6).split())


def test_markov_models_on_held_out_strings(spark):
    draw = random.Random(5)
    samples = spark.createDataFrame([(invented(draw, i % 2 == 0), i % 2 == 0) for i in range(400)], "value string, is_secret boolean")
    ratios = secrets.log_ratios(samples)
    fresh = [(i, f"see {invented(draw, i % 2 == 0)} there") for i in range(200)]
    rows = secrets.find(spark.createDataFrame(fresh, "doc_id long, text string"), ratios).collect()
    right = sum((len(row["found"]) == 1) == (row["doc_id"] % 2 == 0) for row in rows)
    assert right >= 190
    assert all(len(row["base"]) == 0 for row in rows if "=" not in row["text"] and not re.search("[0-9a-f]{24}", row["text"]))
    assert secrets.log_ratios(samples.where("is_secret")) is None


def test_learns_ordinary_identifiers_from_all_documents(spark):
    """Also from those that hold a credential, here a made-up one."""
    text = F.concat(F.lit("name_"), F.col("id"), F.when(F.col("id") % 2 == 0, " password = hunter2.hunter2.hunter2").otherwise(""))
    samples = secrets.labelled_samples(spark.range(5000).select(F.col("id").alias("doc_id"), text.alias("text")))
    found = {kind: samples.where(F.col("is_secret") == kind) for kind in (True, False)}
    assert {row["value"] for row in found[False].collect()} == {f"name_{i}" for i in range(5000)}
    assert found[True].count() == 2500


def test_masking(spark):
    docs = secrets.find(documents(spark, TEXTS), None)
    rows = docs.select("doc_id", secrets.masked(F.col("text"), F.col("found")).alias("text")).where("doc_id is not null").collect()
    texts = {row["doc_id"]: row["text"] for row in rows}
    assert texts[0] == f"{sentence(1, 20)} [secret]' {sentence(2, 5)}"
    assert texts[1] == 'é😀 [secret]" token=abc [secret] [secret]'
    assert texts[4] == "" and texts[5] is None and texts[6] == TEXTS[6]


def test_very_long_strings_and_very_many_secrets(spark):
    """Both take seconds; the strings are random and made up for the test."""
    draw = random.Random(9)
    letters = string.ascii_letters + string.digits
    image = "".join(draw.choices(letters + "+/", k=3_000_000))
    hashes = ["".join(draw.choices("0123456789abcdef", k=32)) for _ in range(50_000)]
    keys = [f"é id_{i} " + "".join(draw.choices(letters, k=30)) + f" password = x{i}.abcdef;" for i in range(2_000)]
    texts = [f"src {image} end", "\n".join(hashes), "".join(keys)]
    samples = spark.createDataFrame([(invented(draw, i % 2 == 0), i % 2 == 0) for i in range(400)], "value string, is_secret boolean")
    docs = secrets.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), secrets.log_ratios(samples))
    start = time.monotonic()
    rows = docs.select("doc_id", "found", secrets.masked(F.col("text"), F.col("found")).alias("masked")).orderBy("doc_id").collect()
    assert time.monotonic() - start < 60
    spans = [[(span["kind"], span["start"], span["end"]) for span in row["found"]] for row in rows]
    assert spans[0] == [("random", 4, 4 + len(image))]
    assert spans[1] == [("hex", 33 * i, 33 * i + 32) for i in range(len(hashes))]
    assert rows[0]["masked"] == "src [secret] end" and rows[1]["masked"] == "\n".join(["[secret]"] * len(hashes))
    for (kind, low, high), after in zip(spans[2], [*spans[2][1:], ("", len(texts[2]), 0)]):
        assert high <= after[1] and kind in ("assign", "random")
    expected_text, at = "", 0
    for _, low, high in spans[2]:
        expected_text, at = expected_text + texts[2][at:low] + "[secret]", high
    assert rows[2]["masked"] == expected_text + texts[2][at:] and len(spans[2]) > 3_500


def test_spans_apart_from_others(spark):
    draw = random.Random(4)
    rows = []
    for i in range(40):
        cuts = sorted(draw.sample(range(400), 120))
        spans = [(a, 3, b, "x") for a, b in zip(cuts[::2], cuts[1::2])]
        others = sorted((a, 0, a + draw.randint(1, 30), "y") for a in draw.sample(range(400), draw.randint(0, 12)))
        rows.append((spans, others))
    kind = "array<struct<start:int,rank:int,end:int,kind:string>>"
    for row in spark.createDataFrame(rows, f"a {kind}, b {kind}").select("a", "b", secrets.apart(F.col("a"), F.col("b")).alias("kept")).collect():
        assert sorted(row["kept"]) == [a for a in row["a"] if not any(b["start"] < a["end"] and a["start"] < b["end"] for b in row["b"])]
