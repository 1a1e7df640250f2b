"""Secrets in text: fixed patterns, and random-looking strings found by character Markov models.

Two first-order Markov models, one of random strings and one of ordinary
identifiers, are counted from labelled samples.  A long unbroken string is a
secret when the log-likelihood ratio of the two models exceeds a threshold.
Everything is built from Spark's own expressions; the models reach a query as one
table of a few thousand log ratios, a size fixed by the alphabet.

Positions are code points, end exclusive.  Spark has no function for the
positions of all matches; splitting a text at the matches gives the gaps between
them, and gaps and matches add up to positions.  Lists are walked in parts of
``PART`` entries and texts cut in blocks of ``BLOCK`` characters, so that the work grows
with the text however long it is and however many secrets it holds.

Defined results: a null or empty text has no secrets; with no samples of one kind
only the fixed patterns find anything; repeated rows are scanned each.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fixed kinds in the order that ties are listed in: pattern, group that counts, least length of it.
# A match of the last two is a whole run of the characters, so the length can stand in the pattern.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
# Strings that the Markov models judge, and the log-likelihood ratio above which one is a secret.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_RATIO = 12.0
# Pairs that what is known of single characters counts for.
PRIOR = 20.0

# The codes of the candidates' characters, "+" to "z".
_FIRST, _SIZE = 43, 80
MASK = "[secret]"
PART, BLOCK = 256, 4_096


def match_spans(text: Column, pattern: str, group: int, least: int) -> tuple[Column, Column, Column]:
    """The gaps, matches and counting groups of a pattern in ``text``; empty where nothing matches."""
    none = F.array().cast("array<string>")
    hit = text.rlike(pattern)
    found = [F.when(hit, F.regexp_extract_all(text, F.lit(pattern), F.lit(g))).otherwise(none) for g in (0, group)]
    return F.when(hit, F.split(text, pattern, -1)).otherwise(none), *found


def running(items: Column, kind: str, start: Column, step: Callable[[Column, Column], Column], value: Callable[[Column, Column], Column]) -> Column:
    """``value(state, item)``, of type ``kind``, for every item; the integer state runs from ``start`` by ``step``."""
    none = F.array().cast(f"array<{kind}>")

    def one(state: Column, item: Column) -> Column:
        return F.struct(step(state["at"], item).alias("at"), F.concat(state["out"], F.array(value(state["at"], item))).alias("out"))

    def part(held: Column) -> Callable[[Column, Column], Column]:
        def add(parts: Column, i: Column) -> Column:
            first = F.struct(F.coalesce(F.get(parts, i - 1)["at"], start).alias("at"), none.alias("out"))
            return F.concat(parts, F.array(F.aggregate(F.slice(held, i * PART + 1, PART), first, one)))

        return add

    def parts(held: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor(F.size(held) / PART).cast("int"))
        return F.aggregate(places, F.array().cast(f"array<struct<at:int,out:array<{kind}>>>"), part(held))

    # Naming the items inside a function keeps Spark from computing them anew for every part.
    return F.flatten(F.get(F.transform(F.array(items), parts), F.lit(0))["out"])


def placed(gaps: Column, matches: Column) -> Column:
    """``array<struct<start, end>>`` of the matches."""
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    after = lambda at, pair: at + F.length(pair["gap"]) + F.length(pair["match"])
    span = lambda at, pair: F.struct((at + F.length(pair["gap"])).alias("start"), after(at, pair).alias("end"))
    return running(pairs, "struct<start:int,end:int>", F.lit(0), after, span)


def log_ratios(samples: DataFrame) -> list[float] | None:
    """Train on ``(value, is_secret)``: the log ratio of each pair of characters, or None without both kinds."""
    value = F.regexp_replace("value", r"[^+-z]", "")
    # Each distinct string is taken apart once, however often it occurs.
    distinct = samples.groupBy("is_secret", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    pairs = distinct.select("is_secret", "n", F.explode(F.regexp_extract_all("value", F.lit("(?=(..))"), F.lit(1))).alias("pair"))
    counts = pairs.groupBy("is_secret", "pair").agg(F.sum("n").alias("n")).collect()
    code = lambda character: ord(character) - _FIRST
    seen = {kind: {(code(r["pair"][0]), code(r["pair"][1])): r["n"] for r in counts if r["is_secret"] == kind} for kind in (True, False)}
    if not all(seen.values()):
        return None
    chance = {}
    for kind, pairs_seen in seen.items():
        after, of = [0] * _SIZE, [0.5] * _SIZE
        for (a, b), n in pairs_seen.items():
            after[a] += n
            of[b] += n
        # After rarely seen characters, how common the next one is decides.
        usual = [PRIOR * n / sum(of) for n in of]
        chance[kind] = [math.log((pairs_seen.get((a, b), 0) + usual[b]) / (after[a] + PRIOR)) for a in range(_SIZE) for b in range(_SIZE)]
    return [random - ordinary for random, ordinary in zip(chance[True], chance[False])]


def labelled_samples(docs: DataFrame) -> DataFrame:
    """``(value, is_secret)``: what the fixed patterns find in all documents, and all other words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    pattern, group, least = PATTERNS["assign"]
    found = F.concat(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.regexp_extract_all(text, F.lit(PATTERNS["access"][0]), F.lit(0)))
    suspect = text.rlike("|".join(pattern for pattern, _, _ in PATTERNS.values()))
    secret = docs.where(suspect).select(F.explode(found).alias("value")).where(F.length("value") >= 20)
    rest = F.regexp_replace(text, "|".join(pattern for pattern, _, _ in PATTERNS.values()), " ")
    ordinary = docs.select(F.explode(F.regexp_extract_all(rest, F.lit(r"[A-Za-z0-9+/_=-]{3,}"), F.lit(0))).alias("value"))
    return secret.withColumn("is_secret", F.lit(True)).unionByName(ordinary.withColumn("is_secret", F.lit(False)))


def ratio_of(value: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string of the candidates' characters."""
    table = F.split(F.lit(",".join(f"{ratio:.5f}" for ratio in ratios)), ",").cast("array<double>")
    code = lambda pair, i: F.ascii(F.substring(pair, i, 1)) - _FIRST
    pairs = F.regexp_extract_all(value, F.lit("(?=(..))"), F.lit(1))
    return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(table, code(pair, 1) * _SIZE + code(pair, 2)))


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others; both are sorted by start, and the spans are disjoint."""
    kind = "struct<start:int,rank:int,end:int,kind:string>"
    tagged = lambda listed, judged: F.transform(listed, lambda s: F.struct(s["start"].alias("at"), F.lit(judged).alias("judged"), s.alias("span")))
    merged = F.array_sort(F.concat(tagged(spans, True), tagged(others, False)))
    # Forwards, a span is cleared if the others so far end before it; backwards, if those to come begin after it.
    entry = f"struct<judged:boolean,clear:boolean,span:{kind}>"
    forth = running(
        merged, entry, F.lit(0),
        lambda end, x: F.when(x["judged"], end).otherwise(F.greatest(end, x["span"]["end"])),
        lambda end, x: F.struct(x["judged"].alias("judged"), (end <= x["span"]["start"]).alias("clear"), x["span"].alias("span")),
    )
    back = running(
        F.reverse(forth), entry, F.lit(2**31 - 1),
        lambda begin, x: F.when(x["judged"], begin).otherwise(x["span"]["start"]),
        lambda begin, x: F.struct(x["judged"].alias("judged"), (x["clear"] & (begin >= x["span"]["end"])).alias("clear"), x["span"].alias("span")),
    )
    return F.transform(F.filter(back, lambda x: x["judged"] & x["clear"]), lambda x: x["span"])


def find(docs: DataFrame, ratios: list[float] | None, base: str = "base", found: str = "found") -> DataFrame:
    """``docs`` with two added columns, named by ``base`` and ``found``: spans of the fixed patterns, and all spans.

    A span is ``(start, rank, end, kind)``; both lists are sorted by start, then kind.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = dict(PATTERNS) | ({RANDOM: (CANDIDATE, 0, 20)} if ratios else {})
    parts = {}
    for kind, pattern in kinds.items():
        for name, column in zip(("gaps", "matches", "counting"), match_spans(text, *pattern)):
            parts[f"__{kind}_{name}"] = column
    rows = docs.withColumns(parts).withColumns({f"__{kind}": placed(F.col(f"__{kind}_gaps"), F.col(f"__{kind}_matches")) for kind in kinds})

    def spans(rank: int, kind: str) -> Column:
        least = kinds[kind][2]
        both = F.arrays_zip(F.col(f"__{kind}").alias("span"), F.col(f"__{kind}_counting").alias("value"))
        kept = F.filter(both, lambda x: (F.length(x["value"]) >= least) & ((ratio_of(x["value"], ratios) > LEAST_RATIO) if kind == RANDOM else F.lit(True)))
        return F.transform(kept, lambda x: F.struct(x["span"]["start"].alias("start"), F.lit(rank).alias("rank"), x["span"]["end"].alias("end"), F.lit(kind).alias("kind")))

    rows = rows.withColumn(base, F.array_sort(F.concat(*(spans(rank, kind) for rank, kind in enumerate(PATTERNS)))))
    if ratios:
        rows = rows.withColumn("__judged", spans(len(PATTERNS), RANDOM))
        both = (F.size("__judged") > 0) & (F.size(base) > 0)
        rows = rows.withColumn(found, F.array_sort(F.concat(base, F.when(both, apart(F.col("__judged"), F.col(base))).otherwise(F.col("__judged")))))
    else:
        rows = rows.withColumn(found, F.col(base))
    return rows.select(*(F.col(f"`{name}`") for name in docs.columns), base, found)


def listed(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``MASK``."""

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        covering = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(covering, ""), start % BLOCK + 1, end - start)

    def pieces(blocks: Column) -> Column:
        before = lambda at, span: F.when(span["start"] >= at, F.concat(cut(blocks, at, span["start"]), F.lit(MASK))).otherwise("")
        kept = running(spans, "string", F.lit(0), lambda at, span: F.greatest(at, span["end"]), before)
        last = F.array_max(F.transform(spans, lambda span: span["end"]))
        return F.concat(F.array_join(kept, ""), cut(blocks, last, F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(F.get(F.transform(F.array(blocks), pieces), F.lit(0)))
