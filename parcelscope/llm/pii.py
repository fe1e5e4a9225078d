"""Personal data by patterns and by bootstrapped contexts, in DataFrame and SQL functions only.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.  These are the seeds.  What stands around a
seed is its context: the label before it ("tel:") or, without one, the neighbouring words ("call _", "me at _").
Contexts and the identifiers in them form a graph, which is scored in turns: a context is as reliable for a kind as the
identifiers in it are likely of that kind, and an identifier is as likely of a kind as its best context says.  How an
identifier is written only limits the kinds that it may be of, so "tel: 555-010-4299" is found by seeds such as
"tel: +1 (555) 010-4207".  Identifiers found in one turn count as seeds in the next, also in contexts without any seed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.shared import stored

KINDS = ("email", "ip", "card", "phone")
# Each pattern starts where a run of its characters starts, or right after the match before (\G), and gives no
# character back, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What may be an identifier though no fixed pattern covers it: a word with an at sign, hexadecimal groups with colons, or
# groups of digits.  Blanks, brackets and slashes join groups until a dash or dot has; a number that is an IP address or
# a card number by itself isn't joined to the one before.
WORD_PART = r"[^\s\"'(),;:=<>\[\]@.!?]++"
GROUP = r"[0-9]++(?![\p{L}_@])"
CANDIDATE = (
    rf"(?<![^\s\"'(),;:=<>\[\]]){WORD_PART}(?:\.{WORD_PART})*+(?:@|\(at\)|\[at\]){WORD_PART}(?:\.{WORD_PART})*+"
    r"|(?<![\p{L}\p{N}:.])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\p{L}\p{N}:])"
    rf"|(?<![\p{{L}}\p{{N}}_@])(?<![0-9][.-])\+?\(?{GROUP}"
    rf"(?:[ \u00a0\u202f()/]{{1,3}}+(?![0-9]++(?:\.[0-9]++){{3}})(?![0-9]{{12}}){GROUP})*+(?:\)?[.\u2010-\u2013-]{GROUP})*+"
)
# How the identifiers of a kind may be written, and how many digits they may have.
FORMS = {
    "email": (r"@|\(at\)|\[at\]", 0, 1 << 30),
    "ip": (r"^[0-9]+(\.[0-9]+){3}$|^[0-9A-Fa-f:]*::[0-9A-Fa-f:]*$|^([0-9A-Fa-f]+:){7}[0-9A-Fa-f]+$", 1, 1 << 30),
    "card": (r"^[0-9][0-9 \u00a0\u202f.\u2010-\u2013-]*$", 12, 19),
    "phone": (r"^[^\p{L}@:]+$", 6, 15),
}
# A label right before an identifier: a word and a colon, equals or number sign.
LABEL = r"(\p{L}[\p{L}_-]*)[.\"']*\s*[:=#]\s*[\"'(<\[]*$"
LAST_WORD = r"([\p{L}_]+)[^\p{L}\p{N}]*$"
LAST_WORDS = r"([\p{L}_]+)[^\p{L}\p{N}]+([\p{L}_]+)[^\p{L}\p{N}]*$"
NEXT_WORD = r"^[^\p{L}\p{N}]*([\p{L}_]+)"
REACH = 40
TURNS = 3
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8


def spans(text: Column, pattern: str, kind: str, first: str) -> Column:
    """Array of (kind, start, end, value) of all matches.  Starts are summed up from the pieces between the matches.
    Texts without the character class ``first`` aren't searched."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.expr("named_struct('at', 0, 'found', cast(array() AS array<struct<kind: string, start: int, end: int, value: string>>))")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda p: p["value"].isNotNull())
    found = F.aggregate(pairs, empty, add, lambda state: state["found"])
    return F.when(text.rlike(first), found).otherwise(F.expr("cast(array() AS array<struct<kind: string, start: int, end: int, value: string>>)"))


def valid(kind: str) -> Callable[[Column], Column]:
    """The test that a match of a kind must pass."""

    def test(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        return {
            "email": F.lit(True),
            "ip": span["value"].rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"),
            "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15),
        }[kind]

    return test


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text, with ``base`` (spans of the fixed patterns) and ``found`` (all spans), arrays of
    (kind, start, end) by kind, then start; in code points, end exclusive.  A null text has none."""
    searched = F.coalesce(F.col(text), F.lit(""))
    first = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
    kinds = [F.filter(spans(searched, PATTERNS[k], k, first[k]), valid(k)) for k in KINDS]
    rows = df.drop("base", "found", "__row").withColumns({"__row": F.monotonically_increasing_id(), "base": F.concat(*kinds)})
    unseen = F.filter(
        spans(searched, CANDIDATE, "", "[0-9@:]|[(\\[]at[)\\]]"),
        lambda c: (F.size(possible_kinds(c["value"])) > 0) & ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])),
    )
    rows = rows.withColumn("__instances", F.concat("base", unseen))
    around = F.transform("__instances", lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"], contexts(searched, s).alias("contexts")))
    rows = stored(rows.withColumn("__instances", around).drop(text), "personal-data")
    instances = rows.select("__row", F.inline("__instances")).withColumn("context", F.explode("contexts")).drop("contexts")
    discovered = unseen_identifiers(stored(instances, "identifiers"))
    more = discovered.groupBy("__row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("__more"))
    plain = F.transform("base", lambda s: F.struct(s["kind"], s["start"], s["end"]))
    both = F.concat(plain, F.coalesce("__more", F.expr("cast(array() AS array<struct<kind: string, start: int, end: int>>)")))
    order = F.transform(both, lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["start"], s["end"], s["kind"]))
    found = F.transform(F.array_sort(order), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return rows.join(more, "__row", "left").withColumns({"base": plain, "found": found}).drop("__row", "__more", "__instances")


def possible_kinds(value: Column) -> Column:
    """The kinds that an identifier may be of by the way it is written."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    fits = [F.when(value.rlike(form) & digits.between(least, most), kind) for kind, (form, least, most) in FORMS.items()]
    return F.array_compact(F.array(*fits))


def contexts(text: Column, span: Column) -> Column:
    """What stands around an identifier, in lower case: its label alone if it has one, or else the word before it, the
    two words before it, and the words on both sides, as far as there are any."""
    reach = F.least(span["start"], F.lit(REACH))
    before = F.lower(F.substring(text, span["start"] - reach + 1, reach))
    after = F.lower(F.substring(text, span["end"] + 1, F.lit(REACH)))
    label, last, following = F.regexp_extract(before, LABEL, 1), F.regexp_extract(before, LAST_WORD, 1), F.regexp_extract(after, NEXT_WORD, 1)
    second = F.regexp_extract(before, LAST_WORDS, 1)
    words = F.array(
        F.when(last != "", F.concat(last, F.lit(" _"))),
        F.when(second != "", F.concat(second, F.lit(" "), last, F.lit(" _"))),
        F.when((last != "") & (following != ""), F.concat(last, F.lit(" _ "), following)),
    )
    return F.when(label != "", F.array(F.concat(label, F.lit(":")))).otherwise(F.array_compact(words))


def unseen_identifiers(instances: DataFrame) -> DataFrame:
    """(__row, kind, start, end) of identifiers that only their contexts give away.

    A context's confidence for a kind is the mean score of its distinct identifiers, one neutral identifier added.  A
    seed scores 1 for its own kind and 0 for others.  Any other identifier scores the confidence of its best context in
    the turn before, at first 0, and 1 once that is at least ``MIN_CONFIDENCE``.  Only contexts with ``MIN_SEEDS``
    distinct identifiers that score 1 are scored.  Identifiers are counted once per context, so a hot one weighs no more
    than others."""
    edges = stored(instances.groupBy("context", "value").agg(F.max("kind").alias("seed")), "context-graph")
    size = edges.groupBy("context").agg(F.count("*").alias("size"))
    seeds = edges.where("seed != ''").select("context", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    unseen = edges.where("seed = ''").select("context", "value", F.explode(possible_kinds(F.col("value"))).alias("kind"))
    known = seeds
    for turn in range(TURNS + 1):
        scored = known.groupBy("context", "kind").agg(F.sum("score").alias("total"), F.count_if(F.col("score") == 1).alias("sure"))
        scored = scored.where(F.col("sure") >= MIN_SEEDS).join(size, "context")
        reliable = stored(scored.select("context", "kind", (F.col("total") / (F.col("size") + 1)).alias("confidence")), "contexts")
        if turn < TURNS:
            best = unseen.join(reliable, ["context", "kind"]).groupBy("value", "kind").agg(F.max("confidence").alias("score"))
            best = best.withColumn("score", F.when(F.col("score") >= MIN_CONFIDENCE, 1.0).otherwise(F.col("score")))
            known = seeds.union(unseen.join(best, ["value", "kind"]).select("context", "kind", "score"))
    found = instances.where("kind = ''").withColumn("kind", F.explode(possible_kinds(F.col("value"))))
    found = found.join(reliable.where(F.col("confidence") >= MIN_CONFIDENCE), ["context", "kind"])
    return found.groupBy("__row", "start", "end").agg(F.max(F.struct("confidence", "kind"))["kind"].alias("kind"))
