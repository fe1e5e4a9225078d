"""Secrets in source code, configuration and prose.

Fixed patterns find assigned secrets, access keys and long hexadecimal strings.  Beyond these, texts are lexed for
assignments: each gives a name and a literal, or a name and another name.  Literals travel along the latter
(``k = "..."; api_token = k``), and a literal is reported if a name that it reaches speaks of a secret and the literal
itself looks like one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from parcelscope.llm.shared import as_text

ASSIGNED = re.compile(
    r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20
KINDS = ("assign", "access", "hex", "literal")

# name = "literal", name: 'literal', name: value, name => value, name: type = value, one = other = value,
# <name>value</name>.  Nothing that was read is given back, and a name and its sign match even without a value, so that
# texts are read in linear time whatever the lengths.
TYPE = r"""[&*]*+(?:'\w++[ \t]++)?+[A-Za-z_$][\w.$-]*+(?:\[[^\n=:"'\]]*+\]++|<[^\n=:"'>]*+>++)?+[?*]?+"""
ASSIGNMENT = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_$][\w.$-]*+)["']?(?:[ \t]++(?:string|\[\]byte)\b)?+[ \t]*+(?::=|=>|=|:)[ \t]*+"""
    rf"""(?P<more>(?:{TYPE}(?:[ \t]*+\|[ \t]*+{TYPE})*+(?:[ \t]++=(?![=>~])[ \t]*+|=(?=["'`][^"'`\s])))*+)"""
    r"""(?:(?P<quote>["'`])(?P<literal>[^"'`\n]{8,}+)(?P=quote)|(?P<bare>[\w.+/$=-]++))?+"""
    r"""|<(?P<tag>[A-Za-z_][\w.-]*+)>(?P<content>[^<>\s]{8,}+)</(?P=tag)>"""
)
NAME = re.compile(r"[A-Za-z_$][\w.$-]*+")
# Parts of names that speak of secrets, and how much; a name needs 2 together with what its literal scores.
SENSITIVE = {
    "password": 2, "passwd": 2, "pwd": 2, "passphrase": 2, "secret": 2, "credential": 2, "credentials": 2, "apikey": 2,
    "token": 2, "private": 1, "access": 1, "auth": 1, "key": 1, "signing": 1, "encryption": 1, "bearer": 2,
}
WORD_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
# In long random literals such words turn up by chance, so they count by their share of the literal.
PLACEHOLDER_WORD = re.compile(r"(?i)example|changeme|your|placeholder|xxx")
PLACEHOLDER_SHARE = 1 / 16
PLACEHOLDER = re.compile(r"\*\*\*|<[^<>]*>|\$\{|\{\{|(?i:^(.)\1*$)")
MIN_SCORE = 4


def name_score(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in WORD_PARTS.findall(name))


def literal_score(value: str) -> int:
    """0 to 3: for length, mixed kinds of characters and entropy; 0 for prose, paths and placeholders."""
    if len(value) < 8 or re.search(r"\s", value) or PLACEHOLDER.search(value) or "://" in value:
        return 0
    if sum(map(len, PLACEHOLDER_WORD.findall(value))) > PLACEHOLDER_SHARE * len(value):
        return 0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return (kinds >= 2) + (entropy >= 2.8) + (len(value) >= 12 and entropy >= 3)


def base_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns; a match that is too short is dropped, not tried again."""
    for m in ASSIGNED.finditer(text):
        if len(m[2]) >= MIN_ASSIGNED:
            yield m.start(), m.end(), "assign"
    for m in ACCESS.finditer(text):
        if len(m[0]) >= MIN_ACCESS:
            yield m.start(), m.end(), "access"
    for m in HEX.finditer(text):
        yield m.start(), m.end(), "hex"


def is_code(value: str, following: str) -> bool:
    """Whether a value without quotes is a call, an item of something, or a name made of words, not a literal."""
    words = WORD_PARTS.findall(value)
    return following in ("(", "[") or bool(NAME.fullmatch(value) and not re.search(r"\d", value) and sum(map(len, words)) >= 3 * len(words))


def reached_scores(names: set[str], sources: dict[str, set[str]]) -> dict[str, int]:
    """The highest score of the names that each name's value reaches, its own included.  Names are taken from the most
    sensitive one down and followed back to where their values come from, so each is visited once."""
    best: dict[str, int] = {}
    for score, name in sorted(((name_score(n), n) for n in names), reverse=True):
        ahead = [name] if name not in best else []
        while ahead:
            name = ahead.pop()
            if name not in best:
                best[name] = score
                ahead.extend(sources.get(name, ()))
    return best


def literal_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Literals that reach a sensitive name, directly or through other names."""
    literals: list[tuple[str, int, int, bool]] = []
    sources: dict[str, set[str]] = {}
    for m in ASSIGNMENT.finditer(text):
        group = next((g for g in ("literal", "bare", "content") if m[g] is not None), None)
        # What stands between a name and its value may be a type or another name.
        for name in [m["name"] or m["tag"], *NAME.findall(m["more"] or "")] if group else []:
            code = group == "bare" and is_code(m["bare"], text[m.end() : m.end() + 1])
            literals.append((name, *m.span(group), code))
            if group == "bare":
                sources.setdefault(name, set()).add(m["bare"])
    best = reached_scores({name for name, *_ in literals}, sources)
    for name, a, b, code in literals:
        if best[name] >= 2 and not code and (score := literal_score(text[a:b])) and best[name] + score >= MIN_SCORE:
            yield a, b, "literal"


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """All spans by start, then kind.  A literal that fixed patterns cover as a whole isn't reported again."""
    spans = sorted(base_spans(text))
    if "=" in text or ":" in text or "</" in text:
        covered: list[list[int]] = []
        for a, b, _ in spans:
            if covered and a <= covered[-1][1]:
                covered[-1][1] = max(b, covered[-1][1])
            else:
                covered.append([a, b])
        for a, b, kind in set(literal_spans(text)):
            before = bisect_right(covered, a, key=lambda c: c[0])
            if not before or covered[before - 1][1] < b:
                spans.append((a, b, kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def secrets(text: Column | str) -> Column:
    """Spans (start, end, kind) of the secrets in each whole text, in code points, end exclusive; none for null."""

    @F.arrow_udf(from_arrow_type(SPANS))
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_secrets(t)] for t in as_text(texts)], SPANS)

    return find(text)
