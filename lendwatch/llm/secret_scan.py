"""Secrets in source code, configuration and prose.

Fixed patterns find the usual forms.  Beside them, assignments are read as
pairs of a name and a literal, in the syntax of common languages and config
files: quoted strings, also joined or listed ones, values without quotes,
indented blocks, elements and attributes.  A name that is set to another name
takes over its literals wherever they are set, so ``db_password = K`` is found
with ``K = "..."`` before or after it.  A literal is a secret if a sensitive
name leads to it and it looks made by a machine.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "named")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: A name and what sets it; the value is read apart, as it may hold pairs too.
_SET = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)(?:\[\w*+\]|["'\]]{0,2})[ \t]*+(?:=>|:=|=(?!=)|:)[ \t]*+""")
_QUOTED = re.compile(
    r'''[BbFfRrUu]{0,2}(?:"""(.*?)"""|\'{3}(.*?)\'{3}|"((?:[^"\\\n]++|\\.)*+)"|\'((?:[^\'\\\n]++|\\.)*+)\'|`([^`\n]*+)`)''', re.S
)
_PLUS = re.compile(r"\s*+(?:\+|\.\.?|&)\s*+")
_OPENING, _COMMA, _COLON = re.compile(r"[\[({]\s*+"), re.compile(r"\s*+,\s*+"), re.compile(r"\s*+[:=]")
#: An indented block after a name, and its lines.
_BLOCK, _LINE = re.compile(r"[|>][+-]?[ \t]*+\n(([ \t]++)\S.*+(?:\n\2.*+)*+)"), re.compile(r"\S(?:.*\S)?")
_ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*+)(?:\s[^<>]*+)?>\s*+([^\s<>]++)\s*+</")
#: Names whose value names the ``value`` that follows.
_LABELS = ("key", "name")
#: What ends a value without quotes: white space, a comma, a semicolon, a
#: comment or the next parameter of an address.
_END = re.compile(r"[\s,;]|/\*|[?&](?=[\w.-]++=)|\Z")
_NAME = re.compile(r"[\w.-]++")
#: Values that only tell where the secret is: variables, placeholders, calls.
_REFERENCE = re.compile(r"""\$\{?[A-Za-z_]\w*\}?|\$\(.*|\$?\{\{.*|%\w+%|<[\w\s-]+>|[A-Za-z_][\w.]*(?:\(.*\)|\[.*\]|[(\[]["'].*)""", re.S)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
#: How much each part of a name says that its value is secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2, "credential": 3, "credentials": 3,
    "apikey": 3, "private": 1, "key": 1, "auth": 1, "access": 1, "api": 1, "signing": 1, "encryption": 1, "bearer": 2, "session": 1,
}


def _name_score(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in _NAME_PARTS.findall(name))


def _looks_random(value: str) -> bool:
    """At least ten characters without spaces, of several kinds and varied."""
    if len(value) < 10 or re.search(r"\s", value):
        return False
    kinds = sum(bool(re.search(k, value)) for k in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    n = len(value)
    return kinds >= 2 and -sum(c / n * math.log2(c / n) for c in Counter(value).values()) >= 2.8


def _without_closing(value: str) -> str:
    """A value without the brackets and quotes that close what is around it."""
    closing = "".join(c for o, c in ("()", "[]", "{}", "<>") if o not in value)
    return value.rstrip(closing + "".join(q for q in "\"'`" if value.count(q) == 1))


def _literals(text: str, at: int) -> Iterator[tuple[int, int, str]]:
    """Start, end and value of the literals that stand at ``at``: one string,
    strings joined by an operator, a list of strings, or the lines of a block."""
    if block := _BLOCK.match(text, at):
        yield from ((*line.span(), line[0]) for line in _LINE.finditer(text, *block.span(1)))
        return
    opening = _OPENING.match(text, at)
    at = opening.end() if opening else at
    while quoted := _QUOTED.match(text, at):
        start, parts = quoted.start(quoted.lastindex), []
        while quoted:
            parts.append(quoted[quoted.lastindex])
            stop, at = quoted.end(quoted.lastindex), quoted.end()
            plus = _PLUS.match(text, at)
            quoted = plus and _QUOTED.match(text, plus.end())
        if opening and _COLON.match(text, at):  # a name in a map
            return
        yield start, stop, "".join(parts)
        comma = opening and _COMMA.match(text, at)
        if not comma:
            return
        at = comma.end()


def _pairs(text: str) -> Iterator[tuple[str, int, int, str | None, str | None]]:
    """Name, start, end and literal of all that is set.  A value without quotes
    has no literal, but the name that it may be."""
    end = quote_end = 0
    label = None
    for m in _SET.finditer(text):
        name, at = m[1], m.end()
        if label and name.lower() == "value":
            name = label
        label = None
        literals = list(_literals(text, at))
        if literals:
            quote_end = max(quote_end, literals[-1][1])
            yield from ((name, *literal, None) for literal in literals)
            label = literals[0][2]
        else:
            if at >= end:
                end = _END.search(text, at).start()
            stop = min(end, quote_end) if at < quote_end else end
            if at == stop or (text[at - 1] in " \t" and text.startswith(("#", "//"), at)):
                continue
            constant = _NAME.fullmatch(text, at, stop)
            label = constant and constant[0]
            yield name, at, stop, None, label
        if name.lower() not in _LABELS:
            label = None
    yield from ((m[1], *m.span(2), m[2], None) for m in _ELEMENT.finditer(text))


def _sensitive(pairs: list[tuple]) -> set[str]:
    """Names that say that their value is secret, and names that such are set to."""
    leads = defaultdict(list)
    for name, _, _, _, constant in pairs:
        if constant:
            leads[name].append(constant)
    found = {name for name in {p[0] for p in pairs} if _name_score(name) >= 2}
    todo = list(found)
    while todo:
        new = set(leads[todo.pop()]) - found
        found |= new
        todo += new
    return found


def _named(text: str) -> list[tuple[int, int]]:
    pairs = list(_pairs(text))
    names, sensitive = {p[0] for p in pairs}, _sensitive(pairs)
    found: dict[tuple[int, int], str | None] = {}
    bare: dict[int, int] = {}  # by end: of pairs within a value, the innermost
    for name, a, b, literal, constant in pairs:
        if name in sensitive and constant not in names:
            found[a, b] = literal
            if literal is None:
                bare[b] = a
    out = []
    for (a, b), value in found.items():
        if bare.get(b, a) > a:
            continue
        if value is None:
            value = "" if _REFERENCE.fullmatch(text, a, b) else _without_closing(text[a:b])
            b = a + len(value)
        if _looks_random(value):
            out.append((a, b))
    return out


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in ``text``, in code points."""
    spans = []
    low = text.lower()
    if any(w in low for w in _ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        known = sorted(s[1:] for s in spans)
        starts, reach = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]
        spans += [("named", a, b) for a, b in _named(text) if reach[bisect_right(starts, a)] < b]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches):
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "")] for t in batch.column("text").to_pylist()]
        others = [c for c in batch.schema.names if c != "text"]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, kind)], [*others, "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (text and others) with ``secrets`` (kind, start, end; code
    points, end exclusive) in place of the text, in order of start.  A null
    text has none; a column named ``secrets`` is replaced."""
    docs = docs.drop("secrets")
    others = [f for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(_scan, T.StructType(others).add("secrets", T.ArrayType(SPAN)))


def spans_text(spans, kinds: tuple[str, ...] | None = None):
    """``kind:start:end`` of the spans, comma-joined; only of ``kinds``."""
    spans = F.col(spans)
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
