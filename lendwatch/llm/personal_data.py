"""Personal data in texts: addresses, cards and phone numbers.

Strict patterns find what is written by the book.  A semi-Markov conditional
random field finds other spellings, such as ``555 123-4567 (phone)`` or
``anna at mail dot example dot com``: it scores whole spans of up to a few
tokens, so a feature can count the digits of a candidate or look at the word
before it, and dynamic programming picks the best boundaries and types of a
stretch together.  It learns from the patterns' own finds in a bounded number
of documents, respelt in the ways people write them.
"""

from __future__ import annotations

import math
import random
import re
from array import array
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch.llm.secret_scan import SPAN

KINDS = ("email", "ip", "card", "phone")
#: Kinds that the model may add.
MODEL_KINDS = ("email_like", "ip_like", "card_like", "phone_like")
#: Documents to learn from, at most; of at most so many characters each.
TRAINING_DOCUMENTS, TRAINING_CHARS = 600, 20_000
#: Tokens in a span of the model, at most.
SPAN_TOKENS = 7
#: Least probability of a span that the model may add.
LEAST_PROBABILITY = 0.8

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        lo = at
        while lo > done:  # the longest local part that ends here, in steps
            piece = text[max(done, lo - 64) : lo]
            m = _LOCAL.search(piece)
            lo -= len(m[0]) if m else 0
            if not m or len(m[0]) < len(piece):
                break
        m = _DOMAIN.match(text, at + 1) if lo < at else None
        if m:
            yield "email", lo, m.end()
            done = m.end()
        at = text.find("@", max(done, at + 1))


def find_by_pattern(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start; in code points."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


# The model ------------------------------------------------------------------

_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")
_SEED = re.compile(r"@|[0-9]{3}|[0-9][.\x20)-]{1,2}[0-9]")
_SPELT = re.compile(r"\bat\b[^\n]{1,40}?\bdot\b", re.I)
_HINTS = {
    "phone": "phone", "tel": "phone", "telephone": "phone", "call": "phone", "mobile": "phone", "fax": "phone", "telefon": "phone",
    "mail": "email", "email": "email", "contact": "email", "card": "card", "visa": "card", "credit": "card", "ip": "ip", "host": "ip", "server": "ip",
}


def _stretches(text: str):
    """Lists of tokens (start, end) around digits and at signs, apart."""
    lo = hi = -1
    seeds = list(_SEED.finditer(text))
    if " dot " in text.lower():
        seeds = sorted([*seeds, *_SPELT.finditer(text)], key=lambda m: m.start())
    for m in seeds:
        a, b = max(0, m.start() - 24), m.end() + 40
        if a > hi:
            if hi >= 0:
                yield lo, hi
            lo = a
        hi = b
    if hi >= 0:
        yield lo, min(hi, len(text))


def _tokens(text: str, lo: int, hi: int) -> list[tuple[int, int]]:
    return [m.span() for m in _TOKEN.finditer(text, lo, hi)]


def _span_features(text: str, tokens: list, i: int, j: int) -> list[str]:
    """What tokens i to j - 1 look like as a whole, and what stands before."""
    start, end = tokens[i][0], tokens[j - 1][1]
    span = text[start:end]
    digits = _digits(span)
    low = span.lower()
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", re.sub(r"\s+", " ", span)))
    before = text[tokens[i - 1][0] : tokens[i - 1][1]].lower() if i else ""
    if before in (":", ".", "=") and i > 1:
        before = text[tokens[i - 2][0] : tokens[i - 2][1]].lower()
    out = ["bias", f"n={min(len(digits), 20)}", f"shape={shape[:24]}", f"tokens={j - i}"]
    out.append(f"luhn={len(digits) in range(13, 20) and _luhn(digits)}")
    out.append(f"octets={shape == '9.9.9.9' and all(len(p) < 4 and int(p) < 256 for p in span.split('.'))}")
    out.append(f"at={'@' in span or ' at ' in low} dot={'.' in span or ' dot ' in low} letters={bool(re.search('[a-z]', low))}")
    out.append(f"ends={span[0].isalnum() or span[0] in '+('}{span[-1].isalnum()} hint={_HINTS.get(before)}")
    return out


def _inside_word(text: str, at: int) -> bool:
    """Whether a span that starts or ends here would cut a word or number."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


class SpanModel:
    """Weights of (type, feature); type 0 is a single token outside."""

    def __init__(self):
        self.weights: dict[tuple[int, str], float] = {}

    def spans_from(self, text: str, tokens: list, i: int):
        """End, features and score by type of every span from token i on."""
        get = self.weights.get
        for j in range(i + 1, min(len(tokens), i + SPAN_TOKENS * 2) + 1):
            whole = not (_inside_word(text, tokens[i][0]) or _inside_word(text, tokens[j - 1][1]))
            if whole:
                features = _span_features(text, tokens, i, j)
                yield j, features, [sum(get((k, f), 0.0) for f in features) if k or j == i + 1 else -1e9 for k in range(5)]
            elif j == i + 1:
                yield j, ["bias"], [get((0, "bias"), 0.0), -1e9, -1e9, -1e9, -1e9]

    def lattice(self, text: str, tokens: list) -> dict[tuple[int, int], tuple[list[str], list[float]]]:
        """Features and score by type of every span within the bound."""
        return {(i, j): (features, scores) for i in range(len(tokens)) for j, features, scores in self.spans_from(text, tokens, i)}

    @staticmethod
    def probabilities(n: int, lattice: dict) -> dict[tuple[int, int, int], float]:
        """Of every typed span, over all ways to cut the n tokens."""
        ahead, back = [0.0] + [-1e9] * n, [-1e9] * n + [0.0]
        for (i, j), (_, scores) in sorted(lattice.items(), key=lambda x: x[0][1]):
            ahead[j] = _log_sum([ahead[j], *(ahead[i] + s for s in scores)])
        for (i, j), (_, scores) in sorted(lattice.items(), key=lambda x: -x[0][0]):
            back[i] = _log_sum([back[i], *(back[j] + s for s in scores)])
        return {(i, j, k): math.exp(min(0.0, ahead[i] + s + back[j] - ahead[n])) for (i, j), (_, scores) in lattice.items() for k, s in enumerate(scores)}

    def learn(self, text: str, truth: dict[tuple[int, int], int], rate: float) -> None:
        """One step up the likelihood of a text with its typed spans."""
        tokens = _tokens(text, 0, len(text))
        lattice = self.lattice(text, tokens)
        gold, i = set(), 0
        ends = {a: (b, k) for (a, b), k in truth.items()}
        starts = {t[0]: n for n, t in enumerate(tokens)}
        stops = {t[1]: n + 1 for n, t in enumerate(tokens)}
        while i < len(tokens):
            b, k = ends.get(tokens[i][0], (tokens[i][1], 0))
            j = stops.get(b, i + 1)
            if (i, j) not in lattice or tokens[i][0] not in starts:
                return
            gold.add((i, j, k))
            i = j
        for (i, j, k), p in self.probabilities(len(tokens), lattice).items():
            step = rate * (((i, j, k) in gold) - p)
            if abs(step) > 1e-4:
                for f in lattice[i, j][0]:
                    self.weights[k, f] = self.weights.get((k, f), 0.0) + step

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Spans of the best cut of each stretch that are probable enough."""
        return [span for lo, hi in _stretches(text) for span in self._best_cut(text, _tokens(text, lo, hi))]

    def _best_cut(self, text: str, tokens: list) -> list[tuple[str, int, int]]:
        """Of a stretch of any length: a span leaves one number behind, its
        score summed over the types, for the way back."""
        n, reach = len(tokens), SPAN_TOKENS * 2
        totals = array("d", [-1e9]) * (n * reach)
        ahead, best = array("d", [0.0] + [-1e9] * n), array("d", [0.0] + [-math.inf] * n)
        came, kinds, gains = array("q", [0]) * (n + 1), bytearray(n + 1), array("d", [0.0]) * (n + 1)
        for i in range(n):
            for j, _, scores in self.spans_from(text, tokens, i):
                total = totals[i * reach + j - i - 1] = _log_sum(scores)
                ahead[j] = _log_sum((ahead[j], ahead[i] + total))
                k = max(range(5), key=scores.__getitem__)
                if best[i] + scores[k] > best[j]:
                    best[j], came[j], kinds[j], gains[j] = best[i] + scores[k], i, k, scores[k]
        chosen, j = [], n
        while j:
            if kinds[j]:
                chosen.append((came[j], j))
            j = came[j]
        if not chosen:
            return []
        back = array("d", [-1e9] * n + [0.0])
        for i in range(n - 1, -1, -1):
            back[i] = _log_sum([back[j] + totals[i * reach + j - i - 1] for j in range(i + 1, min(n, i + reach) + 1)])
        sure = math.log(LEAST_PROBABILITY)
        return [(MODEL_KINDS[kinds[j] - 1], tokens[i][0], tokens[j - 1][1]) for i, j in reversed(chosen) if ahead[i] + gains[j] + back[j] - ahead[n] >= sure]


def _log_sum(x: Sequence[float]) -> float:
    top = max(x)
    return top + math.log(sum(math.exp(v - top) for v in x))


def _respelt(kind: str, span: str, draw: random.Random) -> str:
    """The same data as people also write it."""
    if kind == "email":
        return span if draw.random() < 0.4 else span.replace("@", " at ").replace(".", " dot ")
    if kind == "card":
        return span if draw.random() < 0.4 else draw.choice(" -.").join(re.findall(".{1,4}", _digits(span)))
    if kind == "phone" and draw.random() < 0.6:
        digits = _digits(span)[-10:]
        return draw.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(digits[:3], digits[3:6], digits[6:])
    return span


def examples(texts: list[str], seed: int = 7) -> list[tuple[str, dict]]:
    """Short passages with the typed spans in them, from the patterns' finds;
    and as many with plain numbers in their place."""
    draw, out = random.Random(seed), []
    for text in texts:
        for kind, a, b in find_by_pattern(text):
            left, right = text[max(0, a - 20) : a], text[b : b + 20]
            if re.search("[0-9@]", left + right[:3]) or (left and not left[-1].isspace()) or (right and right[0].isalnum()):
                continue
            span = _respelt(kind, text[a:b], draw)
            out.append((left + span + right, {(len(left), len(left) + len(span)): KINDS.index(kind) + 1}))
            number = "".join(draw.choice("0123456789") for _ in range(draw.choice((1, 2, 3, 4, 4, 5, 6, 8, 12))))
            other = draw.choice((number, f"{number[:4]}-{number[:2]}-{number[:2]}", f"{number[:3]}.{number[:2]}", f"{number} {number[:3]}"))
            out.append((left + other + right, {}))
    draw.shuffle(out)
    return out


def train(texts: list[str], passages: int = 500, rounds: int = 3) -> SpanModel:
    """Fit a model to at most ``passages`` passages of ``texts``."""
    model, known = SpanModel(), examples(texts)[:passages]
    for k in range(rounds):
        for text, truth in known:
            model.learn(text, truth, 0.3 / (1 + k))
    return model


def _scan(model: SpanModel):
    def run(batches):
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                spans = find_by_pattern(text) if text else []
                if text and model.weights:
                    spans += [s for s in model.find(text) if not any(a < s[2] and s[1] < b for _, a, b in spans)]
                order = (*KINDS, *MODEL_KINDS).index
                found.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=lambda s: (order(s[0]), s[1]))])
            others = [c for c in batch.schema.names if c != "text"]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, kind)], [*others, "personal"])

    return run


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) with ``personal`` (kind, start, end;
    code points, end exclusive) in place of the text, by kind and start.

    The model is fitted to at most ``TRAINING_DOCUMENTS`` documents that hold
    an at sign or a plus sign before a digit; all documents are scanned.  A
    null text has no spans; a column named ``personal`` is replaced.
    """
    docs = docs.drop("personal")
    likely = F.col("text").rlike(r"@|\+[0-9]") & (F.length("text") <= TRAINING_CHARS)
    # The texts follow once the hashes have told which: tasks send no others.
    sample = docs.where(likely).select("text", F.xxhash64("doc_id", "text").alias("h"))
    last = sample.select("h").orderBy("h").limit(TRAINING_DOCUMENTS).agg(F.max("h")).first()[0]
    chosen = sample.where(F.col("h") <= F.lit(last)).limit(TRAINING_DOCUMENTS).collect()
    model = train([r["text"] for r in sorted(chosen, key=lambda r: r["h"])])
    others = [f for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(_scan(model), T.StructType(others).add("personal", T.ArrayType(SPAN)))
