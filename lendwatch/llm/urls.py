"""Judge web addresses by site rules and by the words in them."""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One of these rejects an address.
STRICT_TERMS = (
    "adult", "casino", "escort", "gambling", "hentai", "malware", "phishing", "pills", "porn", "spam", "viagra", "warez", "xxx",
)
#: Several different ones of these do.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "clicks", "crack", "deal", "farm", "free", "loans", "lottery", "poker", "promo",
    "sexy", "slots", "track", "win", "winner",
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty
    without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, such as ``example.org/en/``, and its verdict.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  Both are null if none fits.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _count_terms(strict: tuple[str, ...], soft: tuple[str, ...]):
    def run(batches):
        terms = ahocorasick.Automaton()
        for term in (*strict, *soft):
            terms.add_word(term, (term, term in strict))
        terms.make_automaton()
        for batch in batches:
            counts: tuple[list, list] = ([], [])
            for url in batch.column("url").to_pylist():
                low, hard, mild = (url or "").lower(), 0, set()
                for end, (term, is_strict) in terms.iter(low):
                    start = end - len(term) + 1
                    if (start and low[start - 1].isalnum()) or low[end + 1 : end + 2].isalnum():
                        continue
                    hard += is_strict
                    if not is_strict:
                        mild.add(term)
                counts[0].append(hard)
                counts[1].append(len(mild))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int32()) for c in counts)], [*batch.schema.names, "n_strict", "n_soft"])

    return run


def judge_urls(
    pages: DataFrame, rules: dict[str, str], strict=STRICT_TERMS, soft=SOFT_TERMS, several: int = 2
) -> DataFrame:
    """Add to ``pages`` (url): host, path, rule, n_strict, n_soft, verdict.

    Terms count where no letter or digit touches them.  ``verdict`` is that of
    the longest fitting rule; without one it is ``block`` for an address with a
    strict term or ``several`` different soft ones, else ``allow``.  A null
    address has no host, path or terms, so it passes.  Columns of these names
    are replaced.
    """
    pages = pages.drop("host", "path", "rule", "n_strict", "n_soft", "verdict")
    schema = T.StructType([*pages.schema.fields]).add("n_strict", "integer").add("n_soft", "integer")
    counted = pages.mapInArrow(_count_terms(tuple(strict), tuple(soft)), schema)
    host, path = url_parts(F.col("url"))
    counted = counted.withColumns({"host": host, "path": path})
    rule, verdict = site_rule(F.col("host"), F.col("path"), rules)
    bad = (F.col("n_strict") > 0) | (F.col("n_soft") >= several)
    return counted.withColumns({"rule": rule, "verdict": F.coalesce(verdict, F.when(bad, "block").otherwise("allow"))})
