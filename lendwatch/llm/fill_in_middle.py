"""Fill-in-the-middle training texts.

A text is cut at two token borders into prefix, middle and suffix, and the
middle moves to the end, so that a model learns to write what fits between two
given parts.  The number of tokens is counted first.  A pattern made for each row
then asks for exactly so many tokens in the prefix and in the middle, and one
match of it captures all three parts.  Its quantifiers are possessive: the
matcher never steps back, so a text costs one pass however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word with the white space before it, or the white space that ends a text.
TOKEN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Each form with the order of the parts, prefix, middle and suffix being 1 to 3.
FORMS = {"psm": ((PREFIX, 1), (SUFFIX, 3), (MIDDLE, 2)), "spm": ((SUFFIX, 3), (PREFIX, 1), (MIDDLE, 2))}


def draws(doc_id: Column | str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the document alone."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _arranged(form: str) -> str:
    return "".join(f"{mark}${part}" for mark, part in FORMS[form])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` % of ``docs`` (doc_id, text), most with the suffix first.

    Returns (doc_id, n_tokens, form, prefix_chars, middle_chars, output) for each
    row.  ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix,
    middle) or ``spm`` (suffix, prefix, middle).  The parts' lengths count
    characters and are null for plain texts.

    Empty and null texts, and texts that contain a mark themselves, stay plain;
    a null text gives an empty output.  The cuts depend on the seed and doc_id, so
    reruns agree and rows that repeat a doc_id draw the same numbers.  An empty
    table gives an empty table.
    """
    text, n = F.col("text"), F.col("n_tokens")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *[h.alias(f"h{i}") for i, h in enumerate(draws("doc_id", seed), 1)])
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (F.col("h3") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = texts.select("doc_id", "text", F.regexp_count("text", F.lit(TOKEN)).cast("long").alias("n_tokens"), form.alias("form"), "h1", "h2")

    one, two = F.col("h1") % (n + 1), F.col("h2") % (n + 1)
    first, second = F.least(one, two), F.greatest(one, two)
    pattern = F.concat(
        F.lit(rf"(?s)\A((?:{TOKEN}){{"), first, F.lit(rf"}}+)((?:{TOKEN}){{"), second - first, F.lit(r"}+)(.*)\z")
    )
    order = F.when(F.col("form") == "spm", _arranged("spm")).otherwise(_arranged("psm"))
    output = F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace("text", pattern, order))
    cut = cut.select("doc_id", "n_tokens", "form", output.alias("output"))

    # The text has no marks of its own, so each stands once in the output.
    prefix, suffix, middle = (F.locate(mark, F.col("output")) for mark in (PREFIX, SUFFIX, MIDDLE))
    after_prefix = F.when(F.col("form") == "spm", middle).when(F.col("form") == "psm", suffix)
    prefix_chars = after_prefix - prefix - len(PREFIX)
    middle_chars = F.when(F.col("form") != "plain", F.char_length("output") - middle - len(MIDDLE) + 1)
    return cut.select(
        "doc_id", "n_tokens", "form", prefix_chars.cast("long").alias("prefix_chars"), middle_chars.cast("long").alias("middle_chars"), "output"
    )


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    text = F.when(form == "plain", output)
    for name, parts in FORMS.items():
        groups = {part: f"${place}" for place, (_, part) in enumerate(parts, 1)}
        pattern = r"(?s)\A" + "".join(f"{mark}(.*)" for mark, _ in parts) + r"\z"
        text = text.when(form == name, F.regexp_replace(output, pattern, "".join(groups[k] for k in sorted(groups))))
    return text
