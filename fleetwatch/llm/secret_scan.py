"""Secrets in text: known formats, and strings too random to be words.

Fixed patterns find assignments to secret-like names, cloud access keys and
long hexadecimal strings.  For other strings the Shannon entropy of a sliding
window is followed along the string: each step changes the counts of one
leaving and one entering character, so only those two terms are updated.  A
string is reported when some window reaches the threshold of its character
class and no allow-list pattern explains it.

Built from Spark SQL functions only.  Defined results for odd rows: NULL and
empty texts hold no secrets; repeated rows are each scanned; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import count_kind, joined_spans

KINDS = ("assign", "access", "hex", "entropy")
_VALUE = r"[A-Za-z0-9+/_.=-]"
_NAME = (r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"
         r"|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])")
_ASSIGN = _NAME + r"""["']?\x20*[:=]\x20*["']?""" + _VALUE + "+"
_ACCESS = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"
# Strings worth an entropy check: long, unbroken, with both letters and digits.
_CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
              r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Bits per character that a window must reach, for hexadecimal and for mixed strings.
HEX_BITS, MIXED_BITS = 3.0, 3.8
# Random-looking strings that are not secrets: UUIDs, placeholders, file paths and dates.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|(?i:example|placeholder|dummy)"
           r"|^/?([A-Za-z_-]+/){2,}|^[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _located(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as structs of start, rank, kind, end and match.

    A second pass takes each match together with the text since the last one
    (``\\G`` keeps it from searching again behind the last match); the lengths
    of these pieces add up to the offsets.
    """
    hits = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)\\G(.*?(?:{pattern}))"), F.lit(1))
    lengths = F.transform(pieces, F.length)
    nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,match:string>>")

    def add(state: Column, item: Column) -> Column:
        end = state["at"] + item["length"]
        span = F.struct((end - F.length(item["hit"])).alias("start"),
                        F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), item["hit"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    joined = F.arrays_zip(hits.alias("hit"), lengths.alias("length"))
    found = F.aggregate(joined, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add,
                        lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def _grown(count: Column) -> Column:
    """What one more occurrence adds to count * log2(count)."""
    return ((count + 1) * F.log2(count + F.lit(1.0))
            - F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(0.0))


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of ``string``."""
    def peak(chars: Column) -> Column:
        def occurrences(part: Column, char: Column) -> Column:
            return F.size(F.filter(part, lambda c: c == char))

        first = F.slice(chars, 1, window)
        # Summed over positions, log2(count of the character there) is the sum of count * log2(count).
        start = F.aggregate(first, F.lit(0.0), lambda total, char:
                            total + F.log2(occurrences(first, char).cast("double")))

        def slide(state: Column, i: Column) -> Column:
            shared = F.slice(chars, i + 1, window - 1)
            now = (state["now"] - _grown(occurrences(shared, F.get(chars, i - 1)))
                   + _grown(occurrences(shared, F.get(chars, i + window - 1))))
            return F.struct(now.alias("now"), F.least(state["least"], now).alias("least"))

        steps = F.when(F.size(chars) > window, F.sequence(F.lit(1), F.size(chars) - window))
        least = F.aggregate(F.coalesce(steps, F.array().cast("array<int>")),
                            F.struct(start.alias("now"), start.alias("least")), slide,
                            lambda state: state["least"])
        return F.log2(F.lit(float(window))) - least / window

    # One-element arrays bind the split characters once for all steps.
    return F.element_at(F.transform(F.array(F.split(string, "")), peak), 1)


def find_secrets(docs: DataFrame, key: str = "doc_id", allowed: str = ALLOWED) -> DataFrame:
    """Per row: the key, ``base`` (pattern spans) and ``spans`` (all), in order of start.

    Spans are structs of start, rank, kind, end and match, with code-point
    offsets and exclusive ends.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(_located(text, _ASSIGN, "assign"),
                        lambda s: s["match"].rlike(f"^{_NAME}.*?[:=]\\x20*[\"']?{_VALUE}{{12,}}$"))
    found = (docs.select(key, text.alias("text"))
             .withColumn("assign", assigned)
             .withColumn("access", _located(F.col("text"), _ACCESS, "access"))
             .withColumn("hex", _located(F.col("text"), _HEX, "hex"))
             .withColumn("candidate", _located(F.col("text"), _CANDIDATE, "entropy"))
             .withColumn("base", F.array_sort(F.concat("assign", "access", "hex"))))

    def is_random(span: Column) -> Column:
        needed = F.when(span["match"].rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS)
        return (~span["match"].rlike(allowed)
                & ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
                & (peak_entropy(span["match"]) >= needed))

    random = F.when(F.size("candidate") > 0, F.filter("candidate", is_random)).otherwise(F.col("candidate"))
    return (found.withColumn("random", random)
            .select(key, "base", F.array_sort(F.concat("base", "random")).alias("spans")))


def span_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the pattern spans and all spans as text."""
    counts = [count_kind("spans", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(key, *counts[:3], F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"), counts[3])


def redact_secrets(docs: DataFrame, marker: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``marker``; other rows unchanged.

    ``n_chars``, where the table has it, follows the new text.
    """
    columns = docs.columns
    whole = docs.withColumn("_row", F.struct(*(F.col(f"`{c}`") for c in columns)))
    spans = find_secrets(whole.select("_row", "text"), "_row").select("_row", "spans")
    text = F.col("_row")["text"]

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], kept, F.lit(marker)))
                        .otherwise(state["out"]).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    changed = F.size("spans") > 0
    clean = F.when(changed, clean).otherwise(text)
    result = spans.withColumn("_text", clean)
    values = {c: F.col("_row")[c] for c in columns} | {"text": F.col("_text")}
    if "n_chars" in columns:
        values["n_chars"] = F.when(changed, F.length("_text").cast(docs.schema["n_chars"].dataType)) \
            .otherwise(F.col("_row")["n_chars"])
    return result.select(*(values[c].alias(c) for c in columns))
