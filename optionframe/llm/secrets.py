"""Secrets in whole texts, with credentials that only show as sets of parts.

Assigned passwords and tokens, access identifiers and long hex strings are
reported wherever they stand.  A bare string of mixed letters and digits is a
weak candidate: it is reported only when an access identifier or an endpoint
stands within the same scope, as the parts of one credential do.  Everything is
built from column expressions; positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which they are listed, with their patterns.
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ENDPOINT = r"(?:https?://|[a-z0-9-]+\.)[A-Za-z0-9.-]*(?:amazonaws\.com|/api/|/v[0-9]+/)"
#: 20 or more characters with a small letter, a capital and a digit among them, but no path of words.
BARE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
        r"(?!/?[A-Za-z]++[0-9]*+(?:/[A-Za-z]++[0-9]*+)*+/?(?![A-Za-z0-9+/]))[A-Za-z0-9+/]{20,}={0,2}(?![A-Za-z0-9+/=_-])")
#: Parts of one credential start at most so many code points apart.
SCOPE = 300

_SPANS = "array<struct<start:int,end:int>>"


def spans_of(text: Column, pattern: str, group: int = 0, shortest: int = 0) -> Column:
    """Start and end of each match, left to right; only those whose `group` has `shortest` characters.

    The text between matches and the matches themselves give all positions.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.arrays_zip(between.alias("gap"), F.transform(found, F.length).alias("long"), F.transform(kept, F.length).alias("kept"))
    none = F.array().cast(_SPANS)
    walk = F.aggregate(
        F.filter(steps, lambda s: s["long"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + s["long"]).alias("at"),
            F.when(s["kept"] >= shortest, F.array_append(acc["spans"], F.struct(
                (acc["at"] + s["gap"]).alias("start"), (acc["at"] + s["gap"] + s["long"]).alias("end"))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), walk).otherwise(none)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add `secrets` to each row: an array of (start, place, kind, end) in order.

    Kinds are assign, access, hex and linked.  Reads `doc_id` and `text` and keeps all
    columns; a null or empty text has no secrets.  Texts that occur in several
    rows give the same result in each.
    """
    text = F.coalesce("text", F.lit(""))
    no_spans = F.array().cast(_SPANS)
    found = docs.select(
        F.xxhash64("doc_id", "text").alias("text_key"), spans_of(text, ASSIGN, 2, 12).alias("assign"),
        spans_of(text, ACCESS).alias("access"), spans_of(text, HEX).alias("hex"),
        F.when(text.rlike(ACCESS) | text.rlike(ENDPOINT), spans_of(text, BARE)).otherwise(no_spans).alias("bare"),
        F.when(text.rlike(BARE), spans_of(text, ENDPOINT)).otherwise(no_spans).alias("endpoint"))
    found = found.where(F.size("assign") + F.size("access") + F.size("hex") + F.size("bare") > 0).dropDuplicates(["text_key"]).checkpoint()
    named = lambda name, place: F.transform(name, lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("place"), F.lit(name).alias("kind"), s["end"].alias("end")))
    linked = _linked(found)
    every = (found.join(linked, "text_key", "left").withColumn("linked", F.coalesce("linked", F.array().cast(_SPANS)))
             .select("text_key", F.array_sort(F.concat(*(named(k, i) for i, k in enumerate(("assign", "access", "hex", "linked"))))).alias("secrets")))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    return (docs.withColumn("text_key", F.xxhash64("doc_id", "text")).join(every, "text_key", "left")
            .withColumn("secrets", F.coalesce("secrets", none)).drop("text_key"))


def _linked(found: DataFrame) -> DataFrame:
    """Bare candidates with an access identifier or endpoint in scope: an interval join on bins of the scope's length."""
    both = found.where((F.size("bare") > 0) & (F.size("access") + F.size("endpoint") > 0))
    bin_of = lambda c: F.floor(F.col(c) / SCOPE)
    bare = both.select("text_key", F.explode("bare").alias("bare")).select(
        "text_key", "bare", bin_of("bare.start").alias("bin")).distinct()
    parts = F.concat("access", "endpoint")
    anchors = (both.select("text_key", F.explode(parts).alias("part"))
               .select("text_key", "part", F.explode(F.sequence(bin_of("part.start") - 1, bin_of("part.start") + 1)).alias("bin")))
    apart = (F.col("bare.end") <= F.col("part.start")) | (F.col("part.end") <= F.col("bare.start"))
    return (bare.join(anchors, ["text_key", "bin"])
            .where(apart & (F.abs(F.col("bare.start") - F.col("part.start")) <= SCOPE))
            .groupBy("text_key").agg(F.collect_set("bare").alias("linked")))


def as_text(secrets: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of the secrets of each row's whole text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of these three
    kinds as text) and spans (all spans as text).
    """
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "linked")
    return find_secrets(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"), of("assign"), of("access"), of("hex"),
        F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in `text` by `mask`; all columns and rows stay."""
    cut = F.aggregate(
        "secrets", F.struct(F.lit(1).alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.when(s["end"] < acc["at"], acc).otherwise(F.struct(
            (s["end"] + 1).alias("at"),
            F.concat(acc["text"], F.substring(F.col("text"), acc["at"], F.greatest(s["start"] + 1 - acc["at"], F.lit(0))),
                     F.when(s["start"] + 1 >= acc["at"], F.lit(mask)).otherwise("")).alias("text"))),
        lambda acc: F.concat(acc["text"], F.substring(F.col("text"), acc["at"], F.length("text"))))
    # Rows are matched to their secrets by a key of their own, so other columns may have any name.
    key = max(docs.columns, key=len) + "_"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    cuts = (find_secrets(docs.select("doc_id", "text")).where(F.size("secrets") > 0)
            .select(F.xxhash64("doc_id", "text").alias(key), cut.alias(f"{key}_")).dropDuplicates([key]))
    return (keyed.join(cuts, key, "left").withColumn("text", F.coalesce(f"{key}_", "text")).select(docs.columns))
