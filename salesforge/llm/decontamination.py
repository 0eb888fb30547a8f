"""Finds benchmark items in documents, also with other numbers, names or units.

Texts become templates: numbers, names within sentences and units of measure
turn into typed placeholders; a name of several words is one.  Windows of
template words are looked up by hash.  Inserted and dropped words shift what
follows them, so an occurrence may consist of parts on nearby shifts.  It counts
if its slots are consistent: the same value of the item always stands for the
same value in the document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.llm.text import WHITE_SPACE, let, stored

WIDTH = 8  # doubled three times from single words
# The windows of a benchmark are broadcast up to this many rows (about 200 MB).
BROADCAST_WINDOWS = 1_000_000
# Of a larger benchmark only the hashes are, this many at a time (about 300 MB).
BROADCAST_HASHES = 8_000_000
UNITS = "mm|cm|m|km|g|kg|t|ml|l|s|min|h|inch(?:es)?|feet|miles?|pounds?|ounces?|litres?|liters?|met(?:er|re)s?|grams?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent"
# A capitalised word within a sentence, and what may follow it.
NAME, NAME_END = r"\p{Lu}(?<=[\p{Ll}\p{Nd},] .)\p{Ll}+", r"(?=[\s.,;:!?']|$)"
# Punctuation after a word, and before one.
AFTER, BEFORE = r"[.,;:!?)\]\"'”’]+(?=\s|$)", r"[(\[\"'“‘]+(?=[^\s])"


def _split(text: Column) -> Column:
    """Words without the punctuation around them; punctuation that stands alone is no word."""
    bare = F.regexp_replace(F.regexp_replace(text, AFTER, ""), BEFORE, "")
    return F.split(F.btrim(bare, F.lit(" \t\n\v\f\r")), WHITE_SPACE)


def _values(text: Column) -> Column:
    """The words behind those of the template: the words of one name are joined."""
    return _split(F.regexp_replace(text, rf"({NAME}) (?=\p{{Lu}}\p{{Ll}}+{NAME_END})", "$1_"))


def template(text: Column) -> Column:
    """The words of a text with typed placeholders, in lower case.

    Patterns start with the character they look for and check what stands before
    it afterwards, so most positions of a text cost one comparison.
    """
    named = F.regexp_replace(text, rf"{NAME}(?: \p{{Lu}}\p{{Ll}}+)*{NAME_END}", "⟨name⟩")
    counted = F.regexp_replace(named, r"\p{Nd}(?<![\p{L}\p{Nd}].)\p{Nd}*(?:[.,:/]\p{Nd}+)*(?![\p{L}\p{Nd}])", "⟨number⟩")
    measured = F.regexp_replace(counted, rf"⟨number⟩ (?:{UNITS})(?![\p{{L}}\p{{Nd}}])", "⟨number⟩ ⟨unit⟩")
    return _split(F.lower(measured))


def _joined(hashes: Column, apart: int) -> Column:
    """Hashes of two neighbouring runs of ``apart`` words make those of runs twice as long."""
    pair = lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - apart, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + apart)))
    return let(hashes, pair)


def template_windows(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per window of ``WIDTH`` template words: its place and hash, with the words."""
    words = rows.select(*keep, template(F.col("text")).alias("shape"), F.col("text"))
    hashes = F.transform("shape", lambda w: F.xxhash64(w))
    for length in (1, 2, 4):
        hashes = _joined(hashes, length)
    return words.select(*keep, "shape", "text", F.posexplode(hashes).alias("at", "hash"))


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, item_at, hash, old): the windows of items, with the place and word of each placeholder.

    Rows stay short however long an item is, as they are sent to every task.
    """
    found = template_windows(items.select("item_id", "text", _values(F.col("text")).alias("values")), "item_id", "values")
    cut = lambda words: F.slice(words, F.col("at") + 1, WIDTH)
    numbered = F.transform(F.arrays_zip(cut("shape").alias("shape"), cut("values").alias("old")), lambda s, k: F.struct(k.alias("k"), s["shape"].alias("shape"), s["old"].alias("old")))
    old = F.transform(F.filter(numbered, lambda s: s["shape"].startswith("⟨")), lambda s: F.struct(s["k"].alias("k"), s["old"].alias("old")))
    return found.select("item_id", F.col("at").alias("item_at"), "hash", old.alias("old")).distinct()


def matching_windows(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Windows of documents that items have too, with the items' columns and the document's own ``words``.

    Words are cut out for matches only.  If the items' windows are too many to
    broadcast, the hashes alone pick the matches, and only these are shuffled.
    """
    found, words = template_windows(docs, "doc_id"), F.slice(_values(F.col("text")), F.col("at") + 1, WIDTH).alias("words")
    if lookup.count() <= BROADCAST_WINDOWS:
        return found.join(F.broadcast(lookup), "hash").select("doc_id", "at", words, *[c for c in lookup.columns if c != "hash"])
    hashes = lookup.select("hash").distinct()
    parts = -(-hashes.count() // BROADCAST_HASHES)
    picked = [found.join(F.broadcast(hashes.where(F.pmod("hash", F.lit(parts)) == k)), "hash", "left_semi").select("doc_id", "at", "hash", words) for k in range(parts)]
    return reduce(DataFrame.unionAll, picked).join(lookup, "hash").drop("hash")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.6) -> DataFrame:
    """(doc_id, item_id, matched, share): items of which a document holds ``share`` of the windows.

    The parts of one occurrence begin the item at nearby places, up to ``WIDTH``
    words or a quarter of a longer item apart from its main part, and must fill
    their slots consistently.  Null texts match nothing, and neither do items of
    fewer than ``WIDTH`` words, which say too little.  Repeated rows count once.
    """
    lookup = stored(item_windows(benchmark.where("text is not null")), "item-windows")
    sizes = lookup.groupBy("item_id").agg(F.count_distinct("item_at").alias("windows"))
    pairs = matching_windows(docs.where("text is not null"), lookup).select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at",
        let(F.col("words"), lambda words: F.transform("old", lambda s: F.struct(s["old"].alias("old"), F.get(words, s["k"]).alias("new")))).alias("slots"),
    )
    slots = F.array_distinct(F.flatten(F.collect_set("slots")))
    steady = lambda found: F.size(F.array_distinct(F.transform(found, lambda s: s["old"]))) == F.size(found)
    parts = pairs.groupBy("doc_id", "item_id", "shift").agg(F.collect_set("item_at").alias("places"), slots.alias("slots")).where(steady(F.col("slots")))
    reach = F.greatest(F.lit(WIDTH), F.col("windows") / 4)
    near = Window.partitionBy("doc_id", "item_id").orderBy(F.col("shift") / reach).rangeBetween(-1, 1)
    around = F.collect_list(F.struct(F.size("places").alias("size"), "shift", "places", "slots")).over(near)

    def joined(whole: Column, part: Column) -> Column:
        """``whole`` with a further part, unless their slots contradict each other."""
        both = F.struct(F.array_union(whole["places"], part["places"]).alias("places"), F.array_union(whole["slots"], part["slots"]).alias("slots"))
        return let(both, lambda b: F.when(steady(b["slots"]), b).otherwise(whole))

    # Larger parts come first, so a chance match cannot keep them out.
    occurrence = F.aggregate(F.reverse(F.array_sort("around")), F.struct("places", "slots"), joined, lambda whole: F.size(whole["places"]))
    whole = parts.join(sizes, "item_id").withColumn("around", around).select("doc_id", "item_id", "windows", occurrence.alias("matched"))
    best = whole.groupBy("doc_id", "item_id", "windows").agg(F.max("matched").cast("long").alias("matched"))
    part = F.col("matched") / F.col("windows")
    return best.where(part >= share).select("doc_id", "item_id", "matched", part.alias("share"))
