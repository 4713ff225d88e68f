"""Find passages of benchmark items in documents by SimHash, with DataFrame functions only.

A window as long as an item, at every place where the document has a shingle where the item has
it, is fingerprinted and held against that item alone; other windows share nothing with it. Windows
whose fingerprints are close enough are then compared by their shingles. An item that is too short
for this is found word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.llm import corpus

SIZE = 5
RADIUS = 20  # of 64 bits; windows with a similarity of 0.8 differ in 10 on average, in more than 20 once in 2,000 times


def with_words(rows: DataFrame, text_col: str) -> DataFrame:
    """Add words: a hash of each run of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(text_col), r"[^\p{L}\p{M}\p{N}]+"), "")
    return rows.withColumn("words", F.transform(words, lambda w: F.xxhash64(w)))


def shingles(size: int) -> Column:
    """A hash of every ``size`` of the words in a row."""
    starts = F.slice("words", 1, F.greatest(F.size("words") - (size - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, size))))


def fingerprint(shingles: str) -> Column:
    """The SimHash of an array of hashes: each bit as most of them have it; a repeated shingle counts as often as it occurs."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, b) ->
        bits | if(2 * size(filter({shingles}, h -> getbit(h, b) = 1)) > size({shingles}), shiftleft(1L, b), 0L))""")


def similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles, each weighing as often as it occurs."""
    shared = F.expr(f"aggregate(array_distinct({a}), 0, (n, h) -> n + least(size(filter({a}, x -> x = h)), size(filter({b}, x -> x = h))))")
    return shared / (F.size(a) + F.size(b) - shared)


def near_passages(docs: DataFrame, items: DataFrame, threshold: float, most_broadcast: int) -> DataFrame:
    """The most similar window of each document to each item of five words or more."""
    items = corpus.written(items.select("item_id", shingles(SIZE).alias("shingles")).withColumn("n", F.size("shingles")).withColumn("item_bits", fingerprint("shingles")), "items")
    places = corpus.written(items.select("item_id", "n", F.posexplode("shingles").alias("place", "shingle")), "item-shingles")
    places = F.broadcast(places) if places.count() <= most_broadcast else places
    # The outer form: for the other, Spark tests the array's size first, and works out the shingles again for that.
    found = with_words(docs, "text").select("doc_id", F.posexplode_outer(shingles(SIZE)).alias("at", "shingle")).join(places, "shingle")
    windows = corpus.written(found.select("doc_id", "item_id", "n", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start")).distinct(), "windows")

    held = with_words(docs.join(windows.select("doc_id").distinct(), "doc_id", "left_semi"), "text").select("doc_id", shingles(SIZE).alias("held"))
    cuts = windows.select("doc_id", "start", "n").distinct()
    cut = held.join(cuts, "doc_id").select("doc_id", "start", "n", F.slice("held", F.col("start") + 1, F.col("n")).alias("window")).withColumn("bits", fingerprint("window"))
    near = (
        cut.join(windows, ["doc_id", "start", "n"]).join(items.drop("n"), "item_id")
        .filter(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .withColumn("similarity", similarity("window", "shingles")).filter(F.col("similarity") >= threshold)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n"))
    return near.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", (-F.col("best.before")).alias("start"), (F.col("best.n") + (SIZE - 1)).alias("n_words"), "best.similarity")


def exact_passages(docs: DataFrame, items: DataFrame, size: int, most_broadcast: int) -> DataFrame:
    """The first place where each document has all ``size`` words of an item in a row."""
    whole = corpus.written(items.select("item_id", F.get(shingles(size), F.lit(0)).alias("shingle")), "short-items")
    whole = F.broadcast(whole) if whole.count() <= most_broadcast else whole
    found = with_words(docs, "text").select("doc_id", F.posexplode_outer(shingles(size)).alias("at", "shingle")).join(whole, "shingle")
    return found.groupBy("doc_id", "item_id").agg(F.min("at").alias("start")).select("doc_id", "item_id", "start", F.lit(size).alias("n_words"), F.lit(1.0).alias("similarity"))


def find_passages(docs: DataFrame, items: DataFrame, threshold: float = 0.8, most_broadcast: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold an item's text or a near copy of it.

    Returns doc_id, item_id, start (the passage's first word, from 0), n_words and similarity, one
    row per document and item: the most similar window, the first of equals. Words are runs of
    letters and digits, in lower case. An item of fewer than five words, which in scripts without
    blanks may be several clauses, is found where all its words occur in a row; one without words
    matches nothing. Null and empty texts hold nothing. Rows that share a doc_id are searched each
    by itself and give one result. Item shingles are broadcast up to ``most_broadcast`` rows; beyond,
    the join shuffles.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    items = corpus.written(with_words(items.select(F.col(f"`{item_col}`").alias("item_id"), F.col(f"`{item_text_col}`").alias("text")), "text").select("item_id", "words").distinct(), "item-words")
    sizes = {r[0] for r in items.select(F.least(F.size("words"), F.lit(SIZE))).distinct().collect()} - {None, -1, 0}
    found = near_passages(docs, items.filter(F.size("words") >= SIZE), threshold, most_broadcast)
    for size in sorted(sizes - {SIZE}):
        found = found.union(exact_passages(docs, items.filter(F.size("words") == size), size, most_broadcast))
    return found


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that would leak benchmark items into training, with the place of each passage."""
    return find_passages(corpus.table(spark, data_dir, "documents"), corpus.table(spark, data_dir, "benchmark"))
