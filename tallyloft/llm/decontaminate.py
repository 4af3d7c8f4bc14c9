"""Finding benchmark items inside training documents.

An item is in a document if most of its distinct five-word shingles are. Items
are partitioned by how many shingles they have, and each partition has its own
MinHash sketch length: the rarest, then lowest hashes of an item, just so many
that a document with enough of its shingles cannot miss them all. Documents are looked
up whole against these sketches, however long they are, and every candidate is
then verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.llm.joins import join_measured
from tallyloft.llm.sampling import fresh_name

#: Letters of scripts that put no spaces between words. The range comes first, as looking up scripts is slow.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text.

    In scripts without spaces between words every letter counts as a word.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    line = F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " "))
    return F.when(line == "", F.array().cast("array<string>")).otherwise(F.split(line, " "))


def _places(words: Column, shingle: int) -> Column:
    """Where shingles begin; none if there are too few words."""
    return F.when(F.size(words) >= shingle, F.sequence(F.lit(0), F.size(words) - shingle))


def _hash_at(words: Column, place: Column, shingle: int) -> Column:
    return F.xxhash64(*[F.get(words, place + k) for k in range(shingle)])


def _shingles(words: Column, shingle: int) -> Column:
    """Distinct shingles as text; an empty array if there are too few words."""
    found = F.transform(_places(words, shingle), lambda i: F.array_join(F.slice(words, i + 1, shingle), " "))
    return F.array_distinct(F.coalesce(found, F.array().cast("array<string>")))


def item_sketches(items: DataFrame, shingle: int, containment: float) -> DataFrame:
    """The sketch of every different item (``content``, ``shingles``): a row for each of its ``hash`` values.

    An item of n shingles may miss at most n - ceil(containment * n) of them, so
    any choice of one hash more includes a shingle the document has. Hashes that
    the fewest items share come first, then the lowest: a phrase with which many
    items open would bring every document that has it as a candidate for all.
    """
    hashes = F.transform("shingles", lambda s: F.xxhash64(*[F.split(s, " ")[k] for k in range(shingle)]))
    size = F.size("shingles")
    length = size - F.ceil(F.lit(containment) * size).cast("int") + 1
    each = items.select("content", length.alias("length"), F.explode(hashes).alias("hash"))
    sharers = each.groupBy("hash").agg(F.count(F.lit(1)).alias("sharers"))
    ranked = each.join(sharers, "hash").groupBy("content", "length").agg(
        F.array_sort(F.collect_list(F.struct("sharers", "hash"))).alias("ranked"))
    return ranked.select("content", F.explode(F.slice("ranked", 1, F.col("length"))).alias("kept")).select(
        "content", "kept.hash")


def contained_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                    item_key: str = "item_id", item_text: str = "text", shingle: int = 5,
                    containment: float = 0.8) -> DataFrame:
    """Pairs of a document's key and the key of an item that it contains, with the ``containment``.

    Items of fewer than ``shingle`` words say too little to be found and match
    nothing, and so do null texts. Where several rows share a key, a pair stands
    for the best of them. Null keys count as a key of their own. Items with the
    same shingles are searched for once.
    """
    # Words are a column of their own, so that they are split once and not again for every shingle.
    known = items.select(F.col(item_key).alias("item"), words_of(F.col(item_text)).alias("words")).select(
        "item", _shingles(F.col("words"), shingle).alias("shingles")).where(F.size("shingles") > 0).withColumn(
        "content", F.sha2(F.array_join("shingles", "\n"), 256)).checkpoint()
    contents = known.groupBy("content").agg(F.first("shingles").alias("shingles"))
    own = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))
    placed = own.select("doc", words_of(F.col("body")).alias("words")).select(
        "doc", "words", F.explode(_places(F.col("words"), shingle)).alias("place"))
    hashed = placed.select("doc", _hash_at(F.col("words"), F.col("place"), shingle).alias("hash"))
    found = join_measured(hashed, item_sketches(contents, shingle, containment).checkpoint(), "hash")
    candidates = found.select("doc", "content").distinct().checkpoint()

    # A document is split once, then meets all its candidates.
    wanted = candidates.select(F.col("doc").alias("wanted")).distinct()
    split = join_measured(own, wanted, F.col("doc").eqNullSafe(F.col("wanted")), "left_semi").select(
        F.col("doc").alias("own"), words_of(F.col("body")).alias("words")).select(
        "own", _shingles(F.col("words"), shingle).alias("has"))
    met = join_measured(split, candidates, F.col("own").eqNullSafe(F.col("doc"))).select("doc", "content", "has")
    share = F.size(F.array_intersect("has", "shingles")) / F.size("shingles")
    tested = join_measured(met, contents, "content").select("doc", "content", share.alias("containment")).where(
        F.col("containment") >= containment).groupBy("doc", "content").agg(F.max("containment").alias("containment"))
    return join_measured(tested, known.select("item", "content").distinct(), "content").groupBy(
        F.col("doc").alias(key), F.col("item").alias(item_key)).agg(F.max("containment").alias("containment"))


def without_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns."""
    mark = fresh_name(docs, "row_mark")
    marked = docs.withColumn(mark, F.xxhash64(F.col(key), F.col(text)))
    found = contained_items(marked.select(mark, text), items, mark, text, **options).select(mark).distinct()
    return join_measured(marked, found.checkpoint(), mark, "left_anti").select(*docs.columns)
