"""Near-duplicate texts by 64-bit SimHash fingerprints, compared exactly in tiles.

Fingerprints within a few bits of each other differ by at most as much in how
many bits they have set. Distinct fingerprints are dealt into tiles by that
count; only tiles whose counts are close enough meet, and each pair of tiles is
compared whole with exclusive-or and bit counts in its own task. A task returns
a spanning forest of the links it finds, never all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.llm.components import components
from tallyloft.llm.sampling import fresh_name

#: Fingerprints in a tile, on average at most.
TILE = 16384
#: Comparisons held in memory at once.
CELLS = 1 << 21
HASH_SEED = 42


def shingle_hashes(text: str, shingle: int) -> np.ndarray:
    """XXH64 of every run of ``shingle`` words, or of all words if there are fewer.

    Words are split at ASCII white space; A to Z count as lower case.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())])
    return np.frombuffer(hashes, ">u8").astype(np.uint64)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per run of ``sizes`` hashes, the value whose bits are set in over half of them; 0 for an empty run."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    ends = np.cumsum(sizes[full])
    starts = ends - sizes[full]
    # Eight bits are counted at once, one in each byte, over parts short enough that no byte runs over.
    parts = -(-sizes[full] // 255)
    part_starts = np.repeat(starts - 255 * (np.cumsum(parts) - parts), parts) + 255 * np.arange(parts.sum())
    first_part = np.cumsum(parts) - parts
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(lanes, part_starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(counts, first_part, axis=0, dtype=np.int64)
        most = (2 * counts > sizes[full, None]).astype(np.uint64)
        out[full] |= (most << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit))).sum(axis=1, dtype=np.uint64)
    return out


def fingerprint_of(text: Column, shingle: int = 4) -> Column:
    """64-bit fingerprint as a signed long; a null text counts as empty, and texts without words have 0."""

    @F.pandas_udf("long")
    def apply(texts: pd.Series) -> pd.Series:
        found, sizes, out, held = [], [], [], 0
        for k, text in enumerate(texts):
            found.append(shingle_hashes(text or "", shingle))
            sizes.append(len(found[-1]))
            held += sizes[-1]
            if held > 1 << 20 or k == len(texts) - 1:
                out.append(majority_bits(np.concatenate(found), np.array(sizes, np.int64)))
                found, sizes, held = [], [], 0
        return pd.Series(np.concatenate(out).astype(np.int64) if out else np.zeros(0, np.int64))

    return apply(text)


def merge_links(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of linked nodes; afterwards every node's parent is the least node of its tree."""
    while len(a):
        a_root, b_root = parent[a], parent[b]
        apart = a_root != b_root
        a, b, a_root, b_root = a[apart], b[apart], a_root[apart], b_root[apart]
        np.minimum.at(parent, np.maximum(a_root, b_root), np.minimum(a_root, b_root))
        while True:
            above = parent[parent]
            if (above == parent).all():
                break
            parent[:] = above


def _sorted_by_halves(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints in the order of the bits set in their lower halves, and that count with the upper one."""
    low = np.bitwise_count(prints & np.uint64(0xFFFFFFFF)).astype(np.int64)
    order = np.lexsort((prints, low))
    return prints[order], low[order], np.bitwise_count(prints[order] >> np.uint64(32)).astype(np.int64)


def compare_tiles(left: np.ndarray, right: np.ndarray | None, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a spanning forest between fingerprints at most ``distance`` bits apart.

    All of ``left`` meet all of ``right``, or each other if that is None.
    Within the tiles, parts whose halves differ too much in set bits are skipped.
    """
    prints, low, high = _sorted_by_halves(left)
    others, other_low, other_high = (prints, low, high) if right is None else _sorted_by_halves(right)
    nodes = prints if right is None else np.concatenate([prints, others])
    shift = 0 if right is None else len(prints)
    parent = np.arange(len(nodes))
    for count in np.unique(low):
        first, last = np.searchsorted(low, [count, count + 1])
        begin, end = np.searchsorted(other_low, [count if right is None else count - distance, count + distance + 1])
        for other_count in np.unique(other_low[begin:end]):
            other_first, other_last = np.searchsorted(other_low, [other_count, other_count + 1])
            spare = distance - abs(int(count) - int(other_count))
            if high[first:last].min() - other_high[other_first:other_last].max() > spare or \
                    other_high[other_first:other_last].min() - high[first:last].max() > spare:
                continue
            step = max(1, CELLS // (other_last - other_first))
            for at in range(first, last, step):
                rows = prints[at:min(last, at + step), None]
                near = np.bitwise_count(rows ^ others[other_first:other_last]) <= distance
                hit = np.flatnonzero(near)
                if len(hit):
                    a, b = np.divmod(hit, other_last - other_first)
                    merge_links(parent, a + at, b + other_first + shift)
    child = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[child], nodes[parent[child]]


def _tile_pairs(prints: DataFrame, distance: int, tile: int) -> DataFrame:
    """Every fingerprint once for each pair of tiles it is in, with the pair's name and its side."""
    sizes = {r[0]: r[1] for r in prints.groupBy("ones").count().collect()}  # 65 counts at most
    tiles = F.array(*[F.lit(-(-sizes.get(k, 0) // tile)) for k in range(65)])
    own = prints.withColumn("tile", F.pmod(F.xxhash64("print"), F.get(tiles, F.col("ones"))).cast("int"))
    met = own.withColumn("met", F.explode(F.sequence(F.greatest(F.col("ones") - distance, F.lit(0)),
                                                     F.least(F.col("ones") + distance, F.lit(64)))))
    met = met.where(F.get(tiles, F.col("met")) > 0).withColumn(
        "met_tile", F.explode(F.sequence(F.lit(0), F.get(tiles, F.col("met")) - 1)))
    mine, other = F.struct("ones", "tile"), F.struct(F.col("met").alias("ones"), F.col("met_tile").alias("tile"))
    return met.select("print", F.least(mine, other).alias("a"), F.greatest(mine, other).alias("b"),
                      (mine <= other).alias("first"))


def near_links(prints: DataFrame, distance: int, tile: int = TILE) -> DataFrame:
    """Links (``u``, ``v``) that connect all distinct values of ``print`` within ``distance`` bits of each other."""
    prints = prints.select("print", F.bit_count("print").alias("ones"))

    def compare(pairs: pd.DataFrame) -> pd.DataFrame:
        first = pairs["first"].to_numpy()
        values = pairs["print"].to_numpy().astype(np.uint64)
        if first.all() and len(pairs) and pairs["a"].iloc[0] == pairs["b"].iloc[0]:
            u, v = compare_tiles(values, None, distance)
        elif first.all() or not first.any():
            u = v = np.zeros(0, np.uint64)
        else:
            u, v = compare_tiles(values[first], values[~first], distance)
        return pd.DataFrame({"u": u.astype(np.int64), "v": v.astype(np.int64)})

    return _tile_pairs(prints, distance, tile).groupBy("a", "b").applyInPandas(compare, "u long, v long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4, tile: int = TILE) -> DataFrame:
    """Key, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``distance`` bits are linked; the
    component is named by the smallest key reachable over links. Null texts
    count as empty; texts without words all have fingerprint zero. A null key
    names no component: one of null keys only has a null name.
    """
    own = docs.select(F.col(key).alias("key"), fingerprint_of(F.col(text), shingle).alias("print")).checkpoint()
    distinct = own.groupBy("print").agg(F.min("key").alias("least")).checkpoint()
    roots = components(near_links(distinct, distance, tile))
    named = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", F.coalesce("root", "print").alias("root"), "least")
    names = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return own.join(names.select("print", "component_id"), "print").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                      distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component one row, with its smallest key, stays.

    Of rows that share this key, the one whose text has the smallest hash
    stays; of fully equal rows any one. Rows without a key are kept among
    themselves by the same rule.
    """
    mark, best = fresh_name(docs, "row_mark"), fresh_name(docs, "best_mark")
    marked = docs.withColumn(mark, F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"),
                                            F.xxhash64(text).alias("hash")))
    found = near_duplicates(marked.select(mark, text), mark, text, shingle, distance)
    stay = found.where(F.col(mark) == F.col("component_id")).select(F.col(mark).alias(best)).distinct()
    return marked.join(stay, F.col(mark).eqNullSafe(F.col(best)), "left_semi").dropDuplicates([mark]).select(*docs.columns)
