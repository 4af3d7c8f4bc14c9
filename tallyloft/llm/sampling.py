"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20


def id_checksum(key: Column) -> Column:
    """CRC-32 of the key written as text; a null key counts as empty text, whose checksum is 0."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary"))


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def sample_per_label(keys: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of the key.

    One small aggregation finds how many rows each label has; a row then stays
    or goes on its own, so no label's rows meet in one task. Labels are assumed
    to be few. Rows with a null label or key go.
    """
    keys = keys.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    sizes = {r[0]: r[1] for r in keys.groupBy(label).count().collect()}
    if not sizes:
        return keys
    share = F.lit(0)
    for value, n in sizes.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(BUCKETS, BUCKETS * per_label // n + 1))).otherwise(share)
    return keys.where(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(BUCKETS)) < share)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_label: int,
                   key: str = "doc_id", text: str = "text") -> pd.DataFrame:
    """Texts and labels of a bounded sample, as a local table in a fixed order.

    ``learn`` says of a key whether its label may be learned. At most about
    ``per_label`` rows of each label come to the driver.
    """
    chosen = sample_per_label(labels.where(learn).select(key, label), key, label, per_label)
    found = docs.select(key, text).join(F.broadcast(chosen), key)  # bounded by per_label
    return found.select(key, text, label).toPandas().sort_values([key, label], kind="stable", ignore_index=True)
