"""Clean a corpus of documents and tokenize what is left.

Every stage takes (spark, docs, base_dir) and returns the rows it keeps with
the columns of ``documents``; the last returns token counts and digests. The
folder also holds what stages learn from or search for: labelled documents and
benchmark items.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.llm import jobs
from tallyloft.llm.decontaminate import without_items
from tallyloft.llm.language import UNDETERMINED, language_of
from tallyloft.llm.sampling import fresh_name
from tallyloft.llm.simhash import one_of_each_group
from tallyloft.llm.toxicity import toxicity_of
from tallyloft.session import shared_dir
from tallyloft.sources.tables import TableStore

#: A text's language must have this share of its n-grams, if it has enough of them.
LEAST_KNOWN, ENOUGH_GRAMS = 0.3, 30


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without a language, and those in none that the labelled documents are written in.

    The first are null or have no letter. Of the second, the likeliest language
    has few n-grams; texts with fewer than ENOUGH_GRAMS are too short to tell and stay.
    """
    found = fresh_name(docs, "found")
    judged = docs.withColumn(found, language_of(F.col("text"), jobs.language_model(spark, base_dir)))
    known = (F.col(f"{found}.known") >= LEAST_KNOWN) | (F.col(f"{found}.grams") < ENOUGH_GRAMS)
    return judged.where((F.col(f"{found}.language") != UNDETERMINED) & known).drop(found)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than not."""
    return docs.where(toxicity_of(F.col("text"), jobs.toxicity_model(spark, base_dir)) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs, shingle=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_items(docs, jobs.read(spark, base_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode and decode every text that is left."""
    return jobs.token_digests(docs, jobs.token_model())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """All stages over ``documents``; each one's rows are written to the session's shared folder.

    A run with a ``name`` that was stopped goes on after its last finished
    stage when it is started again, and a finished one returns its result. Use
    a new name for new documents. At the end, only the last stage is kept of
    those that this call has written.
    """
    store = TableStore(spark, f"{shared_dir(spark)}/corpus-{name or uuid.uuid4().hex[:12]}")
    tables = [f"{number}-{label.replace(' ', '-')}" for number, (label, _) in enumerate(STAGES)]
    done = max((k + 1 for k, table in enumerate(tables) if store.exists(table)), default=0)
    docs = store.read(tables[done - 1]) if done else jobs.read(spark, base_dir, "documents")
    written = []
    for table, (_, stage) in list(zip(tables, STAGES))[done:]:
        written.append(store.publish(table, stage(spark, docs, base_dir)))
        docs = store.read(table)
    for path in written[:-1]:
        store.withdraw(path)
    return docs
