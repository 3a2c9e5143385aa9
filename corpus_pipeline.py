"""Raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes
its result as Parquet and reads it again as the next stage's ``docs``. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import near_duplicates, queries, repetition, secrets
from shopfloor.sources.workspace import fresh_folder, shared_root


def _set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the other columns as ``rest``, so that none clashes with the columns of an operator."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"))


def _whole(rows: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` again, in their order."""
    return rows.select(*(F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in like.columns))


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    return _whole(repetition.measure_repetition(_set_apart(docs)).where(repetition.judge().kept), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps of each class of near duplicates the document with the smallest id, or one without an id if none has any.

    Ids may repeat or be null, so every row gets a number of its own, written down
    because it could differ each time it is computed.
    """
    out = fresh_folder(spark, "numbered")
    _set_apart(docs).withColumn("_row", F.monotonically_increasing_id()).write.parquet(out)
    rows = spark.read.parquet(out)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    classes = near_duplicates.find_classes(rows, key="_row").join(rows.select("_row", "doc_id"), "_row")
    kept = classes.groupBy("class_id").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return _whole(rows.join(kept, "_row", "left_semi"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces passwords, keys and tokens in the texts by a mark, and counts the characters anew."""
    found = secrets.scan(spark, _set_apart(docs)).withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return _whole(found.withColumn("rest", F.col("rest").withField("n_chars", n_chars)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every remaining document in the training sequences."""
    shared_root(spark)
    return queries.pack_texts(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``folder`` and returns the packed pieces."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        out = fresh_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
