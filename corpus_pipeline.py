"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last returns packed pieces. ``run`` writes
each stage's result to the shared folder of the job and reads it back, so a
lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.contamination import without_contaminated
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing_jobs import with_checksums
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.repeated_lines import drop_repeated_lines
from ledgerlens.llm.selection import without_ids
from ledgerlens.llm.toxicity import toxicity_grades
from ledgerlens.session import job_folder
from ledgerlens.sources.tables import table_path


#: Share of a text's characters in repeated lines from which it counts as a copy of others.
COPIED_SHARE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model trained on the labels table doesn't find toxic."""
    grades = toxicity_grades(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return without_ids(docs, grades.where("toxic").select("doc_id"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that stand in ten documents or more stay in the first only; emptied documents go.

    A text that consists mostly of such lines is a copy of others: it stays whole,
    so that the next stage finds it like them and keeps one of them all.
    """
    cleaned = drop_repeated_lines(docs, least_documents=10, keep_first=True, whole_from=COPIED_SHARE)
    left = cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share 80% or more of their shingles."""
    return without_ids(docs, near_duplicates(docs, percent=80).where("NOT kept").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of 2048."""
    return with_checksums(pack_documents(docs, capacity=2048))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
