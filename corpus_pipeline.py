"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes the documents that the one before kept, and each but the last
returns documents with the same columns.  Between stages the documents are
written to shared storage, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcbundle.llm.decontamination import without_benchmark
from cdcbundle.llm.lines import without_repeated_lines
from cdcbundle.llm.near_duplicates import without_near_duplicates
from cdcbundle.llm.packing import pack_documents
from cdcbundle.llm.tables import table
from cdcbundle.llm.toxicity import without_toxic
from cdcbundle.session import run_folder

STAGES = [
    ("toxicity", without_toxic),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents in ``folder``; return the packed pieces."""
    documents, work = table(spark, folder, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{work}/{number}")
        documents = spark.read.parquet(f"{work}/{number}")
    return documents
