"""From raw documents to a training mix: filter, clean, deduplicate, decontaminate, mix.

Each stage takes the documents that its predecessor kept and works on all of
them.  Between stages the documents are written as Parquet to the shared
checkpoint folder, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.llm.decontamination import drop_contaminated
from intakeops.llm.frames import saved, table
from intakeops.llm.line_dedup import remove_boilerplate
from intakeops.llm.mixing import emit_copies, mix_sources
from intakeops.llm.near_dedup import drop_near_duplicates
from intakeops.llm.quality import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    A null text is judged as an empty one, and repeated rows are judged alike.
    """
    return good_documents(docs, table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share; ``n_chars`` follows the text.

    Null texts stay null, and documents that lose all their lines stay as empty ones.
    """
    return remove_boilerplate(docs, count_as=None).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; those without words, null and empty texts among them, all stay."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix, a row for each time that a document is taken; texts without words may be taken too."""
    return emit_copies(mix_sources(docs))


STAGES = [
    ("quality", keep_good),
    ("shared lines", remove_shared_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark", keep_clean_of_benchmark),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
