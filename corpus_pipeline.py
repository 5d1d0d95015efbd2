"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the stage before it kept, and its result is written before
the next one begins, so a run can lose machines without starting over. All but the last return
the columns of ``documents``.

Null, empty and repeated rows need no special care: a document without a letter leaves at the
first stage, and of documents with the same text one stays, whatever their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.columns import documents
from spindle.llm.jaccard import similar_groups
from spindle.llm.languages import identify_languages, train_languages
from spindle.llm.lines import remove_boilerplate
from spindle.llm.packing import pack_with_file
from spindle.llm.quality import score_quality, train_quality, training_labels
from spindle.session import work_path

PREFIX = "_found_"  # before the names of columns that only a stage's own decision needs


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters and unclear ones go."""
    found = identify_languages(docs, train_languages(docs), keep=docs.columns, prefix=PREFIX)
    return found.where(~F.col(f"{PREFIX}ambiguous")).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality network accepts."""
    network = train_quality(docs, training_labels(spark, tables_dir))
    found = score_quality(docs, network, keep=docs.columns, prefix=PREFIX)
    return found.where(F.col(f"{PREFIX}predicted") == 1).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that many sites share; one that had no other lines goes."""
    found = remove_boilerplate(docs, removed=f"{PREFIX}lines")
    emptied = (F.col(f"{PREFIX}lines") > 0) & ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return found.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs.

    Documents are told apart by a checksum of id and text, since ids can be missing or repeat.
    """
    name = f"{PREFIX}row"
    rows = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    firsts = similar_groups(rows, n=5, percent=80, doc_id=name).where("doc_id = component_id") \
        .select(F.col("doc_id").alias(name)).distinct()
    kept = rows.join(firsts, name, "left_semi")
    repeated = rows.groupBy(name).count().where("count > 1").select(name)
    once = kept.join(repeated, name, "left_anti")
    return once.unionByName(kept.join(repeated, name, "left_semi").dropDuplicates([name])).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 2048 tokens."""
    return pack_with_file(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = work_path(spark, f"pipeline-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
