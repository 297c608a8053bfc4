"""From raw documents to a training mix: the stages in order, each a job over what the one before has kept.

Every stage takes (spark, docs, folder) and returns documents with their usual columns; the last returns the mix, in which
a document stands as often as it is to be read.  Documents need doc_id, text, lang, source and n_chars; other columns are
kept, whatever their names.  Null and empty texts have no language and go in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.decontamination import contaminated
from loyaltylens.llm.language_id import UNDECIDED, identify, train, vocabulary_path
from loyaltylens.llm.mixing import mix_sources
from loyaltylens.llm.near_duplicates import near_duplicate_components
from loyaltylens.llm.secrets import find_secrets, mask_secrets
from loyaltylens.llm.storage import join_side, release, settle, written


def beside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with columns of these names set aside, for a job that adds its own; ``restored`` brings them back."""
    return docs.withColumnsRenamed({n: f"own {n}" for n in names})


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, of which ``beside`` may have renamed some."""
    return found.select(*(F.col(f"`own {c}`").alias(c) if f"own {c}" in found.columns else F.col(f"`{c}`") for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labels know; texts without language go."""
    found = identify(beside(docs, "lang_pred", "score"), train(docs, vocabulary_path()))
    return restored(found.where(F.col("lang_pred") != UNDECIDED), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the lowest id of every group of near duplicates."""
    copies = near_duplicate_components(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(join_side(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(join_side(found, "leaks"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    masked = mask_secrets(find_secrets(beside(docs, "spans")))
    return restored(masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, one row per copy (copy: 1, 2, ...), which replaces a column of that name."""
    docs = docs.drop("copy")
    taken = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    # The narrow side is hashed, so that texts are moved once at any size and never sorted.
    return docs.join(settle(taken, "mix").hint("shuffle_hash"), "doc_id").select(*docs.columns, "copy")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the ``documents`` table.  Every stage's result is written, read again and then removed."""
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), written(spark)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
        release(spark, after=before, keep=1)
    return docs
