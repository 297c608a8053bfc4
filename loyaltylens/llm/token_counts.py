"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes holds one row per insert (+1), delete (-1), or both for a text whose
count was revised.  Each batch is added up and written beside the earlier ones, and the
totals are the sum of all batches.  A batch becomes visible by one rename to its own
name, which fails if that name exists, so a batch that is sent again changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.encoding import Encoder
from loyaltylens.llm.storage import new_folder

VOCABULARY = "byte_bpe_50k"
KEYS = ["source", "lang", "tokenizer"]
TOTALS = ["documents", "tokens"]


def count_tokens(docs: DataFrame, folder: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source, lang): its number of tokens and the tokenizer's name.

    Texts are counted whole; null and empty ones have 0 tokens.  Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(folder, vocabulary)
        for batch in batches:
            tokens = [sum(map(len, encoder.parts(t.as_py() or ""))) for t in batch.column(3)]
            arrays = [batch.column(0), batch.column(1), batch.column(2), pa.array([vocabulary] * len(tokens), pa.string())]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(tokens, pa.int64())], ["doc_id", *KEYS, "tokens"])

    columns = [F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang", "text"))]
    return docs.select(*columns).mapInArrow(scan, "doc_id long, source string, lang string, tokenizer string, tokens long")


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes that turn the counts ``before`` into ``after``: rows of ``count_tokens`` with a ``sign``.

    Counts that are equal in all columns cancel out and need no row.
    """
    both = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    return both.groupBy("doc_id", *KEYS, "tokens").agg(F.sum("sign").alias("sign")).where("sign <> 0")


class Rollup:
    """Token totals in ``folder``: one small table per committed batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch: str, signed: DataFrame) -> bool:
        """Add a batch of signed changes.  Returns False, and changes nothing, if the batch was committed before."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        target = hadoop.Path(f"{self.folder}/batches/batch={batch}")
        files = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(target):
            return False
        written = f"{self.folder}/open/{uuid.uuid4().hex}"
        sums = [F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens")]
        signed.groupBy(*KEYS).agg(*sums).write.parquet(written)
        files.mkdirs(target.getParent())
        names = hadoop.FileContext.getFileContext(target.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        none = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
        try:
            names.rename(hadoop.Path(written), target, none)
        except Exception:
            if files.exists(target):  # another writer was faster
                return False
            raise
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer; groups without documents are left out."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        batches = self.spark.read.schema(schema).parquet(f"{self.folder}/batches/*")
        return batches.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in TOTALS)).where("documents <> 0 or tokens <> 0")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of the whole ``documents`` table, as the first batch of a new rollup."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rollup = Rollup(spark, new_folder(spark, "token-rollup"))
    counts = count_tokens(docs, os.environ["TOKENIZER_DIR"])
    rollup.commit("documents", counts.withColumn("sign", F.lit(1)))
    return rollup.totals()
