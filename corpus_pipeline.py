"""From raw documents to packed training sequences, in stages that each build on the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import lines, near_duplicates, packing, passages, quality
from landfall.llm.batches import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _with_text(quality.assess_quality(_numbered(docs), model).where("kept"), docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has already; documents left without lines go.

    A text that would lose more than half stays whole for now. It may be a near copy, which only its
    whole text shows; the next stage decides on it and then cuts what is left.
    """
    whole = _numbered(docs).withColumn("whole", F.col("text"))
    cut = lines.remove_repeated_lines(whole).where("n_lines > n_removed")
    torn = F.char_length("text") * 2 < F.char_length("whole")
    return _with_text(cut.withColumn("text", F.when(torn, F.col("whole")).otherwise(F.col("text"))), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, without repeated lines.

    A document that was delivered twice, with the same id and text, is kept once.
    """
    groups = near_duplicates.near_duplicates(docs)
    dropped = groups.where("NOT kept").select("doc_id").distinct()
    again = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    once = docs.join(dropped.unionByName(again), "doc_id", "left_anti")
    # Only rows that share an id are compared by their text.
    repeated = docs.join(dropped, "doc_id", "left_anti").join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    kept = stored(once.select(*docs.columns).unionByName(repeated.select(*docs.columns)), "distinct-documents")
    return _with_text(lines.remove_repeated_lines(_numbered(kept)).where("n_lines > n_removed"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand at several places; documents left without words go."""
    return _with_text(passages.remove_repeated_passages(_numbered(docs)).where("n_words > n_removed"), docs)


def _numbered(docs: DataFrame) -> DataFrame:
    """Columns but for the id and text by numbers, so that no stage replaces one that has the name of a result."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c in ("doc_id", "text") else f"own_{i}") for i, c in enumerate(docs.columns)])


def _with_text(cut: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names, with the length of the new text."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": length}
    return cut.select(*[(new[c] if c in new else F.col(f"own_{i}")).alias(c) for i, c in enumerate(docs.columns)])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, related ones together."""
    return packing.pack_related(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packed_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
