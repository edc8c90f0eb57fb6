"""Stages of the corpus pipeline: each turns the verdict of an operator into the documents that go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.mixing import mixing_rates
from viewpulse.llm.near_duplicates import near_duplicate_groups
from viewpulse.llm.packing import pack_documents, read_added_tokens, read_ranks
from viewpulse.llm.quality_rules import judged_statistics
from viewpulse.llm.repeated_passages import cut_repeats
from viewpulse.llm.tables import read_table


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Every document once, under a doc_id that no other one has.

    Rows that repeat both doc_id and text are one document.  One without doc_id,
    or whose doc_id belongs to another text too, gets a doc_id of 2**62 or more
    made from its content, so that it stays and follows those with their own.
    """
    of, mark, owner = new_names(docs, "of", "mark", "owner")
    unclear = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias(of))
    if unclear.isEmpty():
        return docs
    clear = docs.join(unclear, F.col("doc_id").eqNullSafe(F.col(of)), "left_anti")
    others = docs.join(unclear, F.col("doc_id").eqNullSafe(F.col(of)), "left_semi").dropDuplicates(["doc_id", "text"]).withColumn(mark, F.xxhash64("doc_id", "text"))
    owners = others.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias(of)).agg(F.min(mark).alias(owner))
    made = F.shiftrightunsigned(mark, 2) + F.lit(1 << 62)
    named = others.join(owners, F.col("doc_id") == F.col(of), "left").withColumn("doc_id", F.when(F.col(mark) == F.col(owner), F.col("doc_id")).otherwise(made))
    return clear.unionByName(named.select(*docs.columns))


def new_names(docs: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, lengthened until no column of ``docs`` has them."""
    taken = {c.lower() for c in docs.columns}
    out = []
    for name in wanted:
        while name in taken:
            name += "_"
        taken.add(name)
        out.append(name)
    return out


def only_text(docs: DataFrame) -> DataFrame:
    """What the operators read: further columns could clash with theirs."""
    return docs.select("doc_id", "text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rule and the learned quality rules."""
    docs = distinct_documents(docs)
    kept = judged_statistics(only_text(docs), read_table(spark, folder, "labels")).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group linked by a similarity of 0.8 or more."""
    docs = distinct_documents(docs)
    kept = near_duplicate_groups(only_text(docs), percent=80).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand earlier; those with nothing left go.

    A cut can fall within a character; what is left of it is dropped.
    """
    docs = distinct_documents(docs)
    of, rest = new_names(docs, "of", "rest")
    whole = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(whole), whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("�"), F.lit("")))
    cut = cut_repeats(only_text(docs)).select(F.col("doc_id").alias(of), text.alias(rest))
    joined = docs.join(cut, F.col("doc_id") == F.col(of)).where(F.col(rest) != "")
    changed = {"text": F.col(rest), "n_chars": F.length(rest)}
    return joined.select(*[changed[c].cast(t.dataType).alias(c) if c in changed else F.col(c) for c, t in zip(docs.columns, docs.schema, strict=True)])


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that domains come to their target weights."""
    docs = distinct_documents(docs)
    of, copies, copy = new_names(docs, "of", "copies", "copy")
    rates = mixing_rates(only_text(docs), read_table(spark, folder, "labels")).where("copies > 0").select(F.col("doc_id").alias(of), F.col("copies").alias(copies))
    repeated = docs.join(rates, F.col("doc_id") == F.col(of)).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents placed in sequences of 1,024 tokens, with their token ids."""
    return pack_documents(only_text(docs), read_ranks(), added=read_added_tokens())
