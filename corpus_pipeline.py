"""From raw documents to packed training sequences.

``run(spark, root)`` applies the stages in order to the ``documents`` table
under ``root``. Each stage works on all documents that the one before it kept,
and its result is written to the shared checkpoint folder before the next one
starts. Every row is a document of its own, also where ids repeat or are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import free_name, numbered, settled
from pricelens.llm.language import fit_language_model, identify_language
from pricelens.llm.packing import pack_documents
from pricelens.llm.passages import remove_repeats
from pricelens.llm.quality import fit_grade_model, grade_documents
from pricelens.llm.queries import GOOD, rated_documents, tokenizer_file
from pricelens.llm.simhash import near_duplicates
from pricelens.sources.tables import read_table


#: Languages that the sequences are for, and the least score of a text in them; few-word texts score low.
LANGUAGES, MIN_SCORE = ("en",), 0.2


def own_rows(docs: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """The documents with a number each, the same with that number as ``doc_id``, and its column's name."""
    number = free_name(docs, "row_id")
    rows = numbered(docs, number)
    return rows, rows.drop("doc_id").withColumnRenamed(number, "doc_id"), number


def only(rows: DataFrame, number: str, chosen: DataFrame) -> DataFrame:
    """The numbered documents whose number is a ``doc_id`` of ``chosen``, without their numbers."""
    return rows.join(chosen.select(F.col("doc_id").alias(number)), number, "left_semi").select(rows.drop(number).columns)


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that aren't in one of ``LANGUAGES``."""
    rows, own, number = own_rows(docs)
    found = identify_language(own, fit_language_model(own))
    return only(rows, number, found.where(F.col("lang_pred").isin(*LANGUAGES) & (F.col("score") >= MIN_SCORE)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely to be rated poor or toxic than good."""
    rows, own, number = own_rows(docs)
    model = fit_grade_model(rated_documents(docs, read_table(spark, root, "labels")))
    return only(rows, number, grade_documents(own, model, wanted_grade=GOOD).where("selected"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    rows, own, number = own_rows(docs)
    groups = near_duplicates(own, shingle_words=3, max_bits=3)
    return only(rows, number, groups.where("doc_id = component_id"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document or place has; every document stays.

    Characters that are only partly repeated stay whole.
    """
    rows, own, number = own_rows(docs)
    kept = remove_repeats(own, length=100, whole_characters=True).select(
        F.col("doc_id").alias(number), F.col("kept").cast("string").alias("text"))
    cut = rows.drop("text").join(kept, number).withColumn("n_chars", F.char_length("text").cast(
        docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), max_tokens=2048)


STAGES = [
    ("language", keep_wanted_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents under ``root`` that pass all stages."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, root), name)
    return docs
