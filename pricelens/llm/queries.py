"""The corpus operators applied to whole tables with their usual parameters.

Each job takes ``(spark, root)``, the folder that holds ``<table>.parquet``.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.language import fit_language_model, held_out, identify_language
from pricelens.llm.neighbours import nearest_vectors
from pricelens.llm.packing import pack_documents
from pricelens.llm.passages import remove_repeats
from pricelens.llm.phrases import mine_phrases
from pricelens.llm.quality import fit_grade_model, grade_documents
from pricelens.llm.sentencepieces import encode_and_decode
from pricelens.llm.simhash import near_duplicates
from pricelens.llm.small_worlds import near_duplicate_vectors
from pricelens.llm.url_filter import filter_urls, fit_url_model, matching_rule, url_host, url_path
from pricelens.sources.tables import read_table

#: Which hosts and paths are accepted whatever the models say.
URL_RULES = {"net/": False, "example.net/en/": True, "example.com/de/": False, "org/fr/": True}
#: Grades of the ratings: toxic, poor, good.
GOOD = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text, grade)``: 0 for toxic documents, 1 for poor and 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD)
    return docs.select("doc_id", "text").join(labels.select("doc_id", grade.alias("grade")), "doc_id")


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's links of cosine 0.95 or more and its group of near-duplicates."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"), min_cosine=0.95)


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    rows = read_table(spark, root, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"), top=20)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and a checksum of the rest."""
    return remove_repeats(read_table(spark, root, "documents"), length=100).drop("kept")


def identify_language_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled documents."""
    docs = read_table(spark, root, "documents")
    found = identify_language(docs, fit_language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def filter_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict, by rule or by models learned from the pages that the rules decide."""
    pages = read_table(spark, root, "pages")
    _, allowed = matching_rule(URL_RULES, url_host(), url_path())
    return filter_urls(pages, URL_RULES, fit_url_model(pages.select("url", allowed.alias("accepted"))))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)


def grade_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected grade and chance to be good, learned from the labelled documents."""
    docs = read_table(spark, root, "documents")
    model = fit_grade_model(rated_documents(docs, read_table(spark, root, "labels")))
    return grade_documents(docs, model, wanted_grade=GOOD)


def sentencepiece_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to the text again."""
    docs = read_table(spark, root, "documents")
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    decoded = encode_and_decode(docs, model)
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "text")


def mine_phrases_job(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 phrases whose words most belong together."""
    return mine_phrases(read_table(spark, root, "documents"), min_count=100, max_words=5, top=2000)
