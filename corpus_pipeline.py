"""Turning raw documents into packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)``; its result is written and read back before the
next one starts, so a lost executor never repeats an earlier stage.  All stages but the last
return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.language import fit_languages, identify_languages
from statstar.llm.line_dedup import remove_repeated_lines
from statstar.llm.mixing import mix_sources, source_rates
from statstar.llm.near_duplicates import without_near_duplicates
from statstar.llm.packing import pack_documents
from statstar.llm.storage import read_documents, stored, tokenizer_path
from statstar.llm.vocabulary import Vocabulary


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or far from every language; fill in missing languages."""
    found = identify_languages(docs, fit_languages(docs)).where("lang_accepted")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one copy of each line; a document that loses all its text goes."""
    found = remove_repeated_lines(docs)
    left = found.where((F.col("lines_removed") == 0) | (F.trim(F.translate("text", "\t\r\n", "   ")) != ""))
    return left.withColumn("n_chars", F.when(F.col("lines_removed") == 0, F.col("n_chars")).otherwise(
        F.length("text").cast("bigint"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that large sources weigh less, in random order."""
    return mix_sources(docs, source_rates(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the corpus into sequences of 2,048 token ids."""
    return pack_documents(docs, Vocabulary(tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
