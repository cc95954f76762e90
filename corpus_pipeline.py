"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages except
the last preserve their input columns, so extra columns pass through unchanged regardless of their
names. Every stage processes the full text and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import language, packing, quality_rules, secrets, simhash
from isotherm.llm.queries import END_OF_DOCUMENT, read_table
from isotherm.llm.tasks import stored
from isotherm.llm.tokenizer import WordTokenizer

MIN_LANGUAGE_SCORE = 0.65
MAX_BITS_PER_BYTE = 8.0
SEQUENCE_TOKENS = 2048


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in `docs`.

    Drops texts that are null, contain no letters, score similarly for two languages, or compress
    poorly even under the best one. A null `lang` only excludes a text from training. If there are
    no labels, every text containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.verdict()
    return docs.filter(
        (prediction.score >= MIN_LANGUAGE_SCORE)
        & (prediction.bits_per_byte < MAX_BITS_PER_BYTE)
    )


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, using language profiles fitted on `docs`.

    Drops null, empty and very short texts. Duplicate rows are kept or dropped together.
    """
    return docs.filter(
        quality_rules.verdict(docs, quality_rules.fit_language_profiles(docs)).kept
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the lowest id in each group.

    Exact duplicates form one group, as do null and blank texts. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute `n_chars`. No rows are dropped.

    A null text stays null and keeps its original `n_chars`.
    """
    n_chars = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return secrets.redact(docs).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, pack the tokens into sequences and return the segments with checksums.

    Null or empty text yields only the end token. `packing.assemble_sequences` concatenates and pads
    the segments.
    """
    segments = packing.pack_documents(
        docs, WordTokenizer(spark), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return segments.withColumn("ids_crc32", F.crc32("tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_prose),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, persisting each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
