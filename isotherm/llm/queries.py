"""Queries that run each operator on a full corpus table, replacing large outputs with digests.

A corpus folder contains `documents`, `embeddings` and `labels` as `<name>.parquet`. Queries that
train a model hold out a fixed fold of the documents, so the model can be evaluated from the output.
"""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotherm.llm import (
    bpe,
    chat,
    language,
    language_model,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    top_k,
)
from isotherm.llm.tasks import stored, column_type_ddl
from isotherm.llm.tokenizer import TOKEN_DTYPE, WordTokenizer
from isotherm.operators.rows import union_by_name

END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse rendered conversations and hash each one's turns and the text in its loss spans."""
    turns = chat.parse_turns(F.col("text"))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts_df = formatted_df.withColumn("turns", turns).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").alias("chars"),
    )
    schema = StructType.fromDDL(
        f"conv_id {column_type_ddl(parts_df, 'conv_id')}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def hash_parts(conv_id: object, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss"])
            chars += part["chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            chars,
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = itertools.starmap(
            hash_parts, itertools.groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(itertools.islice(digests, 4096)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(hash_partition, schema)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding, ranked by integer inner product."""
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", top_k.quantise("embedding", 256).alias("vector")
    )
    return top_k.search(vectors_df.where(F.col("vec_id") % 50 == 0), vectors_df, k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _in_fold(0, 5))
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def _decoded_text_digests(encoded_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    n_tokens = (F.length("tokens") / TOKEN_DTYPE.itemsize).cast("long")
    encoded_df = encoded_df.withColumns(
        {"n_tokens": n_tokens, "ids_sha256": F.sha2("tokens", 256)}
    )
    decoded_df = bpe.decode(encoded_df, tokenizer)
    return decoded_df.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    tokenizer = WordTokenizer(spark)
    chunks = bpe.encode_in_chunks(
        read_table(spark, folder, "documents"), tokenizer, waves=4
    )
    return union_by_name(
        *(stored(_decoded_text_digests(chunk, tokenizer)) for chunk in chunks)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 4."""
    groups_df = simhash.near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and quality verdict, using corpus-wide language profiles."""
    docs = read_table(spark, folder, "documents")
    profiles = quality_rules.fit_language_profiles(docs)
    return quality_rules.apply_rules(docs.select("doc_id", "text"), profiles).drop(
        "text"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    return language_model.score_texts(
        read_table(spark, folder, "documents"), ~_in_fold(0, 10)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(
        docs, WordTokenizer(spark), END_OF_DOCUMENT, capacity=2048
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a classifier trained on labels for two thirds of the corpus."""
    features_df = quality_classifier.with_features(
        read_table(spark, folder, "documents")
    )
    features_df = stored(
        features_df.select("doc_id", _in_fold(1, 3).alias("held_out"), "features")
    )
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = quality_classifier.train(
        features_df.where(~F.col("held_out")).join(labels, "doc_id")
    )
    return quality_classifier.classify(features_df, model).drop("features")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the three generic kinds."""
    generic_kinds = ("assign", "access", "hex")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return secrets.scan(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
