"""Policy type classification and theme extraction from policy text."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.numeric import count_or_zero
from isotherm.functions.text import words
from isotherm.operators.rows import union_by_name
from isotherm.schemas import POLICY_KEY
from isotherm.tables import Source, open_tables
from isotherm.workspace import materialise

TEST_EVERY_YEARS = 5
# Word counts per type are sparse, so standard add-one smoothing would overwhelm the rarer types.
SMOOTHING = 0.1
# A word leaks a policy type if it raises that type's probability by this much beyond chance.
LEAKAGE_GAIN_THRESHOLD = 0.2

# Appended to every document, so its counts are document counts.
_SENTINEL_TOKEN = ""


def _explode_distinct_words() -> Column:
    distinct_words = F.array_distinct(words(F.col("policy_raw")))
    return F.explode(F.array_append(distinct_words, _SENTINEL_TOKEN)).alias("word")


def _predict_policy_types(documents: DataFrame, train_df: DataFrame) -> DataFrame:
    """Predict the highest-scoring policy type for each `text_id`.

    The candidates are the majority class and any type that shares a word with the document.
    """
    token_counts = train_df.select("policy_type", _explode_distinct_words()).groupBy(
        "policy_type", "word"
    )
    token_counts = materialise(token_counts.count())
    is_word = F.col("word") != _SENTINEL_TOKEN
    count = F.col("count")
    doc_count, word_count = (
        count_or_zero(F.when(condition, count)) for condition in (~is_word, is_word)
    )
    vocab_size, total_docs = token_counts.agg(
        F.count_distinct("word"), doc_count
    ).first()
    class_stats = token_counts.groupBy("policy_type").agg(
        (doc_count / total_docs).alias("prior"),
        F.log(SMOOTHING / (word_count + SMOOTHING * vocab_size)).alias(
            "per_unseen_word"
        ),
    )
    # Each word's shares sum to 1, so a document's shares sum to its in-vocabulary word count.
    word_weights = token_counts.filter(is_word).withColumns(
        {
            "gain": F.log1p(count / SMOOTHING).cast("decimal(8,6)"),
            "share": count / F.sum(count).over(Window.partitionBy("word")),
        }
    )
    majority_class = (
        token_counts.filter(~is_word).orderBy(count.desc(), "policy_type").limit(1)
    )
    doc_window = Window.partitionBy("text_id")
    score = F.col("score")
    confidence = F.when(F.max("known") > 0, 1 / F.sum(F.exp(score))).otherwise(
        F.max("prior")
    )
    return (
        documents.select("text_id", _explode_distinct_words())
        .join(materialise(union_by_name(word_weights, majority_class)), "word")
        .groupBy("text_id", "policy_type")
        .agg(count_or_zero("gain").alias("gain"), count_or_zero("share").alias("share"))
        .join(class_stats, "policy_type")
        .withColumn("known", F.round(F.sum("share").over(doc_window)))
        .withColumn(
            "score", F.log("prior") + F.col("gain") + F.expr("known * per_unseen_word")
        )
        .withColumn("score", score - F.max(score).over(doc_window))
        .groupBy("text_id")
        .agg(
            F.min(F.when(score == 0, F.col("policy_type"))).alias("predicted_type"),
            confidence.alias("confidence"),
        )
    )


def policy_type_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each policy's type from its text using naive Bayes, with a confidence score.

    Every fifth year is held out as the "test" set; policies without a type are "unlabelled". The
    model is a table of counts per word and type, so vocabulary size and class count are unbounded.
    """
    role = (
        F.when(F.coalesce("policy_type", F.lit("")) == "", "unlabelled")
        .when(F.col("year") % TEST_EVERY_YEARS == 0, "test")
        .otherwise("train")
    )
    text_id = F.md5(F.coalesce("policy_raw", F.lit("")))
    policies = open_tables(spark, source).policies.withColumns(
        {"role": role, "text_id": text_id}
    )
    predictions = _predict_policy_types(
        policies.dropDuplicates(["text_id"]), policies.filter(F.col("role") == "train")
    )
    return policies.join(predictions, "text_id", "left").select(
        *POLICY_KEY, "role", "predicted_type", "confidence"
    )


def _extract_phrases(documents: DataFrame) -> DataFrame:
    """Extract each run of consecutive content words, with a hash of its enclosing `clause`."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")

    def mask_non_content_word(word: Column) -> Column:
        return F.when(
            word.isin(stop_words) | word.rlike(r"^..?$|\p{N}"), "|"
        ).otherwise(word)

    tokens = F.regexp_extract_all("clause", F.lit(r"[\p{L}\p{N}]+"), 0)
    phrases = F.split(
        F.array_join(F.transform(tokens, mask_non_content_word), " "), r" ?\| ?"
    )
    return (
        documents.withColumn(
            "clause", F.explode(F.split(F.lower("policy_raw"), r"[^\p{L}\p{N} '-]+"))
        )
        .withColumn("phrase", F.explode(F.array_remove(phrases, "")))
        .withColumn("clause", F.xxhash64(F.trim("clause")))
        .drop("policy_raw")
    )


def _compute_category_shares(
    mentions: DataFrame,
    term_col: str,
    category_col: str,
    documents: DataFrame,
    total_docs: int,
) -> DataFrame:
    """Compute each category's `share` of the `policies` that mention a term.

    `usual_share` is the category's baseline share across all documents.
    """
    baseline = documents.groupBy(category_col).agg(
        (F.count("*") / total_docs).alias("usual_share")
    )
    return (
        mentions.groupBy(term_col, category_col)
        .agg(F.count_distinct("policy").alias("count"))
        .withColumn("policies", F.sum("count").over(Window.partitionBy(term_col)))
        .withColumn("share", F.col("count") / F.col("policies"))
        .join(baseline, category_col)
    )


def _extract_themes(
    phrases: DataFrame, documents: DataFrame, total_docs: int
) -> DataFrame:
    """Derive a `theme` from each phrase by removing the words that leak the policy type."""
    exploded_words = F.posexplode(F.split("phrase", " ")).alias("position", "word")
    gain = F.col("share") - F.col("usual_share") - 0.5 / F.sqrt("policies")
    type_shares = _compute_category_shares(
        phrases.select("*", exploded_words),
        "word",
        "policy_type",
        documents,
        total_docs,
    )
    filtered_phrase = F.array_join(
        F.array_sort(F.collect_list(F.struct("position", "word")))["word"], " "
    )
    themes = (
        phrases.dropDuplicates(["phrase"])
        .select("phrase", exploded_words)
        .join(type_shares.filter(gain >= LEAKAGE_GAIN_THRESHOLD), "word", "left_anti")
        .groupBy("phrase")
        .agg(filtered_phrase.alias("theme"))
    )
    return phrases.join(themes, "phrase").filter(F.col("theme") != F.lower("sector"))


def _compute_salience(
    mentions: DataFrame, documents: DataFrame, total_docs: int
) -> DataFrame:
    """Score how well each recurring theme discriminates between policies."""
    doc_freq = F.col("policies")
    share = F.col("share")
    kl_divergence = F.sum(share * F.log(share / F.col("usual_share")))
    clause_diversity = mentions.groupBy("theme").agg(
        F.log1p(F.count_distinct("clause")).alias("variety")
    )
    salience = (
        F.log(doc_freq)
        * F.log((total_docs + 1) / doc_freq)
        * F.col("variety")
        * (1 + kl_divergence)
    )
    return (
        _compute_category_shares(mentions, "theme", "sector", documents, total_docs)
        .filter(doc_freq > 1)
        .join(clause_diversity, "theme")
        .groupBy("theme", "policies", "variety")
        .agg(F.round(salience, 6).alias("salience"))
    )


def policy_text_themes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of each year's policies by theme.

    A policy's theme is its most salient recurring phrase, after removing words that leak the policy
    type. Boilerplate scores low because it is very frequent, always appears in the same clause and
    is not specific to a sector. Policies without a recurring phrase are counted under a null theme.
    """
    policies = open_tables(spark, source).policies.fillna("", ["policy_type", "sector"])
    policy_id = F.monotonically_increasing_id().alias("policy")
    documents = materialise(
        policies.select(policy_id, "year", "policy_type", "sector", "policy_raw")
    )
    total_docs = documents.count()
    mentions = materialise(
        _extract_themes(materialise(_extract_phrases(documents)), documents, total_docs)
    )
    rank_key = F.struct(F.sqrt("count") * F.col("salience"), "theme")
    main_themes = (
        mentions.groupBy("policy", "theme")
        .count()
        .join(_compute_salience(mentions, documents, total_docs), "theme")
        .groupBy("policy")
        .agg(F.max_by("theme", rank_key).alias("theme"))
    )
    policy_count = F.col("policy_count")
    return (
        documents.join(main_themes, "policy", "left")
        .groupBy("theme", "year")
        .agg(F.count("*").alias("policy_count"))
        .withColumn(
            "share", policy_count / F.sum(policy_count).over(Window.partitionBy("year"))
        )
    )
