"""An interpretable quality classifier trained on labelled texts.

Spark extracts features from every text, and an additive model is fitted on a bounded sample of the
labelled rows. Executors then score all texts by summing terms from the model's lookup tables.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.additive_model import AdditiveModel
from isotherm.llm.arrays import to_list_array, list_values
from isotherm.llm.tasks import BroadcastModel, apply_text_udf
from isotherm.llm.text_stats import CHARACTER_CLASSES, TextStats

FEATURES = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "repeat_word_share",
    "log_words_per_line",
    "duplicate_line_share",
)

_SHORT_WORD_LENGTH = 3


def _extract_features(texts: pa.Array) -> pa.ListArray:
    stats = TextStats(texts)
    n_lines, n_duplicate_lines = stats.lines()
    n_words = np.maximum(stats.n_words, 1)
    n_lines = np.maximum(n_lines, 1)
    is_short = pc.less_equal(pc.utf8_length(stats.words.distinct), _SHORT_WORD_LENGTH)
    columns = [
        stats.classes / np.maximum(stats.classes.sum(axis=1, keepdims=True), 1),
        np.log1p(stats.n_words),
        np.log1p(stats.word_chars() / n_words),
        stats.words_where(is_short) / n_words,
        stats.distinct_words() / n_words,
        stats.commonest_word() / n_words,
        stats.repeat_words() / n_words,
        np.log1p(stats.n_words / n_lines),
        n_duplicate_lines / n_lines,
    ]
    return to_list_array(
        np.column_stack(columns).ravel(), np.full(len(texts), len(FEATURES))
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return list_values(features).reshape(-1, len(FEATURES))


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace `features` with the `FEATURES` of each full text (zeros if null or empty)."""
    return docs.withColumn(
        "features", apply_text_udf(_extract_features, "array<double>", text)
    )


def train(
    labelled_df: DataFrame, label: str = "quality", max_rows: int = 50_000
) -> AdditiveModel:
    """Fit a model on at most `max_rows` rows with non-null `features` and a `label` of 0 or 1.

    Rows are deduplicated and sampled by hash, so the result is independent of row order. If there
    are no valid rows, the model scores every text 0.5.
    """
    df = labelled_df.select("features", F.col(label).cast("double").alias("label"))
    df = df.filter(F.col("label").isin(0, 1) & F.col("features").isNotNull()).distinct()
    df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("*"), 11) / 2.0**53)
    candidates_df = df.filter(F.col("draw") <= 2 * max_rows / max(df.count(), 1))
    sample = candidates_df.orderBy("draw").limit(max_rows).toArrow()
    return AdditiveModel.fit(
        _to_feature_matrix(sample["features"]), np.asarray(sample["label"])
    )


def classify(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace `score` (the probability of label 1) and `predicted` (1 if `score` >= 0.5).

    The score depends only on `features`, so duplicate rows get the same score. The row count is
    preserved. Null or empty texts and null `features` are scored as a text with no words.
    """
    broadcast_model = BroadcastModel(features_df.sparkSession, model)

    @F.arrow_udf("double")
    def predict_scores(features: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.predict(_to_feature_matrix(features)))

    zero_features = F.array_repeat(F.lit(0.0), len(FEATURES))
    scored_df = features_df.withColumn(
        "score", predict_scores(F.coalesce("features", zero_features))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
