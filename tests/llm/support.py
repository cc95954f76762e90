"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Maps each synthetic language to its common words and the syllables used to generate other words.
SYNTHETIC_LANGUAGES = {
    "ka": ("ka to ni sha", "ki ko mu ra shi ta yo ne"),
    "ül": ("ül der och bä", "brü stö än ges pfl zwi ung öd"),
}


def prose(seed: int, words: int = 150, lang: str = "ka") -> str:
    rng = Random(f"{lang} {seed}")
    common_words, syllables = (part.split() for part in SYNTHETIC_LANGUAGES[lang])

    def generate_word() -> str:
        return (
            rng.choice(common_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    sentence_lengths = [min(10, words - start) for start in range(0, words, 10)]
    return " ".join(
        " ".join(generate_word() for _ in range(n)).capitalize() + "."
        for n in sentence_lengths
    )


ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one TWO\tthree",
    "12 345 -- !!",
    "\x00 nul\x1cseparator\x85next\xa0no-break em line",
    "Émile's İstanbul ΟΔΟΣ straße é ́x 中文 😀, done.",
    "it's I'LL we'd x.'s a,b;c:d!e?f ...end.",
    "a<|endoftext|>b <|startoftext|>. <|ENDOFTEXT|>",
    "same line\n\nsame line\n \n \nsame line\r\nsame line",
    "a b c d e " * 9,
    "x" * 5000,
    prose(1),
    prose(1),
    prose(2, words=40_000),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(spark: SparkSession, texts, ids=None, langs=None) -> DataFrame:
    """Build a documents DataFrame in up to three partitions, defaulting to sequential IDs and null `lang`."""
    ids, langs = ids or range(len(texts)), langs or [None] * len(texts)
    rows = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text, lang in zip(ids, texts, langs, strict=True)
    ]
    return spark.createDataFrame(arrow_table(DOCUMENTS_SCHEMA, rows)).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "odd.name")})
