"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

_SYLLABLES = "ba co di fu ga he jo ki lu me no pa ré si tü vo".split()
_FUNCTION_WORDS = "the of and to a in is that".split()


def random_words(chance: random.Random, count: int) -> list[str]:
    """Generate random words, about a third of which are function words."""
    return [
        (
            chance.choice(_FUNCTION_WORDS)
            if chance.random() < 0.3
            else "".join(chance.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(chance: random.Random, sentences: int = 8) -> str:
    """Generate sentences of 8 to 14 words, with a few sentences per line."""
    parts = (
        " ".join(random_words(chance, chance.randint(8, 14))).capitalize() + "."
        for _ in range(sentences)
    )
    return "".join(part + chance.choice("  \n") for part in parts).strip()


def junk(chance: random.Random) -> str:
    """Generate low-quality text with one of the defects typical of web crawls."""
    words = prose(chance).split()
    return chance.choice(
        [
            " ".join(word + chance.choice(("###", "$$$", "***")) for word in words),
            " ".join([f"{word.upper()}!!" for word in words[:15]] * 6),
            " | ".join(word for word in words if len(word) > 5),
            " ".join(word for word in words[:3] for _ in range(30)),
        ]
    )


def make_documents(
    spark: SparkSession,
    texts: dict | Iterable[tuple],
    lang: str = "en",
    source: str = "web",
) -> DataFrame:
    """Build a documents DataFrame from ``{doc_id: text}`` or from ``(doc_id, text)`` pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return make_df(
        spark,
        ((doc_id, text, lang, source, len(text or "")) for doc_id, text in pairs),
        DOCUMENTS_SCHEMA,
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns to test for collisions with the column names an operator uses."""
    return df.withColumns({name: lit("extra") for name in names})


def collect_by_id(df: DataFrame) -> dict[int, tuple]:
    """Collect a DataFrame into a dict keyed by its first column, which must be unique."""
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}
