"""Small test corpora. All texts, names, numbers and keys are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trug.llm.queries import DOCUMENTS_SCHEMA
from trug.operators.summaries import create_local_df

SYLLABLES = {
    "aa": "th he in er an st ou wh".split(),
    "bb": "sch ung ei ke zu pf ü ö".split(),
    "cc": "ción ar ue ll ña os ja í".split(),
    "ru": "пр ов ст ни ко ля жи ще".split(),
}
LONG_DOC_ID = 99
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    score size weight target copies key plan bucket count fingerprint node component_id lang_pred lang_spans label
    toxic toxic_spans personal_spans quality n_words blob holder due secrets licence notice directory ids tokens
    offset sequence_id rank ring distance floor bytes _salt
""".split()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random sentences in a synthetic language."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    return create_local_df(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in rows],
        DOCUMENTS_SCHEMA,
    ).coalesce(3)


def create_documents_df(spark: SparkSession, texts: list) -> DataFrame:
    return table(
        spark, [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, duplicate texts and a duplicate row."""
    rng = random.Random(0)
    text = generate_text(rng, 60)
    return [
        (1, text, "aa", "web"),
        (1, text, "aa", "web"),
        (2, text, None, None),
        (3, None, "aa", "web"),
        (4, "", "aa", ""),
        (5, " \t\r\n", None, "web"),
        (6, "12 ½ 😀 \x00   …", "aa", "web"),
        (7, generate_text(rng, 60, "bb"), "bb", "books"),
        (None, generate_text(rng, 60), "aa", "web"),
        (
            LONG_DOC_ID,
            generate_text(rng, 150_000)
            + " "
            + "th" * 100_000
            + " ada@example.org token=abcdef",
            "aa",
            "books",
        ),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
