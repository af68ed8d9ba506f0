"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetloom.sources.tables import create_literal_df

SCHEMA = "doc_id bigint, text string, lang string"

_COMMON_WORDS = {
    "en": "the of and to a in is that it for",
    "de": "der die und in den von zu das mit sich",
}
_SYLLABLES = {
    "en": "th er an nd re ed ing ly ou ble",
    "de": "en ch sch ge ung ie ver keit ü ß",
}


def generate_text(seed: int, num_words: int = 200, lang: str = "en") -> str:
    """Generate sentences from a language's common words and random combinations of its syllables."""
    rng = random.Random(seed)
    common_words = _COMMON_WORDS[lang].split()
    syllables = _SYLLABLES[lang].split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(
                common_words, [1 / rank for rank in range(1, len(common_words) + 1)]
            )[0]
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    sentences = (
        " ".join(generate_word() for _ in range(min(10, num_words - start)))
        for start in range(0, num_words, 10)
    )
    return "".join(
        sentence.capitalize() + rng.choice([". ", ". ", ".\n"])
        for sentence in sentences
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, rare characters, ties and duplicates."""
    return [
        (1, None, "en"),
        (2, "", None),
        (3, " \t\n\v\f\r", "en"),
        (4, "Word", "de"),
        (5, "Two  WORDS\n", "en"),
        (
            6,
            "École İstanbul ΣΑΣ e\u0301 W\u030a <\u0338 😀😀 日本語\u00a0x\u2003y\x1cz\x85\x00 \ufeff",
            "en",
        ),
        (
            7,
            "it's  they'RE 'll !'s a.'s <|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y 1234 \r\n\n  ",
            "en",
        ),
        (8, generate_text(8, 30_000), "en"),
        (9, "a" * 20_001 + " " + "ab" * 3_000, "en"),
        (10, generate_text(10), "en"),
        (10, generate_text(10), "en"),
        (11, generate_text(10), None),
        (-(2**62), generate_text(12, lang="de"), "de"),
        (2**62, "12345 !!! ...", "de"),
        (None, generate_text(14), "en"),
    ]


def documents(spark, rows: list[tuple], *conflicting_columns: str) -> DataFrame:
    """Create a documents DataFrame, with extra columns whose names collide with an operator's internal columns."""
    return create_literal_df(spark, rows, SCHEMA).withColumns(
        {name: lit("extra") for name in conflicting_columns}
    )


def read_table_rows(
    data_dir: str, table: str = "documents", columns: tuple = ("doc_id", "text", "lang")
) -> list[tuple]:
    """Read a Parquet table from `data_dir` as a list of tuples."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{data_dir}/{table}.parquet").select(
                    columns
                )
            )
        )
    )
