"""Small test corpora. All text is synthetic, including the low-quality samples and insults."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "ed", "st", "ou", "wh", "ly"],
    "bb": ["sch", "ein", "ung", "ä", "ß", "keit", "zu", "ge", "pf", "ö"],
    "cc": ["да", "но", "ст", "ов", "ер", "ни", "ка", "ль", "то", "щ"],
}
INSULTS = ["snarfhead", "blockwit", "dunderpate", "grubnose", "lumpkin"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "!!! ???",
    "one",
    "\x00nul\x00 and\x0bvertical\x0cfeeds",
    "İstanbul ǅ ẞ K é \U0001f333 漢字かな",
    "no break  em \u0085next  　wide  line",
    "it's  we'll   \n\n x<|endoftext|> <|endoftext|>y ",
    "x" * 5_000,
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score shard slot sequence_id offset epoch position n_words mentions spans lang_pred passages kept keep_id digest
    class_id doc_key document row number ticket slice block place size tokens stream weight weights target rank count
    twin content salt node root label features group
""".split()


def prose(draw: random.Random, words: int, language: str = "aa") -> str:
    def generate_word() -> str:
        return "".join(
            draw.choices(SYLLABLES[language], k=draw.choice([1, 2, 2, 3, 4]))
        )

    return " ".join(
        generate_word() + draw.choice(["", "", "", "", ",", "."]) for _ in range(words)
    )


def junk(draw: random.Random, words: int) -> str:
    tokens = prose(draw, words).split()
    return draw.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:1] * words)]
    )


def apply_random_edits(draw: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        index = draw.randrange(len(words))
        words[index : index + draw.choice([0, 1, 1])] = [
            f"new{draw.randrange(10**6)}"
        ] * draw.choice([0, 1, 1])
    return " ".join(words)


def insert_insults(draw: random.Random, text: str, num_insults: int) -> str:
    words = text.split()
    for _ in range(num_insults):
        words.insert(draw.randrange(len(words) + 1), draw.choice(INSULTS))
    return " ".join(words)


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in docs.columns
    }
    return docs.withColumns(
        extra_columns | {"odd.name": create_map(lit("key"), lit(1))}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with all edge-case texts, a very long text, duplicate rows and duplicate/null ids."""
    long_text = prose(random.Random(0), 60_000)
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text], -3))
    return [
        *rows,
        *rows[:5],
        (2**63 - 1, "last"),
        (4, "another text under a taken id"),
        (None, "no id"),
        (None, None),
    ]


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the three input tables to `folder`; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
