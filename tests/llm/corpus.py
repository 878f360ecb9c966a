"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.rows import small_frame

Docs = Sequence[tuple[int | None, str | None]]

_SYLLABLES = ["the", "an", "or", "ing", "st", "re", "on", "é", "ü", "ly", "Ed", "ha"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "non\u00a0breaking\u2003spaces \x1c stay \x00 in words",
    "日本語のテキスト 🙂🙂 İSTANBUL ǅ é",
    "  leading and trailing\n\n",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    key node first content fingerprint stretches doc_order text_hash shard region digest token tokens count weight
    language training row_id n_words n_removed kept span part start length ids payload vector score _lookup_key
""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def assign_doc_ids(
    texts: Sequence[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Assign each text a unique random id, possibly negative, that is independent of row order."""
    return list(
        zip(
            random.Random(seed).sample(range(-5, 3 * len(texts)), len(texts)),
            texts,
            strict=True,
        )
    )


def make_repetitive_texts() -> list[str | None]:
    """Generate exact and near duplicates, shared passages of varying length, periodic texts and a frequent boilerplate line."""
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    boilerplate = generate_text(3, 14)
    return [
        *EDGE_CASE_TEXTS,
        *[base] * 4,
        *(apply_random_edits(base, seed, 1 + seed % 3) for seed in range(25)),
        *(
            f"{generate_text(seed, seed % 9)} {passage[: 60 + 12 * seed]}{generate_text(-seed, 20)}"
            for seed in range(25)
        ),
        *(
            f"{generate_text(seed % 7, 30)} {generate_text(seed, seed % 2)} {boilerplate}\n{generate_text(seed % 11 + 50, 30)}"
            for seed in range(60)
        ),
        *(generate_text(seed, 80) for seed in range(100, 110)),
        f"{generate_text(7, 45)} and again {generate_text(7, 45)}",
        base.replace(" ", "\n \t"),
        *("é" * size for size in (49, 50, 51, 400)),
        *("x" * size for size in (99, 100, 101)),
        "z" * 101,
        "ho " * 36,
        "hum " * 35,
        "tick tock " * 300,
    ]


def make_documents_df(
    spark: SparkSession, docs: Docs, num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with internal ones or need quoting."""
    df = small_frame(spark, docs, "doc_id long, text string").repartition(
        num_partitions, F.hash("doc_id", "text")
    )
    metadata_cols = {
        "lang": F.lit("en"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return df.withColumns(
        {
            **metadata_cols,
            **{name: F.lit("extra") for name in [*CLASHING_COLUMNS, "with.dot"]},
        }
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
