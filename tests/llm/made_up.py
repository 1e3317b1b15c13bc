"""Text data for the tests. All of it is synthetic, including the low-quality and malformed samples."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.tables import create_small_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion ly wh".split(),
    "de": "sch ein ung lich keit ver ge be zu ach ö ü ß pf tz ie".split(),
    "fr": "eau ou ai oi ment elle que tre eux é è ê ç ré le vi".split(),
}
IDEOGRAPHS = range(0x4E00, 0x5000)
KANA = range(0x3041, 0x30FB)
THAI = range(0xE01, 0xE3B)
CYRILLIC = range(0x430, 0x450)

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n",
        " \t\r\n\x0b\x0c ",
        "one",
        "two words",
        "just three words",
        "\x00",
        "a\x00b \x1c c\x7f",
    ],
    *[
        "ÉCOLE École ſ İ K",
        "灯台 の 下 🎬🎬 𝒳",
        "no\u00a0break\u2003em\u3000 \u0085 x\u2028 \ny",
        "a\u0301 e\u0301's ×÷ 2×2",
    ],
    *[
        "it's we'll THEY'RE x'd ''s don't'",
        "12345 3.14 ١٢٣ ½ a1b2",
        "  lead and trail  ",
        "a\n\n\nb \n c\r\n\r\nd",
    ],
    *["<|endoftext|>", "a\n\n<|endoftext|> b<|endoftext|>\n"],
    *["<s> </s> <unk> <0x41>", "▁ ▁mark▁▁ ▁ end▁", "\ufeff\ufffd"],
    *[
        "a" * 3000,
        " " * 700 + "x",
        "=" * 999 + "\n" * 40,
        "ab" * 800,
        "same line\n" * 30,
        "x " * 16,
        "x; \r;\r y,\r",
    ],
]

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key verdict score kept n_words fingerprint first copy stays _salt a.b".split()
)


def prose(seed: int, n_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def junk(seed: int, n_words: int) -> str:
    words = prose(seed, n_words).split()
    return [
        " ".join(word + "###" for word in words),
        " | ".join(words),
        "!! ".join(words).upper(),
    ][seed % 3]


def make_unspaced_text(
    seed: int, n_characters: int, alphabet: range = IDEOGRAPHS
) -> str:
    return "".join(map(chr, random.Random(seed).choices(alphabet, k=n_characters)))


LONG_TEXT = prose(0, 250_000)


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a `doc_id, text` DataFrame with extra columns that test operators for name collisions."""
    df = create_small_df(spark, rows, "doc_id BIGINT, text STRING")
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign ids to `texts` and all edge-case texts, then add a duplicate row, a duplicate id and two null-id rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, LONG_TEXT]))
    return [
        *rows,
        rows[0],
        (1, prose(901, 40)),
        (None, texts[0]),
        (None, prose(902, 40)),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, regardless of their value types."""
    return sorted(map(tuple, rows), key=repr)
