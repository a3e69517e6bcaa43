"""Documents that are made up for the tests."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import create_df

SYLLABLES = {
    "en": "th er on an ing ed wh ou ly st".split(),
    "de": "sch ung ei keit ber ü pf tz ach ge".split(),
    "fr": "eau è oi ment aux ré ç ier que elle".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row words hashes start window key digest score pos col node component count length ids "
    "fingerprint verdict repeats suspects rank item_id toxic _position"
).split()


def prose(seed: object, num_words: int, language: str = "en") -> str:
    rng = Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def lines(seed: object, count: int) -> list[str]:
    return [prose((seed, i), 6) for i in range(count)]


# Null, empty and blank texts, unusual characters, a duplicate row, the same text under two IDs,
# and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "123 456 ... !!!"),
    (9005, "İstanbul ΟΔΟΣ ß 文字 🙂 a b   c\x00d é ́ x\x1fy  \n \n it's"),
    (9006, prose("twice", 30)),
    (9006, prose("twice", 30)),
    (9007, prose("twice", 30)),
    (-(2**62), prose("long", 70_000)),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a two-partition DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    docs = create_df(spark, "doc_id long, text string", rows).coalesce(2)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(result: DataFrame) -> None:
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [
        list(row) for row in result.select(*CONFLICTING_COLUMNS).distinct().collect()
    ] == [CONFLICTING_COLUMNS]
