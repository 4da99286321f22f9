"""Builders for small test corpora. All words and texts are synthetic."""

import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """
    row key kept size start end score shard slot spans group other digest draw checksum bucket ids
    verdict rule host n_words component_id count lang_pred toxic quality item_id offset range
""".split()


class TextGenerator:
    """Seeded generator of random-syllable words with a Zipf-like frequency distribution."""

    def __init__(self, seed, alphabet="abdefgiklmnoprstuéñ", vocabulary=3000):
        self.dice = random.Random(seed)
        syllables = ["".join(self.dice.choices(alphabet, k=2)) for _ in range(40)]
        samples = (
            self.dice.choices(syllables, k=self.dice.randint(1, 4))
            for _ in range(vocabulary)
        )
        self.vocabulary = list(dict.fromkeys(map("".join, samples)))
        self._weights = list(
            accumulate(1 / (5 + rank) for rank in range(len(self.vocabulary)))
        )

    def words(self, count):
        return self.dice.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, n_edits):
        """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
        words = text.split()
        for index in self.dice.sample(range(len(words)), n_edits):
            words[index] = f"x{self.dice.getrandbits(40):x}"
        return " ".join(words)


def make_edge_case_texts(long_text_words=30_000):
    """Return null, empty, blank, tiny, duplicate, repetitive, non-ASCII and very long texts."""
    gen = TextGenerator(99)
    duplicate = gen.text(60)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "a",
        "One two",
        "one  TWO\n",
        duplicate,
        duplicate,
        "a " * 300,
        "x" * 5000,
        "\0" * 250,
        "line\n\nline\r\n \nline\n \nline \n<b>#1 & $2</b> | 5% *",
        "Ünï çödé ΟΔΟΣ. İstanbul é, 日本語のテキスト 😀😀   \x1c\x85 ≮",
        "don't stop: it's 3.14,<|endoftext|>x <|ENDOFTEXT|> a.'s b'.c!!d",
        gen.text(long_text_words),
    ]


def make_df(spark, schema, rows):
    """Create a DataFrame with at most three partitions from rows and an Arrow schema."""
    columns = [list(column) for column in zip(*rows)] or [[] for _ in schema]
    return spark.createDataFrame(pa.table(columns, pa.schema(schema))).coalesce(3)


def documents(spark, texts, ids=None):
    """Create a documents DataFrame that includes every column in ``CONFLICTING_COLUMN_NAMES``.

    Document IDs are sequential from 0 unless ``ids`` is given.
    """
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    docs = make_df(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def labels(spark, **columns):
    """Create a labels DataFrame with sequential document IDs starting at 0."""
    schema = {"doc_id": pa.int64(), **dict.fromkeys(columns, pa.int32())}
    return make_df(
        spark, schema, ((n, *row) for n, row in enumerate(zip(*columns.values())))
    )


def benchmark(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return make_df(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)
