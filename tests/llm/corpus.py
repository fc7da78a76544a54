"""Synthetic test texts and helpers for building DataFrames from them."""

import os
import random
import re
from pathlib import Path

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "host",
    "signals",
    "n_words",
    "lines",
    "size",
    "count",
    "component",
    "offset",
)


class TextGenerator(random.Random):
    """Random text generator with a vocabulary large enough that texts do not share phrases by chance."""

    def words(self, count):
        return [
            "".join(self.choices("abcdefghijklmnopqrstuvwxyzéñ", k=self.randint(2, 11)))
            for _ in range(count)
        ]

    def line(self, num_words=12):
        return " ".join(self.words(num_words))

    def lines(self, count):
        return [self.line() for _ in range(count)]

    def text(self, num_lines=8):
        return "\n".join(self.lines(num_lines))

    def edited(self, words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos, (removed, added) = self.randrange(len(words)), self.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            words[pos : pos + removed] = self.words(added)
        return words


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é\u00a0é\u2003 \u2003x \u0085y \u3000z",
    "  two  spaces \n and\tother   gaps \n\n",
    "it's <|endoftext|> we'll 😀😀 漢字 \x00 \x1c \x1f.",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "so " * 5_000,
    TextGenerator(0).line(200_000),
]


def make_documents(spark, texts, source="site"):
    """Build a documents DataFrame from texts (assigned ids from 0) or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return make_dataframe(
        spark,
        "doc_id long, text string, source string",
        [(*row, source)[:3] for row in rows],
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(texts, end_id, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
