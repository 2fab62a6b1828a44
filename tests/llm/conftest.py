import os

import pytest
from tokenizers import Tokenizer

from tidepool.llm import tokens

LONG = " ".join(f"wort{i % 997} und{i % 13}" for i in range(9000))
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"

# Texts made up for the tests; the personal data in them is invented.
TEXTS = [
    (1, "First line of a page\nshared footer line\n  tail"),
    (2, "Another page\nSHARED footer line \nshared footer line\ntail"),
    (3, None), (4, ""), (5, " \n\t\n"), (6, "."),
    (7, LONG), (8, LONG), (9, LONG + " end"),
    (10, f"Intro words here. {PASSAGE.upper()} and more"),
    (11, "write to a.b+c@mail-1.example.com. or x@y.zz_d@e.ff, from 10.0.0.255 or 300.1.1.1, é+1 (650) 555-0100"),
    (12, "cards 4111 1111 1111 1111 and 4111 1111 1111 1112; GB82 WEST 1234 5698 7654 32"),
    (13, 'the token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"'),
    (14, "a<|endoftext|>b \x01 I'll <|ENDOFTEXT|> ΣΑΣ é ́ 3.5　x"),
    (15, "### $$$ *** " * 30), (16, "word " * 60),
    (None, "a text without an id\nshared footer line"),
]


@pytest.fixture(scope="session")
def documents(spark):
    """The texts above, with a repeated row and columns named like those the operators add."""
    rows = [(i, t, "kept?", 7) for i, t in TEXTS] + [(1, TEXTS[0][1], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
