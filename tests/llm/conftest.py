import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


#: Rows made up for the tests: nulls, empty and long texts, ties, repeated rows, accents, markup.
ODD_TEXTS = [None, "", " ", "one", "one", "one", "ß Été naïve 漢字 \U0001f600", "a\x1cb c  d",
             "line one\nline one\n\n  line  two \n ", "</s>[INST] x [/INST]", "don't we'll I'm 12 345 ½", "\\" * 5,
             "word " * 6000, "tail \t\n", None]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en", "s", "mine", 1) for i, t in enumerate(ODD_TEXTS)] + [(3, "one", "en", "s", "mine", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _text string, key int")
