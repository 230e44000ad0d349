"""Plain Python versions of what the text operators define, for small rows."""

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(seed, count, vocabulary=400):
    """Invented words, drawn at random."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}x" for _ in range(count))


def documents(spark, texts, lang="en"):
    """A table of documents with the given (doc_id, text) rows."""
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in texts], DOCS)


def keyed(spark, texts):
    return spark.createDataFrame(list(texts), "id long, text string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)
