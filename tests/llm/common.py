"""Small made-up corpora for the tests."""

import random
import re

from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("n_chars", T.LongType()), T.StructField("spans", T.StringType())])
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x7f" else c for c in text or ""))


def prose(seed, n, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n))


def documents(spark, texts):
    """Rows (doc_id, text); the column `spans` clashes with names inside the operators."""
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), "x") for i, t in texts], DOCUMENTS)


ODD = [(None, "no id at all"), (900, None), (901, ""), (902, " \n\t "), (903, "Éa"), (904, "same row"), (904, "same row"),
       (905, "word " * 3000)]
