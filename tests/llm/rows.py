"""Small made-up documents with the odd rows that every operator has to take."""

import random

WORDS = "the of and wind river stone light house green seven tall quiet under over from".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of n words; equal seeds give equal texts."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) * (r.random() < .5) for _ in range(n))


def odd_documents(spark, texts=()):
    """Null and empty texts, a null id, repeated rows, a very long text and a column whose
    name clashes with results; then ``texts`` with ids from 100."""
    rows = [(1, None, "en"), (2, "", None), (None, prose(1, 30), "en"), (4, prose(2, 30), "en"),
            (4, prose(2, 30), "en"), (5, " \n\t ", "en"), (6, prose(3, 40_000), "en"),
            (7, "Ünï 日本 ÀB'c don't", "de"), (8, "x" * 30_000, None)]
    rows += [(100 + i, t, "en") for i, t in enumerate(texts)]
    return spark.createDataFrame([(*r, "extra", 1) for r in rows],
                                 "doc_id long, text string, lang string, shard string, score int")


def empty_documents(spark):
    return odd_documents(spark).where("false")
