"""Made-up documents for the tests of the text operations, odd rows included."""

SCHEMA = "doc_id long, text string, keep_id string, SHARD string"


def documents(spark, texts, schema=SCHEMA):
    """Documents numbered from 0; two extra columns clash with names that operators add."""
    return spark.createDataFrame([(i, t, "extra", "extra") for i, t in enumerate(texts)], schema)


def words(seed: int, n: int) -> str:
    """A reproducible text of ``n`` words, each seed's words unlike another's."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 9973}" for i in range(n))
