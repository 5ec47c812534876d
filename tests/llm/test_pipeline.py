"""Pipeline stages on rows that share an id or have none, with columns named like their own, and the whole run."""

from collections import Counter

from pyspark.sql import functions as F

from bagwatch.llm.mixing import mix_sources
from corpus_pipeline import STAGES, drop_near_duplicates, mix, run

SCHEMA = "doc_id long, text string, source string"


def test_near_duplicates_without_ids_of_their_own(spark):
    a, b, c = (" ".join(f"{word}{i}" for i in range(30)) for word in "abc")
    rows = [(7, a, "x"), (7, a, "x"), (7, b, "x"), (None, c, "x"), (None, c, "x"), (9, b, "x"), (3, a, "x"), (None, None, "x"), (8, "", "x")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(3, a, "x"), (7, b, "x"), (None, c, "x"), (None, None, "x"), (8, "", "x")])


def test_mix_without_ids_of_their_own(spark):
    rows = [(None if i % 5 == 0 else i // 3, f"text {i}", "xyz"[i % 3]) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = {(r.doc_id, r.source): r.copies for r in mix_sources(docs).collect()}
    mixed = Counter(r.text for r in mix(spark, docs, "").collect())
    assert mixed == Counter({text: copies[doc_id, source] for doc_id, text, source in rows if copies[doc_id, source]})


def test_whole_run_with_clashing_columns(spark, workdir):
    """Made-up texts, some with an insult, in a table whose extra columns are named like those of the stages."""
    texts = [" ".join([f"w{i * j % 997}" for j in range(1, 60)] + ["grumblefex"] * (i % 10 == 0)) for i in range(300)] + [None, ""]
    names = ["row", "score", "terms", "given", "copies", "hash", "place", "threshold", "path", "held"]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names))
    docs.write.parquet(f"{workdir}/documents.parquet")
    docs.selectExpr("doc_id", "cast(coalesce(text like '%grumblefex', false) as int) AS toxic").write.parquet(f"{workdir}/labels.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        found = stage(spark, docs, workdir)
        found.write.parquet(f"{workdir}/{name}")
        docs = spark.read.schema(found.schema).parquet(f"{workdir}/{name}")
        rows = docs.collect()
        assert docs.columns == found.columns and len(rows) > 200
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)
        assert not any(r.text and "grumblefex" in r.text for r in rows)
    packed = run(spark, workdir)
    assert {r.doc_id for r in packed.collect()} <= {r.doc_id for r in docs.collect()} | set(range(302)) and packed.count() > 200


def test_no_documents(spark, workdir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    assert run(spark, workdir).count() == 0
