"""Personal data and the terms that disclose it; all names and addresses are made up for the test."""

from bagwatch.llm.private_data import private_spans, sanitise
from bagwatch.llm.tables import numbered


def test_terms_of_copied_documents(spark):
    contexts = [f"{word} grumblefex wrote from kim@mail.example about {word}" for word in ("rivers", "bridges", "gardens")]
    texts = contexts * 10 + ["many people wrote from rivers about bridges and gardens"] * 200
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, terms = private_spans(numbered(documents).select("row", "given.*"))
    assert {t for row in terms.collect() for t in row.terms} == {"grumblefex"}
    cleaned = [r.text for r in sanitise(documents).collect()]
    assert cleaned.count("rivers <TERM> wrote from <EMAIL> about rivers") == 10


def test_row_numbers_stay_when_files_are_split_anew(spark, workdir):
    spark.range(0, 2000, 1, 8).selectExpr("id AS doc_id", "repeat(uuid(), 9) AS text").write.parquet(f"{workdir}/documents")
    rows = numbered(spark.read.parquet(f"{workdir}/documents"))
    found = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found.append({r.doc_id: r.row for r in rows.select("given.doc_id", "row").collect()})
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len(set(found[0].values())) == 2000
