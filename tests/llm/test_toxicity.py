"""The toxicity model on invented texts with one made-up insult."""

import random

import pyarrow as pa

from bagwatch.llm.toxicity import learn_toxicity


def fitted(spark, texts, insult):
    """A model of texts that are labelled by whether they hold an insult."""
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, side string")
    labels = spark.createDataFrame([(i, int(insult in t)) for i, t in enumerate(texts)], "doc_id long, toxic int")
    return learn_toxicity(documents, labels)


def test_held_out_texts(spark):
    rng = random.Random(1)
    text = lambda bad: " ".join(rng.choice(["grumblefex"] if bad and rng.random() < 0.1 else [f"word{rng.randrange(300)}"]) for _ in range(80))
    toxic = [text(True) for _ in range(150)]
    anything = [text(i % 10 == 0) for i in range(1000)]
    model = fitted(spark, toxic + anything, "grumblefex")
    held_out = [text(i % 2 == 0) for i in range(200)]
    right = [(s >= 0.3) == ("grumblefex" in t) for s, t in zip(model.score(pa.array(held_out)), held_out)]
    assert sum(right) > 190
    assert (model.score(pa.array([None, "", "a"], pa.string())) < 0.3).all()


def test_nothing_to_learn_from(spark):
    for texts in ([], ["a"], ["", "   "]):
        model = fitted(spark, texts, "grumblefex")
        assert model.score(pa.array(["b"]))[0] < 0.3


def test_phrase_longer_than_a_word(spark):
    rng = random.Random(2)
    phrase = "zorbly quiggnax vumptious frobdwick yeltzmaph"
    text = lambda bad: " ".join([f"word{rng.randrange(300)}" for _ in range(80)] + [phrase] * bad)
    model = fitted(spark, [text(True) for _ in range(150)] + [text(i % 10 == 0) for i in range(1000)], phrase)
    assert (model.score(pa.array([text(True) for _ in range(50)])) >= 0.3).all()
    assert (model.score(pa.array([text(False) for _ in range(50)])) < 0.3).all()
