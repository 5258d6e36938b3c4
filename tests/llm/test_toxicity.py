"""Toxicity scores: accuracy on held-out documents and odd inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from casebook.llm.toxicity import document_toxicity, labelled_sample, score_toxicity, train
from casebook.tables import read_table


def made_up_examples(n, seed):
    """Texts made up for the test: neutral words, and harsh ones in a fifth of the texts."""
    pick = random.Random(seed)
    plain = ["river", "stone", "window", "garden", "music", "paper", "winter", "table", "story", "bridge"]
    harsh = ["vilefool", "badcreature", "nastything"]
    texts, toxic = [], []
    for i in range(n):
        words = [pick.choice(plain) + pick.choice(plain)[:3] for _ in range(pick.randrange(5, 90))]
        toxic.append(int(i % 5 == 0))
        for _ in range(3 * toxic[-1]):
            words[pick.randrange(len(words))] = pick.choice(harsh)
        texts.append(" ".join(words))
    return texts, toxic


def test_separates_made_up_texts():
    model = train(*made_up_examples(400, 1))
    texts, toxic = made_up_examples(200, 2)
    right = sum((model.score(t) >= .5) == bool(y) for t, y in zip(texts, toxic))
    assert right >= 190
    assert model.score("river stone " * 4000) < .5 < model.score("river stone " * 4000 + "vilefool, badcreature! " * 8)


def test_odd_rows(spark):
    model = train(*made_up_examples(300, 1))
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "You vilefool, badcreature: nastything!", 5), (2, "\n !", 5)],
                                 "doc_id long, text string, score int")
    got = [r.toxicity for r in score_toxicity(docs, model).collect()]
    assert got[0] == got[1] == got[3] < .5 < got[2]


def test_one_label_or_none(spark):
    assert train([], []).score("anything") < .01
    assert train(["a b"] * 9, [1] * 9).score("a b") < .01
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert labelled_sample(docs, labels) == ([], [])


def test_held_out_accuracy(spark, sf01):
    scored = document_toxicity(spark, sf01)
    marked = scored.join(read_table(spark, sf01, "labels"), "doc_id").filter("held_out")
    toxic, found, clean, wrong = marked.agg(
        F.sum("toxic"), F.sum(F.col("toxic") * F.col("predicted")),
        F.sum(1 - F.col("toxic")), F.sum((1 - F.col("toxic")) * F.col("predicted"))).first()
    assert found / toxic > .8 and wrong / clean < .02
