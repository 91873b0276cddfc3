"""Toxicity scores of whole texts, by a small recurrent network.

The network (see ``recurrent``) is trained on the driver with a bounded sample
of labelled texts, and then scores every overlapping window of every text in
the tasks. Its parameters take about 1 MB.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.memory import give_back
from tabulon.llm.recurrent import Classifier

#: Training texts at most, toxic and clean ones.
TOXIC_TEXTS, CLEAN_TEXTS = 1200, 2400
#: A text is toxic from this score on.
THRESHOLD = 0.5


def held_out(key: Column) -> Column:
    """Whether a document is kept from training, to measure what is learnt: one in five, by its key."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Classifier:
    """A classifier fitted to labelled documents that are not held out.

    It learns from ``TOXIC_TEXTS`` and ``CLEAN_TEXTS`` of them at most, drawn
    by a hash of the key. Documents without a text, key or label don't count.
    Without both kinds the classifier is untrained and finds nothing toxic.
    """
    marks = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(F.col(key)))
    order = [F.xxhash64(key, F.lit("sample")), F.col(key)]
    kinds = [marks.where(F.col(label) == kind).select(key, F.col(label).alias("_label")).dropDuplicates([key]).orderBy(*order).limit(most) for kind, most in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS))]
    drawn = F.broadcast(kinds[0].unionByName(kinds[1]))
    sample = docs.select(key, F.col(text).alias("_text")).where("_text is not null").join(drawn, key)
    rows = sample.dropDuplicates([key]).select(key, "_text", "_label").collect()
    rows.sort(key=lambda row: row[0])
    model = Classifier()
    if len({row["_label"] for row in rows}) < 2:
        model.p["out"][:], model.p["bias"][:] = 0, -5
        return model
    return model.fit([row["_text"] for row in rows], [row["_label"] for row in rows])


def toxicity(docs: DataFrame, model: Classifier, text: Column) -> Column:
    """The score of a text, from 0 to 1; null and empty texts score as no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.predict(batch.tolist()), dtype=float)
        give_back()

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``held_out``, ``score`` and ``predicted``, 1 if it is toxic, else 0."""
    score = toxicity(docs, train(docs, labels, key, text), F.col(text))
    return docs.select(key, held_out(F.col(key)).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the toxic ones, all its columns unchanged."""
    return docs.where(toxicity(docs, train(docs, labels, key, text), F.col(text)) < THRESHOLD)
