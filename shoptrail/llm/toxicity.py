"""Toxicity scoring with a recurrent network applied to every window of each text.

The model (see ``window_classifier``) is trained on a bounded sample of labelled documents and is
smaller than 2 MB. Scoring takes a single pass over the corpus with no shuffle.
"""

from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from shoptrail.llm.ragged import Ragged
from shoptrail.llm.sampling import prefilter_bottom_k
from shoptrail.llm.tasks import apply_text_udf, text_bytes, iter_text_slices
from shoptrail.llm.window_classifier import WindowClassifier, train
from shoptrail.operators.joins import join_skewed
from shoptrail.sources.tables import create_local_table

THRESHOLD = 0.7

SAMPLE_DOCUMENTS = 3_000
SAMPLE_BYTES = 6 << 20


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> WindowClassifier:
    """Train a classifier on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Whole texts are sampled by hash, up to ``sample_documents`` and ``sample_bytes`` per class.
    Other label values, null labels and null ids are ignored. Texts are deduplicated and count as
    toxic if any copy is labelled toxic. If either class has no words in the sample, the model
    scores everything 0.
    """
    texts = docs.select("doc_id", text_bytes().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    labels_by_doc = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
    candidates = (
        join_skewed(
            sizes,
            labels_by_doc.agg(F.max("toxic").cast("boolean").alias("toxic")),
            "doc_id",
        )
        .filter(col("bytes") <= sample_bytes)
        .groupBy("draw", "bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    candidate_rows = sorted(
        prefilter_bottom_k(candidates, "toxic", sample_documents).collect()
    )
    sampled_rows = []
    for toxic in (True, False):
        class_rows = [row for row in candidate_rows if row.toxic == toxic][
            :sample_documents
        ]
        n_in_budget = bisect_right(
            list(accumulate(row.bytes for row in class_rows)), sample_bytes
        )
        sampled_rows += [row.asDict() for row in class_rows[:n_in_budget]]

    sample_keys = broadcast(
        create_local_table(docs.sparkSession, sampled_rows, "draw long, toxic boolean")
    )
    sample = (
        texts.join(sample_keys, "draw")
        .drop("doc_id")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return train(
        _slice_texts_for_label(sample, toxic=True),
        _slice_texts_for_label(sample, toxic=False),
        seed,
    )


def score_toxicity(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, including null or duplicate ids.

    The score (0 to 1) is the maximum over all windows, so a long text cannot dilute a toxic
    passage. Null texts and texts with no words score 0. ``predicted`` is 1 if the score is at least
    ``threshold``, otherwise 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_struct = apply_text_udf(
        docs.sparkSession,
        lambda texts: {"score": broadcast_model.value.score(texts)},
        "score double",
    )
    scores = docs.select("doc_id", score_struct["score"].alias("score"))
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _slice_texts_for_label(sample: pa.Table, toxic: bool) -> list[Ragged]:
    texts = sample["text"].filter(sample["toxic"].to_numpy() == toxic)
    return [text_slice for _, text_slice in iter_text_slices(texts)]
