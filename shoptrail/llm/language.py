"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text parses into a few long phrases against a reference in the same language, and into many short
ones against any other. The phrase count times the bits per phrase estimates the cross-entropy, and
the language with the lowest estimate is predicted. Prediction is a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from shoptrail.llm import words
from shoptrail.llm.cross_parsing import PhraseParser, count_phrases
from shoptrail.llm.ragged import Ragged
from shoptrail.llm.sampling import prefilter_bottom_k
from shoptrail.llm.tasks import Columns, apply_text_udf
from shoptrail.operators.ranking import top_per_group

UNDETERMINED = "und"

PASSAGES_PER_LANGUAGE = 256
PASSAGE_CHARS = 128
MAX_LANGUAGES = 500

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)
)


@dataclass
class LanguageModel:
    """One reference text per language. The automata are built lazily in each process."""

    references: dict[str, bytes]

    @cached_property
    def _parsers(self) -> list[PhraseParser]:
        references = _normalize(Ragged.from_bytes(list(self.references.values())))
        return [PhraseParser(reference.tobytes()) for reference in references]

    def predict(self, texts: Ragged) -> Columns:
        if not self.references:
            return {"lang": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        texts = _normalize(texts)
        bits_per_phrase = [parser.bits_per_phrase for parser in self._parsers]
        bits = count_phrases(texts, self._parsers) * bits_per_phrase
        # Noise in phrase counts grows with sqrt(length), so normalize the margins by it.
        margins = (bits - bits.min(axis=1, keepdims=True)) / np.sqrt(
            texts.lengths[:, None] + 1
        )
        languages = np.array(list(self.references), object)
        return {
            "lang": languages[bits.argmin(axis=1)],
            "score": 1 / np.exp2(-margins).sum(axis=1),
        }


def fit_language_model(
    labelled_docs: DataFrame,
    passages: int = PASSAGES_PER_LANGUAGE,
    passage_chars: int = PASSAGE_CHARS,
) -> LanguageModel:
    """Fit each non-null ``lang`` on a bounded sample of its texts that contain a letter.

    Up to ``passages`` texts per language each contribute one passage of ``passage_chars``. The text
    hash determines both the sample and the passage offset, and duplicate texts count once.
    """
    text_hash = xxhash64("text")
    start = pmod(text_hash, greatest(length("text") - passage_chars + 1, lit(1))) + 1
    passage = col("text").substr(start.cast("int"), lit(passage_chars)).cast("binary")
    candidates = labelled_docs.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"), text_hash.alias("draw"), passage.alias("passage")
    )
    sampled = top_per_group(
        prefilter_bottom_k(candidates, "lang", passages),
        ["lang"],
        ["draw"],
        passages,
        "no",
    )
    rows = (
        sampled.groupBy("lang")
        .agg(collect_set("passage"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    return LanguageModel(
        {lang: b" ".join(sorted(samples)) for lang, samples in sorted(rows)}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, even those with null or duplicate ids.

    The score ranges from ``1 / n_languages`` to 1, increasing with the best language's margin. Ties
    go to the first language in sorted order. Texts that are null or contain no letters get ``und``
    with score 0, as do all texts if the model has no languages.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(LanguageModel(model.references))
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: model_bc.value.predict(texts),
        "lang string, score double",
    )
    has_letter = col("has_letter")
    return docs.select(
        "doc_id", prediction.alias("best"), _has_letter().alias("has_letter")
    ).select(
        "doc_id",
        when(has_letter, col("best.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_letter, col("best.score")).otherwise(0.0).alias("score"),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _normalize(texts: Ragged) -> Ragged:
    """Fold case and collapse each run of ASCII digits, punctuation and whitespace to one space."""
    cleaned = words.translate(words.fold_case(texts), _LETTERS_ONLY)
    is_letter = cleaned.values != _SPACE
    follows_letter = np.insert(is_letter, 0, False)
    follows_letter[cleaned.offsets] = False
    return cleaned.keep(is_letter | follows_letter[:-1])
