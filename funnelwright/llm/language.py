"""Language identification by cross-parsing entropy (Ziv and Merhav, "A measure of relative entropy", 1993).

Each text is parsed against a sample of every language. Encoding one phrase costs log2(sample length) bits, so the
phrase count times that cost, per byte, estimates the cross entropy. The language with the lowest estimate is predicted.
"""

import pickle
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.cross_parsing import Lanes, Parser, normalize_texts
from funnelwright.llm.frames import get_shuffle_partitions, unwrap_rows, wrap_rows
from funnelwright.llm.samples import sample_texts
from funnelwright.llm.words import iter_chunk_slices
from funnelwright.sources.workspace import releasing

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Up to 2048 characters, plus up to 64 more to finish the last word.
_PASSAGE = r"(?s).{1,2048}+\S{0,64}+"


@dataclass(frozen=True)
class LanguageModel:
    """The parser and per-phrase cost in bits for each language, sorted by language."""

    languages: tuple[str, ...] = ()
    parsers: tuple[Parser, ...] = ()
    phrase_bits: tuple[float, ...] = ()

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, _LETTER)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            lanes = Lanes.of(texts.filter(has_letter))
            phrase_counts = np.array([parser.phrases(lanes) for parser in self.parsers])
            bits = phrase_counts * np.array(self.phrase_bits)[:, None]
            posterior = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            fit = np.minimum(1, lanes.lengths / phrase_counts.min(axis=0) - 1)
            labels[has_letter], scores[has_letter] = (
                np.array(self.languages, object)[bits.argmin(axis=0)],
                posterior * fit,
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


@releasing
def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 4096,
    model_bytes: int = 1 << 19,
) -> LanguageModel:
    """Build each language's automaton, one per task, from a bounded sample of complete labelled texts.

    The sample has at most ``sample_rows`` distinct texts totalling at most ``model_bytes``, which bounds the size of
    the broadcast model. Texts are sampled by hash, and a label's unused quota is redistributed to the other labels.
    A text larger than an eighth of ``model_bytes`` is unlikely to be sampled whole, so it is split into passages
    first, which also allows training on a corpus of books. Rows with no language or no letters are ignored, and texts
    are deduplicated. If no training text remains, as with an empty table, the model has no languages.
    """
    text = F.col(text_col)
    passages = F.when(
        F.octet_length(text) > model_bytes / 8,
        F.regexp_extract_all(text, F.lit(_PASSAGE), 0),
    )
    exploded_text = F.explode_outer(F.coalesce(passages, F.array(text))).alias("text")
    candidates = docs.select(F.col(lang_col).alias("label"), exploded_text).filter(
        F.col("text").rlike(_LETTER)
    )
    sample = sample_texts(candidates, sample_rows, F.octet_length("text"), model_bytes)

    def build_parser(group: pa.Table) -> pa.Table:
        joined = b"".join(
            normalize_texts(group.sort_by("draw")["text"].combine_chunks())
        )
        tables = pickle.dumps(astuple(Parser.of(joined)))
        return pa.table(
            {
                "lang": group["label"][:1],
                "tables": [tables],
                "bits": [np.log2(len(joined) + 1)],
            }
        )

    by_language = sample.repartition(get_shuffle_partitions(docs), "label").groupBy(
        "label"
    )
    rows = by_language.applyInArrow(
        build_parser, "lang string, tables binary, bits double"
    ).collect()
    return LanguageModel(
        *zip(
            *(
                (lang, Parser(*pickle.loads(tables)), bits)
                for lang, tables, bits in sorted(rows)
            )
        )
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, both computed from the full text only.

    The score is the posterior probability of the predicted language. It is reduced when phrases average under two
    bytes, as happens for a script missing from the training samples. Ties go to the language that sorts first. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. All rows
    are preserved, including duplicates, and no shuffle is needed. Empty input gives empty output. Existing columns
    with the output names are overwritten.
    """
    # Workers cache a broadcast variable across tasks, so each worker builds the automaton tables only once.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(texts[chunk])
                for chunk in iter_chunk_slices(texts)
            ]
        )

    predictions = wrap_rows(docs, verdict=predict(text_col))
    return unwrap_rows(
        predictions, lang_pred=F.col("verdict.lang_pred"), score=F.col("verdict.score")
    )
