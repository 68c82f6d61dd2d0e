"""Language identification by compression.

Each language has a zstandard dictionary of raw text.  A text is compressed
with every dictionary, and the language whose dictionary makes it smallest is
its language.  When the best two sizes are close, the text is compressed again
at the strongest level, which finds shorter matches; a text whose sizes are
still close is marked as not confident.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millistat.llm.batches import record_batch, text_slices, texts
from millistat.llm.sampling import bounded_sample

UNDETERMINED = "und"

#: Bytes of text compressed at once, so that a long text's own repetitions do not outweigh the dictionaries.
CHUNK_BYTES = 2000
FAST_LEVEL, STRONG_LEVEL = 5, 19

#: Maps upper-case letters to lower case, and every other ASCII character that is no letter to a space.
LETTERS = bytes(c if c >= 128 else c | 32 if chr(c).isalpha() else 32 for c in range(256))


def letters(text: str) -> bytes:
    """The text in lower case with single spaces in place of everything in ASCII that is no letter."""
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def narrow(sizes: list[int]) -> bool:
    """Whether the two smallest sizes are within four bytes or two percent of each other."""
    best, *others = sorted(sizes)
    return bool(others) and others[0] - best < max(4, 0.02 * best)


class LanguageModel:
    """Dictionaries by language, the most frequent language first, so that it wins a tie."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = list(dictionaries)
        self.compressors = {level: [self._compressor(d, level) for d in dictionaries.values()]
                            for level in (FAST_LEVEL, STRONG_LEVEL)}

    @staticmethod
    def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False, write_dict_id=False)

    def sizes(self, text: bytes, level: int) -> list[int]:
        chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
        return [sum(len(c.compress(chunk)) for chunk in chunks) for c in self.compressors[level]]

    def predict(self, text: str) -> tuple[str, float, bool]:
        """``(language, score, confident)``; the score falls with the number of languages that compress alike."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        content = letters(text)
        sizes = self.sizes(content, FAST_LEVEL)
        if narrow(sizes):
            sizes = self.sizes(content, STRONG_LEVEL)
        best = min(sizes)
        score = 1 / sum(math.exp2(max(best - s, -1000)) for s in sizes)
        return self.languages[sizes.index(best)], score, not narrow(sizes)


@functools.lru_cache(maxsize=2)
def _model(dictionaries: tuple[tuple[str, bytes], ...]) -> LanguageModel:
    return LanguageModel(dict(dictionaries))


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       docs_per_language: int = 400, bytes_per_doc: int = 400) -> tuple[tuple[str, bytes], ...]:
    """A dictionary for each language of ``labelled``, the language with most documents first.

    The dictionaries hold a piece of about ``docs_per_language`` documents of
    each language, from a place that a hash of the id chooses, so that openings
    which many documents share do not fill them.  Rows with a null language are
    left out.
    """
    rows = labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"),
                           labelled[lang_col].alias("lang")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    parts: dict[str, list[bytes]] = {lang: [] for lang in sorted(sizes, key=lambda x: (-sizes[x], x))}
    sample = bounded_sample(rows, "id", docs_per_language, by="lang")
    places = F.greatest(F.length("text") - bytes_per_doc, F.lit(0)) + 1
    piece = F.substring(F.col("text"), F.pmod(F.xxhash64(F.lit("piece"), "id"), places).cast("int") + 1, F.lit(bytes_per_doc))
    for r in sample.select("id", "lang", piece.alias("text")).orderBy("id").collect():
        parts[r["lang"]].append(letters(r["text"] or "")[:bytes_per_doc])
    return tuple((lang, b" ".join(texts)) for lang, texts in parts.items() if sum(map(len, texts)) >= 8)


def identify_languages(docs: DataFrame, dictionaries: tuple[tuple[str, bytes], ...], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, confident)`` for every row, from its whole text.

    ``lang_pred`` is ``und`` where the text is null or has no letter, or no
    language was learned.  A text that says nothing about its language gets the
    most frequent one and is not ``confident``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                        ("confident", pa.bool_())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(dictionaries)
        for part in text_slices(batches):
            if part.num_rows:
                yield record_batch(schema, part.column(0), *zip(*map(model.predict, texts(part.column(1)))))

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")) \
        .mapInArrow(predict, "doc_id long, lang_pred string, score double, confident boolean")
