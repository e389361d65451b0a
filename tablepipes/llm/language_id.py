"""Language identification by unigram pieces, summed over all segmentations.

For each language every piece of a fixed public vocabulary has a probability.
A word's probability is the sum over all ways to write it as pieces, found by
a forward pass; a text's is the product over its words.  The piece
probabilities are learned by expectation-maximisation over the same
segmentations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablepipes.llm.batches import in_slices, to_batch
from tablepipes.llm.characters import SubstringHashes, codes_of, folded, words_of
from tablepipes.llm.token_ids import tokenizer_path
from tablepipes.tables import read_table

#: Documents learned from, about, for each language.  A hash of their id chooses them.
LEARNED_DOCUMENTS = 400
ROUNDS = 4
#: Longest piece of the vocabulary in characters, with the space before a word.
LONGEST = 16
#: Longer words are scored in stretches of this length, so that no probability becomes too small.
STRETCH = 40
#: Probability of a character that the vocabulary or the learned texts lack.
RARE = 1e-7
UNKNOWN = "und"

PREDICTED = pa.schema([("id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


def vocabulary_pieces(model_file: str) -> np.ndarray:
    """Sorted hashes of a sentencepiece vocabulary's pieces: lower case, a space where a word begins."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).replace("▁", " ").lower() for i in range(model.get_piece_size())}
    pieces = [codes_of(p) for p in pieces if len(p) <= LONGEST and f"a{p.removeprefix(' ')}".isalnum()]
    ends = np.cumsum([len(p) for p in pieces])
    return np.unique(SubstringHashes(np.concatenate(pieces)).of(np.concatenate([[0], ends[:-1]]), ends))


class Words:
    """The distinct words of some folded texts and the pieces they can be cut into."""

    def __init__(self, texts: list[np.ndarray], pieces: np.ndarray):
        codes = np.concatenate(texts)
        begins, ends = words_of(codes)
        begins = begins - 1  # a word's first piece holds the space before it
        parts = -(-(ends - begins) // STRETCH)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begins, ends = np.repeat(begins, parts) + nth * STRETCH, np.repeat(ends, parts)
        ends = np.minimum(ends, begins + STRETCH)
        self.text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[begins]
        self.hashes, self.pieces = SubstringHashes(codes), pieces
        _, first, word = np.unique(self.hashes.of(begins, ends), return_index=True, return_inverse=True)
        # The longest words come first, so that the words that reach a position are the first ones.
        order = np.argsort(begins[first] - ends[first], kind="stable")
        self.word = np.argsort(order)[word]
        self.begins, self.lengths = begins[first][order], (ends - begins)[first][order]

    def steps(self) -> Iterator[tuple[int, int, list[np.ndarray]]]:
        """Position by position: how many words reach it, and for each width the piece that ends there.

        A width without a piece has the number after the last piece; for
        single characters it is the one after that.
        """
        for at in range(1, int(self.lengths.max(initial=0)) + 1):
            reach = int(np.searchsorted(-self.lengths, -at, "right"))
            ends = self.begins[:reach] + at
            found = []
            for width in range(1, min(at, LONGEST) + 1):
                hashes = self.hashes.of(ends - width, ends)
                place = np.minimum(np.searchsorted(self.pieces, hashes), len(self.pieces) - 1)
                found.append(np.where(self.pieces[place] == hashes, place, len(self.pieces) + (width == 1)))
            yield at, reach, found


def forward(words: Words, chances: np.ndarray) -> np.ndarray:
    """Log probability of each distinct word in each language, over all segmentations."""
    sums = np.ones((len(words.lengths), chances.shape[1]))
    last = [sums]
    for _, reach, found in words.steps():
        total = sum(before[:reach] * chances[piece] for before, piece in zip(reversed(last), found))
        sums[:reach] = total
        last = [*last[-LONGEST + 1:], total]
    return np.log(sums)


def learn_pieces(texts: list[np.ndarray], pieces: np.ndarray) -> np.ndarray:
    """Probability of each piece in one language, then those of a missing piece (0) and an unknown character."""
    words = Words(texts, pieces)
    times = np.bincount(words.word, minlength=len(words.lengths))
    steps = list(words.steps())
    chances = np.concatenate([np.full(len(pieces), 1 / len(pieces)), [0, RARE]])
    for _ in range(ROUNDS):
        ahead = [np.ones(len(words.lengths))]
        for at, reach, found in steps:
            ahead.append(sum(ahead[at - 1 - k][:reach] * chances[piece] for k, piece in enumerate(found)))
        behind = [np.zeros(len(step)) for step in ahead]
        expected = np.zeros(len(chances))
        for at, reach, found in reversed(steps):
            ending = words.lengths[:reach] == at
            behind[at][ending] = times[:reach][ending] / ahead[at][ending]
            for k, piece in enumerate(found):
                share = chances[piece] * behind[at]
                behind[at - 1 - k][:reach] += share
                expected += np.bincount(piece, share * ahead[at - 1 - k][:reach], minlength=len(chances))
        known = expected[:-2] + 1e-3
        chances = np.concatenate([known / known.sum(), [0, RARE]])
    return chances


def learn_languages(labelled: DataFrame, pieces: np.ndarray, documents: int = LEARNED_DOCUMENTS,
                    id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` and their piece probabilities, from about ``documents`` texts of each."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {lang: n for lang, n in rows.groupBy(lang_col).count().collect()}
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    chosen = reduce(lambda a, b: a | b, [(F.col(lang_col) == lang) & (draw < documents / n)
                                         for lang, n in counts.items()], F.lit(False))
    texts: dict[str, list[str]] = {}
    for lang, text in sorted(tuple(row) for row in rows.where(chosen).select(lang_col, text_col).collect()):
        texts.setdefault(lang, []).append(text)
    languages = sorted(texts)
    learned = [learn_pieces([folded(text)[0] for text in texts[lang]], pieces) for lang in languages]
    return languages, np.stack(learned, axis=1) if learned else np.zeros((len(pieces) + 2, 0))


def predict_languages(docs: DataFrame, languages: list[str], chances: np.ndarray, pieces: np.ndarray,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the language's share of the probability.

    Null texts, texts without a letter, and all texts if no language was
    learned are ``und`` with score 0.  Only the text decides; other columns
    are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, chances, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, chances, pieces = model.value
        for ids, texts in in_slices(batches, 1000):
            readable = [i for i, text in enumerate(texts) if names and text and any(map(str.isalpha, text))]
            found = [(i, UNKNOWN, 0.0) for i in ids]
            if readable:
                words = Words([folded(texts[i])[0] for i in readable], pieces)
                of_words = forward(words, chances)[words.word]
                logs = np.stack([np.bincount(words.text, column, len(readable)) for column in of_words.T], axis=1)
                shares = np.exp(logs - logs.max(axis=1, keepdims=True))
                shares /= shares.sum(axis=1, keepdims=True)
                for i, best, share in zip(readable, shares.argmax(axis=1), shares.max(axis=1)):
                    found[i] = (ids[i], names[best], float(share))
            yield to_batch(found, PREDICTED)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    pieces = vocabulary_pieces(tokenizer_path("piece_bpe_32k.model"))
    languages, chances = learn_languages(docs.where(~held_out), pieces)
    return predict_languages(docs, languages, chances, pieces) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
