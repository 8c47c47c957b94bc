"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which the forward algorithm computes without listing
them. A text's score is the product over its words, and the language with the
highest posterior wins. Piece probabilities are fitted by expectation
maximisation on a bounded number of labelled documents per language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerlight.session import checkpoint_dir, ship_package

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_PIECE = 8
# Longer runs of letters are scored in parts of this size, which keeps
# probabilities within floating-point range.
PART = 32
# Word scores kept by a task before it starts over.
KEPT_WORDS = 500_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
START = "▁"


def read_pieces(path: str) -> list[str]:
    """Lower-cased letter pieces of a sentencepiece vocabulary; U+2581 marks a word's start."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    pieces = {vocabulary.id_to_piece(i).lower() for i in range(vocabulary.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE and re.fullmatch(f"{START}?[^\\W\\d_]*", p) and p)


def _codes(characters: np.ndarray) -> Iterator[np.ndarray]:
    """Hash codes of all substrings of each row, for lengths 1 to LONGEST_PIECE."""
    codes = np.zeros_like(characters)
    for length in range(1, min(LONGEST_PIECE, characters.shape[1]) + 1):
        width = characters.shape[1] - length + 1
        codes = codes[:, :width] * FACTOR + characters[:, length - 1 :]
        yield codes


def _matrix(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one word a row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


class PieceModel:
    """Piece probabilities by language, ``weights[piece, language]``; the last row is for unknown characters."""

    def __init__(self, languages: list[str], pieces: list[str]):
        self.languages = languages
        by_length: dict[int, list[str]] = {}
        for p in pieces:
            by_length.setdefault(len(p), []).append(p)
        self.known = {}
        at = 0
        for length, same in by_length.items():
            codes = np.sort([list(_codes(_matrix([p])))[-1][0, 0] for p in same])
            self.known[length] = codes, at
            at += len(codes)
        self.weights = np.full((at + 1, len(languages)), 1.0 / (at + 1))

    def _arcs(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """For each span (start, stop), the piece each word has there; -2 for none."""
        arcs = {}
        for length, codes in enumerate(_codes(_matrix(words)), 1):
            known, first = self.known.get(length, (np.empty(0, np.uint64), 0))
            at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            found = known[at] == codes if len(known) else np.zeros(codes.shape, bool)
            piece = np.where(found, at + first, -1 if length == 1 else -2)  # any character may stand alone
            for start in range(codes.shape[1]):
                if (piece[:, start] > -2).any():
                    arcs[start, start + length] = piece[:, start]
        return arcs

    def _emit(self, piece: np.ndarray) -> np.ndarray:
        return self.weights[piece] * (piece > -2)[:, None]

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probabilities of equally long words, [word, language]."""
        return np.log(self._forward(len(words), len(words[0]), self._arcs(words))[-1])

    def _forward(self, n: int, length: int, arcs: dict) -> list[np.ndarray]:
        sums = [np.zeros((n, len(self.languages))) for _ in range(length + 1)]
        sums[0] += 1.0
        for (start, stop), piece in sorted(arcs.items()):
            sums[stop] += sums[start] * self._emit(piece)
        return sums

    def fit(self, counts: dict[str, np.ndarray], rounds: int = 4, prior: float = 0.05) -> None:
        """Expectation maximisation on words with their counts in each language."""
        groups = [(words, self._arcs(words), np.array([counts[w] for w in words], float)) for words in by_length(counts)]
        for _ in range(rounds):
            expected = np.full_like(self.weights, prior)
            for words, arcs, n in groups:
                length = len(words[0])
                ahead = self._forward(len(words), length, arcs)
                behind = [np.zeros_like(ahead[0]) for _ in range(length + 1)]
                behind[length] += n / ahead[length]
                for (start, stop), piece in sorted(arcs.items(), reverse=True):
                    share = self._emit(piece) * behind[stop]
                    behind[start] += share
                    rows = piece % len(self.weights)
                    for k in range(len(self.languages)):
                        expected[:, k] += np.bincount(rows, share[:, k] * ahead[start][:, k], len(expected))
            self.weights = expected / expected.sum(axis=0)


def by_length(words) -> Iterator[list[str]]:
    groups: dict[int, list[str]] = {}
    for w in words:
        groups.setdefault(len(w), []).append(w)
    yield from groups.values()


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters with a start mark, long ones in parts."""
    words = LETTERS.findall((text or "").lower())
    if max(map(len, words), default=0) <= PART:
        return words
    return [w[k : k + PART] for w in words for k in range(0, len(w), PART)]


def fit(labelled: DataFrame, vocabulary: str, sample: int = 400) -> PieceModel:
    """Fit on at most ``sample`` documents per language of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Documents are taken in the order of a hash of their id and language.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = known.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(64)).alias("part"))
    # First within parts of a language, so that no task ranks the ids of a whole language.
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id", "lang"), "doc_id")
        chosen = chosen.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= sample)
    # At most `sample` ids for each language, so the texts need no shuffle.
    ids = F.broadcast(chosen.select("doc_id", "lang"))
    texts = known.join(ids, ["doc_id", "lang"], "left_semi").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                seen.update((lang, w) for w in words_of(text.as_py()))
            langs, words = ([k[i] for k in seen] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(list(seen.values()), pa.int64())],
                ["lang", "word", "n"],
            )

    counted = texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    place = {lang: k for k, lang in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    for lang, word, n in zip(*(table[c].to_pylist() for c in ("lang", "word", "n")), strict=True):
        counts.setdefault(START + word, np.zeros(len(languages)))[place[lang]] += n
    model = PieceModel(languages, read_pieces(vocabulary))
    if counts:
        model.fit(counts)
    return model


class _WordScores(dict):
    """Scores of words already seen, [language] each."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def text(self, words: list[str]) -> np.ndarray:
        return np.sum(list(map(self.__getitem__, words)), axis=0)

    def learn(self, words: set[str]) -> None:
        if len(self) > KEPT_WORDS:
            self.clear()
        for same in by_length(START + w for w in words if w not in self):
            self.update(zip((w[1:] for w in same), self.model.forward(same), strict=True))


def predict(docs: DataFrame, model: PieceModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``lang_pred`` and ``score``, the posterior of that language, for every row of ``docs``.

    They follow the columns named in ``keep``.

    Texts that are null or hold no letter are ``und`` with score 0, as is
    everything if no language was learned. Only ``text`` decides.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordScores(shared.value)
        languages = shared.value.languages
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                texts = [words_of(t.as_py()) for t in part.column("text")]
                known.learn(set().union(*texts))
                found = []
                for words in texts:
                    if not words or not languages:
                        found.append((UNKNOWN, 0.0))
                        continue
                    scores = known.text(words)
                    best = int(scores.argmax())
                    found.append((languages[best], float(1 / np.exp(scores - scores[best]).sum())))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    schema.names,
                )

    kept = [docs.schema[c] for c in keep]
    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(*keep, "text").mapInArrow(run, schema)


def with_known_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` without texts that have no language, all columns as they came."""
    packed = docs.select(F.struct("*").alias("doc"), "text")
    return predict(packed, model, ("doc",)).where(F.col("lang_pred") != UNKNOWN).select("doc.*")


def held_out(doc_id: Column, parts: int) -> Column:
    """A fixed part of all documents, one in ``parts``, kept out of learning; null ids are not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 2, F.lit(False))
