"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces in a word, ordered by end position. The
Viterbi recurrence then needs only two values per position, the best score and its token count, so
no lattice or backtracking is required. Each distinct word is processed once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.arrays import DictionaryEncodedWords, slice_text_batches
from runledger.llm.tokens import MAX_CACHED_WORD_LENGTH, broadcast_tokenizer

# Unigram tokenizer conventions: the space marker, and the penalty for an unknown character relative
# to the lowest-scoring piece.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramTokenCounter:
    """Counts the pieces in the best-scoring segmentation, following unigram tokenizer rules.

    - Every space becomes ``WORD_START`` and begins a word, as does the start of the text.
    - Scores are summed in double precision, from left to right within a word.
    - Ties between paths to the same position are broken in favour of the longest last piece.
    - An out-of-vocabulary character can be consumed as unknown. With ``byte_fallback`` it counts as
      one token per UTF-8 byte; otherwise consecutive unknown characters count as one token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        remembered_words: int = 400_000,
    ):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._remembered = lru_cache(remembered_words)(self._viterbi)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, or 0 for a null or empty text."""
        texts = pc.replace_substring(texts.fill_null(""), WORD_START, " ")
        words = DictionaryEncodedWords.from_lists(pc.split_pattern(texts, " "))
        unique_words = words.distinct.to_numpy(zero_copy_only=False)
        counts = words.totals(
            np.fromiter(
                map(self._count_word, unique_words), np.int64, len(unique_words)
            )
        )
        return counts * pc.not_equal(texts, "").to_numpy(zero_copy_only=False)

    def _count_word(self, word: str) -> int:
        return (
            self._viterbi if len(word) > MAX_CACHED_WORD_LENGTH else self._remembered
        )(word)

    def _viterbi(self, word: str) -> int:
        word = WORD_START + word
        # Matches are ordered by end position, then longest first.
        matches = self._automaton.iter(word)
        unknown_score = self._unknown_score
        if not self._characters.issuperset(word):
            unknown_positions = [
                end
                for end, character in enumerate(word)
                if character not in self._characters
            ]
            matches = [
                *matches,
                *((end, (1, unknown_score)) for end in unknown_positions),
            ]
            matches.sort(key=lambda match: match[0])

        # Index i covers the prefix ending at character i. Index -1 represents the empty prefix.
        best_scores = [-inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown = None
        for end, (length, score) in matches:
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                best_scores[end] = path_score
                if score > unknown_score:
                    counts[end] = counts[end - length] + 1
                elif self._byte_fallback:
                    counts[end] = counts[end - 1] + len(word[end].encode())
                else:
                    counts[end], last_unknown = (
                        counts[end - 1] + (last_unknown != end - 1),
                        end,
                    )
        return counts[-2]


def read_vocabulary(model: bytes) -> tuple[dict[str, float], bool]:
    """Return a SentencePiece model's piece log probabilities and whether it uses byte fallback.

    Control and byte pieces never match text. A BPE model stores integer ranks instead of scores.
    Summing those directly would split even "the" in two, so they are converted to probabilities
    using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = list(map(processor.get_score, ids))
    if all(score.is_integer() for score in scores):
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum()).tolist()
    has_byte_fallback = any(map(processor.is_byte, range(len(processor))))
    return dict(zip(map(processor.id_to_piece, ids), scores)), has_byte_fallback


@lru_cache(maxsize=1)
def counter_for(model: bytes) -> UnigramTokenCounter:
    """Return the token counter for a serialized model, cached on each worker across tasks."""
    return UnigramTokenCounter(*read_vocabulary(model))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs(doc_id, text)``.

    ``model_path`` points to a SentencePiece model file. The count exactly matches a unigram
    tokenizer that uses the pieces from :func:`read_vocabulary` and no normalisation. For a BPE
    model, it is a close estimate of the model's own count.

    A null or empty text has zero bytes and zero tokens. Null ids and duplicate rows are preserved.
    """
    broadcast_model = broadcast_tokenizer(docs.sparkSession, model_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"])
                    .fill_null(0)
                    .cast(pa.int64()),
                    "n_tokens": counter_for(broadcast_model.value).count(batch["text"]),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(count_partition, "doc_id long, n_bytes long, n_tokens long")
