"""Language identification using unigram models over a fixed vocabulary, marginalised over all segmentations.

Each language is a probability distribution over the tokens (pieces) of a public byte-level vocabulary. The likelihood
of a word is the product of its token probabilities, summed over all segmentations with the forward algorithm. Training
uses expectation maximisation (EM): Spark computes word counts per language once, and each iteration aggregates the
expected token counts from the forward-backward algorithm.

Texts are lower-cased and split into words on non-letter ASCII characters. Texts with no letters, including null and
empty texts, are labelled ``und`` with score 0, as is every text if the model had no training data. Training ignores
rows with a null ``lang`` and does not deduplicate rows. Ties go to the language that sorts first. Long texts are not
truncated, empty input gives empty output, and existing columns with an output column's name are overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerfold.llm.tasks import (
    WordCache,
    build_binary_array,
    flatten_binary_array,
    distribute_library,
    iter_slices,
    valid_utf8_text,
    with_text_columns,
)
from tickerfold.llm.vocabulary import build_token_matcher, read_ranks
from tickerfold.operators.keys import aggregate
from tickerfold.session import materialize, repartition_for_parsing

UNDETERMINED = "und"

_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Outside Latin-1, so no token can match across this delimiter.
_WORD_END = "Ā"
# Scoring block size, measured as word bytes times languages.
_CELLS_PER_BLOCK = 1 << 22
# A pass takes one step per byte of its longest word, so longer words are split into chunks that are processed together.
_STRETCH_BYTES = 128


@dataclass
class LanguageModel:
    """Per-language unigram model. ``log_probabilities`` has shape (tokens, languages), regardless of corpus size."""

    pieces: Sequence[str]
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ranks_file: str | Path,
        iterations: int = 3,
        smoothing: float = 1e-3,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns of ``docs``, using the vocabulary in a ``.tiktoken`` file.

        ``smoothing`` is the fraction of each language's probability mass spread uniformly over all tokens.
        """
        distribute_library(docs.sparkSession)
        labelled = docs.filter("lang IS NOT NULL").select(
            "lang", valid_utf8_text().alias("text")
        )
        partial_counts = labelled.mapInArrow(
            _count_words, "lang string, word binary, n bigint"
        )
        word_counts = materialize(
            aggregate(partial_counts, ["lang", "word"], "sum(n) AS n")
        )
        n_words = dict(sorted(aggregate(word_counts, ["lang"], "sum(n)").collect()))

        tokens = list(read_ranks(ranks_file))
        log_priors = np.log(
            np.array(list(n_words.values())) / max(1, sum(n_words.values()))
        )
        model = cls(
            tokens,
            list(n_words),
            log_priors,
            np.full((len(tokens), len(n_words)), -np.log(len(tokens))),
        )
        for _ in range(iterations if n_words else 0):
            expected = model.expected_pieces(repartition_for_parsing(word_counts))
            probabilities = (1 - smoothing) * expected / expected.sum(
                axis=0
            ) + smoothing / len(tokens)
            model = replace(
                model, log_probabilities=np.log(probabilities).astype(np.float32)
            )
        return model

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its posterior as ``score``, without a shuffle."""
        model = docs.sparkSession.sparkContext.broadcast(replace(self))
        return with_text_columns(
            docs,
            lambda texts: model.value._classify(texts),
            "lang_pred string, score double",
        )

    def expected_pieces(self, words: DataFrame) -> np.ndarray:
        """Compute expected token counts per language (the E-step), given the count ``n`` of each ``word``."""
        model = words.sparkSession.sparkContext.broadcast(replace(self))
        partial_counts = words.mapInArrow(
            lambda batches: model.value._expect(batches), "cell bigint, expected double"
        )
        totals = aggregate(
            partial_counts, ["cell"], "sum(expected) AS expected"
        ).toArrow()
        expected = np.zeros(self.log_probabilities.shape)
        expected.flat[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
        return expected

    def log_likelihoods(self, words: Sequence[bytes]) -> np.ndarray:
        """Return log likelihoods with shape (words, languages). Each word is scored with a leading space."""
        chunks, word_ids = self._stretches(words)
        n_cells = np.cumsum([len(chunk) + 1 for chunk in chunks], dtype=np.int64) * len(
            self.languages
        )
        scores = np.zeros((len(words), len(self.languages)))
        for start, stop in pairwise(
            [
                *np.flatnonzero(np.diff(n_cells // _CELLS_PER_BLOCK, prepend=-1)),
                len(word_ids),
            ]
        ):
            np.add.at(
                scores,
                word_ids[start:stop],
                self._lattice(chunks[start:stop]).totals(self.log_probabilities),
            )
        return scores

    def _classify(self, texts: pa.StringArray) -> list[np.ndarray]:
        if not self.languages:
            return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
        text_ids, words = _extract_words(texts)
        scores = np.frombuffer(b"".join(self._memo.look_up(words.dictionary))).reshape(
            -1, len(self.languages)
        )
        word_ids = words.indices.to_numpy()
        totals = np.column_stack(
            [
                np.bincount(text_ids, col.take(word_ids), len(texts))
                for col in scores.T.copy()
            ]
        )
        totals = totals + self.log_priors
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        return [
            np.where(
                has_letter,
                np.array(self.languages, object)[totals.argmax(axis=1)],
                UNDETERMINED,
            ),
            has_letter / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1),
        ]

    def _expect(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = self.log_probabilities.reshape(-1, 1)
        expected = np.zeros(len(weights))
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["word"])
        ):
            chunks, word_ids = self._stretches(
                rows["word"].to_numpy(zero_copy_only=False)
            )
            lattice = self._lattice(chunks)
            lang_ids = pc.index_in(rows["lang"], pa.array(self.languages)).to_numpy()[
                word_ids
            ]
            cells = lattice.pieces * len(self.languages) + lang_ids[lattice.words]
            forward = lattice.sweep(weights, cells)
            backward = lattice.sweep(weights, cells, backward=True)
            edge_scores = (
                forward[lattice.starts] + weights[cells] + backward[lattice.ends]
            )
            posteriors = np.exp(
                edge_scores - forward[lattice.last_nodes[lattice.words]]
            )[:, 0]
            np.add.at(
                expected,
                cells,
                posteriors * rows["n"].to_numpy()[word_ids][lattice.words],
            )
        nonzero_cells = np.flatnonzero(expected)
        yield pa.record_batch(
            {"cell": nonzero_cells, "expected": expected[nonzero_cells]}
        )

    def _stretches(self, words: Sequence[bytes]) -> tuple[list[str], np.ndarray]:
        """Decode words as Latin-1, prepend a space and split long ones. Return the chunks and their word indices."""
        texts = (f" {word.decode('latin-1')}" for word in words)
        word_chunks = [
            self._cut(text) if len(text) > _STRETCH_BYTES else (text,) for text in texts
        ]
        return list(chain.from_iterable(word_chunks)), np.repeat(
            np.arange(len(words)), list(map(len, word_chunks))
        )

    def _cut(self, text: str) -> list[str]:
        """Split only at offsets that no token spans. All segmentations split there, so chunk likelihoods multiply."""
        lattice = self._lattice([text])
        opened, closed = (
            np.bincount(nodes, minlength=len(text) + 1)
            for nodes in (lattice.starts + 1, lattice.ends)
        )
        split_points = np.flatnonzero(np.cumsum(opened - closed)[:-1] == 0)
        starts = split_points[np.diff(split_points // _STRETCH_BYTES, prepend=-1) > 0]
        return [text[start:stop] for start, stop in pairwise([*starts, len(text)])]

    def _lattice(self, words: Sequence[str]) -> _Lattice:
        text = _WORD_END.join(words)
        matches = np.fromiter(
            chain.from_iterable(self._matcher.iter(text)), np.int64
        ).reshape(-1, 2)
        ends, tokens = matches[:, 0] + 1, matches[:, 1]
        n_nodes = np.fromiter(map(len, words), np.int64) + 1
        last_nodes = np.cumsum(n_nodes) - 1
        starts = ends - self._piece_lengths[tokens]
        return _Lattice(
            last_nodes - n_nodes + 1,
            last_nodes,
            np.searchsorted(last_nodes, ends),
            starts,
            ends,
            tokens,
        )

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        return build_token_matcher(
            (token, token_id) for token_id, token in enumerate(self.pieces)
        )

    @cached_property
    def _piece_lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self.pieces), np.int64)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            lambda words: map(np.ndarray.tobytes, self.log_likelihoods(words))
        )


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are token matches.

    ``first_nodes`` and ``last_nodes`` have one entry per word; the other arrays have one per edge.
    """

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the forward `sweep` scores at the end of each word, given one row of ``weights`` per token.

        No edge is longer than the longest token, so a ring buffer covering that span suffices for a word of any length.
        """
        n_nodes = self.last_nodes - self.first_nodes + 1
        buffer_size = (self.ends - self.starts).max() + 1
        n_rows = np.minimum(n_nodes, buffer_size)
        depths = np.arange(n_nodes.sum()) - np.repeat(self.first_nodes, n_nodes)
        buffer_rows = (
            np.repeat(np.cumsum(n_rows) - n_rows, n_nodes) + depths % buffer_size
        )
        return self.sweep(weights, self.pieces, places=buffer_rows)[
            buffer_rows[self.last_nodes]
        ]

    def sweep(
        self,
        weights: np.ndarray,
        rows: np.ndarray,
        backward: bool = False,
        places: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each node's log-sum-exp over all paths from the start of its word, or from the end if ``backward``.

        ``rows`` maps each edge to its row of log weights in ``weights``. All words advance together, one byte per step.
        ``places`` optionally maps each node to an output row, which defaults to the node's index.
        """
        sources, targets = (
            (self.ends, self.starts) if backward else (self.starts, self.ends)
        )
        origins = self.last_nodes if backward else self.first_nodes
        n_nodes = self.last_nodes[-1] + 1
        places = np.arange(n_nodes) if places is None else places
        log_sums = np.zeros((places.max() + 1, weights.shape[1]))
        depths = np.abs(targets - origins[self.words])
        order = np.argsort(depths * n_nodes + targets, kind="stable")
        edge_offsets = np.append(
            np.flatnonzero(np.diff(targets[order], prepend=-1)), len(targets)
        )
        depth_offsets = np.flatnonzero(
            np.diff(depths[order[edge_offsets[:-1]]], prepend=-1, append=-1)
        )
        sources = places[sources[order]]
        targets = places[targets[order]]
        rows = rows[order]
        for low, high in pairwise(depth_offsets):
            group_starts = edge_offsets[low:high]
            edges = slice(edge_offsets[low], edge_offsets[high])
            path_scores = log_sums[sources[edges]] + weights[rows[edges]]
            log_sums[targets[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts - edges.start
            )
        return log_sums


def _extract_words(texts: pa.StringArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts into lower-case words. Return each word's source text index and the dictionary-encoded words."""
    data, offsets = flatten_binary_array(pc.utf8_lower(texts))
    normalized = build_binary_array(
        np.frombuffer(data.tobytes().translate(_SEPARATORS_TO_SPACES), np.uint8),
        offsets,
    )
    word_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
    words = word_lists.flatten().view(pa.binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
        words.filter(is_word).dictionary_encode(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        text_ids, words = _extract_words(rows["text"].cast(pa.string()))
        languages = rows["lang"].dictionary_encode()
        packed_keys = (
            languages.indices.to_numpy().astype(np.int64)[text_ids] << 32
            | words.indices.to_numpy()
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        lang = languages.dictionary.take(packed_keys >> 32)
        word = words.dictionary.take(packed_keys & 0xFFFFFFFF)
        yield pa.record_batch({"lang": lang, "word": word, "n": counts})
