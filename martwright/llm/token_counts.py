"""Token counting with a unigram model, using the Viterbi algorithm over a trie of pre-tokens.

The best segmentation of a prefix is independent of what follows it. The distinct pre-tokens in a
block of documents are therefore inserted into a trie, each node's forward score is computed once
for all pre-tokens sharing that prefix, and a token count is stored per terminal. A document's count
is the sum of its pre-tokens' counts. The trie is path-compressed, so text without spaces needs no
more memory than prose. No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from os.path import commonprefix

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from martwright.llm.documents import doc_id, sanitize_text
from martwright.llm.pretokens import split_block
from martwright.llm.tasks import Rows, chunk_by_size, map_partitions, row_bytes

BLOCK_BYTES = 16 * 2**20

# Sorted pre-tokens are scored in batches of this size to bound the trie nodes held in memory.
_WORDS_PER_TRIE = 20_000

_PRETOKEN = re.compile(r" *+[^ ]+| +")
_SPACE_MARK = "▁"

# A cost packs the negative log-probability (in millionths) into an integer's high bits and the
# token count into its low bits. Sums are exact, and ties go to the segmentation with fewest tokens.
_COUNT_BITS = 32
_UNKNOWN_PENALTY = 10.0


@dataclass(slots=True)
class _TrieNode:
    """A trie node with its incoming edge label and the index of the word ending here, if any."""

    label: str
    children: dict[str, _TrieNode]
    word: int | None = None


class UnigramModel:
    """A vocabulary of pieces and log-probabilities, with byte fallback for unknown characters."""

    def __init__(self, log_probs: Mapping[str, float]) -> None:
        self.pieces = {
            piece.replace(_SPACE_MARK, " "): score for piece, score in log_probs.items()
        }
        if invalid_pieces := [
            piece for piece in self.pieces if not _PRETOKEN.fullmatch(piece)
        ]:
            raise ValueError(
                f"pieces must stay within one word, unlike {invalid_pieces[0]!r}"
            )
        self._unknown_cost = _log_prob_to_cost(
            min(self.pieces.values()) - _UNKNOWN_PENALTY
        )
        self._longest_piece = max(map(len, self.pieces))
        transitions = {
            piece: (len(piece), _log_prob_to_cost(score) + 1)
            for piece, score in self.pieces.items()
        }
        prefixes = {
            piece[:end] for piece in transitions for end in range(len(piece) + 1)
        }
        # Map each piece prefix to the (length, cost) of every piece that is a suffix of it.
        self._endings = {
            prefix: tuple(
                transitions[prefix[i:]]
                for i in range(len(prefix))
                if prefix[i:] in transitions
            )
            for prefix in prefixes
        }

    def count(self, words: Sequence[str]) -> np.ndarray:
        """Count the tokens in each pre-token's most likely segmentation. Words must be distinct."""
        counts = np.zeros(len(words), np.int32)
        for indices in batched(
            sorted(range(len(words)), key=words.__getitem__), _WORDS_PER_TRIE
        ):
            self._score(_build_trie(words, indices), counts)
        return counts

    def _score(self, trie: _TrieNode, counts: np.ndarray) -> None:
        """Fill ``counts`` by depth-first traversal, reusing the scores of shared prefixes."""
        stack = [(trie, "", deque([0], self._longest_piece))]
        while stack:
            node, suffix, forward_costs = stack.pop()
            forward_costs = forward_costs.copy()
            suffix = self._advance(forward_costs, suffix, node.label)
            if node.word is not None:
                counts[node.word] = forward_costs[-1] % (1 << _COUNT_BITS)
            stack += [
                (child, suffix, forward_costs) for child in node.children.values()
            ]

    def _advance(self, forward_costs: deque[int], suffix: str, label: str) -> str:
        """Append the best cost at each character of ``label`` and return the updated ``suffix``.

        ``forward_costs`` is a sliding window sized to the longest piece. ``suffix`` is the longest
        suffix of the current path that is also a prefix of some piece.
        """
        suffix_matches = self._endings
        pieces = self.pieces
        for char in label:
            best_cost = math.inf
            if char not in pieces:
                best_cost = forward_costs[-1] + self._unknown_cost + len(char.encode())
            suffix += char
            while suffix not in suffix_matches:
                suffix = suffix[1:]
            for length, cost in suffix_matches[suffix]:
                cost += forward_costs[-length]
                if cost < best_cost:
                    best_cost = cost
            forward_costs.append(best_cost)
        return suffix


def load_unigram_model(path: str) -> UnigramModel:
    """Load a ``UnigramModel`` from a SentencePiece model file.

    Unigram files store log-probabilities. BPE files store integer merge ranks instead, which are
    treated as frequency ranks and converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_token_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        ranked = sorted(scores, key=scores.get, reverse=True)
        normalizer = sum(1 / rank for rank in range(1, len(ranked) + 1))
        scores = {
            piece: -math.log(rank * normalizer) for rank, piece in enumerate(ranked, 1)
        }
    return UnigramModel(scores)


def pretokenize(text: str) -> list[str]:
    """Split text into words with their leading spaces, prepending a space as SentencePiece does."""
    return _PRETOKEN.findall(" " + text.replace(_SPACE_MARK, " ")) if text else []


def count_tokens(
    docs_df: DataFrame, model: UnigramModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens`` and ``n_tokens`` for each full, unnormalized text.

    Returns one row per input row, including duplicates and rows without an id. Null or empty text
    has zero tokens, and other columns are ignored. Each task holds about ``block_bytes`` of text
    at a time, or a single larger document.
    """

    def count_block(chunk: list[tuple]) -> Rows:
        block = split_block(chunk, pretokenize)
        counts = model.count(block.words)
        prefix_sums = np.concatenate([[0], np.cumsum(counts[block.positions])])
        return zip(
            block.doc_ids, np.diff(block.bounds), np.diff(prefix_sums[block.bounds])
        )

    def count_partition(rows: Rows) -> Rows:
        for chunk in chunk_by_size(rows, row_bytes, block_bytes):
            yield from count_block(chunk)

    texts_df = docs_df.select(doc_id(), sanitize_text())
    return map_partitions(
        texts_df, count_partition, "doc_id long, n_pretokens long, n_tokens long"
    )


def _log_prob_to_cost(log_prob: float) -> int:
    return round(-log_prob * 1e6) << _COUNT_BITS


def _build_trie(words: Sequence[str], indices: Sequence[int]) -> _TrieNode:
    """Build a compressed trie with at most two nodes per word, regardless of word length."""
    root = _TrieNode("", {})
    for word_idx in indices:
        node, suffix = root, words[word_idx]
        while suffix:
            child = node.children.get(suffix[0])
            if child is None:
                child = node.children[suffix[0]] = _TrieNode(suffix, {})
            elif not suffix.startswith(child.label):
                prefix = commonprefix([suffix, child.label])
                child.label = child.label[len(prefix) :]
                child = node.children[suffix[0]] = _TrieNode(
                    prefix, {child.label[0]: child}
                )
            node, suffix = child, suffix[len(child.label) :]
        node.word = word_idx
    return root
