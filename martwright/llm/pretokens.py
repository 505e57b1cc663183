"""Pre-tokenization of document blocks. A pre-token is a text span that no token crosses."""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np


class PretokenBlock(NamedTuple):
    """A dictionary-encoded block of documents, with the distinct pre-tokens stored in ``words``.

    Document ``i`` is ``positions[bounds[i]:bounds[i + 1]]``, a sequence of indices into ``words``.
    """

    doc_ids: list[int | None]
    words: list[str]
    positions: np.ndarray
    bounds: np.ndarray


def split_block(
    docs: Sequence[tuple[int | None, str]], pretokenize: Callable[[str], list[str]]
) -> PretokenBlock:
    """Pre-tokenize each ``(doc_id, text)``, assigning word ids in order of first appearance."""
    word_to_id = defaultdict(count().__next__)
    positions, bounds = array("i"), [0]
    for _, text in docs:
        positions.extend(map(word_to_id.__getitem__, pretokenize(text)))
        bounds.append(len(positions))
    doc_ids = [doc_id for doc_id, _ in docs]
    return PretokenBlock(
        doc_ids, list(word_to_id), np.asarray(positions), np.array(bounds)
    )


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
