"""Tokenising with published vocabulary files. Each worker reads a file once, by a path that every executor has."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from cohortforge.errors import MissingInputError
from cohortforge.llm.batches import (
    RaggedArray,
    to_python_list,
    lengths_to_offsets,
    split_words,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_REMEMBERED_BYTES = 24 * 2**20
WORDS_PER_CALL = 500

# How text is split before byte-pair merging, for vocabularies given as rank files.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A tokenizer that reads this text just as it reads its words one by one ignores white space.
WHITESPACE_PROBE_TEXT = " One  two's\n\n3 4.\t, five \r\n's\x0bsix\x0c "


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise MissingInputError(
            f"Name the folder of {file_name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(folder, file_name)


class CachedWordEncoder:
    """Tokenises each distinct word once, and remembers the first ones that it meets, up to `MAX_REMEMBERED_BYTES`."""

    def __init__(self, encode_words: Callable[[list[str]], RaggedArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = _lists_to_runs([])

    def encode(self, vocabulary: pa.Array, texts: RaggedArray) -> RaggedArray:
        """The token ids of texts that are given as numbers of words in ``vocabulary``."""
        vocabulary = vocabulary.cast(pa.large_string())
        # Hashing the batch's few words and probing with the many remembered ones is the cheaper way round.
        in_batch = pc.index_in(self._words, vocabulary)
        is_new = np.ones(len(vocabulary), bool)
        is_new[in_batch.drop_null()] = False
        new = vocabulary.filter(is_new)
        calls = (
            to_python_list(new[start : start + WORDS_PER_CALL])
            for start in range(0, len(new), WORDS_PER_CALL)
        )
        new_ids = list(map(self._encode_words, calls))
        by_word = _concat_runs(
            [self._ids.take(np.flatnonzero(in_batch.is_valid())), *new_ids]
        )
        places = np.argsort(
            np.concatenate([in_batch.drop_null(), np.flatnonzero(is_new)])
        )
        if self._words.nbytes + self._ids.values.nbytes < MAX_REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new]), _concat_runs(
                [self._ids, *new_ids]
            )
        ids = by_word.take(places[texts.values])
        return RaggedArray(ids.values, ids.bounds[texts.bounds])


class Vocabulary(NamedTuple):
    """An encoder, and for each id whether it is a byte fallback: raw bytes rather than whole characters."""

    encoder: CachedWordEncoder
    is_fallback: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece ``.model`` or a ``.tiktoken`` rank file. Words are read as if after a space."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        fallback = [
            model.is_byte(token) or model.is_unknown(token)
            for token in range(len(model))
        ]
        return Vocabulary(
            CachedWordEncoder(
                lambda words: _lists_to_runs(model.encode(words, num_threads=1))
            ),
            np.array(fallback),
        )
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        Path(path).stem,
        pat_str=RANK_FILE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    is_fallback[
        [
            rank
            for token, rank in ranks.items()
            if token.decode(errors="ignore").encode() != token
        ]
    ] = True
    encoder = CachedWordEncoder(
        lambda words: _lists_to_runs(
            [encoding.encode_ordinary(f" {word}") for word in words]
        )
    )
    return Vocabulary(encoder, is_fallback)


def load_tokenizer(path: str) -> Callable[[pa.Array], RaggedArray]:
    """What turns texts into exactly the ids that a ``tokenizers`` JSON file gives them, without special tokens.

    A tokenizer that ignores white space is run on distinct words only, which is many times faster.
    """
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if encode(WHITESPACE_PROBE_TEXT) != [
        token for word in WHITESPACE_PROBE_TEXT.split() for token in encode(word)
    ]:
        return lambda texts: _lists_to_runs(
            [encode(text) for text in to_python_list(texts)]
        )

    # No word holds a line break, so one call can take many words with a token between them.
    tokenizer.add_special_tokens(["\n"])
    separator = tokenizer.token_to_id("\n")

    def encode_words(words: list[str]) -> RaggedArray:
        ids = np.array(encode("\n".join(["", *words, ""])), np.uint32)
        breaks = np.flatnonzero(ids == separator)
        return RaggedArray(ids[ids != separator], breaks - np.arange(len(breaks)))

    encoder = CachedWordEncoder(encode_words)
    return lambda texts: encoder.encode(*split_words(texts))


def _concat_runs(parts: Sequence[RaggedArray]) -> RaggedArray:
    lengths = np.concatenate([part.lengths for part in parts])
    return RaggedArray(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


def _lists_to_runs(lists: Sequence[Sequence[int]]) -> RaggedArray:
    return RaggedArray(
        np.fromiter(chain.from_iterable(lists), np.uint32),
        lengths_to_offsets(np.fromiter(map(len, lists), np.int64)),
    )
