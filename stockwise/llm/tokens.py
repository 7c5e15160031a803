"""Encoding whole texts with a ``tokenizers`` vocabulary, one word at a time.

Words recur, so each worker process keeps the ids of the words it has seen
and a batch of texts is encoded through its distinct words. A text is cut
only where its tokenizer would cut it in any case, so the ids equal those of
encoding the text whole.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import lru_cache, wraps
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered per worker process, and the longest word remembered.
CACHE_ENTRIES = 300_000
CACHE_CHARS = 64
#: Characters of text encoded at a time.
SLICE_BYTES = 4_000_000

_CUT = "\x01"
#: A Latin letter or digit before ASCII punctuation, where a token always ends.
_WORD_END = r"([0-9A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~])"
#: White space next to white space, or any that is neither a blank nor a line
#: end: such texts are encoded whole where the vocabulary keeps white space.
_SPACE, _OTHER_SPACE = r"[\s\pZ\x0b\x1c-\x1f\x85]", r"[\t-\r\x{a0}\x{1680}\x{2000}-\x{3000}\x1c-\x1f\x85]"
_RUNS = rf"[ \n]{_SPACE}|{_SPACE}[ \n]|{_CUT}"
#: Words encoded between separators as one text.
_JOINED = 32


def _strings(texts: pa.Array) -> list[str]:
    """As ``to_pylist()``, which is far slower."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class Encoder:
    """Texts to ids, as the tokenizer itself gives them for a whole text without
    adding special tokens. NULL and empty texts have no ids."""

    def __init__(self, vocabulary: str):
        self._plain = Tokenizer.from_str(vocabulary)
        #: Ids of the vocabulary are below this.
        self.size = self._plain.get_vocab_size(with_added_tokens=True)
        # A vocabulary whose words end in a marker drops white space; a
        # byte-level one keeps it, joined to the following word.
        self._drops_space = bool(getattr(self._plain.model, "end_of_word_suffix", None))
        # A text that spells a special token is encoded whole: the token is cut out first.
        special = [re.escape(t.content) for t in self._plain.get_added_tokens_decoder().values()]
        self._whole = "|".join([*special, *([] if self._drops_space else [_RUNS])])
        # Words go through the tokenizer many at a time, between separators that
        # always are one id of their own; those that could run into one go alone.
        self._separator = f" {_CUT} " if self._drops_space else "\n"
        self._alone = rf"[\s{_CUT}]" if self._drops_space else rf"^ ?$|^{_OTHER_SPACE}|(?s:.){_SPACE}"
        (self._separator_id,) = self._plain.encode(self._separator, add_special_tokens=False).ids
        #: Numbers of the words remembered, and where their ids lie in the pool.
        self._known: dict[str, int] = {}
        self._start, self._length = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self._pool = np.zeros(0, np.uint32)

    def _ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many each has."""
        pools, lengths = [], []
        for start in range(0, len(words), 10_000):
            found = self._plain.encode_batch_fast(_strings(words[start : start + 10_000]), add_special_tokens=False)
            found = [e.ids for e in found]
            lengths.append(np.fromiter(map(len, found), np.int32, len(found)))
            pools.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
        return np.concatenate([self._pool[:0], *pools]), np.concatenate([self._length[:0], *lengths])

    def _joined_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same, encoding many words at a time between separators."""
        ends = np.append(np.arange(0, len(words), _JOINED), len(words)).astype(np.int32)
        lines = pa.ListArray.from_arrays(pa.array(ends), pc.binary_join_element_wise(words, "", self._separator))
        ids, _ = self._ids(pc.binary_join(lines, ""))
        between = ids == self._separator_id
        return ids[~between], np.diff(np.flatnonzero(between), prepend=-1).astype(np.int32) - 1

    def _look_up(self, words: list[str]) -> np.ndarray:
        """The number of every one of ``words``, which are distinct."""
        number = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(number < 0)
        if not len(new):
            return number
        spelt = pa.array([words[k] for k in new.tolist()], pa.string())
        alone = pc.match_substring_regex(spelt, self._alone)
        split = alone.to_numpy(zero_copy_only=False)
        parts = [self._joined_ids(spelt.filter(pc.invert(alone))), self._ids(spelt.filter(alone))]
        new = np.concatenate([new[~split], new[split]])
        number[new] = np.arange(len(self._length), len(self._length) + len(new))
        self._known.update(zip([words[k] for k in new.tolist()], number[new].tolist()))
        self._pool = np.concatenate([self._pool, *(ids for ids, _ in parts)])
        self._length = np.concatenate([self._length, *(lengths for _, lengths in parts)])
        self._start = np.cumsum(self._length, dtype=np.int32) - self._length
        return number

    def _forget(self, words: list[str], number: np.ndarray) -> None:
        """Remember only ``words``, and of them no long ones."""
        kept = [k for k, word in enumerate(words) if len(word) <= CACHE_CHARS]
        number = number[kept]
        lists = pa.LargeListArray.from_arrays(np.append(self._start, len(self._pool)).astype(np.int64), self._pool)
        self._pool = lists.take(pa.array(number)).flatten().to_numpy()
        self._length = self._length[number]
        self._start = np.cumsum(self._length, dtype=np.int32) - self._length
        self._known = {words[k]: n for n, k in enumerate(kept)}

    def _cut(self, texts: pa.Array) -> pa.Array:
        if self._drops_space:
            apart = pc.replace_substring_regex(texts, _WORD_END, r"\1 \2")
            pieces = pc.ascii_split_whitespace(pc.ascii_lower(apart))
        else:
            marked = pc.replace_substring_regex(texts, _WORD_END, rf"\1{_CUT}\2")
            marked = pc.replace_substring(marked, " ", f"{_CUT} ")
            marked = pc.replace_substring(marked, "\n", f"{_CUT}\n{_CUT}")
            pieces = pc.split_pattern(marked, _CUT)
        whole = pc.match_substring_regex(texts, self._whole)
        if not pc.any(whole).as_py():
            return pieces
        own = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), texts)
        return pc.if_else(whole, own, pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids end."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        pieces = self._cut(texts)
        words = pieces.flatten().dictionary_encode()
        spelt = _strings(words.dictionary)
        number = self._look_up(spelt)
        at = number[words.indices.to_numpy()]
        each = self._length[at]
        ends = np.cumsum(each, dtype=np.int64)
        total = int(ends[-1]) if len(ends) else 0
        place = np.repeat(self._start[at] - (ends - each), each) + np.arange(total)
        ids = self._pool[place]
        if len(self._known) > CACHE_ENTRIES or len(self._pool) > 8 * CACHE_ENTRIES:
            self._forget(spelt, number)
        last = np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
        return ids, np.concatenate([[0], ends])[last]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The worker process's encoder for a vocabulary (its JSON text)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    return Encoder(vocabulary)


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``most`` bytes of text, a row at least."""
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size.astype(np.int64)) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def returning_memory(work: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """``work``, a task's generator, and after it the return of freed memory to
    the system. Worker processes stay alive for later tasks, beside others, and
    would otherwise hold on to the most that they have used."""

    @wraps(work)
    def task(*args) -> Iterator:
        yield from work(*args)
        pa.default_memory_pool().release_unused()
        with suppress(AttributeError, OSError):  # the C library may not offer it
            ctypes.CDLL(None).malloc_trim(0)

    return task


def read_vocabulary(path: str) -> str:
    """A tokenizer's JSON file, read where the job starts and sent to the
    workers, which then need no copy of the file (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        return file.read()
