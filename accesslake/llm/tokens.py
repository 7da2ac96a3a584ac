"""Token ids of whole texts by the tokenizers library, with a memory of chunks already seen.

Texts are cut where white space follows other characters. The pre-tokenizers of
both kinds used here never join characters across such a cut, so the ids of the
chunks, one after the other, are the ids of the text. Each distinct chunk is
encoded once in a worker process.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space as Unicode defines it.
SPACE = "\t-\r \x85\xa0  -     　"
#: A run of white space and what follows it, up to the next white space.
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Characters with which, and neighbours between which, cutting at every space and line feed would be wrong.
RARE = "[\\x00\t\x0b-\r\x85\xa0  -     　]|[ \n][ \n]"
#: A space, Latin letters (but İ, which lower case turns into two characters), and at most one full stop or comma.
WORD = re.compile(" ([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,]?)")
#: Byte-level tokenizers write each byte as a letter: printable Latin-1 characters
#: stand for themselves, the other bytes for the characters from 256 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
#: Chunks remembered by a worker; beyond it the memory starts afresh.
MEMORY = 1_500_000


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with the tokenizer file ``path``, exactly as the library does without adding special tokens."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(added)) if added else None
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.keeps_space, self.folds_case = ids(" a") != ids("a"), ids("A") == ids("a")
        self.marks = {"": [], ".": ids("."), ",": ids(",")}
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)  # ends[i]: where the ids of chunk i - 1 end and those of chunk i begin

    def _encoded(self, new: list[str]) -> list[list[int]]:
        """Ids of each chunk. Latin words need no more cutting and go straight to the tokenizer's model."""
        model, lead = self.tokenizer.model, BYTE_LETTERS[32] if self.keeps_space else ""
        known: dict[str, list[int]] = {}
        for chunk, word in zip(new, map(WORD.fullmatch, new), strict=True):
            if word:
                letters = word[1].lower() if self.folds_case else word[1]
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
                known[chunk] = [t.id for t in model.tokenize(lead + letters)] + self.marks[word[2]]
        rest = [x for x in new if x not in known]
        known.update(zip(rest, (e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)), strict=True))
        return [known[x] for x in new]

    def _learn(self, new: list[str]) -> None:
        lists = self._encoded(new)
        first, start = len(self.number), self.ends[len(self.number)]
        ends = start + np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while first + len(new) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[start:ends[-1]] = np.fromiter(itertools.chain.from_iterable(lists), self.ids.dtype, int(ends[-1] - start))
        self.ends[first + 1:first + len(new) + 1] = ends
        self.number.update(zip(new, range(first, first + len(new)), strict=True))

    def _chunks(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
        """The chunks of all texts, how many each has, and the order of the texts in which they follow each other."""
        odd = pc.match_substring_regex(texts, RARE).to_numpy(zero_copy_only=False)
        cut = texts.filter(pa.array(~odd))
        for space in " \n":
            cut = pc.replace_substring(cut, space, "\0" + space)
        cut = pc.split_pattern(cut, "\0")
        rest = [CHUNKS.findall(x) for x in texts.filter(pa.array(odd)).to_pylist()]
        flat = pa.chunked_array([pc.list_flatten(cut), pa.array(itertools.chain.from_iterable(rest), pa.large_string())]).combine_chunks()
        counts = np.concatenate([pc.list_value_length(cut).to_numpy(), np.fromiter(map(len, rest), np.int64, len(rest))])
        return flat, counts, np.argsort(odd, kind="stable")

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text. Give many texts at once: their new chunks are encoded together."""
        if len(self.number) > MEMORY:
            self._forget()
        flat, counts, order = self._chunks(pa.array(texts, pa.large_string()))
        coded = flat.dictionary_encode()
        parts = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        found = np.fromiter(map(self.number.get, parts, itertools.repeat(-1)), np.int64, len(parts))
        missing = np.flatnonzero(found < 0).tolist()
        if missing:
            self._learn([parts[i] for i in missing])
            found[missing] = np.arange(len(self.number) - len(missing), len(self.number))
        found = found[coded.indices.to_numpy()]
        starts = self.ends[found]
        lengths = self.ends[found + 1] - starts
        upto = np.cumsum(lengths)
        ids = self.ids[np.arange(int(lengths.sum())) + np.repeat(starts - upto + lengths, lengths)]
        ends = np.r_[0, upto][np.cumsum(np.r_[0, counts])]
        result = [np.zeros(0, ids.dtype)] * len(texts)
        for i, a, b in zip(order.tolist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            result[i] = ids[a:b]
        if self.special:
            # a special token in a text is one id, and what stands next to it can depend on it
            for i in [i for i, text in enumerate(texts) if self.special.search(text)]:
                result[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, ids.dtype)
        return result


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
