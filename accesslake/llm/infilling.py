"""Fill-in-the-middle training texts.

A text is cut into units of a word with the white space before it. Two units
drawn from the document's id part them into prefix, middle and suffix, and the
parts are written in an order that lets a model learn to produce the middle from
what surrounds it. The cuts are made on whole Arrow batches: units become list
arrays, their ordinals decide the part they belong to, and the lists of each part
are joined to texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the parts in the output.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text handled at a time; a longer text is handled alone.
SLICE = 8 << 20


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs of about SLICE bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes, dtype=np.int64) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(runs)]
    return (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def _units(texts: pa.LargeStringArray) -> pa.LargeListArray:
    """The units of each text: white space and the word after it; white space at the end is a unit of its own."""
    # a character that no text holds marks where a unit ends
    mark = next(c for c in map(chr, [*range(1, 9), *range(0x10FFFF, 0xE000, -1)]) if not pc.any(pc.match_substring(texts, c)).as_py())
    cut = pc.split_pattern(pc.replace_substring_regex(texts, r"([^\x20\x09-\x0D])([\x20\x09-\x0D])", rf"\1{mark}\2"), mark)
    cut = cut.cast(pa.large_list(pa.large_string()))
    # splitting an empty text gives one empty unit
    offsets = np.r_[0, np.cumsum(np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(cut).to_numpy()))]
    units = pc.list_flatten(cut)
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), units.filter(pc.not_equal(units, "")))


def _parts(units: pa.LargeListArray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """The texts before unit ``first``, from there to ``second``, and after it."""
    parents = pc.list_parent_indices(units).to_numpy()
    flat = pc.list_flatten(units)
    ordinals = np.arange(len(flat)) - (units.offsets.to_numpy() - units.offsets[0].as_py())[parents]
    roles = (ordinals >= first[parents]).astype(np.int8) + (ordinals >= second[parents])
    texts = []
    for role in range(3):
        chosen = roles == role
        offsets = np.r_[0, np.cumsum(np.bincount(parents[chosen], minlength=len(units)))]
        lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), flat.filter(pa.array(chosen)))
        texts.append(pc.binary_join(lists.cast(pa.list_(pa.large_string())), pa.scalar("", pa.large_string())))
    return texts


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four random numbers below 2^32 that only the seed and the document's id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """The training text of every document of ``docs`` (doc_id, text).

    ``share`` percent of the documents are rearranged, ``suffix_first`` percent
    of those with the suffix in front. Returns doc_id, n (units), form, prefix_chars,
    middle_chars and output. The form is plain for texts left as they are (output
    equals the text, the counts are null), among them empty texts and those that
    hold a mark; psm for prefix, suffix, middle; spm for suffix, prefix, middle. A null
    text is empty. Rows equal in doc_id draw alike, as do all without doc_id.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch):
                texts = pc.fill_null(rows["text"].cast(pa.large_string()), "")
                units = _units(texts)
                n = pc.list_value_length(units).to_numpy()
                draws = [rows[f"draw{i}"].to_numpy() for i in range(4)]
                a, b = draws[0] % (n + 1), draws[1] % (n + 1)
                marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
                plain = (n == 0) | marked | (draws[2] % 100 >= share)
                forms = np.where(plain, "plain", np.where(draws[3] % 100 < suffix_first, "spm", "psm"))
                prefix, middle, suffix = _parts(units, np.minimum(a, b), np.maximum(a, b))
                join = lambda *parts: pc.binary_join_element_wise(*(pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in parts), pa.scalar("", pa.large_string()))
                output = pc.if_else(pa.array(forms == "spm"), join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
                counts = [pc.if_else(pa.array(plain), None, pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(n, pa.int64()), pa.array(forms.tolist(), pa.string()), *counts, pc.if_else(pa.array(plain), texts, output).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", *_draws(F.col("doc_id"), seed))
    return rows.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from; rearranged texts hold each mark once."""
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))
