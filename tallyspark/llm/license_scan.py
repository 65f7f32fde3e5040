"""Recognise licence notices and texts by the Dice coefficient over word bigrams.

A notice may stand anywhere in a text: wrapped over lines, behind comment marks
or inside a paragraph.  So every run of words is compared with each template
that it can resemble.  Most texts hold too few of a template's bigrams and are
left at once; in the others a start is passed over only if its neighbour's
coefficient shows that it can't reach the wanted one.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyspark.llm.arrowtext import shingles, slices, word_hashes

MIN_DICE = 0.8

# Short notices as they stand in source files and on pages, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def full_texts() -> dict[str, list[str]]:
    """The licences themselves, by SPDX identifier."""
    return {path.stem: [path.read_text("utf-8")] for path in sorted(Path(__file__).with_name("licenses").glob("*.txt"))}


def _bare(texts: pa.Array) -> pa.Array:
    """Lower-case letters, digits and white space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}\s]+", " ")


class Template:
    """A template's distinct bigrams; its first and last word count as one more each."""

    def __init__(self, name: str, text: str, min_dice: float):
        self.name, self.min_dice = name, min_dice
        _, _, data, at = next(slices(_bare(pa.array([text], pa.string()))))
        words, _, _, word_at = word_hashes(data, at)
        self.grams = np.unique(shingles(words, word_at, 2)[0])
        self.first, self.last, self.size = words[:1], words[-1:], len(self.grams) + 2
        # Dice >= d needs sizes within a factor of (2 - d) / d, and as large a part of the template.
        self.factor = (2 - min_dice) / min_dice
        self.longest = int(len(words) * self.factor) + 1
        self.fewest = max(1, int(np.ceil(self.size / self.factor - 1e-9)) - 2)

    def runs(self, words: np.ndarray, grams: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Runs of bigrams like the template: how much they explain of it, first and last bigram, coefficient."""
        member = np.isin(grams, self.grams)
        held = np.concatenate([[0], np.cumsum(member)])
        ahead = held[np.minimum(np.arange(len(grams)) + self.longest, len(grams))] - held[:-1]
        starts = np.flatnonzero(member & (ahead >= self.fewest))
        if not len(starts):
            return
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        before, after = np.full(len(grams), -1), np.full(len(grams), len(grams))
        before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
        begins, ends = words[:len(grams)] == self.first, words[-len(grams):] == self.last
        at = 0
        while (k := np.searchsorted(starts, at)) < len(starts):
            s = int(starts[k])
            part = slice(s, s + 2 * self.longest)
            new = before[part] < s
            dice = 2 * (np.cumsum(new & member[part]) + begins[s] + ends[part]) / (np.cumsum(new) + 2 + self.size)
            e, best = s + int(dice.argmax()), float(dice.max())
            if best < self.min_dice:
                # A run that begins n bigrams later has at most n fewer bigrams, and gains at most its first word.
                spare = (self.min_dice - best) * self.size * (1 + 1 / self.factor) - 2
                at = s + min(self.longest, max(1, int(spare / max(best, 1e-9))))
                continue
            part = slice(s, e + 1)
            new = (after[part] > e)[::-1]
            common = np.cumsum(new & member[part][::-1]) + begins[part][::-1] + ends[e]
            size = np.cumsum(new) + 2
            n = int((2 * common / (size + self.size)).argmax())
            yield int(3 * common[n] - size[n] - self.size), e - n, e, float(2 * common[n] / (size[n] + self.size))
            at = e + 1


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, list[str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """``licenses(license, line, dice)`` found in each document, in text order.

    ``line``, from 1, is where the notice begins.  Of notices that overlap, the
    one that explains most of the text is kept.  A template of one word matches
    only a text that is nothing else.  A null or empty text has none; rows that
    repeat an id are scanned each for itself.
    """
    known = [*TEMPLATES.items(), *full_texts().items()] if templates is None else [*templates.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        against = [t for name, texts in known for text in texts if len((t := Template(name, text, min_dice)).grams)]
        pairs = np.concatenate([np.zeros(0, np.uint64), *(t.grams for t in against)])
        owner = np.repeat(np.arange(len(against)), [len(t.grams) for t in against])[np.argsort(pairs, kind="stable")]
        pairs = np.sort(pairs)
        fewest = np.array([t.fewest for t in against])
        kind = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int32()), ("dice", pa.float64())]))
        for batch in batches:
            out: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for first, last, data, at in slices(_bare(batch.column(1))) if against else ():
                words, start, _, word_at = word_hashes(data, at)
                grams, gram_at = shingles(words, word_at, 2)
                low = np.searchsorted(pairs, grams)
                hit = np.flatnonzero(pairs[np.minimum(low, len(pairs) - 1)] == grams)
                low = low[hit]
                n = np.searchsorted(pairs, grams[hit], "right") - low
                which = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
                row = np.repeat(np.searchsorted(gram_at, hit, "right") - 1, n)
                counts = np.bincount(row * len(against) + which, minlength=(last - first) * len(against)).reshape(-1, len(against))
                for r in np.flatnonzero((counts >= fewest).any(axis=1)).tolist():
                    held, mine = words[word_at[r]:word_at[r + 1]], grams[gram_at[r]:gram_at[r + 1]]
                    found = [(*run, against[t].name) for t in np.flatnonzero(counts[r] >= fewest).tolist() for run in against[t].runs(held, mine)]
                    kept: list[tuple] = []
                    for run in sorted(found, reverse=True):
                        if all(run[2] < other[1] or run[1] > other[2] for other in kept):
                            kept.append(run)
                    for _, s, _, dice, name in sorted(kept, key=lambda run: run[1]):
                        line = 1 + int(np.count_nonzero(data[at[r]:start[word_at[r] + s]] == 0x0A))
                        out[first + r].append({"license": name, "line": line, "dice": dice})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["id", "licenses"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scan, f"id {kind}, licenses array<struct<license:string,line:int,dice:double>>").withColumnRenamed("id", id_col)
