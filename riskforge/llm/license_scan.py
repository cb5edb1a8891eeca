"""License notices in whole documents, by an exact set-similarity join with templates.

A template's words are ordered by how often the whole corpus has them, rarest
first.  A block of text that holds the wanted share of them must hold one of the
first few, so only blocks around those rare words are looked at; how many
template words stand nearby, and then how many different ones, settles the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskforge.llm.batches import with_text_columns
from riskforge.llm.words import ALPHANUMERIC, Words, text_chunks

CONTAINMENT = 0.9
# A block has this many words for each of its template's.
SLACK = 1.25


@dataclass(frozen=True)
class Template:
    """``exact`` templates are phrases: their words must stand side by side in order."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)

# Usual wording of public licenses and their notices.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2.0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial international license"),
    Template("gpl", "licensed under the gnu general public license version"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2.0"),
)


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return Words(data, np.array([0, len(data)]), ALPHANUMERIC).hashes


def word_frequencies(df: DataFrame, templates: tuple[Template, ...], text: str = "text") -> dict[int, int]:
    """How often each template word stands in all texts, by its hash."""
    wanted = np.unique(np.concatenate([_hashes(t.text) for t in templates]))

    def count(batches):
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for _, _, data, starts in text_chunks(batch.column(0)):
                hashes = Words(data, starts, ALPHANUMERIC).hashes
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                total += np.bincount(np.where(wanted[at] == hashes, at, len(wanted)), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(total[:-1])], names=["word", "n"])

    rows = df.select(df[text].cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {np.int64(r["word"]).view(np.uint64).item(): r["n"] for r in rows}


class _Matcher:
    def __init__(self, template: Template, frequencies: dict[int, int]):
        self.template, self.words = template, _hashes(template.text)
        distinct = sorted(set(self.words.tolist()), key=lambda w: (frequencies.get(w, 0), w))
        self.needed = len(distinct) if template.exact else ceil(CONTAINMENT * len(distinct))
        self.rare = np.array(distinct[: len(distinct) - self.needed + 1], np.uint64)
        self.distinct = np.sort(np.array(distinct, np.uint64))
        self.size = ceil(SLACK * len(self.words))

    def phrases(self, hashes: np.ndarray, texts: np.ndarray) -> list[tuple[int, int, float]]:
        """(first word, number of words, 1.0) wherever the words stand side by side in one text."""
        at = self.words.tolist().index(int(self.rare[0]))
        starts = np.flatnonzero(hashes == self.rare[0]) - at
        starts = starts[(starts >= 0) & (starts + len(self.words) <= len(hashes))]
        for k, word in enumerate(self.words):
            starts = starts[hashes[starts + k] == word]
        starts = starts[texts[starts] == texts[starts + len(self.words) - 1]]
        return [(s, len(self.words), 1.0) for s in starts.tolist()]

    def blocks(self, hashes: np.ndarray, offsets: np.ndarray, texts: np.ndarray) -> list[tuple[int, int, float]]:
        """Blocks with enough of the template's words, the best one around each rare word."""
        anchors = np.flatnonzero(np.isin(hashes, self.rare, kind="sort") if len(self.rare) > 1 else hashes == self.rare[0])
        found: dict[int, tuple[int, int, float]] = {}
        for anchor in anchors.tolist():
            text = texts[anchor]
            low, high = max(offsets[text], anchor - self.size + 1), min(offsets[text + 1], anchor + self.size)
            near = np.searchsorted(self.distinct, hashes[low:high])
            near[self.distinct[np.minimum(near, len(self.distinct) - 1)] != hashes[low:high]] = len(self.distinct)
            places = np.flatnonzero(near < len(self.distinct))
            if len(places) < self.needed:
                continue
            best = (0, 0)
            for first in places[places <= anchor - low].tolist():
                block = near[first : first + self.size]
                best = max(best, (len(set(block[block < len(self.distinct)].tolist())), -first))
            if best[0] >= self.needed:
                start = int(low - best[1])
                found[start] = (start, int(min(self.size, offsets[text + 1] - start)), best[0] / len(self.distinct))
        return list(found.values())


_MATCH = "array<struct<label: string, exact: boolean, start: int, words: int, containment: double>>"


def scan(df: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, text: str = "text") -> DataFrame:
    """``df`` with ``n_words`` and ``matches``, the places in each whole text that match a template.

    A match has its label, whether it is a phrase, its first word (from 0), its
    number of words and the share of the template's words that it holds: all for
    phrases, at least nine in ten for the others.  Words are runs of letters and
    digits, with A-Z as a-z; characters beyond ASCII count as letters.  Null and
    empty texts have no words and no matches.  Repeated rows stay; columns named
    as a result are replaced.  The text is read twice, first for the word counts.
    """
    frequencies = word_frequencies(df, templates, text)
    fields = T.StructType.fromDDL(f"n_words long, matches {_MATCH}")
    kind = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("start", pa.int32()), ("words", pa.int32()), ("containment", pa.float64())]))

    def prepare():
        matchers = [_Matcher(t, frequencies) for t in templates]

        def compute(data, starts):
            words = Words(data, starts, ALPHANUMERIC)
            texts, matches = words.text_ids(), [[] for _ in words.counts]
            for matcher in matchers:
                exact = matcher.template.exact
                places = matcher.phrases(words.hashes, texts) if exact else matcher.blocks(words.hashes, words.offsets, texts)
                for start, size, share in places:
                    own = texts[start]
                    place = {"start": int(start - words.offsets[own]), "words": size, "containment": share}
                    matches[own].append({"label": matcher.template.label, "exact": exact} | place)
            return [pa.array(words.counts), pa.array(matches, kind)]

        return compute

    return with_text_columns(df, text, fields, prepare)
