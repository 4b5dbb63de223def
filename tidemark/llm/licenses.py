"""Licence notices in texts, by matching statistics against a suffix automaton of templates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.batches import with_made_columns

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of common licence notices, by label.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]

#: Words that tell a licence from others with nearly the same name; a notice must have those of its template.
TELLING = frozenset([b"nc", b"nd", b"sa", b"noncommercial", b"noderivatives", b"noderivs", b"sharealike"])

#: Lower case for A-Z, and a space for every ASCII character that is no digit or letter.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: Fewest words of a match that counts, most words of a text between chained matches, least share of a template.
LEAST_MATCH, MOST_GAP, LEAST_COVERAGE = 3, 12, 0.8

RESULT = (
    "n_words long, places array<struct<word: long, label: string>>, "
    "spans array<struct<label: string, first_word: long, last_word: long, coverage: double>>, best_coverage double"
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class TemplateAutomaton:
    """Suffix automaton of several word sequences.

    ``required[t]`` has a bit for the place of each telling word of template t.
    State 0 is the empty match. ``ends[s]`` lists where the words of state s end in
    the templates, ``phrases[s]`` the phrases that end there with their lengths.
    """

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.templates = [(label, len(words_of(text.encode()))) for label, text in templates]
        self.required = [sum(1 << at for at, word in enumerate(words_of(text.encode())) if word in TELLING) for _, text in templates]
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [words_of(text.encode()) for _, text in templates] + [words_of(p.encode()) for p in phrases]
        ends: list[list[tuple[int, int]]] = [[]]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self.extend(last, word)
                ends += [[] for _ in range(len(self.step) - len(ends))]
                ends[last].append((number, at + 1))
        for state in sorted(range(1, len(ends)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] += ends[state]
        self.ends = [[e for e in found if e[0] < len(templates)] for found in ends]
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.step]
        for phrase, label in phrases.items():
            words, state = words_of(phrase.encode()), 0
            for word in words:
                state = self.step[state][word]
            self.phrases[state].append((len(words), label))
        for state in sorted(range(1, len(ends)), key=self.length.__getitem__):
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]
        self.vocabulary = frozenset(self.step[0])

    def add(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.step) - 1

    def separate(self, state: int, word: bytes, target: int) -> int:
        """The state for the matches of ``target`` that are no longer than one word after ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        short = self.add(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = short
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = short
            state = self.link[state]
        return short

    def extend(self, last: int, word: bytes) -> int:
        """Add one word after the sequence that ends in state ``last``; return its new end."""
        if word in self.step[last]:
            return self.separate(last, word, self.step[last][word])
        new, state = self.add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self.separate(state, word, self.step[state][word])
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest template match that ends at each word that has one.

        Words of no template end every match, so only the others are walked through.
        """
        known, step, link, length = self.vocabulary, self.step, self.link, self.length
        state = held = 0
        before = -1
        for at in [i for i, w in enumerate(words) if w in known]:
            if at != before + 1:
                state = held = 0
            word = words[at]
            while word not in step[state]:
                state = link[state]
                held = length[state]
            state, held, before = step[state][word], held + 1, at
            yield at, state, held

    def scan(self, text: bytes) -> dict:
        words = words_of(text)
        places, long = [], []
        for at, state, held in self.matches(words):
            for size, label in self.phrases[state]:
                if size <= held:
                    places.append({"word": at - size + 1, "label": label})
            if held >= LEAST_MATCH:
                if long and long[-1][0] == at - 1 and long[-1][2] == held - 1:
                    long.pop()
                long.append((at, state, held))
        spans, best = self.chain(long)
        return {"n_words": len(words), "places": places, "spans": spans, "best_coverage": 1.0 if places else best}

    def chain(self, long: list[tuple[int, int, int]]) -> tuple[list[dict], float]:
        """Join matches that follow one another both in the text and in a template.

        Returns the chains that cover enough of their template, its telling words
        included, and the largest coverage of any chain.
        """
        open_chains: dict[int, list[int]] = {}
        done = []
        for at, state, held in long:
            for template, end in self.ends[state]:
                start, chain = at - held + 1, open_chains.get(template)
                places = (1 << end) - (1 << (end - held))
                if chain and start - chain[1] <= MOST_GAP and end > chain[2]:
                    chain[3] += min(held, end - chain[2])
                    chain[1:3] = at, end
                    chain[5] |= places
                else:
                    open_chains[template] = chain = [start, at, end, held, template, places]
                    done.append(chain)
        spans, best = [], 0.0
        for first, last, _, covered, template, places in done:
            label, size = self.templates[template]
            best = max(best, covered / size)
            if covered >= LEAST_COVERAGE * size and not self.required[template] & ~places:
                spans.append({"label": label, "first_word": first, "last_word": last, "coverage": covered / size})
        return spans, best


def scan_licenses(df: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add a struct ``licenses`` with what each text says about licences.

    It holds ``n_words``, the ``places`` of the phrases (first word and label), the
    ``spans`` that cover a template by 0.8 or more with all its telling words, and ``best_coverage`` (1 with a
    phrase). Words are runs of digits, letters and non-ASCII characters, counted
    from 0. Null counts as the empty text, which has no words.
    """

    kind = to_arrow_type(T.StructType.fromDDL(RESULT))

    def prepare():
        automaton = TemplateAutomaton(templates, phrases)
        return lambda texts: [pa.array([automaton.scan(t.encode()) for t in texts.to_pylist()], kind)]

    return with_made_columns(df, text, f"licenses struct<{RESULT}>", prepare)


def license_summary(scanned: DataFrame) -> DataFrame:
    """Counts, first and last place, labels and score of each scanned document."""
    places, spans = F.col("licenses.places"), F.col("licenses.spans")
    named = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places["word"]).alias("first_word"),
        F.array_max(places["word"]).alias("last_word"),
        named(places["label"]).alias("base_labels"),
        named(F.concat(places["label"], spans["label"])).alias("labels"),
        F.least(F.col("licenses.best_coverage"), F.lit(1.0)).alias("score"),
    )
