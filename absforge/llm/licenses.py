"""Licence notices in documents, by the Dice coefficient over word bigrams.

Passages of a text are compared with templates, which are short notices and full licence texts: twice the
number of common bigrams over the sum of both. Passages are every line, the text as a whole, and every run of
as many words as the template has, wherever it begins and however its lines are wrapped.

A passage can only be similar enough if it has most bigrams of the template, hence also some of any larger part
of them. Texts are searched for the longest bigrams of each template first, so nearly all are compared with
none. The templates are constants of the expression; no rows are shuffled.
"""

from __future__ import annotations

import math
import re
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIMILARITY = 0.8

# Notices by SPDX identifier, in their usual wording.
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

def full_texts() -> list[tuple[str, str]]:
    """The licence texts that come with the package, by SPDX identifier.

    That of the AGPL is for comparison only: terms without preamble, made from those of the GPL.
    """
    found = (files("absforge.llm") / "license_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found if f.name.endswith(".txt"))


def template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def template_bigrams(text: str) -> list[str]:
    words = template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _words(text: str) -> str:
    """Lower case; anything but letters and digits separates."""
    return rf"regexp_extract_all(lower({text}), r'([\p{{L}}\p{{N}}]+)', 1)"


def _bigrams(words: str) -> str:
    """Pairs of neighbouring words. The words are bound to a name, so they are not made again for each pair."""
    return (f"transform(array({words}), w -> transform(slice(w, 1, greatest(size(w) - 1, 0)), "
            "(x, i) -> concat(x, ' ', get(w, i + 1))))[0]")


def _constant(words: list[str]) -> str:
    return f"split('{'|'.join(words)}', '[|]')"


def _template(name: str, text: str, similarity: float) -> tuple[str, list[str], int]:
    """(SQL of the template, its telling bigrams, how many of these a similar passage has at least)."""
    pairs = template_bigrams(text)
    reach = (2 - similarity) / similarity
    # Bigrams a passage may have beside a template of so many; the small term is for rounding.
    low, high = math.ceil(len(pairs) / reach - 1e-9), math.floor(len(pairs) * reach + 1e-9)
    # A similar passage has at least ``low`` bigrams of the template, so it lacks ``missing`` at most.
    missing = len(pairs) - low
    telling = sorted(pairs, key=lambda p: (-len(p), p))[:2 * missing + 1]
    need = len(telling) - missing
    quoted = name.replace("\\", "\\\\").replace("'", "\\'")
    return (f"named_struct('license', '{quoted}', 'pairs', {_constant(pairs)}, 'telling', {_constant(telling)}, "
            f"'need', {need}, 'low', {low}, 'high', {high}, 'run', {len(template_words(text)) - 1})"), telling, need


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line, license, similarity, notice): every passage that is a licence notice, with its best template.

    ``notices`` are (identifier, text); by default NOTICES and the full texts. ``line`` counts from 1 and is
    where the passage begins; 0 stands for the whole text, which is compared if it has several lines. Equal
    similarities go to the last identifier in alphabetical order. Runs of words are reported where neither
    the whole text nor the line is a notice; of overlapping runs, the one with most in common with its
    template. Null and empty texts have no notices; repeated rows are reported each.
    """
    notices = NOTICES + full_texts() if notices is None else notices
    templates = [_template(name, text, similarity) for name, text in notices if template_bigrams(text)]
    if not templates:
        raise ValueError("no notice has two words")
    telling = ", ".join(f"'{p}'" for p in sorted({p for _, some, _ in templates for p in some}))

    def made(rows: DataFrame, name: str, sql: str) -> DataFrame:
        # Generated, not projected, so that what follows cannot build it a second time.
        return rows.select("*", F.explode(F.array(F.expr(sql))).alias(name))

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text is not null")
    rows = made(rows, "seen", f"array_distinct(filter({_bigrams(_words('text'))}, p -> p in ({telling})))")
    rows = rows.where(F.size("seen") >= min(need for *_, need in templates))
    rows = made(rows, "likely", f"filter(array({', '.join(sql for sql, *_ in templates)}), t -> "
                                "size(seen) >= t.need and size(array_intersect(t.telling, seen)) >= t.need)")
    rows = rows.where(F.size("likely") > 0)

    score = "2 * size(array_intersect(d, t.pairs)) / (size(d) + size(t.pairs))"
    best = (f"array_max(filter(transform(filter(likely, t -> size(d) between t.low and t.high), t -> named_struct("
            f"'similarity', {score}, 'license', t.license)), b -> b.similarity >= {similarity}D))")
    rows = made(rows, "lines", r"split(text, '\n')")
    # The whole text comes first, so a line's place from 0 is its number.
    rows = made(rows, "passages", f"transform(concat(array(if(size(lines) > 1, text, '')), lines), p -> "
                                  f"transform(array(array_distinct({_bigrams(_words('p'))})), d -> {best})[0])")
    # Words with what follows them; those of a line that is a notice are blank, so no template has them.
    rows = made(rows, "tokens", r"""if(passages[0] is not null,
        slice(array(named_struct('line', 0, 'raw', '', 'word', '')), 1, 0),
        flatten(transform(lines, (l, i) -> transform(
            regexp_extract_all(concat(l, '\n'), r'((?:^[^\p{L}\p{N}]+)?[\p{L}\p{N}]+[^\p{L}\p{N}]*)', 1),
            x -> named_struct('line', i + 1, 'raw', x, 'word',
                if(get(passages, i + 1) is null, lower(regexp_extract(x, r'[\p{L}\p{N}]+', 0)), ''))))))""")
    rows = made(rows, "pairs", _bigrams("tokens.word"))
    # A run begins with a bigram of the template that enough others follow; at the end of the text, before it.
    rows = made(rows, "runs", f"""flatten(transform(filter(likely, t -> size(pairs) >= t.run), t -> transform(array(
        filter(transform(pairs, (x, i) -> if(array_contains(t.pairs, x), i, null)), x -> x is not null)), at ->
        filter(transform(array_distinct(transform(filter(at, (x, k) ->
            get(at, k + t.low - 1) - x < t.run), x -> least(x, size(pairs) - t.run))), x ->
            transform(array(array_distinct(slice(pairs, x + 1, t.run))), d -> named_struct(
                'common', size(array_intersect(d, t.pairs)), 'similarity', {score}, 'license', t.license,
                'before', -x, 'words', t.run + 1))[0]), r -> r.similarity >= {similarity}D))[0]))""")
    rows = made(rows, "apart", """aggregate(sort_array(runs, false), slice(runs, 1, 0), (kept, r) -> if(
        exists(kept, k -> -k.before < r.words - r.before and -r.before < k.words - k.before),
        kept, concat(kept, array(r))))""")
    found = r"""concat(
        filter(transform(passages, (b, i) -> named_struct('line', i, 'license', b.license, 'similarity', b.similarity,
            'notice', trim(if(i = 0, text, get(lines, i - 1))))), x -> x.license is not null),
        transform(apart, r -> transform(array(slice(tokens, 1 - r.before, r.words)), x -> named_struct(
            'line', x[0].line, 'license', r.license, 'similarity', r.similarity, 'notice',
            trim(BOTH ' \t\r\n' FROM concat(
                array_join(filter(x, y -> y.line = x[0].line).raw, ''),
                if(element_at(x, -1).line = x[0].line, '', concat(
                    array_join(transform(slice(lines, x[0].line + 1, element_at(x, -1).line - x[0].line - 1),
                                         l -> concat(l, '\n')), ''),
                    array_join(filter(x, y -> y.line = element_at(x, -1).line).raw, '')))))))[0]))"""
    return rows.select("id", F.inline(F.expr(found)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    found = license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumnRenamed("id", "doc_id")
