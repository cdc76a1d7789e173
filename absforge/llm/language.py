"""Language identification by interpolated Kneser-Ney character models.

One model per language gives the probability of each character after the three before it. The n-grams of
all languages share one sorted hash array per order, with a column of log-probabilities per language, so
a text is scored in all languages by one search per character. The language with the lowest cross-entropy
per character wins. A document is rejected when even that is beyond what the language's own documents
reach in a part of the sample kept for calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from absforge.llm.sampling import sample_by_group
from absforge.session import ship_package

ORDER = 4
DISCOUNT = 0.75
# The bound of the sample the models are fitted on.
DOCS_PER_LANGUAGE = 1500
# Characters counted per language; a sampled text beyond it is not begun.
CHARS_PER_LANGUAGE = 1_500_000
# One calibration document in so many may lie beyond the limit, which is then widened by SLACK.
REJECTED_SHARE = 1 / 500
SLACK = 1.5
# Short texts vary more. From each of these lengths on, limits come from pieces of that length, and from the last
# on from whole texts.
LENGTHS = (1, 3, 6, 12, 25, 50, 100, 200)
PIECES_PER_TEXT = 4
UNDETERMINED = "und"

SPACE = np.uint32(32)
BASES = [np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in range(ORDER)]
CHUNK = 1 << 19


class Models(NamedTuple):
    languages: list[str]
    grams: list[np.ndarray]     # per order: sorted hashes of n-grams
    logs: list[np.ndarray]      # per order: log-probability of the last character, a column per language
    contexts: list[np.ndarray]  # per order: sorted hashes of contexts
    backoff: list[np.ndarray]   # per order: log-weight of the lower order after that context
    unseen: float               # log-probability of a character outside the alphabet
    limit: np.ndarray           # highest accepted cross-entropy per length and language


_LETTERS: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def normalized(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code points, text of each, letters per text): lower case, each run of other characters one space.

    Every text starts with a space.
    """
    low = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(low)).encode("utf-32-le", "replace"), np.uint32)
    text = np.repeat(np.arange(len(low)), np.fromiter(map(len, low), np.int64, len(low)) + 1)
    letter = letters()[codes]
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1] | (text[1:] != text[:-1])
    return (np.where(letter, codes, SPACE)[keep], text[keep],
            np.bincount(text[letter], minlength=len(low)))


def gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each order, the hash of the characters up to every position (shorter at the very start)."""
    wide = codes.astype(np.uint64) + np.uint64(1)
    out = [wide]
    for n in range(1, ORDER):
        longer = out[-1].copy()
        longer[n:] += wide[:-n] * BASES[n]
        out.append(longer)
    return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys


def _context(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of n-grams without their last character."""
    return hashes - (codes.astype(np.uint64) + np.uint64(1))


def build(samples: dict[str, list[str]]) -> Models:
    """Models of the given texts per language."""
    languages = sorted(samples)
    counts: list[list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]] = [[] for _ in range(ORDER)]
    for language in languages:
        codes, text, _ = normalized(samples[language])
        start = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        place = np.arange(len(codes)) - np.repeat(start, np.diff(np.append(start, len(codes))))
        hashes = gram_hashes(codes)
        longer = None
        for n in range(ORDER, 0, -1):
            use = place >= n - 1
            if longer is None:
                grams, first, number = np.unique(hashes[n - 1][use], return_index=True, return_counts=True)
            else:  # lower orders count the different characters seen before, not occurrences
                grams, first, number = np.unique(hashes[n - 1][longer], return_index=True, return_counts=True)
            where = (np.flatnonzero(use) if longer is None else longer)[first]
            counts[n - 1].append((grams, number, codes[where], hashes[n - 2][where] if n > 1 else grams))
            longer = where
    alphabet = np.unique(np.concatenate([grams for grams, *_ in counts[0]]))
    unseen = -np.log(len(alphabet) + 1.0)
    lower = np.full((1, len(languages)), np.exp(unseen))
    below = np.zeros(1, np.uint64)
    tables: list[tuple[np.ndarray, ...]] = []
    for n, per_language in enumerate(counts, 1):
        grams, at = np.unique(np.concatenate([g for g, *_ in per_language]), return_index=True)
        last = np.concatenate([c for _, _, c, _ in per_language])[at]
        suffix = np.concatenate([s for *_, s in per_language])[at]
        before = _context(grams, last)
        contexts, inside = np.unique(before, return_inverse=True)
        number = np.zeros((len(grams), len(languages)))
        for i, (own, own_number, *_) in enumerate(per_language):
            number[np.searchsorted(grams, own), i] = own_number
        total = np.zeros((len(contexts), len(languages)))
        kinds = np.zeros_like(total)
        np.add.at(total, inside, number)
        np.add.at(kinds, inside, number > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        under = lower[np.searchsorted(below, suffix)] if n > 1 else lower
        chance = np.maximum(number - DISCOUNT, 0) / np.maximum(total, 1)[inside] + weight[inside] * under
        tables.append((grams, np.log(chance).astype(np.float32), contexts, np.log(weight).astype(np.float32)))
        lower, below = chance, grams
    return Models(languages, *(list(x) for x in zip(*tables)), unseen,
                  np.full((len(LENGTHS), len(languages)), np.inf))


def log_probabilities(models: Models, codes: np.ndarray, hashes: list[np.ndarray]) -> np.ndarray:
    """Log-probability of every character in every language."""
    at, known = _find(models.grams[-1], hashes[-1])
    out = models.logs[-1][at]
    todo = np.flatnonzero(~known)
    out[todo] = 0
    for n in range(ORDER - 1, -1, -1):
        if not len(todo):
            break
        # ``todo`` was not found with n + 1 characters: weigh by that context and look one order lower.
        at, known = _find(models.contexts[n], _context(hashes[n][todo], codes[todo]))
        out[todo] += np.where(known[:, None], models.backoff[n][at], 0)
        if n == 0:
            out[todo] += models.unseen
            break
        at, known = _find(models.grams[n - 1], hashes[n - 1][todo])
        out[todo[known]] += models.logs[n - 1][at[known]]
        todo = todo[~known]
    return out


def score(models: Models, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(summed log-probability per text and language, characters, letters)."""
    codes, text, n_letters = normalized(texts)
    total = np.zeros((len(texts), len(models.languages)))
    # A gap before each text, of a character that no model knows, keeps it apart from the text before.
    gap = ORDER - 1
    place = np.arange(len(codes)) + gap * (text + 1)
    spaced = np.zeros(len(codes) + gap * len(texts), np.uint32)
    spaced[place] = codes
    owner = np.full(len(spaced), -1)
    owner[place] = text
    for at in range(0, len(spaced), CHUNK):
        low = max(at - gap, 0)
        part = spaced[low:at + CHUNK]
        own = owner[at:at + CHUNK]
        logs = log_probabilities(models, part, gram_hashes(part))[at - low:][own >= 0]
        own = own[own >= 0]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
        if len(first):
            total[own[first]] += np.add.reduceat(logs, first, axis=0, dtype=np.float64)
    return total, np.bincount(text, minlength=len(texts)), n_letters


def calibrated(models: Models, samples: dict[str, list[str]]) -> Models:
    """Limits that nearly all of the given documents of each language meet."""
    limit = models.limit.copy()
    for i, language in enumerate(models.languages):
        texts = samples.get(language, [])
        for k, size in enumerate(LENGTHS):
            whole = size == LENGTHS[-1]
            parts = texts if whole else [t[at:at + size] for t in texts for at in range(
                0, min(len(t) - size + 1, PIECES_PER_TEXT * size), size)]
            if parts:
                total, chars, n_letters = score(models, parts)
                entropy = (-total[:, i] / chars)[(chars >= size) if whole else (n_letters > 0)]
                if len(entropy):
                    limit[k, i] = SLACK * np.quantile(entropy, 1 - REJECTED_SHARE)
    return models._replace(limit=limit)


def fit(docs: DataFrame, learn: Column | None = None, text_col: str = "text", id_col: str = "doc_id",
        lang_col: str = "lang") -> Models:
    """Models of the languages in ``lang_col``, from at most DOCS_PER_LANGUAGE documents of each.

    ``learn`` selects the rows that may be learned from (all by default); a fifth of the sample calibrates.
    """
    rows = docs.where(learn) if learn is not None else docs
    rows = rows.select(rows[id_col].alias("id"), rows[text_col].alias("text"), rows[lang_col].alias("lang"))
    picked = sample_by_group(rows.select("id", "text", "lang"), F.col("lang"), DOCS_PER_LANGUAGE)
    train: dict[str, list[str]] = {}
    held: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    for row in sorted(picked.select("group", "id", "text").toLocalIterator(), key=lambda r: (r.group, r.id, r.text)):
        seen = size.setdefault(row.group, 0)
        if seen < CHARS_PER_LANGUAGE:
            known = train.setdefault(row.group, [])
            (known if len(known) <= 4 * len(held.get(row.group, [])) + 3 else held.setdefault(row.group, [])
             ).append(row.text)
            size[row.group] = seen + len(row.text)
    return calibrated(build(train), held) if train else Models([], [], [], [], [], 0.0, np.zeros((len(LENGTHS), 0)))


def with_language(docs: DataFrame, models: Models, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with lang_pred, lang_score and lang_rejected.

    ``lang_score`` is the probability of the language among the known ones, all equally likely before.
    Texts without a letter (null, empty) get 'und', score 0 and are rejected; so does every text if no
    language was learned. Equal scores go to the first language in alphabetical order.
    """
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(models)
    added = ["lang_pred", "lang_score", "lang_rejected"]
    kept = docs.drop(*added)
    names = [*kept.columns, *added]
    place = [c.lower() for c in kept.columns].index(text_col.lower())
    schema = StructType([*kept.schema, *(StructField(name, kind) for name, kind in zip(
        added, (StringType(), DoubleType(), BooleanType())))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = known.value
        for batch in batches:
            texts, row = batch.column(place), 0
            while row < len(batch):
                to, size = row, 0
                part = []
                while to < len(batch) and size < CHUNK:
                    part.append(texts[to].as_py())
                    size += len(part[-1] or "")
                    to += 1
                yield pa.record_batch([*batch.slice(row, to - row).columns, *_decide(models, part)],
                                      names)
                row = to

    return kept.mapInArrow(run, schema)


def _decide(models: Models, texts: list[str | None]) -> list[pa.Array]:
    if not models.languages:
        n = len(texts)
        return [pa.array([UNDETERMINED] * n), pa.array(np.zeros(n)), pa.array(np.ones(n, bool))]
    total, chars, n_letters = score(models, texts)
    best = total.argmax(axis=1)
    top = total[np.arange(len(texts)), best]
    some = n_letters > 0
    chance = np.where(some, 1 / np.exp(total - top[:, None]).sum(axis=1), 0)
    length = np.searchsorted(LENGTHS, np.maximum(chars, 1), side="right") - 1
    rejected = ~some | (-top / np.maximum(chars, 1) > models.limit[length, best])
    names = np.array([*models.languages, UNDETERMINED], object)
    return [pa.array(names[np.where(some, best, len(models.languages))], pa.string()), pa.array(chance),
            pa.array(rejected)]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models of the labelled documents outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = with_language(docs.select("doc_id", "text"), fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))
