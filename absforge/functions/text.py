"""Text rules as Spark column expressions: white space, sentence boundaries and word tokens.

Everything here is built from Spark's own string, regular-expression and array functions, so it
runs in the JVM with no Python worker (the higher-order `transform` of the sentence rule is
evaluated interpreted inside the generated stage). The rules are deliberately explicit (a fixed
boundary rule and a Penn-Treebank-style token rule) so that results are reproducible on any
engine; they approximate, but do not claim to equal, a trained statistical sentence splitter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white-space character, the same set as Python's str.isspace().
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
# The same set spelled out, for the trim functions (which take a set of characters).
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
            + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")

# Marks a sentence boundary inside a string. The only white space of normalized text is ' '.
BREAK = "\n"
# Stands in for an ellipsis while periods are split.
_ELLIPSIS = "\t"

# Abbreviations that do not end a sentence, for callers without a list of their own.
DEFAULT_ABBREVIATIONS = (
    "e.g.", "i.e.", "al.", "Fig.", "Figs.", "vs.", "Dr.", "approx.", "ca.", "cf.", "Eq.", "Eqs.",
    "Ref.", "Refs.", "No.", "Nos.", "Tab.", "resp.", "Suppl.", "Prof.", "St.", "Inc.", "Ltd.", "Co.",
    "Jan.", "Feb.", "Mar.", "Apr.", "Aug.", "Sept.", "Oct.", "Nov.", "Dec.",
    "spp.", "sp.", "var.", "min.", "max.", "vol.", "pp.")

# The six in-band structure markers of the marked text.
SENT_START, SENT_END = "<s>", "</s>"
TITLE_START, TITLE_END = "<t>", "</t>"
SEC_START, SEC_END = "<sec>", "</sec>"

# Markers removed from the vocabulary after the frequency cap.
VOCAB_DROPPED_MARKERS = (SENT_START, SENT_END, SEC_START, SEC_END)


# A white-space run that is not already a single ' ': two or more characters, or one other
# white-space character. Lone spaces, by far the most common case, are left untouched.
_WS_TO_COLLAPSE = WS + "{2,}|" + WS[:-1] + "&&[^ ]]"


def normalize_ws(col: Column) -> Column:
    """Replace every run of Unicode white space with one space and trim the ends."""
    # After collapsing, the only white space left is ' ', which is what trim removes.
    return F.trim(collapse_ws(col))


def collapse_ws(col: Column) -> Column:
    """Replace every run of Unicode white space with one space, without trimming."""
    return F.regexp_replace(col, _WS_TO_COLLAPSE, " ")


def rstrip_ws(col: Column) -> Column:
    """Remove trailing Unicode white space."""
    return F.rtrim(col, F.lit(WS_CHARS))


def _exempt_word(piece: Column, abbreviations: Sequence[str]) -> Column:
    """True when the word ending ``piece`` (a candidate sentence) must not end a sentence."""
    abbrevs = sorted({a for a in abbreviations if a})
    word = F.ltrim(F.rtrim(F.substring_index(piece, " ", -1), F.lit('")]')), F.lit('(["'))
    listed = (word.isin(*abbrevs) & word.endswith(".")) if abbrevs else F.lit(False)
    return listed | word.rlike(r"^\p{L}\.$")


def sentence_candidates(text: Column) -> Column:
    """Single-spaced text cut wherever a sentence may end.

    That is at a space with '.', '!' or '?' (then any run of '"', ')' or ']') before it and an uppercase
    letter, a decimal digit, '"', '(', '[' or '<' after it.
    """
    return F.split(F.regexp_replace(
        text, r"([.!?][\")\]]*) (?=[\p{Lu}\p{Nd}\"(\[<])", "$1" + BREAK), BREAK)


def join_candidates(pieces: Column, goes_on: Callable[[Column, Column], Column]) -> Column:
    """Candidates put together with BREAK, or with a space after each (piece, index) where the sentence goes on."""
    glued = F.transform(pieces, lambda piece, i: F.concat(
        piece, F.when(goes_on(piece, i), F.lit(" ")).otherwise(F.lit(BREAK))))
    # Every piece got a separator; the last one's is dropped (text never ends in a space).
    return F.rtrim(F.array_join(glued, ""), F.lit(" " + BREAK))


def mark_sentence_breaks(text: Column, abbreviations: Sequence[str]) -> Column:
    """Replace each sentence-boundary space of single-spaced text with BREAK.

    Candidates are marked with one regular expression; those after an abbreviation or an initial turn back into
    spaces, which takes a look at the last word before each candidate (a hash lookup).
    """
    return join_candidates(sentence_candidates(text), lambda piece, i: _exempt_word(piece, abbreviations))


def split_sentences(text: Column, abbreviations: Sequence[str]) -> Column:
    """Array of the sentences of single-spaced text, in order (empty text gives [''])."""
    return F.split(mark_sentence_breaks(text, abbreviations), BREAK)


def tokenize(text: Column, abbreviations: Sequence[str], normalized: bool = False) -> Column:
    """Word-tokenize and lowercase text; tokens joined by single spaces. Null gives null.

    Splits off ; @ # $ % & ? ! brackets, '...', '--', ',' and ':' unless a digit follows, a period
    at the end of the text or at a sentence boundary, ASCII double quotes (`` at a word start,
    '' elsewhere) and the clitics n't 's 'm 'd 'll 're 've and a word-final apostrophe; 'cannot'
    becomes 'can not'. The six structure markers come back whole.

    ``normalized=True`` skips the initial white-space normalization for text that is already
    single-spaced and trimmed (the extracted abstract and full text are).
    """
    t = text if normalized else normalize_ws(text)
    t = mark_sentence_breaks(t, abbreviations)
    t = F.replace(t, F.lit("..."), F.lit(_ELLIPSIS))
    # Periods that end a sentence or the text, keeping any closing quote or bracket after them.
    t = F.regexp_replace(t, r"\.([\")\]]*)(" + BREAK + "|$)", " .$1$2")
    t = F.replace(t, F.lit(BREAK), F.lit(" "))
    # Double quotes: opening at the start, after a space or after an opening bracket.
    t = F.regexp_replace(t, r"\"(?<=(?:^|[ (\[{<])\")", " `` ")
    t = F.replace(t, F.lit('"'), F.lit(" '' "))
    t = F.replace(t, F.lit(_ELLIPSIS), F.lit(" ... "))
    t = F.regexp_replace(t, r"--|[;@#$%&?!()\[\]{}<>]|[,:](?!\p{Nd})", " $0 ")
    t = F.lower(F.concat(F.lit(" "), t, F.lit(" ")))
    # Clitics at a word end, after a character that is neither a quote nor a space. The text is
    # lowercase from here on, so the patterns can start with literals.
    t = F.regexp_replace(t, r"'(?<=[^' ]')(?:s|m|d|ll|re|ve)?(?= )", " $0")
    t = F.regexp_replace(t, r"n't(?<=[^' ]n't)(?= )", " $0")
    t = F.regexp_replace(t, r"cannot(?<= cannot)(?= )", "can not")
    # Only plain spaces are left to collapse: other white space was normalized at the start.
    t = F.trim(F.regexp_replace(t, " {2,}", " "))
    return F.regexp_replace(t, r"< (/?(?:sec|s|t)) >", "<$1>")


def split_tokens(text: Column) -> Column:
    """Array of white-space tokens with empty tokens dropped."""
    return F.filter(F.split(text, WS + "+"), lambda tok: tok != "")


def count_token(text: Column, token: str) -> Column:
    """Number of white-space tokens of text equal to token."""
    return F.size(F.filter(F.split(text, WS + "+"), lambda tok: tok == token)).cast("long")
