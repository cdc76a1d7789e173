"""Article extraction: from parsed XML to id, marked abstract and marked full text.

All steps after the parser are Spark column expressions over the nested ``*_parts`` arrays
(higher-order ``transform``/``filter`` plus string functions), so a file's whole extraction,
including the completeness filter, runs in the same stage as the parse with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from absforge.functions import text as tx
from absforge.operators.parse import parse_articles


SECTIONS_TYPE = "array<struct<section_idx:int,text:string>>"


def file_name(path: Column) -> Column:
    """The part of a path after the last '/', or the whole path without one."""
    return F.substring_index(path, "/", -1)


def pmc_id(ids: Column) -> Column:
    """The first direct text of the last article-id of type 'pmc'.

    Null when there is no such id, when any article-id lacks a type, or when any 'pmc' id has no
    direct text (so a sub-article's id overrides the main one).
    """
    untyped = F.exists(ids, lambda x: x["id_type"].isNull())
    empty_pmc = F.exists(ids, lambda x: (x["id_type"] == "pmc") & x["value"].isNull())
    last = F.try_element_at(F.filter(ids, lambda x: x["id_type"] == "pmc"), F.lit(-1))
    return F.when(untyped | empty_pmc, F.lit(None).cast("string")).otherwise(last["value"])


def _render_fragment(kind: Column, text: Column) -> Column:
    """Strip bracket runs from a kept fragment and mark it if it is a title."""
    text = F.ltrim(F.rtrim(F.ltrim(F.rtrim(text, F.lit("(")), F.lit(")")), F.lit("[")), F.lit("]"))
    return F.when(kind == "title", F.concat(F.lit(tx.TITLE_START), text, F.lit(tx.TITLE_END))
                  ).otherwise(text)


def _section_text(frags: Column) -> Column:
    """One section's string: kept fragments (trailing white space stripped, longer than one
    character) with brackets trimmed and titles marked, joined by single spaces.

    Dropped fragments become null, which array_join skips: one pass over the fragments."""
    def one(f: Column) -> Column:
        text = tx.rstrip_ws(f["text"])
        return F.when(F.length(text) > 1, _render_fragment(f["kind"], text))
    return F.array_join(F.transform(frags, one), " ")


def section_texts(parts: Column) -> Column:
    """One string per section (child node), in order."""
    return F.transform(parts, _section_text)


def _normalized_sections(parts: Column) -> Column:
    """array<struct<section_idx, text>> with each section's text white-space normalized."""
    return F.transform(parts, lambda frags, i: F.struct(
        i.alias("section_idx"), tx.normalize_ws(_section_text(frags)).alias("text")))


def abstract_sections(abstract_parts: Column, abstract_children: Column) -> Column:
    """Kept abstract sections as array<struct<section_idx, text>>; null without an abstract.

    Abstracts with fewer than two child nodes keep nothing; the rest keep sections whose
    normalized text has at least 4 characters.
    """
    kept = F.filter(_normalized_sections(abstract_parts), lambda s: F.length(s["text"]) >= 4)
    return F.when(abstract_children >= 2, kept).when(
        abstract_children.isNotNull(), F.array().cast(SECTIONS_TYPE))


def body_sections(body_parts: Column) -> Column:
    """Kept body sections (more than five words) as array<struct<section_idx, text>>,
    with white space normalized; null without a body.

    Normalizing keeps every word and leaves single spaces between them, so more than five
    words means at least five spaces.
    """
    def spaces(t: Column) -> Column:
        return F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit("")))
    return F.filter(_normalized_sections(body_parts), lambda s: spaces(s["text"]) >= 5)


def render_abstract(sections: Column, abbreviations: Sequence[str]) -> Column:
    """'<sec><s>sentence </s> ...</sec> <sec>...</sec>'; null if no section is kept."""
    def one_section(s: Column) -> Column:
        sentences = tx.split_sentences(s["text"], abbreviations)
        marked = F.transform(sentences, lambda x: F.concat(
            F.lit(tx.SENT_START), x, F.lit(" " + tx.SENT_END)))
        return F.concat(F.lit(tx.SEC_START), F.array_join(marked, " "), F.lit(tx.SEC_END))
    rendered = F.array_join(F.transform(sections, one_section), " ")
    return F.when(F.size(sections) > 0, rendered)


def render_full_text(sections: Column) -> Column:
    """'<sec> text </sec> ...' with white space collapsed, no leading space and no space before
    '.' or ','; null if shorter than 10 characters or without a body."""
    rendered = F.array_join(F.transform(sections, lambda s: F.concat(
        F.lit(tx.SEC_START + " "), s["text"], F.lit(" " + tx.SEC_END))), " ")
    # Kept section texts are already single-spaced and trimmed and every render starts with
    # '<sec>', so the joined string has no white-space run to collapse and no leading space.
    text = F.replace(F.replace(rendered, F.lit(" ."), F.lit(".")), F.lit(" ,"), F.lit(","))
    return F.when(F.length(text) >= 10, text)


def with_sections(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add the kept abstract and body sections of each parsed file."""
    return parsed.select(
        "path", "well_formed", "ids",
        abstract_sections(F.col("abstract_parts"), F.col("abstract_children")).alias("abs_sections"),
        body_sections(F.col("body_parts")).alias("body_sections"),
        *keep,
    )


def article_fields(parsed: DataFrame, abbreviations: Sequence[str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per parsed file: path, file_name, pmc_id, abstract, full_text (nulls kept),
    plus any ``keep`` columns passed through the parser."""
    sections = with_sections(parsed, keep)
    return sections.select(
        "path",
        file_name(F.col("path")).alias("file_name"),
        pmc_id(F.col("ids")).alias("pmc_id"),
        render_abstract(F.col("abs_sections"), abbreviations).alias("abstract"),
        render_full_text(F.col("body_sections")).alias("full_text"),
        *keep,
    )


def filter_complete_articles(fields: DataFrame) -> DataFrame:
    """Keep rows with a pmc id, an abstract and a full text (an empty string is not null).

    The test runs on the projected row inside a generator: a plain filter would be pushed below
    the projection with the rendering expressions inlined, evaluating them twice per file.
    """
    row = F.struct(*[F.col(c) for c in fields.columns])
    kept = F.filter(F.array(row), lambda r: r["pmc_id"].isNotNull() & r["abstract"].isNotNull()
                    & r["full_text"].isNotNull())
    return fields.select(F.inline(kept))


def extract_articles(files: DataFrame, abbreviations: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Complete articles of a (path, content) DataFrame of article files, with its ``keep`` columns."""
    return filter_complete_articles(article_fields(parse_articles(files, keep), abbreviations, keep))
