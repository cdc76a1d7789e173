"""Parse article XML into nested columns, once per file, on the executors.

This is the single Python step of article extraction. Each Arrow batch of (path, content) rows is
parsed with the standard-library expat parser, keeping comments and processing instructions as
nodes (they split text and count as children). Only the structure later steps need is returned:

* ``well_formed`` / ``parse_error``   - is the file a well-formed XML 1.0 document?
* ``ids``          - every ``article-id`` element in document order: type, first direct text node
                     and whether it sits inside a ``sub-article``
* ``abstract_children`` / ``body_children`` - child-node counts of the first ``abstract``/``body``
* ``abstract_parts`` / ``body_parts`` - per child node ("section") of that element, the raw text
                     fragments of its ``title`` and ``p`` descendants, in document order

Trimming, filtering and rendering of fragments happen afterwards as Spark column expressions.
Element names are compared with any namespace removed. Walks are iterative, so deep nesting is safe.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from absforge.functions.batches import in_slices
from absforge.session import ship_package

FRAGMENT = pa.struct([("kind", pa.string()), ("text", pa.string())])
ID_ENTRY = pa.struct([("id_type", pa.string()), ("value", pa.string()),
                      ("in_sub_article", pa.bool_())])

PARSED_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()),
    ("well_formed", pa.bool_()),
    ("parse_error", pa.string()),
    ("ids", pa.list_(ID_ENTRY)),
    ("abstract_children", pa.int32()),
    ("body_children", pa.int32()),
    ("abstract_parts", pa.list_(pa.list_(FRAGMENT))),
    ("body_parts", pa.list_(pa.list_(FRAGMENT))),
])

PARSED_SCHEMA = (
    "path string, well_formed boolean, parse_error string, "
    "ids array<struct<id_type:string,value:string,in_sub_article:boolean>>, "
    "abstract_children int, body_children int, "
    "abstract_parts array<array<struct<kind:string,text:string>>>, "
    "body_parts array<array<struct<kind:string,text:string>>>"
)


def _local(tag) -> str | None:
    """Element name without namespace; None for comments and processing instructions."""
    if not isinstance(tag, str):
        return None
    return tag[tag.index("}") + 1:] if tag[:1] == "{" else tag


def _direct_text_nodes(el) -> list[str]:
    """The element's own text nodes in order: its text, then the tail of each child node."""
    nodes = [el.text] if el.text else []
    nodes.extend(child.tail for child in el if child.tail)
    return nodes


def _first_text(el) -> str | None:
    nodes = _direct_text_nodes(el)
    return nodes[0] if nodes else None


def section_fragments(section) -> list[dict]:
    """Raw fragments of one section: text nodes of title/p descendants, in document order.

    A title or p yields its own direct text nodes and is not entered; any other element is entered
    and its own text ignored. The section's own text is never read.
    """
    out: list[dict] = []
    if _local(section.tag) is None:
        return out
    stack = [iter(section)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            continue
        name = _local(child.tag)
        if name is None:
            continue
        if name in ("title", "p"):
            out.extend({"kind": name, "text": t} for t in _direct_text_nodes(child))
        else:
            stack.append(iter(child))
    return out


_PROLOG = rb"\A(?:\xef\xbb\xbf)?(?>(?:\s+|<\?.*?\?>|<!--.*?-->)*)"
_LITERAL = rb"(?:\"[^\"]*\"|'[^']*')"
_EXTERNAL_DTD = re.compile(
    rb"(" + _PROLOG + rb"<!DOCTYPE\s+[^\s>\[]+)\s+(?:PUBLIC\s+" + _LITERAL + rb"|SYSTEM)\s+" + _LITERAL, re.S)
_ENCODING = re.compile(rb"\A<\?xml[^>]*?\sencoding\s*=\s*[\"']([A-Za-z0-9._-]+)[\"']")


def _parse_xml(data: bytes | str):
    parser = ET.XMLParser(target=ET.TreeBuilder(insert_comments=True, insert_pis=True))
    parser.feed(data)
    return parser.close()


def read_xml(data: bytes):
    """The root element of a document in any encoding Python knows.

    The name of an external DTD is taken out first: the DTD is never read, and with its name there the
    parser would let undefined entities in attributes pass.
    """
    data = _EXTERNAL_DTD.sub(rb"\1", data, count=1)
    try:
        return _parse_xml(data)
    except (ValueError, LookupError):
        declared = _ENCODING.match(data)
        if not declared:
            raise
        # The parser itself reads single-byte encodings and Unicode only.
        return _parse_xml(data.decode(declared[1].decode("ascii")))


def parse_document(data: bytes | None) -> dict:
    """Parse one file's bytes into the parsed-row fields (without path)."""
    row = {"well_formed": False, "parse_error": None, "ids": None, "abstract_children": None,
           "body_children": None, "abstract_parts": None, "body_parts": None}
    if data is None:
        row["parse_error"] = "no content"
        return row
    try:
        root = read_xml(data)
    except ET.ParseError as exc:
        row["parse_error"] = f"not well-formed XML: {exc}"
        return row
    except (ValueError, LookupError, UnicodeError) as exc:
        row["parse_error"] = f"cannot decode: {exc}"
        return row

    ids: list[dict] = []
    abstract = body = None
    inside_sub: set[int] = set()
    # Document order (pre-order) from the C iterator; a sub-article is met before its content.
    for el in root.iter():
        name = _local(el.tag)
        if name is None:
            continue
        if name == "article-id":
            ids.append({"id_type": el.attrib.get("pub-id-type"), "value": _first_text(el),
                        "in_sub_article": id(el) in inside_sub})
        elif name == "abstract":
            if abstract is None:
                abstract = el
        elif name == "body":
            if body is None:
                body = el
        elif name == "sub-article":
            inside_sub.update(id(x) for x in el.iter())

    row["well_formed"] = True
    row["ids"] = ids
    if abstract is not None:
        row["abstract_children"] = len(abstract)
        row["abstract_parts"] = [section_fragments(s) for s in abstract]
    if body is not None:
        row["body_children"] = len(body)
        row["body_parts"] = [section_fragments(s) for s in body]
    return row


def _parse_batches(keep: tuple[str, ...]):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            rows = []
            for path, content in zip(paths, contents):
                row = parse_document(content)
                row["path"] = path
                rows.append(row)
            parsed = pa.RecordBatch.from_pylist(rows, schema=PARSED_ARROW_SCHEMA)
            if keep:
                parsed = pa.RecordBatch.from_arrays(
                    parsed.columns + [batch.column(c) for c in keep],
                    names=PARSED_ARROW_SCHEMA.names + list(keep))
            yield parsed
    return parse


def parse_articles(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse a (path, content) DataFrame of XML files into one parsed row per file.

    Only ``path``, ``content`` and the ``keep`` columns (passed through unchanged, e.g. a length
    or a digest computed in the same scan) cross into Python, so the scan reads just those.
    """
    ship_package(files.sparkSession)
    keep = tuple(keep)
    schema = StructType(_parsed_struct().fields + [files.schema[c] for c in keep])
    return files.select("path", "content", *keep).mapInArrow(_parse_batches(keep), schema)


def _parsed_struct() -> StructType:
    return StructType.fromDDL(PARSED_SCHEMA)
