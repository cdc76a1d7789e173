"""Straightforward single-process versions of the rules, for checking the Spark jobs.

They are written independently of the library: a DOM walk with explicit text nodes, a
character scanner for sentences and tokens, and plain Python counting.
"""

from __future__ import annotations

import hashlib
import unicodedata
import xml.etree.ElementTree as ET
from collections import Counter
from xml.dom import Node, minidom

MARKERS = {"< sec >": "<sec>", "< /sec >": "</sec>", "< s >": "<s>", "< /s >": "</s>",
           "< t >": "<t>", "< /t >": "</t>"}


def well_formed(data: bytes) -> bool:
    try:
        parser = ET.XMLParser(target=ET.TreeBuilder(insert_comments=True, insert_pis=True))
        parser.feed(data)
        parser.close()
        return True
    except Exception:
        return False


def local(node) -> str | None:
    if node.nodeType != Node.ELEMENT_NODE:
        return None
    name = node.tagName
    return name.split(":", 1)[1] if ":" in name else name


def children(node):
    """Child nodes with adjacent text and CDATA merged into one text node."""
    out = []
    for ch in node.childNodes:
        if ch.nodeType in (Node.TEXT_NODE, Node.CDATA_SECTION_NODE):
            if out and isinstance(out[-1], str):
                out[-1] += ch.data
            else:
                out.append(ch.data)
        else:
            out.append(ch)
    return out


def direct_texts(node) -> list[str]:
    return [c for c in children(node) if isinstance(c, str) and c]


def preorder(node):
    stack = [node]
    while stack:
        n = stack.pop()
        if n.nodeType == Node.ELEMENT_NODE:
            yield n
            stack.extend(reversed([c for c in n.childNodes if c.nodeType == Node.ELEMENT_NODE]))


def is_ws(ch: str) -> bool:
    return ch.isspace()


def fragments(section) -> list[tuple[str, str]]:
    out = []
    if section.nodeType != Node.ELEMENT_NODE:
        return out

    def walk(n):
        for ch in n.childNodes:
            name = local(ch)
            if name is None:
                continue
            if name in ("title", "p"):
                out.extend((name, t) for t in direct_texts(ch))
            else:
                walk(ch)
    walk(section)
    return out


def section_text(section) -> str:
    parts = []
    for kind, text in fragments(section):
        text = text.rstrip()
        if len(text) <= 1:
            continue
        text = text.rstrip("(").lstrip(")").rstrip("[").lstrip("]")
        parts.append(f"<t>{text}</t>" if kind == "title" else text)
    return " ".join(parts)


def norm(text: str) -> str:
    return " ".join(text.split())


def section_nodes(el):
    """Child nodes that count as sections: elements, comments and PIs (not text)."""
    return [c for c in el.childNodes if c.nodeType in (
        Node.ELEMENT_NODE, Node.COMMENT_NODE, Node.PROCESSING_INSTRUCTION_NODE)]


def break_spaces(text: str, abbrevs: set[str]) -> list[int]:
    """Indices of the spaces of single-spaced text where a sentence ends."""
    out = []
    for i, ch in enumerate(text):
        if ch != " " or i == 0 or i + 1 >= len(text):
            continue
        j = i - 1
        while j >= 0 and text[j] in "\")]":
            j -= 1
        if j < 0 or text[j] not in ".!?":
            continue
        nxt = text[i + 1]
        if not (unicodedata.category(nxt) in ("Lu", "Nd") or nxt in "\"([<"):
            continue
        if text[j] == ".":
            start = text.rfind(" ", 0, i) + 1
            word = text[start:i].rstrip("\")]").lstrip("([\"")
            if word in abbrevs or (len(word) == 2 and word[0].isalpha() and word[1] == "."):
                continue
        out.append(i)
    return out


def sentences(text: str, abbrevs: set[str]) -> list[str]:
    cuts = break_spaces(text, abbrevs)
    out, start = [], 0
    for c in cuts:
        out.append(text[start:c])
        start = c + 1
    out.append(text[start:])
    return out


def render_abstract(texts: list[str], abbrevs: set[str]) -> str:
    return " ".join("<sec>" + " ".join(f"<s>{x} </s>" for x in sentences(t, abbrevs)) + "</sec>" for t in texts)


def render_full_text(texts: list[str]) -> str | None:
    out = []
    prev_ws = False
    for ch in " ".join(f"<sec> {t} </sec>" for t in texts):
        if is_ws(ch):
            if not prev_ws:
                out.append(" ")
            prev_ws = True
        else:
            out.append(ch)
            prev_ws = False
    text = "".join(out)
    if text.startswith(" "):
        text = text[1:]
    text = text.replace(" .", ".").replace(" ,", ",")
    return text if len(text) >= 10 else None


def extract(data: bytes, abbrevs: set[str]) -> dict:
    """pmc_id, abstract, full_text and kept sections of one file (all None if malformed)."""
    res = {"well_formed": False, "pmc_id": None, "abstract": None, "full_text": None,
           "abs_sections": None, "body_sections": None, "ids": None}
    if not well_formed(data):
        return res
    doc = minidom.parseString(data)
    res["well_formed"] = True
    elements = list(preorder(doc.documentElement))
    ids = [e for e in elements if local(e) == "article-id"]
    res["ids"] = ids
    pmc, bad = None, False
    for e in ids:
        if not e.hasAttribute("pub-id-type"):
            bad = True
            continue
        if e.getAttribute("pub-id-type") == "pmc":
            t = direct_texts(e)
            if not t:
                bad = True
            else:
                pmc = t[0]
    res["pmc_id"] = None if bad else pmc

    abstract = next((e for e in elements if local(e) == "abstract"), None)
    if abstract is not None:
        secs = section_nodes(abstract)
        kept = []
        if len(secs) >= 2:
            for i, s in enumerate(secs):
                t = norm(section_text(s))
                if len(t) >= 4:
                    kept.append((i, t))
        res["abs_sections"] = kept
        if kept:
            res["abstract"] = render_abstract([t for _, t in kept], abbrevs)

    body = next((e for e in elements if local(e) == "body"), None)
    if body is not None:
        kept = []
        for i, s in enumerate(section_nodes(body)):
            t = section_text(s)
            if len(t.split()) > 5:
                kept.append((i, norm(t)))
        res["body_sections"] = kept
        res["full_text"] = render_full_text([t for _, t in kept])
    return res


def _clitic(tok: str) -> list[str]:
    low = tok.lower()
    for suffix in ("n't", "'ll", "'re", "'ve", "'s", "'m", "'d", "'"):
        n = len(suffix)
        if low.endswith(suffix) and len(tok) > n and tok[-n - 1] not in "' ":
            return [tok[:-n], tok[-n:]]
    return [tok]


def _word_tokens(w: str, period_at: int | None) -> list[str]:
    out, cur, i = [], "", 0

    def flush():
        nonlocal cur
        if cur:
            out.append(cur)
            cur = ""
    while i < len(w):
        c = w[i]
        if w.startswith("...", i):
            flush(); out.append("..."); i += 3; continue
        if w.startswith("--", i):
            flush(); out.append("--"); i += 2; continue
        if i == period_at:
            flush(); out.append("."); i += 1; continue
        if c == '"':
            flush(); out.append("``" if i == 0 or w[i - 1] in "([{<" else "''"); i += 1; continue
        if c in ";@#$%&?!()[]{}<>":
            flush(); out.append(c); i += 1; continue
        if c in ",:" and not (i + 1 < len(w) and unicodedata.category(w[i + 1]) == "Nd"):
            flush(); out.append(c); i += 1; continue
        cur += c
        i += 1
    flush()
    res = []
    for t in out:
        for x in _clitic(t):
            if x.lower() == "cannot":
                res.extend([x[:3], x[3:]])
            else:
                res.append(x)
    return res


def tokenize(text: str | None, abbrevs: set[str]) -> str | None:
    if text is None:
        return None
    words = text.split()
    normalized = " ".join(words)
    breaks = set(break_spaces(normalized, abbrevs))
    toks, pos = [], 0
    for wi, w in enumerate(words):
        end = pos + len(w)
        j = len(w) - 1
        while j >= 0 and w[j] in "\")]":
            j -= 1
        period_at = None
        if j >= 0 and w[j] == "." and (end in breaks or wi == len(words) - 1) \
                and not w[:j + 1].endswith("..."):
            period_at = j
        toks.extend(_word_tokens(w, period_at))
        pos = end + 1
    s = " ".join(toks).lower()
    for k, v in MARKERS.items():
        s = s.replace(k, v)
    return s


def split_of(pmc_id: str) -> str:
    b = int(hashlib.md5(("45:" + pmc_id).encode("utf-8")).hexdigest()[:8], 16) % 10000
    return "train" if b < 9000 else ("val" if b < 9500 else "test")


def count_tokens(rows) -> Counter:
    c = Counter()
    for pa, pf in rows:
        c.update(t for t in (pa + " " + pf).split() if t)
    return c


def vocab(counts: Counter, cap: int) -> list[tuple[str, int]]:
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:cap]
    return [kv for kv in order if kv[0] not in ("<s>", "</s>", "<sec>", "</sec>")]
