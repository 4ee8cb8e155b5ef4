"""Per-page HTML tokenizer.

This is the only Python that runs on executors. It walks one page with the
standard-library ``html.parser`` and emits flat, ordered facts about it:

* every comment (numbered from 1 in document order, outer white space stripped);
* every complete table, visible or inside a comment, with its rows and cells;
* the text nodes, paragraph texts and ``<strong>`` label paragraphs of the first ``id="meta"`` element, and
  for each ``<strong>`` there the text of its parent's last child and of the parent's
  next sibling (the other places a label's value can sit);
* for the first ``div`` of each id, the first comment inside it (wrapper comments);
* the ``th[data-stat=year_id]`` texts of the visible markup.

Everything downstream (locating a season table, finding columns, cleaning
seasons, summing careers) is Spark expressions over these arrays, so the tokenizer
stays a small helper that is called once per page from ``mapInArrow``. A job that needs
only some tables or comments says so, and the others are neither collected nor returned.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have an end tag, so they are not pushed on the open-element stack.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Column numbers are 32-bit, so a wider span covers no more columns than this.
MAX_COLSPAN = (1 << 31) - 1

_SECTIONS = {"thead": "head", "tbody": "body", "tfoot": "foot"}


def _colspan(value):
    if value is None:
        return 1
    try:
        n = int(value.strip())
    except ValueError:
        return 1
    return min(n, MAX_COLSPAN) if n > 0 else 1


def _column_starts(cells):
    """The first column of each cell; None where every cell has one column, so that its place tells."""
    if all(cell["colspan"] == 1 for cell in cells):
        return None
    starts, at = [], 0
    for cell in cells:
        starts.append(at)
        at += cell["colspan"]
    return starts


class _Element:
    __slots__ = ("tag", "kind", "ref", "node")

    def __init__(self, tag, kind=None, ref=None):
        self.tag = tag
        self.kind = kind
        self.ref = ref
        self.node = None


class _Tokenizer(HTMLParser):
    def __init__(self, counter, comment_idx=None, top=True, table_ids=None, commented=True, needles=None, meta=True):
        super().__init__(convert_charrefs=True)
        self.table_ids = table_ids
        self.commented = commented
        self.needles = needles
        self.meta = meta
        self.counter = counter  # one-element list shared with comment sub-parsers
        self.comment_idx = comment_idx
        self.top = top
        self.stack = []
        self.table_stack = []
        self.tables = []
        self.comments = []
        self.comment_count = 0
        self.meta_found = False
        self.meta_open = False
        self.meta_nodes = []
        self.meta_paras = []
        self.meta_lines = []
        self.para = None
        self.div_seen = set()
        self.wrappers = []
        self.open_wrappers = []
        self.year_ids = []
        self.meta_tree = []
        self.meta_strongs = []
        self.in_cdata = 0
        self.last_was_data = False

    # -- element stack -------------------------------------------------
    def _close_element(self, el):
        if el.node is not None and self.meta_tree and self.meta_tree[-1] is el.node:
            self.meta_tree.pop()
        kind = el.kind
        if kind == "cell":
            cell, table = el.ref
            row = table["open_row"]
            if row is not None and table["wanted"]:
                row["cells"].append(
                    {
                        "tag": cell["tag"],
                        "data_stat": cell["data_stat"],
                        "colspan": cell["colspan"],
                        "text": "".join(cell["parts"]).strip(),
                        "attrs": cell["attrs"],
                    }
                )
            if row is not None and self.top and cell["tag"] == "th" and cell["data_stat"] == "year_id":
                self.year_ids.append("".join(cell["parts"]).strip())
            if table["open_cell"] is cell:
                table["open_cell"] = None
        elif kind == "row":
            table = el.ref
            row = table["open_row"]
            if row is not None:
                section = row.pop("section")
                if row.pop("in_tbody"):
                    table["tbody_rows"] += 1
                n = table["row_counts"].get(section, 0)
                table["row_counts"][section] = n + 1
                if table["wanted"]:
                    table["rows"].append({
                        "section": section,
                        "row_idx": n,
                        "row_class": row["row_class"],
                        "cells": row["cells"],
                        "starts": _column_starts(row["cells"]),
                    })
            table["open_row"] = None
        elif kind == "section":
            el.ref["section"] = None
        elif kind == "table":
            table = el.ref
            if self.table_stack and self.table_stack[-1] is table:
                self.table_stack.pop()
            if table["wanted"]:
                self.tables.append({
                    "table_idx": table["table_idx"],
                    "table_id": table["table_id"],
                    "comment_idx": self.comment_idx,
                    "tbody_rows": table["tbody_rows"],
                    "rows": table["rows"],
                })
        elif kind == "meta":
            self.meta_open = False
        elif kind == "para":
            para = el.ref
            text = "".join(para["parts"])
            self.meta_lines.append(text.strip())
            if para["strong"] is not None:
                label = "".join(para["strong"]).strip()
                if label.endswith(":"):
                    label = label[:-1]
                label = label.strip()
                value = text.replace("".join(para["strong"]), "", 1).strip()
                value = value.lstrip(":").strip()
                self.meta_paras.append(
                    {"p_idx": len(self.meta_paras) + 1, "label": label, "value": value}
                )
            self.para = None
        elif kind == "strong":
            para = el.ref
            para["strong_open"] = False
        elif kind == "wrapper":
            if el.ref in self.open_wrappers:
                self.open_wrappers.remove(el.ref)

    def _pop_to(self, index):
        while len(self.stack) > index:
            self._close_element(self.stack.pop())

    def _close_open(self, tags, stop_at=("table",)):
        """Implicitly close the innermost open element among ``tags``, not crossing ``stop_at``."""
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i].tag
            if tag in stop_at:
                return
            if tag in tags:
                self._pop_to(i)
                return

    # -- parser callbacks ----------------------------------------------
    def handle_starttag(self, tag, attrs):
        self.last_was_data = False
        amap = {}
        for name, value in attrs:
            if name not in amap:
                amap[name] = "" if value is None else value
        if tag in ("script", "style"):
            self.in_cdata += 1
        if tag in VOID_ELEMENTS:
            if self.meta_open and self.meta_tree:
                self.meta_tree[-1]["children"].append({"children": [], "parts": []})
            return
        table = self.table_stack[-1] if self.table_stack else None
        el = _Element(tag)
        if tag == "table":
            self.counter[0] += 1
            ctx = {
                "table_idx": self.counter[0],
                "table_id": amap.get("id"),
                "wanted": self.table_ids is None or amap.get("id") in self.table_ids,
                "rows": [],
                "row_counts": {},
                "tbody_rows": 0,
                "section": None,
                "open_row": None,
                "open_cell": None,
            }
            self.table_stack.append(ctx)
            el.kind, el.ref = "table", ctx
        elif tag in _SECTIONS and table is not None:
            self._close_open(("tr", "td", "th", "thead", "tbody", "tfoot"))
            table["section"] = _SECTIONS[tag]
            el.kind, el.ref = "section", table
        elif tag == "tr" and table is not None:
            self._close_open(("tr", "td", "th"))
            table["open_row"] = {
                "section": table["section"] or "body",
                "in_tbody": table["section"] == "body",
                "row_class": amap.get("class"),
                "cells": [],
            }
            el.kind, el.ref = "row", table
        elif tag in ("td", "th") and table is not None and table["open_row"] is not None:
            self._close_open(("td", "th"), stop_at=("table", "tr"))
            cell = {
                "tag": tag,
                "data_stat": amap.get("data-stat"),
                "colspan": _colspan(amap.get("colspan")),
                "attrs": amap,
                "parts": [],
            }
            table["open_cell"] = cell
            el.kind, el.ref = "cell", (cell, table)
        elif self.top and self.meta and not self.meta_found and amap.get("id") == "meta":
            self.meta_found = True
            self.meta_open = True
            el.kind = "meta"
        elif tag == "p" and self.meta_open:
            self._close_open(("p",), stop_at=("table", "div"))
            self.para = {"parts": [], "strong": None, "strong_open": False}
            el.kind, el.ref = "para", self.para
        elif tag == "strong" and self.para is not None and self.stack and self.stack[-1].kind == "para":
            if self.para["strong"] is None:
                self.para["strong"] = []
                self.para["strong_open"] = True
                el.kind, el.ref = "strong", self.para
        if (
            self.top
            and tag == "div"
            and el.kind is None
            and amap.get("id") is not None
            and amap["id"] not in self.div_seen
        ):
            self.div_seen.add(amap["id"])
            entry = {"div_id": amap["id"], "comment_idx": None}
            self.wrappers.append(entry)
            self.open_wrappers.append(entry)
            el.kind, el.ref = "wrapper", entry
        if self.meta_open:
            node = {"children": [], "parts": []}
            if self.meta_tree:
                self.meta_tree[-1]["children"].append(node)
            if tag == "strong" and self.meta_tree:
                grand = self.meta_tree[-2] if len(self.meta_tree) > 1 else None
                self.meta_strongs.append((node, self.meta_tree[-1], grand))
            self.meta_tree.append(node)
            el.node = node
        self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        # Self-closing syntax: open and close at once, except for void elements.
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.last_was_data = False
        if tag in ("script", "style") and self.in_cdata:
            self.in_cdata -= 1
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return
            if self.stack[i].tag == "table":
                return  # an end tag reaches no element outside the open table

    def handle_data(self, data):
        if self.in_cdata:
            return
        if self.table_stack:
            cell = self.table_stack[-1]["open_cell"]
            if cell is not None:
                cell["parts"].append(data)
        if self.meta_open:
            if self.last_was_data and self.meta_nodes:
                self.meta_nodes[-1] += data
            else:
                self.meta_nodes.append(data)
            if self.meta_tree:
                children = self.meta_tree[-1]["children"]
                if self.last_was_data and children and children[-1]["children"] is None:
                    children[-1]["parts"].append(data)
                else:
                    children.append({"children": None, "parts": [data]})
                for node in self.meta_tree:
                    node["parts"].append(data)
        if self.para is not None:
            self.para["parts"].append(data)
            if self.para["strong_open"]:
                self.para["strong"].append(data)
        self.last_was_data = True

    def handle_comment(self, data):
        self.last_was_data = False
        if not self.top:
            return
        self.comment_count += 1
        idx = self.comment_count
        if self.needles is None or any(needle in data for needle in self.needles):
            self.comments.append({"comment_idx": idx, "text": data.strip()})
        for entry in self.open_wrappers:
            if entry["comment_idx"] is None:
                entry["comment_idx"] = idx
        if self.commented:
            inner = _Tokenizer(self.counter, comment_idx=idx, top=False, table_ids=self.table_ids)
            inner.run(data)
            self.tables.extend(inner.tables)

    def run(self, html):
        self.feed(html)
        rest = self.rawdata
        if self.top and rest.startswith("<!--"):
            # A comment cut off by the end of the page runs to the end.
            self.rawdata = ""
            self.handle_comment(rest[4:])
        self.close()


def _node_text(node):
    return "".join(node["parts"]).strip() if node is not None else None


def _strong_lookups(strongs):
    out = []
    for i, (strong, parent, grand) in enumerate(strongs, start=1):
        label = _node_text(strong)
        if label.endswith(":"):
            label = label[:-1].strip()
        last_child = _node_text(parent["children"][-1]) if parent["children"] else None
        nxt = None
        if grand is not None:
            siblings = grand["children"]
            at = next(k for k, n in enumerate(siblings) if n is parent)
            if at + 1 < len(siblings):
                nxt = _node_text(siblings[at + 1])
        out.append({"s_idx": i, "label": label, "last_child": last_child, "next_sibling": nxt})
    return out


def tokenize_page(html, table_ids=None, commented=True, needles=None, meta=True):
    """Tokenize one page; returns a dict of ordered facts (see module docstring).

    With ``table_ids`` only tables of these ids are collected, and without ``commented`` none inside
    comments, which leaves tables after them with lower numbers. With ``needles`` only comments that
    contain one of them are returned, and without ``meta`` nothing of the meta box.
    """
    tok = _Tokenizer([0], table_ids=table_ids, commented=commented, needles=needles, meta=meta)
    tok.run(html)
    tables = sorted(tok.tables, key=lambda t: t["table_idx"])
    return {
        "comments": tok.comments,
        "tables": tables,
        "meta_found": tok.meta_found,
        "meta_nodes": tok.meta_nodes if tok.meta_found else None,
        "meta_paras": tok.meta_paras,
        "meta_lines": tok.meta_lines,
        "wrappers": tok.wrappers,
        "year_ids": tok.year_ids,
        "meta_strongs": _strong_lookups(tok.meta_strongs),
    }
