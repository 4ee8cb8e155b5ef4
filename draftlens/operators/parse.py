"""Tokenize stored pages on the executors, a few pages of an Arrow batch at a time."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from draftlens import schemas
from draftlens.functions import html_tokenizer

# The tokenizer travels with the task by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(html_tokenizer)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A page's facts take many times its size as Python objects, and an Arrow batch can hold thousands of
# pages. So facts are handed on as soon as those of this many characters of HTML have been gathered.
CHARS_AT_ONCE = 1 << 20

_EMPTY = {
    "comments": None,
    "tables": None,
    "meta_found": None,
    "meta_nodes": None,
    "meta_paras": None,
    "meta_lines": None,
    "wrappers": None,
    "year_ids": None,
    "meta_strongs": None,
    "parse_error": None,
}


def _unreadable(exc):
    """Empty facts of a page that raised ``exc``."""
    return _EMPTY | {
        "comments": [], "tables": [], "meta_found": False, "meta_paras": [], "meta_lines": [], "wrappers": [], "year_ids": [],
        "meta_strongs": [], "parse_error": f"{type(exc).__name__}: {exc}",
    }


def _for_arrow(result):
    for table in result["tables"]:
        for row in table["rows"]:
            for cell in row["cells"]:
                cell["attrs"] = list(cell["attrs"].items())
    return result


def parse_pages(pages: DataFrame, html_col: str = "html", wanted: dict | None = None) -> DataFrame:
    """Replace ``html_col`` by the tokenizer's columns (see ``schemas.PARSED_FIELDS``).

    A page whose tokenizing raises gets empty facts and the error text in
    ``parse_error``; other pages of the batch are unaffected. A NULL body gives NULL
    facts. Select only the key columns and the body before calling this, so nothing
    else crosses into Python. ``wanted`` limits the facts, as options of ``tokenize_page``.
    """
    wanted = wanted or {}
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = T.StructType(keep + schemas.PARSED_FIELDS)
    arrow_schema = to_arrow_schema(out_schema, prefers_large_types=False)
    keep_names = [f.name for f in keep]
    parsed_names = [f.name for f in schemas.PARSED_FIELDS]

    def arrow(results):
        import pyarrow as pa

        return [pa.array([r[name] for r in results], type=arrow_schema.field(name).type) for name in parsed_names]

    def fitting(result):
        try:
            arrow([result])
        except Exception as exc:
            return _unreadable(exc)
        return result

    def run(batches):
        import pyarrow as pa

        tokenize_page = html_tokenizer.tokenize_page

        def facts_of(html):
            if html is None:
                return _EMPTY
            try:
                result = _for_arrow(tokenize_page(html, **wanted))
            except Exception as exc:  # one bad page must not fail the batch
                return _unreadable(exc)
            result["parse_error"] = None
            return result

        def with_facts(rows, results):
            try:
                facts = arrow(results)
            except (pa.ArrowException, OverflowError, UnicodeError, ValueError):  # some value does not fit: find its page
                facts = arrow([fitting(result) for result in results])
            return pa.RecordBatch.from_arrays([rows.column(name) for name in keep_names] + facts, schema=arrow_schema)

        for batch in batches:
            results, start, chars = [], 0, 0
            for end, body in enumerate(batch.column(html_col), start=1):
                html = body.as_py()
                results.append(facts_of(html))
                chars += len(html or "")
                if chars >= CHARS_AT_ONCE or end == batch.num_rows:
                    yield with_facts(batch.slice(start, end - start), results)
                    results, start, chars = [], end, 0

    return pages.mapInArrow(run, out_schema)
