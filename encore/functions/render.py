"""Render a recap list into a message template.

A template holds one loop, ``{% for item in wrapped %} ... {% endfor %}``,
whose body mentions ``{{item}}``. Rendering repeats the body once per recap
entry with ``{{item}}`` replaced by ``artist (count)``, HTML-escaped, and keeps
the text before and after the loop. It is a Spark expression, so every
listener's message is rendered in parallel without a template engine per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOP_OPEN = "{% for item in wrapped %}"
LOOP_CLOSE = "{% endfor %}"
ITEM_MARK = "{{item}}"

_SHAPE = r"(?s)^(.*?)\{% for item in wrapped %\}(.*?)\{% endfor %\}(.*)$"


def escape_html(text: Column) -> Column:
    """Escape the five HTML-significant characters."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def render_recap(recap: Column, template: Column) -> Column:
    """Message text for one recap list and a one-loop template."""
    head = F.regexp_extract(template, _SHAPE, 1)
    body = F.regexp_extract(template, _SHAPE, 2)
    tail = F.regexp_extract(template, _SHAPE, 3)
    entries = F.transform(
        F.coalesce(recap, F.array().cast("array<struct<artist_name:string,count:bigint>>")),
        lambda e: F.replace(
            body,
            F.lit(ITEM_MARK),
            escape_html(
                F.concat(
                    F.coalesce(e["artist_name"], F.lit("")),
                    F.lit(" ("),
                    e["count"].cast("string"),
                    F.lit(")"),
                )
            ),
        ),
    )
    return F.concat(head, F.array_join(entries, ""), tail)
