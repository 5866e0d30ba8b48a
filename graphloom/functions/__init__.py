"""Column expressions shared by the sources and operators (all built-in, JVM-side)."""

from graphloom.functions.columns import (
    edge_tokens,
    is_long_token,
    link_tokens,
    rank_text,
    report_line,
    url_host,
)

__all__ = [
    "edge_tokens",
    "is_long_token",
    "link_tokens",
    "rank_text",
    "report_line",
    "url_host",
]
