"""Column-level building blocks: tokens, prefixes, bytes and paths."""

from wordtally.functions.binary import (
    byte_view,
    gunzip,
    head_hex,
    is_hidden_name,
    strip_bom,
    utf8_text,
    view_bytes,
)
from wordtally.functions.tokens import (
    DEFAULT_PREFIXES,
    DELIMITERS,
    kept_token_pattern,
    kept_tokens,
    starts_with_any,
    tokens,
)

__all__ = [
    "DEFAULT_PREFIXES",
    "DELIMITERS",
    "byte_view",
    "gunzip",
    "head_hex",
    "is_hidden_name",
    "kept_token_pattern",
    "kept_tokens",
    "starts_with_any",
    "strip_bom",
    "tokens",
    "utf8_text",
    "view_bytes",
]
